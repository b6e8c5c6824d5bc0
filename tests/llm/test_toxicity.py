"""Test the string kernel against a brute-force reference and the classifier on held-out texts.

The insulting sentences are synthetic test data.
"""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FAST_SETTINGS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    vocabulary,
)
from touchline.llm.linear_models import TrainingBatch, fit_linear, squared_hinge
from touchline.llm.sentences import split_sentences
from touchline.llm.string_kernel import GappedSearch, LandmarkIndex, SubsequenceKernel
from touchline.llm.toxicity import (
    ToxicityTrainingConfig,
    _build_training_sample,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ["idiot", "stupid", "worthless", "moron", "pathetic"]
OBFUSCATIONS = {
    "plain": lambda rng, word: word,
    "dotted": lambda rng, word: ".".join(word.upper()),
    "spaced": lambda rng, word: " ".join(word),
    "inserted": lambda rng, word: word[: (pos := rng.randrange(1, len(word)))]
    + rng.choice("xqzjy")
    + word[pos:],
    "split": lambda rng, word: word[: (pos := rng.randrange(1, len(word)))]
    + " "
    + word[pos:],
    "in pairs": lambda rng, word: " ".join(re.findall("..?", word)),
    "twice inserted": lambda rng, word: OBFUSCATIONS["inserted"](
        rng, OBFUSCATIONS["inserted"](rng, word)
    ),
    "interleaved": lambda rng, word: rng.choice("xqzjy").join(word),
    "doubled": lambda rng, word: word[: (pos := rng.randrange(len(word))) + 1]
    + word[pos:],
    "starred": lambda rng, word: word[: (pos := rng.randrange(1, len(word) - 1))]
    + "*"
    + word[pos + 1 :],
}
WORDS = vocabulary(7)


@cache
def brute_force(one, other, kernel):
    def extract_features(word):
        weights = Counter()
        for positions in combinations(range(len(word) + 2), 3):
            if all(
                next_pos - pos - 1 <= kernel.max_gap
                for pos, next_pos in pairwise(positions)
            ):
                weights[
                    "".join(f" {word} "[pos] for pos in positions)
                ] += kernel.decay ** (positions[2] - positions[0] - 2)
        return weights

    def dot(left, right):
        return sum(weight * right[trigram] for trigram, weight in left.items())

    left = extract_features(one)
    right = extract_features(other)
    return (
        dot(left, right) / math.sqrt(dot(left, left) * dot(right, right))
    ) ** kernel.degree


def find_gapped_spellings(words, landmark):
    """Yield the start index and gap cost of every word span that spells the landmark with gaps."""
    for start, end in combinations(range(len(words) + 1), 2):
        span = "".join(words[start:end])
        gaps = len(span) - len(landmark) + (end - start - 1) / 4
        if (
            gaps
            and len(span) < 2 * len(landmark)
            and re.fullmatch(".{0,2}".join(landmark), span)
        ):
            yield start, gaps


def reference_sentence_score(text, model):
    """Compute the score of a single-sentence text directly from the kernel definition."""
    words = text.split()
    kernel = model.landmarks.kernel
    landmarks = model.landmarks.words
    weighted_words = [(word, 1) for word in set(words)]
    for landmark, tolerance in zip(landmarks, model.tolerances):
        if (
            gaps := min(
                (gaps for _, gaps in find_gapped_spellings(words, landmark)),
                default=math.inf,
            )
        ) < tolerance:
            weighted_words.append(
                (landmark, kernel.decay ** (gaps / len(landmark) / 2))
            )
    similarities = [
        sum(
            weight * brute_force(word, landmark, kernel)
            for word, weight in weighted_words
        )
        for landmark in landmarks
    ]
    margin = model.intercept + model.weights @ similarities
    calibration_features = [
        math.log1p(max(margin + 1, 0)),
        math.log1p(min(max(margin + 0.5, 0), 1)),
        1,
    ]
    return 1 / (1 + math.exp(-model.calibration @ calibration_features))


def generate_text_with_insults(rng, length, insults):
    words = generate_prose(rng, WORDS, length).split(" ")
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def train_toxicity_model(spark, length, insults, partitions=3):
    rng = random.Random(1)
    labels = [int(i % 5 == 0) for i in range(500)]
    texts = [
        generate_text_with_insults(rng, length, rng.choices(INSULTS, k=insults * label))
        for label in labels
    ]
    label_rows = [
        *enumerate(labels),
        (None, 1),
        (500, 0),
        (501, None),
        (0, 1),
        (9999, 1),
    ]
    docs_df = make_documents_df(spark, [*texts, None, "unlabelled"], partitions)
    return fit_toxicity(
        docs_df,
        spark.createDataFrame(label_rows, "doc_id long, toxic int"),
        ToxicityTrainingConfig(sample_per_label=300),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(spark, length=12, insults=1)


@FAST_SETTINGS
@given(
    st.lists(st.text("abcé漢", min_size=1, max_size=12), min_size=1, max_size=5),
    st.integers(0, 3),
)
def test_subsequence_kernel_matches_brute_force(words, max_gap):
    kernel = SubsequenceKernel(max_gap=max_gap)
    expected = [
        [brute_force(word, landmark, kernel) for landmark in words[1:]]
        for word in words
    ]
    assert np.allclose(
        LandmarkIndex(words[1:], kernel).similarities(pa.array(words)), expected
    )


@FAST_SETTINGS
@given(
    st.lists(st.text("aabé  ", max_size=25), min_size=1),
    st.sets(st.text("abé", min_size=1, max_size=6)),
)
def test_gapped_search_finds_all_matches_within_each_text(texts, landmarks):
    landmarks, expected, word_offset = sorted(landmarks), set(), 0
    for words in map(str.split, texts):
        for index, landmark in enumerate(landmarks):
            expected |= {
                (word_offset + start, index, gaps)
                for start, gaps in find_gapped_spellings(words, landmark)
            }
        word_offset += len(words)
    actual = GappedSearch(landmarks, SubsequenceKernel()).find(
        split_sentences(pa.array(texts)).running
    )
    assert set(zip(*actual)) == expected


def test_nystrom_approximation_is_exact_for_landmarks():
    landmarks = LandmarkIndex(WORDS[:40], SubsequenceKernel())
    similarities = landmarks.similarities(pa.array(WORDS[:90]))
    coordinates = similarities @ landmarks.whitening()
    assert np.allclose(coordinates @ coordinates[:40].T, similarities)


def test_svm_maximises_margin():
    batches = [
        TrainingBatch(np.array(features), np.array([0, 1]))
        for features in ([[-5.0], [3]], [[1.0], [40]])
    ]
    assert fit_linear(batches, [1e4, 1e4], squared_hinge) == pytest.approx(
        [1, -2], abs=1e-3
    )


def test_split_sentences_normalises_and_deduplicates_words():
    sentences = split_sentences(
        pa.array(
            ["One, ONE t-w-o! Three\nf o u r ### five", "", "...", "x" * 12 + "y" * 13]
        )
    )
    words = [
        set(sentences.vocabulary.take(sentences.codes[start:end]).to_pylist())
        for start, end in pairwise(sentences.offsets)
    ]
    assert words == [
        {"one", "two"},
        {"three"},
        {"f", "o", "u", "r", "five"},
        {"x" * 12 + "y" * 12, "y" * 13},
    ]
    assert sentences.rows.tolist() == [0, 0, 0, 3]


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_detects_insults_with_unseen_obfuscations(spark, model, disguise):
    rng = random.Random(2)
    texts = [
        generate_text_with_insults(rng, 12, [OBFUSCATIONS[disguise](rng, insult)])
        for insult in INSULTS * 20
    ]
    assert (
        np.mean(
            [
                row.score >= 0.3
                for row in score_toxicity(
                    make_documents_df(spark, texts), model
                ).collect()
            ]
        )
        >= 0.9
    )


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(5)
    insults = [
        obfuscate(rng, rng.choice(INSULTS)) for obfuscate in OBFUSCATIONS.values()
    ]
    texts = [
        f" {re.sub('[.*]', '', term.lower())} ".join(rng.sample(WORDS, 2))
        for term in [*insults, "lo"]
    ]
    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_toxicity(make_documents_df(spark, texts), model)
        )
    ]
    assert scores == pytest.approx(
        [reference_sentence_score(text, model) for text in texts], abs=1e-8
    )


def test_training_sample_excludes_only_verified_near_duplicates(spark):
    rng = random.Random(6)
    boilerplate = generate_prose(random.Random(7), WORDS, 60)
    texts = [f"{generate_prose(rng, WORDS, 60)} {boilerplate}" for _ in range(30)]
    texts += [texts[0], texts[1].replace(" ", " extra ", 1)]
    labels_df = spark.range(len(texts)).selectExpr("id", "1 AS label")
    sample_df = _build_training_sample(
        make_documents_df(spark, texts).toDF("id", "text"), labels_df
    )
    assert sorted(row.id for row in sample_df.collect()) == list(range(30))


def test_clean_and_edge_case_texts_score_low_and_long_texts_are_not_truncated(
    spark, model
):
    rng = random.Random(3)
    long_text = generate_prose(rng, WORDS, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, WORDS, 40) for _ in range(200)),
        "ba" * 500_000,
    ]
    texts += [long_text, f"{long_text} You worthless idiot."]
    *clean_scores, toxic_score = (
        row.score
        for row in collect_sorted_by_id(
            score_toxicity(make_documents_df(spark, texts), model)
        )
    )
    assert 0 <= min(clean_scores) <= max(clean_scores) < 0.3 < toxic_score <= 1


def test_learns_from_document_level_labels_regardless_of_partitioning(spark):
    rng = random.Random(4)
    labels = [i % 2 for i in range(200)]
    docs_df = make_documents_df(
        spark,
        [
            generate_text_with_insults(rng, 300, rng.choices(INSULTS, k=2 * label))
            for label in labels
        ],
    )
    scores, repartitioned_scores = (
        [
            row.score
            for row in collect_sorted_by_id(
                score_toxicity(docs_df, train_toxicity_model(spark, 200, 3, partitions))
            )
        ]
        for partitions in (1, 4)
    )
    assert [
        int(score >= 0.3) for score in scores
    ] == labels and scores == pytest.approx(repartitioned_scores, abs=1e-6)


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_warns_and_scores_zero_when_a_class_is_missing(spark, labels, caplog):
    docs_df = make_documents_df(spark, ["some words", None])
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert (
        all(row.score == 0 for row in score_toxicity(docs_df, model).collect())
        and "teach nothing" in caplog.text
    )


def test_fits_with_one_example_per_class(spark):
    docs_df = make_documents_df(
        spark, ["You are an idiot.", "You are a friend.", "What an id iot!"]
    )
    model = fit_toxicity(
        docs_df, spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    )
    toxic_score, clean_score, obfuscated_score = (
        row.score for row in collect_sorted_by_id(score_toxicity(docs_df, model))
    )
    assert min(toxic_score, obfuscated_score) > clean_score
