"""Tests for hyperdimensional language profiles: agreement with a reference encoder and accuracy on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    vocabulary,
)
from touchline.llm.language import HypervectorSpace, fit_profiles, identify_language

SYLLABLES = {
    "aa": "ba de ki lo mu na",
    "bb": "ba de kü lö sch ung",
    "cc": "ба де ки ло му на",
    "dd": "ba qui eau lo é na",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(2)
    rows = [
        (lang, generate_prose(rng, vocabulary(0, 500, syllables), 80))
        for lang, syllables in SYLLABLES.items()
        for _ in range(8)
    ]
    rows += [("aa", "ba ba ba " * 40)] * 30 + [
        (None, "no language"),
        ("ee", None),
        ("ff", "12 34"),
    ]
    return fit_profiles(spark.createDataFrame(rows, "lang string, text string"))


def encode_texts(texts, space):
    trigram_counts = Counter()
    vector = np.zeros(space.dimensions)
    for text in texts:
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        trigram_counts.update(zip(normalized, normalized[1:], normalized[2:]))
    for trigram, count in trigram_counts.items():
        first, second, third = (
            1 - 2 * space.letter_vector(ord(letter)).astype(int) for letter in trigram
        )
        vector += (
            round(4 * math.sqrt(count)) * np.roll(first, 2) * np.roll(second, 1) * third
        )
    return vector


def test_bundled_trigrams_match_reference_encoding():
    space = HypervectorSpace(dimensions=64)
    texts = [
        "Abba, abba!",
        "",
        "42",
        "Ça va?",
        "x",
        generate_prose(random.Random(1), vocabulary(1), 900),
    ]
    actual = space.bundle(
        *space.count_grams(pa.array(texts), np.arange(len(texts))), len(texts)
    )
    assert actual.tolist() == [encode_texts([text], space).tolist() for text in texts]


def test_predicts_highest_cosine_similarity_and_breaks_ties_alphabetically(spark):
    rng = random.Random(5)
    space = HypervectorSpace(dimensions=256)
    texts = {
        lang: [generate_prose(rng, vocabulary(0, 300, syllables), 25) for _ in range(9)]
        for lang, syllables in SYLLABLES.items()
    }
    texts["a twin"] = texts["dd"]
    train_rows = [
        (lang, text) for lang, lang_texts in texts.items() for text in lang_texts[:4]
    ]
    profiles = fit_profiles(
        spark.createDataFrame(train_rows, "lang string, text string"), space
    )
    prototypes = np.array(
        [encode_texts(texts[lang][:4], space) for lang in sorted(texts)]
    )
    assert profiles.prototypes.tolist() == prototypes.tolist()

    rows = identify_language(
        make_documents_df(
            spark, [text for lang_texts in texts.values() for text in lang_texts[4:]]
        ),
        profiles,
    ).collect()
    for row in rows:
        vector = encode_texts([row.text], space)
        similarities = (
            prototypes
            @ vector
            / np.linalg.norm(prototypes, axis=1)
            / np.linalg.norm(vector)
        )
        assert (row.lang_pred, row.score) == (
            sorted(texts)[similarities.argmax()],
            pytest.approx(similarities.max()),
        )
    assert {row.lang_pred for row in rows} == {"a twin", "aa", "bb", "cc"}


def test_distinguishes_related_languages_on_short_texts(spark, profiles):
    assert profiles.languages == list(SYLLABLES)
    rng = random.Random(9)
    expected_langs = list(SYLLABLES) * 150
    words = {
        lang: vocabulary(1, 500, syllables) for lang, syllables in SYLLABLES.items()
    }
    rows = collect_sorted_by_id(
        identify_language(
            make_documents_df(
                spark,
                [generate_prose(rng, words[lang], 15) for lang in expected_langs],
                1,
            ),
            profiles,
        )
    )
    assert (
        np.mean([row.lang_pred == lang for row, lang in zip(rows, expected_langs)])
        >= 0.98
    )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, "́́", "²½", "ba de " * 300_000]
    single_partition_rows, multi_partition_rows = (
        collect_sorted_by_id(
            identify_language(make_documents_df(spark, texts, num_partitions), profiles)
        )
        for num_partitions in (1, 4)
    )
    assert single_partition_rows == multi_partition_rows
    for text, row in zip(texts, single_partition_rows):
        assert (row.lang_pred == "und") == (
            not any(char.isalpha() for char in text or "")
        )
        assert 0 <= row.score <= 1


def test_empty_training_set_predicts_undetermined_and_too_many_languages_raises(spark):
    docs = make_documents_df(spark, ["one text", "another"]).selectExpr(
        "*", "string(doc_id) AS lang"
    )
    assert {
        (row.lang_pred, row.score)
        for row in identify_language(docs, fit_profiles(docs.limit(0))).collect()
    } == {("und", 0)}
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_profiles(docs, max_languages=1)
