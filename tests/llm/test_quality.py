"""Test rule statistics against a brute-force reference, and the isolation forest on held-out documents."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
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
from touchline.llm.isolation_forest import IsolationForest, expected_depth
from touchline.llm.quality import (
    RATIOS,
    _calibrate_threshold,
    fit_quality,
    apply_quality_model,
)
from touchline.llm.rule_statistics import count_statistics, with_statistics

TEXT_STRATEGY = (
    st.text()
    | st.text("aB# \n\r\x1c", max_size=80)
    | st.sampled_from(EDGE_CASE_TEXTS[1:])
)

# Transformations that turn clean text into low-quality samples.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
]


def brute_force_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_distinct_words": len(set(words)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


@FAST_SETTINGS
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_statistics_match_brute_force(texts):
    assert pa.table(count_statistics(pa.array(texts))).to_pylist() == [
        brute_force_metrics(text) for text in texts
    ]


def test_outliers_have_higher_anomaly_scores():
    rng = np.random.default_rng(0)
    forest = IsolationForest.grow([rng.normal(size=(256, 2)) for _ in range(100)], rng)
    centre_score, edge_score, outlier_score = forest.anomaly_scores(
        np.array([[0, 0], [1.5, 1.5], [9, -9]])
    )
    assert centre_score < 0.45 < edge_score < 0.7 < outlier_score
    assert [expected_depth(size) for size in (0, 1, 2)] == [0, 0, 1]
    assert IsolationForest.grow([np.ones((64, 2))], rng).anomaly_scores(
        np.ones((1, 2))
    ) == pytest.approx(0.5)


def test_anomaly_scores_match_reference_path_lengths():
    rng = np.random.default_rng(1)
    subsamples = [rng.integers(5, size=(40, 3)) / 4 for _ in range(9)]
    points = rng.normal(size=(50, 3))
    forest = IsolationForest.grow(subsamples, rng)

    def path_length(tree, point):
        node_samples, node, depth = subsamples[tree], 1, 0
        while depth < 6 and len(np.unique(node_samples, axis=0)) > 1:
            feature = forest.features[tree, node]
            threshold = forest.thresholds[tree, node]
            is_above = point[feature] > threshold
            node_samples = node_samples[
                (node_samples[:, feature] > threshold) == is_above
            ]
            node = 2 * node + is_above
            depth = depth + 1
        return depth + expected_depth(len(node_samples))

    lengths = np.array(
        [[path_length(tree, point) for tree in range(9)] for point in points]
    )
    assert forest.anomaly_scores(points) == pytest.approx(
        2 ** (-lengths.mean(axis=1) / expected_depth(40))
    )


def test_calibration_picks_middle_of_tied_thresholds(spark):
    rng = np.random.default_rng(2)
    points = np.array([[9.0], [0.0]]).repeat(len(RATIOS), axis=1)
    forest = IsolationForest.grow(
        [rng.normal(size=(64, len(RATIOS))) for _ in range(20)], rng
    )
    labelled_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "label int, point array<double>"
    )
    assert _calibrate_threshold(labelled_df, forest) == pytest.approx(
        forest.anomaly_scores(points).mean(), abs=0.0015
    )


def test_model_rejects_corrupted_and_keeps_clean_held_out_documents(spark):
    rng, words = random.Random(6), vocabulary(6)
    texts = [generate_prose(rng, words, rng.randint(60, 500)) for _ in range(1200)]
    texts = [
        rng.choice(TEXT_CORRUPTIONS)(text) if doc_id % 7 == 0 else text
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 7 > 0)) for doc_id in range(600)] + [
        (None, 0),
        (700, None),
        (1, 1),
        (9999, 0),
    ]
    stats_df = with_statistics(
        make_documents_df(
            spark, [*texts, generate_prose(rng, words, 20_000), *EDGE_CASE_TEXTS]
        )
    )
    rows = collect_sorted_by_id(
        apply_quality_model(
            stats_df,
            fit_quality(
                stats_df, spark.createDataFrame(labels, "doc_id long, quality int")
            ),
        )
    )
    assert np.mean([row.kept == (row.doc_id % 7 > 0) for row in rows[600:1200]]) >= 0.99
    assert rows[1200].kept and all(
        row.base_failed and not row.kept for row in rows[1201:]
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, 0)]])
def test_only_base_rules_apply_when_a_label_class_is_missing(spark, labels):
    text = generate_prose(random.Random(1), vocabulary(1), 80)
    stats_df = with_statistics(
        make_documents_df(spark, [text, TEXT_CORRUPTIONS[1](text), "too short"])
    )
    model = fit_quality(
        stats_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert [
        row.kept for row in collect_sorted_by_id(apply_quality_model(stats_df, model))
    ] == [True, True, False]
