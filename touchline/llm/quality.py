"""Classify document quality with two fixed rules and an isolation forest trained on the rule statistics.

All functions take the output of ``rule_statistics.with_statistics``, so texts are scanned only once.

Texts are never truncated, duplicate rows get identical results, and empty input produces empty output.
Other columns are preserved, including null values, unless an output column of the same name overwrites them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import sample_by_label, get_valid_labels
from touchline.llm.isolation_forest import IsolationForest

BASE_RULES = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Features are ratios, so that length alone never makes a document anomalous. A square root transform
# spreads out the small values, where the boundary between good and low-quality text lies.
RATIOS = (
    ("n_symbols", "n_words"),
    ("n_symbols", "word_chars"),
    ("word_chars", "n_words"),
    ("n_letters", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("log2(1 + n_distinct_words)", "log2(1 + n_words)"),
)

_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the maximum anomaly score at which a document is kept."""

    forest: IsolationForest
    threshold: float


def fit_quality(
    stats_df: DataFrame,
    labels: DataFrame,
    sample_per_label: int = 20_000,
    trees: int = 300,
    rows_per_tree: int = 256,
    contamination: float = 0.02,
    seed: int = 0,
    doc_id: str = "doc_id",
    label: str = "quality",
) -> QualityModel:
    """Train the forest on a sample of the labelled rows, and calibrate its threshold on all labelled rows.

    The label is 1 for good and 0 for bad; at most ``sample_per_label`` rows of each are collected. Bad documents
    form clusters that would mask each other, so each tree is trained on good rows plus only a ``contamination``
    fraction of bad ones, which is enough for it to split on features that are constant in good text. Unless both
    labels occur among the rows that pass the base rules, the forest rejects nothing. If several thresholds tie for
    the fewest misclassified rows, the middle one is used.
    """
    features = stats_df.select(
        F.col(doc_id).cast("long").alias("id"),
        _feature_vector().alias("point"),
        F.expr(BASE_RULES).alias("failed"),
    )
    labelled = features.join(get_valid_labels(labels, doc_id, label), "id")
    sample = sample_by_label(
        labelled.filter("label = 0 OR NOT failed"), sample_per_label, seed
    ).toArrow()
    matrix = _to_feature_matrix(sample["point"].combine_chunks())
    is_good = sample["label"].to_numpy() == 1
    good = np.unique(matrix[is_good], axis=0)
    bad = np.unique(matrix[~is_good], axis=0)

    rng = np.random.default_rng(seed)
    bad_per_tree = round(contamination * rows_per_tree)

    def subsample() -> np.ndarray:
        strata = ((good, rows_per_tree - bad_per_tree), (bad, bad_per_tree))
        return np.concatenate(
            [
                rng.choice(rows, min(len(rows), count), replace=False)
                for rows, count in strata
            ]
        )

    forest = IsolationForest.grow([subsample() for _ in range(trees)], rng)
    return QualityModel(
        forest, _calibrate_threshold(labelled.filter("NOT failed"), forest)
    )


def apply_quality_model(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed``, ``anomaly`` and ``kept``. Null or empty texts fail the minimum word count and are not kept."""
    scored = stats_df.withColumns(
        {
            "base_failed": F.expr(BASE_RULES),
            "anomaly": _anomaly_score(model.forest, _feature_vector()),
        }
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= model.threshold)
    )


def _calibrate_threshold(labelled: DataFrame, forest: IsolationForest) -> float:
    """Return the threshold that misclassifies the fewest rows, or the middle one if several tie.

    Only a histogram of the scores is collected to the driver.
    """
    histogram = labelled.groupBy(
        "label",
        F.ceil(_anomaly_score(forest, F.col("point")) * _SCORE_BINS).alias("step"),
    ).count()
    counts = np.zeros((2, _SCORE_BINS + 1), np.int64)
    for label, score_bin, count in histogram.collect():
        counts[label, score_bin] = count
    bad_kept, good_kept = counts.cumsum(axis=1)
    if not bad_kept[-1] or not good_kept[-1]:
        return 1.0
    (best_bins,) = np.nonzero(good_kept - bad_kept == (good_kept - bad_kept).max())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)


def _feature_vector() -> Column:
    return F.array(
        *(
            F.expr(f"sqrt({numerator} / greatest({denominator}, 1))")
            for numerator, denominator in RATIOS
        )
    )


def _to_feature_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(RATIOS))


def _anomaly_score(forest: IsolationForest, features: Column) -> Column:
    @F.arrow_udf("double")
    def score_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly_scores(_to_feature_matrix(vectors)))

    return score_batch(features)
