"""Test whitening against exact rational arithmetic and a NumPy reference."""

from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from touchline.llm.whitening import (
    QuantisationGrid,
    fit_whitening,
    identity_error,
    whiten,
)

GRID = QuantisationGrid(64, 1_000_000)
INVALID_VECTORS = [
    None,
    [1.0, None, 2.0],
    [float("nan"), 0.0, 0.0],
    [0.0, float("inf"), 0.0],
    [0.0, 0.0, float("-inf")],
]


def table(spark, vectors, partitions=3):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    return df.repartition(partitions)


def generate_correlated_vectors(num_rows, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    return (
        rng.normal(size=(num_rows, dimensions))
        @ rng.normal(size=(dimensions, dimensions))
        + 5
    )


def center_exactly(vectors, grid):
    quantised = np.array(
        [
            [int(np.floor(grid.scale * value)) + grid.offset for value in row]
            for row in vectors
        ],
        object,
    )
    return len(quantised) * quantised - quantised.sum(axis=0)


@pytest.mark.parametrize(
    "grid, partitions",
    [(GRID, 1), (GRID, 7), (QuantisationGrid(2.0**36, -(10**30)), 3)],
)
def test_polarisation_gives_correctly_rounded_covariance_and_exact_deviations(
    spark, grid, partitions
):
    vectors = generate_correlated_vectors(300, 5).tolist()
    df = table(spark, [*vectors, *INVALID_VECTORS], partitions)
    centred = center_exactly(vectors, grid)
    model = fit_whitening(df, 5, grid)
    scatter_matrix = centred.T @ centred
    assert model.covariance.tolist() == [
        [float(Fraction(total, 300**3)) for total in row] for row in scatter_matrix
    ]
    deviations = [row.deviation for row in sorted(whiten(df, model).collect())]
    assert deviations == (centred**2).sum(axis=1).tolist()


def test_keeps_short_empty_and_duplicate_vectors_and_preserves_other_columns(spark):
    vectors = [
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.0],
        [4.0],
        [],
        [0.0, -1.0],
        [2.0, 2.0, -7.0],
    ]
    padded = [[*vector, 0.0, 0.0, 0.0][:3] for vector in vectors]
    conflicting_columns = dict.fromkeys(
        ["whitened", "deviation", "entries", "place", "_result"], F.lit("mine")
    )
    df = table(spark, vectors).withColumns(
        {**conflicting_columns, "note": F.lit(None).cast("int")}
    )
    model = fit_whitening(df, 2, GRID)
    assert np.array_equal(
        model.covariance, fit_whitening(table(spark, padded), 2, GRID).covariance
    )
    rows = sorted(whiten(df, model).collect())
    assert len(rows) == 6 and rows[0].whitened == rows[1].whitened
    assert {
        (len(row.whitened), row.entries, row["_result"], row.note) for row in rows
    } == {(2, "mine", "mine", None)}


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        (INVALID_VECTORS, 0),
        ([[], []], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[x, 2.0 * x, 7.0] for x in map(float, range(9))], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=[
        "empty",
        "unusable",
        "no dimension",
        "constant",
        "on a line",
        "tied variances",
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = table(spark, vectors)
    model = fit_whitening(df, 32, GRID)
    assert (
        len(model.variances) == len(model.explained) == components
        and identity_error(df, model) < 1e-12
    )
    valid_vectors = [
        vector
        for vector in vectors
        if not any(vector is invalid for invalid in INVALID_VECTORS)
    ]
    assert [len(row.whitened) for row in whiten(df, model).collect()] == [
        components
    ] * len(valid_vectors)


def test_high_dimensional_covariance_matches_numpy_across_blocks(spark):
    vectors = generate_correlated_vectors(2100, 300)
    model = fit_whitening(table(spark, vectors.tolist(), partitions=1), 8, GRID)
    assert np.allclose(
        model.covariance,
        np.cov(np.floor(64 * vectors).T, bias=True),
        rtol=1e-9,
        atol=1e-6,
    )


def test_identity_error_is_measured_on_input_vectors(spark):
    vectors = generate_correlated_vectors(200, 3)
    model = fit_whitening(table(spark, vectors.tolist()), 3, QuantisationGrid())
    scaled_vectors = vectors.mean(axis=0) + 2 * (vectors - vectors.mean(axis=0))
    assert identity_error(
        table(spark, scaled_vectors.tolist()), model
    ) == pytest.approx(3, abs=0.01)


def test_out_of_range_value_is_reported_in_error(spark):
    with pytest.raises(Exception, match=r"entry of size 1e\+30 is too large"):
        fit_whitening(table(spark, [[1.0], [-1e30]]), 1, GRID)
