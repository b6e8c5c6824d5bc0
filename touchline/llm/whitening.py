"""PCA whitening of embeddings, with the covariance computed through the polarisation identity.

Vectors are quantised to an integer grid. For n vectors with sum S, the centred vector n * x - S is also integral.
Tasks compute its exact sums of squares for every dimension and for the sum of every pair of dimensions, and
cov(a, b) = (var(a + b) - var(a) - var(b)) / 2 gives the rest. Nothing is rounded before that subtraction, so the
covariance is independent of offset, row order and partitioning. Only one number per pair is collected.

Vectors that are null or contain a null or non-finite entry are skipped, and short or empty ones are zero-padded.
Duplicate rows all count, and empty input produces a model with no components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import batches
from touchline.llm.documents import unique_column_name

_ROWS_PER_BLOCK = 1000
_EXACT_DECIMAL_TYPE = pa.decimal128(38, 0)
# Sums of two centred values must still fit a signed 64-bit integer.
_MAX_MAGNITUDE = 1 << 61


@dataclass(frozen=True)
class QuantisationGrid:
    """Quantises each entry c, as a double, to the integer floor(``scale`` * c) + ``offset``."""

    scale: float = 4096
    offset: int = 0

    def steps(self, vectors: pa.ListArray, dimensions: int | None = None) -> np.ndarray:
        """Return the quantised vectors, without the offset, as the columns of a matrix with ``dimensions`` rows."""
        lengths = vectors.value_lengths().to_numpy()
        entries = np.zeros((len(vectors), max(dimensions or 0, lengths.max(initial=0))))
        entries[np.arange(entries.shape[1]) < lengths[:, None]] = vectors.flatten()
        if (
            max_abs := np.abs(entries).max(initial=0)
        ) >= _MAX_MAGNITUDE / _ROWS_PER_BLOCK / self.scale:
            raise ValueError(
                f"an entry of size {max_abs:g} is too large for a grid of scale {self.scale:g}"
            )
        return np.floor(self.scale * entries[:, :dimensions].T).astype(
            np.int64, order="C"
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``rows`` vectors with the per-dimension ``sums``.

    ``components`` holds unit eigenvectors of the covariance as columns, in descending order of their eigenvalues,
    the ``variances``. The largest-magnitude entry of each component is positive.
    """

    grid: QuantisationGrid
    rows: int
    sums: tuple[int, ...]
    covariance: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.covariance)

    def centre(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the exact n * x - S of each vector, as the columns of a matrix."""
        count = max(self.rows, 1)
        means = np.array(
            [divmod(total - count * self.grid.offset, count) for total in self.sums],
            np.int64,
        )
        quotients, remainders = means.reshape(-1, 2).T[:, :, None]
        deltas = self.grid.steps(vectors, len(self.sums)) - quotients
        if count * (int(np.abs(deltas).max(initial=0)) + 1) >= _MAX_MAGNITUDE:
            raise ValueError(
                f"{count} vectors this far apart need a grid of a smaller scale than {self.grid.scale:g}"
            )
        return count * deltas - remainders

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Return one row of whitened coordinates for each column returned by ``centre``."""
        return centred.T / max(self.rows, 1) @ self.components / np.sqrt(self.variances)


def fit_whitening(
    vectors: DataFrame,
    num_components: int,
    grid: QuantisationGrid = QuantisationGrid(),
    vector_col: str = "embedding",
) -> WhiteningModel:
    """Fit the top ``num_components`` principal components of all valid vectors, in two passes.

    Zero-variance directions cannot be whitened, so fewer components are returned if the vectors span fewer
    dimensions. Components of equal variance form an arbitrary orthonormal basis of their eigenspace. An entry
    large enough to cause integer overflow raises an error.
    """

    def count_and_sum(block: pa.ListArray) -> list[int]:
        return [len(block), *grid.steps(block).sum(axis=1).tolist()]

    num_rows, *quantised_sums = map(
        int,
        _sum_elementwise(vectors, vector_col, count_and_sum, _EXACT_DECIMAL_TYPE)
        or [0],
    )
    num_dims = len(quantised_sums)
    sums = tuple(total + num_rows * grid.offset for total in quantised_sums)
    centring_model = WhiteningModel(
        grid,
        num_rows,
        sums,
        np.zeros((num_dims, num_dims)),
        np.zeros(0),
        np.zeros((num_dims, 0)),
    )
    if not num_dims:
        return centring_model

    def sum_squares(block: pa.ListArray) -> list[int]:
        centred = centring_model.centre(block)
        bits = _max_bit_length(centred) + 1
        pair_squares = (
            _sums_of_squares(centred[dim] + centred[dim + 1 :], bits)
            for dim in range(num_dims)
        )
        return np.concatenate([_sums_of_squares(centred, bits), *pair_squares]).tolist()

    covariance = _covariance_from_squares(
        list(
            map(
                int,
                _sum_elementwise(vectors, vector_col, sum_squares, _EXACT_DECIMAL_TYPE),
            )
        ),
        num_dims,
        num_rows,
    )
    variances, eigenvectors = (
        ascending[..., ::-1] for ascending in np.linalg.eigh(covariance)
    )
    top_indices = np.flatnonzero(
        variances > variances[0] * num_dims * np.finfo(float).eps
    )[:num_components]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(num_dims)]
    )
    return replace(
        centring_model,
        covariance=covariance,
        variances=variances[top_indices],
        components=(eigenvectors * signs)[:, top_indices],
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Return the rows with a valid vector, adding their ``whitened`` coordinates and ``deviation``.

    ``deviation`` is the exact squared norm of n * x - S, as a decimal. Entries beyond the model's dimensions are
    ignored. Other columns pass through, including nulls, unless an output column of the same name overwrites them.
    """

    @F.arrow_udf("whitened array<double>, deviation decimal(38, 0)")
    def whiten_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _iter_blocks(arrays):
            centred = model.centre(block)
            whitened = batches.to_list_array(
                model.project(centred).ravel(),
                np.arange(len(block) + 1) * len(model.variances),
            )
            deviation = pa.array(
                _sums_of_squares(centred.T, _max_bit_length(centred)).tolist(),
                _EXACT_DECIMAL_TYPE,
            )
            yield pa.StructArray.from_arrays(
                [whitened, deviation], ["whitened", "deviation"]
            )

    temp_col = unique_column_name(vectors)
    with_struct = _filter_valid_vectors(vectors, vector_col).withColumn(
        temp_col, whiten_udf.asNondeterministic()(_as_double_array(vector_col))
    )
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in ("whitened", "deviation")}
    ).drop(temp_col)


def identity_error(
    vectors: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened training vectors' covariance and the identity.

    Whitened values are already centred. The error is 0 for a model with no components.
    """

    def compute_scatter(block: pa.ListArray) -> list[float]:
        whitened = model.project(model.centre(block))
        return (whitened.T @ whitened).ravel().tolist()

    scatter = np.array(
        _sum_elementwise(vectors, vector_col, compute_scatter, pa.float64())
    )
    return float(
        np.abs(scatter / max(model.rows, 1) - np.eye(len(model.variances)).ravel()).max(
            initial=0
        )
    )


def _as_double_array(vector_col: str) -> Column:
    return F.col(vector_col).cast("array<double>")


def _filter_valid_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Drop non-finite vectors. Those with a null entry are dropped too: ``array_contains`` is null on a miss there."""
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(_as_double_array(vector_col), value)
        for value in (np.nan, np.inf, -np.inf)
    )
    return vectors.filter(~(has_nan | has_pos_inf | has_neg_inf))


def _iter_blocks(arrays: Iterator[pa.ListArray]) -> Iterator[pa.ListArray]:
    return (
        array.slice(start, _ROWS_PER_BLOCK)
        for array in arrays
        for start in range(0, len(array), _ROWS_PER_BLOCK)
    )


def _sum_elementwise(
    vectors: DataFrame,
    vector_col: str,
    compute_terms: Callable[[pa.ListArray], list],
    dtype: pa.DataType,
) -> list:
    """Sum ``compute_terms`` element-wise over all blocks of valid vectors. Each task emits one subtotal per index."""

    def sum_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = []
        for block in _iter_blocks(batch["entries"] for batch in record_batches):
            sums = [
                acc + term
                for acc, term in zip_longest(sums, compute_terms(block), fillvalue=0)
            ]
        yield pa.record_batch(
            {"place": np.arange(len(sums)), "term": pa.array(sums, dtype)}
        )

    schema = f"place long, term {'decimal(38, 0)' if dtype == _EXACT_DECIMAL_TYPE else 'double'}"
    partial_sums = (
        _filter_valid_vectors(vectors, vector_col)
        .select(_as_double_array(vector_col).alias("entries"))
        .mapInArrow(sum_partition, schema)
    )
    return [
        total
        for _, total in sorted(partial_sums.groupBy("place").sum("term").collect())
    ]


def _max_bit_length(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=1)).bit_length()


def _sums_of_squares(values: np.ndarray, bits: int) -> np.ndarray:
    """Return each row's sum of squares as a Python integer. Values are split into limbs to avoid 64-bit overflow."""
    limb_bits = (62 - values.shape[1].bit_length()) // 2
    *lower_shifts, top_shift = range(0, bits, limb_bits)
    limbs = {
        shift: (values >> shift) & ((1 << limb_bits) - 1) for shift in lower_shifts
    } | {top_shift: values >> top_shift if top_shift else values}
    return sum(
        np.einsum("ij,ij->i", limbs[shift_a], limbs[shift_b]).astype(object)
        << (shift_a + shift_b + (shift_a != shift_b))
        for shift_a in limbs
        for shift_b in limbs
        if shift_a <= shift_b
    )


def _covariance_from_squares(
    squares: list[int], num_dims: int, num_rows: int
) -> np.ndarray:
    """Compute the covariance from each centred dimension's sum of squares, followed by those of each pairwise sum."""
    dim_squares, pair_squares = np.split(np.array(squares, object), [num_dims])
    i, j = np.triu_indices(num_dims, 1)
    doubled_scatter = np.diag(2 * dim_squares)
    doubled_scatter[i, j] = doubled_scatter[j, i] = (
        pair_squares - dim_squares[i] - dim_squares[j]
    )
    return (doubled_scatter / (2 * num_rows**3)).astype(float)
