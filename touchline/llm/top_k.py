"""Exact top-k inner-product search on a bit-sliced index.

Based on Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic" (SIGMOD 2001). A block of rows stores each
dimension as one bitmap per bit position. Scores are summed on those bitmaps, 64 rows per machine word, and
the top rows are selected by scanning the sum from its most significant slice down.

Query blocks are cross joined with corpus blocks. Each pair is a task of bounded size that returns k rows per query.
Vectors are hash-partitioned into blocks by id, so duplicate vectors do not cause skew.

The result is empty if either the corpus or the query set is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import batches
from touchline.operators.lineage import materialize, materialize_with_metrics

_INDEX_SCHEMA = (
    "block int, ids array<long>, lowest array<long>, depth int, slices binary"
)
# Queries are batched so that one bit slice of their sums has about this many 64-bit words.
_WORDS_PER_BATCH = 2048


def quantise(
    df: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``vector`` columns, with each component x quantised to floor(scale * x).

    Drops rows with a null id, a null vector, or a null or non-finite component.
    Deduplicates by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    valid_df = vectors_df.filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    return valid_df.groupBy("id").agg(
        F.min(F.transform("vector", lambda x: F.floor(x * float(scale)))).alias(
            "vector"
        )
    )


def search(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    block_rows: int = 16_384,
    block_queries: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantise``. Ties are broken by the smaller id, and the row with the query's own
    id is excluded. If there are fewer than k candidates, all are returned. Shorter vectors are zero-padded.
    Scores are exact; one that overflows 64 bits raises an error that identifies both vectors.
    """
    corpus_df, num_corpus_blocks = _assign_blocks(corpus_df, block_rows)
    queries_df, num_query_blocks = _assign_blocks(queries_df, block_queries)
    index_df = materialize(
        corpus_df.groupBy("block").applyInArrow(_index_block, _INDEX_SCHEMA)
    )

    def search_block_pair(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        results = (
            list(_search_block(index_table, query_table, k))
            if len(index_table) and len(query_table)
            else []
        )
        return pa.Table.from_batches(
            results,
            pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64())),
        )

    # An explicit partition count keeps AQE from coalescing partitions that are small but compute-heavy.
    num_partitions = min(
        num_corpus_blocks * num_query_blocks * 2,
        int(corpus_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    replicated_dfs = [
        index_df.withColumn("query_block", _explode_block_ids(num_query_blocks)),
        queries_df.withColumnRenamed("block", "query_block").withColumn(
            "block", _explode_block_ids(num_corpus_blocks)
        ),
    ]
    grouped_index, grouped_queries = (
        df.repartition(num_partitions, "block", "query_block").groupBy(
            "block", "query_block"
        )
        for df in replicated_dfs
    )
    candidates_df = grouped_index.cogroup(grouped_queries).applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates_df.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_blocks(df: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    df, metrics = materialize_with_metrics(df.select("id", "vector"))
    num_blocks = max(1, math.ceil(metrics["rows"] / block_size))
    return (
        df.selectExpr("*", f"int(pmod(xxhash64(id), {num_blocks})) AS block"),
        num_blocks,
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _to_matrix(vectors: pa.ChunkedArray, min_columns: int = 0) -> np.ndarray:
    """Stack the vectors as the rows of a zero-padded matrix with at least ``min_columns`` columns."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(min_columns, lengths.max())), np.int64)
    matrix[batches.owners(lengths), batches.concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags along the last axis into 64-bit words."""
    padded = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(
        "<u8"
    )


def _index_block(block: pa.Table) -> pa.Table:
    """Build a block's bit-sliced index, with rows sorted by id and values offset by their dimension's minimum."""
    block = block.sort_by("id")
    values = _to_matrix(block["vector"], 1)
    min_values = values.min(axis=0)
    deltas = np.ascontiguousarray((values - min_values).T).view(np.uint64)
    bit_depth = max(1, int(deltas.max()).bit_length())
    slices = np.stack(
        [_pack_bitmaps((deltas >> bit & 1).astype(bool)) for bit in range(bit_depth)]
    )
    return pa.table(
        {
            "block": block["block"][:1],
            "ids": [block["id"].to_numpy()],
            "lowest": [min_values],
            "depth": pa.array([bit_depth], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_block(
    index_table: pa.Table, query_table: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    ids, min_values = (
        index_table[name][0].values.to_numpy() for name in ("ids", "lowest")
    )
    bit_depth = index_table["depth"][0].as_py()
    slices = np.frombuffer(index_table["slices"][0].as_py(), "<u8").reshape(
        bit_depth, len(min_values), -1
    )
    # Negative weights use the bitwise complement, so that only non-negative numbers are ever added.
    addends = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    query_ids = query_table["id"].to_numpy()
    weights = _to_matrix(query_table["vector"], len(min_values))[:, : len(min_values)]
    min_values = min_values.astype(object)
    row_bitmap = _pack_bitmaps(np.ones(len(ids), bool))
    score_offsets = (
        weights.astype(object)
        * np.where(weights < 0, min_values + 2**bit_depth - 1, min_values)
    ).sum(axis=1)

    for batch in batches.slice_by_size(
        np.full(len(query_table), len(row_bitmap)), _WORDS_PER_BATCH
    ):
        sums = _weighted_sums(addends, weights[batch])
        eligible = np.tile(row_bitmap, (batch.stop - batch.start, 1))
        positions = np.minimum(np.searchsorted(ids, query_ids[batch]), len(ids) - 1)
        (self_matches,) = np.nonzero(ids[positions] == query_ids[batch])
        eligible[self_matches, positions[self_matches] // 64] ^= np.uint64(1) << (
            positions[self_matches] % 64
        ).astype(np.uint64)

        query_idx, row_idx = _select_top_k(sums, eligible, k)
        sum_bits = (
            sums[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
        )
        packed_sums = np.packbits(sum_bits.T.astype(bool), axis=1, bitorder="little")
        scores = score_offsets[batch][query_idx] + np.array(
            [int.from_bytes(n.tobytes(), "little") for n in packed_sums], object
        )
        for i in np.flatnonzero((scores < -(2**63)) | (scores >= 2**63)):
            raise ValueError(
                f"the score of vectors {query_ids[batch][query_idx[i]]} and {ids[row_idx[i]]} exceeds 64 bits"
            )
        yield pa.record_batch(
            {
                "query_id": query_ids[batch][query_idx],
                "vec_id": ids[row_idx],
                "score": pa.array(scores.tolist(), pa.int64()),
            }
        )


def _add_bit_sliced(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add bit-sliced numbers using ripple-carry addition, least significant slice first."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    carry[...] = 0
    for bit, left_slice in enumerate(left):
        half_sum = left_slice ^ right[bit] if bit < len(right) else left_slice
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        if bit < len(right):
            carry |= left_slice & right[bit]
    return total if carry.any() else total[:-1]


def _weighted_sums(addends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each query's weighted sum by shift-and-add over the weight bits, with shape (slices, queries, words)."""
    num_dims = weights.shape[1]
    zero_slice = np.zeros((1, len(weights), addends.shape[2]), np.uint64)
    magnitudes = np.abs(weights).view(np.uint64)
    addend_idx = np.arange(num_dims) + num_dims * (weights < 0)
    total = zero_slice
    for bit in reversed(range(int(magnitudes.max()).bit_length())):
        is_set = (magnitudes >> bit & 1).astype(bool)
        selected_idx = np.sort(np.where(is_set, addend_idx, 2 * num_dims), axis=1)[
            :, : is_set.sum(axis=1).max()
        ]
        terms = addends.take(selected_idx.T, axis=1)
        total = np.concatenate([zero_slice, total])
        while count := terms.shape[1]:
            if count % 2:
                total = _add_bit_sliced(total, terms[:, -1])
            terms = _add_bit_sliced(
                terms[:, : count // 2], terms[:, count // 2 : count - count % 2]
            )
    return total


def _select_top_k(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's k largest sums, breaking ties by lowest row index."""
    confirmed = np.zeros_like(eligible)
    tied = eligible
    for bit_slice in sums[::-1]:
        candidates = confirmed | tied & bit_slice
        within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        confirmed = np.where(within_k, candidates, confirmed)
        tied = tied & np.where(within_k, ~bit_slice, bit_slice)

    # Confirmed rows are placed before tied rows, so the first k rows of each query are its top k.
    bitmaps = np.concatenate([confirmed, tied], axis=1)
    counts = np.bitwise_count(bitmaps).astype(np.int64)
    query_idx, word_idx = np.nonzero(
        (counts > 0) & (counts.cumsum(axis=1) - counts < k)
    )
    hits, bit_idx = np.nonzero(
        bitmaps[query_idx, word_idx, None] >> np.arange(64, dtype=np.uint64) & 1
    )
    query_idx = query_idx[hits]
    row_idx = word_idx[hits] % eligible.shape[1] * 64 + bit_idx
    is_top_k = batches.concat_ranges(0, np.bincount(query_idx)) < k
    return query_idx[is_top_k], row_idx[is_top_k]
