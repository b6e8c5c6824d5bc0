"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import comma_separated, aliased_columns

# Number of 64-bit words in a 2 MB Bloom filter.
_BLOOM_FILTER_WORDS = 1 << 18


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping one copy of the join keys.

    Also use this to join a group aggregate back to its rows. A plain join would reuse the aggregate's
    partitioning, and adaptive query execution can split a skewed key only when both sides are freshly shuffled.
    """
    renamed_df = right_df.selectExpr(
        f"* EXCEPT ({', '.join(keys)})", *(f"{key} AS _other_{key}" for key in keys)
    )
    joined_df = left_df.join(
        renamed_df, F.expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys)), how
    )
    if how in ("semi", "anti"):
        return joined_df
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.expr(f"coalesce({key}, _other_{key})") for key in keys}
        )
    return joined_df.drop(*(f"_other_{key}" for key in keys))


def filter_by_group(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    condition: str,
    num_words: int = _BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return exactly the rows whose group satisfies ``condition``.

    ``groups_df`` must contain each key of ``df`` once. Null keys compare equal.

    A semi join would shuffle every row. Instead, two fixed-size Bloom filters are broadcast, one for the matching
    groups and one for the rest. Most rows are resolved without a shuffle; only those that hit both filters are joined.
    """
    hash_expr = f"xxhash64({comma_separated(keys)})"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_cols = aliased_columns(
        _word=f"pmod(shiftright({hash_expr}, 18), {num_words})", _bits=bitmask_expr
    )
    bloom_aggs = aliased_columns(
        _wanted=f"bit_or(IF({condition}, _bits, 0))",
        _other=f"bit_or(IF({condition}, 0, _bits))",
    )
    bloom_filters_df = (
        groups_df.select("*", *bloom_cols).groupBy("_word").agg(*bloom_aggs)
    )
    candidates_df = (
        df.select("*", *bloom_cols)
        .join(F.broadcast(bloom_filters_df), "_word")
        .filter("(_wanted & _bits) = _bits")
    )
    # Use an inner join because Spark would push a semi join down below the Bloom filters.
    confirmed_df = null_safe_join(
        candidates_df.filter("(_other & _bits) = _bits"),
        groups_df.filter(condition).select(*keys),
        keys,
    )
    return union_by_name(
        [candidates_df.filter("(_other & _bits) <> _bits"), confirmed_df]
    ).select(*df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
