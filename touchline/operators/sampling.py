"""Deterministic random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.columns import identifier, comma_separated

_MANTISSA = 2**53


def sample_rows(df: DataFrame, count: int, seed: int = 0) -> DataFrame:
    """Return a uniform random sample of ``count`` rows, without replacement.

    The sample depends on the seed and row content, not on row order or file layout. Each row gets an
    exponentially distributed arrival time derived from its hash, and the earliest arrivals are selected.
    For n exact duplicates, successive inter-arrival times have rate n, n - 1 and so on, so at most
    ``count`` duplicates of a row are ever generated. Only hashes are shuffled.
    """
    if count < 1:
        return df.limit(0)
    hash_inputs = comma_separated(
        f"{name}, isnull({name})" for name in map(identifier, df.columns)
    )
    hashed_df = df.selectExpr("*", f"xxhash64({seed}L, {hash_inputs}) AS _digest")
    interarrival_expr = f"-ln((shiftrightunsigned(xxhash64(_digest, _copy), 11) + 1) / {_MANTISSA}D) / (count - _copy)"

    def take_earliest(candidates_df: DataFrame, arrival_expr: str) -> DataFrame:
        return (
            candidates_df.selectExpr("*", f"{arrival_expr} AS _due")
            .orderBy("_due", "_digest", "_copy")
            .limit(count)
        )

    first_copies_df = take_earliest(
        hashed_df.groupBy("_digest").count().selectExpr("*", "0L AS _copy"),
        interarrival_expr,
    )
    copies_df = first_copies_df.selectExpr(
        "_digest", "count", f"explode(sequence(0L, least(count, {count}) - 1)) AS _copy"
    )
    selected_df = take_earliest(
        copies_df,
        f"sum({interarrival_expr}) OVER (PARTITION BY _digest ORDER BY _copy)",
    )
    sampled_df = hashed_df.join(selected_df.select("_digest", "_copy"), "_digest")
    return sampled_df.dropDuplicates(["_digest", "_copy"]).drop("_digest", "_copy")
