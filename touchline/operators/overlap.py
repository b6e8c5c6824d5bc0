"""Exact set similarity join using prefix filtering.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (WWW 2008).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.lineage import materialize, materialize_with_metrics

_MAX_SORTABLE_SET_SIZE = 100_000
_OWNERS_PER_SHARD = 1_000
_MAX_ARRAY_SET_SIZE = 100


def find_shared_items(
    members_df: DataFrame,
    needed_if_smaller: str,
    needed_if_larger: str,
    unit: str | None = None,
    sortable_set: int = _MAX_SORTABLE_SET_SIZE,
) -> DataFrame:
    """Return the shared items of every candidate pair of sets that could reach the minimum overlap.

    ``members_df`` has distinct rows of ``owner`` and ``item``. ``needed_if_smaller`` and ``needed_if_larger``
    are SQL expressions over a set's ``size`` that give its minimum overlap as the smaller and the larger set of
    a pair. The result has ``smaller``, ``larger``, ``smaller_size``, ``larger_size`` and ``item``. There are no
    false negatives, but the caller must apply the exact condition to remove false positives.

    Two sets that share k items must share one outside each set's k - 1 most frequent. Only those rarer
    items are joined, so a very frequent item does not cross join all the sets containing it. If items with the
    same ``unit``, an expression on the item, count only once towards the overlap, the same holds for units.

    Two small sets are intersected as arrays, so the pair is shuffled as one row. Larger sets are joined by item.
    """
    set_sizes_df = (
        members_df.groupBy("owner")
        .agg(*aliased_columns(size="count(*)"))
        .filter(f"size >= {needed_if_larger}")
    )
    item_counts_df = members_df.groupBy("item").agg(
        *aliased_columns(holders="count(*)")
    )
    # A set too large to sort in one task skips prefix filtering and uses all its items, so no pairs are missed.
    partition_clause = f"PARTITION BY owner, IF(size > {sortable_set}, item, NULL)"
    order_clause = "ORDER BY holders DESC, item DESC"
    first_in_unit_expr = (
        f"int(row_number() OVER ({partition_clause}, {unit} {order_clause}) = 1)"
        if unit
        else "1"
    )
    running_units_expr = f"sum(opens_unit) OVER ({partition_clause} {order_clause} ROWS UNBOUNDED PRECEDING)"
    entries_df, metrics = materialize_with_metrics(
        null_safe_join(
            null_safe_join(members_df, set_sizes_df, ["owner"]),
            item_counts_df,
            ["item"],
        )
        .selectExpr("*", f"{first_in_unit_expr} AS opens_unit")
        .selectExpr(
            "* EXCEPT (opens_unit)",
            f"IF(size > {sortable_set}, size, {running_units_expr}) AS remaining",
        )
        .filter("holders > 1"),
        unpacked=f"count_if(size > {_MAX_ARRAY_SET_SIZE})",
    )

    num_shards_expr = f"ceil(holders / {_OWNERS_PER_SHARD})"
    smaller_df = entries_df.filter(f"remaining >= {needed_if_smaller}").selectExpr(
        "item",
        f"pmod(xxhash64(owner), {num_shards_expr}) AS shard",
        "owner AS smaller",
        "size AS smaller_size",
    )
    larger_df = entries_df.filter(f"remaining >= {needed_if_larger}").selectExpr(
        "item",
        f"explode(sequence(0L, {num_shards_expr} - 1)) AS shard",
        "owner AS larger",
        "size AS larger_size",
        f"{needed_if_larger} AS needed",
    )
    candidates_df = (
        smaller_df.join(larger_df, ["item", "shard"])
        .filter(
            "smaller_size >= needed AND (smaller_size, smaller) < (larger_size, larger)"
        )
        .selectExpr("smaller", "larger", "smaller_size", "larger_size")
        .distinct()
    )
    if not metrics["unpacked"]:
        return _intersect_as_arrays(candidates_df, entries_df, needed_if_larger)
    candidates_df = materialize(candidates_df)
    small_pairs_df, large_pairs_df = (
        candidates_df.filter(f"larger_size {op} {_MAX_ARRAY_SET_SIZE}")
        for op in ("<=", ">")
    )
    return union_by_name(
        [
            _intersect_as_arrays(small_pairs_df, entries_df, needed_if_larger),
            _intersect_by_join(large_pairs_df, entries_df),
        ]
    )


def _intersect_as_arrays(
    candidates_df: DataFrame, entries_df: DataFrame, needed_if_larger: str
) -> DataFrame:
    """Intersect small sets as arrays. Pairs far outnumber sets, so shuffle hash joins are used to avoid sorting them."""
    sets_df = (
        entries_df.filter(f"size <= {_MAX_ARRAY_SET_SIZE}")
        .groupBy("owner", "size")
        .agg(*aliased_columns(items="collect_list(item)"))
    )
    smaller_df = sets_df.selectExpr("owner AS smaller", "items AS offered")
    larger_df = sets_df.selectExpr(
        "owner AS larger", "items", f"{needed_if_larger} AS needed"
    )
    pairs_df = candidates_df.join(smaller_df.hint("shuffle_hash"), "smaller").join(
        larger_df.hint("shuffle_hash"), "larger"
    )
    return pairs_df.selectExpr(
        "*", "array_intersect(offered, items) AS shared"
    ).selectExpr(
        *candidates_df.columns,
        "explode(IF(size(shared) >= needed, shared, NULL)) AS item",
    )


def _intersect_by_join(candidates_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    smaller_items_df = candidates_df.join(
        entries_df.selectExpr("owner AS smaller", "item"), "smaller"
    )
    return smaller_items_df.join(
        entries_df.selectExpr("owner AS larger", "item"), ["larger", "item"], "semi"
    )
