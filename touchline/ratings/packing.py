"""Route independent groups of rows to a single-task or distributed solver based on group size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from touchline.functions.columns import comma_separated
from touchline.operators.joins import null_safe_join
from touchline.operators.lineage import materialize_with_metrics
from touchline.ratings import kernels

cloudpickle.register_pickle_by_value(kernels)

# Maximum group size for a single task (about 150 MB), and the target average bin size.
MAX_ROWS_PER_TASK = 2_000_000
_TARGET_ROWS_PER_BIN = 500_000


def solve_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    kernel: Callable,
    schema: str,
    distributed_solver: Callable[[DataFrame], DataFrame],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Apply ``kernel`` to bins of small groups and ``distributed_solver`` to the remaining groups.

    A group is small if it has at most ``max_rows_per_task`` rows. ``df`` is read more than once,
    so it should be materialized.
    """
    sizes_df, metrics = materialize_with_metrics(
        df.groupBy(*group_cols).count(), total="sum(count)", largest="max(count)"
    )
    num_bins = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil((metrics["total"] or 0) / _TARGET_ROWS_PER_BIN),
    )

    def apply_kernel(small_groups_df: DataFrame) -> DataFrame:
        binned_df = small_groups_df.selectExpr(
            "*", f"pmod(xxhash64({comma_separated(group_cols)}), {num_bins}) AS pack"
        )
        return binned_df.groupBy("pack").applyInArrow(kernel, schema)

    if (metrics["largest"] or 0) <= max_rows_per_task:
        return apply_kernel(df)
    large_groups_df = sizes_df.filter(f"count > {max_rows_per_task}")
    large_results_df = distributed_solver(
        null_safe_join(df, large_groups_df, group_cols, "semi")
    )
    return apply_kernel(
        null_safe_join(df, large_groups_df, group_cols, "anti")
    ).unionByName(large_results_df)
