"""Detect faults in conversations and find the minimum-cost edits that make user and assistant turns alternate.

``plan_edits`` returns the edit log, ``apply_edits`` the repaired conversations, and ``summarise_edits`` one summary
row per conversation. The edits form a shortest path (see ``edit_paths``). A short conversation is solved in one task.
A longer one is split into segments, each condensed into one step of a shorter path, recursively until the path fits
in one task. The optimal entry and exit states of each segment are then propagated back down.

Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as empty, and rows with a
null conversation id form one conversation. Texts are never truncated, repeated rows are flagged as duplicates, extra
columns are dropped regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.columns import aliased_columns
from touchline.llm import batches
from touchline.llm.documents import clean_text_column
from touchline.llm.edit_paths import (
    END,
    START,
    EditCosts,
    Edit,
    Move,
    Step,
    condense_steps,
)
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.lineage import (
    delete_checkpoints,
    materialize,
    materialize_with_metrics,
)
from touchline.operators.sequences import split_hot_keys, with_lag_array

FAULTS = ("blank", "duplicate", "truncated")

_ORDER_COLUMNS = ("turn", "role", "text")
_SEGMENT_KEY = ["conv_id", "stretch"]
_FAULT_EXPR = r"""CASE WHEN NOT text RLIKE r'[^\x20\x09-\x0D]' THEN 'blank' WHEN seen THEN 'duplicate'
    WHEN NOT text RLIKE r'[.!?][\x20\x09-\x0D]*+\z' THEN 'truncated' END"""
_TURN_COLUMNS = ("turn", "role", "text", "fault", "gap", "illegal")
_EDITS_SCHEMA = """conv_id long, position long, number long, edit string, cost long, new_role string, final boolean,
    turn long, role string, text string, fault string, gap long, illegal boolean"""
_STEPS_SCHEMA = "conv_id long, position long, moves array<struct<source: int, target: int, cost: long, letters: binary>>"
# Summary count columns, mapped to the SQL expression that is summed over the edits.
_COUNT_EXPRS = {
    "gaps": "gap",
    **{fault: f"fault = '{fault}'" for fault in FAULTS},
    "illegal": "illegal",
    "cost": "cost",
}
_TOTALS_SCHEMA = f"conv_id long, {' long, '.join(_COUNT_EXPRS)} long, audit string"
_RUNS_SCHEMA = (
    f"{_TOTALS_SCHEMA}, digest binary, text binary, position long, number long"
)
_LINES_PER_BATCH = 1000


def plan_edits(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    stretch: int = 1024,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per edit (Keep, Rerole, Delete or Insert), sequenced by ``conv_id``, ``position`` and ``number``.

    ``edit`` is the one-letter edit code, ``cost`` its cost and ``new_role`` the role it assigns, if any. Ties between
    equal-cost repairs are broken by the lexicographic order of their codes. ``final`` marks the last edit of a
    conversation. Every edit except an insert also includes its input row and:

    - ``fault``: the first that applies of blank, duplicate (of an earlier role and text) or truncated (no terminal punctuation);
    - ``gap``: the number of missing turn numbers before the row;
    - ``illegal``: whether the transition from the previous role is invalid. Roles are compared by their first letter.

    ``stretch`` is the segment size, the maximum number of rows a task solves together. It does not affect the result.
    """
    if stretch < 2:
        raise ValueError("a stretch must hold at least two rows")
    turns_df = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        clean_text_column(role).alias("role"),
        clean_text_column(text).alias("text"),
    )
    short_df, long_df = split_hot_keys(turns_df, ["conv_id"], stretch)
    segment_dfs = [_as_single_segment(_flag_faults(_number_turns(short_df)))]
    if long_df is not None:
        numbered_df, metrics = materialize_with_metrics(
            _number_turns_by_range(long_df), last="max(position)"
        )
        flagged_df = materialize(
            _flag_faults(numbered_df, f"position DIV {math.isqrt(metrics['last']) + 1}")
        )
        delete_checkpoints(numbered_df)
        segment_dfs.append(
            _assign_segment_states(
                flagged_df, metrics["last"], costs, stretch
            ).repartition(*_SEGMENT_KEY)
        )
    return union_by_name(
        _solve_segments(df.sortWithinPartitions("conv_id", "position"), costs, stretch)
        for df in segment_dfs
    )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Return the ``role`` and ``text`` of each row after applying the edits, sequenced by ``position`` and ``number``."""
    return edits.where("edit <> 'D'").selectExpr(
        "conv_id",
        "position",
        "number",
        "turn",
        "coalesce(new_role, role) AS role",
        "coalesce(text, '') AS text",
    )


def summarise_edits(edits: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Return each conversation's fault counts, total ``cost``, ``audit`` string of edit codes and ``repaired_sha256``.

    The digest covers the repaired ``role:text`` lines. Edits may arrive in any order, but consecutive ones are
    pre-aggregated before the shuffle, so a conversation planned in one task shuffles only its summary and no text.
    Hashing is sequential, so any other conversation streams its lines through one task, which buffers only the audit.
    If ``expected`` is given, return one row per ``conv_id`` in it, treating ids without edits as empty conversations.
    """
    spark_schema = StructType.fromDDL(f"{_TOTALS_SCHEMA}, repaired_sha256 string")
    summary_schema = to_arrow_schema(spark_schema)
    run_schema = to_arrow_schema(StructType.fromDDL(_RUNS_SCHEMA))

    def aggregate_runs(
        edit_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(_aggregate_edit_runs(batch), run_schema)
            for batch in batches.split_batches_by_text_size(edit_batches)
        )

    def merge_runs(
        sorted_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches.split_batches_by_text_size(sorted_batches)
            for row in zip(*batch.to_pydict().values())
        )
        summaries = []
        for conv_id, runs in groupby(rows, itemgetter(0)):
            summaries.append({"conv_id": conv_id, **_merge_run_summaries(runs)})
            if len(summaries) == _LINES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(summaries, summary_schema)
                summaries = []
        yield pa.RecordBatch.from_pylist(summaries, summary_schema)

    line_expr = r"binary(IF(edit = 'D', '', concat('\n', coalesce(new_role, role), ':', coalesce(text, '')))) AS text"
    count_exprs = (
        f"coalesce(bigint({expr}), 0) AS {name}" for name, expr in _COUNT_EXPRS.items()
    )
    runs_df = edits.selectExpr(
        "conv_id", "position", "number", "edit", "final", line_expr, *count_exprs
    ).mapInArrow(aggregate_runs, _RUNS_SCHEMA)
    sorted_df = runs_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position", "number"
    )
    summary_df = sorted_df.drop("position", "number").mapInArrow(
        merge_runs, spark_schema
    )
    if expected is None:
        return summary_df
    ids_df = expected.select(F.col("conv_id").cast("long")).distinct()
    return null_safe_join(ids_df, summary_df.hint("merge"), ["conv_id"], "left").fillna(
        _merge_run_summaries([])
    )


def _aggregate_edit_runs(edits: pa.RecordBatch) -> dict:
    """Aggregate each run of consecutive edits into one row, with a ``digest`` for a complete conversation or else its text."""
    position, number, final = (
        edits[name].to_numpy(zero_copy_only=False)
        for name in ("position", "number", "final")
    )
    (edit_codes, _), (lines, offsets) = batches.texts_to_bytes(
        edits["edit"]
    ), batches.texts_to_bytes(edits["text"])
    is_run_start = batches.row_change_mask(
        edits["conv_id"].dictionary_encode("encode").indices.to_numpy()
    )
    is_insert = edit_codes[:-1] == ord("I")
    is_run_start[1:] |= (position[1:] != position[:-1] + ~is_insert) | (
        number[1:] != np.where(is_insert, number[:-1] + 1, 0)
    )
    starts = np.flatnonzero(is_run_start)
    bounds = np.append(starts, len(edits))
    is_complete = (
        (position[starts] == 0) & (number[starts] == 0) & final[bounds[1:] - 1]
    )
    texts = batches.bytes_to_binary_array(lines, offsets[bounds]).to_pylist()
    return {
        **{
            name: edits[name].take(starts) for name in ("conv_id", "position", "number")
        },
        **{
            name: np.add.reduceat(edits[name].to_numpy(), starts)
            for name in _COUNT_EXPRS
        },
        "audit": batches.bytes_to_binary_array(edit_codes, bounds).cast(pa.string()),
        "digest": [
            hashlib.sha256(text[1:]).digest() if complete else None
            for text, complete in zip(texts, is_complete)
        ],
        "text": [
            b"" if complete else text for text, complete in zip(texts, is_complete)
        ],
    }


def _merge_run_summaries(runs: Iterator[tuple]) -> dict:
    """Merge a conversation's runs into one summary. Lines are newline-prefixed, so the digest skips the first newline."""
    totals = [0] * len(_COUNT_EXPRS)
    audit = []
    hasher = hashlib.sha256()
    digest = None
    started = False
    for _, *counts, edit_codes, digest, lines in runs:
        totals = list(map(add, totals, counts))
        audit.append(edit_codes)
        hasher.update(lines if started else lines[1:])
        started = started or bool(lines)
    return dict(
        zip(_COUNT_EXPRS, totals),
        audit="".join(audit),
        repaired_sha256=(digest or hasher.digest()).hex(),
    )


def _number_turns(df: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` and a ``seen`` flag for duplicate role and text pairs, using a single shuffle."""
    seen_expr = (
        "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1 AS seen"
    )
    position_expr = f"row_number() OVER (PARTITION BY conv_id ORDER BY {', '.join(_ORDER_COLUMNS)}, seen) - 1L AS position"
    return (
        df.repartition("conv_id")
        .selectExpr("*", seen_expr)
        .selectExpr("*", position_expr)
    )


def _number_turns_by_range(df: DataFrame) -> DataFrame:
    """Range-partitioned ``_number_turns`` that scales to conversations of any size, even when all rows are identical.

    The sorted rows are materialized because Spark resamples the range partition bounds on every evaluation.
    """
    partitioned_df = df.withColumn("source", F.spark_partition_id()).repartitionByRange(
        "conv_id", *_ORDER_COLUMNS, "source"
    )
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions("conv_id", *_ORDER_COLUMNS).selectExpr(
            *df.columns,
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )
    sizes_df = indexed_df.groupBy("conv_id", "part").agg(
        *aliased_columns(size="count(*)", first="min(place)")
    )
    offsets_df = sizes_df.selectExpr(
        "conv_id",
        "part",
        "sum(size) OVER (PARTITION BY conv_id ORDER BY part) - size - first AS shift",
    )
    first_seen_df = indexed_df.groupBy("conv_id", "role", "text").agg(
        *aliased_columns(place="min(place)")
    )
    flagged_df = indexed_df.join(
        first_seen_df.selectExpr("place", "true AS new"), "place", "left"
    )
    return null_safe_join(flagged_df, offsets_df, ["conv_id", "part"]).selectExpr(
        *df.columns, "new IS NULL AS seen", "place + shift AS position"
    )


def _flag_faults(numbered_df: DataFrame, chunk: str | None = None) -> DataFrame:
    flagged_df = numbered_df.selectExpr(
        "* EXCEPT (seen)", f"{_FAULT_EXPR} AS fault", "left(role, 1) AS initial"
    )
    return with_lag_array(
        flagged_df, ["conv_id"], ["position"], "struct(turn, initial)", chunk=chunk
    ).selectExpr(
        "* EXCEPT (previous)",
        "greatest(turn - previous[0].turn - 1, 0) AS gap",
        "coalesce(concat(previous[0].initial, initial) NOT IN ('su', 'ua', 'au'), false) AS illegal",
    )


def _as_single_segment(steps_df: DataFrame) -> DataFrame:
    return steps_df.selectExpr(
        "*", "0L AS stretch", f"{START} AS source", f"{END} AS target"
    )


def _assign_segment_states(
    steps_df: DataFrame, max_position: int, costs: EditCosts, stretch: int
) -> DataFrame:
    """Add the segment id (``stretch``) and the segment's optimal ``source`` and ``target`` states to rows or condensed steps.

    The last segment of a conversation runs to the end state, including any trailing inserts.
    """
    if max_position < stretch:
        return _as_single_segment(steps_df)

    def condense_segment(key: tuple, steps: Sequence[Step], _: pa.Table) -> list[tuple]:
        return [(*key, condense_steps(steps))]

    def propagate_states(
        key: tuple, steps: Sequence[Step], table: pa.Table
    ) -> list[tuple]:
        source, target = (table[name][0].as_py() for name in ("source", "target"))
        states = [
            *(move.source for move in costs.path(steps, source, target)[: len(steps)]),
            target,
        ]
        return [
            (key[0], position, *endpoints)
            for position, endpoints in zip(
                table["position"].to_pylist(), pairwise(states)
            )
        ]

    segmented_df = steps_df.selectExpr("*", f"position DIV {stretch} AS stretch")
    condensed_df = materialize(
        _apply_per_segment(
            segmented_df.drop("role", "text"), condense_segment, _STEPS_SCHEMA, costs
        )
    )
    parent_df = _assign_segment_states(
        condensed_df, max_position // stretch, costs, stretch
    )
    states_df = materialize(
        _apply_per_segment(
            parent_df,
            propagate_states,
            "conv_id long, stretch long, source int, target int",
            costs,
        )
    )
    return null_safe_join(segmented_df, states_df, _SEGMENT_KEY)


def _apply_per_segment(
    steps_df: DataFrame, func: Callable[..., list[tuple]], ddl: str, costs: EditCosts
) -> DataFrame:
    """Call ``func`` with each segment's key, steps and Arrow table, and return the resulting rows."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_segment(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        if "moves" in table.column_names:
            steps = [
                [Move(**move) for move in moves] for moves in table["moves"].to_pylist()
            ]
        else:
            steps = list(
                map(
                    lru_cache(costs.step),
                    table["initial"].to_pylist(),
                    table["fault"].to_pylist(),
                )
            )
        rows = func(tuple(value.as_py() for value in key), steps, table)
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    return steps_df.groupBy(*_SEGMENT_KEY).applyInArrow(process_segment, ddl)


def _solve_segments(sorted_df: DataFrame, costs: EditCosts, stretch: int) -> DataFrame:
    """Solve each segment between its boundary states. Results are cached, as most segments repeat the same roles and faults."""
    schema = to_arrow_schema(StructType.fromDDL(_EDITS_SCHEMA))

    def solve_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_step = lru_cache(costs.step)

        @lru_cache(256)
        def solve(turn_types: tuple, source: int, target: int) -> list[Edit]:
            return costs.edits(
                costs.path(
                    [get_step(*turn_type) for turn_type in turn_types], source, target
                )
            )

        for batch in _rebatch_by_segment(
            batches.split_batches_by_text_size(input_batches, 4 * batches.MEGABYTE),
            stretch,
        ):
            turn_types = list(
                zip(batch["initial"].to_pylist(), batch["fault"].to_pylist())
            )
            (starts,) = np.nonzero(batch["position"].to_numpy() % stretch == 0)
            states = zip(
                *batch.select(["source", "target"]).take(starts).to_pydict().values()
            )
            plans = [
                solve(tuple(turn_types[a:b]), *endpoints)
                for (a, b), endpoints in zip(pairwise([*starts, len(batch)]), states)
            ]
            yield pa.record_batch(_build_edit_log(batch, starts, plans), schema)

    return sorted_df.mapInArrow(solve_partition, _EDITS_SCHEMA)


def _rebatch_by_segment(
    sorted_batches: Iterator[pa.RecordBatch], stretch: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in sorted_batches:
        rows = pa.concat_batches([*pending, batch])
        if split_index := len(rows) - 1 - rows["position"][-1].as_py() % stretch:
            yield rows[:split_index]
        pending = [rows[split_index:]]
    yield from pending


def _build_edit_log(
    batch: pa.RecordBatch, segment_starts: np.ndarray, plans: list[list[Edit]]
) -> dict:
    """Build the edit log columns for the segments that begin at row indices ``segment_starts`` of a batch."""
    row_offsets, numbers, edit_codes, costs, roles = zip(
        *(edit for plan in plans for edit in plan)
    )
    sizes = list(map(len, plans))
    final = np.zeros(len(row_offsets), bool)
    base_rows = np.repeat(segment_starts, sizes)
    final[np.cumsum(sizes) - 1] = batch["target"].to_numpy()[segment_starts] == END
    input_rows = batch.select(_TURN_COLUMNS).take(
        pa.array(base_rows + row_offsets, mask=np.array(edit_codes) == "I")
    )
    key_columns = {
        "conv_id": batch["conv_id"].take(base_rows),
        "position": batch["position"].to_numpy()[base_rows] + row_offsets,
    }
    edit_columns = {
        "number": numbers,
        "edit": edit_codes,
        "cost": costs,
        "new_role": roles,
        "final": final,
    }
    return key_columns | edit_columns | dict(zip(_TURN_COLUMNS, input_rows.columns))
