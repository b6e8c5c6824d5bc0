"""Tests for conversation repair against an exhaustive search of edit scripts. All turns are synthetic."""

import hashlib
import random
from statistics import median

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import FAST_SETTINGS
from tests.llm.repairs import find_min_cost_repair, summarize_conversation
from tests.support import settings, track_shuffle_reads
from touchline.llm.conversations import plan_edits, apply_edits, summarise_edits
from touchline.llm.edit_paths import END, START, EditCosts, condense_steps

LOW_INSERT_COSTS = EditCosts(rerole=2, delete=2, insert=1, truncated=1)
TURN_KIND_STRATEGY = st.tuples(
    st.sampled_from("suat"), st.sampled_from([None, None, "blank", "truncated"])
)
COSTS_STRATEGY = st.builds(
    EditCosts,
    st.integers(0, 3),
    st.integers(0, 3),
    st.integers(1, 3),
    st.integers(0, 3),
)


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def generate_conversations(seed, count):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "agent", "tool", "", None]
    texts = [
        "Yes.",
        "Why?",
        "No! \n",
        "So.",
        "Fine.",
        "Well.",
        "cut off",
        "end. ",
        "漢字。",
        " \t",
        "",
        None,
    ]
    return {
        conv_id: [
            tuple(map(rng.choice, ([None, *range(-1, 9)], roles, texts)))
            for _ in range(length)
        ]
        for conv_id, length in zip(
            [None, *range(count)], rng.choices(range(1, 10), k=count + 1)
        )
    }


@FAST_SETTINGS
@given(st.lists(TURN_KIND_STRATEGY, max_size=6), COSTS_STRATEGY)
def test_shortest_path_is_cheapest_script_with_ties_broken_by_audit(kinds, costs):
    moves = costs.path([costs.step(*kind) for kind in kinds], START, END)
    cost, audit, _ = find_min_cost_repair(
        [(0, initial, "") for initial, _ in kinds], [fault for _, fault in kinds], costs
    )
    edits = costs.edits(moves)
    assert (
        sum(edit.cost for edit in edits),
        "".join(edit.letter for edit in edits),
    ) == (cost, audit)


@FAST_SETTINGS
@given(
    st.lists(TURN_KIND_STRATEGY, min_size=1, max_size=40),
    COSTS_STRATEGY,
    st.integers(1, 6),
)
def test_condensed_segment_entry_states_match_full_path(kinds, costs, segment_size):
    steps = [costs.step(*kind) for kind in kinds]
    condensed_path = costs.path(
        [
            condense_steps(steps[i : i + segment_size])
            for i in range(0, len(steps), segment_size)
        ],
        START,
        END,
    )
    assert [move.source for move in condensed_path[:-1]] == [
        move.source for move in costs.path(steps, START, END)[:-1:segment_size]
    ]


@pytest.mark.parametrize(
    "costs, stretch",
    [
        (EditCosts(), 1024),
        (LOW_INSERT_COSTS, 1024),
        (EditCosts(), 4),
        (LOW_INSERT_COSTS, 2),
    ],
)
def test_summaries_match_reference_for_any_segment_size(spark, costs, stretch):
    conversations = generate_conversations(1, 150)
    turns_df = turns(
        spark,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
    )
    actual = {
        row[0]: row[1:]
        for row in summarise_edits(plan_edits(turns_df, costs, stretch)).collect()
    }
    assert actual == {
        conv_id: summarize_conversation(rows, costs)
        for conv_id, rows in conversations.items()
    }


def test_summaries_are_independent_of_edit_log_order(spark):
    conversations = generate_conversations(2, 80)
    turns_df = turns(
        spark,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
    )
    repartitioned_df = plan_edits(turns_df, LOW_INSERT_COSTS).repartition(
        2, "conv_id", "position", "number"
    )
    summaries = summarise_edits(
        repartitioned_df.sortWithinPartitions("conv_id", "position", "number")
    ).collect()
    assert {row[0]: row[1:] for row in summaries} == {
        conv_id: summarize_conversation(rows, LOW_INSERT_COSTS)
        for conv_id, rows in conversations.items()
    }


def test_text_is_shuffled_once_for_typical_conversations(spark):
    text_expr = "concat(array_join(transform(sequence(1, 10), word -> sha1(concat(id, ' ', word))), ' '), '.') AS text"
    turns_df = spark.range(4000).selectExpr(
        "id DIV 10 AS conv_id", "id AS turn", "'user' AS role", text_expr
    )
    with track_shuffle_reads(spark) as stages:
        assert {
            row.audit for row in summarise_edits(plan_edits(turns_df)).collect()
        } == {"KR" * 5}
    *other_shuffle_sizes, text_shuffle_size = sorted(
        sum(size for _, size in tasks) for tasks in stages
    )
    assert sum(other_shuffle_sizes) < text_shuffle_size / 10


def test_repair_reassigns_roles_inserts_turns_and_ignores_extra_columns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "tool", "Hi."),
        (1, 1, "tool", "Hi."),
        (1, 5, "user", "Go on."),
    ]
    conflicting_columns = dict.fromkeys(
        ["position", "seen", "fault", "stretch", "source", "edit", "count"],
        F.lit("mine"),
    )
    edits_df = plan_edits(
        turns(spark, rows).withColumns(conflicting_columns),
        EditCosts(rerole=3, delete=9, insert=1),
    )
    assert summarise_edits(edits_df).first().audit == "KIRDKI"
    assert [row[3:] for row in sorted(apply_edits(edits_df).collect())] == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (1, "assistant", "Hi."),
        (5, "user", "Go on."),
        (None, "assistant", ""),
    ]


def test_very_long_text_is_processed_in_full(spark):
    long_text = "Word. " * 400_000
    rows = [
        (1, 0, "user", long_text),
        (1, 1, "assistant", long_text),
        (1, 2, "user", long_text + "and"),
    ]
    (summary,) = summarise_edits(plan_edits(turns(spark, rows))).collect()
    digest = hashlib.sha256(
        f"user:{long_text}\nassistant:{long_text}".encode()
    ).hexdigest()
    assert (summary.truncated, summary.audit, summary.repaired_sha256) == (
        1,
        "KKD",
        digest,
    )


def test_expected_conversations_without_rows_have_no_faults(spark):
    edits_df = plan_edits(turns(spark, []))
    assert summarise_edits(edits_df).collect() == apply_edits(edits_df).collect() == []
    expected_df = turns(spark, [(7, 0, "user", "Gone."), (7, 1, "user", "Gone.")])
    assert [tuple(row) for row in summarise_edits(edits_df, expected_df).collect()] == [
        (7, *summarize_conversation([]))
    ]


@pytest.mark.parametrize(
    "turn, text",
    [("id", "concat(id, '.')"), ("0", "'Again.'")],
    ids=["distinct", "copies"],
)
def test_skewed_conversation_is_distributed_across_tasks(spark, turn, text):
    turns_df = spark.range(0, 60_000, 1, 32).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 9) AS conv_id",
        f"{turn} AS turn",
        "IF(id % 7 < 4, 'user', 'assistant') AS role",
        f"{text} AS text",
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, spark_conf), track_shuffle_reads(spark) as stages:
        assert plan_edits(turns_df, stretch=64).filter("edit <> 'I'").count() == 60_000
    large_stages = [
        [num_records for num_records, _ in tasks]
        for tasks in stages
        if sum(num_records for num_records, _ in tasks) > 10_000
    ]
    assert len(large_stages) >= 3 and all(
        max(record_counts) <= 4 * median(record_counts)
        for record_counts in large_stages
    )
