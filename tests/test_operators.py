"""Tests that compare the generic operators with plain Python reference implementations."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.support import to_multiset, make_df
from touchline.operators import sequences
from touchline.operators.asof import as_of_join
from touchline.operators.components import connected_components
from touchline.operators.concurrency import run_concurrently
from touchline.operators.joins import null_safe_join, filter_by_group, union_by_name
from touchline.operators.pagerank import page_rank
from touchline.operators.ranking import ASC, DESC, with_global_rank
from touchline.operators.sampling import sample_rows

EVENT_SCHEMA = {"key": "string", "at": "bigint", "state": "string"}
STATE_HISTORY_STRATEGY = st.dictionaries(
    st.sampled_from(["a", "b", None]),
    st.lists(st.sampled_from(["x", "x", "x", "y", None]), min_size=8, max_size=40),
)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def make_events_df(spark, states_by_key):
    return make_df(
        spark,
        EVENT_SCHEMA,
        [
            (key, at, state)
            for key, states in states_by_key.items()
            for at, state in enumerate(states)
        ],
    )


@few_examples
@given(stories=STATE_HISTORY_STRATEGY, width=st.integers(1, 9))
def test_consecutive_duplicates_are_collapsed_across_chunks(spark, stories, width):
    expected = Counter()
    for key, states in stories.items():
        for state, run in groupby(range(len(states)), key=states.__getitem__):
            times = list(run)
            expected[key, times[-1], state, times[0], len(times)] += 1
    runs_df = sequences.collapse_consecutive_duplicates(
        make_events_df(spark, stories), ["key"], ["at"], ["state"], f"at DIV {width}"
    )
    assert to_multiset(runs_df) == expected


@few_examples
@given(
    stories=STATE_HISTORY_STRATEGY, width=st.integers(1, 12), depth=st.integers(1, 4)
)
def test_lag_array_spans_chunk_boundaries(spark, stories, width, depth):
    actual = sequences.with_lag_array(
        make_events_df(spark, stories), ["key"], ["at"], "at", depth, f"at DIV {width}"
    ).collect()
    assert len(actual) == sum(map(len, stories.values()))
    assert all(
        row.previous
        == [at if at >= 0 else None for at in range(row.at - depth, row.at)]
        for row in actual
    )


def test_split_hot_keys_isolates_only_keys_above_threshold(spark):
    df = make_events_df(spark, {None: "x" * 5, "a": "x" * 2})
    regular_df, hot_df = sequences.split_hot_keys(df, ["key"], hot_rows=2)
    assert (to_multiset(regular_df, "key"), to_multiset(hot_df, "key")) == (
        {("a",): 2},
        {(None,): 5},
    )
    assert sequences.split_hot_keys(df, ["key"], hot_rows=5)[1] is None


def test_split_hot_keys_handles_many_hot_keys(spark):
    regular_df, hot_df = sequences.split_hot_keys(
        spark.range(6001).selectExpr("id DIV 3 AS key"), ["key"], hot_rows=2
    )
    assert (regular_df.count(), hot_df.count()) == (1, 6000)


def test_ties_share_global_rank_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([*"abbb", None]), rng.choice([1, 1, 1, 2, None]), str(n))
        for n in range(300)
    ]
    sort_keys = sorted(
        (key is None, key or "", at is not None, -(at or 0)) for key, at, _ in rows
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_rows = with_global_rank(
            make_df(spark, EVENT_SCHEMA, rows), {"key": ASC, "at": DESC}
        ).collect()
    assert [row.place for row in ranked_rows] == [
        sort_keys.index(sort_key) + 1 for sort_key in sort_keys
    ]
    assert [
        (row.key is None, row.key or "", row.at is not None, -(row.at or 0))
        for row in ranked_rows
    ] == sort_keys


def test_sample_depends_on_seed_and_content_only(spark):
    df = make_events_df(spark, {"a": "xy" * 30, None: [None] * 20})
    sample = to_multiset(sample_rows(df, 10, seed=1))
    assert sample.total() == 10 and sample <= to_multiset(df)
    assert (
        sample
        == to_multiset(sample_rows(df.repartition(7), 10, seed=1))
        != to_multiset(sample_rows(df, 10, seed=2))
    )


def test_sample_of_small_table_returns_all_rows_including_duplicates(spark):
    df = make_df(spark, EVENT_SCHEMA, [("a", None, None)] * 3 + [(None, None, "a")])
    assert to_multiset(sample_rows(df, 10)) == to_multiset(df)


def test_duplicates_are_sampled_at_same_rate_as_other_rows(spark):
    df = spark.range(30_000).selectExpr("IF(id < 10000, -1, id) AS id")
    duplicate_count = to_multiset(sample_rows(df, 600))[(-1,)]
    assert 160 <= duplicate_count <= 240


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    nodes_df = make_df(
        spark,
        {"node": "bigint"},
        [(node,) for edge in edges for node in edge] + [(6000,)],
    )
    components_df = connected_components(
        nodes_df, make_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    assert to_multiset(components_df, "smallest", "size") == {
        (0, 300): 300,
        (1000, 101): 101,
        (5000, 1): 1,
        (6000, 1): 1,
    }


def test_page_rank_converges_on_chains_cycles_and_stars(spark):
    successors = (
        {node: node + 1 for node in range(60)}
        | {60: 20}
        | dict.fromkeys(range(62, 400), 0)
    )
    edges_df = make_df(
        spark, {"source": "bigint", "target": "bigint"}, successors.items()
    ).selectExpr("*", "1D AS share")
    transition_matrix = np.array(
        [
            (
                np.eye(400)[successors[node]]
                if node in successors
                else np.full(400, 1 / 400)
            )
            for node in range(400)
        ]
    )
    exact_scores = np.linalg.solve(
        np.eye(400) - 0.85 * transition_matrix.T, np.full(400, 0.15 / 400)
    )
    scores = dict(page_rank(spark.range(400).toDF("node"), [edges_df]).collect())
    assert scores == pytest.approx(dict(enumerate(exact_scores)), rel=1e-3)


def test_null_safe_join_matches_null_keys_and_union_fills_missing_columns(spark):
    left_df = make_events_df(spark, {None: "x", "a": "x"}).drop("at")
    right_df = make_events_df(spark, {None: "x", "b": "x"}).drop("state")
    assert to_multiset(null_safe_join(left_df, right_df, ["key"], "full")) == Counter(
        [(None, "x", 0), ("a", "x", None), ("b", None, 0)]
    )
    assert to_multiset(union_by_name([left_df, right_df, right_df]), "state", "at") == {
        ("x", None): 2,
        (None, 0): 4,
    }


def test_run_concurrently_finishes_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize("hot_rows", [3, 1000])
def test_as_of_join_returns_latest_version_at_event_time_per_history(spark, hot_rows):
    rng = random.Random(1)
    key_time_pairs = [
        (key, at) for key in ("a", "b", None) for at in (None, *range(40))
    ]
    events = [
        (*key_time, "event")
        for key_time in [*rng.choices(key_time_pairs, k=200), ("unknown", 9)]
    ]
    histories = {
        name: [
            (*key_time, rng.choice(["x", None]))
            for key_time in rng.sample(key_time_pairs, count)
        ]
        for name, count in (("dense", 60), ("sparse", 5))
    }

    def get_latest_version(history, key, at):
        candidates = [
            row[1:]
            for row in history
            if None not in (key, at, row[1]) and row[0] == key and row[1] <= at
        ]
        return max(candidates, default=None)

    history_dfs = {
        name: make_df(spark, EVENT_SCHEMA, history)
        for name, history in histories.items()
    }
    joined_df = as_of_join(
        make_df(spark, EVENT_SCHEMA, events), history_dfs, ["key"], "at", "at", hot_rows
    )
    assert to_multiset(joined_df) == Counter(
        (
            *row,
            *(get_latest_version(history, *row[:2]) for history in histories.values()),
        )
        for row in events
    )


@pytest.mark.parametrize("words", [1, 16, 1 << 18])
def test_filter_by_group_is_exact_regardless_of_bloom_filter_saturation(spark, words):
    rng = random.Random(6)
    state_by_group = {
        (key, at): rng.choice(["yes", "no", None])
        for key in ("a", "", None)
        for at in (None, *range(200))
    }
    events = [(*group, state) for group in state_by_group for state in ("x", "x", None)]
    groups_df = make_df(
        spark,
        EVENT_SCHEMA,
        [(*group, state) for group, state in state_by_group.items()],
    )
    filtered_df = filter_by_group(
        make_df(spark, EVENT_SCHEMA, events),
        groups_df,
        ["key", "at"],
        "state = 'yes'",
        words,
    )
    assert to_multiset(filtered_df) == Counter(
        event for event in events if state_by_group[event[:2]] == "yes"
    )
