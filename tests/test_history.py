"""Tests for version history, merges and incremental standings."""

import random

import pytest

from tests.support import (
    assert_matches_crosscheck,
    to_multiset,
    make_df,
    input_read,
    make_match,
    get_physical_plan,
    make_player,
    settings,
    track_shuffle_reads,
    stop_before_commit,
)
from touchline import Dataset, Warehouse
from touchline.history import changes, jobs, merges
from touchline.history.running_standings import RunningStandings
from touchline.models import staging
from touchline.schemas import RAW_MATCHES, RAW_PLAYERS
from touchline.sources import key_order


@pytest.fixture
def by_ranges(monkeypatch):
    """Force pruning by the batch's key ranges, even for tables small enough for a full scan."""
    monkeypatch.setattr(key_order, "READ_WHOLE_BYTES", 0)


@pytest.mark.parametrize(
    "name, walk, table",
    [
        ("compact_match_history", changes.compact_matches, "raw_matches"),
        ("match_changes", changes.match_changes, "raw_matches"),
        ("team_versions", changes.team_versions, "raw_teams"),
        ("squad_changes", changes.squad_changes, "raw_players"),
    ],
)
def test_chunking_hot_keys_does_not_change_results(
    spark, awkward_dir, name, walk, table
):
    assert_matches_crosscheck(
        walk(Dataset(spark, awkward_dir).read(table), hot_rows=2), awkward_dir, name
    )


def test_compaction_preserves_staged_matches(spark, awkward_dir):
    compacted_df = changes.compact_matches(
        Dataset(spark, awkward_dir).read("raw_matches")
    )
    assert_matches_crosscheck(
        staging.MATCHES.apply(compacted_df), awkward_dir, "stg_matches"
    )


def test_match_merge_reports_counts_and_is_idempotent(spark, warehouse):
    target = merges.get_match_target(warehouse)
    existing_rows = [
        make_match(match_id, "1", "2", 1, 0, number=2)
        for match_id in ("newer", "older", None)
    ]
    merges.merge_matches(
        target,
        make_df(
            spark,
            RAW_MATCHES,
            [*existing_rows, make_match("other season", "1", "2", 1, 0, 2024)],
        ),
    )
    incoming_rows = [
        make_match("newer", "1", "2", number=3),
        make_match("older", "1", "2", 9),
        make_match(None, "1", "2", 2, number=2),
    ]
    batch_df = make_df(
        spark, RAW_MATCHES, [*incoming_rows, make_match("new", "1", "2", 4)] * 2
    )
    with stop_before_commit("current_matches_pieces"):
        merges.merge_matches(target, batch_df)
    assert merges.merge_matches(target, batch_df) == merges.Merged(
        inserted=1, updated=2
    )
    assert merges.merge_matches(target, batch_df) == merges.Merged(
        inserted=0, updated=0
    )
    scores = dict(
        warehouse.read("current_matches").select("match_id", "home_score").collect()
    )
    assert scores == {"newer": None, "older": 1, None: 2, "new": 4, "other season": 1}


def test_batch_is_compared_with_existing_matches_in_one_shuffle(spark, warehouse):
    target = merges.get_match_target(warehouse)
    merges.merge_matches(
        target,
        make_df(
            spark,
            RAW_MATCHES,
            [make_match(match_id, "a", "b", 1, number=2) for match_id in "xyz"],
        ),
    )
    incoming_rows = [
        make_match("x", "a", "b", 3, number=3),
        make_match("x", "a", "b", 4, number=3),
        make_match("y", "a", "b", 5, number=1),
    ]
    upserts_df = merges.get_newer_match_versions(
        make_df(spark, RAW_MATCHES, [*incoming_rows, make_match(None, "a", "b", 6)]),
        target.pieces,
    )
    assert get_physical_plan(upserts_df).count(
        "Exchange"
    ) == 1 and "Join" not in get_physical_plan(upserts_df)
    actual_df = upserts_df.selectExpr(
        "match_id", "home_score", "_replaced.home_score AS before"
    )
    assert to_multiset(actual_df) == {("x", 4, 1): 1, (None, 6, None): 1}


def test_squad_merge_replaces_only_with_strictly_newer_squads(spark, warehouse):
    target = merges.get_squad_target(warehouse)
    merges.merge_squads(
        target,
        make_df(
            spark,
            RAW_PLAYERS,
            [make_player("stored", team, number=2) for team in "abc"],
        ),
    )
    incoming_rows = [
        make_player("offered", team, number=load_number)
        for team, load_number in zip("abcdcc", (1, 2, 3, 1, 4, 4))
    ]
    batch_df = make_df(spark, RAW_PLAYERS, incoming_rows)
    with stop_before_commit("current_squads_pieces"):
        merges.merge_squads(target, batch_df)
    assert to_multiset(target.read(), "player_id") == {("stored",): 3}
    assert [merges.merge_squads(target, batch_df) for _ in range(2)] == [3, 0]
    assert to_multiset(target.read(), "team_id", "player_id") == {
        ("a", "stored"): 1,
        ("b", "stored"): 1,
        ("c", "offered"): 2,
        ("d", "offered"): 1,
    }


def test_squad_merge_does_not_shuffle_superseded_loads(spark, warehouse):
    reloads_df = make_df(
        spark,
        RAW_PLAYERS,
        [make_player("p", "a", number=load_number) for load_number in range(20)],
    )
    history_df = reloads_df.crossJoin(spark.range(2000).hint("broadcast")).drop("id")
    target = merges.get_squad_target(warehouse)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), track_shuffle_reads(spark) as stages:
        assert [merges.merge_squads(target, history_df) for _ in range(2)] == [2000, 0]
    assert sum(row_count for tasks in stages for row_count, _ in tasks) < 2 * 2000


def make_season_matches(ids_df, day):
    """Build one season of raw matches, with one league per 380 consecutive match ids."""
    column_exprs = {
        "match_id": "10000000 + id",
        "season_id": 2025,
        "competition_id": "id DIV 380",
    }
    column_exprs |= {
        "attendance": "hash(id) % 50000",
        "ground": "md5(string(id))",
        "loaded_at": f"'2026-01-{day}'",
    }
    cast_exprs = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in RAW_MATCHES.items()
    )
    return ids_df.selectExpr(*cast_exprs)


def test_merge_read_volume_scales_with_batch_size_not_season_size(spark, warehouse):
    target = merges.get_match_target(warehouse)
    merges.merge_matches(target, make_season_matches(spark.range(600_000), 1))
    table_bytes = target.pieces.size()
    league_ids_df = spark.range(380_000, 380_380)
    scattered_ids_df = spark.range(7, 600_000, 60_000)

    def measure_merge_reads(ids_df):
        # Disable vectored reads: they run in other threads, so Spark's input metrics miss them.
        with settings(
            spark, {"parquet.hadoop.vectored.io.enabled": "false"}
        ), input_read(spark) as input_metrics:
            merge_result = merges.merge_matches(target, make_season_matches(ids_df, 2))
        assert merge_result == merges.Merged(inserted=0, updated=ids_df.count())
        return input_metrics

    assert 0 < measure_merge_reads(league_ids_df)["bytes"] < table_bytes / 20
    assert measure_merge_reads(scattered_ids_df)["rows"] < 11 * int(
        key_order.SMALL_PAGE_OPTIONS["parquet.page.row.count.limit"]
    )
    assert target.pieces.read().count() == 600_390


@pytest.mark.parametrize(
    "job",
    [jobs.upsert_current_matches, jobs.merge_current_squads, jobs.refresh_standings],
)
def test_range_pruned_merges_preserve_malformed_and_null_keys(
    spark, awkward_dir, by_ranges, job
):
    assert_matches_crosscheck(job(spark, awkward_dir), awkward_dir, job.__name__)


def test_new_session_reads_merged_matches_without_rerunning_job(spark, warehouse):
    for load_number in (1, 2):
        batch_df = make_df(
            spark,
            RAW_MATCHES,
            [make_match("7", "a", "b", load_number, number=load_number)],
        )
        merges.merge_matches(merges.get_match_target(warehouse), batch_df)
    reopened = Warehouse(
        spark.newSession(), warehouse.root, f"again_{warehouse.prefix}"
    ).reopen()
    assert to_multiset(reopened.read("current_matches"), "match_id", "home_score") == {
        ("7", 2): 1
    }


def test_interrupted_refresh_publishes_changes_exactly_once(
    spark, warehouse, awkward_dir
):
    with stop_before_commit("team_records_pieces", after=1):
        jobs.refresh_standings(spark, awkward_dir, warehouse)
    assert_matches_crosscheck(
        jobs.refresh_standings(spark, awkward_dir, warehouse),
        awkward_dir,
        "refresh_standings",
    )
    assert_matches_crosscheck(
        warehouse.read("team_records", "marts"), awkward_dir, "stream_standings"
    )


def test_refresh_writes_only_teams_with_changed_results(spark, warehouse):
    standings = RunningStandings(warehouse, "records")
    standings.apply(
        make_df(
            spark,
            RAW_MATCHES,
            [make_match("1", "a", "b", 1, 0), make_match("2", "c", "d", 0, 0)],
        )
    )
    reloads = [
        make_match("1", "a", "b", number=2, status="Abandoned"),
        make_match("2", "c", "d", 0, 0, number=2),
    ]
    standings.apply(make_df(spark, RAW_MATCHES, reloads))
    delta_table = standings.records.pieces
    assert to_multiset(
        delta_table.read_batches(delta_table.batches()[-1:]), "team_id", "points"
    ) == {("a", -3): 1, ("b", 0): 1}
    assert to_multiset(standings.records.read(), "team_id", "points") == {
        ("c", 1): 1,
        ("d", 1): 1,
    }


def test_running_standings_are_unaffected_by_order_replays_and_compaction(
    spark, warehouse, awkward_dir
):
    raw_rows = [
        row.asDict()
        for row in Dataset(spark, awkward_dir).read("raw_matches").collect()
    ]
    random.Random(1).shuffle(raw_rows)
    standings = RunningStandings(warehouse, "records", compact_after=2)
    for batch_index in (0, 1, 0, 2):
        standings.apply(make_df(spark, RAW_MATCHES, raw_rows[batch_index::3]))
    assert_matches_crosscheck(standings.records.read(), awkward_dir, "stream_standings")
