"""Tests for ingest, backfill and transform: stored output and recovery after a failure."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_matches_crosscheck,
    to_multiset,
    make_df,
    load,
    make_match,
    make_response,
    run_crosscheck,
    stop_before_commit,
    write_data_dir,
)
from touchline import Dataset
from touchline.plans import backfill, ingest, jobs
from touchline.quality import jobs as quality
from touchline.quality.keys import ChecksFailedError
from touchline.schemas import RAW_MATCHES, RAW_TABLES, RESPONSES

EXTRACT_JOBS = {
    "raw_teams": "extract_teams",
    "raw_players": "extract_squads",
    "raw_matches": "extract_matches",
}


def test_restart_at_any_stage_does_not_lose_or_duplicate_rows(
    spark, warehouse, awkward_dir
):
    for table, after in [("raw_players", 1), ("fact_standings", 0)]:
        with stop_before_commit(table, after):
            jobs.feed_to_standings(spark, awkward_dir, warehouse)
    assert_matches_crosscheck(
        jobs.feed_to_standings(spark, awkward_dir, warehouse),
        awkward_dir,
        "feed_to_standings",
    )

    for name, history_df in Dataset(spark, awkward_dir).raw_tables().items():
        extracted = Counter(
            tuple(row.values())
            for row in run_crosscheck(awkward_dir, EXTRACT_JOBS[name])
        )
        assert (
            to_multiset(warehouse.read(name, "raw"), *RAW_TABLES[name])
            == to_multiset(history_df) + extracted
        )
    assert warehouse.read("failed_responses", "quarantine").count() == len(
        run_crosscheck(awkward_dir, "failed_requests")
    )
    assert warehouse.read("discarded_runs", "quarantine").count() == len(
        run_crosscheck(awkward_dir, "discarded_runs")
    )
    assert warehouse.read("key_checks", "audit").count() == 6


def test_ingest_loads_only_new_responses(spark, warehouse):
    pages = [
        make_response("matches", {"data": [{"matchId": "1"}] * 2}, matchweek=week)
        for week in (1, 2)
    ]
    for label, page_count, rows_added in [
        ("feed_1", 1, 2),
        ("feed_2", 2, 2),
        ("feed_3", 2, 0),
    ]:
        written = ingest.ingest(
            warehouse,
            make_df(spark, RESPONSES, pages[:page_count]),
            ["raw_matches"],
            label,
        )
        assert written["raw_matches"].rows == rows_added
        growth_df = ingest.summarize_table_growth(warehouse, label, ["raw_matches"])
        assert to_multiset(growth_df, "rows_added", "rows_after") == {
            (rows_added, 2 * page_count): 1
        }


def test_resumed_ingest_reports_full_counts_and_rerun_is_idempotent(
    spark, warehouse, awkward_dir
):
    with stop_before_commit("raw_players", after=1):
        jobs.ingest_feed(spark, awkward_dir, warehouse)
    assert_matches_crosscheck(
        jobs.ingest_feed(spark, awkward_dir, warehouse), awkward_dir, "ingest_feed"
    )
    assert to_multiset(
        jobs.ingest_feed(spark, awkward_dir, warehouse), "rows_added", "rows_after"
    ) == Counter(
        (0, row["rows_after"]) for row in run_crosscheck(awkward_dir, "ingest_feed")
    )


def test_new_raw_history_propagates_to_mart(spark, warehouse, tmp_path):
    history = [
        make_match("1", "a", "b", 1, 0),
        make_match("2", "b", "a", 1, 0),
        make_match("3", "a", "b", 2, 2),
    ]
    for games in (2, 3):
        mart_df = jobs.feed_to_standings(
            spark,
            write_data_dir(tmp_path / "data", raw_matches=history[:games]),
            warehouse,
        )
        assert (
            to_multiset(mart_df, "total_games") == {(games,): 2}
            and warehouse.raw("raw_matches").read().count() == games
        )


def test_import_loads_new_rows_from_new_and_rewritten_files_preserving_duplicates(
    spark, warehouse, tmp_path
):
    (tmp_path / "loads").mkdir()
    for filename, match_ids in [
        ("first", "112"),
        ("second", "13"),
        ("second", "13"),
        ("first", "11214"),
        ("third", "1"),
    ]:
        pq.write_table(
            make_arrow_table(
                RAW_MATCHES, [make_match(match_id, "a", "b") for match_id in match_ids]
            ),
            tmp_path / "loads" / filename,
        )
        source_df = spark.read.parquet(str(tmp_path / "loads"))
        ingest.import_raw(warehouse, {"raw_matches": source_df})
        assert to_multiset(warehouse.raw("raw_matches").read()) == to_multiset(
            source_df
        )


def test_quarantine_preserves_response_body(spark, warehouse):
    # The malformed response is synthetic.
    table = ingest.quarantine_failures(
        warehouse, make_df(spark, RESPONSES, [make_response("teams", "<html>")] * 2)
    )
    assert to_multiset(table.read(), "reason", "body") == {("bad_json", "<html>"): 1}


def test_backfill_resumes_from_incomplete_seasons(spark, warehouse, awkward_dir):
    responses_df = Dataset(spark, awkward_dir).responses()
    with stop_before_commit("raw_matches", after=1):
        backfill.backfill(warehouse, responses_df, 2021, 2025, seasons_per_step=4)
    assert backfill.get_completed_seasons(warehouse) == {2021, 2022, 2023, 2024}
    assert backfill.backfill(warehouse, responses_df, 2021, 2025) == [2025]
    assert backfill.backfill(warehouse, responses_df, 2021, 2025) == []
    assert_matches_crosscheck(
        backfill.summarize_seasons(warehouse, 2021, 2025),
        awkward_dir,
        "backfill_seasons",
    )


def test_backfill_validates_runs_over_exactly_the_requested_season_range(
    spark, warehouse
):
    page = {"data": [{"id": "1"}]}
    response_specs = [(1, 2021, 200), (1, 2022, 500), (2, 2021, 200), (2, 2023, 500)]
    responses_df = make_df(
        spark,
        RESPONSES,
        [make_response("teams", page, *spec) for spec in response_specs],
    )
    backfill.backfill(warehouse, responses_df, 2021, 2022, seasons_per_step=1)
    assert to_multiset(warehouse.raw("raw_teams").read(), "loaded_at", "season_id") == {
        (load(2), 2021): 1
    }


def test_backfill_with_reversed_range_loads_nothing(spark, warehouse, awkward_dir):
    assert (
        jobs.backfill_seasons(
            spark, awkward_dir, warehouse, first=2025, last=2021
        ).collect()
        == []
    )
    assert not warehouse.raw("raw_matches").exists()


def test_views_reflect_appends_and_mart_is_stale_until_rebuilt(
    spark, warehouse, awkward_dir
):
    initial = run_crosscheck(awkward_dir, "early_warehouse_inventory")
    final = run_crosscheck(awkward_dir, "warehouse_inventory")
    after_append = [row for row in initial if row["layer"] == "marts"] + [
        row for row in final if row["layer"] != "marts"
    ]
    phases = {"built": initial, "appended": after_append, "rebuilt": final}
    with stop_before_commit("build_phases", after=1):
        jobs.build_warehouse(spark, awkward_dir, warehouse)
    for _ in range(2):
        assert to_multiset(
            jobs.build_warehouse(spark, awkward_dir, warehouse)
        ) == Counter(
            (phase, *row.values())
            for phase, relations in phases.items()
            for row in relations
        )
    assert_matches_crosscheck(
        warehouse.read("fact_standings", "marts"), awkward_dir, "fact_standings"
    )


def test_every_match_is_either_accepted_or_quarantined(spark, warehouse, awkward_dir):
    violations_df = quality.validate_matches(spark, awkward_dir, warehouse)
    accepted_df = warehouse.read("accepted_matches")
    rejected_df = warehouse.read("rejected_matches", "quarantine")
    assert to_multiset(accepted_df, *RAW_MATCHES) + to_multiset(
        rejected_df, *RAW_MATCHES
    ) == to_multiset(Dataset(spark, awkward_dir).matches())
    assert (
        to_multiset(rejected_df, "match_id", "season_id").keys()
        == to_multiset(violations_df, "match_id", "season_id").keys()
    )


def test_required_checks_raise_after_report_is_saved(spark, warehouse, awkward_dir):
    with pytest.raises(ChecksFailedError, match="stg_matches not_null"):
        quality.build_quality_report(spark, awkward_dir, warehouse, must_pass=True)
    assert warehouse.read("key_checks", "audit").count() == 6


def test_cast_failures_are_quarantined_with_all_columns(spark, warehouse, awkward_dir):
    quality.quarantine_cast_failures(spark, awkward_dir, warehouse)
    quarantined = to_multiset(
        warehouse.read("unreadable_raw_players", "quarantine"),
        *RAW_TABLES["raw_players"]
    )
    assert quarantined and quarantined <= to_multiset(
        Dataset(spark, awkward_dir).squads()
    )
