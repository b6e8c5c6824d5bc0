"""Tests for staging models, key checks and the standings mart, using hand-computed expected values."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    to_multiset,
    make_df,
    load,
    make_match,
    make_player,
    run_crosscheck,
)
from touchline import Dataset
from touchline.models import jobs, staging, standings
from touchline.quality import keys
from touchline.schemas import RAW_MATCHES, RAW_PLAYERS, RAW_TABLES

TEAM_NAMES = {"1": "Alder", "2": "Birch", "3": "Cedar"}


def make_named_match(match_id, home, away, *args, **overrides):
    return make_match(
        match_id,
        home,
        away,
        *args,
        **{"home_team": TEAM_NAMES[home], "away_team": TEAM_NAMES[away], **overrides},
    )


MATCH_HISTORY = [
    make_named_match("1", "1", "2", 1, 1, 2021),
    make_named_match("1", "1", "2", 2, 1, 2021, 2),
    make_named_match("2", "2", "3", 0, 0, 2021),
    make_named_match("3", "3", "1", None, None, 2021, status="PreMatch"),
    make_named_match("3", "3", "1", 1, 3, 2021, 2),
    make_named_match("4", "2", "1", 5, 0, 2021),
    make_named_match("4", "2", "1", None, None, 2021, 2, status="PreMatch"),
    make_named_match("5", "1", "2", 1, 0, 2022),
    make_named_match("6", "2", "3", 2, 2, 2022),
    make_named_match("7", "1", "2", None, None, 2023),
    make_named_match("8", "2", "1", 1, 1, 2023),
    make_named_match("9", "1", "2", 1, 0, 2024),
    make_named_match("10", "1", "2", 0, 2, 2024, home_team="Alder FC"),
    make_named_match("11", "2", "1", 0, 0, 2024),
]


def test_sorted_mart_keeps_single_venue_teams_null_scores_and_name_variants(spark):
    mart_df = standings.fact_standings(
        staging.MATCHES.apply(make_df(spark, RAW_MATCHES, MATCH_HISTORY))
    )
    actual_df = standings.sort_standings(mart_df).selectExpr(
        "season_id",
        "team_name",
        "total_games",
        "total_home_points",
        "total_away_points",
        "total_win",
        "total_draw",
        "total_lose",
        "goal_scored",
        "goal_against",
        "goal_difference",
        "total_points",
        "loaded_at",
    )
    assert actual_df.collect() == [
        ("2021", "Alder", 2, 3, 3, 2, 0, 0, 5, 2, 3, 6, load(2)),
        ("2021", "Birch", 2, 1, 0, 0, 1, 1, 1, 2, -1, 1, load(1)),
        ("2021", "Cedar", 2, 0, 1, 0, 1, 1, 1, 3, -2, 1, load(2)),
        ("2022", "Alder", None, 3, *[None] * 8, load(1)),
        ("2022", "Birch", 2, 1, 0, 0, 1, 1, 2, 3, -1, 1, load(1)),
        ("2023", "Birch", 2, 1, 3, 1, 1, 0, None, None, None, 4, load(1)),
        ("2023", "Alder", 2, 0, 1, 0, 1, 1, None, None, None, 1, load(1)),
        ("2024", "Birch", 3, 1, 3, 1, 1, 1, 2, 1, 1, 4, load(1)),
        ("2024", "Alder", 2, 3, 1, 1, 1, 0, 1, 0, 1, 4, load(1)),
        ("2024", "Alder FC", 2, 0, 1, 0, 1, 1, 0, 2, -2, 1, load(1)),
        (None, None, None, None, 1, *[None] * 8),
    ]
    assert to_multiset(mart_df, "season_id IS NULL", "created_at IS NULL") == {
        (False, False): 10,
        (True, True): 1,
    }


def test_match_with_null_id_counts_toward_points_but_not_games(spark):
    staged_df = staging.MATCHES.apply(
        make_df(spark, RAW_MATCHES, [make_match(None, "1", "2", 1, 0)])
    )
    assert to_multiset(
        standings.venue_records(standings.match_points(staged_df), "home"),
        "games",
        "points",
    ) == {(0, 3): 1}


def test_staging_keeps_latest_full_snapshot_of_each_squad(spark):
    raw_rows = [
        make_player("10", "1"),
        make_player("11", "1"),
        make_player("10", "2"),
        *[make_player("12", "1", number=2)] * 2,
    ]
    staged_df = staging.SQUADS.apply(make_df(spark, RAW_PLAYERS, raw_rows))
    assert to_multiset(staged_df, "team_id", "player_id") == {
        ("1", "12"): 2,
        ("2", "10"): 1,
    }


def test_null_loaded_at_is_treated_as_latest(spark):
    matches_df = make_df(
        spark,
        RAW_MATCHES,
        [make_match("1", "1", "2", 1), make_match("1", "1", "2", 0, loaded_at=None)],
    )
    players_df = make_df(
        spark,
        RAW_PLAYERS,
        [make_player("11", "1"), make_player("10", "1", loaded_at=None)],
    )
    assert to_multiset(staging.MATCHES.apply(matches_df), "home_score_final") == {
        (0,): 1
    }
    assert to_multiset(staging.SQUADS.apply(players_df), "player_id") == {("10",): 1}


def test_strict_mode_raises_only_for_rows_kept_after_deduplication(spark):
    versions = [
        make_player("10", "1", birth_date="unknown"),
        make_player("10", "1", number=2, birth_date="2000-01-31"),
    ]
    assert (
        len(
            staging.SQUADS.apply(
                make_df(spark, RAW_PLAYERS, versions), strict=True
            ).collect()
        )
        == 1
    )
    with pytest.raises(Exception, match="unreadable birth_date: unknown"):
        staging.SQUADS.apply(
            make_df(spark, RAW_PLAYERS, versions[:1]), strict=True
        ).collect()


def test_strict_view_raises_on_unparseable_values(spark, awkward_dir):
    with pytest.raises(Exception, match="unreadable"):
        jobs.stg_matches(spark, awkward_dir, strict=True).collect()


@pytest.mark.parametrize("model", staging.MODELS, ids=lambda model: model.name)
def test_view_matches_dataframe_output(spark, awkward_dir, model):
    staged_df = model.apply(
        Dataset(spark, awkward_dir).read(model.raw_table).repartition(3)
    )
    view_df = getattr(jobs, model.name)(spark, awkward_dir)
    assert staged_df.dtypes == view_df.dtypes
    assert to_multiset(staged_df.drop("created_at")) == to_multiset(
        view_df.drop("created_at")
    )
    assert len(to_multiset(view_df, "created_at")) == 1


def test_view_picks_up_new_files(spark, warehouse, tmp_path):
    table_dir = tmp_path / "raw_matches.parquet"
    table_dir.mkdir()
    pq.write_table(
        make_arrow_table(RAW_MATCHES, [make_match("1", "1", "2", 1, 0)]),
        table_dir / "1.parquet",
    )
    jobs.stg_matches(spark, str(tmp_path), warehouse)
    for load_number in (2, 3):
        corrected_row = make_match("1", "1", "2", load_number, 0, number=load_number)
        pq.write_table(
            make_arrow_table(RAW_MATCHES, [corrected_row]),
            table_dir / f"{load_number}.parquet",
        )
        assert to_multiset(
            warehouse.read("stg_matches", "staging"), "home_score_final"
        ) == {(load_number,): 1}


def test_ranked_mart_is_sorted_by_rank(spark, awkward_dir):
    ranks = [row.place for row in jobs.standings_order(spark, awkward_dir).collect()]
    assert ranks == sorted(
        row["place"] for row in run_crosscheck(awkward_dir, "standings_order")
    )


def test_runs_all_key_checks_and_reports_overall_status(spark, warehouse):
    raw_rows = {
        "raw_teams": [],
        "raw_players": [
            make_player(None, "1"),
            make_player(None, "1"),
            make_player("5", "213", 2020),
            make_player("520", "3", 2021),
        ],
        "raw_matches": [
            make_match("1", "1", "2", season=2021),
            make_match("1", "1", "2", season=2022),
            make_match("", "1", "2"),
        ],
    }
    staged_dfs = {
        model.name: model.apply(
            make_df(spark, RAW_TABLES[model.raw_table], raw_rows[model.raw_table])
        )
        for model in staging.MODELS
    }
    assert not keys.run_checks(warehouse, staged_dfs).passed
    assert set(
        to_multiset(
            warehouse.read("key_checks", "audit"), "model", "check_name", "failures"
        )
    ) == {
        ("stg_teams", "unique", 0),
        ("stg_teams", "not_null", 0),
        ("stg_team_squad", "unique", 1),
        ("stg_team_squad", "not_null", 2),
        ("stg_matches", "unique", 1),
        ("stg_matches", "not_null", 0),
    }
