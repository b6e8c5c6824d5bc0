"""Test distinct-count sketches and approximate quantiles against exact values."""

import pytest

from tests.support import to_multiset, run_crosscheck
from touchline.analytics import estimates, jobs


def test_sketches_merge_and_ignore_duplicates_and_row_order(spark):
    players_df = spark.range(200_000).selectExpr(
        "string(id) AS player_id", "id % 2 AS season_id", "'A' AS nationality"
    )
    baseline = to_multiset(
        estimates.estimate_distinct_players(
            estimates.build_player_sketches(players_df)
        ),
        "level",
        "season_id",
        "players",
    )
    assert all(
        count == pytest.approx(200_000 if season is None else 100_000, rel=0.04)
        for _, season, count in baseline
    )

    overlapping_sketches_df = estimates.build_player_sketches(
        players_df.repartition(3)
    ).union(estimates.build_player_sketches(players_df.limit(50_000)))
    assert (
        to_multiset(
            estimates.estimate_distinct_players(overlapping_sketches_df),
            "level",
            "season_id",
            "players",
        )
        == baseline
    )
    assert overlapping_sketches_df.selectExpr("max(length(sketch))").first()[0] < 66_000


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    games = [
        row
        for row in run_crosscheck(data_dir, "current_matches")
        if row["status"] == "FullTime"
    ]
    games = [row for row in games if (row["attendance"] or 0) > 0]
    quantile_rows = jobs.approx_attendance_quantiles(spark, data_dir).collect()
    assert {row.season_id for row in quantile_rows} == {
        None,
        *(game["season_id"] for game in games),
    }
    for row in quantile_rows:
        attendances = [
            game["attendance"]
            for game in games
            if row.season_id in (None, game["season_id"])
        ]
        assert row.games == len(attendances)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), row[2:]):
            assert value in attendances
            assert sum(attendance < value for attendance in attendances) <= (
                probability + 0.005
            ) * len(attendances)
            assert sum(attendance <= value for attendance in attendances) >= (
                probability - 0.005
            ) * len(attendances)
