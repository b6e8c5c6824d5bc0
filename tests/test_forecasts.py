"""Tests for forecast models: holdout accuracy, data leakage, determinism and edge cases."""

import math
from collections import Counter
from itertools import permutations, product
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    make_df,
    make_match,
    track_shuffle_reads,
    run_crosscheck,
    write_data_dir,
)
from touchline import Dataset
from touchline.analytics.players import POSITIONS
from touchline.forecasts import crowds, jobs, matches, odds, points, positions, styles
from touchline.schemas import RAW_MATCHES

LATEST_SEASON = 2025


def split(rows):
    return [row for row in rows if row["season_id"] < LATEST_SEASON], [
        row for row in rows if row["season_id"] == LATEST_SEASON
    ]


def outcome(result):
    return 1 - int(np.sign(result["home_score"] - result["away_score"]))


def assert_reported_errors(warehouse, error, baseline):
    report = warehouse.read("forecast_errors", "audit").first()
    assert (report.error, report.baseline_error) == pytest.approx(
        (error, baseline), rel=1e-3
    )


def test_outcome_model_beats_class_frequency_baseline(spark, warehouse, medium_dir):
    train_rows, test_rows = split(run_crosscheck(medium_dir, "results"))
    probabilities = {
        row.match_id: row[-3:]
        for row in jobs.match_outcome_model(spark, medium_dir, warehouse).collect()
    }
    outcome_counts = Counter(map(outcome, train_rows))
    error = mean(
        -math.log(probabilities[row["match_id"]][outcome(row)]) for row in test_rows
    )
    baseline = mean(
        -math.log(outcome_counts[outcome(row)] / len(train_rows)) for row in test_rows
    )
    assert error < 0.97 * baseline
    assert_reported_errors(warehouse, error, baseline)


def test_expected_goals_model_beats_mean_baseline(spark, warehouse, medium_dir):
    train_rows, test_rows = split(run_crosscheck(medium_dir, "results"))
    predictions = {
        row.match_id: row[-2:]
        for row in jobs.expected_goals_model(spark, medium_dir, warehouse).collect()
    }
    train_scores, test_scores = (
        np.array([(row["home_score"], row["away_score"]) for row in rows])
        for rows in (train_rows, test_rows)
    )
    error = np.mean(
        (test_scores - [predictions[row["match_id"]] for row in test_rows]) ** 2
    )
    baseline = np.mean((test_scores - train_scores.mean(axis=0)) ** 2)
    assert error < 0.95 * baseline
    assert_reported_errors(warehouse, error, baseline)


def test_attendance_model_beats_median_baseline(spark, warehouse, medium_dir):
    finished_matches = [
        row
        for row in run_crosscheck(medium_dir, "current_matches")
        if row["status"] == "FullTime"
    ]
    train_rows, test_rows = split(
        [row for row in finished_matches if (row["attendance"] or 0) > 0]
    )
    predictions = {
        row.match_id: row[-1]
        for row in jobs.attendance_model(spark, medium_dir, warehouse).collect()
    }
    train_median = median(row["attendance"] for row in train_rows)
    error = mean(
        abs(row["attendance"] - predictions[row["match_id"]]) for row in test_rows
    )
    baseline = mean(abs(row["attendance"] - train_median) for row in test_rows)
    assert error < 0.3 * baseline
    assert_reported_errors(warehouse, error, baseline)


def get_season_split_stats(data_dir):
    """Return (early games, early points, later games, total points) per team for the two latest seasons."""
    team_results = [
        row
        for row in run_crosscheck(data_dir, "result_sides")
        if row["matchweek"] is not None
    ]
    last_week, team_stats = Counter(), {}
    for row in team_results:
        league_key = row["competition_id"], row["season_id"]
        last_week[league_key] = max(last_week[league_key], row["matchweek"])
    for row in team_results:
        key = row["competition_id"], row["season_id"], row["team_id"]
        is_early = row["matchweek"] <= last_week[key[:2]] / 2
        team_stats[key] = team_stats.get(key, 0) + np.array(
            [is_early, is_early * row["earned"], not is_early, row["earned"]]
        )
    return {
        key: tuple(stats)
        for key, stats in team_stats.items()
        if key[1] >= LATEST_SEASON - 1 and stats[0]
    }


def test_projected_points_beat_linear_extrapolation_baseline(
    spark, warehouse, medium_dir
):
    actuals = get_season_split_stats(medium_dir)
    rows = jobs.projected_points(spark, medium_dir, warehouse).collect()
    error = mean(abs(row.projected_points - actuals[row[:3]][3]) for row in rows)
    baseline = mean(
        abs(early_points / early_games * (early_games + later_games) - total_points)
        for early_games, early_points, later_games, total_points in actuals.values()
    )
    assert error < 0.95 * baseline
    assert_reported_errors(warehouse, error, baseline)


def test_position_model_beats_majority_class_baseline(spark, warehouse, medium_dir):
    train_rows, _ = split(
        [
            row
            for row in run_crosscheck(medium_dir, "current_squads")
            if row["position"] in POSITIONS
        ]
    )
    ((majority_class, _),) = Counter(row["position"] for row in train_rows).most_common(
        1
    )
    predictions = jobs.fill_player_positions(spark, medium_dir, warehouse).collect()
    rows = [row for row in predictions if row.position in POSITIONS]
    error = mean(row.predicted_position != row.position for row in rows)
    baseline = mean(majority_class != row.position for row in rows)
    assert error < baseline - 0.3
    assert_reported_errors(warehouse, error, baseline)


def test_style_clusters_are_compact_and_deterministic(spark, warehouse, medium_dir):
    clustered_df = jobs.team_style_clusters(spark, medium_dir, warehouse)
    rows = np.array([row[2:] for row in clustered_df.collect()])
    features = (rows[:, :3] - rows[:, :3].mean(axis=0)) / rows[:, :3].std(axis=0)
    labels = rows[:, 3].astype(int)
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.97
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()
    profiles_df = warehouse.read("team_style_profiles", "marts")
    assert dict(profiles_df.select("cluster", "team_seasons").collect()) == Counter(
        labels
    )
    assert to_multiset(
        styles.cluster_team_styles(Dataset(spark, medium_dir).results().repartition(5))
    ) == to_multiset(clustered_df)


@pytest.mark.parametrize("model", [matches.outcome_chances, matches.expected_goals])
def test_match_models_handle_edge_cases_without_data_leakage(spark, awkward_dir, model):
    matches_df = Dataset(spark, awkward_dir).matches()
    future_condition = f"season_id = {LATEST_SEASON} AND coalesce(matchweek >= 3, true)"
    perturbed_df = matches_df.selectExpr(
        "* EXCEPT (home_score)", f"IF({future_condition}, 9, home_score) AS home_score"
    ).repartition(3)
    original, perturbed = (
        {
            row.match_id: row[4:]
            for row in model(df).drop("_error", "_baseline_error").collect()
        }
        for df in (matches_df, perturbed_df)
    )
    fixtures = matches_df.filter(
        f"season_id = {LATEST_SEASON} AND home_team_id <> away_team_id"
    ).collect()
    assert original.keys() == {row.match_id for row in fixtures}
    assert all(0 < value < 20 for values in original.values() for value in values)
    assert all(
        sum(values) == pytest.approx(1)
        for values in original.values()
        if len(values) == 3
    )
    assert all(
        original[row.match_id] == perturbed[row.match_id]
        for row in fixtures
        if (row.matchweek or 0) <= 3
    )
    assert original != perturbed


@pytest.mark.parametrize("score", [500, 10**15])
def test_predictions_are_finite_and_deterministic_with_outlier_scores(
    spark, small_dir, score
):
    is_outlier = "pmod(xxhash64(match_id), 97) = 0"
    results_df = (
        Dataset(spark, small_dir)
        .results()
        .withColumn("home_score", F.expr(f"IF({is_outlier}, {score}, home_score)"))
    )
    for model, num_outputs in (
        (matches.outcome_chances, 3),
        (matches.expected_goals, 2),
        (points.projected_points, 1),
    ):
        first_run, second_run = (
            to_multiset(model(df).drop("_error", "_baseline_error"))
            for df in (results_df, results_df.repartition(3))
        )
        assert first_run and first_run == second_run
        assert all(
            0 < value < (1 if num_outputs == 3 else math.inf) or num_outputs == 1
            for row in first_run
            for value in row[-num_outputs:]
        )
        assert all(math.isfinite(row[-1]) for row in first_run)


def test_attendance_model_handles_edge_cases_without_data_leakage(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    attendance_expr = f"IF(season_id = {LATEST_SEASON}, 5, attendance) AS attendance"
    perturbed_df = dataset.matches().selectExpr(
        "* EXCEPT (attendance)", attendance_expr
    )
    original, perturbed = (
        to_multiset(
            crowds.predict_attendance(df, dataset.teams()),
            "match_id",
            "predicted_attendance",
        )
        for df in (dataset.matches(), perturbed_df)
    )
    assert (
        original == perturbed
        and original.total()
        == dataset.matches().filter(f"season_id = {LATEST_SEASON}").count()
    )
    assert all(0 <= attendance < math.inf for _, attendance in original)


def test_projection_is_bounded_by_remaining_points(spark, awkward_dir):
    rows = points.projected_points(Dataset(spark, awkward_dir).results()).collect()
    assert {row[:3]: row[3:6] for row in rows} == {
        key: stats[:3] for key, stats in get_season_split_stats(awkward_dir).items()
    }
    assert all(
        0 <= row.projected_points - row.early_points <= 3 * row.later_games
        for row in rows
    )


def test_position_is_predicted_for_every_edge_case_player(spark, awkward_dir):
    squads_df = Dataset(spark, awkward_dir).squads()
    predictions_df = positions.predict_positions(squads_df)
    passthrough_cols = ("team_id", "player_id", "position")
    assert to_multiset(predictions_df, *passthrough_cols) == to_multiset(
        squads_df.filter(f"season_id = {LATEST_SEASON}"), *passthrough_cols
    )
    assert {
        position for (position,) in to_multiset(predictions_df, "predicted_position")
    } <= POSITIONS.keys()


def test_identical_teams_form_one_cluster(spark):
    draws_df = spark.range(5).selectExpr(
        "2025L AS season_id",
        "'a' AS home_team_id",
        "'b' AS away_team_id",
        "1L AS home_score",
        "1L AS away_score",
    )
    assert to_multiset(
        styles.cluster_team_styles(draws_df),
        "scored",
        "conceded",
        "draw_share",
        "cluster",
    ) == {(1.0, 1.0, 1.0, 0): 2}


def test_season_odds_match_exact_enumeration(spark, tmp_path):
    played_matches = [
        ("a", "b", 2, 0),
        ("a", "c", 1, 0),
        ("b", "c", 1, 1),
        ("d", "a", 0, 1),
        ("b", "d", 3, 0),
    ]
    standings = {
        "a": (9, 4, 4),
        "b": (4, 1, 4),
        "c": (1, -1, 1),
        "d": (0, -4, 0),
        "e": (0, 0, 0),
    }
    fixture_weights = {
        ("b", "a"): (2, 2, 2),
        ("b", "c"): (3, 3, 1),
        ("c", "d"): (2, 1, 1),
        ("e", "c"): (2, 2, 1),
    }
    rows = [
        make_match(f"played {i}", *result) for i, result in enumerate(played_matches)
    ]
    rows += [
        make_match(home + away, home, away, status="PreMatch")
        for home, away in fixture_weights
    ]
    rows.append(make_match("elsewhere", "a", "b", 0, 9, competition_id=9))

    expected = {team: np.zeros(3) for team in standings}
    for outcomes in product(range(3), repeat=len(fixture_weights)):
        final_standings = {team: list(record) for team, record in standings.items()}
        probability = 1
        for ((home, away), weights), outcome_index in zip(
            fixture_weights.items(), outcomes
        ):
            final_standings[home][0] += (3, 1, 0)[outcome_index]
            final_standings[away][0] += (0, 1, 3)[outcome_index]
            probability *= weights[outcome_index] / sum(weights)
        for team, weights in final_standings.items():
            expected[team] += probability * np.array(
                [
                    weights[0],
                    weights == max(final_standings.values()),
                    weights == min(final_standings.values()),
                ]
            )

    actual = jobs.season_odds(
        spark, write_data_dir(tmp_path, raw_matches=rows)
    ).collect()
    assert sorted(row[2:5] for row in actual) == [
        ("a", 9, 1),
        ("b", 4, 2),
        ("c", 1, 3),
        ("d", 0, 1),
        ("e", 0, 1),
    ]
    for row in actual:
        assert row.expected_points == pytest.approx(expected[row.team_id][0])
        for estimate, exact in zip(
            (row.p_top, row.p_bottom), expected[row.team_id][1:]
        ):
            assert estimate == pytest.approx(exact, abs=0.02 if exact else 0)


def make_half_played_leagues(spark, *sizes):
    """Build one league per size, where each pair of teams has one finished match and one unplayed return match."""
    rows = [
        make_match(
            f"{league} {home} {away}",
            str(home),
            str(away),
            home % 3,
            away % 2,
            competition_id=league,
        )
        | {"status": "FullTime" if home < away else "PreMatch"}
        for league, size in enumerate(sizes)
        for home, away in permutations(range(size), 2)
    ]
    return make_df(spark, RAW_MATCHES, rows)


def test_shuffle_size_does_not_grow_with_trials_for_typical_leagues(spark):
    def measure_shuffle_bytes(trials):
        with track_shuffle_reads(spark) as stages:
            assert (
                len(
                    odds.simulate_season_odds(
                        make_half_played_leagues(spark, 4, 6, 8), trials
                    ).collect()
                )
                == 18
            )
        return sum(size for tasks in stages for _, size in tasks)

    assert measure_shuffle_bytes(odds.DEFAULT_TRIALS) < 1.2 * measure_shuffle_bytes(40)


def test_odds_are_unchanged_when_league_exceeds_task_limit(spark):
    fixtures_df = make_half_played_leagues(spark, 3, 7)
    columns = ("competition_id", "team_id", "p_top", "p_bottom")
    assert to_multiset(
        odds.simulate_season_odds(fixtures_df, task_entries=20), *columns
    ) == to_multiset(odds.simulate_season_odds(fixtures_df), *columns)
