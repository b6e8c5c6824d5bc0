"""Compare the single-task and join-based rating computations with brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest

from tests.support import make_match, run_crosscheck, write_data_dir
from touchline import Dataset
from touchline.ratings.elo import compute_elo_ratings
from touchline.ratings.margins import compute_margin_ratings
from touchline.ratings.packing import MAX_ROWS_PER_TASK

CASES = [
    ("medium_dir", MAX_ROWS_PER_TASK),
    ("awkward_dir", MAX_ROWS_PER_TASK),
    ("lopsided_dir", 4),
]


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write a skewed dataset: one league that exceeds a four-row task limit and one that fits."""
    rng = random.Random(4)
    rows = [
        make_match(
            f"{season}-{n}",
            *rng.sample("abcd", 2),
            rng.randint(0, 3),
            1,
            season,
            matchweek=n % 2,
        )
        for season in (2024, 2025)
        for n in range(8)
    ]
    rows.append(make_match("small", "y", "z", 2, 0, competition_id=9))
    return write_data_dir(tmp_path_factory.mktemp("lopsided"), raw_matches=rows)


@pytest.mark.parametrize("folder, task_rows", CASES)
def test_elo_ratings_match_sequential_matchweek_updates(
    spark, request, folder, task_rows
):
    data_dir = request.getfixturevalue(folder)
    matchweek_key = itemgetter("season_id", "matchweek")
    results = sorted(
        (
            row
            for row in run_crosscheck(data_dir, "results")
            if row["matchweek"] is not None
        ),
        key=matchweek_key,
    )
    ratings, games, expected = {}, Counter(), {}
    for (season, _), matchweek_results in groupby(results, matchweek_key):
        prior_ratings = dict(ratings)
        for result in matchweek_results:
            home = result["home_team_id"]
            away = result["away_team_id"]
            expected_score = 1 / (
                1
                + 10
                ** (
                    (prior_ratings.get(away, 1500) - prior_ratings.get(home, 1500))
                    / 400
                )
            )
            home_delta = 20 * (
                (np.sign(result["home_score"] - result["away_score"]) + 1) / 2
                - expected_score
            )
            for team, delta in ((home, home_delta), (away, -home_delta)):
                ratings[team] = ratings.get(team, 1500) + delta
                games[season, team] += 1
                expected[season, team] = (
                    games[season, team],
                    pytest.approx(ratings[team], abs=1e-8),
                )
    actual = compute_elo_ratings(
        Dataset(spark, data_dir).results(), task_rows
    ).collect()
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[2:] for row in actual} == expected
    )


@pytest.mark.parametrize("folder, task_rows", CASES)
def test_margin_ratings_match_ridge_regression_solution(
    spark, request, folder, task_rows
):
    data_dir = request.getfixturevalue(folder)
    results_by_league = defaultdict(list)
    expected = {}
    for result in run_crosscheck(data_dir, "results"):
        results_by_league[result["competition_id"], result["season_id"]].append(result)
    for league, results in results_by_league.items():
        teams = sorted(
            {
                result[side]
                for result in results
                for side in ("home_team_id", "away_team_id")
            }
        )
        design = np.array(
            [
                [(t == r["home_team_id"]) - (t == r["away_team_id"]) for t in teams]
                for r in results
            ]
        )
        margins = [result["home_score"] - result["away_score"] for result in results]
        ratings = np.linalg.solve(
            design.T @ design + np.eye(len(teams)), design.T @ margins
        )
        for team, rating, played_mask in zip(teams, ratings, design.T != 0):
            avg_opponent_rating = (
                np.abs(design[played_mask]) @ ratings - rating
            ).mean()
            expected[(*league, team)] = pytest.approx(
                (played_mask.sum(), rating, avg_opponent_rating), abs=1e-6
            )
    actual = compute_margin_ratings(
        Dataset(spark, data_dir).results(), task_rows
    ).collect()
    assert (
        len(actual) == len(expected)
        and {row[:3]: row[3:] for row in actual} == expected
    )
