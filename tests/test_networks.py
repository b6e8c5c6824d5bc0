"""Tests that compare graph jobs with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    to_multiset,
    make_df,
    make_player,
    settings,
    track_shuffle_reads,
    run_crosscheck,
)
from touchline import Dataset
from touchline.networks import clubs, identities, jobs, teammates
from touchline.operators.overlap import find_shared_items
from touchline.schemas import RAW_PLAYERS

MEMBERSHIP_SCHEMA = {"player_id": "string", "season_id": "bigint", "team_id": "string"}


def compute_exact_transfer_rank(data_dir):
    teams = sorted({row["team_id"] for row in run_crosscheck(data_dir, "memberships")})
    adjacency = np.zeros((len(teams), len(teams)))
    for move in run_crosscheck(data_dir, "player_moves"):
        adjacency[
            teams.index(move["from_team_id"]), teams.index(move["to_team_id"])
        ] += 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(teams)
    )
    scores = np.linalg.solve(
        np.eye(len(teams)) - 0.85 * transition_matrix.T,
        np.full(len(teams), 0.15 / len(teams)),
    )
    return dict(zip(teams, zip(adjacency.sum(axis=0), out_degree[:, 0], scores)))


@pytest.mark.parametrize(
    "folder, direct_up_to", [("medium_dir", 8), ("awkward_dir", 8), ("awkward_dir", 1)]
)
def test_transfer_rank_matches_exact_page_rank(spark, request, folder, direct_up_to):
    data_dir = request.getfixturevalue(folder)
    ranked_rows = clubs.transfer_rank(
        Dataset(spark, data_dir).squads(), direct_up_to
    ).collect()
    assert {row.team_id: row[1:] for row in ranked_rows} == {
        team: (moves_in, moves_out, pytest.approx(score, rel=1e-3))
        for team, (moves_in, moves_out, score) in compute_exact_transfer_rank(
            data_dir
        ).items()
    }


@pytest.mark.parametrize(
    "folder, team",
    [("medium_dir", "3"), ("awkward_dir", "1 "), ("awkward_dir", "nobody's")],
)
def test_teammate_distance_matches_breadth_first_search(spark, request, folder, team):
    data_dir = request.getfixturevalue(folder)
    squads = defaultdict(set)
    for row in run_crosscheck(data_dir, "memberships"):
        squads[row["team_id"], row["season_id"]].add(row["player_id"])
    expected = dict.fromkeys(set().union(*squads.values()))
    frontier, distance = {
        player
        for (team_id, _), squad in squads.items()
        if team_id == team
        for player in squad
    }, 0
    while frontier:
        expected.update(dict.fromkeys(frontier, distance))
        neighbours = set().union(
            *(squad for squad in squads.values() if squad & frontier)
        )
        frontier = {player for player in neighbours if expected[player] is None}
        distance += 1
    assert to_multiset(jobs.teammate_distance(spark, data_dir, team)) == Counter(
        expected.items()
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_squads_finds_all_pairs_when_one_player_is_in_every_squad(
    spark, threshold
):
    rng = random.Random(2)
    squads = {
        f"{team:02d}": {"everywhere", *rng.sample("abcdefghi", rng.randint(0, 7))}
        for team in range(60)
    }
    memberships_df = make_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [(player, 2025, team) for team, squad in squads.items() for player in squad],
    )
    assert to_multiset(
        teammates.similar_squads(memberships_df, threshold),
        "team_a",
        "team_b",
        "shared",
    ) == Counter(
        (a, b, len(squads[a] & squads[b]))
        for a, b in combinations(squads, 2)
        if len(squads[a] & squads[b]) / len(squads[a] | squads[b]) >= threshold
    )


def test_oversized_squad_does_not_cause_pair_explosion(spark):
    careers_df = spark.range(60_000).selectExpr(
        "string(id) AS player_id", "id", "explode(array(1L, 2L, 3L)) AS season_id"
    )
    memberships_df = careers_df.selectExpr(
        "player_id",
        "season_id",
        "IF(season_id = 1, 'all', string(id DIV 2)) AS team_id",
    )
    assert teammates.longtime_teammates(memberships_df).count() == 30_000


@pytest.mark.parametrize("seasons_alone", [0, 2])
def test_three_shared_squads_in_one_season_produce_no_pairs(spark, seasons_alone):
    careers_df = spark.range(50_000).selectExpr(
        "id", f"explode(sequence(-2L, {seasons_alone})) AS step"
    )
    memberships_df = careers_df.selectExpr(
        "string(id) AS player_id",
        "greatest(step, 0) AS season_id",
        "string(IF(step > 0, id + 1, step)) AS team_id",
    )
    assert teammates.longtime_teammates(memberships_df).count() == 0


def test_teammate_shuffle_scales_with_pairs_not_shared_squads(spark):
    memberships_df = make_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [(str(player), season, "a") for player in range(200) for season in range(10)],
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), track_shuffle_reads(spark) as stages:
        assert to_multiset(
            teammates.longtime_teammates(memberships_df), "seasons", "teams"
        ) == {(10, 1): 19_900}
    assert sum(row_count for tasks in stages for row_count, _ in tasks) < 10 * 19_900


def test_teammate_pairs_match_brute_force_for_short_and_long_careers(spark):
    rng = random.Random(3)
    squads = [(season, str(team)) for season in range(5) for team in range(30)]
    careers = {
        f"{i:02d}": set(rng.sample(squads, size))
        for i, size in enumerate([3, 20, 100, 101] * 5)
    }
    memberships_df = make_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [(player, *squad) for player in careers for squad in careers[player]],
    )
    expected = Counter()
    for a, b in combinations(careers, 2):
        seasons, teams = (
            {squad[field_index] for squad in careers[a] & careers[b]}
            for field_index in (0, 1)
        )
        if len(seasons) >= 3:
            expected[a, b, len(seasons), len(teams), min(seasons), max(seasons)] += 1
    assert to_multiset(teammates.longtime_teammates(memberships_df)) == expected


def test_finds_all_pairs_when_sets_exceed_sort_limit(spark):
    rng = random.Random(4)
    sets = {owner: set(rng.sample(range(12), rng.randint(1, 9))) for owner in range(30)}
    rows = [(owner, item) for owner in sets for item in sets[owner]]
    memberships_df = make_df(spark, {"owner": "bigint", "item": "bigint"}, rows)
    actual = to_multiset(
        find_shared_items(memberships_df, "4", "4", sortable_set=5),
        "least(smaller, larger)",
        "greatest(smaller, larger)",
    )
    overlaps = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sets, 2)}
    assert actual.items() <= overlaps.items() and all(
        pair in actual for pair in overlaps if overlaps[pair] >= 4
    )


def test_identity_resolution_links_single_code_point_edits_transitively(spark):
    # These names are synthetic test data.
    names = {
        "1": "Sam  Reed ",
        "2": "sam red",
        "3": "SAM RAD",
        "4": "am rad",
        "5": "sam erde",
        "6": "ana 𝔘",
        "7": "ana u",
        "8": "\u00e9",
        "9": "e\u0301",
        "a": " ",
        "b": "",
        "c": "x" * 600,
        "d": "x" * 599 + "y",
    }
    blocking_fields = {"birth_date": "2000-01-01", "nationality": "A"}
    rows = [
        make_player(player_id, "1", display_name=name, **blocking_fields)
        for player_id, name in names.items()
    ]
    rows.append(
        make_player(
            "e", "1", display_name="sam red", birth_date="2000-01-01", nationality="a"
        )
    )
    resolved_df = identities.resolve_identities(make_df(spark, RAW_PLAYERS, rows))
    assert dict(resolved_df.select("player_id", "person_id").collect()) == dict(
        zip("123456789abcde", "111156689abcce")
    )


def make_players_with_same_birth_date(spark, names):
    """Build one player per synthetic test name, all with the same birth date and nationality."""
    blocking_fields = {"birth_date": "2000-01-01", "nationality": "A"}
    rows = [
        make_player(f"{i:04d}", "1", display_name=name, **blocking_fields)
        for i, name in enumerate(names)
    ]
    return make_df(spark, RAW_PLAYERS, rows)


def test_identity_resolution_links_single_edit_at_any_position(spark):
    unique_chars, names = map(chr, range(0x4E00, 0x9FFF)), []
    for length in range(2, 8):
        for position in range(length + 1):
            for num_replaced in (0, 1):
                name = "".join(next(unique_chars) for _ in range(length))
                names += [
                    name,
                    name[:position]
                    + next(unique_chars)
                    + name[position + num_replaced :],
                ]
    expected = Counter((f"{i:04d}", f"{i - i % 2:04d}", 2) for i in range(len(names)))
    assert (
        to_multiset(
            identities.resolve_identities(
                make_players_with_same_birth_date(spark, names)
            )
        )
        == expected
    )


def test_dissimilar_names_with_same_birth_date_are_not_expanded_into_variants(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefgh", k=40)) for _ in range(500)]
    with track_shuffle_reads(spark) as stages:
        assert to_multiset(
            identities.resolve_identities(
                make_players_with_same_birth_date(spark, names)
            ),
            "id_count",
        ) == {(1,): 500}
    assert sum(row_count for tasks in stages for row_count, _ in tasks) < 20 * 500
