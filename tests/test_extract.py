"""Test flattening of stored API responses and request planning."""

from collections import Counter
from datetime import datetime

from tests.support import to_multiset, make_df, load, get_physical_plan, make_response
from touchline import Dataset
from touchline.feed import drift, extract, requests, responses
from touchline.schemas import FETCH_RUNS, RAW_MATCHES, RAW_PLAYERS, RAW_TEAMS, RESPONSES

# All pages, including the malformed ones, are synthetic test data.
STADIUM = {
    "name": "Alder Park",
    "city": "Alderton",
    "capacity": 30000,
    "country": "England",
}
TEAM_PAGE = {
    "data": [
        {
            "id": "1",
            "name": "Alder",
            "shortName": "Ald",
            "abbr": "ALD",
            "stadium": STADIUM,
        },
        {"id": 2},
    ]
}
PLAYER = {
    "id": "10",
    "name": {"display": "Sam Reed", "first": "Sam", "last": "Reed"},
    "position": "Forward",
    "shirtNum": "9",
    "dates": {"birth": "2000-02-29", "joinedClub": "2020-07-01"},
    "country": {"country": "Wales"},
    "height": 181,
    "weight": 76,
    "preferredFoot": "Left",
    "loan": True,
}
MATCH = {
    "matchId": "1",
    "matchWeek": 4,
    "kickoff": "2021-08-14 15:00:00",
    "period": "FullTime",
    "resultType": "NormalResult",
    "ground": "Alder Park",
    "attendance": 29000,
    "homeTeam": {
        "name": "Alder",
        "id": "1",
        "abbr": "ALD",
        "halfTimeScore": 1,
        "score": 5,
        "redCards": 0,
    },
    "awayTeam": {
        "name": "Birch",
        "id": "2",
        "abbr": "BIR",
        "halfTimeScore": 2,
        "score": 3,
        "redCards": 4,
    },
}


def test_extracts_all_team_fields_with_null_for_missing_values(spark):
    responses_df = make_df(spark, RESPONSES, [make_response("teams", TEAM_PAGE)] * 2)
    assert to_multiset(extract.teams(responses_df), *RAW_TEAMS) == {
        (
            "1",
            2025,
            "Alder",
            "Ald",
            "ALD",
            "Alder Park",
            "Alderton",
            30000,
            "England",
            load(1),
            8,
        ): 1,
        ("2", 2025, *[None] * 7, load(1), 8): 1,
    }


def test_extracts_squads_only_for_teams_in_same_run(spark):
    page = {"team": {"name": "Alder"}, "players": [PLAYER, PLAYER]}
    rows = [
        make_response("teams", TEAM_PAGE),
        *(make_response("squads", page, team_id=team_id) for team_id in ("1", "01")),
    ]
    expected = (
        "1",
        2025,
        "Alder",
        "10",
        "Sam Reed",
        "Sam",
        "Reed",
        "Forward",
        9,
        "2000-02-29",
        "2020-07-01",
    )
    assert to_multiset(
        extract.squads(make_df(spark, RESPONSES, rows)), *RAW_PLAYERS
    ) == {(*expected, "Wales", 181.0, 76.0, "Left", 1, load(1), 8): 2}


def test_only_final_scores_are_nulled_for_unfinished_matches(spark):
    page = {"data": [MATCH, MATCH | {"period": "SecondHalf"}]}
    rows = [
        make_response("matches", page, matchweek=1),
        make_response("matches", "{oops", matchweek=2),
    ]
    assert to_multiset(
        extract.matches(make_df(spark, RESPONSES, rows)), *RAW_MATCHES
    ) == Counter(
        ("1", 2025, 4, "2021-08-14 15:00:00", status, "NormalResult", "Alder Park")
        + (
            "Alder",
            "1",
            "ALD",
            1,
            home_score,
            0,
            "Birch",
            "2",
            "BIR",
            2,
            away_score,
            4,
            29000,
            load(1),
            8,
        )
        for status, home_score, away_score in [
            ("FullTime", 5, 3),
            ("SecondHalf", None, None),
        ]
    )


def test_failed_team_page_discards_only_its_run(spark):
    rows = [make_response("teams", TEAM_PAGE, run_id) for run_id in (1, 2)] + [
        make_response("teams", TEAM_PAGE, 1, 2024, status=503)
    ]
    responses_df = make_df(spark, RESPONSES, rows)
    assert to_multiset(extract.teams(responses_df), "loaded_at") == {(load(2),): 2}
    assert to_multiset(
        requests.build_squad_requests(responses_df), "run_id", "path"
    ) == {
        (2, "/v2/competitions/8/seasons/2025/teams/1/squad"): 1,
        (2, "/v2/competitions/8/seasons/2025/teams/2/squad"): 1,
    }
    assert responses.discarded_runs(responses_df).select(
        "run_id", "failed_seasons"
    ).collect() == [(1, [2024])]


def test_type_mismatch_nulls_only_the_affected_value(spark):
    page = {
        "data": [
            {"id": "1", "stadium": "none"},
            5,
            {"id": "2", "stadium": {"capacity": [1], "city": "C"}},
        ]
    }
    teams_df = extract.teams(make_df(spark, RESPONSES, [make_response("teams", page)]))
    assert to_multiset(teams_df, "team_id", "city", "capacity") == Counter(
        [("1", None, None), (None,) * 3, ("2", "C", None)]
    )


def test_raw_rows_round_trip_through_json_pages(spark, small_dir):
    raw_df = Dataset(spark, small_dir).read("raw_teams")
    stadium_expr = "struct(stadium_name AS name, city, capacity, country) AS stadium"
    record_expr = f"struct(team_id AS id, team_name AS name, short_name AS shortName, abbreviation AS abbr, {stadium_expr})"
    pages_df = raw_df.selectExpr(
        "monotonically_increasing_id() AS run_id",
        "competition_id",
        "season_id",
        "loaded_at",
        "200 AS http_status",
        f"to_json(struct(array({record_expr}) AS data)) AS body",
    )
    assert to_multiset(
        extract.teams(responses.union_responses({"teams": pages_df})), *RAW_TEAMS
    ) == to_multiset(raw_df)


def test_response_body_is_validated_once_and_parsed_once(spark, small_dir):
    assert (
        get_physical_plan(extract.matches(Dataset(spark, small_dir).responses())).count(
            "from_json("
        )
        == 2
    )


def test_schema_drift_distinguishes_numeric_strings_from_numbers(spark):
    page = {
        "data": [
            {"id": "1", "New": [1]},
            {"id": 1.5, "New": None},
            {"id": 1, "stadium": {"city": True}},
            5,
        ]
    }
    inventory_df = drift.build_field_inventory(
        make_df(spark, RESPONSES, [make_response("teams", page)] * 2)
    )
    assert set(to_multiset(inventory_df, "field", "json_type", "records")) == {
        ("id", "string", 1),
        ("id", "number", 2),
        ("New", "array", 1),
        ("New", "null", 1),
        ("stadium", "object", 1),
    }


def test_reports_pages_at_record_limit(spark):
    rows = [
        make_response("matches", {"data": [MATCH] * week}, matchweek=week)
        for week in (1, 1, 2)
    ]
    assert to_multiset(
        drift.find_pages_at_limit(make_df(spark, RESPONSES, rows), limit=2),
        "matchweek",
        "records",
    ) == {(2, 2): 1}


def test_request_grid_is_inclusive_and_empty_for_reversed_range(spark):
    runs_df = make_df(
        spark,
        FETCH_RUNS,
        [(1, 8, 2025, 2025, 1), (2, 8, 2025, 2024, 38), (3, 9, 2024, 2025, -1)],
    )
    assert set(to_multiset(requests.grid(runs_df, limit=50), "run_id", "path")) == {
        (1, "/v1/competitions/8/seasons/2025/teams?_limit=50"),
        (1, "/v2/matches?competition=8&season=2025&matchweek=1&_limit=50"),
        (3, "/v1/competitions/9/seasons/2024/teams?_limit=50"),
        (3, "/v1/competitions/9/seasons/2025/teams?_limit=50"),
    }


def test_planned_runs_keep_same_timestamp_across_evaluations(spark):
    competitions_df = make_df(spark, {"competition_id": "int"}, [(8,), (9,), (9,)])
    runs_df = requests.plan_runs(competitions_df, 2024, 2025, 38)
    assert runs_df.dtypes == list(FETCH_RUNS.items())
    assert to_multiset(runs_df) == to_multiset(runs_df)
    assert (
        len(to_multiset(runs_df, "run_id")),
        len(to_multiset(requests.grid(runs_df), "loaded_at")),
    ) == (2, 1)
    loaded_at = datetime(2025, 3, 9, 2, 30, 0, 1)
    assert (
        requests.plan_runs(competitions_df, 2024, 2025, 38, loaded_at).first().loaded_at
        == loaded_at
    )
