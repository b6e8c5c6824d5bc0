"""Generators for small edge-case input tables with many ties, nulls, duplicates and malformed values.

All names, ids and malformed responses are synthetic.
"""

import json
import random
from datetime import datetime, timedelta

TEAM_IDS = ["3", "3", "1", "01", "1 ", "13", "213", "B", "a", "\uffee", "𝔘", "", None]
SEASONS = [2019, 2021, 2022, 2023, 2024, 2025]
TEAM_NAMES = [
    "Alder",
    "Alder",
    "alder",
    "Alder ",
    "B\u00edrch",
    "Bi\u0301rch",
    "",
    None,
]
TEXTS = [
    "Park",
    'the "Den", east',
    "a\\b\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "#1",
    "",
    None,
]
PLAYER_NAMES = [
    "Sam Reed",
    " sam  REED ",
    "Sam Red",
    "Sam Rad",
    "Sam Reeds",
    "Šam Reed",
    "Ana 𝔘",
    "Ana U",
    "Bo",
    " ",
    None,
]
DATES = [
    "2000-02-29",
    "2000-02-29T00:00:00Z",
    "1999-07-01 noon",
    "2001-02-29",
    "0000-00-00",
    "2000-2-29",
    "",
    None,
]
POSITIONS = ["Goalkeeper", "Defender", "Midfielder", "Forward", "forward", None]
STATUSES = ["FullTime"] * 12 + ["PreMatch", "fulltime", "FullTime ", "FullTime\n", None]
GOALS = [0, 0, 0, 1, 1, 1, 2, 2, 3, 4, -1, None]
INT32_OVERFLOW = 2**31

# Covers both sides of the cutoffs and month boundaries, plus the DST gap in America/New_York.
LOAD_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 45),
    datetime(2025, 11, 30, 23, 59, 59, 999999),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 1, 1),
    datetime(2026, 2, 1),
    datetime(2026, 2, 14, 9, 0, 0, 1),
]
RUN_LOAD_TIMESTAMPS = [
    LOAD_TIMESTAMPS[2],
    LOAD_TIMESTAMPS[-1],
    *(datetime(2026, 3, 8, 1, 50) + timedelta(minutes=25 * step) for step in range(7)),
]

FAILURES = [
    (None, "timed out", None),
    (None, None, '{"data": []}'),
    (404, None, '{"message": "gone"}'),
    (500, None, '{"data": [{"id": "1", "matchId": "1"}], "players": [{"id": "1"}]}'),
    *(
        (200, None, body)
        for body in (
            None,
            "",
            "[]",
            "null",
            "<html>é</html>",
            '{"data": [{"id"',
            '{"data": []} x',
        )
    ),
]
EMPTY_PAGES = [
    "{}",
    '{"data": null, "players": null}',
    '{"data": [], "players": []}',
    '{"data": 5, "players": "x"}',
]


def generate_edge_case_tables(seed):
    """Generate rows for all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "raw_teams": [_random_team(rng) for _ in range(160)],
        "raw_players": [row for _ in range(130) for row in _random_squad(rng)],
        "raw_matches": [row for _ in range(330) for row in _random_match_history(rng)],
        "team_responses": [],
        "squad_responses": [],
        "match_responses": [],
    }
    runs = [
        _random_run(rng, run_id, loaded_at)
        for run_id, loaded_at in enumerate(RUN_LOAD_TIMESTAMPS, start=1)
    ]
    for run in runs:
        for season in range(run["season_start"], run["season_end"] + 1):
            request = {**run, "season_id": season}
            tables["team_responses"] += _random_responses(
                rng, request, _random_team_page(rng), failure_rate=0.08
            )
            for team_id in dict.fromkeys(TEAM_IDS[:-1]):
                tables["squad_responses"] += _random_responses(
                    rng, {**request, "team_id": team_id}, _random_squad_page(rng)
                )
            for week in range(1, 5):
                tables["match_responses"] += _random_responses(
                    rng, {**request, "matchweek": week}, _random_match_page(rng)
                )
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
    return {**tables, "fetch_runs": runs}


def _random_fields(rng, **choices):
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_load_metadata(rng):
    return _random_fields(
        rng, season_id=SEASONS, loaded_at=LOAD_TIMESTAMPS, competition_id=[8, 8, 8, 9]
    )


def _random_team(rng):
    return _random_load_metadata(rng) | _random_fields(
        rng,
        team_id=TEAM_IDS[:-4] + [None],
        team_name=TEAM_NAMES,
        stadium_name=["Park", None],
        city=TEXTS,
        capacity=[1000, 1000, 1000, 0, INT32_OVERFLOW, None],
    )


def _random_squad(rng):
    squad = _random_load_metadata(rng) | _random_fields(
        rng, team_id=TEAM_IDS, team_name=TEAM_NAMES
    )
    team_player_ids = [f"{TEAM_IDS.index(squad['team_id'])}{i}" for i in range(5)]
    player_ids = rng.sample(team_player_ids, rng.randint(1, 5)) + rng.choices(
        ["5", "05", "7", "", None, *team_player_ids], k=2
    )
    return [
        squad | _random_player(rng) | {"player_id": player_id}
        for player_id in player_ids
    ]


def _random_player(rng):
    return _random_fields(
        rng,
        display_name=PLAYER_NAMES,
        position=POSITIONS,
        shirt_num=[1, 9, 9, -3, INT32_OVERFLOW, None],
        birth_date=DATES,
        joined_club=DATES,
        nationality=[*"ABCDEFGHIJ", "a", "", None],
        height_cm=[170.0, 181.5, 190.0, 1.8, 0.0, None],
        weight_kg=[70.0, 0.0, None],
        preferred_foot=["Left", "right", None],
        is_loan=[0, 0, 1, 2, None],
    )


def _random_kickoff(rng):
    day = f"2025-0{rng.randint(2, 4)}-{rng.choice([1, 2, 4, 9, 30, 31]):02d}"
    time_suffixes = [" 15:00:00"] * 6 + [
        "",
        "T02:30:00Z",
        "T20:00:00+01:00",
        " 25:00:00",
        " 15:00",
        " 15:00:00\n",
    ]
    return rng.choice([day + rng.choice(time_suffixes)] * 12 + ["TBC", "", None])


def _random_match(rng):
    return {"kickoff": _random_kickoff(rng)} | _random_fields(
        rng,
        matchweek=[1, 2, 3, 4, 6, 7, None],
        status=STATUSES,
        ground=TEXTS,
        competition_id=[8, 8, 8, 9],
        home_team=TEAM_NAMES,
        home_team_id=TEAM_IDS,
        home_score_ht=GOALS,
        home_score=GOALS,
        home_redcard=[0, 0, 1, None],
        away_team=TEAM_NAMES,
        away_team_id=TEAM_IDS,
        away_score_ht=GOALS,
        away_score=GOALS,
        away_redcard=[0, 1, INT32_OVERFLOW],
        attendance=[400, 900, 1200, 0, -1, INT32_OVERFLOW, None],
    )


def _random_match_history(rng):
    key = _random_fields(
        rng, match_id=[*map(str, range(150)), "007", "", None, None], season_id=SEASONS
    )
    state, rows = _random_match(rng), []
    for loaded_at in sorted(rng.choices(LOAD_TIMESTAMPS, k=rng.randint(1, 5))):
        state = state | dict(
            rng.sample(sorted(_random_match(rng).items()), rng.choice([0, 0, 1, 4]))
        )
        rows.append(key | state | {"loaded_at": loaded_at})
    return rows


def _random_run(rng, run_id, loaded_at):
    season_start, season_end = [
        (2025, 2025),
        (2024, 2025),
        (2025, 2026),
        (2025, 2024),
        (2020, 2021),
    ][run_id % 5]
    scope = _random_fields(rng, competition_id=[8, 9], matchweeks=[5, 4, 3, 1, 0, -1])
    return scope | {
        "run_id": run_id,
        "season_start": season_start,
        "season_end": season_end,
        "loaded_at": loaded_at,
    }


def _random_responses(rng, request, page, failure_rate=0.2):
    body = json.dumps(
        page, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    success = (200, None, rng.choice(EMPTY_PAGES) if rng.random() < 0.1 else body)
    status, error, body = (
        rng.choice(FAILURES) if rng.random() < failure_rate else success
    )
    fetched_at = request["loaded_at"] + timedelta(minutes=rng.choice([0, 0, 1, 10, 11]))
    response = request | {
        "fetched_at": fetched_at,
        "http_status": status,
        "error": error,
        "body": body,
    }
    return [response] if rng.random() < 0.95 else []


def _random_record(rng, **choices):
    return {
        name: value
        for name, value in _random_fields(rng, **choices).items()
        if rng.random() < 0.93
    }


def _random_team_page(rng):
    stadium = _random_record(
        rng, name=TEXTS, capacity=[1000, "1000", 2.5, "3.5", 1e3, "tbc", None]
    )
    teams = [
        _random_record(
            rng,
            id=[3, *TEAM_IDS],
            name=TEAM_NAMES,
            stadium=[stadium, stadium, None, "x"],
        )
        for _ in range(8)
    ]
    return {"data": teams + rng.choice([[], [], [None, 7]])}


def _random_squad_page(rng):
    def random_player_record():
        return _random_record(
            rng,
            id=["10", 11, "12", 5_000_000_000, None],
            name=[_random_record(rng, display=PLAYER_NAMES), None],
            position=POSITIONS,
            shirtNum=[9, "9", 8.5, "-"],
            dates=[_random_record(rng, birth=DATES, joinedClub=DATES)],
            country=[{"country": "A"}, None],
            height=[181, "181.5", 1.8, "tall"],
            loan=[True, False, 1, "1", None],
            Captain=[True, [1]],
        )

    return _random_record(
        rng,
        team=[{"name": "Alder"}, None],
        players=[[random_player_record() for _ in range(3)]],
    )


def _random_match_page(rng):
    def random_team_record():
        return _random_record(
            rng,
            name=TEAM_NAMES,
            id=[3, *TEAM_IDS],
            halfTimeScore=GOALS,
            score=[*GOALS, "2", 1.5],
            redCards=[0],
        )

    def random_match_record():
        return _random_record(
            rng,
            matchId=[*map(str, range(12)), 5, "900", None],
            matchWeek=[1, "2", None],
            period=STATUSES,
            kickoff=[_random_kickoff(rng)],
            ground=TEXTS,
            homeTeam=[random_team_record()],
            awayTeam=[random_team_record(), random_team_record(), None],
            attendance=[900, "n/a", 900.5],
        )

    return {"data": [random_match_record() for _ in range(3)] * rng.choice([1, 1, 2])}
