"""Test feed fetching with fake transports. No test opens a connection to the feed."""

import io
import json
import time
import urllib.error
import urllib.response
from email.message import Message
from itertools import pairwise

import pytest

from tests.support import (
    assert_matches_crosscheck,
    to_multiset,
    make_df,
    load,
    make_response,
    stop_before_commit,
    write_data_dir,
)
from touchline.feed import client, fetch, requests
from touchline.feed.client import FeedClient, Request
from touchline.feed.jobs import fetch_live_feed
from touchline.plans import jobs
from touchline.plans.update import (
    ingest_seasons,
    get_planned_runs_table,
    resume_runs,
    update_from_feed,
)
from touchline.schemas import FETCH_RUNS
from touchline.sources.folders import Folder

# The URL, header and pages are synthetic test data.
FEED_URL = "https://feed.example/api"


def make_fake_client(
    call_log, workers=3, wave_size=200, down=("matchweek=2&",), busy=("matchweek=3&",)
):
    """Build a client whose transport returns canned responses and appends each URL to the ``call_log`` file.

    URLs containing a substring in ``down`` time out, and those containing one in ``busy`` return HTTP 503.
    """

    def transport(request):
        with open(call_log, "a") as log_file:
            log_file.write(request.url + "\n")
        if any(substring in request.url for substring in down):
            raise TimeoutError("timed out")
        if any(substring in request.url for substring in busy):
            return 503, "busy"
        if "/matches" in request.url:
            home, away = ("1", "2") if "matchweek=1&" in request.url else ("2", "1")
            teams = {
                "homeTeam": {"id": home, "score": 1},
                "awayTeam": {"id": away, "score": 0},
            }
            return 200, json.dumps(
                {
                    "data": [
                        {
                            "matchId": request.row["matchweek"],
                            "period": "FullTime",
                            **teams,
                        }
                    ]
                }
            )
        if request.url.endswith("/squad"):
            return 200, json.dumps({"players": [{"id": request.row["team_id"] + "0"}]})
        return 200, json.dumps({"data": [{"id": 1}, {"id": 2}]})

    return FeedClient(
        FEED_URL,
        transport=transport,
        parallel_requests=workers,
        pause=(0, 0),
        wave_size=wave_size,
    )


@pytest.fixture
def runs(spark):
    return make_df(spark, FETCH_RUNS, [(1, 8, 2025, 2025, 5, load(1))])


def test_requests_use_url_headers_and_timeout_and_are_throttled(monkeypatch):
    sent_requests, delays = [], []
    monkeypatch.setattr(client.time, "sleep", delays.append)

    def transport(request):
        sent_requests.append((request.url, request.headers, request.timeout))
        return request.row["status"], "{}"

    feed_client = FeedClient(FEED_URL + "/", {"Accept": "application/json"}, transport)
    for endpoint, status in [
        ("teams", 200),
        ("squads", 200),
        ("matches", 200),
        ("matches", 429),
    ]:
        feed_client.answer({"endpoint": endpoint, "path": "/x", "status": status})
    assert sent_requests == [(f"{FEED_URL}/x", {"Accept": "application/json"}, 30)] * 4
    assert len(delays) == 2 and all(1 <= delay <= 2 for delay in delays)


def test_request_slots_across_workers_are_spaced_by_configured_delay():
    feed_client = FeedClient(FEED_URL, parallel_requests=4)
    start_times = []
    for worker in range(4):
        now = 1_800_000_000.0
        for _ in range(200):
            start_times.append(now := feed_client.next_slot(worker, now))
    assert all(
        1 <= later - earlier <= 2 for earlier, later in pairwise(sorted(start_times))
    )


def test_parallel_workers_respect_global_rate_limit(spark, warehouse):
    def transport(request):
        return 200, str(time.time())

    feed_client = FeedClient(
        FEED_URL, transport=transport, parallel_requests=4, pause=(0.05, 0.15)
    )
    requests_df = requests.grid(
        make_df(spark, FETCH_RUNS, [(1, 8, 2025, 2025, 32, load(1))])
    ).filter("endpoint = 'matches'")
    start_times = sorted(
        float(row.body)
        for row in fetch.fetch_new_requests(
            requests_df, feed_client, fetch.get_landing_table(warehouse)
        ).collect()
    )
    assert (
        len(start_times) == 32
        and min(
            later - earlier for earlier, later in zip(start_times, start_times[16:])
        )
        > 16 * 0.075
    )


@pytest.mark.parametrize("status", [200, 404])
def test_http_transport_returns_status_and_body(monkeypatch, status):
    def fake_urlopen(request, timeout):
        assert (request.full_url, request.get_header("Accept"), timeout) == (
            f"{FEED_URL}/teams/1%20?a=1",
            "x",
            5,
        )
        if status >= 400:
            raise urllib.error.HTTPError(
                request.full_url, status, "", Message(), io.BytesIO("é".encode())
            )
        return urllib.response.addinfourl(
            io.BytesIO("é".encode()), Message(), request.full_url, status
        )

    monkeypatch.setattr(client.urllib.request, "urlopen", fake_urlopen)
    assert client.http_get(
        Request(f"{FEED_URL}/teams/1 ?a=1", {"Accept": "x"}, 5, {})
    ) == (status, "é")


@pytest.mark.parametrize("job", [fetch_live_feed, jobs.fetch_to_standings])
def test_live_jobs_require_feed_url_and_do_not_fall_back_to_replay(
    spark, awkward_dir, job
):
    with pytest.raises(ValueError, match=fetch.FEED_URL_SETTING):
        job(spark, awkward_dir)


def test_creates_client_from_session_config(spark):
    session = spark.newSession()
    session.conf.set(fetch.FEED_URL_SETTING, FEED_URL)
    session.conf.set("spark.touchline.feed.header.Accept", "application/json")
    assert fetch.create_client_from_config(session) == FeedClient(
        FEED_URL, {"Accept": "application/json"}
    )


def test_restart_refetches_only_uncommitted_batch(warehouse, runs, tmp_path):
    call_log = tmp_path / "calls"
    landing_table = fetch.get_landing_table(warehouse)
    with stop_before_commit("responses", after=1):
        fetch.fetch_new_requests(
            requests.grid(runs),
            make_fake_client(str(call_log), wave_size=1),
            landing_table,
        )
    committed_count = landing_table.read().count()
    responses_df = fetch.fetch_new_requests(
        requests.grid(runs), make_fake_client(str(call_log), workers=1), landing_table
    )
    assert (
        0 < committed_count < 6
        and len(call_log.read_text().splitlines()) == 12 - committed_count
    )
    assert to_multiset(responses_df, "http_status", "error") == {
        (200, None): 4,
        (503, None): 1,
        (None, "timed out"): 1,
    }


def test_update_from_feed_builds_mart_and_is_idempotent(warehouse, runs, tmp_path):
    call_log = tmp_path / "calls"
    for _ in range(2):
        mart_df, validation_result = update_from_feed(
            warehouse, runs, make_fake_client(str(call_log))
        )
        assert to_multiset(mart_df, "team_id", "total_games", "total_points") == {
            ("1", 3, 3): 1,
            ("2", 3, 6): 1,
        }
        assert validation_result.passed
    assert len(call_log.read_text().splitlines()) == 8
    assert to_multiset(warehouse.read("stg_team_squad"), "player_id") == {
        ("10",): 1,
        ("20",): 1,
    }
    assert to_multiset(warehouse.read("failed_responses", "quarantine"), "reason") == {
        ("no_answer",): 1,
        ("http_error",): 1,
    }


def test_extra_batches_do_not_recompute_requests_or_relist_landing_table(
    spark, warehouse, runs, tmp_path, monkeypatch
):
    computed_rows = spark.sparkContext.accumulator(0)
    listed_uris = []
    original_glob = Folder.glob

    def count_rows(batches):
        for batch in batches:
            computed_rows.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Folder,
        "glob",
        lambda folder, pattern: listed_uris.append(folder.uri)
        or original_glob(folder, pattern),
    )
    requests_df = requests.grid(runs)
    tables = [warehouse.table(name, "landing") for name in ("at_once", "in_waves")]
    for table, wave_size in zip(tables, (6, 1)):
        feed_client = make_fake_client(str(tmp_path / "calls"), 1, wave_size)
        assert (
            fetch.fetch_new_requests(
                requests_df.mapInArrow(count_rows, requests_df.schema),
                feed_client,
                table,
            ).count()
            == 6
        )
    assert computed_rows.value == 2 * 6 and listed_uris.count(
        tables[0].path
    ) == listed_uris.count(tables[1].path)
    assert [len(table.batches()) for table in tables] == [1, 6]


def test_resume_retries_failed_requests_and_loads_rows_exactly_once(
    warehouse, runs, tmp_path
):
    call_log = tmp_path / "calls"
    landing_table = fetch.get_landing_table(warehouse)
    update_from_feed(
        warehouse,
        runs,
        make_fake_client(str(tmp_path / "first"), down=("matchweek=2&", "/teams?")),
    )
    recovered_client = make_fake_client(str(call_log), down=())
    with stop_before_commit("raw_players", after=1):
        resume_runs(warehouse, runs, landing_table.read(), recovered_client)
    assert to_multiset(
        resume_runs(warehouse, runs, landing_table.read(), recovered_client)
    ).keys() == {
        (1, "teams", 1, 1, 0, 2),
        (1, "squads", 2, 2, 0, 2),
        (1, "matches", 2, 1, 3, 4),
    }
    assert to_multiset(
        resume_runs(warehouse, runs, landing_table.read(), recovered_client)
    ).keys() == {
        (1, "teams", 0, 0, 2, 2),
        (1, "squads", 0, 0, 2, 2),
        (1, "matches", 1, 0, 4, 4),
    }
    assert len(call_log.read_text().splitlines()) == 5 + 1
    assert to_multiset(
        warehouse.read("owed_requests", "audit"), "matchweek", "state"
    ) == {(3, "failed"): 1}


def test_replay_pending_requests_uses_latest_valid_page_and_ignores_misses(
    spark, tmp_path
):
    one_team_page = {"data": [{"id": "1"}]}
    two_team_page = {"data": [{"id": "1"}, {"id": "2"}]}
    data_dir = write_data_dir(
        tmp_path,
        fetch_runs=[(1, 8, 2025, 2025, 0, load(1)), (2, 8, 2025, 2026, 0, load(2))],
        team_responses=[
            make_response("teams", *args)
            for args in [(None, 1), (one_team_page, 2), (two_team_page, 3), (None, 4)]
        ],
        squad_responses=[
            make_response("squads", {"players": [{}, {}, {}]}, 1, team_id="1")
        ],
    )
    assert to_multiset(
        jobs.replay_pending_requests(spark, data_dir).filter("endpoint <> 'matches'")
    ).keys() == {
        (1, "teams", 1, 1, 0, 2),
        (1, "squads", 1, 0, 0, 3),
        (2, "teams", 1, 0, 1, 1),
        (2, "squads", 1, 1, 0, 3),
    }


def test_ingest_seasons_reuses_timestamp_after_failure_and_starts_new_load_after_success(
    spark, warehouse, tmp_path
):
    call_log = tmp_path / "calls"
    args = (
        warehouse,
        spark.sql("SELECT 8 AS competition_id"),
        2025,
        2025,
        5,
        make_fake_client(str(call_log)),
    )
    with stop_before_commit("raw_players"):
        ingest_seasons(*args)
    for num_loads in (1, 2):
        report_df = ingest_seasons(*args)
        timestamps = sorted(
            timestamp
            for (timestamp,) in to_multiset(
                get_planned_runs_table(warehouse).read(), "loaded_at"
            )
        )
        expected_counts = [
            ("raw_teams", 1, 0, 2, 2),
            ("raw_players", 2, 0, 2, 2),
            ("raw_matches", 5, 2, 3, 3),
        ]
        assert to_multiset(report_df).keys() == {
            (8, *table_counts, timestamps[-1]) for table_counts in expected_counts
        }
        assert to_multiset(warehouse.raw("raw_matches").read(), "loaded_at") == {
            (timestamp,): 3 for timestamp in timestamps
        }
        assert (
            len(timestamps) == num_loads
            and len(call_log.read_text().splitlines()) == 8 * num_loads
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_replay_season_uses_latest_response_per_page(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_crosscheck(
        jobs.replay_season(spark, data_dir).drop("loaded_at"),
        data_dir,
        "replayed_season",
    )
