"""Streams that are stopped, restarted and fed late files."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_matches_crosscheck,
    to_multiset,
    load,
    make_match,
    run_crosscheck,
    stop_before_commit,
)
from touchline import Dataset
from touchline.plans import ingest
from touchline.schemas import RAW_MATCHES, RESPONSE_TABLES
from touchline.sources.folders import Folder
from touchline.sources.tables import Table
from touchline.streaming import files, jobs, loads, sinks

ALL_RESPONSE_TABLES = list(RESPONSE_TABLES.values())

# Each job with its input tables, the statement of its result, and where it publishes that.
STREAMING_JOBS = {
    jobs.stream_current_matches: (
        ["raw_matches"],
        "stream_current_matches",
        "staging",
        "live_matches",
    ),
    jobs.stream_current_squads: (
        ["raw_players"],
        "stream_current_squads",
        "staging",
        "live_squads",
    ),
    jobs.stream_standings: (
        ["raw_matches"],
        "stream_standings",
        "marts",
        "live_standings",
    ),
    jobs.stream_ingest_matches: (
        ["match_responses"],
        "extract_matches",
        "raw",
        "raw_matches",
    ),
    jobs.stream_fetch_health: (
        ALL_RESPONSE_TABLES,
        "stream_fetch_health",
        "audit",
        "fetch_health",
    ),
    jobs.stream_squad_arrivals: (
        ALL_RESPONSE_TABLES,
        "stream_squad_arrivals",
        "audit",
        "squad_arrivals",
    ),
}


def deliver_third(source, target, tables, third):
    """Add every third row of the tables to the target folder, as one new file each."""
    for table in tables:
        rows = pq.read_table(Path(source) / f"{table}.parquet")
        folder = target / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            rows.take(list(range(third, len(rows), 3))), folder / f"{third}.parquet"
        )


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_stops_and_new_files_lose_and_double_nothing(
    spark, warehouse, awkward_dir, tmp_path, job
):
    tables, expected, layer, name = STREAMING_JOBS[job]
    written_last = name if layer == "raw" else f"{name}_pieces"
    deliver = partial(deliver_third, awkward_dir, tmp_path, tables)
    catch_up = partial(job, spark, str(tmp_path), warehouse)
    append = Table.append

    def append_and_stop(table, *arguments):
        written = append(table, *arguments)
        if table.path.endswith(f"/{written_last}"):
            raise OSError("stopped for the test")
        return written

    deliver(0)
    with stop_before_commit(written_last):
        catch_up()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Table, "append", append_and_stop)
        catch_up()
    deliver(1)
    assert catch_up().count() > 0
    deliver(2)
    assert_matches_crosscheck(catch_up(), awkward_dir, expected)
    assert warehouse.read(name, layer).count() == len(
        run_crosscheck(awkward_dir, expected)
    )


def test_stream_and_batch_ingest_share_a_table_without_doubling(
    spark, warehouse, awkward_dir, tmp_path
):
    for third in range(3):
        deliver_third(awkward_dir, tmp_path, ["match_responses"], third)
    pages = Dataset(spark, awkward_dir).responses("matches")
    ingest.ingest(warehouse, pages.filter("matchweek = 1"), ["raw_matches"])
    jobs.stream_ingest_matches(spark, str(tmp_path), warehouse, batch_bytes=1)
    assert ingest.ingest(warehouse, pages, ["raw_matches"])["raw_matches"].rows == 0

    raw = warehouse.raw("raw_matches")
    assert [batch.label for batch in raw.batches()] == [
        "feed",
        "stream_0",
        "stream_1",
        "stream_2",
        "feed",
    ]
    assert_matches_crosscheck(raw.read(), awkward_dir, "extract_matches")
    failures = [
        row
        for row in run_crosscheck(awkward_dir, "failed_requests")
        if row["endpoint"] == "matches"
    ]
    assert warehouse.read("failed_responses", "quarantine").count() == len(failures)


def test_a_running_stream_picks_up_new_files_and_leaves_the_session_alone(
    spark, warehouse, tmp_path
):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    (tmp_path / "loads").mkdir()
    flow = loads.live_matches(
        files.read_file_stream(spark, str(tmp_path / "loads"), "raw_matches"), warehouse
    )
    query = flow.start("100 milliseconds", partitions=2)
    try:
        for number in (2, 1):
            reload = make_match("1", "1", "2", number, 0, number=number)
            pq.write_table(make_arrow_table(RAW_MATCHES, [reload]), tmp_path / "draft")
            (tmp_path / "draft").rename(tmp_path / "loads" / f"{number}.parquet")
            query.processAllAvailable()
            assert to_multiset(
                warehouse.read("live_matches"), "home_score", "first_loaded_at"
            ) == {(2, load(number)): 1}
        states = [
            state for step in query.recentProgress for state in step.stateOperators
        ]
        assert {state.numShufflePartitions for state in states} == {2}
        assert all("rocksdbPutCount" in state.customMetrics for state in states)
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.fixture
def partitions_of(spark, warehouse, empty_dir, monkeypatch):
    """The partitions with which a job would start on so many bytes of input."""

    def chosen(job, size, batch_bytes):
        monkeypatch.setattr(Folder, "size", lambda folder, name="": size)
        monkeypatch.setattr(sinks.Flow, "catch_up", lambda flow, partitions: partitions)
        return job(spark, empty_dir, warehouse, batch_bytes)

    return chosen


@pytest.mark.parametrize(
    "job", [jobs.stream_current_matches, jobs.stream_current_squads]
)
def test_partitions_follow_the_size_of_a_batch(spark, partitions_of, job):
    assert partitions_of(job, 1 << 20, 1 << 30) == spark.sparkContext.defaultParallelism
    assert [
        partitions_of(job, 4 << 30, batch_bytes) for batch_bytes in (1 << 29, 1 << 30)
    ] == [16, 32]


def test_partitions_of_the_standings_follow_the_whole_history(partitions_of):
    assert [
        partitions_of(jobs.stream_standings, size, 1 << 20)
        for size in (1 << 30, 4 << 30)
    ] == [32, 128]
