"""Test helpers for building small tables and comparing results regardless of row order."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from touchline.crosscheck import build_crosscheck_query
from touchline.schemas import INPUT_TABLES, to_ddl
from touchline.sources.folders import Folder

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def load(number):
    """Return the timestamp of the weekly load with the given number."""
    return datetime(2025, 8, 25) + timedelta(weeks=number)


def make_match(
    match_id,
    home,
    away,
    home_score=None,
    away_score=None,
    season=2025,
    number=1,
    **overrides,
):
    """Build a raw row for a finished match."""
    return {
        "match_id": match_id,
        "season_id": season,
        "matchweek": 1,
        "status": "FullTime",
        "home_team_id": home,
        "away_team_id": away,
        "home_score": home_score,
        "away_score": away_score,
        "loaded_at": load(number),
        "competition_id": 8,
        **overrides,
    }


def make_player(player_id, team, season=2025, number=1, **overrides):
    """Build a raw player row."""
    keys = {"player_id": player_id, "team_id": team, "season_id": season}
    return {**keys, "loaded_at": load(number), "competition_id": 8, **overrides}


def make_response(endpoint, page, run=1, season=2025, status=200, **overrides):
    """Build a stored response row, serialising ``page`` to JSON unless it is a string or None."""
    return {
        "endpoint": endpoint,
        "run_id": run,
        "competition_id": 8,
        "season_id": season,
        "loaded_at": load(run),
        "fetched_at": load(run),
        "http_status": status,
        "body": page if page is None or isinstance(page, str) else json.dumps(page),
        **overrides,
    }


def make_arrow_table(schema, rows):
    """Build an Arrow table from dictionaries or tuples. Missing values become null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]),
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from dictionaries or tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_data_dir(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Tables not passed are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def to_multiset(df, *columns):
    """Collect a DataFrame, or the given columns of it, into a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )


def run_sql(data_dir, query):
    """Run a DuckDB query over a data directory and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def run_crosscheck(data_dir, name):
    """Run the named cross-check query and return its rows as dictionaries."""
    return run_sql(data_dir, build_crosscheck_query(name)).to_pylist()


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame, excluding ``created_at``, has the same columns and rows as the query result."""
    expected = run_sql(data_dir, query)
    df = df.drop("created_at")
    assert df.columns == expected.column_names
    assert to_multiset(df) == Counter(
        tuple(row.values()) for row in expected.to_pylist()
    )


def assert_matches_crosscheck(df, data_dir, name):
    """Assert that the DataFrame matches the result of the named cross-check query."""
    assert_matches_sql(df, data_dir, build_crosscheck_query(name))


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_commit(table, after=0):
    """Inject a failure between writing a table's data files and committing them, and expect the block to raise.

    The first ``after`` commits to the table succeed.
    """
    original_write_text = Folder.write_text
    commits = []

    def failing_write_text(folder, name, text):
        if folder.uri.endswith(f"/{table}"):
            commits.append(name)
            if len(commits) > after:
                raise OSError("stopped for the test")
        original_write_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Folder, "write_text", failing_write_text)
        yield


@contextmanager
def task_metrics(spark, measure):
    """Yield a list that is populated on exit with ``measure`` applied to each task's metrics, grouped by stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if (
            stage_info := tracker.getStageInfo(stage_id)
        ) and stage_info.numCompletedTasks:
            tasks = status_store.taskList(stage_id, 0, stage_info.numTasks)
            stage_metrics.append(
                [
                    measure(tasks.apply(i).taskMetrics().get())
                    for i in range(tasks.size())
                ]
            )


def track_shuffle_reads(spark):
    """Track the shuffle records and local bytes read by each task, using ``task_metrics``."""
    return task_metrics(
        spark,
        lambda metrics: (
            (shuffle_read := metrics.shuffleReadMetrics()).recordsRead(),
            shuffle_read.localBytesRead(),
        ),
    )


@contextmanager
def input_read(spark):
    """Yield a counter that is populated on exit with the total input ``rows`` and ``bytes`` read by tasks."""
    totals = Counter()
    with task_metrics(spark, lambda metrics: metrics.inputMetrics()) as stage_metrics:
        yield totals
    for input_metrics in (metrics for stage in stage_metrics for metrics in stage):
        totals.update(rows=input_metrics.recordsRead(), bytes=input_metrics.bytesRead())
