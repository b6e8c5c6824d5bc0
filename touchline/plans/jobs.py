"""Entry points that ingest, transform and load a data folder.

Jobs write to the given ``warehouse``, or to a new scratch warehouse, and never to the data folder.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.dataset import Dataset
from touchline.feed import fetch
from touchline.feed.client import FeedClient
from touchline.feed.responses import FAILURE_REASON_EXPR
from touchline.functions.columns import aliased_columns
from touchline.functions.times import loaded_before
from touchline.models import staging
from touchline.operators.concurrency import run_concurrently
from touchline.operators.joins import union_by_name
from touchline.operators.lineage import materialize
from touchline.plans import backfill, ingest, relational, transform, update
from touchline.schemas import LOAD_KEY, PARTITION_COLUMN, RAW_MATCHES
from touchline.sources import files
from touchline.sources.buckets import BucketSpec
from touchline.sources.database import Database
from touchline.sources.folders import new_work_path
from touchline.sources.tables import TableExistsError
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = "2026-01-01"


def _extract(
    table_name: str, responses: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(responses.sparkSession)
    ingest.ingest(warehouse, responses, [table_name])
    return warehouse.raw(table_name).read()


def _ingest_folder(dataset: Dataset, warehouse: Warehouse) -> str:
    """Load a folder's raw history and responses into the raw layer, and return the responses' batch label."""
    with warehouse.attempt(ingest.ORIGIN_FEED) as label:
        import_history = partial(ingest.import_raw, warehouse, dataset.raw_tables())
        run_concurrently(
            dataset.spark,
            import_history,
            partial(ingest.ingest, warehouse, dataset.responses(), label=label),
        )
    return label


def extract_teams(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the stored team pages to the raw teams table, all or nothing per run, and return it."""
    return _extract("raw_teams", Dataset(spark, data_dir).responses("teams"), warehouse)


def extract_squads(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the squad pages of each run's teams to the raw players table, and return it."""
    return _extract(
        "raw_players", Dataset(spark, data_dir).responses("teams", "squads"), warehouse
    )


def extract_matches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the stored matchweek pages to the raw matches table, and return it."""
    return _extract(
        "raw_matches", Dataset(spark, data_dir).responses("matches"), warehouse
    )


def failed_requests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine failed responses with their bodies, and return them with their failure reasons."""
    table = ingest.quarantine_failures(
        warehouse or Warehouse.scratch(spark), Dataset(spark, data_dir).responses()
    )
    return table.read().selectExpr(
        "endpoint",
        "run_id",
        "season_id",
        "team_id",
        "matchweek",
        "reason",
        "http_status",
        "error",
        "fetched_at",
    )


def ingest_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append all fetched runs to working copies of the three raw tables, and report the row count changes.

    Reruns append only new raw rows and responses. A restart returns the same report as an uninterrupted run.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return ingest.summarize_table_growth(
        warehouse, _ingest_folder(Dataset(spark, data_dir), warehouse)
    )


def backfill_seasons(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first: int = 2021,
    last: int = 2025,
    seasons_per_step: int = 5,
) -> DataFrame:
    """Backfill the raw tables for a range of seasons, skipping completed ones, and summarize each season."""
    warehouse = warehouse or Warehouse.scratch(spark)
    backfill.backfill(
        warehouse, Dataset(spark, data_dir).responses(), first, last, seasons_per_step
    )
    return backfill.summarize_seasons(warehouse, first, last)


def feed_to_standings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the stored responses, publish staging, run the key checks, and rebuild and return the mart."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _ingest_folder(Dataset(spark, data_dir), warehouse)
    mart, _ = transform.transform_and_check(warehouse)
    return mart


def fetch_to_standings(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    client: FeedClient | None = None,
) -> DataFrame:
    """Run the full daily pipeline: fetch the folder's runs, ingest, stage, check and return the mart.

    Uses ``client`` if given, otherwise the URL in ``spark.touchline.feed.url``. Raises if neither is set.
    """
    runs = Dataset(spark, data_dir).read("fetch_runs")
    client = client or fetch.create_client_from_config(spark)
    mart, _ = update.update_from_feed(
        warehouse or Warehouse.scratch(spark), runs, client
    )
    return mart


def replay_to_standings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay ``fetch_to_standings`` from the folder's stored responses, without calling any service."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    mart, _ = update.update_from_feed(
        warehouse,
        dataset.read("fetch_runs"),
        fetch.ReplayFeed.of_runs(dataset.responses()),
    )
    return mart


def replay_season(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first: int = 2025,
    last: int = 2025,
    matchweeks: int = 38,
) -> DataFrame:
    """Replay the ``fetch`` command, creating a new load of every recorded competition from the latest stored pages."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = fetch.ReplayFeed.of_pages(dataset.responses())
    return update.ingest_seasons(
        warehouse, dataset.read("team_responses"), first, last, matchweeks, feed
    )


def replay_pending_requests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Resume interrupted or partially failed runs from other runs' successful pages, and return recovery counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = fetch.ReplayFeed.of_pages(
        dataset.responses().filter(f"{FAILURE_REASON_EXPR} IS NULL")
    )
    return update.resume_runs(
        warehouse, dataset.read("fetch_runs"), dataset.responses(), feed
    )


def ingest_to_database(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    database: Database | None = None,
    schema: str = "raw",
    batches: int = 2,
) -> DataFrame:
    """Append all fetched runs to a database's three raw tables, and describe their columns as read back.

    Whole runs are assigned to batches round-robin, starting with run 1. Failed responses are quarantined
    in the warehouse. Defaults to an in-process database.
    """
    responses = Dataset(spark, data_dir).responses()
    database = database or Database.in_process(spark)
    ingest.quarantine_failures(warehouse or Warehouse.scratch(spark), responses)
    for batch_index in range(batches):
        relational.ingest(
            database,
            responses.filter(
                f"pmod(run_id, {batches}) = {(batch_index + 1) % batches}"
            ),
            schema,
        )
    return relational.describe(database, schema)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build all layers from the loads before ``cutoff``, append the later loads, and rebuild.

    Returns the relation inventory after each phase: views reflect the append immediately, while the mart
    changes only on rebuild. The first two phases run once per warehouse and are recorded in
    ``audit.build_phases``. Reruns import any new rows and rebuild.
    """
    raw_tables, warehouse = Dataset(
        spark, data_dir
    ).raw_tables(), warehouse or Warehouse.scratch(spark)
    before_cutoff = loaded_before(cutoff)
    phases_table = warehouse.table("build_phases", "audit")

    def get_inventory(phase: str) -> DataFrame:
        return transform.list_relations(warehouse).selectExpr(
            f"'{phase}' AS phase", "*"
        )

    ingest.import_raw(
        warehouse, {name: df.filter(before_cutoff) for name, df in raw_tables.items()}
    )
    if not phases_table.has("built"):
        transform.transform(warehouse)
        phases_table.append(get_inventory("built"), "built")
    ingest.import_raw(
        warehouse,
        {name: df.filter(f"NOT {before_cutoff}") for name, df in raw_tables.items()},
        "later",
    )
    if not phases_table.has("appended"):
        transform.publish_staging(warehouse, replace=False)
        phases_table.append(get_inventory("appended"), "appended")
    transform.transform(warehouse)
    return union_by_name([phases_table.read(), materialize(get_inventory("rebuilt"))])


def stage_bucketed_matches(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Store the match history bucketed by ``match_id``, and publish a staging view that needs no shuffle.

    Reruns append only new rows. Defaults to one bucket per shuffle partition. An existing table keeps
    the bucket layout it was created with.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    model = staging.MATCHES
    bucket_spec = BucketSpec(
        "match_id", buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    table = warehouse.table(
        model.raw_table, "raw", PARTITION_COLUMN, buckets=bucket_spec
    )
    ingest.import_rows(table, Dataset(spark, data_dir).read(model.raw_table))
    warehouse.publish_view(model.query(table.name), model.name)
    return warehouse.read(model.name)


def load_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Append the team loads before ``cutoff``, then the rest, to one table, and report row counts per write."""
    teams = Dataset(spark, data_dir).read("raw_teams")
    table = (warehouse or Warehouse.scratch(spark)).table("teams", "loads")
    reports = []
    for attempt, condition in enumerate(
        [loaded_before(cutoff), f"NOT {loaded_before(cutoff)}"], start=1
    ):
        write_result = table.write(teams.filter(condition), "append")
        metrics = aliased_columns(
            attempt=f"{attempt}",
            rows_written=f"{write_result.rows}L",
            rows_stored="count(*)",
        )
        reports.append(table.read().agg(*metrics))
    return union_by_name(reports)


def load_replace(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the player history, then overwrite its data and schema with a projection of the current squads."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("players", "loads")
    table.write(dataset.read("raw_players"), "replace")
    table.write(
        dataset.squads().selectExpr(
            "team_id", "season_id", "player_id", "display_name", "loaded_at"
        ),
        "replace",
    )
    return warehouse.read("players", "loads")


def load_if_absent(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the match loads before ``cutoff``, then all loads, in fail-if-exists mode, and report each outcome."""
    matches = Dataset(spark, data_dir).read("raw_matches")
    table = (warehouse or Warehouse.scratch(spark)).table("matches", "loads")
    reports = []
    for attempt, input_df in enumerate(
        [matches.filter(loaded_before(cutoff)), matches], start=1
    ):
        try:
            outcome, input_count = "written", table.write(input_df, "fail").rows
        except TableExistsError as error:
            log.warning("write refused: %s", error)
            outcome, input_count = "refused", input_df.count()
        metrics = aliased_columns(
            attempt=f"{attempt}",
            outcome=f"'{outcome}'",
            rows_offered=f"{input_count}L",
            rows_stored="count(*)",
            last_loaded_at="max(loaded_at)",
        )
        reports.append(table.read().agg(*metrics))
    return union_by_name(reports)


def load_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    schema: str = "raw",
    table: str = "raw_teams",
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the raw teams into a database using each write mode, and read them back.

    Tests a connection end to end: append, replace with the loads before ``cutoff``, append the rest,
    then attempt a write in fail mode, which should be rejected. Defaults to an in-process database.
    """
    teams = Dataset(spark, data_dir).read("raw_teams")
    database = database or Database.in_process(spark)
    database.load(teams, table, schema, "append")
    database.load(
        teams.filter(loaded_before(cutoff)), table, schema, "replace", index_by=LOAD_KEY
    )
    database.load(teams.filter(f"NOT {loaded_before(cutoff)}"), table, schema, "append")
    try:
        database.load(teams, table, schema, "fail")
    except TableExistsError as error:
        log.warning("write refused: %s", error)
    return database.read(table, schema, split_by=LOAD_KEY)


def export_matches_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the current matches to a new ``folder`` of CSV files, and read them back."""
    folder = folder or new_work_path(spark, "export")
    files.write_csv(Dataset(spark, data_dir).matches(), folder)
    return files.read_csv(spark, folder, RAW_MATCHES)
