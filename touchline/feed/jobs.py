"""Jobs that plan, fetch and audit feed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.dataset import Dataset
from touchline.feed import drift, fetch, requests, responses
from touchline.feed.client import FeedClient
from touchline.functions.columns import aliased_columns
from touchline.sources.warehouse import Warehouse

_OUTCOME_EXPR = f"coalesce({responses.FAILURE_REASON_EXPR}, 'ok')"


def _fetch_and_summarize(
    dataset: Dataset, feed: fetch.Feed, source: str, warehouse: Warehouse | None
) -> DataFrame:
    landing_table = fetch.get_landing_table(
        warehouse or Warehouse.scratch(dataset.spark)
    )
    responses_df = fetch.fetch_runs(dataset.read("fetch_runs"), feed, landing_table)
    return responses_df.groupBy(
        "run_id",
        "endpoint",
        *aliased_columns(source=f"'{source}'", outcome=_OUTCOME_EXPR),
    ).agg(
        *aliased_columns(
            requests="count(*)", body_bytes="coalesce(sum(octet_length(body)), 0)"
        )
    )


def request_grid(
    spark: SparkSession, data_dir: str, limit: int = requests.PAGE_LIMIT
) -> DataFrame:
    """Return the team and matchweek requests required by each run."""
    return requests.grid(Dataset(spark, data_dir).read("fetch_runs"), limit).drop(
        "team_id", "loaded_at"
    )


def squad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the squad requests for the teams fetched by each run."""
    return requests.build_squad_requests(
        Dataset(spark, data_dir).responses("teams")
    ).drop("endpoint", "matchweek", "loaded_at")


def resume_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending requests of interrupted or partially failed runs."""
    dataset = Dataset(spark, data_dir)
    return requests.get_pending_requests(
        dataset.read("fetch_runs"), dataset.responses()
    ).drop("competition_id", "loaded_at", "path")


def run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected, done, failed and missing requests per run and endpoint."""
    dataset = Dataset(spark, data_dir)
    state_count_exprs = {
        state: f"count_if(state = '{state}')" for state in ("done", "failed", "missing")
    }
    expected_df = requests.get_expected_requests(
        dataset.read("fetch_runs"), dataset.responses()
    )
    return expected_df.groupBy("run_id", "endpoint").agg(
        *aliased_columns(expected="count(*)", **state_count_exprs)
    )


def discarded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs whose teams and squads are excluded because a team page failed, with the failed seasons."""
    discarded_df = responses.discarded_runs(Dataset(spark, data_dir).responses("teams"))
    return discarded_df.selectExpr(
        "* EXCEPT (failed_seasons)",
        "array_join(CAST(failed_seasons AS array<string>), ',') AS failed_seasons",
    )


def fetch_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    client: FeedClient | None = None,
) -> DataFrame:
    """Fetch all team and matchweek requests, store the responses and return the outcome of each.

    If no ``client`` is given, the responses stored in ``data_dir`` are replayed.
    """
    dataset = Dataset(spark, data_dir)
    landing_table = fetch.get_landing_table(warehouse or Warehouse.scratch(spark))
    feed = client or fetch.ReplayFeed.of_runs(dataset.responses("teams", "matches"))
    responses_df = fetch.fetch_new_requests(
        requests.grid(dataset.read("fetch_runs")), feed, landing_table
    )
    return responses_df.filter("endpoint <> 'squads'").selectExpr(
        "run_id",
        "endpoint",
        "season_id",
        "matchweek",
        f"{_OUTCOME_EXPR} AS outcome",
        "http_status",
        "md5(body) AS body_md5",
    )


def fetch_live_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    client: FeedClient | None = None,
) -> DataFrame:
    """Fetch each run's teams, squads and matches with rate limiting, and count the stored responses by outcome.

    Uses ``client`` if given, otherwise the URL in ``spark.touchline.feed.url``. Raises an error if neither is set.
    """
    return _fetch_and_summarize(
        Dataset(spark, data_dir),
        client or fetch.create_client_from_config(spark),
        "live",
        warehouse,
    )


def replay_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Simulate ``fetch_live_feed`` by replaying the responses stored in ``data_dir``, without calling any service."""
    dataset = Dataset(spark, data_dir)
    return _fetch_and_summarize(
        dataset, fetch.ReplayFeed.of_runs(dataset.responses()), "replay", warehouse
    )


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in feed payloads, to detect schema drift."""
    return drift.build_field_inventory(Dataset(spark, data_dir).responses())


def lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable values in numeric feed fields, which are loaded into the raw tables as null."""
    return drift.find_unparseable_numbers(Dataset(spark, data_dir).responses())


def full_pages(
    spark: SparkSession, data_dir: str, limit: int = requests.PAGE_LIMIT
) -> DataFrame:
    """Return the team and match pages that reached the record limit and may be truncated."""
    return drift.find_pages_at_limit(
        Dataset(spark, data_dir).responses("teams", "matches"), limit
    )
