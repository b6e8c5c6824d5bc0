"""Execute a table of requests on the executors and store each response once."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from touchline.feed import client as client_module
from touchline.feed import requests as feed_requests
from touchline.feed.client import FeedClient, replay
from touchline.feed.responses import (
    FAILURE_REASON_EXPR,
    PAGE_ID_EXPR,
    REQUEST_ID_EXPR,
    with_request_id,
    disable_broadcast,
    filter_since_earliest_load,
)
from touchline.operators.joins import union_by_name
from touchline.operators.latest import latest_row
from touchline.operators.lineage import (
    delete_checkpoints,
    materialize,
    materialize_with_metrics,
)
from touchline.schemas import RESPONSES, to_ddl, drop_columns
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse

cloudpickle.register_pickle_by_value(client_module)

FEED_URL_SETTING = "spark.touchline.feed.url"
_HEADER_SETTING_PREFIX = "spark.touchline.feed.header."
_REQUEST_COLUMNS = list(
    drop_columns(RESPONSES, "fetched_at", "http_status", "error", "body")
)

# Squad requests are derived from team pages, so they are sent in a second phase.
_FIRST = "endpoint <> 'squads'"
_SECOND = "endpoint = 'squads'"


@dataclass(frozen=True)
class ReplayFeed:
    """A feed that replays stored responses. Requests are joined to ``answers`` on the ``key`` expression."""

    answers: DataFrame
    key: str

    @classmethod
    def of_runs(cls, responses: DataFrame) -> ReplayFeed:
        """Create a feed that returns the response each request received in its recorded run."""
        return cls(responses, REQUEST_ID_EXPR)

    @classmethod
    def of_pages(cls, responses: DataFrame) -> ReplayFeed:
        """Create a feed that returns the latest response for each page across all runs."""
        return cls(responses, PAGE_ID_EXPR)

    def attach(self, requests: DataFrame, endpoint_filter: str) -> DataFrame:
        """Left join the requests to the recorded response columns that the ``replay`` transport reads."""
        recorded_responses = self.answers.filter(endpoint_filter).selectExpr(
            f"{self.key} AS _recording",
            "fetched_at AS recorded_at",
            "run_id AS recorded_run",
            "http_status AS recorded_status",
            "error AS recorded_error",
            "body AS recorded_body",
        )
        latest_responses = disable_broadcast(
            latest_row(recorded_responses, ["_recording"], "recorded_at")
        )
        return requests.selectExpr("*", f"{self.key} AS _recording").join(
            latest_responses, "_recording", "left"
        )


# The source of responses. There is no automatic fallback to a replay.
Feed = FeedClient | ReplayFeed


def get_landing_table(warehouse: Warehouse) -> Table:
    """Return the landing table that holds fetched responses until they are ingested."""
    return warehouse.table("responses", "landing", partition_by="endpoint")


def get_retry_table(warehouse: Warehouse) -> Table:
    """Return the table that holds responses to retried requests."""
    return warehouse.table("retries", "landing", partition_by="endpoint")


def create_client_from_config(spark: SparkSession) -> FeedClient:
    """Create a rate-limited client for the URL in the required ``spark.touchline.feed.url`` setting.

    Each ``spark.touchline.feed.header.<Name>`` setting adds a request header.
    """
    base_url = spark.conf.get(FEED_URL_SETTING, None)
    if not base_url:
        raise ValueError(
            f"pass a client or set {FEED_URL_SETTING}; the replay_* jobs work on stored responses"
        )
    settings = spark.conf.getAll.items()
    return FeedClient(
        base_url,
        {
            key.removeprefix(_HEADER_SETTING_PREFIX): value
            for key, value in settings
            if key.startswith(_HEADER_SETTING_PREFIX)
        },
    )


def fetch_new_requests(
    requests: DataFrame,
    feed: Feed,
    response_table: Table,
    endpoint_filter: str = "true",
) -> DataFrame:
    """Send the requests with no response in ``response_table``, append the responses and return the full table.

    Failed requests count as fetched; only ``resume`` retries them. ``endpoint_filter`` is a SQL predicate that
    all the requests satisfy, which lets a replay skip reading other pages.
    """
    pending = with_request_id(requests)
    if response_table.exists():
        pending = pending.join(
            with_request_id(
                filter_since_earliest_load(response_table.read(), requests)
            ),
            "_request",
            "anti",
        )
    _fetch_and_append(pending, feed, response_table, "fetch", endpoint_filter)
    return response_table.read()


def fetch_runs(runs: DataFrame, feed: Feed, response_table: Table) -> DataFrame:
    """Fetch teams and matches, then the squads of the returned teams. Return the responses for ``runs``."""

    def filter_to_runs(responses: DataFrame) -> DataFrame:
        return filter_since_earliest_load(responses, runs).join(runs, "run_id", "semi")

    first_phase_responses = fetch_new_requests(
        feed_requests.grid(runs), feed, response_table, _FIRST
    )
    return filter_to_runs(
        fetch_new_requests(
            feed_requests.build_squad_requests(filter_to_runs(first_phase_responses)),
            feed,
            response_table,
            _SECOND,
        )
    )


def resume(
    runs: DataFrame, responses: DataFrame, feed: Feed, retry_table: Table, attempt: str
) -> DataFrame:
    """Retry the runs' pending requests once and return the responses from ``merge_successful_retries``.

    Successful requests are never repeated. Responses are stored in ``retry_table`` under the label
    ``attempt``, so reusing a label continues an interrupted attempt and a new label starts another retry.
    """
    run_metadata = runs.select("run_id", "competition_id", "loaded_at")
    for endpoint_filter in (_FIRST, _SECOND):
        pending = feed_requests.get_pending_requests(
            runs, merge_successful_retries(responses, retry_table)
        ).filter(endpoint_filter)
        retry_requests = with_request_id(
            pending.drop("competition_id", "loaded_at").join(run_metadata, "run_id")
        )
        if attempt_batches := retry_table.labelled(attempt):
            retry_requests = retry_requests.join(
                with_request_id(retry_table.read_batches(attempt_batches)),
                "_request",
                "anti",
            )
        _fetch_and_append(retry_requests, feed, retry_table, attempt, endpoint_filter)
    return merge_successful_retries(responses, retry_table)


def merge_successful_retries(responses: DataFrame, retry_table: Table) -> DataFrame:
    """Union the responses with successful retries, which supersede failed responses. Failed retries are ignored."""
    return (
        union_by_name(
            [responses, retry_table.read().filter(f"{FAILURE_REASON_EXPR} IS NULL")]
        )
        if retry_table.exists()
        else responses
    )


def _fetch_and_append(
    pending: DataFrame,
    feed: Feed,
    response_table: Table,
    label: str,
    endpoint_filter: str,
) -> None:
    """Send the pending requests and append the responses to ``response_table``.

    Fetching has side effects, so the write is its only consumer. A retried task refetches its own pages, but they
    are stored only once. Responses are committed in batches (waves), so an interruption loses at most one wave.
    Requests are materialized once and partitioned by wave, so the cost per wave is independent of the wave count.
    """
    if isinstance(feed, ReplayFeed):
        # A replay calls no live service, so it uses all cores and needs no throttling or incremental commits.
        num_workers = pending.sparkSession.sparkContext.defaultParallelism
        pending = feed.attach(pending, endpoint_filter)
        feed = FeedClient(
            "replay:",
            transport=replay,
            parallel_requests=num_workers,
            pause=(0, 0),
            wave_size=None,
        )

    def fetch_responses(requests: DataFrame) -> DataFrame:
        repartitioned = requests.repartition(feed.parallel_requests, "_request")
        return repartitioned.mapInArrow(
            partial(feed.answer_batches, _REQUEST_COLUMNS), to_ddl(RESPONSES)
        )

    if not feed.wave_size:
        response_table.append(fetch_responses(pending), label)
        return
    pending, metrics = materialize_with_metrics(pending)
    num_waves = max(
        math.ceil(metrics["rows"] / (feed.wave_size * feed.parallel_requests)), 1
    )
    requests_by_wave = materialize(
        pending.selectExpr(
            "*", f"pmod(xxhash64(_request), {num_waves}) AS wave"
        ).repartition("wave"),
        "wave",
    )
    response_table.append_each(
        (
            fetch_responses(requests_by_wave.filter(f"wave = {wave}"))
            for wave in range(num_waves)
        ),
        label,
    )
    delete_checkpoints(pending, requests_by_wave)
