"""Feed client code that runs inside executor tasks.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

from __future__ import annotations

import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext

_RESPONSE_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us")),
        ("http_status", pa.int32()),
        ("error", pa.string()),
        ("body", pa.string()),
    ]
)
_PAGES_PER_BATCH = 200
_THROTTLED_ENDPOINTS = ("squads", "matches")


@dataclass(frozen=True)
class Request:
    """An HTTP request passed to a transport. ``row`` is its source row in the request table."""

    url: str
    headers: Mapping[str, str]
    timeout: float
    row: Mapping[str, object]


# A transport returns the HTTP status and body, and raises if no response is received.
Transport = Callable[[Request], tuple[int, str | None]]


def http_get(request: Request) -> tuple[int, str]:
    """Send a single GET request. This is the transport for a live service."""
    url = urllib.parse.quote(request.url, safe=":/?&=%@[]")
    try:
        response = urllib.request.urlopen(
            urllib.request.Request(url, headers=dict(request.headers)),
            timeout=request.timeout,
        )
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


def replay(request: Request) -> tuple[int, str | None]:
    """Return the recorded response joined to the request row. This is the transport for replaying a run."""
    if request.row["recorded_status"] is None:
        raise ConnectionError(request.row["recorded_error"] or "no answer was recorded")
    return request.row["recorded_status"], request.row["recorded_body"]


@dataclass(frozen=True)
class FeedClient:
    """A rate-limited client for the feed.

    At most ``parallel_requests`` requests are in flight at once. A worker sleeps between ``pause[0]`` and
    ``pause[1]`` seconds after each successful squad or match request. With multiple workers, each also starts these
    requests only in its own time slots, and consecutive slots are spaced by the same interval. Adding workers
    therefore hides response latency but never raises the overall rate limit. Requests are not retried. Responses
    are committed after about ``wave_size`` requests per worker, or all at once if ``wave_size`` is None.
    """

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict)
    transport: Transport = http_get
    timeout: float = 30.0
    parallel_requests: int = 1
    pause: tuple[float, float] = (1.0, 2.0)
    wave_size: int | None = 200

    def next_slot(self, worker_id: int, now: float) -> float:
        """Return the next time at which the given worker may start a request.

        Slots are derived from the clock alone and assigned round-robin. Workers therefore need no coordination,
        and a delayed or retried task cannot send a burst of requests to catch up.
        """
        min_pause, max_pause = self.pause

        def get_slot_start(slot: int) -> float:
            return (
                slot * (min_pause + max_pause)
                + random.Random(slot).uniform(0, max_pause - min_pause)
            ) / 2

        slot = int(2 * now / (min_pause + max_pause))
        slot += (worker_id - slot) % self.parallel_requests
        return (
            get_slot_start(slot)
            if get_slot_start(slot) > now
            else get_slot_start(slot + self.parallel_requests)
        )

    def answer(self, row: Mapping[str, object], worker_id: int = 0) -> dict:
        """Send one request. Errors are recorded rather than raised, so they do not affect other requests."""
        is_throttled = row["endpoint"] in _THROTTLED_ENDPOINTS and any(self.pause)
        if is_throttled and self.parallel_requests > 1:
            time.sleep(self.next_slot(worker_id, now := time.time()) - now)
        status = body = error = None
        try:
            url = f"{self.base_url.rstrip('/')}{row['path']}"
            status, body = self.transport(Request(url, self.headers, self.timeout, row))
        except Exception as exc:
            error = str(exc) or type(exc).__name__
        fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
        if is_throttled and status is not None and status < 400:
            time.sleep(random.uniform(*self.pause))
        return {
            "fetched_at": fetched_at,
            "http_status": status,
            "error": error,
            "body": body,
        }

    def answer_batches(
        self, kept: list[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send a partition's requests sequentially, yielding responses in small batches to bound memory use.

        ``kept`` lists the request columns to pass through to the output.
        """
        worker_id = TaskContext.get().partitionId()
        for batch in batches:
            for offset in range(0, batch.num_rows, _PAGES_PER_BATCH):
                request_batch = batch.slice(offset, _PAGES_PER_BATCH)
                response_batch = pa.RecordBatch.from_pylist(
                    [self.answer(row, worker_id) for row in request_batch.to_pylist()],
                    _RESPONSE_SCHEMA,
                )
                yield pa.RecordBatch.from_arrays(
                    request_batch.select(kept).columns + response_batch.columns,
                    kept + _RESPONSE_SCHEMA.names,
                )
