"""Per-worker caching to avoid recomputing the same word in every batch. Results never depend on the cache state."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from touchline.llm import batches

Value = TypeVar("Value")


class WordCache:
    """An LRU cache of one function's per-word results, holding up to ``limit`` bytes of words."""

    def __init__(self, limit: int = 6 * batches.MEGABYTE):
        self._limit, self._recent = limit, None

    def results(
        self, words: pa.Array, compute: Callable[[np.ndarray], pa.Array]
    ) -> pa.Array:
        """Return one result for each of the distinct ``words``. ``compute`` receives the indices of cache misses."""
        if self._recent is None:
            results = compute(np.arange(len(words)))
            older_entries = []
        else:
            positions = (
                pc.index_in(self._recent["word"], words).fill_null(-1).to_numpy()
            )
            hits = positions[positions >= 0]
            older_entries = [self._recent.filter(positions < 0)]
            misses = np.delete(np.arange(len(words)), hits)
            results = pa.concat_arrays(
                [self._recent["result"].filter(positions >= 0), compute(misses)]
            )
            results = results.take(np.argsort(np.concatenate([hits, misses])))
        entries = pa.concat_batches(
            [pa.record_batch({"word": words, "result": results}), *older_entries]
        )
        self._recent = entries[
            : np.searchsorted(
                batches.texts_to_bytes(entries["word"])[1], self._limit, "right"
            )
            - 1
        ]
        return results


def worker_singleton(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Return a getter for one copy of ``value`` shared by a worker's tasks. New workers start from the original."""
    # A worker keeps broadcast values between tasks, whereas the closure is deserialised again for each task.
    broadcast_cache = spark.sparkContext.broadcast({})
    return lambda: broadcast_cache.value.setdefault("value", value)
