"""Exact substring deduplication: remove long repeated byte strings using a distributed suffix array.

A *window* is a byte string of the given length within one document. Its *anchor* is its minimiser (the substring
with the smallest hash), so equal windows have the same anchor at the same offset, and adjacent windows usually
share one. A *passage* is a run of windows that share an anchor. Anchors partition the suffix array into buckets
that are sorted independently:

1. An anchor that occurs only once needs no sorting. These are identified without shuffling any text.
2. Every other bucket is sorted with deep-shallow suffix sorting, duplicates included, and the earliest of each
   group of equal windows is marked as the first occurrence.
3. A bucket too large for one task is first deduplicated to the earliest copy of each passage, including map-side,
   so duplicates do not create a hot key. If it is still too large, it is repartitioned by whole-window hash instead.

Every window that is not a first occurrence is a repeat. Hashes are only used for partitioning; equality is always
decided by comparing bytes.

Texts are never truncated, duplicate rows get identical results, and empty input produces empty output.
Other columns are preserved, including null values, unless an output column of the same name overwrites them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.llm import batches
from touchline.llm.documents import (
    KEY,
    Corpus,
    annotate,
    releasing_shuffles,
    unique_column_name,
)
from touchline.llm.suffix_sort import uint64_view, suffix_ranks
from touchline.operators.lineage import (
    delete_checkpoints,
    materialize,
    materialize_with_metrics,
)
from touchline.operators.sequences import split_hot_keys

# A run of windows is packed into one integer: its start in the high bits and its length in this many low bits.
_RUN_BITS = 17
_WINDOWS_PER_SCAN = 1 << 16
_WINDOWS_PER_SORT = 1 << 17


class _Passages(NamedTuple):
    """The passages in a batch: each one's start position, row index, window count, anchor hash and anchor offset."""

    firsts: np.ndarray
    rows: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    leads: np.ndarray


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    bucket_limit: int = 2000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that also starts earlier in the input.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document; overlapping
    occurrences count. Adds ``n_bytes``, ``removed`` (the maximal byte spans, with an exclusive ``end``) and ``kept``
    (the remaining bytes). With ``whole_characters``, spans expand to character boundaries so ``kept`` is valid UTF-8.
    Null texts are treated as empty, and short texts are kept intact. See ``Corpus`` for null and duplicate ids.
    ``bucket_limit`` caps the passages per anchor that a task sorts together and does not affect the result.
    """
    if not 16 <= length <= 4096:
        raise ValueError("length must be from 16 to 4096 bytes")
    corpus = Corpus(docs, doc_id, text)
    runs_col = unique_column_name(docs)
    with releasing_shuffles(docs.sparkSession):
        anchor_summary = materialize(
            _find_unique_and_hot_anchors(corpus.texts(), length, bucket_limit)
        )
        unique_runs = anchor_summary.filter("anchor IS NULL").drop("anchor")
        hot_anchors, metrics = materialize_with_metrics(
            anchor_summary.selectExpr("anchor", "true AS crowded").dropna()
        )
        shared_passages = _extract_shared_passages(
            corpus.texts().join(unique_runs, KEY, "left"), length
        )
        passages = materialize(
            shared_passages.join(hot_anchors, "anchor", "left"), compression="zstd"
        )
        sortable = passages.filter("crowded IS NULL").drop("crowded")
        if metrics["rows"]:
            sortable = sortable.unionByName(
                _split_hot_anchors(passages.filter("crowded"), length, bucket_limit)
            )
        shared_first_runs = _collect_runs_by_document(
            _find_first_occurrence_runs(sortable, length)
        )
        grouped_runs = unique_runs.union(shared_first_runs).groupBy(*KEY)
        first_occurrences = materialize(
            grouped_runs.agg(F.flatten(F.collect_list("runs")).alias(runs_col))
        )
    delete_checkpoints(anchor_summary, hot_anchors, passages)

    def deduplicate_batch(texts: pa.Array, runs: pa.ListArray) -> dict:
        return _remove_repeated_windows(texts, runs, length, whole_characters)

    schema = "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return annotate(
        corpus.attach(first_occurrences),
        deduplicate_batch,
        schema,
        text,
        F.col(runs_col),
    ).drop(runs_col)


def _find_unique_and_hot_anchors(
    texts: DataFrame, length: int, bucket_limit: int
) -> DataFrame:
    """Return each document's runs whose anchor is unique, and each hot ``anchor`` with over ``bucket_limit`` runs."""

    def extract_anchors(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(record_batches):
            data, offsets = batches.texts_to_bytes(batch["text"])
            for passages in _iter_passages(data, offsets, length):
                runs = (
                    passages.firsts - offsets[passages.rows]
                ) << _RUN_BITS | passages.windows
                yield _build_keyed_batch(
                    batch, passages.rows, anchor=passages.anchors, run=runs
                )

    occurrences = texts.mapInArrow(
        extract_anchors, "id long, variant long, anchor long, run long"
    )
    agg_exprs = aliased_columns(
        id="max(id)", variant="max(variant)", run="max(run)", times="count(*)"
    )
    unique_or_hot = (
        occurrences.groupBy("anchor")
        .agg(*agg_exprs)
        .filter(f"times = 1 OR times > {bucket_limit}")
    )
    return unique_or_hot.groupBy(
        *KEY, *aliased_columns(anchor="IF(times > 1, anchor, NULL)")
    ).agg(F.collect_list("run").alias("runs"))


def _extract_shared_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return the passages outside each text's unique-anchor ``runs``, with their bytes."""

    def extract_passages(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(record_batches):
            data, offsets = batches.texts_to_bytes(batch["text"])
            unique_starts, unique_ends = _run_bounds(batch["runs"], offsets)
            for passages in _iter_passages(data, offsets, length):
                num_started, num_ended = (
                    np.searchsorted(bounds, passages.firsts, "right")
                    for bounds in (unique_starts, unique_ends)
                )
                starts, rows, window_counts, anchors, anchor_offsets = (
                    column[num_started == num_ended] for column in passages
                )
                sizes = window_counts + length - 1
                content = batches.bytes_to_binary_array(
                    data[batches.concat_ranges(starts, sizes)],
                    batches.lengths_to_offsets(sizes),
                )
                yield _build_keyed_batch(
                    batch,
                    rows,
                    start=starts - offsets[rows],
                    anchor=anchors,
                    lead=anchor_offsets,
                    content=content,
                )

    return texts.mapInArrow(
        extract_passages,
        "id long, variant long, start long, anchor long, lead long, content binary",
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    earliest = passages.groupBy("anchor", "lead", "content").agg(
        F.min(F.struct(*KEY, "start")).alias("first")
    )
    return earliest.select("first.*", "anchor", "lead", "content")


def _split_hot_anchors(
    hot_passages: DataFrame, length: int, bucket_limit: int
) -> DataFrame:
    """Deduplicate and re-key passages to at most ``bucket_limit`` per anchor. Only repeated content is dropped."""
    within_limit, over_limit = split_hot_keys(
        materialize(_deduplicate_passages(hot_passages), compression="zstd"),
        ["anchor"],
        bucket_limit,
    )
    return (
        within_limit
        if over_limit is None
        else within_limit.unionByName(
            _deduplicate_passages(_explode_windows(over_limit, length))
        )
    )


def _explode_windows(passages: DataFrame, length: int) -> DataFrame:
    """Explode passages into one passage per window, using the hash of the whole window as its anchor."""
    exploded = passages.selectExpr(
        "*", f"explode(sequence(0, length(content) - {length})) AS shift"
    )
    window_expr = f"substring(content, shift + 1, {length})"
    return exploded.select(
        *KEY,
        *aliased_columns(
            start="start + shift",
            anchor=f"xxhash64({window_expr})",
            lead="0L",
            content=window_expr,
        ),
    )


def _find_first_occurrence_runs(passages: DataFrame, length: int) -> DataFrame:
    """Sort the suffixes in each bucket and return the runs of windows that are first occurrences."""

    def find_in_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, group_offsets in batches.rebatch_by_group(record_batches, "anchor"):
            window_counts = (
                np.diff(batches.texts_to_bytes(batch["content"])[1]) - length + 1
            )
            for group_slice in batches.slice_by_size(
                np.add.reduceat(window_counts, group_offsets[:-1]), _WINDOWS_PER_SORT
            ):
                yield _first_occurrence_batch(
                    batch[
                        group_offsets[group_slice.start] : group_offsets[
                            group_slice.stop
                        ]
                    ],
                    length,
                )

    ordered = passages.repartition("anchor").sortWithinPartitions(
        "anchor", *KEY, "start"
    )
    return ordered.mapInArrow(find_in_partition, "id long, variant long, run long")


def _first_occurrence_batch(passages: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the first-occurrence runs in a batch. Passages must be in corpus order within each anchor."""
    data, offsets = batches.texts_to_bytes(passages["content"])
    window_counts = np.diff(offsets) - length + 1
    rows = batches.owners(window_counts)
    window_offsets = batches.concat_ranges(0, window_counts)
    anchor_ids = np.cumsum(batches.row_change_mask(passages["anchor"].to_numpy())) - 1
    buckets = (anchor_ids * length + passages["lead"].to_numpy())[rows] - window_offsets
    ranks = suffix_ranks(data, offsets[rows] + window_offsets, buckets, length)

    earliest = np.full(len(ranks), len(ranks))
    np.minimum.at(earliest, ranks, np.arange(len(ranks)))
    (first_seen,) = np.nonzero(earliest[ranks] == np.arange(len(ranks)))
    (run_boundaries,) = np.nonzero(
        batches.row_change_mask(
            first_seen - np.arange(len(first_seen)), rows[first_seen]
        )
    )
    start_windows = first_seen[run_boundaries]
    run_lengths = np.diff(run_boundaries, append=len(first_seen))
    starts = (
        passages["start"].to_numpy()[rows[start_windows]]
        + window_offsets[start_windows]
    )
    return _build_keyed_batch(
        passages, rows[start_windows], run=starts << _RUN_BITS | run_lengths
    )


def _collect_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*KEY).agg(F.collect_list("run").alias("runs"))


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name].take(rows) for name in KEY}, **columns}
    )


def _run_bounds(
    runs: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and ends of all rows' runs, as byte positions in the batch."""
    row_offsets = np.repeat(offsets[:-1], runs.value_lengths().fill_null(0).to_numpy())
    batch_runs = np.sort(runs.flatten().to_numpy() + (row_offsets << _RUN_BITS))
    return batch_runs >> _RUN_BITS, (batch_runs >> _RUN_BITS) + batch_runs % (
        1 << _RUN_BITS
    )


def _iter_passages(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[_Passages]:
    """Yield the passages of a batch, one chunk at a time. A passage that crosses a chunk boundary is split in two."""
    anchor_bytes = 32 if length >= 64 else 8
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_SCAN):
        chunk = data[base : base + _WINDOWS_PER_SCAN + length - 1]
        minimisers = _minimiser_positions(chunk, length, anchor_bytes)
        is_start = batches.row_change_mask(minimisers)
        doc_offsets = (
            offsets[slice(*np.searchsorted(offsets, [base, base + len(chunk) + 1]))]
            - base
        )
        boundaries = np.concatenate([doc_offsets, doc_offsets - length + 1])
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True

        starts = np.flatnonzero(is_start)
        rows = np.searchsorted(offsets, base + starts, "right") - 1
        within_doc = base + starts + length <= offsets[rows + 1]
        starts, rows, window_counts = (
            starts[within_doc],
            rows[within_doc],
            np.diff(starts, append=len(is_start))[within_doc],
        )
        anchor_positions = minimisers[starts].astype(np.int64)
        hashes = np.zeros(len(starts), np.uint64)
        for byte_offset in range(0, anchor_bytes, 8):
            hashes = batches.splitmix64(
                hashes + uint64_view(chunk)[anchor_positions + byte_offset]
            )
        yield _Passages(
            base + starts,
            rows,
            window_counts,
            hashes.view(np.int64),
            anchor_positions - starts,
        )


def _minimiser_positions(
    chunk: np.ndarray, length: int, anchor_bytes: int
) -> np.ndarray:
    """Return the start position of each window's leftmost minimum-hash substring.

    Both the hash and the sliding minimum are computed by doubling the covered span on each iteration.
    """
    hashes, span = chunk.astype(np.uint32), 1
    while span < anchor_bytes:
        hashes = (hashes[:-span] * 0x9E3779B1 + hashes[span:]) * 0x85EBCA6B
        hashes ^= hashes >> 15
        span *= 2
    minima = hashes << _RUN_BITS | np.arange(len(hashes), dtype=np.uint32)
    span = 1
    while step := min(span, length - anchor_bytes + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima & (1 << _RUN_BITS) - 1


def _remove_repeated_windows(
    texts: pa.Array,
    first_occurrences: pa.ListArray,
    length: int,
    whole_characters: bool,
) -> dict:
    """Remove the bytes of all windows outside the first-occurrence runs."""
    data, offsets = batches.texts_to_bytes(texts)
    starts, ends = _run_bounds(first_occurrences, offsets)
    # Treat each text's tail, where no window starts, as a first-occurrence run, so the gaps between runs are the repeats.
    tail_starts = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    repeat_starts = np.sort(np.concatenate([[0], ends, offsets[1:]]))[:-1]
    repeat_ends = np.sort(np.concatenate([starts, tail_starts]))
    is_nonempty = repeat_starts < repeat_ends
    starts = repeat_starts[is_nonempty]
    ends = repeat_ends[is_nonempty] + length - 1
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]

    rows = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = batches.row_change_mask(rows) | (starts > np.roll(ends, 1))
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    segment_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    return {
        "n_bytes": np.diff(offsets),
        "removed": batches.to_list_array(spans, span_offsets),
        "kept": batches.bytes_to_binary_array(
            kept_bytes,
            offsets - batches.lengths_to_offsets(ends - starts)[span_offsets],
        ),
    }
