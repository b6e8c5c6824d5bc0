"""Pack tokenised documents into training sequences with the sum-of-squares bin packing algorithm.

Based on Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin packing"
(JACM 2006). ``tokenise_and_split`` splits documents into pieces, ``pack_pieces`` assigns the pieces to sequences
and ``assemble_sequences`` builds the padded sequences.

Texts are never truncated, and empty input produces empty output. ``pack_pieces`` preserves other columns,
including null values, and overwrites any that share a name with an output column.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import batches
from touchline.llm.documents import apply_to_columns, clean_text_column
from touchline.llm.token_ids import TokenizerFile
from touchline.llm.word_memory import worker_singleton

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_UNAVAILABLE = 1 << 40
_PIECES_PER_BATCH = 1024
_LOOKAHEAD_WINDOWS = 512


def tokenise_and_split(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    window: int,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split the token ids into full windows plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (encoded as little-endian unsigned 32-bit
    integers); other columns are dropped. A null or empty text produces one piece containing only the end id.
    Duplicate rows and rows with a null id are processed like any other.
    """
    get_tokenizer = worker_singleton(docs.sparkSession, tokenizer)

    def tokenise_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(
            record_batches, 6 * batches.MEGABYTE
        ):
            encoded = get_tokenizer().encode(batch["text"])
            batches.release_memory()
            for row_slice in batches.slice_by_size(
                encoded.value_lengths().to_numpy(), batches.MEGABYTE // 4
            ):
                yield _pieces(
                    batch["doc_id"][row_slice], encoded[row_slice], window, end_id
                )

    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        clean_text_column(text).alias("text"),
    )
    return texts.mapInArrow(
        tokenise_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, window: int, shards: int, least_gap: int | None = None
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length`` columns.

    Pieces are hash-partitioned into ``shards``, and each shard is packed online in hash order, so the result is
    independent of the input partitioning and a task only holds its open sequences in memory.
    A length outside the range 1 to ``window`` raises an error.

    The algorithm keeps sequences open at many fill levels, and their free space becomes padding when a shard ends.
    With ``least_gap``, a piece does not open a new sequence once the gaps of at least that many tokens can hold all
    remaining tokens, with a lookahead of 512 windows. It fills those gaps instead, and is split into parts if no
    single gap fits it. For any length distribution, such gaps end up totalling less than one window. Each part is
    a separate row with its own ``start``, ``length`` and ``ids``.
    """
    if least_gap is not None and not 0 < least_gap <= window:
        raise ValueError(f"least_gap must be from 1 to {window}, not {least_gap}")

    def pack_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(window)
        lookahead = _LOOKAHEAD_WINDOWS * window
        for batch, pending_tokens in _iter_with_lookahead(record_batches, lookahead):
            parts = []
            for row, (shard, length) in enumerate(
                zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            ):
                fill_gaps = least_gap and packer.room(least_gap) >= min(
                    pending_tokens, lookahead
                )
                placements = (
                    packer.pour(length, least_gap)
                    if fill_gaps
                    else [(length, *packer.place(length))]
                )
                piece_offset = 0
                for size, sequence, offset in placements:
                    parts.append(
                        (row, piece_offset, size, sequence * shards + shard, offset)
                    )
                    piece_offset += size
                pending_tokens -= length
            yield _build_placement_batch(
                batch.drop_columns("shard"), np.array(parts, np.int64)
            )

    def shard_and_pack(df: DataFrame) -> DataFrame:
        piece_hash = F.xxhash64("doc_id", "start", "length")
        sharded = df.drop(*_PLACEMENT_COLUMNS).withColumn(
            "shard", F.pmod(piece_hash, F.lit(shards)).cast("int")
        )
        ordered = sharded.repartitionById(shards, "shard").sortWithinPartitions(
            piece_hash, "doc_id", "start"
        )
        return ordered.mapInArrow(pack_partition, df.schema)

    unplaced = pieces.drop(*_PLACEMENT_COLUMNS).withColumns(
        dict.fromkeys(_PLACEMENT_COLUMNS, F.lit(None).cast("long"))
    )
    return apply_to_columns(
        unplaced,
        shard_and_pack,
        shown=("doc_id", "start", "length", "ids", *_PLACEMENT_COLUMNS),
    )


def estimate_shard_count(num_docs: int, docs_per_shard: int = 20_000) -> int:
    """Return a shard count that keeps tasks small and each shard's fraction of partly filled sequences negligible."""
    return max(1, math.ceil(num_docs / docs_per_shard))


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``.

    A sequence is padded to ``window`` unless its length is a power of two, a shape accelerators accept unpadded.
    Each sequence has at most ``window`` ids, which bounds the size of each group. Empty input produces empty output.
    """
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"),
        F.expr("sum(length) AS n_tokens"),
    )
    concat_expr = "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
    padded_length_expr = f"IF(bit_count(n_tokens) = 1, int(n_tokens), {window})"
    return grouped.selectExpr(
        "sequence_id",
        f"rpad({concat_expr}, 4 * {padded_length_expr}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


class SumOfSquaresPacker:
    """Online bin packer that greedily minimises the sum of squared counts of open sequences per fill level."""

    def __init__(self, window: int):
        self._window, self._opened = window, 0
        self._at_level: dict[int, list[int]] = defaultdict(list)
        # Change in the sum when a sequence leaves or reaches each fill level. Empty and full sequences are excluded.
        self._leaving = np.full(window + 1, _UNAVAILABLE)
        self._reaching = np.ones(window + 1, np.int64)
        self._leaving[0] = self._reaching[window] = 0
        self._room = np.zeros(window + 1, np.int64)

    def place(self, length: int, may_open: bool = True) -> tuple[int, int]:
        """Place a piece and return its sequence and offset. Ties go to the fuller sequence."""
        max_level = self._highest_level(length)
        cost_deltas = self._leaving[: max_level + 1] + self._reaching[length:]
        if not may_open:
            cost_deltas[0] = _UNAVAILABLE
        level = max_level - int(cost_deltas[::-1].argmin())
        if level:
            sequence = self._at_level[level].pop()
            self._recount(level)
        else:
            sequence, self._opened = self._opened, self._opened + 1
        if level < max_level:
            self._at_level[level + length].append(sequence)
            self._recount(level + length)
        return sequence, level

    def room(self, least_gap: int) -> int:
        """Return the total capacity, in tokens, of all gaps of at least ``least_gap`` tokens."""
        return int(self._room[: self._window - least_gap + 1].sum())

    def pour(self, length: int, least_gap: int) -> list[tuple[int, int, int]]:
        """Place a piece into existing gaps, and return the length, sequence and offset of each part.

        While the remainder fits in no open sequence, a part is split off to fill a sequence at the most common
        fill level, which reduces the sum of squares the most.
        """
        parts = []
        while not self._room[: self._highest_level(length) + 1].any():
            size = (
                self._window
                - 1
                - int(self._leaving[1 : self._window - least_gap + 1].argmin())
            )
            parts.append((size, *self.place(size, may_open=False)))
            length -= size
        return [*parts, (length, *self.place(length, may_open=False))]

    def _highest_level(self, length: int) -> int:
        if not length or not 0 < length <= self._window:
            raise ValueError(
                f"a piece of length {length} does not fit a window of {self._window}"
            )
        return self._window - length

    def _recount(self, level: int) -> None:
        count = len(self._at_level[level])
        self._room[level] = count * (self._window - level)
        self._leaving[level], self._reaching[level] = (
            1 - 2 * count if count else _UNAVAILABLE
        ), 1 + 2 * count


def _iter_with_lookahead(
    record_batches: Iterator[pa.RecordBatch], lookahead: int
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield small batches of pieces, each with the number of buffered tokens from its first piece onwards.

    The count covers either all remaining tokens or at least ``lookahead`` tokens beyond the batch.
    """
    buffer, pending_tokens = deque(), 0
    for batch in record_batches:
        for start in range(0, len(batch), _PIECES_PER_BATCH):
            chunk = batch.slice(start, _PIECES_PER_BATCH)
            buffer.append((chunk, chunk["length"].sum(min_count=0).as_py()))
            pending_tokens += buffer[-1][1]
            while pending_tokens - buffer[0][1] >= lookahead:
                yield buffer[0][0], pending_tokens
                pending_tokens -= buffer.popleft()[1]
    for chunk, chunk_tokens in buffer:
        yield chunk, pending_tokens
        pending_tokens -= chunk_tokens


def _build_placement_batch(pieces: pa.RecordBatch, parts: np.ndarray) -> pa.RecordBatch:
    """Build one row per part from its (piece row, offset in piece, length, sequence id, offset in sequence)."""
    rows, piece_offsets, lengths, sequences, offsets = parts.T
    if len(parts) > len(pieces):
        pieces = pieces.take(rows)
        overrides = {
            "start": pieces["start"].to_numpy() + piece_offsets,
            "length": lengths,
        }
        if "ids" in pieces.column_names:
            spans = zip(
                pieces["ids"].to_pylist(),
                4 * piece_offsets,
                4 * (piece_offsets + lengths),
            )
            overrides["ids"] = [ids and ids[start:end] for ids, start, end in spans]
        pieces = pa.record_batch(
            [overrides.get(name, pieces[name]) for name in pieces.column_names],
            pieces.schema,
        )
    return pieces.append_column("sequence_id", pa.array(sequences)).append_column(
        "offset", pa.array(offsets)
    )


def _pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, window: int, end_id: int
) -> pa.RecordBatch:
    doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(doc_tokens - 1), end_id
    ).astype("<u4")
    piece_counts = -(-doc_tokens // window)
    rows = batches.owners(piece_counts)
    starts = batches.concat_ranges(0, piece_counts) * window
    lengths = np.minimum(window, doc_tokens[rows] - starts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[rows],
            "ids": batches.bytes_to_binary_array(
                ids.view(np.uint8), 4 * batches.lengths_to_offsets(lengths)
            ),
        }
    )
