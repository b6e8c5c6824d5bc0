"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

Encoding starts from individual characters. A priority queue holds every adjacent pair whose concatenation is a
piece. The highest-scoring pair (leftmost on ties) is merged, and the two pairs that this creates are enqueued.

A merge cannot span two bytes that are never adjacent in any piece. Texts are split at these boundaries into
segments, mostly words, and the results for recent segments are cached. No shuffle is needed.

Texts are never truncated, duplicate rows get identical results, and empty input produces empty output.
Other columns pass through unchanged, including nulls, unless an output column of the same name overwrites them.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import batches
from touchline.llm.documents import annotate
from touchline.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    SentencePieceModel,
)
from touchline.llm.word_memory import WordCache, worker_singleton

# Segments up to this length use the vectorised merge; longer ones are merged individually with a heap.
_SHORT_SEGMENT = 48
_NO_PIECE = -1
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(
    docs: DataFrame,
    model: SentencePieceModel,
    add_begin: bool = False,
    add_end: bool = False,
    check: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add an ``ids`` column with each text's piece ids. A null or empty text gets only the requested BOS/EOS ids.

    With ``check``, every batch is also run through the sentencepiece library, and ``matches_library`` indicates
    whether the library produces the same ids and the same decoded text.
    """
    prefix_ids = [model.begin_id] * add_begin
    suffix_ids = [model.end_id] * add_end
    if any(special_id >= len(model.pieces) for special_id in prefix_ids + suffix_ids):
        raise ValueError("the model has no such begin or end id")
    get_encoder = worker_singleton(docs.sparkSession, Encoder(model))
    decoder = Decoder(model)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model.serialized)

    def encode_batch(texts: pa.Array) -> dict:
        return {"ids": get_encoder().encode(texts, prefix_ids, suffix_ids)}

    def encode_and_check_batch(texts: pa.Array) -> dict:
        ids = get_encoder().encode(texts, prefix_ids, suffix_ids)
        matches = []
        for chunk in batches.slice_by_size(ids.value_lengths().to_numpy(), 100_000):
            expected_ids = reference.encode(
                texts[chunk].to_pylist(),
                add_bos=add_begin,
                add_eos=add_end,
                num_threads=1,
            )
            expected_rows = zip(
                pa.array(expected_ids, ids.type),
                reference.decode(expected_ids, num_threads=1),
            )
            actual_rows = zip(ids[chunk], decoder.decode(ids[chunk]))
            matches += [
                actual == expected
                for actual, expected in zip(actual_rows, expected_rows, strict=True)
            ]
        return {"ids": ids, "matches_library": matches}

    schema = "ids array<int>, matches_library boolean" if check else "ids array<int>"
    return annotate(
        docs,
        encode_and_check_batch if check else encode_batch,
        schema,
        text,
        portion=3 * batches.MEGABYTE,
    )


def decode(df: DataFrame, model: SentencePieceModel, ids: str = "ids") -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null lists and null ids yield no text; out-of-range ids raise."""
    decoder = Decoder(model)

    @F.arrow_udf("string")
    def decode_udf(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in id_batches:
            for chunk in batches.slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), batches.MEGABYTE
            ):
                yield pa.array(decoder.decode(id_lists[chunk]), pa.string())

    return df.withColumn("decoded", decode_udf(F.col(ids).cast("array<int>")))


class Encoder:
    """BPE encoder with precomputed merge tables.

    An out-of-vocabulary character is represented by the symbol ``vocabulary size + code point``.
    """

    def __init__(self, model: SentencePieceModel):
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if model.kinds[piece_id] == NORMAL
        }
        self._merges = merges = {
            piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]]: piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        self._size = len(model.pieces)
        self._adds_space = model.adds_space
        self._characters = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._byte_ids = [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        # The last entry of _merged and _scores is a sentinel for pairs that do not form a piece.
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_PIECE])
        self._scores = np.array([*model.scores, -np.inf], np.float32)
        self._costs = np.unique(-self._scores, return_inverse=True)[1].tolist()
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        for pair in {
            pair
            for piece in map(str.encode, piece_to_id)
            for pair in zip(piece, piece[1:])
        }:
            self._can_cut[pair] = False
        self._memory = WordCache()

    def encode(
        self, texts: pa.Array, prefix_ids: list[int], suffix_ids: list[int]
    ) -> pa.ListArray:
        """Return the piece ids of each text, wrapped in ``prefix_ids`` and ``suffix_ids``."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        data, offsets = batches.texts_to_bytes(texts)
        bounds = np.ones(len(data) + 1, bool)
        bounds[1:-1] = self._can_cut[data[:-1], data[1:]]
        bounds[offsets] = True
        bounds = np.flatnonzero(bounds)
        codes, segments = batches.factorize(batches.bytes_to_binary_array(data, bounds))

        segment_ids = self._memory.results(
            segments, lambda misses: self._encode_segments(segments.take(misses))
        )
        lookup = pa.concat_arrays(
            [pa.array([prefix_ids, suffix_ids], pa.list_(pa.int32())), segment_ids]
        )
        segment_offsets = np.searchsorted(bounds, offsets)
        lookup_indices = np.insert(
            codes + 2, np.repeat(segment_offsets, 2)[1:-1], np.tile([0, 1], len(texts))
        )
        return batches.concat_lists(
            lookup.take(lookup_indices),
            segment_offsets + 2 * np.arange(len(segment_offsets)),
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        code_points, lengths = batches.to_code_points(segments.cast(pa.string()))
        codes, uniques = batches.factorize(code_points)
        alphabet = [
            self._characters.get(code_point, self._size + code_point)
            for code_point in uniques.to_pylist()
        ]
        symbols = np.array(alphabet, np.int64)[codes]
        starts = batches.lengths_to_offsets(lengths)[:-1]

        merged_lengths = self._merge_short(symbols, starts, lengths)
        for row in np.flatnonzero(lengths > _SHORT_SEGMENT):
            merged = self._merge_long(
                symbols[starts[row] : starts[row] + lengths[row]].tolist()
            )
            symbols[starts[row] : starts[row] + len(merged)], merged_lengths[row] = (
                merged,
                len(merged),
            )

        codes, uniques = batches.factorize(
            symbols[batches.concat_ranges(starts, merged_lengths)]
        )
        ids_by_symbol = pa.array(
            [self._ids_of(symbol) for symbol in uniques.to_pylist()],
            pa.list_(pa.int32()),
        )
        return batches.concat_lists(
            ids_by_symbol.take(codes), batches.lengths_to_offsets(merged_lengths)
        )

    def _ids_of(self, symbol: int) -> list[int]:
        return (
            [symbol]
            if symbol < self._size
            else [self._byte_ids[byte] for byte in chr(symbol - self._size).encode()]
        )

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer((left << 32 | right).ravel())
        ].reshape(left.shape)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge the short segments in place and return the number of symbols remaining in each segment.

        Segments of equal length are stacked into one matrix and their merge candidates into another. Each
        iteration applies the best merge in every row, which shrinks both matrices by one column.
        """
        merged_lengths = lengths.copy()
        max_width = min(_SHORT_SEGMENT, lengths.max(initial=1))
        rows, matrix, candidates = (
            np.empty(shape, np.int64)
            for shape in (0, (0, max_width), (0, max_width - 1))
        )
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_symbols = symbols[starts[new_rows, None] + np.arange(width)]
            rows = np.concatenate([rows, new_rows])
            matrix = np.concatenate([matrix, new_symbols])
            candidates = np.concatenate(
                [candidates, self._piece_of(new_symbols[:, :-1], new_symbols[:, 1:])]
            )

            done = (candidates == _NO_PIECE).all(axis=1)
            (
                symbols[starts[rows[done], None] + np.arange(width)],
                merged_lengths[rows[done]],
            ) = (matrix[done], width)
            if width == 1:
                break
            rows = rows[~done]
            matrix = matrix[~done]
            candidates = candidates[~done]
            row_indices = np.arange(len(rows))
            best = self._scores[candidates].argmax(axis=1)
            matrix[row_indices, best] = candidates[row_indices, best]
            matrix = matrix[np.arange(width) != best[:, None] + 1].reshape(
                len(rows), width - 1
            )
            candidates = candidates[np.arange(width - 1) != best[:, None]].reshape(
                len(rows), width - 2
            )
            for pair in (best - 1, best):
                row = np.flatnonzero((pair >= 0) & (pair < width - 2))
                candidates[row, pair[row]] = self._piece_of(
                    matrix[row, pair[row]], matrix[row, pair[row] + 1]
                )
        return merged_lengths

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        """Merge one segment in O(n log n) time using a heap. Each entry packs cost, position and piece id."""
        length = len(symbols)
        heap = []
        merges = self._merges
        costs = self._costs
        next_pos = array("q", range(1, length + 1))
        prev_pos = array("q", range(-1, length))

        def get_merge_at(pos: int) -> int | None:
            if pos < 0 or symbols[pos] is None or next_pos[pos] == length:
                return None
            return merges.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (piece := get_merge_at(pos)) is not None:
                heapq.heappush(heap, (costs[piece] * length + pos) * self._size + piece)

        for pos in range(length):
            push_candidate(pos)
        while heap:
            priority, piece = divmod(heapq.heappop(heap), self._size)
            if get_merge_at(pos := priority % length) == piece:
                symbols[pos], symbols[next_pos[pos]] = piece, None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol is not None]


class Decoder:
    """Decodes piece ids using two stored surface forms per piece: the regular one and the start-of-text one."""

    def __init__(self, model: SentencePieceModel):
        def to_surface(piece: str, kind: int, strip_prefix: str) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            return (
                {CONTROL: "", UNKNOWN: model.unknown_text}
                .get(kind, piece.removeprefix(strip_prefix))
                .encode()
            )

        entries = list(zip(model.pieces, model.kinds))
        dummy_prefix = " " * model.adds_space
        self._kinds = np.array(model.kinds, np.int8)
        self._surfaces = pa.array(
            [
                to_surface(*entry, prefix)
                for prefix in ("", dummy_prefix)
                for entry in entries
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each id list to text. Each byte piece outside a valid UTF-8 sequence becomes U+FFFD."""
        flat_ids = id_lists.flatten()
        offsets = batches.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        if flat_ids.null_count:
            offsets = batches.lengths_to_offsets(
                flat_ids.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        ids = flat_ids.drop_null().to_numpy().copy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._kinds):
            raise ValueError("an id lies outside the vocabulary")

        is_control = self._kinds[ids] == CONTROL
        content_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = content_positions[
            np.searchsorted(content_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += len(self._kinds)
        data, byte_offsets = batches.texts_to_bytes(self._surfaces.take(ids))

        # A control piece terminates a run of byte pieces, so decode the chunks between control pieces separately.
        bounds = np.union1d(offsets, np.flatnonzero(is_control))
        chunks = batches.bytes_to_binary_array(data, byte_offsets[bounds]).to_pylist()
        texts = [""] * len(id_lists)
        for row, group in groupby(
            zip(np.searchsorted(offsets, bounds, "right") - 1, chunks),
            key=lambda pair: pair[0],
        ):
            texts[row] = "".join(_decode_utf8(chunk) for _, chunk in group)
        return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
