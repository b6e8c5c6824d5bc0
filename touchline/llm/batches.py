"""Array helpers for the work that tasks do on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20


class TokenBatch(NamedTuple):
    """The tokens of some texts in order: each one's index into ``vocabulary``, and the row of its text."""

    codes: np.ndarray
    rows: np.ndarray
    vocabulary: pa.Array


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where runs of the given lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """For each element of runs laid end to end, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_change_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column. The first row does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's index among the distinct values, and those values in order of appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of indexes, in order."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    return np.divmod(pairs[row_change_mask(pairs)], 1 << 32)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, laid end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``raw_bytes``, as a binary array that shares the memory of ``data``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of texts, laid end to end, and the length of each text."""
    points = np.frombuffer(
        texts_to_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    return points, pc.utf8_length(texts).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Values as lists that start at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(parts: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists from each offset up to the next."""
    return to_list_array(parts.values, parts.offsets.to_numpy()[offsets])


def build_token_batch(parts: pa.ListArray) -> TokenBatch:
    """The non-empty strings of one list per text."""
    flat = parts.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    codes, vocabulary = factorize(flat.filter(filled))
    return TokenBatch(
        codes.astype(np.int64),
        parts.value_parent_indices().filter(filled).to_numpy(),
        vocabulary,
    )


def tokenize_words(texts: pa.Array) -> TokenBatch:
    """The runs of characters other than ASCII white space."""
    return build_token_batch(pc.ascii_split_whitespace(texts))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most. A larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows so that each holds about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from (
            batch[part]
            for part in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit)
        )
        release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive their tasks and would otherwise stay at their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by ``keys`` so that no group is divided. Yields each with its groups' offsets."""
    held = None
    for batch in filter(len, batches):
        rows = batch if held is None else pa.concat_batches([held, batch])
        starts = np.flatnonzero(
            row_change_mask(*(rows[key].to_numpy() for key in keys))
        )
        held = rows[starts[-1] :]
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
            release_memory()
    if held is not None:
        yield held, np.array([0, len(held)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers that mixes all bits: the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
