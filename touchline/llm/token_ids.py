"""Encode text to token ids with a ``tokenizers`` file, deduplicating words and caching recent results."""

from __future__ import annotations

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from touchline.llm import batches
from touchline.llm.word_memory import WordCache

# Leading bytes of UTF-8 characters that cannot be whitespace.
_IS_NON_SPACE_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER_BYTE = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_JOINED_BYTES, _CALL_BYTES = 4096, 65_536


class TokenizerFile:
    """A tokenizer that is read on the driver and serialised to the executors. Truncation and padding are disabled."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._loaded, self._memory = None, WordCache()
        self._token_bytes = None
        if _is_plain_byte_level(config := json.loads(self._definition)):
            sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            sizes |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self._token_bytes = np.array(
                [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the same token ids as ``tokenizers`` gives for each full text, without adding special tokens."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, offsets = batches.texts_to_bytes(texts)
        boundaries, is_word_start = _token_boundaries(data, offsets)
        codes, segments = batches.factorize(
            batches.bytes_to_binary_array(data, boundaries)
        )
        is_word = np.zeros(len(segments), bool)
        is_word[codes] = is_word_start
        encoded = self._memory.results(
            segments,
            lambda misses: self._encode_segments(
                segments.take(misses), is_word[misses]
            ),
        )
        return batches.concat_lists(
            encoded.take(codes), np.searchsorted(boundaries, offsets)
        )

    def _encode_segments(self, segments: pa.Array, is_word: np.ndarray) -> pa.ListArray:
        encoded = [
            self._encode_each(segments.filter(~is_word)),
            self._encode_words(segments.filter(is_word)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        if self._loaded is None:
            # A task has one core, and the library's threads would each keep a word cache that is never freed.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for batch in batches.slice_by_size(
            np.diff(batches.texts_to_bytes(texts)[1]), _CALL_BYTES
        ):
            batch_texts = texts[batch].cast(pa.string()).to_pylist()
            ids = [
                encoding.ids
                for encoding in self._loaded.encode_batch_fast(
                    batch_texts, add_special_tokens=False
                )
            ]
            chunks.append(
                batches.to_list_array(
                    np.fromiter(chain(*ids), np.int32),
                    batches.lengths_to_offsets([*map(len, ids)]),
                )
            )
        return pa.concat_arrays(chunks)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode space-prefixed words as concatenated text, then split the ids per word using token byte lengths."""
        data, offsets = batches.texts_to_bytes(words)
        chunk_bounds = [
            0,
            *(
                chunk.stop
                for chunk in batches.slice_by_size(np.diff(offsets), _JOINED_BYTES)
            ),
        ]
        ids = self._encode_each(
            batches.bytes_to_binary_array(data, offsets[chunk_bounds])
        ).flatten()
        return batches.to_list_array(
            ids,
            np.searchsorted(
                batches.lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
            ),
        )


def _token_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets that byte-level BPE never merges across, and whether each segment is a space-prefixed word.

    Boundaries fall before a word's leading space, between a letter and a period or comma, and after a single newline.
    """
    is_non_space = _IS_NON_SPACE_BYTE[data]
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_word_start[offsets - 1] = False
    boundaries = is_word_start.copy()
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    boundaries[punctuation[_IS_LETTER_BYTE[data[punctuation - 1]]]] = True
    boundaries[2:-1] |= is_non_space[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return boundaries, is_word_start[boundaries[:-1]]


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE for which ``_token_boundaries`` is valid."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            set(token["content"]) & set(" .,\n")
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )
