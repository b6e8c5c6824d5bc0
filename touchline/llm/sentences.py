"""Split texts into sentences of normalised words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm import batches

# Longer sentences are split, and longer words become overlapping chunks, so nothing is truncated.
SENTENCE_WORDS, WORD_LETTERS = 32, 24


class Sentences(NamedTuple):
    """A dictionary-encoded batch of sentences.

    ``codes`` holds each sentence's distinct words as indices into ``vocabulary``, delimited by ``offsets``.
    ``rows`` maps each sentence to its source text. ``running`` holds all words in order, without chunking, and
    ``owners`` holds the sentence index of each of those words.
    """

    codes: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    vocabulary: pa.Array
    running: batches.TokenBatch
    owners: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into non-empty sentences at line breaks and after words that end in terminal punctuation.

    Words are lowercased and stripped of non-alphanumeric characters, so ``I.d.i.o.t`` is one word.
    """
    tokens = batches.build_token_batch(
        pc.utf8_split_whitespace(pc.replace_substring(texts, "\n", " . "))
    )
    is_terminal = pc.match_substring_regex(
        tokens.vocabulary, r"[.!?。][\"')\]]*$"
    ).to_numpy(zero_copy_only=False)
    is_start = batches.row_change_mask(tokens.rows) | np.roll(
        is_terminal[tokens.codes], 1
    )
    is_start = (
        batches.concat_ranges(
            0, np.diff(np.flatnonzero(is_start), append=len(is_start))
        )
        % SENTENCE_WORDS
        == 0
    )

    word_codes, words = batches.factorize(_strip_non_alphanumeric(tokens.vocabulary))
    non_empty = (pc.binary_length(words).to_numpy() > 0)[word_codes][tokens.codes]
    word_tokens = batches.TokenBatch(
        word_codes[tokens.codes[non_empty]], tokens.rows[non_empty], words
    )
    is_start = batches.row_change_mask(np.cumsum(is_start)[non_empty])
    sentence_ids = np.cumsum(is_start) - 1
    chunks = _parts(words)
    chunk_codes, vocabulary = batches.factorize(chunks.flatten())
    token_chunks = batches.to_list_array(chunk_codes, chunks.offsets).take(
        word_tokens.codes
    )
    sentences, codes = batches.distinct_pairs(
        sentence_ids[token_chunks.value_parent_indices()],
        token_chunks.flatten().to_numpy(),
    )
    offsets = np.append(np.flatnonzero(batches.row_change_mask(sentences)), len(codes))
    return Sentences(
        codes,
        offsets,
        word_tokens.rows[is_start],
        vocabulary,
        word_tokens,
        sentence_ids,
    )


def _strip_non_alphanumeric(tokens: pa.Array) -> pa.Array:
    code_points, lengths = batches.to_code_points(pc.utf8_lower(tokens))
    codes, alphabet = batches.factorize(code_points)
    replacements = pa.array(
        [
            chr(code_point) * chr(code_point).isalnum()
            for code_point in alphabet.to_pylist()
        ],
        pa.string(),
    )
    data, offsets = batches.texts_to_bytes(replacements.take(codes))
    return batches.bytes_to_binary_array(
        data, offsets[batches.lengths_to_offsets(lengths)]
    ).cast(pa.string())


def _parts(words: pa.Array) -> pa.ListArray:
    """Split long words into chunks with 50% overlap. A short word yields one chunk and an empty word none."""
    lengths = pc.utf8_length(words).to_numpy()
    stride = WORD_LETTERS // 2
    counts = np.where(lengths > WORD_LETTERS, (lengths - 1) // stride, lengths > 0)
    long_words = words.filter(lengths > WORD_LETTERS).to_pylist()
    long_chunks = [
        word[start : start + WORD_LETTERS]
        for word in long_words
        for start in range(0, len(word) - stride, stride)
    ]
    source_indices = batches.owners(counts)
    source_indices[lengths[source_indices] > WORD_LETTERS] = len(words) + np.arange(
        len(long_chunks)
    )
    chunks = pa.concat_arrays([words, pa.array(long_chunks, pa.string())]).take(
        source_indices
    )
    return batches.to_list_array(chunks, batches.lengths_to_offsets(counts))
