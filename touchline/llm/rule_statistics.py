"""Compute the document-level text statistics used by quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm import batches
from touchline.llm.documents import annotate

SYMBOLS = "#*$%&|<>"

_CHARACTER_CLASSES = {
    "n_symbols": lambda character: character in SYMBOLS,
    "n_letters": str.isalpha,
    "n_capitals": str.isupper,
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns. All are 0 for a text that is null or contains no words.

    Words are separated by ASCII whitespace, and ``word_chars`` counts their code points. ``n_repeat_words``
    counts the words covered by a trigram that occurs more than once in the text. Lines are split on line feeds
    and counted only if they contain a word; ``n_dup_lines`` counts those that duplicate an earlier line.
    """
    return annotate(
        docs, count_statistics, ", ".join(f"{name} long" for name in STATISTICS), text
    )


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for an array of texts."""

    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    def count_distinct_per_text(tokens: batches.TokenBatch) -> np.ndarray:
        return count_per_text(
            pc.unique(tokens.rows << 32 | tokens.codes).to_numpy() >> 32
        )

    words = batches.tokenize_words(texts)
    code_points, lengths = batches.to_code_points(words.vocabulary)
    char_codes, alphabet = batches.factorize(code_points)
    counts = {
        "n_words": count_per_text(words.rows),
        "word_chars": count_per_text(words.rows, lengths[words.codes]),
    }
    for name, predicate in _CHARACTER_CLASSES.items():
        in_class = np.array(
            [predicate(chr(code_point)) for code_point in alphabet.to_pylist()], bool
        )[char_codes]
        counts_per_word = np.diff(
            batches.lengths_to_offsets(in_class)[batches.lengths_to_offsets(lengths)]
        )
        counts[name] = count_per_text(words.rows, counts_per_word[words.codes])

    lines = batches.build_token_batch(pc.split_pattern(texts, "\n"))
    has_words = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    lines = lines._replace(codes=lines.codes[has_words], rows=lines.rows[has_words])
    return counts | {
        "n_distinct_words": count_distinct_per_text(words),
        "n_repeat_words": count_per_text(words.rows[_repeated_ngram_mask(words)]),
        "n_lines": count_per_text(lines.rows),
        "n_dup_lines": count_per_text(lines.rows) - count_distinct_per_text(lines),
    }


def _repeated_ngram_mask(words: batches.TokenBatch, ngram_size: int = 3) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    (starts,) = np.nonzero(words.rows[: 1 - ngram_size] == words.rows[ngram_size - 1 :])
    ngram_ids = words.rows[starts]
    for offset in range(ngram_size):
        ngram_ids = batches.factorize(ngram_ids << 32 | words.codes[starts + offset])[
            0
        ].astype(np.int64)
    covered = np.zeros(len(words.codes), bool)
    covered[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(ngram_size)
    ] = True
    return covered
