"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Each letter has a random
vector of +1/-1 values. An n-gram is encoded by multiplying its letter vectors, each rotated by its position
(binding). A text is encoded by summing its n-gram vectors (bundling), and is assigned the language whose profile
has the highest cosine similarity.

N-grams are weighted by the square root of their count, so that neither a word repeated in one document nor
a document duplicated in the corpus dominates a profile.

Texts are never truncated, duplicate rows get identical results, and empty input produces empty output.
Other columns pass through unchanged, including nulls, unless overwritten by an output column of the same name.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import batches
from touchline.llm.documents import annotate, clean_text_column

UNDETERMINED = "und"

_POINT_BITS, _SPACE = 21, ord(" ")
_GRAMS_AT_ONCE, _TEXTS_AT_ONCE = 512, 512


@dataclass(frozen=True)
class HypervectorSpace:
    """A random vector space fully determined by these settings. ``order`` is the n-gram length, at most 3."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 8 or not 1 <= self.order <= 3:
            raise ValueError(
                "dimensions must be a multiple of 8, and the order 1, 2 or 3"
            )

    def count_grams(
        self, texts: pa.Array, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (group id, n-gram, count) arrays, given one group id per text. Texts without letters have no n-grams.

        Letters are lowercased, and each run of characters other than letters and combining marks becomes one space.
        """
        code_points, lengths = batches.to_code_points(texts)
        normalization_map = np.full(
            code_points.max(initial=_SPACE) + 1, _SPACE, np.int32
        )
        is_letter = np.zeros(len(normalization_map), bool)
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
            if (category := unicodedata.category(chr(code_point))[0]) in "LM":
                normalization_map[code_point], is_letter[code_point] = (
                    ord(chr(code_point).lower()[0]),
                    category == "L",
                )

        code_points = np.insert(
            code_points, np.repeat(batches.lengths_to_offsets(lengths), 2)[1:-1], _SPACE
        )
        starts = batches.lengths_to_offsets(lengths + 2)[:-1]
        symbols = normalization_map[code_points]
        keep_mask = (symbols != _SPACE) | (np.roll(symbols, 1) != _SPACE)
        keep_mask[starts] = True
        keep_mask &= np.repeat(
            np.logical_or.reduceat(is_letter[code_points], starts), lengths + 2
        )
        symbols = symbols[keep_mask]
        row_indices = batches.owners(np.add.reduceat(keep_mask, starts))

        num_ngrams = max(0, len(symbols) - self.order + 1)
        ngrams = np.zeros(num_ngrams, np.int64)
        for offset in range(self.order):
            ngrams = ngrams << _POINT_BITS | symbols[offset : offset + num_ngrams]
        in_same_text = row_indices[:num_ngrams] == row_indices[self.order - 1 :]
        codes, unique_ngrams = batches.factorize(ngrams[in_same_text])
        packed_keys, counts = np.unique(
            group_ids[row_indices[:num_ngrams][in_same_text]].astype(np.int64) << 32
            | codes,
            return_counts=True,
        )
        return (
            packed_keys >> 32,
            unique_ngrams.to_numpy()[packed_keys & 0xFFFFFFFF],
            counts,
        )

    def bundle(
        self,
        group_ids: np.ndarray,
        ngrams: np.ndarray,
        counts: np.ndarray,
        num_groups: int,
    ) -> np.ndarray:
        """Return the weighted sum of n-gram vectors for each group. Input (group id, n-gram) pairs must be unique.

        Weights are rounded to integers, so sums are exact and do not depend on how rows are batched.
        """
        codes, unique_ngrams = batches.factorize(ngrams)
        packed_vectors = self._bind(unique_ngrams.to_numpy())
        weights = np.rint(4 * np.sqrt(counts))
        exact_dtype = (
            np.float32
            if weights.max(initial=0) * _GRAMS_AT_ONCE < 2**24
            else np.float64
        )
        block_ids = codes // _GRAMS_AT_ONCE
        indices_by_block = np.split(
            np.argsort(block_ids, kind="stable"), np.cumsum(np.bincount(block_ids))
        )[:-1]
        bit_sums = np.zeros((num_groups, self.dimensions))
        for block_id, indices in enumerate(indices_by_block):
            bits = np.unpackbits(
                packed_vectors[
                    block_id * _GRAMS_AT_ONCE : (block_id + 1) * _GRAMS_AT_ONCE
                ],
                axis=1,
            )
            row_indices, block_groups = batches.factorize(group_ids[indices])
            weight_matrix = np.zeros((len(block_groups), len(bits)), exact_dtype)
            weight_matrix[row_indices, codes[indices] % _GRAMS_AT_ONCE] = weights[
                indices
            ]
            bit_sums[block_groups.to_numpy()] += weight_matrix @ bits.astype(
                exact_dtype
            )
        return np.bincount(group_ids, weights, num_groups)[:, None] - 2 * bit_sums

    def letter_vector(self, code_point: int) -> np.ndarray:
        """Return a letter's pseudorandom bit vector, where 0 encodes +1 and 1 encodes -1."""
        digest = hashlib.shake_128(f"{self.seed}:{code_point}".encode()).digest(
            self.dimensions // 8
        )
        return np.unpackbits(np.frombuffer(digest, np.uint8))

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's bit-packed vector. In the bit encoding, multiplication is XOR."""
        packed_vectors = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for shift in range(self.order):
            codes, letters = batches.factorize(
                ngrams >> shift * _POINT_BITS & (1 << _POINT_BITS) - 1
            )
            vectors = np.array(
                [self.letter_vector(code_point) for code_point in letters.to_pylist()],
                np.uint8,
            )
            packed_vectors ^= np.packbits(
                np.roll(vectors.reshape(-1, self.dimensions), shift, axis=1), axis=1
            )[codes]
        return packed_vectors


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, sorted by language name."""

    space: HypervectorSpace
    languages: list[str]
    prototypes: np.ndarray


def fit_profiles(
    docs: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    max_languages: int = 2000,
    lang: str = "lang",
    text: str = "text",
) -> LanguageProfiles:
    """Fit one profile per language from all rows that have a language label and at least one letter.

    N-gram counts are pre-aggregated per batch before the shuffle and bundled into partial sums after it, so a
    dominant language does not cause skew. Only the prototypes are collected. Raises ``ValueError`` if there are
    more than ``max_languages`` languages.
    """

    def count_ngrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(record_batches):
            codes, languages = batches.factorize(batch["lang"])
            group_ids, ngrams, counts = space.count_grams(batch["text"], codes)
            yield pa.record_batch(
                {"lang": languages.take(group_ids), "gram": ngrams, "count": counts}
            )

    def bundle_ngrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            codes, languages = batches.factorize(batch["lang"])
            partial_sums = space.bundle(
                codes,
                batch["gram"].to_numpy(),
                batch["count"].to_numpy(),
                len(languages),
            )
            yield pa.record_batch(
                {
                    "lang": languages,
                    "part": pa.array(list(partial_sums), pa.list_(pa.float64())),
                }
            )

    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), clean_text_column(text).alias("text")
    ).filter("lang IS NOT NULL")
    counts = labelled.mapInArrow(count_ngrams, "lang string, gram long, count long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    partial_sums = totals.mapInArrow(
        bundle_ngrams, "lang string, part array<double>"
    ).selectExpr("lang", "posexplode(part)")
    components = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    vectors = components.groupBy("lang").agg(
        F.expr("array_sort(collect_list(struct(pos, value))).value AS vector")
    )
    profile_table = vectors.orderBy("lang").limit(max_languages + 1).toArrow()
    if len(profile_table) > max_languages:
        raise ValueError(f"the column {lang} names more than {max_languages} languages")
    prototypes = (
        profile_table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, space.dimensions)
    )
    return LanguageProfiles(space, profile_table["lang"].to_pylist(), prototypes)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most similar language, and ``score``, its cosine similarity clipped to [0, 1].

    Ties are broken by language name. Null texts and texts without letters get ``und`` and a score of 0,
    as do all texts if ``profiles`` has no languages.
    """
    space = profiles.space
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    prototype_norms = np.maximum(np.linalg.norm(profiles.prototypes, axis=1), 1)

    def predict_batch(texts: pa.Array) -> dict:
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if profiles.languages else 0, _TEXTS_AT_ONCE):
            chunk = texts[start : start + _TEXTS_AT_ONCE]
            row_indices, ngrams, counts = space.count_grams(
                chunk, np.arange(len(chunk))
            )
            valid_rows = np.flatnonzero(np.bincount(row_indices))
            vectors = space.bundle(row_indices, ngrams, counts, len(chunk))[valid_rows]
            similarities = (
                vectors
                @ profiles.prototypes.T
                / prototype_norms
                / np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None]
            )
            label_indices[start + valid_rows], scores[start + valid_rows] = (
                similarities.argmax(axis=1),
                similarities.max(axis=1),
            )
        return {"lang_pred": labels[label_indices], "score": scores.clip(0, 1)}

    return annotate(docs, predict_batch, "lang_pred string, score double", text)
