"""Word shingling and token-combination prefix filtering for set similarity joins.

The prefix filter follows Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured
text" (SIGMOD 2016).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchline.llm import batches


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Words are separated by ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``width``
    words yields one shingle, and a text without words yields none.
    """
    words = batches.tokenize_words(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[words.codes]
    word_counts = np.bincount(words.rows, minlength=len(texts))
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes = np.insert(hashes, np.repeat(np.cumsum(word_counts), padding), 0)

    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    shingle_starts = batches.concat_ranges(
        batches.lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    shingles = hashes[shingle_starts]
    for position in range(1, width):
        shingles = batches.splitmix64(shingles) + hashes[shingle_starts + position]
    shingles = shingles.view(np.int64)
    offsets = batches.lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = batches.row_change_mask(shingles, batches.owners(shingle_counts))
    return batches.to_list_array(
        shingles[distinct_mask], batches.lengths_to_offsets(distinct_mask)[offsets]
    )


@dataclass(frozen=True)
class PrefixFilter:
    """Generates signatures such that any two sets with Jaccard similarity >= ``threshold`` share at least one.

    Tokens are ordered by ascending frequency. Those in at most ``class_limits[0]`` sets form single-token
    signatures, those up to the next limit are combined in pairs, and so on. This keeps signatures selective even
    for frequent tokens.
    """

    threshold: Fraction
    class_limits: Sequence[int]

    def signatures(
        self, size: int, tokens: list[int], frequencies: list[int]
    ) -> list[int]:
        """Return the signatures of a set of ``size`` tokens, given its shared ``tokens`` from rarest to most frequent.

        A similar set can be missing only a limited number of tokens. The prefix grows until any set that shares
        none of its signatures would exceed that limit. Tokens unique to this set count towards the limit without
        producing signatures.
        """
        min_overlap = math.ceil(self.threshold * size)
        signatures = []
        # Two sets are matched at the scale of the smaller one, floor(log2(size)).
        for scale in range(min_overlap.bit_length() - 1, size.bit_length()):
            num_buckets, max_width = self._layout(2**scale)
            uncovered = len(tokens) - min_overlap + 1
            prefix = defaultdict(list)
            for token, frequency in zip(tokens, frequencies):
                if uncovered <= 0:
                    break
                width = min(max_width, 1 + bisect_left(self.class_limits, frequency))
                bucket = prefix[width, token % num_buckets] if width > 1 else []
                signatures += (
                    hash((scale, *others, token))
                    for others in combinations(bucket, width - 1)
                )
                bucket.append(token)
                uncovered -= len(bucket) >= width
        return signatures

    def _layout(self, min_size: int) -> tuple[int, int]:
        """Return the number of hash buckets per class and the largest combination size that allows a full prefix.

        Tokens are combined only within a bucket, so the number of signatures grows linearly with set size.
        """
        num_buckets = max(1, int((1 - self.threshold) * min_size / 2))
        max_width = 1
        while (
            max_width <= len(self.class_limits)
            and num_buckets * math.comb(max_width + 1, 2) < self.threshold * min_size
        ):
            max_width += 1
        return num_buckets, max_width
