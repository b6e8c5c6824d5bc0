"""Gap-weighted subsequence kernel for word similarity, and gapped word search within sentences.

Based on Lodhi, Saunders, Shawe-Taylor, Cristianini and Watkins, "Text classification using string kernels"
(JMLR 2002). Two words are similar if they share three-character subsequences, contiguous or not, so the
similarity is robust to inserted or deleted characters. A word that is split by spaces or by many inserted
characters is instead matched in full as a subsequence of its sentence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from touchline.llm import batches

_CELLS_PER_BATCH = 1 << 16
# Gap penalty for a skipped space, relative to a skipped letter.
SPACE_GAP = 0.25


@dataclass(frozen=True)
class SubsequenceKernel:
    """Subsequence kernel with a ``decay`` factor per skipped character and at most ``max_gap`` consecutive skips.

    Each word is padded with a space on both sides. The kernel is normalised to 1 for identical words and raised
    to ``degree``, which keeps the many weak matches in a sentence from accumulating.
    """

    decay: float = 0.6
    max_gap: int = 2
    degree: int = 3

    def steps(self, length: int) -> np.ndarray:
        """Return the matrix of transition weights from each position in a word to each later position."""
        gaps = np.arange(length) - np.arange(length)[:, None] - 1
        return np.where(
            (gaps >= 0) & (gaps <= self.max_gap), self.decay ** np.abs(gaps), 0
        )

    def features(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, encoded subsequences and normalised weights for each batch of equal-length words."""
        code_points, lengths = batches.to_code_points(words)
        offsets = batches.lengths_to_offsets(lengths)
        for length in np.unique(lengths).tolist():
            transitions = self.steps(length + 2)
            rows = np.flatnonzero(lengths == length)
            first, middle, last = np.nonzero(transitions[:, :, None] * transitions)
            weights = transitions[first, middle] * transitions[middle, last]
            for batch in batches.slice_by_size(
                np.full(len(rows), transitions.size), _CELLS_PER_BATCH
            ):
                padded = np.full((batch.stop - batch.start, length + 2), ord(" "))
                padded[:, 1:-1] = code_points[
                    offsets[rows[batch], None] + np.arange(length)
                ]
                triples = (
                    (padded << 42)[:, first]
                    | (padded << 21)[:, middle]
                    | padded[:, last]
                )
                yield rows[batch], triples, weights / np.sqrt(
                    _self_kernel(padded, transitions)
                )[:, None]


class LandmarkIndex:
    """Inverted index from each subsequence to the landmarks (reference words) that contain it."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel):
        self.words, self.kernel = list(words), kernel
        entries = [pd.DataFrame({"triple": [-1], "landmark": [0], "weight": [0.0]})]
        for rows, triples, weights in kernel.features(
            pa.array(self.words, pa.string())
        ):
            landmarks = np.repeat(rows, triples.shape[1])
            entries.append(
                pd.DataFrame(
                    {
                        "triple": triples.ravel(),
                        "landmark": landmarks,
                        "weight": weights.ravel(),
                    }
                )
            )
        postings = (
            pd.concat(entries).groupby(["triple", "landmark"], as_index=False).sum()
        )
        triples, self._starts, counts = np.unique(
            postings["triple"], return_index=True, return_counts=True
        )
        self._triples = pd.Index(triples)
        self._counts = counts
        self._holders = postings["landmark"].to_numpy()
        self._weights = postings["weight"].to_numpy()

    def similarities(
        self, words: pa.Array, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, or its weighted sum over landmarks if ``weights`` is given."""
        num_landmarks = len(self.words)
        result = np.zeros(
            (len(words), num_landmarks) if weights is None else len(words)
        )
        for rows, triples, feature_weights in self.kernel.features(words):
            triple_ids = self._triples.get_indexer(triples.ravel())
            (hits,) = np.nonzero(triple_ids >= 0)
            counts = self._counts[triple_ids[hits]]
            postings = batches.concat_ranges(self._starts[triple_ids[hits]], counts)
            cells = (
                np.repeat(hits // triples.shape[1] * num_landmarks, counts)
                + self._holders[postings]
            )
            products = (
                np.repeat(feature_weights.ravel()[hits], counts)
                * self._weights[postings]
            )
            cosines = np.bincount(cells, products, len(rows) * num_landmarks).reshape(
                len(rows), num_landmarks
            )
            kernel_values = cosines.copy()
            for _ in range(self.kernel.degree - 1):
                kernel_values *= cosines
            result[rows] = kernel_values if weights is None else kernel_values @ weights
        return result

    def whitening(self) -> np.ndarray:
        """Return the Nystrom projection from landmark similarities to coordinates in the kernel's feature space."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(pa.array(self.words, pa.string()))
        )
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )


class Occurrences(NamedTuple):
    """The start token index, matched word index and total gap size of each match."""

    starts: np.ndarray
    words: np.ndarray
    gaps: np.ndarray


class GappedSearch:
    """Trie of distinct words for gapped matching, traversed from every token start in a batch at once."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel):
        self.lengths = np.array([len(word) for word in words], int)
        self._max_gap = kernel.max_gap
        self._alphabet = pd.Index(
            sorted({ord(char) for word in words for char in word}), dtype=np.int32
        )
        prefixes = dict.fromkeys(
            ["", *(word[: end + 1] for word in words for end in range(len(word)))]
        )
        # Node 0 is the dead state, node 1 is the root, and symbol 0 is any character outside the alphabet.
        nodes = {prefix: node for node, prefix in enumerate(prefixes, 1)}
        self._width = len(self._alphabet) + 1
        self._children = np.zeros((len(nodes) + 1) * self._width, np.int32)
        self._spelled = np.full(len(nodes) + 1, -1)
        for prefix in filter(None, nodes):
            symbol = self._alphabet.get_loc(ord(prefix[-1])) + 1
            self._children[nodes[prefix[:-1]] * self._width + symbol] = nodes[prefix]
        self._spelled[[nodes[word] for word in words]] = np.arange(len(words))

    def find(self, tokens: batches.TokenBatch) -> Occurrences:
        """Find every span of whole tokens within a single text that matches an indexed word with gaps.

        The span must start with the word's first character, end with its last, and skip fewer characters than
        the word contains.
        """
        code_points, lengths = batches.to_code_points(tokens.vocabulary)
        vocab_symbols = batches.to_list_array(
            (self._alphabet.get_indexer(code_points) + 1).astype(np.uint16),
            batches.lengths_to_offsets(lengths),
        )
        symbols = np.append(
            vocab_symbols.take(tokens.codes).flatten(),
            np.zeros(self._max_gap + 1, np.uint16),
        )
        offsets = batches.lengths_to_offsets(lengths[tokens.codes])

        nodes = self._children[self._width :][symbols[offsets[:-1]]]
        first_pos = last_pos = offsets[:-1][nodes > 0]
        nodes = nodes[nodes > 0]
        matches = [np.zeros((3, 0), np.int64)]
        depth = 1
        while len(nodes):
            node_offsets, steps = nodes * self._width, range(1, self._max_gap + 2)
            next_nodes = np.array(
                [
                    self._children[node_offsets + symbols[step:][last_pos]]
                    for step in steps
                ]
            )
            skips, active = np.nonzero(next_nodes)
            first_pos, last_pos, nodes, depth = (
                first_pos[active],
                last_pos[active] + skips + 1,
                next_nodes[skips, active],
                depth + 1,
            )
            if depth > 3:
                # Deduplicate states: repeated characters reach the same state by many paths, which would multiply.
                order = np.lexsort((nodes, last_pos, first_pos))
                order = order[
                    batches.row_change_mask(
                        first_pos[order], last_pos[order], nodes[order]
                    )
                ]
                first_pos, last_pos, nodes = (
                    first_pos[order],
                    last_pos[order],
                    nodes[order],
                )
            (terminal,) = np.nonzero(self._spelled[nodes] >= 0)
            matches.append(
                np.array(
                    [
                        first_pos[terminal],
                        last_pos[terminal] + 1,
                        self._spelled[nodes[terminal]],
                    ]
                )
            )

        first_pos, end_pos, word_ids = np.hstack(matches)
        token_starts = np.searchsorted(offsets, first_pos)
        token_stops = np.searchsorted(offsets, end_pos)
        num_skipped = end_pos - first_pos - self.lengths[word_ids]
        gaps = num_skipped + SPACE_GAP * (token_stops - token_starts - 1)
        is_valid = (offsets[token_stops] == end_pos) & (
            tokens.rows[token_starts] == tokens.rows[token_stops - 1]
        )
        is_valid &= (gaps > 0) & (num_skipped < self.lengths[word_ids])
        return Occurrences(token_starts[is_valid], word_ids[is_valid], gaps[is_valid])


def _self_kernel(words: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each word's kernel with itself.

    Sums, over all matching middle characters, the product of the weighted matches before and after them.
    """
    matches = (words.T[:, None] == words.T).astype(np.float64)
    before, after = (
        matrix @ np.tensordot(matrix, matches, 1)
        for matrix in (transitions.T, transitions)
    )
    return np.einsum("ijw,ijw,ijw->w", before, matches, after)
