"""Deep-shallow suffix sorting, vectorised across many buckets of suffixes.

Based on Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm" (2004). Multikey
quicksort orders the suffixes to a shallow depth. Groups that are still tied share a long prefix, and each is
inserted into a blind trie, which compares every suffix with just one other. As in the paper, a group too large
for a trie is partitioned further first. Each step processes all groups at once using array operations, and a
"character" is eight bytes.
"""

from __future__ import annotations

import numpy as np

from touchline.llm import batches


def uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a sliding eight-byte window view as big-endian integers, which preserve lexicographic order."""
    return np.ndarray(
        max(0, len(data) - 7), ">u8", np.ascontiguousarray(data), strides=1
    )


def suffix_ranks(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 32,
    trie_size: int = 32,
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, ordered by bucket id and then by its first ``depth`` bytes.

    Tied suffixes share the lowest rank of their group. ``depth`` must be at least 8, and every suffix must be
    at least ``depth`` bytes long.
    """
    words = uint64_view(data).astype(np.uint64)
    word_offsets = np.minimum(np.arange(0, depth, 8), depth - 8)
    ranks, tied = _multikey_quicksort(
        words, starts, buckets, word_offsets, shallow_depth // 8, trie_size
    )
    if len(tied):
        tied = tied[np.argsort(ranks[tied], kind="stable")]
        tries = _BlindTries(
            words[starts[tied, None] + word_offsets[shallow_depth // 8 :]],
            batches.row_change_mask(ranks[tied]),
        )
        ranks[tied] += tries.places()
    return ranks


def _multikey_quicksort(
    words: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    word_offsets: np.ndarray,
    shallow_levels: int,
    trie_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest rank of each suffix's group, and the indices of the suffixes that still need trie sorting."""
    rng = np.random.default_rng(0)
    suffixes = np.arange(len(starts))
    groups = buckets
    sizes = np.bincount(buckets)
    group_ranks = batches.lengths_to_offsets(sizes)[:-1]
    levels = np.zeros(len(sizes), np.int64)
    ranks = np.empty(len(starts), np.int64)
    is_deep = np.zeros(len(starts), bool)
    while len(suffixes):
        is_unsorted = (sizes > 1) & (levels < len(word_offsets))
        needs_trie = is_unsorted & (levels >= shallow_levels) & (sizes <= trie_size)
        ranks[suffixes], is_deep[suffixes] = group_ranks[groups], needs_trie[groups]
        needs_partition = is_unsorted & ~needs_trie
        is_active = needs_partition[groups]
        suffixes = suffixes[is_active]
        groups = (np.cumsum(needs_partition) - 1)[groups[is_active]]
        group_ranks = group_ranks[needs_partition]
        levels = levels[needs_partition]

        # Any pivot will do for a small group; a large group almost certainly gets one from the random sample.
        keys = words[starts[suffixes] + word_offsets[levels][groups]]
        pivots = np.empty(len(group_ranks), np.uint64)
        sample = rng.integers(max(1, len(suffixes)), size=len(suffixes) // 8)
        pivots[groups] = keys
        pivots[groups[sample]] = keys[sample]
        groups = 3 * groups + (keys >= pivots[groups]) + (keys > pivots[groups])
        partition_sizes = np.bincount(groups, minlength=3 * len(group_ranks)).reshape(
            -1, 3
        )
        sizes = partition_sizes.ravel()
        group_ranks = (
            group_ranks[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        levels = (levels[:, None] + [0, 1, 0]).ravel()
    return ranks, np.flatnonzero(is_deep)


class _BlindTries:
    """One binary blind trie per group of strings. Each node stores only the position of the bit it tests.

    Node i is created when string i is inserted. ``_links`` stores the two children of each node, followed by
    the root of each trie. A leaf is encoded as the bitwise complement of its string's index.
    """

    def __init__(self, strings: np.ndarray, is_group_start: np.ndarray):
        num_strings = len(strings)
        group_starts = np.flatnonzero(is_group_start)
        groups = np.cumsum(is_group_start) - 1
        self._strings = strings
        self._roots = 2 * num_strings + groups
        self._links = np.concatenate(
            [np.zeros(2 * num_strings, np.int64), ~group_starts]
        )
        self._tested = np.zeros(num_strings, np.int64)
        index_in_group = np.arange(num_strings) - group_starts[groups]
        for i in range(1, index_in_group.max() + 1):
            self._insert(np.flatnonzero(index_in_group == i))

    def places(self) -> np.ndarray:
        """Return each string's rank within its group, i.e. the number of smaller strings."""
        ranks = np.zeros(len(self._strings), np.int64)
        active = np.arange(len(self._strings))
        nodes = self._links[self._roots]
        while (is_internal := nodes >= 0).any():
            active = active[is_internal]
            nodes = nodes[is_internal]
            bits = self._bit(active, self._tested[nodes])
            ranks[active] += (
                bits * np.bincount(nodes[bits == 0], minlength=len(ranks))[nodes]
            )
            nodes = self._links[2 * nodes + bits]
        return ranks

    def _insert(self, new_ids: np.ndarray) -> None:
        """Insert the given strings, at most one per trie. A duplicate string shares the existing leaf."""
        nearest = ~self._links[self._descend(new_ids, np.full(len(new_ids), np.inf))]
        differences = self._strings[new_ids] ^ self._strings[nearest]
        word_idx = (differences != 0).argmax(axis=1)
        diff_bits = differences[np.arange(len(new_ids)), word_idx]
        new_ids = new_ids[diff_bits != 0]
        word_idx = word_idx[diff_bits != 0]
        diff_bits = diff_bits[diff_bits != 0]
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> shift
        self._tested[new_ids] = position = (
            64 * word_idx + 64 - np.bitwise_count(diff_bits)
        )

        slots = self._descend(new_ids, position)
        bits = self._bit(new_ids, position)
        self._links[2 * new_ids + bits], self._links[2 * new_ids + 1 - bits] = (
            ~new_ids,
            self._links[slots],
        )
        self._links[slots] = new_ids

    def _descend(self, string_ids: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the link slot where each string reaches a leaf, or a node that tests a bit at or past its limit."""
        slots = self._roots[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self._links[slots[active]]
            can_descend = (nodes >= 0) & (self._tested[nodes] < limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(
                string_ids[active], self._tested[nodes]
            )
        return slots

    def _bit(self, string_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._strings[string_ids, positions >> 6].view(np.int64)
            >> 63 - (positions & 63)
            & 1
        )
