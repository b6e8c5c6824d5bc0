"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FAST_SETTINGS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    vocabulary,
)
from touchline.llm import set_tiles
from touchline.llm.jaccard import (
    SimilarityConfig,
    keep_one_per_group,
    cluster_near_duplicates,
)
from touchline.llm.shingles import PrefixFilter, shingle_sets


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_clusters(texts, width, threshold_percent):
    """Return each text's index, shingle count, connected component id (its smallest index) and neighbour count."""
    sets = [get_shingles(text, width) for text in texts]
    neighbours = [
        [
            j
            for j, right in enumerate(sets)
            if i != j
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ]
        for i, left in enumerate(sets)
    ]
    component_ids = {}
    for root in range(len(sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return [
        (i, len(shingles), component_ids[i], len(neighbours[i]))
        for i, shingles in enumerate(sets)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["the", "of", f"typo{rng.random()}"]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng, words = random.Random(8), vocabulary(8)
    base_text = generate_prose(rng, words, 150)
    numbered_words = [f"w{i}" for i in range(12)]
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two\tWORDS",
        "É",
        "é",
        *[base_text] * 30,
    ]
    corpus += [" ".join(numbered_words[:end]) for end in range(1, 13)]
    corpus += [
        apply_random_edits(rng, base_text, rng.choice([1, 1, 2, 3, 4]))
        for _ in range(120)
    ]
    corpus += [generate_prose(rng, words, rng.randint(1, 200)) for _ in range(40)]
    corpus += [" ".join(rng.choices("abc", k=rng.randint(5, 90))) for _ in range(60)]
    corpus.append(generate_prose(rng, words, 300))
    for _ in range(25):
        corpus.append(apply_random_edits(rng, corpus[-1], 4))
    rng.shuffle(corpus)
    return corpus


@FAST_SETTINGS
@given(
    st.lists(st.text("abAÉé \n\t\x0b\x0c\r\x1c ", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed_sets = [
        set(hashes) for hashes in shingle_sets(pa.array(texts), width).to_pylist()
    ]
    reference_sets = [get_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_always_share_a_signature(threshold):
    rng = random.Random(0)
    prefix_filter = PrefixFilter(threshold, (3, 6))
    for _ in range(1500):
        union = rng.sample(
            range(-500, 500), rng.choice([1, 2, 3, 5, 10, 17, 33, 70, 140])
        )
        frequency = {token: rng.randint(rng.choice([2, 5, 7]), 9) for token in union}
        union.sort(key=lambda token: (frequency[token], token))
        max_unshared = int(len(union) * (1 - threshold))
        unshared, split = rng.sample(
            union[: rng.randint(max_unshared, len(union))], max_unshared
        ), rng.randint(0, max_unshared)
        token_lists = (
            [token for token in union if token not in excluded]
            for excluded in (unshared[:split], unshared[split:])
        )
        left, right = (
            set(
                prefix_filter.signatures(
                    len(tokens), tokens, [frequency[token] for token in tokens]
                )
            )
            for tokens in token_lists
        )
        assert left & right


def test_frequent_tokens_are_indexed_only_in_a_bounded_number_of_combinations():
    prefix_filter = PrefixFilter(Fraction(4, 5), (64, 4096))
    tokens = random.Random(1).sample(range(10**12), 20_000)
    left_tokens = tokens[:10_000]
    right_tokens = [tokens[0], *tokens[10_001:]]
    for frequency, should_overlap in ((2, True), (100, False), (10_000, False)):
        left, right = (
            set(prefix_filter.signatures(10_000, doc_tokens, [frequency] * 10_000))
            for doc_tokens in (left_tokens, right_tokens)
        )
        assert bool(left & right) == should_overlap and len(left) < 5 * len(left_tokens)


@pytest.mark.parametrize(
    "words, percent, costs",
    [(3, 90, {}), (5, 80, {"class_limits": (3, 20), "tile_tokens": 2000})],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, texts, words, percent, costs
):
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts),
        SimilarityConfig(words, percent / 100, **costs),
        count_links=True,
    )
    assert collect_sorted_by_id(clusters_df.drop("text")) == brute_force_clusters(
        texts, words, percent
    )


def test_clusters_match_brute_force_when_large_groups_are_resolved_early(spark, texts):
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts),
        SimilarityConfig(3, 0.85, (3, 20), tile_tokens=1500),
    )
    assert collect_sorted_by_id(clusters_df.drop("text")) == [
        row[:3] for row in brute_force_clusters(texts, 3, 85)
    ]


@pytest.fixture
def tiles(monkeypatch):
    """Record the number of sets in each tile passed to ``set_tiles._verify``."""
    original_verify = set_tiles._verify
    tile_sizes = []

    def verify_spy(tiled_df, threshold):
        tile_sizes.extend(
            row["count"]
            for row in tiled_df.groupBy("low", "high", "low_part", "high_part")
            .count()
            .collect()
        )
        return original_verify(tiled_df, threshold)

    monkeypatch.setattr(set_tiles, "_verify", verify_spy)
    return tile_sizes


def test_total_tile_size_scales_linearly_for_cluster_near_threshold(spark, tiles):
    rng, totals = random.Random(4), []
    template = [f"w{i}" for i in range(200)]
    for num_docs in (1000, 2000):
        edit_positions = [rng.sample(range(200), 2) for _ in range(num_docs)]
        texts = [
            " ".join(
                f"{word}-{doc_id}" if i in positions else word
                for i, word in enumerate(template)
            )
            for doc_id, positions in enumerate(edit_positions)
        ]
        clusters_df = cluster_near_duplicates(
            make_documents_df(spark, texts),
            SimilarityConfig(3, 0.9, tile_tokens=30_000),
        )
        assert clusters_df.select("component_id").distinct().collect() == [(0,)]
        totals.append(sum(tiles) - sum(totals))
    assert totals[1] < 2.3 * totals[0]


@pytest.mark.parametrize("count_links", [False, True])
def test_large_near_duplicate_cluster_takes_linear_work_in_small_tiles(
    spark, tiles, count_links
):
    rng = random.Random(3)
    base_text = generate_prose(rng, vocabulary(3), 200)
    docs = make_documents_df(
        spark,
        [f"{apply_random_edits(rng, base_text, 1)} serial{i}" for i in range(2000)],
    )
    clusters_df = cluster_near_duplicates(
        docs, SimilarityConfig(tile_tokens=8000), count_links
    ).drop("doc_id", "text", "n_shingles")
    assert clusters_df.distinct().collect() == [(0, 1999) if count_links else (0,)]
    assert max(tiles, default=0) < 150 and sum(tiles) < 5 * 2000


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    first, second, third = (
        generate_prose(random.Random(seed), vocabulary(1), 40) for seed in range(3)
    )
    docs = make_documents_df(
        spark,
        [
            (None, first),
            (None, third),
            (5, first),
            (5, first),
            (5, second),
            (7, None),
            (8, None),
        ],
    )
    actual = Counter(map(tuple, keep_one_per_group(docs).collect()))
    assert actual == Counter(
        [(None, third), (5, first), (5, second), (7, None), (8, None)]
    )


def test_max_long_id_is_not_treated_as_null(spark):
    docs = make_documents_df(
        spark, [(2**63 - 1, "one text"), (None, "one text"), (None, "another")]
    )
    actual = Counter(
        map(
            tuple,
            cluster_near_duplicates(docs).select("doc_id", "component_id").collect(),
        )
    )
    assert actual == Counter([(2**63 - 1, 2**63 - 1), (None, 2**63 - 1), (None, None)])
