"""Test suffix sorting and exact substring deduplication against brute-force references."""

import hashlib
import random
from bisect import bisect_left
from itertools import groupby

import numpy as np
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
from touchline.llm.repeats import remove_repeats
from touchline.llm.suffix_sort import suffix_ranks


def brute_force_remove_repeats(texts, length):
    """Return the removed spans and remaining bytes for each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = vocabulary(4, syllables="ba dé ki lö mu 漢 pe")
    passage = generate_prose(rng, words, 60)
    line = generate_prose(rng, words, 9)
    long_text = generate_prose(rng, words, 25_000)
    corpus = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[70_000:70_400],
        "x" * 99,
        "y" * 100,
        "y" * 100,
        "z" * 101,
        "q" * 150_000,
    ]
    corpus += [passage[:50], passage[50:], *[passage] * 40]
    corpus += [
        f"{generate_prose(rng, words, 20)} {rng.choice([passage, line])} {generate_prose(rng, words, 20)}"
        for _ in range(80)
    ]
    corpus += [passage[:i] + "ü" + passage[i + 1 :] for i in range(0, len(passage), 17)]
    rng.shuffle(corpus)
    return corpus


@FAST_SETTINGS
@given(
    st.lists(
        st.sampled_from([b"\0" * 19, b"ab" * 11, b"\xff", b"a", b"\x80"]),
        min_size=1,
        max_size=40,
    ),
    st.integers(8, 70),
    st.sampled_from([0, 8, 32]),
    st.sampled_from([1, 4, 1000]),
)
def test_suffix_ranks_match_lexicographic_byte_order(
    parts, depth, shallow_depth, trie_size
):
    data = b"".join(parts) + bytes(depth)
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 3, data[start : start + depth]) for start in starts]
    sorted_keys = sorted(keys)
    ranks = suffix_ranks(
        np.frombuffer(data, np.uint8),
        starts,
        starts % 3,
        depth,
        shallow_depth,
        trie_size,
    )
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


@pytest.mark.parametrize("length, bucket_limit", [(100, 2000), (100, 3), (20, 10)])
def test_remove_repeats_matches_brute_force_regardless_of_bucket_limit(
    spark, texts, length, bucket_limit
):
    rows = collect_sorted_by_id(
        remove_repeats(
            make_documents_df(spark, texts), length, bucket_limit=bucket_limit
        )
    )
    assert [(row.removed, row.kept) for row in rows] == brute_force_remove_repeats(
        texts, length
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_whole_characters_option_respects_utf8_boundaries(spark):
    shared_text = generate_prose(random.Random(1), vocabulary(1), 40)
    docs = make_documents_df(
        spark, [f"one é{shared_text}é end", f"two ũ{shared_text}è stop"]
    )
    assert collect_sorted_by_id(remove_repeats(docs))[1].kept == b"two \xc5\xa8 stop"
    assert (
        collect_sorted_by_id(remove_repeats(docs, whole_characters=True))[1].kept
        == b"two  stop"
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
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
            (-1, second),
        ],
    )
    actual = [
        (row.doc_id, row.text, row.kept.decode())
        for row in remove_repeats(docs).collect()
    ]
    expected = [(None, first, ""), (None, third, third)]
    expected += [
        (5, first, first),
        (5, first, first),
        (5, second, ""),
        (-1, second, second),
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
