"""Tests for tokenization, sum-of-squares bin packing and sequence assembly."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FAST_SETTINGS,
    make_documents_df,
    generate_prose,
    vocabulary,
)
from touchline.llm import packing
from touchline.llm.inputs import get_tokenizer_path
from touchline.llm.token_ids import TokenizerFile

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ",",
    "'s",
    "'",
    "a",
    "the",
    "É",
    "7",
    " ",
    " ",
    "漢",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@FAST_SETTINGS
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, ids_of, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        ids_of(text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert TokenizerFile(path).encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


@FAST_SETTINGS
@given(st.lists(st.integers(1, 12), max_size=80))
def test_place_minimizes_sum_of_squares(lengths):
    def sum_of_squares(fills):
        return sum(
            count**2 for level, count in Counter(fills.values()).items() if level < 12
        )

    packer, fills = packing.SumOfSquaresPacker(12), {}
    for length in lengths:
        candidates = [
            {**fills, key: fill + length}
            for key, fill in {**fills, "new": 0}.items()
            if fill + length <= 12
        ]
        sequence_id, offset = packer.place(length)
        assert offset == fills.get(sequence_id, 0)
        fills[sequence_id] = offset + length
        assert fills[sequence_id] <= 12 and sum_of_squares(fills) == min(
            map(sum_of_squares, candidates)
        )


@pytest.mark.parametrize("length", [None, 0, 13])
def test_place_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="does not fit"):
        packing.SumOfSquaresPacker(12).place(length)


@FAST_SETTINGS
@given(st.lists(st.integers(1, 12), max_size=80), st.integers(1, 12))
def test_pour_splits_piece_only_to_fill_sequences(lengths, min_gap):
    packer = packing.SumOfSquaresPacker(12)
    fills = Counter()
    for length in lengths:
        fills[packer.place(length)[0]] += length
    assert packer.room(min_gap) == sum(
        12 - fill for fill in fills.values() if 12 - fill >= min_gap
    )
    if length := min(12, packer.room(min_gap)):
        parts = packer.pour(length, min_gap)
        assert sum(size for size, _, _ in parts) == length and all(
            sequence_id in fills for _, sequence_id, _ in parts
        )
        assert all(
            size >= min_gap and offset + size == 12 for size, _, offset in parts[:-1]
        )
        assert (len(parts) == 1) == (min(fills.values()) + length <= 12)


@pytest.mark.parametrize(
    "shortest, longest, whole", [(1025, 1400, 0.5), (600, 2047, 0.75), (1, 2048, 0.9)]
)
def test_padding_is_under_one_percent_across_length_distributions(
    spark, shortest, longest, whole
):
    lengths = random.Random(1).choices(range(shortest, longest + 1), k=6000)
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    parts = packing.pack_pieces(
        spark.createDataFrame(rows, "doc_id long, start int, length int"), 2048, 2, 32
    ).collect()
    assert (
        sum(part.length for part in parts)
        == sum(lengths)
        > 0.99 * 2048 * len({part.sequence_id for part in parts})
    )
    assert sum(part.length == lengths[part.doc_id] for part in parts) > whole * len(
        lengths
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (length, length, 0, length, bytes(4 * length)) for length in (1, 3, 16, 17, 64)
    ]
    packed_df = spark.createDataFrame(
        rows, "doc_id long, sequence_id long, offset long, length long, ids binary"
    )
    assert [
        len(row.ids) // 4
        for row in sorted(packing.assemble_sequences(packed_df, 64).collect())
    ] == [1, 64, 16, 64, 64]
    assert packing.assemble_sequences(packed_df.limit(0), 64).collect() == []


@pytest.mark.parametrize("least_gap", [None, 2])
def test_sequences_contain_each_token_once_regardless_of_partitioning(
    spark, tokenizer, ids_of, least_gap
):
    rng, words = random.Random(1), vocabulary(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(generate_prose(rng, words, rng.randint(1, 90)) for _ in range(150)),
    ]
    packed_df, multi_partition_df = (
        packing.pack_pieces(
            packing.tokenise_and_split(
                make_documents_df(spark, texts, num_partitions), tokenizer, 64, 1
            ),
            64,
            3,
            least_gap,
        )
        for num_partitions in (1, 5)
    )
    pieces = sorted(packed_df.collect())
    assert pieces == sorted(multi_partition_df.collect())

    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 64, pad_id=70_000).collect()
    }
    token_ids_by_doc = defaultdict(list)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
        token_ids_by_doc[piece.doc_id] += np.frombuffer(sequence.ids, "<u4")[
            piece.offset :
        ][: piece.length].tolist()
    assert list(token_ids_by_doc.values()) == [[*ids_of(text), 1] for text in texts]
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [70_000] * padding
        )
