"""Test the BPE encoder and decoder against the sentencepiece library."""

import hashlib
import random
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FAST_SETTINGS,
    collect_sorted_by_id,
    make_documents_df,
)
from touchline.llm.inputs import get_tokenizer_path
from touchline.llm.piece_model import SentencePieceModel
from touchline.llm.sentence_pieces import Decoder, Encoder, decode, encode


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model)


@FAST_SETTINGS
@given(
    st.lists(
        st.text() | st.text("theinr ▁\n\r.=é漢", max_size=120), min_size=1, max_size=6
    )
)
def test_encoder_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts), [], []).to_pylist() == library.encode(texts)


def test_encoder_handles_long_runs_and_tied_scores(encoder, library):
    rng = random.Random(3)
    texts = [char * length for char in " =-*a" for length in range(1, 130)]
    texts += [
        "".join(rng.choices("etaoinshr", k=length))
        for length in (47, 48, 49, 500, 30_000)
    ]
    assert encoder.encode(pa.array(texts), [1], [2]).to_pylist() == library.encode(
        texts, add_bos=True, add_eos=True
    )


@FAST_SETTINGS
@given(
    st.lists(
        st.lists(
            st.integers(0, 31_999)
            | st.integers(0, 280)
            | st.sampled_from([2, 229, 153, 132])
        )
    )
)
def test_decoder_matches_sentencepiece(decoder, library, id_lists):
    assert decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))) == [
        library.decode(ids) for ids in id_lists
    ]


def test_edge_case_texts_round_trip(spark, model, library):
    rows = collect_sorted_by_id(
        decode(
            encode(
                make_documents_df(spark, EDGE_CASE_TEXTS),
                model,
                add_end=True,
                check=True,
            ),
            model,
        )
    )
    assert [row.ids for row in rows] == [
        library.encode(text or "", add_eos=True) for text in EDGE_CASE_TEXTS
    ]
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in EDGE_CASE_TEXTS
    ]
    assert all(row.matches_library for row in rows)


def test_check_detects_wrong_merge_order(spark, model):
    inverted_model = replace(model, scores=[-score for score in model.scores])
    rows = collect_sorted_by_id(
        encode(
            make_documents_df(spark, ["a", "unquestionably interminable"]),
            inverted_model,
            check=True,
        )
    )
    assert [row.matches_library for row in rows] == [True, False]


def test_decode_skips_null_ids_and_rejects_out_of_vocabulary_ids(spark, model, decoder):
    ids_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, 272, None, 272])],
        "doc_id long, ids array<long>",
    )
    assert [row.decoded for row in collect_sorted_by_id(decode(ids_df, model))] == [
        "",
        "",
        "the the",
    ]
    with pytest.raises(ValueError, match="outside the vocabulary"):
        decoder.decode(pa.array([[32_000]], pa.list_(pa.int32())))


def test_load_rejects_non_bpe_model(tmp_path):
    # Synthetic model file with a single piece and no settings.
    (tmp_path / "tiny.model").write_bytes(b"\x0a\x03\x0a\x01a")
    with pytest.raises(ValueError, match="not of the merge type"):
        SentencePieceModel.load(str(tmp_path / "tiny.model"))
