"""End-to-end pipeline tests on a corpus with injected cases. The insults, card number and secrets are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import generate_prose, vocabulary
from touchline.llm.inputs import read_table, get_tokenizer_path
from touchline.llm.secret_scan import MASK
from touchline.operators.lineage import materialize

CARD_NUMBER = "4111111111111111"
SECRETS = ["Zq8rL2mX0vTn4KpW", "0a1b2c3d4e5f60718293", "x7#Qp@9Lm&2v?Rt5"]
CLEAN, TOXIC = range(200), range(200, 260)
COPY, NEAR_COPY, QUOTING, EXCERPT, PAYING, NULL, EMPTY, LEAKING, LONG = range(260, 269)


@pytest.fixture(scope="module")
def texts():
    rng, words = random.Random(11), vocabulary(11)
    corpus = [generate_prose(rng, words, 300) for _ in CLEAN]
    corpus += [
        f"{generate_prose(rng, words, 90)} Ba idiot lo. {generate_prose(rng, words, 90)} Mu stupid pe."
        for _ in TOXIC
    ]
    corpus += [
        corpus[0],
        corpus[1].replace(" ", " extra ", 2),
        f"{generate_prose(rng, words, 200)}\t{corpus[2][:600]}\t",
    ]
    corpus += [
        corpus[3][100:500],
        f"{generate_prose(rng, words, 50)} {CARD_NUMBER}",
        None,
        "",
    ]
    secrets_text = 'api_key={} at {} with password = "{}".'.format(*SECRETS)
    return [
        *corpus,
        f"{generate_prose(rng, words, 50)} {secrets_text}",
        generate_prose(rng, words, 120_000),
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts):
    path = tmp_path_factory.mktemp("corpus")
    num_docs = len(texts)
    columns = {
        "doc_id": range(num_docs),
        "text": texts,
        "lang": ["aa"] * num_docs,
        "source": ["web"] * num_docs,
    }
    pq.write_table(
        pa.table({**columns, "n_chars": [len(text or "") for text in texts]}),
        path / "documents.parquet",
    )
    labelled_ids = [*CLEAN[::2], *TOXIC[::2]]
    labels = {
        "doc_id": labelled_ids,
        "toxic": [int(doc_id in TOXIC) for doc_id in labelled_ids],
    }
    pq.write_table(pa.table(labels), path / "labels.parquet")
    return str(path)


def test_each_stage_changes_only_its_target_documents(spark, folder, texts):
    passthrough_columns = {
        name: F.lit("mine")
        for name in ("score", "kept", "removed", "replaced", "ids", "id")
    }
    docs = read_table(spark, folder, "documents").withColumns(passthrough_columns)
    docs = docs.union(docs.filter("doc_id = 5"))
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, folder))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes and all(
            row.n_chars == len(row.text or "") for row in rows
        )
        assert {row[name] for row in rows for name in passthrough_columns} == {"mine"}
        results.append({row.doc_id: row.text for row in rows})

    non_toxic, deduplicated, repeats_removed, redacted = results
    assert non_toxic == {
        doc_id: text for doc_id, text in enumerate(texts) if doc_id not in TOXIC
    }
    assert deduplicated == {
        doc_id: text
        for doc_id, text in non_toxic.items()
        if doc_id not in (COPY, NEAR_COPY)
    }
    del deduplicated[EXCERPT]
    assert repeats_removed == {
        **deduplicated,
        QUOTING: texts[QUOTING].replace(texts[2][:600], ""),
    }
    assert (
        re.fullmatch(r"4\d{15}", redacted[PAYING][-16:])
        and CARD_NUMBER not in redacted[PAYING]
    )
    assert redacted[LEAKING] == re.sub(
        "|".join(map(re.escape, SECRETS)), MASK, texts[LEAKING]
    )
    assert {
        **redacted,
        PAYING: repeats_removed[PAYING],
        LEAKING: repeats_removed[LEAKING],
    } == repeats_removed and len(rows) == len(repeats_removed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_duplicate_rows_and_long_text(
    spark, folder, texts, name, stage
):
    rows = [
        (None, texts[0], None, None),
        (1, texts[LONG], None, "web"),
        (2, None, 0, None),
    ]
    rows += [(3, texts[1], 7, None)] * 2
    result_df = stage(
        spark,
        spark.createDataFrame(
            rows, "doc_id long, text string, n_chars long, source string"
        ),
        folder,
    )
    if name == "packing":
        tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
        token_counts = Counter()
        for doc_id, text, _, _ in rows:
            token_counts[doc_id] += (
                len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
            )
        assert dict(result_df.groupBy("doc_id").sum("length").collect()) == token_counts
    else:
        assert Counter(map(tuple, result_df.collect())) == Counter(
            rows[:-1] if name == "near_duplicates" else rows
        )


def test_packed_pieces_decode_to_cleaned_corpus(spark, folder, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run_pipeline(spark, folder).collect()):
        assert (
            piece.start == len(token_ids_by_doc[piece.doc_id])
            and piece.offset + piece.length <= 2048
        )
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids_by_doc.keys() == {
        *CLEAN,
        QUOTING,
        PAYING,
        NULL,
        EMPTY,
        LEAKING,
        LONG,
    }
    assert {token_ids[-1] for token_ids in token_ids_by_doc.values()} == {1}
    assert all(
        tokenizer.decode(token_ids_by_doc[doc_id][:-1]) == texts[doc_id]
        for doc_id in (*CLEAN, LONG)
    )


def test_each_stage_handles_empty_input(spark, folder):
    docs = read_table(spark, folder, "documents").filter("doc_id < 0")
    assert [
        stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
