"""Test every text operator on empty input and on input with nulls, duplicate rows and column name collisions."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents_df, generate_prose, vocabulary
from touchline.llm import (
    jaccard,
    language,
    packing,
    pseudonyms,
    quality,
    repeats,
    secret_scan,
    sentence_pieces,
    toxicity,
)
from touchline.llm.inputs import get_tokenizer_path
from touchline.llm.piece_model import SentencePieceModel
from touchline.llm.rule_statistics import with_statistics
from touchline.llm.token_ids import TokenizerFile

PASSTHROUGH_COLUMNS = [
    "id",
    "variant",
    "label",
    "size",
    "node",
    "count",
    "runs",
    "point",
    "word",
    "_result",
    "_RESULT_",
    "a.b c",
]


def labels(docs):
    return docs.select(
        "doc_id",
        F.expr("int(doc_id % 2) AS quality"),
        F.expr("int(doc_id % 2) AS toxic"),
    )


def judged(docs):
    stats_df = with_statistics(docs)
    return quality.apply_quality_model(
        stats_df, quality.fit_quality(stats_df, labels(docs), trees=5)
    )


def coded(docs):
    model = SentencePieceModel.load(get_tokenizer_path("piece_bpe_32k.model"))
    return sentence_pieces.decode(
        sentence_pieces.encode(docs, model, check=True), model
    )


OPERATORS = {
    "decoded": coded,
    "anomaly": judged,
    "secrets": lambda docs: secret_scan.find_secrets(
        docs, secret_scan.find_common_identifiers(docs)
    ),
    "n_masked": secret_scan.mask_secrets,
    "score": lambda docs: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels(docs))
    ),
    "kept": repeats.remove_repeats,
    "n_shingles": lambda docs: jaccard.cluster_near_duplicates(docs, count_links=True),
    "replaced": lambda docs: pseudonyms.pseudonymise(
        docs, pseudonyms.derive_corpus_key(docs)
    ),
    "lang_pred": lambda docs: language.identify_language(
        docs, language.fit_profiles(docs)
    ),
}


@pytest.fixture(scope="module")
def docs(spark):
    text_a, text_b = (
        generate_prose(random.Random(seed), vocabulary(1), 70) for seed in range(2)
    )
    df = make_documents_df(
        spark,
        [
            (1, text_a),
            (1, text_a),
            (2, text_a),
            (3, None),
            (None, text_b),
            (None, None),
            (4, ""),
        ],
    )
    # Deliberately malformed input: the last text is not valid UTF-8.
    return df.union(spark.sql("SELECT 6L, string(X'61FF62')")).selectExpr(
        "*", "IF(doc_id = 2, NULL, 'aa') AS lang"
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_rows_and_passthrough_columns_and_overwrites_output_column(
    docs, result
):
    rows = OPERATORS[result](
        docs.withColumns(
            {name: F.lit("mine") for name in [*PASSTHROUGH_COLUMNS, result]}
        )
    ).collect()
    assert len(rows) == 8
    for row in rows:
        assert len(row) == len(row.asDict()) and row[result] not in ("mine", None)
        assert {row[name] for name in PASSTHROUGH_COLUMNS} == {"mine"}


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(docs, result):
    result_df = OPERATORS[result](docs.filter("doc_id > 99"))
    assert result in result_df.columns and result_df.collect() == []


@pytest.mark.parametrize("condition, expected", [("true", 8), ("doc_id > 99", 0)])
def test_packing_assigns_unique_position_to_every_row(docs, condition, expected):
    colliding_columns = {
        name: F.lit("mine") for name in [*PASSTHROUGH_COLUMNS, "offset", "sequence_id"]
    }
    tokenizer = TokenizerFile(get_tokenizer_path("byte_bpe_50k.json"))
    pieces_df = packing.tokenise_and_split(
        docs.filter(condition).withColumns({**colliding_columns, "ids": F.lit(0)}),
        tokenizer,
        512,
        1,
    )
    rows = packing.pack_pieces(
        pieces_df.withColumns(colliding_columns), 512, shards=2
    ).collect()
    assert len(rows) == len({(row.sequence_id, row.offset) for row in rows}) == expected
