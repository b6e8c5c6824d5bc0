"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. Every stage except
the last returns the ``documents`` schema and updates ``n_chars`` whenever it modifies the text.

Texts are never truncated, and empty input produces empty output. Extra columns, regardless of name or null
values, pass through unchanged until the packing stage drops them. The near-duplicate stage keeps one of each
set of duplicate rows; the other stages treat all copies identically. Ties are broken by ascending id, nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import jaccard, packing, pseudonyms, repeats, secret_scan, toxicity
from touchline.llm.documents import apply_to_columns
from touchline.llm.inputs import (
    IS_HOLDOUT,
    get_pseudonym_key,
    read_table,
    get_tokenizer_path,
)
from touchline.llm.personal_formats import HIGH_RECALL_FORMATS
from touchline.llm.token_ids import TokenizerFile
from touchline.operators.lineage import materialize

TOXICITY_THRESHOLD = 0.3
NEAR_DUPLICATE_SIMILARITY = jaccard.SimilarityConfig(words=5, threshold=0.8)
MIN_REPEAT_BYTES = 100
WINDOW, END_ID, LEAST_GAP = 2048, 1, 32


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``. Empty documents are kept."""
    labels_df = read_table(spark, sf_dir, "labels").filter(f"NOT {IS_HOLDOUT}")
    model = toxicity.fit_toxicity(read_table(spark, sf_dir, "documents"), labels_df)
    return apply_to_columns(
        docs,
        lambda df: toxicity.score_toxicity(df, model).filter(
            F.col("score") < TOXICITY_THRESHOLD
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates. Documents with no words are always kept."""
    return jaccard.keep_one_per_group(docs, NEAR_DUPLICATE_SIMILARITY)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long passages and drop documents that become empty. Null texts are preserved."""

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        deduplicated_df = repeats.remove_repeats(
            df, MIN_REPEAT_BYTES, whole_characters=True
        )
        is_modified = F.size("removed") > 0
        filtered_df = deduplicated_df.filter(~is_modified | (F.length("kept") > 0))
        text = F.when(is_modified, F.col("kept").cast("string")).otherwise(
            F.col("text")
        )
        return _update_char_counts(filtered_df.withColumn("text", text), is_modified)

    return apply_to_columns(docs, deduplicate_passages)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with format-preserving pseudonyms and mask secrets. All rows and null texts are preserved."""
    key = get_pseudonym_key(docs)
    identifiers = secret_scan.find_common_identifiers(docs)

    def redact(df: DataFrame) -> DataFrame:
        # Materialize the intermediate result so that each task needs one Python worker instead of two.
        pseudonymised_df = materialize(
            pseudonyms.pseudonymise(df, key, HIGH_RECALL_FORMATS)
        )
        masked_df = secret_scan.mask_secrets(
            pseudonymised_df, identifiers, spared="replaced"
        )
        return _update_char_counts(
            masked_df, F.size("replaced") + F.col("n_masked") > 0
        )

    return apply_to_columns(docs, redact)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, sequence id and offset. An empty text yields only ``END_ID``."""
    chunks_df = packing.tokenise_and_split(
        docs, TokenizerFile(get_tokenizer_path("byte_bpe_50k.json")), WINDOW, END_ID
    )
    return packing.pack_pieces(
        chunks_df, WINDOW, packing.estimate_shard_count(docs.count()), LEAST_GAP
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def _update_char_counts(df: DataFrame, is_modified: Column) -> DataFrame:
    if "n_chars" not in df.columns:
        return df
    return df.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    )
