"""Shared inputs for corpus jobs: tables, tokenizer paths, the pseudonymization key and the holdout split."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.pseudonyms import derive_corpus_key

# Spark redacts configs with "secret" in their name from its logs.
SECRET_CONF_KEY = "spark.touchline.pseudonyms.secret"

# Deterministic 25% holdout split, excluded from all classifier training.
IS_HOLDOUT = "(crc32(string(doc_id)) % 4 <=> 2)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)


def get_pseudonym_key(docs: DataFrame) -> bytes:
    """Return the key configured under ``SECRET_CONF_KEY``, or else a derived key valid only for this exact corpus."""
    secret = docs.sparkSession.conf.get(SECRET_CONF_KEY, None)
    return secret.encode() if secret else derive_corpus_key(docs)
