"""Shared utilities for operators that process document DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.batches import MEGABYTE, split_batches_by_text_size

# Composite key that identifies a document in an operator's derived tables.
KEY = ["id", "variant"]
_MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def clean_text_column(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, *reserved_names: str) -> str:
    """Return a column name that does not collide with the columns of ``df`` or with ``reserved_names``."""
    used_names = {column.lower() for column in (*df.columns, *reserved_names)}
    name = "_result"
    while name in used_names:
        name += "_"
    return name


def apply_to_columns(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    shown: Sequence[str] = ("doc_id", "text", "n_chars"),
) -> DataFrame:
    """Apply a transform that may modify only the ``shown`` columns, and return exactly the columns of ``docs``."""
    aliases = [
        name if name in shown else f"_carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def annotate(
    docs: DataFrame,
    compute: Callable[..., Mapping],
    schema: str,
    text: str,
    *extra_columns: Column,
    portion: int = MEGABYTE,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` returns by name given arrays of ``text`` and ``extra_columns``.

    No other columns leave the JVM. ``compute`` receives about ``portion`` bytes per call, so its memory usage
    scales with the longest document rather than with Spark's batch size.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches_by_text_size(
            map(pa.RecordBatch.from_struct_array, inputs), portion
        ):
            yield pa.RecordBatch.from_pydict(
                compute(*batch.columns), arrow_schema
            ).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would inline it into any downstream filter on its result and run it twice.
    temp_col = unique_column_name(docs, *spark_schema.names)
    result_df = docs.withColumn(
        temp_col,
        compute_udf.asNondeterministic()(
            F.struct(clean_text_column(text).alias("text"), *extra_columns)
        ),
    )
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in spark_schema.names}
    ).drop(temp_col)


class Corpus:
    """A keyed set of documents, for operators that compare documents with each other.

    The key is the integer id plus a ``variant`` that distinguishes different texts with the same id. Null ids sort
    last: they map to the maximum id with a positive variant, which no other id has. Rows with the same id and text
    are one document and get the same result. The input is scanned several times, so it must be deterministic.
    """

    def __init__(self, docs: DataFrame, doc_id: str, text: str):
        self._docs = docs
        self._text = clean_text_column(text)
        raw_id = F.col(doc_id).cast("long")
        self._id = F.coalesce(raw_id, F.lit(_MAX_ID))
        self._unique = (
            docs.groupBy(raw_id.alias("id"))
            .count()
            .where("count > 1 OR id IS NULL")
            .isEmpty()
        )
        text_hash = F.shiftrightunsigned(F.xxhash64(self._text), 2)
        # Unique ids need only a constant variant, which adds nothing to the shuffle size.
        self._variant = (
            F.lit(0).cast("long")
            if self._unique
            else F.when(raw_id.isNull(), text_hash + 1).otherwise(-text_hash)
        )

    def texts(self) -> DataFrame:
        """Return the key and ``text`` of each distinct document."""
        keyed_df = self._docs.select(
            self._id.alias("id"),
            self._variant.alias("variant"),
            self._text.alias("text"),
        )
        return keyed_df if self._unique else keyed_df.distinct()

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join ``results``, which must have at most one row per key, onto the original rows."""
        temp_col = unique_column_name(self._docs, *results.columns)
        joined_df = self._join(results, temp_col, "left")
        return joined_df.withColumns(
            {name: F.col(temp_col)[name] for name in results.drop(*KEY).columns}
        ).drop(temp_col)

    def only(self, keys: DataFrame) -> DataFrame:
        """Filter the original rows to ``keys``, deduplicated to one row per key."""
        temp_col = unique_column_name(self._docs)
        matched_df = self._join(keys, temp_col, "semi")
        if self._unique:
            return matched_df
        return (
            matched_df.withColumn(temp_col, F.struct(self._id, self._variant))
            .dropDuplicates([temp_col])
            .drop(temp_col)
        )

    def _join(self, other: DataFrame, temp_col: str, how: str) -> DataFrame:
        join_condition = (self._id == F.col(temp_col)["id"]) & (
            self._variant == F.col(temp_col)["variant"]
        )
        return self._docs.join(
            other.select(F.struct("*").alias(temp_col)), join_condition, how
        )


def get_valid_labels(labels: DataFrame, doc_id: str, label: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``id``, dropping nulls, other values and ids with conflicting labels."""
    valid_df = labels.select(
        F.col(doc_id).cast("long").alias("id"), F.col(label).cast("int").alias("label")
    )
    valid_df = valid_df.where("id IS NOT NULL AND label IN (0, 1)")
    label_range_df = valid_df.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_range_df.where("label = highest").drop("highest")


def sample_by_label(labelled_df: DataFrame, per_label: int, seed: int) -> DataFrame:
    """Sample up to ``per_label`` rows per label by a hash of ``id``, prefiltering to about twice that many before sorting."""
    counts = dict(labelled_df.groupBy("label").count().collect())
    id_hash = F.xxhash64("id", F.lit(seed))

    def sample_label(label: int) -> DataFrame:
        threshold = min(
            (2 * per_label + 100) * 2**64 // counts.get(label, 1) - 2**63, 2**63 - 1
        )
        return (
            labelled_df.where((F.col("label") == label) & (id_hash <= threshold))
            .orderBy(id_hash, "id")
            .limit(per_label)
        )

    return sample_label(0).union(sample_label(1))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark clean up shuffle files after each query. Use for queries whose results are materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
