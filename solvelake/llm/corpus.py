"""Corpus table schemas, and helpers for reading documents and joining operator results back to them."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from solvelake.llm.arrays import flatten_bytes, chunk_slices
from solvelake.operators.joins import lookup
from solvelake.sources.tables import count_input_splits, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

ROW_KEY_TYPE = "struct<doc_id:bigint, text_hash:bigint>"

_CHUNK_BYTES = 4 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents` for CPU-heavy work, repartitioning only if there are far fewer input splits than cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return docs.repartition(cores) if 2 * count_input_splits(docs) <= cores else docs


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as binary, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, which identifies exact duplicates."""
    return unhex(sha2(text_bytes(), 256)).alias("digest")


def row_key() -> Column:
    """Return a composite key that tolerates null or duplicate `doc_id`s. Rows with equal ID and text share a key."""
    # Cast to the type the key has when read back from Parquet, so that joins avoid an extra shuffle.
    return struct(doc_id(), xxhash64(text_bytes())).cast(ROW_KEY_TYPE).alias("row_key")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Each batch is held in several copies outside the JVM heap, and Spark's default is tuned for short rows.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _CHUNK_BYTES)


def make_text_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each row. The first argument must be the full text."""
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(flatten_bytes(columns[0])[1], _CHUNK_BYTES)
        results = (
            map(func, *(column[chunk].to_pylist() for column in columns))
            for chunk in chunks
        )
        return pa.concat_arrays(
            [pa.array(list(result), arrow_type) for result in results]
        )

    return arrow_udf(apply, data_type)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column, replacing any column with the same name."""
    temp_col = _temp_column_name()
    docs = docs.withColumn(temp_col, struct_col)
    return docs.withColumns(
        {field: col(temp_col)[field] for field in docs.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_findings(
    docs: DataFrame,
    key: Column,
    findings: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join `findings` to `docs` and add the fields of `build_result(finding)` as columns.

    The first column of `findings` must be unique and is joined on `key`. Each `finding` is a struct
    of the remaining columns, or null if there is no match. Skewed keys are spread across tasks.
    """
    key_col = _temp_column_name()
    finding_col = _temp_column_name()
    findings = findings.select(
        col(findings.columns[0]).alias(key_col),
        struct(*findings.columns[1:]).alias(finding_col),
    )
    joined = lookup(docs.withColumn(key_col, key), findings, [key_col])
    return with_struct_fields(joined, build_result(col(finding_col))).drop(
        key_col, finding_col
    )


def select_one_per_key(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one document for each `row_key` in `row_keys`, with its columns unchanged."""
    key_col = _temp_column_name()
    selected_keys = row_keys.select(col("row_key").alias(key_col)).distinct()
    # A semi join would be pushed below the deduplication, shuffling the texts once for each operation.
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(selected_keys, key_col)
        .drop(key_col)
    )


def exclude_keys(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in `row_keys`, with their columns unchanged."""
    key_col = _temp_column_name()
    excluded_keys = row_keys.select(col("row_key").alias(key_col))
    return (
        docs.withColumn(key_col, row_key())
        .join(excluded_keys, key_col, "left_anti")
        .drop(key_col)
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
