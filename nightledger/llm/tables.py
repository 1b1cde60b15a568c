"""Readers for the corpus, which is stored in one directory as Parquet tables named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from nightledger.operators.sizing import repartition_small_input

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a table, selecting and casting the columns declared in its schema."""
    raw_df = spark.read.parquet(f"{corpus_dir}/{table}.parquet")
    return raw_df.select(
        *(col(name).cast(data_type) for name, data_type in SCHEMAS[table].items())
    )


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents, repartitioning so that even a single small file uses all cores."""
    return repartition_small_input(read_table(spark, corpus_dir, "documents"), "doc_id")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of its decimal ``doc_id``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
