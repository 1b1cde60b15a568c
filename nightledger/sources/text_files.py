"""Helpers for reading source text files and ordering their records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct, substr, when

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

Location = str | list[str]


def scan_text(spark: SparkSession, location: Location, **options) -> DataFrame:
    """Read a file, folder tree or glob pattern, or a list of them, with Spark's text source."""
    return (
        spark.read.options(recursiveFileLookup=True, **options)
        .format("text")
        .load(location)
    )


def file_id(path: Column | str = "path") -> Column:
    """Extract the file ID from a ``file_id=<number>`` folder in the path, or return null if there is none."""
    return regexp_extract(path, r".*/file_id=(-?[0-9]+)/", 1).try_cast("bigint")


def source_order() -> Column:
    """Return the sort key for a source's records: ``file_id`` (falling back to ``path``), then ``record_no``."""
    return struct(
        "file_id", when(col("file_id").isNull(), col("path")).alias("path"), "record_no"
    )


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
