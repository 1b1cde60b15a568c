"""Pre-load source profiling: missing data, duplicate keys and referential integrity gaps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    expr,
    getbit,
    inline,
    isnotnull,
    lag,
    least,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
)

from nightledger.functions.numbers import total
from nightledger.functions.text import normalize_name
from nightledger.model.calendar import dated_rows
from nightledger.operators.dedup import first_per_key
from nightledger.operators.merge import union_all
from nightledger.operators.sizing import repartition_small_input
from nightledger.sources.tables import Sources


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count, exact distinct count and maximum string length per table and column."""
    return union_all(_profile_table(source, df) for source, df in tables.items())


def _profile_table(source: str, df: DataFrame) -> DataFrame:
    # One grouping set per column gives each column's distinct values, with null in all others, from a single scan.
    value_counts = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        count("*").alias("_times")
    )
    row_count = expr(f"coalesce(sum(_times), 0) div {len(df.columns)}")
    profiles = [
        struct(
            lit(source).alias("source"),
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - total(when(isnotnull(name), col("_times")))).alias(
                "null_count"
            ),
            count(name).alias("distinct_count"),
            (F.max(length(name)) if dtype == "string" else lit(None).cast("int")).alias(
                "max_length"
            ),
        )
        for name, dtype in df.dtypes
    ]
    return value_counts.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Return the duplicate keys in each source. A ``versions`` count of 1 means the rows are exact duplicates."""
    null_id = lit(None).cast("bigint")
    null_text = lit(None).cast("string")
    keys = {
        "calendar": (col("listing_id"), col("date")),
        "listings": (col("id"), null_text),
        "listings_details": (col("id"), null_text),
        "neighbourhoods": (null_id, normalize_name("neighbourhood")),
    }
    reports = []
    for source, (listing_id, key_text) in keys.items():
        df = (
            repartition_small_input(sources.calendar, "row_no")
            if source == "calendar"
            else getattr(sources, source)
        )
        versions = df.groupBy(*df.drop("row_no").columns).agg(
            count("*").alias("copies"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
        key_counts = versions.groupBy(
            listing_id.alias("listing_id"), key_text.alias("key_text")
        ).agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first_row_no").alias("first_row_no"),
            F.max("last_row_no").alias("last_row_no"),
        )
        reports.append(
            key_counts.filter(col("copies") > 1).select(
                lit(source).alias("source"), "*"
            )
        )
    return union_all(reports)


def find_referential_gaps(
    calendar: DataFrame, listings: DataFrame, details: DataFrame
) -> DataFrame:
    """Return listing ids missing from any of the three sources. Calendar rows without a listing block a load."""
    ids_by_source = {
        "calendar_rows": calendar.select("listing_id"),
        "listing_rows": listings.select(col("id").alias("listing_id")),
        "detail_rows": details.select(col("id").alias("listing_id")),
    }
    tagged = union_all(
        df.withColumn("origin", lit(i)) for i, df in enumerate(ids_by_source.values())
    )
    counts = (
        tagged.filter(col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(
            *(
                count_if(col("origin") == i).alias(name)
                for i, name in enumerate(ids_by_source)
            )
        )
    )
    blocks_load = (col("calendar_rows") > 0) & (col("listing_rows") == 0)
    return counts.filter(least(*ids_by_source) == 0).withColumn(
        "blocks_load", blocks_load
    )


def find_coverage_gaps(calendar: DataFrame) -> DataFrame:
    """Return the missing date ranges between each listing's first and last date.

    Dates are packed into 64-day bitmasks before the shuffle, and only the first and last day of each consecutive run
    are unpacked.
    """
    days = dated_rows(calendar).select("listing_id", unix_date("date").alias("day"))
    bitmasks = days.groupBy("listing_id", shiftright("day", 6).alias("word")).agg(
        expr("bit_or(shiftleft(1L, day & 63))").alias("mask")
    )
    boundaries = (
        bitmasks.withColumns(
            {
                "begins": expr("mask & ~(mask << 1)"),
                "ends": expr("mask & ~(mask >>> 1)"),
            }
        )
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(getbit(col("begins").bitwiseOR(col("ends")), "bit") == 1)
        .withColumn("date", date_from_unix_date(col("word") * 64 + col("bit")))
    )
    intervals = boundaries.withColumn(
        "before", lag("date").over(Window.partitionBy("listing_id").orderBy("date"))
    )
    return intervals.filter(
        (getbit("begins", "bit") == 1) & (datediff("date", "before") > 1)
    ).select(
        "listing_id",
        date_add("before", 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", "before") - 1).alias("missing_days"),
    )


def detect_schema_drift(column_types: DataFrame) -> DataFrame:
    """Report file counts by presence and inferred type, and distinct position counts, per ``file_name`` and column."""
    type_counts = [
        count_if(col("inferred_type") == dtype).alias(f"as_{dtype}")
        for dtype in ("bigint", "double", "string")
    ]
    normalized = column_types.withColumn("column_name", normalize_name("column_name"))
    stats = (
        first_per_key(normalized, ["file_id", "column_name"], ["position"])
        .groupBy("file_name", "column_name")
        .agg(
            count("*").alias("files_with"),
            *type_counts,
            count_distinct("position").alias("positions"),
            count_if(col("position") == 1).alias("files_led"),
        )
    )
    # Every file with a header has exactly one first column, so counting first columns counts the files.
    file_count = F.sum("files_led").over(Window.partitionBy("file_name"))
    return stats.withColumn("files_without", file_count - col("files_with")).drop(
        "files_led"
    )
