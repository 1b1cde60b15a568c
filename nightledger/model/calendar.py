"""Parse and deduplicate the calendar, which holds each listing's nightly price and availability."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    explode,
    format_string,
    lag,
    lit,
    raise_error,
    when,
)

from nightledger.functions.parsing import (
    ISO_DATE,
    occupied_flag,
    parse_date,
    parse_price,
)
from nightledger.functions.text import is_malformed
from nightledger.operators.dedup import first_per_key, last_per_key
from nightledger.operators.joins import find_skewed_keys
from nightledger.operators.merge import union_all
from nightledger.operators.numbering import with_row_number
from nightledger.operators.sizing import (
    repartition_for_row_count,
    repartition_small_input,
)
from nightledger.sources.feeds import CHANGE_ORDER

NIGHT_KEY = ("listing_id", "date")
NIGHT_STATE = (*NIGHT_KEY, "daily_price", "occupied_flag", *CHANGE_ORDER)


def _is_text(calendar: DataFrame, column: str) -> bool:
    return calendar.schema[column].dataType.typeName() == "string"


def parse_calendar_date(calendar: DataFrame) -> Column:
    """Return the calendar's ``date`` column, parsing it if it is still a string."""
    return parse_date("date") if _is_text(calendar, "date") else col("date")


def clean_calendar(
    calendar: DataFrame, strict: bool = False, date_formats: Sequence[str] = ISO_DATE
) -> DataFrame:
    """Parse ``date`` and ``price``, and add ``occupied_flag``, ``bad_date`` and ``bad_price``. All rows are kept.

    With ``strict``, a malformed date or price fails any job that reads the result, whichever columns it uses.
    """
    for column, parse in {
        "date": partial(parse_date, formats=tuple(date_formats)),
        "price": parse_price,
    }.items():
        if not _is_text(calendar, column):
            calendar = calendar.withColumn(f"bad_{column}", lit(False))
            continue
        calendar = calendar.withColumn("_parsed", parse(column))
        is_invalid = is_malformed(column, "_parsed")
        if strict:
            message = format_string(
                f"Malformed {column} '%s' for listing %s", column, "listing_id"
            )
            calendar = calendar.filter(
                when(is_invalid, raise_error(message).cast("boolean")).otherwise(True)
            )
        calendar = calendar.withColumns(
            {f"bad_{column}": is_invalid, column: col("_parsed")}
        ).drop("_parsed")
    return calendar.withColumn("occupied_flag", occupied_flag("available"))


def priced_rows(calendar: DataFrame) -> DataFrame:
    """Replace ``price`` and ``available`` with ``daily_price`` and ``occupied_flag`` in a calendar or change feed."""
    parsed = calendar.withColumns(
        {
            "daily_price": parse_price("price"),
            "occupied_flag": occupied_flag("available"),
        }
    )
    return parsed.drop("price", "available")


def with_real_date(calendar: DataFrame) -> DataFrame:
    """Parse ``date`` and drop the rows where it is null or invalid."""
    # Spark would push the filter below a plain projection and parse every date twice; a generator blocks the pushdown.
    return calendar.withColumn("date", explode(array(parse_date("date")))).filter(
        col("date").isNotNull()
    )


def dated_rows(calendar: DataFrame) -> DataFrame:
    """Return the ``priced_rows`` with a non-null ``listing_id`` and a valid date. Duplicates are kept."""
    return priced_rows(with_real_date(calendar.filter(col("listing_id").isNotNull())))


def deduplicate_skewed_listings(
    df: DataFrame, parse_rows: Callable[[DataFrame], DataFrame] = dated_rows
) -> DataFrame:
    """Apply ``parse_rows`` and, for skewed listings only, keep the first row per date.

    Deduplication uses an aggregation, and makes the result safe to shuffle by listing or by night.
    """
    counts = df.dropna(subset="listing_id").groupBy("listing_id").count()
    is_skewed = col("listing_id").isin(
        [row.listing_id for row in find_skewed_keys(counts, ["listing_id"]).collect()]
    )
    deduplicated = first_per_key(
        parse_rows(df.filter(is_skewed)), NIGHT_KEY, ["row_no"]
    )
    return parse_rows(df.filter(~is_skewed)).unionByName(deduplicated)


def deduplicate_nights(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep each night's first row by ``row_no``, nulls first. ``partition_cols`` must be constant within a night."""
    listing_window = Window.partitionBy("listing_id", *partition_cols).orderBy(
        "date", asc_nulls_first("row_no")
    )
    is_duplicate = lag("date").over(listing_window).eqNullSafe(col("date"))
    return (
        df.withColumn("_repeat", is_duplicate).filter(~col("_repeat")).drop("_repeat")
    )


def nights(
    calendar: DataFrame, *superseding: DataFrame, superseding_rows: int = 0
) -> DataFrame:
    """Return the first of the ``dated_rows`` per listing and date, with ``superseding`` rows taking precedence.

    The result is partitioned by listing and sorted by date, so grouping, joining or windowing it by listing needs no
    further shuffle. Partition count, rather than size, scales with the calendar's row count plus ``superseding_rows``.
    """
    combined = union_all([deduplicate_skewed_listings(calendar), *superseding])
    return deduplicate_nights(
        repartition_for_row_count(
            combined, calendar.count() + superseding_rows, "listing_id"
        )
    )


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest ``NIGHT_STATE`` for each night in the calendar change feed."""
    return last_per_key(
        dated_rows(updates).select(*NIGHT_STATE), NIGHT_KEY, CHANGE_ORDER
    )


def current_nights(calendar: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each night's ``NIGHT_STATE``. Updates override the calendar; ``update_id`` is null if there are none."""
    return nights(
        calendar, get_latest_changes(updates), superseding_rows=updates.count()
    ).select(*NIGHT_STATE)


def deduplicate_calendar(calendar: DataFrame) -> DataFrame:
    """Keep the first raw row per listing and date string, adding a ``copies`` count and a gap-free ``night_key``."""
    deduplicated = first_per_key(
        repartition_small_input(calendar, "row_no"),
        NIGHT_KEY,
        ["row_no"],
        count("*").alias("copies"),
    )
    return with_row_number(deduplicated, ["row_no"], "night_key").select(
        "night_key", *calendar.columns, "copies"
    )
