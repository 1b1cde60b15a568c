"""Sort keys for change feeds, and helpers for splitting a recorded feed into batches by arrival time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit

from nightledger.functions.dates import time_bucket

# Event-time order determines which change is current; arrival order determines how new keys are assigned.
CHANGE_ORDER = ("changed_at", "update_id")
ARRIVAL_ORDER = ("received_at", "update_id")


def split_by_range(
    df: DataFrame, range_key: Column, num_ranges: int
) -> list[DataFrame]:
    """Split the rows into ``num_ranges`` consecutive, equal-width ranges of a non-null numeric key."""
    value = range_key.cast("double")
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return [df] * num_ranges
    bucket = least(
        floor((value - low) / (high - low + 1) * num_ranges), lit(num_ranges - 1)
    )
    return [df.filter(bucket == index) for index in range(num_ranges)]


def deliveries(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into ``num_batches`` consecutive ``received_at`` intervals."""
    return split_by_range(feed, time_bucket("received_at", 1), num_batches)
