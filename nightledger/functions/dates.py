"""Calendar attributes of dates, and time buckets that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    floor,
    lit,
    make_dt_interval,
    quarter,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

from nightledger.functions.text import as_column

SEASONS = ("Winter", "Spring", "Summer", "Fall")

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def season(date: Column | str) -> Column:
    """Return the Northern Hemisphere meteorological season. A null date defaults to ``Fall``."""
    month = F.month(date)
    return (
        when(month.isin(12, 1, 2), "Winter")
        .when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .otherwise("Fall")
    )


def date_attributes(date: Column | str) -> list[Column]:
    """Return the day, month, quarter, year, ISO week and season columns.

    The year is the calendar year rather than the ISO year, so 2019-12-30 is week 1 of 2019.
    """
    return [
        dayofmonth(date).alias("day"),
        F.month(date).alias("month"),
        quarter(date).alias("quarter"),
        year(date).alias("year"),
        weekofyear(date).alias("week"),
        season(date).alias("season"),
    ]


def month_start(date: Column | str) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the first day of its month."""
    return trunc(as_column(date).cast("date"), "month")


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def is_weekend_night(date: Column | str) -> Column:
    """Check whether the night begins on a Friday or a Saturday."""
    return iso_weekday(date).isin(5, 6)


def seconds_interval(seconds: int) -> Column:
    """Convert a number of seconds to a day-time interval that can be added to a timestamp."""
    return make_dt_interval(lit(seconds // DAY), lit(0), lit(0), lit(seconds % DAY))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a TIMESTAMP_NTZ. The index never decreases with time."""
    elapsed = as_column(timestamp) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return floor(elapsed.cast("bigint") / bucket_seconds)
