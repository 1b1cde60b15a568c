"""Calendar statistics that a load needs before joining, computed in a single pass."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, grouping

from nightledger.model.dimensions import get_distinct_dates
from nightledger.storage.scratch import materialize


@dataclass(frozen=True)
class Census:
    """The calendar's row ``count`` per ``listing_id``, and its distinct ``full_date`` values."""

    listings: DataFrame
    dates: DataFrame

    @classmethod
    def of(cls, calendar: DataFrame) -> "Census":
        grouped = calendar.groupingSets(
            [["listing_id"], ["date"]], "listing_id", "date"
        )
        counts = materialize(
            grouped.agg(
                count("*").alias("count"), (grouping("date") == 0).alias("is_date")
            )
        )
        listing_counts = counts.filter(~col("is_date")).select("listing_id", "count")
        return cls(listing_counts, get_distinct_dates(counts.filter("is_date")))
