"""Occupancy and revenue measures, pre-aggregated before the join to listings.

A night's revenue is its daily price, falling back to the listing's default price. Counting the unpriced nights
lets the default be applied afterwards, so the join processes a few rows per listing instead of the whole calendar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from nightledger.model.listings import get_first_per_listing, join_listing_attributes


def aggregate_nights(df: DataFrame, *periods: Column | str) -> DataFrame:
    """Aggregate night counts and price totals from calendar rows, per listing and period."""
    is_occupied = col("occupied_flag") == 1
    return df.groupBy("listing_id", *periods).agg(
        F.count("*").alias("nights"),
        F.sum("occupied_flag").alias("occupied_nights"),
        F.count("daily_price").alias("priced_nights"),
        F.sum("daily_price").alias("asked"),
        F.sum(when(is_occupied, col("daily_price"))).alias("priced_revenue"),
        count_if(is_occupied & col("daily_price").isNull()).alias(
            "unpriced_occupied_nights"
        ),
    )


def revenue() -> Column:
    """Compute revenue for an ``aggregate_nights`` row joined to the listing's ``price``; 0 if no price is known."""
    unpriced_nights = col("unpriced_occupied_nights")
    return coalesce("priced_revenue", lit(0.0)) + coalesce(
        when(unpriced_nights > 0, unpriced_nights * col("price")), lit(0.0)
    )


def with_revenue(
    totals: DataFrame,
    listings: DataFrame,
    *columns: str,
    details: DataFrame | None = None,
    count: int = 0
) -> DataFrame:
    """Add ``revenue`` and the given listing columns to the totals, dropping rows with no matching listing.

    ``details`` and ``count`` are passed to ``join_listing_attributes``.
    """
    summaries = get_first_per_listing(listings, "price", *columns)
    return join_listing_attributes(totals, summaries, details, count).withColumn(
        "revenue", revenue()
    )


def sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def occupancy_rate() -> Column:
    """Compute the ratio of occupied nights to all nights over a group of totals."""
    return try_divide(F.sum("occupied_nights"), F.sum("nights")).alias("occupancy_rate")
