"""Asking prices by season, quarter and day of the week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, quarter, trunc, when, year

from nightledger.functions.dates import SEASONS, iso_weekday, season
from nightledger.model.calendar import dated_rows, nights
from nightledger.model.listings import (
    get_listing_places,
    get_first_per_listing,
    join_listing_attributes,
)
from nightledger.model.measures import aggregate_nights, sum_columns
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.quantiles import exact_quantiles

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def mean_price_by_season(
    calendar: DataFrame, listings: DataFrame, details: DataFrame
) -> DataFrame:
    """Compute the mean daily price per neighbourhood and room type, pivoted by season."""

    def sum_for_season(name: str, measure: str) -> Column:
        return F.sum(when(col("season") == name, col(measure)))

    means = [
        (sum_for_season(name, "asked") / sum_for_season(name, "priced_nights")).alias(
            name.lower()
        )
        for name in SEASONS
    ]
    totals = aggregate_nights(nights(calendar), season("date").alias("season")).filter(
        col("priced_nights") > 0
    )
    return (
        join_listing_attributes(
            totals,
            get_first_per_listing(listings, "room_type"),
            get_listing_places(details),
            calendar.count(),
        )
        .groupBy("city", "neighborhood", "room_type")
        .agg(*sum_columns("priced_nights"), *means)
    )


def percentiles(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the exact quartiles and 95th percentile of all daily prices per room type and quarter."""
    quarter_start = trunc("date", "quarter").alias("first_day")
    price_counts = (
        dated_rows(calendar).groupBy("listing_id", quarter_start, "daily_price").count()
    )
    room_types = get_first_per_listing(listings, "room_type")
    joined = salted_lookup_join(
        price_counts,
        room_types,
        ["listing_id"],
        spread_by=["first_day", "daily_price"],
        how="inner",
    )
    quantiles = exact_quantiles(
        joined,
        ["room_type", "first_day"],
        "daily_price",
        PERCENTILES,
        weight=col("count"),
    )
    return quantiles.select(
        "room_type",
        year("first_day").alias("year"),
        quarter("first_day").alias("quarter"),
        col("count").alias("priced_rows"),
        *PERCENTILES,
    )


def compare_to_default_price(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Count nights below, at and above the default price, with the mean price ratio, per room type and weekday."""
    daily_price = col("daily_price")
    default_price = col("price")
    return (
        nights(calendar)
        .join(get_first_per_listing(listings, "room_type", "price"), "listing_id")
        .filter((daily_price > 0) & (default_price > 0))
        .groupBy("room_type", iso_weekday("date").alias("weekday"))
        .agg(
            count_if(daily_price < default_price).alias("below_default"),
            count_if(daily_price == default_price).alias("at_default"),
            count_if(daily_price > default_price).alias("above_default"),
            avg(daily_price / default_price).alias("mean_ratio"),
        )
    )
