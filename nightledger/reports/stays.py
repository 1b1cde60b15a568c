"""Reports on sequences of nights per listing. All windows reuse the output partitioning of ``nights``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    lag,
    lead,
    lit,
    min_by,
    struct,
    unix_date,
    when,
    year,
)

from nightledger.model.calendar import nights
from nightledger.model.listings import (
    get_listing_cities,
    get_first_per_listing,
    join_listing_attributes,
)


def with_run_id(occupied: DataFrame) -> DataFrame:
    """Add a ``run`` column identifying each run of consecutive nights within a listing (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy("listing_id").orderBy("date"))
    return occupied.withColumn("run", unix_date("date") - row_number)


def occupied_runs(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Return runs of consecutive occupied nights, with revenue and the gap in days since the listing's previous run."""
    occupied = (
        nights(calendar)
        .filter(col("occupied_flag") == 1)
        .join(get_first_per_listing(listings, "price"), "listing_id")
    )
    runs = (
        with_run_id(occupied)
        .groupBy("listing_id", "run")
        .agg(
            F.min("date").alias("first_night"),
            F.max("date").alias("last_night"),
            count("*").cast("int").alias("nights"),
            F.sum(coalesce("daily_price", "price", lit(0.0))).alias("revenue"),
        )
    )
    previous_end = lag("last_night").over(
        Window.partitionBy("listing_id").orderBy("first_night")
    )
    return runs.drop("run").withColumn(
        "days_since_previous", datediff("first_night", previous_end) - 1
    )


def listings_over_annual_limit(
    calendar: DataFrame, listings: DataFrame, limit: int = 60
) -> DataFrame:
    """Return listings with more than ``limit`` occupied nights in a calendar year and the date they exceeded it."""
    running_count = F.row_number().over(
        Window.partitionBy("listing_id", "year").orderBy("date")
    )
    yearly = (
        nights(calendar)
        .filter(col("occupied_flag") == 1)
        .withColumn("year", year("date"))
        .withColumn("passing_night", when(running_count == limit + 1, col("date")))
        .groupBy("listing_id", "year")
        .agg(
            count("*").cast("int").alias("occupied_nights"),
            F.max("passing_night").alias("passed_on"),
        )
        .filter(col("occupied_nights") > limit)
    )
    return yearly.join(
        get_first_per_listing(listings, "host_id", "room_type"), "listing_id"
    ).select(
        "listing_id", "year", "host_id", "room_type", "occupied_nights", "passed_on"
    )


def available_stay_supply(
    calendar: DataFrame, listings: DataFrame, details: DataFrame, stay_length: int = 7
) -> DataFrame:
    """Count listings available and priced for ``stay_length`` nights and find the cheapest, per city and check-in date."""
    listing_window = Window.partitionBy("listing_id").orderBy("date")
    available_stays = (
        nights(calendar)
        .filter((col("occupied_flag") == 0) & (col("daily_price") > 0))
        .select(
            "listing_id",
            col("date").alias("check_in"),
            lead("date", stay_length - 1).over(listing_window).alias("last_night"),
            F.sum("daily_price")
            .over(listing_window.rowsBetween(0, stay_length - 1))
            .alias("total"),
        )
        .filter(datediff("last_night", "check_in") == stay_length - 1)
        .withColumn("total", F.round("total", 2))
    )
    return (
        join_listing_attributes(
            available_stays,
            get_first_per_listing(listings),
            get_listing_cities(details),
            calendar.count(),
        )
        .groupBy("city", "check_in")
        .agg(
            count("*").alias("offers"),
            avg("total").alias("mean_total"),
            F.min("total").alias("cheapest_total"),
            min_by("listing_id", struct("total", "listing_id")).alias(
                "cheapest_listing_id"
            ),
        )
    )
