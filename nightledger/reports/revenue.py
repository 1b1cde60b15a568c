"""Revenue reports by location, by listing and over time.

Location reports count every calendar row, as the fact table does, so that all of a hotel's units are included. Reports
that compare listings or months deduplicate to one row per listing and night.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    grouping_id,
    isnull,
    month,
    row_number,
    try_divide,
    when,
    year,
)

from nightledger.functions.dates import month_start
from nightledger.model.calendar import dated_rows, nights, priced_rows
from nightledger.model.dimensions import COORDINATES, build_location_dimension
from nightledger.model.listings import (
    get_listing_cities,
    get_listing_places,
    get_first_per_listing,
    with_borough,
)
from nightledger.model.measures import (
    aggregate_nights,
    occupancy_rate,
    revenue,
    sum_columns,
    with_revenue,
)
from nightledger.operators.joins import repartitioned_join
from nightledger.sources.tables import Sources


def revenue_by_borough_and_month(sources: Sources) -> DataFrame:
    """Aggregate nights, occupancy and revenue by month and borough, using the location dimension."""
    totals = aggregate_nights(
        dated_rows(sources.calendar), month_start("date").alias("first_day")
    )
    coordinate_totals = (
        with_revenue(totals, sources.listings, *COORDINATES)
        .groupBy(*COORDINATES, "first_day")
        .agg(*sum_columns("nights", "occupied_nights", "revenue"))
    )
    locations = build_location_dimension(
        sources.listings, sources.listings_details, sources.neighbourhoods
    )
    return (
        coordinate_totals.join(locations, list(COORDINATES), "left")
        .groupBy(
            "borough",
            year("first_day").alias("year"),
            month("first_day").alias("month"),
        )
        .agg(
            *sum_columns("nights", "occupied_nights"),
            occupancy_rate(),
            *sum_columns("revenue"),
        )
    )


def location_rollup(sources: Sources) -> DataFrame:
    """Roll up totals by neighbourhood (``level`` 3), borough (2) and city (1), with a grand total (0)."""
    neighbourhood_totals = (
        with_revenue(aggregate_nights(priced_rows(sources.calendar)), sources.listings)
        .join(get_listing_places(sources.listings_details), "listing_id", "left")
        .groupBy("city", "neighborhood")
        .agg(count("*").alias("listings"), *sum_columns("nights", "revenue"))
    )
    dimensions = ("city", "borough", "neighborhood")
    totals = (
        with_borough(neighbourhood_totals, sources.neighbourhoods, spread_by="city")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            *sum_columns("listings", "nights", "revenue"),
        )
    )
    return totals.filter(col("nights") > 0).select(
        "level", *dimensions, "listings", "nights", "revenue"
    )


def listing_performance(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each listing's occupancy, revenue, average daily rate (ADR) and revenue per listed night."""
    default_prices = get_first_per_listing(listings, "price")
    totals = repartitioned_join(
        default_prices,
        aggregate_nights(nights(calendar)),
        ["listing_id"],
        calendar.count(),
    )
    unpriced_nights = when(isnull("price"), col("unpriced_occupied_nights")).otherwise(
        0
    )
    return totals.fillna(0, ["nights", "occupied_nights"]).select(
        "listing_id",
        "nights",
        "occupied_nights",
        revenue().alias("revenue"),
        try_divide(revenue(), col("occupied_nights") - unpriced_nights).alias(
            "average_rate"
        ),
        try_divide("occupied_nights", "nights").alias("occupancy_rate"),
        try_divide(revenue(), "nights").alias("revenue_per_night"),
    )


def top_earners(
    calendar: DataFrame, listings: DataFrame, details: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` listings by revenue per neighbourhood and year, breaking ties by lowest listing ID."""
    totals = aggregate_nights(nights(calendar), year("date").alias("year"))
    yearly = with_revenue(
        totals, listings, details=get_listing_places(details), count=calendar.count()
    )
    # Spark applies the limit within each task before the shuffle, so large neighbourhoods do not cause skew.
    rank_window = Window.partitionBy("city", "neighborhood", "year").orderBy(
        desc("revenue"), "listing_id"
    )
    return (
        yearly.withColumn("revenue", F.round("revenue", 2))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("city", "neighborhood", "year", "place", "listing_id", "revenue")
    )


def year_over_year(
    calendar: DataFrame, listings: DataFrame, details: DataFrame
) -> DataFrame:
    """Compute monthly revenue per city, with the year-to-date total and the ratio to the same month a year earlier."""
    totals = aggregate_nights(nights(calendar), month_start("date").alias("first_day"))
    monthly = (
        with_revenue(
            totals,
            listings,
            details=get_listing_cities(details),
            count=calendar.count(),
        )
        .groupBy(
            "city", year("first_day").alias("year"), month("first_day").alias("month")
        )
        .agg(*sum_columns("revenue"))
    )
    previous_year_window = (
        Window.partitionBy("city")
        .orderBy(col("year") * 12 + col("month"))
        .rangeBetween(-12, -12)
    )
    return monthly.withColumn(
        "previous_revenue", F.max("revenue").over(previous_year_window)
    ).select(
        *monthly.columns,
        F.sum("revenue")
        .over(Window.partitionBy("city", "year").orderBy("month"))
        .alias("year_to_date"),
        "previous_revenue",
        try_divide("revenue", "previous_revenue").alias("ratio"),
    )
