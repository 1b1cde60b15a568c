"""Occupancy reports: seasonal, weekly and rolling rates, host concentration, booking pace and cancellations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    extract,
    grouping_id,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    try_divide,
    unix_date,
    weekday,
    weekofyear,
    when,
    zeroifnull,
)

from nightledger.functions.dates import month_start, season
from nightledger.model.bookings import availability_changes, booking_events
from nightledger.model.calendar import NIGHT_KEY, dated_rows, nights
from nightledger.model.listings import (
    get_listing_cities,
    get_first_per_listing,
    join_listing_attributes,
)
from nightledger.model.measures import aggregate_nights, occupancy_rate, sum_columns
from nightledger.operators.joins import repartitioned_join
from nightledger.operators.merge import union_all
from nightledger.sources.feeds import CHANGE_ORDER
from nightledger.storage.scratch import materialize

PACE_DAYS = (90, 60, 30, 14, 7, 0)


def cube(calendar: DataFrame, listings: DataFrame, details: DataFrame) -> DataFrame:
    """Build a cube of occupancy and mean price over season, room type and property type.

    ``summed_over`` is the grouping ID: a bitmask (4, 2 and 1 respectively) of the dimensions rolled up in each row.
    """
    dimensions = ("season", "room_type", "property_type")
    base_totals = (
        aggregate_nights(dated_rows(calendar), season("date").alias("season"))
        .join(get_first_per_listing(listings, "room_type"), "listing_id")
        .join(get_first_per_listing(details, "property_type"), "listing_id", "left")
        .groupBy(*dimensions)
        .agg(*sum_columns("nights", "occupied_nights", "priced_nights", "asked"))
    )
    cubed = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("summed_over"),
        *sum_columns("nights"),
        occupancy_rate(),
        try_divide(F.sum("asked"), F.sum("priced_nights")).alias("mean_price"),
    )
    return cubed.filter(col("nights") > 0).select(
        "summed_over", *dimensions, "nights", "occupancy_rate", "mean_price"
    )


def weekly(calendar: DataFrame, listings: DataFrame, details: DataFrame) -> DataFrame:
    """Compute occupancy per city and ISO week, along with the previous week's rate."""
    totals = aggregate_nights(
        nights(calendar), date_sub("date", weekday("date")).alias("week_start")
    )
    weekly_totals = (
        join_listing_attributes(
            totals,
            get_first_per_listing(listings),
            get_listing_cities(details),
            calendar.count(),
        )
        .groupBy("city", "week_start")
        .agg(*sum_columns("nights"), count("*").alias("listings"), occupancy_rate())
    )
    previous_week_window = (
        Window.partitionBy("city").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    return weekly_totals.select(
        "city",
        "week_start",
        extract(lit("YEAROFWEEK"), "week_start").alias("iso_year"),
        weekofyear("week_start").alias("week"),
        "nights",
        "listings",
        "occupancy_rate",
        F.max("occupancy_rate").over(previous_week_window).alias("previous_rate"),
    )


def rolling_occupancy(calendar: DataFrame) -> DataFrame:
    """Compute rolling occupancy (7 and 28 calendar days) and mean price (28 days) for each listing and night."""
    listing_window = Window.partitionBy("listing_id").orderBy("day")
    window_7d = listing_window.rangeBetween(-6, 0)
    window_28d = listing_window.rangeBetween(-27, 0)
    return (
        nights(calendar)
        .withColumn("day", unix_date("date"))
        .select(
            *NIGHT_KEY,
            count("*").over(window_28d).cast("int").alias("nights_28"),
            avg("occupied_flag").over(window_7d).alias("occupancy_7"),
            avg("occupied_flag").over(window_28d).alias("occupancy_28"),
            avg("daily_price").over(window_28d).alias("mean_price_28"),
        )
    )


def host_concentration(
    calendar: DataFrame, listings: DataFrame, details: DataFrame
) -> DataFrame:
    """Compute host market concentration per city. ``concentration`` is the Herfindahl index of occupied nights."""
    host_listings = (
        get_first_per_listing(listings, "host_id")
        .filter(col("host_id").isNotNull())
        .join(get_listing_cities(details), "listing_id", "left")
    )
    host_totals = (
        repartitioned_join(
            host_listings,
            aggregate_nights(nights(calendar)),
            ["listing_id"],
            calendar.count(),
        )
        .groupBy("city", "host_id")
        .agg(
            count("*").alias("listings"),
            zeroifnull(F.sum("occupied_nights")).cast("double").alias("occupied"),
        )
    )
    occupied = col("occupied")
    total_occupied = F.sum("occupied")
    multi_listing_count = F.sum(when(col("listings") > 1, col("listings")).otherwise(0))
    return host_totals.groupBy("city").agg(
        *sum_columns("listings"),
        count("*").alias("hosts"),
        (multi_listing_count / F.sum("listings")).alias("multi_listing_share"),
        try_divide(F.sum(occupied * occupied), total_occupied * total_occupied).alias(
            "concentration"
        ),
        when(total_occupied > 0, min_by("host_id", struct(-occupied, "host_id"))).alias(
            "top_host_id"
        ),
        try_divide(F.max(occupied), total_occupied).alias("top_host_share"),
    )


def booking_pace(
    updates: DataFrame, days_ahead: Sequence[int] = PACE_DAYS
) -> DataFrame:
    """Count each month's known and occupied nights as of each lead time in ``days_ahead``."""
    lead_days = datediff("date", to_date("changed_at"))

    def get_occupancy_as_of(days: int) -> Column:
        return max_by(
            "occupied_flag", when(lead_days > days, struct(*CHANGE_ORDER))
        ).alias(f"at_{days}")

    snapshots = (
        dated_rows(updates)
        .groupBy(*NIGHT_KEY)
        .agg(*map(get_occupancy_as_of, days_ahead))
    )
    cutoff_counts = [
        struct(
            lit(days).alias("days_ahead"),
            count("*").alias("nights"),
            count(f"at_{days}").alias("known_nights"),
            count_if(col(f"at_{days}") == 1).alias("occupied_nights"),
        )
        for days in days_ahead
    ]
    monthly = snapshots.groupBy(month_start("date").alias("month")).agg(
        array(*cutoff_counts).alias("cutoffs")
    )
    return monthly.select("month", inline("cutoffs"))


def cancellations(
    calendar: DataFrame, updates: DataFrame, details: DataFrame, late_days: int = 7
) -> DataFrame:
    """Count booked, cancelled and late-cancelled (lead time under ``late_days``) nights per city and month of stay.

    The calendar provides the initial state, so the change feed can contain cancellations with no matching booking.
    The cancellation rate's denominator is therefore ``taken_at_start`` plus all nights booked since.
    """
    is_booking = col("event") == "booked"
    count_columns = (
        "taken_at_start",
        "booked_nights",
        "cancelled_nights",
        "cancelled_late",
    )
    occupied = materialize(
        nights(calendar)
        .filter(col("occupied_flag") == 1)
        .select(*NIGHT_KEY, "occupied_flag")
    )
    return (
        union_all([booking_events(availability_changes(updates), occupied), occupied])
        .groupBy("listing_id", month_start("date").alias("month"))
        .agg(
            count("occupied_flag").alias("taken_at_start"),
            count_if(is_booking).alias("booked_nights"),
            count_if(~is_booking).alias("cancelled_nights"),
            count_if(~is_booking & (col("lead_days") < late_days)).alias(
                "cancelled_late"
            ),
            F.sum(when(is_booking, col("lead_days"))).alias("lead_days"),
        )
        .join(get_listing_cities(details), "listing_id", "left")
        .groupBy("city", "month")
        .agg(
            *sum_columns(*count_columns),
            (
                F.sum("cancelled_nights")
                / (F.sum("taken_at_start") + F.sum("booked_nights"))
            ).alias("cancellation_rate"),
            try_divide(F.sum("lead_days"), F.sum("booked_nights")).alias(
                "mean_lead_days"
            ),
        )
    )
