"""Entry points that run each report on the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.reports import (
    estimates,
    occupancy,
    price_index,
    prices,
    revenue,
    stays,
)
from nightledger.sources.tables import SourceTables
from nightledger.storage.tables import TableStore


def revenue_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and occupancy per borough."""
    return revenue.revenue_by_borough_and_month(
        SourceTables(spark, data_dir).star_sources()
    )


def revenue_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per neighbourhood, with subtotals per borough and city and a grand total."""
    return revenue.location_rollup(SourceTables(spark, data_dir).star_sources())


def listing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy, revenue and rate metrics for each listing."""
    tables = SourceTables(spark, data_dir)
    return revenue.listing_performance(tables.calendar, tables.listings)


def top_listings_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five listings by revenue per neighbourhood and year."""
    tables = SourceTables(spark, data_dir)
    return revenue.top_earners(
        tables.calendar, tables.listings, tables.listings_details
    )


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per city, with year-over-year ratios and year-to-date totals."""
    tables = SourceTables(spark, data_dir)
    return revenue.year_over_year(
        tables.calendar, tables.listings, tables.listings_details
    )


def occupancy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy and mean price for all combinations of season, room type and property type."""
    tables = SourceTables(spark, data_dir)
    return occupancy.cube(tables.calendar, tables.listings, tables.listings_details)


def weekly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy per city and ISO week."""
    tables = SourceTables(spark, data_dir)
    return occupancy.weekly(tables.calendar, tables.listings, tables.listings_details)


def rolling_listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling occupancy and mean price for each listing and night."""
    return occupancy.rolling_occupancy(SourceTables(spark, data_dir).calendar)


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return host market concentration per city."""
    tables = SourceTables(spark, data_dir)
    return occupancy.host_concentration(
        tables.calendar, tables.listings, tables.listings_details
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly occupancy at lead times of 90, 60, 30, 14, 7 and 0 days."""
    return occupancy.booking_pace(SourceTables(spark, data_dir).calendar_updates)


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation rates and mean booking lead time per city and month."""
    tables = SourceTables(spark, data_dir)
    return occupancy.cancellations(
        tables.calendar, tables.calendar_updates, tables.listings_details
    )


def occupied_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays (runs of consecutive occupied nights) with their revenue."""
    tables = SourceTables(spark, data_dir)
    return stays.occupied_runs(tables.calendar, tables.listings)


def annual_night_limit(
    spark: SparkSession, data_dir: str, limit: int = 60
) -> DataFrame:
    """Return listings occupied for more than ``limit`` nights in a calendar year."""
    tables = SourceTables(spark, data_dir)
    return stays.listings_over_annual_limit(tables.calendar, tables.listings, limit)


def free_week_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings available for a full week and find the cheapest, per city and check-in date."""
    tables = SourceTables(spark, data_dir)
    return stays.available_stay_supply(
        tables.calendar, tables.listings, tables.listings_details
    )


def season_price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean asking prices per neighbourhood and room type, with one column per season."""
    tables = SourceTables(spark, data_dir)
    return prices.mean_price_by_season(
        tables.calendar, tables.listings, tables.listings_details
    )


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of daily prices per room type and quarter."""
    tables = SourceTables(spark, data_dir)
    return prices.percentiles(tables.calendar, tables.listings)


def price_against_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily prices with default prices per room type and weekday."""
    tables = SourceTables(spark, data_dir)
    return prices.compare_to_default_price(tables.calendar, tables.listings)


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly price index adjusted for listings entering and leaving the calendar."""
    return price_index.mix_adjusted_index(SourceTables(spark, data_dir).calendar)


def approx_occupied_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per city and month, and estimate distinct occupied listings from the stored sketches alone."""
    tables = SourceTables(spark, data_dir)
    store = TableStore.temporary(spark)
    store.replace(
        "occupancy_sketches",
        estimates.occupancy_sketches(tables.calendar, tables.listings_details),
    )
    return estimates.combine_sketches(store.read("occupancy_sketches"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of daily prices per city and month."""
    tables = SourceTables(spark, data_dir)
    return estimates.estimate_price_quantiles(tables.calendar, tables.listings_details)


def approx_heavy_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's heavy-hitter listings by calendar row count."""
    return estimates.find_heavy_hitter_listings(SourceTables(spark, data_dir).calendar)


def calendar_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 calendar rows per month for manual review."""
    return estimates.sample_for_audit(SourceTables(spark, data_dir).calendar)
