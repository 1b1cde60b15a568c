"""Build the model's tables from the source tables in ``data_dir``. Loads go to a temporary warehouse."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from nightledger.model import calendar, dimensions, fact, listings, star
from nightledger.sinks.warehouse import Warehouse
from nightledger.sources.tables import SourceTables

log = logging.getLogger(__name__)


def _load_table(name: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(df.sparkSession)
    warehouse.replace(name, df)
    return warehouse.table(name)


def clean_calendar(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return every calendar row with typed values, an occupancy flag and flags for malformed dates and prices."""
    cleaned = calendar.clean_calendar(SourceTables(spark, data_dir).calendar, strict)
    return cleaned.select(
        "row_no",
        "listing_id",
        "date",
        "price",
        "occupied_flag",
        "bad_date",
        "bad_price",
    )


def calendar_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the calendar by listing and date, numbering rows consecutively in source order."""
    return calendar.deduplicate_calendar(SourceTables(spark, data_dir).calendar)


def merged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing's summary to its details."""
    tables = SourceTables(spark, data_dir)
    return listings.merge_details(tables.listings, tables.listings_details)


def listing_location_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listing to its own coordinates, neighbourhood and borough."""
    tables = SourceTables(spark, data_dir)
    return listings.build_location_map(
        tables.listings, tables.listings_details, tables.neighbourhoods
    )


def listing_first_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per listing with the first non-null value of each column."""
    return listings.consolidate_listings(SourceTables(spark, data_dir).listings)


def dim_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and load the listing dimension."""
    tables = SourceTables(spark, data_dir)
    keyed = dimensions.assign_surrogate_keys(tables.listings)
    return _load_table(
        "dim_listing", dimensions.listing_dimension(keyed, tables.listings_details)
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and load the location dimension."""
    tables = SourceTables(spark, data_dir)
    locations = dimensions.build_location_dimension(
        tables.listings, tables.listings_details, tables.neighbourhoods
    )
    return _load_table("dim_location", locations)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and load the date dimension."""
    dates = dimensions.get_distinct_dates(SourceTables(spark, data_dir).calendar)
    return _load_table("dim_date", dimensions.build_date_dimension(dates))


def fact_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and load the daily fact, reporting how many dates and prices were malformed."""
    tables = SourceTables(spark, data_dir)
    keys = star.assign_keys(tables.calendar, tables.listings)
    observation = Observation()
    malformed_counts = [
        count_if(col(flag) & ~col("is_extra")).alias(flag)
        for flag in ("bad_date", "bad_price")
    ]
    facts = fact.build_daily_fact(
        tables.calendar,
        tables.listings,
        *keys,
        traces=("bad_date", "bad_price", "is_extra"),
    )
    loaded = _load_table(
        star.FACT,
        facts.observe(observation, *malformed_counts).select(*fact.FACT_COLUMNS),
    )
    log.info(
        "%(bad_date)d dates and %(bad_price)d prices were malformed", observation.get
    )
    return loaded


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized view of the fact table and its dimensions that analysts query."""
    flat_view = star.build_flat_view(SourceTables(spark, data_dir).star_sources())
    return flat_view.select(
        *(
            dimensions.BUSINESS_KEY,
            "listing_name",
            "property_type",
            "room_type",
            "host",
        ),
        *("neighborhood", "city", "borough"),
        *("full_date", "year", "week", "season"),
        *("daily_price", "default_price", "occupied_flag"),
    )
