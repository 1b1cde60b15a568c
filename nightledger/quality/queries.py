"""Data quality reports over the source tables in ``data_dir``."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightledger.model.dimensions import (
    BUSINESS_KEY,
    COORDINATES,
    assign_surrogate_keys,
    listing_dimension,
    build_location_dimension,
)
from nightledger.model.fact import build_daily_fact, build_facts_with_lineage
from nightledger.model.star import assign_keys, build_star
from nightledger.quality import anomalies, audits, checks, profiling, quarantine
from nightledger.sources.tables import SourceTables
from nightledger.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


def _with_later_updates(tables: SourceTables, *columns: str) -> DataFrame:
    """Union the source listings with the deduplicated updates received since the last load."""
    updates = (
        tables.listing_updates.select("update_id", *columns)
        .distinct()
        .drop("update_id")
    )
    return tables.listings.select(*columns).unionByName(updates)


def sanity_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and run all four reconciliation checks, logging the first that fails."""
    sources = SourceTables(spark, data_dir).star_sources()
    report = materialize(checks.build_check_report(sources, build_star(sources)))
    checks.get_first_failure(report)
    return report


def check_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids in the listings or their updates that are missing from the pre-update listing dimension."""
    tables = SourceTables(spark, data_dir)
    dim_listing = listing_dimension(
        assign_surrogate_keys(tables.listings), tables.listings_details
    )
    return checks.find_missing_listing_ids(
        _with_later_updates(tables, "id"), dim_listing
    )


def check_location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinates in the listings or their updates that are missing from the pre-update location dimension."""
    tables = SourceTables(spark, data_dir)
    dim_location = build_location_dimension(
        tables.listings, tables.listings_details, tables.neighbourhoods
    )
    return checks.find_missing_location_pairs(
        _with_later_updates(tables, *COORDINATES), dim_location
    )


def check_fact_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose coordinates differ from their listing's, with the source calendar row number."""
    tables = SourceTables(spark, data_dir)
    keyed = assign_surrogate_keys(tables.listings)
    fact = build_facts_with_lineage(tables.calendar, tables.listings, keyed).select(
        "row_no", "listing_id", *COORDINATES
    )
    mismatches = checks.find_coordinate_mismatches(
        fact, tables.listings, keyed.withColumnRenamed("id", BUSINESS_KEY)
    )
    return mismatches.select(
        "row_no", "listing_id", "latitude", "latitude_raw", "longitude", "longitude_raw"
    )


def check_fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose fact and calendar row counts differ, and log both totals."""
    tables = SourceTables(spark, data_dir)
    fact = build_facts_with_lineage(
        tables.calendar, tables.listings, assign_surrogate_keys(tables.listings)
    )
    counts, totals = materialize_with_metrics(
        checks.reconcile_row_counts(
            tables.calendar, fact.select(col("source_listing_id").alias("listing_id"))
        ),
        expected=F.sum("calendar_rows"),
        actual=F.sum("fact_rows"),
    )
    log.info(
        "The fact should have %d rows and has %d",
        totals["expected"] or 0,
        totals["actual"] or 0,
    )
    return counts.filter(col("extra_rows") != 0)


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and count violations of each primary and foreign key constraint."""
    star = build_star(SourceTables(spark, data_dir).star_sources())
    fact_keys = materialize(
        star.fact_daily_revenue.select("listing_id", *COORDINATES, "date_id")
    )
    return audits.build_integrity_report(replace(star, fact_daily_revenue=fact_keys))


def fact_measure_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly night counts and price totals between the fact table and the calendar."""
    tables = SourceTables(spark, data_dir)
    keyed, dim_date, calendar_stats = assign_keys(tables.calendar, tables.listings)
    fact = build_daily_fact(
        tables.calendar, tables.listings, keyed, dim_date, calendar_stats
    )
    return audits.reconcile_measures(tables.calendar, fact, dim_date)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows a rebuild would quarantine, by source and reason, without running the load."""
    return quarantine.validate_sources(
        SourceTables(spark, data_dir).star_sources()
    ).summary()


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, distinct count and maximum string length of every source column."""
    sources = SourceTables(spark, data_dir).star_sources()
    return profiling.profile_columns(
        {name: df.drop("row_no") for name, df in vars(sources).items()}
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in every source, distinguishing exact duplicates from conflicting rows."""
    return profiling.find_duplicate_keys(SourceTables(spark, data_dir).star_sources())


def referential_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing ids missing from at least one of the calendar, listings and details tables."""
    tables = SourceTables(spark, data_dir)
    return profiling.find_referential_gaps(
        tables.calendar, tables.listings, tables.listings_details
    )


def calendar_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges in each listing's calendar."""
    return profiling.find_coverage_gaps(SourceTables(spark, data_dir).calendar)


def unmatched_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return neighbourhood names missing from the borough lookup, with suggested corrections."""
    tables = SourceTables(spark, data_dir)
    return anomalies.unmatched_neighbourhoods(
        tables.listings_details, tables.neighbourhoods
    )


def daily_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices that are outliers for their listing."""
    return anomalies.find_price_outliers(SourceTables(spark, data_dir).calendar)


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the listing ids that a host uses for the same property."""
    return anomalies.find_duplicate_groups(SourceTables(spark, data_dir).listings)
