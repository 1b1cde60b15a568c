"""Run the incremental jobs on the source tables in ``data_dir``: write the initial state, then apply the feed.

The jobs are idempotent: reapplying all or part of a feed leaves the stored rows unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, replace

from nightledger.functions.dates import month_start
from nightledger.incremental import (
    change_log,
    dimensions,
    facts,
    history,
    jobs,
    nights,
    star,
)
from nightledger.model.calendar import dated_rows
from nightledger.model.dimensions import BUSINESS_KEY, COORDINATES
from nightledger.model.fact import FACT_COLUMNS
from nightledger.model.star import FACT, TABLE_KEYS, StarSchema
from nightledger.operators.joins import salted_lookup_join
from nightledger.plans.loads import rebuild_with_quarantine
from nightledger.sinks.warehouse import Warehouse
from nightledger.sources.feeds import deliveries
from nightledger.sources.tables import SourceTables, declared_schema
from nightledger.storage.tables import TableStore, empty_dataframe

DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss")


def warehouse_incremental_refresh(
    spark: SparkSession, data_dir: str, delivery_count: int = 2
) -> DataFrame:
    """Publish a warehouse, apply both feeds to its four tables in batches, and return the published fact rows."""
    tables = SourceTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    rebuild_with_quarantine(tables.star_sources(), warehouse)
    feeds = tables.listing_updates, tables.calendar_updates
    for batch in zip(*(deliveries(feed, delivery_count) for feed in feeds)):
        star.apply_feeds(warehouse.store, tables.star_sources(), *batch)
    return (
        StarSchema.read(warehouse.table)
        .flat_view()
        .select(*FACT_COLUMNS, BUSINESS_KEY, "listing_name", "full_date")
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Publish a warehouse, retry its quarantined calendar rows with more date formats, and return each row's status."""
    tables = SourceTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    fact_key = list(TABLE_KEYS[FACT])
    rebuild_with_quarantine(tables.star_sources(), warehouse)
    retried = star.replay_quarantine(warehouse.store, tables.listings, date_formats)
    published = warehouse.store.read(
        FACT, matching=retried.select(*fact_key).distinct()
    )
    with_counts = salted_lookup_join(
        retried,
        published.groupBy(*fact_key).agg(count("*").alias("fact_rows")),
        fact_key,
        ["row_no"],
    )
    status = coalesce(
        replace("reason", lit("malformed_"), lit("bad_")), lit("released")
    ).alias("status")
    return with_counts.select(
        "row_no",
        status,
        *fact_key,
        "daily_price",
        "occupied_flag",
        "full_date",
        "fact_rows"
    )


def calendar_log_compaction(
    spark: SparkSession, data_dir: str, retention_days: int = 90
) -> DataFrame:
    """Append the calendar feed to the change log in batches, then remove duplicates and old superseded changes."""
    store = TableStore.temporary(spark)
    for batch in deliveries(SourceTables(spark, data_dir).calendar_updates, 3):
        change_log.append_batch(store, batch)
    change_log.compact_log(store, retention_days)
    return store.read(change_log.CHANGE_LOG)


def nights_upsert(
    spark: SparkSession, data_dir: str, delivery_count: int = 2
) -> DataFrame:
    """Write the nights table and upsert the calendar feed into it in batches."""
    tables = SourceTables(spark, data_dir)
    store = TableStore.temporary(spark)
    nights.store_nights(store, tables.calendar)
    for batch in deliveries(tables.calendar_updates, delivery_count):
        nights.merge_calendar_batch(store, batch)
    return store.read(nights.NIGHTS).drop("changed_at")


def monthly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly summary without the feed's last arrival month, then merge it and refresh affected months."""
    tables = SourceTables(spark, data_dir)
    store = TableStore.temporary(spark)
    feed = tables.calendar_updates
    arrival_month = month_start("received_at")
    is_latest_month = arrival_month.eqNullSafe(
        lit(dated_rows(feed).agg(F.max(arrival_month)).first()[0])
    )
    nights.store_nights(store, tables.calendar, feed.filter(~is_latest_month))
    nights.store_summary(store)
    rewritten_months = nights.merge_calendar_batch(store, feed.filter(is_latest_month))
    return store.read(nights.SUMMARY).withColumn(
        "rewritten", col("month").cast("string").isin(rewritten_months)
    )


def dim_listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing dimension and upsert the listing feed into it, preserving all existing keys."""
    store = TableStore.temporary(spark)
    jobs.update_listings(SourceTables(spark, data_dir), store)
    return dimensions.listings_with_status(store)


def dim_date_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and append the dates that appear only in the calendar feed."""
    tables = SourceTables(spark, data_dir)
    store = TableStore.temporary(spark)
    initial_count = dimensions.store_dates(store, tables.calendar)
    dimensions.append_dates(store, tables.calendar_updates)
    return store.read(dimensions.DATES).withColumn(
        "appended", col("date_id") > initial_count
    )


def dim_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 table of all listing versions with their validity periods."""
    tables = SourceTables(spark, data_dir)
    store = TableStore.temporary(spark)
    store.replace(
        "dim_listing_history",
        history.listing_versions(tables.listings, tables.listing_updates),
    )
    return store.read("dim_listing_history")


def fact_late_listing_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, repair orphaned rows from the listing feed, and return each orphan's repair status."""
    tables = SourceTables(spark, data_dir)
    store = TableStore.temporary(spark)
    empty_details = empty_dataframe(spark, declared_schema("listings_details"))
    facts.store_facts(store, tables.calendar, tables.listings, empty_details)
    facts.repair_orphans(store, tables.listing_updates, empty_details)
    orphans = store.read(facts.FACTS, [facts.ORPHANS, facts.REPAIRED]).withColumn(
        "repaired", isnotnull("listing_id")
    )
    return orphans.select(
        "row_no",
        "source_listing_id",
        "listing_id",
        "default_price",
        *COORDINATES,
        "repaired"
    )


def delisted_nights_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar, delete the nights after each listing's delisting, and count deleted and retained rows."""
    tables = SourceTables(spark, data_dir)
    store = TableStore.temporary(spark)
    facts.store_calendar(store, tables.calendar)
    return facts.purge_delisted(store, tables.listing_updates)


def default_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar row with its point-in-time default price."""
    tables = SourceTables(spark, data_dir)
    return history.default_price_as_of(
        tables.calendar, tables.listings, tables.listing_updates
    )


def listing_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that the next full load would add, remove or change."""
    tables = SourceTables(spark, data_dir)
    return history.snapshot_diff(tables.listings, tables.listing_updates)
