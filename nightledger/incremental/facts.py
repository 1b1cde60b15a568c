"""Corrections to stored rows for late-arriving and delisted listings."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from nightledger.functions.dates import month_start
from nightledger.functions.parsing import parse_date
from nightledger.incremental.dimensions import (
    LISTINGS,
    assign_new_listing_keys,
    latest_listing_updates,
    stage_listings,
    store_listings,
    get_key_mapping,
)
from nightledger.model.calendar import priced_rows
from nightledger.model.dimensions import with_stored_surrogate_keys
from nightledger.model.fact import select_listing_fact_columns
from nightledger.operators.dedup import first_per_key
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.sizing import repartition_small_input
from nightledger.sources.feeds import ARRIVAL_ORDER
from nightledger.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from nightledger.storage.tables import TableStore, partition_name

log = logging.getLogger(__name__)

FACTS = "nightly_facts"
CALENDAR = "calendar"

# Orphan fact rows have their own partition, so a repair never reads or rewrites the other rows.
ORPHANS = "orphans"
REPAIRED = "repaired"
SETTLED = "settled"


def _fact_partition(default_partition: str) -> Column:
    return when(
        isnotnull("source_listing_id") & isnull("listing_id"), ORPHANS
    ).otherwise(default_partition)


def store_facts(
    store: TableStore, calendar: DataFrame, listings: DataFrame, details: DataFrame
) -> None:
    """Store one fact row per calendar row, including those whose listing is not known yet.

    Surrogate keys come from the stored listing dimension, which is built first if it does not exist.
    """
    if not store.has(LISTINGS):
        store_listings(store, listings, details)
    listing_lookup = select_listing_fact_columns(
        with_stored_surrogate_keys(listings, store.read(LISTINGS))
    )
    calendar_rows = priced_rows(repartition_small_input(calendar, "row_no")).withColumn(
        "date", parse_date("date")
    )
    calendar_rows = calendar_rows.withColumnRenamed("listing_id", "source_listing_id")
    with scratch_scope(store.spark):
        facts = salted_lookup_join(
            calendar_rows,
            listing_lookup,
            ["source_listing_id"],
            ["row_no"],
            nulls_match=True,
        )
        store.commit(
            {
                FACTS: store.stage(
                    FACTS, facts, _fact_partition(SETTLED), rebalance=False
                )
            }
        )


def repair_orphans(store: TableStore, updates: DataFrame, details: DataFrame) -> None:
    """Add late-arriving listings to the dimension and backfill orphan facts with their keys and initial values."""
    with store.changing() as staged:
        staged[LISTINGS] = stage_listings(
            store, assign_new_listing_keys(store.read(LISTINGS), updates), details
        )
        # Look up keys in the full dimension, since another job may already have added a late-arriving listing.
        key_mapping = get_key_mapping(store.read(staged[LISTINGS]))
        listing_lookup = select_listing_fact_columns(
            first_per_key(updates, ["id"], ARRIVAL_ORDER).join(key_mapping, "id")
        )
        orphans = store.read(FACTS, [ORPHANS]).drop(
            *listing_lookup.drop("source_listing_id").columns
        )
        backfilled = salted_lookup_join(
            orphans, listing_lookup, ["source_listing_id"], ["row_no"]
        )
        staged[FACTS] = store.stage_change(
            FACTS, backfilled, _fact_partition(REPAIRED), replacing=[ORPHANS]
        )
    log.info(
        "Added %d late listings and revisited %d orphans",
        *(snapshot.rows_written for snapshot in staged.values()),
    )


def _calendar_month() -> Column:
    return month_start(parse_date("date"))


def store_calendar(store: TableStore, calendar: DataFrame) -> int:
    return store.replace(CALENDAR, calendar, _calendar_month())


def purge_delisted(store: TableStore, updates: DataFrame) -> DataFrame:
    """Delete stored calendar rows dated after their listing was delisted, rewriting only affected month partitions.

    Returns ``delisted_on``, ``deleted_rows`` and ``remaining_rows`` for each delisted listing.
    """
    delistings = (
        latest_listing_updates(updates)
        .filter("delisted")
        .withColumnRenamed("id", "listing_id")
    )
    delisting_dates = materialize(
        delistings.select("listing_id", to_date("changed_at").alias("delisted_on"))
    )
    date = parse_date("date")
    month = _calendar_month()

    # Use each listing's latest date per month to find the partitions to rewrite, avoiding a row-level join.
    by_listing_month = store.read(CALENDAR).groupBy(
        "listing_id", partition_name(month).alias("month")
    )
    counts_before, metrics = materialize_with_metrics(
        by_listing_month.agg(
            count("*").alias("rows"), F.max(date).alias("last_date")
        ).join(delisting_dates, "listing_id"),
        months=collect_set(when(col("last_date") > col("delisted_on"), col("month"))),
    )
    if affected_months := metrics["months"]:
        stored = store.read(CALENDAR, affected_months)
        should_retain = coalesce(date <= col("delisted_on"), lit(True))
        retained = (
            salted_lookup_join(stored, delisting_dates, ["listing_id"], ["row_no"])
            .filter(should_retain)
            .select(*stored.columns)
        )
        store.commit(
            {
                CALENDAR: store.stage_change(
                    CALENDAR, retained, month, replacing=affected_months
                )
            }
        )
    log.info("Purged %d months", len(affected_months))

    counts_after = (
        store.read(CALENDAR)
        .groupBy("listing_id")
        .agg(count("*").alias("remaining_rows"))
    )
    return (
        delisting_dates.join(
            counts_before.groupBy("listing_id").agg(F.sum("rows").alias("rows")),
            "listing_id",
            "left",
        )
        .join(counts_after, "listing_id", "left")
        .fillna(0, ["rows", "remaining_rows"])
        .withColumn("deleted_rows", col("rows") - col("remaining_rows"))
        .select("listing_id", "delisted_on", "deleted_rows", "remaining_rows")
    )
