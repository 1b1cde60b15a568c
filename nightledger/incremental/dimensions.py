"""Incremental dimension updates that preserve existing surrogate keys.

The dimensions keep the same schema as in a full load. Per-listing merge state is stored separately in ``EDITS``.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightledger.model.dimensions import (
    BUSINESS_KEY,
    SURROGATE_KEY,
    build_date_dimension,
    get_distinct_dates,
    assign_surrogate_keys,
    listing_dimension,
)
from nightledger.operators.dedup import first_per_key, last_per_key
from nightledger.operators.joins import equi_join
from nightledger.operators.merge import filter_newer_changes
from nightledger.operators.numbering import with_row_number
from nightledger.session import run_concurrently
from nightledger.sources.feeds import ARRIVAL_ORDER, CHANGE_ORDER
from nightledger.storage.scratch import materialize, scratch_scope
from nightledger.storage.tables import Snapshot, TableStore

log = logging.getLogger(__name__)

LISTINGS = "dim_listing"
DATES = "dim_date"
# Tracks the latest applied update and the ``delisted`` flag for each updated ``id``.
EDITS = "listing_edits"


def _get_max_key(df: DataFrame, key: str) -> int:
    return df.agg(F.max(key)).first()[0] or 0


def latest_listing_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each non-null id, treating a null ``delisted`` as false."""
    return last_per_key(
        updates.filter(col("id").isNotNull()), ["id"], CHANGE_ORDER
    ).fillna({"delisted": False})


def store_listings(store: TableStore, listings: DataFrame, details: DataFrame) -> int:
    with scratch_scope(store.spark):
        staged = store.stage(
            LISTINGS, listing_dimension(assign_surrogate_keys(listings), details)
        )
    store.commit({LISTINGS: staged}, dropping=[EDITS])
    return staged.rows_written


def get_key_mapping(dimension: DataFrame) -> DataFrame:
    return dimension.select(col(BUSINESS_KEY).alias("id"), SURROGATE_KEY)


def assign_new_listing_keys(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the earliest update for each id not in the dimension, with new surrogate keys in arrival order."""
    earliest_updates = first_per_key(
        updates.filter(col("id").isNotNull()), ["id"], ARRIVAL_ORDER
    )
    new_listings = earliest_updates.join(get_key_mapping(dimension), "id", "left_anti")
    return with_row_number(
        new_listings,
        ARRIVAL_ORDER,
        SURROGATE_KEY,
        after=_get_max_key(dimension, SURROGATE_KEY),
    )


def get_changed_listings(
    store: TableStore, state_table: str, updates: DataFrame
) -> DataFrame:
    """Return updates newer than their id's row in ``state_table``, with surrogate keys and that row as ``before``."""
    dimension = store.read(LISTINGS)
    latest_updates = latest_listing_updates(updates)
    stored_state = store.read_or_empty(
        state_table, matching=updates.select("id").distinct(), like=latest_updates
    )
    new_keys = assign_new_listing_keys(
        dimension, updates.select("id", *ARRIVAL_ORDER)
    ).select("id", SURROGATE_KEY)
    key_mapping = get_key_mapping(dimension).unionByName(new_keys)
    return materialize(
        filter_newer_changes(stored_state, latest_updates, ["id"], CHANGE_ORDER).join(
            key_mapping, "id"
        )
    )


def stage_listings(
    store: TableStore, changes: DataFrame, details: DataFrame
) -> Snapshot:
    """Stage an upsert of the changed listings into the listing dimension, matching on surrogate key."""
    dimension_rows = listing_dimension(
        changes, details.join(changes.select("id"), "id", "left_semi")
    )
    return store.stage_revision(LISTINGS, dimension_rows, [SURROGATE_KEY])


def merge_listing_updates(
    store: TableStore, updates: DataFrame, details: DataFrame
) -> None:
    """Upsert updates into the listing dimension. No rows are deleted, and late updates never overwrite newer ones."""
    with store.changing() as staged:
        changes = get_changed_listings(store, EDITS, updates)
        staged |= run_concurrently(
            {
                LISTINGS: lambda: stage_listings(store, changes, details),
                EDITS: lambda: store.stage_revision(
                    EDITS, changes.select("id", "delisted", *CHANGE_ORDER), ["id"]
                ),
            }
        )
    log.info("Added or changed %d rows of %s", staged[LISTINGS].rows_written, LISTINGS)


def listings_with_status(store: TableStore) -> DataFrame:
    """Return the stored listing dimension with a ``delisted`` flag derived from the merged updates."""
    delisted = (
        store.read(EDITS)
        .filter("delisted")
        .select(col("id").alias(BUSINESS_KEY), "delisted")
    )
    dimension = store.read(LISTINGS)
    return (
        dimension.join(delisted, BUSINESS_KEY, "left")
        .select(*dimension.columns, "delisted")
        .fillna(False)
    )


def store_dates(store: TableStore, calendar: DataFrame) -> int:
    with scratch_scope(store.spark):
        return store.replace(DATES, build_date_dimension(get_distinct_dates(calendar)))


def stage_dates(store: TableStore, dates: DataFrame) -> Snapshot:
    """Stage an append of the dates missing from the date dimension. The ``full_date`` values must be distinct."""
    dimension = store.read(DATES)
    new_dates = equi_join(
        dates,
        dimension.select("full_date"),
        ["full_date"],
        "left_anti",
        nulls_match=True,
    )
    return store.stage_change(
        DATES, build_date_dimension(new_dates, after=_get_max_key(dimension, "date_id"))
    )


def append_dates(store: TableStore, df: DataFrame) -> int:
    """Append new valid dates from a calendar or its change feed to the date dimension and return the number added."""
    with store.changing() as staged:
        staged[DATES] = stage_dates(store, get_distinct_dates(df).dropna())
    log.info("Appended %d dates", staged[DATES].rows_written)
    return staged[DATES].rows_written
