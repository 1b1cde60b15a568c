"""Atomic incremental updates to the four published star schema tables, preserving all existing keys.

Both jobs require a warehouse that was loaded with a quarantine, and write only new or changed rows. The exception is a
batch that affects a large part of the fact table, which triggers a full rewrite of that table.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, to_json, when

from nightledger.errors import LoadError
from nightledger.functions.parsing import parse_price
from nightledger.functions.text import is_malformed
from nightledger.incremental.dimensions import (
    DATES,
    LISTINGS,
    get_changed_listings,
    stage_dates,
    stage_listings,
)
from nightledger.incremental.nights import Merge, stage_rejects, night_reject_reason
from nightledger.model.calendar import clean_calendar
from nightledger.model.dimensions import (
    COORDINATES,
    SURROGATE_KEY,
    get_distinct_dates,
    with_stored_surrogate_keys,
    build_location_dimension,
)
from nightledger.model.fact import (
    FACT_COLUMNS,
    select_listing_fact_columns,
    with_date_keys,
)
from nightledger.model.star import FACT, TABLE_KEYS
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.merge import union_all
from nightledger.operators.selection import Selection
from nightledger.operators.sizing import materialize_unless_scan
from nightledger.quality import quarantine
from nightledger.session import run_concurrently
from nightledger.sources.feeds import CHANGE_ORDER
from nightledger.sources.tables import Sources
from nightledger.storage.files import escape_glob
from nightledger.storage.scratch import materialize, scratch_path
from nightledger.storage.tables import Snapshot, TableStore

log = logging.getLogger(__name__)

LOCATIONS = "dim_location"
# The listing attributes denormalized into fact rows, and the update they came from, if any.
LISTING_STATES = "published_listing_states"
# The latest update for each night. Updates for unknown listings are held here until the listing arrives.
NIGHT_STATES = "published_night_states"
REJECTED_EDITS = "quarantine_listing_updates"
REJECTED_CHANGES = "quarantine_calendar_updates"
REJECTED_CALENDAR = "quarantine_calendar"
# Rewrite the fact table once this share of listings changes, as every reader would have to shuffle a revision.
REWRITE_SHARE = 0.1

_FACT_LISTING_COLUMNS = ("price", *COORDINATES)


def apply_feeds(
    store: TableStore,
    sources: Sources,
    listing_updates: DataFrame,
    calendar_updates: DataFrame,
) -> None:
    """Apply one batch of both feeds to the published tables. The operation is atomic and idempotent.

    An updated night gets exactly one fact row, and all fact rows of an updated listing get its new price and
    coordinates. Updates with a missing ID, missing coordinates, an invalid date or a malformed price are quarantined.
    ``sources`` come from the last load and are used to enrich new listings and locations; their calendar is not read.
    """
    if not store.has(LISTING_STATES):
        null_change_columns = {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("bigint"),
        }
        store.replace(
            LISTING_STATES,
            _select_listing_states(
                _get_loaded_listings(store, sources.listings).withColumns(
                    null_change_columns
                )
            ),
        )
    listing_reject_reason = quarantine.listing_rejection_reason()
    calendar_reject_reason = night_reject_reason().when(
        is_malformed("price", parse_price("price")), quarantine.MALFORMED_PRICE
    )

    with store.changing() as staged:
        change_sets = run_concurrently(
            {
                "listings": lambda: get_changed_listings(
                    store,
                    LISTING_STATES,
                    listing_updates.filter(listing_reject_reason.isNull()),
                ),
                "nights": lambda: Merge.of(
                    store,
                    NIGHT_STATES,
                    calendar_updates.filter(calendar_reject_reason.isNull()),
                ),
            }
        )
        changed_listings = change_sets["listings"]
        merge = change_sets["nights"]
        staged |= run_concurrently(
            {
                LISTINGS: lambda: stage_listings(
                    store, changed_listings, sources.listings_details
                ),
                LOCATIONS: lambda: _stage_locations(store, changed_listings, sources),
                LISTING_STATES: lambda: store.stage_revision(
                    LISTING_STATES, _select_listing_states(changed_listings), ["id"]
                ),
                NIGHT_STATES: lambda: merge.stage(store, NIGHT_STATES),
                REJECTED_EDITS: lambda: stage_rejects(
                    store, REJECTED_EDITS, listing_updates, listing_reject_reason
                ),
                REJECTED_CHANGES: lambda: stage_rejects(
                    store, REJECTED_CHANGES, calendar_updates, calendar_reject_reason
                ),
            }
        )
        nights_to_upsert = _get_nights_to_upsert(store, staged, changed_listings, merge)
        staged[DATES] = stage_dates(store, get_distinct_dates(nights_to_upsert))
        upserts = with_date_keys(nights_to_upsert, store.read(staged[DATES])).select(
            *FACT_COLUMNS
        )
        dimensions = {
            name: store.read(staged[name]) for name in (LISTINGS, LOCATIONS, DATES)
        }
        staged[FACT] = _stage_fact(store, upserts, changed_listings, dimensions)
    log.info(
        "Wrote %s",
        ", ".join(
            f"{snapshot.rows_written} rows of {name}"
            for name, snapshot in staged.items()
        ),
    )


def replay_quarantine(
    store: TableStore, listings: DataFrame, date_formats: Sequence[str]
) -> DataFrame:
    """Retry quarantined calendar rows with other date formats, and add those that are now valid to the fact table.

    The rest stay quarantined with an updated ``reason``. Returns ``row_no`` and ``reason`` for every retried row.
    Released rows have a null reason and also include their fact columns and ``full_date``.
    """
    result_path = scratch_path(store.spark, "retried")
    with store.changing() as staged:
        rejected = store.read(REJECTED_CALENDAR).drop("reason")
        df = clean_calendar(
            rejected.withColumn("original", struct("*")), date_formats=date_formats
        )
        df = df.withColumnsRenamed(
            {"listing_id": "source_listing_id", "price": "daily_price"}
        )
        df = salted_lookup_join(
            df,
            select_listing_fact_columns(_get_current_listings(store, listings)),
            ["source_listing_id"],
            ["row_no"],
        )
        reason = when(isnull("listing_id"), quarantine.UNKNOWN_LISTING).otherwise(
            quarantine.calendar_rejection_reason()
        )
        df = materialize(df.withColumn("reason", reason))
        released, remaining = df.filter(isnull("reason")), df.filter(
            isnotnull("reason")
        )

        staged[DATES] = stage_dates(store, get_distinct_dates(released))
        released = with_date_keys(released, store.read(staged[DATES])).select(
            "row_no", *FACT_COLUMNS, "full_date"
        )
        # A revision replaces all rows for its keys, so it must include the existing rows for those nights.
        existing_facts = store.read(
            FACT, matching=released.select(*TABLE_KEYS[FACT]).distinct()
        )
        staged[FACT] = store.stage_revision(
            FACT,
            released.select(*FACT_COLUMNS).unionByName(existing_facts),
            TABLE_KEYS[FACT],
        )
        staged[REJECTED_CALENDAR] = store.stage(
            REJECTED_CALENDAR, remaining.select("original.*", "reason")
        )
        union_all([remaining.select("row_no", "reason"), released]).write.parquet(
            result_path
        )
    return store.spark.read.parquet(escape_glob(result_path))


def _get_loaded_listings(store: TableStore, listings: DataFrame) -> DataFrame:
    return with_stored_surrogate_keys(
        listings.filter(quarantine.listing_rejection_reason().isNull()),
        store.read(LISTINGS),
    )


def _get_current_listings(store: TableStore, listings: DataFrame) -> DataFrame:
    return (
        store.read(LISTING_STATES)
        if store.has(LISTING_STATES)
        else _get_loaded_listings(store, listings)
    )


def _select_listing_states(keyed: DataFrame) -> DataFrame:
    return keyed.select("id", SURROGATE_KEY, *_FACT_LISTING_COLUMNS, *CHANGE_ORDER)


def _stage_locations(
    store: TableStore, changed_listings: DataFrame, sources: Sources
) -> Snapshot:
    new_locations = changed_listings.join(
        store.read(LOCATIONS), list(COORDINATES), "left_anti"
    ).withColumn("row_no", col(SURROGATE_KEY))
    details = sources.listings_details.join(
        changed_listings.select("id"), "id", "left_semi"
    )
    return store.stage_change(
        LOCATIONS,
        build_location_dimension(new_locations, details, sources.neighbourhoods),
    )


def _get_nights_to_upsert(
    store: TableStore,
    staged: Mapping[str, Snapshot],
    changed_listings: DataFrame,
    merge: Merge,
) -> DataFrame:
    """Return changed nights of known listings and pending nights of new listings, joined to listing attributes."""
    new_listing_ids = changed_listings.filter(isnull("before")).select(
        col("id").alias("listing_id")
    )
    pending_nights = store.read(staged[NIGHT_STATES], matching=new_listing_ids)
    nights = (
        merge.changes.drop("before")
        .join(new_listing_ids, "listing_id", "left_anti")
        .unionByName(pending_nights)
    )
    listings = select_listing_fact_columns(store.read(staged[LISTING_STATES]))
    return materialize(
        nights.withColumnRenamed("listing_id", "source_listing_id").join(
            listings, "source_listing_id"
        )
    )


def _stage_fact(
    store: TableStore,
    upserts: DataFrame,
    changed_listings: DataFrame,
    dimensions: Mapping[str, DataFrame],
) -> Snapshot:
    """Stage and validate the fact table with ``upserts`` and the new prices and coordinates of changed listings."""
    fact_key = list(TABLE_KEYS[FACT])
    attributes_changed = struct(*_FACT_LISTING_COLUMNS) != struct(
        *(f"before.{name}" for name in _FACT_LISTING_COLUMNS)
    )
    listings_to_refresh = Selection.of(
        select_listing_fact_columns(
            changed_listings.filter(isnotnull("before") & attributes_changed)
        ),
        "listing_id",
    )
    upsert_keys = Selection(upserts.select(*fact_key), fact_key, upserts.count())

    if listings_to_refresh.count < REWRITE_SHARE * dimensions[LISTINGS].count():
        facts = upsert_keys.exclude(
            materialize(
                store.read(FACT, matching=listings_to_refresh.rows.select("listing_id"))
            )
        )
        revised = materialize(
            upserts.unionByName(_with_listing_values(listings_to_refresh.rows, facts))
        )
        _check_referential_integrity(revised, dimensions)
        return store.stage_revision(FACT, revised, fact_key)

    stored = materialize_unless_scan(store.read(FACT))
    candidates = listings_to_refresh.sieve(stored)
    facts = _with_listing_values(
        listings_to_refresh.rows,
        upsert_keys.exclude(candidates),
        candidates.groupBy("listing_id").count(),
    )
    rewritten = store.stage(
        FACT,
        union_all(
            [upserts, facts, upsert_keys.exclude(listings_to_refresh.rest(stored))]
        ),
    )
    _check_referential_integrity(store.read(rewritten), dimensions)
    return rewritten


def _with_listing_values(
    listings: DataFrame, facts: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Update the default price and coordinates of fact rows that match ``listings``, leaving other rows unchanged."""
    columns = ("default_price", *COORDINATES)
    lookup = listings.select("listing_id", struct(*columns).alias("new"))
    joined = salted_lookup_join(
        facts, lookup, ["listing_id"], ["date_id"], counts=counts
    )
    updated_columns = {
        name: when(isnull("new"), col(name)).otherwise(col("new")[name])
        for name in columns
    }
    return joined.withColumns(updated_columns).select(*FACT_COLUMNS)


def _check_referential_integrity(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise ``LoadError`` unless each fact row matches exactly one row in every dimension."""
    failures = []
    for name, dimension in dimensions.items():
        keys = dimension.select(*TABLE_KEYS[name]).withColumnRenamed(
            SURROGATE_KEY, "listing_id"
        )
        unique_keys = keys.groupBy(keys.columns).count().filter(col("count") == 1)
        unmatched = (
            facts.select(keys.columns)
            .distinct()
            .join(unique_keys, keys.columns, "left_anti")
        )
        failures.append(
            unmatched.select(
                lit(name).alias("dimension"), to_json(struct("*")).alias("key")
            )
        )
    if failure := union_all(failures).first():
        raise LoadError(
            f"The fact's key {failure.key} does not find exactly one row of {failure.dimension}."
        )
