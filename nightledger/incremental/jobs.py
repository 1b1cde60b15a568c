"""Scheduler entry points for the incremental jobs.

The first run initializes the target tables. Every run then applies the contents of the feed table, which may hold only
the latest batch or overlap with earlier ones. When given a warehouse's store, the jobs update its published
dimensions, and every change is visible in its catalog.
"""

from nightledger.incremental import change_log, dimensions, facts, nights, star
from nightledger.sources.tables import SourceTables
from nightledger.storage.tables import TableStore

# State tables that depend on the keys and rows of one load. The next full load invalidates them.
LOAD_DEPENDENT_TABLES = (
    dimensions.EDITS,
    facts.FACTS,
    star.LISTING_STATES,
    star.NIGHT_STATES,
)


def update_warehouse(tables: SourceTables, store: TableStore) -> None:
    """Apply both feeds to the four tables of a warehouse that has been rebuilt with a quarantine."""
    star.apply_feeds(
        store, tables.star_sources(), tables.listing_updates, tables.calendar_updates
    )


def update_nights(tables: SourceTables, store: TableStore) -> None:
    """Merge the calendar feed into the nights table, quarantining invalid updates."""
    if not store.has(nights.NIGHTS):
        nights.store_nights(store, tables.calendar)
    nights.merge_calendar_batch(store, tables.calendar_updates)


def update_summary(tables: SourceTables, store: TableStore) -> None:
    """Run ``update_nights`` and create the monthly summary if missing. Later merges keep it up to date."""
    update_nights(tables, store)
    if not store.has(nights.SUMMARY):
        nights.store_summary(store)


def update_listings(tables: SourceTables, store: TableStore) -> None:
    """Merge the listing feed into the stored listing dimension."""
    if not store.has(dimensions.LISTINGS):
        dimensions.store_listings(store, tables.listings, tables.listings_details)
    dimensions.merge_listing_updates(
        store, tables.listing_updates, tables.listings_details
    )


def update_dates(tables: SourceTables, store: TableStore) -> None:
    """Append the calendar feed's new dates to the stored date dimension."""
    if not store.has(dimensions.DATES):
        dimensions.store_dates(store, tables.calendar)
    dimensions.append_dates(store, tables.calendar_updates)


def repair_facts(tables: SourceTables, store: TableStore) -> None:
    """Link orphaned fact rows to late-arriving listings."""
    if not store.has(facts.FACTS):
        facts.store_facts(
            store, tables.calendar, tables.listings, tables.listings_details
        )
    facts.repair_orphans(store, tables.listing_updates, tables.listings_details)


def purge_calendar(tables: SourceTables, store: TableStore) -> None:
    """Delete the stored calendar rows dated after a listing was delisted."""
    if not store.has(facts.CALENDAR):
        facts.store_calendar(store, tables.calendar)
    facts.purge_delisted(store, tables.listing_updates)


def log_changes(tables: SourceTables, store: TableStore) -> None:
    """Append the calendar feed to the change log. Compaction removes duplicates from overlapping batches."""
    change_log.append_batch(store, tables.calendar_updates)


UPDATE_JOBS = {
    "warehouse": update_warehouse,
    "nights": update_nights,
    "summary": update_summary,
    "listings": update_listings,
    "dates": update_dates,
    "repair": repair_facts,
    "purge": purge_calendar,
    "log": log_changes,
}
