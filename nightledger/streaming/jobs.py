"""Registry of the streaming jobs that consume the change feeds."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from nightledger.incremental.dimensions import LISTINGS, store_listings
from nightledger.model.dimensions import with_stored_surrogate_keys
from nightledger.sources.tables import SourceTables, declared_schema
from nightledger.storage.scratch import materialize
from nightledger.storage.tables import TableStore, empty_dataframe
from nightledger.streaming import bookings, followups, loading, monitoring, sessions

StreamStarter = Callable[..., StreamingQuery]


@dataclass(frozen=True)
class FeedJob:
    """A streaming job and its target ``table``.

    ``prepare`` takes the static source tables and the store, and returns a function that starts the stream. That
    function takes the same ``store``, the stream options (``pace``) and an input folder for each of the ``feeds``.
    """

    table: str
    prepare: Callable[[SourceTables, TableStore], StreamStarter]
    feeds: tuple[str, ...] = ("calendar_feed",)


def _prepare_facts_stream(tables: SourceTables, store: TableStore) -> StreamStarter:
    """Prepare the fact stream with surrogate keys from the stored listing dimension.

    If the dimension does not exist, it is built without listing details.
    """
    if not store.has(LISTINGS):
        store_listings(
            store,
            tables.listings,
            empty_dataframe(tables.spark, declared_schema("listings_details")),
        )
    keyed_listings = materialize(
        with_stored_surrogate_keys(tables.listings, store.read(LISTINGS))
    )
    return partial(loading.append_update_facts, keyed=keyed_listings)


def _prepare_health_stream(tables: SourceTables, store: TableStore) -> StreamStarter:
    return partial(monitoring.watch_feed_health, listings=tables.listings)


def _prepare_occupancy_stream(tables: SourceTables, store: TableStore) -> StreamStarter:
    return partial(monitoring.watch_occupancy, details=tables.listings_details)


FACTS = FeedJob(loading.UPDATE_FACTS, _prepare_facts_stream)
HEALTH = FeedJob(monitoring.FEED_HEALTH, _prepare_health_stream)
OCCUPANCY = FeedJob(monitoring.LIVE_OCCUPANCY, _prepare_occupancy_stream)
BOOKINGS = FeedJob(bookings.EVENTS, lambda *_: bookings.track_bookings)
SESSIONS = FeedJob(sessions.SESSIONS_TABLE, lambda *_: sessions.track_sessions)
FOLLOWUPS = FeedJob(
    followups.FOLLOWUPS,
    lambda *_: followups.track_followups,
    ("calendar_feed", "listing_feed"),
)

STREAMS = {
    "facts": FACTS,
    "health": HEALTH,
    "occupancy": OCCUPANCY,
    "bookings": BOOKINGS,
    "sessions": SESSIONS,
    "followups": FOLLOWUPS,
}
