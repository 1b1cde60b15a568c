"""Streaming job that derives booking and cancellation events and corrects them when late data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from nightledger.functions.dates import month_start
from nightledger.model.bookings import availability_changes, booking_events
from nightledger.model.calendar import NIGHT_KEY
from nightledger.operators.merge import diff_rows
from nightledger.session import run_concurrently
from nightledger.storage.scratch import materialize, materialize_with_metrics
from nightledger.storage.tables import Snapshot, TableStore, partition_name
from nightledger.streaming.runner import StreamOptions, read_feed, start

CHANGES = "availability_changes"
EVENTS = "booking_events"


def track_bookings(
    store: TableStore, calendar_feed: str, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain ``EVENTS`` by recomputing the events for the nights in each batch and writing only the differences."""
    month = month_start("date")

    def stage_events(changes: DataFrame, months: list[str]) -> Snapshot:
        if not store.has(EVENTS):
            return store.stage_change(EVENTS, booking_events(changes), month)
        affected_keys = changes.select(*NIGHT_KEY).distinct()
        recomputed = booking_events(
            materialize(
                changes.unionByName(
                    store.read(CHANGES, months, affected_keys)
                ).distinct()
            )
        )
        upserts, deletes = diff_rows(
            store.read(EVENTS, months, affected_keys), recomputed
        )
        return store.stage_revision(
            EVENTS, upserts, [*NIGHT_KEY, "update_id"], month, deletes
        )

    def stage_batch(batch: DataFrame) -> dict[str, Snapshot]:
        changes, metrics = materialize_with_metrics(
            availability_changes(batch), months=collect_set(partition_name(month))
        )
        return run_concurrently(
            {
                CHANGES: lambda: store.stage_change(CHANGES, changes, month),
                EVENTS: lambda: stage_events(changes, metrics["months"]),
            }
        )

    return start(
        EVENTS,
        read_feed(store.spark, "calendar_updates", calendar_feed, pace),
        store,
        stage_batch,
        pace,
    )
