"""Sessionize calendar updates into edit sessions per listing.

Spark's session windows need a watermark to emit results, and would drop late rows. Because sessions are mergeable,
the stored sessions serve as the streaming state instead, so a late row can still merge two existing sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from nightledger.functions.dates import (
    MINUTE,
    month_start,
    seconds_interval,
    time_bucket,
)
from nightledger.functions.parsing import occupied_flag
from nightledger.model.measures import sum_columns
from nightledger.operators.merge import diff_rows
from nightledger.session import run_concurrently
from nightledger.storage.scratch import materialize
from nightledger.storage.tables import Snapshot, TableStore, partition_name
from nightledger.streaming.runner import (
    StreamOptions,
    UpdateDeduplicator,
    read_feed,
    start,
)

SESSIONS_TABLE = "edit_sessions"

_COUNT_COLUMNS = ("updates", "occupied_updates")


def track_sessions(
    store: TableStore,
    calendar_feed: str,
    pause: int = 30 * MINUTE,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that maintains ``SESSIONS_TABLE``. Only a gap of more than ``pause`` seconds ends a session.

    The table is partitioned by session end month. Each micro-batch reads the sessions for its listings and time
    range, and writes only those that it creates, extends or merges.
    """
    feed = read_feed(store.spark, "calendar_updates", calendar_feed, pace).filter(
        col("listing_id").isNotNull()
    )
    deduplicator = UpdateDeduplicator(store, f"{SESSIONS_TABLE}_seen")
    end_month = month_start("ended_at")

    def stage_sessions(updates: DataFrame) -> Snapshot:
        periods = _aggregate_by_time_bucket(updates, pause)
        if not store.has(SESSIONS_TABLE):
            return store.stage_change(
                SESSIONS_TABLE, _merge_periods_into_sessions(periods, pause), end_month
            )
        first_month = partition_name(
            month_start(F.min("changed_at") - seconds_interval(pause))
        )
        first_month, max_started_at = updates.agg(
            first_month, (F.max("changed_at") + seconds_interval(pause)).cast("string")
        ).first()
        partitions = [
            name for name in store.parts(SESSIONS_TABLE) if name >= first_month
        ]
        existing = store.read(
            SESSIONS_TABLE, partitions, updates.select("listing_id").distinct()
        )
        existing = materialize(
            existing.filter(
                col("started_at") <= lit(max_started_at).cast("timestamp_ntz")
            )
        )
        added, removed = diff_rows(
            existing, _merge_periods_into_sessions(periods.unionByName(existing), pause)
        )
        return store.stage_revision(
            SESSIONS_TABLE, added, ["listing_id", "ended_at"], end_month, removed
        )

    def stage_batch(batch: DataFrame) -> dict[str, Snapshot]:
        updates = deduplicator.unseen(batch)
        return run_concurrently(
            {
                SESSIONS_TABLE: lambda: stage_sessions(updates),
                deduplicator.table: lambda: deduplicator.stage(updates),
            }
        )

    return start(
        SESSIONS_TABLE,
        feed.select("update_id", "listing_id", "changed_at", "available"),
        store,
        stage_batch,
        pace,
    )


def _aggregate_periods(periods: DataFrame, by: Column | str) -> DataFrame:
    bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    merged = periods.groupBy("listing_id", by).agg(
        *bounds, *sum_columns(*_COUNT_COLUMNS)
    )
    return merged.select("listing_id", "started_at", "ended_at", *_COUNT_COLUMNS)


def _aggregate_by_time_bucket(updates: DataFrame, pause: int) -> DataFrame:
    """Pre-aggregate updates by listing and ``pause``-second bucket, since updates in one bucket share a session."""
    events = updates.select(
        "listing_id",
        col("changed_at").alias("started_at"),
        col("changed_at").alias("ended_at"),
        lit(1).alias("updates"),
        occupied_flag("available").alias("occupied_updates"),
    )
    return _aggregate_periods(events, by=time_bucket("started_at", pause))


def _merge_periods_into_sessions(periods: DataFrame, pause: int) -> DataFrame:
    listing_window = Window.partitionBy("listing_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        listing_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = periods.withColumn(
        "opens", col("started_at") > max_previous_end + seconds_interval(pause)
    )
    return _aggregate_periods(
        flagged.withColumn("session", count_if("opens").over(listing_window)),
        by="session",
    )
