"""Queries that replay the feeds in ``data_dir`` through the streaming jobs, restarting them between deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightledger.sources import archive
from nightledger.sources.exports import CsvSource
from nightledger.sources.feeds import split_by_range
from nightledger.sources.tables import SourceTables
from nightledger.storage.scratch import scratch_path
from nightledger.storage.tables import TableStore
from nightledger.streaming import jobs, loading
from nightledger.streaming.replay import replay


def stream_export_folder(
    spark: SparkSession, data_dir: str, delivery_count: int = 3
) -> DataFrame:
    """Ingest the archived calendar files through a landing folder, and return a summary of each loaded file."""
    files = archive.filter_source_files(
        SourceTables(spark, data_dir).export_files, "calendar"
    )
    store = TableStore.temporary(spark)
    landing_folder = scratch_path(spark, "inbox")
    for delivery in split_by_range(files, col("file_id"), delivery_count):
        loading.load_calendar_files(
            store, archive.restore_files(delivery, landing_folder)
        ).awaitTermination()
    table_exists = store.has(loading.CALENDAR_RECORDS)
    records = (
        store.read(loading.CALENDAR_RECORDS)
        if table_exists
        else CsvSource(spark, "calendar", []).typed()
    )
    return loading.summarize_loaded_files(records).drop("path")


def stream_calendar_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by cleaning, deduplicating and enriching the calendar feed."""
    return replay(jobs.FACTS, SourceTables(spark, data_dir))


def stream_daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics on duplicates, late rows, unknown listings and malformed values in the calendar feed."""
    return replay(jobs.HEALTH, SourceTables(spark, data_dir))


def stream_live_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy by city and date after applying all bookings, cancellations and corrections."""
    return replay(jobs.OCCUPANCY, SourceTables(spark, data_dir)).drop(
        "decimal_value", "vast_value"
    )


def stream_booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive booking and cancellation events from the availability changes."""
    return replay(jobs.BOOKINGS, SourceTables(spark, data_dir))


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listing's calendar changes using a 30-minute inactivity gap."""
    return replay(jobs.SESSIONS, SourceTables(spark, data_dir))


def stream_listing_edit_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each listing edit to the calendar changes that followed it within a day."""
    return replay(jobs.FOLLOWUPS, SourceTables(spark, data_dir)).drop("edited_at")
