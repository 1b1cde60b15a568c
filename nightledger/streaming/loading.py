"""Append-only streaming jobs that ingest calendar files and load calendar updates into a fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from nightledger.functions.parsing import occupied_flag, parse_date
from nightledger.model.calendar import priced_rows
from nightledger.model.fact import select_listing_fact_columns
from nightledger.operators.joins import salted_lookup_join
from nightledger.session import run_concurrently
from nightledger.sources.exports import CsvSource
from nightledger.storage.files import escape_glob
from nightledger.storage.tables import Snapshot, TableStore
from nightledger.streaming.runner import (
    StreamOptions,
    UpdateDeduplicator,
    read_feed,
    start,
)

CALENDAR_RECORDS = "calendar_records"
UPDATE_FACTS = "update_facts"
QUARANTINE = "update_facts_quarantine"

_UPDATE_FACT_COLUMNS = (
    "update_id",
    "date",
    "daily_price",
    "occupied_flag",
    "default_price",
    "listing_id",
    "latitude",
    "longitude",
)


def load_calendar_files(
    store: TableStore, folder: str, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Ingest each calendar CSV file in ``folder`` or its subfolders exactly once, appending its typed records."""
    spark = store.spark
    reader = spark.readStream.format("binaryFile").options(
        maxFileAge=pace.file_age, recursiveFileLookup=True
    )
    reader = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    # The stream is only used for file discovery. Files are read in the micro-batch, where large ones can be split.
    new_files = (
        reader.option("maxFilesPerTrigger", pace.files_per_batch)
        .load(folder)
        .select("path")
    )

    def stage_batch(files: DataFrame) -> dict[str, Snapshot]:
        records = CsvSource(
            spark, "calendar", [escape_glob(path) for (path,) in files.collect()]
        ).typed()
        return {CALENDAR_RECORDS: store.stage_change(CALENDAR_RECORDS, records)}

    return start(CALENDAR_RECORDS, new_files, store, stage_batch, pace)


def summarize_loaded_files(records: DataFrame) -> DataFrame:
    """Return the record, listing and occupied counts and the date range of each loaded file."""
    return records.groupBy("path", "file_id").agg(
        count("*").alias("records"),
        count_distinct("listing_id").alias("listings"),
        F.sum(occupied_flag("available")).alias("occupied_records"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def append_update_facts(
    store: TableStore,
    calendar_feed: str,
    keyed: DataFrame,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append deduplicated calendar updates as facts enriched from the ``keyed`` listings, quarantining invalid rows."""
    deduplicator = UpdateDeduplicator(store, f"{UPDATE_FACTS}_seen")
    rejection_reason = (
        when(isnull("source_listing_id"), "missing_listing")
        .when(isnull("listing_id"), "unknown_listing")
        .when(parse_date("date").isNull(), "unusable_date")
    )

    def stage_batch(batch: DataFrame) -> dict[str, Snapshot]:
        new_updates = deduplicator.unseen(batch)
        source_updates = new_updates.withColumnRenamed(
            "listing_id", "source_listing_id"
        )
        enriched = salted_lookup_join(
            source_updates,
            select_listing_fact_columns(keyed),
            ["source_listing_id"],
            ["update_id"],
        )
        validated = enriched.withColumn("reason", rejection_reason)
        facts = priced_rows(validated.filter(isnull("reason"))).withColumn(
            "date", parse_date("date")
        )
        rejected = validated.filter(isnotnull("reason")).withColumn(
            "listing_id", col("source_listing_id")
        )
        return run_concurrently(
            {
                UPDATE_FACTS: lambda: store.stage_change(
                    UPDATE_FACTS, facts.select(*_UPDATE_FACT_COLUMNS)
                ),
                QUARANTINE: lambda: store.stage_change(
                    QUARANTINE, rejected.select(*batch.columns, "reason")
                ),
                deduplicator.table: lambda: deduplicator.stage(new_updates),
            }
        )

    return start(
        UPDATE_FACTS,
        read_feed(store.spark, "calendar_updates", calendar_feed, pace),
        store,
        stage_batch,
        pace,
    )
