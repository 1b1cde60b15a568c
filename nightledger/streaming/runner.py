"""Read feeds as streams and apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from nightledger.functions.dates import month_start
from nightledger.sources.tables import conform_to_schema, declared_schema
from nightledger.storage.files import escape_glob
from nightledger.storage.scratch import materialize, scratch_path
from nightledger.storage.tables import Snapshot, TableStore, partition_name


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and file source options for a stream.

    Without a trigger ``interval``, such as ``"1 minute"``, the stream processes all available data and stops.
    ``file_age`` sets ``maxFileAge``: file names are tracked for that long, and files modified more than that long
    before the newest file are ignored. The event time of the rows in a file does not matter.
    """

    interval: str | None = None
    bytes_per_batch: int = 1 << 30
    files_per_batch: int = 10_000
    file_age: str = "90d"


@dataclass(frozen=True)
class UpdateDeduplicator:
    """Deduplicates updates across batches by tracking processed IDs in a ``table`` partitioned by change month.

    Duplicates are identical in every column, so a batch only needs checking against the IDs for its own change dates.
    """

    store: TableStore
    table: str
    identity: Sequence[str] = ("update_id",)

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Deduplicate the batch and drop the updates that have already been processed."""
        updates = batch.distinct()
        if self.store.has(self.table):
            months = collect_set(partition_name(month_start("changed_at")))
            months, days = batch.agg(months, collect_set(_change_epoch_day())).first()
            processed_ids = self.store.read(self.table, months).filter(
                col("day").isin(days)
            )
            updates = updates.join(processed_ids, list(self.identity), "left_anti")
        return materialize(updates)

    def stage(self, updates: DataFrame, *extra_columns: str) -> Snapshot:
        processed_updates = updates.select(
            *self.identity, _change_epoch_day().alias("day"), *extra_columns
        )
        return self.store.stage_change(
            self.table, processed_updates, month_start(date_from_unix_date("day"))
        )


def _change_epoch_day() -> Column:
    return unix_date(to_date("changed_at"))


def read_feed(
    spark: SparkSession, feed_name: str, folder: str, pace: StreamOptions
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with the feed's declared schema."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=pace.bytes_per_batch, maxFileAge=pace.file_age
    )
    return conform_to_schema(
        reader.schema(declared_schema(feed_name)).parquet(folder), feed_name
    )


def get_last_committed_batch_id(store: TableStore, name: str) -> int:
    """Return the ID of the last micro-batch committed by the named stream, or -1 if there is none."""
    return store.mark(f"{name} batch", -1)


def start(
    name: str,
    stream: DataFrame,
    store: TableStore,
    stage_batch: Callable[[DataFrame], Mapping[str, Snapshot]],
    pace: StreamOptions,
) -> StreamingQuery:
    """Start or resume a streaming query that commits the snapshots returned by ``stage_batch`` for each micro-batch.

    Writes are idempotent: the batch ID is committed with the tables, so a batch that Spark replays after a crash is not
    applied twice. The checkpoint is kept in the store under the stream's ``name``, so several streams can share a store.
    """
    spark = store.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > get_last_committed_batch_id(store, name):
            with store.changing(**{f"{name} batch": batch_id}) as staged:
                # The batch belongs to a cloned session. Materialize it so it can be joined to stored tables and reread.
                batch_path = scratch_path(spark, "batch")
                batch.write.parquet(batch_path)
                staged |= stage_batch(
                    spark.read.schema(batch.schema).parquet(escape_glob(batch_path))
                )

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.root}/_checkpoints/{name}"
    )
    writer = (
        writer.trigger(processingTime=pace.interval)
        if pace.interval
        else writer.trigger(availableNow=True)
    )
    return writer.start()
