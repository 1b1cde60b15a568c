"""Replay recorded feeds through a streaming job, as in a backfill."""

from functools import partial

from pyspark.sql import DataFrame

from nightledger.session import run_concurrently
from nightledger.sources.feeds import deliveries
from nightledger.sources.tables import SourceTables
from nightledger.storage.files import escape_glob
from nightledger.storage.scratch import scratch_path
from nightledger.storage.tables import TableStore
from nightledger.streaming.jobs import FeedJob

_FEED_SOURCE_TABLES = {
    "calendar_feed": "calendar_updates",
    "listing_feed": "listing_updates",
}


def replay(job: FeedJob, tables: SourceTables, delivery_count: int = 2) -> DataFrame:
    """Write the recorded feeds to landing folders in separate deliveries, run the job, and return its target table.

    The stream is restarted for each delivery and stops once it has caught up, so every run after the first resumes
    from the checkpoint.
    """
    spark = tables.spark
    store = TableStore.temporary(tables.spark)
    start_stream = job.prepare(tables, store)
    feeds = {name: getattr(tables, _FEED_SOURCE_TABLES[name]) for name in job.feeds}
    folders = {name: scratch_path(spark, name) for name in feeds}

    for delivery in zip(*(deliveries(feed, delivery_count) for feed in feeds.values())):
        writers = {
            name: rows.write.mode("append") for name, rows in zip(feeds, delivery)
        }
        run_concurrently(
            {
                name: partial(writer.parquet, folders[name])
                for name, writer in writers.items()
            }
        )
        start_stream(
            store=store, **{name: escape_glob(path) for name, path in folders.items()}
        ).awaitTermination()
    return store.read(job.table)
