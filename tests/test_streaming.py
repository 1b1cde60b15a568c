"""Tests that streaming jobs produce the same tables regardless of arrival order or crashes."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nightledger import cli
from nightledger.incremental import dimensions
from nightledger.sources.exports import LAYOUTS
from nightledger.sources.tables import SourceTables
from nightledger.storage.tables import TableStore
from nightledger.streaming import bookings, loading, queries, sessions
from nightledger.streaming.jobs import STREAMS
from nightledger.streaming.runner import StreamOptions, get_last_committed_batch_id
from tests import plain_python as plain
from tests.support import (
    create_source_table,
    assert_rows_equal,
    expected_table,
    read_source,
    count_stored_rows,
    write_sources,
)

ONE_FILE_AT_A_TIME = StreamOptions(bytes_per_batch=1, files_per_batch=1)

QUERIES = {
    "facts": queries.stream_calendar_to_fact,
    "health": queries.stream_daily_feed_health,
    "occupancy": queries.stream_live_occupancy,
    "bookings": queries.stream_booking_changes,
    "sessions": queries.stream_edit_sessions,
    "followups": queries.stream_listing_edit_followups,
}


class CrashingStore(TableStore):
    """Table store that raises after committing the second batch, before Spark checkpoints it as complete."""

    def commit(self, snapshots, **marks):
        super().commit(snapshots, **marks)
        if 1 in marks.values():
            raise InterruptedError("made-up crash")


def split_feed_randomly(source_file: str, output_dir, num_files: int) -> str:
    """Split a feed randomly across files, so duplicates can span files and any row can arrive late."""
    table = pq.read_table(source_file)
    shuffled_indices = random.Random(num_files).sample(
        range(table.num_rows), table.num_rows
    )
    output_dir.mkdir()
    for i in range(num_files):
        pq.write_table(
            table.take(shuffled_indices[i::num_files]), output_dir / f"{i}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_out_of_order_arrival_and_crash(
    spark, messy, store, tmp_path, name
):
    table, query = STREAMS[name].table, QUERIES[name]
    feeds = {
        "calendar_feed": split_feed_randomly(
            f"{messy}/calendar_updates.parquet", tmp_path / "calendar", 3
        )
    }
    if "listing_feed" in STREAMS[name].feeds:
        feeds["listing_feed"] = split_feed_randomly(
            f"{messy}/listing_updates.parquet", tmp_path / "listings", 2
        )
    start_stream = partial(
        STREAMS[name].prepare(SourceTables(spark, messy), store),
        pace=ONE_FILE_AT_A_TIME,
        **feeds,
    )

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_stream(store=CrashingStore(spark, store.root)).awaitTermination()
    assert (
        get_last_committed_batch_id(store, table) == 1
        and not store.read(table).isEmpty()
    )
    start_stream(store=store).awaitTermination()

    expected = expected_table(query, messy)
    assert get_last_committed_batch_id(store, table) == 2
    assert_rows_equal(store.read(table).select(*expected.column_names), expected)
    if table == loading.UPDATE_FACTS:
        update_ids_df = (
            store.read(table)
            .select("update_id")
            .union(store.read(loading.QUARANTINE).select("update_id"))
        )
        assert_rows_equal(
            update_ids_df,
            {(row["update_id"],) for row in read_source(messy, "calendar_updates")},
        )


@pytest.mark.query("stream_export_folder")
def test_ingestion_ledger_summarizes_every_archived_calendar_file(result, folder):
    records_by_file = defaultdict(list)
    for record in plain.parse_csv_records(
        read_source(folder, "export_files"), "calendar", LAYOUTS["calendar"].columns
    ):
        records_by_file[record["file_id"]].append(record)
    expected = []
    for file_id, records in records_by_file.items():
        listing_ids = {
            plain.read_integer(record["listing_id"]) for record in records
        } - {None}
        dates = {plain.read_date(record["date"]) for record in records} - {None}
        occupied_count = sum(record["available"] != "t" for record in records)
        date_range = min(dates, default=None), max(dates, default=None)
        expected.append(
            (file_id, len(records), len(listing_ids), occupied_count, *date_range)
        )
    assert_rows_equal(result, expected)


def test_files_are_loaded_exactly_once_across_crash_and_restart(spark, store, tmp_path):
    landing_dir = tmp_path / "inbox"

    def write_calendar_export(listing_id: int) -> None:
        export_dir = landing_dir / f"export [{listing_id}] 100% é"
        export_dir.mkdir(parents=True)
        (export_dir / "calendar.csv").write_text(f"price,listing_id\n$5,{listing_id}\n")

    for listing_id in range(3):
        write_calendar_export(listing_id)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        loading.load_calendar_files(
            CrashingStore(spark, store.root), str(landing_dir), ONE_FILE_AT_A_TIME
        ).awaitTermination()
    write_calendar_export(3)
    assert cli.main(["watch", str(landing_dir), f"--root={store.root}"]) == 0
    assert_rows_equal(
        store.read(loading.CALENDAR_RECORDS).select("listing_id", "price"),
        [(n, 5.0) for n in range(4)],
    )


def test_starting_stream_preserves_session_conf(spark, store, tmp_path):
    original_conf = spark.conf.getAll
    (tmp_path / "feed").mkdir()
    sessions.track_sessions(
        store, str(tmp_path / "feed"), pace=ONE_FILE_AT_A_TIME
    ).awaitTermination()
    assert spark.conf.getAll == original_conf


def test_cli_runs_multiple_streams_on_one_store_and_reuses_surrogate_keys(
    spark, messy, store, tmp_path
):
    feed = split_feed_randomly(
        f"{messy}/calendar_updates.parquet", tmp_path / "feed", 1
    )
    tables = SourceTables(spark, messy)
    dimensions.store_listings(
        store, tables.listings.filter("id = 12"), tables.listings_details
    )
    for job in ("bookings", "facts"):
        assert (
            cli.main(
                [
                    "stream",
                    job,
                    f"--tables={messy}",
                    f"--root={store.root}",
                    f"--calendar-feed={feed}",
                ]
            )
            == 0
        )
    assert_rows_equal(
        store.read(bookings.EVENTS),
        expected_table(queries.stream_booking_changes, messy),
    )
    assert_rows_equal(
        store.read(loading.UPDATE_FACTS).select("listing_id").distinct(), [(1,)]
    )


@pytest.mark.parametrize("name", STREAMS)
def test_small_late_batch_writes_few_rows_and_uses_no_stateful_operators(
    spark, store, tmp_path, name
):
    def ingest_batch(update_ids: range, minutes_apart: int) -> None:
        timestamps = {
            n: datetime(2020, 1, 1)
            + timedelta(minutes=(n - update_ids[0]) * minutes_apart)
            for n in update_ids
        }
        rows = [
            {
                "update_id": n,
                "id": n % 30,
                "listing_id": n % 30,
                "changed_at": ts,
                "received_at": ts,
            }
            | {
                "date": str(date(2020, 3, 1) + timedelta(n % 59 * 2 + n // 3000)),
                "available": "ft"[n % 7 > 3],
            }
            for n, ts in timestamps.items()
        ]
        for feed, feed_dir in feeds.items():
            feed_dir.mkdir(exist_ok=True)
            pq.write_table(
                create_source_table(feed.replace("feed", "updates"), rows),
                feed_dir / f"{update_ids[0]}.parquet",
            )
        stream = start_stream(
            store=store, **{feed: str(feed_dir) for feed, feed_dir in feeds.items()}
        )
        stream.awaitTermination()
        assert not stream.lastProgress.stateOperators

    tables = SourceTables(
        spark,
        write_sources(tmp_path / "static", listings=[{"id": n} for n in range(30)]),
    )
    start_stream = STREAMS[name].prepare(tables, store)
    feeds = {feed: tmp_path / feed for feed in STREAMS[name].feeds}
    ingest_batch(range(2000), minutes_apart=60)
    initial_count = count_stored_rows(store.root)
    ingest_batch(range(3000, 3010), minutes_apart=61)
    assert (
        initial_count > 1500 and 0 < count_stored_rows(store.root) - initial_count <= 60
    )
