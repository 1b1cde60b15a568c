"""Test that incremental jobs are idempotent and leave unaffected data untouched."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from nightledger import cli
from nightledger.errors import LoadError
from nightledger.incremental import change_log, dimensions, facts, nights, queries, star
from nightledger.incremental.jobs import UPDATE_JOBS
from nightledger.model.star import FACT, TABLE_KEYS, StarSchema
from nightledger.plans.loads import rebuild_with_quarantine
from nightledger.quality.audits import build_integrity_report
from nightledger.sinks.warehouse import Warehouse
from nightledger.sources.feeds import deliveries
from nightledger.sources.tables import SourceTables
from tests.support import (
    assert_rows_equal,
    expected_table,
    select,
    count_stored_rows,
    collect_tuples,
)


@pytest.fixture
def tables(spark, messy) -> SourceTables:
    return SourceTables(spark, messy)


def test_batches_contain_each_row_once_in_arrival_order(tables):
    arrival_times = [
        collect_tuples(batch.select("received_at"))
        for batch in deliveries(tables.calendar_updates, 3)
    ]
    assert sum(map(len, arrival_times)) == tables.calendar_updates.count()
    assert max(arrival_times[0]) < min(arrival_times[1]) and max(
        arrival_times[1]
    ) < min(arrival_times[2])


def test_calendar_merge_is_order_independent_and_idempotent(tables, store, messy):
    nights.store_nights(store, tables.calendar)
    first_batch, second_batch = deliveries(tables.calendar_updates, 2)
    for batch in (second_batch, first_batch, second_batch):
        nights.merge_calendar_batch(store, batch)
    assert_rows_equal(
        store.read(nights.NIGHTS).drop("changed_at"),
        expected_table(queries.nights_upsert, messy),
    )
    invalid_rows = select(
        messy,
        "SELECT update_id FROM night_updates WHERE listing_id IS NULL OR date IS NULL",
    )
    assert invalid_rows
    assert_rows_equal(
        store.read(nights.QUARANTINE).select("update_id"),
        [(row["update_id"],) for row in invalid_rows],
    )


def test_refresh_updates_only_affected_month_partitions(tables, store):
    nights.store_nights(store, tables.calendar)
    nights.store_summary(store)
    before = store.snapshots()
    batch = tables.calendar_updates.filter(col("date").isin("2020-01-31", "2022-03-01"))
    affected = ["2020-01-01", "2022-03-01"]
    assert nights.merge_calendar_batch(store, batch) == affected
    merged = store.snapshots()[nights.NIGHTS]
    summary = store.snapshots()[nights.SUMMARY].parts
    assert (
        merged.parts == before[nights.NIGHTS].parts
        and sorted(merged.revisions) == affected
    )
    assert (
        sorted(
            month
            for month in summary
            if summary[month] != before[nights.SUMMARY].parts.get(month)
        )
        == affected
    )
    refreshed_rows = collect_tuples(store.read(nights.SUMMARY))
    nights.merge_calendar_batch(store, batch)
    assert_rows_equal(store.read(nights.SUMMARY), refreshed_rows)


def test_batched_and_replayed_listing_updates_match_full_upsert(tables, store, messy):
    details_df = tables.listings_details
    dimensions.store_listings(store, tables.listings, details_df)
    for batch in [*deliveries(tables.listing_updates, 2), tables.listing_updates]:
        dimensions.merge_listing_updates(store, batch, details_df)
    assert_rows_equal(
        dimensions.listings_with_status(store),
        expected_table(queries.dim_listing_upsert, messy),
    )


def test_append_dates_is_idempotent_and_preserves_existing_files(tables, store):
    dimensions.store_dates(store, tables.calendar)
    original_files = set(store.read(dimensions.DATES).inputFiles())
    assert dimensions.append_dates(store, tables.calendar_updates) == 2
    assert dimensions.append_dates(store, tables.calendar_updates) == 0
    assert original_files < set(store.read(dimensions.DATES).inputFiles())


def test_repair_updates_only_orphans_and_assigns_valid_dimension_keys(tables, store):
    facts.store_facts(store, tables.calendar, tables.listings, tables.listings_details)
    settled_partition = store.snapshots()[facts.FACTS].parts[facts.SETTLED]
    results = []
    for _ in range(2):
        facts.repair_orphans(store, tables.listing_updates, tables.listings_details)
        keys = collect_tuples(
            store.read(dimensions.LISTINGS).select(
                "ListingID_BK", "listing_id_surrogate"
            )
        )
        repaired = collect_tuples(
            store.read(facts.FACTS, [facts.REPAIRED]).select(
                "source_listing_id", "listing_id"
            )
        )
        assert repaired and set(repaired) <= set(keys)
        assert sorted(key for _, key in keys) == list(range(1, len(keys) + 1))
        results.append((len(keys), sorted(repaired)))
    assert results[0] == results[1]
    assert store.snapshots()[facts.FACTS].parts[facts.SETTLED] == settled_partition
    assert store.read(facts.FACTS).count() == tables.calendar.count()


def test_purge_reports_deleted_row_counts_and_is_idempotent(tables, store):
    initial_count = facts.store_calendar(store, tables.calendar)
    report = collect_tuples(facts.purge_delisted(store, tables.listing_updates))
    deleted_count = sum(row[2] for row in report)
    snapshots_after_purge = store.snapshots()
    assert (
        deleted_count
        and store.read(facts.CALENDAR).count() == initial_count - deleted_count
    )
    assert_rows_equal(
        facts.purge_delisted(store, tables.listing_updates),
        [(*row[:2], 0, row[3]) for row in report],
    )
    assert store.snapshots() == snapshots_after_purge


def refreshed_fact(folder: str) -> list[tuple]:
    sql = Path(star.__file__).with_name("refreshed_fact.sql").read_text()
    return [tuple(row.values()) for row in select(folder, sql)]


@pytest.mark.query("warehouse_incremental_refresh")
def test_refreshed_fact_matches_reference_sql_with_one_key_per_date(result, folder):
    assert_rows_equal(result.drop_columns("date_id"), refreshed_fact(folder))
    keys = set(collect_tuples(result.select(["date_id", "full_date"])))
    assert len(keys) == len(dict(keys)) == len({day for _, day in keys})


def test_small_batch_writes_only_changed_rows(tables, store):
    nights.store_nights(store, tables.calendar)
    dimensions.store_listings(store, tables.listings, tables.listings_details)
    initial_count = count_stored_rows(store.root)
    calendar_batch, listing_batch = (
        df.orderBy("update_id").limit(10)
        for df in (tables.calendar_updates, tables.listing_updates)
    )
    nights.merge_calendar_batch(store, calendar_batch)
    dimensions.merge_listing_updates(store, listing_batch, tables.listings_details)
    assert (
        initial_count > 1000 and 0 < count_stored_rows(store.root) - initial_count <= 30
    )


def test_repeated_batch_repeated_quarantine_replay_and_failed_batch_are_noops(
    tables, warehouse, monkeypatch
):
    sources = tables.star_sources()
    store = warehouse.store
    rebuild_with_quarantine(sources, warehouse)
    first_batch, second_batch = zip(
        deliveries(tables.listing_updates, 2), deliveries(tables.calendar_updates, 2)
    )
    star.apply_feeds(store, sources, *first_batch)
    assert (
        not star.replay_quarantine(store, sources.listings, queries.DATE_FORMATS)
        .filter("reason IS NULL")
        .isEmpty()
    )
    table_names = [
        *TABLE_KEYS,
        star.REJECTED_CALENDAR,
        star.REJECTED_CHANGES,
        star.REJECTED_EDITS,
    ]
    published = {name: collect_tuples(warehouse.table(name)) for name in table_names}

    star.apply_feeds(store, sources, *first_batch)
    assert (
        star.replay_quarantine(store, sources.listings, queries.DATE_FORMATS)
        .filter("reason IS NULL")
        .isEmpty()
    )
    monkeypatch.setattr(
        star, "_stage_locations", lambda *_: store.snapshots()[star.LOCATIONS]
    )
    with pytest.raises(LoadError, match="dim_location"):
        star.apply_feeds(store, sources, *second_batch)
    for name, rows in published.items():
        assert_rows_equal(warehouse.table(name), rows)


def test_log_compaction_frees_storage_and_is_idempotent(tables, store):
    appended_count = sum(
        change_log.append_batch(store, batch)
        for batch in deliveries(tables.calendar_updates, 2)
    )
    count_before, count_after = change_log.compact_log(store, retention_days=1)
    assert count_before == appended_count > count_after == count_stored_rows(store.root)
    assert change_log.compact_log(store, retention_days=1) == (count_after, count_after)


def test_cli_update_jobs_can_share_one_store(spark, messy, store):
    for job in (job for job in UPDATE_JOBS if job != "warehouse"):
        assert (
            cli.main(["update", job, f"--tables={messy}", f"--root={store.root}"]) == 0
        )
    orphaned_and_repaired_df = store.read(facts.FACTS, [facts.ORPHANS, facts.REPAIRED])
    actual_by_query = {
        queries.nights_upsert: store.read(nights.NIGHTS),
        queries.monthly_summary_refresh: store.read(nights.SUMMARY),
        queries.dim_listing_upsert: dimensions.listings_with_status(store),
        queries.dim_date_append: store.read(dimensions.DATES),
        queries.fact_late_listing_repair: orphaned_and_repaired_df,
    }
    for query, actual_df in actual_by_query.items():
        expected = expected_table(query, messy)
        columns = [name for name in expected.column_names if name in actual_df.columns]
        assert_rows_equal(actual_df.select(*columns), expected.select(columns))


def test_all_jobs_keep_rebuilt_warehouse_and_catalog_consistent(spark, messy, tmp_path):
    warehouse = Warehouse(spark, "maintained", str(tmp_path / "host's data"))
    target_args = "--database=maintained", f"--root={warehouse.store.root}"
    assert cli.main(["rebuild", f"--tables={messy}", *target_args]) == 0
    original_keys = set(
        collect_tuples(dimensions.get_key_mapping(warehouse.table(dimensions.LISTINGS)))
    )
    for command in [
        *(["update", job] for job in UPDATE_JOBS),
        ["release", "--date-format=dd/MM/yyyy"],
    ]:
        assert cli.main([*command, f"--tables={messy}", *target_args]) == 0
    assert original_keys < set(
        collect_tuples(dimensions.get_key_mapping(warehouse.table(dimensions.LISTINGS)))
    )
    assert_rows_equal(
        build_integrity_report(StarSchema.read(warehouse.table)).filter(
            "violations > 0"
        ),
        [],
    )

    attached = Warehouse(spark, "attached_later", warehouse.store.root)
    attached.attach()
    for name in warehouse.store.snapshots():
        stored_rows = collect_tuples(warehouse.store.read(name))
        assert_rows_equal(warehouse.table(name), stored_rows)
        assert_rows_equal(attached.table(name), stored_rows)

    fact_rows = collect_tuples(warehouse.table(FACT))
    warehouse.store.compact(FACT)
    assert spark.catalog.getTable(f"maintained.{FACT}").tableType == "EXTERNAL"
    assert_rows_equal(warehouse.table(FACT), fact_rows)
    assert cli.main(["rebuild", f"--tables={messy}", *target_args]) == 0
    assert not spark.catalog.tableExists(f"maintained.{star.LISTING_STATES}")


@pytest.mark.parametrize("share, rewritten", [(star.REWRITE_SHARE, True), (2, False)])
def test_fact_is_rewritten_above_change_threshold_with_same_result(
    tables, warehouse, messy, monkeypatch, share, rewritten
):
    monkeypatch.setattr(star, "REWRITE_SHARE", share)
    rebuild_with_quarantine(tables.star_sources(), warehouse)
    star.apply_feeds(
        warehouse.store,
        tables.star_sources(),
        tables.listing_updates,
        tables.calendar_updates,
    )
    assert bool(warehouse.store.snapshots()[FACT].revisions) != rewritten
    columns = [
        *warehouse.table(FACT).drop("date_id").columns,
        "ListingID_BK",
        "listing_name",
        "full_date",
    ]
    assert_rows_equal(
        StarSchema.read(warehouse.table).flat_view().select(*columns),
        refreshed_fact(messy),
    )
