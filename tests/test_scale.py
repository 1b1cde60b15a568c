"""Tests for physical plan properties that only matter at data volumes too large to test directly."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import count, spark_partition_id, year

from nightledger.catalogue import get_all_queries
from nightledger.model import calendar
from nightledger.model.star import build_star
from nightledger.operators import joins, sizing
from nightledger.reports import queries
from nightledger.sources.tables import SourceTables
from nightledger.storage.scratch import materialize
from tests.support import (
    NO_BROADCAST_CONF,
    get_final_plan,
    rows_moved,
    settings,
    collect_tuples,
    write_sources,
)


def extract_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"- Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.rolling_listing_occupancy,
        queries.occupied_runs,
        queries.annual_night_limit,
    ],
)
def test_per_listing_windows_shuffle_calendar_once(spark, messy, query):
    plan = get_final_plan(query(spark, messy))
    assert extract_shuffle_keys(plan).count("listing_id") == 1
    assert "Python" not in plan and "SinglePartition" not in plan


def test_skewed_listing_is_preaggregated_before_shuffle_by_listing(
    spark, messy, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 200)
    plan = get_final_plan(calendar.nights(SourceTables(spark, messy).calendar))
    assert "partial_min_by" in plan and "listing_id, date" in extract_shuffle_keys(plan)


def test_reports_prune_unused_columns(spark, messy):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(queries.weekly_occupancy(spark, messy))
    columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan)))
    )
    assert columns == {"row_no", "listing_id", "date", "available", "id", "city"}


def test_fact_build_shuffles_calendar_at_most_once(spark, messy, monkeypatch):
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 1)
    sources = SourceTables(spark, messy).star_sources()
    assert not extract_shuffle_keys(
        get_final_plan(build_star(sources).fact_daily_revenue)
    )
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(build_star(sources).fact_daily_revenue)
    assert len(re.findall("SortMergeJoin|ShuffledHashJoin", plan)) == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "name, read, written, shuffled",
    [
        ("fact_daily_revenue", 3, 1, 1),
        ("star_schema", 2, 0, 1),
        ("warehouse_rebuild_with_quarantine", 5, 1, 1),
        ("check_fact_coordinates", 4, 1, 1),
        ("quarantine_summary", 1, 0, 0),
    ],
)
def test_calendar_scan_write_and_shuffle_counts_without_broadcasts(
    spark, tmp_path, monkeypatch, name, read, written, shuffled
):
    """The expected counts include one read of the materialized result."""
    calendar_rows = [
        {"listing_id": n % 20, "date": f"2020-01-{n % 19 + 10}", "price": "$5"}
        for n in range(40_000)
    ]
    listings = [{"id": n, "latitude": 1.0, "longitude": float(n)} for n in range(20)]
    source_dir = write_sources(
        tmp_path,
        calendar=[*calendar_rows, {"listing_id": 77, "price": "?"}],
        listings=listings,
    )
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 1)
    with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as row_metrics:
        get_all_queries()[name](spark, source_dir).write.format("noop").mode(
            "overwrite"
        ).save()
    passes = {
        metric: round(row_count / len(calendar_rows))
        for metric, row_count in row_metrics.items()
    }
    assert passes == {"read": read, "written": written, "shuffled": shuffled}


def test_dates_are_parsed_once_when_filtered(spark, messy):
    df = calendar.with_real_date(SourceTables(spark, messy).calendar).filter(
        year("date") == 2020
    )
    assert get_final_plan(df).count("as date") == 1


def test_long_descriptions_are_shuffled_once(spark, messy):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(
            build_star(SourceTables(spark, messy).star_sources()).dim_listing
        )
    assert extract_shuffle_keys(plan) == ["match", "match"]


def test_flat_view_distributes_duplicate_fact_rows_across_partitions(
    spark, tmp_path, as_if_large
):
    duplicate_rows = [{"listing_id": 1, "date": "2020-01-01"}] * 4000
    source_dir = write_sources(tmp_path, calendar=duplicate_rows, listings=[{"id": 1}])
    star = build_star(SourceTables(spark, source_dir).star_sources())
    star = replace(star, fact_daily_revenue=materialize(star.fact_daily_revenue))
    partition_sizes = [
        size
        for _, size in collect_tuples(
            star.flat_view().groupBy(spark_partition_id()).agg(count("ListingID_BK"))
        )
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1200
