"""Tests that task count scales with input size while per-task size stays bounded."""

import pytest

from nightledger.catalogue import get_all_queries
from nightledger.operators import sizing
from tests.support import (
    assert_rows_equal,
    expected_table,
    get_peak_execution_memory,
    get_max_shuffle_read_records,
    settings,
    stages_run,
    write_sources,
)

QUERIES = [
    "daily_price_imputation",
    "price_recommendation",
    "fact_late_listing_repair",
    "blocked_night_detection",
    "monthly_summary_refresh",
    "weekly_occupancy",
]
REPORTS_WITH_LISTINGS = [
    "weekly_occupancy",
    "season_price_pivot",
    "revenue_year_over_year",
    "top_listings_by_neighbourhood",
    "host_concentration",
    "listing_performance",
    "free_week_supply",
]


@pytest.mark.parametrize("name", QUERIES)
def test_shuffle_read_per_task_is_under_half_of_calendar_rows(
    spark, tmp_path, monkeypatch, name
):
    calendar_rows = [
        {
            "listing_id": n,
            "date": f"2020-01-{day}",
            "available": "tff"[(n + day // 3) % 3],
            "price": f"${50 + day}",
        }
        for n in range(150)
        for day in range(10, 30)
    ]
    listings = [
        {"id": n, "latitude": 1.0, "longitude": 2.0, "price": 60.0} for n in range(145)
    ]
    outcomes = [
        row | {"outcome": "booked" if n % 4 else "blocked"}
        for n, row in enumerate(calendar_rows + calendar_rows[1:99])
    ]
    source_dir = write_sources(
        tmp_path, calendar=calendar_rows, listings=listings, night_outcomes=outcomes
    )
    expected = get_all_queries()[name](spark, source_dir).toArrow()

    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 1)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 150)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), stages_run(
        spark
    ) as stages:
        actual = get_all_queries()[name](spark, source_dir).toArrow()
    assert (
        len(actual)
        and get_max_shuffle_read_records(spark, stages) < len(calendar_rows) / 2
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("name", REPORTS_WITH_LISTINGS)
def test_no_task_holds_more_than_three_buffers_when_listings_are_shuffled(
    spark, messy, monkeypatch, name
):
    """On small inputs, each sort or aggregation uses one memory page, so peak task memory gives the buffer count."""
    with stages_run(spark) as baseline_stages:
        spark.range(10).sortWithinPartitions("id", ascending=False).collect()

    query = get_all_queries()[name]
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 150)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), stages_run(
        spark
    ) as stages:
        assert_rows_equal(query(spark, messy).toArrow(), expected_table(query, messy))
    assert (
        round(
            get_peak_execution_memory(spark, stages)
            / get_peak_execution_memory(spark, baseline_stages)
        )
        <= 3
    )
