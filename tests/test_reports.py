"""Edge-case tests for the reports, using synthetic rows and hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from nightledger.incremental import queries as incremental
from nightledger.reports import queries
from nightledger.streaming.queries import stream_edit_sessions
from tests.support import assert_rows_equal, write_sources

TICK = timedelta(microseconds=1)
NOON = datetime(2020, 5, 1, 12)


def nights(
    listing_id: int, start_date: str, flags: str, price: str | None = "$10"
) -> list[dict]:
    """Build calendar rows for consecutive dates: ``t`` is available, ``f`` is occupied and a space skips the date."""
    days = (
        (date.fromisoformat(start_date) + timedelta(offset), flag)
        for offset, flag in enumerate(flags)
        if flag != " "
    )
    return [
        {"listing_id": listing_id, "date": str(day), "available": flag, "price": price}
        for day, flag in days
    ]


def feed(*changes: tuple[datetime, dict]) -> list[dict]:
    return [
        {**row, "update_id": n, "changed_at": ts, "received_at": ts}
        for n, (ts, row) in enumerate(changes)
    ]


def make_availability_update(day: str, available: str) -> dict:
    return {"listing_id": 1, "date": day, "available": available}


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner. Source tables default to seven listings in one neighbourhood, each priced at 100."""
    listings = [
        {
            "id": n,
            "room_type": "Home",
            "latitude": 1.0,
            "longitude": 2.0,
            "price": 100.0,
        }
        for n in range(1, 8)
    ]
    default_tables = {
        "listings": listings,
        "listings_details": [
            {"id": n, "city": " ÜLM", "neighbourhood_cleansed": "Hill"}
            for n in range(1, 8)
        ],
        "neighbourhoods": [{"neighbourhood": "hill ", "neighbourhood_group": "Centre"}],
    }
    return lambda query, **tables: query(
        spark, write_sources(tmp_path, **default_tables | tables)
    )


def test_annual_limit_is_exceeded_on_61st_night_of_calendar_year(run):
    calendar = nights(1, "2020-01-01", "f" * 60) * 2 + nights(
        2, "2020-01-01", "f" * 60 + "tff"
    )
    calendar += nights(3, "2020-11-15", "f" * 90)
    assert_rows_equal(
        run(queries.annual_night_limit, calendar=calendar),
        [(2, 2020, None, "Home", 62, date(2020, 3, 2))],
    )


def test_iso_week_53_spans_new_year_and_previous_rate_is_null_after_gap(run):
    calendar = nights(1, "2020-12-31", "ffft" + "t" + " " * 13 + "f")
    expected = [
        ("ülm", date(2020, 12, 28), 2020, 53, 4, 1, 0.75, None),
        ("ülm", date(2021, 1, 4), 2021, 1, 1, 1, 0.0, 0.75),
        ("ülm", date(2021, 1, 18), 2021, 3, 1, 1, 1.0, None),
    ]
    assert_rows_equal(run(queries.weekly_occupancy, calendar=calendar), expected)


def test_booking_pace_excludes_change_exactly_at_cutoff(run):
    at_cutoff = datetime(2020, 6, 8)
    before_cutoff = datetime(2020, 6, 9) - TICK
    updates = feed(
        (at_cutoff, make_availability_update("2020-06-15", "f")),
        (before_cutoff, make_availability_update("2020-06-16", "f")),
    )
    booked_by_lead_days = {90: 0, 60: 0, 30: 0, 14: 0, 7: 1, 0: 2}
    expected = [
        (date(2020, 6, 1), days, 2, count, count)
        for days, count in booked_by_lead_days.items()
    ]
    assert_rows_equal(run(queries.booking_pace, calendar_updates=updates), expected)


def test_revenue_ties_are_broken_by_lowest_id_after_rounding_to_cents(run):
    prices = {7: "$50", 6: "20.004", 5: "20", 4: "20.001", 3: "20", 2: None, 1: "19.99"}
    calendar = [
        row
        for listing_id, price in prices.items()
        for row in nights(listing_id, "2020-01-01", "f", price)
    ]
    expected = [(1, 2, 100.0), (2, 7, 50.0), (3, 3, 20.0), (4, 4, 20.0), (5, 5, 20.0)]
    actual_df = run(queries.top_listings_by_neighbourhood, calendar=calendar)
    assert_rows_equal(
        actual_df, [("ülm", "hill", 2020, *ranked_row) for ranked_row in expected]
    )


def test_occupied_run_ends_at_available_or_missing_date(run):
    calendar = nights(1, "2020-02-28", "fff f") + nights(
        1, "2020-03-04", "ttf", price=None
    )
    expected = [
        (1, date(2020, 2, 28), date(2020, 3, 1), 3, 30.0, None),
        (1, date(2020, 3, 3), date(2020, 3, 3), 1, 10.0, 1),
        (1, date(2020, 3, 6), date(2020, 3, 6), 1, 100.0, 2),
    ]
    assert_rows_equal(run(queries.occupied_runs, calendar=calendar), expected)


def test_revenue_falls_back_to_default_price_and_only_fact_counts_duplicates(run):
    calendar = nights(1, "2020-01-01", "ft") * 2 + nights(
        1, "2020-01-03", "f", price="12d"
    )
    assert_rows_equal(
        run(queries.revenue_by_borough_month, calendar=calendar),
        [("Centre", 2020, 1, 5, 3, 0.6, 120.0)],
    )
    inactive_rows = [
        (listing_id, 0, 0, 0.0, None, None, None) for listing_id in range(2, 8)
    ]
    assert_rows_equal(
        run(queries.listing_performance, calendar=calendar),
        [(1, 3, 2, 110.0, 55.0, 2 / 3, 110 / 3), *inactive_rows],
    )


def test_year_over_year_compares_only_consecutive_years(run):
    months = {
        "2018-03": "f",
        "2019-01": "t",
        "2019-02": "ff",
        "2020-01": "f",
        "2020-02": "fff",
        "2020-03": "f",
    }
    calendar = [
        row
        for month, flags in months.items()
        for row in nights(1, f"{month}-01", flags)
    ]
    actual_df = (
        run(queries.revenue_year_over_year, calendar=calendar)
        .filter("year = 2020")
        .drop("city", "year")
    )
    assert_rows_equal(
        actual_df,
        [
            (1, 10.0, 10.0, 0.0, None),
            (2, 30.0, 40.0, 20.0, 1.5),
            (3, 10.0, 50.0, None, None),
        ],
    )


def test_percentiles_interpolate_and_prices_are_compared_with_default(run):
    prices = {1: "-100", 2: "50", 3: "100", 4: "$300"}
    calendar = [
        row
        for listing_id, price in prices.items()
        for row in nights(listing_id, "2020-04-05", "t", price)
    ]
    assert_rows_equal(
        run(queries.price_percentiles, calendar=calendar),
        [("Home", 2020, 2, 4, 12.5, 75.0, 150.0, 270.0)],
    )
    assert_rows_equal(
        run(queries.price_against_default, calendar=calendar),
        [("Home", 7, 1, 1, 1, 1.5)],
    )


def test_free_week_requires_seven_consecutive_priced_days(run):
    calendar = (
        nights(2, "2020-01-01", "t" * 8)
        + nights(1, "2020-01-02", "t" * 7)
        + nights(3, "2020-01-01", "ttt tttt")
    )
    calendar += nights(4, "2020-01-01", "t" * 7, price="0")
    expected = [
        ("ülm", date(2020, 1, 1), 1, 70.0, 70.0, 2),
        ("ülm", date(2020, 1, 2), 2, 70.0, 70.0, 1),
    ]
    assert_rows_equal(run(queries.free_week_supply, calendar=calendar), expected)


def test_cancellation_rates_use_calendar_as_initial_state(run):
    changes = [
        ("2020-05-07", "t"),
        ("2020-05-08", "f"),
        ("2020-05-09", "f"),
        ("2020-05-09", "t"),
        ("2020-05-11", "f"),
    ]
    updates = feed(*((NOON, make_availability_update(*change)) for change in changes))
    actual_df = run(
        queries.cancellation_rates,
        calendar=nights(1, "2020-05-07", "fft"),
        calendar_updates=updates,
    )
    assert_rows_equal(actual_df, [("ülm", date(2020, 5, 1), 2, 2, 2, 1, 0.5, 9.0)])


def test_history_skips_superseded_and_noop_edits_and_diff_lists_changed_columns(run):
    listing = {"id": 1, "name": "Loft", "price": 80.0}
    next_day = NOON + timedelta(days=1)
    edits = [
        (NOON, {**listing, "price": 1.0}),
        (NOON, {**listing, "price": 90.0}),
        (NOON + TICK, {**listing, "price": 90.0}),
    ]
    edits += [
        (next_day, {**listing, "name": "loft", "host_id": 4}),
        (NOON, {"id": 2, "delisted": True}),
        (NOON, {"id": 3}),
    ]
    tables = {"listings": [listing, {"id": 2}], "listing_updates": feed(*edits)}
    history_df = run(incremental.dim_listing_history, **tables).filter("listing_id = 1")
    expected_versions = [
        (1, 80.0, None, NOON, False),
        (2, 90.0, NOON, next_day, False),
        (3, 80.0, next_day, None, True),
    ]
    assert_rows_equal(
        history_df.select("version", "price", "valid_from", "valid_to", "is_current"),
        expected_versions,
    )
    expected_diff = [
        (1, "changed", "host_id,name", 80.0, 80.0),
        (2, "removed", *[None] * 3),
        (3, "added", *[None] * 3),
    ]
    assert_rows_equal(run(incremental.listing_snapshot_diff, **tables), expected_diff)


def test_gap_of_exactly_30_minutes_continues_session(run):
    gap = timedelta(minutes=30)
    last_ts = NOON + 2 * gap + TICK
    updates = feed(
        (NOON, make_availability_update("any", "t")),
        (NOON + gap, make_availability_update("any", "T")),
        (last_ts, make_availability_update("any", "t")),
    )
    expected = [(1, NOON, NOON + gap, 2, 1), (1, last_ts, last_ts, 1, 0)]
    assert_rows_equal(run(stream_edit_sessions, calendar_updates=updates), expected)
