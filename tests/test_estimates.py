import bisect
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from nightledger.reports import estimates, price_index
from nightledger.sources.tables import SourceTables
from tests.plain_python import read_date
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    read_source,
    rows_moved,
    select,
    create_source_df,
    collect_tuples,
)

CALENDAR_WITH_CITY_SQL = """(
    SELECT c.*, d.city_name AS city, date_trunc('month', c.date)::DATE AS month
    FROM calendar_rows c LEFT JOIN first_details d ON d.id = c.listing_id WHERE c.date IS NOT NULL)"""


@pytest.mark.query("approx_occupied_listings")
def test_distinct_listing_estimates_are_within_five_percent_at_every_level(
    result, folder
):
    expected = select(
        folder,
        f"""SELECT ['city_month', 'city', 'month', 'all'][grouping(city, month) + 1] AS level, city, month,
                count(*) AS occupied_rows, count(DISTINCT listing_id) AS listings
            FROM {CALENDAR_WITH_CITY_SQL} WHERE occupied_flag = 1 AND listing_id IS NOT NULL
            GROUP BY CUBE (city, month) HAVING count(*) > 0""",
    )
    rows = collect_tuples(result)
    actual = {row[:4]: row[4] for row in rows}
    assert len(rows) == len(expected)
    for *group, listing_count in (row.values() for row in expected):
        assert actual[tuple(group)] == pytest.approx(listing_count, rel=0.05, abs=2)


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    rows = [
        {"listing_id": listing_id, "date": "2020-01-01"} for listing_id in range(2500)
    ]

    def estimate(calendar_rows):
        calendar_df = create_source_df(spark, "calendar", calendar_rows)
        details_df = create_source_df(spark, "listings_details")
        return estimates.combine_sketches(
            estimates.occupancy_sketches(calendar_df, details_df)
        ).drop("occupied_rows")

    assert_rows_equal(estimate(rows[::-1] * 2), estimate(rows))


@pytest.mark.query("approx_price_quantiles")
def test_approx_quantiles_are_observed_prices_within_rank_tolerance(result, folder):
    expected = select(
        folder,
        f"""SELECT city, month, list(daily_price ORDER BY daily_price) AS prices
            FROM {CALENDAR_WITH_CITY_SQL} WHERE daily_price IS NOT NULL GROUP BY city, month""",
    )
    actual = {row[:2]: row[2:] for row in collect_tuples(result)}
    assert len(actual) == len(expected)
    for city, month, prices in (row.values() for row in expected):
        count, *quantiles = actual[city, month]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, value in zip(estimates.QUANTILES.values(), quantiles):
            ranks = range(
                bisect.bisect_left(prices, value) + 1,
                bisect.bisect_right(prices, value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


@pytest.mark.query("calendar_audit_sample")
def test_audit_sample_is_representative_of_each_month(result, folder):
    source_by_month = defaultdict(dict)
    for row in read_source(folder, "calendar"):
        day = read_date(row["date"])
        source_by_month[day and day.replace(day=1)][row["row_no"]] = row
    sample_by_month = defaultdict(list)
    for row in collect_dicts(result):
        sample_by_month[row.pop("month")].append(row)

    def availability_rate(rows) -> float:
        return sum(row["available"] == "t" for row in rows) / len(rows)

    assert sample_by_month.keys() == source_by_month.keys()
    for month, rows in sample_by_month.items():
        assert (
            len({row["row_no"] for row in rows})
            == len(rows)
            == min(200, len(source_by_month[month]))
        )
        assert {row.pop("weight") for row in rows} == {
            len(source_by_month[month]) / len(rows)
        }
        assert all(row == source_by_month[month][row["row_no"]] for row in rows)
        assert availability_rate(rows) == pytest.approx(
            availability_rate(source_by_month[month].values()), abs=0.18
        )


def test_audit_sample_is_independent_of_row_order(spark, messy):
    calendar_df = SourceTables(spark, messy).calendar
    assert_rows_equal(
        estimates.sample_for_audit(calendar_df.repartition(7, "price"), 10),
        estimates.sample_for_audit(calendar_df, 10),
    )


def solve_index(listing_months: list[dict]) -> dict[date, float]:
    """Compute the price index by solving the full normal equations, with one unknown per listing and per month."""
    keys = {row[name] for row in listing_months for name in ("listing_id", "month")}
    unknowns = {key: position for position, key in enumerate(keys)}
    matrix = np.diag([float(isinstance(key, date)) for key in unknowns])
    rhs = np.zeros(len(unknowns))
    for row in listing_months:
        indices = [unknowns[row["listing_id"]], unknowns[row["month"]]]
        matrix[np.ix_(indices, indices)] += row["nights"]
        rhs[indices] += row["logs"]
    solution = np.linalg.solve(matrix, rhs)
    return {
        key: float(100 * np.exp(solution[position]))
        for key, position in unknowns.items()
        if isinstance(key, date)
    }


@pytest.mark.query("mix_adjusted_price_index")
def test_price_index_matches_least_squares_solution(result, folder):
    listing_months = select(
        folder,
        """SELECT listing_id, date_trunc('month', date)::DATE AS month, count(*) AS nights, sum(ln(daily_price)) AS logs
           FROM first_nights WHERE daily_price > 0 GROUP BY 1, 2""",
    )
    expected = []
    for month, index in solve_index(listing_months).items():
        nights = [row["nights"] for row in listing_months if row["month"] == month]
        expected.append((month, sum(nights), len(nights), index))
    assert_rows_equal(result, expected)


def test_price_index_ignores_listing_price_scale_and_raises_on_non_convergence(
    spark, monkeypatch
):
    rng = random.Random(4)
    nights = [
        (rng.randrange(6), f"2020-0{rng.randint(1, 4)}-{day}", rng.randint(50, 90))
        for day in range(10, 29)
    ]

    def create_calendar(first_listing_multiplier: int):
        rows = [
            {
                "listing_id": listing_id,
                "date": day,
                "price": str(price * (1 if listing_id else first_listing_multiplier)),
            }
            for listing_id, day, price in nights
        ]
        return create_source_df(spark, "calendar", rows)

    baseline = collect_tuples(price_index.mix_adjusted_index(create_calendar(1)))
    assert_rows_equal(price_index.mix_adjusted_index(create_calendar(1000)), baseline)
    monkeypatch.setattr(price_index, "_STEPS_PER_MONTH", 0)
    with pytest.raises(ArithmeticError):
        price_index.mix_adjusted_index(create_calendar(1))


@pytest.mark.parametrize("candidates", [0.1, estimates.CANDIDATES_PER_DRAW])
def test_audit_sample_selects_lowest_hashes_and_shuffles_few_rows(
    spark, monkeypatch, candidates
):
    monkeypatch.setattr(estimates, "CANDIDATES_PER_DRAW", candidates)
    columns = (
        "id AS row_no",
        "id AS listing_id",
        "'2020-01-01' AS date",
        "'t' AS available",
        "'$5' AS price",
    )
    calendar_df = spark.range(40_000, numPartitions=40).selectExpr(*columns)
    with rows_moved(spark) as row_counts:
        sampled_rows = collect_tuples(
            estimates.sample_for_audit(calendar_df, 20).select("row_no")
        )
    lowest_hash_rows = sorted(
        collect_tuples(calendar_df.selectExpr("xxhash64(row_no, 0)", "row_no"))
    )[:20]
    assert sorted(sampled_rows) == sorted((row_no,) for _, row_no in lowest_hash_rows)
    assert row_counts["shuffled"] < 400
