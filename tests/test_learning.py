"""Test the models on holdout rows of the sample dataset and on synthetic data with known ground truth."""

import itertools
import math
import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from nightledger.catalogue import get_area_queries
from nightledger.learning import (
    forecast,
    occupancy,
    prices,
    pricing,
    property_types,
    queries,
    segments,
)
from nightledger.learning.additive import _hash_features, fit_additive
from nightledger.learning.features import is_held_out
from nightledger.sources.tables import SourceTables
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    collect_dicts,
    get_final_plan,
    frame,
    sample_scenario_only,
    read_source,
    select,
    settings,
    collect_tuples,
    write_sources,
)

HOLDOUT_CONDITION = "id % 5 = 0"
CURRENT_NIGHTS_SQL = (
    "SELECT listing_id, date FROM current_nights JOIN homes USING (listing_id)"
)


def mean_absolute_log_error(rows: list[dict], label_col: str, predict) -> float:
    return statistics.fmean(
        abs(math.log(predict(row) / row[label_col])) for row in rows
    )


def filter_priced_rows(rows: list[dict], column: str, held_out: bool) -> list[dict]:
    return [
        row for row in rows if row["held_out"] == held_out and (row[column] or 0) > 0
    ]


def keys(folder: str, statement: str) -> list[tuple]:
    return [tuple(row.values()) for row in select(folder, statement)]


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=pytest.mark.query(name))
        for name in get_area_queries("learning")
    ],
)
def test_model_returns_rows_for_non_empty_input_and_no_nan(result, scenario, name):
    assert (result.num_rows == 0) == (scenario == "empty")
    assert all(value == value for row in collect_tuples(result) for value in row)


def test_additive_model_recovers_regularized_effects(spark):
    rows = [
        (kind, x, effect + 2 * x)
        for kind, effect in [("a b", 1.0), (None, -1.0)]
        for x in (-1.0, 1.0)
    ] * 5
    train_df = frame(spark, "kind string, x double, y double", rows)
    model = fit_additive(train_df, col("y"), ["kind"], ["x"], caution=10)
    test_df = frame(
        spark, "kind string, x double", [("a b", 0.0), (None, None), ("unseen", 3.0)]
    )
    assert [
        value for *_, value in collect_tuples(model.with_estimate(test_df))
    ] == pytest.approx([0.5, -0.5, 4.0])


def test_default_price_model_handles_high_cardinality_districts(spark, tmp_path):
    rng, ids = random.Random(1), range(6000 * 25)
    district_prices = [rng.lognormvariate(4.5, 0.5) for _ in range(6000)]
    listings = [
        {"id": n, "price": district_prices[n // 25] * rng.lognormvariate(0, 0.1)}
        for n in ids
    ]
    details = [
        {"id": n, "city": "Portville", "neighbourhood_cleansed": f"district {n // 25}"}
        for n in ids
    ]
    folder = write_sources(tmp_path, listings=listings, listings_details=details)
    rows = collect_dicts(queries.default_price_model(spark, folder))
    median = statistics.median(row["price"] for row in rows)
    holdout_rows = filter_priced_rows(rows, "price", held_out=True)
    baseline_error = mean_absolute_log_error(holdout_rows, "price", lambda row: median)
    assert (
        mean_absolute_log_error(
            holdout_rows, "price", lambda row: row["predicted_price"]
        )
        <= 0.45 * baseline_error
    )


def test_property_type_imputation_handles_many_classes_and_large_vocabulary(
    spark, tmp_path
):
    # Each synthetic word maps to one property type and is the only text in its five listings.
    words = [
        "".join(letters)
        for letters in itertools.product("abcdefghijklmnopqrst", repeat=3)
    ][:6500]
    details = [
        {"id": n, "property_type": f"type {n // 5 % 260}", "name": words[n // 5]}
        for n in range(5 * len(words))
    ]
    rows = collect_dicts(
        queries.property_type_imputation(
            spark, write_sources(tmp_path, listings_details=details)
        )
    )
    assert len(rows) == len(details) and all(
        row["predicted_type"] == row["property_type"] for row in rows
    )


@pytest.mark.query("default_price_model")
@sample_scenario_only
def test_default_prices_beat_median_baseline(result):
    rows = collect_dicts(result)
    median = statistics.median(
        row["price"] for row in filter_priced_rows(rows, "price", held_out=False)
    )
    holdout_rows = filter_priced_rows(rows, "price", held_out=True)
    baseline_error = mean_absolute_log_error(holdout_rows, "price", lambda row: median)
    assert (
        mean_absolute_log_error(
            holdout_rows, "price", lambda row: row["predicted_price"]
        )
        <= 0.8 * baseline_error
    )


def test_default_prices_are_valid_and_ignore_holdout_labels(spark, messy):
    tables = SourceTables(spark, messy)
    held_out = is_held_out("listing_id", 5)
    perturbed_df = tables.listings.withColumn(
        "price", expr(f"if({HOLDOUT_CONDITION}, 12345.0D, price)")
    )
    result_df = prices.predict_default_prices(
        tables.listings, tables.listings_details, held_out
    )
    perturbed_result_df = prices.predict_default_prices(
        perturbed_df, tables.listings_details, held_out
    )
    assert_rows_equal(
        result_df.select("listing_id", "price"),
        keys(messy, "SELECT listing_id, price FROM homes"),
    )
    assert all(
        0 < row["predicted_price"] < math.inf for row in collect_dicts(result_df)
    )
    assert_rows_equal(result_df.drop("price"), perturbed_result_df.drop("price"))


@pytest.mark.query("daily_price_imputation")
@sample_scenario_only
def test_daily_prices_beat_default_price_baseline(result, folder):
    default_prices = dict(keys(folder, "SELECT listing_id, price FROM homes"))
    holdout_rows = filter_priced_rows(
        collect_dicts(result), "daily_price", held_out=True
    )
    baseline_error = mean_absolute_log_error(
        holdout_rows, "daily_price", lambda row: default_prices[row["listing_id"]]
    )
    assert (
        mean_absolute_log_error(
            holdout_rows, "daily_price", lambda row: row["estimated_price"]
        )
        < 0.6 * baseline_error
    )


def test_daily_prices_are_valid_and_ignore_holdout_labels(spark, messy):
    tables = SourceTables(spark, messy)
    held_out = is_held_out("row_no", 10)
    perturbed_df = tables.calendar.withColumn(
        "price", when(held_out, "$77").otherwise(col("price"))
    )
    result_df = prices.estimate_daily_prices(tables.calendar, tables.listings, held_out)
    perturbed_result_df = prices.estimate_daily_prices(
        perturbed_df, tables.listings, held_out
    )
    expected = keys(
        messy,
        "SELECT listing_id, date, daily_price, row_no % 10 = 0 FROM home_nights WHERE price > 0",
    )
    assert_rows_equal(result_df.drop("estimated_price"), expected)
    assert all(
        0 < row["estimated_price"] < math.inf for row in collect_dicts(result_df)
    )
    assert_rows_equal(
        result_df.drop("daily_price"), perturbed_result_df.drop("daily_price")
    )


@pytest.mark.query("night_occupancy_model")
@sample_scenario_only
def test_occupancy_probabilities_beat_base_rate(result):
    rows = collect_dicts(result)
    base_rate = statistics.fmean(
        row["occupied_flag"] for row in rows if not row["held_out"]
    )
    labels, probabilities = np.array(
        [(row["occupied_flag"], row["probability"]) for row in rows if row["held_out"]]
    ).T
    assert np.mean((labels - probabilities) ** 2) < np.mean((labels - base_rate) ** 2)


def test_occupancy_probabilities_ignore_holdout_labels_and_calendar_prices(
    spark, messy
):
    tables = SourceTables(spark, messy)
    held_out = is_held_out("listing_id", 5)
    masked_available = when(held_out, "t").otherwise(col("available"))
    perturbed_df = tables.calendar.withColumns(
        {"available": masked_available, "price": lit("1")}
    )
    result_df = occupancy.predict_night_occupancy(
        tables.calendar, tables.listings, tables.listings_details, held_out
    )
    perturbed_result_df = occupancy.predict_night_occupancy(
        perturbed_df, tables.listings, tables.listings_details, held_out
    )
    expected = keys(
        messy,
        "SELECT listing_id, date, occupied_flag, listing_id % 5 = 0 FROM home_nights",
    )
    assert_rows_equal(result_df.drop("probability"), expected)
    assert all(0 < row["probability"] < 1 for row in collect_dicts(result_df))
    assert_rows_equal(
        result_df.drop("occupied_flag"), perturbed_result_df.drop("occupied_flag")
    )


def test_forecast_beats_city_mean_baseline(spark, sample, caplog):
    with caplog.at_level("INFO", "nightledger"):
        rows = [
            row
            for row in collect_dicts(queries.city_occupancy_forecast(spark, sample))
            if row["nights"]
        ]
    holdout_start = min(row["date"] for row in rows)
    city_means = dict(
        keys(
            sample,
            f"""SELECT city_name, avg(occupied_flag) FROM first_nights JOIN first_details ON id = listing_id
                WHERE date < '{holdout_start}' GROUP BY 1""",
        )
    )
    weights = [row["nights"] for row in rows]
    error = np.average(
        [abs(row["forecast_rate"] - row["actual_rate"]) for row in rows],
        weights=weights,
    )
    baseline_error = np.average(
        [abs(city_means[row["city"]] - row["actual_rate"]) for row in rows],
        weights=weights,
    )
    assert error < baseline_error
    assert "Mean absolute error" in caplog.text


def test_forecast_covers_holdout_period_without_leakage(spark, messy):
    tables = SourceTables(spark, messy)
    result_df = forecast.backtest(tables.calendar, tables.listings_details)
    expected = keys(
        messy,
        """WITH
               placed AS (SELECT * FROM first_nights JOIN first_details ON id = listing_id WHERE city_name IS NOT NULL),
               days AS (SELECT (SELECT max(date) FROM placed) - back::INT AS date FROM range(28) AS steps(back))
           SELECT city_name, date, count(occupied_flag), avg(occupied_flag)
           FROM (SELECT DISTINCT city_name FROM placed WHERE date < (SELECT min(date) FROM days))
           JOIN days ON true LEFT JOIN placed USING (city_name, date) GROUP BY 1, 2""",
    )
    assert_rows_equal(result_df.drop("forecast_rate"), expected)
    assert all(0 <= row["forecast_rate"] <= 1 for row in collect_dicts(result_df))
    held_out = col("date") >= str(min(day for _, day, *_ in expected))
    perturbed_df = tables.calendar.withColumn(
        "available", when(held_out, "t").otherwise(col("available"))
    )
    assert_rows_equal(
        result_df.drop("actual_rate"),
        forecast.backtest(perturbed_df, tables.listings_details).drop("actual_rate"),
    )


@pytest.mark.query("property_type_imputation")
@sample_scenario_only
def test_property_types_beat_majority_class_baseline(result):
    rows = [row for row in collect_dicts(result) if row["property_type"]]
    majority_class = statistics.mode(
        row["property_type"] for row in rows if not row["held_out"]
    )
    holdout_rows = [row for row in rows if row["held_out"]]
    correct_count = sum(
        row["predicted_type"] == row["property_type"] for row in holdout_rows
    )
    assert correct_count > sum(
        row["property_type"] == majority_class for row in holdout_rows
    )


def test_property_types_use_full_text_and_ignore_case_and_holdout_labels(
    spark, tmp_path
):
    # Synthetic descriptions in which only the last word is predictive.
    keywords = {"Boat": "deck", "Cabin": "große", "Flat": "lift"}
    labels = dict(enumerate([*keywords, "Flat"] * 40))
    padding = "cosy " * 3000
    details = [
        {"id": n, "property_type": label, "description": padding + keywords[label]}
        for n, label in labels.items()
    ]
    details_df = SourceTables(
        spark, write_sources(tmp_path, listings_details=[*details, {"id": -1}])
    ).listings_details
    perturbed_df = details_df.withColumns(
        {
            "property_type": expr(f"if({HOLDOUT_CONDITION}, 'Tent', property_type)"),
            "description": expr(
                f"if({HOLDOUT_CONDITION}, upper(description), description)"
            ),
        }
    )
    result_df = property_types.predict_property_types(
        perturbed_df, is_held_out("listing_id", 5)
    )
    predicted = dict(collect_tuples(result_df.select("listing_id", "predicted_type")))
    assert predicted.pop(-1) in keywords and predicted == labels


def test_models_fall_back_without_training_data(spark, tmp_path):
    folder = write_sources(
        tmp_path,
        listings=[{"id": 5, "price": 80.1}],
        listings_details=[{"id": 5, "property_type": "Loft"}],
        calendar=[
            {"row_no": 10, "listing_id": 5, "date": "2020-01-03", "price": "$10"}
        ],
    )
    fallbacks = {
        queries.default_price_model: None,
        queries.daily_price_imputation: 80.1,
        queries.night_occupancy_model: 0.5,
        queries.property_type_imputation: None,
    }
    assert {
        query: collect_tuples(query(spark, folder))[0][-1] for query in fallbacks
    } == fallbacks


@pytest.mark.query("listing_segments")
@pytest.mark.parametrize("scenario", ["sample", "messy"])
def test_segments_are_compact_and_assign_points_to_nearest_centroid(result, folder):
    expected = keys(
        folder,
        "SELECT listing_id, price, avg(occupied_flag) FROM home_nights WHERE price > 0 GROUP BY 1, 2",
    )
    assert_rows_equal(result.drop_columns("segment"), expected)
    price, rate, segment = np.array([row[1:] for row in collect_tuples(result)]).T
    points = np.column_stack([np.log(price), rate])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segment) == {1, 2, 3, 4, 5, 6}
    sq_distances = np.array(
        [
            ((points - points[segment == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(1, 7)
        ]
    )
    assigned_sq_distances = sq_distances[
        segment.astype(int) - 1, np.arange(len(points))
    ]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=0)) >= 0.95
    assert assigned_sq_distances.sum() <= 0.35 * (points**2).sum()


def test_segments_are_independent_of_source_partitioning(spark, messy):
    tables = SourceTables(spark, messy)
    expected = collect_tuples(
        segments.market_segments(tables.calendar, tables.listings)
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            segments.market_segments(
                tables.calendar.repartition(3), tables.listings.repartition(5)
            ),
            expected,
        )


def test_few_distinct_points_get_one_segment_each(spark, tmp_path):
    listings = [
        {"id": n, "price": price} for n, price in enumerate([90.0, 30.0, 90.0, 60.0])
    ]
    calendar = [{"listing_id": n, "date": "2020-01-01"} for n in range(4)]
    result_df = queries.listing_segments(
        spark, write_sources(tmp_path, listings=listings, calendar=calendar)
    )
    assert_rows_equal(
        result_df.select("listing_id", "segment"), enumerate([3, 1, 3, 2])
    )


def test_empty_cluster_is_reseeded(spark):
    points_df = frame(spark, "x double, y double", [(0.0, 0.0), (1.0, 0.0), (9.0, 0.0)])
    assert segments._reseed_empty_clusters(
        points_df, [(0.5, 0.0), (100.0, 100.0)], 2
    ) == [(0.5, 0.0), (9.0, 0.0)]


def test_synthetic_blocked_nights_are_distinguished_from_bookings(spark, tmp_path):
    rng = random.Random(6)
    calendar = []
    updates = []
    blocked = set()
    for listing_id in range(60):
        day = date(2020, 1, 1)
        while day.year == 2020:
            kind = rng.choices(["free", "stay", "block"], [50, 48, 2])[0]
            length = rng.randint(45, 120) if kind == "block" else rng.randint(1, 7)
            event_time = datetime(2019, 1, 1) + timedelta(hours=len(calendar))
            via_change_feed = kind != "free" and rng.random() < 0.3
            for _ in range(length):
                night = {
                    "listing_id": listing_id,
                    "date": day.isoformat(),
                    "price": "$100",
                }
                calendar.append(
                    {
                        **night,
                        "available": "t" if kind == "free" or via_change_feed else "f",
                    }
                )
                if via_change_feed:
                    timestamps = {"changed_at": event_time, "received_at": event_time}
                    updates.append(
                        {
                            **night,
                            **timestamps,
                            "available": "f",
                            "update_id": len(updates),
                        }
                    )
                if kind == "block":
                    blocked.add((listing_id, day))
                day += timedelta(1)
    listings = [{"id": n} for n in range(60)]
    folder = write_sources(
        tmp_path, calendar=calendar, calendar_updates=updates, listings=listings
    )
    rows = collect_dicts(queries.blocked_night_detection(spark, folder))
    predicted_blocked = {
        (row["listing_id"], row["date"]) for row in rows if row["verdict"] == "blocked"
    }
    assert len(predicted_blocked & blocked) >= 0.9 * max(
        len(predicted_blocked), len(blocked)
    )
    assert sum(row["expected_revenue"] for row in rows) == pytest.approx(
        100 * (len(rows) - len(blocked)), rel=0.1
    )


@pytest.mark.parametrize("blocked_share, reporting", [(0.85, False), (0.3, True)])
def test_runs_below_minimum_stay_are_classified_by_rule_or_reported_outcomes(
    spark, tmp_path, blocked_share, reporting
):
    rng = random.Random(7)
    calendar = []
    ground_truth = {}
    for listing_id, week in itertools.product(range(50), range(40)):
        length = rng.choice([1, 2, 4, 5, 5])
        outcome = "blocked" if length < 4 and rng.random() < blocked_share else "booked"
        for weekday, day in enumerate(
            date(2020, 1, 1) + timedelta(7 * week + n) for n in range(7)
        ):
            calendar.append(
                {
                    "listing_id": listing_id,
                    "date": str(day),
                    "available": "tf"[0 < weekday <= length],
                }
            )
            ground_truth[listing_id, day] = outcome
    reports = [
        {"listing_id": key, "date": str(day), "outcome": outcome}
        for (key, day), outcome in ground_truth.items()
    ]
    listings = [{"id": n, "minimum_nights": 4} for n in range(50)]
    folder = write_sources(
        tmp_path,
        calendar=calendar,
        listings=listings,
        night_outcomes=reports * reporting,
    )

    rows = [
        row
        for row in collect_dicts(queries.blocked_night_detection(spark, folder))
        if row["listing_id"] % 5 == 0
    ]
    assert (
        statistics.fmean(
            row["verdict"] == ground_truth[row["listing_id"], row["date"]]
            for row in rows
        )
        > 0.9
    )
    short_run_probabilities = [
        row["blocked_probability"] for row in rows if row["spell_nights"] < 4
    ]
    assert statistics.fmean(short_run_probabilities) == pytest.approx(
        blocked_share, abs=0.1
    )


@pytest.mark.query("blocked_night_detection")
@sample_scenario_only
def test_blocked_probabilities_beat_base_rate_on_holdout_listings(result, folder):
    reported = {
        (row["listing_id"], row["date"]): row["outcome"]
        for row in read_source(folder, "night_outcomes")
    }
    outcomes = [
        (row, reported.get((row["listing_id"], str(row["date"]))))
        for row in collect_dicts(result)
    ]
    holdout = [
        (row, outcome) for row, outcome in outcomes if row["listing_id"] % 5 == 0
    ]
    probabilities, labels = np.array(
        [
            (row["blocked_probability"], outcome == "blocked")
            for row, outcome in holdout
            if outcome
        ]
    ).T
    assert np.mean((probabilities - labels) ** 2) < np.var(labels)


def test_every_occupied_night_is_classified_once(spark, messy):
    result_df = queries.blocked_night_detection(spark, messy)
    expected = keys(messy, f"{CURRENT_NIGHTS_SQL} WHERE occupied_flag = 1")
    assert_rows_equal(result_df.select("listing_id", "date"), expected)
    rows = collect_dicts(result_df)
    assert all(0 <= row["blocked_probability"] <= 1 for row in rows)
    assert all((row["verdict"] == "blocked") == bool(row["reason"]) for row in rows)
    assert Counter(row["reason"] for row in rows)["below_minimum_stay"]


def test_best_price_factor_maximizes_expected_revenue(spark):
    probability = col("chance")
    best_factor = pricing.best_price_factor(probability, 2.5)
    candidates = [lit(factor / 100) for factor in range(10, 500, 15)]
    revenues = [
        factor * pricing.booking_probability_at(probability, factor, 2.5)
        for factor in (best_factor, *candidates)
    ]
    probabilities_df = frame(
        spark, "chance double", zip(np.linspace(0.02, 0.98, 25).tolist())
    )
    for best_revenue, *candidate_revenues in collect_tuples(
        probabilities_df.select(*revenues)
    ):
        assert best_revenue >= max(candidate_revenues) - 1e-12


def test_recommendations_recover_optimum_from_trials_and_respect_max_change(
    spark, tmp_path
):
    # Occupancy is 90% at the usual price, and booking odds are inversely proportional to the price cubed.
    rng = random.Random(2)
    best_factor = (9 / (3 - 1)) ** (1 / 3)
    days = [str(date(2020, 1, 1) + timedelta(n)) for n in range(360)]
    nights = itertools.product(range(30), days)
    calendar = [
        {"listing_id": n, "date": day, "available": "ft"[rng.random() < 0.1]}
        for n, day in nights
    ]
    factors = [rng.uniform(0.4, 2.5) for _ in range(20_000)]
    trials = [
        {
            "usual_price": 100,
            "offered_price": 100 * x,
            "booked": rng.random() < 9 / (9 + x**3),
        }
        for x in factors
    ]
    listings = [{"id": n, "price": 100.0} for n in range(30)]
    folder = write_sources(
        tmp_path, calendar=calendar, listings=listings, price_trials=trials
    )

    rows = collect_dicts(queries.price_recommendation(spark, folder))
    assert (
        rows[0]["sensitivity"] == pytest.approx(3, rel=0.05)
        and not rows[0]["sensitivity_is_assumed"]
    )
    assert statistics.median(row["recommended_price"] for row in rows) == pytest.approx(
        100 * best_factor, rel=0.05
    )
    capped_df = queries.price_recommendation(
        spark, folder, sensitivity=3, max_change=0.1
    )
    assert_rows_equal(
        capped_df.select("recommended_price", "sensitivity", "limited").distinct(),
        [(110.0, 3.0, True)],
    )


@pytest.mark.query("price_recommendation")
@sample_scenario_only
def test_recommendations_cover_available_nights_and_follow_demand(result, folder):
    available_nights = keys(folder, f"{CURRENT_NIGHTS_SQL} WHERE occupied_flag = 0")
    assert_rows_equal(result.select(["listing_id", "date"]), available_nights)
    rows = [row for row in collect_dicts(result) if row["current_price"]]
    assert len(rows) > 0.99 * len(available_nights) and all(
        row["expected_gain"] >= -1e-9 for row in rows
    )
    factors = np.array(
        [row["recommended_price"] / row["current_price"] for row in rows]
    )
    is_weekend = np.array([row["date"].isoweekday() in (5, 6) for row in rows])
    assert factors.min() < 1 < factors.max() and not any(row["limited"] for row in rows)
    assert max(row["recommended_price"] for row in rows) < 20_000
    assert factors[is_weekend].mean() > factors[~is_weekend].mean()


def test_estimates_match_model_transform_without_udf(spark):
    rows = [
        (
            ["a", "b", None][n % 3],
            None if n % 7 == 0 else n / 10,
            float(n % 3 + n % 5 + n),
        )
        for n in range(60)
    ]
    df = frame(spark, "kind string, size double, value double", rows)
    model = fit_additive(df, "value", ["kind"], ["size"], caution=1)
    df = df.union(
        frame(spark, "kind string, size double, value double", [("unseen", 2.0, 0.0)])
    )
    expected_df = model.fitted.transform(
        _hash_features(df, ["kind"], ["size"], model.fitted.numFeatures)
    )
    result_df = model.with_estimate(df)
    assert_rows_equal(result_df, expected_df.select(*df.columns, "estimate"))
    assert "UDF" not in get_final_plan(result_df)
