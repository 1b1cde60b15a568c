"""Price recommendations that maximize the expected revenue of each available night.

The booking probability at the current price is modelled from season, weekday, the price gap to nearby competitors, the
booking pace of the city's other listings on that date, and the listing's own history. Booking odds are proportional to
price ** -s, where s is the *sensitivity*. Expected revenue peaks at probability 1 - 1/s, giving a closed-form price.
"""

import logging
import math
from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    lit,
    sort_array,
    to_date,
    when,
)

from nightledger.functions.numbers import clip, log_price
from nightledger.learning.features import (
    build_listing_features,
    grid_cell_id,
    with_demand_features,
    with_price_gap,
)
from nightledger.learning.occupancy import MIN_PROBABILITY, clip_probability, fit_demand
from nightledger.model.calendar import NIGHT_KEY, current_nights
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.sizing import repartition_for_row_count
from nightledger.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Minimum lead time for a booking to count towards a date's booking pace.
EARLY_BOOKING_DAYS = 14
# Competitors are listings of the same room type in the same grid cell, which is about a kilometre wide.
CELLS_PER_DEGREE = 100
# A price that differs from the median of the night's candidate prices by more than this factor is treated as an error.
PLAUSIBLE_FACTOR = 4
# Pseudo-counts, in nights, that shrink the booking pace of small cities and the listing effect of short calendars.
PACE_CAUTION, RECORD_CAUTION = 20, 60


@dataclass(frozen=True)
class PriceResponse:
    """Price elasticity of the booking odds and, if known, an available night's log odds at its usual price."""

    sensitivity: float
    usual_log_odds: float | None = None

    def __post_init__(self):
        if self.sensitivity <= 1:
            raise ValueError(
                "With a sensitivity of 1 or less, a higher price always earns more."
            )


def recommended_prices(
    calendar: DataFrame,
    updates: DataFrame,
    listings: DataFrame,
    details: DataFrame,
    response: PriceResponse | None = None,
    max_change: float | None = None,
) -> DataFrame:
    """Return the optimal price and its expected revenue for each available night, given the price ``response``.

    Sensitivity cannot be estimated from calendars, where price is confounded by unobserved listing quality; use
    ``fit_price_response``. The default is the sensitivity at which the market's average night is optimally priced.
    ``max_change`` caps the relative price change, and ``limited`` flags the capped rows.

    The current price is the first plausible value among the daily price, the listing's default and the competitor
    price. If there is none, the recommended price is null.
    """
    offers, market_metrics = materialize_with_metrics(
        _build_offers(calendar, updates, listings, details), full=avg("occupied_flag")
    )
    night_features = with_demand_features(_with_booking_pace(offers))
    model = fit_demand(night_features, ["price_gap", "booking_pace"])
    occupancy = min(
        max(market_metrics["full"] or 0.0, MIN_PROBABILITY), 1 - MIN_PROBABILITY
    )
    sensitivity, usual_log_odds = astuple(
        response or PriceResponse(1 / (1 - occupancy))
    )

    listing_window = Window.partitionBy("listing_id")
    residual = col("occupied_flag") - col("estimate")
    listing_effect = F.sum(residual).over(listing_window) / (
        count("*").over(listing_window) + RECORD_CAUTION
    )
    probability = col("current_probability")
    factor = col("factor")
    current_price = col("current_price")
    predictions = repartition_for_row_count(
        model.with_estimate(night_features), market_metrics["rows"], "listing_id"
    )
    available_nights = predictions.withColumn(
        "estimate", col("estimate") + listing_effect
    ).filter("occupied_flag = 0")
    offer_cols = (*NIGHT_KEY, "current_price", "competitor_price", "booking_pace")
    available_nights = available_nights.select(
        *offer_cols, clip_probability("estimate").alias("current_probability")
    )
    if usual_log_odds is not None:
        log_odds = F.log(probability / (1 - probability))
        available_nights, prediction_metrics = materialize_with_metrics(
            available_nights, level=avg(log_odds)
        )
        calibration_offset = usual_log_odds - (prediction_metrics["level"] or 0.0)
        available_nights = available_nights.withColumn(
            "current_probability", 1 / (1 + exp(-log_odds - calibration_offset))
        )

    optimal_factor = best_price_factor(probability, sensitivity)
    expected_revenue = current_price * factor * col("booking_probability")
    return (
        available_nights.withColumn(
            "factor",
            (
                optimal_factor
                if max_change is None
                else clip(optimal_factor, 1 - max_change, 1 + max_change)
            ),
        )
        .withColumn(
            "booking_probability",
            booking_probability_at(probability, factor, sensitivity),
        )
        .select(
            *offer_cols,
            "current_probability",
            (current_price * factor).alias("recommended_price"),
            "booking_probability",
            expected_revenue.alias("expected_revenue"),
            (expected_revenue - current_price * probability).alias("expected_gain"),
            lit(float(sensitivity)).alias("sensitivity"),
            lit(response is None).alias("sensitivity_is_assumed"),
            (factor != optimal_factor).alias("limited"),
        )
    )


def fit_price_response(trials: DataFrame) -> PriceResponse | None:
    """Fit the price response from randomized price trials, by logistic regression on the log price ratio.

    Return None if the ratios or outcomes do not vary, or if no optimal price exists (sensitivity <= 1).
    """
    log_price_ratio = F.round(
        log_price("offered_price") - log_price("usual_price"), 3
    ).alias("step")
    trial_counts = (
        trials.groupBy(log_price_ratio, col("booked").cast("double").alias("label"))
        .count()
        .dropna()
    )
    variation_checks = {name: F.max(name) > F.min(name) for name in ("step", "label")}
    trial_counts, has_variation = materialize_with_metrics(
        trial_counts.orderBy("step", "label"), **variation_checks
    )
    if not (has_variation["step"] and has_variation["label"]):
        return None
    model = LogisticRegression(weightCol="count").fit(
        trial_counts.withColumn("features", array_to_vector(array("step")))
    )
    sensitivity = -float(model.coefficients[0])
    log.info(
        "In the price trials, booking odds fall with the power %.2f of the price",
        sensitivity,
    )
    return PriceResponse(sensitivity, model.intercept) if sensitivity > 1 else None


def booking_probability_at(
    probability: Column, factor: Column, sensitivity: float
) -> Column:
    """Return the booking probability after multiplying the price by ``factor``."""
    return probability / (probability + (1 - probability) * F.pow(factor, sensitivity))


def best_price_factor(probability: Column, sensitivity: float) -> Column:
    return F.pow(probability / (1 - probability) / (sensitivity - 1), 1 / sensitivity)


def _build_offers(
    calendar: DataFrame, updates: DataFrame, listings: DataFrame, details: DataFrame
) -> DataFrame:
    """Return the current state of each listing's nights, with their prices and an ``early`` booking flag."""
    listings_with_cell = build_listing_features(listings, details).withColumn(
        "cell", grid_cell_id(CELLS_PER_DEGREE)
    )
    listing_features = with_price_gap(
        listings_with_cell, ("area", "room_type"), ("cell", "room_type")
    )
    is_early = (col("occupied_flag") == 1) & (
        datediff("date", to_date("changed_at")) >= EARLY_BOOKING_DAYS
    )
    return (
        current_nights(calendar, updates)
        .join(
            listing_features.withColumn("competitor_price", exp("peer_log_price")),
            "listing_id",
        )
        .select(
            *NIGHT_KEY,
            *(
                "occupied_flag",
                "latitude",
                "city",
                "room_type",
                "price_gap",
                "competitor_price",
            ),
            _first_plausible_price("daily_price", "price", "competitor_price").alias(
                "current_price"
            ),
            when(is_early, 1).otherwise(0).alias("early"),
        )
    )


def _first_plausible_price(*price_cols: str) -> Column:
    """Return the first positive price within ``PLAUSIBLE_FACTOR`` of the median, to filter out typos."""
    sorted_log_prices = sort_array(array(*map(log_price, price_cols)), asc=False)
    median = coalesce(sorted_log_prices[len(price_cols) // 2], sorted_log_prices[0])
    return coalesce(
        *(
            when(
                F.abs(log_price(name) - median) <= math.log(PLAUSIBLE_FACTOR), col(name)
            )
            for name in price_cols
        )
    )


def _with_booking_pace(offers: DataFrame) -> DataFrame:
    """Add ``booking_pace``: the percentage of the city's other nights on that date that were booked early."""
    market_totals = offers.groupBy("city", "date").agg(
        F.sum("early").alias("all_early"), count("*").alias("all_nights")
    )
    early_rate = (col("all_early") - col("early")) / (
        col("all_nights") - 1 + PACE_CAUTION
    )
    offers_with_totals = salted_lookup_join(
        offers, market_totals, ["city", "date"], ["listing_id"], nulls_match=True
    )
    return offers_with_totals.withColumn("booking_pace", F.round(100 * early_rate))
