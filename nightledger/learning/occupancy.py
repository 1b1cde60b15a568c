"""Occupancy probability model for individual nights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from nightledger.functions.numbers import clip
from nightledger.learning.additive import AdditiveModel, fit_additive
from nightledger.learning.features import (
    DEMAND_FEATURES,
    build_listing_features,
    with_demand_features,
    with_price_gap,
)
from nightledger.model.calendar import NIGHT_KEY, nights
from nightledger.storage.scratch import materialize

# A listing's nights are highly correlated, so regularize enough that an effect needs several listings' worth of data.
DEMAND_REG_PARAM = 1000
# Probabilities are clipped to [MIN_PROBABILITY, 1 - MIN_PROBABILITY].
MIN_PROBABILITY = 0.01


def fit_demand(listing_nights: DataFrame, numeric_cols: Sequence[str]) -> AdditiveModel:
    """Fit occupancy on the demand features and ``numeric_cols``. Fall back to a constant 0.5 for empty input."""
    return fit_additive(
        listing_nights, "occupied_flag", DEMAND_FEATURES, numeric_cols, DEMAND_REG_PARAM
    ) or AdditiveModel(0.5)


def clip_probability(estimate_col: str) -> Column:
    return clip(col(estimate_col), MIN_PROBABILITY, 1 - MIN_PROBABILITY)


def predict_night_occupancy(
    calendar: DataFrame, listings: DataFrame, details: DataFrame, held_out: Column
) -> DataFrame:
    """Predict each night's occupancy ``probability`` using only its date and listing attributes.

    Calendar prices are excluded from the features because many hosts omit them for occupied nights.
    """
    peer_keys = ("area", "room_type")
    listing_features = with_price_gap(
        build_listing_features(listings, details),
        peer_keys,
        (*peer_keys, "accommodates"),
    )
    listing_features = listing_features.select(
        "listing_id", "latitude", "city", "room_type", "price_gap"
    )
    listing_nights = materialize(
        nights(calendar)
        .select(*NIGHT_KEY, "occupied_flag")
        .join(listing_features, "listing_id")
    )
    night_features = with_demand_features(listing_nights).withColumn(
        "held_out", held_out
    )
    model = fit_demand(night_features.filter(~col("held_out")), ["price_gap"])
    return model.with_estimate(night_features).select(
        *NIGHT_KEY,
        "occupied_flag",
        "held_out",
        clip_probability("estimate").alias("probability")
    )
