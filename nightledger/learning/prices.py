"""Default price prediction and imputation of missing daily prices."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    lit,
    log,
    median,
    stddev_pop,
    unix_date,
    when,
    zeroifnull,
)

from nightledger.functions.dates import is_weekend_night
from nightledger.functions.numbers import clip
from nightledger.learning.additive import fit_additive
from nightledger.learning.features import build_listing_features
from nightledger.model.calendar import NIGHT_KEY, nights
from nightledger.model.listings import get_first_per_listing
from nightledger.storage.scratch import materialize_with_metrics

PRICE_FEATURES = (
    "city",
    "district",
    "area",
    "room_type",
    "property_type",
    "accommodates",
    "bedrooms",
)
# Regularization strength: a category with this many listings has its effect shrunk by half.
PRICE_REG_PARAM = 8
TYPICAL_GUESTS = 3
# Log default prices are clipped to this many standard deviations from the mean to limit the impact of typos.
OUTLIER_DEVIATIONS = 3
# Daily prices that differ from their listing's median by more than this factor are excluded from training.
OUTLIER_FACTOR = 3

_MAX_LOG_PRICE = 700.0


def predict_default_prices(
    listings: DataFrame, details: DataFrame, held_out: Column
) -> DataFrame:
    """Return each listing's ``predicted_price`` from its location, type and size, training on rows not ``held_out``."""
    listing_features = build_listing_features(listings, details).withColumns(
        {
            "seen": when(~held_out, col("log_price")),
            "size": log(col("accommodates") / TYPICAL_GUESTS),
        }
    )
    listing_features, stats = materialize_with_metrics(
        listing_features,
        mean=avg("seen"),
        reach=OUTLIER_DEVIATIONS * stddev_pop("seen"),
    )
    predictions = listing_features.withColumn("estimate", lit(None).cast("double"))
    if stats["mean"] is not None:
        label = clip(
            col("seen"), stats["mean"] - stats["reach"], stats["mean"] + stats["reach"]
        )
        model = fit_additive(
            listing_features.dropna(subset="seen"),
            label,
            PRICE_FEATURES,
            ["size"],
            PRICE_REG_PARAM,
        )
        predictions = model.with_estimate(listing_features)
    return predictions.select(
        "listing_id",
        "price",
        held_out.alias("held_out"),
        _log_to_price("estimate").alias("predicted_price"),
    )


def estimate_daily_prices(
    calendar: DataFrame,
    listings: DataFrame,
    held_out: Column,
    half_window_days: int = 14,
) -> DataFrame:
    """Return an ``estimated_price`` for every night of a priced listing, training on its nights not ``held_out``.

    Pricing strategies vary by host, so each listing has its own model: a centred rolling average plus a weekend
    premium. A listing with no daily prices falls back to its default price. All steps reuse the partitioning
    produced by ``nights``.
    """
    listing_window = Window.partitionBy("listing_id")
    rolling_window = listing_window.orderBy(unix_date("date")).rangeBetween(
        -half_window_days, half_window_days
    )
    label = col("seen")
    is_weekend = col("weekend")
    level = col("level")
    weekend_mean, weekday_mean = (
        avg(when(condition, label)).over(listing_window)
        for condition in (is_weekend, ~is_weekend)
    )
    return (
        nights(calendar)
        .join(
            get_first_per_listing(listings, "price").filter(col("price") > 0),
            "listing_id",
        )
        .withColumns(
            {
                "seen": when(~held_out, log("daily_price")),
                "weekend": is_weekend_night("date"),
            }
        )
        .withColumn("typical", median(label).over(listing_window))
        .withColumn(
            "seen",
            when(F.abs(label - col("typical")) <= math.log(OUTLIER_FACTOR), label),
        )
        .withColumn(
            "premium",
            when(is_weekend, zeroifnull(weekend_mean - weekday_mean)).otherwise(0.0),
        )
        .withColumn("level", label - col("premium"))
        .withColumn(
            "estimate",
            coalesce(avg(level).over(rolling_window), avg(level).over(listing_window))
            + col("premium"),
        )
        .withColumns(
            {
                "held_out": held_out,
                "estimated_price": coalesce(_log_to_price("estimate"), "price"),
            }
        )
        .select(*NIGHT_KEY, "daily_price", "held_out", "estimated_price")
    )


def _log_to_price(log_price_col: str) -> Column:
    """Convert a log price to a price, clipping it first so the result is finite and positive."""
    return exp(clip(col(log_price_col), -_MAX_LOG_PRICE, _MAX_LOG_PRICE))
