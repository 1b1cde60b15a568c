"""Daily occupancy forecasting per city.

The forecast is the sum of the city's mean, annual seasonality, a weekday effect and exponentially decayed recent
residuals. A city has one row per date, so window partitions stay small regardless of its number of nights.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    exp,
    explode,
    get,
    lit,
    sequence,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from nightledger.functions.numbers import clip
from nightledger.model.calendar import nights
from nightledger.model.listings import get_listing_cities
from nightledger.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

DAYS_PER_YEAR = 365.25
# Pseudo-counts, in nights, that shrink the estimated effects of small cities towards zero.
WAVE_CAUTION = 300
WEEKDAY_CAUTION = 100
LASTING_CAUTION = 30
LATEST_CAUTION = 2
# Keeps the seasonal component flat when a city's history covers too little of the year to estimate it.
SEASONAL_RIDGE_PENALTY = 0.03
# Decay constants in days, for weighting past residuals (MEMORY) and damping them over the horizon (FADE). The
# long-term residual (LASTING) reflects which listings are on the market, the short-term one (LATEST) ongoing stays.
LASTING_MEMORY, LASTING_FADE = 28, 60
LATEST_MEMORY, LATEST_FADE = 2, 7

_CITY_MODEL_COLUMNS = ("mean_rate", "mean_cos", "mean_sin", "by_cos", "by_sin")


def daily_occupancy(calendar: DataFrame, details: DataFrame) -> DataFrame:
    """Aggregate the number of ``nights`` and their occupancy, ``actual_rate``, per non-null city and date."""
    city_nights = nights(calendar).join(
        get_listing_cities(details).dropna(), "listing_id"
    )
    return city_nights.groupBy("city", "date").agg(
        count("*").alias("nights"), avg("occupied_flag").alias("actual_rate")
    )


def forecast(history: DataFrame, start_date: Column, days: int) -> DataFrame:
    """Return each city's ``forecast_rate`` for ``days`` days from ``start_date``, with its historical ``mean_rate``."""
    age_days = datediff(start_date, "date")

    def smoothed_residual(decay_days: int, pseudo_count: int) -> Column:
        weight = col("nights") * exp(-age_days / decay_days)
        return F.sum(weight * col("departure")) / (F.sum(weight) + pseudo_count)

    weekday_effects = [
        F.max(when(weekday("date") == day, col("weekday_effect"))) for day in range(7)
    ]
    city_models = (
        _with_weekday_effect(_with_seasonality(history))
        .groupBy("city")
        .agg(
            *(F.max(name).alias(name) for name in _CITY_MODEL_COLUMNS),
            array(*weekday_effects).alias("weekday_effects"),
            smoothed_residual(LASTING_MEMORY, LASTING_CAUTION).alias("lasting"),
            smoothed_residual(LATEST_MEMORY, LATEST_CAUTION).alias("latest"),
        )
    )

    horizon = 1 - age_days
    long_term = col("lasting")
    decayed_residual = long_term * exp(-horizon / LASTING_FADE) + (
        col("latest") - long_term
    ) * exp(-horizon / LATEST_FADE)
    weekday_effect = zeroifnull(get("weekday_effects", weekday("date")))
    return (
        city_models.withColumn(
            "date", explode(sequence(start_date, date_add(start_date, days - 1)))
        )
        .withColumn(
            "estimate",
            col("mean_rate")
            + _seasonal_component()
            + weekday_effect
            + decayed_residual,
        )
        .select(
            "city",
            "date",
            clip(col("estimate"), 0.0, 1.0).alias("forecast_rate"),
            "mean_rate",
        )
    )


def backtest(calendar: DataFrame, details: DataFrame, days: int = 28) -> DataFrame:
    """Forecast the calendar's last ``days`` days from earlier nights, and log the MAE against a city-mean baseline."""
    daily_rates, metrics = materialize_with_metrics(
        daily_occupancy(calendar, details), last=F.max(unix_date("date"))
    )
    start_date = date_from_unix_date(lit((metrics["last"] or 0) - days + 1))
    predictions = forecast(
        daily_rates.filter(col("date") < start_date), start_date, days
    )

    def weighted_mae(rate_col: str) -> Column:
        return try_divide(
            F.sum(col("nights") * F.abs(col(rate_col) - col("actual_rate"))),
            F.sum("nights"),
        )

    results, errors = materialize_with_metrics(
        predictions.join(daily_rates, ["city", "date"], "left"),
        model=weighted_mae("forecast_rate"),
        baseline=weighted_mae("mean_rate"),
    )
    log.info(
        "Mean absolute error: %(model)s for the forecast, %(baseline)s for each city's mean",
        errors,
    )
    return results.fillna({"nights": 0}).select(
        "city", "date", "nights", "actual_rate", "forecast_rate"
    )


def _seasonal_angle() -> Column:
    return unix_date("date") * (2 * math.pi / DAYS_PER_YEAR)


def _centred_cos_sin() -> tuple[Column, Column]:
    return F.cos(_seasonal_angle()) - col("mean_cos"), F.sin(_seasonal_angle()) - col(
        "mean_sin"
    )


def _seasonal_component() -> Column:
    cos, sin = _centred_cos_sin()
    return col("by_cos") * cos + col("by_sin") * sin


def _with_seasonality(history: DataFrame) -> DataFrame:
    """Add each city's mean and seasonal coefficients, from a nights-weighted ridge regression on cosine and sine."""
    city_window = Window.partitionBy("city")
    total_nights = F.sum("nights").over(city_window)

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("nights") * value).over(city_window) / total_nights

    rate, (cos, sin) = col("actual_rate"), _centred_cos_sin()
    ridge_penalty = SEASONAL_RIDGE_PENALTY + WAVE_CAUTION / total_nights
    moments = {
        "cc": weighted_mean(cos * cos) + ridge_penalty,
        "ss": weighted_mean(sin * sin) + ridge_penalty,
        "cs": weighted_mean(cos * sin),
        "rc": weighted_mean(rate * cos),
        "rs": weighted_mean(rate * sin),
    }
    cc, ss, cs, rc, rs = map(col, moments)
    determinant = cc * ss - cs * cs
    means = {
        "mean_rate": weighted_mean(rate),
        "mean_cos": weighted_mean(F.cos(_seasonal_angle())),
        "mean_sin": weighted_mean(F.sin(_seasonal_angle())),
    }
    coefficients = {
        "by_cos": (rc * ss - rs * cs) / determinant,
        "by_sin": (rs * cc - rc * cs) / determinant,
    }
    return history.withColumns(means).withColumns(moments).withColumns(coefficients)


def _with_weekday_effect(seasonal_df: DataFrame) -> DataFrame:
    """Add ``weekday_effect`` and ``departure``, the residual after the mean, seasonality and weekday effect."""
    weekday_window = Window.partitionBy("city", weekday("date"))
    weight = col("nights")
    residual = col("actual_rate") - col("mean_rate") - _seasonal_component()
    effect = F.sum(weight * residual).over(weekday_window) / (
        F.sum(weight).over(weekday_window) + WEEKDAY_CAUTION
    )
    return seasonal_df.withColumn("weekday_effect", effect).withColumn(
        "departure", residual - col("weekday_effect")
    )
