"""Queries that fit the models and score the source tables in ``data_dir``.

Every row gets a prediction. A fixed fraction of rows is flagged ``held_out`` and excluded from training, so a model
can be evaluated directly from its output.
"""

from pyspark.sql import DataFrame, SparkSession

from nightledger.learning import (
    blocking,
    forecast,
    occupancy,
    prices,
    pricing,
    property_types,
    segments,
)
from nightledger.learning.features import is_held_out
from nightledger.sources.tables import SourceTables


def default_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's default price from its location, type and size."""
    tables = SourceTables(spark, data_dir)
    return prices.predict_default_prices(
        tables.listings, tables.listings_details, is_held_out("listing_id", 5)
    )


def daily_price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for every night, including those with no calendar price."""
    tables = SourceTables(spark, data_dir)
    return prices.estimate_daily_prices(
        tables.calendar, tables.listings, is_held_out("row_no", 10)
    )


def night_occupancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each night's occupancy probability without using its listing's own history."""
    tables = SourceTables(spark, data_dir)
    held_out = is_held_out("listing_id", 5)
    return occupancy.predict_night_occupancy(
        tables.calendar, tables.listings, tables.listings_details, held_out
    )


def city_occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each city's occupancy forecast against the actuals for the last four weeks."""
    tables = SourceTables(spark, data_dir)
    return forecast.backtest(tables.calendar, tables.listings_details)


def property_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's property type from its title, description and size."""
    return property_types.predict_property_types(
        SourceTables(spark, data_dir).listings_details, is_held_out("listing_id", 5)
    )


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into six market segments by price level and occupancy."""
    tables = SourceTables(spark, data_dir)
    return segments.market_segments(tables.calendar, tables.listings)


def blocked_night_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each occupied night as booked by a guest or blocked by its host.

    If ``data_dir`` has host-reported outcomes, those for listings not held out are used to correct the estimates.
    """
    tables = SourceTables(spark, data_dir)
    reports = (
        tables.night_outcomes.filter(~is_held_out("listing_id", 5))
        if tables.has("night_outcomes")
        else None
    )
    return blocking.blocked_nights(
        tables.calendar, tables.calendar_updates, tables.listings, reports
    )


def price_recommendation(
    spark: SparkSession,
    data_dir: str,
    sensitivity: float | None = None,
    max_change: float | None = None,
) -> DataFrame:
    """Recommend the price that maximizes expected revenue for each available night.

    If ``sensitivity`` is not given, it is estimated from the price trials in ``data_dir``, when present.
    """
    tables = SourceTables(spark, data_dir)
    response = None if sensitivity is None else pricing.PriceResponse(sensitivity)
    if response is None and tables.has("price_trials"):
        response = pricing.fit_price_response(tables.price_trials)
    return pricing.recommended_prices(
        tables.calendar,
        tables.calendar_updates,
        tables.listings,
        tables.listings_details,
        response,
        max_change,
    )
