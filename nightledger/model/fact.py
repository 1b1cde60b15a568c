"""The daily fact table: one row per calendar row, with both prices, the occupancy flag and the dimension keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from nightledger.model.calendar import clean_calendar
from nightledger.model.census import Census
from nightledger.model.dimensions import COORDINATES, SURROGATE_KEY
from nightledger.operators.joins import (
    equi_join,
    salted_lookup_join,
    salted_many_to_many_join,
)
from nightledger.operators.sizing import repartition_small_input

FACT_COLUMNS = (
    "daily_price",
    "occupied_flag",
    "default_price",
    "listing_id",
    "latitude",
    "longitude",
    "date_id",
)


def build_facts_with_lineage(
    calendar: DataFrame,
    listings: DataFrame,
    keyed: DataFrame,
    census: Census | None = None,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Build fact rows that retain their ``date`` and lineage columns.

    Each calendar row joins to every listings row with its id, so duplicate ids cause fan-out; the row count check
    exists to catch that. ``is_extra`` flags every match but the first. Unmatched calendar rows keep null keys.
    All listing columns are assembled first, so that the calendar is joined only once. That includes the optional
    ``attributes``, which have one row per surrogate ``listing_id``.
    """
    first_listings = keyed.select(
        "id", col("row_no").alias("first_row_no"), SURROGATE_KEY, *COORDINATES
    )
    prices = listings.select("row_no", "id", "price")
    offers = salted_lookup_join(
        prices, first_listings, ["id"], ["row_no"], "inner", nulls_match=True
    ).select(
        col("id").alias("source_listing_id"),
        xxhash64("row_no").alias("offer"),
        (col("row_no") != col("first_row_no")).alias("is_extra"),
        col("price").alias("default_price"),
        col(SURROGATE_KEY).alias("listing_id"),
        *COORDINATES,
    )
    if attributes is not None:
        offers = salted_lookup_join(offers, attributes, ["listing_id"], ["offer"])
    calendar_rows = clean_calendar(calendar).withColumnsRenamed(
        {"listing_id": "source_listing_id", "price": "daily_price"}
    )
    key_counts = census and census.listings.withColumnRenamed(
        "listing_id", "source_listing_id"
    )
    joined = salted_many_to_many_join(
        calendar_rows,
        offers,
        ["source_listing_id"],
        "row_no",
        "offer",
        nulls_match=True,
        counts=key_counts,
    )
    return joined.drop("offer").fillna({"is_extra": False})


def with_date_keys(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Replace ``date`` with the columns of the matching date dimension row."""
    dates = broadcast(dim_date.withColumn("date", col("full_date")))
    return equi_join(facts, dates, ["date"], nulls_match=True).drop("date")


def build_daily_fact(
    calendar: DataFrame,
    listings: DataFrame,
    keyed: DataFrame,
    dim_date: DataFrame,
    census: Census | None = None,
    traces: tuple[str, ...] = (),
) -> DataFrame:
    """Build the fact table, appending any ``build_facts_with_lineage`` columns named in ``traces``."""
    facts = build_facts_with_lineage(
        repartition_small_input(calendar, "row_no"), listings, keyed, census
    )
    return with_date_keys(facts, dim_date).select(*FACT_COLUMNS, *traces)


def select_listing_fact_columns(keyed: DataFrame) -> DataFrame:
    """Select each listing's surrogate key, default price and coordinates, keyed by ``source_listing_id``."""
    return keyed.select(
        col("id").alias("source_listing_id"),
        col(SURROGATE_KEY).alias("listing_id"),
        col("price").alias("default_price"),
        *COORDINATES,
    )
