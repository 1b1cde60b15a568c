"""Listing, detail and borough transformations. Deduplication by id or name keeps the first row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from nightledger.functions.text import normalize_name
from nightledger.operators.dedup import first_non_null_per_key, first_per_key
from nightledger.operators.joins import (
    repartitioned_join,
    equi_join,
    salted_lookup_join,
    salted_many_to_many_join,
    suffix_colliding_columns,
)

SUMMARY_COLUMNS = ("name", "host_name", "room_type", "latitude", "longitude", "price")
DETAIL_COLUMNS = (
    "name",
    "property_type",
    "description",
    "neighbourhood_cleansed",
    "city",
)


def deduplicate_by_id(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and the given columns from the first row per id. Null ids form a single group."""
    projected = df.select(
        "id", "row_no", *(name for name in columns if name != "row_no")
    )
    return first_per_key(projected, ["id"], ["row_no"]).select("id", *columns)


def get_first_per_listing(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``listing_id`` and the given columns from the first summary or details row per non-null id."""
    return deduplicate_by_id(
        df.filter(col("id").isNotNull()), *columns
    ).withColumnRenamed("id", "listing_id")


def get_listing_places(details: DataFrame, *columns: str) -> DataFrame:
    """Return ``listing_id``, the normalized ``city`` and ``neighborhood``, and any additional detail columns."""
    return get_first_per_listing(
        details, "city", "neighbourhood_cleansed", *columns
    ).select(
        "listing_id",
        normalize_name("city").alias("city"),
        normalize_name("neighbourhood_cleansed").alias("neighborhood"),
        *columns,
    )


def get_listing_cities(details: DataFrame) -> DataFrame:
    return get_listing_places(details).drop("neighborhood")


def join_listing_attributes(
    df: DataFrame, summaries: DataFrame, details: DataFrame | None, row_count: int
) -> DataFrame:
    """Inner join ``df`` (at most ``row_count`` rows) to summaries and details from ``get_first_per_listing``.

    Large inputs are joined once, in a separate stage. Plain joins would run in the task that sorts and aggregates the
    nights, which would hold the buffers of all these steps at the same time.
    """
    attributes = (
        summaries if details is None else summaries.join(details, "listing_id", "left")
    )
    return repartitioned_join(df, attributes, ["listing_id"], row_count, "inner")


def borough_lookup(neighbourhoods: DataFrame) -> DataFrame:
    """Build a lookup table from normalized ``neighborhood`` to ``borough``."""
    normalized = neighbourhoods.select(
        "row_no",
        normalize_name("neighbourhood").alias("neighborhood"),
        col("neighbourhood_group").alias("borough"),
    )
    return first_per_key(normalized, ["neighborhood"], ["row_no"]).drop("row_no")


def with_borough(df: DataFrame, neighbourhoods: DataFrame, spread_by: str) -> DataFrame:
    """Add ``borough`` using a null-safe join on ``neighborhood``."""
    return salted_lookup_join(
        df,
        borough_lookup(neighbourhoods),
        ["neighborhood"],
        [spread_by],
        nulls_match=True,
    )


def merge_details(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Left join each summary row to all details rows with its id. Colliding detail columns get the suffix ``_det``."""
    summaries = listings.select("row_no", "id", *SUMMARY_COLUMNS)
    suffixed_details = suffix_colliding_columns(
        details.select("row_no", "id", *DETAIL_COLUMNS), summaries, ["id"], "_det"
    )
    merged = salted_many_to_many_join(
        summaries, suffixed_details, ["id"], "row_no", "row_no_det", nulls_match=True
    )
    return merged.withColumnRenamed("id", "listing_id")


def build_location_map(
    listings: DataFrame, details: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Map each listing to its own coordinates, neighbourhood and borough. Co-located listings may disagree."""
    listing_neighbourhoods = deduplicate_by_id(details, "neighbourhood_cleansed")
    locations = equi_join(
        deduplicate_by_id(listings, "latitude", "longitude"),
        listing_neighbourhoods,
        ["id"],
        nulls_match=True,
    ).select(
        col("id").alias("listing_id"),
        "latitude",
        "longitude",
        normalize_name("neighbourhood_cleansed").alias("neighborhood"),
    )
    return with_borough(locations, neighbourhoods, spread_by="listing_id")


def consolidate_listings(listings: DataFrame) -> DataFrame:
    """Return one record per id with the first non-null value of each column and a ``source_rows`` count."""
    consolidated = first_non_null_per_key(
        listings, "id", "row_no", SUMMARY_COLUMNS, count("*").alias("source_rows")
    )
    return consolidated.withColumnRenamed("id", "listing_id")
