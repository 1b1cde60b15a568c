"""Build the listing, location and date dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, struct

from nightledger.functions.dates import date_attributes
from nightledger.functions.text import normalize_name
from nightledger.model.calendar import parse_calendar_date
from nightledger.model.listings import SUMMARY_COLUMNS, deduplicate_by_id, with_borough
from nightledger.operators.dedup import first_per_key
from nightledger.operators.joins import equi_join, salted_lookup_join
from nightledger.operators.numbering import with_row_number

SURROGATE_KEY = "listing_id_surrogate"
BUSINESS_KEY = "ListingID_BK"
COORDINATES = ("latitude", "longitude")


def assign_surrogate_keys(listings: DataFrame) -> DataFrame:
    """Keep the first row per id and assign surrogate keys 1..N in source order, shared by the dimension and fact."""
    return with_row_number(
        deduplicate_by_id(listings, "row_no", *SUMMARY_COLUMNS),
        ["row_no"],
        SURROGATE_KEY,
    )


def with_stored_surrogate_keys(
    listings: DataFrame, stored_dimension: DataFrame
) -> DataFrame:
    """Like ``assign_surrogate_keys``, but reuse the surrogate keys of a stored dimension."""
    stored_keys = stored_dimension.select(col(BUSINESS_KEY).alias("id"), SURROGATE_KEY)
    return equi_join(
        deduplicate_by_id(listings, "row_no", *SUMMARY_COLUMNS),
        stored_keys,
        ["id"],
        "inner",
        nulls_match=True,
    )


def listing_dimension(
    keyed: DataFrame, details: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one row per keyed listing, joined to its first details row. Null summary values are never filled."""
    # Wrapping the id in a struct makes a plain join null-safe. That join can reuse the partitioning of the
    # deduplication, so the long descriptions are shuffled only once.
    join_key = struct("id").alias("match")
    first_details = first_per_key(
        details.select(join_key, "row_no", "property_type", "description"),
        ["match"],
        ["row_no"],
    )
    enriched = keyed.select("*", join_key).join(
        first_details.drop("row_no"), "match", "left"
    )
    return enriched.select(
        SURROGATE_KEY,
        col("id").alias(BUSINESS_KEY),
        col("name").alias("listing_name"),
        "property_type",
        "room_type",
        col("host_name").alias("host"),
        "description",
        *extra_columns,
    )


def build_location_dimension(
    listings: DataFrame, details: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Build one row per exact coordinate pair, with attributes from the first listing row at that location."""
    locations = first_per_key(
        listings.select("row_no", "id", *COORDINATES), COORDINATES, ["row_no"]
    )
    location_details = deduplicate_by_id(details, "neighbourhood_cleansed", "city")
    enriched = salted_lookup_join(
        locations, location_details, ["id"], ["row_no"], nulls_match=True
    )
    enriched = enriched.withColumn(
        "neighborhood", normalize_name("neighbourhood_cleansed")
    )
    return with_borough(enriched, neighbourhoods, "row_no").select(
        "neighborhood", "city", *COORDINATES, "borough"
    )


def get_distinct_dates(calendar: DataFrame) -> DataFrame:
    """Return the calendar's distinct ``full_date`` values. Invalid dates become null."""
    return (
        calendar.select("date")
        .distinct()
        .select(parse_calendar_date(calendar).alias("full_date"))
        .distinct()
    )


def build_date_dimension(dates: DataFrame, after: int = 0) -> DataFrame:
    """Add attributes to distinct dates and number them from ``after + 1`` in ascending order, nulls last.

    Four-digit years span fewer than 3.7 million days, so this table is safe to broadcast regardless of the
    calendar's size.
    """
    numbered = with_row_number(dates, [asc_nulls_last("full_date")], "date_id", after)
    return numbered.select("date_id", "full_date", *date_attributes("full_date"))
