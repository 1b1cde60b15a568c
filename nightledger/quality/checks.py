"""The four checks that reconcile a built star schema with its sources.

Each check returns its violations as a DataFrame and passes if it is empty. Nulls never match: a null id or
coordinate is a violation even if it is also null in the warehouse.
"""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    when,
)

from nightledger.functions.numbers import total
from nightledger.model.census import Census
from nightledger.model.dimensions import BUSINESS_KEY, COORDINATES, SURROGATE_KEY
from nightledger.model.star import StarSchema
from nightledger.operators.dedup import first_non_null_per_key
from nightledger.operators.joins import equi_join, salted_lookup_join, find_missing_keys
from nightledger.operators.merge import union_all
from nightledger.operators.selection import Selection
from nightledger.operators.sizing import materialize_unless_scan
from nightledger.sources.tables import Sources

log = logging.getLogger(__name__)

CHECK_NAMES = ("listing_ids", "location_pairs", "fact_coordinates", "fact_row_count")


def find_missing_listing_ids(listings: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """Return source ids that are missing from the listing dimension."""
    loaded_ids = dim_listing.select(col(BUSINESS_KEY).alias("listing_id"))
    return find_missing_keys(
        listings.select(col("id").alias("listing_id")), loaded_ids, ["listing_id"]
    )


def find_missing_location_pairs(
    listings: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Return source coordinate pairs that are missing from the location dimension."""
    return find_missing_keys(listings, dim_location, COORDINATES)


def get_expected_coordinates(listings: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """Return the first non-null source latitude and longitude for each surrogate key, aliased as ``listing_id``."""
    coordinates = first_non_null_per_key(listings, "id", "row_no", COORDINATES)
    keyed = dim_listing.select(SURROGATE_KEY, col(BUSINESS_KEY).alias("id")).join(
        coordinates, "id"
    )
    return keyed.select(
        col(SURROGATE_KEY).alias("listing_id"),
        *(col(c).alias(f"{c}_raw") for c in COORDINATES),
    )


def _summarize_fact_coordinates(
    fact: DataFrame, listings: DataFrame, dim_listing: DataFrame
) -> DataFrame:
    """Count ``fact_rows`` per listing key and coordinate pair, and join the expected coordinates."""
    coordinate_counts = _count_by_listing(fact, "fact_rows", *COORDINATES)
    return coordinate_counts.join(
        get_expected_coordinates(listings, dim_listing), "listing_id", "left"
    )


def _is_coordinate_mismatch() -> Column:
    is_match = (col("latitude") == col("latitude_raw")) & (
        col("longitude") == col("longitude_raw")
    )
    return ~coalesce(is_match, lit(False))


def find_coordinate_mismatches(
    fact: DataFrame, listings: DataFrame, dim_listing: DataFrame
) -> DataFrame:
    """Return fact rows whose coordinates differ from the expected values, including rows without a listing.

    Each distinct combination of key and coordinates is compared once, and rows are fetched only for mismatches.
    """
    fact = materialize_unless_scan(fact)
    join_keys = ["listing_id", *COORDINATES]
    mismatches = _summarize_fact_coordinates(fact, listings, dim_listing).filter(
        _is_coordinate_mismatch()
    )
    mismatches = Selection.of(
        mismatches.withColumnRenamed("fact_rows", "count"), "listing_id"
    )
    candidates = mismatches.sieve(fact)
    expected = mismatches.rows.drop("count")
    return salted_lookup_join(
        candidates,
        expected,
        join_keys,
        fact.columns,
        "inner",
        nulls_match=True,
        counts=mismatches.rows,
    )


def reconcile_row_counts(calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """Return ``calendar_rows``, ``fact_rows`` and ``extra_rows`` per ``listing_id`` (the source id in both inputs)."""
    return _compare_counts(
        _count_by_listing(calendar, "calendar_rows"),
        _count_by_listing(fact, "fact_rows"),
    )


def _count_by_listing(df: DataFrame, count_col: str, *extra_keys: str) -> DataFrame:
    return df.groupBy("listing_id", *extra_keys).agg(count("*").alias(count_col))


def _compare_counts(calendar_counts: DataFrame, fact_counts: DataFrame) -> DataFrame:
    grouped = calendar_counts.unionByName(
        fact_counts, allowMissingColumns=True
    ).groupBy("listing_id")
    counts = grouped.agg(
        total("calendar_rows").alias("calendar_rows"),
        total("fact_rows").alias("fact_rows"),
    )
    return counts.withColumn("extra_rows", col("fact_rows") - col("calendar_rows"))


def build_check_report(
    sources: Sources, star: StarSchema, calendar_stats: Census | None = None
) -> DataFrame:
    """Return ``check_no``, ``check_name``, ``violations`` and ``passed`` for each of the four checks.

    The fact table is scanned once. Pass precomputed ``calendar_stats`` to avoid recounting the calendar rows.
    """
    calendar_counts = (
        sources.calendar.groupBy().count()
        if calendar_stats is None
        else calendar_stats.listings
    )
    fact_summary = _summarize_fact_coordinates(
        star.fact_daily_revenue, sources.listings, star.dim_listing
    )
    metrics = [
        find_missing_listing_ids(sources.listings, star.dim_listing).select(
            lit(1).alias("ids")
        ),
        find_missing_location_pairs(sources.listings, star.dim_location).select(
            lit(1).alias("pairs")
        ),
        fact_summary.select(
            "fact_rows",
            when(_is_coordinate_mismatch(), col("fact_rows")).alias("misplaced"),
        ),
        calendar_counts.select(col("count").alias("calendar_rows")),
    ]
    count_diff = F.abs(total("fact_rows") - total("calendar_rows"))
    violations = union_all(metrics).agg(
        array(total("ids"), total("pairs"), total("misplaced"), count_diff).alias("all")
    )
    return violations.select(posexplode("all").alias("place", "violations")).select(
        (col("place") + 1).alias("check_no"),
        get(lit(list(CHECK_NAMES)), "place").alias("check_name"),
        "violations",
        (col("violations") == 0).alias("passed"),
    )


def get_first_failure(report: DataFrame) -> Row | None:
    """Log and return the report's first failing row, or return None if all checks passed."""
    failure = min(report.filter(~col("passed")).collect(), default=None)
    if failure:
        log.warning(
            "The first failing check is %s, with %d violations",
            failure.check_name,
            failure.violations,
        )
    return failure


def offending_keys(check_name: str, sources: Sources, star: StarSchema) -> DataFrame:
    """Return the keys that violate a check. For the two fact table checks, ``listing_id`` is the surrogate key."""
    if check_name == "listing_ids":
        return find_missing_listing_ids(sources.listings, star.dim_listing)
    if check_name == "location_pairs":
        return find_missing_location_pairs(sources.listings, star.dim_location)
    if check_name == "fact_coordinates":
        return _summarize_fact_coordinates(
            star.fact_daily_revenue, sources.listings, star.dim_listing
        ).filter(_is_coordinate_mismatch())
    keys = star.dim_listing.select(col(BUSINESS_KEY).alias("listing_id"), SURROGATE_KEY)
    expected = equi_join(
        _count_by_listing(sources.calendar, "calendar_rows"),
        keys,
        ["listing_id"],
        nulls_match=True,
    )
    expected = expected.select(col(SURROGATE_KEY).alias("listing_id"), "calendar_rows")
    counts = _compare_counts(
        expected, _count_by_listing(star.fact_daily_revenue, "fact_rows")
    )
    return counts.filter(col("extra_rows") != 0)
