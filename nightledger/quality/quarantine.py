"""Quarantine source rows that would fail a load.

The calendar is never copied. A single pass aggregates it per listing, which is enough to determine the unknown
listings, the dates of valid rows and the rejected row count for each reason.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from nightledger.model.calendar import clean_calendar
from nightledger.model.census import Census
from nightledger.model.star import StarSchema, build_star
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.selection import Selection
from nightledger.operators.sizing import repartition_small_input
from nightledger.sources.tables import Sources
from nightledger.storage.scratch import materialize

UNKNOWN_LISTING = "unknown_listing"
MALFORMED_DATE = "malformed_date"
MALFORMED_PRICE = "malformed_price"


@dataclass(frozen=True)
class ValidatedSources:
    """Sources split into valid rows, which pass all checks, and rows rejected with a ``reason``.

    ``tallies`` holds, per ``listing_id`` and ``reason``, the ``count`` of calendar rows, their first ``row_no``, and
    the ``dates`` of the valid rows.
    """

    sources: Sources
    listings: DataFrame
    tallies: DataFrame

    @cached_property
    def kept(self) -> Sources:
        valid_ids = self._kept_listings.select(col("id").alias("listing_id"))
        calendar = self._readable_calendar.join(valid_ids, "listing_id", "left_semi")
        return replace(self.sources, listings=self._kept_listings, calendar=calendar)

    @cached_property
    def census(self) -> Census:
        """Per-listing row counts and distinct dates of the valid calendar rows."""
        valid = self.tallies.filter(isnull("reason"))
        return Census(
            valid.select("listing_id", "count"),
            valid.select(explode("dates").alias("full_date")).distinct(),
        )

    def star(self) -> StarSchema:
        """Build the star schema from valid rows, reusing the fact table's join to filter out unknown listings."""
        star = build_star(
            replace(self.kept, calendar=self._readable_calendar), self.census
        )
        return replace(
            star,
            fact_daily_revenue=star.fact_daily_revenue.filter(isnotnull("listing_id")),
        )

    def rejected(self) -> dict[str, DataFrame]:
        """Return the rejected rows by source, with their original values and rejection ``reason``."""
        orphans = (
            self.tallies.filter(col("reason") == UNKNOWN_LISTING)
            .groupBy("listing_id", "reason")
            .sum("count")
        )
        orphans = Selection.of(
            orphans.toDF("listing_id", "reason", "count"), "listing_id"
        )
        calendar = self.sources.calendar
        parsed = clean_calendar(
            repartition_small_input(calendar, "row_no").withColumn(
                "original", struct(*calendar.columns)
            )
        )
        candidates = orphans.hint(
            parsed.select("original.*", calendar_rejection_reason().alias("flaw")),
            "may_be_stray",
        )
        candidates = candidates.filter(isnotnull("flaw") | col("may_be_stray"))
        flagged = salted_lookup_join(
            candidates,
            orphans.rows,
            ["listing_id"],
            ["row_no"],
            nulls_match=True,
            counts=orphans.rows,
        )
        flagged = flagged.select(
            *calendar.columns, coalesce("reason", "flaw").alias("reason")
        )
        listings = self.listings.select(*self.sources.listings.columns, "reason")
        return {
            "listings": listings.dropna(subset="reason"),
            "calendar": flagged.dropna(subset="reason"),
        }

    def summary(self) -> DataFrame:
        """Return the rejected row count, distinct listing count and first row number per source and reason."""
        listings = self.listings.select(
            lit("listings").alias("source"), "reason", "id", "row_no", lit(1)
        )
        calendar = self.tallies.select(
            lit("calendar").alias("source"), "reason", "listing_id", "row_no", "count"
        )
        rejected = calendar.union(listings).filter(isnotnull("reason"))
        return rejected.groupBy("source", "reason").agg(
            F.sum("count").alias("rejected_rows"),
            count_distinct("listing_id").alias("listings"),
            F.min("row_no").alias("first_row_no"),
        )

    @property
    def _kept_listings(self) -> DataFrame:
        return self.listings.filter(isnull("reason")).select(
            *self.sources.listings.columns
        )

    @cached_property
    def _readable_calendar(self) -> DataFrame:
        calendar = self.sources.calendar
        # Filter with a generator to block predicate pushdown, which would make Spark parse every value twice.
        row_if_valid = when(
            calendar_rejection_reason().isNull(), array(struct(*calendar.columns))
        )
        return clean_calendar(repartition_small_input(calendar, "row_no")).select(
            inline(row_if_valid)
        )


def validate_sources(sources: Sources) -> ValidatedSources:
    sources.validate()
    listings = materialize(_validate_listings(sources.listings))
    valid_ids = listings.filter(isnull("reason")).select(
        col("id").alias("listing_id"), lit(True).alias("is_known")
    )
    calendar = clean_calendar(repartition_small_input(sources.calendar, "row_no"))
    calendar_stats = calendar.groupBy(
        "listing_id", calendar_rejection_reason().alias("reason")
    ).agg(
        count("*").alias("count"),
        F.min("row_no").alias("row_no"),
        collect_set("date").alias("dates"),
        bool_or(isnull("date")).alias("has_undated"),
    )
    dates = when(
        col("has_undated"), array_append("dates", lit(None).cast("date"))
    ).otherwise(col("dates"))
    flagged_stats = calendar_stats.join(valid_ids, "listing_id", "left").select(
        "listing_id",
        when(isnull("is_known"), UNKNOWN_LISTING)
        .otherwise(col("reason"))
        .alias("reason"),
        "count",
        "row_no",
        dates.alias("dates"),
    )
    return ValidatedSources(sources, listings, materialize(flagged_stats))


def calendar_rejection_reason() -> Column:
    """Return the rejection reason for a cleaned calendar row, regardless of its listing, or null if it is valid."""
    return when(col("bad_date"), MALFORMED_DATE).when(col("bad_price"), MALFORMED_PRICE)


def listing_rejection_reason() -> Column:
    """Return the rejection reason for a listing row or listing update, or null if it is valid."""
    missing_coordinates = isnull("latitude") | isnull("longitude")
    return when(isnull("id"), "missing_id").when(
        missing_coordinates, "missing_coordinates"
    )


def _validate_listings(listings: DataFrame) -> DataFrame:
    reason = listing_rejection_reason()
    first_rows = (
        listings.filter(reason.isNull())
        .groupBy("id")
        .agg(F.min("row_no").alias("row_no"))
    )
    # Join on the unique row number to avoid skew from heavily duplicated ids.
    flagged = listings.join(
        first_rows.select("row_no", lit(True).alias("is_first")), "row_no", "left"
    )
    return flagged.withColumn(
        "reason", reason.when(isnull("is_first"), "repeated_id")
    ).drop("is_first")
