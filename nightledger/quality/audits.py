"""Star schema audits for keys, dates, flags and prices, which the four reconciliation checks do not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    when,
)

from nightledger.functions.dates import month_start
from nightledger.functions.numbers import total
from nightledger.model.calendar import clean_calendar
from nightledger.model.dimensions import BUSINESS_KEY, COORDINATES, SURROGATE_KEY
from nightledger.model.star import FACT, StarSchema
from nightledger.operators.joins import find_missing_keys
from nightledger.operators.merge import union_all


def build_integrity_report(star: StarSchema) -> DataFrame:
    """Count violations of each primary and foreign key constraint, which Parquet tables cannot enforce."""
    fact = star.fact_daily_revenue
    listing_keys = star.dim_listing.withColumnRenamed(SURROGATE_KEY, "listing_id")
    rules = {
        ("dim_listing", "keys_are_1_to_n"): _count_sequence_violations(
            star.dim_listing, SURROGATE_KEY
        ),
        ("dim_listing", "business_key_is_unique"): _count_duplicate_rows(
            star.dim_listing, BUSINESS_KEY
        ),
        ("dim_location", "coordinates_are_unique"): _count_duplicate_rows(
            star.dim_location, *COORDINATES
        ),
        ("dim_date", "keys_are_1_to_n"): _count_sequence_violations(
            star.dim_date, "date_id"
        ),
        ("dim_date", "date_is_unique"): _count_duplicate_rows(
            star.dim_date, "full_date"
        ),
        (FACT, "listing_exists"): _count_orphan_rows(fact, listing_keys, "listing_id"),
        (FACT, "location_exists"): _count_orphan_rows(
            fact, star.dim_location, *COORDINATES
        ),
        (FACT, "date_exists"): _count_orphan_rows(fact, star.dim_date, "date_id"),
    }
    return union_all(
        count_df.toDF("violations").select(
            lit(table).alias("table_name"), lit(rule).alias("rule"), "violations"
        )
        for (table, rule), count_df in rules.items()
    )


def _count_duplicate_rows(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().agg(total(col("count") - 1))


def _count_sequence_violations(df: DataFrame, key_col: str) -> DataFrame:
    """Count rows with a null, non-positive or duplicate key, plus values missing from the key sequence."""
    valid_key_count = count_distinct(when(col(key_col) > 0, col(key_col)))
    return df.agg(
        (count("*") - valid_key_count)
        + (greatest(F.max(key_col), lit(0)) - valid_key_count)
    )


def _count_orphan_rows(
    fact: DataFrame, dimension: DataFrame, *join_keys: str
) -> DataFrame:
    return find_missing_keys(fact, dimension, join_keys).agg(total("source_rows"))


def reconcile_measures(
    calendar: DataFrame, fact: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compare monthly row counts, occupied row counts and daily price totals between the calendar and fact table."""
    source = clean_calendar(calendar).select(
        "date", "occupied_flag", "price", lit("calendar").alias("side")
    )
    target = fact.join(broadcast(dim_date), "date_id", "left").select(
        col("full_date").alias("date"),
        "occupied_flag",
        col("daily_price").alias("price"),
        lit("fact").alias("side"),
    )
    measures = {
        "rows": lit(1),
        "occupied": col("occupied_flag"),
        "prices": col("price"),
    }
    totals = [
        total(when(col("side") == side, measure)).alias(f"{side}_{name}")
        for name, measure in measures.items()
        for side in ("calendar", "fact")
    ]

    def abs_diff(name: str) -> Column:
        return F.abs(col(f"fact_{name}") - col(f"calendar_{name}"))

    # Allow a tolerance because floating-point sums depend on the order of addition.
    prices_match = abs_diff("prices") <= 0.005 + 1e-9 * F.abs("calendar_prices")
    monthly = (
        source.unionByName(target)
        .groupBy(month_start("date").alias("month"))
        .agg(*totals)
    )
    return monthly.withColumn(
        "agrees", (abs_diff("rows") + abs_diff("occupied") == 0) & prices_match
    )
