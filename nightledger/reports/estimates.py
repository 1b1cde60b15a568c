"""Bounded-size summaries for dashboards and audits: sketches, heavy hitters and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from nightledger.functions.dates import month_start
from nightledger.functions.parsing import parse_date
from nightledger.model.calendar import dated_rows, priced_rows, with_real_date
from nightledger.model.listings import get_listing_cities
from nightledger.operators.joins import equi_join, salted_lookup_join
from nightledger.storage.scratch import materialize_with_metrics

# 2^14 registers take at most 16 kB and give a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Initial oversampling factor: candidate rows considered per row of a month's sample.
CANDIDATES_PER_DRAW = 8


def occupancy_sketches(calendar: DataFrame, details: DataFrame) -> DataFrame:
    """Return the occupied row count and a HyperLogLog ``sketch`` of occupied listings per city and month."""
    occupied = dated_rows(calendar).filter(col("occupied_flag") == 1)
    return (
        occupied.groupBy("listing_id", month_start("date").alias("month"))
        .count()
        .join(get_listing_cities(details), "listing_id", "left")
        .groupBy("city", "month")
        .agg(
            F.sum("count").alias("occupied_rows"),
            hll_sketch_agg("listing_id", SKETCH_BITS).alias("sketch"),
        )
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct occupied listings per city and month, per city, per month and overall."""
    level = get(lit(["city_month", "city", "month", "all"]), grouping_id().cast("int"))
    combined = sketches.cube("city", "month").agg(
        level.alias("level"),
        F.sum("occupied_rows").alias("occupied_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    # Union each sketch with itself: its estimate depends on insertion order until it is merged with a full sketch.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch")).alias(
        "listings_estimate"
    )
    return combined.filter(col("occupied_rows") > 0).select(
        "level", "city", "month", "occupied_rows", estimate
    )


def estimate_price_quantiles(calendar: DataFrame, details: DataFrame) -> DataFrame:
    """Return approximate daily price quantiles per city and month. Each estimate is an observed price."""
    prices = priced_rows(with_real_date(calendar)).withColumn(
        "month", month_start("date")
    )
    estimates = percentile_approx(
        "daily_price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        salted_lookup_join(
            prices, get_listing_cities(details), ["listing_id"], ["row_no"]
        )
        .groupBy("city", "month")
        .agg(count("daily_price").alias("priced_rows"), estimates.alias("estimates"))
        .filter(col("priced_rows") > 0)
        .withColumns({name: col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def find_heavy_hitter_listings(
    calendar: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return listings that account for at least ``min_share`` of a month's rows.

    Partial aggregation leaves each task one row per listing and month to shuffle, so exact counts are cheap enough.
    """
    counts = (
        dated_rows(calendar)
        .groupBy(month_start("date").alias("month"), "listing_id")
        .count()
    )
    # Four-digit years have under 120,000 months, so the totals can be broadcast.
    totals = broadcast(counts.groupBy("month").agg(F.sum("count").alias("month_rows")))
    return (
        equi_join(counts, totals, ["month"], "inner", nulls_match=True)
        .filter(col("count") / col("month_rows") >= min_share)
        .select(
            "month", "listing_id", "month_rows", col("count").alias("rows_estimate")
        )
    )


def sample_for_audit(
    calendar: DataFrame, per_month: int = 200, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample stratified by month, weighted to represent each month's full row count.

    The rows with the lowest ``row_no`` hashes are selected. Only rows under a hash threshold are sorted. The threshold
    is raised until every month has enough rows, so it does not affect which rows are sampled.
    """
    by_date = calendar.groupBy("date").count()
    month_rows = col("month_rows")
    totals = by_date.groupBy(month_start(parse_date("date")).alias("month")).agg(
        F.sum("count").alias("month_rows")
    )
    sample_size = least(month_rows, lit(per_month))
    totals, expected = materialize_with_metrics(totals, winners=F.sum(sample_size))
    # Four-digit years have under 120,000 months, so the totals can be broadcast.
    df = calendar.withColumn("month", month_start(parse_date("date")))
    df = equi_join(df, broadcast(totals), ["month"], "inner", nulls_match=True)

    row_hash = xxhash64("row_no", lit(seed))
    num_candidates = CANDIDATES_PER_DRAW * per_month
    rank = row_number().over(Window.partitionBy("month").orderBy(row_hash, "row_no"))
    while True:
        candidates = df.filter(row_hash / 2.0**64 + 0.5 <= num_candidates / month_rows)
        sample, actual = materialize_with_metrics(
            candidates.withColumn("place", rank).filter(col("place") <= per_month)
        )
        if actual["rows"] >= (expected["winners"] or 0):
            weight = (month_rows / sample_size).alias("weight")
            return sample.select(
                "row_no", "month", "listing_id", "date", "available", "price", weight
            )
        num_candidates *= 4
