"""Anomaly detection for well-formed but suspect data: misspelt neighbourhoods, price outliers, duplicate listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from nightledger.functions.text import normalize_name
from nightledger.model.calendar import priced_rows
from nightledger.model.listings import (
    borough_lookup,
    get_listing_places,
    get_first_per_listing,
)
from nightledger.operators.components import connected_components
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.quantiles import exact_quantiles
from nightledger.operators.similarity import find_closest_text
from nightledger.storage.scratch import materialize


def unmatched_neighbourhoods(
    details: DataFrame, neighbourhoods: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return names missing from the borough lookup, each with its closest match within ``max_distance``, if any."""
    lookup = borough_lookup(neighbourhoods).filter(col("neighborhood") != "")
    counts = (
        get_listing_places(details)
        .groupBy("neighborhood")
        .agg(count("*").alias("listings"))
    )
    unmatched = materialize(
        counts.filter(col("neighborhood") != "").join(
            lookup, "neighborhood", "left_anti"
        )
    )
    closest_matches = find_closest_text(unmatched, lookup, "neighborhood", max_distance)
    boroughs = lookup.withColumnRenamed("neighborhood", "closest")
    suggestions = salted_lookup_join(
        closest_matches, boroughs, ["closest"], spread_by=["neighborhood"]
    )
    return unmatched.join(suggestions, "neighborhood", "left").select(
        "neighborhood",
        "listings",
        col("closest").alias("suggestion"),
        "distance",
        "borough",
    )


def find_price_outliers(calendar: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return rows whose price is not positive, or more than ``factor`` times above or below their listing's median."""
    price = col("daily_price")
    median = col("median_price")
    df = priced_rows(calendar.filter(col("listing_id").isNotNull())).select(
        "row_no", "listing_id", "daily_price"
    )
    positive_df = df.withColumn("daily_price", when(price > 0, price))
    medians = exact_quantiles(
        positive_df,
        ["listing_id"],
        "daily_price",
        {"median_price": 0.5},
        bands_per_doubling=16,
    )
    too_high = price > median * factor
    too_low = price < median / factor
    reason = (
        when(price <= 0, "not_positive").when(too_high, "high").when(too_low, "low")
    )
    flagged = salted_lookup_join(
        df, medians.drop("count"), ["listing_id"], ["row_no"]
    ).withColumn("reason", reason)
    return flagged.filter(col("reason").isNotNull()).select(
        *df.columns, "median_price", "reason"
    )


def find_duplicate_groups(listings: DataFrame) -> DataFrame:
    """Group each host's listing ids that share coordinates or a normalized name, including transitive matches.

    Each coordinate pair and name is represented by its lowest listing id, so the graph has at most one edge per
    listing regardless of how many listings share a location.
    """
    deduped = get_first_per_listing(
        listings, "host_id", "name", "latitude", "longitude"
    )
    deduped = materialize(
        deduped.withColumn("name", nullif(normalize_name("name"), lit("")))
    )
    group_size = count("*").alias("group_size")
    has_duplicates = col("group_size") > 1
    edges = deduped
    for min_id_col, keys in {
        "by_spot": ["host_id", "latitude", "longitude"],
        "by_name": ["host_id", "name"],
    }.items():
        groups = (
            deduped.dropna(subset=keys)
            .groupBy(*keys)
            .agg(F.min("listing_id").alias(min_id_col), group_size)
        )
        edges = salted_lookup_join(
            edges,
            groups.filter(has_duplicates).drop("group_size"),
            keys,
            ["listing_id"],
        )
    edges = materialize(edges.select("listing_id", "by_spot", "by_name"))

    nodes = edges.select(
        "listing_id", coalesce("by_spot", "by_name", "listing_id").alias("node")
    )
    grouped = salted_lookup_join(
        nodes,
        connected_components(edges, "by_spot", "by_name"),
        ["node"],
        ["listing_id"],
    )
    grouped = grouped.select(
        "listing_id", coalesce("component", "node").alias("group_id")
    )
    group_sizes = grouped.groupBy("group_id").agg(group_size).filter(has_duplicates)
    with_sizes = salted_lookup_join(
        grouped, group_sizes, ["group_id"], ["listing_id"]
    ).fillna({"group_size": 1})
    return with_sizes.select("listing_id", "group_id", "group_size")
