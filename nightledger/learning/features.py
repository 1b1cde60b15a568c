"""Feature engineering for listings and nights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lit,
    month,
    quarter,
    try_divide,
    when,
    zeroifnull,
)

from nightledger.functions.dates import iso_weekday
from nightledger.functions.numbers import clip, log_price
from nightledger.model.dimensions import COORDINATES
from nightledger.model.listings import get_listing_places, get_first_per_listing
from nightledger.operators.joins import salted_lookup_join
from nightledger.storage.scratch import materialize

DEMAND_FEATURES = ("local_month", "weekday", "room_type", "city_quarter")

# Weight of the parent group's mean when smoothing a narrower peer group, as a pseudo-count of listings.
_PARENT_GROUP_WEIGHT = 3


def is_held_out(key: str, modulus: int) -> Column:
    """Flag holdout rows, which are excluded from training and used to measure model error."""
    return col(key) % modulus == 0


def grid_cell_id(cells_per_degree: int) -> Column:
    return concat_ws(
        "/", *(floor(col(name) * cells_per_degree) for name in COORDINATES)
    )


def build_listing_features(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per listing with its location, type, size and price. ``area`` is set even without details."""
    unique_listings = get_first_per_listing(
        listings, "room_type", *COORDINATES, "price"
    )
    enriched = unique_listings.join(
        get_listing_places(details, "property_type", "accommodates", "bedrooms"),
        "listing_id",
        "left",
    )
    return enriched.withColumns(
        {
            "district": concat_ws("/", "city", "neighborhood"),
            "area": grid_cell_id(1),
            "log_price": log_price("price"),
        }
    )


def with_price_gap(listings: DataFrame, *peer_groups: Sequence[str]) -> DataFrame:
    """Add ``peer_log_price``, the mean log price of a listing's peers, and ``price_gap``, its own minus that mean.

    Groups are ordered from broadest to narrowest. Each mean is shrunk towards its parent's, more so for small groups.
    """
    listings = materialize(listings)
    own_log_price = col("log_price")
    parent_mean = col("peer_log_price")
    # Leave-one-out: exclude each listing from its own peer statistics.
    peer_count = col("peers") - own_log_price.isNotNull().cast("int")
    peer_sum = col("peer_sum") - zeroifnull(own_log_price)
    smoothed_mean = (peer_sum + _PARENT_GROUP_WEIGHT * parent_mean) / (
        peer_count + _PARENT_GROUP_WEIGHT
    )

    df = listings.withColumn("peer_log_price", lit(None).cast("double"))
    for group in peer_groups:
        totals = listings.groupBy(*group).agg(
            F.sum(own_log_price).alias("peer_sum"), count(own_log_price).alias("peers")
        )
        df = (
            salted_lookup_join(df, totals, group, ["listing_id"], nulls_match=True)
            .withColumn(
                "peer_log_price",
                coalesce(smoothed_mean, try_divide(peer_sum, peer_count), parent_mean),
            )
            .drop("peer_sum", "peers")
        )
    # Round to one decimal so that many listings share a value, reducing the number of distinct training rows.
    return materialize(
        df.withColumn(
            "price_gap",
            F.round(clip(own_log_price - col("peer_log_price"), -1.0, 1.0), 1),
        )
    )


def with_demand_features(listing_nights: DataFrame) -> DataFrame:
    """Add the ``DEMAND_FEATURES``. Southern hemisphere months are shifted by six to align seasons across cities."""
    month_offset = when(col("latitude") < 0, 6).otherwise(0)
    return listing_nights.withColumns(
        {
            "local_month": (month("date") + month_offset) % 12,
            "weekday": iso_weekday("date"),
            "city_quarter": concat_ws("/", "city", quarter("date")),
        }
    )
