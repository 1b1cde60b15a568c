"""Spatial joins of listings to official neighbourhood polygons, treating longitude and latitude as planar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    cos,
    count,
    flatten,
    lit,
    radians,
    try_divide,
)

from nightledger.functions.text import normalize_name
from nightledger.model.dimensions import COORDINATES
from nightledger.model.listings import get_listing_places, get_first_per_listing
from nightledger.operators import polygons
from nightledger.operators.dedup import first_per_key
from nightledger.operators.quantiles import exact_quantiles
from nightledger.storage.scratch import materialize

KM_PER_DEGREE = 111.195
FEATURE_KEY = ["file_id", "feature_no"]


def _join_listings_to_polygons(
    points: DataFrame, features: DataFrame, *extra_columns: str
) -> DataFrame:
    return polygons.points_in_shapes(
        points,
        "listing_id",
        "longitude",
        "latitude",
        features,
        [*FEATURE_KEY, *extra_columns],
    )


def match_listings_to_boundaries(
    listings: DataFrame, details: DataFrame, features: DataFrame
) -> DataFrame:
    """Return the first feature containing each listing and whether its name matches the stated neighbourhood."""
    points = get_first_per_listing(listings, *COORDINATES)
    first_matches = first_per_key(
        _join_listings_to_polygons(points, features, "neighbourhood").drop(
            *COORDINATES
        ),
        ["listing_id"],
        FEATURE_KEY,
    )
    return (
        points.join(first_matches, "listing_id", "left")
        .join(get_listing_places(details), "listing_id", "left")
        .withColumns(
            {"found": normalize_name("neighbourhood"), "stated": col("neighborhood")}
        )
        .select(
            "listing_id",
            *FEATURE_KEY,
            "found",
            "stated",
            (col("found") == col("stated")).alias("agrees")
        )
    )


def listing_density(listings: DataFrame, features: DataFrame) -> DataFrame:
    """Compute each polygon feature's area, listing count, listings per square kilometre and median default price."""
    polygon_features = features.filter(
        col("geometry_type").isin("Polygon", "MultiPolygon")
    )
    shapes = materialize(
        polygon_features.select(*FEATURE_KEY, "neighbourhood", "polygons")
    )
    matches = _join_listings_to_polygons(
        get_first_per_listing(listings, *COORDINATES, "price"), shapes
    )
    price_counts = materialize(
        matches.groupBy(*FEATURE_KEY, "price").agg(count("*").alias("listings"))
    )
    listing_counts = price_counts.groupBy(*FEATURE_KEY).agg(
        F.sum("listings").alias("listings")
    )
    medians = exact_quantiles(
        price_counts,
        FEATURE_KEY,
        "price",
        {"median_price": 0.5},
        weight=col("listings"),
    )

    latitudes = polygons.axis_values(flatten(flatten("polygons")), 1)
    longitude_scale = cos(radians((array_min(latitudes) + array_max(latitudes)) / 2))
    area_km2 = coalesce(
        polygons.area(col("polygons")) * KM_PER_DEGREE**2 * longitude_scale, lit(0.0)
    )
    return (
        shapes.select(*FEATURE_KEY, "neighbourhood", area_km2.alias("area_km2"))
        .join(listing_counts, FEATURE_KEY, "left")
        .fillna({"listings": 0})
        .withColumn("listings_per_km2", try_divide("listings", "area_km2"))
        .join(medians.drop("count"), FEATURE_KEY, "left")
    )
