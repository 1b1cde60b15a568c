"""Proximity analysis of listings, independent of official boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, floor, isnotnull, lit

from nightledger.functions.sphere import is_valid_coordinate
from nightledger.model.calendar import priced_rows
from nightledger.model.dimensions import COORDINATES
from nightledger.model.listings import get_first_per_listing
from nightledger.model.measures import (
    aggregate_nights,
    occupancy_rate,
    sum_columns,
    with_revenue,
)
from nightledger.operators.density import density_clusters
from nightledger.operators.nearest import nearest_neighbours

ZOOM_LEVELS = (10, 100, 1000)


def nearest_competitors(
    listings: DataFrame, k: int = 5, max_distance_m: float = 2000.0
) -> DataFrame:
    """Find each listing's ``k`` nearest neighbours of the same room type, with both default prices."""
    points = get_first_per_listing(listings, "room_type", *COORDINATES, "price").filter(
        isnotnull("room_type") & is_valid_coordinate()
    )
    return nearest_neighbours(
        points, "listing_id", ["room_type"], ["price"], k, max_distance_m
    ).select(
        "listing_id",
        "place",
        col("neighbour.listing_id").alias("neighbour_id"),
        "distance_m",
        "price",
        col("neighbour.price").alias("neighbour_price"),
    )


def find_hotspots(
    listings: DataFrame, radius_m: float = 50.0, min_listings: int = 5
) -> DataFrame:
    """Find density-based clusters of listings that have ``min_listings`` (counting themselves) within ``radius_m``."""
    points = get_first_per_listing(listings, *COORDINATES).filter(is_valid_coordinate())
    return density_clusters(
        points, "listing_id", radius_m, min_listings
    ).withColumnRenamed("cluster", "hotspot_id")


def revenue_grid(
    calendar: DataFrame,
    listings: DataFrame,
    cells_per_degree: Sequence[int] = ZOOM_LEVELS,
) -> DataFrame:
    """Aggregate listings, nights, occupancy and revenue per grid cell at each zoom level."""
    zoom = col("cells_per_degree")
    return (
        with_revenue(aggregate_nights(priced_rows(calendar)), listings, *COORDINATES)
        .filter(is_valid_coordinate())
        .withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .groupBy(
            zoom,
            floor(col("latitude") * zoom).cast("int").alias("cell_y"),
            floor(col("longitude") * zoom).cast("int").alias("cell_x"),
        )
        .agg(
            count("*").alias("listings"),
            *sum_columns("nights"),
            occupancy_rate(),
            *sum_columns("revenue")
        )
    )
