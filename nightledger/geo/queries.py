"""Geospatial queries over the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.geo import boundaries, proximity
from nightledger.sources import geojson
from nightledger.sources.tables import SourceTables


def listing_boundary_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the polygon containing each listing and compare it with the listing's stated neighbourhood."""
    tables = SourceTables(spark, data_dir)
    return boundaries.match_listings_to_boundaries(
        tables.listings,
        tables.listings_details,
        geojson.features(tables.boundary_files),
    )


def boundary_listing_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, listing density and median price of each neighbourhood polygon."""
    tables = SourceTables(spark, data_dir)
    return boundaries.listing_density(
        tables.listings, geojson.features(tables.boundary_files)
    )


def nearest_comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest competitors within two kilometres."""
    return proximity.nearest_competitors(SourceTables(spark, data_dir).listings)


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters with at least five listings within a fifty-metre radius."""
    return proximity.find_hotspots(SourceTables(spark, data_dir).listings)


def revenue_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and occupancy per heat-map cell at three zoom levels."""
    tables = SourceTables(spark, data_dir)
    return proximity.revenue_grid(tables.calendar, tables.listings)
