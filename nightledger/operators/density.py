"""Exact density clustering (DBSCAN) on the sphere, avoiding all-pairs comparisons in dense areas.

Space is partitioned into cubes small enough that all points in a cube are neighbours. A cube with enough points is
therefore all core and is treated as one *unit*; elsewhere each site (distinct location) is its own unit. Sites count
their neighbours by joining to the surrounding cubes. A cube with many sites is represented by a bounding box, which is
counted whole if fully in range, pruned if fully out of range, and subdivided only if partially in range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from nightledger.functions.sphere import (
    AXES,
    to_cartesian,
    chord_m,
    squared_length,
    normalize_longitude,
)
from nightledger.operators.components import connected_components
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.merge import union_all
from nightledger.operators.sizing import repartition_small_input
from nightledger.storage.scratch import materialize, materialize_with_metrics

# A cube with more sites than this is represented by its bounding box.
CROWDED_SITES = 32
# Each level divides a cube's side by this. At the last level, sides are micrometres and sites are compared one by one.
_DIVISIONS = 4
_LEVELS = 12
_SITE_KEY = ["latitude", "site_longitude"]


def density_clusters(
    points: DataFrame, point_id: str, radius_m: float, min_points: int
) -> DataFrame:
    """Compute each point's ``near_count``, ``role`` (core, border or noise) and ``cluster``.

    A cluster's id is its minimum core id. Border points take the minimum cluster id in range and never merge clusters.
    """
    radius = chord_m(radius_m)
    normalized_points = points.select(
        point_id, "latitude", normalize_longitude().alias("site_longitude")
    )
    sites = materialize(
        _aggregate_sites(normalized_points, point_id, radius, min_points)
    )
    # The number of units within a site's radius is bounded, so the collected set stays small at any point count.
    neighbour_stats = materialize(
        _find_nearby_units(sites, radius)
        .groupBy("site", "unit")
        .agg(
            F.sum("weight").alias("near_count"),
            collect_set("near_unit").alias("near_units"),
        )
        .withColumn("is_core", col("near_count") >= min_points)
    )
    role = (
        when(col("is_core"), "core")
        .when(isnotnull("cluster"), "border")
        .otherwise("noise")
    )
    site_labels = (
        salted_lookup_join(
            neighbour_stats, _assign_clusters(neighbour_stats), ["unit"], ["site"]
        )
        .join(sites.select("site", *_SITE_KEY), "site")
        .select(*_SITE_KEY, "near_count", role.alias("role"), "cluster")
    )
    return salted_lookup_join(
        normalized_points, site_labels, _SITE_KEY, [point_id], "inner"
    ).drop(*_SITE_KEY)


def _aggregate_sites(
    points: DataFrame, point_id: str, radius: float, min_points: int
) -> DataFrame:
    """Return one row per location with its minimum id (``site``), point count (``weight``), position and ``unit``."""
    sites = points.groupBy(*_SITE_KEY).agg(
        F.min(point_id).alias("site"), count("*").alias("weight")
    )
    sites = sites.withColumns(to_cartesian(longitude="site_longitude")).withColumn(
        "cube", _cube_key(radius, level=0)
    )
    cubes = sites.groupBy("cube").agg(
        F.min("site").alias("unit"), F.sum("weight").alias("points")
    )
    dense_cubes = cubes.filter(col("points") >= min_points).drop("points")
    return (
        salted_lookup_join(sites, dense_cubes, ["cube"], ["site"])
        .withColumn("unit", coalesce("unit", "site"))
        .drop("cube")
    )


def _assign_clusters(neighbour_stats: DataFrame) -> DataFrame:
    """Assign a ``cluster`` to each unit that is core or neighbours a core unit."""
    core_units = (
        neighbour_stats.filter("is_core").select(col("unit").alias("node")).distinct()
    )
    neighbours = neighbour_stats.select(
        "unit", "is_core", explode("near_units").alias("node")
    ).distinct()
    core_neighbours = neighbours.join(core_units, "node")
    labelled = core_neighbours.join(
        connected_components(core_neighbours.filter("is_core"), "unit", "node"),
        "node",
        "left",
    )
    return labelled.groupBy("unit").agg(
        F.min(coalesce("component", "node")).alias("cluster")
    )


def _cube_index(position: Column, radius: float, level: int) -> Column:
    """Return the index on one axis. Level 0 sides are half the radius; exact power-of-two scaling nests the levels."""
    return floor(position / (radius / 2) * float(_DIVISIONS) ** level)


def _cube_key(radius: float, level: int, prefix: str = "") -> Column:
    return struct(
        *(_cube_index(col(prefix + axis), radius, level).alias(axis) for axis in AXES)
    )


def _find_nearby_units(sites: DataFrame, radius: float) -> DataFrame:
    """Return ``site``, ``unit``, ``near_unit`` and ``weight``, a count of ``near_unit`` points in the site's range."""
    query_sites = repartition_small_input(sites, "site").select(
        "site", "unit", *AXES, _cube_key(radius, level=-1).alias("parent")
    )
    remaining, matches = sites, []
    for level in range(_LEVELS + 1):
        contents, remaining = _build_level_contents(remaining, radius, level)
        candidates = salted_lookup_join(
            query_sites, contents, ["parent"], ["site"], "inner"
        )
        offsets = [
            (col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"))
            for axis in AXES
        ]
        min_dist_sq = squared_length(
            greatest(below, above, lit(0.0)) for below, above in offsets
        )
        max_dist_sq = squared_length(least(below, above) for below, above in offsets)
        box_to_split = when(max_dist_sq > radius**2, col("box")).alias("parent")
        in_range = candidates.filter(min_dist_sq <= radius**2).groupBy(
            "site", "unit", *AXES, "near_unit", box_to_split
        )
        in_range, metrics = materialize_with_metrics(
            in_range.agg(F.sum("weight").alias("weight")), cut=count("parent")
        )
        matches.append(
            in_range.filter(isnull("parent")).select(
                "site", "unit", "near_unit", "weight"
            )
        )
        if not metrics["cut"]:
            break
        query_sites = repartition_small_input(
            in_range.filter(isnotnull("parent")), "site"
        ).select("site", "unit", *AXES, "parent")
    return union_all(matches)


def _build_level_contents(
    sites: DataFrame, radius: float, level: int
) -> tuple[DataFrame, DataFrame]:
    """Return a level's bounding boxes and individual sites keyed by ``parent``, and the sites inside the boxes."""
    sites = sites.withColumn("box", _cube_key(radius, level))
    bounds = [
        agg_func(axis).alias(f"{side}_{axis}")
        for axis in AXES
        for side, agg_func in (("low", F.min), ("high", F.max))
    ]
    boxes = (
        sites.groupBy("box")
        .agg(
            F.min("unit").alias("near_unit"),
            F.sum("weight").alias("weight"),
            count("*").alias("sites"),
            *bounds,
        )
        .filter((col("sites") > CROWDED_SITES) & lit(level < _LEVELS))
    )
    classified_sites = materialize(
        salted_lookup_join(sites, boxes.select("box", "sites"), ["box"], ["site"])
    )
    point_bounds = [
        col(axis).alias(f"{side}_{axis}") for axis in AXES for side in ("low", "high")
    ]
    individual_sites = classified_sites.filter(isnull("sites")).select(
        col("unit").alias("near_unit"), "weight", *point_bounds
    )
    contents = _with_parent(
        union_all([boxes.drop("sites"), individual_sites]), radius, level
    )
    return contents, classified_sites.filter(isnotnull("sites")).drop("box", "sites")


def _with_parent(contents: DataFrame, radius: float, level: int) -> DataFrame:
    if level:
        return contents.withColumn(
            "parent", _cube_key(radius, level - 1, prefix="low_")
        )
    # A site joins only on its own parent cube, so level 0 is replicated to every parent cube in range.
    margin = radius * (1 + 1e-9)
    for axis in AXES:
        first_index = _cube_index(col(f"low_{axis}") - margin, radius, level=-1)
        last_index = _cube_index(col(f"high_{axis}") + margin, radius, level=-1)
        contents = contents.withColumn(axis, explode(sequence(first_index, last_index)))
    return contents.withColumn("parent", struct(*AXES)).drop(*AXES)
