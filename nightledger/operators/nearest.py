"""Exact nearest neighbour search on a sphere, with a per-point cost that does not grow with point density.

1. Group points with identical coordinates into one *site*, keeping only the lowest ids that can qualify as neighbours.
2. Sort sites along a Z-order curve. Adjacent sites on the curve give each site a *search radius*: an upper bound on
   the distance to its true nearest neighbours.
3. Search the grid cells within each site's radius. The cell size scales with that radius, from metres in dense areas
   to kilometres in sparse ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from nightledger.functions.literals import array_literal
from nightledger.functions.sphere import (
    AXES,
    to_cartesian,
    chord_m,
    great_circle_m,
    squared_length,
    normalize_longitude,
)
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.numbering import with_row_number
from nightledger.operators.sizing import repartition_small_input
from nightledger.storage.scratch import materialize_with_metrics

# Floating-point errors in positions are a thousand times smaller than this tolerance.
_TOLERANCE_M = 1e-6
_SITES_PER_WINDOW = 1 << 14
# Shifts and masks that interleave the bits of a 32-bit integer with zeros (Morton encoding).
_BIT_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    group_cols: Sequence[str],
    payload_cols: Sequence[str],
    k: int,
    max_metres: float,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours with the same ``group_cols``, breaking ties by lowest id.

    Points must have a valid ``latitude`` and ``longitude``. The result has the input columns, ``place`` (the 1-based
    rank), ``distance_m`` and ``neighbour``, a struct of the neighbour's id and ``payload_cols``.
    """
    site_keys = [*group_cols, "latitude", "site_longitude"]
    normalized = points.withColumn("site_longitude", normalize_longitude())
    # Keep one extra candidate at every step, since each point appears among its own site's nearest neighbours.
    limit = k + 1
    members = (
        _top_n_per_key(normalized, site_keys, [id_col], limit)
        .groupBy(*site_keys)
        .agg(collect_list(struct(id_col, *payload_cols)).alias("members"))
    )
    sites = with_row_number(
        _with_z_order_key(members),
        [*group_cols, "curve", "latitude", "site_longitude"],
        "site",
    )
    sites = sites.withColumns(to_cartesian(longitude="site_longitude"))

    endpoints = map(
        col, ("latitude", "site_longitude", "other.latitude", "other.site_longitude")
    )
    candidates = (
        _find_candidate_pairs(sites, group_cols, limit, max_metres)
        .select(
            *site_keys,
            great_circle_m(*endpoints).alias("distance_m"),
            explode("other.members").alias("neighbour"),
        )
        .filter(col("distance_m") <= max_metres)
    )
    site_neighbours = (
        _top_n_per_key(
            candidates, site_keys, ["distance_m", f"neighbour.{id_col}"], limit
        )
        .groupBy(*site_keys)
        .agg(
            sort_array(collect_list(struct("distance_m", "neighbour"))).alias("nearest")
        )
    )

    neighbours = F.filter(
        "nearest", lambda entry: entry["neighbour"][id_col] != col(id_col)
    )
    joined = salted_lookup_join(
        normalized, site_neighbours, site_keys, [id_col], "inner"
    )
    joined = joined.select(
        *points.columns, posexplode(F.slice(neighbours, 1, k)).alias("place", "entry")
    )
    return joined.select(*points.columns, (col("place") + 1).alias("place"), "entry.*")


def _top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark applies the limit per task before the shuffle, so skew is harmless."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def _with_z_order_key(sites: DataFrame) -> DataFrame:
    steps_per_degree = (2**31 - 1) / 360
    coords = {"north": col("latitude") + 90, "east": col("site_longitude") + 180}
    sites = sites.withColumns(
        {name: floor(degrees * steps_per_degree) for name, degrees in coords.items()}
    )
    for shift, mask in _BIT_SPREAD:
        sites = sites.withColumns(
            {name: expr(f"({name} | {name} << {shift}) & {mask}L") for name in coords}
        )
    return sites.withColumn("curve", expr("north << 1 | east")).drop(*coords)


def _find_candidate_pairs(
    sites: DataFrame, group_cols: Sequence[str], limit: int, max_metres: float
) -> DataFrame:
    """Pair each site with every ``other`` site within its search radius, including itself."""
    window = Window.partitionBy(
        *group_cols, expr(f"site div {_SITES_PER_WINDOW}")
    ).orderBy("site")
    lags = [lag for lag in range(1 - limit, limit) if lag]
    adjacent = sites.withColumn(
        "beside", array(*(F.lag(struct(*AXES), lag).over(window) for lag in lags))
    )
    sq_dists = transform(
        "beside", lambda other: squared_length(other[axis] - col(axis) for axis in AXES)
    )
    sorted_sq_dists = sort_array(array_prepend(array_compact(sq_dists), 0.0))
    radius = (
        least(
            sqrt(get(sorted_sq_dists, limit - size("members"))),
            lit(chord_m(max_metres)),
        )
        + _TOLERANCE_M
    )
    # Cells are at least twice as wide as the radius, so a site probes at most two cells along each axis.
    bounded = adjacent.withColumn("reach", radius).withColumn(
        "size", F.pow(2, ceil(log2(2 * col("reach"))))
    )
    probes, metrics = materialize_with_metrics(
        bounded.select(
            *group_cols, "latitude", "site_longitude", *AXES, "reach", "size"
        ),
        sizes=collect_set("size"),
    )

    cell_size = col("size")
    other = struct("latitude", "site_longitude", "members", *AXES)
    targets = repartition_small_input(sites, "site").select(
        *group_cols, "site", other.alias("other")
    )
    targets = targets.withColumn(
        "size", explode(array_literal(metrics["sizes"], "double"))
    )
    for axis in AXES:
        low, high = (
            floor((col(axis) + sign * col("reach")) / cell_size) for sign in (-1, 1)
        )
        probes = probes.withColumn(f"cell_{axis}", explode(sequence(low, high)))
        targets = targets.withColumn(
            f"cell_{axis}", floor(col("other")[axis] / cell_size)
        )
    # Only a few sites probe any given cell: denser sites would have a smaller search radius.
    pairs = salted_lookup_join(
        targets,
        probes,
        [*group_cols, "size", *(f"cell_{axis}" for axis in AXES)],
        ["site"],
        "inner",
    )
    return pairs.filter(
        squared_length(col("other")[axis] - col(axis) for axis in AXES)
        <= F.pow("reach", 2)
    )
