"""Market segmentation by price level and occupancy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    least,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from nightledger.functions.sphere import squared_length
from nightledger.model.calendar import nights
from nightledger.model.listings import get_first_per_listing
from nightledger.storage.scratch import materialize_with_metrics

_RAW_FEATURES = ("price", "occupancy_rate")
_POINTS_PER_TASK = 50_000
_Centres = list[tuple[float, float]]


def market_segments(
    calendar: DataFrame, listings: DataFrame, num_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Cluster listings by k-means on standardized log price and occupancy. Segments are numbered by ascending price."""
    occupancy_rates = (
        nights(calendar)
        .groupBy("listing_id")
        .agg(avg("occupied_flag").alias("occupancy_rate"))
    )
    listing_features = (
        get_first_per_listing(listings, "price")
        .filter(col("price") > 0)
        .join(occupancy_rates, "listing_id")
    )
    feature_exprs = {"x": log(least("price", lit(1e300))), "y": col("occupancy_rate")}
    scaling_aggs = {
        name: array(
            avg(expr),
            when(F.max(expr) > F.min(expr), 1 / stddev_pop(expr)).otherwise(0.0),
        )
        for name, expr in feature_exprs.items()
    }
    listing_features, scaling = materialize_with_metrics(
        listing_features, **scaling_aggs
    )
    listing_features = listing_features.withColumns(
        {
            name: (expr - scaling[name][0]) * scaling[name][1]
            for name, expr in feature_exprs.items()
        }
    )
    points, metrics = materialize_with_metrics(
        listing_features.groupBy(*_RAW_FEATURES, *feature_exprs).count()
    )

    if metrics["rows"] <= num_clusters:
        centres = [(point.x, point.y) for point in points.collect()]
    else:
        centres = _reseed_empty_clusters(
            points,
            _fit_k_means(points, metrics["rows"], num_clusters, seed),
            num_clusters,
        )
    segment = _nearest_centre(sorted(centres))["index"] + 1 if centres else lit(1)
    return listing_features.select(
        "listing_id", "price", "occupancy_rate", segment.alias("segment")
    )


def _fit_k_means(
    points: DataFrame, num_points: int, num_clusters: int, seed: int
) -> _Centres:
    """Fit weighted k-means. Extra initialization steps favour dense regions, so price outliers do not take centres."""
    # Initialization depends on row order, so fix the partitioning and sort order to make the segments reproducible.
    sorted_points = points.repartition(
        1 + num_points // _POINTS_PER_TASK, *_RAW_FEATURES
    ).sortWithinPartitions(*_RAW_FEATURES)
    vectors = sorted_points.withColumn("features", array_to_vector(array("x", "y")))
    model = KMeans(
        k=num_clusters, seed=seed, weightCol="count", initSteps=4, maxIter=60, tol=0.01
    ).fit(vectors)
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def _nearest_centre(centres: _Centres) -> Column:
    """Return a struct with the squared ``distance`` and ``index`` of each point's nearest centre."""
    candidates = [
        struct(
            squared_length([col("x") - x, col("y") - y]).alias("distance"),
            lit(index).alias("index"),
        )
        for index, (x, y) in enumerate(centres)
    ]
    return array_min(array(*candidates))


def _reseed_empty_clusters(
    points: DataFrame, centres: _Centres, num_clusters: int
) -> _Centres:
    """Reseed each cluster that k-means left empty with the point farthest from its nearest centre."""
    while True:
        clusters = points.select(
            "x", "y", _nearest_centre(centres).alias("nearest")
        ).groupBy("nearest.index")
        farthest_points = dict(
            clusters.agg(F.max(struct("nearest.distance", "x", "y"))).collect()
        )
        if len(farthest_points) == num_clusters:
            return centres
        _, x, y = max(farthest_points.values())
        centres = [centres[index] for index in sorted(farthest_points)] + [(x, y)]
