"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from nightledger.operators.joins import salted_lookup_join
from nightledger.storage.scratch import materialize


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node connected to it. These root nodes are omitted."""
    oriented_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    oriented_edges = materialize(oriented_edges.distinct())
    while True:
        has_chains, has_forks = _detect_chains_and_forks(oriented_edges)
        if not (has_chains or has_forks):
            return oriented_edges.select(
                col("high").alias("node"), col("low").alias("component")
            )
        # Large-star only shortens chains and creates no new forks. Small-star only resolves forks.
        if has_chains:
            min_neighbours = (
                _min_neighbours(oriented_edges)
                if has_forks
                else oriented_edges.withColumnRenamed("low", "lowest")
            )
            oriented_edges = materialize(_large_star(oriented_edges, min_neighbours))
        if has_forks:
            oriented_edges = materialize(_small_star(oriented_edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum neighbour."""
    joined = salted_lookup_join(
        edges,
        min_neighbours.withColumnRenamed("high", "low"),
        ["low"],
        spread_by=["high"],
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = salted_lookup_join(
        edges, _min_neighbours(edges), ["high"], spread_by=["low"], how="inner"
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _detect_chains_and_forks(edges: DataFrame) -> tuple[bool, bool]:
    """Check for nodes with both a lower and a higher neighbour (chains) and with multiple lower neighbours (forks)."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("points_down").alias("down"), count("*").alias("links")
    )
    out_degree = col("down")
    chain_count, fork_count = degrees.agg(
        count_if((out_degree > 0) & (out_degree < col("links"))),
        count_if(out_degree > 1),
    ).first()
    return chain_count > 0, fork_count > 0
