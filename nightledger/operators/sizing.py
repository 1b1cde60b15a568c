"""Broadcast, materialization and partitioning decisions based on a DataFrame's size and recomputation cost."""

import math

from pyspark.sql import Column, DataFrame

from nightledger.storage.scratch import materialize

# Spark's default minimum file split size.
SMALLEST_SPLIT_BYTES = 4 << 20
# Approximate maximum number of rows per sort or aggregation task.
ROWS_PER_TASK = 500_000

_EXPENSIVE_PLAN_PATTERNS = (
    "JOIN",
    "AGGREGATE",
    "WINDOW",
    "GENERATE",
    "SORT",
    "REPARTITION_OPERATION",
    "REBALANCE_PARTITIONS",
)


def _optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()


def _plan_contains(rows: DataFrame, pattern: str) -> bool:
    tree_patterns = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return _optimized_plan(rows).containsPattern(tree_patterns.withName(pattern))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for file scans is based on the actual file sizes."""
    return int(str(_optimized_plan(rows).stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are known to be within ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate ignores the rows that an explode adds, so it proves nothing for a plan that has one.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold and not _plan_contains(rows, "GENERATE")


def measure_for_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the rows and whether they can be broadcast, materializing and rechecking if not already known to fit."""
    if fits_broadcast(rows):
        return rows, True
    materialized = materialize_unless_scan(rows)
    return materialized, fits_broadcast(materialized)


def materialize_unless_scan(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to avoid recomputation on reuse, unless the plan is already a simple scan."""
    return (
        materialize(rows)
        if any(_plan_contains(rows, pattern) for pattern in _EXPENSIVE_PLAN_PATTERNS)
        else rows
    )


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def needs_more_partitions(rows: DataFrame, count: int) -> bool:
    """Return whether ``count`` rows are too many for a shuffle that AQE may coalesce to one partition per core."""
    return count > ROWS_PER_TASK * min(
        rows.sparkSession.sparkContext.defaultParallelism, shuffle_partitions(rows)
    )


def repartition_for_row_count(
    rows: DataFrame, count: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` ahead of a join, window or aggregation if ``count`` rows need more partitions.

    Spark never exceeds its configured shuffle partition count, and coalesces partitions by compressed size, which for
    calendar data is a small fraction of the in-memory size.
    """
    if not needs_more_partitions(rows, count):
        return rows
    # With fewer partitions than the other side of a join, these rows would be shuffled again.
    return rows.repartition(
        max(math.ceil(count / ROWS_PER_TASK), shuffle_partitions(rows)), *keys
    )


def repartition_small_input(rows: DataFrame, by: str) -> DataFrame:
    """Repartition across all cores if the input files are so few and small that most cores would be idle.

    The shuffle pays off before expensive per-row work. Large inputs are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small_input = (
        estimated_bytes(rows) < cores / 2 * SMALLEST_SPLIT_BYTES
        and len(rows.inputFiles()) < cores / 2
    )
    return rows.repartition(cores, by) if is_small_input else rows
