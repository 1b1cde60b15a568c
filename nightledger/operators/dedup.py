"""Deterministic deduplication: keep one row per key according to an explicit ordering.

These use aggregations instead of windows: with map-side partial aggregation, a skewed key sends only one row per
task through the shuffle. Null is treated as a regular key value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, when


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, with any ``extra_aggs`` computed over all of the key's rows.

    Rows that share a key and tie on ``order_by`` must be exact duplicates.
    """
    return _one_per_key(min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the last row per key."""
    return _one_per_key(max_by, df, keys, order_by, extra_aggs)


def _one_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs,
) -> DataFrame:
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    # One aggregate per column lets Spark prune unused columns and use fast hash aggregation for numeric ones.
    aggregates = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ] + list(extra_aggs)
    return df.groupBy(*keys).agg(*aggregates) if aggregates else df.distinct()


def first_non_null_per_key(
    df: DataFrame, key: str, order_by: str, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """For each non-null key, return the first non-null value of each column independently."""
    first_values = [
        min_by(name, when(col(name).isNotNull(), col(order_by))).alias(name)
        for name in columns
    ]
    return df.filter(col(key).isNotNull()).groupBy(key).agg(*first_values, *extra_aggs)
