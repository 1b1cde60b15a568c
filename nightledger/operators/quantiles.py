"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    least,
    lit,
    log2,
    signum,
    when,
)

from nightledger.operators.joins import equi_join


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: Column | None = None,
    bands_per_doubling: int = 64,
) -> DataFrame:
    """Return, per key, the ``count`` of non-null values and one linearly interpolated column per named quantile.

    Value frequencies are aggregated into a histogram of narrow, log-scale bands. Cumulative counts identify the bands
    that contain the target ranks, and only those are sorted. ``weight`` is an optional frequency weight for each row.
    """
    value = col(value_col)
    band = signum(value) * floor(
        log2(least(F.abs(value), lit(1e300)) + 1) * bands_per_doubling
    )
    frequency = count("*") if weight is None else F.sum(weight)
    value_counts = df.groupBy(*keys, value_col).agg(frequency.alias("_times"))
    # Filter on the aggregate to prevent predicate pushdown, which would compute the value twice.
    value_counts = value_counts.filter(
        when(value.isNotNull(), col("_times")) > 0
    ).withColumn("_band", band)

    key_window = Window.partitionBy(*keys)
    bands = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_times").alias("_size"))
        .withColumns(
            {
                "count": F.sum("_size").over(key_window),
                "_before": F.sum("_size").over(key_window.orderBy("_band"))
                - col("_size"),
            }
        )
    )
    positions = {
        name: (col("count") - 1) * float(probability)
        for name, probability in quantiles.items()
    }
    ranks = array(
        *(
            round_fn(position)
            for position in positions.values()
            for round_fn in (floor, ceil)
        )
    )
    target_bands = bands.filter(
        exists(ranks, lambda rank: _contains_rank(rank, "_before", "_size"))
    )

    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    ranked = equi_join(
        value_counts, target_bands, [*keys, "_band"], "inner", nulls_match=True
    ).withColumn(
        "_rank", col("_before") + F.sum("_times").over(band_window) - col("_times")
    )

    def interpolate(position: Column) -> Column:
        low, high = (
            F.max(when(_contains_rank(round_fn(position), "_rank", "_times"), value))
            for round_fn in (floor, ceil)
        )
        fraction = position - floor(position)
        return when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)

    return ranked.groupBy(*keys, "count").agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def _contains_rank(rank: Column, start_col: str, size_col: str) -> Column:
    return (rank >= col(start_col)) & (rank < col(start_col) + col(size_col))
