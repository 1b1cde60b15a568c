"""Window functions and as-of joins for keys with too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from nightledger.operators.joins import salt_skewed_keys


@dataclass(frozen=True)
class TwoLevelWindow:
    """Window functions partitioned by ``keys`` and sorted by ``order``, computed in two levels.

    ``span`` splits a key's rows into buckets, such as hours, and must be non-decreasing along ``order``. One window
    runs within each span and another over per-span aggregates, so no task needs all the rows of a key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    span: Column

    def with_previous(
        self, df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the previous row's ``input_col`` value (lag), or null for the first row of each key."""
        carryover = lag(max_by(input_col, struct(*self.order))).over(
            self._across_spans()
        )
        is_span_start = row_number().over(self._within_span()) == 1
        value = when(is_span_start, col("_carried")).otherwise(
            lag(input_col).over(self._within_span())
        )
        return self._combine(df, carryover, output_col, value)

    def with_next(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the next row's ``input_col`` value (lead), or null for the last row of each key."""
        carryover = lead(min_by(input_col, struct(*self.order))).over(
            self._across_spans()
        )
        is_span_end = lead(lit(True)).over(self._within_span()).isNull()
        value = when(is_span_end, col("_carried")).otherwise(
            lead(input_col).over(self._within_span())
        )
        return self._combine(df, carryover, output_col, value)

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        carryover = F.sum(count("*")).over(self._across_spans()) - count("*")
        return self._combine(
            df,
            carryover,
            output_col,
            col("_carried") + row_number().over(self._within_span()),
        )

    def _within_span(self):
        return Window.partitionBy(*self.keys, "_span").orderBy(*self.order)

    def _across_spans(self):
        return Window.partitionBy(*self.keys).orderBy("_span")

    def _combine(
        self, df: DataFrame, carryover: Column, output_col: str, value: Column
    ) -> DataFrame:
        with_span = df.withColumn("_span", self.span)
        per_span = with_span.groupBy(*self.keys, "_span").agg(
            carryover.alias("_carried")
        )
        return (
            with_span.join(per_span, [*self.keys, "_span"])
            .withColumn(output_col, value)
            .drop("_span", "_carried")
        )


def as_of_join(
    df: DataFrame, versions: DataFrame, on: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Add to each row the payload columns of its key's latest version at or before the row's ``time_col``.

    ``versions`` must have at most one row per key and ``time_col``; a null time there means "valid from the start".
    Rows and versions are sorted together, so the cost is one sort regardless of the number of versions per key.
    Skewed keys are salted by ``id_col``, and their versions are replicated for each salt value.
    """
    payload_cols = [name for name in versions.columns if name not in (*on, time_col)]
    version_structs = versions.select(
        *on, time_col, struct(*payload_cols).alias("_version")
    )
    salted, replicated = salt_skewed_keys(df, version_structs, on, [id_col], "_piece")
    combined = salted.withColumn("_is_row", lit(True)).unionByName(
        replicated, allowMissingColumns=True
    )
    window = (
        Window.partitionBy(*on, "_piece")
        .orderBy(time_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = combined.withColumn(
        "_version", last("_version", ignorenulls=True).over(window)
    )
    return forward_filled.filter("_is_row").select(*df.columns, "_version.*")
