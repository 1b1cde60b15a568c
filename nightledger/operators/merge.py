"""Union, change filtering and diff operators for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct

from nightledger.storage.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_newer_changes(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the changes with a higher version than their key's stored row, with that row attached as ``before``.

    Both sides must have one row per key, and change keys must be non-null. Any change is accepted if the stored row
    is missing or has a null version. Late and replayed changes are dropped.
    """
    joined = changes.join(
        stored.select(*keys, struct("*").alias("before")), list(keys), "left"
    )
    is_newer = struct(*version_columns) > struct(
        *(f"before.{name}" for name in version_columns)
    )
    return joined.filter(isnull(f"before.{version_columns[0]}") | is_newer)


def diff_rows(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare two sets of rows and return those added (only in ``new``) and those removed (only in ``old``)."""
    signed = new.withColumn("_sign", lit(1)).unionByName(
        old.withColumn("_sign", lit(-1))
    )
    diff = materialize(
        signed.groupBy(*new.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
    )
    return diff.filter("_sign > 0").drop("_sign"), diff.filter("_sign < 0").drop(
        "_sign"
    )
