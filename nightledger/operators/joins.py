"""Equi-joins for skewed data, where a few keys account for most of the input or output rows.

The smaller side is broadcast only if its size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise the
join shuffles, and skewed keys are salted across several tasks. Spark's adaptive skew join is no substitute: it does
not apply when a side comes directly from an aggregation, never splits the right side of a left join, and considers
a task's input size rather than its output size.

Detecting skewed keys takes one pass over the large side's keys. Callers can skip that pass by providing precomputed
``counts``: the key columns and a ``count``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from nightledger.operators.sizing import (
    repartition_for_row_count,
    needs_more_partitions,
    shuffle_partitions,
    measure_for_broadcast,
)
from nightledger.storage.scratch import materialize, materialize_with_metrics
from nightledger.storage.tables import identifier

# A key with more input or output rows than this is split into salt buckets of about this size.
ROWS_PER_PIECE = 20_000
# The list of skewed keys is broadcast, so its length is capped. A key beyond the cap holds less than
# 1 / HEAVY_KEY_LIMIT of the rows and is joined without salting.
HEAVY_KEY_LIMIT = 10_000


def find_skewed_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose ``count`` exceeds ``ROWS_PER_PIECE``, capped so they are safe to broadcast or collect."""
    return (
        counts.filter(col("count") > ROWS_PER_PIECE)
        .orderBy(desc("count"), *keys)
        .limit(HEAVY_KEY_LIMIT)
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named columns, optionally with null-safe equality."""
    if not nulls_match:
        return left.join(right, list(on), how)
    right_aliases = {key: f"_their_{key}" for key in on}
    condition = reduce(
        and_,
        (
            col(key).eqNullSafe(col(right_key))
            for key, right_key in right_aliases.items()
        ),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    ``spread_by`` names columns of ``rows`` that vary within a key. The salt is a hash of their values rather than
    random, so each row goes to the same partition when a task is retried.
    """
    lookup, can_broadcast = measure_for_broadcast(lookup)
    if can_broadcast:
        return equi_join(rows, broadcast(lookup), on, how, nulls_match)
    salt_counts, row_count = _compute_salt_counts(rows, on, counts)
    rows, lookup = _apply_salt(rows, lookup, salt_counts, on, spread_by, "_piece")
    return repartitioned_join(
        rows, lookup, [*on, "_piece"], row_count, how, nulls_match
    ).drop("_piece")


def repartitioned_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    count: int,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an ``equi_join`` on non-skewed keys, with enough partitions for ``count`` rows."""
    plain_join = equi_join(left, right, on, how, nulls_match)
    if not needs_more_partitions(left, count):
        return plain_join
    # Spark wraps null-safe and floating-point keys in expressions, which would trigger another shuffle. Join on a hash
    # instead, and compare the keys with a predicate that Spark does not treat as a join key.
    join_key = struct(*on).cast(
        left.select(*on).union(right.select(*on)).schema.toNullable()
    )
    left, right = (
        repartition_for_row_count(
            side.withColumn("_hash", xxhash64(join_key)), count, "_hash"
        )
        for side in (
            left,
            right if nulls_match else right.filter(reduce(and_, map(isnotnull, on))),
        )
    )
    right = (
        right.withColumn("_their_key", join_key)
        .withColumnRenamed("_hash", "_their_hash")
        .drop(*on)
    )
    condition = (col("_hash") == col("_their_hash")) & join_key.between(
        col("_their_key"), col("_their_key")
    )
    # Spark would push an anti join below the shuffle, bypassing the requested partitioning.
    joined = left.join(right, condition, "left" if how == "left_anti" else how)
    return (
        joined.filter(isnull("_their_hash")) if how == "left_anti" else joined
    ).select(*map(identifier, plain_join.columns))


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    how: str = "left",
    nulls_match: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join where a key may be skewed on either side, or only in the join output.

    ``left_id`` and ``right_id`` name non-null columns that uniquely identify each side's rows. A skewed key is salted
    on both sides, forming a grid whose cells go to different tasks. A broadcast join would leave the fan-out in the
    task that reads the left rows, so it is used only if no key has many right rows.
    """
    right, can_broadcast = measure_for_broadcast(
        right if nulls_match else right.dropna(subset=list(on))
    )
    right_counts = right.groupBy(*on).agg(F.count("*").alias("partners"))
    if (
        can_broadcast
        and right_counts.filter(col("partners") ** 2 > ROWS_PER_PIECE).isEmpty()
    ):
        return equi_join(left, broadcast(right), on, how, nulls_match)

    salt_grids = _compute_salt_grids(
        _get_key_counts(left, on, counts), right_counts, on
    )
    left = _with_salt_counts(left, salt_grids, on).withColumn(
        "_column", _explode_salts("_columns")
    )
    left = left.withColumn("_row", _hash_salt([left_id], "_rows"))
    right = _with_salt_counts(right, salt_grids, on).withColumn(
        "_row", _explode_salts("_rows")
    )
    right = right.withColumn("_column", _hash_salt([right_id], "_columns"))

    # A struct key makes the join null-safe. An explicit partition count stops Spark from coalescing small partitions.
    salted_keys = [*on, "_row", "_column"]
    cell_key = struct(*salted_keys).cast(left.select(*salted_keys).schema.toNullable())
    left = left.withColumn("_cell", cell_key).drop("_row", "_column", "_rows")
    left = left.repartition(shuffle_partitions(left), "_cell")
    right = right.withColumn("_cell", cell_key).drop(
        *on, "_row", "_column", "_rows", "_columns"
    )
    # A left row is replicated only if its key has matches, so a replica in an empty cell is not an unmatched row.
    should_keep = col(right_id).isNotNull() | (col("_columns") == 1)
    return left.join(right, "_cell", how).filter(should_keep).drop("_cell", "_columns")


def salt_skewed_keys(
    rows: DataFrame,
    partners: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    salt_column: str,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_column`` to both sides, hashing skewed ``rows`` into buckets and replicating ``partners`` to each."""
    salt_counts, _ = _compute_salt_counts(rows, on, counts)
    return _apply_salt(rows, partners, salt_counts, on, spread_by, salt_column)


def suffix_colliding_columns(
    right: DataFrame, left: DataFrame, on: Sequence[str], suffix: str
) -> DataFrame:
    """Append ``suffix`` to each non-key column of ``right`` whose name also appears in ``left``."""
    return right.withColumnsRenamed(
        {name: name + suffix for name in left.columns if name not in on}
    )


def find_missing_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``source`` that are missing from ``target``, with their ``source_rows`` counts.

    The join is not null-safe, so a key containing a null is always reported.
    """
    counts = source.groupBy(*keys).agg(F.count("*").alias("source_rows"))
    return counts.join(target.select(*keys).distinct(), list(keys), "left_anti")


def _compute_salt_counts(
    rows: DataFrame, on: Sequence[str], counts: DataFrame | None
) -> tuple[DataFrame, int]:
    """Compute each skewed key's salt bucket count (``_pieces``) and the total row count in a single pass."""
    skewed_key = when(col("count") > ROWS_PER_PIECE, struct(*on)).alias("_heavy")
    grouped_counts = (
        _get_key_counts(rows, on, counts)
        .groupBy(skewed_key)
        .agg(F.sum("count").alias("count"))
    )
    grouped_counts, metrics = materialize_with_metrics(
        grouped_counts, total=F.sum("count")
    )
    skewed_counts = find_skewed_keys(
        grouped_counts.filter(isnotnull("_heavy")).select("_heavy.*", "count"), on
    )
    return (
        skewed_counts.select(*on, _salt_count(rows).alias("_pieces")),
        metrics["total"] or 0,
    )


def _apply_salt(
    rows: DataFrame,
    partners: DataFrame,
    salt_counts: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    salted = _with_salt_counts(rows, salt_counts, on).withColumn(
        salt_column, _hash_salt(spread_by, "_pieces")
    )
    replicated = _with_salt_counts(partners, salt_counts, on).withColumn(
        salt_column, _explode_salts("_pieces")
    )
    return salted.drop("_pieces"), replicated.drop("_pieces")


def _get_key_counts(
    rows: DataFrame, on: Sequence[str], counts: DataFrame | None
) -> DataFrame:
    return rows.groupBy(*on).count() if counts is None else counts.select(*on, "count")


def _salt_count(rows: DataFrame) -> Column:
    # More than a few salt buckets per shuffle partition would add replication without reducing skew.
    return least(
        ceil(col("count") / ROWS_PER_PIECE), lit(16 * shuffle_partitions(rows))
    ).cast("int")


def _compute_salt_grids(
    left_counts: DataFrame, right_counts: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Compute the left (``_rows``) and right (``_columns``) salt bucket counts for keys with many output rows."""
    key_counts = equi_join(
        left_counts.withColumnRenamed("count", "own"),
        right_counts,
        on,
        nulls_match=True,
    )
    key_counts = key_counts.fillna({"partners": 1}).withColumn(
        "count", col("own").cast("double") * col("partners")
    )
    # Square cells minimize replication.
    cell_count = _salt_count(key_counts)
    grid_rows = least(
        ceil(sqrt(cell_count * (col("own") / col("partners")))), cell_count, "own"
    )
    grid_columns = least(ceil(cell_count / grid_rows), "partners")
    return materialize(
        find_skewed_keys(key_counts, on).select(
            *on, grid_rows.alias("_rows"), grid_columns.alias("_columns")
        )
    )


def _with_salt_counts(
    rows: DataFrame, salt_counts: DataFrame, on: Sequence[str]
) -> DataFrame:
    count_columns = [name for name in salt_counts.columns if name not in on]
    return equi_join(rows, broadcast(salt_counts), on, nulls_match=True).fillna(
        1, count_columns
    )


def _hash_salt(spread_by: Sequence[str], salt_count_column: str) -> Column:
    return pmod(xxhash64(*spread_by), col(salt_count_column)).cast("int")


def _explode_salts(salt_count_column: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_column).cast("int") - 1))
