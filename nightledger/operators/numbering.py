"""Consecutive row numbering without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, monotonically_increasing_id, shiftright

from nightledger.functions.literals import array_literal
from nightledger.storage.scratch import materialize_with_metrics

# monotonically_increasing_id stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Number the rows ``after + 1``, ``after + 2``, ... sorted by ``order_by``, which must be unique per row.

    Rows are range-partitioned, numbered within each partition and materialized. Each partition is then offset by the
    row count of the preceding ones. Range bounds are sampled, so the counts must come from the materialized rows.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized, metrics = materialize_with_metrics(
        sorted_df.withColumn(output_col, monotonically_increasing_id()),
        last=F.max(output_col),
    )
    monotonic_id = col(output_col)
    if (metrics["last"] or 0) >> _POSITION_BITS == 0:
        return materialized.withColumn(output_col, monotonic_id + after + 1)

    partition_id = shiftright(monotonic_id, _POSITION_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts))),
            initial=after + 1,
        )
    )
    offset = get(array_literal(offsets, "bigint"), partition_id)
    return materialized.withColumn(
        output_col, offset + monotonic_id.bitwiseAND((1 << _POSITION_BITS) - 1)
    )
