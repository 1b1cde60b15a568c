"""Helpers for running NumPy code over a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# Fixed overhead counted per row, which also bounds the number of rows in a chunk.
_ROW_BYTES = 256
_ROWS_PER_BATCH = 512
# Spark's default lets each task hold several 64 MiB off-heap buffers. A value set by the caller takes precedence.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = "2m"

Columns = Mapping[str, Sequence]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``CHUNK_BYTES`` of text. An oversized row is never split."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, _ROW_BYTES)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // CHUNK_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's chunks. It must yield mappings of column names to values."""
    conf = df.sparkSession.conf
    conf.set(_TRANSFER_SETTING, conf.get(_TRANSFER_SETTING, _TRANSFER_BYTES))
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(iter_chunks(batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each chunk, returning the ``keep`` columns followed by the computed ones."""
    passthrough_ddl = "".join(
        f"`{name}` {df.schema[name].dataType.simpleString()}, " for name in keep
    )

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {**{name: chunk[name] for name in keep}, **func(chunk)} for chunk in chunks
        )

    return map_partitions(df, process_partition, passthrough_ddl + schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group's rows to produce output tuples. The caller must bound the group sizes.

    Groups share Arrow batches, which is much cheaper than ``applyInArrow`` for millions of small groups.
    """
    output_cols = StructType.fromDDL(schema).names

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter(*keys)
        )
        results = (result for _, group in groups for result in func(list(group)))
        return (
            dict(zip(output_cols, zip(*batch)))
            for batch in batched(results, _ROWS_PER_BATCH)
        )

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )
