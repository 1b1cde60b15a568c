"""Corpus-wide counts of items, such as words or byte n-grams, and per-text sums of item values.

Items are 64-bit integers. Item tables are never truncated and stay distributed regardless of corpus size.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from nightledger.llm.arrays import run_starts, run_sums
from nightledger.llm.batches import Columns, map_partitions
from nightledger.storage.scratch import materialize

# Maps a batch of texts to a flat array of items and the per-text offsets into it.
ItemExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Broadcast the values of up to this many of the most frequent items. The rest are looked up with a join.
RESIDENT_ITEMS = 1 << 20
# A task merges its buffered counts at this size, and flushes them if at least half as many remain after merging.
_MAX_PENDING_COUNTS = 1 << 21


def count_items(texts: DataFrame, extract_items: ItemExtractor) -> DataFrame:
    """Count each ``item`` in the ``text`` column, over all rows (``uses``) and over ``training`` rows (``count``)."""

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for chunk in chunks:
            items, offsets = extract_items(chunk["text"])
            training_mask = np.repeat(
                chunk["training"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            for is_training in (True, False):
                unique_items, frequencies = np.unique(
                    items[training_mask == is_training], return_counts=True
                )
                pending.append(
                    {
                        "item": unique_items,
                        "uses": frequencies,
                        "count": frequencies * is_training,
                    }
                )
            if sum(len(counts["item"]) for counts in pending) >= _MAX_PENDING_COUNTS:
                pending = [_merge_counts(pending)]
                if len(pending[0]["item"]) >= _MAX_PENDING_COUNTS // 2:
                    yield pending.pop()
        if pending:
            yield _merge_counts(pending)

    partial_df = map_partitions(
        texts.select("text", "training"),
        count_partition,
        "item bigint, uses bigint, count bigint",
    )
    return partial_df.groupBy("item").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def _merge_counts(partial_counts: list[Columns]) -> Columns:
    items = np.concatenate([counts["item"] for counts in partial_counts])
    order = np.argsort(items, kind="stable")
    starts = run_starts(items[order])
    sums = {
        name: np.add.reduceat(
            np.concatenate([counts[name] for counts in partial_counts])[order], starts
        )
        for name in ("uses", "count")
    }
    return {"item": items[order[starts]], **sums}


def sum_item_values(
    texts: DataFrame,
    extract_items: ItemExtractor,
    table: DataFrame,
    values: Sequence[str],
) -> DataFrame:
    """Look up each text's items in ``table`` and sum the ``values`` columns per text.

    Returns the columns of ``texts`` except ``text``, the item count as ``items``, and one sum per value column.

    ``table`` must be materialized and have exactly one row for every ``item`` in the texts, with its ``uses`` and value
    columns. Frequent items are broadcast and only rare items are joined, so the join has no hot keys.
    """
    spark = texts.sparkSession
    passthrough_df = texts.drop("text")
    frequent = _get_most_frequent_items(table).select("item", *values).toArrow()
    lookup_bc = spark.sparkContext.broadcast(
        {name: frequent[name].to_numpy() for name in frequent.column_names}
    )

    def sum_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = pd.Index(lookup_bc.value["item"])
        # Items missing from the broadcast lookup get position -1, which selects the zero appended here.
        item_values = {name: np.append(lookup_bc.value[name], 0.0) for name in values}
        for chunk in chunks:
            items, offsets = extract_items(chunk["text"])
            positions = index.get_indexer(items)
            rare_idx = np.flatnonzero(positions < 0)
            yield {
                **{name: chunk[name] for name in chunk.column_names},
                **{
                    name: run_sums(item_values[name][positions], offsets)
                    for name in values
                },
                "items": np.diff(offsets),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_idx, offsets), items[rare_idx]
                ),
            }

    fields = [
        *map(" ".join, passthrough_df.dtypes),
        *(f"{name} double" for name in values),
        "items bigint, rare array<bigint>",
    ]
    partial_df = materialize(
        map_partitions(texts, sum_partition, ", ".join(fields)).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    lookup_bc.destroy()
    rare_sums = (
        partial_df.select("row", explode("rare").alias("item"))
        .join(table, "item")
        .groupBy("row")
    )
    rare_sums = rare_sums.agg(*(F.sum(name).alias(f"rare_{name}") for name in values))
    totals = ((col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in values)
    return partial_df.join(rare_sums, "row", "left").select(
        *passthrough_df.columns, "items", *totals
    )


def _get_most_frequent_items(table: DataFrame) -> DataFrame:
    """Return up to ``RESIDENT_ITEMS`` of the most frequent items, keeping only whole log-frequency buckets."""
    frequency_bucket = floor(4 * log2("uses"))
    num_items = 0
    for bucket, count in sorted(
        table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (num_items := num_items + count) > RESIDENT_ITEMS:
            return table.where(frequency_bucket > bucket)
    return table
