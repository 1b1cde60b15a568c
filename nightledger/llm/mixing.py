"""Mix sources to target weights using systematic sampling.

Within a source, a cumulative sum of expected copy counts, shifted by one random offset, assigns each document an
interval. The document is sampled once per integer in that interval, so its copy count is its expected count rounded up
or down. Documents are ordered by size, which keeps each source's total within one document of its target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from nightledger.functions.literals import array_literal, map_literal
from nightledger.operators.joins import equi_join, salted_lookup_join
from nightledger.operators.numbering import with_row_number
from nightledger.storage.scratch import materialize

# Expected copy counts are summed in fixed point (units of 2 ** -24), so results do not depend on summation order.
_FRACTION_BITS = 24

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_source(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. Unlisted sources, including the null source, get ``default_weight``."""
    weight = coalesce(
        try_element_at(map_literal(weights, "double"), "source"),
        lit(float(default_weight)),
    )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [asc_nulls_last("source")], "number")
        weight_index = ((col("number") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", get(array_literal(weights, "double"), weight_index)
        ).drop("number")

    return assign_weights


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    volume: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document copy counts that split ``volume`` times the total word count across sources by weight.

    Each source's target is capped at ``max_copies`` times its size, and the excess is redistributed by weight. Expects
    ``doc_id``, ``source`` and ``text``. For each input row, returns ``doc_id``, ``source``, ``size`` (words delimited by
    ASCII whitespace), ``source_size``, the source's ``target``, ``copies`` and ``taken`` (words sampled). The result is
    deterministic for the same rows and seed.

    Null text has size 0, and null is treated as a separate source. Sources with no words or zero weight get no copies.
    Ties in size are broken by a hash of the id. Duplicate rows and rows with a null id are sampled normally. Empty
    input returns an empty DataFrame.
    """
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )
    doc_sizes = materialize(docs.select("doc_id", "source", word_count.alias("size")))
    sources = weighting(
        materialize(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    targets = _with_targets(sources, volume, max_copies)
    df = salted_lookup_join(
        doc_sizes, targets, ["source"], spread_by=["doc_id"], nulls_match=True
    )
    df = df.withColumn(
        "expected", coalesce(try_divide("target", "source_size"), lit(0.0))
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return _with_copy_counts(df, seed).select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its planned copy count. Rows with the same id, including null, use their maximum count."""
    copy_counts = (
        plan.filter(col("copies") > 0)
        .groupBy("doc_id")
        .agg(F.max("copies").alias("copies"))
    )
    packed_docs = docs.select("doc_id", struct("*").alias("row"))
    sampled_docs = equi_join(
        packed_docs,
        copy_counts.hint("shuffle_hash"),
        ["doc_id"],
        "inner",
        nulls_match=True,
    )
    return sampled_docs.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until uncapped sources absorb the remaining budget."""
    weight = col("weight")
    cap = col("source_size") * max_copies
    rate = 0.0
    while True:
        is_capped = weight * rate > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (volume * total_words - capped_words) / uncapped_weight)
            <= rate
        ):
            return sources.select(
                "source", "source_size", least(weight * rate, cap).alias("target")
            )
        rate = next_rate


def _with_copy_counts(df: DataFrame, seed: int) -> DataFrame:
    """Add ``copies`` by prefix-summing ``expected`` within and across range partitions, so a source can span many tasks."""
    scale = 1 << _FRACTION_BITS
    sort_keys = ["size", xxhash64("doc_id", lit(seed)), "doc_id"]
    df = df.withColumn("stretch", F.round(col("expected") * scale).cast("bigint"))
    partitioned = materialize(
        df.repartitionByRange("source", *sort_keys).withColumn(
            "part", spark_partition_id()
        )
    )

    random_offset = pmod(xxhash64("source", lit(seed)), lit(scale))
    partition_totals = partitioned.groupBy("source", "part").agg(
        F.sum("stretch").alias("length")
    )
    preceding_total = F.sum("length").over(
        Window.partitionBy("source").orderBy("part")
    ) - col("length")
    partition_offsets = partition_totals.select(
        "source", "part", (random_offset + preceding_total).alias("start")
    )

    cumulative_window = (
        Window.partitionBy("source", "part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    intervals = equi_join(
        partitioned, partition_offsets, ["source", "part"], "inner", nulls_match=True
    )
    intervals = intervals.withColumn(
        "end", col("start") + F.sum("stretch").over(cumulative_window)
    )
    copy_count = shiftright("end", _FRACTION_BITS) - shiftright(
        col("end") - col("stretch"), _FRACTION_BITS
    )
    return intervals.withColumn("copies", copy_count)
