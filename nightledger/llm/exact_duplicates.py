"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

All texts start in one group. Each pass splits every unresolved group by its members' next block of bytes (the radix
digit). A group is resolved once it has a single member or its texts are exhausted, so equality is decided by comparing
bytes, never hashes. The digit width grows with each pass: most texts differ in their first bytes and are never
shuffled, and long duplicates need only a few passes.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    decode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    substr,
    substring,
    translate,
    when,
    xxhash64,
)

from nightledger.operators.selection import Selection
from nightledger.storage.scratch import materialize_with_metrics

FIRST_DIGIT_BYTES = 64
WIDEST_DIGIT_BYTES = 1 << 20
_DIGIT_GROWTH_FACTOR = 16
# Salt a group across several tasks once the total size of its members' digits exceeds this threshold.
_SPLIT_BYTES = 1 << 18


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing, marking each group's largest id as kept.

    Expects ``doc_id`` and ``text``. Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. The hash covers the lowercased text and is informational; it is not used for matching.

    Null text is treated as empty, and texts are compared in full regardless of length. Duplicate rows are each counted
    and get the same result. Null ids sort lowest. Empty input produces empty output.
    """
    text = coalesce("text", lit(""))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pending_df = docs.select(
        "doc_id",
        sha2(_lower_ascii(text), 256).alias("text_sha256"),
        lit(0).cast("bigint").alias("group"),
        text.cast("binary").alias("rest"),
    )
    resolved_dfs = []
    width = FIRST_DIGIT_BYTES
    num_salts = lit(num_partitions)
    while True:
        split_df, metrics = materialize_with_metrics(
            _split_groups(pending_df, width, num_salts), open=count("rest")
        )
        resolved_dfs.append(split_df.filter(isnull("rest")))
        if not metrics["open"]:
            break
        pending_df = split_df.filter(isnotnull("rest"))
        width = min(width * _DIGIT_GROWTH_FACTOR, WIDEST_DIGIT_BYTES)
        num_salts = least(
            ceil(col("group_size") * width / _SPLIT_BYTES), lit(num_partitions)
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return reduce(DataFrame.unionByName, resolved_dfs).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def _lower_ascii(text: Column) -> Column:
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def _split_groups(df: DataFrame, width: int, num_salts: Column) -> DataFrame:
    """Split each group by the next ``width`` bytes, setting ``rest`` to null for resolved rows."""
    # Latin-1 decodes every byte as one character, so a digit can safely end inside a UTF-8 sequence.
    digit = _lower_ascii(decode(substring("rest", 1, width), "ISO-8859-1"))
    salt = pmod(xxhash64("doc_id"), num_salts)
    df = df.select(
        "doc_id",
        "text_sha256",
        "group",
        "rest",
        digit.alias("digit"),
        salt.alias("piece"),
    )
    duplicates = Selection.of(_find_duplicate_subgroups(df), "group", "digit")

    needs_next_pass = col("maybe_shared") & (length("rest") >= width)
    df = duplicates.hint(df, "maybe_shared").withColumn(
        "rest", when(needs_next_pass, substr("rest", lit(width + 1)))
    )
    has_match = isnotnull("subgroup")
    # Force a sort-merge join: repeated digits compress so well that file size is a poor guide for broadcasting.
    return df.join(
        duplicates.rows.hint("merge"), ["group", "digit", "piece"], "left"
    ).select(
        "doc_id",
        "text_sha256",
        col("subgroup").alias("group"),
        when(has_match, col("rest")).alias("rest"),
        when(has_match, col("keep_id")).otherwise(col("doc_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _find_duplicate_subgroups(df: DataFrame) -> DataFrame:
    """Assign ids to subgroups of two or more rows, returning one row per subgroup and non-empty salt bucket."""
    window = Window.partitionBy("group", "digit")
    partial_df = df.groupBy("group", "digit", "piece").agg(
        count("*").alias("rows"), F.max("doc_id").alias("last")
    )
    totals_df = partial_df.withColumns(
        {
            "group_size": F.sum("rows").over(window),
            "keep_id": F.max("last").over(window),
        }
    )
    subgroups_df = totals_df.filter(col("group_size") > 1).withColumn(
        "subgroup", monotonically_increasing_id()
    )
    return subgroups_df.withColumn("subgroup", F.min("subgroup").over(window)).drop(
        "rows", "last"
    )
