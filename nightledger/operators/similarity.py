"""Fuzzy string matching by Levenshtein distance, without a cross join.

Each reference string is split into ``max_distance + 1`` segments, so any match contains one segment unchanged, near its
original position. See Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    transform,
)

from nightledger.operators.joins import salted_many_to_many_join


def find_closest_text(
    df: DataFrame, reference_df: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Return the ``closest`` reference string and its ``distance`` for each distinct text within ``max_distance`` edits.

    Edits are counted in code points, and ties go to the first reference string in code point order.
    """
    num_segments = max_distance + 1
    segment_no = col("piece_no")
    length = col("length")
    segment_numbers = explode(sequence(lit(0), lit(max_distance)))
    start = floor(segment_no * length / num_segments)
    width = floor((segment_no + 1) * length / num_segments) - start

    def get_segment(text_col: str, shift: Column | int) -> Column:
        return substr(text_col, (start + shift + 1).cast("int"), width.cast("int"))

    index = (
        reference_df.select(
            col(column).alias("closest"), F.length(column).alias("length")
        )
        .distinct()
        .withColumn("piece_no", segment_numbers)
        .withColumn("piece", get_segment("closest", 0))
    )
    # At least one unchanged segment has no more edits than segments on each side of it, which bounds its shift.
    length_diff = F.length(column) - length
    segments_after = max_distance - segment_no
    shifts = sequence(
        greatest(-segment_no, length_diff - segments_after),
        least(segment_no, length_diff + segments_after),
    )
    probes = (
        df.select(column)
        .distinct()
        .withColumn(
            "length",
            explode(
                sequence(
                    F.length(column) - max_distance, F.length(column) + max_distance
                )
            ),
        )
        .filter(length >= 0)
        .withColumn("piece_no", segment_numbers)
        .withColumn(
            "piece",
            explode(
                array_distinct(
                    transform(shifts, lambda shift: get_segment(column, shift))
                )
            ),
        )
    )
    candidates = salted_many_to_many_join(
        probes, index, ["length", "piece_no", "piece"], column, "closest", how="inner"
    )
    scored = candidates.withColumn("distance", levenshtein(column, "closest"))
    best_matches = scored.groupBy(column).agg(
        F.min(struct("distance", "closest")).alias("best")
    )
    return best_matches.select(column, "best.closest", "best.distance").filter(
        col("distance") <= max_distance
    )
