"""Filter wide rows by key, using a Bloom-style prefilter to avoid shuffling non-matching rows.

The selected keys are hashed into a size-bounded bitmap, which is broadcast. A row whose bit is unset cannot match.
The remaining rows still go through an exact join, so false positives cost time but never change the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    transform,
    xxhash64,
)

from nightledger.storage.scratch import materialize_with_metrics

# Spark's bitmap functions work on pages of this many bits.
_PAGE_BITS = 32_768
_BITS_PER_KEY = 32
# Caps the bitmap at 64 MiB.
MOST_PAGES = 16_384


@dataclass(frozen=True)
class Selection:
    """Materialized ``rows`` whose ``keys`` are used to filter other tables. ``count`` is their row count."""

    rows: DataFrame
    keys: Sequence[str]
    count: int

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> "Selection":
        materialized, metrics = materialize_with_metrics(rows)
        return cls(materialized, list(keys), metrics["rows"])

    def hint(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` flagging possible matches. Key types in ``df`` must match the selection's."""
        num_pages = min(
            math.ceil((self.count + 1) * _BITS_PER_KEY / _PAGE_BITS), MOST_PAGES
        )
        key_hash = xxhash64(*self.keys)
        page = pmod(shiftright(key_hash, 32), lit(num_pages))
        bit = pmod(key_hash, lit(_PAGE_BITS)).cast("int")
        bitmap = self.rows.groupBy(page.alias("_page")).agg(
            bitmap_construct_agg(bit).alias("_bits")
        )
        bitmap = bitmap.withColumn("_bits", _as_words("_bits")).coalesce(num_pages)
        joined = df.join(broadcast(bitmap), page == col("_page"), "left")
        # Words are big-endian, whereas bitmap positions start at the first byte's least significant bit.
        is_set = bit_get(get("_bits", shiftright(bit, 6)), (bit % 64).bitwiseXOR(56))
        return joined.withColumn(name, is_set.eqNullSafe(1)).drop("_page", "_bits")

    def sieve(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` with the bitmap, keeping all matching rows and a few false positives."""
        return self.hint(df, "_maybe").filter("_maybe").drop("_maybe")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that ``sieve`` filters out."""
        return self.hint(df, "_maybe").filter(~col("_maybe")).drop("_maybe")

    def fetch(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` with the selection's rows on ``keys``."""
        return self.sieve(df).join(self.rows, self.keys)

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the selection (left anti join)."""
        flagged = self.hint(df, "_maybe")
        false_positives = flagged.filter("_maybe").join(
            self.rows, self.keys, "left_anti"
        )
        return (
            flagged.filter(~col("_maybe")).unionByName(false_positives).drop("_maybe")
        )


def _as_words(page_col: str) -> Column:
    """Convert a page to 64-bit words. Spark reads an array in place, but would copy a binary value for every row."""

    def read_word(start: Column) -> Column:
        return conv(F.hex(substring(page_col, start, 8)), 16, -10).cast("bigint")

    return transform(sequence(lit(1), lit(_PAGE_BITS // 8), lit(8)), read_word)
