"""Name normalization and missing-value detection."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, isnull, lit, lower, when

# Unicode whitespace and the four ASCII separators, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that spreadsheets and DataFrame libraries write for a missing value. They are matched exactly.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_name(text: Column | str) -> Column:
    """Strip and lowercase a name for matching."""
    return lower(strip(text))


@cache
def holds_value(column: str) -> Column:
    """Check that the value is neither null nor a missing-value marker. The result is never null."""
    return col(column).isNotNull() & ~col(column).isin(*MISSING_MARKERS)


def null_if_missing(column: str) -> Column:
    return when(holds_value(column), col(column))


def is_malformed(column: str, parsed: Column | str) -> Column:
    """Check whether a non-missing value was parsed to null."""
    return isnull(parsed) & holds_value(column)
