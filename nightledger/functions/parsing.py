"""Parsers for the dates, numbers and flags that sources provide as strings.

Each takes a column name and returns null for unparseable input, regardless of ANSI mode. They are stricter than
Spark's casts, which accept ``12d`` and ``Infinity`` as numbers and ``2020-6`` as a date. Building one of these
expressions takes hundreds of JVM calls, so they are cached per column name.
"""

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring,
    when,
)

from nightledger.functions.numbers import is_finite
from nightledger.functions.text import strip

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ISO_DATE = ("yyyy-MM-dd",)

# Regex for each date format field.
_DATE_FIELDS = {
    "yyyy": "(?<year>[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
# A number with at most this many digits cannot overflow a double.
_SAFE_DIGITS = 300


@cache
def parse_date(column: str, formats: tuple[str, ...] = ISO_DATE) -> Column:
    """Parse a date using the first format that matches exactly and yields a valid date and time.

    A format must contain ``yyyy``, ``MM`` and ``dd``, and may contain ``HH``, ``mm``, ``ss`` and any literal text.
    """
    return coalesce(
        *(
            _parse_iso_date(_to_iso_format(col(column), date_format))
            for date_format in formats
        )
    )


def _to_iso_format(text: Column, date_format: str) -> Column:
    if date_format in ISO_DATE:
        return text
    tokens = re.split(f"({'|'.join(_DATE_FIELDS)})", date_format)
    if any(tokens.count(field) != 1 for field in ("yyyy", "MM", "dd")):
        raise ValueError(
            f"The date format {date_format!r} needs each of yyyy, MM and dd once."
        )
    pattern = (
        r"\A"
        + "".join(_DATE_FIELDS.get(token) or re.escape(token) for token in tokens)
        + r"\z"
    )
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "${year}-${month}-${day}")
    )


def _parse_iso_date(text: Column) -> Column:
    raw_bytes = text.cast("binary")
    # Combined with the cast, these single-byte checks accept the same input as a regex at half the cost.
    is_well_formed = (
        (octet_length(text) == 10)
        & (text >= "0001")
        & (substring(raw_bytes, 5, 1) == b"-")
        & (substring(raw_bytes, 8, 1) == b"-")
        & substring(raw_bytes, 10, 1).between(b"0", b"9")
    )
    return when(is_well_formed, text.try_cast("date"))


@cache
def parse_integer(column: str) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    text, stripped = col(column), strip(column)
    # Fast path: if the string starts and ends with a digit, the cast rejects any non-digit, so no regex is needed.
    has_digit_ends = text.between("0", ":") & substring(
        text.cast("binary"), -1, 1
    ).between(b"0", b"9")
    return (
        when(has_digit_ends, text)
        .when(stripped.rlike(rf"^{INTEGER}\z"), stripped)
        .try_cast("bigint")
    )


@cache
def parse_decimal(column: str) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, fraction and exponent."""
    return _parse_finite_decimal(col(column))


@cache
def parse_price(column: str) -> Column:
    """Parse a price such as ``$1,250.00`` as a decimal number after removing every ``$`` and comma."""
    amount = replace(replace(column, lit("$")), lit(","))
    # Fast path: nearly all amounts can skip the regex. A string that starts with a digit and still casts with an
    # exponent appended can only contain digits and a decimal point.
    is_safe_length = octet_length(column) <= _SAFE_DIGITS
    fast_path = when(
        is_safe_length & amount.between("0", ":"),
        concat(amount, lit("e0")).try_cast("double"),
    )
    return coalesce(fast_path, _parse_finite_decimal(amount))


@cache
def occupied_flag(column: str) -> Column:
    """Return 0 if the value is exactly ``t`` (available) and 1 for anything else, including null."""
    return when(col(column) == "t", 0).otherwise(1)


def _parse_finite_decimal(text: Column) -> Column:
    stripped = strip(text)
    number = stripped.try_cast("double")
    return when(stripped.rlike(rf"^{DECIMAL}\z") & is_finite(number), number)
