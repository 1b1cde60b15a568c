"""Helpers for numeric values that may be null, NaN, infinite or out of range."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log, nanvl, when

from nightledger.functions.text import as_column


def nan_to_null(number: Column | str) -> Column:
    return nanvl(number, lit(None).cast("double"))


def is_finite(number: Column | str) -> Column:
    return F.abs(number) < float("inf")


def clip(number: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a number to the range [lower, upper], preserving nulls."""
    return when(number < lower, lower).when(number > upper, upper).otherwise(number)


def log_price(price: Column | str) -> Column:
    """Return the natural logarithm of a positive, finite price, and null otherwise."""
    return when(as_column(price) < float("inf"), log(price))


def total(column: Column | str) -> Column:
    """Sum a column over a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
