"""Array and map literals that are too large to build one element at a time."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal. It is sent to the JVM as a single JSON string, which the optimizer parses once."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal with string keys."""
    return from_json(lit(json.dumps(dict(entries))), f"map<string, {value_type}>")
