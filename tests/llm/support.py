"""Synthetic corpora and helpers for testing the text operators."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightledger import llm
from tests.support import collect_dicts, frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Intermediate and output column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMNS = """blob bucket class copies count digest group holder host item keep_id kept leader lot piece rest row rules
    score share size start step target texts threshold toxic training turn weight wrapper _maybe _piece""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate deterministic text from synthetic words, a few of which are very frequent."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(99, 90_000)
# Nulls in every column, empty and very long texts, duplicate rows, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n", "en", None),
    (4, LONG_TEXT, "en", "b"),
    (5, "Twice the same row of words", "de", "b"),
    (5, "Twice the same row of words", "de", "b"),
    (6, "One id", "en", "a"),
    (6, "with two texts 🙂", "en", "a"),
    (None, "No id at all", "en", "a"),
    (None, None, None, None),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("unrelated")))


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS))


def collect_by_id(data: DataFrame | pa.Table, key: str = "doc_id") -> dict[int, dict]:
    return {row[key]: row for row in collect_dicts(data)}


def read_parquet_table(directory: str, table: str) -> pa.Table:
    return pq.read_table(f"{directory}/{table}.parquet")


def run_sql(name: str, documents: pa.Table) -> pa.Table:
    """Run ``<name>.sql`` from the ``llm`` package against ``documents`` in DuckDB and return the result."""
    connection = duckdb.connect()
    connection.register("documents", documents)
    return pa.table(
        connection.sql(Path(llm.__file__).with_name(f"{name}.sql").read_text())
    )
