"""Reference SQL for the queries, in DuckDB's dialect. The tests validate each query's result against it.

A query's SQL is stored next to its module, in a file named after the query. All statements share the common table
expressions in ``definitions.sql`` and read the raw sources through views named after the source tables.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_PATH = Path(__file__).with_suffix(".sql")


def with_shared_ctes(statement: str) -> str:
    return (
        f"{_SHARED_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
    )


def get_query_sql(query: Callable) -> str | None:
    """Return a query function's reference SQL, including the shared CTEs, or None if it has no SQL file."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )
