"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A result written there outlives any executor, and unlike a cached one it has a measured size and prunable columns.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from nightledger.session import is_local
from nightledger.storage.files import TemporaryFolder, escape_glob, unique_name

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the temp directory."""
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def _current_folder(spark: SparkSession) -> str:
    if scope_path := _scope.get():
        return scope_path
    with _lock:
        key = (spark.sparkContext.applicationId, shared_folder(spark))
        if key not in _application_folders:
            folder = TemporaryFolder(spark, key[1], "nightledger")
            folder.remove_at_exit()
            _application_folders[key] = folder.path
        return _application_folders[key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope``, or else the application, exits."""
    return f"{_current_folder(spark)}/{unique_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running applications do not run out of space."""
    folder = TemporaryFolder(spark, _current_folder(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and collect ``metrics`` in the same pass, plus the row count under the key ``rows``."""
    observation = Observation()
    metric_exprs = [
        expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
    ]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get
