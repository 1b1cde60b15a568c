"""SparkSession configuration and concurrent execution of independent jobs."""

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; none of these settings affect results.
START_UP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Applied only if not already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.ui.explainMode": "simple",
    # Calendar data compresses to about 3 bytes per row, so a default-sized split would hold 40 million rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession with optional extra ``settings``. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("nightledger").config(
        map={**START_UP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(jobs: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    # Job groups, tags and scheduler pools are thread-local and must be propagated to the worker threads.
    make_inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(contextvars.copy_context().run, make_inheritable(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
