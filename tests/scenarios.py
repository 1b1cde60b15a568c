"""Test scenarios for the built-in queries, and a runner that executes a batch of queries in one scenario."""

import traceback
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from nightledger.catalogue import get_all_queries
from nightledger.operators import joins
from nightledger.session import build_session
from tests.support import NO_BROADCAST_CONF, settings

# Maps each scenario to the fixture that provides its source tables.
SCENARIOS = {
    "sample": "sample",
    "messy": "messy",
    "messy_as_if_large": "messy",
    "empty": "empty",
}

# This time zone has its DST transition at midnight.
NON_DEFAULT_SPARK_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Havana",
    "spark.sql.ansi.enabled": "false",
}


def create_local_session() -> SparkSession:
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Tests read stage metrics, and Spark retains only 1,000 stages by default.
    spark = build_session(
        "local[*]", local_conf | {"spark.ui.retainedStages": "100000"}
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def run_scenario(
    scenario: str, folder: str, names: Iterable[str]
) -> dict[str, pa.Table | str]:
    """Return each query's result, or its traceback on failure. Queries run concurrently, as they mostly wait on data this small."""
    spark = create_local_session()
    queries = get_all_queries()
    simulate_large = scenario.endswith("as_if_large")

    def run_query(name: str) -> pa.Table | str:
        try:
            return queries[name](spark, folder).toArrow()
        except Exception:
            return traceback.format_exc()

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, NON_DEFAULT_SPARK_CONF if simulate_large else {}
    ):
        if simulate_large:
            patch.setattr(joins, "ROWS_PER_PIECE", 5)
        ordered_names = [name for name in queries if name in names]
        with ThreadPoolExecutor(8) as pool:
            return dict(zip(ordered_names, pool.map(run_query, ordered_names)))
