"""Shared test helpers for building source data, running the reference SQL and comparing results."""

import math
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from nightledger.definitions import get_query_sql, with_shared_ctes
from nightledger.sources.tables import SCHEMAS, conform_to_schema

# Tolerances for comparing doubles, since floating-point sums depend on summation order.
RELATIVE, ABSOLUTE = 1e-9, 1e-7
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

sample_scenario_only = pytest.mark.parametrize("scenario", ["sample"])


def create_source_table(source: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source's schema. Omitted columns are null, except ``row_no``, which auto-increments."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[source].items()]
    )
    return pa.Table.from_pylist(
        [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)], schema
    )


def create_source_df(
    spark: SparkSession, source: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    return conform_to_schema(
        spark.createDataFrame(create_source_table(source, rows)), source
    )


def frame(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a ``"name type, ..."`` schema string and row tuples."""
    schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema_ddl.split(","))
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def write_sources(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for source in SCHEMAS:
        pq.write_table(
            create_source_table(source, tables.get(source, ())),
            folder / f"{source}.parquet",
        )
    return str(folder)


def read_source(folder: str, source: str) -> list[dict]:
    """Read a source table's rows in source order, replacing NaN with None."""
    rows = pq.read_table(f"{folder}/{source}.parquet").to_pylist()
    rows = [
        {name: None if value != value else value for name, value in row.items()}
        for row in rows
    ]
    return sorted(rows, key=lambda row: row[next(iter(SCHEMAS[source]))])


def deduplicate_by_id(rows: Iterable[dict]) -> dict[int, dict]:
    first_row_by_id = {}
    for row in rows:
        if row["id"] is not None:
            first_row_by_id.setdefault(row["id"], row)
    return first_row_by_id


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for source in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {source} AS SELECT * FROM '{folder}/{source}.parquet'"
        )
    return connection


def select(folder: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB, with the reference SQL's shared CTEs available."""
    return pa.table(connect_duckdb(folder).sql(with_shared_ctes(statement))).to_pylist()


def expected_table(query: Callable, folder: str) -> pa.Table:
    return pa.table(connect_duckdb(folder).sql(get_query_sql(query)))


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(data).columns)))


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(data).to_pylist()


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error in sums cannot change the order."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=RELATIVE, abs_tol=ABSOLUTE)
    return found == wanted


def _tables_match(found: pa.Table, wanted: pa.Table) -> bool:
    """Compare tables column-wise with the same tolerances as ``_values_match``. This is much faster on large results."""
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(found.schema, key=lambda field: field.type == pa.float64())
    ]

    def columns_match(a: pa.ChunkedArray, b: pa.ChunkedArray) -> bool:
        if a.type != pa.float64():
            return a.equals(b)
        return a.is_null().equals(b.is_null()) and np.allclose(
            a.fill_null(0), b.fill_null(0), RELATIVE, ABSOLUTE
        )

    return all(
        map(
            columns_match,
            found.sort_by(sort_keys).columns,
            wanted.sort_by(sort_keys).columns,
        )
    )


def diff_rows(
    found: DataFrame | pa.Table, wanted: DataFrame | pa.Table | Iterable[Sequence]
) -> str:
    """Describe how two collections of rows differ, ignoring row order. Return an empty string if they match."""
    if isinstance(wanted, pa.Table):
        found = _to_arrow(found)
        schemas = [
            [(field.name, str(field.type)) for field in table.schema]
            for table in (found, wanted)
        ]
        if schemas[0] != schemas[1]:
            return f"columns {schemas[0]} instead of {schemas[1]}"
        if _tables_match(found, wanted):
            return ""
    wanted = (
        collect_tuples(wanted)
        if isinstance(wanted, DataFrame | pa.Table)
        else list(wanted)
    )
    found, wanted = sorted(collect_tuples(found), key=_sort_key), sorted(
        wanted, key=_sort_key
    )
    mismatches = [
        (a, b)
        for a, b in zip(found, wanted)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    if mismatches or len(found) != len(wanted):
        return f"{len(found)} rows for {len(wanted)}; first differences (found, wanted): {mismatches[:2]}"
    return ""


def assert_rows_equal(
    found: DataFrame | pa.Table, wanted: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    diff = diff_rows(found, wanted)
    assert not diff, diff


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the ``read``, ``written`` and ``shuffled`` row counts of the block's stages."""
    row_counts = Counter()
    with stages_run(spark) as stages:
        yield row_counts
    for stage in stages:
        row_counts.update(
            read=stage.inputRecords(),
            written=stage.outputRecords(),
            shuffled=stage.shuffleWriteRecords(),
        )


def _get_max_task_metrics(spark: SparkSession, stages: Iterable) -> list:
    status_store = spark.sparkContext._jsc.sc().statusStore()
    gateway = spark.sparkContext._gateway
    quantiles = gateway.new_array(gateway.jvm.double, 1)
    quantiles[0] = 1.0
    summaries = [
        status_store.taskSummary(stage.stageId(), stage.attemptId(), quantiles)
        for stage in stages
    ]
    return [summary.get() for summary in summaries if summary.isDefined()]


def get_max_shuffle_read_records(spark: SparkSession, stages: Iterable) -> float:
    """Return the maximum number of shuffle records read by any task in the given stages."""
    return max(
        metrics.shuffleReadMetrics().readRecords().head()
        for metrics in _get_max_task_metrics(spark, stages)
    )


def get_peak_execution_memory(spark: SparkSession, stages: Iterable) -> float:
    """Return the peak execution memory (bytes used for sorts, aggregations and joins) of any task in the given stages."""
    return max(
        metrics.peakExecutionMemory().head()
        for metrics in _get_max_task_metrics(spark, stages)
    )


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list populated on exit with the metrics of each stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    tracker = spark.sparkContext.statusTracker()
    job_group = f"measured-{id(stages)}-{time.time()}"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        stages.append(jvm_context.statusStore().lastStageAttempt(stage_id))


def count_stored_rows(root: str) -> int:
    """Count the rows in all Parquet files under a local directory, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(root.removeprefix("file:")).rglob("*.parquet")
    )
