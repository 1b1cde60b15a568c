"""JDBC sink for replacing tables in a relational database."""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightledger.errors import SPARK_EXCEPTIONS, LoadError
from nightledger.session import is_local

log = logging.getLogger(__name__)

# Session config prefix for the database settings, for callers that cannot pass a Database directly.
SETTINGS_PREFIX = "spark.nightledger.jdbc."
# Sizing options accept both this library's names and their Spark JDBC equivalents.
_SIZE_OPTION_ALIASES = {
    "batch_size": "batch_size",
    "batchsize": "batch_size",
    "connections": "connections",
    "numpartitions": "connections",
}
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC target. ``options``, including the user and password, are passed through to Spark's JDBC source.

    To create a missing database on a server, provide its ``name`` and the ``admin_url`` of an existing database.
    Each partition is inserted in its own transaction; set ``connections`` to limit the number of partitions.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    name: str | None = None
    admin_url: str | None = None
    batch_size: int = 50_000
    connections: int | None = None

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build a Database from the fields and JDBC options under ``SETTINGS_PREFIX``; return None if no URL is set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        name = options.pop("name", None)
        admin_url = options.pop("admin_url", None)
        sizes = {
            _SIZE_OPTION_ALIASES[key.lower()]: int(options.pop(key))
            for key in list(options)
            if key.lower() in _SIZE_OPTION_ALIASES
        }
        return cls(spark, url, options, name, admin_url, **sizes)

    def create_if_absent(self) -> None:
        if self.admin_url:
            with self._connection(self.admin_url) as connection:
                catalogs = connection.getMetaData().getCatalogs()
                existing_databases = set()
                while catalogs.next():
                    existing_databases.add(catalogs.getString(1).lower())
                if self.name.lower() not in existing_databases:
                    _execute(
                        connection, f"CREATE DATABASE {_validate_identifier(self.name)}"
                    )
        # Embedded databases are created on first connection; for other databases this validates the settings.
        with self._connection(self.url):
            pass

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace each table's data and schema in the given order, and return the row count per table.

        Rows are written to staging tables, which are swapped in within a single transaction. On failure, the staging
        tables are dropped and ``LoadError`` is raised.
        """
        staging_tables = {
            name: f"{_validate_identifier(name)}_{uuid.uuid4().hex[:8]}"
            for name in tables
        }
        try:
            self.create_if_absent()
            row_counts = {
                name: self._fill(staging_tables[name], df)
                for name, df in tables.items()
            }
            self._swap(staging_tables)
        except (*SPARK_EXCEPTIONS, LoadError) as error:
            with suppress(*SPARK_EXCEPTIONS), self._connection(self.url) as connection:
                for table in staging_tables.values():
                    _drop_table_if_exists(connection, table)
            raise LoadError(
                f"Loading {', '.join(tables)} into the database failed."
            ) from error
        for name, count in row_counts.items():
            log.info("Loaded %d rows into the database table %s", count, name)
        return row_counts

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, using parallel connections if ``split_by`` names a numeric partition column."""
        reader = (
            self.spark.read.format("jdbc")
            .options(**self.options)
            .options(url=self.url, dbtable=_validate_identifier(table))
        )
        if split_by:
            column = self._dialect().quoteIdentifier(split_by)
            low, high = self._numbers(
                f"SELECT MIN({column}), MAX({column}) FROM {table}"
            )
            num_partitions = (
                self.connections or self.spark.sparkContext.defaultParallelism
            )
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=low,
                upperBound=high + 1,
                numPartitions=num_partitions,
            )
        return reader.option("fetchsize", self.batch_size).load()

    def _fill(self, table: str, df: DataFrame) -> int:
        """Insert rows exactly once, checking the row count for duplicates from tasks retried after committing."""
        for _ in range(_MAX_WRITE_ATTEMPTS):
            self._create_empty(table, like=df)
            observation = Observation()
            partitioned = df.repartition(self.connections) if self.connections else df
            writer = partitioned.observe(observation, F.count("*").alias("rows")).write
            writer.options(**{"batchsize": self.batch_size, **self.options}).jdbc(
                self.url, table, mode="append"
            )
            (row_count,) = self._numbers(f"SELECT COUNT(*) FROM {table}")
            if row_count == observation.get["rows"]:
                return row_count
            log.warning(
                "%s holds %d rows instead of %d; loading it again",
                table,
                row_count,
                observation.get["rows"],
            )
        raise LoadError(
            f"{table} did not hold the rows sent to it after {_MAX_WRITE_ATTEMPTS} attempts"
        )

    def _create_empty(self, table: str, like: DataFrame) -> None:
        like.limit(0).write.options(**self.options).jdbc(
            self.url, table, mode="overwrite"
        )
        if self._is_derby():
            # Derby writers contend for the same page; serializing them with a table lock doubles throughput.
            with self._connection(self.url) as connection:
                _execute(connection, f"ALTER TABLE {table} LOCKSIZE TABLE")

    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _swap(self, staging_tables: Mapping[str, str]) -> None:
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self._is_derby()
            else "ALTER TABLE {} RENAME TO {}"
        )
        with self._connection(self.url) as connection:
            connection.setAutoCommit(False)
            try:
                for name, staging_table in staging_tables.items():
                    _drop_table_if_exists(connection, name)
                    _execute(connection, rename_sql.format(staging_table, name))
                connection.commit()
            finally:
                connection.rollback()

    def _numbers(self, query: str) -> list[int]:
        with self._connection(self.url) as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getLong(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _connection(self, url: str) -> Iterator:
        """Open a connection through Spark's connection factory so that drivers added with ``--jars`` are found."""
        jvm = self.spark._jvm
        options = jvm.PythonUtils.toScalaMap(dict(self.options))
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            url, "unused", options
        )
        connection = self._dialect().createConnectionFactory(jdbc_options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def private_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database, visible only to this process, for test loads in local mode."""
    if not is_local(spark):
        raise RuntimeError(
            f"Executors cannot reach an in-process database; set {SETTINGS_PREFIX}url."
        )
    # Without this, Derby leaves a log file in the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    base_url = f"jdbc:derby:memory:warehouse_{uuid.uuid4().hex}"
    database = Database(spark, f"{base_url};create=true")
    with database._connection(database.url) as connection:
        # Disable the lock timeout, since writers may wait a long time for the table lock.
        _execute(
            connection,
            "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')",
        )
    try:
        yield database
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(*SPARK_EXCEPTIONS), database._connection(f"{base_url};drop=true"):
            pass


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name


def _execute(connection, sql: str) -> None:
    statement = connection.createStatement()
    try:
        statement.executeUpdate(sql)
    finally:
        statement.close()


def _drop_table_if_exists(connection, table: str) -> None:
    metadata = connection.getMetaData()
    stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    stored_name = (
        table.lower() if metadata.storesLowerCaseIdentifiers() else stored_name
    )
    matches = metadata.getTables(
        connection.getCatalog(), connection.getSchema(), stored_name, None
    )
    exists = False
    while matches.next():
        exists |= matches.getString("TABLE_NAME") == stored_name
    matches.close()
    if exists:
        _execute(connection, f"DROP TABLE {table}")
