"""Warehouse sink that publishes stored tables to a database in the Spark catalog."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightledger.session import run_concurrently
from nightledger.storage.files import escape_glob
from nightledger.storage.scratch import scratch_path
from nightledger.storage.tables import (
    PartitionFolders,
    Snapshot,
    TableStore,
    identifier,
)

log = logging.getLogger(__name__)

_VIEW_COMMENT = "Maintained by nightledger"


class Warehouse:
    """Tables stored under ``root`` and registered in the catalog under ``database``.

    The table store is the source of truth and commits all tables of a load atomically. Catalog entries are updated
    individually right after the commit; ``attach`` restores them in a session whose catalog has lost them. A table
    stored in a single folder is registered as an external table. A table with appends or revisions is registered as a
    view over its folders.

    ``clustering`` maps table names to a sort column, so that filters on that column can skip most files. Clustering
    adds one shuffle of the table to every load.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        root: str,
        clustering: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.database = database
        self.store = TableStore(spark, root, after_commit=self._list)
        self.clustering = dict(clustering or {})

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space."""
        root = scratch_path(spark, "warehouse")
        return cls(spark, root.rpartition("/")[2].replace("-", "_"), root)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def stage(self, name: str, rows: DataFrame) -> Snapshot:
        """Write the rows to a staged snapshot that is not yet visible to readers."""
        if cluster_column := self.clustering.get(name):
            rows = rows.hint("rebalance", cluster_column).sortWithinPartitions(
                cluster_column
            )
        return self.store.stage(name, rows)

    def publish(
        self, staged: Mapping[str, Snapshot], dropping: Sequence[str] = ()
    ) -> dict[str, int]:
        """Replace tables with their staged snapshots, creating the database if needed, and return their row counts."""
        for name in staged:
            self._listed_as(name)
        self.store.commit(staged, dropping=dropping)
        for name, snapshot in staged.items():
            log.info(
                "Loaded %d rows into %s.%s", snapshot.rows_written, self.database, name
            )
        return {name: snapshot.rows_written for name, snapshot in staged.items()}

    def replace(self, name: str, rows: DataFrame) -> int:
        """Overwrite a table's data and schema, even if ``rows`` is empty, and return the number of rows loaded."""
        return self.publish({name: self.stage(name, rows)})[name]

    def create_empty(self, name: str, like: DataFrame) -> None:
        """Create or replace a table with the schema of ``like`` and no rows."""
        self.replace(name, like.limit(0))

    def attach(self) -> None:
        """Sync the catalog with the table store."""
        self._list(self.store.snapshots())

    def _qualified(self, name: str) -> str:
        return f"{identifier(self.database)}.{identifier(name)}"

    def _listed_as(self, name: str) -> str | None:
        """Return the catalog entry's type (``TABLE`` or ``VIEW``), or None if absent. Raise if it is not replaceable."""
        table = self._qualified(name)
        if not self.spark.catalog.tableExists(table):
            return None
        entry = self.spark.catalog.getTable(table)
        # Dropping a managed table would delete data files that this warehouse does not own.
        if entry.tableType != "EXTERNAL" and (entry.tableType, entry.description) != (
            "VIEW",
            _VIEW_COMMENT,
        ):
            raise ValueError(
                f"{table} exists and is not an external table; drop or rename it first."
            )
        return "VIEW" if entry.tableType == "VIEW" else "TABLE"

    def _list(self, names: Iterable[str]) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.database)} LOCATION {_sql_string_literal(self.store.root)}"
        )
        snapshots = self.store.snapshots()
        run_concurrently(
            {name: partial(self._point_at, name, snapshots.get(name)) for name in names}
        )

    def _point_at(self, name: str, snapshot: Snapshot | None) -> None:
        table = self._qualified(name)
        current_type = self._listed_as(name)
        folders = (
            [folder for partition in snapshot.parts.values() for folder in partition]
            if snapshot
            else []
        )
        # Spark treats a table location as a glob pattern and provides no way to escape it.
        can_use_table = (
            len(folders) == 1
            and not snapshot.revisions
            and escape_glob(self.store.root) == self.store.root
        )
        target_type = snapshot and ("TABLE" if can_use_table else "VIEW")
        if current_type and (
            current_type != target_type
            or current_type == "TABLE"
            and not self._has_columns(table, snapshot)
        ):
            self.spark.sql(f"DROP {current_type} {table}")
            current_type = None
        if target_type == "VIEW":
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {table} COMMENT {_sql_string_literal(_VIEW_COMMENT)} AS {self._query(snapshot)}"
            )
        elif target_type:
            location = _sql_string_literal(f"{self.store.root}/{folders[0]}")
            create_sql = f"CREATE TABLE {table} ({snapshot.columns.toDDL()}) USING parquet LOCATION {location}"
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {location}"
                if current_type
                else create_sql
            )

    def _has_columns(self, table: str, snapshot: Snapshot) -> bool:
        return (
            self.spark.table(table).schema.simpleString()
            == snapshot.columns.simpleString()
        )

    def _query(self, snapshot: Snapshot) -> str:
        def build_relation_sql(partitions: PartitionFolders) -> str:
            if folders := ",".join(
                folder for partition in partitions.values() for folder in partition
            ):
                return "parquet." + identifier(
                    f"{escape_glob(self.store.root)}/{{{folders}}}"
                )
            return f"(SELECT inline(CAST(NULL AS array<struct<{snapshot.columns.toDDL()}>>)))"

        if snapshot.revisions:
            return snapshot.resolving_sql(
                build_relation_sql(snapshot.parts),
                build_relation_sql(snapshot.revisions),
            )
        return f"SELECT {', '.join(map(identifier, snapshot.columns.names))} FROM {build_relation_sql(snapshot.parts)}"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
