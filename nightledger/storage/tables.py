"""Parquet tables updated with the write-audit-publish pattern.

New rows are first *staged*: written to a new folder, invisible to readers, where they can be validated. A *commit*
then writes one small numbered file that lists the folders of every table. Readers use the latest commit file, so
multi-table changes are atomic and a job that fails midway leaves the tables unchanged.
Nothing is overwritten; ``unused_folders`` tells a retention job what it may delete.

A table may be partitioned by an expression (``part``), such as the month, so that a change reads only the affected
partitions. An upsert is stored as a *revision* that holds only the new rows for the affected keys. Revisions are merged
on read, per key, until ``compact`` rewrites them into the base data.
"""

import json
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from nightledger.errors import CommitConflictError
from nightledger.operators.selection import Selection
from nightledger.operators.sizing import fits_broadcast, materialize_unless_scan
from nightledger.storage.files import Folder, TemporaryFolder, escape_glob, unique_name
from nightledger.storage.scratch import scratch_path, scratch_scope

# Above this many folders, a partition's smallest ones are merged so that commit files do not grow with every append.
MOST_FOLDERS = 16

_PARTITION_COLUMN = "table_part"
_DEFAULT_PARTITION = "all"
_ABSENT = "absent"

PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class Snapshot:
    """Point-in-time table metadata: the schema, the folders of each partition, and the row count of the last write.

    ``follows`` is the committed ``version`` this snapshot was derived from. If set, the snapshot can only be committed
    on top of that version.
    """

    schema: dict
    parts: PartitionFolders
    rows_written: int
    key: Sequence[str] = ()
    revisions: PartitionFolders = field(default_factory=dict)
    revision_count: int = 0
    version: str = _ABSENT
    follows: str | None = None

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()

    def resolving_sql(self, stored: str, revisions: str) -> str:
        """Build the merge-on-read query, which selects each key's latest revision, or its base rows if it has none."""
        columns = ", ".join(map(identifier, self.columns.names))
        keys = list(map(identifier, self.key))
        return f"""
            SELECT {columns} FROM (
                SELECT {columns}, 0 AS _revision FROM {stored}
                UNION ALL SELECT {columns}, _revision FROM {revisions} WHERE NOT _removed) AS own
            LEFT ANTI JOIN (SELECT {", ".join(keys)}, max(_revision) AS _last FROM {revisions} GROUP BY ALL) AS newest
            ON {" AND ".join(f"own.{key} <=> newest.{key}" for key in keys)} AND _revision < _last"""


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def partition_name(part: Column) -> Column:
    return coalesce(part.cast("string"), lit("none"))


def collect_partition_names(rows: DataFrame, part: Column) -> list[str]:
    """Collect the distinct partition names of the rows. ``part`` must have low cardinality, such as a month."""
    return sorted(
        name for (name,) in rows.select(partition_name(part)).distinct().collect()
    )


class TableStore:
    """Named tables under one root folder. Stores with different commit logs (``log``) can share a root in isolation.

    ``after_commit`` is called after each commit with the names of the changed or dropped tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        log: str = "main",
        after_commit: Callable[[list[str]], None] | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._log = f"_commits/{log}"
        self._after_commit = after_commit
        self._number = 0
        self._state = {"tables": {}, "marks": {}}
        self._own_folders: dict[str, TemporaryFolder] = {}
        self._lock = threading.RLock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in scratch storage."""
        return cls(spark, scratch_path(spark, "tables"))

    def _commit_file(self, commit_number: int) -> str:
        return f"{self._log}/{commit_number:010d}.json"

    def _head(self) -> dict:
        """Return the latest commit. Commit numbers have no gaps, so exponential search avoids a directory listing."""
        with self._lock:
            latest, step = self._number, 1
            while step:
                if self._folder.exists(self._commit_file(latest + step)):
                    latest, step = latest + step, step * 2
                else:
                    step //= 2
            if latest != self._number:
                self._state, self._number = (
                    json.loads(self._folder.read_text(self._commit_file(latest))),
                    latest,
                )
            return self._state

    def snapshots(self) -> dict[str, Snapshot]:
        """Return a consistent snapshot of every table as of the latest commit."""
        return {
            name: Snapshot(**fields) for name, fields in self._head()["tables"].items()
        }

    def has(self, name: str) -> bool:
        return name in self._head()["tables"]

    def parts(self, name: str) -> list[str]:
        """Return a table's partition names, or an empty list if the table does not exist."""
        snapshot = self.snapshots().get(name)
        return sorted(snapshot.parts | snapshot.revisions) if snapshot else []

    def mark(self, name: str, default=None):
        """Return a metadata value that a writer committed with its tables, such as the last applied batch ID."""
        return self._head()["marks"].get(name, default)

    def read(
        self,
        table: str | Snapshot,
        parts: Iterable[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a committed table by name, or a staged snapshot.

        ``parts`` limits the read to those partitions. ``matching`` filters the rows with a semi join on all of its
        columns, which must be key columns of the table because the filter runs before revisions are merged.
        If the keys are too large to broadcast, the table is pre-filtered to avoid shuffling unrelated rows.
        """
        snapshot = self.snapshots()[table] if isinstance(table, str) else table
        partitions = list(
            snapshot.parts | snapshot.revisions if parts is None else parts
        )

        def build_prefilter(keys: DataFrame | None) -> Selection | None:
            if keys is None or fits_broadcast(keys):
                return None
            typed_keys = materialize_unless_scan(
                keys.select(
                    *(
                        col(key).cast(snapshot.columns[key].dataType)
                        for key in keys.columns
                    )
                )
            )
            return Selection(typed_keys, keys.columns, typed_keys.count())

        key_filter = build_prefilter(matching)

        def scan_partitions(folders: PartitionFolders, schema: StructType) -> DataFrame:
            rows = self._scan(
                [folder for name in partitions for folder in folders.get(name, ())],
                schema,
            )
            rows = key_filter.sieve(rows) if key_filter else rows
            return (
                rows
                if matching is None
                else rows.join(matching, matching.columns, "left_semi").select(
                    schema.names
                )
            )

        base_rows = scan_partitions(snapshot.parts, snapshot.columns)
        if snapshot.revisions.keys().isdisjoint(partitions):
            return base_rows
        revisions = scan_partitions(snapshot.revisions, _revision_schema(snapshot))
        merge_revisions = partial(
            self.spark.sql,
            snapshot.resolving_sql("{stored}", "{revisions}"),
            revisions=revisions,
        )
        if matching is None and (
            revision_filter := build_prefilter(revisions.select(*snapshot.key))
        ):
            return merge_revisions(stored=revision_filter.sieve(base_rows)).unionByName(
                revision_filter.rest(base_rows)
            )
        return merge_revisions(stored=base_rows)

    def read_or_empty(
        self,
        name: str,
        parts: Iterable[str] | None = None,
        matching: DataFrame | None = None,
        *,
        like: DataFrame,
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if it does not exist yet."""
        return (
            self.read(name, parts, matching)
            if self.has(name)
            else empty_dataframe(self.spark, like.schema)
        )

    def stage(
        self,
        name: str,
        rows: DataFrame,
        part: Column | None = None,
        rebalance: bool = True,
    ) -> Snapshot:
        """Stage a full overwrite of the table's data and schema.

        Rebalancing avoids small files in small partitions and splits large partitions across many tasks. A table with
        only two or three partitions can skip that shuffle.
        """
        target = TemporaryFolder(self.spark, f"{self.root}/{name}", "load")
        self._own_folders[target.path] = target
        folder = target.path.removeprefix(f"{self.root}/")
        observation = Observation()
        row_count = count("*").alias("rows")
        if part is None:
            rows.observe(observation, row_count).write.parquet(target.path, "append")
            partitions = {_DEFAULT_PARTITION: [folder]}
        else:
            partitioned = rows.withColumn(_PARTITION_COLUMN, partition_name(part))
            partitioned = (
                partitioned.hint("rebalance", _PARTITION_COLUMN)
                if rebalance
                else partitioned
            )
            partitioned.observe(observation, row_count).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(target.path, "append")
            partitions = {
                unquote(entry.removeprefix(f"{_PARTITION_COLUMN}=")): [
                    f"{folder}/{entry}"
                ]
                for entry in target.names()
                if entry.startswith(f"{_PARTITION_COLUMN}=")
            }
        return Snapshot(
            rows.schema.jsonValue(),
            partitions,
            observation.get["rows"],
            version=unique_name("version"),
        )

    def stage_change(
        self,
        name: str,
        rows: DataFrame,
        part: Column | None = None,
        replacing: Iterable[str] = (),
    ) -> Snapshot:
        """Stage an append to the committed table, first dropping the partitions listed in ``replacing``."""
        current = self._current(name, like=rows)
        added = self.stage(name, rows, part)
        replaced = set(replacing)
        partitions, revisions = (
            _omit_keys(folders, replaced)
            for folders in (current.parts, current.revisions)
        )
        return _next_snapshot(
            current, added, parts=_merge_folders(partitions, added), revisions=revisions
        )

    def stage_revision(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        part: Column | None = None,
        removed: DataFrame | None = None,
    ) -> Snapshot:
        """Stage an upsert: ``rows`` replace all existing rows whose ``key`` appears in ``rows`` or ``removed``.

        Only the given rows and tombstones are written. All rows for a key must stay in the same partition.
        """
        if not self.has(name):
            return self.stage_change(name, rows, part)
        current = self._current(name, like=rows)
        if current.revisions and list(current.key) != list(key):
            raise ValueError(
                f"{name} has been revised by {', '.join(current.key)}; compact it first."
            )
        revision = rows.withColumn("_removed", lit(False))
        revision_number = current.revision_count + 1
        if removed is not None:
            revision = revision.unionByName(
                removed.withColumn("_removed", lit(True)), allowMissingColumns=True
            )
        added = self.stage(
            name,
            revision.withColumn("_revision", lit(revision_number).cast("bigint")),
            part,
        )
        return _next_snapshot(
            current,
            added,
            key=key,
            revisions=_merge_folders(current.revisions, added),
            revision_count=revision_number,
        )

    def commit(
        self, snapshots: Mapping[str, Snapshot], dropping: Sequence[str] = (), **marks
    ) -> None:
        """Atomically publish the staged snapshots and the commit metadata in ``marks``.

        Raises ``CommitConflictError`` if another writer has modified a table since a change to it was staged.
        """
        with self._lock:
            while True:
                head = self._head()
                for name, snapshot in snapshots.items():
                    if snapshot.follows not in (
                        None,
                        head["tables"].get(name, {}).get("version", _ABSENT),
                    ):
                        raise CommitConflictError(
                            f"{name} has changed since this change to it was staged."
                        )
                tables = head["tables"] | {
                    name: asdict(snapshot) for name, snapshot in snapshots.items()
                }
                state = {
                    "tables": _omit_keys(tables, set(dropping)),
                    "marks": head["marks"] | marks,
                }
                with suppress(FileExistsError):
                    self._folder.write_new_text(
                        self._commit_file(self._number + 1), json.dumps(state)
                    )
                    break
        if self._after_commit:
            self._after_commit(
                [*snapshots, *(name for name in dropping if name in head["tables"])]
            )

    @contextmanager
    def changing(self, **marks) -> Iterator[dict[str, Snapshot]]:
        """Open an optimistic transaction that commits the snapshots added to the yielded dictionary.

        The commit fails if any of those tables has changed since the transaction began.
        """
        versions = {
            name: snapshot.version for name, snapshot in self.snapshots().items()
        }
        staged = {}
        with scratch_scope(self.spark):
            yield staged
        self.commit(
            {
                name: replace(snapshot, follows=versions.get(name, _ABSENT))
                for name, snapshot in staged.items()
            },
            **marks,
        )
        for name in staged:
            self._merge_small_folders(name)

    def replace(self, name: str, rows: DataFrame, part: Column | None = None) -> int:
        """Stage and commit a full overwrite of one table, and return its row count."""
        snapshot = self.stage(name, rows, part)
        self.commit({name: snapshot})
        return snapshot.rows_written

    def compact(self, name: str) -> None:
        """Rewrite each partition that has revisions or multiple folders as a single folder. The data is unchanged."""
        current = self.snapshots()[name]
        to_compact = [
            partition
            for partition in self.parts(name)
            if partition in current.revisions or len(current.parts[partition]) > 1
        ]
        if compacted := {
            partition: self.stage(
                name, self.read(current, [partition]).hint("rebalance")
            )
            for partition in to_compact
        }:
            partitions = current.parts | {
                partition: snapshot.parts[_DEFAULT_PARTITION]
                for partition, snapshot in compacted.items()
            }
            self.commit(
                {
                    name: _next_snapshot(
                        current,
                        compacted[to_compact[-1]],
                        parts=partitions,
                        revisions={},
                    )
                }
            )

    def close(self) -> None:
        """Mark this commit log as closed, so that it no longer protects any folders from cleanup."""
        self.commit({}, closed=True)

    def is_closed(self) -> bool:
        return self.mark("closed", False)

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned folders: those not referenced by the latest commit of any open log."""
        stores = [
            TableStore(self.spark, self.root, log)
            for log in self._folder.names("_commits")
        ]
        snapshots = [
            snapshot
            for store in stores
            if not store.is_closed()
            for snapshot in store.snapshots().values()
        ]
        folder_lists = [
            folders
            for snapshot in snapshots
            for folders in (*snapshot.parts.values(), *snapshot.revisions.values())
        ]
        referenced = {
            "/".join(folder.split("/")[:2])
            for folders in folder_lists
            for folder in folders
        }
        tables = [name for name in self._folder.names() if not name.startswith("_")]
        load_folders = [
            f"{name}/{entry}"
            for name in tables
            for entry in self._folder.names(name)
            if entry.startswith("load-")
        ]
        return [
            f"{self.root}/{folder}"
            for folder in load_folders
            if folder not in referenced
        ]

    def free_own_folders(self) -> list[str]:
        """Delete the unused folders written by this instance, and return the remaining unused folders."""
        unused = self.unused_folders()
        remaining = [path for path in unused if path not in self._own_folders]
        for path in self._own_folders.keys() & unused:
            self._own_folders.pop(path).remove()
        return remaining

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [escape_glob(f"{self.root}/{folder}") for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def _current(self, name: str, like: DataFrame) -> Snapshot:
        current = self.snapshots().get(name, Snapshot(like.schema.jsonValue(), {}, 0))
        if {
            column.name: column.dataType.simpleString() for column in current.columns
        } != dict(like.dtypes):
            raise ValueError(
                f"The rows for {name} do not have its columns: {like.schema.simpleString()}"
            )
        return current

    def _merge_small_folders(self, name: str) -> None:
        current = self.snapshots()[name]

        def compact_folders(folders: list[str], schema: StructType) -> list[str]:
            if len(folders) <= MOST_FOLDERS:
                return folders
            by_size = sorted(folders, key=self._folder.size, reverse=True)
            keep_count = MOST_FOLDERS // 2
            return (
                by_size[:keep_count]
                + self.stage(
                    name, self._scan(by_size[keep_count:], schema).hint("rebalance")
                ).parts[_DEFAULT_PARTITION]
            )

        partitions = {
            partition: compact_folders(folders, current.columns)
            for partition, folders in current.parts.items()
        }
        revisions = {
            partition: compact_folders(folders, _revision_schema(current))
            for partition, folders in current.revisions.items()
        }
        if (partitions, revisions) != (current.parts, current.revisions):
            new_snapshot = replace(current, version=unique_name("version"))
            self.commit(
                {
                    name: _next_snapshot(
                        current, new_snapshot, parts=partitions, revisions=revisions
                    )
                }
            )


def _next_snapshot(current: Snapshot, written: Snapshot, **overrides) -> Snapshot:
    return replace(
        current,
        rows_written=written.rows_written,
        version=written.version,
        follows=current.version,
        **overrides,
    )


def _revision_schema(snapshot: Snapshot) -> StructType:
    return snapshot.columns.add("_removed", "boolean").add("_revision", "long")


def _merge_folders(folders: PartitionFolders, added: Snapshot) -> PartitionFolders:
    added_partitions = added.parts if added.rows_written else {}
    return folders | {
        partition: folders.get(partition, []) + new_folders
        for partition, new_folders in added_partitions.items()
    }


def _omit_keys(entries: dict, names: set[str]) -> dict:
    return {name: entry for name, entry in entries.items() if name not in names}
