"""Restore archived deliveries, stored as one table row per file, to folders of files."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, pmod, xxhash64

from nightledger.operators.sizing import repartition_small_input
from nightledger.session import run_concurrently
from nightledger.sources.exports import LAYOUTS, ExportLocations
from nightledger.storage.files import Folder, escape_glob, unique_name

# Spark's parallel file listing runs one task per entry at the first directory level with more than 32 entries.
# Adding a level with at least this many buckets avoids one listing task per file.
_MIN_BUCKETS = 40


def restore_files(archive: DataFrame, folder: str) -> str:
    """Add each ``body`` to the folder tree as a file under ``file_id=<number>`` and return the location to read.

    Every file gets an extra trailing newline, which has no effect on CSV or JSON parsing.
    """
    spark = archive.sparkSession
    bucket = pmod(
        xxhash64("file_id"),
        lit(max(_MIN_BUCKETS, 4 * spark.sparkContext.defaultParallelism)),
    )
    files = repartition_small_input(
        archive.select(bucket.alias("shelf"), "file_id", "body"), "shelf"
    )
    target = Folder(spark, folder)
    target.create()
    if target.path.startswith("file:"):
        _write_to_mount(files, target.path.removeprefix("file:"))
    else:
        files.write.mode("append").partitionBy("shelf", "file_id").text(folder)
    return escape_glob(folder)


def _write_to_mount(files: DataFrame, root: str) -> None:
    """Write files directly from each task to a folder mounted on all executors.

    This bypasses Spark's writer, which on a local mount spawns three processes per file to set permissions and then
    moves the files sequentially.
    """
    prefix = unique_name("part")

    def write_partition(rows: Iterator[Row]) -> None:
        task, temp_paths = TaskContext.get(), set()
        for bucket, file_id, body in rows:
            # Readers skip hidden files, so partial output from a failed task attempt is never read.
            temp_path = Path(
                root,
                f"shelf={bucket}",
                f"file_id={file_id}",
                f".{prefix}-{task.taskAttemptId()}",
            )
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("ab") as file:
                file.writelines([body or b"", b"\n"])
            temp_paths.add(temp_path)
        for temp_path in temp_paths:
            temp_path.replace(temp_path.with_name(f"{prefix}-{task.partitionId()}.txt"))

    files.withColumn("body", col("body").cast("binary")).foreachPartition(
        write_partition
    )


def filter_source_files(export_files: DataFrame, source: str) -> DataFrame:
    return export_files.filter(col("file_name") == f"{source}.csv")


def restore_export(
    export_files: DataFrame, boundary_files: DataFrame, folder: str
) -> ExportLocations:
    """Restore each of the five sources to its own subfolder."""
    archives = {
        source: filter_source_files(export_files, source) for source in LAYOUTS
    } | {"geojson": boundary_files}
    jobs = {
        source: partial(restore_files, df, f"{folder}/{source}")
        for source, df in archives.items()
    }
    return ExportLocations(**run_concurrently(jobs))
