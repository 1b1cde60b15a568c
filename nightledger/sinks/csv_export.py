"""Headerless CSV exports and atomic bulk loads from them."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightledger.errors import SPARK_EXCEPTIONS, LoadError
from nightledger.sinks.warehouse import Warehouse
from nightledger.sources.text_files import Location
from nightledger.storage.files import Folder, TemporaryFolder, escape_glob, unique_name

# CSV dialect expected by database bulk loaders: doubled quotes, no whitespace trimming, null as an empty field.
_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches an export's part files and its hidden or metadata files.
_EXPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|[._].*")


def write_export(rows: DataFrame, folder: str) -> str:
    """Overwrite ``folder`` with a CSV export of ``rows`` and return its glob-escaped path.

    Files are staged in a sibling directory and then renamed into place, so a failed export leaves the target intact.
    Any previous export is moved to the sibling ``_superseded`` directory. Raises ``FileExistsError`` if ``folder``
    contains non-export files.
    """
    spark = rows.sparkSession
    parent_path, _, name = Folder(spark, folder).path.rpartition("/")
    parent = Folder(spark, f"{parent_path}/")
    if not all(map(_EXPORT_FILE_PATTERN.fullmatch, parent.names(name))):
        raise FileExistsError(f"{folder} holds other files than those of an export.")
    staging = TemporaryFolder(spark, parent.path, "_export")
    try:
        rows.write.options(**_CSV_OPTIONS, emptyValue="").csv(f"{staging.path}/files")
        _swap(parent, name, f"{staging.path.rpartition('/')[2]}/files")
    finally:
        staging.remove()
    return escape_glob(f"{parent_path}/{name}")


def read_export(
    spark: SparkSession, location: Location, schema: StructType
) -> DataFrame:
    """Read a CSV export, treating empty strings as null and failing on records that do not match the schema."""
    # Only string columns can contain newlines; without them, multiLine can stay off and the files remain splittable.
    has_strings = any(field.dataType.typeName() == "string" for field in schema)
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, mode="FAILFAST", multiLine=has_strings)
        .csv(location)
    )


def bulk_load(
    warehouse: Warehouse, name: str, location: Location, schema: StructType
) -> int:
    """Atomically overwrite a table from a CSV export and return the number of rows loaded.

    A missing table is first created empty, so it exists with the expected schema even if the load fails.
    """
    records = read_export(warehouse.spark, location, schema)
    if not warehouse.store.has(name):
        warehouse.create_empty(name, like=records)
    try:
        staged = warehouse.stage(name, records)
    except SPARK_EXCEPTIONS as error:
        raise LoadError(
            f"The bulk load of {name} failed; the table keeps its previous rows."
        ) from error
    return warehouse.publish({name: staged})[name]


def _swap(parent: Folder, name: str, staging_path: str) -> None:
    if not parent.exists(name):
        return parent.rename(staging_path, name)
    backup_path = f"_superseded/{unique_name(name)}"
    parent.create("_superseded")
    parent.rename(name, backup_path)
    try:
        parent.rename(staging_path, name)
    except (OSError, *SPARK_EXCEPTIONS):
        parent.rename(backup_path, name)
        raise
