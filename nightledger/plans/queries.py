"""Load and ingest jobs that run on the source tables in ``data_dir`` and write to scratch storage.

File-based jobs first restore their input files from the ``export_files`` and ``boundary_files`` archive tables.
"""

import logging
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.errors import ReconciliationError, LoadError
from nightledger.model.dimensions import assign_surrogate_keys, listing_dimension
from nightledger.model.star import FACT, TABLE_KEYS, StarSchema, build_star
from nightledger.operators.sizing import repartition_small_input
from nightledger.plans import acceptance, ingest, loads
from nightledger.quality.profiling import detect_schema_drift
from nightledger.session import run_concurrently
from nightledger.sinks import csv_export
from nightledger.sinks.database import Database, private_database
from nightledger.sinks.warehouse import Warehouse
from nightledger.sources import archive
from nightledger.sources.csv_files import CsvFiles
from nightledger.sources.exports import LAYOUTS, CsvSource, Export, ExportLocations
from nightledger.sources.tables import SourceTables
from nightledger.storage.scratch import materialize, scratch_path
from nightledger.storage.tables import TableStore, empty_dataframe

log = logging.getLogger(__name__)

PUBLISHED_FACT_SCHEMA = (
    "daily_price double, occupied_flag int, default_price double, listing_id bigint, latitude double, "
    "longitude double, date_id bigint, listing_name string, neighborhood string, borough string, full_date date"
)


def _restore_export(spark: SparkSession, data_dir: str) -> ExportLocations:
    tables = SourceTables(spark, data_dir)
    return archive.restore_export(
        tables.export_files, tables.boundary_files, scratch_path(spark, "export")
    )


def _restore_source(spark: SparkSession, data_dir: str, source: str) -> str:
    files = archive.filter_source_files(
        SourceTables(spark, data_dir).export_files, source
    )
    return archive.restore_files(files, scratch_path(spark, source))


def warehouse_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse from exported files and return the published fact table, or no rows if the load is rejected."""
    warehouse = Warehouse.temporary(spark)
    empty_df = empty_dataframe(spark, PUBLISHED_FACT_SCHEMA)
    try:
        loads.load_from_files(_restore_export(spark, data_dir), warehouse)
    except LoadError as error:
        log.error("Nothing was published. %s", error)
        return empty_df
    return StarSchema.read(warehouse.table).flat_view().select(*empty_df.columns)


def warehouse_rebuild_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse, quarantining invalid source rows, and return the published fact table."""
    warehouse = Warehouse.temporary(spark)
    loads.rebuild_with_quarantine(
        SourceTables(spark, data_dir).star_sources(), warehouse
    )
    return warehouse.table(FACT)


def listing_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listing dimension to CSV for bulk loading, and read the files back."""
    tables = SourceTables(spark, data_dir)
    output_dir = scratch_path(spark, "listing-export")
    dimension = listing_dimension(
        assign_surrogate_keys(tables.listings), tables.listings_details
    )
    return csv_export.read_export(
        spark, csv_export.write_export(dimension, output_dir), dimension.schema
    )


def extract_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each required column in an export's five sources, and log missing columns."""
    export = Export(spark, _restore_export(spark, data_dir))
    ingest.report_problems(
        TableStore.temporary(spark), "lacking_columns", export.lacking_columns()
    )
    return export.completeness()


def calendar_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest calendar files of any layout into one typed table with each record's source file and position."""
    location = _restore_source(spark, data_dir, "calendar")
    return ingest.ingest_csv("calendar", location, TableStore.temporary(spark)).drop(
        "path", "malformed"
    )


def details_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest listing details, preserving all text exactly, including multiline descriptions."""
    location = _restore_source(spark, data_dir, "listings_details")
    return ingest.ingest_csv(
        "listings_details", location, TableStore.temporary(spark)
    ).drop("path", "malformed")


def lookup_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all borough lookup files into one table."""
    return ingest.ingest_lookup(
        _restore_source(spark, data_dir, "neighbourhoods"), TableStore.temporary(spark)
    )


def geojson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest GeoJSON boundary files into a table of features with a single geometry type."""
    location = archive.restore_files(
        SourceTables(spark, data_dir).boundary_files, scratch_path(spark, "boundaries")
    )
    return ingest.ingest_boundaries(location, TableStore.temporary(spark)).drop(
        "path", "coordinates", "properties"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every archived CSV file, for use in schema drift detection."""
    archived = SourceTables(spark, data_dir).export_files.withColumnRenamed(
        "file_name", "path"
    )
    types = (
        CsvFiles.from_bodies(repartition_small_input(archived, "file_id"))
        .inferred_types()
        .withColumnRenamed("path", "file_name")
    )
    return types.select(
        "file_id", "position", "file_name", "column_name", "inferred_type", "missing"
    )


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in column presence, position and type across the exports of each source."""
    return detect_schema_drift(csv_schema_inference(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str, source: str = "listings") -> DataFrame:
    """Read all of a source's columns, including those the warehouse ignores, inferring types without sampling."""
    return CsvFiles.read(spark, _restore_source(spark, data_dir, source)).to_table()


def export_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each export independently, and report the expected row counts of its four tables."""
    folders = SourceTables(spark, data_dir).export_files.select("file_id", "folder")

    def read_source(source: str) -> DataFrame:
        records = CsvSource(
            spark, source, _restore_source(spark, data_dir, source)
        ).typed(with_headers=True)
        return records.join(folders, "file_id")

    sources = run_concurrently(
        {source: partial(read_source, source) for source in LAYOUTS}
    )
    return acceptance.validate_exports(
        folders.select("folder").distinct(), sources, TableStore.temporary(spark)
    )
