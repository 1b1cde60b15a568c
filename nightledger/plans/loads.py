"""Full warehouse loads. Each load is idempotent and replaces all four tables atomically."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from nightledger.errors import ReconciliationError, MalformedSourceError
from nightledger.functions.parsing import ISO_DATE
from nightledger.incremental.jobs import LOAD_DEPENDENT_TABLES
from nightledger.model import dimensions
from nightledger.model.census import Census
from nightledger.model.fact import build_daily_fact
from nightledger.model.star import FACT, TABLE_KEYS, StarSchema, build_star
from nightledger.plans.ingest import report_problems
from nightledger.quality import checks
from nightledger.quality.quarantine import validate_sources
from nightledger.session import run_concurrently
from nightledger.sinks.warehouse import Warehouse
from nightledger.sources import geojson
from nightledger.sources.exports import (
    LAYOUTS,
    CsvSource,
    Export,
    ExportLocations,
    lacking_columns,
    find_malformed_values,
)
from nightledger.sources.tables import Sources
from nightledger.sources.text_files import source_order
from nightledger.storage.scratch import materialize_with_metrics, scratch_scope
from nightledger.storage.tables import TableStore

log = logging.getLogger(__name__)

OFFENDING_KEYS = "offending_keys"
LACKING_COLUMNS = "lacking_columns"
_MAX_ERROR_EXAMPLES = 10


def audit_store(warehouse: Warehouse) -> TableStore:
    """Return the store for ``OFFENDING_KEYS`` and ``LACKING_COLUMNS``, which is not visible to warehouse readers."""
    return TableStore(warehouse.spark, warehouse.store.root, log="audit")


def refresh(sources: Sources, warehouse: Warehouse) -> dict[str, int]:
    """Build, validate and publish the star schema, and return the row count loaded per table.

    Uses write-audit-publish: the tables are computed once into staging folders, and the checks read the staged rows.
    No table is created or changed unless all four pass; otherwise ``ReconciliationError`` names the first failed check.
    """
    sources.validate()
    with scratch_scope(warehouse.spark):
        return _validate_and_publish(sources, build_star(sources).tables(), warehouse)


def _validate_and_publish(
    sources: Sources,
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    source_stats: Census | None = None,
) -> dict[str, int]:
    staged = run_concurrently(
        {name: partial(warehouse.stage, name, df) for name, df in tables.items()}
    )
    star = StarSchema.read(lambda name: warehouse.store.read(staged[name]))
    if failure := checks.get_first_failure(
        checks.build_check_report(sources, star, source_stats)
    ):
        audit = audit_store(warehouse)
        audit.replace(
            OFFENDING_KEYS, checks.offending_keys(failure.check_name, sources, star)
        )
        examples = [
            row.asDict() for row in audit.read(OFFENDING_KEYS).take(_MAX_ERROR_EXAMPLES)
        ]
        row_counts = {name: staged[name].rows_written for name in TABLE_KEYS}
        raise ReconciliationError(
            failure.check_name, failure.violations, examples, row_counts
        )
    return warehouse.publish(staged, dropping=LOAD_DEPENDENT_TABLES)


def load_from_files(
    locations: ExportLocations,
    warehouse: Warehouse,
    date_formats: Sequence[str] = ISO_DATE,
) -> dict[str, int]:
    """Run the main job: read each export file once and ``refresh`` the warehouse from the result.

    Any malformed value or unterminated quote fails the load. Columns missing from a file are read as null, recorded
    in ``LACKING_COLUMNS`` and reported with a warning.
    """
    with scratch_scope(warehouse.spark):
        export = Export(warehouse.spark, locations, date_formats)
        parsed = run_concurrently(
            {
                source: partial(_read_strictly, source, files)
                for source, files in export.csv.items()
            }
            | {"features": geojson.features(export.boundary_files).count}
        )
        log.info("Read %d boundary features", parsed.pop("features"))
        records = {
            source: _with_source_order(source, df) for source, df in parsed.items()
        }
        report = partial(
            report_problems,
            audit_store(warehouse),
            LACKING_COLUMNS,
            lacking_columns(parsed),
        )
        return run_concurrently(
            {"report": report, "load": partial(refresh, Sources(**records), warehouse)}
        )["load"]


def _read_strictly(source: str, files: CsvSource) -> DataFrame:
    """Parse and materialize a source's records and headers for reuse, raising if any record is malformed."""
    count_exprs = {
        "records": count_if(col("record_no") > 0),
        "malformed": count("malformed"),
    }
    df, metrics = materialize_with_metrics(
        files.typed(with_headers=True), **count_exprs
    )
    if metrics["malformed"]:
        example = find_malformed_values(df).orderBy(source_order()).first()
        raise MalformedSourceError(
            f"{metrics['malformed']} {source} records are malformed, first {example.asDict()}"
        )
    log.info("Read %d %s records", metrics["records"], source)
    return df


def _with_source_order(source: str, df: DataFrame) -> DataFrame:
    return df.filter(col("record_no") > 0).select(
        source_order().alias("row_no"), *LAYOUTS[source].columns
    )


def rebuild_with_quarantine(sources: Sources, warehouse: Warehouse) -> dict[str, int]:
    """Load like ``refresh``, but write rows that would fail it to ``quarantine_<source>`` with a rejection reason."""
    with scratch_scope(warehouse.spark):
        validated = validate_sources(sources)
        results = run_concurrently(
            {"star": validated.star, "rejected": validated.rejected}
        )
        quarantine = {
            f"quarantine_{source}": df for source, df in results["rejected"].items()
        }
        return _validate_and_publish(
            validated.kept,
            results["star"].tables() | quarantine,
            warehouse,
            validated.census,
        )


def resumable_load(
    sources: Sources, warehouse: Warehouse, load_id: str
) -> dict[str, int]:
    """Load all rows without validation. A later call with the same ``load_id`` and sources resumes the load.

    Each completed table is checkpointed in the load's own log and never rebuilt, and the fact table takes its keys from
    the stored dimensions. Nothing is visible to readers until all four tables are complete. Rerunning a published load
    is a no-op, so it cannot overwrite a later one.
    """
    checkpoint = TableStore(
        warehouse.spark, warehouse.store.root, log=f"load-{load_id}"
    )
    if checkpoint.is_closed():
        return {
            name: snapshot.rows_written
            for name, snapshot in checkpoint.snapshots().items()
        }
    calendar = sources.calendar
    listings = sources.listings
    details = sources.listings_details

    def build_fact() -> DataFrame:
        keyed_listings = dimensions.with_stored_surrogate_keys(
            listings, checkpoint.read("dim_listing")
        )
        return build_daily_fact(
            calendar, listings, keyed_listings, checkpoint.read("dim_date")
        )

    builders = {
        "dim_listing": lambda: dimensions.listing_dimension(
            dimensions.assign_surrogate_keys(listings), details
        ),
        "dim_location": lambda: dimensions.build_location_dimension(
            listings, details, sources.neighbourhoods
        ),
        "dim_date": lambda: dimensions.build_date_dimension(
            dimensions.get_distinct_dates(calendar)
        ),
        FACT: build_fact,
    }
    for name, build in builders.items():
        if checkpoint.has(name):
            log.info("%s was finished by an earlier attempt of load %s", name, load_id)
            continue
        with scratch_scope(warehouse.spark):
            checkpoint.commit({name: warehouse.stage(name, build())})
    row_counts = warehouse.publish(
        checkpoint.snapshots(), dropping=LOAD_DEPENDENT_TABLES
    )
    checkpoint.close()
    return row_counts
