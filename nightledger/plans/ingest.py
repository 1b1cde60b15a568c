"""Ingest individual sources into typed tables and report any data that could not be parsed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from nightledger.functions.text import normalize_name
from nightledger.session import run_concurrently
from nightledger.sources import geojson
from nightledger.sources.exports import CsvSource, find_malformed_values
from nightledger.sources.text_files import Location, source_order
from nightledger.storage.scratch import materialize
from nightledger.storage.tables import TableStore

log = logging.getLogger(__name__)


def report_problems(store: TableStore, name: str, problems: DataFrame) -> int:
    """Overwrite table ``name`` with ``problems`` and return the row count. If nonzero, log it with a sample row."""
    count = store.replace(name, problems)
    if count:
        log.warning(
            "%s in %s has %d rows, such as %s",
            name,
            store.root,
            count,
            store.read(name).first().asDict(),
        )
    return count


def ingest_csv(source: str, location: Location, store: TableStore) -> DataFrame:
    """Overwrite table ``source`` with the typed CSV records, and ``<source>_malformed`` with the malformed values."""
    log.info(
        "Loaded %d %s records",
        store.replace(source, CsvSource(store.spark, source, location).typed()),
        source,
    )
    report_problems(
        store, f"{source}_malformed", find_malformed_values(store.read(source))
    )
    return store.read(source)


def ingest_lookup(location: Location, store: TableStore) -> DataFrame:
    """Deduplicate lookup files into ``borough_lookup``, keeping each name's first borough and distinct borough count."""
    records = materialize(CsvSource(store.spark, "neighbourhoods", location).typed())
    report_problems(store, "borough_lookup_malformed", find_malformed_values(records))
    mappings = records.groupBy(
        normalize_name("neighbourhood").alias("neighborhood"),
        col("neighbourhood_group").alias("borough"),
    ).agg(F.min(source_order()).alias("first_seen"), F.count("*").alias("records"))
    lookup = mappings.groupBy("neighborhood").agg(
        min_by("borough", "first_seen").alias("borough"),
        F.sum("records").alias("records"),
        F.count("borough").alias("boroughs_seen"),
    )
    log.info("Loaded %d neighbourhood names", store.replace("borough_lookup", lookup))
    return store.read("borough_lookup")


def ingest_boundaries(location: Location, store: TableStore) -> DataFrame:
    """Overwrite ``boundaries`` with the GeoJSON features, and ``boundaries_unreadable`` with the unreadable files."""
    file_contents = geojson.read_bodies(store.spark, location)
    counts = run_concurrently(
        {
            "features": lambda: store.replace(
                "boundaries", geojson.features(file_contents)
            ),
            "unreadable": lambda: report_problems(
                store, "boundaries_unreadable", geojson.unreadable(file_contents)
            ),
        }
    )
    log.info("Loaded %d boundary features", counts["features"])
    return store.read("boundaries")
