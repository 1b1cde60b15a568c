"""Validate each delivered export independently, so that an invalid one neither blocks nor corrupts the others.

All exports are validated together in a few passes, with the folder as an extra grouping key in every count and check.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    replace,
    size,
    split_part,
    struct,
    to_json,
    url_decode,
    when,
)

from nightledger.errors import LoadError
from nightledger.model.dimensions import COORDINATES
from nightledger.model.measures import sum_columns
from nightledger.operators.merge import union_all
from nightledger.plans.ingest import report_problems
from nightledger.quality.checks import CHECK_NAMES
from nightledger.session import run_concurrently
from nightledger.sources.exports import LAYOUTS, OPEN_QUOTE, CsvSource, ExportLocations
from nightledger.sources.text_files import Location
from nightledger.storage.files import Folder, escape_glob
from nightledger.storage.scratch import materialize, scratch_scope
from nightledger.storage.tables import TableStore

VERDICTS = "export_verdicts"
PROBLEMS = "export_problems"
ACCEPTED = "accepted"

# In priority order: an export's verdict is the first reason that applies. No tables can be built after a read error.
_READ_ERRORS = ("missing_file", "open_quote", "missing_column", "malformed_value")
_REJECTION_REASONS = (*_READ_ERRORS, *CHECK_NAMES)


def validate_inbox(inbox: str, store: TableStore) -> DataFrame:
    """Run ``validate_exports`` on the folders in ``inbox``, each holding one export as ``<source>.csv`` files."""
    spark = store.spark
    root = Folder(store.spark, inbox)
    folder_names = root.names()

    def read_source(source: str) -> DataFrame:
        existing_files = filter(
            root.exists, (f"{name}/{source}.csv" for name in folder_names)
        )
        files = [escape_glob(f"{root.path}/{file}") for file in existing_files]
        folder = url_decode(
            replace(split_part("path", lit("/"), lit(-2)), lit("+"), lit("%2B"))
        )
        return (
            CsvSource(spark, source, files)
            .typed(with_headers=True)
            .withColumn("folder", folder)
        )

    folders = spark.range(1).select(
        explode(lit(folder_names).cast("array<string>")).alias("folder")
    )
    return validate_exports(
        folders, {source: read_source(source) for source in LAYOUTS}, store
    )


def get_accepted_locations(
    inbox: str, store: TableStore, geojson: Location
) -> ExportLocations:
    """Return the file locations of the exports accepted by ``validate_inbox``."""
    accepted = [
        row.folder
        for row in store.read(VERDICTS).filter(col("verdict") == ACCEPTED).collect()
    ]
    if not accepted:
        raise LoadError(
            f"No export in {inbox} was accepted; see {PROBLEMS} in {store.root}."
        )
    files = {
        source: [escape_glob(f"{inbox}/{folder}/{source}.csv") for folder in accepted]
        for source in LAYOUTS
    }
    return ExportLocations(**files, geojson=geojson)


def validate_exports(
    folders: DataFrame, sources: Mapping[str, DataFrame], store: TableStore
) -> DataFrame:
    """Write and return each ``folder`` with its ``verdict`` and, if readable, its four tables' expected row counts.

    ``sources`` maps each source to its typed records and headers, with a ``folder`` column. Every invalid file, value
    and key is written to ``PROBLEMS``.
    """
    with scratch_scope(store.spark):
        parsed = run_concurrently(
            {
                name: partial(materialize, _drop_text_columns(name, df))
                for name, df in sources.items()
            }
        )
        calendar, listings = (
            parsed[source].filter(col("record_no") > 0)
            for source in ("calendar", "listings")
        )
        id_counts = materialize(_count_rows_per_id(calendar, listings))
        coords = listings.select("folder", *COORDINATES).distinct()

        problems = [
            problem
            for source, df in parsed.items()
            for problem in _find_file_problems(folders, source, df)
        ]
        report_problems(
            store,
            PROBLEMS,
            union_all([*problems, *_find_check_problems(id_counts, coords)]),
        )
        priority = array_position(lit(list(_REJECTION_REASONS)), col("problem"))
        verdicts = (
            store.read(PROBLEMS)
            .groupBy("folder")
            .agg(min_by("problem", priority).alias("verdict"))
        )

        count_specs = {
            "listing_rows": (id_counts.filter(col("listings") > 0), lit(1)),
            "location_rows": (coords, lit(1)),
            "date_rows": (calendar.select("folder", "date").distinct(), lit(1)),
            "fact_rows": (id_counts, col("nights") * greatest("listings", lit(1))),
        }
        partial_counts = [
            df.select("folder", weight.alias(name))
            for name, (df, weight) in count_specs.items()
        ]
        row_counts = (
            union_all([folders, *partial_counts])
            .fillna(0)
            .groupBy("folder")
            .agg(*sum_columns(*count_specs))
        )
        results = row_counts.join(verdicts, "folder", "left").fillna(
            {"verdict": ACCEPTED}
        )
        count_cols = (
            when(~col("verdict").isin(*_READ_ERRORS), col(name)).alias(name)
            for name in count_specs
        )
        store.replace(VERDICTS, results.select("folder", "verdict", *count_cols))
    return store.read(VERDICTS)


def _drop_text_columns(source: str, df: DataFrame) -> DataFrame:
    layout = LAYOUTS[source]
    return df.drop(*(name for name in layout.columns if name not in layout.parsers))


def _count_rows_per_id(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    nights = calendar.select(
        "folder", col("listing_id").alias("id"), lit(True).alias("is_night")
    )
    grouped = nights.union(listings.select("folder", "id", lit(False))).groupBy(
        "folder", "id"
    )
    return grouped.agg(
        count_if("is_night").alias("nights"),
        count_if(~col("is_night")).alias("listings"),
    )


def _build_problem_rows(
    problem: str, df: DataFrame, *detail_cols: Column | str
) -> DataFrame:
    details_json = to_json(struct(*detail_cols), {"ignoreNullFields": "false"})
    return df.select(
        "folder", lit(problem).alias("problem"), details_json.alias("offender")
    )


def _find_file_problems(
    folders: DataFrame, source: str, df: DataFrame
) -> list[DataFrame]:
    headers = df.filter(col("record_no") <= 0)
    has_open_quote = isnotnull(col("malformed")[OPEN_QUOTE])
    return [
        _build_problem_rows(
            "missing_file",
            folders.join(headers, "folder", "left_anti"),
            lit(source).alias("source"),
        ),
        _build_problem_rows(
            "open_quote", df.filter(has_open_quote), "path", "record_no"
        ),
        _build_problem_rows(
            "missing_column", headers.filter(size("lacking") > 0), "path", "lacking"
        ),
        _build_problem_rows(
            "malformed_value",
            df.filter(isnotnull("malformed") & ~has_open_quote),
            "path",
            "record_no",
            "malformed",
        ),
    ]


def _find_check_problems(id_counts: DataFrame, coords: DataFrame) -> list[DataFrame]:
    """Return the keys that would fail each of the four checks, assuming the preceding checks pass."""
    nights = col("nights")
    listings = col("listings")
    violations = [
        (id_counts.filter(isnull("id") & (listings > 0)), "id", "listings"),
        (coords.filter(isnull("latitude") | isnull("longitude")), *COORDINATES),
        (id_counts.filter(listings == 0), "id", "nights"),
        (id_counts.filter((listings > 1) & (nights > 0)), "id", "listings", "nights"),
    ]
    return [
        _build_problem_rows(check, *violation)
        for check, violation in zip(CHECK_NAMES, violations)
    ]
