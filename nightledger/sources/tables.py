"""Read the raw sources from a folder of Parquet tables.

``row_no`` is a row's position in its source file. It is unique within a table and determines which of several rows
comes first. Feed rows with the same ``update_id`` are exact duplicates.
"""

from dataclasses import dataclass, fields
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nightledger.functions.numbers import nan_to_null
from nightledger.session import run_concurrently
from nightledger.storage.files import Folder

_CALENDAR_COLUMNS = {
    "listing_id": "bigint",
    "date": "string",
    "available": "string",
    "price": "string",
}
_LISTING_COLUMNS = {
    "id": "bigint",
    "name": "string",
    "host_id": "bigint",
    "host_name": "string",
    "room_type": "string",
    "latitude": "double",
    "longitude": "double",
    "price": "double",
    "minimum_nights": "int",
}
_DETAIL_COLUMNS = {
    "id": "bigint",
    "name": "string",
    "property_type": "string",
    "description": "string",
    "neighbourhood_cleansed": "string",
    "city": "string",
    "accommodates": "int",
    "bedrooms": "int",
}
_REPORT_COLUMNS = {"row_no": "bigint", "listing_id": "bigint", "date": "string"}
_FEED_TIMESTAMP_COLUMNS = {
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

SCHEMAS = {
    "calendar": {"row_no": "bigint", **_CALENDAR_COLUMNS},
    "listings": {"row_no": "bigint", **_LISTING_COLUMNS},
    "listings_details": {"row_no": "bigint", **_DETAIL_COLUMNS},
    "neighbourhoods": {
        "row_no": "bigint",
        "neighbourhood_group": "string",
        "neighbourhood": "string",
    },
    "calendar_updates": {
        "update_id": "bigint",
        **_CALENDAR_COLUMNS,
        **_FEED_TIMESTAMP_COLUMNS,
    },
    "listing_updates": {
        "update_id": "bigint",
        **_LISTING_COLUMNS,
        "delisted": "boolean",
        **_FEED_TIMESTAMP_COLUMNS,
    },
    "boundary_files": {"file_id": "bigint", "body": "string"},
    "export_files": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "body": "string",
    },
    "night_outcomes": {**_REPORT_COLUMNS, "outcome": "string"},
    "price_trials": {
        **_REPORT_COLUMNS,
        "usual_price": "double",
        "offered_price": "double",
        "booked": "boolean",
    },
}

# These columns are not required to build the warehouse and are filled with null when missing from a source.
OPTIONAL_COLUMNS = {
    "listings": ("host_id", "minimum_nights"),
    "listings_details": ("name", "accommodates", "bedrooms"),
    "export_files": ("folder",),
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def declared_schema(source: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[source].items())


def require_columns(df: DataFrame, source: str) -> None:
    required = [
        name for name in SCHEMAS[source] if name not in OPTIONAL_COLUMNS.get(source, ())
    ]
    if missing := [name for name in required if name not in df.columns]:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, source: str) -> DataFrame:
    """Select the source's declared columns by name, cast them to their declared types and replace NaN with null."""
    require_columns(df, source)
    actual_dtypes = dict(df.dtypes)

    def conform_column(name: str, dtype: str) -> Column | str:
        if name not in actual_dtypes:
            return lit(None).cast(dtype).alias(name)
        if dtype == "double":
            return nan_to_null(col(name).cast(dtype)).alias(name)
        return name if actual_dtypes[name] == dtype else col(name).cast(dtype)

    return df.select(
        *(conform_column(name, dtype) for name, dtype in SCHEMAS[source].items())
    )


@dataclass(frozen=True)
class Sources:
    """The four sources that the star schema is built from."""

    calendar: DataFrame
    listings: DataFrame
    listings_details: DataFrame
    neighbourhoods: DataFrame

    def validate(self) -> None:
        for source, df in vars(self).items():
            require_columns(df, source)


def _lazy_table(source: str) -> cached_property:
    return cached_property(
        lambda self: conform_to_schema(
            self.spark.read.parquet(f"{self.folder}/{source}.parquet"), source
        )
    )


class SourceTables:
    """Source tables stored in ``folder`` as ``<source>.parquet`` and loaded lazily on first access."""

    calendar = _lazy_table("calendar")
    listings = _lazy_table("listings")
    listings_details = _lazy_table("listings_details")
    neighbourhoods = _lazy_table("neighbourhoods")
    calendar_updates = _lazy_table("calendar_updates")
    listing_updates = _lazy_table("listing_updates")
    boundary_files = _lazy_table("boundary_files")
    export_files = _lazy_table("export_files")
    night_outcomes = _lazy_table("night_outcomes")
    price_trials = _lazy_table("price_trials")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def has(self, source: str) -> bool:
        return Folder(self.spark, self.folder).exists(f"{source}.parquet")

    def star_sources(self) -> Sources:
        return Sources(
            **run_concurrently(
                {
                    source.name: partial(getattr, self, source.name)
                    for source in fields(Sources)
                }
            )
        )
