"""Readers for the five sources of an export: four CSV sources and the GeoJSON boundaries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    when,
)

from nightledger.functions.parsing import (
    ISO_DATE,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_price,
)
from nightledger.operators.merge import union_all
from nightledger.session import run_concurrently
from nightledger.sources import geojson
from nightledger.sources.csv_files import CsvFiles
from nightledger.sources.text_files import Location

OPEN_QUOTE = "(open quote)"


@dataclass(frozen=True)
class CsvLayout:
    """The declared schema of a CSV source: its required columns and a parser for each non-string column."""

    columns: tuple[str, ...]
    parsers: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    loose_headers: bool = False


LAYOUTS = {
    "calendar": CsvLayout(
        ("listing_id", "date", "available", "price"),
        {"listing_id": parse_integer, "date": parse_date, "price": parse_price},
    ),
    "listings": CsvLayout(
        ("id", "name", "host_name", "room_type", "latitude", "longitude", "price"),
        {
            "id": parse_integer,
            "latitude": parse_decimal,
            "longitude": parse_decimal,
            "price": parse_price,
        },
    ),
    "listings_details": CsvLayout(
        ("id", "property_type", "description", "neighbourhood_cleansed", "city"),
        {"id": parse_integer},
    ),
    "neighbourhoods": CsvLayout(
        ("neighbourhood_group", "neighbourhood"), loose_headers=True
    ),
}


@dataclass(frozen=True)
class ExportLocations:
    """Where each source lies: a file, a folder or a pattern such as ``exports/*/calendar.csv``."""

    calendar: Location
    listings: Location
    listings_details: Location
    neighbourhoods: Location
    geojson: Location


class CsvSource:
    """Reader that parses one CSV source according to its layout. Dates may use any of the ``date_formats``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        location: Location,
        date_formats: Sequence[str] = ISO_DATE,
    ):
        self.layout = LAYOUTS[source]
        date_parser = partial(parse_date, formats=tuple(date_formats))
        self._parsers = {
            name: date_parser if parse is parse_date else parse
            for name, parse in self.layout.parsers.items()
        }
        files = CsvFiles.read(spark, location)
        self._files = (
            files.with_normalized_headers() if self.layout.loose_headers else files
        )

    def text(self, with_headers: bool = False) -> DataFrame:
        return self._files.select(self.layout.columns, with_headers)

    def typed(self, with_headers: bool = False) -> DataFrame:
        """Return the records with typed columns and source file metadata.

        ``with_headers`` adds a header row per file that lists its missing columns in ``lacking``.

        Unparseable values become null. Their raw text is kept in the ``malformed`` map, keyed by column name; the map
        is null for valid records. It also reports a file that ends inside a quoted field, under the ``OPEN_QUOTE`` key.
        """
        parsers = self._parsers
        parsed = self.text(with_headers).withColumns(
            {f"_{name}": parse(name) for name, parse in parsers.items()}
        )
        errors = {name: when(isnull(f"_{name}"), col(name)) for name in parsers}
        errors[OPEN_QUOTE] = when(
            col("open_quote"), "The file ends inside a quoted field of this record."
        )
        error_map = create_map(
            *(item for name, text in errors.items() for item in (lit(name), text))
        )
        return parsed.select(
            "path",
            "file_id",
            "record_no",
            *(
                col(f"_{name}").alias(name) if name in parsers else name
                for name in self.layout.columns
            ),
            when(coalesce(*errors.values()).isNotNull(), error_map).alias("malformed"),
            *["lacking"] * with_headers,
        )


def lacking_columns(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``source``, ``path`` and ``column_name`` per missing required column. Sources must include header rows."""
    headers = {
        source: df.filter(col("record_no") == 0) for source, df in sources.items()
    }
    missing = explode("lacking").alias("column_name")
    return union_all(
        df.select(lit(source).alias("source"), "path", missing)
        for source, df in headers.items()
    )


def find_malformed_values(typed_df: DataFrame) -> DataFrame:
    """Return one row per malformed value in a typed source, with its file, record number, column and raw text."""
    values = typed_df.select(
        "path",
        "file_id",
        "record_no",
        explode("malformed").alias("column_name", "text"),
    )
    return values.filter(col("text").isNotNull())


class Export:
    """Reader for all five sources of an export."""

    def __init__(
        self,
        spark: SparkSession,
        locations: ExportLocations,
        date_formats: Sequence[str] = ISO_DATE,
    ):
        sources = run_concurrently(
            {
                source: partial(
                    CsvSource, spark, source, getattr(locations, source), date_formats
                )
                for source in LAYOUTS
            }
            | {"geojson": partial(geojson.read_bodies, spark, locations.geojson)}
        )
        self.boundary_files: DataFrame = sources.pop("geojson")
        self.csv: dict[str, CsvSource] = sources

    def tables(self) -> dict[str, DataFrame]:
        """Return a typed DataFrame for each source."""
        csv_tables = {source: reader.typed() for source, reader in self.csv.items()}
        return csv_tables | {"geojson": geojson.features(self.boundary_files)}

    def lacking_columns(self) -> DataFrame:
        """Return ``source``, ``path`` and ``column_name`` for each required column missing from a file."""
        return lacking_columns(
            {
                source: reader.text(with_headers=True)
                for source, reader in self.csv.items()
            }
        )

    def completeness(self) -> DataFrame:
        """Count the total ``records`` and ``missing`` values for each source and required column.

        Counts use the raw text so that malformed values are not reported as missing.
        """
        raw_sources = {
            source: (reader.text(), reader.layout.columns)
            for source, reader in self.csv.items()
        }
        features = geojson.features(self.boundary_files)
        raw_sources["geojson"] = (
            features.select(coalesce("geometry_type", "coordinates").alias("geometry")),
            ("geometry",),
        )
        counts = [
            df.agg(
                count("*").alias("records"),
                *(count_if(isnull(name)).alias(name) for name in columns),
            )
            .unpivot("records", list(columns), "column_name", "missing")
            .select(lit(source).alias("source"), "column_name", "records", "missing")
            for source, (df, columns) in raw_sources.items()
        ]
        return union_all(counts)
