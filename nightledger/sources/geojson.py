"""Read neighbourhood boundaries from GeoJSON FeatureCollections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    lit,
    md5,
    posexplode,
    transform,
    when,
)

from nightledger.sources.text_files import (
    Location,
    file_id,
    scan_text,
    strip_byte_order_mark,
)

# Features and coordinates are first read as JSON strings because their nesting depth depends on the geometry type.
COLLECTION_SCHEMA = "struct<type: string, features: array<string>>"
FEATURE_SCHEMA = (
    "properties map<string, string>, geometry struct<type: string, coordinates: string>"
)
POLYGONS_SCHEMA = "array<array<array<array<double>>>>"

_STRICT_JSON = {"allowSingleQuotes": "false"}


def read_bodies(spark: SparkSession, location: Location) -> DataFrame:
    """Read one row per file: ``path``, ``file_id`` and ``body``. JSON is not splittable, so use one file per city."""
    files = scan_text(spark, location, wholetext=True)
    path = col("_metadata.file_path")
    return files.select(
        path.alias("path"), file_id(path).alias("file_id"), col("value").alias("body")
    )


def features(bodies: DataFrame) -> DataFrame:
    """Explode each ``body`` that is a FeatureCollection into one row per feature, keeping the file's other columns.

    ``feature_no`` is 1-based. For both Polygons and MultiPolygons, ``polygons`` is nested as polygon, ring, vertex and
    [longitude, latitude]. Other geometry types keep their ``coordinates`` as a JSON string.
    """
    file_columns = [name for name in bodies.columns if name != "body"]
    exploded = bodies.select(
        *file_columns, posexplode(_feature_texts()).alias("place", "text")
    )
    parsed = exploded.withColumn("feature", from_json("text", FEATURE_SCHEMA))
    geometry_type = col("feature.geometry.type")
    coordinates = col("feature.geometry.coordinates")
    multipolygon_json = when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", concat(lit("["), coordinates, lit("]"))
    )
    return parsed.select(
        *file_columns,
        (col("place") + 1).alias("feature_no"),
        col("feature.properties")["neighbourhood"].alias("neighbourhood"),
        col("feature.properties")["neighbourhood_group"].alias("neighbourhood_group"),
        geometry_type.alias("geometry_type"),
        from_json(multipolygon_json, POLYGONS_SCHEMA).alias("polygons"),
        when(multipolygon_json.isNull(), coordinates).alias("coordinates"),
        "feature.properties",
    )


def unreadable(bodies: DataFrame) -> DataFrame:
    """Return the files that cannot be parsed as FeatureCollections."""
    return bodies.filter(_feature_texts().isNull()).drop("body")


def _feature_texts() -> Column:
    # Spark ignores trailing content after a JSON value. To detect it, wrap the body in an array and append a sentinel
    # holding the body's digest, which the body cannot forge. The sentinel comes second only if the body is one value.
    body = col("body")
    digest = md5(body)
    wrapped = concat(
        lit("["), strip_byte_order_mark(body), lit(',{"type":"'), digest, lit('"}]')
    )

    def extract_features(values: Column) -> Column:
        is_collection = values["type"] == array(lit("FeatureCollection"), digest)
        return when(is_collection, values[0]["features"])

    # The document is referenced twice; binding it to a lambda argument ensures it is parsed only once.
    return transform(
        array(from_json(wrapped, f"array<{COLLECTION_SCHEMA}>", _STRICT_JSON)),
        extract_features,
    )[0]
