"""Read CSV files, resolving columns against each file's own header.

Spark's CSV source applies one header to all files, reads a file with quoted line breaks in a single task, and alters
carriage returns inside fields. Files are therefore scanned as text and parsed with column expressions. A small file is
parsed by the task that reads it, without a shuffle; a large one is read in splits.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_position,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
    posexplode_outer,
    raise_error,
    sequence,
    size,
    trim,
    try_element_at,
    when,
    zeroifnull,
)

from nightledger.errors import MalformedSourceError
from nightledger.functions.numbers import is_finite
from nightledger.functions.parsing import DECIMAL, INTEGER
from nightledger.functions.text import holds_value, normalize_name, null_if_missing
from nightledger.sources.csv_splits import lines_to_record_chunks
from nightledger.sources.csv_syntax import (
    split_fields,
    split_records,
    parse_header,
    has_unclosed_quote,
    unquote,
)
from nightledger.sources.text_files import (
    Location,
    file_id,
    scan_text,
    strip_byte_order_mark,
)

# Files larger than this are read in splits.
WHOLE_FILE_BYTES = 8 << 20
# Tables with more columns than this are rejected.
MAX_COLUMNS = 10_000


class CsvFiles:
    """CSV files parsed into record chunks: ``path``, ``file_id``, ``header``, ``first_record_no`` and ``records``.

    The header counts as record 0.
    """

    def __init__(self, chunks_df: DataFrame):
        self._runs = chunks_df

    @classmethod
    def read(cls, spark: SparkSession, location: Location) -> "CsvFiles":
        is_small = col("_metadata.file_size") <= WHOLE_FILE_BYTES
        path = col("_metadata.file_path").alias("path")
        whole_files_df = scan_text(spark, location, wholetext=True)
        bodies_df = whole_files_df.filter(is_small).select(
            path, col("value").alias("body")
        )
        chunks_df = _bodies_to_record_chunks(bodies_df.withColumn("file_id", file_id()))
        # The size filter is evaluated against the file listing, so this reads no data.
        if whole_files_df.filter(~is_small).rdd.getNumPartitions():
            split = col("_metadata.file_block_start").alias("split")
            text = col("value").alias("text")
            lines_df = (
                scan_text(spark, location, lineSep="\n")
                .filter(~is_small)
                .select(path, split, text)
            )
            chunks_df = chunks_df.unionByName(lines_to_record_chunks(lines_df))
        return cls(chunks_df)

    @classmethod
    def from_bodies(cls, bodies_df: DataFrame) -> "CsvFiles":
        """Parse files from a DataFrame with ``path``, ``file_id`` and ``body`` columns."""
        return cls(_bodies_to_record_chunks(bodies_df))

    def with_normalized_headers(self) -> "CsvFiles":
        """Return a copy with column names stripped and lowercased."""
        return CsvFiles(
            self._runs.withColumn("header", F.transform("header", normalize_name))
        )

    def select(self, columns: Sequence[str], with_headers: bool = False) -> DataFrame:
        """Return ``path``, ``file_id``, ``record_no``, ``open_quote`` and the requested columns as strings.

        ``open_quote`` flags records that end inside an unclosed quote. Missing-value markers and fields absent from a
        record or its header become null. Duplicate header names resolve to the first occurrence. ``with_headers`` adds
        a row per file with ``record_no`` 0, null values, and the missing columns listed in ``lacking``.
        """
        field_indices = array(
            *(array_position("header", name).cast("int") - 1 for name in columns)
        )
        records_df = self._records(field_indices.alias("places"))
        is_header = col("record_no") == 0
        fields = {
            name: get("fields", col("places")[index])
            for index, name in enumerate(columns)
        }
        if with_headers:
            missing_columns = F.filter(
                lit(list(columns)),
                lambda _, index: ~(col("places")[index] >= 0).eqNullSafe(True),
            )
            fields = {name: when(~is_header, field) for name, field in fields.items()}
            records_df = records_df.withColumn(
                "lacking", when(is_header, missing_columns)
            )
        open_quote = has_unclosed_quote(try_element_at("fields", lit(-1))).eqNullSafe(
            True
        )
        raw_df = (
            records_df if with_headers else records_df.filter(~is_header)
        ).withColumns({"open_quote": open_quote} | fields)
        return _transform_columns(
            _transform_columns(raw_df.drop("places", "fields"), columns, unquote),
            columns,
            null_if_missing,
        )

    def inferred_types(self) -> DataFrame:
        """Return ``position``, ``column_name``, ``inferred_type`` and the ``missing`` count per file and column.

        Inference uses all values, without sampling. A column is ``bigint`` if every value is an integer and none are
        missing, ``double`` if every value is numeric or missing, and ``string`` otherwise.
        """
        is_header = col("record_no") == 0
        text = col("text")
        named_fields = posexplode(F.slice("fields", 1, size("header"))).alias(
            "place", "text"
        )
        cells_df = self._records(col("header")).select(
            "path", "file_id", "record_no", "header", named_fields
        )
        cells_df = cells_df.withColumn("name", when(is_header, get("header", "place")))
        trimmed = trim(text)
        # Rank types from narrowest to widest: 0 for integers, 1 for other numbers, 2 for other text.
        type_rank = (
            when(is_header | ~holds_value("text"), None)
            .when(
                trimmed.rlike(rf"^{INTEGER}\z")
                & trimmed.try_cast("bigint").isNotNull(),
                0,
            )
            .when(
                trimmed.rlike(rf"^{DECIMAL}\z") & is_finite(trimmed.try_cast("double")),
                1,
            )
            .otherwise(2)
        )
        cells_df = _transform_columns(cells_df, ["text"], unquote).withColumn(
            "kind", type_rank
        )
        type_counts_df = cells_df.groupBy(
            "path", "file_id", "place", "name", "kind"
        ).agg(count("kind").alias("values"), F.max("record_no").alias("last_record"))
        record_count = F.max(F.max("last_record")).over(
            Window.partitionBy("path", "file_id")
        )
        stats_df = type_counts_df.groupBy(
            "path", "file_id", (col("place") + 1).alias("position")
        ).agg(
            F.max("name").alias("column_name"),
            F.max("kind").alias("kind"),
            (record_count - F.sum("values")).alias("missing"),
        )
        max_rank = col("kind")
        is_complete = col("missing") == 0
        inferred_type = (
            when(max_rank == 2, "string")
            .when((max_rank == 0) & is_complete, "bigint")
            .otherwise("double")
        )
        return stats_df.select(
            "path",
            "file_id",
            "position",
            "column_name",
            inferred_type.alias("inferred_type"),
            "missing",
        )

    def to_table(self) -> DataFrame:
        """Return all columns of all files, each cast to the narrowest inferred type compatible with every file.

        Duplicate column names within a file get the suffixes ``.1``, ``.2`` and so on. A file that ends inside an
        unclosed quote fails the job that reads it.
        """
        files = CsvFiles(
            self._runs.withColumn("header", _deduplicate_header(col("header")))
        )
        widening_order = ["bigint", "double", "string"]
        inferred_columns = (
            files.inferred_types()
            .groupBy("column_name")
            .agg(
                F.max(array_position(lit(widening_order), col("inferred_type"))).alias(
                    "widest"
                ),
                F.min("position").alias("position"),
            )
        )
        inferred_columns = inferred_columns.orderBy("position", "column_name").take(
            MAX_COLUMNS + 1
        )
        if len(inferred_columns) > MAX_COLUMNS:
            raise MalformedSourceError(
                f"The files name over {MAX_COLUMNS} columns; some of them may have no header."
            )
        dtypes = {
            row.column_name: widening_order[row.widest - 1] for row in inferred_columns
        }
        # Header names may contain dots or collide with helper columns, so use ordinals as names until the final rename.
        ordinal_header = F.transform(
            "header",
            lambda name: array_position(lit(list(dtypes)), name).cast("string"),
        )
        ordinals = [str(ordinal) for ordinal in range(1, len(dtypes) + 1)]
        text_df = CsvFiles(
            files._runs.withColumn("header", ordinal_header) if dtypes else files._runs
        ).select(ordinals)
        quote_error = raise_error(
            concat("path", lit(" ends inside an open quote"))
        ).cast("boolean")
        text_df = text_df.filter(when(col("open_quote"), quote_error).otherwise(True))
        return text_df.select(
            *(
                col(ordinal).cast(dtype)
                for ordinal, dtype in zip(ordinals, dtypes.values())
            )
        ).toDF(*dtypes)

    def _records(self, per_file_column: Column) -> DataFrame:
        chunks_df = self._runs.select(
            "path", "file_id", "first_record_no", "records", per_file_column
        )
        # With a non-outer explode, Spark would add a non-empty filter that parses every file a second time.
        records_df = chunks_df.select(
            "*", posexplode_outer("records").alias("offset", "record")
        )
        return records_df.withColumns(
            {
                "record_no": col("first_record_no") + zeroifnull("offset"),
                "fields": split_fields(col("record")),
            }
        ).drop("first_record_no", "records", "offset", "record")


def _transform_columns(
    rows: DataFrame, columns: Sequence[str], transform: Callable[[str], Column]
) -> DataFrame:
    return rows.withColumns({name: transform(name) for name in columns})


def _deduplicate_header(header: Column) -> Column:
    def append_unique_name(names: Column, name: Column) -> Column:
        candidates = F.transform(
            sequence(lit(1), size(header)), lambda suffix: concat_ws(".", name, suffix)
        )
        unused_name = get(array_except(candidates, concat(names, header)), 0)
        return array_append(
            names, when(array_contains(names, name), unused_name).otherwise(name)
        )

    return aggregate(header, array().cast("array<string>"), append_unique_name)


def _bodies_to_record_chunks(bodies_df: DataFrame) -> DataFrame:
    body = col("body")
    chunk_columns = {
        "header": parse_header(body),
        "first_record_no": lit(0).cast("bigint"),
        "records": split_records(body),
    }
    return (
        bodies_df.withColumn("body", strip_byte_order_mark(body))
        .withColumns(chunk_columns)
        .drop("body")
    )
