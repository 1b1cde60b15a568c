"""Parse and number the records of CSV files that are too large for one task and are read line by line in input splits.

If every line is a complete record, as in calendar files, the lines only need numbering. Otherwise, lines are grouped
into blocks, each block's initial quote state is computed, and the few records that span blocks are reassembled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    expr,
    get,
    instr,
    lag,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from nightledger.operators.joins import salted_lookup_join
from nightledger.sources.csv_syntax import split_records, parse_header
from nightledger.sources.text_files import file_id
from nightledger.storage.scratch import materialize

LINES_PER_BLOCK = 1 << 13

_BLOCK_KEY = ["path", "split", "block"]
# Line appended to each block. It parses as a separate record only if the block ends outside quotes.
_SENTINEL = "."


def lines_to_record_chunks(lines: DataFrame) -> DataFrame:
    """Convert lines (``path``, ``split`` offset and ``text``) to the record chunks used by ``CsvFiles``."""
    is_multiline = col("text").contains('"') & _ends_in_quotes(_pieces(lit(False)))
    has_embedded_cr = instr("text", "\r").between(1, length("text") - 1)
    return (
        _parse_single_line_records(lines)
        if lines.filter(is_multiline | has_embedded_cr).isEmpty()
        else _parse_multiline_records(lines)
    )


def _file_columns(first_record: Column) -> list[Column | str]:
    return [
        "path",
        file_id().alias("file_id"),
        parse_header(first_record).alias("header"),
    ]


def _parse_single_line_records(lines: DataFrame) -> DataFrame:
    # Input splits depend on the executor count at scan time, so the numbered lines must be materialized.
    non_empty_lines = lines.filter(~col("text").isin("", "\r"))
    records = materialize(
        non_empty_lines.withColumn("line", monotonically_increasing_id())
    )
    offset = F.sum(count("*")).over(
        Window.partitionBy("path").orderBy("split")
    ) - count("*")
    splits = materialize(
        records.groupBy("path", "split").agg(
            F.min("line").alias("first"), offset.alias("before")
        )
    )

    header_lines = splits.filter(col("before") == 0).select(col("first").alias("line"))
    files = records.join(header_lines, "line").select(*_file_columns(col("text")))
    return salted_lookup_join(
        records, splits.join(files, "path"), ["path", "split"], ["line"], "inner"
    ).select(
        "path",
        "file_id",
        "header",
        (col("line") - col("first") + col("before")).alias("first_record_no"),
        array("text").alias("records"),
    )


def _parse_multiline_records(lines: DataFrame) -> DataFrame:
    numbered = lines.withColumn("line", monotonically_increasing_id())
    sorted_lines = sort_array(collect_list(struct("line", "text")))["text"]
    block = expr(f"line div {LINES_PER_BLOCK}").alias("block")
    blocks = materialize(
        numbered.groupBy("path", "split", block).agg(
            array_join(sorted_lines, "\n").alias("text")
        )
    )
    blocks = blocks.join(materialize(_compute_block_states(blocks)), _BLOCK_KEY)
    blocks = blocks.withColumn("pieces", _pieces(col("starts_open") == 1)).withColumn(
        "last", size("pieces") - 1
    )

    chunks = _extract_complete_records(blocks).unionByName(
        _merge_cross_block_records(blocks)
    )
    files = chunks.filter(col("first_record_no") == 0).select(
        *_file_columns(get("records", 0))
    )
    return salted_lookup_join(
        chunks, files, ["path"], spread_by=["first_record_no"], how="inner"
    )


def _pieces(starts_open: Column) -> Column:
    """Split ``text`` into records. The first may be a continuation; the last is the sentinel or a partial record."""
    return split_records(
        concat(when(starts_open, '"').otherwise(""), "text", lit(f"\n{_SENTINEL}"))
    )


def _ends_in_quotes(pieces: Column) -> Column:
    return element_at(pieces, -1) != _SENTINEL


def _compute_block_states(blocks: DataFrame) -> DataFrame:
    """Compute whether each block starts and ends inside quotes (0 or 1), and how many records start in and before it.

    Each block is parsed for both possible initial quote states. A block either sets the state regardless of earlier
    blocks, preserves it or toggles it, so the actual states can be derived with a window over one small row per block.
    """
    parses = blocks.select(
        *_BLOCK_KEY,
        _pieces(lit(False)).alias("if_shut"),
        _pieces(lit(True)).alias("if_open"),
    )
    transitions = parses.select(
        *_BLOCK_KEY,
        array(size("if_shut"), size("if_open")).alias("pieces"),
        _ends_in_quotes(col("if_shut")).cast("int").alias("opens"),
        _ends_in_quotes(col("if_open")).cast("int").alias("stays_open"),
    )
    running_window = Window.partitionBy("path").orderBy("split", "block")
    opens = col("opens")
    stays_open = col("stays_open")
    toggle_count = col("flips")
    last_reset = last(
        when(opens == stays_open, opens + toggle_count), ignorenulls=True
    ).over(running_window)
    return (
        transitions.withColumn(
            "flips", count_if(opens > stays_open).over(running_window)
        )
        .withColumn(
            "ends_open", ((zeroifnull(last_reset) + toggle_count) % 2).cast("int")
        )
        .withColumn("starts_open", lag("ends_open", 1, 0).over(running_window))
        .withColumn(
            "begun",
            get("pieces", "starts_open") - col("starts_open") - 1 + col("ends_open"),
        )
        .withColumn("begun_before", F.sum("begun").over(running_window) - col("begun"))
        .select(*_BLOCK_KEY, "starts_open", "ends_open", "begun", "begun_before")
    )


def _extract_complete_records(blocks: DataFrame) -> DataFrame:
    complete_records = F.slice(
        "pieces", col("starts_open") + 1, col("begun") - col("ends_open")
    )
    return blocks.filter(col("begun") > col("ends_open")).select(
        "path",
        col("begun_before").alias("first_record_no"),
        complete_records.alias("records"),
    )


def _merge_cross_block_records(blocks: DataFrame) -> DataFrame:
    index = col("place")
    starts_open = col("starts_open")
    ends_open = col("ends_open")
    is_tail = (index == 0) & (starts_open == 1)
    is_head = (index == col("last")) & (ends_open == 1)
    # Strip the prepended quote from a record's tail fragment and the appended sentinel from its head fragment.
    fragment = substr(
        left("piece", length("piece") - is_head.cast("int")), is_tail.cast("int") + 1
    )
    return (
        blocks.filter(starts_open + ends_open > 0)
        .select("*", posexplode_outer("pieces").alias("place", "piece"))
        .filter(is_tail | is_head)
        .groupBy(
            "path", (col("begun_before") - starts_open + index).alias("first_record_no")
        )
        .agg(
            sort_array(
                collect_list(struct("split", "block", fragment.alias("text")))
            ).alias("fragments")
        )
        .select(
            "path",
            "first_record_no",
            array(array_join("fragments.text", "")).alias("records"),
        )
    )
