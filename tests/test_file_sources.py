"""Test the CSV and GeoJSON readers against Python's parsers, using synthetic and often deliberately malformed files."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from nightledger.errors import SPARK_EXCEPTIONS
from nightledger.plans import ingest
from nightledger.sources import archive, csv_files, csv_splits, geojson
from nightledger.sources.csv_files import CsvFiles
from nightledger.sources.exports import (
    LAYOUTS,
    OPEN_QUOTE,
    CsvSource,
    Export,
    find_malformed_values,
)
from nightledger.sources.tables import SourceTables
from tests import plain_python as plain
from tests.messy_sources import BOM
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    frame,
    sample_scenario_only,
    read_source,
    settings,
)

LINE_BREAKS = ["\n", "\r\n"]


def records(folder: str, source: str) -> list[dict]:
    return plain.parse_csv_records(
        read_source(folder, "export_files"), source, LAYOUTS[source].columns
    )


def generate_csv_body(rng: random.Random, line_breaks: list[str]) -> str:
    def generate_field() -> str:
        tokens = [
            "a",
            " ",
            ",",
            '"',
            *line_breaks,
            "\r",
            "\\",
            "🌿",
            "\0",
            "#",
            ".",
            "NA",
        ]
        value = "".join(rng.choices(tokens, k=rng.choice([0, 1, 1, 2, 5, 12])))
        needs_quotes = value.startswith('"') or any(char in value for char in ",\r\n")
        return (
            '"' + value.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else value
        )

    header = ",".join(
        rng.sample(
            ["x", '"y"', "z", f'"un{"".join(line_breaks)}used"'], rng.randint(2, 4)
        )
    )
    lines = [
        "",
        header,
        *(
            ",".join(generate_field() for _ in range(rng.randint(1, 5)))
            for _ in range(rng.randrange(25))
        ),
    ]
    endings = ["\n", "\r\n", "\n\n"] + ["\r"] * bool(line_breaks)
    body = "".join(line + rng.choice(endings) for line in lines[rng.randrange(2) :])
    return rng.choice(["", BOM]) + (body if rng.random() < 0.7 else body.rstrip("\r\n"))


@pytest.mark.parametrize(
    "whole_file_bytes, lines_per_block, line_breaks",
    [
        (1 << 20, 1, LINE_BREAKS),
        (0, 1, LINE_BREAKS),
        (0, 3, LINE_BREAKS),
        (300, 1000, LINE_BREAKS),
        (100, 1, []),
    ],
)
def test_whole_file_and_split_reads_match_reference(
    spark, tmp_path, monkeypatch, whole_file_bytes, lines_per_block, line_breaks
):
    rng = random.Random(whole_file_bytes + lines_per_block)
    files = [
        {
            "file_id": n,
            "file_name": "any.csv",
            "body": generate_csv_body(rng, line_breaks),
        }
        for n in range(30)
    ]
    for file in files:
        path = tmp_path / f"file_id={file['file_id']}" / "any.csv"
        path.parent.mkdir()
        path.write_bytes(file["body"].encode())
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    monkeypatch.setattr(csv_splits, "LINES_PER_BLOCK", lines_per_block)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        df = (
            CsvFiles.read(spark, str(tmp_path))
            .select(["x", "y", "z"])
            .drop("path", "open_quote")
        )
        assert_rows_equal(
            df,
            [
                tuple(record.values())
                for record in plain.parse_csv_records(files, "any", "xyz")
            ],
        )


def test_infers_narrowest_common_types_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,path,size m.2\n1,"a,b",30\n2,NA, 45 \n')
    (tmp_path / "b.csv").write_text("size m.2,id,path\n12.5,3,7\n")
    df = CsvFiles.read(spark, str(tmp_path / "*.csv")).to_table()
    assert dict(df.dtypes) == {"id": "bigint", "path": "string", "size m.2": "double"}
    assert_rows_equal(
        df.select("id", "path", "`size m.2`"),
        [(1, "a,b", 30.0), (2, None, 45.0), (3, "7", 12.5)],
    )


def test_disambiguates_duplicate_column_names_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,price,price\r1,2,3\r")
    (tmp_path / "b.csv").write_text("price,price.1,price,id\n5,6,7,4\n")
    df = CsvFiles.read(spark, str(tmp_path)).to_table()
    assert_rows_equal(
        df.select("id", "price", "`price.1`", "`price.2`"),
        [(1, 2, 3, None), (4, 5, 6, 7)],
    )


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0])
def test_unclosed_quote_is_malformed_in_whole_file_and_split_reads(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    (tmp_path / "details.csv").write_text(
        'id,description\n1,"shut ""twice"""\n2,"open ""\n3,swallowed'
    )
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    typed_df = CsvSource(spark, "listings_details", str(tmp_path)).typed()
    assert_rows_equal(
        typed_df.select("id", "description"),
        [(1, 'shut "twice"'), (2, 'open "\n3,swallowed')],
    )
    assert_rows_equal(
        find_malformed_values(typed_df).select("record_no", "column_name"),
        [(2, OPEN_QUOTE)],
    )
    with pytest.raises(SPARK_EXCEPTIONS, match="open quote"):
        CsvFiles.read(spark, str(tmp_path)).to_table().count()


def test_boundary_file_must_be_single_json_value(spark):
    collection = '{"type": "FeatureCollection", "features": [{"type": "Feature", "geometry": null}]}'
    suffixes = [
        " \n",
        "}",
        "} junk",
        ',"x":1',
        "]",
        ",1",
        "," + collection,
        "],[" + collection,
        ',{"type":"x"}]',
    ]
    files_df = frame(
        spark,
        "number int, body string",
        enumerate(collection + suffix for suffix in suffixes),
    )
    assert_rows_equal(geojson.features(files_df).select("number"), [(0,)])
    assert_rows_equal(geojson.unreadable(files_df), zip(range(1, len(suffixes))))


@pytest.mark.query("calendar_csv_ingest")
def test_calendar_ingest(result, folder):
    parsers = {
        "listing_id": plain.read_integer,
        "date": plain.read_date,
        "price": plain.read_price,
    }
    expected = [
        row | {col: parse(row[col]) for col, parse in parsers.items()}
        for row in records(folder, "calendar")
    ]
    assert_rows_equal(result, [tuple(row.values()) for row in expected])


@pytest.mark.query("details_csv_ingest")
def test_details_ingest(result, folder):
    expected = [
        {**row, "id": plain.read_integer(row["id"])}
        for row in records(folder, "listings_details")
    ]
    assert_rows_equal(result, [tuple(row.values()) for row in expected])


@pytest.mark.query("lookup_csv_ingest")
def test_lookup_ingest(result, folder):
    groups_by_name = defaultdict(list)
    for row in records(folder, "neighbourhoods"):
        groups_by_name[
            row["neighbourhood"] and row["neighbourhood"].strip().lower()
        ].append(row["neighbourhood_group"])
    expected = [
        (name, groups[0], len(groups), len(set(groups) - {None}))
        for name, groups in groups_by_name.items()
    ]
    assert_rows_equal(result, expected)


def expected_inferred_columns(folder: str) -> list[tuple]:
    columns = []
    for file in read_source(folder, "export_files"):
        header, rows = plain.parse_csv_rows(file["body"])
        for index, name in enumerate(header):
            values = [row[index] for row in rows]
            is_integer = values and all(
                plain.read_integer(value) is not None for value in values
            )
            is_number = all(
                value is None or plain.read_decimal(value) is not None
                for value in values
            )
            dtype = "bigint" if is_integer else "double" if is_number else "string"
            columns.append(
                (
                    file["file_id"],
                    index + 1,
                    file["file_name"],
                    name,
                    dtype,
                    values.count(None),
                )
            )
    return columns


@pytest.mark.query("csv_schema_inference")
def test_schema_inference(result, folder):
    assert_rows_equal(result, expected_inferred_columns(folder))


@pytest.mark.query("export_schema_drift")
def test_schema_drift(result, folder):
    files = defaultdict(set)
    occurrences = defaultdict(dict)
    for file_id, position, file_name, name, dtype, _ in expected_inferred_columns(
        folder
    ):
        files[file_name].add(file_id)
        occurrences[file_name, name.strip().lower()].setdefault(
            file_id, (position, dtype)
        )
    expected = []
    for (file_name, name), by_file in occurrences.items():
        positions, dtypes = zip(*by_file.values())
        type_counts = map(dtypes.count, ("bigint", "double", "string"))
        expected.append(
            (
                file_name,
                name,
                len(by_file),
                *type_counts,
                len(set(positions)),
                len(files[file_name]) - len(by_file),
            )
        )
    assert_rows_equal(result, expected)


@pytest.mark.query("csv_scan")
@sample_scenario_only
def test_scan_without_schema_preserves_all_columns_and_values(result, folder):
    dtypes = {field.name: str(field.type) for field in result.schema}
    assert {
        "id": "int64",
        "latitude": "double",
        "name": "string",
    }.items() < dtypes.items()
    parsers = {
        "int64": plain.read_integer,
        "double": plain.read_decimal,
        "string": lambda text: text,
    }
    rows = plain.parse_csv_records(
        read_source(folder, "export_files"), "listings", dtypes
    )
    assert_rows_equal(
        result,
        [
            tuple(parsers[dtype](row[name]) for name, dtype in dtypes.items())
            for row in rows
        ],
    )


@pytest.mark.query("extract_sources")
def test_reports_row_and_null_counts_for_all_sources(result, folder):
    features = plain.parse_geojson_features(read_source(folder, "boundary_files"))
    expected = [
        (
            "geojson",
            "geometry",
            len(features),
            sum(feature["geometry_type"] is None for feature in features),
        )
    ]
    for source, layout in LAYOUTS.items():
        rows = records(folder, source)
        expected += [
            (source, name, len(rows), sum(row[name] is None for row in rows))
            for name in layout.columns
        ]
    assert len(expected) == 19
    assert_rows_equal(result, expected)


@pytest.mark.query("geojson_scan")
def test_geojson_scan(result, folder):
    actual = sorted(
        collect_dicts(result), key=lambda row: (row["file_id"], row["feature_no"])
    )
    assert actual == plain.parse_geojson_features(read_source(folder, "boundary_files"))


def test_boundary_ingest_preserves_properties_and_reports_unreadable_files(
    spark, messy, store, tmp_path
):
    location = archive.restore_files(
        SourceTables(spark, messy).boundary_files, str(tmp_path / "files")
    )
    point = collect_dicts(
        ingest.ingest_boundaries(location, store).filter("geometry_type = 'Point'")
    )[0]
    assert dict(point["properties"]) == {
        "neighbourhood": "A point",
        "neighbourhood_group": None,
    }
    assert point["coordinates"].replace(" ", "") == "[4.89,52.37]"
    assert_rows_equal(
        store.read("boundaries_unreadable").select("file_id"), zip([11, 8, 5, 2, -1])
    )


def test_reports_malformed_values_with_source_path(store, tmp_path):
    file = tmp_path / "calendar.csv"
    file.write_text(
        "listing_id,date,available,price\n1,2020-01-01,t,N/A\n1x,2020-02-30,t,$5\n2,,f,€9\n"
    )
    assert ingest.ingest_csv("calendar", str(file), store).count() == 3
    malformed_rows = collect_dicts(store.read("calendar_malformed"))
    assert {Path(row["path"]).name for row in malformed_rows} == {"calendar.csv"}
    assert {
        (row["record_no"], row["column_name"], row["text"]) for row in malformed_rows
    } == {
        (2, "listing_id", "1x"),
        (2, "date", "2020-02-30"),
        (3, "price", "€9"),
    }


def test_reports_files_missing_required_columns(spark, messy, tmp_path):
    tables = SourceTables(spark, messy)
    export = Export(
        spark,
        archive.restore_export(
            tables.export_files, tables.boundary_files, str(tmp_path)
        ),
    )
    missing = {
        (Path(row["path"]).parent.name, row["column_name"])
        for row in collect_dicts(export.lacking_columns())
    }
    assert missing == {
        ("file_id=9", "available"),
        *(("file_id=4", name) for name in LAYOUTS["calendar"].columns),
        *(("file_id=3", name) for name in ("host_name", "room_type")),
        *(("file_id=100", name) for name in ("property_type", "description", "city")),
    }


def test_restore_files_writes_exactly_one_file_per_row(spark, tmp_path):
    bodies = {1: "a,b\r\n\u00e9,2", -2: "", 3: None}
    archive.restore_files(
        frame(spark, "file_id bigint, body string", bodies.items()),
        str(tmp_path / "a 100% [b]"),
    )
    files = sorted(
        (file.parent.name, file.read_bytes())
        for file in tmp_path.rglob("*")
        if file.is_file()
    )
    assert files == sorted(
        (f"file_id={file_id}", f"{body or ''}\n".encode())
        for file_id, body in bodies.items()
    )
    assert [folder.name for folder in tmp_path.iterdir()] == ["a 100% [b]"]
