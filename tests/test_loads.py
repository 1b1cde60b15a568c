"""End-to-end load tests, using a synthetic export whose expected tables were computed by hand."""

import json
from dataclasses import fields, replace
from datetime import date

import pytest
from pyspark.sql.functions import col, trunc, when

from nightledger import cli
from nightledger.errors import (
    SPARK_EXCEPTIONS,
    ReconciliationError,
    MalformedSourceError,
)
from nightledger.model import queries as model_queries
from nightledger.model.star import FACT, build_star
from nightledger.plans import acceptance, loads, queries
from nightledger.quality import audits, checks
from nightledger.quality.quarantine import validate_sources
from nightledger.sources.exports import LAYOUTS, ExportLocations
from nightledger.sources.tables import MissingColumnsError, SourceTables
from tests import plain_python as plain
from tests.messy_sources import feature, ring
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    read_source,
    collect_tuples,
    write_sources,
)

EXPORT_FILES = {
    "calendar": """listing_id,date,available,price
30,2019-06-01,t,"$1,250.00"
30,2018-12-31,f,
10,2019-03-01,t,$80.50
10,2018-12-31,T,$75.00
20,2019-09-01,,60
40,2021-01-01,t,N/A
50,2020-02-29,f,$99.99
""",
    "listings": """id,name,host_name,room_type,latitude,longitude,price
30,"Loft, top floor",Host A,Entire home,52.37,4.89,1200
10,Garden room,Host B,Private room,52.35,4.87,80
20,Twin flat,NA,Entire home,52.37,4.89,65
40,,Host C,Shared room,52.4,4.92,30
50,Barge,Host D,Entire home,52.38,4.95,100
""",
    "listings_details": '''id,name,property_type,description,neighbourhood_cleansed,city
10,shadowed,House,Quiet,  OLD Harbour ,Portville
30,shadowed,Loft,"Two lines,
with ""quotes""",Market Hill,Portville
20,shadowed,Apartment,Same spot,Old Harbour,Othertown
40,not a fallback,Hostel,Bunks,Nowhere,portville
99,details only,Tent,Dropped,Market Hill,Portville
10,second row,Tent,Ignored,Market Hill,Othertown
''',
    "neighbourhoods": """ Neighbourhood_Group , NEIGHBOURHOOD
Centre,market hill
South, Old Harbour
West,MARKET HILL
""",
    "geojson": json.dumps(
        {
            "type": "FeatureCollection",
            "features": [feature("Hill", "Polygon", [ring(5, 52, 1)])],
        }
    ),
}
EXPECTED_TABLES = {
    "dim_listing": [
        (
            1,
            30,
            "Loft, top floor",
            "Loft",
            "Entire home",
            "Host A",
            'Two lines,\nwith "quotes"',
        ),
        (2, 10, "Garden room", "House", "Private room", "Host B", "Quiet"),
        (3, 20, "Twin flat", "Apartment", "Entire home", None, "Same spot"),
        (4, 40, None, "Hostel", "Shared room", "Host C", "Bunks"),
        (5, 50, "Barge", None, "Entire home", "Host D", None),
    ],
    "dim_location": [
        ("market hill", "Portville", 52.37, 4.89, "Centre"),
        ("old harbour", "Portville", 52.35, 4.87, "South"),
        ("nowhere", "portville", 52.4, 4.92, None),
        (None, None, 52.38, 4.95, None),
    ],
    "dim_date": [
        (1, date(2018, 12, 31), 31, 12, 4, 2018, 1, "Winter"),
        (2, date(2019, 3, 1), 1, 3, 1, 2019, 9, "Spring"),
        (3, date(2019, 6, 1), 1, 6, 2, 2019, 22, "Summer"),
        (4, date(2019, 9, 1), 1, 9, 3, 2019, 35, "Fall"),
        (5, date(2020, 2, 29), 29, 2, 1, 2020, 9, "Winter"),
        (6, date(2021, 1, 1), 1, 1, 1, 2021, 53, "Winter"),
    ],
    FACT: [
        (1250.0, 0, 1200.0, 1, 52.37, 4.89, 3),
        (None, 1, 1200.0, 1, 52.37, 4.89, 1),
        (80.5, 0, 80.0, 2, 52.35, 4.87, 2),
        (75.0, 1, 80.0, 2, 52.35, 4.87, 1),
        (60.0, 1, 65.0, 3, 52.37, 4.89, 4),
        (None, 0, 30.0, 4, 52.4, 4.92, 6),
        (99.99, 1, 100.0, 5, 52.38, 4.95, 5),
    ],
}
EXPECTED_ROW_COUNTS = {name: len(rows) for name, rows in EXPECTED_TABLES.items()}


def write_export(folder, **extra_lines: str) -> ExportLocations:
    folder.mkdir()
    for source, body in EXPORT_FILES.items():
        (folder / source).write_text(body + extra_lines.get(source, ""))
    return ExportLocations(**{source: str(folder / source) for source in EXPORT_FILES})


def test_export_load_produces_expected_tables_and_is_idempotent(warehouse, tmp_path):
    locations = write_export(tmp_path / "export")
    for _ in range(2):
        assert loads.load_from_files(locations, warehouse) == EXPECTED_ROW_COUNTS
        for name, rows in EXPECTED_TABLES.items():
            assert_rows_equal(warehouse.table(name), rows)


@pytest.mark.parametrize(
    "source, line, check, example",
    [
        ("listings", ",No id,,,1,1,1", "listing_ids", {"listing_id": None}),
        (
            "listings",
            "60,No latitude,,,,4.9,1",
            "location_pairs",
            {"latitude": None, "longitude": 4.9},
        ),
        (
            "calendar",
            "77,2019-06-01,t,5",
            "fact_coordinates",
            {"listing_id": None, "fact_rows": 1},
        ),
        (
            "listings",
            "10,Again,,,52.35,4.87,80",
            "fact_row_count",
            {"listing_id": 2, "extra_rows": 2},
        ),
    ],
)
def test_failed_check_reports_name_and_keys_and_publishes_nothing(
    spark, warehouse, tmp_path, source, line, check, example
):
    with pytest.raises(ReconciliationError) as exc_info:
        loads.load_from_files(
            write_export(tmp_path / "export", **{source: line}), warehouse
        )
    assert exc_info.value.check == check
    (violation,) = collect_dicts(
        loads.audit_store(warehouse).read(loads.OFFENDING_KEYS)
    )
    assert example.items() <= violation.items() and exc_info.value.examples == [
        violation
    ]
    assert not warehouse.store.snapshots() and not spark.catalog.databaseExists(
        warehouse.database
    )


@pytest.mark.parametrize(
    "source, line, text",
    [
        ("calendar", "10,2019-02-30,t,5", "2019-02-30"),
        ("calendar", "10,2019-02-03,t,12d", "12d"),
        ("listings", "60,,,,north,4.9,1", "north"),
        ("listings_details", "ten", "ten"),
        ("neighbourhoods", 'East,"never shut\nWest,swallowed', "open quote"),
    ],
)
def test_malformed_value_fails_load(warehouse, tmp_path, source, line, text):
    with pytest.raises(MalformedSourceError, match=text):
        loads.load_from_files(
            write_export(tmp_path / "export", **{source: line}), warehouse
        )
    assert not warehouse.store.snapshots()


def test_file_missing_required_column_loads_with_warning(warehouse, tmp_path, caplog):
    locations = write_export(tmp_path / "export")
    (tmp_path / "export" / "calendar").write_text(
        "listing_id,date,available\n10,2019-03-01,t\n"
    )
    loads.load_from_files(locations, warehouse)
    assert "'column_name': 'price'" in caplog.text
    assert_rows_equal(
        loads.audit_store(warehouse).read(loads.LACKING_COLUMNS).drop("path"),
        [("calendar", "price")],
    )
    assert_rows_equal(warehouse.table(FACT), [(None, 0, 80.0, 2, 52.35, 4.87, 1)])


def test_rejected_archive_returns_no_rows(spark, tmp_path):
    files = [
        {"file_id": 1, "file_name": "calendar.csv", "body": EXPORT_FILES["calendar"]}
    ]
    result_df = queries.warehouse_from_files(
        spark, write_sources(tmp_path, export_files=files)
    )
    assert result_df.isEmpty() and result_df.columns[-1] == "full_date"


@pytest.mark.query("warehouse_from_files")
def test_published_fact_table_matches_archived_files(result, folder):
    files = read_source(folder, "export_files")
    rows = {
        source: plain.parse_csv_records(files, source, layout.columns)
        for source, layout in LAYOUTS.items()
    }

    def normalize(name):
        return name and name.strip().lower()

    neighbourhood_by_id = {
        row["id"]: normalize(row["neighbourhood_cleansed"])
        for row in reversed(rows["listings_details"])
    }
    boroughs = {
        normalize(row["neighbourhood"]): row["neighbourhood_group"]
        for row in rows["neighbourhoods"][::-1]
    }
    listings, neighbourhood_by_coords = {}, {}
    for key, row in enumerate(rows["listings"], 1):
        coords = float(row["latitude"]), float(row["longitude"])
        neighbourhood = neighbourhood_by_coords.setdefault(
            coords, neighbourhood_by_id.get(row["id"])
        )
        listings[row["id"]] = (
            (plain.read_price(row["price"]), key, *coords),
            row["name"],
            neighbourhood,
        )
    days = sorted(
        {plain.read_date(row["date"]) for row in rows["calendar"]},
        key=lambda day: day or date.max,
    )
    date_ids = {day: date_id for date_id, day in enumerate(days, 1)}

    expected = []
    for row in rows["calendar"]:
        (listing_values, title, neighbourhood), day = listings[
            row["listing_id"]
        ], plain.read_date(row["date"])
        measures = plain.read_price(row["price"]), int(row["available"] != "t")
        expected.append(
            (
                *measures,
                *listing_values,
                date_ids[day],
                title,
                neighbourhood,
                boroughs.get(neighbourhood),
                day,
            )
        )
    assert_rows_equal(result, expected)


def test_checks_detect_corruption_in_built_tables(spark, messy):
    sources = validate_sources(SourceTables(spark, messy).star_sources()).kept
    star = build_star(sources)
    fact_df = star.fact_daily_revenue
    keys = [
        key
        for (key,) in collect_tuples(
            fact_df.select("listing_id").distinct().orderBy("listing_id")
        )
    ]
    orphaned_count, shifted_count, dropped_count = (
        fact_df.filter(col("listing_id") == key).count() for key in keys[:3]
    )
    shifted_latitude = (
        col("latitude") + (col("listing_id") == keys[1]).cast("int") * 1e-9
    )
    corrupted_star = replace(
        star,
        dim_listing=star.dim_listing.filter(col("listing_id_surrogate") != keys[0]),
        dim_location=star.dim_location.filter("latitude != 999"),
        fact_daily_revenue=fact_df.withColumn("latitude", shifted_latitude).filter(
            col("listing_id") != keys[2]
        ),
    )
    assert [
        row[2] for row in collect_tuples(checks.build_check_report(sources, star))
    ] == [0, 0, 0, 0]
    assert [
        row[2]
        for row in collect_tuples(checks.build_check_report(sources, corrupted_star))
    ] == [1, 1, orphaned_count + shifted_count, dropped_count]


def test_audits_detect_corruption_missed_by_checks(spark, messy):
    sources = validate_sources(SourceTables(spark, messy).star_sources()).kept
    star = build_star(sources)
    dates_df = star.dim_date
    is_first_day = col("date_id") == 1
    fact_df = star.fact_daily_revenue.withColumn(
        "daily_price", when(is_first_day, -1.5).otherwise(col("daily_price"))
    )
    corrupted_star = replace(
        star,
        fact_daily_revenue=fact_df,
        dim_date=dates_df.filter("date_id != 2").union(dates_df.filter(is_first_day)),
    )
    assert (
        checks.get_first_failure(checks.build_check_report(sources, corrupted_star))
        is None
    )
    assert_rows_equal(
        audits.build_integrity_report(corrupted_star).filter("violations > 0"),
        [
            ("dim_date", "keys_are_1_to_n", 2),
            ("dim_date", "date_is_unique", 1),
            (FACT, "date_exists", fact_df.filter("date_id = 2").count()),
        ],
    )
    mismatched_df = (
        audits.reconcile_measures(sources.calendar, fact_df, dates_df)
        .filter("NOT agrees")
        .select("month")
    )
    assert_rows_equal(
        mismatched_df, dates_df.filter(is_first_day).select(trunc("full_date", "month"))
    )


def test_rejected_rows_are_quarantined_unchanged_and_failed_refresh_preserves_tables(
    spark, messy, warehouse
):
    sources = SourceTables(spark, messy).star_sources()
    row_counts = loads.rebuild_with_quarantine(sources, warehouse)
    assert (
        row_counts[FACT] + row_counts["quarantine_calendar"] == sources.calendar.count()
    )
    assert (
        row_counts["dim_listing"] + row_counts["quarantine_listings"]
        == sources.listings.count()
    )
    reasons = {
        "calendar": {"unknown_listing", "malformed_date", "malformed_price"},
        "listings": {"missing_id", "missing_coordinates", "repeated_id"},
    }
    for source, expected_reasons in reasons.items():
        rejected_rows, source_rows = collect_dicts(
            warehouse.table(f"quarantine_{source}")
        ), read_source(messy, source)
        assert {row.pop("reason") for row in rejected_rows} == expected_reasons
        assert all(row in source_rows for row in rejected_rows)

    published = {name: collect_tuples(warehouse.table(name)) for name in row_counts}
    assert loads.rebuild_with_quarantine(sources, warehouse) == row_counts
    with pytest.raises(ReconciliationError):
        loads.refresh(sources, warehouse)
    for name, rows in published.items():
        assert_rows_equal(warehouse.table(name), rows)


def test_source_missing_required_column_is_rejected(spark, messy, warehouse):
    sources = SourceTables(spark, messy).star_sources()
    incomplete_sources = replace(
        sources, listings=sources.listings.drop("latitude", "host_id")
    )
    with pytest.raises(
        MissingColumnsError, match="listings lacks the columns latitude$"
    ):
        loads.rebuild_with_quarantine(incomplete_sources, warehouse)


@pytest.mark.parametrize("column, text", [("date", "2020-02-30"), ("price", "€90")])
def test_strict_cleaning_raises_on_malformed_value_even_for_count(
    spark, tmp_path, column, text
):
    valid_rows = [{"date": "2020-01-01", "price": "$5"}, {"date": "N/A", "price": None}]
    assert (
        model_queries.clean_calendar(
            spark, write_sources(tmp_path / "a", calendar=valid_rows), strict=True
        ).count()
        == 2
    )
    with pytest.raises(SPARK_EXCEPTIONS, match=f"Malformed {column} '{text}'"):
        folder = write_sources(tmp_path / "b", calendar=[*valid_rows, {column: text}])
        model_queries.clean_calendar(spark, folder, strict=True).count()


def test_fact_load_counts_each_malformed_value_once(spark, tmp_path, caplog):
    calendar = [
        {"listing_id": 1, "date": "soon", "price": "$"},
        {"listing_id": 2, "date": "", "price": "12d"},
    ]
    with caplog.at_level("INFO", "nightledger"):
        model_queries.fact_daily_revenue(
            spark, write_sources(tmp_path, calendar=calendar, listings=[{"id": 1}] * 3)
        )
    assert (
        "Loaded 4 rows" in caplog.text
        and "1 dates and 2 prices were malformed" in caplog.text
    )


def test_cli_loads_valid_export_and_rejects_invalid_export(spark, tmp_path, capsys):
    def run_load(locations: ExportLocations, *options: str) -> int:
        path_args = [
            f"--{field.name.replace('_', '-')}={getattr(locations, field.name)}"
            for field in fields(locations)
        ]
        return cli.main(
            [
                "load",
                "--database=from_command_line",
                f"--root={tmp_path / 'it s here'}",
                *path_args,
                *options,
            ]
        )

    assert run_load(write_export(tmp_path / "good")) == 0
    assert json.loads(capsys.readouterr().out) == EXPECTED_ROW_COUNTS
    assert run_load(write_export(tmp_path / "bad", calendar="10,soon,t,5")) == 1
    assert_rows_equal(spark.table(f"from_command_line.{FACT}"), EXPECTED_TABLES[FACT])

    timestamp_export = write_export(
        tmp_path / "timed", calendar="10,2021-01-01 23:59:59,t,5"
    )
    assert run_load(timestamp_export, "--date-format=yyyy-MM-dd HH:mm:ss") == 0
    assert_rows_equal(
        spark.table(f"from_command_line.{FACT}"),
        [*EXPECTED_TABLES[FACT], (5.0, 0, 80.0, 2, 52.35, 4.87, 6)],
    )


def test_each_export_is_validated_independently(spark, tmp_path):
    row_counts = tuple(EXPECTED_ROW_COUNTS.values())
    null_counts = (None,) * 4
    cases = {
        "sound": ({}, "accepted", row_counts),
        "old line ends": (
            {"calendar": EXPORT_FILES["calendar"].replace("\n", "\r")},
            "accepted",
            row_counts,
        ),
        "unused repeat": (
            {"listings": EXPORT_FILES["listings"] + "60,,,,1,1,\n60,,,,1,2,"},
            "accepted",
            (6, 6, 6, 7),
        ),
        "no lookup": (
            {"neighbourhoods": None, "calendar": '"'},
            "missing_file",
            null_counts,
        ),
        "open": (
            {
                "listings_details": EXPORT_FILES["listings_details"] + '"',
                "calendar": "",
            },
            "open_quote",
            null_counts,
        ),
        "empty file": (
            {"calendar": "", "listings": EXPORT_FILES["listings"] + "x"},
            "missing_column",
            null_counts,
        ),
        "bad date": (
            {"calendar": EXPORT_FILES["calendar"] + "10,soon"},
            "malformed_value",
            null_counts,
        ),
        "no id": (
            {"listings": EXPORT_FILES["listings"] + ",Nameless"},
            "listing_ids",
            (6, 5, 6, 7),
        ),
        "no place": (
            {"listings": EXPORT_FILES["listings"] + "60,,,,1"},
            "location_pairs",
            (6, 5, 6, 7),
        ),
        "orphan": (
            {"calendar": EXPORT_FILES["calendar"] + "60,"},
            "fact_coordinates",
            (5, 4, 7, 8),
        ),
        "repeat": (
            {"listings": EXPORT_FILES["listings"] + "10,,,,1,1"},
            "fact_row_count",
            (5, 5, 6, 9),
        ),
    }
    files = [{"folder": "stray", "file_name": "notes.csv", "body": "a"}] + [
        {"folder": folder, "file_name": f"{source}.csv", "body": body}
        for folder, (overrides, *_) in cases.items()
        for source, body in (EXPORT_FILES | overrides).items()
        if body is not None
    ]
    source_dir = write_sources(
        tmp_path, export_files=[{"file_id": n, **file} for n, file in enumerate(files)]
    )
    expected = [
        (folder, verdict, *counts) for folder, (_, verdict, counts) in cases.items()
    ]
    assert_rows_equal(
        queries.export_acceptance(spark, source_dir),
        [*expected, ("stray", "missing_file", *null_counts)],
    )


@pytest.mark.query("export_acceptance")
@pytest.mark.parametrize("scenario", ["sample", "empty"])
def test_accepted_exports_report_one_fact_row_per_calendar_record(result, folder):
    files = read_source(folder, "export_files")
    verdicts = collect_dicts(result)
    assert sorted(row["folder"] for row in verdicts) == sorted(
        {file["folder"] for file in files}
    )
    for row in (row for row in verdicts if row["verdict"] == "accepted"):
        export_files = [file for file in files if file["folder"] == row["folder"]]
        assert row["fact_rows"] == len(
            plain.parse_csv_records(export_files, "calendar", [])
        )


def test_cli_intake_loads_only_accepted_exports(spark, warehouse, tmp_path):
    for name, extra_line in {
        "good [1] 100% a+b é": "",
        "orphan": "77,2019-06-01,t,5",
    }.items():
        (tmp_path / name).mkdir()
        for source in LAYOUTS:
            (tmp_path / name / f"{source}.csv").write_text(
                EXPORT_FILES[source] + extra_line * (source == "calendar")
            )
    target_args = f"--database={warehouse.database}", f"--root={warehouse.store.root}"
    assert cli.main(["intake", str(tmp_path), *target_args]) == 0
    assert_rows_equal(warehouse.table(FACT), EXPECTED_TABLES[FACT])
    problems_df = loads.audit_store(warehouse).read(acceptance.PROBLEMS)
    assert_rows_equal(
        problems_df, [("orphan", "fact_coordinates", '{"id":77,"nights":1}')]
    )
