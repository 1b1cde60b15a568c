import itertools
from contextlib import nullcontext
from dataclasses import replace
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit

from nightledger import cli
from nightledger.errors import SPARK_EXCEPTIONS, LoadError
from nightledger.model.queries import fact_daily_revenue
from nightledger.model.star import FACT
from nightledger.sinks import csv_export
from nightledger.sinks.database import SETTINGS_PREFIX, Database, private_database
from nightledger.sinks.warehouse import Warehouse
from tests.support import assert_rows_equal, frame, select


def create_failing_df(spark):
    """Return a DataFrame that raises on its last row, after earlier rows have been written."""
    return spark.range(100).filter(assert_true(col("id") < 99).isNull())


def test_replace_overwrites_table_rows_and_schema(spark, warehouse):
    assert warehouse.replace("t", spark.range(3)) == 3
    assert warehouse.replace("t", spark.range(0)) == 0
    assert warehouse.table("t").isEmpty()
    warehouse.replace("t", frame(spark, "MixedCase string", [("a",)]))
    assert warehouse.table("t").columns == ["MixedCase"]
    assert_rows_equal(warehouse.table("t"), [("a",)])


def test_clustered_table_colocates_rows_by_key(spark, tmp_path, as_if_large):
    warehouse = Warehouse(spark, "clustered", str(tmp_path), clustering={"t": "day"})
    assert (
        warehouse.replace("t", spark.range(1000).withColumn("day", col("id") % 20))
        == 1000
    )
    days_per_file = [
        pq.read_table(file)["day"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert len(days_per_file) > 1 and all(
        days == sorted(days) for days in days_per_file
    )
    assert sum(len(set(days)) for days in days_per_file) == 20


def test_attach_registers_existing_tables_missing_from_catalog(spark, tmp_path):
    root = str(tmp_path / "host's data")
    Warehouse(spark, "before_restart", root).replace("t", spark.range(3))
    Warehouse(spark, "after_restart", root).attach()
    assert spark.table("after_restart.t").count() == 3


def test_appended_upserted_and_emptied_tables_are_readable_with_special_characters_in_root(
    spark, tmp_path
):
    warehouse = Warehouse(spark, "odd_root", str(tmp_path / "host's [data] 100%"))
    store = warehouse.store
    df = frame(spark, "key int, value string", [(1, "a"), (2, "b")])
    store.replace("t", df)
    store.commit({"t": store.stage_change("t", df)})
    store.commit(
        {
            "t": store.stage_revision(
                "t", df.filter("key = 1").withColumn("value", lit("c")), ["key"]
            )
        }
    )
    assert_rows_equal(warehouse.table("t"), [(1, "c"), (2, "b"), (2, "b")])
    store.replace("t", df.limit(0), part=col("key"))
    assert warehouse.table("t").isEmpty() and warehouse.table("t").dtypes == df.dtypes


def test_publish_does_not_overwrite_managed_table(spark, warehouse):
    warehouse.attach()
    spark.range(2).write.saveAsTable(f"{warehouse.database}.theirs")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.publish({"theirs": warehouse.store.stage("ours", spark.range(5))})
    assert warehouse.table("theirs").count() == 2


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    tokens = ["a", " ", ",", '"', "\n", "\r", "\\", "\t", "🌿", "#", "NA", "\0"]
    texts = [
        None,
        *(
            "".join(chars)
            for size in range(4)
            for chars in itertools.product(tokens, repeat=size)
        ),
    ]
    df = frame(
        spark,
        "id int, middle string, last string",
        [(n, text, text) for n, text in enumerate(texts)],
    )
    actual_df = csv_export.read_export(
        spark, csv_export.write_export(df, str(tmp_path / "export")), df.schema
    )
    assert_rows_equal(
        actual_df, [(n, text or None, text or None) for n, text in enumerate(texts)]
    )


def test_export_writes_standard_csv_and_overwrites_only_on_success(spark, tmp_path):
    export_dir = tmp_path / "export"
    csv_export.write_export(spark.range(5), str(export_dir))
    df = frame(
        spark,
        "id int, a string, b string, c string",
        [(1, ' say "hi", ', None, " x\\y ")],
    )
    csv_export.write_export(df.coalesce(1), str(export_dir))
    with pytest.raises(SPARK_EXCEPTIONS):
        csv_export.write_export(create_failing_df(spark), str(export_dir))
    assert [file.read_text() for file in export_dir.rglob("*.csv")] == [
        '1," say ""hi"", ",, x\\y \n'
    ]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "_superseded",
        "export",
    ]
    assert (
        sum(
            len(file.read_text().split())
            for file in tmp_path.glob("_superseded/*/*.csv")
        )
        == 5
    )


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    with pytest.raises(FileExistsError):
        csv_export.write_export(spark.range(1), str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.query("listing_csv_export")
def test_listing_export_matches_dimension(result, folder):
    dimension = select(folder, "SELECT * FROM listing_dimension")
    expected = [
        tuple(None if value == "" else value for value in row.values())
        for row in dimension
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("bad_record", ["1.5,x", "1.5", "1.5,2,3"])
def test_bulk_load_is_lossless_and_atomic(spark, warehouse, tmp_path, bad_record):
    rows = [(0.1 + 0.2, 2**63 - 1), (1e-320, None), (None, None), (1e22, 1), (1e22, 1)]
    df = frame(spark, "price double, key bigint", rows)
    export_path = csv_export.write_export(df, str(tmp_path / "export"))
    # Write a deliberately malformed record.
    (tmp_path / "bad.csv").write_text(bad_record)

    def assert_load_fails():
        with pytest.raises(LoadError):
            csv_export.bulk_load(
                warehouse, "t", [export_path, str(tmp_path / "bad.csv")], df.schema
            )

    assert_load_fails()
    assert warehouse.table("t").isEmpty() and warehouse.table("t").dtypes == df.dtypes
    assert csv_export.bulk_load(warehouse, "t", export_path, df.schema) == len(rows)
    assert_load_fails()
    assert_rows_equal(warehouse.table("t"), rows)


@pytest.fixture
def database(spark):
    with private_database(spark) as temp_database:
        yield temp_database


def get_table_names(database: Database) -> set[str]:
    user_tables_sql = "SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'"
    return {
        name
        for (name,) in database.spark.read.format("jdbc")
        .load(url=database.url, query=user_tables_sql)
        .collect()
    }


def test_database_load_overwrites_rows_and_schema_for_any_batch_size(spark, database):
    rows = [(n, None if n == 3 else "🌿" * 20_000 * n, n / 3) for n in range(5)] + [
        (None, "", None)
    ]
    df = frame(spark, "MixedCase bigint, text string, year double", rows)
    database.replace_tables({"t": spark.range(9)})
    for batch_size in (2, 50_000):
        assert replace(database, batch_size=batch_size, connections=2).replace_tables(
            {"t": df}
        ) == {"t": 6}
        assert_rows_equal(database.read("t", split_by="MixedCase"), rows)
    assert database.replace_tables({"t": df.limit(0)}) == {"t": 0}
    assert database.read("t").isEmpty() and get_table_names(database) == {"T"}


def test_failed_database_load_preserves_existing_tables(spark, database):
    database.replace_tables({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(LoadError):
        database.replace_tables({"a": spark.range(10), "b": create_failing_df(spark)})
    assert (
        database.read("a").count(),
        database.read("b").count(),
        get_table_names(database),
    ) == (1, 2, {"A", "B"})


def test_table_is_reloaded_when_task_retry_inserts_duplicates(
    spark, database, monkeypatch
):
    original_numbers = Database._numbers
    tables_with_duplicates = []

    def simulate_task_retry(self, query):
        if not tables_with_duplicates:
            tables_with_duplicates.append(query.split()[-1])
            spark.range(2).write.jdbc(
                self.url, tables_with_duplicates[0], mode="append"
            )
        return original_numbers(self, query)

    monkeypatch.setattr(Database, "_numbers", simulate_task_retry)
    assert database.replace_tables({"t": spark.range(5)}) == {"t": 5}
    assert_rows_equal(database.read("t"), zip(range(5)))


@pytest.mark.parametrize(
    "existing, statements",
    [(["admin"], ["CREATE DATABASE Stays"]), (["admin", "stays"], [])],
)
def test_server_database_is_created_only_if_absent(
    spark, monkeypatch, existing, statements
):
    connection = MagicMock()
    catalogs = connection.getMetaData().getCatalogs()
    catalogs.next.side_effect, catalogs.getString.side_effect = [True] * len(
        existing
    ) + [False], existing
    monkeypatch.setattr(
        Database, "_connection", lambda self, url: nullcontext(connection)
    )
    Database(
        spark, "jdbc:made-up:stays", name="Stays", admin_url="jdbc:made-up:admin"
    ).create_if_absent()
    assert [
        call.args[0]
        for call in connection.createStatement().executeUpdate.call_args_list
    ] == statements


def test_rejects_sql_injection_in_table_names(spark, database):
    with pytest.raises(ValueError):
        database.replace_tables({"t; DROP TABLE u": spark.range(1)})


def test_connection_settings_come_from_spark_conf_and_repr_omits_password(spark):
    assert Database.from_settings(spark) is None
    session = spark.newSession()
    # Dummy URL and credentials; no connection is opened.
    for key, value in {
        "url": "jdbc:postgresql://db.invalid/stays",
        "user": "loader",
        "password": "made-up",
    }.items():
        session.conf.set(SETTINGS_PREFIX + key, value)
    database = Database.from_settings(session)
    assert database.url.endswith("/stays") and database.options == {
        "user": "loader",
        "password": "made-up",
    }
    assert "made-up" not in repr(database)


@pytest.mark.parametrize("batch_size", ["batch_size", "batchsize"])
def test_batch_size_and_connections_come_from_spark_conf_with_cli_overrides(
    spark, monkeypatch, batch_size
):
    session = spark.newSession()
    # Dummy URL; no connection is opened.
    for key, value in {
        "url": "jdbc:postgresql://db.invalid/stays",
        batch_size: "7",
        "connections": "3",
    }.items():
        session.conf.set(SETTINGS_PREFIX + key, value)
    database = Database.from_settings(session)
    assert (database.batch_size, database.connections, database.options) == (7, 3, {})
    monkeypatch.setattr(cli, "build_session", lambda: session)
    args = cli._build_parser().parse_args(
        ["refresh", "--tables=t", "--root=r", "--connections=40"]
    )
    assert cli._build_database_config(args) == replace(database, connections=40)
