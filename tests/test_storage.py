from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, lit

from nightledger.errors import SPARK_EXCEPTIONS, CommitConflictError
from nightledger.session import run_concurrently
from nightledger.storage import scratch, tables
from nightledger.storage.files import Folder
from nightledger.storage.tables import TableStore
from tests.support import assert_rows_equal, frame, rows_moved, count_stored_rows


def get_input_paths(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = urlparse(scratch.shared_folder(spark)).path
    assert all(
        file.is_relative_to(checkpoint_dir)
        for file in get_input_paths(scratch.materialize(spark.range(3)))
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = get_input_paths(
            run_concurrently({"job": lambda: scratch.materialize(spark.range(3))})[
                "job"
            ]
        )
        assert all(file.exists() for file in scoped_files)
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_staged_tables_become_visible_atomically_on_commit(spark, store):
    staged = {
        name: store.stage(name, spark.range(size))
        for name, size in {"a": 2, "b": 0}.items()
    }
    reader = TableStore(spark, store.root)
    assert not reader.snapshots()
    store.commit(staged, batch=4)
    assert (
        reader.read("a").count(),
        reader.read("b").columns,
        reader.mark("batch"),
    ) == (2, ["id"], 4)


def test_new_reader_sees_latest_commit(spark, store):
    for version in range(23):
        store.commit({}, latest=version)
        assert TableStore(spark, store.root).mark("latest") == version


def test_failed_write_preserves_table_and_superseded_dir_is_listed_as_unused(
    spark, store
):
    store.replace("t", spark.range(3))
    assert store.unused_folders() == []
    with pytest.raises(SPARK_EXCEPTIONS):
        store.replace("t", spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert store.read("t").count() == 3
    superseded_dir = get_input_paths(store.read("t"))[0].parent
    store.replace("t", spark.range(4))
    assert (
        f"file:{superseded_dir}" in store.unused_folders() and superseded_dir.exists()
    )


def test_partitions_are_overwritten_truncated_and_appended_independently(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "odd [root] 100%"))
    partition_col = col("part")
    schema = "part string, value int"
    store.replace(
        "t",
        frame(spark, schema, [("a:1", 1), ("b", 2), ("c", 3), ("d", 4), (None, 5)]),
        partition_col,
    )
    unchanged_files = store.read("t", ["d"]).inputFiles()
    changes_df = frame(spark, schema, [("a:1", 10), ("c", 30)])
    store.commit(
        {
            "t": store.stage_change(
                "t", changes_df, partition_col, replacing=["a:1", "b"]
            )
        }
    )
    assert_rows_equal(
        store.read("t"), [("a:1", 10), ("c", 3), ("c", 30), ("d", 4), (None, 5)]
    )
    assert store.read("t", ["d"]).inputFiles() == unchanged_files
    assert_rows_equal(store.read("t", ["b"]), [])


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("t", spark.range(3))
    with pytest.raises(ValueError, match="columns"):
        store.stage_change("t", spark.range(3).select(col("id").cast("string")))


def test_existing_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_new_text("log/1.json", "första")
    with pytest.raises(FileExistsError):
        folder.write_new_text("log/1.json", "andra")
    assert folder.read_text("log/1.json") == "första"


def test_stale_commit_from_concurrent_writer_raises_conflict(spark, store):
    store.replace("t", spark.range(1))
    other_store = TableStore(spark, store.root)
    first = store.stage_change("t", spark.range(1, 2))
    second = other_store.stage_change("t", spark.range(2, 3))
    store.commit({"t": first})
    with pytest.raises(CommitConflictError):
        other_store.commit({"t": second})
    with pytest.raises(CommitConflictError), other_store.changing() as staged:
        doubled_df = other_store.read("t").select((col("id") * 2).alias("id"))
        store.commit({"t": store.stage_change("t", spark.range(5, 6))})
        staged["t"] = other_store.stage("t", doubled_df)
    other_store.replace("unrelated", spark.range(1))
    assert_rows_equal(store.read("t"), [(0,), (1,), (5,)])


def test_revisions_apply_upserts_and_deletes_before_and_after_compaction(spark, store):
    schema = "part string, key int, value int"
    partition_col = col("part")
    initial_rows = [("a", 1, 0), ("a", 1, 0), ("a", 2, 0), ("b", None, 0), ("c", 4, 0)]
    store.replace("t", frame(spark, schema, initial_rows), partition_col)
    unchanged_files = store.read("t", ["c"]).inputFiles()
    batches = [
        ([("a", 1, 1), ("b", None, 1), ("d", 5, 1)], [("a", 2)]),
        ([("a", 2, 2), ("a", 2, 2)], [("d", 5)]),
    ]
    for upserts, deletes in batches:
        revision = store.stage_revision(
            "t",
            frame(spark, schema, upserts),
            ["key"],
            partition_col,
            frame(spark, schema, deletes),
        )
        store.commit({"t": revision})
    expected = [("a", 1, 1), ("a", 2, 2), ("a", 2, 2), ("b", None, 1), ("c", 4, 0)]
    assert_rows_equal(store.read("t"), expected)
    assert_rows_equal(
        store.read("t", ["a"], matching=frame(spark, "key int", [(1,)])), expected[:1]
    )
    store.compact("t")
    assert (
        not store.snapshots()["t"].revisions
        and store.read("t", ["c"]).inputFiles() == unchanged_files
    )
    assert_rows_equal(store.read("t"), expected)


def test_directory_count_stays_bounded_and_cleanup_skips_other_writers_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_FOLDERS", 2)
    TableStore(spark, store.root).replace(
        "revised", spark.range(3).withColumn("value", lit(-1))
    )
    for i in range(5):
        with store.changing() as staged:
            change_df = spark.range(i % 2, i % 2 + 1).withColumn("value", lit(i))
            staged["appended"] = store.stage_change("appended", change_df)
            staged["revised"] = store.stage_revision("revised", change_df, ["id"])
    snapshots = store.snapshots()
    assert (
        len(snapshots["appended"].parts["all"]) <= 2
        and len(snapshots["revised"].revisions["all"]) <= 2
    )
    assert_rows_equal(store.read("revised"), [(0, 4), (1, 3), (2, -1)])
    store.compact("revised")
    assert (
        len(store.free_own_folders()) == 1
        and count_stored_rows(store.root) == 5 + 3 + 3
    )
    assert_rows_equal(store.read("appended"), [(i % 2, i) for i in range(5)])


def test_rows_with_unaffected_keys_are_read_without_shuffle(spark, store, as_if_large):
    schema = "key bigint, value int"
    initial_rows = dict.fromkeys([None, *range(5000)], 0)
    store.replace("t", frame(spark, schema, initial_rows.items()))
    upserts = {None: 1, 7: 1, 9000: 1}
    deletes_df = frame(spark, "key bigint", [(8,)])
    store.commit(
        {
            "t": store.stage_revision(
                "t", frame(spark, schema, upserts.items()), ["key"], removed=deletes_df
            )
        }
    )
    with rows_moved(spark) as row_metrics:
        assert_rows_equal(
            store.read("t"),
            [row for row in (initial_rows | upserts).items() if row[0] != 8],
        )
        assert_rows_equal(
            store.read(
                "t", matching=frame(spark, "key int", [(6,), (7,), (8,), (None,)])
            ),
            [(6, 0), (7, 1)],
        )
    assert row_metrics["shuffled"] < 100
