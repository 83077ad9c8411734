"""Tests for table storage: integrity checks, upserts, batch logs and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from cohortsmith.sources.batch_log import BatchLog
from cohortsmith.sources.keyed_table import KeyedTable
from cohortsmith.storage import Folder, materialize, shared_folder, temporary_copy
from tests.support import assert_same_rows, collect_rows, table

SCHEMA = "k string, v int"


def make_fake_session(master, checkpoint_dir):
    """Return a SparkSession stub, since the tests cannot start a cluster."""
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    folder = shared_folder(make_fake_session("yarn", "hdfs:///shared/"))
    assert folder.path == "hdfs:///shared/cohortsmith-app-1"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master, None))


def test_materialize_uses_shared_folder_and_temporary_copy_is_deleted(spark):
    assert all(
        shared_folder(spark).path in file
        for file in materialize(spark.range(3)).inputFiles()
    )
    with temporary_copy(spark.range(3), spark) as temp_df:
        files = [Path(file.removeprefix("file:")) for file in temp_df.inputFiles()]
        assert temp_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_integrity_check_requires_matching_stamp_and_all_files(spark, tmp_path):
    folder = Folder(spark, tmp_path / "with blank")
    df = table(spark, SCHEMA, [("a", 1), ("b", 2)])
    assert not folder.has_intact_table("first")
    folder.write_table(df, partition_by=["k"], stamp="first")
    assert_same_rows(folder.read_table(), df)
    assert folder.has_intact_table("first") and not folder.has_intact_table("second")
    next(tmp_path.rglob("*.parquet")).unlink()
    assert not folder.has_intact_table("first")


def test_overwrite_backs_up_existing_files(spark, tmp_path):
    (tmp_path / "clean").mkdir()
    (tmp_path / "clean" / "thesis.txt").write_text("the only copy")
    assert Folder(spark, tmp_path / "clean").write_table(spark.range(2)).count() == 2
    [backup_file] = (tmp_path / "_replaced").glob("clean-*/thesis.txt")
    assert backup_file.read_text() == "the only copy"


@pytest.mark.parametrize("changes_per_snapshot", [1, 2, 16])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, tmp_path, changes_per_snapshot
):
    target = KeyedTable(Folder(spark, tmp_path), "k", changes_per_snapshot)
    initial_rows = [("a", 1), ("a", 1), ("b", 2), ("c", 3), ("c", 3), (None, 4)]
    target.update(0, table(spark, SCHEMA, initial_rows))
    target.update(1, table(spark, SCHEMA, [("a", 5), ("d", 6), ("d", 7)]))
    target.update(
        4, table(spark, SCHEMA, [(None, 8)]), keys=table(spark, "k string", ["b", "d"])
    )
    target.update(5, table(spark, SCHEMA, [("b", 9)]))

    assert (target.version, target.next_version) == (5, 6)
    assert_same_rows(target.read(), [("a", 5), ("b", 9), ("c", 3), ("c", 3), (None, 8)])
    assert_same_rows(target.read(4), [("a", 5), ("c", 3), ("c", 3), (None, 8)])
    assert_same_rows(target.read(0), initial_rows)
    assert_same_rows(target.written_after(1), [(None, 8), ("b", 9)])
    assert_same_rows(target.keys_changed_after(1).distinct(), [(None,), ("b",), ("d",)])
    assert target.written_after(5).count() == 0
    keys_df = table(spark, "k string", ["c", "d", None])
    assert_same_rows(target.look_up(keys_df), [("c", 3), ("c", 3), (None, 8)])

    obsolete_paths = [folder.path for folder in target.obsolete_folders(keep_from=4)]
    assert bool(obsolete_paths) == (changes_per_snapshot < 16)
    referenced_files = target.read(4).inputFiles() + target.read(5).inputFiles()
    assert not any(path in file for path in obsolete_paths for file in referenced_files)


def test_stamp_persists_across_snapshots_and_rolled_back_version_can_be_rewritten(
    spark, tmp_path
):
    target = KeyedTable(
        Folder(spark, tmp_path), "k", changes_per_snapshot=1, sort_snapshots=True
    )
    target.replace(0, table(spark, SCHEMA, [("b", 1), ("a", 1)]), stamp="sources")
    target.update(1, table(spark, SCHEMA, [("a", 2)]))
    target.withdraw(1)
    target.update(1, table(spark, SCHEMA, [("b", 3)]))
    assert (target.stamp, collect_rows(target.read())) == (
        "sources",
        [("a", 1), ("b", 3)],
    )


def test_write_routed_creates_requested_tables_even_if_empty(spark, tmp_path):
    df = table(spark, "route string, v int", [("odd", 1), ("odd", 3), ("other", 2)])
    tables = Folder(spark, tmp_path).write_routed(df, ["odd", "none"], "stamp")
    assert_same_rows(tables["odd"], [(1,), (3,)])
    assert Folder(spark, tmp_path / "none").has_intact_table("stamp")
    assert spark.read.parquet(str(tmp_path / "none")).columns == ["v"]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["none", "odd"]


def test_failed_upsert_leaves_table_readable_and_can_be_retried(spark, tmp_path):
    target = KeyedTable(Folder(spark, tmp_path), "k")
    with pytest.raises(FileNotFoundError):
        target.read()
    target.update(0, table(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(1).select(
        lit("a").alias("k"), raise_error("lost").cast("int").alias("v")
    )
    with pytest.raises(PySparkException):
        target.update(1, failing_df)
    assert_same_rows(target.read(), [("a", 1)])
    assert target.update(target.next_version, table(spark, SCHEMA, [("a", 2)]))
    assert not target.update(1, failing_df)
    assert_same_rows(target.read(), [("a", 2)])


def test_batch_log_appends_idempotently_and_ignores_uncommitted_batches(
    spark, tmp_path
):
    log = BatchLog(Folder(spark, tmp_path))
    assert log.append(9, table(spark, SCHEMA, [("a", 1)]))
    assert not log.append(9, table(spark, SCHEMA, [("a", 1)]))
    log.append(10, table(spark, SCHEMA, [("b", 2)]))
    (tmp_path / "batch=10" / "_manifest.json").unlink()
    assert_same_rows(log.read(), [("a", 1)])
    assert log.append(10, table(spark, SCHEMA, [("b", 2)]))
    assert_same_rows(log.read(), [("a", 1), ("b", 2)])
    assert_same_rows(log.read(before=10), [("a", 1)])
    assert log.read(before=9).count() == 0
