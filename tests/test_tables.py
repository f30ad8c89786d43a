"""Tests that file-based tables work with external readers and interrupted writes can be retried."""

from unittest import mock

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, substring

from gaugeline.sources import folders
from gaugeline.sources.tables import Table
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe
from tests.support.stops import stop_after_commits

SCHEMA = "name STRING, amount BIGINT"


@pytest.fixture
def open_table(spark, tmp_path):
    partition_spec = {"initial": substring("name", 1, 1)}
    return lambda **kwargs: Table(
        spark, f"{tmp_path}/table", SCHEMA, partition_by=partition_spec, **kwargs
    )


@pytest.fixture
def rows(spark):
    return lambda *records: create_dataframe(spark, records, SCHEMA)


@pytest.fixture
def assert_stored(spark, open_table):
    def assert_table_rows(*expected):
        assert_same_rows(
            spark.read.parquet(open_table().path).select("name", "amount"), expected
        )

    return assert_table_rows


def add_up(stored, fresh):
    return stored.union(fresh).groupBy("name").agg(F.sum("amount").alias("amount"))


def test_missing_table_directory_reads_as_empty_with_schema(open_table):
    assert (
        open_table().read().columns == ["name", "amount"]
        and open_table().read().isEmpty()
    )


def test_labelled_append_is_idempotent_and_preserves_existing_files(
    open_table, rows, assert_stored
):
    with stop_after_commits(1):
        open_table().append(rows(("a", 1)), "load")
    (first_file,) = open_table().read().inputFiles()
    for _ in range(2):
        open_table().append(rows(("a", 1), (None, 2)), "load")
    open_table().append(rows(("a", 1)))
    assert_stored(("a", 1), ("a", 1), (None, 2))
    assert first_file in open_table().read().inputFiles()


def test_append_rejects_path_traversal_in_label(open_table, rows):
    with pytest.raises(ValueError, match="label"):
        open_table().append(rows(), "../up")


def test_failed_write_leaves_table_unchanged(open_table, rows, assert_stored):
    open_table().append(rows(("a", 1)))
    failing_df = rows(("a", 2)).withColumn(
        "amount", raise_error("made up for the test")
    )
    for write in (open_table().append, open_table().overwrite):
        with pytest.raises(PySparkException):
            write(failing_df)
    open_table().recover()
    assert_stored(("a", 1))


def test_partition_overwrite_preserves_other_partitions(
    open_table, rows, assert_stored
):
    table = open_table(in_loads=False)
    table.overwrite_partitions(rows(("a", 1), ("b", 2), (None, 3)))
    table.overwrite_partitions(rows(("ab", 4), (None, 5)))
    assert_stored(("ab", 4), ("b", 2), (None, 5))


def test_overwrite_can_read_from_target_and_deletes_no_directories(
    tmp_path, open_table, rows, assert_stored
):
    table = open_table()
    table.append(rows(("a", 1), ("b", 2)))
    (unmanaged_file := tmp_path / "table" / "_notes.txt").write_text("not ours")
    table.overwrite(table.read().filter("name = 'a'"))
    assert_stored(("a", 1))
    assert unmanaged_file.exists() and list(
        tmp_path.glob("table.expired/*/initial=b/*/*.parquet")
    )
    table.overwrite(rows())
    assert table.read().isEmpty()


def test_table_replaced_with_empty_dataframe_remains_readable(
    open_table, rows, assert_stored
):
    for records in ([], [("a", 1)], [("b", 2)], []):
        Table.replaced_with(rows(*records), open_table().path)
        assert_stored(*records)


@pytest.mark.parametrize("keeps_labels", [True, False])
def test_interrupted_upsert_recovers_and_applies_exactly_once(
    open_table, rows, assert_stored, keeps_labels
):
    table = open_table(in_loads=False, keeps_labels=keeps_labels)
    table.upsert(rows(("a", 1), ("b", 1)), add_up, "first")
    with stop_after_commits(1):
        table.upsert(rows(("a", 10)), add_up, "second")
    for label in ("second", "second", "third"):
        table.upsert(rows(("a", 10)), add_up, label)
    assert_stored(("a", 21), ("b", 1))
    assert duckdb.sql(
        f"SELECT sum(amount) FROM '{table.path}/**/*.parquet'"
    ).fetchall() == [(22,)]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    scratch_dir = folders.create_scratch_folder(spark, "trial")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(
        checkpoint_dir
    ) and scratch_dir != folders.create_scratch_folder(spark, "trial")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(mock_spark, "trial")
