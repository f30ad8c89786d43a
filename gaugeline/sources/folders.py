"""Directory utilities for the cluster's shared storage, using the Hadoop FileSystem API."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(
    spark: SparkSession, path: str, prefix: str | tuple[str, ...]
) -> list[str]:
    """Return the sorted child names that start with ``prefix``, or ``[]`` for a missing path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (child.getPath().getName() for child in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def glob_relative(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the paths that match a glob inside a directory, relative to that directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{path}/{pattern}")
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return ["/".join(name.split("/")[-1 - pattern.count("/") :]) for name in matches]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    (fs, src), (_, dst) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not rename {path} to {new_path}")


def archive_subfolders(
    spark: SparkSession, table_path: str, names: Iterable[str]
) -> None:
    """Archive the named subdirectories under ``<table_path>.expired``, skipping missing ones."""
    table_path = table_path.rstrip("/")
    archive_id = uuid.uuid4().hex
    for name in names:
        if exists(spark, f"{table_path}/{name}"):
            rename(
                spark,
                f"{table_path}/{name}",
                f"{table_path}.expired/{archive_id}/{name}",
            )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    path = f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging directory that is deleted on success and retained on failure."""
    path = f"{parent}/draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in a scratch directory that survives executor loss.

    This truncates the lineage like a checkpoint. It also gives Spark accurate size statistics
    for broadcast decisions and enables column pruning in later scans.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "step")
    rows.write.mode("append").parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
