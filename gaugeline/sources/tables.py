"""Tables stored as plain partitioned directories, written with dynamic partition overwrite.

Any Parquet reader sees exactly the table's rows, and every write is safe to retry:

- Appended rows go into a ``load`` partition named by the write label, so appends are idempotent.
- Rows derived from the table itself are staged in ``_pending`` and then copied into place. If the
  job is interrupted during the copy, the next write completes it first.

The table's root directory is never overwritten, and a partition that becomes empty is archived to
``<table>.expired`` rather than deleted. Appends may run concurrently; other writes must be serial.

A write shuffles by the partition columns unless ``arranged`` is set, meaning that each task already
holds rows for only a few partitions. This affects the number of output files, never the data.
"""

import re
import uuid
from collections.abc import Callable, Collection, Mapping
from contextlib import nullcontext
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, explode, lit

from gaugeline.operators.partitioning import small_tasks
from gaugeline.sources import folders

LOAD_COLUMN = "load"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING = "_pending"
_SEALED = "_sealed-"
_LAST = "_last-"


def resolve_write_label(label: str | None) -> str:
    """Validate and return a write label, or generate a unique one if none is given."""
    if label is not None and not re.fullmatch(
        r"[A-Za-z0-9][\w.-]{0,199}", label, re.ASCII
    ):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label or f"load-{uuid.uuid4().hex}"


def is_stream_output(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a metadata log from Spark's streaming file sink."""
    return folders.exists(spark, f"{path}/_spark_metadata")


class Table:
    """A file-based table. A *partition* is the relative path of a subdirectory, such as ``day=3``.

    Args:
        spark: The Spark session used for reads.
        path: The table's root directory. If it does not exist, the table is empty.
        schema: The table schema, as DDL.
        partition_by: Partition columns, as expressions over the data columns. Their values must be
            plain names, numbers or dates.
        in_loads: Whether the table supports appends, which adds a ``load`` partition column.
        keeps_labels: Whether to retain every write label, or only the latest (enough for a stream).
        file_format: ``parquet``, or ``text`` for a table with one string column.
        compression: The compression codec for new files. Defaults to the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: Mapping[str, Column] | None = None,
        in_loads: bool = True,
        keeps_labels: bool = True,
        file_format: str = "parquet",
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.no_rows = spark.createDataFrame([], schema).limit(0)
        self._layout = dict(partition_by or {}) | (
            {LOAD_COLUMN: lit("all")} if in_loads else {}
        )
        self._keeps_labels = keeps_labels
        self._file_format = file_format
        self._options = {"compression": compression} if compression else {}

    @classmethod
    def replaced_with(
        cls,
        df: DataFrame,
        path: str,
        file_format: str = "parquet",
        compression: str | None = None,
    ) -> Self:
        """Overwrite the single-partition table at ``path`` with ``df`` and return the table."""
        schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        table = cls(
            df.sparkSession,
            path,
            schema,
            file_format=file_format,
            compression=compression,
        )
        table.overwrite(df)
        return table

    @property
    def labels(self) -> list[str]:
        """The labels of committed writes, if the table retains them."""
        return folders.list_child_names(self.spark, f"{self.path}/_labels", "")

    @property
    def partitions(self) -> set[str]:
        """The table's existing partitions."""
        pattern = "/".join(f"{name}=*" for name in self._layout)
        return set(folders.glob_relative(self.spark, self.path, pattern))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any other files."""
        paths = [self.path] if partitions is None else self._folders(partitions)
        return self._scan(paths).select(*self.no_rows.columns)

    def with_partition_columns(self) -> DataFrame:
        """Read the table with its partition columns as strings, to allow partition pruning."""
        return self._scan([self.path])

    def partition_name(self) -> Column:
        """Return an expression that builds a row's partition path from its partition columns."""
        values = {name: coalesce(name, lit(NULL_PARTITION)) for name in self._layout}
        return concat_ws(
            "/", *(concat(lit(f"{name}="), values[name]) for name in values)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that ``df`` would be written to."""
        partitions_df = self._laid_out(df).select(self.partition_name()).distinct()
        return {name for (name,) in partitions_df.collect()}

    def split(
        self, df: DataFrame, partitions: Collection[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows inside and outside ``partitions``, with the table's columns."""
        projected_df = self._laid_out(df)
        in_partitions = self.partition_name().isin(sorted(partitions))
        return tuple(
            projected_df.filter(cond).select(self.no_rows.columns)
            for cond in (in_partitions, ~in_partitions)
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows once per label. Files are never replaced, so a stream can read the table."""
        label = resolve_write_label(label)
        self._check_writable()
        if self._has(label):
            return
        df = self._laid_out(df.withColumn(LOAD_COLUMN, lit(label)))
        pattern = "*=*/" * (len(self._layout) - 1) + f"{LOAD_COLUMN}={label}"
        if written_partitions := folders.glob_relative(self.spark, self.path, pattern):
            df = df.filter(~self.partition_name().isin(written_partitions))
        self._write(df)
        self._remember(label)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows with ``df``, which may be derived from this table."""
        self.recover()
        is_single_partition = list(self._layout) == [LOAD_COLUMN]
        partition_path = f"{self.path}/{LOAD_COLUMN}=all"
        if existing := self.partitions:
            self.replace_partitions(existing, df)
            df = self.no_rows
        elif not is_single_partition:
            self._write(self._laid_out(df))
        if is_single_partition and not folders.exists(self.spark, partition_path):
            # Unlike a partitioned write, this creates a file with the schema even for empty input.
            writer = df.to(self.no_rows.schema).write.options(**self._options)
            writer.save(partition_path, self._file_format)

    def overwrite_partitions(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from this table."""
        self.recover()
        self._write(self._laid_out(df), arranged)

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        label: str | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Replace the given partitions with ``df``, which may be derived from this table."""
        label = resolve_write_label(label) if label else ""
        replaced_col = explode(F.split(lit("\n".join(partitions)), "\n")).alias(
            "_replaced"
        )
        replaced_df = self.spark.range(1, numPartitions=1).select(replaced_col)
        changes_df = self._laid_out(df).unionByName(
            replaced_df, allowMissingColumns=True
        )
        options = self._options if self._file_format == "parquet" else {}
        with folders.draft_folder(self.spark, f"{self.path}/{_PENDING}") as staging_dir:
            with small_tasks(self.spark) if arranged else nullcontext():
                changes_df.write.mode("append").parquet(staging_dir, **options)
            folders.touch(self.spark, marker := f"{staging_dir}/{_SEALED}{label}")
            staged_df = self.spark.read.schema(changes_df.schema).parquet(staging_dir)
            self._apply(staged_df, label, partitions, arranged)
            folders.rename(self.spark, marker, f"{staging_dir}/_applied")

    def upsert(
        self,
        df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        label: str,
        *,
        arranged: bool = False,
    ) -> None:
        """Rewrite the affected partitions as ``merge(existing rows, df)``, once per label.

        With ``arranged``, ``df`` is evaluated several times and rows for new partitions are written
        as is. ``merge`` receives only the remaining rows and must cluster its result by partition.
        """
        self.recover()
        if self._has(label):
            return
        if arranged:
            if overlapping := (
                existing := self.partitions
            ) and existing & self.partitions_of(df):
                overlapping_df, new_df = self.split(df, overlapping)
                df = merge(self.read(overlapping), overlapping_df).unionByName(new_df)
            self.replace_partitions(overlapping, df, label, arranged=True)
            return
        if not folders.list_child_names(
            self.spark, self.path, f"{next(iter(self._layout))}="
        ):
            self.replace_partitions((), merge(self.no_rows, df), label)
            return
        with folders.cached(df):
            if affected := self.partitions_of(df):
                self.replace_partitions(affected, merge(self.read(affected), df), label)
            else:
                self._remember(label)

    def recover(self) -> None:
        """Complete any interrupted staged write. Call this before computing the next change."""
        self._check_writable()
        for marker in folders.glob_relative(
            self.spark, self.path, f"{_PENDING}/*/{_SEALED}*"
        ):
            staging_dir, _, label = marker.partition(f"/{_SEALED}")
            changes_df = self.spark.read.parquet(f"{self.path}/{staging_dir}")
            replaced = (
                changes_df.filter("_replaced <> ''").select("_replaced").collect()
            )
            self._apply(changes_df, label, [name for (name,) in replaced])
            folders.archive_subfolders(self.spark, self.path, [staging_dir])

    def _apply(
        self,
        changes_df: DataFrame,
        label: str,
        replaced: Collection[str],
        arranged: bool = False,
    ) -> None:
        df = changes_df.filter("_replaced IS NULL").drop("_replaced")
        self._write(df, arranged)
        if replaced:
            folders.archive_subfolders(
                self.spark, self.path, set(replaced) - self.partitions_of(df)
            )
        if label and not self._keeps_labels:
            for marker in folders.list_child_names(self.spark, self.path, _LAST):
                if marker != _LAST + label:
                    folders.rename(
                        self.spark, f"{self.path}/{marker}", self._mark(label)
                    )
            folders.touch(self.spark, self._mark(label))
        elif label:
            self._remember(label)

    def _check_writable(self) -> None:
        if is_stream_output(self.spark, self.path):
            raise ValueError(
                f"only its stream may write to {self.path}, as it is no shared table"
            )

    def _mark(self, label: str) -> str:
        """Return the path of the empty marker file that records a committed write."""
        return f"{self.path}/{'_labels/' if self._keeps_labels else _LAST}{label}"

    def _has(self, label: str) -> bool:
        return folders.exists(self.spark, self._mark(label))

    def _remember(self, label: str) -> None:
        if self._keeps_labels:
            folders.touch(self.spark, self._mark(label))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema and add partition columns, preserving an existing ``load``."""
        partition_by = self._layout | (
            {LOAD_COLUMN: col(LOAD_COLUMN)} if LOAD_COLUMN in df.columns else {}
        )
        partition_cols = (
            partition_by[name].cast("string").alias(name) for name in self._layout
        )
        data_fields = (
            field for field in self.no_rows.schema if field.name not in self._layout
        )
        return df.select(
            *(col(field.name).cast(field.dataType) for field in data_fields),
            *partition_cols,
        )

    def _write(self, df: DataFrame, arranged: bool = False) -> None:
        # Rebalancing limits the files per partition while splitting skewed partitions across tasks.
        df = df if arranged else df.hint("rebalance", *self._layout)
        writer = df.write.partitionBy(*self._layout).options(**self._options)
        with small_tasks(self.spark) if arranged else nullcontext():
            writer.save(
                self.path,
                self._file_format,
                "overwrite",
                partitionOverwriteMode="dynamic",
            )

    def _folders(self, partitions: Collection[str]) -> list[str]:
        return [f"{self.path}/{name}" for name in sorted(partitions)]

    def _scan(self, paths: list[str]) -> DataFrame:
        empty_df = self._laid_out(self.no_rows)
        if not (paths := [path for path in paths if folders.exists(self.spark, path)]):
            return empty_df
        return self.spark.read.load(
            paths, self._file_format, empty_df.schema, basePath=self.path
        )
