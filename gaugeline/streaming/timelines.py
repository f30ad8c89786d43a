"""Parquet tables partitioned by key bucket and time period, for results that late data may update.

A watermark bounds a stream's work by dropping late data. To avoid that loss, these tables
partition each row by the latest event time that can still affect it. A micro-batch reads only its
keys' buckets, from each bucket's earliest event onward, and rewrites only the affected partitions.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from gaugeline.functions.columns import floor_div
from gaugeline.functions.times import DAY, to_millis
from gaugeline.operators.partitioning import join_lookup
from gaugeline.sources import folders
from gaugeline.sources.tables import NULL_PARTITION, Table

MAX_TIME_MS = 2**63 - 1
# Partition period for low-volume tables.
MONTH = 30 * DAY
NUM_BUCKETS = 4


class Timelines(Table):
    """A keyed table whose rows can be updated by events up to a per-row cutoff time.

    Args:
        spark: The Spark session used for reads.
        path: The table directory.
        schema: The table schema as a DDL string.
        bucket_by: The key columns hashed to assign each row to a bucket.
        buckets: The number of buckets. Cannot be changed once the table has rows.
        open_until: The latest event time that can affect a row, in epoch milliseconds.
        period: The range of ``open_until`` values covered by one partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket_by: Sequence[str],
        buckets: int,
        open_until: Column,
        period: timedelta = DAY,
    ) -> None:
        self._buckets = buckets
        self._bucket_name = f"bucket_of_{buckets}"
        self._bucket = pmod(xxhash64(*bucket_by), buckets)
        self._open_until = open_until
        self._period_ms = to_millis(period)
        partition_exprs = {
            self._bucket_name: self._bucket,
            "period": floor_div(open_until, self._period_ms),
        }
        super().__init__(
            spark,
            path,
            schema,
            partition_by=partition_exprs,
            in_loads=False,
            keeps_labels=False,
        )
        for name in folders.list_child_names(spark, path, "bucket_of_"):
            if not name.startswith(f"{self._bucket_name}="):
                raise ValueError(f"{path} was begun with another number of buckets")

    def open_at(self, time_ms: int) -> DataFrame:
        """Return the rows, across all keys, whose cutoff is at or after ``time_ms``."""
        partitions = self._partitions_from(dict.fromkeys(range(self._buckets), time_ms))
        return self.read(partitions).filter(self._open_until >= time_ms)

    def reopen(self, earliest_df: DataFrame) -> DataFrame:
        """Return the rows whose cutoff is at or after their key's ``since_ms``.

        ``earliest_df`` is the output of :func:`get_earliest_time_per_key`.
        """
        if not folders.exists(self.spark, self.path):
            return self.no_rows
        since_by_bucket = dict(
            earliest_df.groupBy(self._bucket).agg(F.min("since_ms")).collect()
        )
        stored_df = self.read(self._partitions_from(since_by_bucket))
        # Wrap the keys in a struct to make the join null-safe.
        join_key = struct(*earliest_df.drop("since_ms").columns).alias("_key")
        joined_df = join_lookup(
            stored_df.select("*", join_key),
            earliest_df.select(join_key, "since_ms"),
            ["_key"],
        )
        return joined_df.filter(self._open_until >= col("since_ms")).select(
            stored_df.columns
        )

    def revise(self, old_df: DataFrame, new_df: DataFrame, label: str) -> None:
        """Delete rows equal to any in ``old_df`` and insert ``new_df``. Idempotent per ``label``."""
        columns = self.no_rows.columns
        row_struct = struct(*columns).alias("_row")

        def apply_changes(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            deleted_df = changes_df.filter("NOT _is_new").select(row_struct)
            retained_df = join_lookup(
                stored_df.select(row_struct), deleted_df, ["_row"], "left_anti"
            ).select("_row.*")
            return retained_df.union(changes_df.filter("_is_new").select(columns))

        deletes_df, inserts_df = (
            df.to(self.no_rows.schema).withColumn("_is_new", lit(df is new_df))
            for df in (old_df, new_df)
        )
        self.upsert(deletes_df.union(inserts_df), apply_changes, label)

    def _partitions_from(self, since_by_bucket: Mapping[int, int]) -> list[str]:
        partitions = []
        for bucket, since_ms in since_by_bucket.items():
            bucket_dir = f"{self._bucket_name}={bucket}"
            for name in folders.list_child_names(
                self.spark, f"{self.path}/{bucket_dir}", "period="
            ):
                period = name.removeprefix("period=")
                if (
                    period != NULL_PARTITION
                    and int(period) >= since_ms // self._period_ms
                ):
                    partitions.append(f"{bucket_dir}/{name}")
        return partitions


def get_earliest_time_per_key(
    events: DataFrame, keys: Sequence[str], time_ms: Column
) -> DataFrame:
    """Return each key's earliest event time as ``since_ms``, for :meth:`Timelines.reopen`."""
    return events.groupBy(*keys).agg(F.min(time_ms).alias("since_ms"))
