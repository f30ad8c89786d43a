"""Streaming window aggregations and the latest reading per device.

Windows accept late readings indefinitely. Keeping them all in Spark's state store would cause
unbounded growth, so each micro-batch merges its aggregates into the affected date partitions.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from gaugeline import schemas
from gaugeline.functions.measures import (
    SUMMARY_SCHEMA,
    merge_summary_aggs,
    summary_aggs,
)
from gaugeline.functions.times import (
    STANDARD_GRAINS,
    resolve_grains,
    to_micros,
    micros_between,
    add_duration,
    slot_start,
    utc_date,
)
from gaugeline.operators.cleaning import (
    filter_complete_readings,
    filter_finite_readings,
)
from gaugeline.operators.envelopes import decode_envelopes
from gaugeline.operators.partitioning import spread, estimate_task_count
from gaugeline.operators.rollups import (
    STATISTICS,
    Grains,
    merge_summaries,
    summarize,
    with_mean,
)
from gaugeline.schemas import READING_COLUMNS, ROLLUP_COLUMNS, SERIES_KEY, column_names
from gaugeline.sources.folders import cached
from gaugeline.sources.layouts import rollups_table
from gaugeline.sources.tables import Table
from gaugeline.streaming.monitor import Monitor

FIVE_MINUTES = timedelta(minutes=5)
_DEVICE_BUCKETS = 16


class LiveRollups(Monitor):
    """Maintains rollups at multiple time grains directly from the envelope stream."""

    input_schema = schemas.ENVELOPES

    def __init__(
        self, spark: SparkSession, folder: str, grains: Grains = STANDARD_GRAINS
    ) -> None:
        self.grains = resolve_grains(grains)
        self.rollups = rollups_table(spark, f"{folder}/rollups", keeps_labels=False)
        self.tables = [self.rollups]

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        readings = filter_complete_readings(decode_envelopes(spread(batch_df)))
        batch_rollups = with_mean(summarize(readings, self.grains))
        self.rollups.upsert(
            batch_rollups, lambda *dfs: with_mean(merge_summaries(*dfs)), label
        )

    def result(self) -> DataFrame:
        return self.rollups.read().select(*ROLLUP_COLUMNS, "reading_count")


class SlidingStats(Monitor):
    """Computes per-series statistics over receive-time windows of ``length``, sliding by ``step``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = timedelta(minutes=15),
        step: timedelta = FIVE_MINUTES,
    ) -> None:
        if length % step:
            raise ValueError("the window length must be a whole number of steps")
        self.length, self.step = length, step
        self.windows = _window_table(spark, f"{folder}/windows", "window_end TIMESTAMP")
        self.tables = [self.windows]

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        num_tasks = estimate_task_count(batch_df)
        # Pre-aggregate per step so only the summaries are exploded into overlapping windows.
        step_summaries = (
            filter_finite_readings(batch_df)
            .select(
                *SERIES_KEY,
                slot_start("timestamp_rx", self.step).alias("step_start"),
                "measure",
            )
            .repartition(num_tasks, *SERIES_KEY, "step_start")
            .groupBy(*SERIES_KEY, "step_start")
            .agg(*summary_aggs())
        )
        last_start = unix_micros("step_start")
        step_micros = to_micros(self.step)
        window_starts = sequence(
            last_start - to_micros(self.length) + step_micros,
            last_start,
            lit(step_micros),
        )
        windows = (
            step_summaries.repartition(num_tasks, *SERIES_KEY)
            .withColumn("start", explode(window_starts))
            .groupBy(*SERIES_KEY, timestamp_micros("start").alias("window_start"))
            .agg(*merge_summary_aggs())
            .withColumn("window_end", add_duration("window_start", self.length))
        )
        self.windows.upsert(
            with_mean(windows, None), partial(_merge_windows, tasks=num_tasks), label
        )

    def result(self) -> DataFrame:
        return self.windows.read().select(
            *SERIES_KEY, "window_start", "window_end", "reading_count", *STATISTICS
        )


class OnTimeWindows(Monitor):
    """Computes means per device-time window, routing late and future-dated readings to a side table.

    Each reading is classified only by its own device and receive times. A watermark would compare
    it with other readings, so one clock running years ahead would mark the whole fleet as late.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = FIVE_MINUTES,
        allowed_delay: timedelta = timedelta(minutes=10),
    ) -> None:
        self.length = length
        delay = micros_between("timestamp", "timestamp_rx")
        max_delay = to_micros(allowed_delay)
        self.status = (
            when(delay > max_delay, "late")
            .when(delay < -max_delay, "ahead")
            .otherwise("on_time")
        )
        self.windows = _window_table(spark, f"{folder}/windows", "status STRING")
        self.diverted = Table(
            spark, f"{folder}/diverted", schemas.READINGS, keeps_labels=False
        )
        self.tables = [self.windows, self.diverted]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_finite_readings(stream_df)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        is_on_time = self.status == "on_time"
        self.windows.upsert(
            self._summarize(batch_df.filter(is_on_time)), _merge_windows, label
        )
        self.diverted.append(batch_df.filter(~is_on_time), label)

    def result(self) -> DataFrame:
        """Return window aggregates for both the on-time readings and those in the side table."""
        summaries = self.windows.read().unionByName(
            self._summarize(self.diverted.read())
        )
        return summaries.select(
            *SERIES_KEY, "window_start", "status", "reading_count", "mean_measure"
        )

    def _summarize(self, readings: DataFrame) -> DataFrame:
        window_start = slot_start("timestamp", self.length).alias("window_start")
        windows = readings.groupBy(
            *SERIES_KEY, window_start, self.status.alias("status")
        )
        return with_mean(windows.agg(*summary_aggs()), None)


class LatestReadings(Monitor):
    """Tracks each device's latest complete reading. Late-arriving older readings never overwrite it.

    This uses a native streaming aggregation because the state is only one row per device. Each
    micro-batch rewrites the table buckets that contain an updated device.
    """

    output_mode = "update"
    # Ordering columns, by precedence. The reading that sorts highest is the latest.
    _NEWNESS = (
        "timestamp_rx",
        "timestamp",
        "measure",
        "topic",
        *schemas.ATTRIBUTE_COLUMNS,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{schemas.READINGS}, reading_count BIGINT, first_rx TIMESTAMP"
        bucket = pmod(xxhash64("device_name"), _DEVICE_BUCKETS)
        self.devices = _live_table(spark, f"{folder}/devices", schema, bucket=bucket)
        self.tables = [self.devices]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_complete_readings(stream_df)
            .groupBy("device_name")
            .agg(
                F.max(struct(*self._NEWNESS)).alias("newest"),
                count("*").alias("reading_count"),
                F.min("timestamp_rx").alias("first_rx"),
            )
            .select("*", "newest.*")
            .select(*READING_COLUMNS, "reading_count", "first_rx")
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        # Repartition first: Spark fails to cache the output of a sorted streaming aggregate directly.
        with cached(batch_df.repartition("device_name")) as updates:
            # Spark commits state only as rows are consumed, so force evaluation even on a replay.
            updates.count()
            self.devices.upsert(updates, self._updated, label)

    def result(self) -> DataFrame:
        return self.devices.read()

    @staticmethod
    def _updated(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return updates.unionByName(stored.join(updates, "device_name", "left_anti"))


def _live_table(
    spark: SparkSession, path: str, schema: str, **partition_exprs: Column
) -> Table:
    return Table(
        spark,
        path,
        schema,
        partition_by=partition_exprs,
        in_loads=False,
        keeps_labels=False,
    )


def _window_table(spark: SparkSession, path: str, extra_key_schema: str) -> Table:
    key_schema = (
        f"device_name STRING, unit STRING, window_start TIMESTAMP, {extra_key_schema}"
    )
    schema = f"{key_schema}, {SUMMARY_SCHEMA}, mean_measure DOUBLE"
    return _live_table(spark, path, schema, window_date=utc_date("window_start"))


def _merge_windows(
    stored: DataFrame, fresh: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Merge summaries into one per window. ``tasks`` is the task count for ``fresh``, if known."""
    keys = stored.drop(*column_names(SUMMARY_SCHEMA), "mean_measure").columns
    combined_df = stored.union(fresh.select(stored.columns))
    if tasks:
        combined_df = combined_df.repartition(
            max(tasks, estimate_task_count(stored)), *keys
        )
    return with_mean(combined_df.groupBy(*keys).agg(*merge_summary_aggs()), None)
