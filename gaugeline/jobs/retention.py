"""Retention job that archives expired readings as hourly summaries, included in later rollups."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from gaugeline import schemas
from gaugeline.functions.measures import SUMMARY_SCHEMA
from gaugeline.functions.times import utc_date
from gaugeline.operators import cleaning
from gaugeline.operators.rollups import merge_summaries, summarize, with_mean
from gaugeline.settings import JobSettings
from gaugeline.sources import folders
from gaugeline.sources.inputs import Source
from gaugeline.sources.layouts import readings_table, filter_by_receive_date
from gaugeline.sources.tables import Table


@dataclass(frozen=True, kw_only=True)
class RetentionSettings(JobSettings):
    """Settings for the retention job.

    Attributes:
        table: Path of the readings table.
        archive: Path of the hourly archive.
        cutoff: Readings received before this time are removed from the table.
    """

    table: str
    archive: str
    cutoff: datetime


class ArchivedHistory(NamedTuple):
    """Hourly summaries of a table's archived readings, all received before ``cutoff``."""

    hours: DataFrame
    cutoff: datetime


def run_retention(spark: SparkSession, settings: RetentionSettings) -> DataFrame:
    """Replace expired readings with hourly rollups and return a row count reconciliation by date.

    Each run (sweep) first writes its own archive partition and is committed only once the readings
    are deleted. A retry after a failure between the two steps overwrites the same partition, so no
    reading is lost or archived twice. Only date partitions with expired readings are rewritten.
    """
    table = readings_table(spark, settings.table)
    table.recover()
    is_expired = col("timestamp_rx") < settings.cutoff
    candidates = filter_by_receive_date(table, None, settings.cutoff)
    expired = candidates.filter(is_expired)
    discarded = folders.materialize(
        expired.filter(~cleaning.is_complete()).select("timestamp_rx")
    )
    uncommitted = [
        entry.sweep
        for entry in _read_retention_log(table)
        if entry.sweep not in table.labels
    ]
    if (affected := table.partitions_of(expired)) or uncommitted:
        sweep_id = uncommitted[0] if uncommitted else f"sweep-{uuid.uuid4().hex}"
        log_entry = {
            "sweep": sweep_id,
            "cutoff": settings.cutoff.astimezone(UTC).isoformat(),
            "archive": folders.qualify_path(spark, settings.archive),
        }
        columns = {name: lit(value) for name, value in log_entry.items()}
        _retention_log_table(table).overwrite_partitions(
            spark.range(1).withColumns(columns)
        )
        archive = _archive_table(spark, settings.archive)
        folders.archive_subfolders(spark, archive.path, [f"sweep={sweep_id}"])
        hourly_rollups = with_mean(
            summarize(cleaning.filter_complete_readings(expired), ["hour"])
        )
        archive.overwrite_partitions(hourly_rollups.withColumn("sweep", lit(sweep_id)))
        retained = candidates.filter(
            ~is_expired & table.partition_name().isin(sorted(affected))
        )
        table.replace_partitions(affected, retained, sweep_id)

    report = _build_retention_report(
        table.read(), read_archive(spark, settings.archive), discarded
    )
    return settings.previewed(report)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly archive, merging each hour's partial aggregates across sweeps."""
    hourly_rollups = with_mean(merge_summaries(_archive_table(spark, path).read()))
    return hourly_rollups.select(*schemas.ROLLUP_COLUMNS, "reading_count")


def read_archived_history(
    spark: SparkSession, readings: Source
) -> ArchivedHistory | None:
    """Return the archived history of a readings source, or None if it has no committed sweeps."""
    if readings.format == "kafka" or not folders.exists(
        spark, f"{readings.path}/_sweeps"
    ):
        return None
    table = readings_table(spark, readings.path)
    table.recover()
    committed = set(table.labels)
    if not (
        log_entries := [
            entry for entry in _read_retention_log(table) if entry.sweep in committed
        ]
    ):
        return None
    partial_rollups = (
        _archive_table(spark, archive_path).read(
            [f"sweep={entry.sweep}" for entry in log_entries]
        )
        for archive_path in {entry.archive for entry in log_entries}
    )
    cutoff = max(datetime.fromisoformat(entry.cutoff) for entry in log_entries)
    return ArchivedHistory(reduce(DataFrame.union, partial_rollups), cutoff)


def _read_retention_log(readings: Table) -> list[Row]:
    return _retention_log_table(readings).read().collect()


def _retention_log_table(readings: Table) -> Table:
    """Return the log of sweeps (one row each), stored with the readings so rollups can't miss it."""
    schema = "sweep STRING, cutoff STRING, archive STRING"
    partition_spec = {"sweep": col("sweep")}
    path = f"{readings.path}/_sweeps/notes"
    return Table(
        readings.spark,
        path,
        schema,
        partition_by=partition_spec,
        in_loads=False,
        file_format="json",
    )


def _archive_table(spark: SparkSession, path: str) -> Table:
    schema = f"{schemas.BUCKETS}, {SUMMARY_SCHEMA}, mean_measure DOUBLE, sweep STRING"
    return Table(
        spark, path, schema, partition_by={"sweep": col("sweep")}, in_loads=False
    )


def _build_retention_report(
    retained: DataFrame, archived: DataFrame, discarded: DataFrame
) -> DataFrame:
    date = utc_date("timestamp_rx").alias("receive_date")
    one = lit(1).cast("long")
    counts = retained.select(date, one.alias("raw_rows"))
    for other_counts in (
        archived.select(
            date,
            one.alias("archive_rows"),
            col("reading_count").alias("archived_readings"),
        ),
        discarded.select(date, one.alias("discarded_rows")),
    ):
        counts = counts.unionByName(other_counts, allowMissingColumns=True)
    totals = [zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:]]
    return counts.groupBy("receive_date").agg(*totals)
