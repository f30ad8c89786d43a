"""Partition layouts for the readings, rollups and feeds tables."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, trunc, when

from gaugeline import schemas
from gaugeline.functions.columns import safe_folder_name
from gaugeline.functions.measures import SUMS_SCHEMA
from gaugeline.functions.times import SUPPORTED_GRAINS, utc_date
from gaugeline.sources import folders
from gaugeline.sources.tables import Table, is_stream_output

RECEIVE_DATE = "receive_date"
# Storing the count and sums allows a rollup to be updated incrementally.
STORED_ROLLUPS = f"{schemas.ROLLUPS}, {SUMS_SCHEMA}"
_UNKNOWN_GRAIN = "other"


def readings_table(
    spark: SparkSession,
    path: str,
    schema: str = schemas.READINGS,
    keeps_labels: bool = True,
) -> Table:
    """Return the readings table, partitioned by receive date. Nulls go to the null partition."""
    partition_by = {RECEIVE_DATE: utc_date("timestamp_rx")}
    return Table(
        spark, path, schema, partition_by=partition_by, keeps_labels=keeps_labels
    )


def filter_by_receive_date(
    readings: Table, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Read the daily partitions that overlap a time range. Either bound may be ``None``."""
    start, end = (
        bound and bound.astimezone(UTC).date().isoformat() for bound in (since, until)
    )
    day = col(RECEIVE_DATE)
    return readings.with_partition_columns().filter(
        day.between(start or day, end or day)
    )


def rollups_table(
    spark: SparkSession,
    path: str,
    schema: str = STORED_ROLLUPS,
    keeps_labels: bool = True,
) -> Table:
    """Return the rollups table, partitioned by grain and period.

    A fetch then scans only one grain and a refresh rewrites only a few days. Finer grains have
    more rows, so they use shorter periods.
    """
    grain = lower("batch")
    date = utc_date("timestamp_rx")
    partition_by = {
        "grain": when(grain.isin(*SUPPORTED_GRAINS), grain).otherwise(_UNKNOWN_GRAIN),
        "period": when(grain.isin("second", "minute"), date)
        .when(grain == "hour", trunc(date, "month"))
        .otherwise(trunc(date, "year")),
    }
    return Table(
        spark,
        path,
        schema,
        partition_by=partition_by,
        in_loads=False,
        keeps_labels=keeps_labels,
        compression="zstd",
    )


def read_grain(spark: SparkSession, path: str, grain: str) -> DataFrame:
    """Read the rollup partition for a grain (case-insensitive).

    The schema is inferred from the files, so the read fails if the table is missing a column.
    """
    partition = f"grain={grain.lower() if grain.lower() in SUPPORTED_GRAINS else _UNKNOWN_GRAIN}"
    if not folders.list_child_names(spark, f"{path}/{partition}", "period="):
        return rollups_table(spark, path, schemas.ROLLUPS).no_rows
    return spark.read.parquet(f"{path}/{partition}").select(*schemas.ROLLUP_COLUMNS)


def feeds_table(spark: SparkSession, path: str) -> Table:
    """Return the feeds table, which stores envelopes as text lines partitioned by group."""
    partition_by = {"feed": safe_folder_name("feed")}
    return Table(
        spark, path, schemas.FEEDS, partition_by=partition_by, file_format="text"
    )


def feed_partition(spark: SparkSession, group: str) -> str:
    """Return the name of a group's partition directory in the feeds table."""
    return f"feed={_evaluate_constant(spark, safe_folder_name(lit(group)))}"


def list_bridged_feeds(spark: SparkSession, path: str) -> set[str]:
    """Return the feed partitions owned by a bridge stream, which must be their only writer."""
    feeds = folders.list_child_names(spark, path, "feed=")
    return {feed for feed in feeds if is_stream_output(spark, f"{path}/{feed}")}


def read_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read the envelopes of all feeds, ignoring uncommitted files from an interrupted bridge."""
    bridged_feeds = list_bridged_feeds(spark, path)
    routed_df = feeds_table(spark, path).read(
        set(folders.list_child_names(spark, path, "feed=")) - bridged_feeds
    )
    bridged_dfs = (
        spark.read.text(f"{path}/{feed}").select(
            lit(feed.removeprefix("feed=")), "value"
        )
        for feed in sorted(bridged_feeds)
    )
    return reduce(DataFrame.union, bridged_dfs, routed_df)


def export_table(spark: SparkSession, path: str, request: str) -> Table:
    """Return the JSON Lines export table for a request, stored in its own directory."""
    suffix = _evaluate_constant(spark, safe_folder_name(lit(request)))
    return Table(
        spark,
        f"{path.rstrip('/')}/request-{suffix}",
        "record STRING",
        file_format="text",
    )


def _evaluate_constant(spark: SparkSession, constant: Column) -> str:
    return spark.sql("VALUES (1)").select(constant).first()[0]
