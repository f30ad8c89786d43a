"""Validation, deduplication and data quality reports for readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnan,
    isnull,
    lit,
    struct,
    when,
)

from gaugeline.functions.columns import all_not_null
from gaugeline.functions.measures import is_finite, nan_as_null
from gaugeline.functions.times import utc_date
from gaugeline.functions.topics import get_segment
from gaugeline.operators.partitioning import join_lookup
from gaugeline.schemas import READING_COLUMNS
from gaugeline.sources.folders import materialize

# The natural key that identifies a sample across duplicate deliveries.
SAMPLE_KEY = ("timestamp", "device_name")


def is_complete() -> Column:
    """Return whether all eight columns are non-null and the measure is not NaN; never null."""
    return all_not_null(*READING_COLUMNS) & ~isnan("measure")


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Return the complete readings for rollups, keeping empty strings, infinities and duplicates."""
    return readings.filter(is_complete())


def filter_finite_readings(readings: DataFrame) -> DataFrame:
    """Return the complete readings that have a finite measure."""
    return readings.filter(all_not_null(*READING_COLUMNS) & is_finite("measure"))


def find_incomplete_readings(readings: DataFrame) -> DataFrame:
    """Return the incomplete readings, with a comma-separated list of their ``missing`` columns."""
    missing_columns = [
        when(isnull(nan_as_null(name) if name == "measure" else name), name)
        for name in READING_COLUMNS
    ]
    return readings.filter(~is_complete()).withColumn(
        "missing", concat_ws(",", *missing_columns)
    )


def build_completeness_report(readings: DataFrame) -> DataFrame:
    """Count complete readings, nulls by column and non-finite measures per receive date and group."""
    return readings.groupBy(
        utc_date("timestamp_rx").alias("receive_date"),
        get_segment("group_id").alias("group_id"),
    ).agg(
        count("*").alias("row_count"),
        count_if(is_complete()).alias("complete_count"),
        *(count_if(isnull(name)).alias(f"null_{name}") for name in READING_COLUMNS),
        count_if(isnan("measure")).alias("nan_measure"),
        count_if(F.abs("measure") == float("inf")).alias("infinite_measure"),
    )


def compute_daily_counts(readings: DataFrame) -> DataFrame:
    """Return reading and device counts and the first and last receive time per receive date."""
    return readings.groupBy(utc_date("timestamp_rx").alias("receive_date")).agg(
        count("*").alias("row_count"),
        count_if(is_complete()).alias("complete_count"),
        count_distinct("device_name").alias("device_count"),
        F.min("timestamp_rx").alias("first_rx"),
        F.max("timestamp_rx").alias("last_rx"),
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return one row per sample, with its earliest receive time and its number of ``copies``.

    Readings are duplicates if they match on every column except ``timestamp_rx``. Those with a null
    device name or device timestamp cannot be identified and are always kept.
    """
    has_key = all_not_null(*SAMPLE_KEY)
    deduplicated = (
        readings.filter(has_key)
        .groupBy(*(name for name in READING_COLUMNS if name != "timestamp_rx"))
        .agg(F.min("timestamp_rx").alias("timestamp_rx"), count("*").alias("copies"))
    )
    null_key_readings = readings.filter(~has_key).select(
        *READING_COLUMNS, lit(1).cast("long").alias("copies")
    )
    return null_key_readings.unionByName(deduplicated)


def find_new_samples(replayed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first complete delivery of each replayed sample that is not already stored.

    Args:
        replayed: Readings with their source ``envelope_id`` and ``metric_index``.
        stored: The readings table, including incomplete rows.
    """
    order_columns = ("timestamp_rx", "envelope_id", "metric_index")
    value_columns = [
        name for name in READING_COLUMNS if name not in (*SAMPLE_KEY, *order_columns)
    ]
    candidates = materialize(
        filter_complete_readings(replayed)
        .groupBy(*SAMPLE_KEY)
        .agg(F.min(struct(*order_columns, *value_columns)).alias("first"))
        .select(*SAMPLE_KEY, "first.*")
    )
    # The table is much larger than most replays. Semi-join first so it is scanned, not shuffled.
    stored_keys, candidate_keys = (
        df.select(*SAMPLE_KEY) for df in (stored, candidates)
    )
    existing_keys = join_lookup(
        stored_keys, candidate_keys, SAMPLE_KEY, "left_semi"
    ).distinct()
    new_samples = candidates.join(existing_keys, list(SAMPLE_KEY), "left_anti")
    return new_samples.select(*READING_COLUMNS, "envelope_id")
