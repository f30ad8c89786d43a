"""Reliability metrics and reading statistics for faults reported by technicians."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from gaugeline.functions.columns import any_of, all_not_null
from gaugeline.functions.measures import merge_summary_aggs, summary_mean, summary_aggs
from gaugeline.functions.times import DAY, HOUR, MINUTE, to_micros
from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.operators.ordered import merge_spans
from gaugeline.operators.partitioning import join_lookup

# Nested bucket widths in microseconds, from one microsecond up to about 46,000 years.
_BUCKET_WIDTHS_MICROS = (
    1,
    to_micros(MINUTE),
    to_micros(HOUR),
    *(to_micros(DAY) * 64**power for power in (0, 1, 4)),
)
# An open-ended period must not cover the entire widest bucket, which is not pre-aggregated.
_MAX_TIME_MICROS = _BUCKET_WIDTHS_MICROS[-1] - to_micros(MINUTE)


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports that have a device and start time, and are open or end after they start."""
    has_valid_end = isnull("ended_at") | (col("ended_at") > col("started_at"))
    return reports.filter(all_not_null("device_name", "started_at") & has_valid_end)


def summarize_periods(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute summary statistics of a device's measures for each period that has readings.

    Joining on device alone would produce a per-device cross join of periods and readings.
    Instead, readings are pre-aggregated into nested time buckets, and each period merges the
    largest buckets it fully contains: a few hundred, regardless of its length. Each of those has
    a parent bucket containing one of the period's endpoints, which allows an equi-join.

    Args:
        readings: Rows with ``device_name``, ``timestamp_rx`` and ``measure``.
        periods: Rows with ``device_name`` and, in epoch microseconds, ``since`` (inclusive) and
            ``until`` (exclusive).
    """

    def floor_to_bucket(time: Column, width: int) -> Column:
        return time - pmod(time, width)

    def build_join_key(time: Column, width: int, parent_width: int) -> Column:
        parent_start = floor_to_bucket(time, parent_width)
        return struct(
            lit(width).cast("long").alias("width"),
            parent_start.alias("parent_start"),
            (parent_start + parent_width).alias("parent_end"),
        )

    def is_within_period(start: Column, end: Column) -> Column:
        return (start >= col("since")) & (end <= col("until"))

    levels = list(pairwise(_BUCKET_WIDTHS_MICROS))
    has_partial_minute = any_of(
        col(bound) % to_micros(MINUTE) != 0 for bound in ("since", "until")
    )
    if periods.filter(has_partial_minute).isEmpty():
        levels = levels[1:]
    time = unix_micros("timestamp_rx")
    bucket_keys = [
        struct(
            build_join_key(time, *level).alias("place"),
            floor_to_bucket(time, level[0]).alias("start"),
        )
        for level in levels
    ]
    bucket_summaries = (
        join_lookup(
            readings,
            periods.select("device_name").distinct(),
            ["device_name"],
            "left_semi",
        )
        .select("device_name", "measure", inline(array(*bucket_keys)))
        .groupBy("device_name", "place", "start")
        .agg(*summary_aggs())
    )
    endpoint_keys = [
        build_join_key(bound, *level)
        for level in levels
        for bound in (col("since"), col("until") - 1)
    ]
    period_key = ("device_name", "since", "until")
    probes = (
        periods.select(*period_key)
        .distinct()
        .withColumn("place", explode(array_distinct(array(*endpoint_keys))))
        .filter(~is_within_period(col("place.parent_start"), col("place.parent_end")))
    )
    return (
        join_lookup(probes, bucket_summaries, ["device_name", "place"])
        .filter(is_within_period(col("start"), col("start") + col("place.width")))
        .groupBy(*period_key)
        .agg(*merge_summary_aggs())
    )


def compute_reliability(reports: DataFrame) -> DataFrame:
    """Compute each device's fault count and mean hours to repair (MTTR) and between faults (MTBF).

    Technicians often report a fault twice, so reports that overlap or are at most a minute apart
    are merged into one fault. Open reports have no duration yet and are excluded.
    """
    spans = filter_valid_reports(reports.filter(all_not_null("ended_at"))).select(
        "device_name",
        unix_micros("started_at").alias("first_at"),
        unix_micros("ended_at").alias("last_at"),
    )
    fault_count = count("*")
    downtime = F.sum(col("last_at") - col("first_at"))
    uptime = F.max("last_at") - F.min("first_at") - downtime
    return (
        merge_spans(spans, ["device_name"], to_micros(MINUTE))
        .groupBy("device_name")
        .agg(
            fault_count.alias("fault_count"),
            timestamp_micros(F.max("last_at")).alias("last_repaired_at"),
            (downtime / fault_count / to_micros(HOUR)).alias("hours_to_repair"),
            (try_divide(uptime, fault_count - 1) / to_micros(HOUR)).alias(
                "hours_between_faults"
            ),
        )
    )


def compute_fault_window_stats(
    reports: DataFrame, readings: DataFrame, lookback: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Summarize the device's readings just before and during the fault for each valid report."""
    fault_start = unix_micros("started_at")
    fault_end = coalesce(unix_micros("ended_at"), lit(_MAX_TIME_MICROS))
    phases = [
        struct(lit(phase).alias("phase"), since.alias("since"), until.alias("until"))
        for phase, since, until in (
            ("before", fault_start - to_micros(lookback), fault_start),
            ("during", fault_start, fault_end),
        )
    ]
    periods = filter_valid_reports(reports).select(
        "report_id", "device_name", inline(array(*phases))
    )
    summaries = summarize_periods(filter_finite_readings(readings), periods)

    def get_phase_value(phase: str, value: Column) -> Column:
        return F.max(when(col("phase") == phase, value))

    reading_count = zeroifnull("reading_count")
    return (
        join_lookup(periods, summaries, ["device_name", "since", "until"], "left")
        .groupBy("report_id", "device_name")
        .agg(
            get_phase_value("before", reading_count).alias("before_count"),
            get_phase_value("before", summary_mean()).alias("before_mean"),
            get_phase_value("during", reading_count).alias("during_count"),
            get_phase_value("during", summary_mean()).alias("during_mean"),
            get_phase_value("during", col("minimum_measure")).alias("during_minimum"),
            get_phase_value("during", col("maximum_measure")).alias("during_maximum"),
        )
    )
