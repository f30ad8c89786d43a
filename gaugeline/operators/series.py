"""Resampling, smoothing and trend aggregation for time series, keyed by device and unit."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from gaugeline.functions.measures import summary_mean, summary_aggs, window_mean
from gaugeline.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    slot_index,
    slot_start,
    utc_date,
)
from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.operators.ordered import SlicedSequences
from gaugeline.schemas import SERIES_KEY

# Maximum gap over which sensor values are forward-filled or interpolated.
MAX_GAP = timedelta(minutes=30)

_HALF_LIVES_PER_SLICE = 32
# 0.5 raised to this power underflows to zero in double precision.
_HALF_LIVES_UNTIL_UNDERFLOW = 1075


def to_series_points(readings: DataFrame) -> DataFrame:
    """Deduplicate finite readings to one ``measure`` per series and ``timestamp_rx``.

    Keeps the latest device timestamp and breaks ties by the largest measure, so the result is
    independent of duplicates and row order.
    """
    return select_reading_per_point(filter_finite_readings(readings)).drop("timestamp")


def select_reading_per_point(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``timestamp``, ``measure`` and ``extra_columns`` from each point's latest reading."""
    # This is a sort-based aggregate, which is fastest with the highest-cardinality key first.
    return (
        readings.groupBy("timestamp_rx", *SERIES_KEY)
        .agg(F.max(struct("timestamp", "measure", *extra_columns)).alias("winner"))
        .select(*SERIES_KEY, "timestamp_rx", "winner.*")
    )


def to_sequences(points: DataFrame, width: timedelta = HOUR) -> SlicedSequences:
    """Group points into one time-ordered sequence per series."""
    return SlicedSequences.by_time(points, SERIES_KEY, "timestamp_rx", width)


def compute_slot_means(
    readings: DataFrame, keys: Sequence[str], width: timedelta
) -> DataFrame:
    """Compute the ``mean`` measure, grouped by ``keys`` and receive-time ``slot`` index."""
    slot = slot_index("timestamp_rx", width).alias("slot")
    return readings.groupBy(*keys, slot).agg(avg("measure").alias("mean"))


def daily_trend(readings: DataFrame) -> DataFrame:
    """Compute each series' mean for every day, the previous calendar day and the trailing week."""
    daily_summaries = (
        filter_finite_readings(readings)
        .groupBy(*SERIES_KEY, utc_date("timestamp_rx").alias("receive_date"))
        .agg(*summary_aggs())
    )
    date_window = Window.partitionBy(*SERIES_KEY).orderBy(unix_date("receive_date"))
    previous_day = date_window.rangeBetween(-1, -1)
    trailing_week = date_window.rangeBetween(-6, 0)
    return daily_summaries.select(
        *SERIES_KEY,
        "receive_date",
        "reading_count",
        summary_mean().alias("mean_measure"),
        window_mean(previous_day).alias("previous_mean"),
        F.sum("reading_count").over(trailing_week).alias("week_count"),
        window_mean(trailing_week).alias("week_mean"),
    )


def downsample_for_chart(points: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Downsample to each slot's first, last, min and max points (M4), preserving the line chart."""
    time = col("timestamp_rx")
    measure = col("measure")
    point = struct(time, measure)
    point_aggs = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_lowest": min_by(point, struct(measure, time)),
        "is_highest": min_by(point, struct(-measure, time)),
    }
    extrema = points.groupBy(slot_index(time, width), *SERIES_KEY).agg(
        *(agg_expr.alias(flag) for flag, agg_expr in point_aggs.items())
    )
    return extrema.select("*", inline(array_distinct(array(*point_aggs)))).select(
        *SERIES_KEY,
        time,
        measure,
        *((col(flag)["timestamp_rx"] == time).alias(flag) for flag in point_aggs),
    )


def resample(
    points: DataFrame,
    step: timedelta = timedelta(minutes=5),
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Forward-fill and linearly interpolate onto a regular grid, skipping gaps over ``max_gap``."""
    start = unix_micros("timestamp_rx")
    gap = micros_between("timestamp_rx", "next_rx")
    # A point covers grid times until the next point within max_gap, or else only its own timestamp.
    last = when(gap <= to_micros(max_gap), start + gap - 1).otherwise(start)
    first = start + pmod(-start, to_micros(step))
    grid_times = when(first <= last, sequence(first, last, lit(to_micros(step))))

    measure = col("measure").cast("double")
    elapsed = col("tick") - start
    delta = when(
        elapsed > 0, (col("next_measure") - measure) * elapsed / gap
    ).otherwise(0.0)
    return (
        _with_next_point(points)
        .withColumn("tick", explode(grid_times))
        .select(
            *SERIES_KEY,
            timestamp_micros("tick").alias("grid_time"),
            col("measure").alias("held_measure"),
            (measure + delta).alias("linear_measure"),
        )
    )


def compute_time_weighted_means(
    points: DataFrame, max_hold: timedelta = MAX_GAP, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute hourly time-weighted means of forward-filled measures, with coverage and totals.

    ``measure_hours`` is the integral over time: for a flow in m³ per hour, the volume in m³.
    """
    hour_micros = to_micros(HOUR)
    start = unix_micros("timestamp_rx")
    end = least(unix_micros("next_rx"), start + to_micros(max_hold))
    hour_starts = sequence(start - pmod(start, hour_micros), end - 1, lit(hour_micros))
    duration = least(end, col("hour") + hour_micros) - greatest(start, col("hour"))
    weighted_sum = F.sum(col("measure").cast("double") * duration)
    return (
        _with_next_point(points, keys)
        .withColumn("hour", explode(hour_starts))
        .groupBy(*keys, timestamp_micros("hour").alias("hour_start"))
        .agg(
            (F.sum(duration) / 1e6).alias("covered_seconds"),
            (weighted_sum / hour_micros).alias("measure_hours"),
            (weighted_sum / F.sum(duration)).alias("weighted_mean"),
        )
    )


def smooth(
    points: DataFrame, half_life: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Add ``smoothed``, an exponentially weighted moving average with the given ``half_life``.

    The recurrence ``s = w * s + (1 - w) * measure`` unrolls into a sum of the terms
    ``(1 - w) * measure``, each decayed by its age. Measuring ages from the start of a time slice
    turns this into a cumulative sum, seeded with one decayed total per earlier slice. This avoids
    processing an entire series in a single task.
    """
    slice_width = half_life * _HALF_LIVES_PER_SLICE

    def decay(start: Column, end: Column) -> Column:
        return F.pow(0.5, micros_between(start, end) / to_micros(half_life))

    def compute_term(prev_time: Column, time: Column, measure: Column) -> Column:
        return (
            (1 - zeroifnull(decay(prev_time, time)))
            * measure
            / decay(col("slice"), time)
        )

    time = col("timestamp_rx")
    slice_window = Window.partitionBy("slice", *SERIES_KEY).orderBy(time)
    prev_time = lag(time).over(slice_window)
    terms = points.withColumn("slice", slot_start(time, slice_width)).withColumn(
        "term",
        when(prev_time.isNull(), 0.0).otherwise(
            compute_term(prev_time, time, col("measure"))
        ),
    )

    # The term for a slice's first point depends on the previous slice, so it is added here.
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("slice")
    lookback_slices = math.ceil(_HALF_LIVES_UNTIL_UNDERFLOW / _HALF_LIVES_PER_SLICE) + 1
    slice_totals = collect_list(
        struct("slice", (col("opening") + col("rest")).alias("total"))
    )
    seed = aggregate(
        "earlier",
        col("opening"),
        lambda acc, x: acc + x["total"] * decay(x["slice"], col("slice")),
    )
    seeds = (
        terms.groupBy(*SERIES_KEY, "slice")
        .agg(
            F.min(time).alias("first_rx"),
            min_by("measure", time).alias("first_measure"),
            F.max(time).alias("last_rx"),
            F.sum("term").alias("rest"),
        )
        .withColumn(
            "opening",
            compute_term(
                lag("last_rx").over(series_window),
                col("first_rx"),
                col("first_measure"),
            ),
        )
        .withColumn(
            "earlier",
            slice_totals.over(series_window.rowsBetween(-lookback_slices, -1)),
        )
        .select(*SERIES_KEY, "slice", seed.alias("seed"))
    )

    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    smoothed = (col("seed") + col("total")) * decay(col("slice"), time)
    return (
        terms.withColumn("total", F.sum("term").over(cumulative_window))
        .join(seeds, [*SERIES_KEY, "slice"], "left")
        .select(*points.columns, smoothed.alias("smoothed"))
    )


def _with_next_point(points: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    return SlicedSequences.by_time(points, keys, "timestamp_rx").with_neighbours(
        lambda window: {
            "next_rx": lead("timestamp_rx").over(window),
            "next_measure": lead("measure").over(window),
        },
        after=1,
    )
