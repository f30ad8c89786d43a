"""Anomaly detection for sensors and the processes they measure."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    greatest,
    lag,
    least,
    sort_array,
    when,
)

from gaugeline.functions.columns import with_pushdown_barrier, all_not_null
from gaugeline.functions.times import utc_date
from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.operators.partitioning import join_lookup
from gaugeline.operators.series import MAX_GAP, to_sequences
from gaugeline.schemas import SERIES_KEY


def range_side() -> Column:
    """Return ``high`` or ``low`` for an out-of-range measure, else null. Bounds are inclusive."""
    measure = col("measure")
    return when(measure > col("high_bound"), "high").when(
        measure < col("low_bound"), "low"
    )


def compute_range_compliance(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the readings below, within and above the normal range per device and day."""
    side = range_side()
    return (
        join_lookup(filter_finite_readings(readings), ranges, SERIES_KEY)
        .groupBy(
            "device_name",
            utc_date("timestamp_rx").alias("receive_date"),
            "low_bound",
            "high_bound",
        )
        .agg(
            count_if(side == "low").alias("below_count"),
            count_if(side.isNull()).alias("within_count"),
            count_if(side == "high").alias("above_count"),
        )
    )


def detect_excursions(
    points: DataFrame, ranges: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Return the periods a series stayed above or below its normal range, with ``side`` and ``peak``."""
    classified_points = join_lookup(points, ranges, SERIES_KEY).select(
        *SERIES_KEY,
        "timestamp_rx",
        range_side().alias("side"),
        col("measure").alias("highest"),
        col("measure").alias("lowest"),
    )
    runs = to_sequences(classified_points).runs(
        "side", max_gap=max_gap, keep=all_not_null("side"), highest=F.max, lowest=F.min
    )
    peak = when(col("side") == "high", col("highest")).otherwise(col("lowest"))
    return runs.select(
        *SERIES_KEY, "started_at", "ended_at", "side", "point_count", peak.alias("peak")
    )


def detect_stuck_periods(
    points: DataFrame, min_points: int = 5, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Return the periods in which a series repeated exactly the same measure."""
    return (
        to_sequences(points)
        .runs("measure", max_gap=max_gap, keep=col("point_count") >= min_points)
        .select(*SERIES_KEY, "started_at", "ended_at", "point_count", "measure")
    )


def detect_spikes(
    points: DataFrame, baseline_points: int = 15, tolerance: float = 8.0
) -> DataFrame:
    """Return points more than ``tolerance`` MADs from the median of the preceding points.

    MAD is the median absolute deviation. Nothing is flagged when it is zero or the baseline window
    is incomplete.
    """
    if baseline_points < 3 or baseline_points % 2 == 0:
        raise ValueError("the baseline needs an odd number of points, at least three")

    def build_baseline(window: WindowSpec) -> dict[str, Column]:
        lagged_measures = (
            lag("measure", offset + 1).over(window) for offset in range(baseline_points)
        )
        return {"baseline": array(*lagged_measures)}

    # Use wider slices than usual so that most baselines fit in a single slice.
    sequences = to_sequences(points, timedelta(hours=6))
    # Nulls sort first, so the lowest value is null if and only if the baseline is incomplete.
    rank_columns = {
        f"rank_{rank}": get("baseline", rank).cast("double")
        for rank in range(baseline_points)
    }
    sorted_values = list(map(col, rank_columns))
    median_index = baseline_points // 2
    median = sorted_values[median_index]
    mad = col("baseline_spread")
    # The values nearest to the median are adjacent once sorted, so no second sort is needed.
    max_deviations = (
        greatest(median - low, high - median)
        for low, high in zip(sorted_values, sorted_values[median_index:])
    )
    return (
        sequences.with_neighbours(build_baseline, before=baseline_points)
        .withColumn("baseline", with_pushdown_barrier(sort_array("baseline")))
        .withColumns(rank_columns)
        .withColumn(
            "baseline_spread",
            with_pushdown_barrier(
                when(all_not_null(sorted_values[0]), least(*max_deviations))
            ),
        )
        .filter((mad > 0) & (F.abs(col("measure") - median) > tolerance * mad))
        .select(*points.columns, median.alias("baseline_median"), mad)
    )
