"""Queries that resample, downsample, summarize or forecast each series."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.models import cycles, forecasting
from gaugeline.operators import recurrences, series, sketches
from gaugeline.operators.registry import get_normal_ranges
from gaugeline.plans import sql_fragments as sql
from gaugeline.sources.inputs import load


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's readings, deduplicated to one point per series and timestamp."""
    return series.to_series_points(load(spark, data_dir, "readings"))


def load_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the normal operating ranges from a dataset's registry."""
    return get_normal_ranges(load(spark, data_dir, "devices"))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily, previous-day and trailing seven-day means."""
    return series.daily_trend(load(spark, data_dir, "readings"))


DAILY_TREND_SQL = f"""{sql.WITH_READINGS}, weeks AS (
    SELECT d.*, measure, receive_date - timestamp_rx::DATE AS age
    FROM (SELECT DISTINCT device_name, unit, timestamp_rx::DATE AS receive_date FROM finite) d
    JOIN finite USING (device_name, unit)
    WHERE age BETWEEN 0 AND 6
)
SELECT device_name, unit, receive_date, count(*) FILTER (age = 0) AS reading_count,
    avg(measure) FILTER (age = 0) AS mean_measure, avg(measure) FILTER (age = 1) AS previous_mean,
    count(*) AS week_count, avg(measure) AS week_mean
FROM weeks GROUP BY ALL
"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to each hour's first, last, minimum and maximum points to preserve chart peaks."""
    return series.downsample_for_chart(load_points(spark, data_dir))


CHART_POINTS_SQL = f"""{sql.WITH_READINGS}
SELECT *, row_number() OVER (in_hour ORDER BY timestamp_rx) = 1 AS is_first,
    row_number() OVER (in_hour ORDER BY timestamp_rx DESC) = 1 AS is_last,
    row_number() OVER (in_hour ORDER BY measure, timestamp_rx) = 1 AS is_lowest,
    row_number() OVER (in_hour ORDER BY measure DESC, timestamp_rx) = 1 AS is_highest
FROM points
WINDOW in_hour AS (PARTITION BY device_name, unit, date_trunc('hour', timestamp_rx))
QUALIFY is_first OR is_last OR is_lowest OR is_highest
"""


def resample_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to a five-minute grid with forward fill and interpolation, skipping long gaps."""
    return series.resample(load_points(spark, data_dir))


RESAMPLED_SQL = f"""{sql.WITH_READINGS}, grid AS (
    SELECT DISTINCT device_name, unit,
        time_bucket(INTERVAL 5 MINUTES, timestamp_rx) + to_minutes(5 * step) AS grid_time
    FROM points, range(7) steps(step)
)
SELECT g.*, a.measure AS held_measure, a.measure::DOUBLE + if(a.timestamp_rx = grid_time, 0,
    (b.measure::DOUBLE - a.measure::DOUBLE) * (epoch_us(grid_time) - epoch_us(a.timestamp_rx))
        / (epoch_us(b.timestamp_rx) - epoch_us(a.timestamp_rx))) AS linear_measure
FROM grid g
ASOF JOIN points a
    ON g.device_name = a.device_name AND g.unit = a.unit AND a.timestamp_rx <= grid_time
ASOF JOIN points b
    ON g.device_name = b.device_name AND g.unit = b.unit AND b.timestamp_rx >= grid_time
WHERE b.timestamp_rx <= a.timestamp_rx + INTERVAL 30 MINUTES
"""


def time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted means, coverage and integrals (e.g. volume from flow)."""
    return series.compute_time_weighted_means(load_points(spark, data_dir))


TIME_WEIGHTED_MEANS_SQL = f"""{sql.WITH_READINGS}, holds AS (
    SELECT *, least(lead(timestamp_rx) OVER series, timestamp_rx + INTERVAL 30 MINUTES) AS held_to
    FROM points {sql.SERIES_WINDOW}
), shares AS (
    SELECT *, date_trunc('hour', timestamp_rx) + to_hours(later) AS hour_start,
        (epoch_us(least(held_to, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(timestamp_rx, hour_start))) / 1e6 AS held
    FROM holds, range(2) hours(later)
)
SELECT device_name, unit, hour_start, sum(held) AS covered_seconds,
    sum(measure * held) / 3600 AS measure_hours, sum(measure * held) / sum(held) AS weighted_mean
FROM shares WHERE held > 0 GROUP BY ALL
"""


def smooth_exponential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an exponential moving average with a ten-minute half-life to each point."""
    return series.smooth(load_points(spark, data_dir))


def deadband_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep points that differ from the last kept point by an eighth of the range or by an hour."""
    return recurrences.apply_deadband_filter(
        load_points(spark, data_dir), load_ranges(spark, data_dir)
    )


def compress_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each series to a piecewise linear approximation accurate to one deviation."""
    return recurrences.compress_trend(load_points(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' monthly median and tail quantiles, which rollups do not capture."""
    return sketches.estimate_monthly_quantiles(load(spark, data_dir, "readings"))


def sample_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50 random readings per device so that high-volume devices do not dominate."""
    return sketches.sample_per_device(load(spark, data_dir, "readings"))


def forecast_hourly_mean(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Forecast hourly means from ``split_at`` on, using a model trained on earlier data."""
    return forecasting.backtest(load(spark, data_dir, "readings"), split_at)


def dominant_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' dominant cycle (e.g. daily) and the share of variation it explains."""
    return cycles.find_dominant_cycles(load(spark, data_dir, "readings"))
