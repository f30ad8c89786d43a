"""Queries that detect out-of-range values, stuck sensors, level shifts and other anomalies."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.models import (
    behaviour,
    device_types,
    fault_causes,
    fault_scoring,
    operating_ranges,
)
from gaugeline.operators import faults, recurrences, sensor_health
from gaugeline.plans import sql_fragments as sql
from gaugeline.plans.series import load_points, load_ranges
from gaugeline.sources.inputs import load


def _build_runs_sql(relation: str, value_col: str) -> str:
    """Build SQL adding a ``run`` ID that increments on a value change or a gap over 30 minutes."""
    return f"""
    SELECT *, sum(starts) OVER series AS run FROM (
        SELECT *, if({value_col} = lag({value_col}) OVER series
            AND timestamp_rx <= lag(timestamp_rx) OVER series + INTERVAL 30 MINUTES, 0, 1) AS starts
        FROM {relation} {sql.SERIES_WINDOW}
    ) {sql.SERIES_WINDOW}"""


def range_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings below, within and above the registered range per device and day."""
    readings = load(spark, data_dir, "readings")
    return sensor_health.compute_range_compliance(
        readings, load_ranges(spark, data_dir)
    )


RANGE_COMPLIANCE_SQL = f"""{sql.WITH_READINGS}
SELECT device_name, timestamp_rx::DATE AS receive_date, low_bound, high_bound,
    count(*) FILTER (measure < low_bound) AS below_count,
    count(*) FILTER (measure BETWEEN low_bound AND high_bound) AS within_count,
    count(*) FILTER (measure > high_bound) AS above_count
FROM finite JOIN ranges USING (device_name, unit) GROUP BY ALL
"""


def excursion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a device stayed above or below its range, with their peak values."""
    return sensor_health.detect_excursions(
        load_points(spark, data_dir), load_ranges(spark, data_dir)
    )


EXCURSIONS_SQL = f"""{sql.WITH_READINGS}, sided AS (
    SELECT *, CASE WHEN measure > high_bound THEN 'high' WHEN measure < low_bound THEN 'low' END
        AS side
    FROM points JOIN ranges USING (device_name, unit)
)
SELECT device_name, unit, min(timestamp_rx) AS started_at, max(timestamp_rx) AS ended_at, side,
    count(*) AS point_count, if(side = 'high', max(measure), min(measure)) AS peak
FROM ({_build_runs_sql("sided", "side")})
WHERE side IS NOT NULL GROUP BY device_name, unit, run, side
"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor reported five or more consecutive identical values."""
    return sensor_health.detect_stuck_periods(load_points(spark, data_dir))


STUCK_PERIODS_SQL = f"""{sql.WITH_READINGS}
SELECT device_name, unit, min(timestamp_rx) AS started_at, max(timestamp_rx) AS ended_at,
    count(*) AS point_count, measure
FROM ({_build_runs_sql("points", "measure")})
GROUP BY device_name, unit, run, measure HAVING point_count >= 5
"""


def spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers relative to the rolling median of each series."""
    return sensor_health.detect_spikes(load_points(spark, data_dir))


SPIKES_SQL = f"""{sql.WITH_READINGS}, baselines AS (
    SELECT *, list(measure::DOUBLE) OVER (series ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
        AS baseline
    FROM points {sql.SERIES_WINDOW}
), medians AS (
    SELECT *, list_median(baseline) AS baseline_median FROM baselines WHERE len(baseline) = 15
)
SELECT * EXCLUDE (baseline),
    list_median(list_transform(baseline, lambda past: abs(past - baseline_median)))
        AS baseline_spread
FROM medians WHERE baseline_spread > 0 AND abs(measure - baseline_median) > 8 * baseline_spread
"""


def shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the points where a sensor's cumulative deviations signal a sustained level shift."""
    return recurrences.detect_level_shifts(load_points(spark, data_dir))


def clipped_operating_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' normal range by sigma clipping until no outliers remain."""
    return operating_ranges.sigma_clipped_ranges(load(spark, data_dir, "readings"))


def fault_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a device's readings during each reported fault and in the two hours before it."""
    reports = load(spark, data_dir, "fault_reports")
    readings = load(spark, data_dir, "readings")
    return faults.compute_fault_window_stats(reports, readings)


FAULT_WINDOWS_SQL = f"""{sql.WITH_READINGS}, paired AS (
    SELECT report_id, device_name, measure, timestamp_rx AT TIME ZONE 'UTC' AS received,
        received >= started_at - INTERVAL 2 HOURS AND received < started_at AS is_before,
        received >= started_at AND coalesce(received < ended_at, true) AS is_during
    FROM fault_reports LEFT JOIN finite USING (device_name)
    WHERE device_name IS NOT NULL AND started_at IS NOT NULL
        AND coalesce(ended_at > started_at, true)
)
SELECT report_id, device_name,
    count(*) FILTER (is_before) AS before_count, avg(measure) FILTER (is_before) AS before_mean,
    count(*) FILTER (is_during) AS during_count, avg(measure) FILTER (is_during) AS during_mean,
    min(measure) FILTER (is_during) AS during_minimum,
    max(measure) FILTER (is_during) AS during_maximum
FROM paired GROUP BY ALL
"""


def sensor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's mean time to repair and between faults, merging overlapping reports."""
    return faults.compute_reliability(load(spark, data_dir, "fault_reports"))


RELIABILITY_SQL = """
WITH closed AS (
    SELECT device_name, epoch_us(started_at) AS started, epoch_us(ended_at) AS ended,
        max(ended) OVER (PARTITION BY device_name ORDER BY started, report_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached,
        CASE WHEN started - reached > 60e6 THEN started - reached END AS pause
    FROM fault_reports WHERE device_name IS NOT NULL AND ended_at > started_at
)
SELECT device_name, 1 + count(pause) AS fault_count, make_timestamp(max(ended)) AS last_repaired_at,
    (max(ended) - min(started) - coalesce(sum(pause), 0)) / fault_count / 3600e6 AS hours_to_repair,
    avg(pause) / 3600e6 AS hours_between_faults
FROM closed GROUP BY device_name
"""


def rank_fault_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the machine's other sensors by how well they predicted each reported fault."""
    input_dfs = (
        load(spark, data_dir, name) for name in ("fault_reports", "readings", "devices")
    )
    return fault_causes.rank_fault_causes(*input_dfs)


def detect_faulty_hours(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict fault probability per sensor-hour from ``split_at`` on, training on earlier data."""
    hourly_features = fault_scoring.build_hourly_features(
        _load_positions(spark, data_dir)
    )
    labelled_df = fault_scoring.with_fault_label(
        hourly_features, load(spark, data_dir, "fault_reports")
    )
    return fault_scoring.score_hours(labelled_df, split_at)


def cluster_device_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster device-days by level and spread as steady, biased high, biased low or erratic."""
    return behaviour.cluster_days(
        behaviour.aggregate_device_days(_load_positions(spark, data_dir))
    )


def classify_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type from the readings of each device that has no type in the registry."""
    profiles = device_types.build_device_profiles(load(spark, data_dir, "readings"))
    return device_types.predict_device_types(profiles, load(spark, data_dir, "devices"))


def _load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.with_range_position(
        load(spark, data_dir, "readings"), load_ranges(spark, data_dir)
    )
