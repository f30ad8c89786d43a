"""Queries that compute maximum, mean and minimum per calendar bucket."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.rollup import (
    RefreshSettings,
    RollupSettings,
    run_refresh,
    run_rollup,
)
from gaugeline.operators import rollups
from gaugeline.operators.partitioning import spread
from gaugeline.plans import sql_fragments as sql
from gaugeline.sources.folders import create_scratch_folder
from gaugeline.sources.inputs import dataset_source, load


def rollup_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings at six grains, from second to year, and return the rollup table."""
    return run_rollup(spark, build_rollup_settings(spark, data_dir))


ALL_GRAINS_SQL = sql.WITH_READINGS + sql.build_rollup_sql("complete")


def rollup_week_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollup job at the week and quarter grains."""
    grain_flags = {"week": True, "quarter": True, "day": False}
    return run_rollup(spark, build_rollup_settings(spark, data_dir, grains=grain_flags))


WEEKS_AND_QUARTERS_SQL = sql.WITH_READINGS + sql.build_rollup_sql(
    "complete", "['week', 'quarter']"
)


def rollup_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2024, 3, 1, 0, 30, 30, tzinfo=UTC),
) -> DataFrame:
    """Refresh rollups in two loads: readings received before ``split_at``, then the rest."""
    tables = {
        "readings": dataset_source(data_dir, "readings"),
        "rollups": create_scratch_folder(spark, "rollups"),
    }
    run_refresh(spark, RefreshSettings(**tables, load=1, until=split_at))
    return run_refresh(spark, RefreshSettings(**tables, load=2, since=split_at))


REFRESHED_ROLLUPS_SQL = sql.WITH_READINGS + sql.build_rollup_sql(
    "complete",
    more=""", count(*) AS reading_count,
    max(r.timestamp_rx) >= TIMESTAMP '2024-03-01 00:30:30' AS refreshed""",
)


def rollup_local_time(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/Berlin"
) -> DataFrame:
    """Roll up readings by day, month and year in a site's local time zone."""
    return rollups.roll_up_in_zone(
        load(spark, data_dir, "readings"), ("day", "month", "year"), time_zone
    )


LOCAL_TIME_ROLLUPS_SQL = f"""{sql.WITH_READINGS}, on_wall_clock AS (
    SELECT * REPLACE (timestamp_rx AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Berlin' AS timestamp_rx)
    FROM complete
), buckets AS ({sql.build_rollup_sql("on_wall_clock", "['day', 'month', 'year']")})
SELECT * REPLACE (b.timestamp_rx AT TIME ZONE 'Europe/Berlin' AT TIME ZONE 'UTC' AS timestamp_rx),
    b.timestamp_rx::DATE AS local_date,
    ((epoch((b.timestamp_rx + ('1 ' || batch)::INTERVAL) AT TIME ZONE 'Europe/Berlin')
        - epoch(b.timestamp_rx AT TIME ZONE 'Europe/Berlin')) / 3600)::INT AS bucket_hours
FROM buckets b
"""


def rollup_by_device_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly rollups by device event time rather than receive time."""
    return rollups.roll_up_by_device_time(load(spark, data_dir, "readings"))


DEVICE_TIME_ROLLUPS_SQL = f"""{sql.WITH_READINGS}, timed AS (
    SELECT *, abs(epoch_us(timestamp) - epoch_us(timestamp_rx)) > 7 * 86400e6 AS wrong_clock,
        date_trunc('hour', if(wrong_clock, timestamp_rx, timestamp)) AS hour_start
    FROM complete
)
SELECT hour_start, device_name, device_type, description, unit, {sql.STATISTICS},
    count(*) AS reading_count,
    count(*) FILTER (hour_start <> date_trunc('hour', timestamp_rx)) AS moved_count,
    count(*) FILTER (wrong_clock) AS wrong_clock_count
FROM timed GROUP BY ALL
"""


def rollup_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per sensor type at the device, node, group and fleet levels."""
    return rollups.roll_up_hierarchy(load(spark, data_dir, "readings"))


HIERARCHY_ROLLUPS_SQL = f"""{sql.WITH_READINGS}, placed AS (
    SELECT *, {sql.NODE_COLUMNS} FROM complete WHERE group_id IS NOT NULL AND edge_node IS NOT NULL
)
SELECT tier, timestamp_rx::DATE AS receive_date, if(depth >= 1, p.group_id, NULL) AS group_id,
    if(depth >= 2, p.edge_node, NULL) AS edge_node,
    if(depth >= 3, p.device_name, NULL) AS device_name,
    device_type, unit, count(*) AS reading_count, {sql.STATISTICS}
FROM placed p, (VALUES ('fleet', 0), ('group', 1), ('node', 2), ('device', 3)) tiers(tier, depth)
GROUP BY ALL
"""


def rollup_bare_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily rollups of bare measures, enriched with registry attributes."""
    measures = load(spark, data_dir, "bare_measures")
    devices = load(spark, data_dir, "devices")
    return rollups.roll_up_bare_measures(measures, devices, ("hour", "day"))


BARE_MEASURE_ROLLUPS_SQL = f"""
SELECT date_trunc(batch, timestamp AT TIME ZONE 'UTC') AS bucket_start, device_name, device_type,
    description, {sql.STATISTICS}, unit, batch, count(*) AS reading_count
FROM bare_measures JOIN devices USING (device_name), unnest(['hour', 'day']) grains(batch)
WHERE timestamp IS NOT NULL AND NOT isnan(measure)
    AND device_type IS NOT NULL AND description IS NOT NULL AND unit IS NOT NULL
GROUP BY ALL
"""


def rollup_common_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each measure to the common unit for its quantity and compute daily rollups."""
    return rollups.roll_up_in_common_units(load(spark, data_dir, "readings"))


COMMON_UNIT_ROLLUPS_SQL = f"""{sql.WITH_READINGS}, converted AS (
    SELECT *, CASE unit WHEN '°F' THEN '°C' WHEN '℃' THEN '°C' WHEN 'bar' THEN 'kPa'
            WHEN 'mA' THEN 'A' END AS common,
        CASE unit WHEN '°F' THEN (measure::DOUBLE - 32) / 1.8 WHEN 'bar' THEN measure::DOUBLE * 100
            WHEN 'mA' THEN measure::DOUBLE / 1000 ELSE measure::DOUBLE END AS amount
    FROM finite
)
SELECT timestamp_rx::DATE AS receive_date, device_name, coalesce(common, c.unit) AS unit,
    count(*) AS reading_count, count(common) AS converted_count, max(amount) AS maximum_measure,
    avg(amount) AS mean_measure, min(amount) AS minimum_measure
FROM converted c GROUP BY ALL
"""


def rollup_any_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the six-grain rollup to the events table: ``value`` per user and event type."""
    events = spread(load(spark, data_dir, "events"))
    return rollups.roll_up_series(
        events,
        time="ts",
        keys=["user_id", "event_type"],
        measure="value",
        decimals=None,
    )


EVENT_ROLLUPS_SQL = f"""
SELECT date_trunc(batch, ts) AS bucket_start, user_id, event_type, batch,
    max(value) AS maximum_measure, avg(value) AS mean_measure, min(value) AS minimum_measure
FROM events, unnest({sql.SIX_GRAINS}) grains(batch)
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
"""


def build_rollup_settings(
    spark: SparkSession, data_dir: str, **kwargs: object
) -> RollupSettings:
    """Build settings for rolling up a dataset's readings into a scratch folder."""
    scratch_dir = create_scratch_folder(spark, "rollup")
    return RollupSettings(
        readings=dataset_source(data_dir, "readings"),
        rollups=f"{scratch_dir}/rollups",
        conflicts=f"{scratch_dir}/conflicts",
        **kwargs,
    )
