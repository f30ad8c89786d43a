"""Queries that replay recorded traffic through a streaming monitor and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.monitor import MonitorSettings, run_monitor
from gaugeline.plans import sql_fragments as sql
from gaugeline.sources.folders import create_scratch_folder
from gaugeline.sources.inputs import dataset_source


def stream_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update all six rollup grains directly from the envelope stream."""
    return _run_monitor_to_completion(spark, data_dir, "rollups", "envelopes")


LIVE_ROLLUPS_SQL = sql.WITH_DECODED + sql.build_rollup_sql(
    "complete", more=", count(*) AS reading_count"
)


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' max, mean and min over 15-minute windows sliding every five minutes."""
    return _run_monitor_to_completion(spark, data_dir, "sliding_stats")


SLIDING_STATS_SQL = f"""{sql.WITH_READINGS}
SELECT device_name, unit,
    time_bucket(INTERVAL 5 MINUTES, timestamp_rx) - to_minutes(5 * back) AS window_start,
    window_start + INTERVAL 15 MINUTES AS window_end, count(*) AS reading_count,
    max(measure) AS maximum_measure, avg(measure) AS mean_measure, min(measure) AS minimum_measure
FROM finite, range(3) steps(back) GROUP BY ALL
"""


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute means by device time, split into on-time, late and future readings."""
    return _run_monitor_to_completion(spark, data_dir, "timely_windows")


ON_TIME_WINDOWS_SQL = f"""{sql.WITH_READINGS}
SELECT device_name, unit, time_bucket(INTERVAL 5 MINUTES, timestamp) AS window_start,
    CASE WHEN timestamp_rx > timestamp + INTERVAL 10 MINUTES THEN 'late'
        WHEN timestamp_rx < timestamp - INTERVAL 10 MINUTES THEN 'ahead'
        ELSE 'on_time' END AS status,
    count(*) AS reading_count, avg(measure) AS mean_measure
FROM finite GROUP BY ALL
"""


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device."""
    return _run_monitor_to_completion(spark, data_dir, "latest_readings")


LATEST_READINGS_SQL = f"""{sql.WITH_READINGS}
SELECT *, count(*) OVER device AS reading_count, min(timestamp_rx) OVER device AS first_rx
FROM complete
WINDOW device AS (PARTITION BY device_name)
QUALIFY row_number() OVER (device ORDER BY timestamp_rx DESC, timestamp DESC, measure DESC,
    topic DESC, device_type DESC, description DESC, unit DESC) = 1
"""


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, dropping redeliveries received within an hour of the previous copy."""
    return _run_monitor_to_completion(
        spark, data_dir, "redeliveries", "bridge_messages"
    )


DEDUPLICATED_MESSAGES_SQL = """
SELECT * FROM (
    SELECT message_id, topic, payload.timestamp AS payload_ms, payload.seq AS seq,
        payload.timestamp_rx AS timestamp_rx
    FROM bridge_messages)
QUALIFY topic IS NULL OR payload_ms IS NULL OR coalesce(
    timestamp_rx::HUGEINT - lag(timestamp_rx) OVER (
        PARTITION BY topic, payload_ms, seq ORDER BY timestamp_rx, message_id) > 3600000, true)
"""


def stream_node_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each edge node's readings into sessions, split at gaps longer than 20 minutes."""
    return _run_monitor_to_completion(spark, data_dir, "node_sessions")


NODE_SESSIONS_SQL = f"""{sql.WITH_READINGS}, placed AS (
    SELECT *, {sql.NODE_COLUMNS} FROM every_reading
    WHERE timestamp_rx IS NOT NULL AND group_id IS NOT NULL AND edge_node IS NOT NULL
), starts AS (
    SELECT group_id, edge_node, timestamp_rx AS started_at FROM placed
    QUALIFY coalesce(timestamp_rx > INTERVAL 20 MINUTES
        + lag(timestamp_rx) OVER (PARTITION BY group_id, edge_node ORDER BY timestamp_rx), true)
)
SELECT s.*, max(timestamp_rx) AS ended_at, count(*) AS reading_count,
    count(DISTINCT device_name) AS device_count
FROM placed p
ASOF JOIN starts s
    ON p.group_id = s.group_id AND p.edge_node = s.edge_node AND p.timestamp_rx >= s.started_at
GROUP BY ALL
"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect device inactivity longer than 30 minutes and record when reporting resumed."""
    return _run_monitor_to_completion(spark, data_dir, "silence_alerts")


SILENCE_ALERTS_SQL = f"""{sql.WITH_READINGS}, signs AS (
    SELECT DISTINCT device_name, timestamp_rx AS last_seen FROM every_reading
    WHERE device_name IS NOT NULL AND timestamp_rx IS NOT NULL
)
SELECT *, last_seen + INTERVAL 30 MINUTES AS alert_at,
    lead(last_seen) OVER (PARTITION BY device_name ORDER BY last_seen) AS resumed_at
FROM signs QUALIFY coalesce(resumed_at, max(last_seen) OVER ()) > alert_at
"""


def stream_range_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alarms after three consecutive out-of-range points; clear after three in range."""
    return _run_monitor_to_completion(spark, data_dir, "range_alarms")


RANGE_ALARMS_SQL = f"""{sql.WITH_READINGS}, streaks AS (
    SELECT *, sum(if(measure BETWEEN low_bound AND high_bound, -1, 1))
        OVER (series ROWS 2 PRECEDING) AS streak
    FROM points JOIN ranges USING (device_name, unit) {sql.SERIES_WINDOW}
    QUALIFY abs(streak) = 3
), turns AS (
    SELECT * FROM streaks {sql.SERIES_WINDOW}
    QUALIFY streak IS DISTINCT FROM lag(streak) OVER series
)
SELECT device_name, unit, timestamp_rx AS raised_at, measure,
    lead(timestamp_rx) OVER series AS cleared_at
FROM turns {sql.SERIES_WINDOW} QUALIFY streak = 3
"""


def stream_pressure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's pressure lift by joining outlet and inlet readings within a minute."""
    return _run_monitor_to_completion(spark, data_dir, "pressure_lift")


PRESSURE_LIFT_SQL = f"""{sql.WITH_READINGS}
SELECT o.group_id, o.edge_node, o.timestamp_rx AS outlet_rx, i.timestamp_rx AS inlet_rx,
    o.measure AS outlet_measure, i.measure AS inlet_measure,
    o.measure::DOUBLE - i.measure::DOUBLE AS lift
FROM on_machines o
LEFT JOIN on_machines i ON i.unit = 'kPa' AND i.description = 'Suction header'
    AND i.group_id = o.group_id AND i.edge_node = o.edge_node
    AND i.timestamp_rx BETWEEN o.timestamp_rx - INTERVAL 60 SECONDS
        AND o.timestamp_rx + INTERVAL 60 SECONDS
WHERE o.unit = 'kPa' AND o.description = 'Discharge header'
"""


def _run_monitor_to_completion(
    spark: SparkSession, data_dir: str, monitor: str, table: str = "readings"
) -> DataFrame:
    folder = create_scratch_folder(spark, monitor)
    settings = MonitorSettings(
        monitor=monitor,
        source=dataset_source(data_dir, table),
        devices=dataset_source(data_dir, "devices"),
        folder=folder,
        checkpoint=f"{folder}/checkpoint",
        drain=True,
    )
    return run_monitor(spark, settings)
