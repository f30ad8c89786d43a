"""Queries on message delivery quality between the devices and the bridge."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.models import clock_drift as clocks
from gaugeline.operators import sketches, transport
from gaugeline.plans import sql_fragments as sql
from gaugeline.sources.inputs import load

_WITH_SENT = f"""
WITH sent AS (
    SELECT message_id, payload.timestamp AS sent_ms, payload.seq AS seq, {sql.NODE_COLUMNS},
        split_part(topic, '/', 3) AS kind, nullif(split_part(topic, '/', 5), '') AS device_name,
        row_number() OVER (ORDER BY payload.timestamp, message_id) AS position
    FROM bridge_messages
    WHERE sent_ms IS NOT NULL AND group_id IS NOT NULL AND edge_node IS NOT NULL
)"""


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency from device timestamp to bridge receipt, per edge node and day."""
    return transport.compute_delivery_latency(load(spark, data_dir, "readings"))


LATENCY_SQL = f"""{sql.WITH_READINGS}, node_days AS (
    SELECT {sql.NODE_COLUMNS}, timestamp_rx::DATE AS receive_date, count(*) AS reading_count,
        list_sort(list(epoch_ms(date_trunc('millisecond', timestamp_rx))
            - epoch_ms(date_trunc('millisecond', timestamp)))) AS latencies
    FROM every_reading
    WHERE timestamp IS NOT NULL AND timestamp_rx IS NOT NULL
        AND group_id IS NOT NULL AND edge_node IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (latencies),
    latencies[ceil(0.5 * reading_count)::BIGINT] AS p50_ms,
    latencies[ceil(0.95 * reading_count)::BIGINT] AS p95_ms,
    latencies[ceil(0.99 * reading_count)::BIGINT] AS p99_ms,
    latencies[-1] AS max_ms,
    len(list_filter(latencies, lambda latency: latency > 60000)) AS late_count,
    len(list_filter(latencies, lambda latency: latency < 0)) AS ahead_count
FROM node_days
"""


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost and duplicate messages per edge node, based on sequence numbers."""
    return transport.detect_sequence_gaps(load(spark, data_dir, "bridge_messages"))


SEQUENCE_GAPS_SQL = f"""{_WITH_SENT}, steps AS (
    SELECT *, CASE WHEN kind <> 'NBIRTH' THEN
        (256 + seq - lag(seq) OVER (PARTITION BY group_id, edge_node ORDER BY position)) % 256
        END AS step
    FROM sent WHERE seq BETWEEN 0 AND 255
)
SELECT group_id, edge_node, count(*) AS message_count,
    count(*) FILTER (kind = 'NBIRTH') AS birth_count, count(*) FILTER (step = 0) AS repeat_count,
    count(*) FILTER (step BETWEEN 2 AND 128) AS gap_count,
    count(*) FILTER (step > 128) AS backward_count,
    sum(if(step BETWEEN 2 AND 128, step - 1, 0))::BIGINT AS lost_count
FROM steps GROUP BY ALL
"""


def online_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's online sessions from device and node birth and death messages."""
    return transport.build_online_sessions(load(spark, data_dir, "bridge_messages"))


ONLINE_SESSIONS_SQL = f"""{_WITH_SENT}, births AS (
    SELECT *, (
        SELECT min(e.position) FROM sent e
        WHERE e.group_id = b.group_id AND e.edge_node = b.edge_node AND e.position > b.position
            AND (e.kind IN ('NBIRTH', 'NDEATH')
                OR e.kind = 'DDEATH' AND e.device_name = b.device_name)) AS end_position
    FROM sent b WHERE kind = 'DBIRTH' AND device_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY group_id, edge_node, device_name, end_position ORDER BY position) = 1
)
SELECT b.message_id AS birth_id, b.group_id, b.edge_node, b.device_name, b.sent_ms AS start_ms,
    e.sent_ms AS end_ms, e.kind AS ended_by, count(d.position) AS data_count
FROM births b
LEFT JOIN sent e ON e.position = b.end_position
LEFT JOIN sent d ON d.kind = 'DDATA' AND d.group_id = b.group_id AND d.edge_node = b.edge_node
    AND d.device_name = b.device_name AND d.position > b.position
    AND d.position < coalesce(b.end_position, 9223372036854775807)
GROUP BY ALL
"""


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptime and availability for each device."""
    return transport.compute_availability(load(spark, data_dir, "bridge_messages"))


AVAILABILITY_SQL = f"""
SELECT group_id, edge_node, device_name, count(*) AS session_count,
    count(*) FILTER (ended_by = 'NBIRTH') AS crash_count, count(end_ms) < count(*) AS is_online,
    sum(until_ms - start_ms) / 3600000 AS online_hours,
    sum(until_ms - start_ms) / nullif(max(until_ms) - min(start_ms), 0) AS availability
FROM (
    SELECT *, coalesce(end_ms, last_ms)::DOUBLE AS until_ms
    FROM ({ONLINE_SESSIONS_SQL})
    JOIN ({_WITH_SENT} SELECT group_id, edge_node, max(sent_ms) AS last_ms FROM sent GROUP BY ALL)
        USING (group_id, edge_node))
GROUP BY ALL
"""


def reporting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' median reporting interval and estimate its missed reports."""
    return transport.compute_reporting_cadence(load(spark, data_dir, "readings"))


CADENCE_SQL = f"""{sql.WITH_READINGS}, placed AS (
    SELECT device_name, unit, epoch_us(timestamp_rx) AS time, {sql.NODE_COLUMNS} FROM finite
    QUALIFY row_number() OVER (
        PARTITION BY device_name, unit, time ORDER BY group_id DESC, edge_node DESC) = 1
), silences AS (
    SELECT *, time - lag(time) OVER (node ORDER BY time) AS silence,
        count(DISTINCT (device_name, unit)) OVER node > 1
            AND group_id || edge_node IS NOT NULL AS can_tell
    FROM placed WINDOW node AS (PARTITION BY group_id, edge_node)
), clocked AS (
    SELECT *, sum(if(can_tell AND silence > 1800000000, silence, 0)) OVER (
        PARTITION BY group_id, edge_node ORDER BY time) AS time_off,
        group_id || '/' || edge_node AS node
    FROM silences
), intervals AS (
    SELECT *, ceil((time - lag(time) OVER series) / 100000) AS tenths,
        ceil((time - lag(time) OVER series
            - if(node = lag(node) OVER series, time_off - lag(time_off) OVER series, 0)) / 100000)
            AS running
    FROM clocked WINDOW series AS (PARTITION BY device_name, unit ORDER BY time)
    QUALIFY tenths IS NOT NULL
), compared AS (
    SELECT *, quantile_disc(tenths, 0.5) OVER (PARTITION BY device_name, unit) AS usual
    FROM intervals
)
SELECT device_name, unit, usual / 10 AS usual_seconds, count(*) AS interval_count,
    sum(greatest(round(running / usual) - 1, 0))::BIGINT AS missed_reports
FROM compared GROUP BY ALL
"""


def clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each edge node's clock offset and drift relative to the bridge."""
    return clocks.clock_drift(load(spark, data_dir, "readings"))


def approx_chatty_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topics that account for at least 2% of a day's packets."""
    return sketches.find_frequent_topics(load(spark, data_dir, "wire_packets"))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active devices of each type per hour, day, month and year."""
    return sketches.estimate_active_devices(load(spark, data_dir, "readings"))
