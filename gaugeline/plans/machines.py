"""Machine-level queries that combine readings from multiple sensors."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.models import anomalies, regimes, virtual_sensor
from gaugeline.operators import machines
from gaugeline.plans import sql_fragments as sql
from gaugeline.sources.inputs import load

_WITH_CORRELATIONS = f"""{sql.WITH_READINGS}, quarters AS (
    SELECT group_id, edge_node, device_name, unit,
        time_bucket(INTERVAL 15 MINUTES, timestamp_rx) AS slot, avg(measure) AS level
    FROM on_machines GROUP BY ALL
), correlations AS (
    SELECT group_id, edge_node, a.device_name AS device_a, a.unit AS unit_a,
        b.device_name AS device_b, b.unit AS unit_b, count(*) AS shared_count,
        CASE WHEN min(a.level) < max(a.level) AND min(b.level) < max(b.level)
            THEN corr(a.level, b.level) END AS correlation
    FROM quarters a JOIN quarters b USING (group_id, edge_node, slot)
    WHERE a.device_name < b.device_name GROUP BY ALL HAVING shared_count >= 12
)"""


def node_hourly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the main sensors into columns, with one row per machine and hour."""
    return machines.build_hourly_overview(load(spark, data_dir, "readings"))


HOURLY_OVERVIEW_SQL = f"""{sql.WITH_READINGS}
SELECT group_id, edge_node, date_trunc('hour', timestamp_rx) AS hour_start,
    count(DISTINCT device_name) AS device_count,
    avg(measure) FILTER (description = 'Drive motor' AND unit = 'A') AS motor_current,
    avg(measure) FILTER (description = 'Drive motor' AND unit = 'V') AS motor_voltage,
    avg(measure) FILTER (description = 'Suction header' AND unit = 'kPa') AS suction_pressure,
    avg(measure) FILTER (description = 'Discharge header' AND unit = 'kPa') AS discharge_pressure,
    avg(measure) FILTER (description = 'Glycol return' AND unit = '°C') AS glycol_temperature,
    avg(measure) FILTER (description = 'Cooling loop' AND unit = 'm³ per hour') AS cooling_flow
FROM on_machines GROUP BY ALL
"""


def apparent_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute apparent power by as-of joining each current reading to its machine's voltage."""
    return machines.compute_apparent_power(load(spark, data_dir, "readings"))


APPARENT_POWER_SQL = f"""{sql.WITH_READINGS}, currents AS (
    SELECT *, row_number() OVER () AS current_id FROM on_machines WHERE unit = 'A'
)
SELECT c.group_id, c.edge_node, c.device_name, c.timestamp_rx, c.measure AS amperes,
    v.timestamp_rx AS voltage_rx, v.measure AS volts,
    c.measure::DOUBLE * v.measure::DOUBLE AS volt_amperes
FROM currents c
LEFT JOIN on_machines v ON v.unit = 'V' AND v.group_id = c.group_id AND v.edge_node = c.edge_node
    AND v.description = c.description
    AND v.timestamp_rx BETWEEN c.timestamp_rx - INTERVAL 10 MINUTES AND c.timestamp_rx
QUALIFY row_number() OVER (
    PARTITION BY current_id ORDER BY v.timestamp_rx DESC, v.timestamp DESC, v.measure DESC) = 1
"""


def machine_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute apparent energy consumption and peak hourly demand per machine and day."""
    return machines.compute_daily_energy(apparent_power(spark, data_dir))


DAILY_ENERGY_SQL = f"""
WITH holds AS (
    SELECT group_id, edge_node, timestamp_rx, max(volt_amperes) / 1000 AS kva, least(
        timestamp_rx + INTERVAL 30 MINUTES,
        lead(timestamp_rx) OVER (
            PARTITION BY group_id, edge_node, device_name ORDER BY timestamp_rx)) AS held_to
    FROM ({APPARENT_POWER_SQL}) WHERE volt_amperes IS NOT NULL
    GROUP BY group_id, edge_node, device_name, timestamp_rx
), hours AS (
    SELECT group_id, edge_node, date_trunc('hour', timestamp_rx) + to_hours(later) AS hour_start,
        sum(kva * epoch(
            least(held_to, hour_start + INTERVAL 1 HOUR) - greatest(timestamp_rx, hour_start)
        )) / 3600 AS energy
    FROM holds, range(2) steps(later) WHERE hour_start < held_to GROUP BY ALL
)
SELECT group_id, edge_node, hour_start::DATE AS date, count(*) AS active_hours,
    sum(energy) AS kva_hours, max(energy) AS peak_hour_kva
FROM hours GROUP BY ALL
"""


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each machine's sensors from 15-minute means."""
    means = machines.compute_quarter_hour_means(load(spark, data_dir, "readings"))
    return machines.compute_sensor_correlations(means)


SENSOR_CORRELATIONS_SQL = f"{_WITH_CORRELATIONS} SELECT * FROM correlations"


def correlated_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each machine's sensor correlation graph."""
    means = machines.compute_quarter_hour_means(load(spark, data_dir, "readings"))
    return machines.find_correlated_groups(means)


CORRELATED_GROUPS_SQL = f"""{_WITH_CORRELATIONS}, links AS (
    SELECT group_id, edge_node, unnest([device_a, device_b]) AS reached,
        unnest([device_b, device_a]) AS neighbour
    FROM correlations WHERE abs(correlation) >= 0.8
), reachable AS (
    SELECT group_id, edge_node, device_name, device_name AS reached FROM quarters
    UNION
    SELECT group_id, edge_node, device_name, neighbour
    FROM reachable JOIN links USING (group_id, edge_node, reached)
)
SELECT group_id, edge_node, device_name, min(reached) AS leader, count(*) AS member_count
FROM reachable GROUP BY ALL
"""


def virtual_current_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each machine's motor current from voltage and flow, alongside the measured value."""
    return virtual_sensor.predict_current(load(spark, data_dir, "readings"))


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly multivariate anomaly score across each machine's sensors."""
    return anomalies.anomaly_scores(load(spark, data_dir, "readings"))


def segment_operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each machine's history into light-load, full-load and changeover periods."""
    return regimes.detect_operating_regimes(load(spark, data_dir, "readings"))
