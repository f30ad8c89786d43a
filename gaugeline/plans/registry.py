"""Queries on the device registry and on the attributes that devices report."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.upkeep import (
    RegistrySettings,
    TableSettings,
    run_discovery,
    run_registry_merge,
)
from gaugeline.operators import registry
from gaugeline.plans import sql_fragments as sql
from gaugeline.sources.folders import create_scratch_folder
from gaugeline.sources.inputs import dataset_source, load

_WITH_UPDATES = """
WITH edits AS (
    SELECT * FROM device_updates
    WHERE device_name IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('set', 'remove')
)"""


def attach_device_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bare measure with its device's registered type, description and unit."""
    measures = load(spark, data_dir, "bare_measures")
    devices = load(spark, data_dir, "devices")
    return registry.join_registry(measures, devices)


ENRICHED_MEASURES_SQL = """
SELECT sample_id, m.device_name, timestamp AT TIME ZONE 'UTC' AS timestamp, measure, device_type,
    description, unit, d.device_name IS NOT NULL AS registered
FROM bare_measures m LEFT JOIN devices d ON m.device_name = d.device_name
"""


def attach_attributes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bare measure with the registry attributes as of its timestamp."""
    input_dfs = (
        load(spark, data_dir, name)
        for name in ("bare_measures", "devices", "device_updates")
    )
    return registry.join_registry_as_of(*input_dfs).drop("device_name", "timestamp")


ATTRIBUTES_AS_OF_SQL = f"""{_WITH_UPDATES}, in_force AS (
    SELECT m.*, e AS edit, d AS entry, e.update_id, CASE
        WHEN change_kind = 'set' THEN 'update' WHEN change_kind = 'remove' THEN 'removed'
        WHEN d.device_name IS NOT NULL THEN 'registry' ELSE 'unknown' END AS source
    FROM bare_measures m
    LEFT JOIN devices d ON m.device_name = d.device_name
    LEFT JOIN edits e ON m.device_name = e.device_name AND e.changed_at <= m.timestamp
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT sample_id, measure,
    CASE source WHEN 'update' THEN edit.device_type WHEN 'registry' THEN entry.device_type END
        AS device_type,
    CASE source WHEN 'update' THEN edit.description WHEN 'registry' THEN entry.description END
        AS description,
    CASE source WHEN 'update' THEN edit.unit WHEN 'registry' THEN entry.unit END AS unit,
    source, update_id
FROM in_force
"""


def registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the registry, handling late, duplicate and tied updates."""
    scratch_dir = create_scratch_folder(spark, "registry")
    settings = RegistrySettings(
        source=dataset_source(data_dir, "device_updates"),
        devices=dataset_source(data_dir, "devices"),
        table=f"{scratch_dir}/registry",
        quarantine=f"{scratch_dir}/quarantine",
    )
    return run_registry_merge(spark, settings)


MERGED_REGISTRY_SQL = f"""{_WITH_UPDATES}
SELECT device_name, group_id, edge_node, device_type, description, unit, bounds, update_id
FROM edits
QUALIFY row_number() OVER (PARTITION BY device_name ORDER BY changed_at DESC, update_id DESC) = 1
    AND change_kind = 'set'
UNION ALL
SELECT *, NULL FROM devices ANTI JOIN edits USING (device_name)
"""


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile devices with the registry, labelling each unregistered, silent, mismatch or ok."""
    return registry.reconcile_devices(
        load(spark, data_dir, "readings"), load(spark, data_dir, "devices")
    )


RECONCILIATION_SQL = f"""{sql.WITH_READINGS}, totals AS (
    SELECT device_name, count(d.device_name) > 0 AS registered,
        count(r.device_name) AS reading_count,
        count(*) FILTER (r.device_type <> d.device_type OR r.description <> d.description
            OR r.unit <> d.unit) AS mismatch_count,
        max(timestamp_rx) AS last_rx
    FROM every_reading r FULL JOIN devices d USING (device_name)
    WHERE device_name IS NOT NULL GROUP BY ALL
)
SELECT device_name, CASE WHEN NOT registered THEN 'unregistered'
        WHEN reading_count = 0 THEN 'silent' WHEN mismatch_count > 0 THEN 'mismatch'
        ELSE 'ok' END AS status,
    reading_count, mismatch_count, last_rx
FROM totals
"""


def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each device's reported type, description and unit."""
    return registry.build_attribute_history(load(spark, data_dir, "readings"))


ATTRIBUTE_HISTORY_SQL = f"""{sql.WITH_READINGS}, sightings AS (
    SELECT device_name, timestamp_rx, device_type, description, unit FROM every_reading
    WHERE timestamp_rx IS NOT NULL AND device_name || device_type || description || unit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_name, timestamp_rx
        ORDER BY device_type DESC, description DESC, unit DESC) = 1
), changes AS (
    SELECT *, [device_type, description, unit] IS DISTINCT FROM
        lag([device_type, description, unit]) OVER (PARTITION BY device_name ORDER BY timestamp_rx)
        AS changed
    FROM sightings
), versions AS (
    SELECT device_name, version, device_type, description, unit,
        min(timestamp_rx) AS valid_from, max(timestamp_rx) AS last_seen
    FROM (
        SELECT *, count(*) FILTER (changed) OVER (PARTITION BY device_name ORDER BY timestamp_rx)
            AS version
        FROM changes)
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY device_name ORDER BY version) AS valid_to
FROM versions
"""


def discover_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a device inventory from birth messages, without a manually maintained registry."""
    source = dataset_source(data_dir, "bridge_messages")
    return run_discovery(
        spark,
        TableSettings(source=source, table=create_scratch_folder(spark, "devices")),
    )


ANNOUNCED_DEVICES_SQL = f"""
WITH births AS (
    SELECT message_id, payload.timestamp AS sent_ms, payload.metrics AS metrics, {sql.NODE_COLUMNS},
        nullif(split_part(topic, '/', 5), '') AS device_name
    FROM bridge_messages
    WHERE split_part(topic, '/', 3) = 'DBIRTH' AND sent_ms IS NOT NULL
        AND group_id || edge_node || device_name IS NOT NULL
), listed AS (
    SELECT *, unnest(metrics) AS metric, generate_subscripts(metrics, 1) AS position FROM births
), parsed AS (
    SELECT *, {sql.parse_json_object("metric.value")} AS profile
    FROM listed WHERE metric.name = 'ATTR/profile'
), latest AS (
    SELECT * FROM parsed WHERE profile IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY group_id, edge_node, device_name
        ORDER BY sent_ms DESC, message_id DESC, position DESC) = 1
)
SELECT group_id, edge_node, device_name, profile ->> '$.device_type' AS device_type,
    profile ->> '$.description' AS description, profile ->> '$.unit' AS unit,
    latest.message_id AS birth_id, min(births.sent_ms) AS first_ms, max(births.sent_ms) AS last_ms
FROM births LEFT JOIN latest USING (group_id, edge_node, device_name)
GROUP BY ALL
"""
