"""Queries over message topics, binary packets and text envelopes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, when

from gaugeline.functions.layers import parse_metric_value
from gaugeline.functions.topics import get_segment
from gaugeline.functions.wire import decode_payload
from gaugeline.jobs.bridge import RouteSettings, run_route
from gaugeline.jobs.messages import (
    run_envelope_quarantine,
    run_publish,
    run_replay_export,
)
from gaugeline.jobs.upkeep import RegistrySettings, TableSettings
from gaugeline.operators import envelopes, packets, topics
from gaugeline.operators.partitioning import spread
from gaugeline.plans import sql_fragments as sql
from gaugeline.sources.folders import create_scratch_folder
from gaugeline.sources.inputs import Source, dataset_source, load
from gaugeline.sources.layouts import read_feeds


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode envelopes into readings, keeping the envelope ID and metric index for lineage."""
    raw_envelopes = spread(load(spark, data_dir, "envelopes"))
    return envelopes.decode_envelopes(
        raw_envelopes, keep=["envelope_id"], metric_index=True
    )


DECODED_ENVELOPES_SQL = f"""{sql.WITH_DECODED}
SELECT envelope_id, {sql.READING_COLUMNS},
    CASE WHEN metric IS NOT NULL THEN metric_index - 1 END::INT AS metric_index
FROM decoded
"""


def quarantine_bad_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine envelopes with incomplete readings and return their raw text and failed layer."""
    settings = TableSettings(
        source=dataset_source(data_dir, "envelopes"),
        table=create_scratch_folder(spark, "quarantine"),
    )
    quarantine = run_envelope_quarantine(spark, settings)
    return quarantine.select("envelope_id", "feed", "failed_layer", "value")


BAD_ENVELOPES_SQL = f"""{sql.WITH_DECODED}
SELECT envelope_id, feed, CASE
        WHEN bool_or(topic IS NULL OR payload_text IS NULL) THEN 'envelope'
        WHEN bool_or(payload IS NULL) THEN 'payload'
        WHEN bool_or(json_type(metric) IS DISTINCT FROM 'OBJECT') THEN 'metric'
        WHEN bool_or(content IS NULL) THEN 'value'
        ELSE 'field' END AS failed_layer,
    value
FROM decoded
GROUP BY envelope_id, feed, value
HAVING NOT bool_and({sql.IS_COMPLETE})
"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields observed in each message layer, including those not in the schema."""
    return envelopes.count_payload_fields(spread(load(spark, data_dir, "envelopes")))


FIELD_COUNTS_SQL = f"""{sql.WITH_DECODED}, objects AS (
    SELECT 'payload' AS layer, payload AS object,
        ['timestamp', 'metrics', 'seq', 'timestamp_rx'] AS known
    FROM payloads
    UNION ALL
    SELECT 'metric', metric, ['name', 'timestamp', 'datatype', 'stringValue', 'value'] FROM metrics
    UNION ALL
    SELECT 'value', content, ['device_type', 'description', 'measure', 'unit'] FROM contents
), fields AS (
    SELECT layer, known, count(*) OVER (PARTITION BY layer) AS layer_count,
        unnest(list_distinct(json_keys(object))) AS field_name
    FROM objects WHERE json_type(object) = 'OBJECT'
)
SELECT layer, field_name, count(*) AS object_count, layer_count,
    list_contains(known, field_name) AS declared
FROM fields GROUP BY ALL
"""


def encode_readings_for_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export readings as envelopes and return each with the fields that ingestion decodes."""
    settings = TableSettings(
        source=dataset_source(data_dir, "readings"),
        table=create_scratch_folder(spark, "replay"),
    )
    return envelopes.decode_envelopes(
        run_replay_export(spark, settings), keep=["value"]
    )


def decode_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary packets into one row per metric, flagging packets that fail to decode."""
    return packets.explode_packet_metrics(spread(load(spark, data_dir, "wire_packets")))


def publish_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``bare_measures`` as binary packets and return each with its decoded fields."""
    folder = create_scratch_folder(spark, "publish")
    settings = RegistrySettings(
        source=dataset_source(data_dir, "bare_measures"),
        devices=dataset_source(data_dir, "devices"),
        table=f"{folder}/packets",
        quarantine=f"{folder}/quarantine",
    )
    published = run_publish(spark, settings)
    metric_value = parse_metric_value(col("decoded.metrics")[0]["value"])
    return (
        published.withColumn("decoded", decode_payload("payload"))
        .select("*", inline(array(metric_value)))
        .select(*published.columns, "device_type", "description", "unit", "measure")
    )


def route_group_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap decoded messages in envelopes, write them to per-group feeds and read them back."""
    folder = create_scratch_folder(spark, "route")
    settings = RouteSettings(
        source=dataset_source(data_dir, "bridge_messages"),
        feed=Source(format="table", path=f"{folder}/feeds"),
        quarantine=f"{folder}/quarantine",
        load="all",
    )
    run_route(spark, settings)
    return read_feeds_with_metadata(spark, settings.feed.path)


def read_feeds_with_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read envelopes from a feeds table, with their feed name and parsed header fields."""
    enriched = envelopes.with_envelope_metadata(read_feeds(spark, path))
    # Group names that are not path-safe are stored as hashes, so recover them from the topic.
    group = when(col("feed").contains("."), get_segment("group_id")).otherwise(
        col("feed")
    )
    return enriched.withColumn("feed", group)


def split_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split topics into namespace, group, type, node and device, flagging malformed topics."""
    return topics.split_topics(load(spark, data_dir, "bridge_messages")).drop(
        "topic", "payload"
    )


TOPIC_SEGMENTS_SQL = """
SELECT message_id, nullif(parts[1], '') AS namespace, nullif(parts[2], '') AS group_id,
    nullif(parts[3], '') AS message_type, nullif(parts[4], '') AS edge_node,
    nullif(parts[5], '') AS device_name, len(parts)::INT AS segment_count,
    coalesce(parts[1] = 'spBv1.0' AND len(parts) IN (4, 5) AND NOT list_contains(parts, ''), false)
        AS well_formed
FROM (SELECT message_id, string_split(topic, '/') AS parts FROM bridge_messages)
"""


def select_group(
    spark: SparkSession, data_dir: str, group: str = "main_depot"
) -> DataFrame:
    """Return the messages that a subscriber to ``group`` receives, regardless of message type."""
    group_messages = topics.filter_by_group(
        load(spark, data_dir, "bridge_messages"), group
    )
    parsed = topics.with_segments(
        group_messages, "message_type", "edge_node", "device_name"
    )
    return parsed.drop("payload")


GROUP_MESSAGES_SQL = """
SELECT message_id, topic, nullif(split_part(topic, '/', 3), '') AS message_type,
    nullif(split_part(topic, '/', 4), '') AS edge_node,
    nullif(split_part(topic, '/', 5), '') AS device_name
FROM bridge_messages WHERE split_part(topic, '/', 2) = 'main_depot'
"""
