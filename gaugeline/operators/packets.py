"""Decode and encode binary device messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    posexplode_outer,
    unix_micros,
    unix_millis,
    when,
)

from gaugeline.functions.columns import all_not_null
from gaugeline.functions.layers import build_measure_metric
from gaugeline.functions.measures import is_finite
from gaugeline.functions.topics import build_data_topic
from gaugeline.functions.wire import decode_payload, encode_payload
from gaugeline.operators.ordered import SlicedSequences
from gaugeline.schemas import NODE_KEY

# An edge node's message sequence number runs from 0 to 255, then wraps around.
SEQUENCE_LENGTH = 256


def with_decoded_payload(packets: DataFrame) -> DataFrame:
    """Add the ``decoded`` payload, and a ``status`` of ``ok``, ``missing`` or ``malformed``."""
    status = (
        when(isnull("payload"), "missing")
        .when(isnull("decoded"), "malformed")
        .otherwise("ok")
    )
    return packets.withColumn("decoded", decode_payload("payload")).withColumn(
        "status", status
    )


def as_messages(decoded_packets: DataFrame) -> DataFrame:
    """Return successfully decoded packets as ``topic`` and ``payload``, adding the receive time."""
    payload = col("decoded").withField("timestamp_rx", unix_millis("received_at"))
    return decoded_packets.filter(all_not_null("decoded")).select(
        "topic", payload.alias("payload")
    )


def explode_packet_metrics(packets: DataFrame) -> DataFrame:
    """Explode each packet into one row per metric, or one with ``metric_index`` -1 if it has none."""
    metrics = with_decoded_payload(packets).select(
        "*", posexplode_outer("decoded.metrics").alias("position", "metric")
    )
    return metrics.select(
        "packet_id",
        coalesce("position", lit(-1)).alias("metric_index"),
        "status",
        "topic",
        "received_at",
        col("decoded.timestamp").alias("payload_ms"),
        "decoded.seq",
        "metric.name",
        col("metric.timestamp").alias("metric_ms"),
        "metric.datatype",
        col("metric.value").alias("string_value"),
    )


def encode_measures(enriched_measures: DataFrame) -> DataFrame:
    """Encode each publishable measure as a packet, numbered per node in sample order.

    Args:
        enriched_measures: Raw measures joined to their registry entries, with a ``registered`` flag.
    """
    publishable = enriched_measures.filter(_unpublishable_reason().isNull())
    numbered = SlicedSequences.balanced(
        publishable, NODE_KEY, ["sample_id"]
    ).with_running(totals={"position": lit(1)})
    seq = (col("position") - 1) % SEQUENCE_LENGTH
    timestamp_ms = unix_millis("timestamp")
    return numbered.select(
        "sample_id",
        build_data_topic("group_id", "edge_node", "device_name").alias("topic"),
        seq.cast("int").alias("seq"),
        timestamp_ms.alias("timestamp_ms"),
        encode_payload(timestamp_ms, seq, build_measure_metric()).alias("payload"),
    )


def find_unpublishable_measures(enriched_measures: DataFrame) -> DataFrame:
    """Return the measures that :func:`encode_measures` rejects, with the ``reason``."""
    return enriched_measures.select(
        "sample_id",
        "device_name",
        "timestamp",
        "measure",
        _unpublishable_reason().alias("reason"),
    ).filter(all_not_null("reason"))


def _unpublishable_reason() -> Column:
    return (
        when(
            isnull("timestamp") | (unix_micros("timestamp") < 0), "no time from 1970 on"
        )
        .when(isnull("measure") | ~is_finite("measure"), "no finite measure")
        .when(~col("registered"), "unregistered device")
        .when(~all_not_null(*NODE_KEY), "no edge node")
    )
