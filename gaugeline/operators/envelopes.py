"""Decode and encode text envelopes. All but ``count_payload_fields`` also support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    forall,
    get,
    inline,
    isnan,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    struct,
    transform,
    unix_millis,
    when,
)

from gaugeline.functions import layers
from gaugeline.functions.columns import (
    any_of,
    with_pushdown_barrier,
    let_bind,
    all_not_null,
)
from gaugeline.functions.times import MIN_EPOCH_MS, MAX_EPOCH_MS
from gaugeline.functions.topics import get_segment
from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.schemas import READING_COLUMNS
from gaugeline.sources.folders import materialize


def decode_envelopes(
    envelopes: DataFrame, keep: Sequence[str] = (), metric_index: bool = False
) -> DataFrame:
    """Decode each envelope into one reading per metric, or a single row if it has no metrics.

    Missing or malformed data becomes null instead of dropping the row or raising an error.

    Args:
        envelopes: Rows with the envelope text in ``value``.
        keep: Input columns to pass through, placed before the eight reading columns.
        metric_index: Whether to append the metric's index in its message as the last column.
    """
    metrics = _with_message(envelopes).select(
        *keep,
        "_message.topic",
        "_message.payload.timestamp_rx",
        posexplode_outer("_message.payload.metrics").alias("metric_index", "_metric"),
    )
    readings = metrics.select(
        "*",
        "_metric.timestamp",
        col("_metric.name").alias("device_name"),
        "_metric.value.*",
    )
    return readings.select(
        *keep, *READING_COLUMNS, *(["metric_index"] if metric_index else [])
    )


def find_invalid_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return envelopes that decode to an incomplete reading, with the outermost ``failed_layer``.

    ``failed_layer`` is ``envelope``, ``payload``, ``metric`` or ``value`` if that layer is missing
    or malformed, and ``field`` if every layer parses but a column is still null or NaN.
    """
    message = col("_message")
    payload = message["payload"]
    metrics = payload["metrics"]

    def is_complete(metric: Column) -> Column:
        value = metric["value"]
        fields = [value[name] for name in layers.DECLARED_FIELDS["value"]]
        return all_not_null(metric["timestamp"], metric["name"], *fields) & ~isnan(
            value["measure"]
        )

    failed_layer = (
        when(message["topic"].isNull() | ~message["has_payload"], "envelope")
        .when(payload.isNull(), "payload")
        .when(get(metrics, 0).isNull() | exists(metrics, isnull), "metric")
        .when(exists(metrics, lambda metric: metric["value"].isNull()), "value")
        .when(payload["timestamp_rx"].isNull() | ~forall(metrics, is_complete), "field")
    )
    return (
        _with_message(envelopes)
        .select(*envelopes.columns, failed_layer.alias("failed_layer"))
        .filter(all_not_null("failed_layer"))
    )


def count_payload_fields(envelopes: DataFrame) -> DataFrame:
    """Count the objects containing each field per nested layer, and flag declared fields."""
    # Append a null field name to every object, so its count is the layer's total object count.
    field_names = array_append(array_distinct("names"), lit(None))
    counts = materialize(
        envelopes.select(inline(_extract_layer_fields(col("value"))))
        .select("layer", explode(field_names).alias("field_name"))
        .groupBy("layer", "field_name")
        .agg(count("*").alias("object_count"))
    )
    totals = (
        counts.filter(isnull("field_name"))
        .drop("field_name")
        .toDF("layer", "layer_count")
    )
    is_declared = any_of(
        (col("layer") == layer) & col("field_name").isin(*fields)
        for layer, fields in layers.DECLARED_FIELDS.items()
    )
    return (
        counts.filter(all_not_null("field_name"))
        .join(totals, "layer")
        .withColumn("declared", is_declared)
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode each reading that strict JSON can fully represent as an envelope in ``value``.

    These readings round-trip through :func:`decode_envelopes`, truncated to millisecond precision.
    """
    event_ms = unix_millis("timestamp")
    received_ms = unix_millis("timestamp_rx")
    payload = struct(
        event_ms.alias("timestamp"),
        array(layers.build_measure_metric()).alias("metrics"),
        lit(None).cast("long").alias("seq"),
        received_ms.alias("timestamp_rx"),
    )
    return (
        filter_finite_readings(readings)
        .filter(
            event_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)
            & received_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)
        )
        .select(layers.serialize_envelope("topic", payload).alias("value"))
    )


def wrap_messages(messages: DataFrame) -> DataFrame:
    """Serialize routable decoded messages to envelopes (``value``) with their group (``feed``)."""
    return messages.filter(_unroutable_reason().isNull()).select(
        get_segment("group_id").alias("feed"),
        layers.serialize_envelope("topic", "payload").alias("value"),
    )


def find_unroutable_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that :func:`wrap_messages` rejects, with the ``reason``."""
    return messages.withColumn("reason", _unroutable_reason()).filter(
        all_not_null("reason")
    )


def with_envelope_metadata(envelopes: DataFrame) -> DataFrame:
    """Add each envelope's ``topic``, ``seq``, raw ``timestamp_rx`` and ``metric_count``."""
    header = layers.parse_json_object(
        col("payload_text"),
        "seq STRING, timestamp_rx BIGINT, metrics ARRAY<STRUCT<name STRING>>",
    )
    return (
        envelopes.select("*", inline(array(layers.parse_envelope("value"))))
        .withColumn("_header", with_pushdown_barrier(header))
        .select(
            *envelopes.columns,
            "topic",
            col("_header.seq").try_cast("long").alias("seq"),
            "_header.timestamp_rx",
            coalesce(array_size("_header.metrics"), lit(0)).alias("metric_count"),
        )
    )


def _with_message(envelopes: DataFrame) -> DataFrame:
    message = let_bind(
        layers.parse_envelope("value"),
        lambda envelope: struct(
            envelope["topic"].alias("topic"),
            envelope["payload_text"].isNotNull().alias("has_payload"),
            layers.parse_payload(envelope["payload_text"]).alias("payload"),
        ),
    )
    return envelopes.withColumn("_message", with_pushdown_barrier(message))


def _extract_layer_fields(envelope: Column) -> Column:
    """Extract the ``layer`` and field ``names`` of each parseable object nested in an envelope."""

    def parse_objects(texts: Column) -> Column:
        return array_compact(transform(coalesce(texts, array()), layers.read_fields))

    def tag_with_layer(layer: str, objects: Column) -> Column:
        tag = lit(layer).alias("layer")
        return transform(
            objects, lambda fields: struct(tag, map_keys(fields).alias("names"))
        )

    def extract_metric_fields(metrics: Column) -> Column:
        values = parse_objects(transform(metrics, lambda fields: fields["value"]))
        return concat(
            tag_with_layer("metric", metrics), tag_with_layer("value", values)
        )

    def extract_payload_fields(text: Column) -> Column:
        nested = let_bind(
            parse_objects(layers.extract_metrics_json(text)), extract_metric_fields
        )
        return let_bind(
            tag_with_layer("payload", parse_objects(array(text))),
            lambda payload: when(array_size(payload) > 0, concat(payload, nested)),
        )

    return let_bind(
        layers.parse_envelope(envelope)["payload_text"], extract_payload_fields
    )


def _unroutable_reason() -> Column:
    return when(get_segment("group_id").isNull(), "no group").when(
        isnull("payload"), "no payload"
    )
