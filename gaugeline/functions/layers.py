"""Parse and serialize the four nested JSON layers of a text message.

1. envelope: ``{"data": [topic, payload text]}``
2. payload:  ``timestamp``, ``metrics``, ``seq``, ``timestamp_rx``
3. metric:   ``name``, ``timestamp``, ``datatype``, ``stringValue``, ``value``
4. value:    ``device_type``, ``description``, ``measure``, ``unit``

Producers often emit the inner layers as Python dict literals, which Spark's JSON reader accepts
unless they contain an unquoted ``True``, ``None`` or ``nan``. Parsing never raises: malformed
layers and missing or mistyped fields become null. Serialization always produces strict JSON.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform,
    unix_millis,
    when,
)

from gaugeline.functions.columns import ColumnOrName, as_column, let_bind
from gaugeline.functions.measures import is_finite
from gaugeline.functions.times import from_epoch_ms

# Expected fields of each inner layer.
DECLARED_FIELDS = {
    "payload": ("timestamp", "metrics", "seq", "timestamp_rx"),
    "metric": ("name", "timestamp", "datatype", "stringValue", "value"),
    "value": ("device_type", "description", "measure", "unit"),
}
# Protocol type code for a string-valued metric.
STRING_DATATYPE = 12

_METRIC_SCHEMA = "name STRING, timestamp STRING, value STRING"
_VALUE_SCHEMA = "device_type STRING, description STRING, measure FLOAT, unit STRING"


def is_json_object(text: Column) -> Column:
    """Check whether the text parses as a JSON object. Never returns null."""
    return _parse_json_strict(text, "STRUCT<unused STRING>").isNotNull()


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object with a DDL schema, returning null if the text is not a valid object.

    Spark reports type mismatches and syntax errors the same way, and may return partial results
    for both. Only the few records that fail strict parsing are reparsed to distinguish the two.
    """
    return coalesce(
        _parse_json_strict(text, f"STRUCT<{schema}>"),
        when(is_json_object(text), from_json(text, schema)),
    )


def read_fields(text: Column) -> Column:
    """Parse a JSON object into a map of field names to strings, or null if it is malformed."""
    return _parse_json_strict(text, "MAP<STRING, STRING>")


def parse_envelope(text: ColumnOrName) -> Column:
    """Parse an envelope into ``STRUCT<topic, payload_text>``. Missing fields are null."""
    return let_bind(
        parse_json_object(as_column(text), "data ARRAY<STRING>")["data"],
        lambda data: struct(
            get(data, 0).alias("topic"), get(data, 1).alias("payload_text")
        ),
    )


def parse_payload(text: Column) -> Column:
    """Parse all layers of a payload into ``STRUCT<timestamp_rx, metrics>``, or null if malformed.

    Each metric is ``STRUCT<timestamp, name, value>``, or null if it is not a JSON object.
    """
    fallback = struct(
        from_json(text, "timestamp_rx BIGINT")["timestamp_rx"].alias("timestamp_rx"),
        transform(
            extract_metrics_json(text),
            lambda item: parse_json_object(item, _METRIC_SCHEMA),
        ).alias("metrics"),
    )
    # Nearly all payloads have a well-formed metrics array, so both layers parse in a single pass.
    fast_path = _parse_json_strict(
        text, f"STRUCT<timestamp_rx BIGINT, metrics ARRAY<STRUCT<{_METRIC_SCHEMA}>>>"
    )
    return let_bind(
        coalesce(fast_path, when(is_json_object(text), fallback)), _cast_payload
    )


def extract_metrics_json(payload_text: Column) -> Column:
    """Extract each metric as a JSON string, whether ``metrics`` is an array or a single object."""

    def parse_metrics_as(data_type: str) -> Column:
        return from_json(payload_text, f"metrics {data_type}")["metrics"]

    singleton = when(
        parse_metrics_as("STRUCT<name STRING>").isNotNull(),
        array(parse_metrics_as("STRING")),
    )
    return coalesce(parse_metrics_as("ARRAY<STRING>"), singleton)


def parse_metric_value(text: Column) -> Column:
    """Parse into ``STRUCT<device_type, description, measure, unit>``, or null if malformed."""
    # Spark rejects quoted numbers except "NaN" and "Infinity", so those need an extra check.
    is_quoted = (
        schema_of_variant(from_json(text, "measure VARIANT")["measure"]) == "STRING"
    )
    return let_bind(
        parse_json_object(text, _VALUE_SCHEMA),
        lambda value: value.withField(
            "measure",
            when(value["measure"].isNull(), None).when(
                is_finite(value["measure"]) | ~is_quoted, value["measure"]
            ),
        ),
    )


def build_measure_metric() -> Column:
    """Build a metric from a row's ``device_name``, ``timestamp``, ``measure`` and attributes."""
    return struct(
        col("device_name").alias("name"),
        unix_millis("timestamp").alias("timestamp"),
        lit(STRING_DATATYPE).alias("datatype"),
        to_json(struct(*DECLARED_FIELDS["value"])).alias("value"),
    )


def serialize_envelope(topic: ColumnOrName, payload: ColumnOrName) -> Column:
    """Serialize a decoded message as a single line of JSON, omitting null fields."""
    payload = as_column(payload)
    payload_text = to_json(
        struct(
            payload["timestamp"].cast("string").alias("timestamp"),
            transform(payload["metrics"], _serialize_metric).alias("metrics"),
            payload["seq"].cast("string").alias("seq"),
            payload["timestamp_rx"].alias("timestamp_rx"),
        )
    )
    return to_json(struct(array(topic, payload_text).alias("data")))


def _parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON value of the given DDL type, returning null on any error.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in a
    single-element array followed by a sentinel field that confirms the parser reached the end.
    """
    parsed_wrapper = from_json(
        concat(lit('{"items": ['), text, lit('], "ended": true}')),
        f"items ARRAY<{data_type}>, ended BOOLEAN, fault STRING",
        {"columnNameOfCorruptRecord": "fault"},
    )

    def unwrap(wrapper: Column) -> Column:
        is_valid = (
            wrapper["ended"]
            & wrapper["fault"].isNull()
            & (array_size(wrapper["items"]) == 1)
        )
        return when(is_valid, get(wrapper["items"], 0))

    return let_bind(parsed_wrapper, unwrap)


def _cast_payload(payload: Column) -> Column:
    typed_payload = struct(
        from_epoch_ms(payload["timestamp_rx"]).alias("timestamp_rx"),
        transform(payload["metrics"], _cast_metric).alias("metrics"),
    )
    return when(payload.isNotNull(), typed_payload)


def _cast_metric(metric: Column) -> Column:
    ts = metric["timestamp"]
    typed_metric = struct(
        when(ts.rlike(r"\A-?\d+\z"), from_epoch_ms(ts.try_cast("long"))).alias(
            "timestamp"
        ),
        metric["name"].alias("name"),
        parse_metric_value(metric["value"]).alias("value"),
    )
    return when(metric.isNotNull(), typed_metric)


def _serialize_metric(metric: Column) -> Column:
    serialized = struct(
        metric["name"].alias("name"),
        metric["timestamp"].cast("string").alias("timestamp"),
        metric["datatype"].alias("datatype"),
        metric["value"].alias("stringValue"),
        metric["value"].alias("value"),
    )
    return when(metric.isNotNull(), serialized)
