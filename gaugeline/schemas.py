"""The data model, as Spark DDL. Every column is nullable and every TIMESTAMP is an instant."""

# Device metadata reported with each measure.
ATTRIBUTE_COLUMNS = ("device_type", "description", "unit")
# Rollups group devices by these columns, so measures in different units are never combined.
DEVICE_VARIANT_KEY = ("device_name", *ATTRIBUTE_COLUMNS)
# Identifies a time series.
SERIES_KEY = ("device_name", "unit")
# Identifies an edge node. Node names are not unique across groups.
NODE_KEY = ("group_id", "edge_node")

# ``timestamp`` is the device's clock; ``timestamp_rx`` is when the bridge received the message.
READINGS = (
    "timestamp TIMESTAMP, timestamp_rx TIMESTAMP, topic STRING, device_name STRING, "
    "device_type STRING, description STRING, measure FLOAT, unit STRING"
)

# ``timestamp_rx`` is the start of a calendar bucket; ``batch`` names the grain, such as "hour".
ROLLUPS = (
    "timestamp_rx TIMESTAMP, device_name STRING, device_type STRING, description STRING, "
    "maximum_measure FLOAT, mean_measure DOUBLE, minimum_measure FLOAT, unit STRING, batch STRING"
)
# Tables with a unique key store the mean as a 32-bit float, like the measures.
KEYED_ROLLUPS = ROLLUPS.replace("mean_measure DOUBLE", "mean_measure FLOAT")
ROLLUP_KEY = ("timestamp_rx", "device_name", "batch")
# Rollup grouping columns. A superset of the key, so attribute changes can cause key conflicts.
BUCKETS = (
    "timestamp_rx TIMESTAMP, device_name STRING, device_type STRING, description STRING, "
    "unit STRING, batch STRING"
)

ENVELOPES = "value STRING"
# ``feed`` is the name of the group that the envelope is routed to.
FEEDS = f"feed STRING, {ENVELOPES}"

PACKETS = "topic STRING, payload BINARY, received_at TIMESTAMP"

# A decoded packet. Timestamps are epoch milliseconds.
PAYLOAD_FIELDS = (
    "timestamp BIGINT, "
    "metrics ARRAY<STRUCT<name STRING, timestamp BIGINT, datatype INT, value STRING>>, "
    "seq BIGINT"
)
MESSAGES = f"message_id BIGINT, topic STRING, payload STRUCT<{PAYLOAD_FIELDS}, timestamp_rx BIGINT>"

# ``bounds`` holds the lower and upper bounds of the normal range, in either order.
DEVICES = (
    "device_name STRING, group_id STRING, edge_node STRING, device_type STRING, "
    "description STRING, unit STRING, bounds ARRAY<FLOAT>"
)
# ``change_kind`` is "set" for a full-record upsert, or "remove" for a delete.
DEVICE_UPDATES = (
    f"update_id BIGINT, changed_at TIMESTAMP, change_kind STRING, {DEVICES}"
)

BARE_MEASURES = (
    "sample_id BIGINT, device_name STRING, timestamp TIMESTAMP, measure FLOAT"
)


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema. Struct and map columns are not supported."""
    return tuple(column.split()[0] for column in schema.split(","))


READING_COLUMNS = column_names(READINGS)
ROLLUP_COLUMNS = column_names(ROLLUPS)
DEVICE_COLUMNS = column_names(DEVICES)
