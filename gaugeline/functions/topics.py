"""Message topics: ``spBv1.0/<group>/<message type>/<edge node>[/<device>]``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    split,
    substring_index,
)

from gaugeline.functions.columns import ColumnOrName

NAMESPACE = "spBv1.0"
TOPIC_SEGMENTS = ("namespace", "group_id", "message_type", "edge_node", "device_name")


def get_segment(name: str, topic: ColumnOrName = "topic") -> Column:
    """Extract one of :data:`TOPIC_SEGMENTS` verbatim, or null if it is missing or empty."""
    # Several times faster than split_part, which compiles a pattern for every row.
    padded = concat(topic, lit("/" * len(TOPIC_SEGMENTS)))
    prefix = substring_index(padded, "/", TOPIC_SEGMENTS.index(name) + 1)
    return nullif(substring_index(prefix, "/", -1), lit(""))


def segment_count(topic: ColumnOrName = "topic") -> Column:
    """Count the topic's segments, including empty and trailing ones."""
    return array_size(split(topic, "/"))


def is_valid_topic(topic: ColumnOrName = "topic") -> Column:
    """Check for a valid node or device topic in the protocol namespace. Never returns null."""
    segments = split(topic, "/")
    is_valid = (
        (segments[0] == NAMESPACE)
        & array_size(segments).isin(4, 5)
        & ~array_contains(segments, "")
    )
    return coalesce(is_valid, lit(False))


def build_data_topic(
    group: ColumnOrName, node: ColumnOrName, device: ColumnOrName
) -> Column:
    """Build the DDATA topic on which a device publishes its measures."""
    return concat_ws("/", lit(NAMESPACE), group, lit("DDATA"), node, device)
