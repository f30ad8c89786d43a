"""Operators that parse the device hierarchy from message topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from gaugeline.functions import topics
from gaugeline.functions.columns import with_pushdown_barrier, all_not_null
from gaugeline.schemas import NODE_KEY


def with_segments(df: DataFrame, *names: str) -> DataFrame:
    """Add the named segments of ``topic`` as columns, defaulting to all five."""
    return df.withColumns(
        {name: topics.get_segment(name) for name in names or topics.TOPIC_SEGMENTS}
    )


def split_topics(df: DataFrame) -> DataFrame:
    """Add the five segments of ``topic``, its ``segment_count`` and a ``well_formed`` flag."""
    return with_segments(df).withColumns(
        {
            "segment_count": topics.segment_count(),
            "well_formed": topics.is_valid_topic(),
        }
    )


def filter_by_group(df: DataFrame, group: str) -> DataFrame:
    """Return the messages for ``group``, regardless of message type."""
    return df.filter(topics.get_segment("group_id") == group)


def with_node(df: DataFrame) -> DataFrame:
    """Add ``group_id`` and ``edge_node``, dropping rows whose topic is missing either."""
    node = struct(*(topics.get_segment(name).alias(name) for name in NODE_KEY))
    parsed = df.withColumn("_node", with_pushdown_barrier(node)).select(
        *df.columns, "_node.*"
    )
    return parsed.filter(all_not_null(*NODE_KEY))
