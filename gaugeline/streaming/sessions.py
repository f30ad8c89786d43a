"""Monitors that sessionize events into spans separated by inactivity gaps.

Each monitor stores spans rather than raw events. A micro-batch reads the spans it can affect,
merges its events into them, and replaces them with the merged spans. The result is written before
the state it is derived from, so if the job stops between the writes, the replay sees the same state.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    struct,
    timestamp_micros,
    try_add,
    unix_micros,
    unix_millis,
)

from gaugeline import schemas
from gaugeline.functions.columns import floor_div, all_not_null
from gaugeline.functions.times import HOUR, to_micros, to_millis
from gaugeline.operators.ordered import merge_spans, span_slot, with_span_start
from gaugeline.operators.partitioning import join_lookup
from gaugeline.operators.topics import with_node
from gaugeline.schemas import NODE_KEY
from gaugeline.sources.folders import cached
from gaugeline.streaming.monitor import Monitor
from gaugeline.streaming.timelines import (
    NUM_BUCKETS,
    MAX_TIME_MS,
    MONTH,
    Timelines,
    get_earliest_time_per_key,
)


class NodeSessions(Monitor):
    """Groups each edge node's readings into sessions with gaps of at most ``max_pause``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_pause: timedelta = timedelta(minutes=20),
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self.max_pause = to_micros(max_pause)
        node_schema = "group_id STRING, edge_node STRING"
        # One row per session and device, so merging two sessions does not double-count devices.
        self.members = Timelines(
            spark,
            f"{folder}/members",
            f"{node_schema}, first_at BIGINT, last_at BIGINT, device_name STRING, reading_count BIGINT",
            NODE_KEY,
            buckets,
            _micros_to_millis(col("last_at") + self.max_pause),
        )
        self.sessions = Timelines(
            spark,
            f"{folder}/sessions",
            f"{node_schema}, started_at TIMESTAMP, ended_at TIMESTAMP, reading_count BIGINT, "
            "device_count BIGINT",
            NODE_KEY,
            buckets,
            unix_millis("ended_at"),
            MONTH,
        )
        self.tables = [self.members, self.sessions]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_node(stream_df.filter(all_not_null("timestamp_rx"))).select(
            *NODE_KEY,
            *_zero_length_span(),
            "device_name",
            lit(1).alias("reading_count"),
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        with cached(self._per_slot(batch_df)) as new_df:
            stored_df = self.members.reopen(
                get_earliest_time_per_key(
                    new_df, NODE_KEY, _micros_to_millis("first_at")
                )
            )
            with cached(
                self._joined(new_df.unionByName(self._per_slot(stored_df)))
            ) as merged_df:
                self.sessions.revise(
                    self._sessions(stored_df), self._sessions(merged_df), label
                )
                self.members.revise(stored_df, merged_df, label)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _per_slot(self, members: DataFrame) -> DataFrame:
        slots = members.groupBy(*NODE_KEY, span_slot(self.max_pause), "device_name")
        return slots.agg(
            *_aggregate_span_bounds(), F.sum("reading_count").alias("reading_count")
        )

    def _joined(self, members: DataFrame) -> DataFrame:
        slots = members.groupBy(*NODE_KEY, "slot").agg(*_aggregate_span_bounds())
        slots = with_span_start(slots, NODE_KEY, self.max_pause)
        sessions = slots.select(
            *NODE_KEY,
            "slot",
            col("span_start").alias("first_at"),
            F.max("last_at")
            .over(Window.partitionBy(*NODE_KEY, "span_start"))
            .alias("last_at"),
        )
        return (
            join_lookup(
                members.drop("first_at", "last_at"), sessions, [*NODE_KEY, "slot"]
            )
            .groupBy(*NODE_KEY, "first_at", "last_at", "device_name")
            .agg(F.sum("reading_count").alias("reading_count"))
        )

    @staticmethod
    def _sessions(members: DataFrame) -> DataFrame:
        return members.groupBy(
            *NODE_KEY,
            timestamp_micros("first_at").alias("started_at"),
            timestamp_micros("last_at").alias("ended_at"),
        ).agg(
            F.sum("reading_count").alias("reading_count"),
            count("device_name").alias("device_count"),
        )


class SilenceAlerts(Monitor):
    """Emits an alert whenever a device is inactive for longer than ``max_silence``.

    The current time is the latest receive time across all devices, not wall-clock time. Alerts
    therefore fire while a device is still inactive, and replaying old data gives the same alerts.
    """

    _DEVICE = ("device_name",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_silence: timedelta = timedelta(minutes=30),
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self.max_silence = to_micros(max_silence)
        # Each activity span also represents the gap after it, up to the start of the next span.
        self.spans = Timelines(
            spark,
            f"{folder}/spans",
            "device_name STRING, first_at BIGINT, last_at BIGINT, next_at BIGINT, alerted BOOLEAN",
            self._DEVICE,
            buckets,
            coalesce(_micros_to_millis("next_at"), lit(MAX_TIME_MS)),
        )
        self.alerts = Timelines(
            spark,
            f"{folder}/alerts",
            "device_name STRING, last_seen TIMESTAMP, alert_at TIMESTAMP, resumed_at TIMESTAMP",
            self._DEVICE,
            buckets,
            unix_millis("alert_at"),
            MONTH,
        )
        self.tables = [self.spans, self.alerts]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(all_not_null("device_name", "timestamp_rx"))
        return valid_df.select("device_name", *_zero_length_span())

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        latest_spans = self.spans.open_at(MAX_TIME_MS)
        receive_times = batch_df.select("last_at").union(latest_spans.select("last_at"))
        if (max_receive_time := receive_times.agg(F.max("last_at")).first()[0]) is None:
            return
        is_overdue = col("last_at") + self.max_silence < max_receive_time
        affected_spans = self.spans.reopen(
            get_earliest_time_per_key(
                batch_df, self._DEVICE, _micros_to_millis("first_at")
            )
        )
        stored_df = affected_spans.union(
            latest_spans.filter(is_overdue & ~col("alerted"))
        ).distinct()

        combined_df = batch_df.union(stored_df.select(batch_df.columns))
        spans = merge_spans(combined_df, self._DEVICE, self.max_silence)
        next_at = lead("first_at").over(
            Window.partitionBy(*self._DEVICE).orderBy("first_at")
        )
        with cached(
            spans.withColumns({"next_at": next_at, "alerted": is_overdue})
        ) as merged_df:
            self.alerts.revise(self._alerts(stored_df), self._alerts(merged_df), label)
            self.spans.revise(stored_df, merged_df, label)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _alerts(self, spans: DataFrame) -> DataFrame:
        return spans.filter("alerted").select(
            "device_name",
            timestamp_micros("last_at").alias("last_seen"),
            timestamp_micros(col("last_at") + self.max_silence).alias("alert_at"),
            timestamp_micros("next_at").alias("resumed_at"),
        )


class RedeliveryFilter(Monitor):
    """Drops a message if a duplicate was received at most ``dedup_window`` before it.

    The deduplication key is topic, payload time and sequence number. Deliveries with the same key
    are grouped into bursts, and the first of each burst is kept. An earlier delivery that arrives
    late replaces it. Messages with a null topic, payload time or receive time are always kept.
    """

    input_schema = schemas.MESSAGES
    _IDENTITY = ("topic", "payload_ms", "seq")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dedup_window: timedelta = HOUR,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self.memory = to_millis(dedup_window)
        message_schema = "message_id BIGINT, topic STRING, payload_ms BIGINT, seq BIGINT, timestamp_rx BIGINT"
        open_until = coalesce(try_add("last_at", lit(self.memory)), lit(MAX_TIME_MS))
        self.bursts = Timelines(
            spark,
            f"{folder}/bursts",
            f"{message_schema}, last_at BIGINT",
            ["topic"],
            buckets,
            open_until,
        )
        self.passed = Timelines(
            spark,
            f"{folder}/passed",
            message_schema,
            ["topic"],
            buckets,
            col("timestamp_rx"),
        )
        self.tables = [self.bursts, self.passed]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        payload_ms = col("payload.timestamp").alias("payload_ms")
        return stream_df.select(
            "message_id", "topic", payload_ms, "payload.seq", "payload.timestamp_rx"
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        received_at = col("timestamp_rx")
        has_required_fields = all_not_null("topic", "payload_ms", received_at)
        deliveries = batch_df.filter(has_required_fields).withColumn(
            "last_at", received_at
        )
        stored_df = self.bursts.reopen(
            get_earliest_time_per_key(deliveries, self._IDENTITY, received_at)
        )

        combined_df = deliveries.unionByName(stored_df).withColumns(
            {"first_at": received_at, "opener": struct(received_at, "message_id")}
        )
        bursts = merge_spans(combined_df, self._IDENTITY, self.memory, opener=F.min)
        with cached(bursts.select(*self._IDENTITY, "opener.*", "last_at")) as merged_df:
            deduplicated_df = merged_df.drop("last_at").unionByName(
                batch_df.filter(~has_required_fields)
            )
            self.passed.revise(stored_df, deduplicated_df, label)
            self.bursts.revise(stored_df, merged_df, label)

    def result(self) -> DataFrame:
        return self.passed.read()


def _zero_length_span() -> list[Column]:
    """Return the bounds of a zero-length span at a reading's receive time, in epoch microseconds."""
    return [
        unix_micros("timestamp_rx").alias(bound) for bound in ("first_at", "last_at")
    ]


def _aggregate_span_bounds() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]


def _micros_to_millis(epoch_micros: Column | str) -> Column:
    return floor_div(epoch_micros, 1000)
