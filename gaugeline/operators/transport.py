"""Device-to-bridge delivery metrics: latency, message loss and availability."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    isnull,
    lag,
    lit,
    pmod,
    struct,
    try_divide,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeline.functions.columns import with_pushdown_barrier, all_not_null
from gaugeline.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    to_millis,
    slot_index,
    utc_date,
)
from gaugeline.functions.topics import get_segment
from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.operators.ordered import SlicedSequences
from gaugeline.operators.packets import SEQUENCE_LENGTH
from gaugeline.operators.partitioning import join_lookup, estimate_task_count
from gaugeline.operators.series import MAX_GAP, to_sequences
from gaugeline.operators.topics import with_node, with_segments
from gaugeline.schemas import NODE_KEY, SERIES_KEY
from gaugeline.sources.folders import materialize

# Sort key that puts a node's messages in send order.
_SEND_ORDER_COLUMNS = ("sent_ms", "message_id")


def compute_delivery_latency(
    readings: DataFrame, late_after: timedelta = MINUTE
) -> DataFrame:
    """Compute exact latency percentiles (device time to bridge receive time) per node and day.

    Spark's exact percentiles hold a group's values in one task's memory. To avoid that, these are
    derived from a cumulative count over the distinct latencies.
    """
    group_keys = [*NODE_KEY, "receive_date"]
    latency, count = col("latency"), col("count")
    histogram = materialize(
        with_node(readings.filter(all_not_null("timestamp", "timestamp_rx")))
        .groupBy(
            *NODE_KEY,
            utc_date("timestamp_rx").alias("receive_date"),
            (unix_millis("timestamp_rx") - unix_millis("timestamp")).alias("latency"),
        )
        .count()
    )
    group_sizes = histogram.groupBy(group_keys).agg(F.sum(count).alias("reading_count"))
    ranked = SlicedSequences.balanced(histogram, group_keys, ["latency"]).with_running(
        totals={"rank": count}
    )
    percentiles = [
        F.min(when(col("rank") * 100 >= col("reading_count") * percent, latency)).alias(
            f"p{percent}_ms"
        )
        for percent in (50, 95, 99)
    ]
    return (
        join_lookup(ranked, materialize(group_sizes), group_keys)
        .groupBy(*group_keys, "reading_count")
        .agg(
            *percentiles,
            F.max(latency).alias("max_ms"),
            F.sum(when(latency > to_millis(late_after), count).otherwise(0)).alias(
                "late_count"
            ),
            F.sum(when(latency < 0, count).otherwise(0)).alias("ahead_count"),
        )
    )


def detect_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Count lost, duplicate and out-of-order messages per node using their sequence numbers.

    Sequence numbers wrap around, so a step of more than half their range counts as a backward step.
    """
    sequenced = (
        _get_node_messages(
            messages.filter(col("payload.seq").between(0, SEQUENCE_LENGTH - 1))
        )
        .withColumn("is_birth", col("message_type").eqNullSafe("NBIRTH"))
        .select(*NODE_KEY, *_SEND_ORDER_COLUMNS, "payload.seq", "is_birth")
    )
    lagged = SlicedSequences.balanced(
        sequenced, NODE_KEY, _SEND_ORDER_COLUMNS
    ).with_neighbours(
        lambda window: {"previous_seq": lag("seq").over(window)}, before=1
    )
    step = when(
        ~col("is_birth"), pmod(col("seq") - col("previous_seq"), SEQUENCE_LENGTH)
    )
    is_gap = step.between(2, SEQUENCE_LENGTH // 2)
    return lagged.groupBy(*NODE_KEY).agg(
        F.count("*").alias("message_count"),
        count_if("is_birth").alias("birth_count"),
        count_if(step == 0).alias("repeat_count"),
        count_if(is_gap).alias("gap_count"),
        count_if(step > SEQUENCE_LENGTH // 2).alias("backward_count"),
        F.sum(when(is_gap, step - 1).otherwise(0)).alias("lost_count"),
    )


def build_online_sessions(messages: DataFrame) -> DataFrame:
    """Build each device's online sessions, from DBIRTH to the next DDEATH, NDEATH or NBIRTH.

    Running counts of prior node resets and device deaths split a device's messages into segments
    that contain at most one session, so a single aggregation can summarise them.
    """
    device_key = (*NODE_KEY, "device_name")
    message_type = col("message_type")
    is_reset = message_type.isin("NBIRTH", "NDEATH")
    is_death = message_type == "DDEATH"
    events = (
        _get_node_messages(messages)
        .filter(
            is_reset
            | (
                message_type.isin("DBIRTH", "DDEATH", "DDATA")
                & all_not_null("device_name")
            )
        )
        .select(*device_key, *_SEND_ORDER_COLUMNS, message_type)
    )
    events = materialize(
        SlicedSequences.balanced(events, NODE_KEY, _SEND_ORDER_COLUMNS).with_running(
            totals={"resets": is_reset.cast("long")}
        )
    )
    device_events = SlicedSequences.balanced(
        events.filter(~is_reset), device_key, _SEND_ORDER_COLUMNS
    ).with_running(
        totals={
            "deaths": is_death.cast("long"),
            "data_so_far": (message_type == "DDATA").cast("long"),
        }
    )
    end_event = struct(col("sent_ms").alias("end_ms"), message_type.alias("ended_by"))
    segments = device_events.groupBy(
        *device_key, "resets", col("deaths") - is_death.cast("long")
    ).agg(
        F.min(
            when(message_type == "DBIRTH", struct(*_SEND_ORDER_COLUMNS, "data_so_far"))
        ).alias("birth"),
        F.min(when(is_death, end_event)).alias("death"),
        F.max("data_so_far").alias("data_so_far"),
    )
    next_resets = events.filter(is_reset).select(
        *NODE_KEY, (col("resets") - 1).alias("resets"), end_event.alias("reset")
    )
    return (
        join_lookup(
            segments.filter(all_not_null("birth")),
            next_resets,
            [*NODE_KEY, "resets"],
            "left",
        )
        .withColumn("end", coalesce("death", "reset"))
        .select(
            col("birth.message_id").alias("birth_id"),
            *device_key,
            col("birth.sent_ms").alias("start_ms"),
            "end.*",
            (col("data_so_far") - col("birth.data_so_far")).alias("data_count"),
        )
    )


def compute_availability(messages: DataFrame) -> DataFrame:
    """Compute each device's uptime ratio between its first session start and last session end.

    An open session counts up to its node's last message. ``crash_count`` is the number of sessions
    ended by an NBIRTH with no preceding death message.
    """
    last_seen = (
        _get_node_messages(messages)
        .groupBy(*NODE_KEY)
        .agg(F.max("sent_ms").alias("last_ms"))
    )
    sessions = join_lookup(build_online_sessions(messages), last_seen, NODE_KEY)
    start = col("start_ms").cast("double")
    end = coalesce("end_ms", "last_ms").cast("double")
    uptime_ms = F.sum(end - start)
    return sessions.groupBy(*NODE_KEY, "device_name").agg(
        F.count("*").alias("session_count"),
        count_if(col("ended_by") == "NBIRTH").alias("crash_count"),
        bool_or(isnull("end_ms")).alias("is_online"),
        (uptime_ms / to_millis(HOUR)).alias("online_hours"),
        try_divide(uptime_ms, F.max(end) - F.min(start)).alias("availability"),
    )


def compute_reporting_cadence(
    readings: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Compute each series' median reporting interval and estimate its missed reports.

    The median is rounded up to tenths of a second. An interval of about n times the median counts
    as n - 1 missed reports. Machine downtime is excluded: a node with multiple series is considered
    down when none of them reports for longer than ``max_gap``.
    """
    resolution = to_micros(timedelta(seconds=0.1))
    node = struct(*(get_segment(name).alias(name) for name in NODE_KEY))
    reports = filter_finite_readings(readings).select(
        "timestamp_rx", *SERIES_KEY, node.alias("node")
    )
    num_partitions = estimate_task_count(readings)
    points = to_sequences(reports).without_ties(
        num_partitions, F.max("node").alias("node")
    )
    lagged = points.with_neighbours(
        lambda window: {
            "previous": lag("timestamp_rx").over(window),
            "same_node": col("node") == lag("node").over(window),
        },
        before=1,
    )
    gap = micros_between("previous", "timestamp_rx")
    # Only long intervals can contain downtime. The rest are counted by length and skip the join.
    is_long = col("same_node") & (gap > to_micros(max_gap))
    gaps = lagged.filter(all_not_null("previous")).select(
        *SERIES_KEY,
        utc_date("timestamp_rx").alias("day"),
        when(is_long, gap).otherwise(ceil(gap / resolution) * resolution).alias("gap"),
        when(is_long, col("node")).alias("node"),
        when(is_long, slot_index("previous", max_gap)).alias("start"),
        when(is_long, slot_index("timestamp_rx", max_gap)).alias("end"),
    )
    gaps = (
        gaps.repartition(num_partitions, *SERIES_KEY, "day")
        .groupBy(gaps.columns)
        .count()
    )
    gaps = gaps.withColumn("is_long", with_pushdown_barrier(all_not_null("start")))
    long_gaps = gaps.filter("is_long")
    downtime = _compute_cumulative_downtime(points.rows, max_gap)
    for slot in ("start", "end"):
        long_gaps = join_lookup(
            long_gaps,
            downtime.toDF("node", slot, f"off_at_{slot}"),
            ["node", slot],
            "left",
        )
    uptime = col("gap") - zeroifnull(col("off_at_end") - col("off_at_start"))
    # A day's intervals sum to about one day, which bounds the number of distinct lengths.
    intervals = (
        long_gaps.unionByName(gaps.filter("NOT is_long"), allowMissingColumns=True)
        .repartition(num_partitions, *SERIES_KEY)
        .groupBy(*SERIES_KEY, ceil(col("gap") / resolution), ceil(uptime / resolution))
        .agg(F.sum("count"))
        .toDF(*SERIES_KEY, "tenths", "running", "count")
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    count = F.sum("count")
    reaches_median = 2 * count.over(series_window.orderBy("tenths")) >= count.over(
        series_window
    )
    missed = greatest(floor(col("running") / col("usual") - 0.5), lit(0))
    return (
        intervals.withColumn("candidate", when(reaches_median, col("tenths")))
        .withColumn("usual", F.min("candidate").over(series_window))
        .groupBy(*SERIES_KEY, (col("usual") / 10).alias("usual_seconds"))
        .agg(
            count.alias("interval_count"),
            F.sum(missed * col("count")).alias("missed_reports"),
        )
    )


def _compute_cumulative_downtime(points: DataFrame, max_gap: timedelta) -> DataFrame:
    """Compute cumulative downtime (``time_off``, in microseconds) per node and non-empty slot."""
    # A non-nullable join key avoids inferred null filters, so both sides can reuse one scan.
    points = points.withColumn("slot", zeroifnull(slot_index("timestamp_rx", max_gap)))
    series_hash = xxhash64(*SERIES_KEY)
    slots = points.groupBy("node", "slot").agg(
        *(
            agg_fn("timestamp_rx").alias(name)
            for name, agg_fn in (("first", F.min), ("last", F.max))
        ),
        *(
            agg_fn(series_hash).alias(name)
            for name, agg_fn in (("one", F.min), ("other", F.max))
        ),
    )
    node_window = Window.partitionBy("node")
    gap = micros_between(lag("last").over(node_window.orderBy("slot")), "first")
    has_multiple_series = F.min("one").over(node_window) != F.max("other").over(
        node_window
    )
    has_node_key = all_not_null("node.group_id", "node.edge_node")
    is_downtime = has_node_key & has_multiple_series & (gap > to_micros(max_gap))
    return slots.withColumn("off", when(is_downtime, gap).otherwise(0)).select(
        "node", "slot", F.sum("off").over(node_window.orderBy("slot")).alias("time_off")
    )


def _get_node_messages(messages: DataFrame) -> DataFrame:
    timestamped = messages.withColumn("sent_ms", col("payload.timestamp")).filter(
        all_not_null("sent_ms")
    )
    return with_segments(with_node(timestamped), "message_type", "device_name")
