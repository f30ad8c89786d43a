"""Test that monitor results are independent of micro-batching, arrival order and restarts."""

import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gaugeline.jobs.monitor import MonitorSettings, open_monitor, run_monitor
from gaugeline.plans import monitors
from gaugeline.sources.inputs import Source, dataset_source
from gaugeline.streaming.alarms import RangeAlarms
from gaugeline.streaming.pressure import PressureLift
from gaugeline.streaming.sessions import NodeSessions, RedeliveryFilter, SilenceAlerts
from gaugeline.streaming.summaries import OnTimeWindows
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import START, START_MS, timestamp_at, create_dataframe, reading
from tests.support.stops import stop_after_commits

# Maps each monitor to its source table and the reference SQL for its result.
MONITORS = {
    "rollups": ("envelopes", monitors.LIVE_ROLLUPS_SQL),
    "sliding_stats": ("readings", monitors.SLIDING_STATS_SQL),
    "timely_windows": ("readings", monitors.ON_TIME_WINDOWS_SQL),
    "latest_readings": ("readings", monitors.LATEST_READINGS_SQL),
    "redeliveries": ("bridge_messages", monitors.DEDUPLICATED_MESSAGES_SQL),
    "node_sessions": ("readings", monitors.NODE_SESSIONS_SQL),
    "silence_alerts": ("readings", monitors.SILENCE_ALERTS_SQL),
    "range_alarms": ("readings", monitors.RANGE_ALARMS_SQL),
    "pressure_lift": ("readings", monitors.PRESSURE_LIFT_SQL),
}


def split_into_batches(table):
    """Split a table into earlier rows, later rows, and a random third that arrives late."""
    flattened = table.flatten()
    timestamp_cols = [
        name for name in flattened.column_names if name.endswith("timestamp_rx")
    ]
    sorted_indices = pc.sort_indices(
        flattened[timestamp_cols[0] if timestamp_cols else 0]
    ).to_pylist()
    late_indices = set(
        random.Random(8).sample(sorted_indices, len(sorted_indices) // 3)
    )
    on_time_indices = [index for index in sorted_indices if index not in late_indices]
    half = len(on_time_indices) // 2
    return [
        table.take(indices)
        for indices in (
            on_time_indices[:half],
            on_time_indices[half:],
            list(late_indices),
        )
    ]


@pytest.mark.parametrize("name", MONITORS)
def test_streaming_result_matches_batch_result(spark, awkward_dir, tmp_path, name):
    table, reference_sql = MONITORS[name]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    settings = MonitorSettings(
        monitor=name,
        source=Source(path=str(input_dir), options={"maxFilesPerTrigger": "1"}),
        devices=dataset_source(awkward_dir, "devices"),
        folder=str(tmp_path / "tables"),
        checkpoint=str(tmp_path / "checkpoint"),
        drain=True,
    )
    first_batch, second_batch, late_batch = split_into_batches(
        pq.read_table(f"{awkward_dir}/{table}.parquet")
    )
    pq.write_table(first_batch, input_dir / "1.parquet")
    run_monitor(spark, settings)
    pq.write_table(second_batch, input_dir / "2.parquet")
    # A restart retries the interrupted write first, so this loop interrupts each table's write.
    for commits in range(1, len(open_monitor(spark, settings).tables) + 1):
        with stop_after_commits(commits):
            run_monitor(spark, settings)
    pq.write_table(late_batch, input_dir / "3.parquet")
    assert_matches_sql(run_monitor(spark, settings), reference_sql, awkward_dir)


def test_monitor_reads_thresholds_from_settings(spark, run_job, tmp_path):
    create_dataframe(
        spark, [reading(START), reading(timestamp_at(seconds=91))]
    ).write.parquet(f"{tmp_path}/inbox")
    settings = {
        "monitor": "silence_alerts",
        "source": {"path": f"{tmp_path}/inbox"},
        "folder": f"{tmp_path}/tables",
        "checkpoint": f"{tmp_path}/checkpoint",
        "drain": True,
    }
    with pytest.raises(ValueError, match="max_silence"):
        run_job("monitor", settings | {"options": {"patience": 2}})
    alerts_df = run_job("monitor", settings | {"options": {"max_silence": 90}})
    assert_same_rows(
        alerts_df,
        [("probe", START, timestamp_at(seconds=90), timestamp_at(seconds=91))],
    )


def assert_monitor_steps(spark, monitor, steps, *columns):
    """Process each step's rows as a micro-batch and check the given result columns after each."""
    for batch_id, (rows, expected) in enumerate(steps):
        monitor.absorb(
            monitor.prepare(create_dataframe(spark, rows, monitor.input_schema)),
            f"batch-{batch_id}",
        )
        assert_same_rows(monitor.result().select(*columns), expected)


def test_silence_alert_is_raised_during_gap_and_retracted_by_late_data(spark, tmp_path):
    def make_other_reading(**offset):
        return reading(timestamp_at(**offset), device_name="other")

    steps = [
        ([], []),
        ([reading(START), make_other_reading(minutes=30)], []),
        ([make_other_reading(minutes=30, milliseconds=1)], [("probe", START, None)]),
        (
            [reading(timestamp_at(minutes=50))],
            [("probe", START, timestamp_at(minutes=50))],
        ),
        ([reading(timestamp_at(minutes=25))], []),
    ]
    assert_monitor_steps(
        spark,
        SilenceAlerts(spark, str(tmp_path)),
        steps,
        "device_name",
        "last_seen",
        "resumed_at",
    )


def test_range_alarm_is_raised_once_cleared_and_revised_by_late_data(spark, tmp_path):
    def make_readings(measure, *days):
        return [reading(timestamp_at(days=day), measure) for day in days]

    ranges_df = create_dataframe(
        spark,
        [("probe", "V", 0, 1)],
        "device_name STRING, unit STRING, low_bound FLOAT, high_bound FLOAT",
    )
    steps = [
        (make_readings(9, 10, 20), []),
        (make_readings(-9, 30, 40, 50, 60, 70), [(timestamp_at(days=30), None)]),
        (
            make_readings(9, 80) + make_readings(1, 90, 100, 110),
            [(timestamp_at(days=30), timestamp_at(days=110))],
        ),
        (make_readings(0, 25), [(timestamp_at(days=50), timestamp_at(days=110))]),
    ]
    assert_monitor_steps(
        spark,
        RangeAlarms(spark, str(tmp_path), ranges_df),
        steps,
        "raised_at",
        "cleared_at",
    )


def test_late_reading_merges_two_sessions(spark, tmp_path):
    steps = [
        (
            [reading(START), reading(timestamp_at(minutes=40))],
            [(START, 1, 1), (timestamp_at(minutes=40), 1, 1)],
        ),
        ([reading(timestamp_at(minutes=20), device_name=None)], [(START, 3, 1)]),
    ]
    assert_monitor_steps(
        spark,
        NodeSessions(spark, str(tmp_path)),
        steps,
        "started_at",
        "reading_count",
        "device_count",
    )


def test_micro_batch_prunes_unaffected_day_partitions(spark, tmp_path):
    monitor = NodeSessions(spark, str(tmp_path))
    monitor.absorb(
        monitor.prepare(
            create_dataframe(
                spark, [reading(timestamp_at(days=day)) for day in range(20)]
            )
        ),
        "history",
    )
    assert len(monitor.members.open_at(START_MS + 18 * 86_400_000).inputFiles()) == 2


def test_late_row_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    def make_batch(*day_node_pairs):
        readings = [
            reading(timestamp_at(days=day), topic=f"n/g/t/{node}")
            for day, node in day_node_pairs
        ]
        return monitor.prepare(create_dataframe(spark, readings))

    monitor = NodeSessions(spark, str(tmp_path))
    monitor.absorb(
        make_batch(*((day, node) for day in range(3) for node in range(20))), "history"
    )
    initial_files = set(tmp_path.glob("members/bucket*/*/*.parquet"))
    late_keys_df = create_dataframe(
        spark,
        [("g", "0", START_MS)],
        "group_id STRING, edge_node STRING, since_ms BIGINT",
    )
    assert (
        len(initial_files),
        len(monitor.members.reopen(late_keys_df).inputFiles()),
    ) == (12, 3)
    monitor.absorb(make_batch((0, 0)), "late")
    assert len(initial_files - set(tmp_path.glob("members/bucket*/*/*.parquet"))) == 3
    assert spark.read.parquet(f"{tmp_path}/sessions").count() == 60
    with pytest.raises(ValueError, match="buckets"):
        NodeSessions(spark, str(tmp_path), buckets=5)


def test_pressure_lift_joins_all_high_frequency_readings_across_micro_batches(
    spark, tmp_path
):
    def make_gauge_readings(description, deciseconds):
        return [
            reading(timestamp_at(seconds=n / 10), description=description, unit="kPa")
            for n in deciseconds
        ]

    steps = [
        (
            make_gauge_readings("Discharge header", range(200))
            + make_gauge_readings("Suction header", range(5)),
            200 * 5,
        ),
        (
            make_gauge_readings("Discharge header", range(100))
            + make_gauge_readings("Suction header", range(2)),
            300 * 7,
        ),
    ]
    expected = [(rows, [(0.0,)] * pair_count) for rows, pair_count in steps]
    assert_monitor_steps(spark, PressureLift(spark, str(tmp_path)), expected, "lift")


def test_unmatched_outlet_row_is_replaced_when_matches_arrive(spark, tmp_path):
    def make_gauge_reading(description, measure, seconds):
        return reading(
            timestamp_at(seconds=seconds), measure, description=description, unit="kPa"
        )

    steps = [
        ([make_gauge_reading("Discharge header", 10, 0)], [(None,)]),
        (
            [make_gauge_reading("Suction header", 3, 60)] * 2
            + [make_gauge_reading("Suction header", 4, 60.001)],
            [(7.0,)] * 2,
        ),
    ]
    assert_monitor_steps(spark, PressureLift(spark, str(tmp_path)), steps, "lift")


def test_late_arriving_original_delivery_replaces_its_duplicate(spark, tmp_path):
    def make_delivery(message_id, minutes):
        return (
            message_id,
            "topic",
            {"timestamp": 1, "timestamp_rx": START_MS + minutes * 60_000},
        )

    steps = [
        (
            [make_delivery(1, 60), make_delivery(2, 120), make_delivery(3, 181)],
            [(1,), (3,)],
        ),
        ([make_delivery(4, 0)], [(4,), (3,)]),
    ]
    assert_monitor_steps(
        spark, RedeliveryFilter(spark, str(tmp_path)), steps, "message_id"
    )


def test_future_dated_reading_is_diverted_unchanged_without_making_others_late(
    spark, tmp_path
):
    future_reading = reading(START, timestamp=timestamp_at(days=4000))
    monitor = OnTimeWindows(spark, str(tmp_path))
    assert_monitor_steps(
        spark,
        monitor,
        [([future_reading], [("ahead",)]), ([reading()], [("ahead",), ("on_time",)])],
        "status",
    )
    assert_same_rows(monitor.diverted.read(), create_dataframe(spark, [future_reading]))
