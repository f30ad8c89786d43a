"""Tests that jobs minimize shuffles and keep the rows per task bounded as the input grows."""

import gzip
import json
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from gaugeline.operators import partitioning, rollups, transport
from tests.support.compare import assert_same_rows
from tests.support.rows import START, timestamp_at, create_dataframe, reading


@pytest.fixture
def writes(monkeypatch, capsys):
    """Capture the output path and physical plan of each write."""
    captured_writes = []

    def capture_plan(write):
        def wrapper(writer, path, *args, **kwargs):
            capsys.readouterr()
            writer._df.explain()
            captured_writes.append((path, capsys.readouterr().out))
            write(writer, path, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_plan(getattr(DataFrameWriter, name))
        )
    return captured_writes


@pytest.fixture
def delivery(spark, tmp_path):
    """Return a function that writes readings to Parquet and returns their source config."""

    def write_source(name, rows):
        create_dataframe(spark, rows).write.parquet(f"{tmp_path}/{name}")
        return {"path": f"{tmp_path}/{name}"}

    return write_source


@pytest.fixture
def fleet(monkeypatch):
    """Return ten hourly readings for each of 200 devices, lowering the task size to fill 40 tasks."""
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 50)
    return [
        reading(timestamp_at(hours=n % 10), n, device_name=f"probe{n // 10}")
        for n in range(2000)
    ]


def count_shuffles(writes, output_dir):
    """Return the shuffle count of each write under ``output_dir``."""
    return [
        plan.count("Exchange") for path, plan in writes if path.startswith(output_dir)
    ]


def is_repartitioned_before_buffering(plan, tasks):
    """Return whether the scan is repartitioned to ``tasks`` partitions before any aggregate or sort."""
    scan_stage = plan.rpartition("Exchange")[2]
    return f", {tasks}), REPARTITION" in scan_stage and not re.search(
        "Aggregate|Sort", scan_stage
    )


def test_small_tasks_only_tightens_session_config_and_restores_it_on_failure(spark):
    config_keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions")
    original_values = list(map(spark.conf.get, config_keys))
    with pytest.raises(OSError), partitioning.small_tasks(spark):
        assert list(map(spark.conf.get, config_keys)) == [
            str(2**23),
            original_values[1],
        ]
        raise OSError("made up for the test")
    assert list(map(spark.conf.get, config_keys)) == original_values


def test_cycle_shuffles_stored_rollups_once_and_compresses_export(
    run_job, tmp_path, delivery, writes
):
    settings = {
        name: f"{tmp_path}/{name}" for name in ("readings", "rollups", "exports")
    }
    settings |= {"cutoff": "2024-01-02", "grains": {"second": True}}
    loads = {
        "first": [reading(START, 1)],
        "late": [reading(START, 3), reading(timestamp_at(days=1), 7)],
    }
    for name, rows in loads.items():
        result_df = run_job(
            "cycle", settings | {"source": delivery(name, rows), "load": name}
        )
    assert_same_rows(
        result_df.select("mean_measure", "raw_count"), [(2.0, 0), (7.0, 1)]
    )
    files = tmp_path.glob("exports/*/part-*")
    lines = [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert sorted(json.loads(line)["MEAN_MEASURE"] for line in lines) == [2.0, 7.0]
    assert count_shuffles(writes, settings["exports"]) == [0, 0]
    assert count_shuffles(writes, settings["rollups"]) == [0, 0, 1, 0]


def test_upsert_uses_one_shuffle_and_no_joins(run_job, tmp_path, delivery, writes):
    settings = {name: f"{tmp_path}/{name}" for name in ("rollups", "conflicts")}
    settings |= {"grains": {"second": True}}
    loads = {
        "first": [reading(START, 1), reading(timestamp_at(seconds=1), 2)],
        "second": [
            *(
                reading(time, 5)
                for time in (
                    START,
                    timestamp_at(seconds=1),
                    timestamp_at(seconds=2),
                    timestamp_at(days=1),
                )
            ),
            reading(timestamp_at(seconds=1), unit="mV"),
        ],
    }
    for name, rows in loads.items():
        result_df = run_job(
            "rollup-upsert", settings | {"readings": delivery(name, rows)}
        )
    assert_same_rows(
        result_df.select("mean_measure", "outcome"),
        [(5.0, "replaced"), (2.0, "kept"), (5.0, "inserted"), (5.0, "inserted")],
    )
    assert count_shuffles(writes, settings["rollups"])[-2:] == [1, 0]
    assert not any("Join" in plan for _, plan in writes)


def test_replay_export_is_compressed_and_can_be_ingested(
    spark, run_job, tmp_path, delivery
):
    rows = [reading(timestamp_at(seconds=second), second) for second in range(1000)]
    settings = {"source": delivery("stored", rows), "table": f"{tmp_path}/replay"}
    lines = run_job("replay-export", settings).collect()
    compressed_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("replay/*/part-*")
    )
    assert 0 < compressed_bytes < sum(len(line) for (line,) in lines) / 5
    ingest_settings = {name: f"{tmp_path}/{name}" for name in ("table", "checkpoint")}
    source = {"format": "text", "path": f"{tmp_path}/replay/load=all"}
    run_job("ingest", ingest_settings | {"source": source, "drain": True})
    assert_same_rows(
        spark.read.parquet(ingest_settings["table"]).select(*rows[0]),
        create_dataframe(spark, rows),
    )


def test_series_rollup_scales_partitions_with_bucket_count(spark, fleet):
    readings_df = create_dataframe(spark, fleet)
    column_args = {"time": "timestamp_rx", "keys": ["device_name"]}
    result_df = rollups.roll_up_series(readings_df, **column_args, measure="measure")
    expected_df = rollups.with_mean(rollups.summarize(readings_df, **column_args))
    assert_same_rows(
        result_df, expected_df.select("timestamp_rx", *result_df.columns[1:])
    )
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 20


def test_rollup_write_avoids_shuffle_and_limits_file_count(
    run_job, tmp_path, delivery, writes
):
    rows = [
        reading(timestamp_at(days=n % 10), device_name=f"probe{n // 10}")
        for n in range(500)
    ]
    settings = {name: f"{tmp_path}/{name}" for name in ("rollups", "conflicts")}
    result_df = run_job("rollup", settings | {"readings": delivery("readings", rows)})
    assert result_df.count() == 4 * 500 + 2 * 50
    assert count_shuffles(writes, settings["rollups"]) == [0]
    assert len(list(tmp_path.glob("rollups/grain=second/*/*.parquet"))) <= 11


def test_refresh_shuffles_only_when_merging_with_stored_rollups(
    run_job, tmp_path, delivery, writes
):
    settings = {"rollups": f"{tmp_path}/rollups", "grains": {"minute": True}}
    for load_id, day in enumerate((0, 1, 1)):
        source = delivery(f"load{load_id}", [reading(timestamp_at(days=day), load_id)])
        result_df = run_job(
            "rollup-refresh", settings | {"readings": source, "load": load_id}
        )
    assert_same_rows(
        result_df.select("mean_measure", "refreshed"), [(0.0, False), (1.5, True)]
    )
    assert count_shuffles(writes, settings["rollups"]) == [0, 0, 0, 0, 1, 0]


def test_reporting_cadence_repartitions_before_computing_intervals(
    spark, fleet, capsys
):
    result_df = transport.compute_reporting_cadence(create_dataframe(spark, fleet))
    result_df.explain()
    assert is_repartitioned_before_buffering(capsys.readouterr().out, 40)
    assert_same_rows(result_df.drop("device_name", "unit"), [(3600.0, 9, 0)] * 200)


def test_sliding_windows_scale_partitions_with_micro_batch_size(
    run_job, tmp_path, delivery, fleet, writes
):
    settings = {name: f"{tmp_path}/{name}" for name in ("folder", "checkpoint")}
    settings |= {
        "monitor": "sliding_stats",
        "source": delivery("readings", fleet),
        "drain": True,
    }
    assert run_job("monitor", settings).count() == 3 * len(fleet)
    (plan,) = (plan for _, plan in writes if "Aggregate" in plan)
    assert (
        is_repartitioned_before_buffering(plan, 40)
        and "ENSURE_REQUIREMENTS" not in plan
    )


def test_deduplication_scales_partitions_with_input_size(
    run_job, tmp_path, delivery, fleet, writes
):
    settings = {"source": delivery("readings", fleet * 2), "table": f"{tmp_path}/table"}
    assert_same_rows(
        run_job("dedupe", settings).groupBy("copies").count(), [(2, len(fleet))]
    )
    _, plan = writes[-1]
    assert (
        ", 80), ENSURE_REQUIREMENTS" in plan
        and "partial_min" in plan.rpartition("Exchange")[2]
    )
