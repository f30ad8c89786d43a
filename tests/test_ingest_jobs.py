"""Tests for the bridge, ingest and backfill jobs run from config files, including restart recovery."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from gaugeline import schemas
from gaugeline.jobs.bridge import publish_to_kafka
from gaugeline.sources.inputs import Source, from_kafka
from gaugeline.sources.layouts import readings_table
from gaugeline.sources.tables import Table
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    START,
    START_MS,
    TOPIC,
    timestamp_at,
    envelope,
    create_dataframe,
    metric,
    payload,
    reading,
)
from tests.support.stops import remove_last_commit, stop_after_commits


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a text file to the inbox with one envelope per device name."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_envelopes(*device_names):
        lines = [
            envelope(payload(metrics=[metric(name=name)])) + "\n"
            for name in device_names
        ]
        staging_file = tmp_path / "draft"
        staging_file.write_text("".join(lines))
        staging_file.rename(inbox / f"{len(list(inbox.iterdir()))}.txt")

    return write_envelopes


@pytest.fixture
def ingest_settings(tmp_path):
    return {
        "source": {"format": "text", "path": f"{tmp_path}/inbox"},
        "table": f"{tmp_path}/readings",
        "checkpoint": f"{tmp_path}/ingest",
        "drain": True,
    }


@pytest.fixture
def stored_names(spark, tmp_path):
    return lambda: sorted(
        row.device_name
        for row in readings_table(spark, f"{tmp_path}/readings").read().collect()
    )


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize("shared_table", [False, True])
def test_restart_does_not_lose_or_duplicate_rows(
    spark, run_job, deliver, ingest_settings, stored_names, shared_table
):
    ingest_settings["shared_table"] = shared_table
    for device_names in ("aa", "b"):
        deliver(*device_names)
        run_job("ingest", ingest_settings)
    remove_last_commit(ingest_settings["checkpoint"])
    deliver("c")
    run_job("ingest", ingest_settings)
    assert stored_names() == ["a", "a", "b", "c"]
    assert spark.read.parquet(ingest_settings["table"]).count() == 4


def test_late_file_with_old_mtime_is_ingested_after_restart(
    run_job, tmp_path, deliver, ingest_settings, stored_names
):
    deliver("new")
    run_job("ingest", ingest_settings)
    deliver("old")
    os.utime(tmp_path / "inbox" / "1.txt", (time.time() - 31 * 86_400,) * 2)
    run_job("ingest", ingest_settings)
    assert stored_names() == ["new", "old"]


def test_writes_hidden_by_file_sink_metadata_log_are_rejected(
    run_job, tmp_path, deliver, ingest_settings
):
    deliver("a")
    run_job("ingest", ingest_settings)
    with pytest.raises(ValueError, match="empty folder"):
        run_job("ingest", ingest_settings | {"checkpoint": f"{tmp_path}/other"})
    retention_settings = {"archive": f"{tmp_path}/archive", "cutoff": "2024-02-01"}
    with pytest.raises(ValueError, match="shared table"):
        run_job("retention", retention_settings | {"table": ingest_settings["table"]})


def test_ingest_retries_when_source_is_missing_at_startup(
    run_job, tmp_path, deliver, ingest_settings, stored_names
):
    deliver("a")
    ingest_settings["source"]["path"] = f"{tmp_path}/later"
    with pytest.raises(AnalysisException):
        run_job("ingest", ingest_settings)
    with mock.patch("gaugeline.streaming.runner.time") as mock_time:
        mock_time.sleep.side_effect = lambda _: (tmp_path / "inbox").rename(
            tmp_path / "later"
        )
        run_job("ingest", ingest_settings | {"retries": 3})
    assert stored_names() == ["a"]


def test_empty_micro_batch_is_not_written_or_printed(
    run_job, deliver, ingest_settings, capsys
):
    deliver()
    run_job("ingest", ingest_settings | {"verbose": True})
    assert capsys.readouterr().out == ""
    assert not list(Path(ingest_settings["table"]).rglob("*.parquet"))
    deliver("a name that is far longer than the twenty characters of a usual preview")
    run_job("ingest", ingest_settings | {"verbose": True})
    assert "twenty characters of a usual preview" in capsys.readouterr().out


def test_ingest_reconnects_until_retries_are_exhausted(
    run_job, deliver, ingest_settings, stored_names
):
    deliver("a")
    ingest_settings["shared_table"] = True
    original_append = Table.append
    pending_errors = [OSError("unreachable")] * 4

    def flaky_append(*args):
        if pending_errors:
            raise pending_errors.pop()
        original_append(*args)

    with mock.patch.object(Table, "append", flaky_append):
        with pytest.raises(StreamingQueryException):
            run_job("ingest", ingest_settings | {"retries": 1, "retry_seconds": 0.01})
        run_job("ingest", ingest_settings | {"retries": 2, "retry_seconds": 0.01})
    assert stored_names() == ["a"]


def test_backfill_loads_each_file_once(run_job, tmp_path, deliver, stored_names):
    settings = {"archive": f"{tmp_path}/inbox", "table": f"{tmp_path}/readings"}
    deliver("a", "a")
    with stop_after_commits(1):
        run_job("backfill", settings)
    deliver("b")
    run_job("backfill", settings)
    run_job("backfill", settings | {"archive": f"file://{tmp_path}/inbox/"})
    assert stored_names() == ["a", "a", "b"]
    assert {path.name for path in tmp_path.glob("readings/*=*")} == {
        "receive_date=2024-01-01"
    }


def test_replay_merge_inserts_each_new_sample_once(
    spark, run_job, tmp_path, stored_names
):
    readings_table(spark, f"{tmp_path}/readings").append(
        create_dataframe(spark, [reading(measure=None, device_name="a")] * 2)
    )
    replay_rows = [
        (envelope_id, envelope(payload(metrics=[metric(name=name)])))
        for envelope_id, name in enumerate("abb")
    ]
    create_dataframe(
        spark, replay_rows, "envelope_id BIGINT, value STRING"
    ).write.parquet(f"{tmp_path}/replay")
    for _ in range(2):
        run_job(
            "replay-merge",
            {"source": {"path": f"{tmp_path}/replay"}, "table": f"{tmp_path}/readings"},
        )
        assert stored_names() == ["a", "a", "b"]


def test_replay_export_round_trips_through_ingest(
    spark, run_job, tmp_path, ingest_settings
):
    readings_df = create_dataframe(
        spark,
        [
            reading(description='line\nbreak "quoted" \\ °'),
            reading(timestamp_at(days=1)),
        ],
    )
    readings_df.write.parquet(f"{tmp_path}/old")
    run_job(
        "replay-export",
        {"source": {"path": f"{tmp_path}/old"}, "table": f"{tmp_path}/inbox"},
    )
    run_job("ingest", ingest_settings)
    assert_same_rows(
        readings_table(spark, ingest_settings["table"]).read(), readings_df
    )


@pytest.mark.parametrize("shared_table", [False, True])
def test_monitor_streams_from_ingested_and_clean_tables_after_batch_replay(
    run_job, tmp_path, deliver, ingest_settings, shared_table
):
    monitor_settings = {
        "monitor": "latest_readings",
        "source": {"format": "table", "path": ingest_settings["table"]},
        "folder": f"{tmp_path}/latest",
        "checkpoint": f"{tmp_path}/follower",
        "drain": True,
    }
    for _ in range(2):
        deliver("a")
        run_job("ingest", ingest_settings | {"shared_table": shared_table})
        remove_last_commit(ingest_settings["checkpoint"])
        latest_df = run_job("monitor", monitor_settings)
    assert_same_rows(latest_df.select("device_name", "reading_count"), [("a", 2)])

    clean_source = {"format": "table", "path": f"{tmp_path}/clean"}
    clean_settings = {
        "table": clean_source["path"],
        "quarantine": f"{tmp_path}/incomplete",
    }
    run_job("clean", clean_settings | {"source": monitor_settings["source"]})
    path_overrides = {
        "folder": f"{tmp_path}/second",
        "checkpoint": f"{tmp_path}/second-follower",
    }
    latest_df = run_job(
        "monitor", monitor_settings | path_overrides | {"source": clean_source}
    )
    assert_same_rows(latest_df.select("device_name", "reading_count"), [("a", 2)])


def make_packet(metric_name, topic=TOPIC):
    """Build a packet with a single metric whose only field is a one-character name."""
    return (topic, b"\x12\x03\x0a\x01" + metric_name.encode(), START)


def test_launch_starts_fresh_then_resumes_from_checkpoint(
    spark, run_job, tmp_path, ingest_settings, stored_names
):
    def append_packets(*packets):
        create_dataframe(spark, packets, schemas.PACKETS).write.mode("append").parquet(
            f"{tmp_path}/packets"
        )

    feed = {"format": "table", "path": f"{tmp_path}/feeds"}
    bridge_settings = {
        "source": {"path": f"{tmp_path}/packets"},
        "group": "site",
        "feed": feed,
        "quarantine": f"{tmp_path}/undecodable",
        "checkpoint": f"{tmp_path}/bridge",
        "drain": True,
    }
    (tmp_path / "bridge.json").write_text(json.dumps(bridge_settings))
    (tmp_path / "ingest.json").write_text(
        json.dumps(ingest_settings | {"source": feed, "group": "site"})
    )
    launch_settings = {"bridge": "bridge.json", "ingest": "ingest.json"}

    readings_table(spark, ingest_settings["table"]).append(
        create_dataframe(spark, [reading(device_name="stale")])
    )
    # The truncated payload is synthetic test data.
    append_packets(
        make_packet("a"),
        make_packet("x", "spBv1.0/SITE/DDATA/n"),
        (TOPIC, b"\x12\x03", START),
        (TOPIC, None, None),
    )
    run_job("launch", launch_settings)
    assert stored_names() == ["a"]
    for name, stage in zip("bcd", ("bridge", "bridge/quarantine", "ingest")):
        remove_last_commit(f"{tmp_path}/{stage}")
        append_packets(make_packet(name))
        run_job("launch", launch_settings)
    assert stored_names() == ["a", "b", "c", "d"]

    fresh_launch_settings = {
        "bridge": bridge_settings | {"checkpoint": f"{tmp_path}/new-bridge"},
        "ingest": "ingest.json",
    }
    with pytest.raises(ValueError, match="fresh bridge"):
        run_job("launch", fresh_launch_settings)
    ingest_overrides = {
        "source": feed,
        "group": "site",
        "checkpoint": f"{tmp_path}/new-ingest",
    }
    run_job(
        "launch", fresh_launch_settings | {"ingest": ingest_settings | ingest_overrides}
    )
    assert stored_names() == ["a", "b", "c", "d"]
    assert_same_rows(
        Table(spark, bridge_settings["quarantine"], "status STRING").read(),
        [("malformed",), ("missing",)],
    )


def test_continuous_launch_runs_both_stages_until_one_is_stopped(
    spark, run_job, tmp_path, ingest_settings, stored_names
):
    feed = {"format": "table", "path": f"{tmp_path}/feeds"}
    launch_settings = {
        "bridge": {
            "source": {"path": f"{tmp_path}/packets"},
            "group": "site",
            "feed": feed,
            "quarantine": f"{tmp_path}/undecodable",
            "checkpoint": f"{tmp_path}/bridge",
        },
        "ingest": ingest_settings | {"source": feed, "group": "site", "drain": False},
    }
    create_dataframe(spark, [make_packet("a")], schemas.PACKETS).write.parquet(
        f"{tmp_path}/packets"
    )
    with ThreadPoolExecutor(1) as pool:
        launch_future = pool.submit(run_job, "launch", launch_settings)
        try:
            wait_until(lambda: stored_names() == ["a"])
        finally:
            spark.streams.active[0].stop()
        launch_future.result(timeout=60)
    assert not spark.streams.active


def test_route_quarantines_unroutable_messages_and_supports_any_group_name(
    spark, run_job, tmp_path, ingest_settings, stored_names
):
    def make_message(message_id, group):
        return (
            message_id,
            f"spBv1.0/{group}/DDATA/n",
            {"metrics": [{"name": group}], "timestamp_rx": START_MS},
        )

    messages = [
        make_message(1, "Süd *"),
        make_message(2, "Süd +"),
        make_message(3, ""),
        (4, TOPIC, None),
    ]
    create_dataframe(spark, messages, schemas.MESSAGES).write.parquet(
        f"{tmp_path}/messages"
    )
    feed = {"format": "table", "path": f"{tmp_path}/feeds"}
    route_settings = {
        "source": {"path": f"{tmp_path}/messages"},
        "feed": feed,
        "quarantine": f"{tmp_path}/aside",
        "load": "monday",
    }
    run_job("route", route_settings)
    run_job("route", route_settings)
    run_job("ingest", ingest_settings | {"source": feed, "group": "Süd *"})
    assert stored_names() == ["Süd *"]
    assert len(list(Path(feed["path"]).glob("feed=*/load=*"))) == 2
    quarantined_df = Table(
        spark, route_settings["quarantine"], "message_id BIGINT, reason STRING"
    ).read()
    assert_same_rows(quarantined_df, [(3, "no group"), (4, "no payload")])


def test_from_kafka_parses_envelopes_packets_and_json_rows(spark):
    kafka_df = create_dataframe(
        spark,
        [(TOPIC.encode(), b'{"measure": 2}', START)],
        "key BINARY, value BINARY, timestamp TIMESTAMP",
    )
    assert_same_rows(from_kafka(kafka_df, schemas.ENVELOPES), [('{"measure": 2}',)])
    assert_same_rows(
        from_kafka(kafka_df, schemas.PACKETS), [(TOPIC, b'{"measure": 2}', START)]
    )
    assert_same_rows(from_kafka(kafka_df, "measure FLOAT, unit STRING"), [(2.0, None)])


def test_kafka_source_subscribes_to_group_topic(spark):
    kafka_source = Source(
        format="kafka", path="feeds.", options={"startingOffsets": "latest"}
    )
    kafka_df = create_dataframe(spark, [(envelope().encode(),)], "value BINARY")
    with mock.patch.object(
        DataStreamReader, "load", return_value=kafka_df
    ) as mock_load:
        assert_same_rows(kafka_source.subscribe(spark, "site"), [(envelope(),)])
    options = mock_load.call_args.kwargs
    assert (options["subscribe"], options["startingOffsets"]) == (
        "feeds.site",
        "latest",
    )


def test_publish_to_kafka_writes_envelopes_to_group_topic(spark):
    kafka_sink = Source(format="kafka", path="feeds.", options={"kafka.acks": "all"})
    envelopes_df = create_dataframe(spark, [("site", envelope())], schemas.FEEDS)
    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        publish_to_kafka(envelopes_df, kafka_sink)
    (writer,) = mock_save.call_args.args
    assert_same_rows(writer._df, [("feeds.site", envelope())])


def test_single_file_log_is_decoded_in_parallel_with_bounded_file_count(
    spark, run_job, ingest_settings, tmp_path
):
    timestamps_ms = [START_MS + minute * 60_000 for minute in range(10 * 24 * 60)]
    log_table = pa.table(
        {
            "value": [
                envelope(payload(timestamp_rx=time_ms)) for time_ms in timestamps_ms
            ]
        }
    )
    pq.write_table(log_table, tmp_path / "log.parquet")
    settings = ingest_settings | {"source": {"path": f"{tmp_path}/log.parquet"}}
    run_job("ingest", settings)
    run_job("ingest", settings)

    stored_df = spark.read.parquet(settings["table"])
    timestamp_rows = stored_df.selectExpr("unix_millis(timestamp_rx)").collect()
    assert sorted(time_ms for (time_ms,) in timestamp_rows) == timestamps_ms
    partition_ids = [Path(file).name.split("-")[1] for file in stored_df.inputFiles()]
    assert (
        len(set(partition_ids)) == min(4, spark.sparkContext.defaultParallelism)
        and len(partition_ids) <= 13
    )
