"""Tests that batch jobs run from config files are idempotent and recover from interruptions."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from gaugeline import schemas
from gaugeline.jobs.retention import read_archive
from gaugeline.operators.envelopes import encode_readings
from gaugeline.sources.inputs import Source
from gaugeline.sources.layouts import readings_table, rollups_table
from gaugeline.sources.tables import Table
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import START, timestamp_at, envelope, create_dataframe, reading
from tests.support.stops import stop_after_commits


@pytest.fixture
def readings(spark, tmp_path):
    return readings_table(spark, f"{tmp_path}/readings")


@pytest.fixture
def rollup_settings(tmp_path):
    return {
        "readings": {"format": "table", "path": f"{tmp_path}/readings"},
        "rollups": f"{tmp_path}/rollups",
        "conflicts": f"{tmp_path}/conflicts",
    }


def test_rollup_rerun_overwrites_only_enabled_grains(
    spark, run_job, readings, rollup_settings, capsys
):
    readings.append(create_dataframe(spark, [reading(START, 1)]))
    run_job("rollup", rollup_settings | {"grains": {"hour": True, "day": True}})
    readings.append(create_dataframe(spark, [reading(START, 3)]))
    rollups_df = run_job(
        "rollup",
        rollup_settings | {"grains": {"hour": True, "day": False}, "verbose": True},
    )
    assert_same_rows(
        rollups_df.select("batch", "mean_measure"), [("hour", 2.0), ("day", 1.0)]
    )
    assert "Drive motor" in capsys.readouterr().out


def test_conflicts_are_reported_before_any_rollup_is_written(
    spark, run_job, readings, rollup_settings
):
    readings.append(
        create_dataframe(
            spark, [reading(START), reading(timestamp_at(days=1), unit="mV")]
        )
    )
    with stop_after_commits(1):
        run_job("rollup", rollup_settings)
    assert_same_rows(
        Table(spark, rollup_settings["conflicts"], "batch STRING").read(),
        [("month",), ("year",)],
    )
    assert rollups_table(spark, rollup_settings["rollups"]).read().isEmpty()
    assert run_job("rollup", rollup_settings).count() == 12


def test_unknown_grain_is_rejected_before_any_write(run_job, rollup_settings, tmp_path):
    with pytest.raises(ValueError, match="fortnight"):
        run_job(
            "rollup", rollup_settings | {"grains": {"hour": True, "fortnight": True}}
        )
    assert [path.name for path in tmp_path.iterdir()] == ["settings.json"]


def test_upsert_preserves_history_and_quarantines_conflicts(
    spark, run_job, readings, rollup_settings
):
    def make_rollup_row(day, batch):
        return (
            timestamp_at(days=day),
            "probe",
            "old",
            "old",
            9.0,
            9.0,
            9.0,
            "old",
            batch,
        )

    history = [
        make_rollup_row(-400, "day"),
        make_rollup_row(0, "Day"),
        make_rollup_row(0, "day"),
        make_rollup_row(1, "day"),
    ]
    rollups_table(
        spark, rollup_settings["rollups"], schemas.ROLLUPS
    ).overwrite_partitions(create_dataframe(spark, history, schemas.KEYED_ROLLUPS))
    readings.append(
        create_dataframe(
            spark,
            [
                *(reading(timestamp_at(days=day)) for day in range(3)),
                reading(timestamp_at(days=1), unit="mV"),
            ],
        )
    )
    settings = rollup_settings | {"grains": {"day": True}}
    with stop_after_commits(1):
        run_job("rollup-upsert", settings)
    merged_df = run_job("rollup-upsert", settings)
    assert_same_rows(
        merged_df.select("timestamp_rx", "mean_measure", "outcome"),
        [
            (timestamp_at(days=-400), 9.0, "kept"),
            (START, 1.0, "replaced"),
            (timestamp_at(days=1), 9.0, "kept"),
            (timestamp_at(days=2), 1.0, "inserted"),
        ],
    )
    assert_same_rows(
        Table(spark, settings["conflicts"], "unit STRING").read(), [("V",), ("mV",)]
    )
    stored_rows = to_tuples(merged_df.drop("outcome"))
    assert_same_rows(run_job("rollup-upsert", settings).drop("outcome"), stored_rows)


def test_refresh_weights_readings_equally_and_counts_retried_load_once(
    spark, run_job, tmp_path
):
    def stage_load(load_id, rows):
        create_dataframe(spark, rows).write.parquet(f"{tmp_path}/load{load_id}")
        readings_source = {"path": f"{tmp_path}/load{load_id}"}
        return {
            "readings": readings_source,
            "rollups": f"{tmp_path}/rollups",
            "load": load_id,
            "grains": {"minute": True},
        }

    initial_df = run_job(
        "rollup-refresh",
        stage_load(1, [reading(timestamp_at(days=-9), 5), *[reading(START, 1)] * 3]),
    )
    second_load_settings = stage_load(2, [reading(timestamp_at(seconds=59), 5)])
    with stop_after_commits(1):
        run_job("rollup-refresh", second_load_settings)
    refreshed_df = run_job("rollup-refresh", second_load_settings)
    assert_same_rows(
        refreshed_df.select("mean_measure", "reading_count", "refreshed"),
        [(5.0, 1, False), (2.0, 4, True)],
    )
    assert len(set(initial_df.inputFiles()) & set(refreshed_df.inputFiles())) == 1


def test_refresh_prunes_partitions_outside_time_range(
    spark, run_job, tmp_path, readings
):
    readings.append(
        create_dataframe(
            spark,
            [reading(timestamp_at(hours=hour), hour) for hour in (0, 29, 30, 50, 51)],
        )
    )
    # Corrupt the first day's file so that the job fails if it scans that partition.
    (first_day_file,) = tmp_path.glob("readings/receive_date=2024-01-01/*/*.parquet")
    first_day_file.write_text("not parquet")
    settings = {
        "readings": {"format": "table", "path": readings.path},
        "rollups": f"{tmp_path}/rollups",
        "grains": {"year": True},
        "load": 1,
        "since": "2024-01-02T07:00+01:00",
        "until": "2024-01-03T03:00",
    }
    assert_same_rows(
        run_job("rollup-refresh", settings).select("mean_measure"), [(40.0,)]
    )


def test_each_request_is_exported_to_its_own_folder(
    spark, run_job, tmp_path, readings, rollup_settings
):
    readings.append(create_dataframe(spark, [reading(START, 0.1)]))
    run_job("rollup-upsert", rollup_settings)
    settings = {
        "rollups": {"format": "table", "path": rollup_settings["rollups"]},
        "exports": f"{tmp_path}/exports",
    }
    for _ in range(2):
        ((record_json,),) = to_tuples(run_job("fetch", settings, "HOUR"))
    ((error_json,),) = to_tuples(run_job("fetch", settings, "../hour"))
    assert (
        json.loads(record_json)["BATCH"],
        json.loads(record_json)["MEAN_MEASURE"],
    ) == ("hour", 0.1)
    assert error_json == '{"Error": "Data not found."}'
    assert len(list(Path(settings["exports"]).iterdir())) == 2


def test_export_recovers_from_interruption_at_any_stage(run_job, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.txt").write_text(f"{envelope()}\n\n")
    settings = {
        "source": {"format": "text", "path": f"{tmp_path}/inbox"},
        "folder": f"{tmp_path}/out",
    }
    for commits in (1, 2):
        with stop_after_commits(commits):
            run_job("export", settings)
    hourly_df = run_job("export", settings)
    assert_same_rows(
        hourly_df,
        [(START, "probe", "volt_probe", "Drive motor", 1.0, 1.0, 1.0, "V", "hour")],
    )
    assert (
        readings_table(hourly_df.sparkSession, f"{tmp_path}/out/readings")
        .read()
        .count()
        == 2
    )
    assert all("grain=hour" in file for file in hourly_df.inputFiles())


@pytest.mark.parametrize(
    "commits", [1, 2, 3], ids=["planned", "archived", "half removed"]
)
def test_retention_handles_interruption_and_late_data(
    spark, run_job, tmp_path, readings, commits
):
    retained_rows = [reading(timestamp_at(minutes=30)), reading(None)]
    readings.append(
        create_dataframe(
            spark,
            [reading(START, 1), reading(timestamp_at(days=-3), None), *retained_rows],
        )
    )
    settings = {
        "table": readings.path,
        "archive": f"{tmp_path}/archive",
        "cutoff": "2024-01-01T00:30",
    }
    with stop_after_commits(commits):
        run_job("retention", settings)
    readings_table(spark, readings.path).append(
        create_dataframe(spark, [reading(timestamp_at(minutes=1), 2)])
    )
    for _ in range(2):
        run_job("retention", settings)
        archive_df = read_archive(spark, settings["archive"])
        assert_same_rows(
            archive_df.select("timestamp_rx", "mean_measure", "reading_count"),
            [(START, 1.5, 2)],
        )
        assert_same_rows(
            readings_table(spark, readings.path).read(),
            create_dataframe(spark, retained_rows),
        )


def test_two_tables_can_share_an_archive(spark, run_job, tmp_path):
    settings = {"archive": f"{tmp_path}/archive", "cutoff": "2024-02-01"}
    for site, measure in {"north": 1, "south": 2}.items():
        table = readings_table(spark, f"{tmp_path}/{site}")
        table.append(create_dataframe(spark, [reading(START, measure)]))
        run_job("retention", settings | {"table": table.path})
    archive_df = read_archive(spark, settings["archive"])
    assert_same_rows(archive_df.select("mean_measure", "reading_count"), [(1.5, 2)])


def test_out_of_order_update_does_not_restore_deleted_device(spark, run_job, tmp_path):
    create_dataframe(spark, [("a",), ("b",)], schemas.DEVICES).write.parquet(
        f"{tmp_path}/devices"
    )
    update_batches = [
        [(2, timestamp_at(days=2), "remove", "a"), (3, None, "set", "b")],
        [(1, timestamp_at(days=1), "set", "a"), (4, START, "set", "c")],
    ]
    for batch_id, updates in enumerate(update_batches):
        create_dataframe(spark, updates, schemas.DEVICE_UPDATES).write.parquet(
            f"{tmp_path}/edits{batch_id}"
        )
    settings = {
        "devices": {"path": f"{tmp_path}/devices"},
        "table": f"{tmp_path}/merged",
        "quarantine": f"{tmp_path}/invalid",
    }
    for batch_id in (0, 0, 1):
        merged_df = run_job(
            "registry-merge",
            settings | {"source": {"path": f"{tmp_path}/edits{batch_id}"}},
        )
    assert_same_rows(
        merged_df.select("device_name", "update_id"), [("b", None), ("c", 4)]
    )
    assert_same_rows(
        Table(spark, settings["quarantine"], "update_id BIGINT").read(), [(3,)]
    )


def test_deduplication_is_idempotent(spark, run_job, readings):
    null_key_row = reading(device_name=None)
    readings.append(
        create_dataframe(
            spark,
            [
                reading(),
                reading(timestamp_at(days=1), timestamp=START),
                null_key_row,
                null_key_row,
            ],
        )
    )
    in_place_settings = {
        "source": {"format": "table", "path": readings.path},
        "table": readings.path,
    }
    for _ in range(2):
        assert_same_rows(
            run_job("dedupe", in_place_settings).drop("copies"),
            create_dataframe(spark, [reading(), null_key_row, null_key_row]),
        )


def test_unpublishable_measures_are_quarantined_with_reason(spark, run_job, tmp_path):
    create_dataframe(
        spark, [("a", "site", "skid"), ("b", "site", None)], schemas.DEVICES
    ).write.parquet(f"{tmp_path}/devices")
    measures = [
        (1, "a", START, 1.0),
        (2, "a", None, 1.0),
        (3, "a", START, None),
        (4, "A", START, 1.0),
        (5, "b", START, 1.0),
    ]
    create_dataframe(spark, measures, schemas.BARE_MEASURES).write.parquet(
        f"{tmp_path}/source"
    )
    settings = {name: {"path": f"{tmp_path}/{name}"} for name in ("source", "devices")}
    packets_df = run_job(
        "publish",
        settings | {"table": f"{tmp_path}/packets", "quarantine": f"{tmp_path}/aside"},
    )
    assert_same_rows(packets_df.select("sample_id", "seq"), [(1, 0)])
    assert_same_rows(
        Table(spark, f"{tmp_path}/aside", "sample_id BIGINT, reason STRING").read(),
        [
            (2, "no time from 1970 on"),
            (3, "no finite measure"),
            (4, "unregistered device"),
            (5, "no edge node"),
        ],
    )


def test_rollup_job_scans_source_once(spark, run_job, rollup_settings):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    readings_df = create_dataframe(
        spark, [reading(), reading(unit="mV"), reading(timestamp_at(days=40))]
    )
    with mock.patch.object(
        Source,
        "read",
        return_value=readings_df.mapInArrow(count_rows, readings_df.schema),
    ):
        assert run_job("rollup", rollup_settings).count() == 17
    assert rows_read.value == 3
    assert spark.read.parquet(rollup_settings["conflicts"]).count() == 6


def test_rollup_after_retention_preserves_buckets_and_includes_late_data(
    spark, run_job, tmp_path, readings, rollup_settings
):
    monthly_readings = [
        reading(timestamp_at(days=day), measure)
        for day, measure in ((0, 10), (31, 20), (60, 90))
    ]
    readings.append(create_dataframe(spark, monthly_readings))
    initial_rollups = to_tuples(run_job("rollup", rollup_settings))
    retention_settings = {
        "table": readings.path,
        "archive": f"{tmp_path}/archive",
        "cutoff": "2024-03-01",
    }
    run_job("retention", retention_settings)
    assert_same_rows(spark.read.parquet(readings.path).select("measure"), [(90.0,)])
    assert_same_rows(run_job("rollup", rollup_settings), initial_rollups)

    readings.append(create_dataframe(spark, [reading(timestamp_at(minutes=5), 80)]))
    for _ in range(2):
        run_job("rollup", rollup_settings)
        parquet_df = spark.read.parquet(rollup_settings["rollups"])
        assert parquet_df.count() == len(initial_rollups) + 2
        assert_same_rows(
            parquet_df.filter("batch = 'year'").select("mean_measure"), [(50.0,)]
        )


@pytest.mark.parametrize(
    "job", ["rollup", "rollup-upsert", "rollup-refresh", "monitor"]
)
def test_every_rollup_table_exports_one_record_per_bucket_with_its_mean(
    spark, run_job, tmp_path, readings, rollup_settings, job
):
    for load_id, measure in enumerate((1, 4)):
        readings_df = create_dataframe(spark, [reading(START, measure)])
        readings.append(readings_df)
        readings_df.write.parquet(f"{tmp_path}/load{load_id}")
        encode_readings(readings_df).write.mode("append").text(f"{tmp_path}/inbox")
        settings_by_job = {
            "rollup-refresh": {
                "readings": {"path": f"{tmp_path}/load{load_id}"},
                "rollups": rollup_settings["rollups"],
                "load": load_id,
            },
            "monitor": {
                "monitor": "rollups",
                "source": {"format": "text", "path": f"{tmp_path}/inbox"},
                "folder": str(tmp_path),
                "checkpoint": f"{tmp_path}/checkpoint",
                "drain": True,
            },
        }
        run_job(job, settings_by_job.get(job, rollup_settings))
    rollups_source = {"format": "table", "path": rollup_settings["rollups"]}
    exported_df = run_job(
        "fetch", {"rollups": rollups_source, "exports": f"{tmp_path}/exports"}, "day"
    )
    assert [
        json.loads(record)["MEAN_MEASURE"] for (record,) in to_tuples(exported_df)
    ] == [2.5]


def test_fetch_fails_when_measure_columns_are_missing(spark, run_job, tmp_path):
    table = rollups_table(spark, f"{tmp_path}/rollups", schemas.BUCKETS)
    table.overwrite_partitions(
        create_dataframe(spark, [(START, "a", "b", "c", "d", "day")], schemas.BUCKETS)
    )
    settings = {
        "rollups": {"format": "table", "path": table.path},
        "exports": f"{tmp_path}/out",
    }
    with pytest.raises(AnalysisException, match="_measure"):
        run_job("fetch", settings, "day")


def test_cycle_preserves_history_across_interruptions_and_reruns(
    spark, run_job, tmp_path
):
    store_settings = {
        name: f"{tmp_path}/{name}" for name in ("readings", "rollups", "exports")
    }
    store_settings |= {
        "cutoff": "2024-01-02T12:00",
        "grains": {"second": True, "year": True},
    }

    def stage_load(load_id, rows):
        create_dataframe(spark, rows).write.parquet(f"{tmp_path}/{load_id}")
        return store_settings | {
            "source": {"path": f"{tmp_path}/{load_id}"},
            "load": load_id,
        }

    run_job(
        "cycle",
        stage_load("first", [reading(START, 1), reading(timestamp_at(hours=36), 2)]),
    )
    late_load_settings = stage_load(
        "late",
        [reading(START, 6), reading(timestamp_at(hours=35), None), reading(None)],
    )
    # Each retry repeats the last write before the interruption, then makes one more commit.
    for commits in (1, 2, 2, 2):
        with stop_after_commits(commits):
            run_job("cycle", late_load_settings)
    for settings in (late_load_settings, store_settings):
        rollups_df = run_job("cycle", settings)
        assert_same_rows(
            rollups_df.select("batch", "mean_measure", "reading_count", "raw_count"),
            [("second", 3.5, 2, 0), ("second", 2.0, 1, 1), ("year", 3.0, 3, 1)],
        )
    raw_df = spark.read.parquet(store_settings["readings"])
    assert_same_rows(
        raw_df.select("timestamp_rx"), [(timestamp_at(hours=36),), (None,)]
    )
    exported_df = spark.read.json(store_settings["exports"])
    assert_same_rows(exported_df.select("MEAN_MEASURE"), [(3.5,), (2.0,), (3.0,)])
