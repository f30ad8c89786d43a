"""Test learned models against held-out data or synthetic data with known ground truth."""

import math
import random
import statistics
from datetime import UTC, datetime, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gaugeline import schemas
from gaugeline.models import behaviour, device_types, fault_scoring, forecasting
from gaugeline.plans import machines, sensor_health, series
from gaugeline.sources.inputs import load
from tests.support import brute_force
from tests.support.brute_force import group_by, hour_of, mean_measure, series_of
from tests.support.compare import assert_same_rows, to_records
from tests.support.rows import timestamp_at, create_dataframe, reading

SPLIT_TIME = datetime(2024, 3, 1)
HOUR = timedelta(hours=1)
INVALID_READINGS = [
    {},
    reading(topic=None),
    reading(measure=math.nan),
    reading(measure=math.inf),
]
REPORTS_SCHEMA = (
    "report_id BIGINT, device_name STRING, started_at TIMESTAMP, ended_at TIMESTAMP"
)


def compute_forecast_win_rate(forecasts):
    return statistics.fmean(
        abs(row["forecast"] - row["actual"]) < abs(row["previous"] - row["actual"])
        for row in forecasts
    )


def test_forecast_beats_naive_baseline(spark, large_dir):
    assert (
        compute_forecast_win_rate(
            to_records(series.forecast_hourly_mean(spark, large_dir))
        )
        >= 0.56
    )


def test_forecast_generalizes_to_unseen_series_with_different_scale(spark, dataset):
    rng = random.Random(9)
    rows = [
        reading(
            timestamp_at(days=day, minutes=5 * step), scale * level, device_name=name
        )
        for name, day, scale in [
            ("trained", 0, 1.0),
            ("unseen", 70, 1000.0),
            ("flat", 70, 0.0),
        ]
        for step, level in enumerate(accumulate(rng.gauss(0, 1) for _ in range(3600)))
    ]
    result_df = series.forecast_hourly_mean(
        spark, dataset(readings=create_dataframe(spark, rows + INVALID_READINGS))
    )
    forecasts_by_device = group_by(
        to_records(result_df), lambda row: row["device_name"]
    )
    assert forecasts_by_device.keys() == {"unseen", "flat"}
    assert compute_forecast_win_rate(forecasts_by_device["unseen"]) >= 0.6
    assert {row["forecast"] for row in forecasts_by_device["flat"]} == {0.0}


def test_forecast_covers_every_hour_with_two_preceding_hours(spark, awkward_dir):
    hourly_readings = group_by(
        brute_force.filter_finite_readings(brute_force.table(awkward_dir, "readings")),
        lambda row: (series_of(row), hour_of(row)),
    )
    expected = [
        (
            *key,
            hour,
            mean_measure(rows),
            mean_measure(hourly_readings[key, hour - HOUR]),
        )
        for (key, hour), rows in hourly_readings.items()
        if hour >= SPLIT_TIME
        and (key, hour - HOUR) in hourly_readings
        and (key, hour - 2 * HOUR) in hourly_readings
    ]
    forecasts_df = series.forecast_hourly_mean(spark, awkward_dir)
    assert_same_rows(forecasts_df.drop("forecast"), expected)
    assert all(math.isfinite(row["forecast"]) for row in to_records(forecasts_df))


def test_forecast_has_no_target_leakage(spark, medium_dir):
    readings_df = load(spark, medium_dir, "readings")
    split_time = SPLIT_TIME.replace(tzinfo=UTC)
    baseline_df = forecasting.backtest(readings_df, split_time).drop("actual")
    cutoff = statistics.median_low(
        row["hour_start"] for row in to_records(baseline_df)
    ).replace(tzinfo=UTC)
    perturbed_df = readings_df.withColumn(
        "measure", col("measure") + (col("timestamp_rx") >= cutoff).cast("float")
    )
    up_to_cutoff = col("hour_start") <= cutoff
    assert_same_rows(
        forecasting.backtest(perturbed_df, split_time)
        .drop("actual")
        .filter(up_to_cutoff),
        baseline_df.filter(up_to_cutoff),
    )


def test_predicted_device_types_mostly_match_reported_types(spark, large_dir):
    rows = to_records(sensor_health.classify_device_type(spark, large_dir))
    assert len(rows) >= 30
    assert (
        statistics.fmean(row["predicted_type"] == row["reported_type"] for row in rows)
        >= 0.85
    )


def test_device_type_is_predicted_from_measures_not_reported_type(spark, dataset):
    rng = random.Random(10)
    levels = {"volt_probe": 400, "thermo_probe": -8, "level_radar": 2}
    rows = [
        reading(
            timestamp_at(minutes=step),
            level * rng.gauss(1, 0.05),
            device_name=f"{device_type} {index}",
            device_type="claimed",
        )
        for device_type, level in levels.items()
        for index in range(12)
        for step in range(20)
    ]
    devices = [
        {"device_name": f"{device_type} {index}", "device_type": device_type}
        for device_type in levels
        for index in range(1, 12)
    ]
    data_dir = dataset(
        readings=create_dataframe(spark, rows + INVALID_READINGS),
        devices=create_dataframe(spark, devices, schemas.DEVICES),
    )
    expected = [
        (f"{device_type} 0", 20, "claimed", device_type) for device_type in levels
    ]
    assert_same_rows(sensor_health.classify_device_type(spark, data_dir), expected)


@pytest.mark.parametrize("registered_type", ["level_radar", None])
def test_device_type_prediction_with_one_or_zero_classes(spark, registered_type):
    counts = {
        ("known", "x"): 20,
        ("new", "b"): 10,
        ("new", "a"): 10,
        ("quiet", "a"): 19,
    }
    rows = [
        reading(device_name=name, device_type=device_type)
        for (name, device_type), count in counts.items()
        for _ in range(count)
    ]
    devices_df = create_dataframe(
        spark,
        [{"device_name": "known", "device_type": registered_type}],
        schemas.DEVICES,
    )
    result_df = device_types.predict_device_types(
        device_types.build_device_profiles(create_dataframe(spark, rows)), devices_df
    )
    assert_same_rows(
        result_df, [("new", 20, "a", "level_radar")] if registered_type else []
    )


def normalize_readings(data_dir):
    ranges = brute_force.ranges(brute_force.table(data_dir, "devices"))
    for row in brute_force.filter_finite_readings(
        brute_force.table(data_dir, "readings")
    ):
        low, high = ranges.get(series_of(row), (0, 0))
        if low < high:
            yield row | {
                "position": min(
                    3, max(-3, (2 * row["measure"] - low - high) / (high - low))
                )
            }


def test_clusters_are_compact_and_converged(spark, medium_dir):
    device_days = group_by(
        normalize_readings(medium_dir),
        lambda row: (row["device_name"], row["timestamp_rx"].date()),
    )
    device_days = {
        key: np.array([row["position"] for row in rows])
        for key, rows in device_days.items()
        if len(rows) >= 10
    }
    clustered_df = sensor_health.cluster_device_behaviour(spark, medium_dir)
    assert_same_rows(
        clustered_df.select(clustered_df.columns[:4]),
        [
            (*key, positions.mean(), positions.std())
            for key, positions in device_days.items()
        ],
    )

    rows = to_records(clustered_df)
    points = np.array([(row["mean_position"], row["spread"]) for row in rows])
    labels = np.array([row["cluster_id"] for row in rows])
    centroids = np.array(
        sorted({(row["centre_position"], row["centre_spread"]) for row in rows})
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert np.allclose(
        [points[labels == label].mean(axis=0) for label in range(4)],
        centroids,
        atol=0.002,
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "levels", [[], [0.5], [0.0, 1.0, 2.0], [0.0, 0.001, 0.002, 3.0]]
)
def test_cluster_count_is_limited_by_distinct_points(spark, levels):
    days_df = create_dataframe(
        spark,
        [(level, 0.0) for level in levels] * 5,
        "mean_position DOUBLE, spread DOUBLE",
    )
    clusters_df = (
        behaviour.cluster_days(days_df)
        .select("cluster_id", "centre_position")
        .distinct()
    )
    assert_same_rows(clusters_df, enumerate(levels))


def test_fault_scores_meet_roc_auc_threshold(spark, large_dir):
    rows = to_records(sensor_health.detect_faulty_hours(spark, large_dir))
    faulty_scores, healthy_scores = (
        np.array([row["score"] for row in rows if row["faulty"] is flag])
        for flag in (True, False)
    )
    assert (np.sign(faulty_scores[:, None] - healthy_scores).mean() + 1) / 2 >= 0.85


def test_detects_stuck_hours_that_have_no_fault_report(spark, dataset):
    rng = random.Random(11)
    hours = [
        timestamp_at(days=day, hours=hour) for day in (0, 70) for hour in range(200)
    ]
    stuck_hours = set(hours[::5])
    rows = [
        reading(
            hour + timedelta(minutes=minute),
            0.1 if hour in stuck_hours else rng.gauss(0, 0.3),
        )
        for hour in hours
        for minute in range(10)
    ]
    reports = [
        (report_id, "probe", hour, hour + HOUR)
        for report_id, hour in enumerate(stuck_hours)
        if hour < SPLIT_TIME
    ]
    device = {"device_name": "probe", "unit": "V", "bounds": [1.0, -1.0]}
    data_dir = dataset(
        readings=create_dataframe(spark, rows + INVALID_READINGS),
        devices=create_dataframe(spark, [device], schemas.DEVICES),
        fault_reports=create_dataframe(spark, reports, REPORTS_SCHEMA),
    )
    scored = to_records(sensor_health.detect_faulty_hours(spark, data_dir))
    assert {row["hour_start"] for row in scored if row["score"] > 0.5} == set(
        hours[200::5]
    )


def test_hours_are_labelled_by_overlapping_closed_reports(spark, awkward_dir):
    reports = [
        (row["device_name"], row["started_at"], row["ended_at"])
        for row in brute_force.table(awkward_dir, "fault_reports")
        if row["started_at"] and row["ended_at"] and row["started_at"] < row["ended_at"]
    ]
    expected = [
        (
            name,
            hour,
            any(
                report_device == name and start < hour + HOUR and end > hour
                for report_device, start, end in reports
            ),
        )
        for (name, hour), rows in group_by(
            normalize_readings(awkward_dir),
            lambda row: (row["device_name"], hour_of(row)),
        ).items()
        if hour >= SPLIT_TIME and len(rows) >= 5
    ]
    scored_df = sensor_health.detect_faulty_hours(spark, awkward_dir)
    assert_same_rows(scored_df.drop("score"), expected)
    assert all(0 <= row["score"] <= 1 for row in to_records(scored_df))


def test_scores_are_zero_when_training_data_has_no_faults(spark):
    rows = [
        reading(timestamp_at(days=day, seconds=step), step)
        for day in (0, 90)
        for step in range(5)
    ]
    features_df = fault_scoring.build_hourly_features(
        create_dataframe(spark, rows).withColumn("position", lit(0.5))
    )
    labelled_df = fault_scoring.with_fault_label(
        features_df, create_dataframe(spark, [], REPORTS_SCHEMA)
    )
    assert_same_rows(
        fault_scoring.score_hours(labelled_df, SPLIT_TIME.replace(tzinfo=UTC)),
        [("probe", timestamp_at(days=90), False, 0.0)],
    )


def test_regimes_are_recovered_despite_noise_spikes_and_missing_sensor(spark, dataset):
    rng = random.Random(5)
    cycle = [
        ("light_load", 0.0, 14),
        ("changeover", 0.5, 2),
        ("full_load", 1.0, 10),
        ("changeover", 0.5, 1),
    ]
    sensors = {"A": (20, 6), "V": (400, -8), "kPa": (1100, 200), "m": (2, 0)}
    rows = [reading(topic=None), reading(measure=None)]
    expected = []
    quarter = 0
    for regime, load_level, length in cycle * 4:
        expected.append(
            (
                timestamp_at(minutes=15 * quarter),
                timestamp_at(minutes=15 * (quarter + length)),
                regime,
                length,
            )
        )
        for minute in range(15 * quarter, 15 * (quarter + length), 3):
            for unit, (base, gain) in sensors.items():
                measure = (
                    base + gain * load_level + rng.gauss(0, 0.03) * (abs(gain) or 1)
                )
                if unit != "A" or not 300 <= minute < 600:
                    spiked = -9999 if minute % 99 == 0 else measure
                    rows.append(
                        reading(
                            timestamp_at(minutes=minute),
                            spiked,
                            device_name=unit,
                            unit=unit,
                        )
                    )
        quarter += length
    result_df = machines.segment_operating_regimes(
        spark, dataset(readings=create_dataframe(spark, rows))
    )
    assert_same_rows(
        result_df.select("started_at", "ended_at", "regime", "quarter_hours"), expected
    )


@pytest.mark.parametrize("noise", [0, 0.01, 2])
def test_steady_machine_has_single_segment(spark, dataset, noise):
    rng = random.Random(2)
    rows = [
        reading(timestamp_at(minutes=5 * step), rng.gauss(20, noise), unit="A")
        for step in range(288)
    ]
    result_df = machines.segment_operating_regimes(
        spark, dataset(readings=create_dataframe(spark, rows))
    )
    assert_same_rows(result_df.select("regime", "quarter_hours"), [("steady", 96)])


def test_entire_open_fault_is_scored_with_model_fit_on_pre_fault_data(spark, dataset):
    rng = random.Random(7)
    cause = [rng.gauss(0, 1) for _ in range(201)]
    # The correlation flips sign at fault onset; a fit on all readings would learn the flipped sign.
    target = [level if quarter < 50 else -level for quarter, level in enumerate(cause)]
    rows = [
        reading(timestamp_at(minutes=15 * quarter), level, device_name=name)
        for name, levels in (("cause", cause[1:]), ("victim", target[:200]))
        for quarter, level in enumerate(levels)
    ]
    reports = [
        (1, "victim", timestamp_at(minutes=15 * 50), None),
        (2, "victim", timestamp_at(), None),
    ]
    data_dir = dataset(
        fault_reports=create_dataframe(spark, reports, REPORTS_SCHEMA),
        readings=create_dataframe(spark, rows),
        devices=create_dataframe(
            spark, [(name, "g", "n") for name in ("cause", "victim")], schemas.DEVICES
        ),
    )
    ranked, unranked = to_records(
        sensor_health.rank_fault_causes(spark, data_dir).sort("report_id")
    )
    assert ranked["quarter_hours"] == 150 and ranked[
        "lead_correlation"
    ] == pytest.approx(1)
    assert ranked["explained_share"] < 0 and ranked["reason"] is None
    assert unranked["candidate"] is None and "before" in unranked["reason"]


def test_leading_sensor_ranks_above_lagging_sensor_as_fault_cause(spark, dataset):
    rng = random.Random(6)
    cause = [rng.gauss(0, 1) + 3 * (100 <= quarter < 104) for quarter in range(203)]
    signals = {
        "cause": cause[2:],
        "victim": [-level for level in cause[1:]],
        "follower": cause,
        "bystander": [rng.gauss(0, 1) for _ in cause],
        "elsewhere": cause[2:],
    }
    rows = [
        reading(timestamp_at(minutes=15 * quarter), level, device_name=name)
        for name, levels in signals.items()
        for quarter, level in enumerate(levels[:200])
    ]
    devices = [
        {
            "device_name": name,
            "group_id": "site",
            "edge_node": "other" if name == "elsewhere" else "skid",
        }
        for name in signals
    ]
    reports = [
        (1, "victim", timestamp_at(minutes=15 * 99), timestamp_at(minutes=15 * 103)),
        (2, "unknown", timestamp_at(), None),
        (3, "victim", None, None),
    ]
    data_dir = dataset(
        fault_reports=create_dataframe(spark, reports, REPORTS_SCHEMA),
        readings=create_dataframe(spark, rows + INVALID_READINGS),
        devices=create_dataframe(spark, devices, schemas.DEVICES),
    )
    ranked_df = sensor_health.rank_fault_causes(spark, data_dir)
    (unranked,) = to_records(ranked_df.filter("place IS NULL"))
    assert unranked["report_id"] == 2 and "registry" in unranked["reason"]
    best, *others = sorted(
        to_records(ranked_df.filter("report_id = 1")), key=lambda row: row["place"]
    )
    assert (best["report_id"], best["candidate"], best["quarter_hours"]) == (
        1,
        "cause",
        4,
    )
    assert best["lead_correlation"] < -0.95 and best["explained_share"] > 0.95
    assert {row["candidate"] for row in others} == {"follower", "bystander"}
    assert all(row["explained_share"] < 0.5 for row in others)
