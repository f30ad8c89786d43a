"""Tests comparing models that have well-defined solutions with NumPy reference implementations."""

from collections import Counter
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest

from gaugeline.models import clock_drift, cycles, operating_ranges
from gaugeline.plans import machines, sensor_health, transport
from tests.support import brute_force
from tests.support.brute_force import (
    group_by_node,
    group_by,
    hour_of,
    mean_measure,
    series_of,
)
from tests.support.compare import assert_same_rows, to_records
from tests.support.rows import START, timestamp_at, create_dataframe, reading


def sigma_clip(readings):
    """Yield statistics for each series after iterative 3-sigma clipping in exact arithmetic."""
    for series, rows in group_by(
        brute_force.filter_finite_readings(readings), series_of
    ).items():
        remaining, iterations = [Fraction(row["measure"]) for row in rows], 0
        while True:
            mean = sum(remaining) / len(remaining)
            variance = sum((measure - mean) ** 2 for measure in remaining) / len(
                remaining
            )
            inliers = [
                measure
                for measure in remaining
                if (measure - mean) ** 2 <= 9 * variance
            ]
            if inliers == remaining:
                break
            remaining, iterations = inliers, iterations + 1
        stats = (mean, float(variance) ** 0.5, min(remaining), max(remaining))
        yield (*series, len(rows), len(remaining), iterations, *map(float, stats))


def test_sigma_clipping_matches_reference_on_recorded_readings(spark, awkward_dir):
    actual_df = sensor_health.clipped_operating_ranges(spark, awkward_dir)
    assert_same_rows(actual_df, sigma_clip(brute_force.table(awkward_dir, "readings")))


def test_sigma_clipping_handles_ties_constants_and_masked_outliers(spark):
    measures_by_device = {
        "tie": [0.125] * 9 + [7.75],
        "constant": [0.375] * 7,
        "layers": [1.0, 2.0, 3.0] * 10 + [64.0, -4096.0, 2.0**100],
    }
    rows = [
        reading(START, measure, device_name=name)
        for name, measures in measures_by_device.items()
        for measure in measures
    ]
    actual_df = operating_ranges.sigma_clipped_ranges(create_dataframe(spark, rows))
    assert_same_rows(actual_df, sigma_clip(rows))


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 500, abs_residuals**2 / 2, 500 * (abs_residuals - 250)
    ).mean()


def find_min_huber_loss(x, y):
    """Return the minimum Huber loss of a linear fit by nested bisection, assuming only convexity."""

    def compute_centered_residuals(drift):
        detrended = y - drift * x
        low, high = detrended.min(), detrended.max()
        for _ in range(55):
            mid = (low + high) / 2
            low, high = (
                (mid, high)
                if np.clip(detrended - mid, -500, 500).sum() > 0
                else (low, mid)
            )
        return detrended - low

    low, high = -1e12, 1e12
    for _ in range(60):
        mid = (low + high) / 2
        negative_gradient = (
            np.clip(compute_centered_residuals(mid), -500, 500) * x
        ).sum()
        low, high = (mid, high) if negative_gradient > 0 else (low, mid)
    return huber_loss(compute_centered_residuals(low))


def assert_fits_minimize_loss(fits, readings):
    valid_readings = [
        row
        for row in readings
        if row["timestamp"]
        and row["timestamp_rx"]
        and abs(row["timestamp"] - row["timestamp_rx"]) <= timedelta(hours=1)
    ]
    readings_by_node = {
        node: rows
        for node, rows in group_by_node(valid_readings).items()
        if len({row["timestamp_rx"] for row in rows}) > 1
    }
    assert {
        (fit["group_id"], fit["edge_node"]) for fit in fits
    } == readings_by_node.keys()
    for fit in fits:
        rows = readings_by_node[fit["group_id"], fit["edge_node"]]
        first_rx = min(row["timestamp_rx"] for row in rows)
        x = np.array(
            [(row["timestamp_rx"] - first_rx) / timedelta(days=1) for row in rows]
        )
        y = np.array(
            [
                (row["timestamp"] - row["timestamp_rx"]) / timedelta(milliseconds=1)
                for row in rows
            ]
        )
        assert (fit["reading_count"], fit["first_rx"]) == (len(rows), first_rx)
        recomputed_loss = huber_loss(y - fit["offset_ms"] - fit["drift_ms_per_day"] * x)
        assert fit["mean_loss"] == pytest.approx(recomputed_loss, abs=1e-6)
        assert fit["mean_loss"] <= find_min_huber_loss(x, y) * 1.0001 + 0.0001


def test_clock_drift_minimizes_loss_on_recorded_readings(spark, awkward_dir):
    fits = to_records(transport.clock_drift(spark, awkward_dir))
    assert_fits_minimize_loss(fits, brute_force.table(awkward_dir, "readings"))


def test_clock_drift_minimizes_loss_on_small_noisy_samples(spark):
    rng = np.random.default_rng(3)
    rows = []
    for node in range(60):
        for receive_seconds in rng.integers(
            0, 10 ** (2 + node % 6), 2 + node % 9
        ).tolist():
            event_time = timestamp_at(
                seconds=receive_seconds,
                milliseconds=int(rng.integers(-3_000_000, 3_000_000)),
            )
            rows.append(
                reading(
                    timestamp_at(seconds=receive_seconds),
                    timestamp=event_time,
                    topic=f"n/g/t/{node}",
                )
            )
    assert_fits_minimize_loss(
        to_records(clock_drift.clock_drift(create_dataframe(spark, rows))), rows
    )


def test_clock_drift_minimizes_loss_when_node_exceeds_max_task_rows(spark):
    rng = np.random.default_rng(4)
    delays = rng.exponential(200, 3000) + (rng.random(3000) < 0.1) * rng.uniform(
        0, 3e6, 3000
    )
    rows = [
        reading(
            timestamp_at(hours=hour),
            timestamp=timestamp_at(
                hours=hour, milliseconds=round(4000 + 2 * hour - delay)
            ),
        )
        for hour, delay in enumerate(delays)
    ]
    rows += [
        reading(timestamp_at(hours=hour), topic="n/g/t/small") for hour in range(3)
    ]
    fits = to_records(
        clock_drift.clock_drift(create_dataframe(spark, rows), max_task_rows=40)
    )
    assert_fits_minimize_loss(fits, rows)
    assert max(fit["drift_ms_per_day"] for fit in fits) == pytest.approx(48, abs=0.5)


def test_clock_drift_fits_large_node_with_narrow_majority_of_duplicates(spark):
    distinct_rows = [reading(timestamp_at(hours=hour)) for hour in range(499)]
    duplicate_rows = [
        reading(
            timestamp_at(hours=hour), timestamp=timestamp_at(hours=hour, minutes=30)
        )
        for hour in (0, 498)
    ]
    rows = distinct_rows + duplicate_rows * 251
    assert_fits_minimize_loss(
        to_records(
            clock_drift.clock_drift(create_dataframe(spark, rows), max_task_rows=100)
        ),
        rows,
    )


def compute_hourly_means(rows, key):
    return {
        hour: {
            group_key: mean_measure(group_rows)
            for group_key, group_rows in group_by(hour_rows, key).items()
        }
        for hour, hour_rows in sorted(group_by(rows, hour_of).items())
    }


def make_edge_case_machines():
    """Build machine readings with constant voltage, voltage collinear with flow, or too few hours."""
    voltage_fns = {
        "constant": lambda hour: 400.0,
        "collinear": lambda hour: 3.0 * (hour % 7),
        "brief": float,
    }
    return [
        reading(
            timestamp_at(hours=hour),
            measure,
            unit=unit,
            device_name=unit,
            topic=f"n/g/t/{node}",
        )
        for node, voltage_fn in voltage_fns.items()
        for hour in range(11 if node == "brief" else 30)
        for unit, measure in {
            "A": hour % 4 + 0.5,
            "V": voltage_fn(hour),
            "m³ per hour": hour % 7 + 1.0,
        }.items()
    ]


@pytest.fixture(scope="module")
def machine_rows(medium_dir):
    return brute_force.table(medium_dir, "readings") + make_edge_case_machines()


def test_virtual_sensor_matches_least_squares_fit_on_training_hours(
    spark, dataset, machine_rows
):
    units, expected = ("A", "V", "m³ per hour"), []
    for node, rows in group_by_node(
        brute_force.filter_finite_readings(machine_rows)
    ).items():
        means = compute_hourly_means(rows, lambda row: row["unit"])
        hours = [hour for hour in means if means[hour].keys() >= set(units)]
        if len(hours) >= 15:
            current = np.array([means[hour]["A"] for hour in hours])
            features = np.array(
                [[1, *(means[hour][unit] for unit in units[1:])] for hour in hours]
            )
            train_size = 2 * len(hours) // 3
            weights, _, rank, _ = np.linalg.lstsq(
                features[:train_size], current[:train_size]
            )
            holdout_predictions = (
                zip(
                    hours[train_size:],
                    current[train_size:],
                    features[train_size:] @ weights,
                )
                if rank == 3
                else []
            )
            expected += [
                (*node, hour, train_size, actual, predicted)
                for hour, actual, predicted in holdout_predictions
            ]
    assert len(expected) > 50
    actual_df = machines.virtual_current_sensor(
        spark, dataset(readings=create_dataframe(spark, machine_rows))
    )
    assert_same_rows(actual_df, expected, 1e-7)


def test_anomaly_scores_are_mahalanobis_distances(spark, dataset, machine_rows):
    expected = []
    for node, rows in group_by_node(
        brute_force.filter_finite_readings(machine_rows)
    ).items():
        means = compute_hourly_means(rows, series_of)
        multi_series_means = [
            hour_means for hour_means in means.values() if len(hour_means) > 1
        ]
        hour_counts = Counter(
            series for hour_means in multi_series_means for series in hour_means
        )
        core_series = {
            series
            for series, count in hour_counts.items()
            if 5 * count >= 4 * len(multi_series_means)
        }
        hours = [hour for hour in means if means[hour].keys() >= core_series]
        varying_series = [
            series
            for series in core_series
            if len({means[hour][series] for hour in hours}) > 1
        ]
        if len(hours) >= 12 and len(varying_series) >= 2:
            values = np.array(
                [[means[hour][series] for series in varying_series] for hour in hours]
            )
            regularized_corr = np.corrcoef(values.T) + 0.1 * np.eye(len(varying_series))
            for hour, z in zip(hours, (values - values.mean(0)) / values.std(0)):
                expected.append(
                    (
                        *node,
                        hour,
                        len(varying_series),
                        z @ np.linalg.solve(regularized_corr, z),
                    )
                )
    assert {"constant", "collinear"} < {row[1] for row in expected}
    actual_df = machines.multivariate_anomalies(
        spark, dataset(readings=create_dataframe(spark, machine_rows))
    )
    assert_same_rows(actual_df, expected, 1e-7)


def test_dominant_cycles_match_best_least_squares_sinusoids(spark):
    rng = np.random.default_rng(9)
    slots_by_device = {
        "gaps": np.sort(rng.choice(30_000, 300, replace=False)),
        "hourly": 4 * np.arange(60),
        "just enough": np.arange(48),
        "too few": np.arange(47),
    }
    measures_by_device = {
        name: np.float32(rng.normal(5 + np.sin(2 * np.pi * 3.21 * slots / 96), 0.3))
        for name, slots in slots_by_device.items()
    }
    rows = [
        reading(timestamp_at(minutes=15 * slot), 0.1, device_name="constant")
        for slot in range(60)
    ]
    for name, slots in slots_by_device.items():
        for slot, measure in zip(slots.tolist(), measures_by_device[name].tolist()):
            rows.append(
                reading(timestamp_at(minutes=15 * slot + 7), measure, device_name=name)
            )
    dominant_cycles = to_records(
        cycles.find_dominant_cycles(create_dataframe(spark, [*rows, {}]))
    )
    assert {row["device_name"] for row in dominant_cycles} == {
        "gaps",
        "hourly",
        "just enough",
    }
    for row in dominant_cycles:
        days = slots_by_device[row["device_name"]] / 96
        means = measures_by_device[row["device_name"]].astype(float)
        strengths = {}
        for frequency_hundredths in range(50, 2401):
            angles = 2 * np.pi * frequency_hundredths / 100 * days
            design_matrix = np.stack(
                [np.ones(len(days)), np.cos(angles), np.sin(angles)], axis=1
            )
            fitted = (
                design_matrix @ np.linalg.lstsq(design_matrix, means, rcond=1e-8)[0]
            )
            strengths[frequency_hundredths] = 1 - np.var(means - fitted) / np.var(means)
        assert row["slot_count"] == len(days)
        assert row["strength"] == pytest.approx(
            strengths[round(100 * row["cycles_per_day"])]
        )
        assert row["strength"] == pytest.approx(max(strengths.values()))
