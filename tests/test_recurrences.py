"""Test recurrence operators against sequential reference implementations over each full series."""

import statistics
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import col

from gaugeline.functions.measures import stable_stddev_pop
from gaugeline.operators import recurrences, series
from gaugeline.plans.sensor_health import shift_detection
from gaugeline.plans.series import (
    compress_trend,
    deadband_filter,
    load_points,
    load_ranges,
    smooth_exponential,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_records
from tests.support.rows import timestamp_at, create_dataframe, reading

RANGES_SCHEMA = "device_name STRING, unit STRING, low_bound FLOAT, high_bound FLOAT"


@pytest.fixture(scope="module")
def all_series(awkward_dir):
    return brute_force.points(brute_force.table(awkward_dir, "readings"))


def smooth_points(points):
    (last_time, level), result = points[0], []
    for time, measure in points:
        weight = 0.5 ** ((time - last_time).total_seconds() / 600)
        last_time = time
        level = weight * level + (1 - weight) * measure
        result.append((time, measure, level))
    return result


def test_exponential_smoothing_matches_reference(spark, awkward_dir, all_series):
    expected = [
        (*key, *point)
        for key, points in all_series.items()
        for point in smooth_points(points)
    ]
    assert_same_rows(smooth_exponential(spark, awkward_dir), expected)


def test_smoothing_does_not_truncate_decay_of_extreme_value(spark):
    points = [
        (timestamp_at(minutes=47 * step), 2.0**126 if step == 0 else 0.0)
        for step in range(200)
    ]
    smoothed_rows = to_records(
        series.smooth(
            series.to_series_points(
                create_dataframe(spark, [reading(*point) for point in points])
            )
        )
    )
    levels = [
        row["smoothed"]
        for row in sorted(smoothed_rows, key=lambda row: row["timestamp_rx"])
    ]
    assert levels == pytest.approx(
        [level for _, _, level in smooth_points(points)], rel=1e-9, abs=0
    )


def test_deadband_filter_with_single_and_multiple_chunks(
    spark, awkward_dir, all_series
):
    ranges = brute_force.ranges(brute_force.table(awkward_dir, "devices"))
    expected = []
    for key, points in all_series.items():
        low, high = ranges.get(key, (0, 0))
        retained_points = points[:1]
        for time, measure in points:
            if abs(measure - retained_points[-1][1]) > (
                high - low
            ) / 8 or time - retained_points[-1][0] >= timedelta(hours=1):
                retained_points.append((time, measure))
        expected += [(*key, *point) for point in retained_points]
    assert_same_rows(deadband_filter(spark, awkward_dir), expected)
    chunked_df = recurrences.apply_deadband_filter(
        load_points(spark, awkward_dir),
        load_ranges(spark, awkward_dir),
        chunk_points=50,
    )
    assert_same_rows(chunked_df, expected)


def test_constant_series_preserves_heartbeat_phase_across_chunks(spark):
    points_df = series.to_series_points(
        create_dataframe(
            spark, [reading(timestamp_at(minutes=7 * step)) for step in range(100)]
        )
    )
    filtered_df = recurrences.apply_deadband_filter(
        points_df, create_dataframe(spark, [], RANGES_SCHEMA), chunk_points=20
    )
    assert_same_rows(
        filtered_df.select("timestamp_rx"),
        [(timestamp_at(minutes=7 * step),) for step in range(0, 100, 9)],
    )


def test_level_shift_detection_with_single_and_multiple_chunks(
    spark, awkward_dir, all_series
):
    expected = []
    for key, points in all_series.items():
        measures = [measure for _, measure in points]
        mean = statistics.fmean(measures)
        stddev = statistics.pstdev(measures)
        cusums = {"up": 0.0, "down": 0.0}
        for time, measure in points if stddev else []:
            z = (measure - mean) / stddev
            cusums = {
                "up": max(0.0, cusums["up"] + z - 1),
                "down": max(0.0, cusums["down"] - z - 1),
            }
            if signals := [
                (*key, time, *entry) for entry in cusums.items() if entry[1] > 5
            ]:
                expected += signals
                cusums = dict.fromkeys(cusums, 0.0)
    assert len(expected) > 10
    assert_same_rows(shift_detection(spark, awkward_dir), expected)
    chunked_df = recurrences.detect_level_shifts(
        load_points(spark, awkward_dir), chunk_points=50
    )
    assert_same_rows(chunked_df, expected)


def test_constant_series_has_zero_stddev_across_partitions(spark):
    df = spark.range(0, 3001, 1, 7).select(
        (col("id") % 97).alias("series"), (col("id") % 97 / 7).alias("level")
    )
    assert (
        df.groupBy("series")
        .agg(stable_stddev_pop("level").alias("spread"))
        .filter("spread > 0")
        .isEmpty()
    )


def is_segment_within_tolerance(points, start_index, end_index, tolerance):
    (start, start_value), (end, end_value) = points[start_index], points[end_index]
    return all(
        abs(
            start_value
            + (end_value - start_value) * ((time - start) / (end - start))
            - measure
        )
        <= tolerance
        for time, measure in points[start_index + 1 : end_index]
    )


def compress_in_chunks(spark, data_dir):
    return recurrences.compress_trend(load_points(spark, data_dir), chunk_points=200)


@pytest.mark.parametrize("compress", [compress_trend, compress_in_chunks])
def test_compression_stays_within_tolerance_and_near_greedy_size(
    spark, awkward_dir, all_series, compress
):
    compressed_rows = to_records(compress(spark, awkward_dir))
    rows_by_series = brute_force.group_by(compressed_rows, brute_force.series_of)
    greedy_size = 0
    for key, points in all_series.items():
        tolerance = statistics.pstdev(measure for _, measure in points)
        assert [row["allowed_error"] for row in rows_by_series[key]] == pytest.approx(
            [tolerance] * len(rows_by_series[key])
        )
        positions = sorted(
            points.index((row["timestamp_rx"], row["measure"]))
            for row in rows_by_series[key]
        )
        assert (positions[0], positions[-1]) == (0, len(points) - 1)
        assert all(
            is_segment_within_tolerance(points, *pair, tolerance * (1 + 1e-9))
            for pair in zip(positions, positions[1:])
        )

        anchors = [0]
        for end in range(2, len(points)):
            if not is_segment_within_tolerance(points, anchors[-1], end, tolerance):
                anchors.append(end - 1)
        greedy_size += len({*anchors, len(points) - 1})
    assert len(compressed_rows) <= 1.1 * greedy_size


@pytest.mark.parametrize("slope", [0, 1])
def test_linear_series_compresses_to_endpoints_across_chunks(spark, slope):
    rows = [reading(timestamp_at(minutes=step), slope * step) for step in range(600)]
    compressed_df = recurrences.compress_trend(
        series.to_series_points(create_dataframe(spark, rows)), chunk_points=50
    )
    assert_same_rows(
        compressed_df.select("timestamp_rx"),
        [(timestamp_at(),), (timestamp_at(minutes=599),)],
    )


def test_pass_count_is_independent_of_chunk_count_for_series_within_deadband(spark):
    rows = [reading(timestamp_at(minutes=7 * step), step % 3) for step in range(400)]
    points_df = series.to_series_points(create_dataframe(spark, rows))
    ranges_df = create_dataframe(spark, [("probe", "V", 0, 80)], RANGES_SCHEMA)
    pass_counts = []
    for chunk_points in (200, 5):
        with mock.patch.object(
            recurrences, "materialize", wraps=recurrences.materialize
        ) as spy:
            filtered_df = recurrences.apply_deadband_filter(
                points_df, ranges_df, chunk_points=chunk_points
            )
        assert_same_rows(
            filtered_df.select("timestamp_rx"),
            [(row["timestamp_rx"],) for row in rows[::9]],
        )
        pass_counts.append(spy.call_count)
    assert pass_counts[0] == pass_counts[1]
