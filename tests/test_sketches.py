"""Tests that sketches meet their error bounds and that sampling is uniform and deterministic."""

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from gaugeline.operators import sketches
from gaugeline.plans import series, transport
from gaugeline.sources.inputs import load
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_records, to_tuples
from tests.support.rows import START, timestamp_at, create_dataframe, reading


def replicate_reading(spark, count, **overrides):
    """Return ``count`` copies of one reading, numbered by ``id``, with column overrides applied."""
    replicated_df = create_dataframe(spark, [reading()]).withColumn(
        "id", explode(sequence(lit(0), lit(count - 1)))
    )
    return replicated_df.repartition(8).withColumns(overrides)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_quantiles_are_observed_values_within_rank_error(
    spark, request, dataset, folder
):
    data_dir = request.getfixturevalue(folder)
    monthly_readings = brute_force.group_by(
        brute_force.filter_finite_readings(brute_force.table(data_dir, "readings")),
        lambda row: (
            *brute_force.series_of(row),
            brute_force.hour_of(row).replace(day=1, hour=0),
        ),
    )
    repartitioned_dir = dataset(
        readings=load(spark, data_dir, "readings").repartition(5)
    )
    actual = to_tuples(series.approx_measure_quantiles(spark, repartitioned_dir))
    assert {row[:3] for row in actual} == monthly_readings.keys()
    for name, unit, month, count, *estimates in actual:
        measures = sorted(row["measure"] for row in monthly_readings[name, unit, month])
        assert count == len(measures) and estimates == sorted(estimates)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in measures[max(min_rank, 1) - 1 : max_rank]


def test_active_devices_are_counted_once_per_bucket(spark, awkward_dir):
    devices_by_bucket = {}
    for row in brute_force.table(awkward_dir, "readings"):
        if None not in (row["timestamp_rx"], row["device_name"], row["device_type"]):
            bucket_start = brute_force.hour_of(row)
            for grain, truncation in {
                "hour": {},
                "day": {"hour": 0},
                "month": {"day": 1},
                "year": {"month": 1},
            }.items():
                bucket_start = bucket_start.replace(**truncation)
                devices_by_bucket.setdefault(
                    (grain, bucket_start, row["device_type"]), []
                ).append(row["device_name"])
    expected = [
        (*key, len(names), len(set(names))) for key, names in devices_by_bucket.items()
    ]
    assert_same_rows(transport.approx_active_devices(spark, awkward_dir), expected)


def test_high_cardinality_device_estimate_is_within_five_percent(spark):
    readings_df = replicate_reading(
        spark, 200_000, device_name=(col("id") % 50_000).cast("string")
    )
    estimates = [
        row["device_estimate"]
        for row in to_records(sketches.estimate_active_devices(readings_df))
    ]
    assert len(estimates) == 4 and all(
        abs(estimate - 50_000) <= 2500 for estimate in estimates
    )


def test_finds_heavy_hitters_when_topic_count_exceeds_sketch_capacity(spark, dataset):
    bucket = col("id") % 1000
    topic = (
        when(bucket < 300, "")
        .when(bucket < 320, "just heavy")
        .when(bucket < 329, "light")
        .otherwise(col("id").cast("string"))
    )
    packets_df = replicate_reading(
        spark, 100_000, topic=topic, received_at=col("timestamp_rx")
    )
    incomplete_df = create_dataframe(
        spark,
        [(None, START), ("light", None)] * 5000,
        "topic STRING, received_at TIMESTAMP",
    )
    data_dir = dataset(
        wire_packets=packets_df.select(incomplete_df.columns).union(incomplete_df)
    )
    heavy_hitters = {
        row["topic"]: row
        for row in to_records(transport.approx_chatty_topics(spark, data_dir))
    }
    assert heavy_hitters.keys() == {"", "just heavy"}
    for name, count in {"": 30_000, "just heavy": 2000}.items():
        assert heavy_hitters[name]["day_count"] == 100_000
        assert abs(heavy_hitters[name]["packet_estimate"] - count) <= 1000


def test_samples_have_expected_size_and_ignore_row_order(spark, awkward_dir):
    readings_df = load(spark, awkward_dir, "readings")
    sample = to_tuples(series.sample_per_device(spark, awkward_dir))
    assert_same_rows(
        sketches.sample_per_device(readings_df.orderBy("measure").repartition(3)),
        sample,
    )

    complete_rows = [
        tuple(row.values())
        for row in brute_force.filter_complete_readings(
            brute_force.table(awkward_dir, "readings")
        )
    ]
    population_sizes = Counter(row[3] for row in complete_rows)
    assert Counter((row[3], row[8]) for row in sample) == {
        item: min(item[1], 50) for item in population_sizes.items()
    }
    assert Counter(row[:8] for row in sample) <= Counter(complete_rows)


def test_samples_are_spread_evenly_over_time(spark, medium_dir):
    readings_by_device = brute_force.group_by(
        brute_force.filter_complete_readings(brute_force.table(medium_dir, "readings")),
        lambda row: row["device_name"],
    )
    timestamps = {
        name: sorted(row["timestamp_rx"] for row in rows)
        for name, rows in readings_by_device.items()
    }
    percent_ranks = [
        bisect.bisect_left(timestamps[row["device_name"]], row["timestamp_rx"])
        / (row["population"] - 1)
        for row in to_records(
            sketches.sample_per_device(load(spark, medium_dir, "readings"))
        )
        if row["population"] > 100
    ]
    assert abs(sum(percent_ranks) / len(percent_ranks) - 0.5) <= 1 / math.sqrt(
        len(percent_ranks)
    )


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    rows = [
        reading(
            START if step < 60 else timestamp_at(seconds=step),
            device_name=f"probe {device}",
        )
        for device in range(100)
        for step in range(200)
    ]
    sampled_times = [
        row["timestamp_rx"]
        for row in to_records(sketches.sample_per_device(create_dataframe(spark, rows)))
    ]
    assert abs(sampled_times.count(START) / len(sampled_times) - 0.3) < 0.025
