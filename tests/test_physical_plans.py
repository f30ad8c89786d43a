"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, when

from gaugeline.operators import cleaning, envelopes, packets, rollups
from gaugeline.operators.partitioning import join_lookup
from gaugeline.plans import (
    machines,
    registry,
    rollup_store,
    sensor_health,
    series,
    transport,
)
from gaugeline.sources.inputs import load


@pytest.fixture
def plan_of(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def conf(spark):
    """Provide a function that overrides Spark session config for a single test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


def test_rollup_computes_all_grains_with_one_scan_and_one_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(rollups.roll_up(load(spark, small_dir, "readings")))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_sum" in plan and "PushedFilters: [IsNotNull(" in plan


def test_filtering_decoded_readings_does_not_repeat_json_parsing(
    spark, small_dir, plan_of
):
    decoded_df = envelopes.decode_envelopes(load(spark, small_dir, "envelopes"))
    unfiltered_plan = plan_of(decoded_df)
    filtered_plan = plan_of(cleaning.filter_complete_readings(decoded_df))
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json")
    assert not re.search("Exchange|Python", filtered_plan)


def test_packets_are_decoded_once(spark, small_dir, plan_of):
    decoded_df = packets.with_decoded_payload(load(spark, small_dir, "wire_packets"))
    assert (
        plan_of(envelopes.wrap_messages(packets.as_messages(decoded_df))).count(
            "EvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        series.resample_interpolate,
        series.time_weighted_mean,
        series.smooth_exponential,
        series.sample_per_device,
        sensor_health.spike_detection,
        sensor_health.stuck_sensors,
        machines.apparent_power,
        machines.sensor_correlation,
        transport.reporting_cadence,
    ],
)
def test_plan_branches_share_one_scan(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("FileScan") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        machines.apparent_power,
        registry.attach_attributes_as_of,
        sensor_health.fault_window_stats,
    ],
)
def test_temporal_joins_are_equi_joins(spark, small_dir, plan_of, query):
    assert not re.search("NestedLoop|Cartesian", plan_of(query(spark, small_dir)))


@pytest.mark.parametrize(
    "query", [series.sample_per_device, rollup_store.top_daily_swings]
)
def test_top_n_queries_use_partial_window_group_limit(spark, small_dir, plan_of, query):
    assert re.search("WindowGroupLimit.*Partial", plan_of(query(spark, small_dir)))


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, plan_of, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = when(col("id") % 3 == 0, col("id") % 1000).otherwise(0)
    df = spark.range(0, 90_000, 1, 8).withColumn("key", skewed_key)
    totals_df = (
        join_lookup(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    assert "skew=true" in plan_of(totals_df)
