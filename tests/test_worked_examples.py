"""Tests of query boundary conditions and tie-breaking on small inputs with hand-computed results."""

import math
from datetime import date

import pytest

from gaugeline import schemas
from gaugeline.plans import (
    machines,
    messages,
    quality,
    registry,
    rollup_store,
    rollups,
    sensor_health,
    series,
    transport,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import START, timestamp_at, create_dataframe, reading

DAY_ONE = date(2024, 1, 1)
SCHEMAS = {
    "readings": schemas.READINGS,
    "devices": schemas.DEVICES,
    "device_updates": schemas.DEVICE_UPDATES,
    "bare_measures": schemas.BARE_MEASURES,
    "bridge_messages": schemas.MESSAGES,
    "stored_rollups": schemas.KEYED_ROLLUPS,
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE",
    "fault_reports": "report_id BIGINT, device_name STRING, started_at TIMESTAMP, "
    "ended_at TIMESTAMP",
}
PROBE_DEVICE = ("probe", "site", "skid", "volt_probe", "Drive motor", "V", [5.0, 1.0])


@pytest.fixture
def check(spark, dataset):
    """Return a function that runs a query on the given tables and checks the selected columns."""

    def assert_query_result(query, columns, expected, **tables):
        data_dir = dataset(
            **{
                name: create_dataframe(spark, tables[name], SCHEMAS[name])
                for name in tables
            }
        )
        assert_same_rows(query(spark, data_dir).select(columns.split()), expected)

    return assert_query_result


def points(*minutes_and_measures, **overrides):
    return [
        reading(timestamp_at(minutes=minute), value, **overrides)
        for minute, value in minutes_and_measures
    ]


def make_node_messages(*events):
    """Build one node's messages, with IDs from 1, from (time, type, device[, fields]) tuples."""
    return [
        (
            message_id,
            f"spBv1.0/site/{message_type}/skid/{device}",
            {"timestamp": time} | dict(*fields),
        )
        for message_id, (time, message_type, device, *fields) in enumerate(
            events, start=1
        )
    ]


def make_rollup_row(bucket_start, grain, maximum, minimum, device_name="probe"):
    return (
        bucket_start,
        device_name,
        "volt_probe",
        "Drive motor",
        maximum,
        0.0,
        minimum,
        "V",
        grain,
    )


def test_sessions_end_at_first_death_or_rebirth_with_ties_broken_by_message_id(check):
    events = make_node_messages(
        (1, "DDEATH", "a"),
        (5, "DDATA", "a"),
        (5, "DBIRTH", "a"),
        (5, "DDATA", "a"),
        (6, "DBIRTH", "a"),
        (6, "DBIRTH", "b"),
        (7, "DDEATH", "a"),
        (7, "NBIRTH", ""),
        (7, "DBIRTH", "a"),
        (None, "NDEATH", ""),
    )
    expected = [(3, 5, 7, "DDEATH", 1), (6, 6, 7, "NBIRTH", 0), (9, 7, None, None, 0)]
    columns = "birth_id start_ms end_ms ended_by data_count"
    check(transport.online_sessions, columns, expected, bridge_messages=events)


def test_always_online_device_has_full_availability(check):
    hour_ms = 3_600_000
    events = make_node_messages(
        (0, "DBIRTH", "a"),
        (0, "DBIRTH", "b"),
        (10 * hour_ms, "DDEATH", "b"),
        (60 * hour_ms, "DBIRTH", "b"),
        (100 * hour_ms, "DDATA", "a"),
    )
    expected = [("a", True, 100.0, 1.0), ("b", True, 50.0, 0.5)]
    columns = "device_name is_online online_hours availability"
    check(transport.device_availability, columns, expected, bridge_messages=events)


def test_sequence_numbers_wrap_around_and_half_range_jump_is_a_gap(check):
    sequence_numbers = [254, 255, 0, 0, 2, 130, 3, 256, None]
    data_events = [
        (time, "DDATA", "a", {"seq": seq}) for time, seq in enumerate(sequence_numbers)
    ]
    events = make_node_messages(
        *data_events, (20, "NBIRTH", "", {"seq": 0}), (20, "DDATA", "a", {"seq": 1})
    )
    columns = (
        "message_count birth_count repeat_count gap_count backward_count lost_count"
    )
    check(
        transport.sequence_gaps, columns, [(9, 1, 1, 2, 1, 128)], bridge_messages=events
    )


def test_cadence_counts_missed_reports_except_during_machine_wide_gaps(check):
    def make_readings(name, node, minutes):
        return points(
            *((minute, 1) for minute in minutes),
            device_name=name,
            topic=f"n/g/t/{node}",
        )

    rows = [
        *make_readings("hourly", "one", [0, 60, 120, 240]),
        *make_readings("skipping", "two", [0, 5, 10, 45, 50, 1000, 1005]),
        *make_readings("steady", "two", [*range(0, 55, 5), 1000, 1005]),
    ]
    expected = [
        ("hourly", 3600.0, 3, 1),
        ("skipping", 300.0, 6, 6),
        ("steady", 300.0, 12, 0),
    ]
    columns = "device_name usual_seconds interval_count missed_reports"
    check(transport.reporting_cadence, columns, expected, readings=rows)


def test_latency_percentiles_are_not_interpolated(check):
    rows = [
        reading(timestamp=timestamp_at(milliseconds=-delay))
        for delay in (-1, 0, 60_000, 60_001)
    ]
    columns = "reading_count p50_ms p95_ms max_ms late_count ahead_count"
    check(
        transport.delivery_latency,
        columns,
        [(4, 0, 60_001, 60_001, 1, 1)],
        readings=rows,
    )


def test_topic_segment_count_includes_empty_and_extra_segments(check):
    topics = [
        "spBv1.0/g/T/n",
        "spBv1.0/g/T/n/",
        "spBv1.0/g/T/n/d/x",
        "spbv1.0/g/T/n/d",
        "",
        None,
    ]
    expected = [("n", None, 4, True), ("n", None, 5, False), ("n", "d", 6, False)]
    expected += [
        ("n", "d", 5, False),
        (None, None, 1, False),
        (None, None, None, False),
    ]
    columns = "edge_node device_name segment_count well_formed"
    check(messages.split_topics, columns, expected, bridge_messages=enumerate(topics))


def test_group_filter_matches_second_topic_segment_exactly(check):
    topics = [
        "x/main_depot",
        "x/main_depot/STATE",
        "x/Main_depot/T",
        "main_depot/x",
        None,
    ]
    check(
        messages.select_group,
        "message_id",
        [(0,), (1,)],
        bridge_messages=enumerate(topics),
    )


def test_discovery_takes_all_attributes_from_latest_parseable_profile(check):
    def make_profile_payload(*values):
        return {
            "metrics": [{"name": "ATTR/profile", "value": value} for value in values]
        }

    events = make_node_messages(
        (5, "DBIRTH", "a", make_profile_payload("{'unit': 'V', 'description': 'old'}")),
        (
            5,
            "DBIRTH",
            "a",
            make_profile_payload(
                "{'unit': 'A'}", "{'unit': 'mA', 'x': NaN}", "{'unit': 'k"
            ),
        ),
        (9, "DBIRTH", "a", make_profile_payload("{'unit': None}")),
        (2, "DBIRTH", "b"),
        (3, "DDATA", "c", make_profile_payload("{}")),
    )
    expected = [("a", None, "mA", 2, 5, 9), ("b", None, None, None, 2, 2)]
    columns = "device_name description unit birth_id first_ms last_ms"
    check(registry.discover_devices, columns, expected, bridge_messages=events)


def test_attributes_are_joined_on_exact_device_name(check):
    check(
        registry.attach_device_attributes,
        "sample_id unit registered",
        [(0, "V", True), (1, None, False), (2, None, True), (3, None, False)],
        bare_measures=enumerate(["probe", "probe ", "bare", None]),
        devices=[PROBE_DEVICE, ("bare",)],
    )


def test_as_of_join_is_inclusive_and_breaks_ties_by_highest_update_id(check):
    samples = [
        (n, "probe", timestamp_at(milliseconds=ms))
        for n, ms in enumerate([9, 10, 19, 20])
    ]
    updates = [
        (2, timestamp_at(milliseconds=10), "set", *PROBE_DEVICE[:5], "kV"),
        (1, timestamp_at(milliseconds=10), "set", *PROBE_DEVICE[:5], "mV"),
        (3, timestamp_at(milliseconds=20), "remove", "probe"),
        (4, timestamp_at(milliseconds=15), "SET", "probe"),
    ]
    check(
        registry.attach_attributes_as_of,
        "sample_id unit source update_id",
        [
            (0, "V", "registry", None),
            (1, "kV", "update", 2),
            (2, "kV", "update", 2),
            (3, None, "removed", 3),
            (4, "V", "registry", None),
            (5, None, "unknown", None),
        ],
        bare_measures=[*samples, (4, "probe", None), (5, None, START)],
        devices=[PROBE_DEVICE],
        device_updates=updates,
    )


def test_null_attribute_is_not_a_mismatch(check):
    rows = [
        reading(unit=None),
        reading(device_name="new"),
        reading(device_name="odd", unit="mV"),
    ]
    check(
        registry.registry_reconciliation,
        "device_name status mismatch_count",
        [
            ("probe", "ok", 0),
            ("new", "unregistered", 0),
            ("odd", "mismatch", 1),
            ("x", "silent", 0),
        ],
        readings=rows,
        devices=[PROBE_DEVICE, ("odd", *PROBE_DEVICE[1:]), ("x",)],
    )


def test_reverted_attributes_create_new_version(check):
    units = [(0, "V"), (9, "V"), (10, "A"), (10, "mV"), (11, "V")]
    expected = [
        (1, "V", START, timestamp_at(days=9), timestamp_at(days=10)),
        (2, "mV", timestamp_at(days=10), timestamp_at(days=10), timestamp_at(days=11)),
        (3, "V", timestamp_at(days=11), timestamp_at(days=11), None),
    ]
    rows = [reading(timestamp_at(days=day), unit=unit) for day, unit in units]
    columns = "version unit valid_from last_seen valid_to"
    check(registry.attribute_history, columns, expected, readings=rows)


def test_power_uses_latest_voltage_within_ten_minute_lookback(check):
    voltage_rows = [
        *points((0, 100), (0, 200)),
        reading(START, 900, timestamp=timestamp_at(seconds=-1)),
    ]
    voltage_rows += points((5, 7), description="Fan")
    current_rows = points(
        (-1, 1), (0, 2), (10, 3), (10.01, 4), unit="A", device_name="clamp"
    )
    expected = [(1.0, None), (2.0, 400.0), (3.0, 600.0), (4.0, None)]
    check(
        machines.apparent_power,
        "amperes volt_amperes",
        expected,
        readings=voltage_rows + current_rows,
    )


def test_voltage_joins_to_duplicate_currents_across_hour_boundary(check):
    voltage_rows = points((55, 100), (55, 100), (120, 300))
    current_rows = points(
        (59, 1), (60, 2), (60, 2), (65, 3), (66, 4), (119, 5), unit="A"
    )
    expected = [
        (1.0, 100.0),
        (2.0, 200.0),
        (2.0, 200.0),
        (3.0, 300.0),
        (4.0, None),
        (5.0, None),
    ]
    check(
        machines.apparent_power,
        "amperes volt_amperes",
        expected,
        readings=voltage_rows + current_rows,
    )


def test_energy_forward_fills_power_for_at_most_thirty_minutes(check):
    rows = points((0, 1000), (45, 1000)) + points(
        (0, 2), (45, 4), unit="A", device_name="clamp"
    )
    columns = "active_hours kva_hours peak_hour_kva"
    check(machines.machine_energy, columns, [(2, 3.0, 2.0)], readings=rows)


def test_wide_table_aggregates_across_devices_without_forward_fill(check):
    rows = (
        points((0, 1), (1, 1))
        + points((59, 4), device_name="twin")
        + points((60, 7), unit="A")
    )
    expected = [(START, 2, 2.0, None), (timestamp_at(hours=1), 1, None, 7.0)]
    columns = "hour_start device_count motor_voltage motor_current"
    check(machines.node_hourly_wide, columns, expected, readings=rows)


def quarter_hours(**measures_by_device):
    return [
        reading(timestamp_at(minutes=15 * index), measure, device_name=name)
        for name, measures in measures_by_device.items()
        for index, measure in enumerate(measures)
    ]


def test_correlation_requires_twelve_shared_buckets_and_nonzero_variance(check):
    rows = quarter_hours(a=range(12), b=range(12, 0, -1), c=[3] * 12, d=range(11))
    expected = [("a", "b", 12, -1.0), ("a", "c", 12, None), ("b", "c", 12, None)]
    columns = "device_a device_b shared_count correlation"
    check(machines.sensor_correlation, columns, expected, readings=rows)


def test_correlated_devices_are_grouped_transitively(check):
    # The absolute correlation is 0.89 for (a, b) and (b, c), but only 0.6 for (a, c).
    rows = quarter_hours(
        a=[3, 1, -1, -3] * 3, b=[-1, -1, 1, 1] * 3, c=[1, 3, -3, -1] * 3, d=[1]
    )
    expected = [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
    columns = "device_name leader member_count"
    check(machines.correlated_device_groups, columns, expected, readings=rows)


def test_fault_windows_include_start_and_exclude_end(check):
    rows = points((-121, 99), (-120, 1), (-1, 3), (0, 5), (29, 7), (30, 12))
    reports = [
        (1, "probe", START, timestamp_at(minutes=30)),
        (2, "probe", START),
        (3, "x", START),
    ]
    check(
        sensor_health.fault_window_stats,
        "report_id before_count before_mean during_count during_mean during_maximum",
        [
            (1, 2, 2.0, 2, 6.0, 7.0),
            (2, 2, 2.0, 3, 8.0, 12.0),
            (3, 0, None, 0, None, None),
        ],
        readings=rows,
        fault_reports=[*reports, (4, "probe", START, START)],
    )


def test_overlapping_reports_merge_into_one_fault(check):
    intervals = enumerate([(0, 2), (1, 3), (13, 14)])
    reports = [
        (n, "probe", timestamp_at(hours=start), timestamp_at(hours=end))
        for n, (start, end) in intervals
    ]
    columns = "fault_count hours_to_repair hours_between_faults"
    check(
        sensor_health.sensor_reliability,
        columns,
        [(2, 2.0, 10.0)],
        fault_reports=reports,
    )


def test_range_compliance_bounds_are_inclusive(check):
    rows = points((0, 0.5), (0, 1), (0, 5), (0, 6), (0, 6)) + points((0, 9), unit="mV")
    columns = "low_bound below_count within_count above_count"
    expected = [(1.0, 1, 2, 2)]
    check(
        sensor_health.range_compliance,
        columns,
        expected,
        readings=rows,
        devices=[PROBE_DEVICE],
    )


def test_excursion_ends_on_long_gap_side_change_or_return_to_range(check):
    rows = points((0, 6), (30, 8), (61, 7), (62, 0), (63, -2), (64, 1), (65, 0))
    expected = [("high", 2, 8.0), ("high", 1, 7.0), ("low", 2, -2.0), ("low", 1, 0.0)]
    columns = "side point_count peak"
    check(
        sensor_health.excursion_episodes,
        columns,
        expected,
        readings=rows,
        devices=[PROBE_DEVICE],
    )


def test_stuck_sensor_requires_at_least_five_distinct_timestamps(check):
    rows = points(
        *((minute, 2) for minute in (-30, 0, 30, 60, 90, 121, 122, 123, 124, 124))
    )
    expected = [(timestamp_at(minutes=-30), timestamp_at(minutes=90), 5)]
    check(
        sensor_health.stuck_sensors,
        "started_at ended_at point_count",
        expected,
        readings=rows,
    )


def test_spike_requires_fifteen_prior_points_and_deviation_above_eight_times_spread(
    check,
):
    rows = quarter_hours(
        on=[*range(15), 39], over=[*range(15), 40], early=[*range(14), 99]
    )
    columns = "device_name measure baseline_median baseline_spread"
    check(
        sensor_health.spike_detection,
        columns,
        [("over", 40.0, 7.0, 4.0)],
        readings=rows,
    )


def test_daily_trend_compares_calendar_days_and_weights_readings_equally(check):
    rows = [
        reading(timestamp_at(days=day), measure)
        for day, measure in ((0, 1), (0, 1), (6, 4), (7, 6))
    ]
    expected = [(1.0, None, 2, 1.0), (4.0, None, 3, 2.0), (6.0, 4.0, 2, 5.0)]
    columns = "mean_measure previous_mean week_count week_mean"
    check(series.daily_trend, columns, expected, readings=rows)


def test_downsampling_breaks_min_max_ties_by_earliest_timestamp(check):
    rows = points((0, 1), (10, 9), (20, 9), (30, 5), (59, 1))
    expected = [
        (START, True, False, True, False),
        (timestamp_at(minutes=10), False, False, False, True),
        (timestamp_at(minutes=59), False, True, False, False),
    ]
    columns = "timestamp_rx is_first is_last is_lowest is_highest"
    check(series.chart_downsample, columns, expected, readings=rows)


def test_resampling_does_not_fill_long_gaps_or_extrapolate(check):
    rows = points((4, 0), (14, 10), (45, 3), (46, 8))
    expected = [
        (timestamp_at(minutes=5), 0.0, 1.0),
        (timestamp_at(minutes=10), 0.0, 6.0),
        (timestamp_at(minutes=45), 3.0, 3.0),
    ]
    columns = "grid_time held_measure linear_measure"
    check(series.resample_interpolate, columns, expected, readings=rows)


def test_time_weighted_mean_caps_durations_and_splits_at_hour_boundary(check):
    expected = [(START, 2700.0, 3.0, 4.0), (timestamp_at(hours=1), 900.0, 2.0, 8.0)]
    columns = "hour_start covered_seconds measure_hours weighted_mean"
    check(
        series.time_weighted_mean, columns, expected, readings=points((0, 2), (45, 8))
    )


def test_clock_skew_is_flagged_only_beyond_seven_days(check):
    rows = [
        reading(timestamp=timestamp_at(days=-7, milliseconds=-extra_ms))
        for extra_ms in (0, 1)
    ] + [reading()]
    expected = [(timestamp_at(days=-7), 1, 1, 0), (START, 2, 0, 1)]
    columns = "hour_start reading_count moved_count wrong_clock_count"
    check(rollups.rollup_by_device_time, columns, expected, readings=rows)


def test_hierarchical_rollup_weights_means_by_reading_count(check):
    rows = [
        *points((0, 1), (1, 1)),
        reading(measure=2, topic="n/other/t/skid"),
        reading(topic="x"),
    ]
    sites = [("site", 2, 1.0), ("other", 1, 2.0)]
    expected = [(tier, *site) for tier in ("device", "node", "group") for site in sites]
    columns = "tier group_id reading_count mean_measure"
    check(
        rollups.rollup_hierarchy,
        columns,
        [*expected, ("fleet", None, 3, 1.333)],
        readings=rows,
    )


def test_bare_measure_rollup_requires_complete_device_attributes(check):
    samples = [
        ("probe", -0.125),
        ("probe", 0.0),
        ("probe", math.nan),
        ("bare", 1.0),
        ("x", 1.0),
    ]
    check(
        rollups.rollup_bare_measures,
        "batch reading_count mean_measure",
        [("hour", 2, -0.063), ("day", 2, -0.063)],
        bare_measures=[
            (n, name, START, measure) for n, (name, measure) in enumerate(samples)
        ],
        devices=[PROBE_DEVICE, ("bare",)],
    )


def test_unit_conversion_requires_exact_name_match(check):
    measures_by_unit = {"°F": 212, "℃": 20, "°C": 30, "bar": 2, "mA": 500, "mA ": 1}
    rows = [
        reading(measure=measure, unit=unit)
        for unit, measure in measures_by_unit.items()
    ]
    expected = [("°C", 2, 50.0), ("kPa", 1, 200.0), ("A", 1, 0.5), ("mA ", 0, 1.0)]
    check(
        rollups.rollup_common_units,
        "unit converted_count mean_measure",
        expected,
        readings=rows,
    )


def test_generic_series_rollup_does_not_round(check):
    events = [(1, START, 7, "view", value) for value in (0.0, 0.0, 1.0, math.nan, None)]
    expected = [
        (START, grain, 1 / 3) for grain in "second minute hour day month year".split()
    ]
    check(
        rollups.rollup_any_series,
        "bucket_start batch mean_measure",
        expected,
        events=events,
    )


def test_audit_ignores_nan_and_matches_grains_case_insensitively(check):
    rows = [
        make_rollup_row(START, "hour", 5.0, math.nan),
        make_rollup_row(timestamp_at(hours=1), "Hour", 4.0, 2.0),
    ]
    rows += [
        make_rollup_row(START, "DAY", 5.0, 2.0),
        make_rollup_row(START, "month", 5.0, None),
    ]
    expected = [("month", "differs", 2.0, None), ("year", "missing", None, None)]
    columns = "batch problem child_minimum parent_minimum"
    check(rollup_store.rollup_store_audit, columns, expected, stored_rollups=rows)


def test_swing_ranking_breaks_ties_by_device_name_in_code_point_order(check):
    max_by_device = {"a": 1.0, "B": 1.0, "c": 3.0, "d": 1.0, "e": math.inf}
    rows = [
        make_rollup_row(START, "Day", maximum, 1.0, name)
        for name, maximum in max_by_device.items()
    ]
    expected = [(1, "c", 2.0), (2, "B", 0.0), (3, "a", 0.0)]
    check(
        rollup_store.top_daily_swings,
        "place device_name swing",
        expected,
        stored_rollups=rows,
    )


def test_nan_is_incomplete_but_infinity_and_empty_strings_are_complete(check):
    rows = [reading(measure=value, unit="") for value in (math.nan, math.inf, None)] + [
        {}
    ]
    expected = [(DAY_ONE, "site", 3, 1, 1, 1, 0), (None, None, 1, 0, 1, 0, 1)]
    columns = "receive_date group_id row_count complete_count null_measure nan_measure null_unit"
    check(quality.completeness_report, columns, expected, readings=rows)
