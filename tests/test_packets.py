"""Test binary packet decoding and encoding. The malformed payloads here are synthetic."""

import json
import math
from datetime import datetime, timedelta

from gaugeline import schemas
from gaugeline.operators import packets
from gaugeline.plans import messages
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_records
from tests.support.rows import START, TOPIC, create_dataframe

EPOCH = datetime(1970, 1, 1)
NULL_METRIC = (None, None, None, None)


def epoch_ms(timestamp):
    return timestamp and (timestamp - EPOCH) // timedelta(milliseconds=1)


def test_decodes_handcrafted_packets(spark):
    malformed = [(-1, "malformed", None, None, *NULL_METRIC)]
    # Each hex payload with its expected rows of (index, status, payload timestamp, seq, *metric).
    cases = [
        (None, [(-1, "missing", None, None, *NULL_METRIC)]),
        ("", [(-1, "ok", None, None, *NULL_METRIC)]),
        ("0800 1800", [(-1, "ok", 0, 0, *NULL_METRIC)]),
        ("0801 0802", [(-1, "ok", 2, None, *NULL_METRIC)]),
        (
            "1807 120a 7a0176 200c 1805 0a016e 08ac02",
            [(0, "ok", 300, 7, "n", 5, 12, "v")],
        ),
        (
            "1200 1202 0a00",
            [
                (0, "ok", None, None, *NULL_METRIC),
                (1, "ok", None, None, "", None, None, None),
            ],
        ),
        ("2801 310000000000000000 3a02ffff 0801", [(-1, "ok", 1, None, *NULL_METRIC)]),
        ("08", malformed),
        ("0801 1205 0a01", malformed),
        ("1202 0a05", malformed),
        ("0001", malformed),
        ("0f", malformed),
        ("1206 0a01ff 0a016e", malformed),
    ]
    rows = [
        (
            packet_id,
            TOPIC,
            None if payload_hex is None else bytes.fromhex(payload_hex),
            START,
        )
        for packet_id, (payload_hex, _) in enumerate(cases)
    ]
    decoded_df = packets.explode_packet_metrics(
        create_dataframe(spark, rows, f"packet_id BIGINT, {schemas.PACKETS}")
    )
    expected = [
        (packet_id, *row)
        for packet_id, (_, expected_rows) in enumerate(cases)
        for row in expected_rows
    ]
    assert_same_rows(decoded_df.drop("topic", "received_at"), expected)


def test_decoding_recorded_packets_matches_reference_decoder(spark, medium_dir):
    expected = []
    for row in brute_force.table(medium_dir, "wire_packets"):
        packet = brute_force.decode_packet(row["payload"])
        status = (
            "ok" if packet else "missing" if row["payload"] is None else "malformed"
        )
        packet = packet or {"timestamp": None, "seq": None, "metrics": []}
        packet_fields = (
            status,
            row["topic"],
            row["received_at"],
            packet["timestamp"],
            packet["seq"],
        )
        metrics = [
            (index, metric.values()) for index, metric in enumerate(packet["metrics"])
        ]
        expected += [
            (row["packet_id"], index, *packet_fields, *metric)
            for index, metric in metrics or [(-1, NULL_METRIC)]
        ]
    assert {row[2] for row in expected} == {"ok", "missing", "malformed"}
    assert_same_rows(messages.decode_packets(spark, medium_dir), expected)


def test_published_packets_contain_measure_and_per_node_sequence_number(
    spark, awkward_dir
):
    devices = {
        row["device_name"]: row for row in brute_force.table(awkward_dir, "devices")
    }
    samples = [
        row | device
        for row in sorted(
            brute_force.table(awkward_dir, "bare_measures"),
            key=lambda row: row["sample_id"],
        )
        if (device := devices.get(row["device_name"]))
        and None
        not in (
            row["timestamp"],
            row["measure"],
            device["group_id"],
            device["edge_node"],
        )
        and row["timestamp"] >= EPOCH
        and math.isfinite(row["measure"])
    ]
    published = {
        row["sample_id"]: row
        for row in to_records(messages.publish_measures(spark, awkward_dir))
    }
    assert published.keys() == {sample["sample_id"] for sample in samples}

    samples_by_node = brute_force.group_by(
        samples, lambda row: (row["group_id"], row["edge_node"])
    )
    assert max(map(len, samples_by_node.values())) > 256
    for (group, node), node_samples in samples_by_node.items():
        for position, sample in enumerate(node_samples):
            row, sent_ms = published[sample["sample_id"]], epoch_ms(sample["timestamp"])
            packet = brute_force.decode_packet(row["payload"])
            (metric,) = packet["metrics"]
            assert (
                row["topic"] == f"spBv1.0/{group}/DDATA/{node}/{sample['device_name']}"
            )
            assert row["seq"] == packet["seq"] == position % 256
            assert (
                row["timestamp_ms"]
                == packet["timestamp"]
                == metric["timestamp"]
                == sent_ms
            )
            assert (metric["name"], metric["datatype"]) == (sample["device_name"], 12)
            assert row["measure"] == sample["measure"]
            for name in schemas.ATTRIBUTE_COLUMNS:
                assert (
                    row[name] == json.loads(metric["value"]).get(name) == sample[name]
                )


def expected_forwarded_packets(data_dir):
    """Return the topic and decoded payload of each packet that the bridge should forward."""
    return [
        (row["topic"], packet | {"timestamp_rx": epoch_ms(row["received_at"])})
        for row in brute_force.table(data_dir, "wire_packets")
        if brute_force.get_topic_segment(row, 2) == "main_depot"
        and (packet := brute_force.decode_packet(row["payload"]))
    ]
