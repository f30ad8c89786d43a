"""Synthetic rows drawn from small value sets to produce many ties, duplicates and boundary cases."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import rows

# Covers the Unix epoch, a year boundary, a leap day, two DST transitions and a far-future date.
BOUNDARY_TIMESTAMPS = [
    datetime(1969, 12, 31, 23),
    datetime(2023, 12, 31, 23),
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 10, 5),
    datetime(2024, 3, 31, 0),
    datetime(2036, 10, 26, 0),
]
NAMES = [
    "a",
    "a",
    "a",
    "A",
    "a ",
    "b",
    "b",
    "",
    "é",
    "\N{SNOWFLAKE}",
    "\U0001f321",
    None,
]
TOPICS = [
    *[
        f"spBv1.0/{group}/DDATA/{node}/x"
        for group in ("main_depot", "g")
        for node in "nnm"
    ],
    "spBv1.0/007/DDATA/n",
    "spBv1.0/_odd=%2F: *\n../DDATA/n/x/y",
    f"spBv1.0/{'long' * 80}/DDATA/n",
    "spBv1.0/__HIVE_DEFAULT_PARTITION__//n/",
    "spBv1.0//DDATA/n/x",
    "spBv1.0/g",
    "",
    None,
]
SENSORS = [
    ("current_clamp", "Drive motor", "A"),
    ("volt_probe", "Drive motor", "V"),
    ("volt_probe", "Drive motor", "V"),
    ("pressure_gauge", "Suction header", "kPa"),
    ("pressure_gauge", "Discharge header", "kPa"),
    ("thermo_probe", "Porter's 2\" \\ dock", "°F"),
    ("", "", ""),
    (None, "Drive motor", "V"),
]
MEASURES = [
    0.0,
    0.0,
    0.0,
    1.0,
    1.0,
    2.0,
    -3.5,
    0.0625,
    64.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
BOUNDS = [
    [0.5, 2.0],
    [1.0, 0.0],
    [1.0, 1.0],
    [1.0],
    [0.0, 1.0, 2.0],
    [0.0, math.inf],
    [0.0, None],
    None,
]
FIRST_ID = 10**12


def write_dataset(output_dir: Path, base_dir: Path) -> None:
    """Copy each table from ``base_dir``, adding edge-case rows and shuffling the row order."""
    rng = random.Random(7)
    for name, extra_rows in _EdgeCaseRowGenerator(rng).tables().items():
        table = pq.read_table(base_dir / f"{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        shuffled_indices = rng.sample(range(len(table)), len(table))
        pq.write_table(table.take(shuffled_indices), output_dir / f"{name}.parquet")


class _EdgeCaseRowGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.pick = rng.choice

    def tables(self) -> dict[str, list[dict]]:
        def make_rows_with_ids(id_column, make_row, count):
            return [
                {id_column: FIRST_ID + 3**20 * index, **make_row()}
                for index in range(count)
            ]

        readings = [self.reading() for _ in range(6000)]
        rollups = [self.rollup() for _ in range(400)]
        return {
            "readings": readings + readings[:300] + [{}] * 3,
            "envelopes": make_rows_with_ids("envelope_id", self.envelope, 300),
            "wire_packets": [],
            "bridge_messages": make_rows_with_ids("message_id", self.message, 2500),
            "bare_measures": make_rows_with_ids("sample_id", self.reading, 1500),
            "stored_rollups": list({_rollup_key(row): row for row in rollups}.values()),
            "devices": [
                self.device(name, index)
                for index, name in enumerate(["a", "b", "A", "", "é", "z"])
            ],
            "device_updates": make_rows_with_ids("update_id", self.update, 150),
            "fault_reports": make_rows_with_ids("report_id", self.report, 80),
            "events": [self.event() for _ in range(300)],
        }

    def time(self) -> datetime | None:
        minutes = self.pick([0, 1, 5, 10, 20, 30]) * self.chance.randrange(5)
        jitter = timedelta(milliseconds=self.pick([0, 0, 0, 1, -1, 30_500]))
        timestamp = self.pick(BOUNDARY_TIMESTAMPS) + timedelta(minutes=minutes) + jitter
        return None if self.chance.random() < 0.03 else timestamp

    def epoch_ms(self) -> int | None:
        timestamp = self.time()
        return timestamp and round(timestamp.replace(tzinfo=UTC).timestamp() * 1000)

    def attributes(self) -> dict:
        return dict(zip(("device_type", "description", "unit"), self.pick(SENSORS)))

    def reading(self) -> dict:
        received_at = self.time()
        delay_ms = self.pick(
            [0, 0, 1, 60_000, 60_001, 600_000, 600_001, 7 * 86_400_000, 10**10]
        )
        event_time = received_at and received_at - self.pick([1, 1, -1]) * timedelta(
            milliseconds=delay_ms
        )
        return rows.reading(
            received_at,
            self.pick(MEASURES),
            timestamp=self.pick([event_time] * 9 + [self.time()]),
            topic=self.pick(TOPICS),
            device_name=self.pick(NAMES),
            **self.attributes(),
        )

    def metric(self) -> dict:
        serialized_value = str(
            rows.value(measure=self.pick(MEASURES), **self.attributes())
        )
        return {
            "name": self.pick(NAMES),
            "timestamp": self.epoch_ms(),
            "datatype": 12,
            "value": serialized_value,
        }

    def envelope(self) -> dict:
        metrics = [self.metric() for _ in range(self.pick([0, 1, 1, 3]))]
        payload = rows.payload(
            metrics=self.pick([metrics] * 5 + [self.metric()]),
            timestamp_rx=self.epoch_ms(),
        )
        return {
            "feed": self.pick(["main_depot", "g"]),
            "value": rows.envelope(payload, self.pick(TOPICS)),
        }

    def message(self) -> dict:
        message_type = self.pick(
            ["DDATA"] * 8
            + ["DBIRTH"] * 4
            + ["DDEATH", "DDEATH", "NBIRTH", "NDEATH", "ddata"]
        )
        topic = self.pick(TOPICS)
        payload = {
            "timestamp": self.pick([self.epoch_ms()] * 6 + [5, 5, 2**63 - 1, -(2**63)]),
            "metrics": self.pick(
                [None, [], [None], [self.metric()], [self.metric(), {}]]
            ),
            "seq": self.pick([0, 0, 1, 2, 128, 129, 255, 256, -1, None]),
            "timestamp_rx": self.pick([self.epoch_ms()] * 20 + [2**63 - 1, -(2**63)]),
        }
        return {
            "topic": topic
            and topic.replace("DDATA", message_type).replace(
                "/x", self.pick(["/x", "/y"])
            ),
            "payload": self.pick([payload] * 20 + [None]),
        }

    def rollup(self) -> dict:
        statistics = {
            f"{name}_measure": self.pick(MEASURES)
            for name in ("maximum", "mean", "minimum")
        }
        start = self.pick(BOUNDARY_TIMESTAMPS).replace(
            **self.pick([{}, {"second": 7}, {"hour": 0}, {"hour": 0, "day": 1}])
        )
        grain = self.pick(
            [
                "second",
                "minute",
                "hour",
                "Hour",
                "day",
                "day",
                "month",
                "year",
                "day ",
                "",
            ]
        )
        return (
            {
                "timestamp_rx": start,
                "device_name": self.pick(NAMES[:-1]),
                "batch": grain,
            }
            | statistics
            | self.attributes()
        )

    def device(self, name: str | None, index: int) -> dict:
        location = {"group_id": "g", "edge_node": None if name == "é" else "n"}
        defaults = {
            "device_type": "volt_probe",
            "description": "Drive motor",
            "unit": "V",
        }
        attributes = defaults if index < 3 else self.attributes()
        return {"device_name": name, "bounds": BOUNDS[index]} | location | attributes

    def update(self) -> dict:
        change = {
            "changed_at": self.time(),
            "change_kind": self.pick(["set", "set", "remove", "SET", None]),
        }
        return change | self.device(
            self.pick(NAMES), self.chance.randrange(len(BOUNDS))
        )

    def report(self) -> dict:
        ended_at = self.pick([self.time()] * 4 + [None])
        return {
            "device_name": self.pick(NAMES),
            "started_at": self.time(),
            "ended_at": ended_at,
        }

    def event(self) -> dict:
        keys = {"user_id": self.pick([1, 2, None]), "event_type": self.pick(NAMES)}
        return {"event_id": 1, "ts": self.time(), "value": self.pick(MEASURES)} | keys


def _rollup_key(row: dict) -> tuple:
    return row["timestamp_rx"], row["device_name"], row["batch"]
