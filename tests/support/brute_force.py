"""Plain single-machine versions of what the operators compute, to compare them with."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow.parquet as pq

from tests.support.compare import to_records


def table(data_dir: str, name: str) -> list[dict]:
    return to_records(pq.read_table(f"{data_dir}/{name}.parquet"))


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def filter_complete_readings(readings: Iterable[dict]) -> list[dict]:
    return [
        row
        for row in readings
        if None not in row.values() and not math.isnan(row["measure"])
    ]


def filter_finite_readings(readings: Iterable[dict]) -> list[dict]:
    return [
        row
        for row in filter_complete_readings(readings)
        if math.isfinite(row["measure"])
    ]


def series_of(row: dict) -> tuple:
    return row["device_name"], row["unit"]


def hour_of(row: dict):
    return row["timestamp_rx"].replace(minute=0, second=0, microsecond=0)


def get_topic_segment(row: dict, position: int) -> str | None:
    return ((row["topic"] or "").split("/") + [""] * 5)[position - 1] or None


def group_by_node(rows: Iterable[dict]) -> dict[tuple, list[dict]]:
    nodes = group_by(
        rows, lambda row: (get_topic_segment(row, 2), get_topic_segment(row, 4))
    )
    return {node: members for node, members in nodes.items() if None not in node}


def mean_measure(rows: list[dict]) -> float:
    return math.fsum(row["measure"] for row in rows) / len(rows)


def points(readings: Iterable[dict]) -> dict[tuple, list[tuple]]:
    """The (time, measure) points of each series, in order."""
    ranked = sorted(
        filter_finite_readings(readings),
        key=lambda row: (row["timestamp"], row["measure"]),
    )
    return {
        series: sorted({row["timestamp_rx"]: row["measure"] for row in members}.items())
        for series, members in group_by(ranked, series_of).items()
    }


def ranges(devices: Iterable[dict]) -> dict[tuple, list[float]]:
    return {
        series_of(device): sorted(bounds)
        for device in devices
        if len(bounds := device["bounds"] or []) == 2
        and all(bound is not None and math.isfinite(bound) for bound in bounds)
    }


def decode_packet(data: bytes | None) -> dict | None:
    """A binary payload, read without the protobuf library; None if it is missing or broken."""
    if data is None:
        return None
    packet = {"timestamp": None, "metrics": [], "seq": None}
    metric_fields = {
        (1, 2): "name",
        (3, 0): "timestamp",
        (4, 0): "datatype",
        (15, 2): "value",
    }
    try:
        for tag, content in _iter_wire_fields(data):
            if tag in ((1, 0), (3, 0)):
                packet["timestamp" if tag == (1, 0) else "seq"] = content
            elif tag == (2, 2):
                found = {
                    metric_fields[inner]: (
                        item.decode() if isinstance(item, bytes) else item
                    )
                    for inner, item in _iter_wire_fields(content)
                    if inner in metric_fields
                }
                packet["metrics"].append(dict.fromkeys(metric_fields.values()) | found)
    except (ValueError, LookupError):
        return None
    return packet


def _iter_wire_fields(data: bytes) -> Iterator[tuple[tuple[int, int], int | bytes]]:
    rest = list(data)

    def varint() -> int:
        number = 0
        for shift in range(0, 70, 7):
            byte = rest.pop(0)
            number |= (byte & 127) << shift
            if byte < 128:
                return (number + 2**63) % 2**64 - 2**63
        raise ValueError("overlong number")

    while rest:
        number, kind = divmod(varint(), 8)
        if not 0 < number < 2**29:
            raise ValueError("illegal field number")
        if kind == 0:
            yield (number, kind), varint()
        else:
            size = varint() % 2**64 if kind == 2 else {1: 8, 5: 4}[kind]
            yield (number, kind), bytes(rest.pop(0) for _ in range(size))
