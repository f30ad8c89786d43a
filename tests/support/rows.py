"""Building readings and messages by hand. All of them are made up for the tests."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gaugeline import schemas

START = datetime(2024, 1, 1)
START_MS = 1_704_067_200_000
TOPIC = "spBv1.0/site/DDATA/skid/probe"


def timestamp_at(**offset: float) -> datetime:
    """Return the naive UTC timestamp at the given offset from the start of 2024."""
    return START + timedelta(**offset)


def reading(
    timestamp_rx: datetime | None = START, measure: float | None = 1.0, **overrides
) -> dict:
    return {
        "timestamp": timestamp_rx,
        "timestamp_rx": timestamp_rx,
        "topic": TOPIC,
        "device_name": "probe",
        "device_type": "volt_probe",
        "description": "Drive motor",
        "measure": measure,
        "unit": "V",
    } | overrides


def create_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str = schemas.READINGS
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples, treating naive datetimes as UTC."""
    struct = DataType.fromDDL(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(struct)))


def value(**overrides) -> dict:
    return {
        "device_type": "volt_probe",
        "description": "Drive motor",
        "measure": 1.0,
        "unit": "V",
    } | overrides


def metric(**overrides) -> dict:
    fields = {"name": "probe", "timestamp": str(START_MS), "datatype": 12}
    return fields | {"stringValue": "unused", "value": str(value())} | overrides


def payload(**overrides) -> dict:
    fields = {
        "timestamp": "5",
        "metrics": [metric()],
        "seq": "7",
        "timestamp_rx": START_MS,
    }
    return fields | overrides


def envelope(content: dict | str | None = None, topic: str | None = TOPIC) -> str:
    """Build a JSON envelope whose payload is serialized as a Python dict literal."""
    return json.dumps({"data": [topic, str(payload() if content is None else content)]})


def drop_field(fields: dict, name: str) -> dict:
    return {key: field_value for key, field_value in fields.items() if key != name}
