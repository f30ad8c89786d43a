"""Encode and decode binary device payloads in Protocol Buffers wire format.

Spark's ``from_protobuf`` requires a JAR that is not bundled with PySpark, so this module uses the
Python ``protobuf`` runtime in Arrow UDFs, one batch at a time.
"""

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gaugeline.functions.columns import ColumnOrName
from gaugeline.schemas import PAYLOAD_FIELDS

# Supported fields, as (name, field number, type). All others are ignored when decoding.
_MESSAGE_FIELDS = {
    "Payload": (
        ("timestamp", 1, "int64"),
        ("metrics", 2, "Metric"),
        ("seq", 3, "int64"),
    ),
    "Metric": (
        ("name", 1, "string"),
        ("timestamp", 3, "int64"),
        ("datatype", 4, "int32"),
        ("value", 15, "string"),
    ),
}


def decode_payload(payload: ColumnOrName) -> Column:
    """Decode bytes into ``STRUCT<timestamp, metrics, seq>``, or null for null or malformed input.

    Missing fields decode to null rather than a zero or empty default.
    """
    spark_type = DataType.fromDDL(PAYLOAD_FIELDS)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        message_class, decode_error = _load_protobuf_runtime()

        def decode_message(data: bytes | None) -> dict[str, Any] | None:
            try:
                return (
                    None
                    if data is None
                    else _message_to_dict(message_class.FromString(data))
                )
            except (decode_error, UnicodeDecodeError):
                return None

        for batch in batches:
            yield pa.array(
                [decode_message(data) for data in batch.to_pylist()], arrow_type
            )

    # Mark the UDF nondeterministic so that filter pushdown does not duplicate the decoding.
    return decode.asNondeterministic()(payload)


def encode_payload(timestamp: Column, seq: Column, metric: Column) -> Column:
    """Encode a binary payload with a single ``STRUCT<name, timestamp, datatype, value>`` metric.

    Null fields are omitted.
    """
    field_names = [name for name, _, _ in _MESSAGE_FIELDS["Metric"]]

    @arrow_udf("binary")
    def encode(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        message_class, _ = _load_protobuf_runtime()
        for columns in batches:
            messages = (
                message_class(
                    timestamp=ts, seq=seq_num, metrics=[dict(zip(field_names, values))]
                )
                for ts, seq_num, *values in zip(
                    *(column.to_pylist() for column in columns)
                )
            )
            yield pa.array(
                [message.SerializeToString() for message in messages], pa.binary()
            )

    return encode(timestamp, seq, *(metric[name] for name in field_names))


def _message_to_dict(message: Any) -> dict[str, Any]:
    fields = {field.name: value for field, value in message.ListFields()}
    fields["metrics"] = [
        {field.name: value for field, value in metric.ListFields()}
        for metric in message.metrics
    ]
    return fields


def _load_protobuf_runtime() -> tuple[type, type[Exception]]:
    """Build the Payload message class and return it along with protobuf's ``DecodeError``."""
    try:
        from google.protobuf import (
            descriptor_pb2,
            descriptor_pool,
            message,
            message_factory,
        )
    except ImportError as error:
        raise ImportError(
            "binary payloads need the 'protobuf' package on the executors"
        ) from error

    # proto3 validates UTF-8; a single-field "oneof" tracks presence to distinguish unset from zero.
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="payload.proto", syntax="proto3"
    )
    for message_name, fields in _MESSAGE_FIELDS.items():
        message_proto = file_proto.message_type.add(name=message_name)
        for name, number, field_type in fields:
            if field_type in _MESSAGE_FIELDS:
                field_kwargs = {
                    "type": "TYPE_MESSAGE",
                    "type_name": field_type,
                    "label": "LABEL_REPEATED",
                }
            else:
                field_kwargs = {
                    "type": f"TYPE_{field_type.upper()}",
                    "oneof_index": len(message_proto.oneof_decl),
                }
                message_proto.oneof_decl.add(name=f"has_{name}")
            message_proto.field.add(name=name, number=number, **field_kwargs)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    payload_class = message_factory.GetMessageClass(
        pool.FindMessageTypeByName("Payload")
    )
    return payload_class, message.DecodeError
