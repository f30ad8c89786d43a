"""Read and write web archives in the WARC format (ISO 28500).

Each record is a row with ``headers``, an ordered array of ``name`` and ``value`` structs, and a
binary ``block``. Headers may repeat, and their names are case-insensitive.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_replace,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

Headers = list[tuple[str, str]]

RECORD_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"
_READ_SCHEMA = f"file string, position long, {RECORD_SCHEMA}, error string"
_BATCH_BYTES = 2**22
_MAX_LINE_BYTES = 2**20


def get_header(name: str) -> Column:
    """Return the value of the first header with the given name, or null if there is none."""
    matches = F.filter("headers", lambda header: lower(header["name"]) == name.lower())
    return get(matches, 0)["value"]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or gzipped archives under a path, adding ``file`` and ``position`` columns.

    Each file is streamed by one task, which buffers a few megabytes and one record at a time.
    Files are opened through PyArrow, so they may be local or on HDFS, S3, GCS or Azure. Corrupt
    data produces a row with ``error`` set, and reading resumes at the next recoverable record.
    """
    schema = to_arrow_schema(DataType.fromDDL(_READ_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch["path"].to_pylist()):
            rows = (
                (file, position, *record)
                for position, record in enumerate(_read_file(file))
            )
            yield from to_record_batches(rows, schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.select(col("_metadata.file_path").alias("path")).mapInArrow(
        read_partition, _READ_SCHEMA
    )


def write_warc(
    records: DataFrame, path: str, compression_level: int | None = 6
) -> None:
    """Write one archive per partition to a new directory, using Spark's commit protocol.

    ``Content-Length`` is computed from the block, null blocks are written as empty, and null
    headers are omitted. Files keep Spark's default ``.txt`` names, so readers detect gzip from
    the content.

    Args:
        records: Records with ``headers`` and ``block`` columns.
        path: Output directory, which must not already exist.
        compression_level: Level for each record's gzip member, or None for uncompressed files.
    """
    block = coalesce("block", lit(b""))
    headers = F.filter("headers", lambda h: lower(h["name"]) != "content-length")
    lines = transform(headers, lambda h: concat(h["name"], lit(": "), h["value"]))
    lines = transform(lines, lambda line: regexp_replace(line, "[\r\n]", " "))
    length = concat(
        lit("Content-Length: "), F.length(block).cast("string"), lit("\r\n\r\n")
    )
    record = concat(
        concat_ws("\r\n", lit("WARC/1.1"), lines, length).cast("binary"), block
    )

    # Spark's text sink writes bytes unchanged but appends a separator to each row. Omit each
    # record's trailing bytes and use them as the line separator instead.
    separator = "\r\n\r\n"
    if compression_level is not None:

        def compress(rows: pa.Array) -> pa.Array:
            members = (
                _gzip(row.as_py() + b"\r\n\r\n", compression_level)[:-1] for row in rows
            )
            return pa.array(members, pa.binary())

        record = arrow_udf(compress, "binary")(record)
        separator = "\0"
    records.select(record.cast("string")).write.text(
        path, compression="none", lineSep=separator
    )


def digest(content: bytes) -> str:
    """Compute a digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str, content: bytes) -> bool | None:
    """Verify content against a base32 or hex digest. Return None if the algorithm is unknown."""
    algorithm, _, value = expected.lower().replace("-", "").rstrip("=").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def parse_headers(lines: Iterable[bytes]) -> Headers:
    """Parse WARC or HTTP headers into name-value pairs, unfolding continuation lines."""
    headers: Headers = []
    for line in lines:
        text = line.decode(errors="replace")
        name, colon, value = text.partition(":")
        if text[:1] in (" ", "\t") and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {text.strip()}"
        elif colon:
            headers.append((name.strip(), value.strip()))
    return headers


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of a few megabytes, based on their ``block`` sizes."""
    block_index = schema.get_field_index("block")
    pending = []
    batch_bytes = 0
    for row in rows:
        pending.append(row)
        if (
            batch_bytes := batch_bytes + len(row[block_index] or b"") + 1024
        ) >= _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*pending))), schema=schema)
            pending, batch_bytes = [], 0
    if pending:
        yield pa.record_batch(list(map(list, zip(*pending))), schema=schema)


def _read_file(uri: str) -> Iterator[tuple[Headers, bytes | None, str | None]]:
    file_system, path = pyarrow.fs.FileSystem.from_uri(
        uri.replace("s3a://", "s3://", 1)
    )
    with io.BufferedReader(file_system.open_input_stream(path, None), 2**20) as stream:
        is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
        try:
            yield from _read_records(
                gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield [], None, f"broken compression: {error}"


def _read_records(
    stream: BinaryIO,
) -> Iterator[tuple[Headers, bytes | None, str | None]]:
    is_resyncing = False
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.startswith(b"WARC/"):
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield [], line, "no record starts here"
            continue
        headers = parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        length = headers_to_dict(headers).get("content-length", "")
        if is_resyncing := not (
            length.isascii() and length.isdigit() and len(length) < 19
        ):
            yield headers, None, "no valid Content-Length"
            continue
        # Read in chunks, since a corrupt Content-Length may far exceed the available data.
        chunks, remaining = [], int(length)
        while remaining and (chunk := stream.read(min(remaining, _BATCH_BYTES))):
            chunks.append(chunk)
            remaining -= len(chunk)
        yield headers, b"".join(chunks), "the block is cut off" if remaining else None


def _gzip(content: bytes, level: int) -> bytes:
    """Gzip the content, ensuring that the output ends in a zero byte.

    The last byte is the high byte of the size field. If it is nonzero, an empty member is appended.
    """
    member = gzip.compress(content, level, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)
