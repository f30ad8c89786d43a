"""Web archive derivatives: a metadata (WAT) record and a plain-text (WET) record per response.

Both reference the source response in ``WARC-Refers-To``, and the metadata record preserves all of
its WARC and HTTP headers along with the digests. Record IDs are derived deterministically from the
response, so task retries and reruns produce byte-identical output.
"""

import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, lower, to_json, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gaugeline.llm import warc
from gaugeline.llm.markup import parse_page

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +([0-9]{3})")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})(?:;[^\r\n]*)? *\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.ASCII | re.IGNORECASE)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
# Maps each derived record header to the response record header it is copied from.
_INHERITED_HEADERS = {
    "WARC-Target-URI": "warc-target-uri",
    "WARC-Date": "warc-date",
    "WARC-Refers-To": "warc-record-id",
}


def derive_records(records: DataFrame, max_inflated_bytes: int = 2**27) -> DataFrame:
    """Derive a ``metadata`` record per response, plus a ``conversion`` record for HTML or text.

    Other record types are skipped. A null block is treated as an empty response, and headers
    missing from a response are omitted from its derivatives. Responses are not deduplicated.

    Args:
        records: WARC records with ``headers`` and ``block`` columns.
        max_inflated_bytes: Maximum decompressed body size. A body that exceeds it or fails to
            decompress gets no conversion record, and the error is recorded in its metadata.
    """
    schema = to_arrow_schema(DataType.fromDDL(warc.RECORD_SCHEMA))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            record
            for batch in batches
            for headers, block in zip(batch["headers"], batch["block"])
            for record in _derive_from_response(
                json.loads(headers.as_py()), block.as_py(), max_inflated_bytes
            )
        )
        return warc.to_record_batches(rows, schema)

    valid_headers = F.filter(
        "headers",
        lambda header: header["name"].isNotNull() & header["value"].isNotNull(),
    )
    headers_json = to_json(
        transform(valid_headers, lambda header: array(header["name"], header["value"]))
    )
    return (
        records.where(lower(warc.get_header("WARC-Type")) == "response")
        .select(
            headers_json.alias("headers"), coalesce("block", lit(b"")).alias("block")
        )
        .mapInArrow(process_partition, warc.RECORD_SCHEMA)
    )


def build_derivatives(
    records: DataFrame, path: str, compression_level: int | None = 6
) -> DataFrame:
    """Write the derived records as WARC files in a new directory and read them back.

    Returns:
        One row per written record: ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``,
        ``block_digest`` and ``content`` (the metadata JSON or the plain text).
    """
    warc.write_warc(derive_records(records), path, compression_level)
    return warc.read_warc(records.sparkSession, path).select(
        warc.get_header("WARC-Type").alias("warc_type"),
        warc.get_header("WARC-Record-ID").alias("record_id"),
        warc.get_header("WARC-Refers-To").alias("refers_to"),
        warc.get_header("WARC-Target-URI").alias("target_uri"),
        warc.get_header("WARC-Block-Digest").alias("block_digest"),
        col("block").cast("string").alias("content"),
    )


class _HttpResponse(NamedTuple):
    """A parsed HTTP response. Without a status line, the whole block is treated as the payload."""

    status: int | None
    headers: warc.Headers
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> Self:
        if not (status := _STATUS_LINE.match(block)):
            return cls(None, [], block)
        head, *payload = _HEADER_END.split(block, maxsplit=1)
        return cls(
            int(status[1]), warc.parse_headers(head.splitlines()[1:]), b"".join(payload)
        )


def _derive_from_response(
    headers: warc.Headers, block: bytes, limit: int
) -> list[tuple[warc.Headers, bytes]]:
    source_headers = warc.headers_to_dict(headers)
    response = _HttpResponse.parse(block)
    contents = {"Block": block, "Payload": response.payload}
    digests = {part: warc.digest(content) for part, content in contents.items()}
    inherited = [
        (name, source_headers[key])
        for name, key in _INHERITED_HEADERS.items()
        if key in source_headers
    ]
    source_key = " ".join([digests["Block"], *(value for _, value in inherited)])
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_key}').urn}>"
        for warc_type in ("metadata", "conversion")
    }

    def build_record(
        warc_type: str, media_type: str, content: str, *extra_headers: tuple[str, str]
    ) -> tuple:
        data = content.encode(errors="replace")
        record_headers = [
            ("Content-Type", media_type),
            ("WARC-Block-Digest", warc.digest(data)),
            *extra_headers,
        ]
        return [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_ids[warc_type]),
            *inherited,
            *record_headers,
        ], data

    text, payload_metadata = _parse_payload(response, limit)
    http_metadata = {
        "Status": response.status,
        "Headers": response.headers,
        **payload_metadata,
    }
    envelope = {
        "WARC-Header-Metadata": headers,
        "HTTP-Response-Metadata": http_metadata,
    }
    for part, actual_digest in digests.items():
        envelope[f"{part}-Digest"] = actual_digest
        if expected_digest := source_headers.get(f"warc-{part.lower()}-digest"):
            envelope[f"{part}-Digest-Matches"] = warc.digest_matches(
                expected_digest, contents[part]
            )
    metadata_record = build_record(
        "metadata", "application/json", json.dumps(envelope, separators=(",", ":"))
    )
    if text is None:
        return [metadata_record]
    concurrent_to = "WARC-Concurrent-To", record_ids["metadata"]
    return [
        metadata_record,
        build_record("conversion", "text/plain; charset=utf-8", text, concurrent_to),
    ]


def _parse_payload(response: _HttpResponse, limit: int) -> tuple[str | None, dict]:
    """Return the response's visible text (None if it can't be extracted) and payload metadata."""
    headers = warc.headers_to_dict(response.headers)
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain", ""):
        return None, {}
    body = response.payload
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _dechunk_body(body)
    try:
        body = _decompress_body(
            body, headers.get("content-encoding", "").lower(), limit
        )
    except (ValueError, zlib.error) as error:
        return None, {"Error": str(error)}
    text = _decode_body(body, content_type)
    if media_type == "text/plain":
        return text, {}
    page = parse_page(text)
    payload_metadata = {"HTML-Metadata": {"Title": page.title, "Links": page.links}}
    return "\n".join(paragraph.text for paragraph in page.paragraphs), payload_metadata


def _dechunk_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Many crawlers dechunk but keep the header."""
    chunks, position = [], 0
    while size := _CHUNK_SIZE.match(body, position):
        position = size.end() + int(size[1], 16)
        chunks.append(body[size.end() : position])
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str, limit: int) -> bytes:
    if encoding in ("", "identity") or (
        encoding.endswith("gzip") and body[:2] != b"\x1f\x8b"
    ):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding: {encoding}")
    is_wrapped = encoding != "deflate" or int.from_bytes(body[:2]) % 31 == 0
    decompressed = zlib.decompressobj(47 if is_wrapped else -15).decompress(
        body, limit + 1
    )
    if len(decompressed) > limit:
        raise ValueError(f"the body inflates to more than {limit} bytes")
    return decompressed


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the charset from the header, then the start of the page, then UTF-8."""
    for declaration in (content_type, body[:1024].decode("latin-1")):
        if charset := _CHARSET.search(declaration):
            try:
                return body.decode(charset[1], errors="replace")
            except (LookupError, ValueError):
                continue
    return body.decode(errors="replace")
