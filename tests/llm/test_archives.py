"""Tests for WARC archives and their derivatives. All records, valid or corrupt, are synthetic."""

import gzip
import hashlib
import json
import zlib

import pytest

from gaugeline.llm import warc
from gaugeline.llm.derivatives import build_derivatives, derive_records
from tests.support.compare import assert_same_rows, to_records, to_tuples
from tests.support.rows import create_dataframe

PAGE = '<title>Café</title><nav><a href="/a?b=1&amp;c">Home</a></nav><p>Crème<script>x</script>'
HTML_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html"


def make_response(name, block, *extra_headers):
    headers = [
        ("warc-type", "response"),
        ("WARC-Record-ID", f"<urn:test:{name}>"),
        ("WARC-Date", "2024-01-01T00:00:00Z"),
        ("WARC-Target-URI", f"http://example.org/{name}"),
    ]
    return [*headers, *extra_headers], block


def collect_derived_records(spark, rows, **options):
    """Return each derived record's headers and content, keyed by response name and WARC type."""
    derived = {}
    for row in to_records(
        derive_records(
            create_dataframe(spark, rows, f"{warc.RECORD_SCHEMA}, content INT"),
            **options,
        )
    ):
        headers = {header["name"]: header["value"] for header in row["headers"]}
        assert headers["WARC-Block-Digest"] == warc.digest(row["block"])
        is_json = headers["WARC-Type"] == "metadata"
        content = json.loads(row["block"]) if is_json else row["block"].decode()
        derived[headers["WARC-Refers-To"][10:-1], headers["WARC-Type"]] = (
            headers,
            content,
        )
    return derived


@pytest.mark.parametrize("compression_level", [None, 6])
def test_round_trip_preserves_arbitrary_bytes(spark, tmp_path, compression_level):
    blocks = [
        b"",
        bytes(range(256)),
        b"\r\n\r\nWARC/1.1\r\n",
        b"x" * 2**24,
        b"twice",
        b"twice",
    ]
    rows = [make_response("é", block, ("X", "1"), ("X", "2")) for block in blocks]
    path = f"{tmp_path}/an archive"
    warc.write_warc(
        create_dataframe(spark, rows, warc.RECORD_SCHEMA).coalesce(1),
        path,
        compression_level,
    )
    expected_rows = [
        ([*headers, ("Content-Length", str(len(block)))], block, None)
        for headers, block in rows
    ]
    expected_df = create_dataframe(
        spark, expected_rows, f"{warc.RECORD_SCHEMA}, error STRING"
    )
    assert_same_rows(
        warc.read_warc(spark, path).select(expected_df.columns), expected_df
    )


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    headers = [
        ("WARC-Type", "two\r\nlines"),
        ("Content-Length", "99"),
        (None, "x"),
        ("X", None),
    ]
    df = create_dataframe(spark, [(headers, b"ab"), (None, None)], warc.RECORD_SCHEMA)
    warc.write_warc(df.coalesce(1), f"{tmp_path}/out")
    (part_file,) = tmp_path.glob("out/part-*")
    decompressor = zlib.decompressobj(31)
    first_record = decompressor.decompress(part_file.read_bytes())
    assert (
        first_record
        == b"WARC/1.1\r\nWARC-Type: two  lines\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    )
    assert (
        gzip.decompress(decompressor.unused_data)
        == b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    valid_record = (
        b"WARC/1.0\r\nX: folded\r\n  line\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    invalid_length_record = b"WARC/1.0\r\nContent-Length: many\r\n\r\nlost\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(
        b"junk\nmore\n"
        + valid_record
        + invalid_length_record
        + valid_record
        + valid_record[:-5]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:12]
    )
    records = to_records(warc.read_warc(spark, str(tmp_path)).sort("file", "position"))
    assert [row["error"] is None for row in records] == [
        False,
        True,
        False,
        True,
        False,
        True,
        False,
    ]
    assert (
        records[1]["headers"][0]["value"] == "folded line"
        and records[4]["block"] == b"o"
    )


def test_derivatives_reference_source_response_and_preserve_headers_and_digests(spark):
    payload = PAGE.encode()
    digests = [
        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
        ("WARC-Block-Digest", warc.digest(b"something else")),
    ]
    source = make_response(
        "a", HTML_RESPONSE_HEADERS + b"\r\nVia: 1\r\nVia: 2\r\n\r\n" + payload, *digests
    )
    derived = collect_derived_records(
        spark, [source, ([("WARC-Type", "request")], b"GET /"), (None, None)]
    )
    (metadata_headers, metadata), (text_headers, text) = derived.values()
    assert text == "Home\nCrème"
    assert (
        text_headers["WARC-Concurrent-To"]
        == metadata_headers["WARC-Record-ID"]
        != text_headers["WARC-Record-ID"]
    )
    assert (
        text_headers["WARC-Target-URI"]
        == metadata_headers["WARC-Target-URI"]
        == "http://example.org/a"
    )
    assert list(map(tuple, metadata["WARC-Header-Metadata"])) == source[0]
    assert metadata["HTTP-Response-Metadata"] == {
        "Status": 200,
        "Headers": [["Content-Type", "text/html"], ["Via", "1"], ["Via", "2"]],
        "HTML-Metadata": {"Title": "Café", "Links": ["/a?b=1&c"]},
    }
    assert metadata["Payload-Digest"] == warc.digest(payload)
    assert (metadata["Payload-Digest-Matches"], metadata["Block-Digest-Matches"]) == (
        True,
        False,
    )
    assert collect_derived_records(spark, [source]) == derived


def test_decodes_bodies_and_emits_only_metadata_when_unreadable(spark):
    gzip_body = gzip.compress(PAGE.encode())
    latin1_body = PAGE.encode("latin-1")
    chunked_body = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzip_body[:5],
        len(gzip_body) - 5,
        gzip_body[5:],
    )
    readable = {
        "chunked": b"\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
        + chunked_body,
        "deflated": b"\r\nContent-Encoding: deflate\r\n\r\n"
        + zlib.compress(PAGE.encode()),
        "header": b"; charset=latin-1\r\n\r\n" + latin1_body,
        "meta": b"; charset=none\n\n<meta charset='windows-1252'>" + latin1_body,
    }
    unreadable = {
        "bomb": HTML_RESPONSE_HEADERS
        + b"\r\nContent-Encoding: gzip\r\n\r\n"
        + gzip.compress(bytes(10**6)),
        "broken": HTML_RESPONSE_HEADERS
        + b"\r\nContent-Encoding: gzip\r\n\r\n\x1f\x8bbroken",
        "image": b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG",
    }
    blocks = (
        {name: HTML_RESPONSE_HEADERS + suffix for name, suffix in readable.items()}
        | unreadable
        | {"null": None}
    )
    derived = collect_derived_records(
        spark,
        [make_response(*pair) for pair in blocks.items()],
        max_inflated_bytes=1000,
    )
    texts = {
        name: text
        for (name, warc_type), (_, text) in derived.items()
        if warc_type == "conversion"
    }
    assert texts == dict.fromkeys(readable, "Home\nCrème") | {"null": ""}
    assert {
        name for name, warc_type in derived if warc_type == "metadata"
    } == blocks.keys()
    assert (
        "1000 bytes"
        in derived["bomb", "metadata"][1]["HTTP-Response-Metadata"]["Error"]
    )


def test_builds_derivative_archive_from_source_archive(spark, tmp_path):
    source_df = create_dataframe(
        spark,
        [make_response("a", HTML_RESPONSE_HEADERS + b"\r\n\r\n" + b"<p>a" * 10**5)] * 2,
        warc.RECORD_SCHEMA,
    )
    warc.write_warc(source_df, f"{tmp_path}/crawl")
    derived_df = build_derivatives(
        warc.read_warc(spark, f"{tmp_path}/crawl"), f"{tmp_path}/derived"
    )
    texts_df = derived_df.filter("warc_type = 'conversion'").select(
        "refers_to", "content"
    )
    assert (
        to_tuples(texts_df) == [("<urn:test:a>", "\n".join("a" * 10**5))] * 2
        and derived_df.count() == 4
    )
    assert to_tuples(build_derivatives(source_df.limit(0), f"{tmp_path}/none")) == []
