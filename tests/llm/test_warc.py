"""Test WARC derivative generation. All records are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from promolift.llm import warc
from promolift.llm.html_text import parse_page
from promolift.llm.warc import build_derivatives, read_records, write_records
from tests.frames import collect_multiset, create_df, collect_by_key, get_physical_plan

SAMPLE_HTML = """<!DOCTYPE html><html><head><meta charset="latin-1"><TITLE>Caf&eacute; <1></TITLE><style>p{}</style>
<script src=app.js>if (a<b) x="</p>";</script></head><body><!-- <p>hidden --><h1>Olá,
 <b>wor</b>ld</h1><p>1 < 2 &amp;lt; <a title="a>b" href='/x?a=1&amp;b=2'>go <i>on</i></a><br>end<img src="i.png"/>"""


def sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def response(
    body: bytes,
    http_headers: str = "Content-Type: text/html",
    kind: str = "response",
    extra: str = "",
) -> bytes:
    block = f"HTTP/1.1 200 All Good\r\n{http_headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{len(body)}>\r\n"
        "WARC-Date: 2020-02-02T00:00:00Z\r\n"
        f"WARC-Target-URI: http://example.org/\r\nWARC-Block-Digest: {sha1(block)}\r\n{extra}"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_and_verify_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Verify a record's framing and digest, then return its header fields and content block."""
    header, _, remainder = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = remainder[:-4]
    assert (version, remainder[-4:]) == ("WARC/1.1", b"\r\n\r\n")
    assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
        len(block),
        sha1(block),
    )
    return fields, block


def derive_records(spark, *records: bytes | None) -> list[dict]:
    records_df = create_df(
        spark,
        "n int, record binary, problem int",
        [(n, record, n) for n, record in enumerate(records)],
    )
    derived_df = build_derivatives(records_df)
    assert "Exchange" not in get_physical_plan(derived_df)
    return [row for _, row in sorted(collect_by_key(derived_df, "n").items())]


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    compressed = gzip.compress(SAMPLE_HTML.encode("latin-1"))
    chunked = b"".join(
        b"%x;note\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:20], compressed[20:], b"")
    )
    headers = "Content-Type: text/html\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\nX: a\r\n b\r\nX: c"
    source = response(
        chunked,
        headers,
        extra=f"WARC-Payload-Digest: {sha1(compressed)}\r\nWARC-IP-Address: 192.0.2.1\r\n",
    )
    row, duplicate_row = derive_records(spark, source, source)
    assert row | {"n": 1} == duplicate_row and (row["problem"], row["http_status"]) == (
        None,
        200,
    )

    (conversion_fields, text), (metadata_fields, metadata_json) = (
        parse_and_verify_record(row["conversion_record"]),
        parse_and_verify_record(row["metadata_record"]),
    )
    assert text.decode() == "Café <1>\nOlá, world\n1 < 2 &lt; go on\nend"
    assert (conversion_fields["WARC-Type"], metadata_fields["WARC-Type"]) == (
        "conversion",
        "metadata",
    )
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == conversion_fields["WARC-Record-ID"]
        != metadata_fields["WARC-Record-ID"]
    )
    for fields in (conversion_fields, metadata_fields):
        assert (
            fields["WARC-Refers-To"] == row["refers_to"] == f"<urn:test:{len(chunked)}>"
        )
        assert (
            fields["WARC-Refers-To-Payload-Digest"]
            == row["payload_digest"]
            == sha1(compressed)
        )
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            "http://example.org/",
            "2020-02-02T00:00:00Z",
        )

    envelope = json.loads(metadata_json)["Envelope"]
    source_lines = source.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:]
    assert envelope["WARC-Header-Metadata"] == dict(
        line.split(": ", 1) for line in source_lines
    )
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert (
        http_metadata["Headers"]["X"],
        http_metadata["Response-Message"]["Reason"],
    ) == (["a b", "c"], "All Good")
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café <1>", "Metas": [{"charset": "latin-1"}]},
        "Links": [
            {"path": "SCRIPT@/src", "url": "app.js"},
            {"path": "A@/href", "url": "/x?a=1&b=2", "text": "go on"},
            {"path": "IMG@/src", "url": "i.png"},
        ],
    }


def test_edge_case_records_yield_best_effort_output_and_report_errors(spark):
    gzip_headers = "Content-Type: text/html\r\nContent-Encoding: gzip"
    cases = [
        (None, False, None, "no complete WARC header"),
        (b"", False, None, "no complete WARC header"),
        (response(b"cut")[:-6], False, None, "the block is cut short"),
        (response(b"x", kind="request"), False, None, None),
        (response(b""), True, b"", None),
        (response(b"\x89PNG", "Content-Type: image/png"), True, None, None),
        (
            response(b"a <b>\xff", "Content-Type: text/plain; charset=nonsense"),
            True,
            "a <b>�".encode(),
            None,
        ),
        (
            response(b"good").replace(b"good", b"evil"),
            True,
            b"evil",
            "the block does not match its digest",
        ),
        (response(b"\xff", gzip_headers), True, None, "the payload cannot be inflated"),
        (
            response(b"<p>long</p>" * 200_000),
            True,
            b"\n".join([b"long"] * 200_000),
            None,
        ),
    ]
    for row, (_, has_metadata, expected_text, expected_error) in zip(
        derive_records(spark, *(case[0] for case in cases)), cases, strict=True
    ):
        actual_text = (
            row["conversion_record"]
            and parse_and_verify_record(row["conversion_record"])[1]
        )
        assert (bool(row["metadata_record"]), actual_text, row["problem"]) == (
            has_metadata,
            expected_text,
            expected_error,
        )
    assert derive_records(spark) == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_files(spark, tmp_path, compression):
    records = [
        response(bytes(range(256))),
        response(b"\r\n\r\nWARC/1.0\r\n"),
        response(b""),
        response(b""),
    ]
    write_records(
        create_df(spark, "r binary", zip([*records, None])),
        "r",
        f"{tmp_path}/w",
        compression,
    )
    assert sorted(
        collect_multiset(read_records(spark, f"{tmp_path}/w"), "record").elements()
    ) == sorted(zip(records))


def test_reads_complete_records_from_truncated_file(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(response(b"one")) + gzip.compress(response(b"two"))[:40]
    )
    assert set(collect_multiset(read_records(spark, str(tmp_path)), "record")) == {
        (response(b"one"),),
        (b"",),
    }


@given(st.integers(0, 700), st.integers(0, 9), st.binary(max_size=9))
def test_derivative_builder_tolerates_corrupted_records(offset, length, replacement):
    record = response(
        SAMPLE_HTML.encode(), "Content-Type: text/html\r\nTransfer-Encoding: chunked"
    )
    assert (
        len(
            warc._build_derivatives_array(
                [record[:offset] + replacement + record[offset + length :]]
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<script>", "<a href=x>t", "&#1", "<a" + " " * 50],
)
def test_malformed_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    parse_page(piece * 50_000)
    assert time.process_time() - start_time < 5
