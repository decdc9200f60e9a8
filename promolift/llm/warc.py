"""Build metadata and plain-text derivatives from the response records in a web archive (WARC).

Each response produces a ``metadata`` record with a JSON description and a ``conversion`` record with its text. Both
reference the source via ``WARC-Refers-To`` and copy its target URI, date and digests, and the metadata record links
to the conversion via ``WARC-Concurrent-To``. New record ids are derived from the source, so reruns are byte-identical.

Records are independent, so the job runs in a single pass without a shuffle.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from promolift.llm.corpus import (
    BLOCK_BYTES,
    apply_blockwise,
    named,
    with_derived_columns,
)
from promolift.llm.html_text import parse_page
from promolift.llm.warc_records import (
    RECORD_END,
    MalformedRecordError,
    Message,
    decode_payload,
    has_digest_mismatch,
    digest,
    format_record,
    parse_message,
    parse_record,
    extract_payload,
    split_records,
)

HTML_MIME_TYPES = ("text/html", "application/xhtml+xml")
DERIVATIVES_SCHEMA = pa.struct(
    {
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "http_status": pa.int32(),
        "payload_digest": pa.string(),
        "metadata_record": pa.binary(),
        "conversion_record": pa.binary(),
        "problem": pa.string(),
    }
)


def build_derivatives(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add metadata and conversion records to each row that contains a binary WARC response record.

    Other record types get nulls. A null, empty or malformed record gets only a ``problem``. A response that cannot
    be parsed or fails digest validation gets a ``problem`` plus any fields that can still be derived. A response
    that is neither HTML nor text has no conversion record; an empty page has one with an empty body. Duplicate
    records produce identical derivatives.

    Returns:
        The input rows plus ``refers_to`` (the response's record id), ``target_uri``, ``http_status``,
        ``payload_digest``, the serialised ``metadata_record`` and ``conversion_record``, and ``problem``.
    """
    derivatives = apply_blockwise(
        _build_derivatives_array,
        from_arrow_type(DERIVATIVES_SCHEMA).toDDL(),
        named(record_col).cast("binary"),
    )
    return with_derived_columns(
        records,
        derivatives,
        lambda result: {field.name: result[field.name] for field in DERIVATIVES_SCHEMA},
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record, with ``file`` and ``record`` columns.

    Each file is loaded whole by a single task, so its stored size must be under 2 GB. If a gzipped file is truncated
    or corrupt, an empty record is emitted at that point, which ``build_derivatives`` reports as a problem.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(_split_files_into_records, "file string, record binary")


def write_records(
    df: DataFrame, record_col: str, path: str, compression: str = "gzip"
) -> None:
    """Write a column of records to a new directory, one WARC file per partition. Nulls are skipped."""
    record = named(record_col)
    # Strip the record terminator: the text writer passes bytes through and appends it again as the line separator.
    line = F.substring(record, 1, F.octet_length(record) - len(RECORD_END)).cast(
        "string"
    )
    df.where(record.isNotNull()).select(line).write.text(
        path, compression, RECORD_END.decode()
    )


def _split_files_into_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for records in _iter_record_blocks(content.as_py()):
                yield pa.record_batch(
                    {
                        "file": pa.repeat(path, len(records)),
                        "record": pa.array(records, pa.binary()),
                    }
                )


def _iter_record_blocks(content: bytes) -> Iterator[list[bytes]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    records, size = [], 0
    try:
        for record in split_records(stream):
            records.append(record)
            if (size := size + len(record)) >= BLOCK_BYTES:
                yield records
                records, size = [], 0
    except (EOFError, gzip.BadGzipFile, zlib.error):
        records.append(b"")
    yield records


def _build_derivatives_array(records: list[bytes | None]) -> pa.Array:
    return pa.array(
        [_build_record_derivatives(record or b"") for record in records],
        DERIVATIVES_SCHEMA,
    )


def _build_record_derivatives(raw_record: bytes) -> dict:
    """Return the ``DERIVATIVES_SCHEMA`` fields that can be derived from one record."""
    try:
        source = parse_record(raw_record)
    except MalformedRecordError as exc:
        return {"problem": str(exc)}
    if source.named.get("warc-type") != "response":
        return {}
    if not (source_id := source.named.get("warc-record-id")):
        return {"problem": "no WARC-Record-ID to refer to"}

    content = _ResponseContent(source)
    target_uri = source.named.get("warc-target-uri")
    date = source.named.get("warc-date")
    block_digest = source.named.get("warc-block-digest") or digest(source.body)
    metadata_id, conversion_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}{block_digest}#{kind}').urn}>"
        for kind in ("metadata", "text")
    )
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Refers-To": source_id,
        "WARC-Refers-To-Block-Digest": block_digest,
        "WARC-Refers-To-Payload-Digest": content.payload_digest,
    }
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": _group_headers_by_name(source),
        "Payload-Metadata": content.description,
    }
    metadata_headers = {
        "WARC-Type": "metadata",
        "WARC-Record-ID": metadata_id,
        **common_headers,
    }
    conversion_record = None
    if content.text is not None:
        conversion_headers = {
            "WARC-Type": "conversion",
            "WARC-Record-ID": conversion_id,
            **common_headers,
        }
        text = content.text.encode(errors="replace")
        conversion_record = format_record(
            conversion_headers | {"Content-Type": "text/plain; charset=utf-8"}, text
        )
        metadata_headers["WARC-Concurrent-To"] = conversion_id
    metadata_json = json.dumps({"Envelope": envelope}).encode()
    return {
        "refers_to": source_id,
        "target_uri": target_uri,
        "http_status": content.status,
        "payload_digest": content.payload_digest,
        "metadata_record": format_record(
            metadata_headers | {"Content-Type": "application/json"}, metadata_json
        ),
        "conversion_record": conversion_record,
        "problem": "; ".join(content.problems) or None,
    }


class _ResponseContent:
    """Best-effort parse of a record's HTTP response. Parse and digest errors are collected in ``problems``."""

    def __init__(self, source: Message) -> None:
        self.status: int | None = None
        self.text: str | None = None
        self.payload_digest = source.named.get("warc-payload-digest")
        self.description: dict = {"Actual-Content-Length": len(source.body)}
        self.problems: list[str] = []
        if has_digest_mismatch(source.named.get("warc-block-digest"), source.body):
            self.problems.append("the block does not match its digest")
        try:
            self._read(parse_message(source.body, b"HTTP"))
        except MalformedRecordError as exc:
            self.problems.append(str(exc))

    def _read(self, response: Message) -> None:
        version, status, reason = [*response.first_line.split(None, 2), "", ""][:3]
        self.status = int(status) if status.isdecimal() and len(status) == 3 else None
        payload = extract_payload(response)
        # Crawlers differ on whether the digest includes chunked transfer encoding framing, so accept either.
        if has_digest_mismatch(self.payload_digest, payload) and has_digest_mismatch(
            self.payload_digest, response.body
        ):
            self.problems.append("the payload does not match its digest")
        self.payload_digest = self.payload_digest or digest(payload)
        response_metadata = self.description["HTTP-Response-Metadata"] = {
            "Response-Message": {
                "Version": version,
                "Status": status,
                "Reason": reason,
            },
            "Headers": _group_headers_by_name(response),
            "Entity-Length": len(payload),
            "Entity-Digest": self.payload_digest,
        }
        media_type = (
            response.named.get("content-type", "").partition(";")[0].strip().lower()
        )
        if (
            media_type in HTML_MIME_TYPES
            or not media_type
            and payload[:256].lstrip().startswith(b"<")
        ):
            page = parse_page(decode_payload(response))
            self.text = page.text
            response_metadata["HTML-Metadata"] = {
                "Head": {"Title": page.title, "Metas": page.metas},
                "Links": page.links,
            }
        elif media_type.startswith("text/"):
            self.text = decode_payload(response)


def _group_headers_by_name(message: Message) -> dict[str, str | list[str]]:
    """Return a message's headers keyed by name, preserving case. Repeated headers map to a list of values."""
    if len(message.named) == len(message.fields):
        return dict(message.fields)
    values_by_name: dict[str, list[str]] = {}
    for name, value in message.fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
