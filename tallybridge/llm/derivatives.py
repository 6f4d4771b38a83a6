"""Derive linked metadata and plain-text records from WARC response records.

Each response produces a ``metadata`` record: JSON containing all its WARC and HTTP headers. A
response with extractable text also produces a ``conversion`` record. Both reference the response's
record ID and keep its target URI and date, and the metadata also references the conversion.
Record IDs are derived from content, so task retries and reruns produce byte-identical output.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybridge.errors import SettingError
from tallybridge.llm.tasks import chunk_by_bytes, map_batches
from tallybridge.llm.warc import (
    MalformedRecordError,
    Message,
    digest,
    digest_matches,
    format_record,
    parse_message,
    parse_record,
)
from tallybridge.llm.web_pages import Page, dechunk_body, parse_page

_DERIVATIVE_SCHEMA = (
    "refers_to string, target_uri string, source_block_digest string, "
    "source_payload_digest string, source_verified boolean, warc_type string, record_id string, "
    "block_digest string, content_length long, record binary, problem string"
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


class _DerivativeRow(NamedTuple):
    refers_to: str | None = None
    target_uri: str | None = None
    source_block_digest: str | None = None
    source_payload_digest: str | None = None
    source_verified: bool | None = None
    warc_type: str | None = None
    record_id: str | None = None
    block_digest: str | None = None
    content_length: int | None = None
    record: bytes | None = None
    problem: str | None = None


def build_derivatives(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per derived ``record``, with its main fields and the ``carry`` passthrough columns.

    ``source_verified`` indicates whether the response's declared digests match, and is null if it
    declares none. Non-response records are skipped. A null or malformed record, or one without a
    record ID, produces a single row with only ``problem`` set; content that cannot be decoded sets
    ``problem`` on the metadata row. An empty page produces an empty conversion, and duplicate
    responses produce duplicate derivatives. No shuffle is required.
    """
    if conflicts := {name.lower() for name in carry} & set(_DerivativeRow._fields):
        raise SettingError(f"rename {', '.join(sorted(conflicts))} to carry it along")

    def derive_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in chunk_by_bytes(batch["record"]):
            indexed_records = enumerate(batch["record"][chunk].to_pylist(), chunk.start)
            if rows := [
                (idx, *row)
                for idx, raw_record in indexed_records
                for row in _derive_rows(raw_record)
            ]:
                source_indices, *columns = zip(*rows)
                yield [
                    *(batch[name].take(pa.array(source_indices)) for name in carry),
                    *columns,
                ]

    source_df = records.select(*carry, col("record").cast("binary"))
    passthrough_schema = "".join(
        f"`{name}` {dtype}, " for name, dtype in source_df.dtypes[:-1]
    )
    return map_batches(source_df, derive_batch, passthrough_schema + _DERIVATIVE_SCHEMA)


def _derive_rows(raw_record: bytes | None) -> list[_DerivativeRow]:
    try:
        source = parse_record(raw_record or b"")
    except MalformedRecordError as error:
        return [_DerivativeRow(problem=str(error))]
    if (source.get("WARC-Type") or "").lower() != "response":
        return []
    if not source.get("WARC-Record-ID"):
        return [_DerivativeRow(problem="no WARC-Record-ID")]

    response = parse_message(source.body) if source.body.startswith(b"HTTP/") else None
    provenance = _extract_provenance(source, response)
    page = None
    error_message = None
    try:
        page = response and parse_page(response)
    except MalformedRecordError as error:
        error_message = str(error)
    conversion_row = page and _build_derived_row(
        source, provenance, "conversion", page.text
    )
    metadata = _build_metadata(source, response, page, conversion_row)
    metadata_row = _build_derived_row(
        source, provenance, "metadata", json.dumps(metadata, separators=(",", ":"))
    )
    return [
        metadata_row._replace(problem=error_message),
        *filter(None, [conversion_row]),
    ]


def _extract_provenance(source: Message, response: Message | None) -> _DerivativeRow:
    """Return the provenance fields shared by all derivatives of a response."""
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    digest_checks = {digest_matches(block_digest, source.body)}
    if response:
        # Crawlers differ on whether the payload digest covers the chunk framing.
        matches_raw_body = digest_matches(payload_digest, response.body)
        digest_checks.add(
            matches_raw_body or digest_matches(payload_digest, dechunk_body(response))
        )
    digest_checks.discard(None)
    return _DerivativeRow(
        refers_to=source.get("WARC-Record-ID"),
        target_uri=source.get("WARC-Target-URI"),
        source_block_digest=block_digest,
        source_payload_digest=payload_digest,
        source_verified=all(digest_checks) if digest_checks else None,
    )


def _build_metadata(
    source: Message,
    response: Message | None,
    page: Page | None,
    conversion_row: _DerivativeRow | None,
) -> dict:
    metadata = {"warc": {"version": source.first_line, "headers": source.fields}}
    if response:
        metadata["http"] = {"status": response.first_line, "headers": response.fields}
    if page:
        metadata["page"] = {
            "title": page.title,
            "metas": page.metas,
            "links": page.links,
        }
        metadata["conversion"] = {
            "id": conversion_row.record_id,
            "digest": conversion_row.block_digest,
        }
    return metadata


def _build_derived_row(
    source: Message, provenance: _DerivativeRow, warc_type: str, content: str
) -> _DerivativeRow:
    block = content.encode(errors="replace")
    block_digest = digest(block)
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{provenance.refers_to} {warc_type} {block_digest}').urn}>"
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", source.get("WARC-Date")),
        ("WARC-Target-URI", provenance.target_uri),
        ("WARC-Refers-To", provenance.refers_to),
        (
            "WARC-Truncated",
            source.get("WARC-Truncated") if warc_type == "conversion" else None,
        ),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", _CONTENT_TYPES[warc_type]),
    ]
    return provenance._replace(
        warc_type=warc_type,
        record_id=record_id,
        block_digest=block_digest,
        content_length=len(block),
        record=format_record(headers, block),
    )
