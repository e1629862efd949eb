"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each derived record references its source response in `WARC-Refers-To`. Its ID is a hash of the
response and its date is copied from it, so task retries and reruns write byte-identical output.
"""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.llm.html_pages import decode_text, parse_page
from gangway.llm.text import iter_chunk_slices
from gangway.llm.warc import HEADERS_TYPE, header, parse_fields

_DERIVED_ARROW_SCHEMA = pa.schema(
    [
        (name, pa.string())
        for name in ("warc_type", "record_id", "refers_to", "target_uri")
    ]
    + [("source_intact", pa.bool_()), ("headers", HEADERS_TYPE), ("block", pa.binary())]
)
_DERIVED_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, "
    "source_intact boolean, headers array<struct<name: string, value: string>>, block binary"
)

_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[^\n]*\n")
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")


def derive_records(records_df: DataFrame, max_body_bytes: int = 2**28) -> DataFrame:
    """Build a `metadata` record for every response, plus a `conversion` record if it has text.

    Both input and output have the `headers` and `block` columns of `warc.read_warc`, so the result
    can be passed to `warc.write_warc`. The output adds `warc_type`, `record_id`, `refers_to`,
    `target_uri` and `source_intact` (whether the response's declared digests match, or null if it
    declares none). The metadata is JSON containing all WARC and HTTP headers of the response, its
    declared and computed digests, and the page's title, meta tags and links.

    Other record types and columns are ignored. A null block is treated as empty, and responses are
    not deduplicated. If a body is not text or HTML, or cannot be decompressed within
    `max_body_bytes`, only a metadata record is emitted, and it includes the reason.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["block"])
        ):
            derived_records = [
                record
                for names, values, block in zip(*chunk.to_pydict().values())
                for record in _derive_from_response(
                    list(zip(names, values)), block, max_body_bytes
                )
            ]
            yield pa.record_batch(
                list(zip(*derived_records)), schema=_DERIVED_ARROW_SCHEMA
            )

    responses_df = records_df.filter(F.lower(header("WARC-Type")) == "response")
    valid_headers = F.filter(
        "headers", lambda field: field["name"].isNotNull() & field["value"].isNotNull()
    )
    block = F.coalesce("block", F.lit(b"")).alias("block")
    source_df = responses_df.select(
        valid_headers["name"].alias("names"),
        valid_headers["value"].alias("values"),
        block,
    )
    return source_df.mapInArrow(derive_partition, _DERIVED_SCHEMA)


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _derive_from_response(
    headers: list[tuple[str, str]], block: bytes, max_body_bytes: int
) -> Iterator[tuple]:
    source_headers = _first_values_by_name(headers)
    status, http_headers, payload = _split_response(block)
    actual_digests = {
        "warc-block-digest": digest(block),
        "warc-payload-digest": digest(payload),
    }
    digest_checks = [
        source_headers[name] == actual_digests[name]
        or _matches_digest(content, source_headers[name])
        for name, content in zip(actual_digests, (block, payload))
        if name in source_headers
    ]
    text, content_metadata = _extract_content(
        payload, _first_values_by_name(http_headers), max_body_bytes
    )

    fingerprint = f"{headers!a} {actual_digests['warc-block-digest']}"
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {fingerprint}').urn}>"
        for warc_type in ("metadata", "conversion")
    }

    def build_record(
        warc_type: str, content_type: str, content: bytes, concurrent_to: str | None
    ) -> tuple:
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Refers-To": source_headers.get("warc-record-id"),
            "WARC-Target-URI": source_headers.get("warc-target-uri"),
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Date": source_headers.get("warc-date"),
            "WARC-Truncated": source_headers.get("warc-truncated"),
            "WARC-Source-Payload-Digest": (actual_digests | source_headers)[
                "warc-payload-digest"
            ],
            "WARC-Block-Digest": digest(content),
            "Content-Type": content_type,
            "Content-Length": str(len(content)),
        }
        non_null_fields = [field for field in fields.items() if field[1] is not None]
        return (
            *list(fields.values())[:4],
            all(digest_checks) if digest_checks else None,
            non_null_fields,
            content,
        )

    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": _group_values_by_name(headers),
        "Payload-Metadata": {
            "Actual-Content-Length": len(block),
            "Block-Digest": actual_digests["warc-block-digest"],
            "HTTP-Response-Metadata": {
                "Response-Message": dict(zip(("Version", "Status", "Reason"), status)),
                "Headers": _group_values_by_name(http_headers),
                "Entity-Length": len(payload),
                "Entity-Digest": actual_digests["warc-payload-digest"],
                **content_metadata,
            },
        },
    }
    metadata = json.dumps({"Envelope": envelope}).encode()
    concurrent_to = None if text is None else record_ids["conversion"]
    yield build_record("metadata", "application/json", metadata, concurrent_to)
    if text is not None:
        yield build_record(
            "conversion",
            "text/plain; charset=utf-8",
            text.encode(errors="replace"),
            None,
        )


def _split_response(block: bytes) -> tuple[list[str], list[tuple[str, str]], bytes]:
    """Split a block into status line, headers and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return [], [], block
    header_end = _HEADER_END.search(block)
    status, *lines = block[: header_end.start()].decode("latin-1").split("\n")
    return (
        status.strip().split(maxsplit=2),
        parse_fields(lines),
        block[header_end.end() :],
    )


def _extract_content(
    payload: bytes, http_headers: dict[str, str], max_body_bytes: int
) -> tuple[str | None, dict]:
    """Return the payload's text (None if it cannot be converted) and its content metadata."""
    content_type = http_headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
        return None, {"Not-Converted": f"{media_type} is not text"}
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        payload = _decode_chunked(payload)
    if (encoding := http_headers.get("content-encoding", "").lower()) not in (
        "",
        "identity",
    ):
        payload = _inflate(payload, max_body_bytes)
        if payload is None:
            return None, {"Not-Converted": f"the {encoding} body could not be inflated"}
    text = decode_text(payload, content_type)
    if media_type not in _HTML_TYPES:
        return text, {}
    page = parse_page(text)
    head = {"Title": page.title, "Metas": page.metas}
    return page.text, {"HTML-Metadata": {"Head": head, "Links": page.links}}


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the payload unchanged if it is not chunked.

    Some crawlers store the decoded body but keep the `Transfer-Encoding` header.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(payload, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(payload[size_match.end() : offset])
        if offset == size_match.end():
            break
    return b"".join(chunks) if chunks else payload


def _inflate(body: bytes, max_bytes: int) -> bytes | None:
    """Decompress gzip, zlib or raw deflate. Return None on failure or output over `max_bytes`."""
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        try:
            content = zlib.decompressobj(wbits).decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        return content if len(content) <= max_bytes else None
    return None


def _matches_digest(content: bytes, declared_digest: str) -> bool:
    """Check `content` against an `algorithm:value` digest encoded in base32 or hex."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual_digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(actual_digest).decode().lower()
    return value.rstrip("=") in (actual_digest.hex(), base32_digest.rstrip("="))


def _first_values_by_name(fields: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _group_values_by_name(fields: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Map each field name to its value, or to a list of values if the name is repeated."""
    values_by_name = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
