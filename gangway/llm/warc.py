"""Read and write WARC files (ISO 28500) as DataFrames of ordered `headers` and a binary `block`."""

import io
import zlib
from collections.abc import Iterator
from gzip import BadGzipFile, GzipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.llm.raw_files import list_files, open_file

RECORD_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"
HEADERS_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))

_BATCH_BYTES = 8 * 2**20
_MAX_LINE_BYTES = 2**20


def header(name: str, headers: Column | str = "headers") -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null."""
    return F.get(
        F.filter(headers, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from all plain or gzipped WARC files under `path`, streaming each file.

    Bytes between records and records without a valid `Content-Length` are skipped. For a
    truncated or corrupt file, the complete records before the error are returned.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for headers, block in _read_file_records(uri):
                records.append((headers, block))
                buffered_bytes += len(block) + 100 * len(headers)
                if buffered_bytes >= _BATCH_BYTES:
                    yield _to_record_batch(records)
                    records, buffered_bytes = [], 0
        if records:
            yield _to_record_batch(records)

    return list_files(spark, path).mapInArrow(read_partition, RECORD_SCHEMA)


def write_warc(records_df: DataFrame, output_dir: str) -> None:
    """Write one gzipped WARC file per partition to a new directory.

    `Content-Length` is computed from the block, and a null block is treated as empty. Headers with
    a null name or value are dropped, and line breaks in headers are replaced with spaces.
    """
    block = F.coalesce("block", F.lit(b""))
    headers = F.filter(
        "headers", lambda field: F.lower(field["name"]) != "content-length"
    )
    raw_lines = F.transform(
        headers, lambda field: F.concat(field["name"], F.lit(": "), field["value"])
    )
    lines = F.transform(raw_lines, lambda line: F.translate(line, "\r\n", "  "))
    length_line = F.concat(F.lit("Content-Length: "), F.octet_length(block))
    # The text sink writes string bytes unchanged, and its line separator terminates the record.
    record = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), lines, length_line, F.lit(""), block.cast("string")
    )
    records_df.select(record).write.text(
        output_dir, compression="gzip", lineSep="\r\n\r\n"
    )


def parse_fields(lines: list[str]) -> list[tuple[str, str]]:
    """Parse `name: value` lines into pairs, treating indented lines as continuations."""
    fields = []
    for line in lines:
        name, colon, value = line.partition(":")
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif colon:
            fields.append((name.strip(), value.strip()))
    return fields


def _to_record_batch(records: list[tuple[list, bytes]]) -> pa.RecordBatch:
    headers, blocks = zip(*records)
    return pa.record_batch(
        {"headers": pa.array(headers, HEADERS_TYPE), "block": pa.array(blocks)}
    )


def _read_file_records(uri: str) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    with io.BufferedReader(open_file(uri), 2**20) as file:
        stream = (
            GzipFile(fileobj=file, mode="rb")
            if file.peek(2)[:2] == b"\x1f\x8b"
            else file
        )
        try:
            yield from _parse_records(stream)
        except (EOFError, BadGzipFile, zlib.error):
            return


def _parse_records(
    stream: io.BufferedIOBase,
) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.startswith(b"WARC/"):
            continue
        header_lines = []
        while line := stream.readline(_MAX_LINE_BYTES).rstrip(b"\r\n"):
            header_lines.append(line.decode(errors="replace"))
        headers = parse_fields(header_lines)
        length = next(
            (value for name, value in headers if name.lower() == "content-length"), ""
        )
        if not length.isdecimal() or len(length) > 18:
            continue
        # Read in chunks so that an incorrect Content-Length cannot trigger a huge allocation.
        chunks, remaining_bytes = [], int(length)
        while chunk := stream.read(min(remaining_bytes, _BATCH_BYTES)):
            chunks.append(chunk)
            remaining_bytes -= len(chunk)
        if not remaining_bytes:
            yield headers, b"".join(chunks)
