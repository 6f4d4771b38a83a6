"""Parsing, reading and writing of web archive (WARC, ISO 28500) records and files.

In a DataFrame, each record is one binary value holding its version line, header fields and content
block, without the two line breaks that follow it in a file.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybridge.llm.tasks import map_batches

VERSION = "WARC/1.1"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_GZIP_MAGIC = b"\x1f\x8b"
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class MalformedRecordError(ValueError):
    """Raised when a record or the message it contains cannot be parsed."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP message: a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        lower_name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == lower_name), None
        )


def parse_message(data: bytes) -> Message:
    """Split a message at its first blank line, unfolding header fields and preserving their order."""
    header, *body = _BLANK_LINE.split(data, maxsplit=1)
    try:
        text = header.decode()
    except UnicodeDecodeError:
        text = header.decode("latin-1")
    first_line, *lines = _HEADER_FOLD.sub(" ", text).split("\n")
    pairs = (line.partition(":") for line in lines)
    fields = [(name.strip(), value.strip()) for name, colon, value in pairs if colon]
    return Message(first_line.strip(), fields, b"".join(body))


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, truncating the body to its declared Content-Length."""
    record = parse_message(data)
    length = _parse_content_length(record)
    if len(record.body) < length:
        raise MalformedRecordError("the block is shorter than its Content-Length")
    return Message(record.first_line, record.fields, record.body[:length])


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a record, omitting empty fields and replacing line breaks in values with spaces."""
    lines = [VERSION, *(f"{name}: {value}" for name, value in fields if value)]
    header = "\r\n".join(line.replace("\r", " ").replace("\n", " ") for line in lines)
    return f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if it is missing or its algorithm is unknown."""
    label, _, expected = (labelled_digest or "").partition(":")
    if (algorithm := label.lower().replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    expected = expected.upper().rstrip("=")
    return expected == actual.hex().upper() or expected == base64.b32encode(
        actual
    ).decode().rstrip("=")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file``, zero-based ``number`` and ``record``.

    A task loads each file as stored, which Spark limits to 2 GB, and decompresses it one record at
    a time. A corrupt file yields the records before the corruption, then one row with a null
    ``record`` and the error message in ``damage``.
    """

    def extract_records(batch: pa.RecordBatch) -> Iterator[list]:
        for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for index, (record, error) in enumerate(_iter_records(content.as_buffer())):
                yield [[file_path], [index], [record], [error]]

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(
        files, extract_records, "file string, number long, record binary, damage string"
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write non-null ``record`` values to a new directory, as one gzipped archive per task."""
    values = records.filter("record IS NOT NULL").select(col("record").cast("string"))
    values.write.text(path, compression="gzip", lineSep="\r\n\r\n")


def _iter_records(content: pa.Buffer) -> Iterator[tuple[bytes | None, str | None]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for first_line in filter(bytes.strip, stream):
            lines = [first_line]
            while lines[-1].strip(b"\r\n"):
                lines.append(stream.readline())
            header = b"".join(lines)
            length = _parse_content_length(parse_message(header))
            if len(block := stream.read(length)) < length:
                raise MalformedRecordError("the file ends inside a record")
            yield header + block, None
    except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield None, str(error)


def _parse_content_length(record: Message) -> int:
    if not record.first_line.startswith("WARC/"):
        raise MalformedRecordError("not a WARC record")
    if not re.fullmatch("[0-9]{1,9}", length := record.get("Content-Length") or ""):
        raise MalformedRecordError("no Content-Length of under a gigabyte")
    return int(length)
