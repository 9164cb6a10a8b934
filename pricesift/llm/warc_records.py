"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping

_CHUNK_BYTES = 4096
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


class MalformedRecordError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is an error code."""


def record_id(name: str) -> str:
    """Derive a deterministic record id from ``name``, so that task retries write the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_http_response(payload: bytes) -> bytes:
    """Build an HTTP response for ``payload`` using chunked transfer encoding."""
    chunks = (
        payload[start : start + _CHUNK_BYTES]
        for start in range(0, len(payload), _CHUNK_BYTES)
    )
    return b"".join(
        [
            HTTP_RESPONSE_HEADER,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Extract the body of an HTTP message, stripping any chunk sizes, chunk extensions and trailers."""
    blank_line = _BLANK_LINE_PATTERN.search(message)
    if not blank_line:
        raise MalformedRecordError("bad_http")
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, blank_line.start()):
        return message[blank_line.end() :]
    chunks, position = [], blank_line.end()
    while size_match := _CHUNK_SIZE_PATTERN.match(message, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if message[end : end + 2] != b"\r\n":
            break
        chunks.append(message[size_match.end() : end])
        position = end + 2
    raise MalformedRecordError("bad_chunks")


def verify_digest(payload: bytes, declared_digest: str | None) -> None:
    """Verify ``payload`` against a ``sha1:`` or ``sha256:`` digest in hex or base32. Other algorithms are skipped."""
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm in ("sha1", "sha256"):
        digest = hashlib.new(algorithm, payload).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            b32encode(digest).decode().lower().rstrip("="),
        ):
            raise MalformedRecordError("wrong_digest")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a single WARC record, omitting fields whose value is ``None``."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def serialize_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a single record, or a first segment and continuation records if ``block`` exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield serialize_record(fields, block)
        return
    yield serialize_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{fields['WARC-Record-ID']}/{number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield serialize_record(continuation, block[start : start + segment_bytes])


def _read_record(stream: io.BufferedIOBase) -> tuple[dict[str, str], bytes]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    length = int(fields["content-length"])
    if (
        not 0 <= length < 2**31
        or len(block := stream.read(length)) < length
        or stream.read(4) != b"\r\n\r\n"
    ):
        raise MalformedRecordError("wrong_length")
    return fields, block


class _ChunkStream(io.RawIOBase):
    """A file-like stream that lazily reads from an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = iter(chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(chunk)
        return bytes_read


def read_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (with lowercase names) and block from a plain or gzipped file. Raise on corruption."""
    stream = io.BufferedReader(_ChunkStream(chunks))
    if stream.peek().startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while version_line := stream.readline():
            if version_line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif version_line.strip():
                raise MalformedRecordError("no_record")
    except (KeyError, ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("damaged_file") from error
