"""Byte-level serialisation and parsing of WARC records and their HTTP messages."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from io import BytesIO
from itertools import takewhile

CRLF = b"\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_READ_BYTES = 1 << 20


class FramingError(ValueError):
    """Raised when WARC or HTTP framing is malformed."""


def labelled_digest(content: bytes, algorithm: str = "sha1") -> str:
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is None."""
    fields = fields | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return b"".join([b"WARC/1.1\r\n", "".join(lines).encode(), CRLF, block, CRLF, CRLF])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped archive."""
    stream = BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                fields = parse_fields(takewhile(bytes.strip, stream))
                yield fields, _read_exactly(stream, int(fields["content-length"]))
            elif line.strip():
                raise FramingError("a record does not begin with its version")
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        raise FramingError(f"the archive is damaged: {error}") from error


def parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers into a dict by lowercase name, joining folded lines and repeated fields."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def chunked(payload: bytes, chunk_size: int) -> bytes:
    chunks = [
        payload[offset : offset + chunk_size]
        for offset in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Chunk extensions and trailers are ignored."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        chunk_size = int(header[1], 16)
        if not chunk_size:
            return b"".join(chunks)
        end = header.end() + chunk_size
        if body[end : end + 2] != CRLF:
            break
        chunks.append(body[header.end() : end])
        offset = end + 2
    raise FramingError("a chunk is not as long as it says")


def parse_http(
    message: bytes, has_body: bool
) -> tuple[int | None, dict[str, str], bytes | None]:
    """Parse an HTTP message into its status, headers and payload, decoding a chunked body."""
    head, *body = _HEADER_END.split(message, maxsplit=1)
    status = _STATUS_LINE.match(head)
    headers = parse_fields(head.splitlines()[1:])
    payload = b"".join(body) if has_body else None
    if has_body and headers.get("transfer-encoding", "").lower().endswith("chunked"):
        payload = decode_chunked_body(payload)
    return status and int(status[1]), headers, payload


def _read_exactly(stream, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise FramingError("a record is not as long as it says")
    return b"".join(chunks)
