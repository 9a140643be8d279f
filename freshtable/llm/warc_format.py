"""Streaming reader and writer for the WARC 1.1 record format (ISO 28500)."""

import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple

# WARC-Profile of a revisit record whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEADER_BYTES = 4 * 1024 * 1024
_GZIP_LEVEL = 2


class Chunk(NamedTuple):
    """A payload chunk. ``size`` and ``digest`` are cumulative through the end of this chunk."""

    fields: dict[str, str]
    number: int
    data: bytes
    size: int
    digest: str
    is_last: bool


def write_record(
    stream: BinaryIO,
    fields: Mapping[str, str],
    head: bytes,
    payload: Iterable[bytes],
    size: int,
) -> None:
    """Write a record as a single gzip member.

    The content block is the HTTP ``head`` followed by ``size`` bytes of payload.
    """
    fields = {**fields, "Content-Length": len(head) + size}
    header = "".join(
        ["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
    stream.write(compressor.compress(header.encode() + b"\r\n" + head))
    for data in payload:
        stream.write(compressor.compress(data))
        size -= len(data)
    if size:
        raise ValueError(
            f"The chunks of {fields['WARC-Record-ID']} don't add up to its length"
        )
    stream.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the payload chunks of every record in an uncompressed stream.

    An empty payload yields one empty chunk. Field names are lowercased. Raises ``ValueError`` if
    the archive is truncated or malformed.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, not {line[:40]!r}")
        fields = _parse_fields(_read_header(stream, _MAX_HEADER_BYTES))
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A WARC record has no valid Content-Length")
        size = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            size -= len(_read_header(stream, min(size, _MAX_HEADER_BYTES)))
        yield from _read_payload(stream, fields, size, chunk_bytes)


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, limited to ``max_bytes``."""
    lines = []
    while max_bytes and (line := stream.readline(max_bytes)):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip(" \t\r") for name, colon, value in parts if colon}


def _read_payload(
    stream: BinaryIO, fields: dict[str, str], size: int, chunk_bytes: int
) -> Iterator[Chunk]:
    hasher = sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"The archive ends within {fields.get('warc-record-id')}")
        hasher.update(data)
        yield Chunk(
            fields,
            chunk_no,
            data,
            end,
            b32encode(hasher.digest()).decode(),
            end == size,
        )
