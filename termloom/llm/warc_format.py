"""Encode WARC records (ISO 28500) and read them from plain or gzip files.

Each record is written as a separate gzip member whose ``sl`` extra field holds its compressed and
uncompressed sizes. This lets a reader skip a record after decompressing only its header. Other
gzip files are supported too, but must be decompressed in full.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

# A record's header fields keyed by lowercase name, and a function that reads its content block.
Record = tuple[dict[str, str], Callable[[], bytes]]

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header: deflate, FEXTRA, no timestamp, unknown OS; 12 extra bytes: "sl" with 8 data bytes.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SIZES_TAG = b"\x0c\x00sl\x08\x00"
_MEMBER_HEADER_BYTES = len(_MEMBER_START + _SIZES_TAG) + 8
_PEEK_BYTES = 512
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting null fields and percent-encoding line breaks."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(f"{name}: {value}".translate(_LINE_BREAK_ESCAPES))
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    compressed = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    sizes = struct.pack(
        "<II", _MEMBER_HEADER_BYTES + len(compressed) + len(trailer), len(record)
    )
    return b"".join([_MEMBER_START, _SIZES_TAG, sizes, compressed, trailer])


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file. A content block must be read before advancing.

    Corrupt data raises an error, but may go undetected in a skipped block.
    """
    position, size = 0, file.seek(0, io.SEEK_END)
    while position < size:
        file.seek(position)
        member_header = file.read(_MEMBER_HEADER_BYTES)
        file.seek(position)
        if not member_header.startswith(_GZIP_MAGIC):
            yield from _read_stream(file)
            return
        if member_header[:4] != _MEMBER_START[:4] or member_header[10:-8] != _SIZES_TAG:
            yield from _read_stream(gzip.GzipFile(fileobj=file, mode="rb"))
            return
        compressed_size, _ = struct.unpack("<II", member_header[-8:])
        position += compressed_size
        if compressed_size < _MEMBER_HEADER_BYTES or position > size:
            raise ValueError("a record is cut short")
        yield _read_member(file, position)


def _read_member(file: BinaryIO, end: int) -> Record:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = bytearray()
    while BLANK_LINE not in buffer:
        if file.tell() >= end:
            raise ValueError("a record has no complete header")
        buffer += decompressor.decompress(
            file.read(min(_PEEK_BYTES, end - file.tell()))
        )
    header, _, block_prefix = bytes(buffer).partition(BLANK_LINE)
    fields, length = _parse_header(header.split(b"\r\n"))

    def read_block() -> bytes:
        block = block_prefix + decompressor.decompress(file.read(end - file.tell()))
        if len(block) < length or not decompressor.eof:
            raise ValueError("a record is cut short")
        return block[:length]

    return fields, read_block


def _read_stream(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline():
        lines = []
        while line.strip():
            lines.append(line)
            line = stream.readline()
        if lines:
            fields, length = _parse_header(lines)
            end = stream.tell() + length
            yield fields, lambda length=length: stream.read(length)
            stream.seek(end)
            if stream.read(1) not in (b"\r", b"\n"):
                raise ValueError("a record is cut short")


def _parse_header(lines: list[bytes]) -> tuple[dict[str, str], int]:
    """Parse a WARC header into its fields and content length.

    Folded lines are joined with a space, and the values of a repeated field with a comma.
    """
    if not lines[0].startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
    fields, name = {}, ""
    for line in lines[1:]:
        text = line.decode(errors="replace").rstrip(" \t\r\n")
        if name and text.startswith((" ", "\t")):
            fields[name] += " " + text.lstrip(" \t")
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        value = value.lstrip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return fields, int(fields["content-length"])
