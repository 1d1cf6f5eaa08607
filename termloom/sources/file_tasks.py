"""Executor-side functions for listing folders and reading text files.

Spark's built-in readers hold the full file listing on the driver, infer the codec from the file
name, and either fail on a corrupt archive or return its lines up to the corruption. These
functions instead stream files of any size in bounded chunks through PyArrow filesystems.
"""

import bz2
import codecs
import gzip
import lzma
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

CODECS = {".gz": gzip.open, ".bz2": bz2.open, ".xz": lzma.open}
BLOCK_SCHEMA = "path string, name string, text string, error string"

_CHUNK_BYTES, _PROBE_BYTES = 1 << 20, 1 << 14
_ENTRIES_PER_BATCH = 10_000
_LINE_END = re.compile(rb"\r\n?|\n")
_STORE = re.compile(r"[^:/]+:(//[^/]*)?")


def list_folders(batches: Batches) -> Batches:
    """Expand each folder row (null ``size``) into its children, setting ``name`` on each child."""
    get_filesystem = cache(_open_filesystem)

    def list_entries(row: dict) -> Iterator[dict]:
        if row["size"] is not None:
            yield row | {"name": None}
            return
        filesystem, folder = _resolve_path(get_filesystem, row["path"])
        for entry in filesystem.get_file_info(fs.FileSelector(folder)):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                path = f"{row['path']}/{entry.base_name}"
                yield row | {"path": path, "name": entry.base_name, "size": entry.size}

    for batch in batches:
        entries = (entry for row in batch.to_pylist() for entry in list_entries(row))
        for rows in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def read_blocks(batches: Batches) -> Batches:
    """Read line-aligned blocks from each ``path``, using its ``codec`` or ``start``/``stop`` range.

    If a file is corrupt, its last row has ``error`` set.
    """
    get_filesystem = cache(_open_filesystem)
    schema = pa.schema(dict.fromkeys(["path", "name", "text", "error"], pa.string()))
    rows, n_chars = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = _resolve_path(get_filesystem, split["path"])
        with filesystem.open_input_file(path) as file:
            for result in _read_split(file, split):
                rows.append(split | result)
                n_chars += len(path) + len(result.get("text", ""))
                if n_chars >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


class _StorageError(Exception):
    """A storage failure, as opposed to file corruption. The task must be retried."""


class _CompressedFileReader:
    """File wrapper that distinguishes storage I/O errors from decompression errors."""

    def __init__(self, file: BinaryIO):
        self._file = file

    def read(self, n_bytes: int) -> bytes:
        try:
            return self._file.read(n_bytes)
        except OSError as error:
            raise _StorageError from error


def _read_split(file: BinaryIO, split: dict) -> Iterator[dict]:
    if split["codec"]:
        decompressed = CODECS[split["codec"]](_CompressedFileReader(file), "rb")
        chunks = iter(partial(decompressed.read, _CHUNK_BYTES), b"")
    else:
        chunks = _read_range(file, split["start"], split["stop"])
    bom = b"" if split["start"] else codecs.BOM_UTF8
    try:
        for block in _align_to_lines(chunks):
            yield {"text": block.removeprefix(bom).decode(errors="replace")}
            bom = b""
    except (OSError, EOFError, zlib.error, lzma.LZMAError) as error:
        if not split["codec"]:
            raise
        yield {"error": repr(error)}


def _read_range(file: BinaryIO, start: int, stop: int) -> Iterator[bytes]:
    """Yield the bytes of all lines that start within the byte range ``[start, stop)``."""
    start = _find_next_line_start(file, start)
    stop = _find_next_line_start(file, stop)
    file.seek(start)
    for offset in range(start, stop, _CHUNK_BYTES):
        yield file.read(min(_CHUNK_BYTES, stop - offset))


def _find_next_line_start(file: BinaryIO, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the end of the file if none."""
    while offset:
        file.seek(offset - 1)
        # Read one extra byte to detect a CRLF that spans the probe boundary.
        probe = file.read(_PROBE_BYTES + 1)
        if (line_end := _LINE_END.search(probe)) and line_end.start() < _PROBE_BYTES:
            return offset - 1 + line_end.end()
        if len(probe) <= _PROBE_BYTES:
            return offset - 1 + len(probe)
        offset += _PROBE_BYTES
    return 0


def _align_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    buffer = []
    for chunk in chunks:
        boundary = max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1
        if boundary and len(chunk) == _CHUNK_BYTES:
            yield b"".join([*buffer, chunk[:boundary]])
            buffer, chunk = [], chunk[boundary:]
        buffer.append(chunk)
    if any(buffer):
        yield b"".join(buffer)


def _open_filesystem(store: str) -> tuple[fs.FileSystem, str]:
    if store.startswith("file:"):
        return fs.LocalFileSystem(), ""
    filesystem, root = fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", store) + "/")
    return filesystem, root.rstrip("/")


def _resolve_path(get_filesystem, path: str) -> tuple[fs.FileSystem, str]:
    store = _STORE.match(path)[0]
    filesystem, root = get_filesystem(store)
    return filesystem, root + path[len(store) :] or "/"
