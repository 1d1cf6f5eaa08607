"""Python data source, ``format("warc")``, for directories of WARC files.

Every column except ``path``, ``http_header`` and ``payload`` maps to a header field: the standard
ones are listed in ``HEADER_FIELDS``, and any other column ``some_name`` maps to ``Some-Name``. A
schema may include any of them, as strings or longs; missing fields are null.

Files are packed into partitions by size. Predicates on non-content columns are evaluated on the
parsed header, so the content of filtered-out records is never decompressed. Content is also
skipped when the schema has no content columns.
"""

import io
import operator
import os
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.llm import warc_format
from termloom.llm.arrays import Batches

# Maps column names to standard WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
HEADER_SCHEMA = (
    f"path string, {' string, '.join(HEADER_FIELDS)} string, content_length long"
)
CONTENT_SCHEMA = "http_header binary, payload binary"

_CONTENT_COLUMN_NAMES = ("http_header", "payload")
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1 << 10
_BUFFER_BYTES = 1 << 18
_FILES_PER_PARTITION = 64
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcSource(api.DataSource):
    """WARC data source. Options ``partitionBytes`` (read), ``fileBytes`` (write) default to 128 MB.

    Predicate pushdown requires the ``pushdown`` option. Spark 4.1 reuses one query's reader,
    including its pushed predicates, for other queries on the same loaded DataFrame, which then
    lose rows. ``read_warc`` enables the option and guards against this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return f"{HEADER_SCHEMA}, {CONTENT_SCHEMA}"

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", 128 << 20))
        pushdown = self.options.get("pushdown", "false").lower() == "true"
        return WarcReader(
            self.options["path"], to_arrow_schema(schema), partition_bytes, pushdown
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", 128 << 20))
        )


class WarcReader(api.DataSourceReader):
    """Read one file, or all archives under a directory recursively. Corrupt files fail the job."""

    def __init__(
        self, path: str, schema: pa.Schema, partition_bytes: int, pushdown: bool = False
    ):
        self._path, self._schema = path, schema
        self._partition_bytes = partition_bytes
        self._pushdown = pushdown
        self._predicates: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        if not self._pushdown:
            return filters
        self._predicates = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[api.InputPartition]:
        """Pack whole files into partitions, largest first, since gzip is not splittable.

        Opening a file has a fixed cost, so the number of files per partition is also capped.
        """
        filesystem, root = _resolve_filesystem(self._path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in listing
                if file.is_file and _is_archive(file.path[len(root) :])
            ]
        groups = [[]]
        remaining_bytes = self._partition_bytes
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if groups[-1] and (
                file.size > remaining_bytes or len(groups[-1]) == _FILES_PER_PARTITION
            ):
                groups.append([])
                remaining_bytes = self._partition_bytes
            groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [api.InputPartition(paths) for paths in groups]

    def read(self, partition: api.InputPartition) -> Batches:
        filesystem, _ = _resolve_filesystem(self._path)
        rows, n_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, path) for path in partition.value
        ):
            rows.append(row)
            n_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        needs_content = any(
            name in _CONTENT_COLUMN_NAMES for name in self._schema.names
        )
        header_columns = [
            (
                field.name,
                _to_field_name(field.name).lower(),
                pa.types.is_integer(field.type),
            )
            for field in self._schema
            if field.name not in (*_CONTENT_COLUMN_NAMES, "path")
        ]
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                for fields, read_block in warc_format.read_records(file):
                    row = {"path": path}
                    for name, field, is_integer in header_columns:
                        row[name] = (
                            _parse_int(fields.get(field))
                            if is_integer
                            else fields.get(field)
                        )
                    if all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self._predicates
                    ):
                        yield (
                            row | _split_content(fields, read_block())
                            if needs_content
                            else row
                        )
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Write hidden temporary files per task attempt and publish only those of committed tasks."""

    def __init__(self, path: str, file_bytes: int):
        self._path, self._file_bytes = path, file_bytes

    def write(self, iterator: Batches) -> _WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (_encode_row(row) for chunk in chunks for row in chunk.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(
                f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.gz"
            )
            with filesystem.open_output_stream(
                f"{root}/.{file_names[-1]}", None, _BUFFER_BYTES
            ) as file:
                n_bytes = 0
                for record in chain([first_record], records):
                    n_bytes += file.write(record)
                    if n_bytes >= self._file_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{root}/.{name}", f"{root}/{name}")
        filesystem.open_output_stream(f"{root}/_SUCCESS").close()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path.rstrip("/"))
    return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))


def _is_archive(relative_path: str) -> bool:
    is_hidden = any(
        segment.startswith((".", "_")) for segment in relative_path.split("/")
    )
    return not is_hidden and relative_path.lower().endswith(_ARCHIVE_SUFFIXES)


def _to_field_name(column: str) -> str:
    return HEADER_FIELDS.get(column) or column.replace("_", "-").title()


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _split_content(fields: Mapping[str, str], block: bytes) -> dict[str, bytes | None]:
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return {"http_header": None, "payload": block}
    header, blank_line, payload = block.partition(warc_format.BLANK_LINE)
    return {"http_header": header + blank_line, "payload": payload}


def _encode_row(row: dict) -> bytes:
    block = b"".join(row.pop(name, None) or b"" for name in _CONTENT_COLUMN_NAMES)
    fields = {
        _to_field_name(name): value for name, value in row.items() if name != "path"
    }
    return warc_format.encode_record(fields, block)


def _is_header_predicate(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_predicate(predicate.child)
    supported = (*_COMPARISONS, api.In, api.EqualNullSafe, api.IsNull, api.IsNotNull)
    return (
        isinstance(predicate, supported)
        and predicate.attribute[0] not in _CONTENT_COLUMN_NAMES
    )


def _evaluate_predicate(
    predicate: api.Filter, row: Mapping[str, object]
) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic, returning ``None`` for unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
