"""The `warc` Spark data source, which exposes web archives as a table with one row per record.

The reader packs file byte ranges into partitions and evaluates pushed-down predicates on record headers.
It decompresses and copies a content block only if the record matches and the schema has content columns.

| Option | Scope | Description |
| --- | --- | --- |
| `headerColumns` | read | Comma-separated extra header names to expose as filterable columns |
| `partitionBytes` | read | Maximum bytes per partition, where files are splittable (128 MiB) |
| `minPartitions` | read | Target minimum number of partitions, even if that makes them smaller (1) |
| `fileBytes` | write | Roll over to a new file after this many bytes (1 GB) |
| `splitBytes` | write | Interval between record boundaries saved in the `.splits` sidecar file (4 MiB) |
| `compressionLevel` | write | The gzip level, or 0 for uncompressed files (3) |
"""

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.llm.warc_records import (
    BLANK_LINE,
    MalformedWarcError,
    RecordScanner,
    build_gzip_member,
    serialize_record,
)

# Maps each string column to its WARC header field.
FIELD_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
}

_CONTENT_COLUMNS = ("http_headers", "payload")
_SUFFIXES = (".warc", ".warc.gz")
_SPLITS_SUFFIX = ".splits"
_BUFFER_BYTES = 1 << 18
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_COMPARISONS: dict[type, Callable[[object, object], bool]] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def record_schema(header_columns: Iterable[str] = (), content: bool = True) -> str:
    """Return the DDL schema of a record. `headers` holds all its header fields, keyed by lowercase name.

    In an HTTP record, `http_headers` is the message's start line and headers, and `payload` is its raw body.
    In any other record the payload is the entire content block.
    """
    string_cols = ["file", *FIELD_COLUMNS, *map(_to_column_name, header_columns)]
    header_schema = (
        ", ".join(f"`{name}` STRING" for name in string_cols)
        + ", content_length LONG, headers MAP<STRING, STRING>"
    )
    return (
        f"{header_schema}, http_headers STRING, payload BINARY"
        if content
        else header_schema
    )


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return record_schema(_parse_header_columns(self.options))

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only added to; write to a new folder instead of overwriting"
            )
        return WarcWriter(self.options)


@dataclass
class FileRanges(api.InputPartition):
    """An input partition of (path, start, stop) byte ranges aligned to record boundaries."""

    ranges: list[tuple[str, int, int]]


class WarcReader(api.DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self._options = options
        self._schema = to_arrow_schema(schema)
        extra_columns = {
            _to_column_name(name): name for name in _parse_header_columns(options)
        }
        self._fields = {
            name: field.lower()
            for name, field in (FIELD_COLUMNS | extra_columns).items()
        }
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down filters on header columns and `file`, and return the rest for Spark to evaluate."""
        supported_attrs = {
            (name,) for name in (*self._fields, "file", "content_length")
        }
        self._filters = [
            predicate
            for predicate in filters
            if _get_filter_attribute(predicate) in supported_attrs
        ]
        return [
            predicate
            for predicate in filters
            if _get_filter_attribute(predicate) not in supported_attrs
        ]

    def partitions(self) -> list[FileRanges]:
        """Split files at the offsets listed in their sidecar files and pack the ranges into partitions."""
        fs, root = FileSystem.from_uri(self._options["path"])
        sizes = _list_file_sizes(fs, root)
        file_filters = [
            predicate
            for predicate in self._filters
            if _get_filter_attribute(predicate) == ("file",)
        ]
        paths = [
            path
            for path in sorted(sizes)
            if (path == root or path.endswith(_SUFFIXES))
            and all(
                _evaluate_filter(predicate, {"file": path})
                for predicate in file_filters
            )
        ]
        target_bytes = (
            sum(sizes[path] for path in paths)
            // int(self._options.get("minPartitions", 1))
            + 1
        )
        max_bytes = min(
            int(self._options.get("partitionBytes", 128 << 20)), target_bytes
        )
        partitions, current_bytes = [FileRanges([])], 0
        for path in paths:
            split_offsets = []
            if sizes[path] > max_bytes and path + _SPLITS_SUFFIX in sizes:
                with fs.open_input_file(path + _SPLITS_SUFFIX) as sidecar:
                    split_offsets = [int(line) for line in sidecar.read().split()]
            for start, stop in pairwise([0, *split_offsets, sizes[path]]):
                if current_bytes and current_bytes + stop - start > max_bytes:
                    partitions.append(FileRanges([]))
                    current_bytes = 0
                current_bytes += stop - start
                ranges = partitions[-1].ranges
                ranges.append(
                    (
                        path,
                        ranges.pop()[1] if ranges and ranges[-1][0] == path else start,
                        stop,
                    )
                )
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._records(*file_range) for file_range in partition.ranges
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _records(self, path: str, start: int, stop: int) -> Iterator[dict]:
        fs, _ = FileSystem.from_uri(self._options["path"])
        include_content = any(name in self._schema.names for name in _CONTENT_COLUMNS)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
            scanner = RecordScanner(file, start, stop)
            try:
                for fields in scanner.headers():
                    row = {
                        name: fields.get(field) for name, field in self._fields.items()
                    }
                    row |= {
                        "file": path,
                        "content_length": int(fields["content-length"]),
                        "headers": fields,
                    }
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    ):
                        yield (
                            row | _parse_content(row["content_type"], scanner.block())
                            if include_content
                            else row
                        )
            except MalformedWarcError as error:
                raise MalformedWarcError(
                    f"{path}, before byte {file.tell()}: {error}"
                ) from error


@dataclass
class WrittenFiles(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Stages task output in hidden files and renames them to their final names only when the job commits."""

    def __init__(self, options: dict[str, str]):
        self._uri = options["path"]
        self._file_bytes = int(options.get("fileBytes", 10**9))
        self._split_bytes = int(options.get("splitBytes", 4 << 20))
        self._level = int(options.get("compressionLevel", 3))
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        fs, root = FileSystem.from_uri(self._uri)
        slices = (
            batch.slice(offset, 256)
            for batch in iterator
            for offset in range(0, len(batch), 256)
        )
        records = (self._record(row) for rows in slices for row in rows.to_pylist())
        file_names = []
        for first_record in records:
            fs.create_dir(root)
            file_names.append(
                f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{_SUFFIXES[self._level > 0]}"
            )
            with fs.open_output_stream(
                f"{root}/_{file_names[-1]}", None, _BUFFER_BYTES
            ) as stream:
                split_offsets = self._fill(stream, chain([first_record], records))
            if split_offsets:
                file_names.append(file_names[-1] + _SPLITS_SUFFIX)
                with fs.open_output_stream(
                    f"{root}/_{file_names[-1]}", None
                ) as sidecar:
                    sidecar.write(
                        "".join(f"{offset}\n" for offset in split_offsets).encode()
                    )
        return WrittenFiles(file_names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        fs, root = FileSystem.from_uri(self._uri)
        for name in _get_written_file_names(messages):
            fs.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        fs, root = FileSystem.from_uri(self._uri)
        for name in _get_written_file_names(messages):
            fs.delete_file(f"{root}/_{name}")

    def _fill(self, stream: pa.NativeFile, records: Iterator[bytes]) -> list[int]:
        """Write records until the file reaches `fileBytes`, and return the offsets at which readers may split it."""
        bytes_written, split_offsets = 0, [0]
        for record in records:
            if bytes_written - split_offsets[-1] >= self._split_bytes:
                split_offsets.append(bytes_written)
            bytes_written += stream.write(record)
            if bytes_written >= self._file_bytes:
                break
        return split_offsets[1:]

    def _record(self, row: dict) -> bytes:
        """Serialize a row as a record. The type, id and date default to `resource`, a new UUID and the write time."""
        fields = {
            field: row[name]
            for name, field in FIELD_COLUMNS.items()
            if row.get(name) is not None
        }
        fields = {"WARC-Type": "resource", "WARC-Date": self._now} | fields
        if "WARC-Record-ID" not in fields:
            fields["WARC-Record-ID"] = f"<{uuid.uuid4().urn}>"
        reserved_names = {"content-length", *map(str.lower, fields)}
        extra_headers = row.get("headers") or ()
        fields |= {
            name: value
            for name, value in extra_headers
            if name.lower() not in reserved_names and value is not None
        }
        http_headers = (
            row["http_headers"].encode("latin-1", "replace") + BLANK_LINE
            if row.get("http_headers")
            else b""
        )
        record = serialize_record(fields, http_headers + (row.get("payload") or b""))
        return build_gzip_member(record, self._level) if self._level else record


def _get_written_file_names(messages: list[WrittenFiles | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _parse_header_columns(options: dict[str, str]) -> list[str]:
    return [
        name.strip()
        for name in options.get("headerColumns", "").split(",")
        if name.strip()
    ]


def _to_column_name(field: str) -> str:
    return field.lower().removeprefix("warc-").replace("-", "_")


def _list_file_sizes(fs: FileSystem, root: str) -> dict[str, int]:
    """Return sizes by path for the file `root` and its sidecar, or for all non-hidden files under that directory."""
    file_infos = fs.get_file_info([root, root + _SPLITS_SUFFIX])
    if file_infos[0].type == FileType.NotFound:
        raise FileNotFoundError(f"Input not found: {root}")
    if file_infos[0].type == FileType.Directory:
        entries = fs.get_file_info(FileSelector(root, recursive=True))
        root_length = len(root.rstrip("/"))
        file_infos = [
            info
            for info in entries
            if "/_" not in info.path[root_length:]
            and "/." not in info.path[root_length:]
        ]
    return {info.path: info.size for info in file_infos if info.is_file}


def _parse_content(content_type: str | None, block: bytes) -> dict:
    if (content_type or "").lower().startswith("application/http"):
        http_headers, separator, body = block.partition(BLANK_LINE)
        if separator:
            return {"http_headers": http_headers.decode("latin-1"), "payload": body}
    return {"payload": block}


def _get_filter_attribute(predicate: api.Filter) -> tuple[str, ...]:
    return (
        _get_filter_attribute(predicate.child)
        if isinstance(predicate, api.Not)
        else predicate.attribute
    )


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, in which a comparison with null is unknown (None)."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
