"""Read WARC archives in parallel byte ranges, even when a payload looks exactly like a record.

Within a single range, a real record is indistinguishable from one embedded in a payload. However,
each record's length gives the offset of its successor, so the real records are those on the chain
that starts at offset 0. Reading takes three steps:

1. Scan each range for candidate records, each with its successor and its exit, the offset at which
   its chain leaves the range.
2. Use pointer jumping over the exits to find, in a logarithmic number of joins, where the real chain
   enters each range.
3. Read each range along the chain from that entry offset. Only offsets are shuffled.

In a compressed archive the chain consists of gzip members, whose ends are found by decompressing them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Generator, Iterable, Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from coplay.batches import Columns, map_batches
from coplay.llm.warc_writer import GZIP_FORMAT
from coplay.staging import scratch_table, stage, estimate_task_count

RECORD_COLUMNS = (
    "file string, offset long, length long, record_type string, record_id string, refers_to string, "
    "target_uri string, headers map<string, string>, http_head binary, payload binary"
)

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_LINES = re.compile(
    _MAGIC.pattern + rb"((?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+)"
)
_FIELD = re.compile(r"^([^:\s]+):[ \t]*([^\r\n]*)\r$", re.MULTILINE)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_BLANK_LINE = b"\r\n\r\n"

_HEADER_BYTES = 2048
_READ_AHEAD_BYTES = 1 << 16
_TASK_BYTES = 128 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read the archives at ``path``, uncompressed or gzipped per record, with the schema ``RECORD_COLUMNS``.

    ``headers`` holds every field, keyed by lower-case name. An HTTP message is split into ``http_head``
    and ``payload``; any other block is all payload. A task holds ``range_bytes`` plus one record in memory,
    and opens files through Arrow because Spark has no byte-range reader. If Arrow lacks the library or
    credentials for a file system, this falls back to whole-file reads, so archives must be under 2 GB.

    Empty files and directories yield no records. A malformed or truncated record fails the read with its
    file and offset; if ``strict`` is false, the rest of that file is skipped instead.
    """
    binary_files = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumnsRenamed({"path": "file", "length": "size"})
    )
    file_sizes = binary_files.select("file", "size").filter("size > 0")
    archives = stage(file_sizes, total=F.sum("size"), largest=F.max("size"))
    if not _can_open_on_executors(archives.frame):
        return _read_whole_archives(binary_files, range_bytes, strict)
    num_tasks = estimate_task_count(
        file_sizes, (archives.metrics["total"] or 0) / _TASK_BYTES
    )
    range_starts = explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
    candidates = map_batches(
        archives.frame.select("file", range_starts.alias("offset")).repartition(
            num_tasks, "file", "offset"
        ),
        "file string, offset long, successor long, exit long",
        lambda batches: map(
            _find_candidate_records, _iter_ranges(batches, range_bytes)
        ),
    )
    max_hops = ((archives.metrics["largest"] or 1) - 1) // range_bytes
    entry_offsets = _find_reachable_offsets(
        archives.frame.select("file", lit(0).cast("long").alias("offset")),
        candidates,
        max_hops,
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part in _iter_ranges(batches, range_bytes):
            yield from _iter_records(part, strict)

    return map_batches(
        entry_offsets.repartition(num_tasks, "file", "offset"),
        RECORD_COLUMNS,
        read_partition,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record that each revisit refers to, or null if none.

    This materializes ``records``, so select only the required columns first.
    """
    staged_records = stage(records.drop("original")).frame
    referenced_ids = stage(
        staged_records.select(col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals = staged_records.join(
        referenced_ids.lookup, "record_id", "left_semi"
    ).groupBy(col("record_id").alias("refers_to"))
    return staged_records.join(
        stage(originals.agg(F.min(struct(*columns)).alias("original"))).lookup,
        "refers_to",
        "left",
    )


def _can_open_on_executors(archives: DataFrame) -> bool:
    """Check whether executors can access the archives' file system by opening one of the files."""

    def can_open(file: str) -> bool:
        try:
            with _open_archive(file):
                return True
        except (OSError, pa.ArrowException):
            return False

    def probe_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [[can_open(file) for file in batch["file"].to_pylist()]]
            for batch in batches
        )

    return all(
        opened
        for (opened,) in map_batches(
            archives.limit(1), "opened boolean", probe_files
        ).collect()
    )


def _read_whole_archives(
    binary_files: DataFrame, range_bytes: int, strict: bool
) -> DataFrame:
    """Parse records sequentially from archives that Spark has loaded as whole files."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file, content in (row for batch in batches for row in zip(*batch.columns)):
            source = pa.BufferReader(content.as_buffer())
            offset = 0
            while offset < source.size():
                offset = yield from _iter_records(
                    _read_range(file.as_py(), source, offset, range_bytes), strict
                )

    return map_batches(
        binary_files.select("file", "content"), RECORD_COLUMNS, read_partition
    )


def _find_reachable_offsets(
    origins: DataFrame, candidates: DataFrame, max_hops: int
) -> DataFrame:
    """Find the offsets reachable from ``origins`` within ``max_hops`` exits. Each pass doubles the jump length."""

    def follow_jumps(df: DataFrame, jumps: DataFrame, pointer_col: str) -> DataFrame:
        next_hops = jumps.toDF("file", pointer_col, "onward")
        return (
            df.join(next_hops, ["file", pointer_col])
            .withColumn(pointer_col, col("onward"))
            .select(*df.columns)
        )

    exits = scratch_table(candidates.select("file", "offset", "exit"))
    candidate_entries = origins.union(exits.select("file", "exit").distinct())
    jumps, reachable = (
        exits.join(candidate_entries, ["file", "offset"], "left_semi"),
        origins,
    )
    for _ in range(max_hops.bit_length()):
        jumps = scratch_table(jumps)
        reachable = scratch_table(
            reachable.union(follow_jumps(reachable, jumps, "offset"))
        )
        jumps = follow_jumps(jumps, jumps, "exit")
    return reachable


# A record's header fields and content block.
_Record = tuple[dict[str, str], bytes]


def _parse_record(
    read: Callable[[int, int], bytes], offset: int
) -> tuple[dict[str, str], int, int] | None:
    """Return the header fields, block start and block end of the record at ``offset``, or None if it is malformed."""
    read_size = _HEADER_BYTES
    while (
        header_match := _HEADER_LINES.match(head := read(offset, offset + read_size))
    ) and len(head) == read_size:
        if b"\n" in head[header_match.end() :]:
            break
        read_size *= 8
    if not header_match or not head.startswith(b"\r\n", header_match.end()):
        return None
    unfolded = _FOLDED_LINE.sub(" ", header_match[1].decode(errors="replace"))
    fields = {name.lower(): value for name, value in _FIELD.findall(unfolded)}
    if not re.fullmatch(
        r"[0-9]{1,18}", length := fields.get("content-length", "").strip()
    ):
        return None
    start = offset + header_match.end() + 2
    end = start + int(length)
    return (
        (fields, start, end)
        if read(end, end + len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


class _ByteRange:
    """A buffered byte range of an uncompressed archive. Reads past the buffer go to the underlying file."""

    magic = _MAGIC

    def __init__(self, file: str, source: pa.NativeFile, start: int, end: int):
        self.file = file
        self.source = source
        self.size = source.size()
        self.start, self.end = start, min(end, self.size)
        self.data = source.read_at(
            min(end + _READ_AHEAD_BYTES, self.size) - start, start
        )

    def read(self, start: int, end: int) -> bytes:
        end = min(end, self.size)
        if end <= self.start + len(self.data):
            return self.data[start - self.start : end - self.start]
        return self.source.read_at(end - start, start) if start < end else b""

    def link_at(self, offset: int) -> tuple[int, Iterable[_Record]] | None:
        """Return the successor offset and the lazily read records at ``offset``, or None if the data is malformed."""
        if not (parsed := _parse_record(self.read, offset)):
            return None
        return parsed[2] + len(_BLANK_LINE), (
            (fields, self.read(start, end)) for fields, start, end in [parsed]
        )


class _GzipByteRange(_ByteRange):
    """A buffered byte range of a gzipped archive in which each member holds complete records."""

    magic = _GZIP_MAGIC

    def link_at(self, offset: int) -> tuple[int, Iterable[_Record]] | None:
        decompressor, content, read_size = (
            zlib.decompressobj(GZIP_FORMAT),
            bytearray(),
            _HEADER_BYTES,
        )
        while not decompressor.eof:
            compressed = self.read(offset, offset + read_size)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
            offset = offset + len(compressed)
            read_size = 2 * read_size
        records, position = [], 0
        while parsed := _parse_record(lambda start, end: content[start:end], position):
            fields, start, end = parsed
            records.append((fields, bytes(content[start:end])))
            position = end + len(_BLANK_LINE)
        return (
            (offset - len(decompressor.unused_data), records)
            if position == len(content)
            else None
        )


def _open_archive(file: str) -> pa.NativeFile:
    scheme, host, path, *_ = urlsplit(
        file.replace("%", "%25").replace("#", "%23").replace("?", "%3F")
    )
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file(unquote(path))
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return file_system.open_input_file(root.rstrip("/") + unquote(path))


def _iter_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[_ByteRange]:
    """Yield the byte range that starts at each (file, offset) row."""
    for batch in batches:
        for file, offset in zip(batch["file"].to_pylist(), batch["offset"].to_pylist()):
            with _open_archive(file) as source:
                if offset < source.size():
                    yield _read_range(file, source, offset, range_bytes)


def _read_range(
    file: str, source: pa.NativeFile, offset: int, range_bytes: int
) -> _ByteRange:
    """Read from ``offset`` to the next range boundary."""
    range_cls = (
        _GzipByteRange if _GZIP_MAGIC.match(source.read_at(3, 0)) else _ByteRange
    )
    return range_cls(file, source, offset, (offset // range_bytes + 1) * range_bytes)


def _find_candidate_records(part: _ByteRange) -> Columns:
    """Find the offsets that parse as records and whose chain is unbroken up to the end of the range."""
    magic_offsets = (
        part.start + match.start() for match in part.magic.finditer(part.data)
    )
    links = [
        (offset, link[0])
        for offset in magic_offsets
        if offset < part.end and (link := part.link_at(offset))
    ]
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
    next_idx = np.minimum(offsets.searchsorted(successors), len(offsets) - 1)
    tail_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        tail_idx = tail_idx[tail_idx]
    has_exit = successors[tail_idx] >= part.end
    return [
        [part.file] * np.count_nonzero(has_exit),
        offsets[has_exit],
        successors[has_exit],
        successors[tail_idx][has_exit],
    ]


def _iter_records(part: _ByteRange, strict: bool) -> Generator[Columns, None, int]:
    """Yield the records on a range's chain. Return the next offset, or the file size after a malformed record."""
    rows, offset = [], part.start
    while offset < part.end and (link := part.link_at(offset)):
        successor, records = link
        for fields, payload in records:
            http_head = None
            if fields.get("content-type", "").lower().startswith("application/http"):
                http_head, _, payload = payload.partition(_BLANK_LINE)
            header_values = (
                fields.get(f"warc-{name}")
                for name in ("type", "record-id", "refers-to", "target-uri")
            )
            rows.append(
                (
                    part.file,
                    offset,
                    successor - offset,
                    *header_values,
                    list(fields.items()),
                    http_head,
                    payload,
                )
            )
        offset = successor
    if strict and offset < part.end:
        raise ValueError(f"{part.file} has no whole WARC record at byte {offset}")
    if rows:
        yield list(zip(*rows))
    return offset if offset >= part.end else part.size
