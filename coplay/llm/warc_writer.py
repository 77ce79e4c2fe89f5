"""Write web pages as WARC 1.1 archives (ISO 28500) with deduplicated payloads."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sha2,
    when,
)

from coplay import files
from coplay.batches import Columns, map_batches
from coplay.functions.days import as_utc
from coplay.staging import stage

# The extension header field that holds a page's id.
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The zlib wbits value that selects the gzip format.
GZIP_FORMAT = 16 + zlib.MAX_WBITS

_LINE_END = "\r\n"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 100,
    gzip: bool = True,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new ``output_dir``, one archive per task.

    ``html`` is binary or a string, stored as UTF-8. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest page_id becomes a response, and the others become revisits
    that refer to it and have no payload. Deduplication shuffles only digests, unless there are too many
    duplicate digests to broadcast. Spark commits the files, so task retries leave no partial output.
    With ``gzip``, each record is compressed separately, as is standard for ``.warc.gz``.

    A null html becomes an empty payload and a null url becomes ``about:blank``; line breaks in a url are
    percent-encoded. A null page_id sorts last. Duplicate rows produce duplicate records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    by_digest = hashed_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = stage(
        by_digest.agg(
            F.min("page_id").alias("first"), count("*").alias("pages")
        ).filter("pages > 1")
    )

    is_revisit = col("first").isNotNull() & ~col("first").eqNullSafe(col("page_id"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": lit(f"{as_utc(fetched_at):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": coalesce(_escape_newlines("url"), lit("about:blank")),
            PAGE_ID_FIELD: _escape_newlines("page_id"),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id("first")),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_header).cast("long") + length(body),
        },
    )
    records = hashed_pages.join(duplicates.lookup, "digest", "left").select(
        concat(warc_header, http_header, body).alias("record")
    )
    if gzip:
        records = map_batches(records, "record binary", _gzip_members)
    # The text writer passes bytes through unchanged, and its line separator supplies each record's trailing bytes.
    separator, suffix = ("\0", ".warc.gz") if gzip else (2 * _LINE_END, ".warc")
    records.select(col("record").cast("string")).write.text(
        output_dir, compression="none", lineSep=separator
    )
    files.change_suffix(pages.sparkSession, output_dir, ".txt", suffix)


def _gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compress each record as a gzip member, omitting the trailing zero byte that the line separator supplies.

    That is the high byte of the record's length. For records of 16 MiB or more, an appended empty member provides it.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = zlib.compress(record + 2 * _LINE_END.encode(), wbits=GZIP_FORMAT)
        return (
            compressed + zlib.compress(b"", wbits=GZIP_FORMAT)
            if compressed[-1]
            else compressed
        )[:-1]

    return (
        [[compress_record(record.as_py()) for record in batch["record"]]]
        for batch in batches
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a binary header block, omitting fields whose value is null."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END)).cast("binary")


def _escape_newlines(col_name: str) -> Column:
    return replace(
        replace(col(col_name).cast("string"), lit("\r"), lit("%0D")),
        lit("\n"),
        lit("%0A"),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload digest, so a revisit can derive its response's id."""
    md5_hex = md5(concat_ws(":", col(page_id_col).cast("string"), "digest"))
    return regexp_replace(
        md5_hex, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
