"""WARC archives round-trip byte for byte at any split size, even when payloads contain embedded WARC records."""

import gzip
from datetime import datetime

import pytest

from coplay.llm.warc_reader import read_warc, resolve_revisits
from coplay.llm.warc_writer import REVISIT_PROFILE, write_warc

PAGES = "page_id long, url string, html binary"
FETCHED_AT = datetime(2020, 2, 3, 4, 5, 6)


def record(block: bytes, record_id: str = "quoted", extra: int = 0) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {record_id}\r\ncontent-length: {len(block) + extra}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


# Synthetic payloads that mislead record boundary detection. The second ends right before a real record starts.
ADVERSARIAL_PAYLOADS = [
    record(b"inner") * 40,
    record(b"joins the true chain")[:-4],
    record(record(record(b"nested"))),
    record(b"too long", extra=10**15),
    b"WARC/1.1\r\n" * 50,
    bytes(range(256)) * 30,
    b"\xef\xbb\xbf\r\n\r\n",
    b"",
]


@pytest.mark.parametrize(
    ("range_bytes", "packed"),
    [(97, False), (3000, False), (8 << 20, False), (300, True)],
)
def test_reads_only_top_level_records(spark, tmp_path, range_bytes, packed):
    pages_df = spark.createDataFrame(
        [
            (n, f"http://example.org/{n}", html)
            for n, html in enumerate(ADVERSARIAL_PAYLOADS)
        ],
        PAGES,
    )
    warc_dir = f"{tmp_path}/with space %41"
    write_warc(pages_df.coalesce(2), warc_dir, FETCHED_AT, gzip=packed)
    rows = sorted(
        read_warc(spark, warc_dir, range_bytes).collect(),
        key=lambda row: row.target_uri,
    )
    assert [row.payload for row in rows] == ADVERSARIAL_PAYLOADS
    assert sum(row.length for row in rows) == sum(
        path.stat().st_size for path in tmp_path.glob("*/part-*")
    )


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a ViewFS URI for tmp_path that can only be opened through the Hadoop FileSystem API."""
    mount_table = f"mount{abs(hash(tmp_path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./folder", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/folder"


@pytest.mark.parametrize("packed", [False, True])
def test_hadoop_filesystem_read_matches_local_read(spark, tmp_path, mounted, packed):
    pages_df = spark.createDataFrame(
        [
            (n, f"http://example.org/{n}", html)
            for n, html in enumerate(ADVERSARIAL_PAYLOADS)
        ],
        PAGES,
    )
    write_warc(pages_df.coalesce(2), f"{mounted}/out", FETCHED_AT, gzip=packed)
    results = (
        read_warc(spark, f"{base_dir}/out", 900).drop("file").collect()
        for base_dir in (mounted, tmp_path)
    )
    whole_file_rows, byte_range_rows = (
        sorted(rows, key=lambda row: row.target_uri) for rows in results
    )
    assert (
        whole_file_rows == byte_range_rows
        and [row.payload for row in whole_file_rows] == ADVERSARIAL_PAYLOADS
    )


def test_deduplicates_identical_payloads(spark, limits, tmp_path):
    large_html, small_html = "é" * 50, "s" * 99
    long_url = "http://example.org/" + "u" * 200_000
    pages = [
        (5, "a", large_html),
        (2, "b\r\nWARC-Type: x", large_html),
        (2, None, large_html),
        (None, long_url, large_html),
    ]
    pages += [
        (7, "c", small_html),
        (8, "d", small_html),
        (9, "e", None),
        (10, "f", ""),
        (11, "g", "w" * 3_000_000),
    ]
    schema = "page_id long, url string, html string, digest int, first int"
    pages_df = spark.createDataFrame([(*page, 0, 0) for page in pages], schema)
    write_warc(pages_df, f"{tmp_path}/out", FETCHED_AT)
    rows = {
        row.target_uri: row
        for row in resolve_revisits(
            read_warc(spark, f"{tmp_path}/out"), "payload"
        ).collect()
    }

    assert set(rows) == {*"acdefg", "b%0D%0AWARC-Type: x", "about:blank", long_url}
    assert {url for url, row in rows.items() if row.record_type == "revisit"} == {
        "a",
        long_url,
    }
    assert (rows["a"].payload, rows["a"].original.payload) == (b"", large_html.encode())
    assert rows["a"].headers["warc-profile"] == REVISIT_PROFILE
    assert rows["a"].headers["warc-date"] == "2020-02-03T04:05:06Z"
    assert rows["a"].http_head.endswith(b"Content-Length: 100")
    assert [len(rows[url].payload) for url in "cdefg"] == [99, 99, 0, 0, 3_000_000]
    assert not any(rows[url].original for url in "cdefg")


@pytest.mark.parametrize("in_ranges", [True, False])
def test_corrupt_record_raises_or_skips_rest_of_file(
    spark, tmp_path, mounted, in_ranges
):
    warc_dir = str(tmp_path) if in_ranges else mounted
    # Synthetic archives, deliberately corrupted.
    valid_archive = b"".join(record(b"x" * 100, record_id) for record_id in "abc")
    (tmp_path / "cut.warc").write_bytes(valid_archive[:-10])
    (tmp_path / "gap.warc").write_bytes(record(b"", "d") + b"junk" + valid_archive)
    (tmp_path / "empty.warc").write_bytes(b"")
    assert sorted(
        row.record_id for row in read_warc(spark, warc_dir, 200, strict=False).collect()
    ) == list("abd")
    with pytest.raises(Exception, match="no whole WARC record at byte"):
        read_warc(spark, warc_dir, 200).collect()


def test_gzip_archive_decompresses_to_plain_archive(spark, tmp_path):
    # The length of the second record doesn't end in a zero byte.
    pages_df = spark.range(0, 3, 1, 1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat('x', int(id % 2 * 17e6)) AS html"
    )
    for name in ("plain", "packed"):
        write_warc(pages_df, f"{tmp_path}/{name}", FETCHED_AT, gzip=name == "packed")
    (plain_path,), (gzip_path,) = tmp_path.glob("plain/*.warc"), tmp_path.glob(
        "packed/*.warc.gz"
    )
    assert gzip.decompress(gzip_path.read_bytes()) == plain_path.read_bytes()
    lengths = read_warc(spark, f"{tmp_path}/*").selectExpr("length(payload)").collect()
    assert sorted(length for (length,) in lengths) == [0] * 4 + [17_000_000] * 2


def test_ignores_gzip_members_embedded_in_payload(spark, tmp_path):
    embedded = gzip.compress(record(b"inner")) * 30
    members = [
        gzip.compress(record(embedded, "a"), compresslevel=0),
        gzip.compress(record(b"", "b") + record(b"", "c")),
    ]
    # The last member is deliberately truncated.
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(members) + members[0][:-3])
    assert sorted(
        row.record_id
        for row in read_warc(spark, str(tmp_path), 700, strict=False).collect()
    ) == list("abc")
