"""Tests for the bulk export, using a stub index that runs inside the Spark task without network access."""

import json
import math

import pytest

from coplay.sinks.search_index import BulkFiles, HttpIndex, export_to_index
from coplay.sources.schemas import RECOMMENDATIONS
from tests.support import frame, rows


def documents(spark, *keys):
    return frame(spark, [(key, "u", "g", 1.0, 10) for key in keys], RECOMMENDATIONS)


def make_stub_index(creation=(200, ""), bulk_statuses=()):
    """Return a stub index that derives each document's status from its ID.

    The first bulk requests instead receive the HTTP statuses in ``bulk_statuses``, in order.
    """
    pending_statuses = list(bulk_statuses)
    attempted_keys = set()

    def build_item_response(key):
        status = {
            "stale": 409,
            "refused": 400,
            "busy": 429,
            "busy once": 201 if key in attempted_keys else 429,
        }.get(key, 201)
        attempted_keys.add(key)
        return {
            "index": {
                "status": status,
                **({"error": {"type": f"error {status}"}} if status >= 400 else {}),
            }
        }

    def handle_request(method, url, body, headers):
        if method == "PUT":
            return creation
        if pending_statuses:
            return pending_statuses.pop(0), "not now"
        keys = (json.loads(line)["index"]["_id"] for line in body.splitlines()[::2])
        return 200, json.dumps({"items": [build_item_response(key) for key in keys]})

    return HttpIndex(
        "https://index.invalid/lists",
        documents_per_request=2,
        first_pause=0,
        request=handle_request,
    )


def test_export_reports_status_per_document(spark, tmp_path):
    index = make_stub_index(
        creation=(400, "resource_already_exists_exception"), bulk_statuses=[503]
    )
    report = export_to_index(
        documents(spark, "fine", "stale", "refused", "busy", "busy once"),
        index,
        str(tmp_path),
    )
    assert rows(report.drop("ts")) == [
        ("busy", "failed", "index_busy"),
        ("busy once", "indexed", None),
        ("fine", "indexed", None),
        ("refused", "failed", "error 400"),
        ("stale", "stale", None),
    ]


def test_index_creation_failure_aborts_export(spark, tmp_path):
    with pytest.raises(OSError, match="can't create the index: HTTP 403"):
        export_to_index(
            documents(spark, "k"), make_stub_index(creation=(403, "")), str(tmp_path)
        )


def test_rejected_bulk_request_fails_job(spark, tmp_path):
    with pytest.raises(Exception, match="bulk request failed: HTTP 401"):
        export_to_index(
            documents(spark, "k"), make_stub_index(bulk_statuses=[401]), str(tmp_path)
        )


def test_bulk_files_contain_latest_valid_row_per_key(spark, tmp_path):
    valid_rows = [("k\n", "u", "old", 2.0, 10), ("k\n", "u", "new", 1.0, 11)]
    invalid_rows = [
        ("nan", "u", "g", math.nan, 10),
        ("null", "u", None, 1.0, 10),
        ("x" * 513, "u", "g", 1.0, 10),
    ]
    batches_df = frame(spark, valid_rows + invalid_rows, RECOMMENDATIONS)
    report = export_to_index(
        batches_df, BulkFiles(f"{tmp_path}/bulk"), f"{tmp_path}/report"
    )
    assert [reason for *_, reason in rows(report)] == [
        None,
        "non_finite_pref",
        "missing_id",
        "bad_key",
    ]
    lines = "".join(
        part_file.read_text() for part_file in tmp_path.glob("bulk/requests/*/*.txt")
    ).splitlines()
    assert list(map(json.loads, lines)) == [
        {"index": {"_id": "k\n", "version": 11, "version_type": "external_gte"}},
        {"recommid": "k\n", "userid": "u", "itemid": "new", "pref": 1.0, "ts": 11},
    ]
    assert "mappings" in json.loads((tmp_path / "bulk/index.json").read_text())
