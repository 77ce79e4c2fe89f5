"""Bulk export of recommendations to a search index that supports the ``_bulk`` API.

Each document uses ``recommid`` as its id and ``ts`` as its external version. Writes are therefore
idempotent across task retries, and the index itself rejects stale rows.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    create_map,
    desc,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from coplay import files
from coplay.functions.numbers import is_finite
from coplay.operators.ranking import top_k
from coplay.sinks.tables import SnapshotTable
from coplay.sources.schemas import BIGINT, RECOMMENDATIONS, STRING, build_schema
from coplay.staging import stage

logger = logging.getLogger(__name__)

REPORT_SCHEMA = build_schema(recommid=STRING, ts=BIGINT, outcome=STRING, reason=STRING)

FIELD_TYPES = {
    "recommid": "keyword",
    "userid": "keyword",
    "itemid": "keyword",
    "pref": "double",
    "ts": "long",
}
INDEX_DEFINITION = json.dumps(
    {
        "mappings": {
            "properties": {
                key: {"type": field_type} for key, field_type in FIELD_TYPES.items()
            }
        }
    }
)

# The two bulk actions, and the failure reason for a document that exhausts its retries on transient errors.
INDEX, DELETE = "index", "delete"
INDEX_BUSY = "index_busy"

# The bulk API's limit on the size of a document id.
_MAX_ID_BYTES = 512


def http_request(
    method: str, url: str, body: str, headers: Mapping[str, str]
) -> tuple[int, str]:
    """Send an HTTP request and return the response status and body, including for error statuses."""
    try:
        with urlopen(
            Request(url, body.encode(), dict(headers), method=method), timeout=120
        ) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")


def _is_transient(status: int) -> bool:
    return (
        status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


@dataclass(frozen=True)
class HttpIndex:
    """Client for the index at ``url``, e.g. ``https://search.example.org/recommendations``. Tasks send in parallel."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    documents_per_request: int = 1000
    attempts: int = 6
    first_pause: float = 0.5
    request: Callable[[str, str, str, Mapping[str, str]], tuple[int, str]] = (
        http_request
    )

    @classmethod
    def at(cls, url: str, authorization: str | None = None) -> HttpIndex:
        return cls(
            url, {} if authorization is None else {"Authorization": authorization}
        )

    def deliver(self, documents: DataFrame) -> DataFrame:
        status, text = self._call("PUT", self.url, INDEX_DEFINITION, "application/json")
        if status != HTTPStatus.OK and "resource_already_exists" not in text:
            raise OSError(f"can't create the index: HTTP {status} {text}")
        return documents.mapInArrow(self._send_all, REPORT_SCHEMA)

    def _send_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), self.documents_per_request):
                chunk = batch.slice(start, self.documents_per_request)
                results = (
                    pa.array(column, pa.string())
                    for column in zip(*self._send(chunk["value"].to_pylist()))
                )
                yield pa.RecordBatch.from_arrays(
                    [chunk["recommid"], chunk["ts"], *results], REPORT_SCHEMA.names
                )

    def _send(self, documents: Sequence[str]) -> list[tuple[str, str | None]]:
        """Send the documents, retrying transient failures with backoff, and return each outcome and reason."""
        results = {}
        for attempt in range(self.attempts):
            time.sleep(self.first_pause * (2**attempt - 1))
            pending = [index for index in range(len(documents)) if index not in results]
            body = "".join(f"{documents[index]}\n" for index in pending)
            status, text = self._call(
                "POST", f"{self.url}/_bulk", body, "application/x-ndjson"
            )
            if status == HTTPStatus.OK:
                for index, item in zip(pending, json.loads(text)["items"], strict=True):
                    ((action, item_response),) = item.items()
                    if not _is_transient(item_response["status"]):
                        results[index] = _parse_outcome(action, item_response)
            if len(results) == len(documents) or not (
                status == HTTPStatus.OK or _is_transient(status)
            ):
                break
        if status != HTTPStatus.OK:
            raise OSError(f"bulk request failed: HTTP {status} {text}")
        return [
            results.get(index, ("failed", INDEX_BUSY))
            for index in range(len(documents))
        ]

    def _call(
        self, method: str, url: str, body: str, content_type: str
    ) -> tuple[int, str]:
        try:
            return self.request(
                method, url, body, {**self.headers, "Content-Type": content_type}
            )
        except OSError as error:
            return HTTPStatus.SERVICE_UNAVAILABLE, str(error)


def _parse_outcome(action: str, item_response: Mapping) -> tuple[str, str | None]:
    if item_response["status"] == HTTPStatus.CONFLICT:
        return "stale", None
    if "error" in item_response:
        return "failed", item_response["error"]["type"]
    return {INDEX: "indexed", DELETE: "deleted"}[action], None


@dataclass(frozen=True)
class BulkFiles:
    """Writes the index definition and request bodies to files, for an index that the cluster can't reach."""

    path: str

    def deliver(self, documents: DataFrame) -> DataFrame:
        spark = documents.sparkSession
        if not files.is_file(spark, f"{self.path}/index.json"):
            files.create_file(spark, f"{self.path}/index.json", INDEX_DEFINITION)
        SnapshotTable(
            spark, f"{self.path}/requests", build_schema(value=STRING), "text"
        ).replace(documents)
        return with_outcome(documents, "written", lit(None))


def export_to_index(
    rows: DataFrame, index: HttpIndex | BulkFiles, report_path: str
) -> DataFrame:
    """Export the latest row for each key, then write and return a report with one ``outcome`` per key.

    Invalid rows are not sent and are reported as failed with a ``reason``.
    """
    latest_rows = top_k(
        rows, ["recommid"], [desc("ts"), desc("pref"), "userid", "itemid"], 1
    )
    requests = build_bulk_requests(latest_rows.withColumn("action", lit(INDEX)))
    outcomes = index.deliver(requests.filter(col("reason").isNull()))
    return store_report(
        requests, outcomes, SnapshotTable(rows.sparkSession, report_path, REPORT_SCHEMA)
    )


def build_bulk_requests(changes: DataFrame, index_name: str | None = None) -> DataFrame:
    """Build a request for each row's ``action``: recommid, ts, the payload as ``value``, and a ``reason`` if invalid."""
    action_metadata = struct(
        lit(index_name).cast("string").alias("_index"),
        col("recommid").alias("_id"),
        col("ts").alias("version"),
        lit("external_gte").alias("version_type"),
    )
    has_document = col("action") == INDEX
    action_line = to_json(
        create_map("action", action_metadata), {"ignoreNullFields": "true"}
    )
    request = concat_ws(
        "\n", action_line, when(has_document, to_json(struct(RECOMMENDATIONS.names)))
    )
    reason = (
        when(~octet_length("recommid").between(1, _MAX_ID_BYTES), "bad_key")
        .when(
            has_document & (col("userid").isNull() | col("itemid").isNull()),
            "missing_id",
        )
        .when(~is_finite("pref"), "non_finite_pref")
    )
    return stage(
        changes.select("recommid", "ts", request.alias("value"), reason.alias("reason"))
    ).frame


def with_outcome(requests: DataFrame, outcome: str, reason: Column) -> DataFrame:
    return requests.select("recommid", "ts", lit(outcome), reason.cast("string")).toDF(
        *REPORT_SCHEMA.names
    )


def store_report(
    requests: DataFrame, outcomes: DataFrame, table: SnapshotTable
) -> DataFrame:
    """Write and return a report of the delivery ``outcomes`` and the requests that failed validation."""
    rejected = with_outcome(
        requests.filter(col("reason").isNotNull()), "failed", col("reason")
    )
    report = stage(
        outcomes.union(rejected),
        table.replace,
        failed=count_if(col("outcome") == "failed"),
    )
    logger.info(
        "%d of %d requests to the index failed", report.metrics["failed"], report.rows
    )
    return report.frame
