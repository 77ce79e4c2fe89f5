"""Incremental sync of each run's recommendation store changes to a search index."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from coplay.functions.days import as_utc, epoch_seconds
from coplay.operators.ranking import top_k
from coplay.sinks.search_index import (
    INDEX_BUSY,
    DELETE,
    INDEX,
    REPORT_SCHEMA,
    BulkFiles,
    HttpIndex,
    build_bulk_requests,
    store_report,
    with_outcome,
)
from coplay.sinks.tables import PartitionedTable
from coplay.sources.schemas import BIGINT, PREFERENCES, STRING, build_schema

logger = logging.getLogger(__name__)

INDEX_CHANGES_SCHEMA = build_schema(
    build_schema(recommid=STRING, action=STRING), PREFERENCES, ts=BIGINT
)

SEND_FAILED = "send_failed"


@dataclass(frozen=True)
class SearchIndex:
    """The target index for a run. If ``live`` is None, requests are only written to files."""

    name: str
    live: HttpIndex | None = None

    @classmethod
    def at(
        cls, name: str, base_url: str | None = None, authorization: str | None = None
    ) -> SearchIndex:
        """Return the index ``name`` on the server at ``base_url``, with an optional Authorization header."""
        return cls(
            name,
            (
                None
                if base_url is None
                else HttpIndex.at(f"{base_url.rstrip('/')}/{name}", authorization)
            ),
        )


class IndexSync:
    """Manages one run's ``changes``, request files (``bulk``) and ``reports`` under ``base_path``.

    Changes are recorded before the store is updated, because expired rows can't be identified afterwards.
    Changes left undelivered by an interrupted run or a failed send carry over to the next run.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        index: SearchIndex,
        run_time: datetime,
    ):
        self.index = index
        self.run_time = run_time
        self.run = f"run={as_utc(run_time):%Y-%m-%dT%H%M%S}"
        self.changes = PartitionedTable(
            spark, f"{base_path}/changes", INDEX_CHANGES_SCHEMA
        )
        self.reports = PartitionedTable(spark, f"{base_path}/reports", REPORT_SCHEMA)
        self.files = BulkFiles(f"{base_path}/bulk/{self.run}")

    def record(
        self, documents: DataFrame, stored: DataFrame, cutoff: int | None
    ) -> DataFrame:
        """Write and return one change per key: index ``documents`` and delete other rows older than ``cutoff``."""
        expired = stored.filter(col("ts") < lit(cutoff)).select("recommid")
        pending = self._outstanding().withColumn("turn", lit(2))
        for priority, (action, rows) in enumerate(
            ((INDEX, documents), (DELETE, expired))
        ):
            pending = pending.unionByName(
                rows.withColumns({"action": lit(action), "turn": lit(priority)}), True
            )
        return self.changes.part(self.run).replace(
            top_k(pending, ["recommid"], ["turn", desc("pref"), "userid"], 1)
        )

    def send(self) -> Exception | None:
        """Write the recorded changes as bulk requests, send them to the live index if set, and report each outcome.

        Returns the exception if the send failed, otherwise None.
        """
        # Version deletes one second before the run, so they only remove documents from earlier runs.
        changes = (
            self.changes.part(self.run)
            .read()
            .fillna({"ts": epoch_seconds(self.run_time) - 1})
        )
        requests = build_bulk_requests(changes, self.index.name)
        report_table = self.reports.part(self.run)
        valid_requests = requests.filter(col("reason").isNull())
        file_outcomes = self.files.deliver(valid_requests)
        try:
            store_report(
                requests,
                (
                    file_outcomes
                    if self.index.live is None
                    else self.index.live.deliver(valid_requests)
                ),
                report_table,
            )
        except (OSError, PySparkException, Py4JJavaError) as error:
            logger.error(
                "the changes could not be sent to the index %s: %s",
                self.index.name,
                error,
            )
            store_report(
                requests,
                with_outcome(valid_requests, "failed", lit(SEND_FAILED)),
                report_table,
            )
            return error
        return None

    def _outstanding(self) -> DataFrame:
        """Return all changes from an earlier attempt of this run, or else the previous run's undelivered changes."""
        latest = [run for run in self.changes.parts() if run <= self.run][-1:]
        changes = self.changes.read(latest)
        if latest in ([], [self.run]):
            return changes
        report = self.reports.part(latest[0]).read()
        completed = report.filter(
            col("reason").isNull() | ~col("reason").isin(INDEX_BUSY, SEND_FAILED)
        )
        return changes.join(completed, "recommid", "left_anti")
