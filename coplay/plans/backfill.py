"""Backfill missed daily runs."""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame

from coplay.functions.days import day_literal
from coplay.operators.preferences import Usage, preferences
from coplay.plans.daily import (
    DAILY_SETTINGS,
    RUN_START,
    RunSettings,
    build_neighbours,
    build_recommendations,
)
from coplay.sinks.tables import PartitionedTable
from coplay.sources.play_log import arrived_before, get_valid_plays
from coplay.sources.schemas import DATE, PREFERENCES, build_schema
from coplay.staging import run_concurrently

logger = logging.getLogger(__name__)

RUNS_SCHEMA = build_schema(build_schema(run_day=DATE), PREFERENCES)

# Number of run days batched into one scan of the log.
_DAYS_PER_PASS = 7


def backfill(
    log: DataFrame,
    path: str,
    first_day: date,
    last_day: date,
    settings: RunSettings = DAILY_SETTINGS,
    redo: bool = False,
    start: time = RUN_START,
) -> DataFrame:
    """Build recommendations for each day in the range, using only rows that arrived before that day's ``start``.

    Each day is committed independently as its own partition. Completed days are skipped unless
    ``redo`` is set. Returns the stored run_day, userid, itemid and pref for the range.
    """
    table = PartitionedTable(log.sparkSession, path, RUNS_SCHEMA)
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    completed_partitions = () if redo else table.parts()
    pending_days = [
        day for day in days if _partition_name(day) not in completed_partitions
    ]

    def backfill_day(day: date, model_usage: Usage, scoring_usage: Usage) -> None:
        neighbours = build_neighbours(
            preferences(model_usage, settings.scheme), settings
        )
        recommendations = build_recommendations(
            preferences(scoring_usage, settings.scheme), neighbours, settings
        )
        table.part(_partition_name(day)).replace(
            recommendations.withColumn("run_day", day_literal(day))
        )
        logger.info("backfilled %s", day)

    for batch in (
        pending_days[offset : offset + _DAYS_PER_PASS]
        for offset in range(0, len(pending_days), _DAYS_PER_PASS)
    ):
        conditions = [
            window.contains() & arrived_before(datetime.combine(day, start))
            for day in batch
            for window in settings.windows(day)
        ]
        usages = Usage.for_each(
            get_valid_plays(log, settings.span(batch[0])), conditions
        )
        run_concurrently(
            log.sparkSession,
            *(
                partial(backfill_day, *args)
                for args in zip(batch, usages[::2], usages[1::2])
            ),
        )
    return table.read(map(_partition_name, days))


def _partition_name(day: date) -> str:
    return f"day={day.isoformat()}"
