"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coplay.queries import (
    approx,
    evaluation,
    graph,
    jobs,
    learned,
    scoring,
    similarity,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    jobs,
    store,
    similarity,
    scoring,
    evaluation,
    streams,
    graph,
    approx,
    learned,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: value
        for module in MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
