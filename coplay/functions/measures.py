"""Similarity measures, defined as formulas over the aggregates of a game pair.

A formula reads these fields of ``pair``:

==========================  ===========================================================
``common``                  number of users who have both games
``dot``                     sum of the products of their two preferences
``gap``                     sum of the squared differences of their two preferences
``users1``, ``users2``      each game's user count
``squares1``, ``squares2``  each game's sum of squared preferences, over all its users
``population``              number of users who have any game
==========================  ===========================================================

``math`` supplies ``sqrt``, ``log1p`` and ``where``. It is ``COLUMN_OPS`` when ``pair`` is a DataFrame
and ``numpy`` when it holds arrays, so Spark expressions and in-task prefiltering share one definition.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql.functions import log1p, sqrt, when

logger = logging.getLogger(__name__)

COLUMN_OPS = SimpleNamespace(
    sqrt=sqrt, log1p=log1p, where=lambda cond, x, y: when(cond, x).otherwise(y)
)


def cooccurrence(math, pair):
    """Return common users divided by the geometric mean of both user counts, ignoring preference values."""
    return pair["common"] / math.sqrt(1.0 * pair["users1"] * pair["users2"])


def cosine(math, pair):
    """Return the cosine similarity of the games' preference vectors, or NaN if either has zero norm."""
    squared_norm_product = pair["squares1"] * pair["squares2"]
    return math.where(
        squared_norm_product > 0,
        pair["dot"] / math.sqrt(squared_norm_product),
        float("nan"),
    )


def euclidean(math, pair):
    """Return common users divided by 1 plus the Euclidean distance of their preferences. May exceed 1."""
    return pair["common"] / (1 + math.sqrt(pair["gap"]))


def excess_cooccurrence(pair):
    """Return the observed minus the expected common user count, multiplied by the population."""
    return (
        1.0 * pair["common"] * pair["population"]
        - 1.0 * pair["users1"] * pair["users2"]
    )


def g_statistic(math, pair):
    """Return the log-likelihood ratio of the pair's 2x2 contingency table (Dunning 1993).

    The statistic is two-sided: games that co-occur less often than expected also score above zero. Every cell
    deviates from its expected count by the same amount, and ``log1p`` preserves precision for large populations.
    """
    common = pair["common"]
    users1 = pair["users1"]
    users2 = pair["users2"]
    population = pair["population"]
    non_users1 = population - users1
    non_users2 = population - users2
    excess = excess_cooccurrence(pair)

    def term(observed, deviation, row_total, col_total):
        return math.where(
            observed > 0,
            observed * math.log1p(deviation / (1.0 * row_total * col_total)),
            0.0,
        )

    diag = term(common, excess, users1, users2) + term(
        non_users1 - users2 + common, excess, non_users1, non_users2
    )
    off_diag = term(users1 - common, -excess, users1, non_users2) + term(
        users2 - common, -excess, users2, non_users1
    )
    statistic = 2 * (diag + off_diag)
    return math.where(statistic > 0, statistic, 0.0)


@dataclass(frozen=True)
class SimilarityMeasure:
    """An association strength formula, with its ranking precision and conversion to a similarity score."""

    name: str
    strength: Callable
    # Aggregates the formula requires: any of users, squares, dot and gap.
    needs: frozenset[str]
    # Decimal places at which strengths are compared, so that summation order can't reorder neighbours.
    places: int | None = None
    as_similarity: Callable = lambda strength: strength

    def similarity(self, math, pair):
        return self.as_similarity(self.strength(math, pair))

    def by_similarity(self, places: int) -> SimilarityMeasure:
        """Return a copy of this measure that ranks neighbours by similarity rounded to ``places`` decimals."""
        return SimilarityMeasure(self.name, self.similarity, self.needs, places)


COOCCURRENCE = SimilarityMeasure("cooccurrence", cooccurrence, frozenset({"users"}))
COSINE = SimilarityMeasure("cosine", cosine, frozenset({"squares", "dot"}), places=8)
EUCLIDEAN = SimilarityMeasure("euclidean", euclidean, frozenset({"gap"}), places=8)
LOG_LIKELIHOOD = SimilarityMeasure(
    "logLikelihoodSimilar",
    g_statistic,
    frozenset({"users"}),
    places=6,
    as_similarity=lambda g: 1 - 1 / (1 + g),
)

MEASURES = {
    measure.name: measure
    for measure in (COOCCURRENCE, COSINE, EUCLIDEAN, LOG_LIKELIHOOD)
}


def get_required_fields(measures: Iterable[SimilarityMeasure]) -> frozenset[str]:
    """Return the union of the fields required by the given measures."""
    return frozenset().union(*(measure.needs for measure in measures))


def get_measure(name: str, strict: bool = False) -> SimilarityMeasure:
    """Look up a measure by exact name. Unknown names fall back to co-occurrence, or raise if ``strict``."""
    if name not in MEASURES:
        if strict:
            raise ValueError(
                f"unknown measure {name!r}; choose from {', '.join(MEASURES)}"
            )
        logger.warning("unknown measure %r, using %s", name, COOCCURRENCE.name)
    return MEASURES.get(name, COOCCURRENCE)
