"""Metrics for evaluating recommendations against ground truth: the games users have or later play."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    least,
    lit,
    log2,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from coplay.functions.arrays import for_each
from coplay.functions.numbers import round_half_even, safe_ratio
from coplay.limits import TASK_ROWS
from coplay.operators.ranking import top_k
from coplay.sources.offers import drop_missing_ids
from coplay.staging import estimate_task_count

Variants = Sequence[Mapping[str, Any]]

_COUNT_COLUMNS = ("truth", "recommended", "hits")


def overlap_by_game(
    recommended: DataFrame,
    truth: DataFrame,
    variants: Variants = (),
    distinct_rows: float | None = None,
) -> DataFrame:
    """Count ``truth`` and ``recommended`` rows per userid and itemid; ``hits`` is the smaller of the two counts.

    With ``variants``, ``recommended`` must have their columns, and each variant is compared with the full ground truth.
    If neither input has duplicates, ``distinct_rows`` may give their approximate combined row count. The rows are
    then repartitioned by user into partitions of bounded size, which later per-user steps can reuse.
    """
    keys = ["userid", "itemid", *_variant_columns(variants)]
    if variants:
        truth = truth.select("userid", "itemid", for_each(variants))
    combined = truth.select(*keys, lit(True).alias("is_truth")).union(
        recommended.select(*keys, lit(False))
    )
    if distinct_rows is not None:
        combined = combined.repartition(
            estimate_task_count(combined, distinct_rows / TASK_ROWS.of(combined)),
            "userid",
        )
    return (
        drop_missing_ids(combined)
        .groupBy(*keys)
        .agg(
            count_if("is_truth").alias("truth"),
            count_if(~col("is_truth")).alias("recommended"),
        )
        .withColumn("hits", least("truth", "recommended"))
    )


def overlap_by_user(recommended: DataFrame, truth: DataFrame) -> DataFrame:
    """Return the sorted game lists (including duplicates), their lengths and the hits for users in both inputs.

    Duplicates are shuffled as counts and only expanded at the end, so a user's group never has more
    rows than there are games.
    """
    games = sort_array(collect_list(struct("itemid", "truth", "recommended"))).alias(
        "games"
    )

    def expand_items(count_col: str) -> Column:
        return flatten(
            transform(
                "games",
                lambda game: array_repeat(game["itemid"], game[count_col].cast("int")),
            )
        )

    return (
        overlap_by_game(recommended, truth)
        .groupBy("userid")
        .agg(games, *(F.sum(name).cast("int").alias(name) for name in _COUNT_COLUMNS))
        .filter(_has_truth_and_recommendations())
        .select(
            "userid",
            expand_items("truth").alias("truth_items"),
            col("truth").alias("truth_len"),
            expand_items("recommended").alias("recommended_items"),
            col("recommended").alias("recommended_len"),
            "hits",
        )
    )


def precision_recall(
    recommended: DataFrame,
    truth: DataFrame,
    variants: Variants = (),
    distinct_rows: float | None = None,
) -> DataFrame:
    """Compute totals, precision and recall over users in both inputs, as a single row or one row per variant."""
    return _aggregate_metrics(
        _count_per_user(recommended, truth, variants, distinct_rows).filter(
            _has_truth_and_recommendations()
        ),
        variants,
    )


def precision_recall_by_scope(recommended: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute metrics for users in ``both`` inputs and for ``all`` users; excluding unmatched users inflates recall."""
    scopes = [{"scope": "both"}, {"scope": "all"}]
    user_counts = _count_per_user(recommended, truth, ()).select("*", for_each(scopes))
    return _aggregate_metrics(
        user_counts.filter((col("scope") == "all") | _has_truth_and_recommendations()),
        scopes,
    )


def precision_recall_by_activity(
    recommended: DataFrame, truth: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute metrics for users with recommendations or ground truth, bucketed by their row count in ``history``.

    Each bucket ranges from its ``least_games`` (0, 1, 2, 4, 8, ...) up to the next bucket's. Each rate includes its
    standard error across users, to help distinguish real differences from sampling noise.
    """
    game_counts = history.groupBy("userid").agg(count("*").alias("games"))
    activity_bucket = zeroifnull(expr("shiftleft(1L, length(bin(games)) - 1)")).alias(
        "least_games"
    )
    errors = {
        "recall_error": _ratio_standard_error("hits", "truth"),
        "precision_error": _ratio_standard_error("hits", "recommended"),
    }
    return (
        _count_per_user(recommended, truth, ())
        .join(game_counts, "userid", "left")
        .groupBy(activity_bucket)
        .agg(
            count("*").alias("users"),
            *_metric_columns(),
            *(value.alias(name) for name, value in errors.items()),
        )
    )


def ranking_quality(
    scores: DataFrame, truth: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Compute hit rate, MRR, MAP and NDCG at each cutoff ``k`` in ``depths``.

    Recommendations are ranked by pref. Metrics are averaged over users with both recommendations and ground truth.
    Both inputs must be unique on (userid, itemid).
    """
    ranked = top_k(scores, ["userid"], [desc("pref"), "itemid"], max(depths)).select(
        "userid", "itemid", "place"
    )
    labelled = ranked.join(
        truth.select("userid", "itemid", lit(True).alias("is_true")),
        ["userid", "itemid"],
        "full",
    )
    user_stats = (
        labelled.groupBy("userid")
        .agg(
            count("is_true").alias("truth"),
            count("place").alias("recommended"),
            sort_array(collect_list(when(col("is_true"), col("place")))).alias(
                "places"
            ),
        )
        .filter(_has_truth_and_recommendations())
    )
    # A row of nulls keeps every cutoff in the result when no user qualifies.
    null_row = scores.sparkSession.range(1).select(
        *(lit(None).alias(name) for name in user_stats.columns)
    )
    hit_ranks = F.filter("places", lambda rank: rank <= col("k"))
    max_hits = least("k", "truth")
    ideal_dcg = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, max(depths) + 1)))
    )

    def sum_over_hits(term) -> Column:
        return aggregate(
            transform(hit_ranks, term), lit(0.0), lambda total, value: total + value
        )

    return (
        user_stats.union(null_row)
        .withColumn("k", explode(lit(list(depths))))
        .groupBy("k")
        .agg(
            count("userid").alias("users"),
            avg((array_size(hit_ranks) > 0).cast("double")).alias("hit_rate"),
            avg(
                sum_over_hits(lambda rank, index: (index == 0).cast("double") / rank)
            ).alias("mrr"),
            avg(sum_over_hits(lambda rank, index: (index + 1) / rank) / max_hits).alias(
                "mean_ap"
            ),
            avg(
                sum_over_hits(lambda rank: 1 / log2(rank + 1)) / ideal_dcg[max_hits - 1]
            ).alias("ndcg"),
        )
    )


def _variant_columns(variants: Variants) -> list[str]:
    return list(variants[0]) if variants else []


def _has_truth_and_recommendations() -> Column:
    return (col("truth") > 0) & (col("recommended") > 0)


def _count_per_user(
    recommended: DataFrame,
    truth: DataFrame,
    variants: Variants,
    distinct_rows: float | None = None,
) -> DataFrame:
    by_user = overlap_by_game(recommended, truth, variants, distinct_rows).groupBy(
        "userid", *_variant_columns(variants)
    )
    return by_user.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _aggregate_metrics(user_counts: DataFrame, variants: Variants) -> DataFrame:
    # A row of zeros keeps every variant in the result even if it has no qualifying users.
    zeros = user_counts.sparkSession.range(1).select(
        *([for_each(variants)] if variants else []), *[lit(0)] * len(_COUNT_COLUMNS)
    )
    return (
        user_counts.select(*_variant_columns(variants), *_COUNT_COLUMNS)
        .union(zeros)
        .groupBy(*_variant_columns(variants))
        .agg(*_metric_columns())
    )


def _metric_columns() -> list[Column]:
    truth, recommended, hits = map(F.sum, _COUNT_COLUMNS)
    return [
        truth.alias("truth_total"),
        recommended.alias("recommended_total"),
        hits.alias("hits"),
        safe_ratio(hits, truth).alias("recall_rate"),
        safe_ratio(hits, recommended).alias("precision_rate"),
    ]


def _ratio_standard_error(numerator: str, denominator: str) -> Column:
    """Build an aggregate for the standard error of sum(numerator) / sum(denominator), using per-row residuals."""
    x = col(numerator).cast("double")
    y = col(denominator).cast("double")
    ratio = try_divide(F.sum(x), F.sum(y))
    sum_squared_residuals = (
        F.sum(x * x) - 2 * ratio * F.sum(x * y) + ratio * ratio * F.sum(y * y)
    )
    return round_half_even(try_divide(sqrt(F.abs(sum_squared_residuals)), F.sum(y)))
