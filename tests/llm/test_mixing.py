"""Test that mix targets match exact fractions and that samples are within half a document of each target."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from coplay.llm.mixing import CorpusInventory, plan_mix
from coplay.llm.queries import source_mix
from tests.llm.corpus import read_input_rows
from tests.support import TINY_LIMITS, settings

SIZED_DOCUMENTS = "doc_id long, source string, size long"
SOURCE_WEIGHTS = "source string, weight double"


def exact_targets(sizes, weights, budget, max_epochs):
    targets, remaining_weights = {}, dict(weights)
    while remaining_weights:
        budget_per_weight = Fraction(budget - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source, weight in remaining_weights.items()
            if budget_per_weight * weight > max_epochs * sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                budget_per_weight * remaining_weights.pop(source),
                max_epochs * sizes[source],
            )
    return targets


def assert_near_targets(rows, targets):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    assert {
        source: source_rows[0].target for source, source_rows in by_source.items()
    } == pytest.approx(targets, rel=1e-12)
    for source_rows in by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_source_mix_meets_targets_on_input_corpus(spark, medium_dir):
    sizes = Counter()
    for row in read_input_rows(medium_dir):
        sizes[row["source"]] += len(row["text"].encode().split())
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    rows = source_mix(spark, medium_dir).collect()
    assert_near_targets(
        rows, exact_targets(sizes, weights, Fraction(3, 2) * sizes.total(), 2)
    )
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)


def test_mix_of_skewed_and_edge_case_sources_is_independent_of_execution_plan(spark):
    sources = ["", "Z", "a", "hot", "～", "😀", None]
    rows = [
        (doc_id, "hot" if doc_id % 2 else sources[doc_id % 7], doc_id % 13)
        for doc_id in range(1500)
    ]
    rows += [(1500, "empty", 0), (1501, "empty", None)]
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size or 0
    weights = dict(zip([*sources[:3], "empty", *sources[3:]], (5, 2, 1) * 3))

    def collect_mix(docs):
        inventory = CorpusInventory.of(docs)
        mix = plan_mix(
            inventory, inventory.weights_in_turn((5, 2, 1)), 1.25 * inventory.total, 2.5
        )
        return sorted(mix.with_copies(inventory.documents.frame).collect())

    actual = collect_mix(spark.createDataFrame(rows, SIZED_DOCUMENTS))
    assert_near_targets(
        actual,
        exact_targets(sizes, weights, Fraction(5, 4) * sizes.total(), Fraction(5, 2)),
    )
    with settings(spark, TINY_LIMITS):
        assert (
            collect_mix(
                spark.createDataFrame(rows[::-1], SIZED_DOCUMENTS).repartition(3)
            )
            == actual
        )


def test_exhausted_and_unweighted_sources_leave_budget_unfilled(spark):
    rows = [
        (*row, "x", "y")
        for row in [
            (1, "a", 10),
            (1, "a", 10),
            (None, None, 5),
            (3, "b", 5),
            (4, "c", 5),
        ]
    ]
    docs = spark.createDataFrame(
        rows, f"{SIZED_DOCUMENTS}, copies string, epoch string"
    )
    weights = spark.createDataFrame(
        [("a", 1.0), (None, 1.0), ("b", float("nan")), ("absent", 9.0)], SOURCE_WEIGHTS
    )
    sample_df = plan_mix(CorpusInventory.of(docs), weights, 1000, 2).sample(docs)
    assert sample_df.columns == docs.columns
    assert Counter(map(tuple, sample_df.collect())) == Counter(
        (*row[:4], epoch) for row in rows[:3] for epoch in (0, 1)
    )


def test_seed_determines_partial_epoch_sample(spark):
    docs = spark.createDataFrame(
        [(doc_id, "a", 1) for doc_id in range(100)], SIZED_DOCUMENTS
    )
    inventory = CorpusInventory.of(docs)
    weights = spark.createDataFrame([("a", 1.0)], SOURCE_WEIGHTS)
    mixes = (plan_mix(inventory, weights, 30, 1, seed) for seed in (0, 1))
    first_ids, second_ids = (
        {row.doc_id for row in mix.sample(docs).collect()} for mix in mixes
    )
    assert len(first_ids) == len(second_ids) == 30 and first_ids != second_ids


def test_targets_are_met_with_mostly_duplicate_or_null_ids(spark, limits):
    rows = (
        [(7, "a", 70)] * 301
        + [(None, None, 10)] * 500
        + [(doc_id, None, 10) for doc_id in range(20)]
    )
    docs = spark.createDataFrame(
        [(*row, {"key": 1}) for row in rows],
        f"{SIZED_DOCUMENTS}, place map<string, int>",
    )
    inventory = CorpusInventory.of(docs)
    sizes = {"a": 21_070, None: 5200}
    mix = plan_mix(inventory, inventory.weights_in_turn((4, 1)), 39_000, 2)
    actual = mix.with_copies(docs).collect()
    assert_near_targets(actual, exact_targets(sizes, {"a": 4, None: 1}, 39_000, 2))
    assert all(row.place == {"key": 1} for row in actual)
    expected_counts = Counter(row.doc_id for row in actual for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mix.sample(docs.repartition(3)).collect())
        == expected_counts
    )
