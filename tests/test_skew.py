"""Tests for skew handling: hot keys are distributed across tasks without changing the results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, repeat, spark_partition_id

from coplay.limits import BROADCAST_BYTES, TASK_ROWS, TASK_TERMS, TILE_SIDE
from coplay.operators import sparse
from coplay.operators.blocks import SparseProductSpec
from coplay.operators.joins import compute_join_stats, tiled_join
from coplay.operators.ranking import rank_all, top_fraction, with_group_aggregates
from coplay.sources.schemas import PREFERENCES
from coplay.staging import stage
from tests import brute_force
from tests.support import (
    frame,
    collect_as_dict,
    rows,
    settings,
    generate_skewed_ratings,
    to_triples,
)

RATINGS = generate_skewed_ratings()


def entries(spark, num_rows, **column_exprs):
    return (
        spark.range(num_rows)
        .selectExpr(*(f"{expr} AS {name}" for name, expr in column_exprs.items()))
        .distinct()
    )


@pytest.fixture
def block_sizes(monkeypatch):
    """Record the number of entries per block for each shuffle of a sparse matrix product."""
    sizes_by_shuffle = []
    apply_to_blocks = sparse._apply_to_blocks

    def spy(blocks, *args):
        size = F.size("matches") if "matches" in blocks.columns else lit(1)
        sizes_by_shuffle.append(
            list(collect_as_dict(blocks.groupBy("block").agg(F.sum(size))).values())
        )
        return apply_to_blocks(blocks, *args)

    monkeypatch.setattr(sparse, "_apply_to_blocks", spy)
    return sizes_by_shuffle


def assert_product_matches_join(left, right):
    product_spec = SparseProductSpec(
        ["row"], ["column"], {"dot": lambda terms: terms["x"] * terms["y"]}
    )
    left = left.withColumn("x", col("row") % 3 + 0.5)
    right = right.withColumn("y", col("key") % 5 - 1.0)
    actual = sparse.multiply(
        left, right, compute_join_stats(left, right, ["key"]), product_spec
    )
    expected = (
        left.join(right, "key")
        .groupBy("row", "column")
        .agg(count("*"), F.sum(col("x") * col("y")))
    )
    assert rows(actual) == rows(expected)


def test_splits_hot_key_and_hot_row_across_blocks(spark, block_sizes):
    # Key 0 and row 0 each hold a third of the entries.
    left = entries(
        spark, 900, key="if(id % 3 = 0, 0, id div 3)", row="if(id % 3 = 1, 0, id div 3)"
    )
    with settings(spark, {TASK_ROWS.key: 500, TASK_TERMS.key: 8000, TILE_SIDE.key: 50}):
        assert_product_matches_join(left, left.withColumnRenamed("row", "column"))
    key_block_sizes, shard_block_sizes = block_sizes
    assert max(key_block_sizes) < sum(key_block_sizes) / 4
    assert max(shard_block_sizes) < sum(shard_block_sizes) / 20


def test_splits_sparse_row_with_high_join_fanout(spark, block_sizes):
    # Row 0 has only 40 of 4000 entries, but each one joins to a different set of 200 columns.
    left = entries(spark, 4000, key="id", row="if(id < 40, 0, id)")
    right = entries(spark, 12_000, key="if(id < 8000, id % 40, id - 8000)", column="id")
    with settings(spark, {TASK_ROWS.key: 1000}):
        assert_product_matches_join(left, right)
    assert max(block_sizes[-1]) < 4000


def test_low_cardinality_join_uses_one_shuffle_with_bounded_blocks(spark, block_sizes):
    left = entries(spark, 1500, key="if(id % 3 = 0, 0, id % 41)", row="id div 2")
    right = entries(spark, 1200, key="id % 40", column="id div 11")
    with settings(spark, {TASK_ROWS.key: 1000}):
        assert_product_matches_join(left, right)
    (output_block_sizes,) = block_sizes
    assert len(output_block_sizes) == 9
    assert max(output_block_sizes) < 1500


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left = entries(spark, 300, key="id div 290", a="id")
    right = entries(spark, 200, key="id div 190", b="id")
    with settings(spark, {TASK_ROWS.key: 8000, TILE_SIDE.key: 20}):
        joined_df = tiled_join(left, right, ["key"])
        partition_sizes = collect_as_dict(
            joined_df.groupBy(spark_partition_id()).count()
        ).values()
        assert rows(joined_df, "key", "a", "b") == rows(left.join(right, "key"))
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_staged_data_is_broadcastable_only_within_size_threshold(spark):
    staged = stage(spark.range(10).select("id", repeat(lit("x"), 1000).alias("text")))
    assert staged.rows == 10
    assert 10_000 < staged.size < 11_000
    with settings(spark, {BROADCAST_BYTES.key: 10_000}):
        assert not staged.is_small
    assert staged.is_small


def test_rank_all_assigns_global_ranks_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = rank_all(spark.range(500), [desc("id")]).frame
    assert ranked_df.select(spark_partition_id()).distinct().count() > 1
    assert collect_as_dict(ranked_df) == {value: 500 - value for value in range(500)}


def test_top_fraction_handles_oversized_groups(spark, limits):
    ratings_df = frame(spark, to_triples(RATINGS), PREFERENCES)
    top_half_df = top_fraction(
        ratings_df, ["userid"], [desc("pref"), "itemid"], 0.5, largest_group=1000
    )
    assert collect_as_dict(top_half_df.drop("place")) == brute_force.top_per_group(
        RATINGS, lambda size: size // 2
    )


def test_group_aggregates_handle_oversized_groups(spark, limits):
    totals_df = with_group_aggregates(
        frame(spark, to_triples(RATINGS), PREFERENCES),
        "userid",
        1000,
        total=F.sum("pref"),
    )
    ratings_by_user = brute_force.group_values(RATINGS)
    assert collect_as_dict(totals_df.drop("pref")) == {
        (user, game): sum(ratings_by_user[user].values()) for user, game in RATINGS
    }
