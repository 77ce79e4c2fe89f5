"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from coplay.llm.linking import LINK_COLUMNS, label_components
from coplay.llm.queries import simhash_groups
from coplay.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    read_input_texts,
    collect_sorted,
    prose,
    write_documents,
)
from tests.support import settings


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = Counter(
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    )
    hashes = [
        (xxhash.xxh64_intdigest(shingle, 42), count)
        for shingle, count in shingles.items()
    ]
    bit_counts = (
        sum(count for value, count in hashes if value >> bit & 1) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > shingles.total()
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def flip_random_bits(value, num_bits, rng):
    value = (value % 2**64) ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    return value - (value >> 63 << 64)


def collect_fingerprint_links(spark, fingerprints, config):
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    return fingerprint_links(df, config).collect()


def test_groups_match_brute_force(spark, limits, small_dir, tmp_path):
    words = prose(0, 600).split()
    overlapping_texts = [
        " ".join(words[start : start + 400]) for start in range(0, 120, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *read_input_texts(small_dir),
        prose(1) * 1500,
        "A b",
        "a  B\n",
        *EDGE_CASE_TEXTS,
    ]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    component_ids = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        collect_sorted(simhash_groups(spark, write_documents(tmp_path, texts)))
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "bits", "radius"),
    [(0, 2, 1), (3, 4, 1), (4, 2, 1), (4, 2, 2), (7, 16, 3)],
)
def test_links_only_pairs_within_max_hamming_distance(spark, distance, bits, radius):
    rng = random.Random(distance)
    base_fingerprints = [0, -1, *(flip_random_bits(0, 32, rng) for _ in range(500))]
    fingerprints = {
        *base_fingerprints,
        *(
            flip_random_bits(value, distance + i % 2, rng)
            for i, value in enumerate(base_fingerprints)
        ),
    }
    edges = collect_fingerprint_links(
        spark,
        fingerprints,
        SimHashConfig(max_distance=distance, segment_bits=bits, grid_radius=radius),
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints,
        find_pairs_within_distance(dict(zip(fingerprints, fingerprints)), distance),
    )


def test_larger_corpus_uses_fewer_grids():
    assert [
        [radius for _, radius in SimHashConfig().grids(size)] for size in (0, 10**10)
    ] == [[1, 1, 0], [2, 1]]


def test_dense_group_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = [1 << low | 1 << high for low, high in combinations(range(63), 2)]
    edges = collect_fingerprint_links(spark, fingerprints, SimHashConfig())
    assert set(reference_connected_components(fingerprints, edges).values()) == {3}
    assert len(edges) < 10 * len(fingerprints)


def test_long_chains_are_contracted_before_single_task_labelling(spark):
    edges = [(node, node + 1) for node in range(900) if node % 300 != 299] + [
        (5, 4),
        (4, 5),
    ]
    with settings(spark, {"spark.coplay.taskRows": "800"}):
        labels = dict(
            label_components(spark.createDataFrame(edges, LINK_COLUMNS)).frame.collect()
        )
    assert (
        len({labels[node] for node in range(900)})
        == len({(node // 300, labels[node]) for node in range(900)})
        == 3
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text, short_text = prose(0, 1000), prose(1)
    texts = [
        (3, long_text),
        (3, long_text),
        (4, long_text + " end"),
        (9, short_text),
        (8, short_text.upper()),
    ]
    texts += [(None, prose(2)), (6, None), (7, "")]
    docs = spark.createDataFrame(
        [(*row, "en", None, 0) for row in texts], DOCUMENTS
    ).withColumn("listed", lit(1))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 8, 6, None]
    )


def test_many_exact_duplicates_form_one_group(spark):
    groups_df = near_duplicate_groups(documents(spark, [prose(0, 20)] * 5000))
    assert groups_df.groupBy("component_id").count().collect() == [(0, 5000)]


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(
    spark, limits
):
    text_a, text_b, text_c, text_d = (prose(seed, 3000) for seed in range(4))
    rows = [
        (None, text_a),
        (None, f"{text_a} more"),
        (None, text_a.upper()),
        (None, text_b),
        (None, text_c),
    ]
    rows += [(1, text_c), (2, text_c), (2, text_d), (2, text_d)]
    docs = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(rows)], "doc_id long, text string, row int"
    )
    retained_row_ids = {row.row for row in drop_near_duplicates(docs).collect()}
    assert len(retained_row_ids) == 4 and all(
        retained_row_ids & group for group in ({0, 1, 2}, {3}, {5}, {7, 8})
    )
    assert sorted(
        row.row for row in drop_near_duplicates(docs.repartition(3)).collect()
    ) == sorted(retained_row_ids)
