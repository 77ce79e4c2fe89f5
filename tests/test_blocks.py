"""Test per-task sparse matrix multiplication against a dictionary-based reference implementation."""

from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coplay.operators import blocks
from coplay.operators.blocks import (
    SparseProductSpec,
    finished_cells,
    merged_stripes,
    screen_top_k,
    partial_stripes,
)
from coplay.sources.schemas import BIGINT, DOUBLE, STRING, build_schema
from tests.support import to_arrow_table, rows, to_triples

PRODUCT = SparseProductSpec(
    ["row"], ["column"], {"dot": lambda entries: entries["x"] * entries["y"]}
)
LEFT = build_schema(row=STRING, key=BIGINT, x=DOUBLE)
RIGHT = build_schema(key=BIGINT, column=BIGINT, y=DOUBLE)

keys = st.integers(0, 8)
numbers = st.integers(-4, 4).map(float)
left_matrices = st.dictionaries(
    st.tuples(st.text("ab ", max_size=2), keys), numbers, max_size=40
)
right_matrices = st.dictionaries(
    st.tuples(keys, st.integers(-30, 30)), numbers, max_size=60
)
chunk_sizes = st.sampled_from([1, 7, 1000])
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def expected_cells(left, right):
    terms = defaultdict(list)
    for (row, left_key), x in left.items():
        for (right_key, column), y in right.items():
            if left_key == right_key:
                terms[row, column].append(x * y)
    return sorted((*cell, len(values), sum(values)) for cell, values in terms.items())


def collect_chunk_rows(chunks):
    return sorted(row for chunk in chunks for row in rows(chunk))


@deterministic_settings
@given(left_matrices, right_matrices, chunk_sizes)
def test_block_product_emits_each_cell_once(left, right, chunk_size):
    with patch.object(blocks, "_PIECE_TERMS", chunk_size):
        cells = finished_cells(
            PRODUCT,
            ["key"],
            to_arrow_table(to_triples(left), LEFT),
            to_arrow_table(to_triples(right), RIGHT),
        )
        assert collect_chunk_rows(cells) == expected_cells(left, right)


@deterministic_settings
@given(left_matrices, right_matrices, chunk_sizes)
def test_partial_stripes_merged_by_shard_match_full_product(left, right, chunk_size):
    def compute_stripes(partition):
        left_rows = [
            (row, key, x, len(row) + 1)
            for row, key, x in to_triples(left)
            if key % 3 == partition
        ]
        right_rows = [
            (key, column, y, column)
            for key, column, y in to_triples(right)
            if key % 3 == partition
        ]
        left_table = to_arrow_table(left_rows, build_schema(LEFT, shards=BIGINT))
        return partial_stripes(
            PRODUCT,
            ["key"],
            left_table,
            to_arrow_table(right_rows, build_schema(RIGHT, column_hash=BIGINT)),
        )

    with patch.object(blocks, "_PIECE_TERMS", chunk_size):
        shards = defaultdict(list)
        for stripe in (
            stripe
            for partition in range(3)
            for chunk in compute_stripes(partition)
            for stripe in chunk.to_pylist()
        ):
            shards[stripe["shard"]].append(stripe)
        cells = (
            chunk
            for shard in shards.values()
            for chunk in merged_stripes(PRODUCT, pa.Table.from_pylist(shard))
        )
        assert collect_chunk_rows(cells) == expected_cells(left, right)


def test_screen_top_k_keeps_ties_and_near_ties_but_drops_nan():
    values = np.array([5.0, 3.0, 3.0, 2.99999, 1.0, np.nan, np.nan, -7.0])
    cells = {"row_index": np.array([0, 0, 0, 0, 0, 0, 2, 2])}
    assert np.flatnonzero(screen_top_k(values, cells, 2, None)).tolist() == [0, 1, 2, 7]
    assert np.flatnonzero(screen_top_k(values, cells, 2, 4)).tolist() == [0, 1, 2, 3, 7]


def test_screen_top_k_keeps_only_first_k_tied_values():
    values = np.array([1.0, 2.0, 1.0, 1.0, 1.0, 1.0])
    cells = {"row_index": np.array([0, 0, 0, 0, 1, 1])}
    assert np.flatnonzero(screen_top_k(values, cells, 2, None)).tolist() == [
        0,
        1,
        2,
        4,
        5,
    ]
