"""Task-local kernels for sparse matrix multiplication: aggregate the product terms of one block.

Spark partitions the matrices into blocks of bounded size and shuffles them (see :mod:`coplay.operators.sparse`).
A *stripe* is one left entry together with the contiguous range of right entries that it joins with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Arrays = dict[str, np.ndarray]
Formula = Callable[[Arrays], np.ndarray]

# Terms per batch, small enough for the batch's arrays to fit in the CPU cache.
_PIECE_TERMS = 1 << 16


@dataclass(frozen=True)
class SparseProductSpec:
    """The keys, aggregations and optional filters of a sparse matrix product."""

    # Left-side key and attribute columns of a result row.
    row: Sequence[str]
    # Right-side key column of a result column, followed by any attribute columns.
    column: Sequence[str]
    # Terms to sum per cell, as formulas over both sides' remaining columns. `matches` counts the terms.
    terms: Mapping[str, Formula] = field(default_factory=dict)
    # Pre-filter for fully aggregated cells. A row may be split across several calls, so this is only
    # an optimisation: the caller must still apply its own filter or limit.
    screen: Formula | None = None
    # Predicate for cells to count before pre-filtering. `tally` sums to that count over a row's returned cells.
    counted: Formula | None = None
    # Predicate for rows to multiply with a column block. It receives upper bounds on the sums, computed by replacing
    # each right value with the maximum for its join key, floored at 0. Like `screen`, it is only an optimisation.
    promising: Formula | None = None

    @property
    def sums(self) -> list[str]:
        return ["matches", *self.terms]


def screen_top_k(
    values: np.ndarray, cells: Arrays, k: int, places: int | None
) -> np.ndarray:
    """Return a mask of the cells that may be in their row's top ``k`` when rounded to ``places`` decimals.

    Ties are broken by ascending column, so only the first ``k`` of equal values are kept. NaN is always excluded.
    """
    is_number = ~np.isnan(values)
    filled_values = np.where(is_number, values, -np.inf)
    row_sizes = np.bincount(cells["row_index"])
    row_ends = np.cumsum(row_sizes)
    kth_largest = np.full(len(row_sizes), -np.inf)
    for index in np.flatnonzero(
        np.bincount(cells["row_index"][is_number]) > k
    ).tolist():
        row = filled_values[row_ends[index] - row_sizes[index] : row_ends[index]]
        row.partition(-k)
        kth_largest[index] = row[-k]
    mask = values >= np.repeat(kth_largest, row_sizes) - (
        0.0 if places is None else 2 * 10.0**-places
    )
    candidates = np.flatnonzero(mask)
    candidates = candidates[
        np.lexsort((values[candidates], cells["row_index"][candidates]))
    ]
    row = cells["row_index"][candidates]
    value = values[candidates]
    mask[candidates[k:]] = (row[k:] != row[: len(row[k:])]) | (
        value[k:] != value[: len(row[k:])]
    )
    return mask


@dataclass(frozen=True)
class _SparseCells:
    """A batch of cells and their sums in row-major order, as indexes into a block's ``rows`` and ``columns``."""

    rows: pa.Table
    columns: pa.Table
    row: np.ndarray
    column: np.ndarray
    sums: Arrays

    def screened(self, product: SparseProductSpec) -> pa.Table:
        selected, tally = slice(None), {}
        if product.screen is not None:
            attributes = _take_rows(_numeric_columns(self.rows), self.row) | _take_rows(
                _numeric_columns(self.columns), self.column
            )
            cells = (
                attributes | self.sums | {"row_index": (row := self.row - self.row[0])}
            )
            with np.errstate(all="ignore"):
                selected = np.flatnonzero(product.screen(cells))
            if product.counted is not None:
                is_first = np.diff(row[selected], prepend=-1) != 0
                tally = {
                    "tally": np.bincount(row, product.counted(cells))[row[selected]]
                    * is_first
                }
        values = [
            *self.rows.take(self.row[selected]).columns,
            *self.columns.take(self.column[selected]).columns,
        ]
        names = [*self.rows.column_names, *self.columns.column_names]
        return pa.table(
            dict(zip(names, values)) | _take_rows(self.sums, selected) | tally
        )


def finished_cells(
    product: SparseProductSpec, on: Sequence[str], left: pa.Table, right: pa.Table
) -> Iterator[pa.Table]:
    """Compute fully aggregated cells from blocks that contain every entry of their result rows and columns."""
    return (cells.screened(product) for cells in _multiply(product, on, left, right))


def partial_stripes(
    product: SparseProductSpec, on: Sequence[str], left: pa.Table, right: pa.Table
) -> Iterator[pa.Table]:
    """Multiply blocks covering a subset of the join keys, yielding lists of partial sums per result row and ``shard``.

    Each cell is assigned to a shard by its ``column_hash`` modulo its row's ``shards``.
    """
    sharded_spec = SparseProductSpec(
        [*product.row, "shards"], [*product.column, "column_hash"], product.terms
    )
    for cells in _multiply(sharded_spec, on, left, right):
        shard = (
            cells.columns["column_hash"].to_numpy()[cells.column]
            % cells.rows["shards"].to_numpy()[cells.row]
        )
        stripe_ids = cells.row * (shard.max() + 1) + shard
        order = np.argsort(stripe_ids, kind="stable")
        starts = _run_starts(stripe_ids[order])
        stripe_rows = cells.rows.take(cells.row[order[starts]])
        entries = {
            name: cells.columns[name].take(cells.column[order]).combine_chunks()
            for name in product.column
        }
        list_columns = {
            name: pa.ListArray.from_arrays(np.append(starts, len(order)), values)
            for name, values in (entries | _take_rows(cells.sums, order)).items()
        }
        yield pa.table(
            {name: stripe_rows[name] for name in product.row}
            | {"shard": shard[order[starts]]}
            | list_columns
        )


def merged_stripes(product: SparseProductSpec, stripes: pa.Table) -> Iterator[pa.Table]:
    """Merge partial stripes into fully aggregated cells. The input must contain every stripe of its shards."""
    widths = pc.list_value_length(stripes["matches"]).to_numpy()
    entries = pa.table(
        {
            name: pc.list_flatten(stripes[name])
            for name in (*product.column, *product.sums)
        }
    )
    merge_spec = replace(
        product, terms={name: itemgetter(name) for name in product.sums}
    )
    batches = _accumulate_stripes(
        merge_spec,
        stripes.select(product.row),
        entries,
        np.cumsum(widths) - widths,
        widths,
        {},
    )
    return (cells.screened(product) for cells in batches)


def _multiply(
    product: SparseProductSpec, on: Sequence[str], left: pa.Table, right: pa.Table
) -> Iterator[_SparseCells]:
    keys, key_indices = _distinct(
        pa.concat_tables([left.select(on), right.select(on)]), on
    )
    left_key, right_key = np.split(key_indices, [len(left)])
    widths = np.bincount(right_key, minlength=len(keys))
    starts = np.cumsum(widths) - widths
    right_maxima = {}
    if product.promising is not None:
        for name, values in _numeric_columns(
            right.drop_columns([*on, *product.column])
        ).items():
            max_by_key = np.zeros(len(keys))
            np.fmax.at(max_by_key, right_key, values)
            right_maxima[name] = max_by_key[left_key]
    return _accumulate_stripes(
        product,
        left,
        right.take(np.argsort(right_key)),
        starts[left_key],
        widths[left_key],
        right_maxima,
    )


def _accumulate_stripes(
    product: SparseProductSpec,
    left: pa.Table,
    right: pa.Table,
    starts: np.ndarray,
    widths: np.ndarray,
    right_maxima: Arrays,
) -> Iterator[_SparseCells]:
    """Yield cells in batches of rows. Left entry i joins with ``widths[i]`` right entries starting at ``starts[i]``.

    ``right_maxima`` optionally holds the maximum right values per left entry, used to prune rows that cannot qualify.
    """
    rows, row_indices = _distinct(left.select(product.row), product.row)
    columns, column_indices = _distinct(
        right.select(product.column), product.column[:1]
    )
    if product.screen is not None:
        sort_order = pc.sort_indices(columns[0]).to_numpy()
        columns = columns.take(sort_order)
        column_indices = np.argsort(sort_order)[column_indices]
    left_values = _numeric_columns(left.drop_columns(product.row))
    right_values = _numeric_columns(right.drop_columns(product.column))
    if right_maxima:
        upper_bounds = {
            name: np.bincount(row_indices, term(left_values | right_maxima))
            for name, term in product.terms.items()
        }
        widths = (
            widths
            * product.promising(_numeric_columns(rows) | upper_bounds)[row_indices]
        )
    for entries in _split_by_workload(row_indices, widths):
        counts = widths[entries]
        first_row = row_indices[entries[0]]
        left_indices = np.repeat(entries, counts)
        right_indices = np.arange(len(left_indices)) + np.repeat(
            starts[entries] + counts - np.cumsum(counts), counts
        )
        joined = _take_rows(left_values, left_indices) | _take_rows(
            right_values, right_indices
        )
        cell_ids = (
            np.repeat((row_indices[entries] - first_row) * len(columns), counts)
            + column_indices[right_indices]
        )
        cell_ids, sums = _sum_by(
            cell_ids, {name: term(joined) for name, term in product.terms.items()}
        )
        row = cell_ids // len(columns)
        yield _SparseCells(
            rows, columns, first_row + row, cell_ids - row * len(columns), sums
        )


def _split_by_workload(row_indices: np.ndarray, widths: np.ndarray) -> list[np.ndarray]:
    """Sort the matched entries by row and split them at row boundaries into batches with similar term counts."""
    entries = np.flatnonzero(widths)
    entries = entries[np.argsort(row_indices[entries])]
    batch_by_row = np.cumsum(np.bincount(row_indices, widths)) // _PIECE_TERMS
    return np.split(entries, _run_starts(batch_by_row[row_indices[entries]]))[1:]


def _sum_by(keys: np.ndarray, terms: Arrays) -> tuple[np.ndarray, Arrays]:
    """Return the sorted distinct keys with their term counts and sums, using bincount if dense and sorting if sparse."""
    if keys.max() < 4 * len(keys):
        sums = {"matches": np.bincount(keys)} | {
            name: np.bincount(keys, terms[name]) for name in terms
        }
        distinct_keys = np.flatnonzero(sums["matches"] > 0)
        return distinct_keys, _take_rows(sums, distinct_keys)
    if terms:
        terms = _take_rows(terms, np.argsort(keys))
    keys = np.sort(keys)
    starts = _run_starts(keys)
    # Add 0.0 to normalise -0.0, matching the bincount path.
    sums = {name: 0.0 + np.add.reduceat(terms[name], starts) for name in terms}
    return keys[starts], {"matches": np.diff(starts, append=len(keys))} | sums


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1) != 0)


def _distinct(table: pa.Table, by: Sequence[str]) -> tuple[pa.Table, np.ndarray]:
    """Deduplicate on the ``by`` columns, returning the distinct rows and each input row's index into them."""

    def factorize(values: pa.Array) -> np.ndarray:
        return values.dictionary_encode().indices.to_numpy().astype(np.int64)

    column_codes = (
        factorize(values.combine_chunks())
        for values in table.select(by).flatten().columns
    )
    inverse = reduce(
        lambda acc, codes: factorize(pa.array(acc * len(table) + codes)), column_codes
    )
    distinct_indices = np.empty(inverse.max(initial=-1) + 1, np.int64)
    distinct_indices[inverse] = np.arange(len(table))
    return table.take(distinct_indices).combine_chunks(), inverse


def _numeric_columns(table: pa.Table) -> Arrays:
    return {
        column.name: table[column.name].to_numpy()
        for column in table.schema
        if pa.types.is_primitive(column.type)
    }


def _take_rows(arrays: Arrays, indices: np.ndarray | slice) -> Arrays:
    return {name: values[indices] for name, values in arrays.items()}
