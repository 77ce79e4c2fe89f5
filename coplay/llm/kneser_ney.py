"""Interpolated Kneser-Ney character models (Chen and Goodman 1998), stored in sorted arrays of hashes.

An n-gram is a row of code points, and a set of n-grams is a matrix of such rows. Models too large for one task
are estimated and stored as a table of entries instead, from which each task loads only the subset it needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, substring, when

from coplay.batches import Columns, map_batches
from coplay.staging import MaterializedFrame, scratch_table, stage

# The lowest order is interpolated with a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16

_DEFAULT_DISCOUNT = 0.75
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_grams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit polynomial hash of each row."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return hashes


class _SortedTable:
    """Lookup table sorted by hash and queried by binary search."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        sort_idx = np.argsort(hashes)
        self.hashes = hashes[sort_idx]
        self.values = values[sort_idx].astype(np.float32)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default, np.float32)
        indices = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """Estimate the model from the distinct n-grams of the highest order and their counts."""
        self.orders = []
        while ngrams.size:
            contexts, context_idx = np.unique(
                hash_grams(ngrams[:, :-1]), return_inverse=True
            )
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT
            totals = np.bincount(context_idx, counts)
            discounted_probs = _SortedTable(
                hash_grams(ngrams), (counts - discount) / totals[context_idx]
            )
            backoffs = _SortedTable(
                contexts, discount * np.bincount(context_idx) / totals
            )
            self.orders.insert(0, (discounted_probs, backoffs))
            # Lower orders use continuation counts (distinct preceding characters) instead of raw frequencies.
            _, first_idx, counts = np.unique(
                hash_grams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]


def estimate_entries(
    counts: DataFrame, names: Sequence[str], order: int
) -> MaterializedFrame:
    """Estimate :class:`CharacterModel` entries for each of ``names`` from rows of ``name``, ``gram`` and count ``n``.

    Each entry has a ``model`` index, a ``section``, a ``hash`` and a ``value``. Sections are numbered from the
    lowest order up, two per order: n-grams, then contexts. No task or driver collect holds a full model.
    """
    n1, n2 = (count_if(col("n") == frequency) for frequency in (1, 2))
    discount = when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2)).otherwise(
        _DEFAULT_DISCOUNT
    )
    sections = []
    for level in reversed(range(order)):
        counts = scratch_table(counts)
        discounts = broadcast(counts.groupBy("name").agg(discount.alias("discount")))
        ngrams = counts.withColumn("context", substring("gram", 1, level))
        totals = ngrams.groupBy("name", "context").agg(
            F.sum("n").alias("total"), count("*").alias("followers")
        )
        contexts = stage(totals.join(discounts, "name"), scratch_table)
        ngrams = ngrams.join(contexts.lookup, ["name", "context"])
        discounted_probs = ngrams.selectExpr(
            "name", f"{2 * level}", "gram", "(n - discount) / total"
        )
        backoffs = contexts.frame.selectExpr(
            "name", f"{2 * level + 1}", "context", "discount * followers / total"
        )
        sections += [discounted_probs, backoffs]
        counts = counts.groupBy("name", substring("gram", 2, level).alias("gram")).agg(
            count("*").alias("n")
        )

    def hash_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            # Left-padding with zeros doesn't change the hash.
            padded = "".join(
                ngram.rjust(order, "\0") for ngram in batch["gram"].to_pylist()
            )
            hashes = hash_grams(
                np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(-1, order)
            )
            model_idx = pc.index_in(batch["name"], pa.array(names, batch["name"].type))
            yield [
                model_idx,
                batch["section"],
                hashes.view(np.int64),
                batch["value"].to_numpy().astype(np.float32),
            ]

    entries = reduce(DataFrame.union, sections).toDF("name", "section", "gram", "value")
    return stage(
        map_batches(
            entries, "model int, section int, hash long, value float", hash_entries
        ),
        scratch_table,
    )


def get_required_hashes(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the hashes that :func:`surprisal` looks up for ``ngrams``, as one array per section."""
    return [
        keys.view(np.int64)
        for hashes, contexts, _ in _build_lookup_keys(ngrams)
        for keys in (hashes, contexts)
    ]


def build_partial_models(
    entries: pa.Table, num_models: int, order: int
) -> list[CharacterModel]:
    """Build ``num_models`` partial models that match the full models on the n-grams covered by ``entries``."""
    table_ids = (
        entries["model"].to_numpy().astype(np.int64) * 2 * order
        + entries["section"].to_numpy()
    )
    hashes = entries["hash"].to_numpy().view(np.uint64)
    values = entries["value"].to_numpy()
    ends = np.cumsum(np.bincount(table_ids, minlength=num_models * 2 * order))
    tables = (
        _SortedTable(hashes[indices], values[indices])
        for indices in np.split(np.argsort(table_ids), ends[:-1])
    )
    models = [
        CharacterModel(np.empty((0, order)), np.empty(0)) for _ in range(num_models)
    ]
    for model in models:
        model.orders = [(next(tables), next(tables)) for _ in range(order)]
    return models


def _build_lookup_keys(
    ngrams: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return the distinct n-gram hashes, their context hashes and inverse indices for each order, lowest first.

    The inverse indices map each n-gram of the next higher order to its suffix. At the highest order, they map
    each input row to its distinct n-gram.
    """
    lookups = []
    while ngrams.shape[1]:
        hashes, first_idx, inverse_idx = np.unique(
            hash_grams(ngrams), return_index=True, return_inverse=True
        )
        lookups.insert(0, (hashes, hash_grams(ngrams[first_idx, :-1]), inverse_idx))
        ngrams = ngrams[first_idx, 1:]
    return lookups


def surprisal(models: Sequence[CharacterModel], ngrams: np.ndarray) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's last character given its context, for each model."""
    bits = np.empty((len(models), len(ngrams)))
    lookups = _build_lookup_keys(ngrams)
    for model_idx, model in enumerate(models):
        probability = np.float64(1 / ALPHABET_SIZE)
        for (discounted_probs, backoffs), (hashes, contexts, inverse_idx) in zip(
            model.orders, lookups
        ):
            probability = (
                discounted_probs.get(hashes, 0.0)
                + backoffs.get(contexts, 1.0) * probability
            )[inverse_idx]
        bits[model_idx] = -np.log2(probability)
    return bits
