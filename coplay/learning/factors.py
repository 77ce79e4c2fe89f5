"""User and game factors from implicit feedback, by alternating least squares (Hu, Koren and Volinsky 2008)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    log1p,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from coplay.batches import Columns, map_batches
from coplay.limits import TASK_ROWS, until_converged
from coplay.operators.codes import GameCodes
from coplay.operators.preferences import Usage
from coplay.sources.schemas import DOUBLE, STRING, build_schema
from coplay.staging import (
    MaterializedFrame,
    checkpoint,
    run_concurrently,
    scratch_table,
    stage,
    estimate_task_count,
)

FACTORS = build_schema(id=STRING, factors=ArrayType(DOUBLE), kind=STRING)

# Playtime scale in seconds. Confidence grows logarithmically with playtime in these units.
_UNIT_PLAYTIME = 600
# The confidence multiplier (alpha), and the L2 regularization strength per play (lambda).
_CONFIDENCE = 2.0
_REGULARIZATION = 0.2

# Approximate size of a row with a factor vector, measured in plain rows.
_VECTOR_ROWS = 4

# A full task has at least this many plays per game, so its partial sums stay small relative to its input.
_PLAYS_PER_SUM = 64
_SUMS_PER_BATCH = 2048

# The result of one ALS sweep: user factors, game factors and loss.
Sweep = tuple[DataFrame, DataFrame, float]


def fit_factors(
    usage: Usage, rank: int = 16, tolerance: float = 0.005, seed: int = 1
) -> DataFrame:
    """Fit an implicit ALS model and return one ``factors`` vector per id of ``kind`` 'user' or 'game'.

    Game factors are initialized from hashes of their ids. Users and games are then solved alternately until
    the relative loss improvement of a sweep is at most ``tolerance``. The model is independent of
    partitioning: the equations of an id with too many rows for one task are aggregated from partial sums.
    """
    weight = _CONFIDENCE * log1p(col("playtime") / _UNIT_PLAYTIME)
    evidence = usage.sums.narrowed(
        lambda df: df.select("userid", "itemid", weight.alias("weight"))
    )
    plays = evidence.frame
    initial = array(
        *(
            xxhash64("id", lit(seed), lit(dim)) / (2.0**63 * rank**0.5)
            for dim in range(rank)
        )
    )
    games = plays.select(col("itemid").alias("id")).distinct()
    games = _stage_vectors(
        games.withColumns({"factors": initial, "loss": lit(0.0), "penalty": lit(0.0)}),
        rank,
    )
    sweeps = (
        _sweeps_by_broadcast if games.rows and games.is_small else _sweeps_by_shuffle
    )(evidence, games, rank)

    prev_loss = float("inf")
    for _ in until_converged(plays, "the factors"):
        users, games, loss = next(sweeps)
        if prev_loss - loss <= tolerance * loss:
            break
        prev_loss = loss
    vectors = (
        df.select("id", "factors", lit(kind))
        for df, kind in ((users, "user"), (games, "game"))
    )
    return DataFrame.union(*vectors).toDF(*FACTORS.names)


def _sweeps_by_shuffle(
    evidence: MaterializedFrame, games: MaterializedFrame, rank: int
) -> Iterator[Sweep]:
    """Yield ALS sweeps that shuffle one factor vector per play. Works for a catalogue of any size."""
    plays = evidence.frame
    hot_users, hot_games = run_concurrently(
        plays.sparkSession,
        *(partial(_find_skewed_keys, plays, key) for key in ("userid", "itemid")),
    )
    while True:
        users = _solve(evidence, "userid", hot_users, "itemid", games, rank)
        games = _solve(evidence, "itemid", hot_games, "userid", users, rank)
        yield users.frame, games.frame, games.metrics["loss"] + users.metrics["penalty"]


def _sweeps_by_broadcast(
    evidence: MaterializedFrame, games: MaterializedFrame, rank: int
) -> Iterator[Sweep]:
    """Yield ALS sweeps with broadcast game factors. Sort plays by user once, then shuffle only per-game sums."""
    codes = GameCodes.of(evidence.frame)
    num_games = games.rows
    num_tasks = estimate_task_count(
        games.frame,
        evidence.rows / max(TASK_ROWS.of(games.frame), _PLAYS_PER_SUM * num_games),
    )
    plays = codes.encode(evidence.frame).withColumnRenamed("userid", "id")
    plays = checkpoint(plays.repartition(num_tasks, "id").sortWithinPartitions("id"))
    games = games.narrowed(lambda vectors: codes.encode(vectors, "id"))
    while True:
        gram = np.array(games.metrics["gram"])
        joined = plays.join(
            broadcast(games.frame.select(col("id").alias("itemid"), "factors")),
            "itemid",
        )
        partial_sums = checkpoint(
            map_batches(
                joined,
                "id int, sums array<double>",
                partial(_sum_game_equations, gram, rank, num_games),
            )
        )
        user_totals = np.sum(
            [row.sums for row in partial_sums.filter(col("id") == 0).collect()], axis=0
        )
        game_sums = (
            partial_sums.filter(col("id") > 0)
            .repartition(num_tasks, "id")
            .sortWithinPartitions("id")
        )
        games = _stage_vectors(
            _solve_factors(
                game_sums, _read_summed_terms, user_totals[2 + rank :], rank
            ),
            rank,
        )
        users = _solve_factors(joined, _build_equation_terms, gram, rank)
        yield users, codes.decode(games.frame, "id"), games.metrics[
            "loss"
        ] + user_totals[0]


def _sum_game_equations(
    gram: np.ndarray, rank: int, games: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Solve for a partition's user factors and sum the resulting normal equation terms per game code.

    Code 0 is reserved for user totals: the penalty comes first, and the Gram matrix fills the upper-triangle slots.
    """
    sums = np.zeros((2 + rank + len(gram), games + 1))
    for plays in _rebatch_by_id(batches):
        run_ends = pc.run_end_encode(plays["id"]).run_ends.to_numpy()
        user_factors, _, penalty = _solve_normal_equations(
            np.add.reduceat(_build_equation_terms(plays), np.append(0, run_ends[:-1])),
            gram,
            rank,
        )
        factors_per_play = user_factors.take(
            np.repeat(np.arange(len(run_ends)), np.diff(run_ends, prepend=0))
        )
        terms = _build_equation_terms(
            pa.record_batch({"weight": plays["weight"], "factors": factors_per_play})
        )
        game_codes = plays["itemid"].to_numpy().astype(np.intp)
        user_matrix = as_matrix(user_factors)
        for total, values in zip(sums, terms.T):
            np.add.at(total, game_codes, values)
        sums[0, 0] += penalty.sum()
        sums[2 + rank :, 0] += (user_matrix.T @ user_matrix)[np.triu_indices(rank)]
    active_codes = np.union1d(0, np.flatnonzero(sums[0]))
    for batch_codes in np.array_split(
        active_codes, len(active_codes) // _SUMS_PER_BATCH + 1
    ):
        yield [batch_codes, _as_list_array(sums.T[batch_codes])]


def _rebatch_by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no id spans two batches. The input must be sorted by id."""
    pending = []
    for batch in batches:
        last_id_start = pc.index(batch["id"], batch["id"][-1]).as_py()
        if last_id_start:
            yield pa.concat_batches([*pending, batch[:last_id_start]])
            pending = []
        pending.append(batch[last_id_start:])
    if pending:
        yield pa.concat_batches(pending)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _as_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _find_skewed_keys(rows: DataFrame, key: str) -> MaterializedFrame:
    """Return the keys with too many rows for one task, and the number of salt buckets (``parts``) each needs."""
    num_buckets = ceil(count("*") * _VECTOR_ROWS / TASK_ROWS.of(rows)).alias("parts")
    return stage(rows.groupBy(key).agg(num_buckets).filter(col("parts") > 1))


def _stage_vectors(vectors: DataFrame, rank: int) -> MaterializedFrame:
    """Materialize the vectors, recording total loss, total penalty and the upper triangle of their Gram matrix."""
    gram_exprs = (
        f"coalesce(sum(factors[{a}] * factors[{b}]), 0)"
        for a, b in zip(*np.triu_indices(rank))
    )
    totals = {name: zeroifnull(F.sum(name)) for name in ("loss", "penalty")}
    return stage(
        vectors, scratch_table, gram=expr(f"array({', '.join(gram_exprs)})"), **totals
    )


def _solve(
    evidence: MaterializedFrame,
    key: str,
    hot_keys: MaterializedFrame,
    fixed_key: str,
    fixed_factors: MaterializedFrame,
    rank: int,
) -> MaterializedFrame:
    """Solve for the factors of each ``key`` value with ``fixed_factors`` held constant, salting any hot keys."""
    num_tasks = estimate_task_count(
        evidence.frame, evidence.rows * _VECTOR_ROWS / TASK_ROWS.of(evidence.frame)
    )
    joined = evidence.frame.join(
        fixed_factors.lookup.select(col("id").alias(fixed_key), "factors"), fixed_key
    )
    joined = (
        joined.join(hot_keys.lookup, key, "left")
        if hot_keys.rows
        else joined.withColumn("parts", lit(1))
    )
    salted = joined.repartition(num_tasks, key, pmod(xxhash64(fixed_key), "parts"))
    rows = salted.select(
        col(key).alias("id"), "weight", "factors"
    ).sortWithinPartitions("id")
    terms = _build_equation_terms
    if hot_keys.rows:
        partial_sums = map_batches(
            rows,
            "id string, sums array<double>",
            lambda batches: (
                [ids, _as_list_array(sums)]
                for ids, sums in _sum_by_id(batches, _build_equation_terms)
            ),
        )
        rows = partial_sums.repartition(num_tasks, "id").sortWithinPartitions("id")
        terms = _read_summed_terms
    return _stage_vectors(
        _solve_factors(rows, terms, np.array(fixed_factors.metrics["gram"]), rank), rank
    )


def _solve_factors(rows: DataFrame, terms, gram: np.ndarray, rank: int) -> DataFrame:
    """Solve for each id's factors from its summed ``terms``. The rows must be partitioned and sorted by id."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [ids, *_solve_normal_equations(sums, gram, rank)]
            for ids, sums in _sum_by_id(batches, terms)
        )

    id_type = rows.schema["id"].dataType.simpleString()
    return map_batches(
        rows,
        f"id {id_type}, factors array<double>, loss double, penalty double",
        solve_partition,
    )


def _read_summed_terms(batch: pa.RecordBatch) -> np.ndarray:
    return as_matrix(batch["sums"])


def _build_equation_terms(batch: pa.RecordBatch) -> np.ndarray:
    """Build each play's normal equation terms: count, confidence, right-hand side and left-hand upper triangle."""
    weight = batch["weight"].to_numpy()
    factors = as_matrix(batch["factors"]).T.copy()
    i, j = np.triu_indices(len(factors))
    return np.vstack(
        (
            np.ones_like(weight),
            1 + weight,
            (1 + weight) * factors,
            (weight * factors)[i] * factors[j],
        )
    ).T


def _sum_by_id(
    batches: Iterator[pa.RecordBatch], terms
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum ``terms`` per id over batches sorted by id, buffering results to merge ids that span batches."""
    ids = sums = None
    for batch in batches:
        runs = pc.run_end_encode(batch["id"])
        batch_sums = np.add.reduceat(
            terms(batch), np.append(0, runs.run_ends.to_numpy()[:-1])
        )
        if ids is not None:
            if ids[-1] == runs.values[0]:
                batch_sums[0] += sums[-1]
                ids, sums = ids[:-1], sums[:-1]
            yield ids, sums
        ids, sums = runs.values, batch_sums
    if ids is not None:
        yield ids, sums


def _solve_normal_equations(sums: np.ndarray, gram: np.ndarray, rank: int) -> Columns:
    """Solve each row of summed terms, returning its factors, its loss and the L2 penalty included in that loss."""
    play_counts, confidence, rhs, upper_triangle = np.split(
        sums, [1, 2, 2 + rank], axis=1
    )
    i, j = np.triu_indices(rank)
    lhs = np.empty((len(sums), rank, rank))
    lhs[:, i, j] = lhs[:, j, i] = (
        upper_triangle + gram + _REGULARIZATION * play_counts * (i == j)
    )
    vectors = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
    penalty = _REGULARIZATION * play_counts[:, 0] * np.square(vectors).sum(axis=1)
    return [
        _as_list_array(vectors),
        confidence[:, 0] - (vectors * rhs).sum(axis=1),
        penalty,
    ]
