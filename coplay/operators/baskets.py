"""Exact nearest neighbours by co-occurrence, for catalogues so large that most pairs co-occur only once.

Partial aggregation does not help in that case, so user baskets are shuffled instead, at a few bytes per
game. Games are coded in ascending order of popularity, and each receives only a prefix of the basket:

- the games before it, so that every pair is counted once, at its more popular game. A pair that
  co-occurs more than once is then emitted for the other game too;
- at least the first k + 1 games, which outrank any later game in the basket that co-occurs only once.

Hot games, which would cause task skew, are handled by the sparse product and appended to every other game's prefix.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    lpad,
    pmod,
    posexplode,
    sort_array,
    transform,
    unhex,
)

from coplay.functions.measures import COLUMN_OPS, COOCCURRENCE, cooccurrence
from coplay.limits import BLOCK_ROWS, TASK_ROWS, TASK_TERMS, TILE_SIDE
from coplay.operators.blocks import Formula
from coplay.operators.pairs import InteractionMatrix
from coplay.operators.ranking import rank_all
from coplay.staging import estimate_task_count

# A matrix is considered sparse if it has at least this many cells per term.
_CELLS_PER_TERM = 8


def is_large_sparse_matrix(matrix: InteractionMatrix) -> bool:
    """Check that the full matrix is requested, is sparse and exceeds one task, while each user's pairs fit in one."""
    load, interactions = matrix.load, matrix.members
    if (
        matrix.askers
        or not TASK_ROWS.of(interactions)
        < load.terms
        <= matrix.games.rows**2 / _CELLS_PER_TERM
    ):
        return False
    return load.hot_keys.frame.filter(
        F.pow("left_rows", 2) > TASK_TERMS.of(interactions)
    ).isEmpty()


def basket_candidates(
    matrix: InteractionMatrix, k: int, prefilter: Formula
) -> DataFrame:
    """Return pair sums like ``matrix.pair_sums`` with ``prefilter``, covering each game's ``k`` nearest neighbours."""
    load, interactions = matrix.load, matrix.members
    ranked_games = rank_all(matrix.games.frame.drop("code"), ["users", "itemid"])
    ranked_games = ranked_games.narrowed(
        lambda games: games.withColumnRenamed("place", "code")
    )
    # Safe to collect: n interactions yield fewer than sqrt(2n) distinct user counts.
    user_counts, max_codes = np.array(
        sorted(ranked_games.frame.groupBy("users").agg(F.max("code")).collect())
    ).T
    hot_threshold = TILE_SIDE.of(interactions)
    code_bytes = math.ceil(ranked_games.rows.bit_length() / 8)
    max_regular_code = int(max_codes[user_counts <= hot_threshold].max(initial=0))

    num_tasks = estimate_task_count(
        interactions,
        max(
            load.terms / TASK_TERMS.of(interactions),
            2 * load.left_rows / TASK_ROWS.of(interactions),
        ),
    )
    user_games = (
        interactions.join(ranked_games.lookup, "itemid")
        .select("userid", "code")
        .repartition(num_tasks, "userid")
    )
    num_blocks = num_tasks * math.ceil(
        load.terms / 2 / BLOCK_ROWS.of(interactions) / num_tasks
    )
    pair_counts = (
        _encode_basket_prefixes(user_games, max_regular_code, code_bytes, k)
        .withColumn("block", pmod("code1", lit(num_blocks)).cast("int"))
        .repartitionById(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: _count_partners(block, code_bytes, k, user_counts, max_codes),
            "code1 long, code2 long, users1 long, users2 long, common long",
        )
    )
    # Of a pair's two counts, the one from its more popular game is complete. Keep ties, as they are broken by id later.
    pairs = pair_counts.repartition(num_tasks, "code1").groupBy(
        "code1", "code2", "users1", "users2"
    )
    pairs = pairs.agg(F.max("common").alias("common"))
    rank = F.rank().over(
        Window.partitionBy("code1").orderBy(cooccurrence(COLUMN_OPS, pairs).desc())
    )
    top_pairs = (
        pairs.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select("code1", "code2", "common")
    )
    candidates = replace(matrix, games=ranked_games).describe(top_pairs)
    if max_regular_code == ranked_games.rows:
        return candidates
    hot_games = ranked_games.narrowed(
        lambda games: games.filter(col("users") > hot_threshold).select("itemid")
    )
    return candidates.unionByName(
        matrix.asked_by(hot_games).pair_sums(COOCCURRENCE.needs, prefilter)
    )


def _encode_basket_prefixes(
    user_games: DataFrame, max_regular_code: int, code_bytes: int, k: int
) -> DataFrame:
    """For each user's games up to ``max_regular_code``, pack their ``partners`` at ``code_bytes`` bytes per code."""

    def pack_codes(codes: Column) -> Column:
        return unhex(
            array_join(
                transform(codes, lambda code: lpad(F.hex(code), 2 * code_bytes, "0")),
                "",
            )
        )

    baskets = user_games.groupBy("userid").agg(
        sort_array(collect_list("code")).alias("codes")
    )
    regular_codes = F.filter("codes", lambda code: code <= max_regular_code)
    hot_codes = F.filter("codes", lambda code: code > max_regular_code)
    baskets = baskets.select(
        regular_codes.alias("codes"),
        pack_codes(regular_codes).alias("rare"),
        pack_codes(hot_codes).alias("hits"),
    )
    games = baskets.select(posexplode("codes").alias("index", "code1"), "rare", "hits")
    prefix = col("rare").substr(lit(1), code_bytes * greatest("index", lit(k + 1)))
    return games.select("code1", concat(prefix, "hits").alias("partners"))


def _count_partners(
    block: pa.Table,
    code_bytes: int,
    k: int,
    user_counts: np.ndarray,
    max_codes: np.ndarray,
) -> pa.Table:
    """Count co-occurrences, keeping each game's least popular partners, plus repeated pairs in both directions."""
    partners = pa.concat_arrays(block["partners"].chunks)
    stride = max_codes[-1] + 1
    lengths = pc.binary_length(partners).to_numpy()
    digits = np.frombuffer(partners.buffers()[2], np.uint8, lengths.sum()).reshape(
        -1, code_bytes
    )
    pair_keys = (
        np.repeat(block["code1"].to_numpy(), lengths // code_bytes) * stride
        + digits @ 256 ** np.arange(code_bytes)[::-1]
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    code1, code2 = np.divmod(pair_keys, stride)
    is_least_popular = np.arange(len(code1)) - code1.searchsorted(code1) <= k
    forward_mask = (code1 != code2) & (is_least_popular | (counts > 1))
    reverse_mask = (code2 < code1) & (counts > 1)
    codes = np.append(code1[forward_mask], code2[reverse_mask]), np.append(
        code2[forward_mask], code1[reverse_mask]
    )
    columns = [*codes, *(user_counts[max_codes.searchsorted(side)] for side in codes)]
    return pa.table(
        [*columns, np.append(counts[forward_mask], counts[reverse_mask])],
        "code1 code2 users1 users2 common".split(),
    )
