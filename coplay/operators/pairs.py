"""Sums over the common users of game pairs, from which every similarity measure follows."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from coplay.limits import BLOCK_ROWS, TASK_ROWS
from coplay.operators.blocks import Arrays, Formula, SparseProductSpec
from coplay.operators.joins import JoinStats, compute_join_stats
from coplay.operators.ranking import rank_all
from coplay.operators.sparse import multiply
from coplay.staging import (
    FrameLike,
    MaterializedFrame,
    by_size,
    run_concurrently,
    stage,
    ensure_materialized,
)

PAIR_TERMS = {
    "dot": lambda entries: entries["pref1"] * entries["pref2"],
    "gap": lambda entries: np.square(entries["pref1"] - entries["pref2"]),
}

# Numbering the games anew takes a few jobs, which pays once the terms would fill this many tasks as rows.
_RECODE_TASKS = 4


def add_side_suffix(names: Collection[str], side: str) -> list[str]:
    """The names that columns go by for the first ('1') or the second ('2') game of a pair."""
    return [name + side for name in names]


@dataclass(frozen=True)
class InteractionMatrix:
    """Who has which game, stored and measured so that games can be paired."""

    # One row per userid and itemid, with a finite pref if a measure needs one.
    members: DataFrame
    # One row per itemid: its users, given prefs the sum of their squares, and a code that travels for the long id
    # and sorts like it.
    games: MaterializedFrame
    load: JoinStats
    # The number of users.
    population: int
    # The itemid of every game that may be the first of a pair; None stands for all.
    askers: MaterializedFrame | None = None

    @classmethod
    def of(cls, members: FrameLike) -> InteractionMatrix:
        members = ensure_materialized(members, by_size).frame
        totals = [count("*").alias("users")]
        if "pref" in members.columns:
            totals.append(F.sum(col("pref") * col("pref")).alias("squares"))
        ordered = members.groupBy("itemid").agg(*totals).orderBy("itemid")
        coded = ordered.withColumn("code", monotonically_increasing_id())
        games, load = run_concurrently(
            members.sparkSession,
            lambda: stage(coded),
            lambda: compute_join_stats(members, members, ["userid"]),
        )
        return cls(members, games, load, load.keys)

    def among(self, games: MaterializedFrame) -> InteractionMatrix:
        """The audiences of some of ``self.games``, within the same population."""
        members = self.members.join(games.lookup, "itemid", "left_semi")
        return InteractionMatrix(
            members,
            games,
            compute_join_stats(members, members, ["userid"]),
            self.population,
        )

    def asked_by(self, games: MaterializedFrame) -> InteractionMatrix:
        """The same audiences, of whose matrix only the rows of the given itemid values are computed."""
        narrowed = replace(self, askers=games)
        return replace(
            narrowed,
            load=compute_join_stats(
                narrowed.asking(self.members), self.members, ["userid"]
            ),
        )

    def asking(self, rows: DataFrame) -> DataFrame:
        """Those of ``rows`` whose itemid may be the first of a pair."""
        return (
            rows
            if self.askers is None
            else rows.join(self.askers.lookup, "itemid", "left_semi")
        )

    def pair_sums(
        self, needs: Collection[str] = (), screen: Formula | None = None
    ) -> DataFrame:
        """One row per ordered pair of different games with a common user.

        It holds itemid1, itemid2 and the fields that :mod:`coplay.functions.measures` describes, of
        which dot and gap only if ``needs`` names them. ``screen`` sees the fields in ``needs``, with
        ``is_self`` marking a game's cell with itself, and may thin out pairs that the caller would drop.
        """
        terms = {name: term for name, term in PAIR_TERMS.items() if name in needs}
        totals = [
            name
            for name in ("users", "squares")
            if screen is not None and name in needs
        ]
        catalogue = self._with_short_codes()
        codes, known = catalogue._known_totals(totals)
        traits = ["code", *(name for name in totals if name not in known)]
        carried = [*traits, "pref"] if terms else traits
        population = self.population

        def screen_cells(cells: Arrays) -> np.ndarray:
            for side in "12" if known else "":
                index = codes.searchsorted(cells[f"code{side}"])
                cells = cells | {
                    name + side: values[index] for name, values in known.items()
                }
            is_self = cells["code1"] == cells["code2"]
            return screen(
                cells
                | {
                    "common": cells["matches"],
                    "population": population,
                    "is_self": is_self,
                }
            )

        coded = self.members.join(catalogue.games.lookup, "itemid")
        left = (
            self.asking(coded)
            .select("userid", *carried)
            .toDF("userid", *add_side_suffix(carried, "1"))
        )
        right = coded.select("userid", *carried).toDF(
            "userid", *add_side_suffix(carried, "2")
        )
        product = SparseProductSpec(
            add_side_suffix(traits, "1"),
            add_side_suffix(traits, "2"),
            terms,
            screen and screen_cells,
        )
        cells = multiply(left, right, self.load, product, small_blocks=True)
        return catalogue.describe(
            cells.select("code1", "code2", col("matches").alias("common"), *terms)
        )

    def _with_short_codes(self) -> InteractionMatrix:
        """The same audiences with codes as narrow as the catalogue allows, if many partial sums will carry one."""
        if self.load.terms <= _RECODE_TASKS * TASK_ROWS.of(self.members):
            return self
        # Codes start at the least number of two bytes, so that all of its values are used.
        code = (col("place") - 1 - (1 << 15)).cast(
            "short" if self.games.rows <= 1 << 16 else "int"
        )
        ranked = rank_all(self.games.frame, ["code"])
        return replace(
            self,
            games=ranked.narrowed(
                lambda games: games.withColumn("code", code).drop("place")
            ),
        )

    def _known_totals(self, names: Collection[str]) -> tuple[np.ndarray | None, Arrays]:
        """A small catalogue's codes in order with their totals, which then needn't travel with many partial sums."""
        is_small = self.games.is_small and self.games.rows <= BLOCK_ROWS.of(
            self.members
        )
        if not (names and is_small and self.load.terms > TASK_ROWS.of(self.members)):
            return None, {}
        games = self.games.frame.select("code", *names).toArrow().sort_by("code")
        return games["code"].to_numpy(), {
            name: games[name].to_numpy() for name in names
        }

    def positive_dots(self, wanted: DataFrame) -> DataFrame:
        """Those ``wanted`` pairs (itemid1, itemid2) whose dot product is positive, described as by :meth:`pair_sums`.

        Each first game gets a key of its own, which meets just the wanted partners and so marks their
        cells within the product. No other cell leaves a task.
        """
        for side in "12":
            codes = self.games.lookup.select("itemid", "code").toDF(
                f"itemid{side}", f"code{side}"
            )
            wanted = wanted.join(codes, f"itemid{side}")
        wanted = stage(wanted.select("code1", "code2").distinct()).frame
        askers = stage(wanted.select(col("code1").alias("code")).distinct())
        rated = self.members.join(self.games.lookup, "itemid").select(
            "userid", lit(-1), "code", "pref"
        )
        nobody = lit("0").cast(rated.schema["userid"].dataType)
        key = ["userid", "asker"]

        left = rated.join(askers.lookup, "code", "left_semi").select(
            "userid", lit(-1), "code", "pref"
        )
        left = left.union(askers.frame.select(nobody, "code", "code", lit(0.0))).toDF(
            *key, "code1", "pref1"
        )
        right = rated.union(wanted.select(nobody, "code1", "code2", lit(0.0))).toDF(
            *key, "code2", "pref2"
        )
        terms = {
            "dot": PAIR_TERMS["dot"],
            "wanted": lambda entries: entries["asker"] >= 0,
        }
        product = SparseProductSpec(
            ["code1"],
            ["code2"],
            terms,
            lambda cells: (cells["wanted"] > 0) & (cells["dot"] > 0),
        )
        cells = multiply(left, right, compute_join_stats(left, right, key), product)
        return self.describe(cells.select("code1", "code2", "dot"))

    def describe(self, cells: DataFrame) -> DataFrame:
        """The cells of different games, with both games' ids and totals in place of code1 and code2."""
        pairs = cells.filter(col("code1") != col("code2"))
        for side in "12":
            pairs = pairs.join(
                self.games.lookup.toDF(
                    *add_side_suffix(self.games.frame.columns, side)
                ),
                f"code{side}",
            )
        return pairs.drop("code1", "code2").withColumn(
            "population", lit(self.population).cast("long")
        )


def count_common_users(audiences: InteractionMatrix, at_least: float = 1) -> DataFrame:
    """The pairs itemid1 < itemid2 that have ``at_least`` that many ``common_users``."""
    screen = None if at_least <= 1 else lambda pair: pair["common"] >= at_least
    return (
        audiences.pair_sums(screen=screen)
        .filter((col("itemid1") < col("itemid2")) & (col("common") >= at_least))
        .select("itemid1", "itemid2", col("common").alias("common_users"))
    )
