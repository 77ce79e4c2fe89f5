"""Mix data sources according to target weights, with a cap on the number of epochs per source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
)

from coplay.llm.sampling import seeded_hash
from coplay.operators.ranking import rank_all
from coplay.staging import MaterializedFrame, stage


@dataclass(frozen=True)
class CorpusInventory:
    """Sizes of the data available for mixing: ``documents`` (doc_id, source, size) and ``sources`` (source, source_size)."""

    documents: MaterializedFrame
    sources: MaterializedFrame

    @classmethod
    def of(cls, docs: DataFrame, size: str = "size") -> CorpusInventory:
        """Build an inventory of ``docs``. Sizes are integers in any unit; null and negative sizes count as zero."""
        documents = stage(
            docs.select(
                "doc_id",
                "source",
                greatest(col(size).cast("long"), lit(0)).alias("size"),
            )
        )
        sources = documents.frame.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        return cls(documents, stage(sources, total=F.sum("source_size")))

    @property
    def total(self) -> int:
        return self.sources.metrics["total"] or 0

    def weights_in_turn(self, weights: Sequence[float]) -> DataFrame:
        """Assign each ``source`` a ``weight`` from ``weights`` round-robin, in code point order with nulls last."""
        ranked = rank_all(
            self.sources.frame.select("source"), [asc_nulls_last("source")]
        ).frame
        weight = lit([float(value) for value in weights])[
            (col("place") - 1) % len(weights)
        ]
        return ranked.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with one row per source: source_size, target, full ``epochs`` and the partial epoch's ``cutoff``.

    Applying it takes a join on source and a hash of doc_id, so texts aren't shuffled unless the plan
    is too large to broadcast. If the partial epoch ends among rows that share a doc_id, ``split`` holds
    their hash, their row count and how many of them to sample; only those rows are sorted.
    """

    plan: MaterializedFrame
    seed: int

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add each row's number of ``copies`` in the mix, and its source's source_size and target, to ``docs``.

        Input columns with these names are overwritten. Sources missing from the plan get zero copies.
        """
        plan_lookup = self.plan.narrowed(
            lambda plan: plan.select(struct("*").alias("copies"))
        ).lookup
        joined = docs.drop("copies").join(
            plan_lookup, col("source").eqNullSafe(col("copies.source")), "left"
        )
        doc_hash = seeded_hash(self.seed, "doc_id")
        if self.plan.metrics["splits"]:
            is_tied = doc_hash.eqNullSafe(col("copies.split.draw"))
            joined = joined.filter(~is_tied).union(self._untied(joined.filter(is_tied)))
        extra_copy = when(doc_hash <= col("copies.cutoff"), 1).otherwise(0)
        return joined.withColumns(
            {
                "source_size": col("copies.source_size"),
                "target": col("copies.target"),
                "copies": coalesce(col("copies.epochs") + extra_copy, lit(0)),
            }
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of ``docs`` repeated as planned and a zero-based ``epoch``."""
        packed_docs = docs.select("doc_id", "source", struct("*").alias("row"))
        sampled = self.with_copies(packed_docs).filter(col("copies") > 0)
        repeated = sampled.select(
            "row", explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
        )
        return repeated.select(
            col("row").withField("epoch", col("epoch")).alias("row")
        ).select("row.*")

    def _untied(self, tied_rows: DataFrame) -> DataFrame:
        """Break ties in each split by raising the cutoff to the split's hash for the planned number of rows."""
        # Salting lets the sort distribute duplicate rows across many tasks.
        salted = stage(
            tied_rows.select(
                struct("*").alias("row"), monotonically_increasing_id().alias("salt")
            )
        ).frame
        ranked = rank_all(
            salted,
            ["row.source", seeded_hash(self.seed, col("row").cast("string")), "salt"],
        ).frame
        # Rows in a split have consecutive ranks, so each remainder occurs exactly once.
        split = col("row.copies.split")
        cutoff = when(col("place") % split["rows"] < split["taken"], split["draw"])
        return ranked.select(
            col("row").withField("copies.cutoff", cutoff).alias("row")
        ).select("row.*")


def plan_mix(
    inventory: CorpusInventory,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` across sources by ``weights`` (source, weight) and select the documents to fill it.

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the others
    by weight. If all are capped, the mix stays under budget. A source contributes as many full epochs as
    fit, then documents in seeded hash order until it is within half a document of its target.

    Null is treated as a regular source. Sources with zero size or no positive weight contribute nothing,
    and multiple weights for one source are summed. Rows that share a doc_id, including null, are adjacent
    in the sampling order. If the target falls among them, each counts at their mean size.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf"))).select(
        "source", weight.alias("weight")
    )
    combined = inventory.sources.frame.unionByName(
        valid_weights, allowMissingColumns=True
    )
    sources = combined.groupBy("source").agg(
        F.sum("source_size").alias("source_size"), F.sum("weight").alias("weight")
    )
    corpus_sources = stage(
        sources.filter(col("source_size").isNotNull()).fillna({"weight": 0.0})
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = water_fill(corpus_sources.frame, budget, max_epochs).withColumn(
        "epochs", epochs
    )
    targets = targets.withColumn(
        "rest", col("target") - col("epochs") * col("source_size")
    )
    cutoffs = _cutoffs(inventory.documents, targets, seed).withColumnRenamed(
        "source", "cut_source"
    )
    plan = targets.join(cutoffs, col("source").eqNullSafe(col("cut_source")), "left")
    plan = plan.select("source", "source_size", "target", "epochs", "cutoff", "split")
    return MixPlan(stage(plan, splits=count("split")), seed)


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` to ``sources`` (source_size, weight), allocating ``budget`` by water-filling.

    Each iteration caps the sources whose allocation exceeds their limit and redistributes the remaining
    budget to the others. Allocations never decrease, so the loop ends once no new source is capped. Each
    iteration runs one aggregation, and the sources are never collected to the driver.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        n_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(allocation, cap))
        allocation = weight * (budget - (capped_size or 0.0)) / uncapped_weight
        prev_n_capped = n_capped


def _cutoffs(documents: MaterializedFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Return each source's inclusive hash cutoff for the remainder (``rest``) of its target, and any split.

    This is a cumulative sum in hash order, computed in two steps so that no task holds a whole source:
    first over the totals of hash ranges, then within the one range where the remainder is reached.
    The number of ranges roughly equals the documents per range, so each step sees about sqrt(n) rows for n documents.
    """
    shift = 64 - max(documents.rows.bit_length() // 2, 1)
    hashed_docs = documents.frame.select(
        "source", "size", seeded_hash(seed, "doc_id").alias("draw")
    )
    hashed_docs = hashed_docs.withColumn("range", shiftright("draw", shift))

    def sum_preceding_sizes(order_col: str):
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    same_source = col("source").eqNullSafe(col("owner"))
    ranges = (
        hashed_docs.groupBy("source", "range")
        .agg(F.sum("size").alias("size"))
        .withColumn("start", sum_preceding_sizes("range"))
    )
    ranges = ranges.join(
        targets.select(col("source").alias("owner"), "rest").filter("rest > 0"),
        same_source,
    )
    cutoff_ranges = ranges.filter(
        (col("start") < col("rest")) & (col("rest") <= col("start") + col("size"))
    )
    cutoff_ranges = stage(
        cutoff_ranges.select(
            "owner",
            col("range").alias("last"),
            (col("rest") - col("start")).alias("rest"),
        )
    )

    candidates = hashed_docs.join(
        cutoff_ranges.lookup, same_source & (col("range") == col("last"))
    )
    candidates = candidates.groupBy("source", "range", "rest", "draw").agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    candidates = candidates.withColumn(
        "room", col("rest") - sum_preceding_sizes("draw")
    )
    mean_size = col("size") / col("n")
    fits_target = col("size") - mean_size / 2 <= col("room")
    n_sampled = floor(try_divide("room", mean_size) + 0.5)
    split = when(
        ~fits_target & (n_sampled > 0),
        struct("draw", col("n").alias("rows"), n_sampled.alias("taken")),
    )
    cutoff = when(fits_target, col("draw")).otherwise(
        try_subtract(shiftleft("range", shift), lit(1))
    )
    return candidates.groupBy("source").agg(
        F.max(cutoff).alias("cutoff"), F.max(split).alias("split")
    )
