"""Compression-based quality filters: prose has a predictable ratio, repetitive text a lower one, noise a higher one."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    log,
    log2,
    percentile,
    size,
    when,
)

from coplay.batches import Columns
from coplay.llm.texts import (
    UTF8_CONTINUATIONS,
    WHITESPACE,
    TextSpans,
    TextBatch,
    all_bytes_but,
    dictionary_encode,
    with_measures,
)
from coplay.staging import checkpoint

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# (length in bytes, min compression ratio, max compression ratio) for prose. The Zstandard frame header and
# entropy table add significant overhead to short texts, so their bands are higher and wider.
PROSE_BANDS = (
    (1, 0.50, 12.0),
    (16, 0.50, 2.00),
    (64, 0.45, 1.25),
    (256, 0.36, 0.90),
    (1024, 0.27, 0.74),
    (4096, 0.22, 0.68),
    (65536, 0.15, 0.62),
)

_WORD_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_COMPRESSION_COLUMNS = (
    "n_bytes long, ratio double, chunk_bytes long, chunk_ratios array<float>"
)

# Distance from the median to a quartile of a normal distribution, in standard deviations.
_QUARTILE_Z_SCORE = 0.6745

# Lengths to which the fitted bands are extrapolated, up to Spark's maximum string size.
_EXTENDED_LENGTHS = tuple(4**power for power in range(17))

Band = tuple[float, float, float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    # Bounds are interpolated by log length between bands and held constant beyond the first and last band.
    bands: tuple[tuple[float, float, float], ...] = PROSE_BANDS
    # Maximum fraction of a text's chunks whose compression ratio may fall outside their band.
    stray_chunks: float = 0.3
    least_words: int = 50
    most_repeated_percent: int = 50

    def band(self, length_col: str) -> list[Column]:
        """Return the minimum and maximum compression ratio allowed for the byte length in ``length_col``."""
        lengths, *limits = np.array(self.bands, float).T
        knots = np.log2(lengths).tolist()
        # Piecewise linear interpolation: each interval adds its delta, weighted by the fraction the length covers.
        weights = [
            f"least(greatest(log2({length_col}) - {a}D, 0) / {b - a}D, 1)"
            for a, b in zip(knots, knots[1:])
        ]
        limit_terms = (
            [f"{limit[0]}D", *map("{}D * {}".format, np.diff(limit), weights)]
            for limit in limits
        )
        return [expr(" + ".join(terms)) for terms in limit_terms]


def measure_quality(
    docs: DataFrame, level: int = 3, chunk_bytes: int = 1024, text_col: str = "text"
) -> DataFrame:
    """Add word statistics, ``ratio`` (compressed size / uncompressed size) and ``chunk_ratios`` to ``docs``.

    Each text is compressed with Zstandard as a whole, to detect long-range repetition, and in fixed-size chunks,
    to detect noisy and repetitive sections that would cancel out. Texts that fit in one chunk have no chunk ratios.

    Null and empty texts get zero counts and a null ratio. Rows are measured independently and are never
    truncated. Input columns with the same name as an output column are replaced.
    """
    return with_measures(
        docs,
        text_col,
        f"{_WORD_COLUMNS}, {_COMPRESSION_COLUMNS}",
        lambda texts: [
            *_word_statistics(texts),
            *_compression_statistics(texts, level, chunk_bytes),
        ],
    )


def apply_quality_rules(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add a ``kept`` flag and a rejection ``reason`` to the output of :func:`measure_quality`.

    ``base_failed`` flags texts that fail the word-level checks: too few words (including null and empty
    texts) or too many words in repeated trigrams. The compression ratio bounds are inclusive.
    """
    too_short = col("n_words") < rules.least_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.most_repeated_percent * col(
        "n_words"
    )
    (min_ratio, max_ratio), chunk_band = rules.band("n_bytes"), rules.band(
        "chunk_bytes"
    )
    num_outlier_chunks = size(
        F.filter("chunk_ratios", lambda ratio: ~ratio.between(*chunk_band))
    )
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(col("ratio") < min_ratio, "repetitive")
        .when(col("ratio") > max_ratio, "incompressible")
        .when(
            num_outlier_chunks > rules.stray_chunks * size("chunk_ratios"),
            "stray_chunks",
        )
    )
    flagged_df = metrics_df.withColumns(
        {"base_failed": too_short | too_many_repeats, "reason": reason}
    )
    return flagged_df.withColumn("kept", col("reason").isNull())


def fit_bands(
    metrics_df: DataFrame,
    rules: QualityRules = QualityRules(),
    num_stddevs: float = 5.0,
    min_margin: float = 0.08,
    min_distinct_lengths: int = 30,
) -> QualityRules:
    """Return a copy of ``rules`` with bands fitted to all of ``metrics_df``, one per half-octave length bucket.

    In log space, a band extends ``num_stddevs`` robust standard deviations, and at least ``min_margin``,
    below the median ratio. The upper margin is twice as large, because names and numbers make good text less
    compressible. Each distinct length has a total weight of one, so heavy duplication cannot narrow a band.

    Adjacent buckets with fewer than ``min_distinct_lengths`` distinct lengths are pooled until they reach
    that count, and the fitted bands are extrapolated to all other lengths. ``rules`` is returned unchanged
    only if the whole corpus has too few distinct lengths.
    """
    grouped = metrics_df.filter(col("ratio").isNotNull()).groupBy(
        "n_bytes", F.round(log("ratio"), 3).alias("log_ratio")
    )
    weight = col("count") / F.sum("count").over(Window.partitionBy("n_bytes"))
    weighted_df = checkpoint(
        grouped.count().withColumns(
            {"vote": weight, "half_octave": F.round(2 * log2("n_bytes"))}
        )
    )
    weights = dict(
        weighted_df.groupBy("half_octave").agg(F.round(F.sum("vote"))).collect()
    )
    pools = _pool_sparse_classes(weights, min_distinct_lengths)
    if not pools:
        return rules
    # Anchor each pool's median ratio at its weighted median length.
    centres = [
        float(
            np.quantile(
                pool, 0.5, weights=[*map(weights.get, pool)], method="inverted_cdf"
            )
        )
        for pool in pools
    ]
    pool_centre = coalesce(
        *(
            when(col("half_octave").isin(pool), centre)
            for pool, centre in zip(pools, centres)
        )
    )
    quartiles = percentile("log_ratio", [0.25, 0.5, 0.75], ceil(col("vote") * 1e6))
    quartiles_df = (
        weighted_df.filter(pool_centre.isNotNull()).groupBy(pool_centre).agg(quartiles)
    )
    fitted, medians = [], []
    for half_octave, (q1, median, q3) in sorted(quartiles_df.collect()):
        # Low-quality text widens one side of the distribution, so estimate the spread from the narrower side.
        margin = max(
            num_stddevs * min(median - q1, q3 - median) / _QUARTILE_Z_SCORE, min_margin
        )
        fitted.append(
            (
                2 ** (half_octave / 2),
                math.exp(median - margin),
                math.exp(median + 2 * margin),
            )
        )
        medians.append(median)
    uncovered = [
        n
        for n in _EXTENDED_LENGTHS
        if all(not 0.5 <= n / length <= 2 for length, *_ in fitted)
    ]
    return replace(
        rules,
        bands=tuple(
            sorted(
                fitted
                + [_extrapolate_band(fitted, medians, rules, n) for n in uncovered]
            )
        ),
    )


def _pool_sparse_classes(
    weights: dict[float, float], min_weight: int
) -> list[list[float]]:
    """Group adjacent length buckets into pools of at least ``min_weight``. A bucket that reaches it is its own pool."""
    pools, current_pool = [], []
    for half_octave in sorted(weights):
        current_pool = (
            [half_octave]
            if weights[half_octave] >= min_weight
            else [*current_pool, half_octave]
        )
        if sum(map(weights.get, current_pool)) >= min_weight:
            pools.append(current_pool)
            current_pool = []
    return pools


def _extrapolate_band(
    fitted: list[Band], medians: list[float], rules: QualityRules, length: int
) -> Band:
    """Estimate the band for a ``length`` far from all ``fitted`` bands. It is never narrower than its neighbours."""
    lengths, min_ratios, max_ratios = zip(*fitted)
    next_idx = bisect_left(lengths, length)
    if 0 < next_idx < len(fitted):
        return (
            length,
            min(min_ratios[next_idx - 1 : next_idx + 1]),
            max(max_ratios[next_idx - 1 : next_idx + 1]),
        )

    def get_scale_factors(base_length: float) -> list[float]:
        knots, *limits = np.array(rules.bands, float).T
        interpolated = (
            np.interp(np.log([length, base_length]), np.log(knots), limit).tolist()
            for limit in limits
        )
        return [
            1.0,
            *(target / base for target, base in interpolated if 0 < base < math.inf),
        ]

    # Frame header overhead raises the ratio of short texts in a way that can't be inferred from longer ones.
    if next_idx == 0:
        return length, min_ratios[0], max_ratios[0] * max(get_scale_factors(lengths[0]))
    # Longer texts compress better: follow the trend of the last two fitted octaves, or rules.bands if there are fewer.
    base_idx = bisect_right(lengths, lengths[-1] / 4) - 1
    if base_idx < 0:
        return (
            length,
            min_ratios[-1] * min(get_scale_factors(lengths[-1])),
            max_ratios[-1],
        )
    slope = min(
        (medians[-1] - medians[base_idx]) / math.log(lengths[-1] / lengths[base_idx]), 0
    )
    return length, min_ratios[-1] * (length / lengths[-1]) ** slope, max_ratios[-1]


def _word_statistics(texts: TextBatch) -> Columns:
    words = texts.words()
    return [
        words.counts,
        texts.count(all_bytes_but(WHITESPACE + UTF8_CONTINUATIONS)),
        texts.count(SYMBOLS),
        [_count_duplicate_lines(value) for value in texts.values],
        _count_repeated_words(texts, words),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(texts: TextBatch, words: TextSpans) -> np.ndarray:
    """Count the words in each text that belong to an n-gram occurring more than once in that text."""
    word_ids, vocabulary = dictionary_encode(words.cut_from(texts.joined))
    starts = np.flatnonzero(
        np.arange(len(words)) + REPEAT_WINDOW <= words.bounds[words.owner + 1]
    )
    ngram_ids = words.owner[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = dictionary_encode(
            ngram_ids * len(vocabulary) + word_ids[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.owner[is_repeated], minlength=len(texts))


def _compression_statistics(texts: TextBatch, level: int, chunk_bytes: int) -> Columns:
    compress = zstandard.ZstdCompressor(level=level).compress

    def compute_chunk_ratios(value: bytes) -> list[float]:
        # End-align the last chunk, overlapping the previous one, so all chunks have the same size and band.
        last_start = len(value) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start > 0 else []
        )
        return [
            len(compress(value[start : start + chunk_bytes])) / chunk_bytes
            for start in starts
        ]

    ratios = [
        len(compress(value)) / len(value) if value else None for value in texts.values
    ]
    return [
        np.diff(texts.bounds) - 1,
        ratios,
        [chunk_bytes] * len(texts),
        list(map(compute_chunk_ratios, texts.values)),
    ]
