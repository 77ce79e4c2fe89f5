"""Select documents similar to a target corpus by importance resampling over hashed n-grams (Xie et al. 2023).

A bag-of-n-grams model treats every repetition as independent evidence, so a text that repeats one target
phrase would outscore real prose. Both models therefore map tokens that continue a periodic repetition to a
single repeat symbol, whose frequency they estimate like that of any other token.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, log

from coplay.batches import Columns, map_batches
from coplay.llm.sampling import uniform
from coplay.llm.texts import (
    WHITESPACE,
    TextSpans,
    TextBatch,
    dictionary_encode,
    iter_text_batches,
    utf8,
    with_measures,
)
from coplay.operators.ranking import rank_all
from coplay.staging import stage

# A token is a run of bytes of the same class: 1 for punctuation, 2 for any other non-whitespace byte.
_BYTE_KINDS = bytes(
    0 if byte in WHITESPACE else 1 if chr(byte) in string.punctuation else 2
    for byte in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maximum repetition period in tokens. Bounding the lookback keeps chance repeats no likelier in long texts than short.
MAX_REPEAT_PERIOD = 32
# A space is never a token, so its hash can be reserved for the repeat symbol.
_REPEAT_HASH = xxhash.xxh3_64_intdigest(b" ")


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target-corpus probability to raw-corpus probability for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, target: DataFrame, raw: DataFrame, hash_bits: int = 14, text: str = "text"
    ) -> ImportanceModel:
        """Fit a hashed bag of unigrams and bigrams to all texts in each DataFrame.

        Each task returns at most one count per bucket. The target model is smoothed towards the raw model,
        so sparsely observed buckets have little influence and an empty target gives uniform weights.
        """
        target_counts, raw_counts = (
            _bucket_counts(docs.select(utf8(text)), hash_bits) for docs in (target, raw)
        )
        num_buckets = 1 << hash_bits
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
        target_probs = (target_counts + num_buckets * raw_probs) / (
            target_counts.sum() + num_buckets
        )
        return cls(np.log(target_probs / raw_probs))


def with_importance(
    docs: DataFrame, model: ImportanceModel, text: str = "text"
) -> DataFrame:
    """Add ``n_features`` and ``log_weight`` for each full text, overwriting any columns of those names.

    The weight is the text's likelihood ratio under the two models and is not normalized by text length.
    Null and empty texts have no features and a null weight.
    """
    hash_bits = len(model.log_ratios).bit_length() - 1

    def compute_log_weights(texts: TextBatch) -> Columns:
        text_indices, buckets = _extract_features(texts, hash_bits)
        counts = np.bincount(text_indices, minlength=len(texts))
        log_weights = np.bincount(text_indices, model.log_ratios[buckets], len(texts))
        return [counts, pa.array(log_weights, pa.float64(), mask=counts == 0)]

    return with_measures(
        docs, text, "n_features long, log_weight double", compute_log_weights
    )


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0, text: str = "text"
) -> DataFrame:
    """Sample ``k`` documents without replacement, in proportion to their importance weights.

    Returns one row per input row with doc_id, n_features, log_weight, ``sample_key`` (the log weight plus
    Gumbel noise seeded by doc_id), ``place`` (the rank by descending key) and a ``kept`` flag. Ranking is
    a range-partitioned sort of these narrow rows, so ``k`` may cover most of the corpus.

    Texts without features rank last and are never selected. Ties are broken by ascending doc_id; duplicate
    rows each get their own rank.
    """
    weighted = with_importance(
        docs.select("doc_id", col(text).alias("text")), model
    ).drop("text")
    keyed = stage(
        weighted.withColumn(
            "sample_key", col("log_weight") - log(-log(uniform(seed, "doc_id")))
        )
    )
    ranked = rank_all(
        keyed.frame, [desc_nulls_last("sample_key"), asc_nulls_last("doc_id")]
    ).frame
    return ranked.withColumn(
        "kept", (col("place") <= k) & col("sample_key").isNotNull()
    )


def _extract_features(
    texts: TextBatch, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    byte_classes = np.frombuffer(texts.joined.translate(_BYTE_KINDS), np.uint8)
    boundaries = np.flatnonzero(np.diff(byte_classes, prepend=np.uint8(0)) != 0)
    start_indices = np.flatnonzero(byte_classes[boundaries])
    tokens = TextSpans(texts, boundaries[start_indices], boundaries[start_indices + 1])
    codes, dictionary = dictionary_encode(tokens.cut_from(texts.joined))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )[codes]
    hashes[_flag_periodic_repeats(tokens, codes.astype(np.int32))] = _REPEAT_HASH
    same_text = tokens.owner[1:] == tokens.owner[:-1]
    bigram_hashes = (hashes[:-1] * _HASH_MULTIPLIER + hashes[1:])[same_text]
    buckets = np.concatenate((hashes, bigram_hashes)) >> np.uint64(64 - hash_bits)
    return np.concatenate((tokens.owner, tokens.owner[1:][same_text])), buckets.view(
        np.int64
    )


def _flag_periodic_repeats(tokens: TextSpans, codes: np.ndarray) -> np.ndarray:
    """Flag tokens that end a bigram which also occurs one and two periods earlier in the same text."""
    is_repeat = np.zeros(len(tokens), bool)
    for period in range(1, MAX_REPEAT_PERIOD + 1):
        same_token = codes[period:] == codes[:-period]
        same_bigram = same_token[1:] & same_token[:-1]
        starts = np.flatnonzero(same_bigram[period:] & same_bigram[:-period])
        ends = starts + 2 * period + 1
        is_repeat[ends[tokens.owner[starts] == tokens.owner[ends]]] = True
    return is_repeat


def _bucket_counts(texts: DataFrame, hash_bits: int) -> np.ndarray:
    num_buckets = 1 << hash_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for text_batch in iter_text_batches(batch[0]):
                counts += np.bincount(
                    _extract_features(text_batch, hash_bits)[1], minlength=num_buckets
                )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    totals = (
        map_batches(texts, "bucket int, n long", count_ngrams)
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), num_buckets)
