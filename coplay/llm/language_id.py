"""Language identification: pick the language whose character n-gram model has the lowest cross-entropy on a text."""

from __future__ import annotations

import unicodedata
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    percentile,
    sqrt,
    struct,
)

from coplay.batches import Columns, map_batches, map_cogroups
from coplay.llm.kneser_ney import (
    CharacterModel,
    estimate_entries,
    build_partial_models,
    hash_grams,
    get_required_hashes,
    surprisal,
)
from coplay.llm.sampling import uniform
from coplay.llm.texts import (
    PIECE_BYTES,
    TextBatch,
    byte_strings,
    dictionary_encode,
    lengths_to_offsets,
    iter_text_batches,
    utf8,
    with_measures,
)
from coplay.staging import MaterializedFrame, by_size, stage

UNDETERMINED = "und"

# The standard deviation of cross-entropy for texts of n characters is proportional to sqrt(1 + _NOISY_LENGTH / n).
_NOISY_LENGTH = 200
# Number of distinct n-grams above which a task flushes its partial counts.
_TASK_GRAMS = 200_000
_SPACE = ord(" ")
_COLUMNS = "lang_pred string, score double, rejected boolean, cross_entropy double, n_scored long"


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the models and calibrating their rejection thresholds."""

    order: int = 4
    # Models with up to this many n-grams in total are sent to every task. Larger ones use a join, with the same results.
    max_grams: int = 1_000_000
    # Fraction of texts held out to calibrate rejection. They are scored by models trained without them.
    calibration_share: float = 0.125
    # Target false rejection rate on a language's own texts.
    false_rejection: float = 0.001
    # Minimum rejection margin, in bits per character above the language's median.
    least_margin: float = 1.0


@dataclass(frozen=True)
class LanguageModels:
    """The model, median cross-entropy and rejection margin for each language, sorted by language.

    Models too large for a single task are stored in the ``entries`` table, in which case ``models`` is empty.
    """

    languages: list[str]
    models: list[CharacterModel]
    order: int
    medians: np.ndarray
    margins: np.ndarray
    entries: MaterializedFrame | None = None


def train_languages(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
    lang: str = "lang",
) -> LanguageModels:
    """Count the character n-grams of every labelled text and build a calibrated model per language.

    Rows with no label or no letters contribute nothing, and rows are not deduplicated. A language
    too small to have any texts in the calibration holdout never rejects a text.
    """
    if config.order < 2:
        raise ValueError("order must be at least 2")
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), utf8(text).alias("text")
    ).dropna()
    # Split on a hash of the text so that duplicates cannot leak between the training and holdout sets.
    labelled = labelled.withColumn(
        "held_back", uniform(0, "text") < config.calibration_share
    )
    partial_counts = map_batches(
        labelled,
        "lang string, gram string, total long, early long",
        lambda batches: _count_grams(batches, config.order),
    )
    gram_counts = stage(
        partial_counts.groupBy("lang", "gram").agg(
            F.sum("total").alias("total"), F.sum("early").alias("early")
        )
    )
    if gram_counts.rows <= config.max_grams:
        counts = gram_counts.frame.toArrow()
        estimate = _estimate_models
    else:
        counts = gram_counts.frame
        estimate = _estimate_models_as_table

    calibration_models = estimate(counts, "early", config.order)
    medians, margins = _calibrate(
        labelled.filter("held_back"), calibration_models, config
    )
    return replace(
        estimate(counts, "total", config.order), medians=medians, margins=margins
    )


def identify_language(
    docs: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, a ``score`` from 0 to 1 and a ``rejected`` flag to ``docs``.

    ``cross_entropy`` is the predicted language's bits per character over the ``n_scored`` characters of
    the full text, after lowercasing and collapsing word separators to a single space. A text is rejected
    as matching no known language if this exceeds the calibrated threshold for its length.

    Null texts and texts with no letters are labelled ``und`` and rejected with score 0. If no languages
    were trained, all other texts are also ``und`` but not rejected. Ties go to the language that sorts first.
    Each row is scored independently on its text alone. Output columns overwrite input columns of the same name.
    With table-backed models, the rows are materialized and scored eagerly.
    """
    if models.entries is not None:
        return _identify_by_join(
            docs, models.entries, replace(models, entries=None), text
        )
    return with_measures(docs, text, _COLUMNS, lambda texts: _identify(texts, models))


class _NormalizedTexts:
    """Texts as lowercase code points, with a space after each word and padding so no n-gram spans two texts."""

    def __init__(self, texts: TextBatch, order: int):
        decoded = [value.decode() for value in texts.values]
        code_points = np.frombuffer(
            " ".join([*decoded, ""]).encode("utf-32-le"), np.uint32
        )
        fold_table = np.zeros(code_points.max() + 1, np.uint32)
        alphabet = [
            *range(min(len(fold_table), 0x100)),
            *np.unique(code_points[code_points >= 0x100]).tolist(),
        ]
        fold_table[alphabet] = [
            self._folded(chr(code_point)) for code_point in alphabet
        ]
        code_points = fold_table.take(code_points)

        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        starts = lengths_to_offsets([len(text) + 1 for text in decoded])[:-1]
        self.order = order
        self.has_letter = np.array([any(map(str.isalpha, text)) for text in decoded])
        self.lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        self.symbols = np.insert(
            code_points[keep_mask],
            np.repeat(lengths_to_offsets(self.lengths), order - 1),
            _SPACE,
        )
        # An n-gram belongs to a text if it ends in that text or in its trailing padding.
        self.bounds = lengths_to_offsets(self.lengths + order - 1)

    @staticmethod
    def _folded(character: str) -> int:
        return (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _SPACE
        )

    def blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (start offset, dictionary code per position, n-gram per code, non-padding mask) for each block."""
        windows = np.lib.stride_tricks.sliding_window_view(self.symbols, self.order)
        for start in range(0, len(windows), 2 * PIECE_BYTES):
            block = windows[start : start + 2 * PIECE_BYTES]
            codes, distinct_hashes = dictionary_encode(hash_grams(block))
            position_by_code = np.empty(len(distinct_hashes), np.int32)
            position_by_code[codes] = np.arange(len(block), dtype=np.int32)
            grams = block[position_by_code]
            yield start, codes, grams, (grams[:, -2:] != _SPACE).any(axis=1)


def _count_grams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    """Count n-grams per language, both with (``total``) and without (``early``) the holdout texts.

    Counts are pre-aggregated within the task and flushed early only if there are too many distinct n-grams.
    """
    buffer: list[pa.Table] = []
    for partial_counts in _iter_partial_counts(batches, order):
        buffer.append(partial_counts)
        if sum(map(len, buffer)) > 2 * _TASK_GRAMS:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0]) > _TASK_GRAMS:
                yield _decode_gram_counts(buffer.pop(), order)
    if buffer:
        yield _decode_gram_counts(_merge_counts(buffer), order)


def _iter_partial_counts(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.Table]:
    for batch in batches:
        for lang, is_holdout in product(batch["lang"].unique(), (False, True)):
            row_mask = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["held_back"], is_holdout)
            )
            for texts in iter_text_batches(batch["text"].filter(row_mask)):
                for _, codes, grams, non_padding in _NormalizedTexts(
                    texts, order
                ).blocks():
                    counts = np.bincount(codes)[non_padding]
                    packed_grams = byte_strings(
                        grams[non_padding].tobytes(),
                        np.arange(len(counts) + 1) * order * grams.itemsize,
                    )
                    columns = [
                        pa.repeat(lang, len(counts)),
                        packed_grams,
                        counts,
                        counts * (not is_holdout),
                    ]
                    yield pa.table(columns, ["lang", "gram", "total", "early"])


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(partial_counts).group_by(
        ["lang", "gram"], use_threads=False
    )
    return groups.aggregate([("total", "sum"), ("early", "sum")]).rename_columns(
        partial_counts[0].column_names
    )


def _decode_gram_counts(gram_counts: pa.Table, order: int) -> Columns:
    lang, packed_grams, *counts = (
        column.combine_chunks() for column in gram_counts.columns
    )
    return [
        lang,
        np.frombuffer(b"".join(packed_grams.to_pylist()), f"U{order}").tolist(),
        *counts,
    ]


def _estimate_models(counts: pa.Table, column: str, order: int) -> LanguageModels:
    """Estimate models from one column of ``counts``. They reject nothing until calibrated."""
    languages = sorted(counts["lang"].unique().to_pylist())
    models = []
    for lang in languages:
        lang_counts = counts.filter(
            pc.and_(pc.equal(counts["lang"], lang), pc.greater(counts[column], 0))
        )
        grams = (
            np.array(lang_counts["gram"].to_pylist(), f"U{order}")
            .view(np.uint32)
            .reshape(-1, order)
        )
        models.append(CharacterModel(grams, lang_counts[column].to_numpy()))
    return LanguageModels(
        languages,
        models,
        order,
        np.zeros(len(languages)),
        np.full(len(languages), np.inf),
    )


def _estimate_models_as_table(
    counts: DataFrame, column: str, order: int
) -> LanguageModels:
    """Estimate the same models as :func:`_estimate_models`, but compute and store them in Spark."""
    languages = sorted(lang for (lang,) in counts.select("lang").distinct().collect())
    observed_counts = counts.selectExpr(
        "lang AS name", "gram", f"{column} AS n"
    ).filter("n > 0")
    entries = estimate_entries(observed_counts, languages, order)
    return LanguageModels(
        languages,
        [],
        order,
        np.zeros(len(languages)),
        np.full(len(languages), np.inf),
        entries,
    )


def _calibrate(
    holdout_docs: DataFrame, models: LanguageModels, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's median holdout cross-entropy and the margin that meets the false rejection rate."""
    correct_predictions = identify_language(holdout_docs, models).filter(
        "lang_pred = lang AND cross_entropy IS NOT NULL"
    )
    scored = stage(
        correct_predictions.select("lang", "cross_entropy", "n_scored").distinct()
    ).frame
    # Rounding keeps cardinality low, which bounds the aggregation state of the exact percentiles.
    lang_medians = stage(
        scored.groupBy("lang").agg(
            F.median(F.round("cross_entropy", 2)).alias("median")
        )
    )
    deviation = (col("cross_entropy") - col("median")) / sqrt(
        1 + _NOISY_LENGTH / col("n_scored")
    )
    margin_expr = percentile(F.round(deviation, 2), 1 - config.false_rejection)
    medians = models.medians.copy()
    margins = models.margins.copy()
    for lang, median, margin in (
        scored.join(lang_medians.lookup, "lang")
        .groupBy("lang", "median")
        .agg(margin_expr)
        .collect()
    ):
        lang_index = models.languages.index(lang)
        medians[lang_index], margins[lang_index] = median, max(
            margin, config.least_margin
        )
    return medians, margins


def _identify_by_join(
    docs: DataFrame, entries: MaterializedFrame, models: LanguageModels, text: str
) -> DataFrame:
    """Join each batch of texts to the distinct model entries it needs, then score it with those partial models."""

    def emit_join_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            pair
            for batch in batches
            for pair in zip(batch["piece"].to_pylist(), batch["text"].to_pylist())
        )
        for batch_id, batch_rows in groupby(rows, itemgetter(0)):
            normalized = _NormalizedTexts(
                TextBatch([value for _, value in batch_rows]), models.order
            )
            for section, blocks in enumerate(
                zip(
                    *(
                        get_required_hashes(grams)
                        for _, _, grams, _ in normalized.blocks()
                    )
                )
            ):
                hashes = pc.unique(np.concatenate(blocks))
                yield [
                    np.full(len(hashes), batch_id),
                    np.full(len(hashes), section, np.int32),
                    hashes,
                ]

    def score_batch(batch: pa.Table, batch_entries: pa.Table) -> Columns:
        partial_models = replace(
            models,
            models=build_partial_models(
                batch_entries, len(models.languages), models.order
            ),
        )
        return [
            batch["row"].to_numpy(),
            *_identify(TextBatch(batch["text"].to_pylist()), partial_models),
        ]

    row_id_col, offset_col, result_col = (f"_{uuid.uuid4().hex}" for _ in range(3))
    docs_with_offsets = with_measures(
        docs, text, f"{offset_col} long", lambda texts: [np.arange(len(texts))]
    )
    # Materialize so that row IDs are stable across reads. Each batch is identified by its first row's ID.
    docs_with_ids = by_size(
        docs_with_offsets.withColumn(row_id_col, monotonically_increasing_id())
    )
    first_row_id = col(row_id_col) - col(offset_col)
    batched_texts = docs_with_ids.select(
        first_row_id.alias("piece"),
        col(row_id_col).alias("row"),
        utf8(text).alias("text"),
    )
    join_keys = map_batches(
        batched_texts, "piece long, section int, hash long", emit_join_keys
    )
    matched_entries = join_keys.join(entries.lookup, ["section", "hash"])
    scored = map_cogroups(
        batched_texts,
        matched_entries,
        "piece",
        f"{row_id_col} long, {_COLUMNS}",
        score_batch,
    )
    output_cols = scored.columns[1:]
    joined = docs_with_ids.join(
        stage(scored.select(row_id_col, struct(*output_cols).alias(result_col))).lookup,
        row_id_col,
    )
    return joined.withColumns(
        {name: col(result_col)[name] for name in output_cols}
    ).drop(row_id_col, offset_col, result_col)


def _identify(texts: TextBatch, models: LanguageModels) -> Columns:
    normalized = _NormalizedTexts(texts, models.order)
    n_texts = len(texts)
    if not models.languages:
        return [
            [UNDETERMINED] * n_texts,
            [0.0] * n_texts,
            ~normalized.has_letter,
            [None] * n_texts,
            normalized.lengths,
        ]
    bits = np.zeros((len(models.languages), n_texts))
    for start, codes, grams, non_padding in normalized.blocks():
        bounds = np.clip(normalized.bounds - start, 0, len(codes))
        text_indices = np.flatnonzero(np.diff(bounds))
        for lang_bits, gram_bits in zip(
            bits, surprisal(models.models, grams) * non_padding
        ):
            lang_bits[text_indices] += np.add.reduceat(
                gram_bits.take(codes), bounds[text_indices]
            )

    lengths = np.maximum(normalized.lengths, 1)
    entropies = bits / lengths
    best_lang = entropies.argmin(axis=0)
    min_entropy = entropies.min(axis=0)
    # Deviation relative to the margin: 0 at the language's median and 1 at the rejection threshold.
    deviation = (min_entropy - models.medians[best_lang]) / (
        models.margins[best_lang] * np.sqrt(1 + _NOISY_LENGTH / lengths)
    )
    # Characters aren't independent evidence, so scale the gap to other languages by the square root of the length.
    confidence = 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(axis=0)
    is_scorable = normalized.has_letter
    return [
        [
            models.languages[lang_index] if has_letter else UNDETERMINED
            for lang_index, has_letter in zip(best_lang, is_scorable)
        ],
        np.where(
            is_scorable, confidence * np.exp2(-np.maximum(deviation, 0) ** 2), 0.0
        ),
        ~is_scorable | (deviation > 1),
        pa.array(min_entropy, mask=~is_scorable),
        normalized.lengths,
    ]
