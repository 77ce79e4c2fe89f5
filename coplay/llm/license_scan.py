"""Licence notice detection using a positional index of each template's rarest words."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.batches import Columns, map_batches
from coplay.llm.license_templates import FAMILY_NAMES, TEMPLATES, LicenseTemplate
from coplay.llm.texts import TextBatch, iter_text_batches, utf8, with_measures

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

# A location packs the text index (high bits) and word position (low bits), so no phrase or window spans two texts.
_POSITION_BITS = 32
_PLACE_BITS = 44

# Maximum number of template words looked up at once.
_MAX_PROBES = 1 << 19

_COLUMNS = (
    "n_words long, mentions array<struct<label: string, start: long>>, "
    "notices array<struct<label: string, start: long, score: double>>"
)


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template encoded as word IDs, with normalized word weights and the offsets of its anchor words."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    anchors: np.ndarray
    required: list[np.ndarray]
    forbidden: list[np.ndarray]


class LicenseIndex:
    """An index of licence templates, with words weighted by inverse document frequency (IDF).

    A notice matches if the words found make up at least ``min_score`` of its weight. Each template's
    rarest words are indexed as anchors until the remaining words can't reach that score alone, so
    looking up only the anchors misses no match. Document frequencies cover the templates and, if given,
    every text in ``corpus``. The corpus is scanned once, collecting one count per vocabulary word.
    """

    def __init__(
        self,
        corpus: DataFrame | None = None,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        family_names: Mapping[str, str] = FAMILY_NAMES,
        min_score: float = 0.75,
        text: str = "text",
    ):
        phrases = [
            *family_names,
            *(
                phrase
                for t in templates
                for phrase in (t.text, *t.required, *t.forbidden)
            ),
        ]
        words = sorted({word for phrase in phrases for word in _split_words(phrase)})
        word_to_id = {word: word_id for word_id, word in enumerate(words)}

        def encode_phrase(phrase: str) -> np.ndarray:
            return np.array(
                [word_to_id[word] for word in _split_words(phrase)], np.int64
            )

        self.vocabulary = pa.array(words, pa.large_binary())
        self.least_score = min_score
        self.names = [
            (label, encode_phrase(name)) for name, label in family_names.items()
        ]
        frequencies = _document_frequencies(
            TextBatch([template.text.encode() for template in templates]),
            self.vocabulary,
        )
        if corpus is not None:
            frequencies += _corpus_frequencies(
                corpus.select(utf8(text)), self.vocabulary
            )
        idf = np.log1p(frequencies[-1] / np.maximum(frequencies[:-1], 1))

        self.entries = []
        for template in templates:
            word_ids = encode_phrase(template.text)
            weights = idf[word_ids] / idf[word_ids].sum()
            rarest_first = np.argsort(-weights, kind="stable")
            n_anchors = (
                np.searchsorted(np.cumsum(weights[rarest_first]), 1 - min_score + 1e-9)
                + 1
            )
            required, forbidden = (
                [*map(encode_phrase, group)]
                for group in (template.required, template.forbidden)
            )
            self.entries.append(
                _IndexedTemplate(
                    template.label,
                    word_ids,
                    weights,
                    rarest_first[:n_anchors],
                    required,
                    forbidden,
                )
            )


def find_licenses(
    docs: DataFrame, index: LicenseIndex, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, the ``mentions`` of licence names and the ``notices`` that match a template to ``docs``.

    Matching ignores ASCII case and punctuation, and positions are zero-based word offsets. ``mentions``
    lists every occurrence in order. ``notices`` holds the best match per label, with ties going to the
    earliest. Its score is the fraction of the template's weight that matched.

    Null and empty texts get a zero word count and empty arrays. Every row is scanned in full without a
    shuffle. Output columns overwrite input columns of the same name.
    """
    return with_measures(docs, text, _COLUMNS, lambda texts: _scan_texts(texts, index))


class _Occurrences:
    """A positional index of the vocabulary words in a batch of texts, sorted by word ID and location."""

    def __init__(self, texts: TextBatch, vocabulary: pa.Array):
        tokens = texts.runs(_WORD_BYTES)
        word_ids = (
            pc.index_in(tokens.cut_from(texts.joined.lower()), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        matched_indices = np.flatnonzero(word_ids >= 0)
        text_indices = tokens.owner[matched_indices]
        locations = (
            (text_indices << _POSITION_BITS)
            + matched_indices
            - tokens.bounds[text_indices]
        )
        self.n_words = tokens.counts
        self.keys = np.sort(
            (word_ids[matched_indices].astype(np.int64) << _PLACE_BITS) + locations
        )

    def of_word(self, word_id: int) -> np.ndarray:
        start, end = self.keys.searchsorted(
            [word_id << _PLACE_BITS, (word_id + 1) << _PLACE_BITS]
        )
        return self.keys[start:end] - (word_id << _PLACE_BITS)

    def has(
        self, word_ids: np.ndarray, locations: np.ndarray, slop: int = 0
    ) -> np.ndarray:
        """Return whether each word occurs within ``slop`` positions of its expected location."""
        lookup_keys = (word_ids << _PLACE_BITS) + locations
        return _any_between(self.keys, lookup_keys - slop, lookup_keys + slop)

    def of_phrase(self, phrase: np.ndarray) -> np.ndarray:
        starts = self.of_word(phrase[0])
        for offset in range(1, len(phrase)):
            starts = starts[self.has(phrase[offset], starts + offset)]
        return starts


def _any_between(
    sorted_values: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    return sorted_values.searchsorted(lower) < sorted_values.searchsorted(
        upper, side="right"
    )


def _split_words(phrase: str) -> list[bytes]:
    return re.findall(b"[%b]+" % _WORD_BYTES, phrase.encode().lower())


def _document_frequencies(texts: TextBatch, vocabulary: pa.Array) -> np.ndarray:
    """Return the document frequency of each word, followed by the total number of texts."""
    word_text_pairs = np.unique(_Occurrences(texts, vocabulary).keys >> _POSITION_BITS)
    word_ids = word_text_pairs >> (_PLACE_BITS - _POSITION_BITS)
    return np.append(np.bincount(word_ids, minlength=len(vocabulary)), len(texts))


def _corpus_frequencies(corpus: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    n_bins = len(vocabulary) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = (
            _document_frequencies(texts, vocabulary)
            for batch in batches
            for texts in iter_text_batches(batch[0])
        )
        yield [np.arange(n_bins), sum(partial_counts, np.zeros(n_bins, np.int64))]

    counts = (
        map_batches(corpus, "word int, n long", count_partition)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        counts["word"].to_numpy(), counts["n"].to_numpy(), n_bins
    ).astype(np.int64)


def _find_template_matches(
    occurrences: _Occurrences, template: _IndexedTemplate, min_score: float
) -> Iterator[tuple[int, float, float]]:
    """Yield (start location, proximity score, exact-position score) for each match of ``template``."""
    starts = np.unique(
        np.concatenate(
            [
                occurrences.of_word(template.words[offset]) - offset
                for offset in template.anchors
            ]
        )
    )
    if not len(starts):
        return
    # Allow for inserted or deleted words, such as a copyright holder's name, which shift later positions.
    length = len(template.words)
    slop = 2 + length // 8
    for phrase in template.required:
        starts = starts[
            _any_between(
                occurrences.of_phrase(phrase),
                starts - slop,
                starts + length - len(phrase) + slop,
            )
        ]
    for phrase in template.forbidden:
        starts = starts[
            ~_any_between(
                occurrences.of_phrase(phrase), starts, starts + length + 2 * slop
            )
        ]
    for block in np.array_split(starts, len(starts) * length // _MAX_PROBES + 1):
        locations = block[:, None] + np.arange(length)
        scores, exact_scores = (
            (
                occurrences.has(template.words, locations, tolerance) @ template.weights
            ).round(6)
            for tolerance in (slop, 0)
        )
        yield from zip(
            *(
                column[scores >= min_score].tolist()
                for column in (block, scores, exact_scores)
            )
        )


def _scan_texts(texts: TextBatch, index: LicenseIndex) -> Columns:
    occurrences = _Occurrences(texts, index.vocabulary)
    mentions = [[] for _ in texts.values]
    best_matches = [{} for _ in texts.values]
    name_matches = (
        (location, label)
        for label, name in index.names
        for location in occurrences.of_phrase(name).tolist()
    )
    for location, label in sorted(name_matches):
        row, start = divmod(location, 1 << _POSITION_BITS)
        mentions[row].append((label, start))
    for template in index.entries:
        for location, score, exact_score in _find_template_matches(
            occurrences, template, index.least_score
        ):
            # A notice missing its leading words can start before its text, so derive the row from its end.
            row = (location + len(template.words)) >> _POSITION_BITS
            match = (score, exact_score, -max(location - (row << _POSITION_BITS), 0))
            best_matches[row][template.label] = max(
                best_matches[row].get(template.label, match), match
            )
    notices = [
        [
            (label, -neg_start, score)
            for label, (score, _, neg_start) in sorted(by_label.items())
        ]
        for by_label in best_matches
    ]
    return [occurrences.n_words, mentions, notices]
