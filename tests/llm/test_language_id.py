"""Test character models against reference Kneser-Ney, and language ID on held-out texts and unknown languages."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from coplay.llm.kneser_ney import ALPHABET_SIZE, CharacterModel, surprisal
from coplay.llm.language_id import TrainingConfig, identify_language, train_languages
from coplay.llm.queries import predicted_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    collect_sorted,
    prose,
)


def to_codepoint_matrix(ngrams):
    return np.array(
        [[ord(character) for character in ngram] for ngram in ngrams], np.uint32
    )


def extract_ngrams(text, order):
    return [text[i : i + order] for i in range(len(text) - order + 1)]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(successor_counts) * lower_order_prob
        )
        / sum(successor_counts)
        if successor_counts
        else lower_order_prob
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (prose(seed, 40 + seed, lang), lang)
        for lang in ("en", "de")
        for seed in range(120)
    ]
    rows += [(None, "en"), (prose(0, 99, "fi"), None), ("123", "xx")]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def models(labelled):
    return train_languages(labelled)


def test_conditional_probabilities_sum_to_one():
    counts = Counter(extract_ngrams(prose(0), 3))
    model = CharacterModel(to_codepoint_matrix(counts), np.array(list(counts.values())))
    for context in ("th", "zh", "zz"):
        ngrams = np.column_stack(
            (
                to_codepoint_matrix([context] * ALPHABET_SIZE),
                np.arange(ALPHABET_SIZE, dtype=np.uint32),
            )
        )
        assert np.exp2(-surprisal([model], ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_cross_entropy_matches_reference_kneser_ney(spark):
    trained_models = train_languages(
        documents(spark, ["The cat, the hat.", "  that CAT sat", "Été at 9"]),
        TrainingConfig(order=3),
    )
    normalized_texts = ("the cat the hat", "that cat sat", "été at")
    counts = Counter(
        ngram for text in normalized_texts for ngram in extract_ngrams(f"  {text} ", 3)
    )
    rows = collect_sorted(
        identify_language(documents(spark, ["THE rat!", "¿é 日 sat"]), trained_models)
    )
    for row, text in zip(rows, ("the rat", "é 日 sat")):
        surprisals = [
            -math.log2(reference_probability(counts, ngram))
            for ngram in extract_ngrams(f"  {text} ", 3)
        ]
        assert (row.cross_entropy, row.n_scored) == (
            pytest.approx(np.mean(surprisals), rel=1e-6),
            len(surprisals),
        )


def test_held_out_documents_are_classified_correctly_and_accepted(spark, medium_dir):
    lang_by_id = {row["doc_id"]: row["lang"] for row in read_input_rows(medium_dir)}
    rows = predicted_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        np.mean([row.lang_pred == lang_by_id[row.doc_id] for row in held_out]) >= 0.98
    )
    assert np.mean([row.rejected for row in held_out]) <= 0.02


def test_unknown_language_is_rejected(spark, models):
    texts = [
        prose(500, num_words, lang)
        for lang in ("en", "de", "fi")
        for num_words in (8, 300)
    ]
    rows = collect_sorted(identify_language(documents(spark, texts), models))
    assert models.languages == ["de", "en"]
    assert [None if row.rejected else row.lang_pred for row in rows] == [
        "en",
        "en",
        "de",
        "de",
        None,
        None,
    ]
    assert min(row.score for row in rows[:4]) > 0.5 > max(row.score for row in rows[4:])


def test_long_text_is_scored_without_truncation(spark, models):
    text = prose(0, 1000, "en") * 150 + prose(0, 1000, "de") * 300
    row = (
        identify_language(documents(spark, [text]), models)
        .select("lang_pred", "n_scored")
        .first()
    )
    assert row == ("de", len(text.replace(",", "").replace(".", "")))


def test_only_texts_without_letters_are_undetermined(spark, models):
    for row in identify_language(
        documents(spark, [*EDGE_CASE_TEXTS, "́"]), models
    ).collect():
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in models.languages
        else:
            assert (row.lang_pred, row.score, row.rejected, row.cross_entropy) == (
                "und",
                0,
                True,
                None,
            )


def test_small_max_grams_does_not_change_results(spark, labelled, models, limits):
    join_based_models = train_languages(labelled, TrainingConfig(max_grams=400))
    texts = [
        prose(501, 50, "de"),
        prose(501, 50, "en"),
        prose(501, 50, "fi"),
        prose(0, 1000) * 400,
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = documents(spark, texts).selectExpr(
        "doc_id", "text", "'replaced' AS score", "source AS piece"
    )
    rows, expected = (
        collect_sorted(identify_language(docs, model_set).drop("text"))
        for model_set in (join_based_models, models)
    )
    assert [(row.lang_pred, row.rejected) for row in rows[:2]] == [
        ("de", False),
        ("en", False),
    ]
    assert rows == expected
    assert (
        not join_based_models.models
        and identify_language(docs.limit(0), join_based_models).isEmpty()
    )


def test_join_based_models_retain_rare_ngrams_of_large_alphabet(spark):
    # Synthetic text of random CJK ideographs.
    codepoints = np.random.default_rng(0).choice(
        [*range(0x4E00, 0x4E20), *range(0x20000, 0x20020)], 600
    )
    text = "".join(map(chr, codepoints))
    docs = documents(spark, [text], "zh").union(documents(spark, ["one row"], "en"))
    row = identify_language(
        documents(spark, [text[100:140]]),
        train_languages(docs, TrainingConfig(3, max_grams=10)),
    ).first()
    counts = Counter(extract_ngrams(f"  {text} ", 3))
    surprisals = [
        -math.log2(reference_probability(counts, ngram))
        for ngram in extract_ngrams(f"  {text[100:140]} ", 3)
    ]
    assert (row.lang_pred, row.cross_entropy) == (
        "zh",
        pytest.approx(np.mean(surprisals), rel=1e-6),
    )


def test_language_ties_are_broken_alphabetically(spark):
    trained_models = train_languages(
        documents(spark, ["same words"], "b").union(
            documents(spark, ["same words"], "a")
        )
    )
    assert (
        identify_language(documents(spark, ["same"]), trained_models).first().lang_pred
        == "a"
    )


def test_unlabelled_training_data_rejects_only_texts_without_letters(spark):
    docs = documents(spark, ["some words", "123", None], lang=None)
    rows = collect_sorted(identify_language(docs, train_languages(docs)))
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("und", False),
        ("und", True),
        ("und", True),
    ]
