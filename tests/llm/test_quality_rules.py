"""Test word statistics against a Python reference, and filtering by compression ratio bands."""

import base64
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from coplay.llm.quality_rules import (
    QualityRules,
    fit_bands,
    apply_quality_rules,
    measure_quality,
)
from coplay.llm.queries import compression_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    read_input_texts,
    collect_sorted,
    prose,
    write_documents,
)


def reference_quality_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def generate_random_text(num_words):
    # Synthetic test data generated from random bytes.
    rng = random.Random(num_words)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(num_words)
    )


def test_word_statistics_match_python_reference(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_input_texts(small_dir),
        prose(0, 250_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted(compression_quality(spark, write_documents(tmp_path, texts)))
    assert [row[1:7] for row in rows] == [
        reference_quality_stats(text or "") for text in texts
    ]
    assert not any(row.kept for row in rows if row.base_failed)


def test_each_rule_reports_its_rejection_reason(spark):
    repetitive_text = " ".join(
        f"a-long-and-always-equal-prefix-{i}" for i in range(300)
    )
    cases = {
        prose(1, 60): None,
        prose(2, 20_000): None,
        None: "too_short",
        prose(3, 49): "too_short",
        prose(4, 40) * 3: "repeated_words",
        repetitive_text: "repetitive",
        generate_random_text(200): "incompressible",
        # The repetitive and random halves offset each other in the document-level compression ratio.
        f"{repetitive_text} {generate_random_text(330)}": "stray_chunks",
    }
    rows = collect_sorted(apply_quality_rules(measure_quality(documents(spark, cases))))
    assert [row.reason for row in rows] == list(cases.values())
    assert [row.kept for row in rows] == [reason is None for reason in cases.values()]


def test_high_quality_documents_pass_compression_bands(spark, medium_dir):
    high_quality_ids = {
        row["doc_id"]
        for row in read_input_rows(medium_dir, "labels")
        if row["quality"] == 1
    }
    rows = compression_quality(spark, medium_dir).collect()
    assert all(
        row.kept
        for row in rows
        if row.doc_id in high_quality_ids and not row.base_failed
    )
    assert any(row.reason == "repetitive" for row in rows)


def get_rejection_reasons(spark, corpus, texts):
    rules = fit_bands(measure_quality(documents(spark, corpus)))
    return [
        row.reason
        for row in collect_sorted(
            apply_quality_rules(measure_quality(documents(spark, texts)), rules)
        )
    ]


def test_fitted_bands_accept_only_in_distribution_text(spark):
    corpus = [generate_random_text(400)[:length] for length in range(500, 9000, 10)]
    assert get_rejection_reasons(
        spark, corpus, [generate_random_text(205), prose(5, 900)]
    ) == [None, "repetitive"]
    assert (
        fit_bands(measure_quality(documents(spark, [None, "", prose(0)])))
        == QualityRules()
    )


def make_metrics_df(spark, length_ratio_pairs):
    rows = [(length, ratio, 100, 0, 1024, []) for length, ratio in length_ratio_pairs]
    base_schema = "n_bytes long, ratio double, n_words long, n_repeat_words long, chunk_bytes long"
    return spark.createDataFrame(rows, f"{base_schema}, chunk_ratios array<float>")


def usual(length, share=1.0):
    return length, share * 0.5 * (length / 2000) ** -0.05


@pytest.mark.parametrize(
    "lengths",
    [[int(500 * 1.04**step) for step in range(100)], range(1000, 9000, 10)],
    ids=["sparse", "dense"],
)
def test_fitted_bands_apply_to_rare_lengths(spark, lengths):
    rules = fit_bands(make_metrics_df(spark, map(usual, lengths)))
    cases = [
        usual(length, share)
        for length in (300, 3000, 45_000, 10**6)
        for share in (1.0, 0.7)
    ]
    assert [
        row.reason
        for row in apply_quality_rules(make_metrics_df(spark, cases), rules).collect()
    ] == [None, "repetitive"] * 4


def test_prose_between_and_beyond_fitted_lengths_is_accepted(spark):
    corpus = [
        prose(length, 3000)[:length]
        for length in (*range(20, 60), *range(7000, 9000, 50))
    ]
    assert (
        get_rejection_reasons(
            spark,
            corpus,
            [prose(0, num_words) for num_words in (60, 150, 500, 1200, 30_000)],
        )
        == [None] * 5
    )


def test_duplicates_do_not_skew_fitted_bands(spark):
    padded_text = prose(0, 300).replace(" ", " | | ")
    corpus = [prose(seed, seed) for seed in range(300, 700)] + [padded_text] * 1000
    assert get_rejection_reasons(spark, corpus, [prose(0, 450), padded_text]) == [
        None,
        "repetitive",
    ]


def test_band_limits_are_interpolated_in_range_and_clamped_outside(spark):
    lengths_df = spark.createDataFrame(
        [(0,), (16,), (64,), (256,), (10**9,)], "n_bytes long"
    )
    actual = lengths_df.select(
        *QualityRules(bands=((16, 0.5, 2.0), (256, 0.25, 1.0))).band("n_bytes")
    ).collect()
    assert actual == [(0.5, 2.0), (0.5, 2.0), (0.375, 1.5), (0.25, 1.0), (0.25, 1.0)]


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    # Synthetic text with deliberately invalid UTF-8.
    malformed_df = spark.range(1).select(
        lit(b"ab\xff \x80").cast("string").alias("text")
    )
    assert measure_quality(malformed_df).select("n_words", "word_chars").first() == (
        2,
        4,
    )
