"""Test importance weights against unhashed feature counts, and resampling by those weights."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from coplay.llm.importance import (
    MAX_REPEAT_PERIOD,
    ImportanceModel,
    resample,
    with_importance,
)
from coplay.llm.queries import importance_sample, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    collect_sorted,
    prose,
)


def extract_features(text):
    tokens = re.findall(r"[!-/:-@\[-`{-~]+|[^!-/:-@\[-`{-~\s]+", text or "", re.ASCII)
    bigrams = list(zip([None, *tokens], tokens))

    def is_periodic_repeat(i):
        periods = range(1, min(MAX_REPEAT_PERIOD, i // 2) + 1)
        return any(
            bigrams[i] == bigrams[i - period] == bigrams[i - 2 * period]
            for period in periods
        )

    masked_tokens = [
        " " if is_periodic_repeat(i) else token for i, token in enumerate(tokens)
    ]
    return [*masked_tokens, *zip(masked_tokens, masked_tokens[1:])]


def test_weights_match_unhashed_likelihood_ratio(spark):
    target = ["a good text, good é", "a text."] * 400
    num_buckets = 1 << 18
    raw = [*target, *["buy!!! now", "a buy"] * 900]
    target_counts, raw_counts = (
        Counter(feature for text in texts for feature in extract_features(text))
        for texts in (target, raw)
    )

    def log_ratio(feature):
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[feature] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    model = ImportanceModel.fit(
        documents(spark, target), documents(spark, raw), hash_bits=18
    )
    docs = documents(
        spark, [*raw[:2], *raw[-2:], "good text " * 300_000, *EDGE_CASE_TEXTS]
    )
    for row in with_importance(docs, model).collect():
        feature_counts = Counter(extract_features(row.text))
        expected_log_weight = sum(
            count * log_ratio(feature) for feature, count in feature_counts.items()
        )
        assert row.n_features == feature_counts.total()
        assert row.log_weight == (
            pytest.approx(expected_log_weight) if feature_counts else None
        )


def test_keyword_stuffed_text_has_lower_weight_than_prose(spark):
    target = [prose(seed) for seed in range(300)]
    stuffed_texts = [
        " ".join(target[0].split()[:num_words] * 40) for num_words in (1, 2, 5, 20)
    ]
    raw = [*target, *stuffed_texts, *(prose(seed, lang="fi") for seed in range(300))]
    model = ImportanceModel.fit(documents(spark, target), documents(spark, raw))
    held_out = [prose(1000), prose(1001, words=100_000)]
    weights = [
        row.log_weight
        for row in collect_sorted(
            with_importance(documents(spark, [*held_out, *stuffed_texts]), model)
        )
    ]
    assert min(weights[:2]) > 0 > max(weights[2:])


def test_resample_uses_all_features_of_long_text(spark):
    docs = documents(
        spark, [" ".join(map(str, range(num_tokens))) for num_tokens in (300, 3000)]
    )
    rows = collect_sorted(resample(docs, ImportanceModel(np.ones(256)), 1))
    assert [(row.log_weight, row.kept) for row in rows] == [(599, False), (5999, True)]


def test_repeat_detection_does_not_cross_document_boundaries(spark):
    docs = documents(spark, ["a b", "", "a b"] * 10)
    model = ImportanceModel(np.random.default_rng(0).normal(size=256))
    assert (
        len(
            {
                row.log_weight
                for row in with_importance(docs, model).filter("text != ''").collect()
            }
        )
        == 1
    )


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs = documents(spark, ["light", "heavy"] * 10_000)
    model = ImportanceModel.fit(
        documents(spark, ["light", "heavy", "heavy", "heavy"] * 5000), docs, hash_bits=8
    )
    rows = resample(docs, model, 1000).collect()
    assert [row.place for row in sorted(rows, key=lambda row: -row.sample_key)] == list(
        range(1, 20_001)
    )
    high_weight_flags = [row.doc_id % 2 for row in rows if row.kept]
    assert len(high_weight_flags) == 1000 and np.mean(
        high_weight_flags
    ) == pytest.approx(0.75, abs=0.04)
    assert sorted(resample(docs.repartition(5), model, 1000).collect()) == sorted(rows)


def test_texts_without_features_are_never_sampled(spark):
    docs = documents(spark, [None, " ", prose(0)])
    rows = collect_sorted(
        resample(docs.union(docs), ImportanceModel.fit(docs.limit(0), docs), 5)
    )
    assert [(row.kept, row.log_weight) for row in rows] == [(False, None)] * 4 + [
        (True, 0)
    ] * 2


def test_sampling_generalizes_to_held_out_labels(spark, medium_dir, tmp_path):
    read_corpus_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_corpus_table(spark, medium_dir, "labels").filter(
        "doc_id % 3 > 0"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    kept_by_id = {
        row.doc_id: row.kept
        for row in importance_sample(spark, str(tmp_path)).collect()
    }
    held_out = [
        row for row in read_input_rows(medium_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    false_positive_rate, recall = (
        np.mean(
            [kept_by_id[row["doc_id"]] for row in held_out if row["quality"] == quality]
        )
        for quality in (0, 1)
    )
    assert recall >= 0.95 and false_positive_rate <= 0.15
