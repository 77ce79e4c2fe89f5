"""Test that each pipeline stage is applied and that clean documents pass through unchanged."""

import hashlib
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS, documents, read_input_rows, prose


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {
        doc_id: prose(doc_id, 400, ("en", "de")[doc_id % 2]) for doc_id in range(90)
    }
    # Fake token, not a real credential.
    text_with_secret = prose(90) + 'token = "3f9a1c77be20d4a65e8b90cd12ef3456"'
    rows = [
        (doc_id, text, ("en", "de")[doc_id % 2]) for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[0],
        (90, text_with_secret, None),
        (91, clean_texts[2], "en"),
        (92, clean_texts[4] + "then", "en"),
    ]
    rows += [
        (93, None, "en"),
        (94, "", None),
        (95, prose(0, 300, "fi"), None),
        (96, prose(96, 200_000), "en"),
    ]
    docs = spark.createDataFrame(
        [(*row, ("a", "b", None)[row[0] % 3], len(row[1] or "")) for row in rows],
        DOCUMENTS,
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("score", "row", "size", "epoch", "n_secrets")}
    )

    results = []
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(
            spark,
            spark.read.parquet(f"{tmp_path}/{len(results)}") if results else docs,
            "",
        ).write.parquet(f"{tmp_path}/{len(results) + 1}")
        results.append(spark.read.parquet(f"{tmp_path}/{len(results) + 1}").collect())
        assert name == "byte_level_bpe" or results[-1][0].__fields__ == docs.columns
    language_filtered, deduplicated, redacted, mixed, encoded = results

    assert {row.doc_id for row in language_filtered} == {*range(93), 96}
    assert sorted(row.doc_id for row in deduplicated) == [*range(91), 96]
    redacted_text = prose(90) + 'token = "[SECRET]"'
    assert set(redacted) - set(deduplicated) == {
        (90, redacted_text, "en", "a", len(redacted_text), *["mine"] * 5)
    }
    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    digests = Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == digests


def test_pipeline_upsamples_to_about_150_percent_of_input_words(spark, small_dir):
    word_counts = {
        row["doc_id"]: len(row["text"].split()) for row in read_input_rows(small_dir)
    }
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert (
        1.2
        < sum(word_counts[row.doc_id] for row in rows) / sum(word_counts.values())
        < 1.55
    )
    assert all(len(row.token_ids) == row.n_tokens > 0 for row in rows)


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
