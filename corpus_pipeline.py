"""From raw documents to training tokens: known languages, no near-duplicates, no secrets, mixed and encoded.

Each stage takes the Spark session, the previous stage's output and the directory of input tables.
All stages except the last preserve their input columns, including any extra ones. Empty input
produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from coplay.llm.language_id import identify_language, train_languages
from coplay.llm.queries import (
    read_corpus_table,
    plan_standard_mix,
    load_standard_vocabulary,
    with_token_digests,
)
from coplay.llm.secret_samples import bootstrap_samples
from coplay.llm.secret_scan import RandomnessModel, redact_secrets
from coplay.llm.simhash import SimHashConfig, drop_near_duplicates
from coplay.session import build_session
from coplay.staging import scratch_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the language models and set ``lang`` to the predicted language.

    The models are trained on the labelled documents. Texts that are null or contain no letters are dropped.
    If no document is labelled, the remaining documents are kept as ``und``.
    """
    models = train_languages(docs)
    predicted_lang = col("lang_pred")
    return _apply_operator(
        docs,
        ["text"],
        lambda df: identify_language(df, models).filter("NOT rejected"),
        lang=predicted_lang,
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest doc_id, per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=4, max_distance=4))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute ``n_chars``. Rows without secrets are unchanged."""
    model = RandomnessModel.train(bootstrap_samples(docs))
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("n_chars"))
    return _apply_operator(
        docs, ["text", "n_chars"], lambda df: redact_secrets(df, model), n_chars=n_chars
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix, emitting each row zero, one or two times. Null counts as a separate source."""
    _, mix = plan_standard_mix(docs)
    return _apply_operator(docs, ["doc_id", "source"], mix.sample)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add digests of the token IDs and decoded bytes. Null text yields no tokens."""
    encoded_df = with_token_digests(docs, load_standard_vocabulary(spark))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("secret_scan", blank_out_secrets),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for index, (_, stage_fn) in enumerate(STAGES):
        docs = stage_fn(spark, scratch_table(docs) if index else docs, sf_dir)
    return docs


def _apply_operator(
    docs: DataFrame,
    input_cols: Collection[str],
    operator: Callable[[DataFrame], DataFrame],
    **overrides: Column,
) -> DataFrame:
    """Apply ``operator`` and select the original columns of ``docs``, replacing those named in ``overrides``.

    Columns not in ``input_cols`` are temporarily aliased so that the operator's outputs can't overwrite them.
    """
    aliases = [
        name if name in input_cols else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*aliases))
        .select(*map(overrides.get, docs.columns, aliases))
        .toDF(*docs.columns)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
