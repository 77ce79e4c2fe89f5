"""Queries that run each corpus operator with its standard settings, given a SparkSession and an input directory."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from coplay import files
from coplay.llm.byte_pairs import Vocabulary, round_trip
from coplay.llm.importance import ImportanceModel, resample
from coplay.llm.language_id import identify_language, train_languages
from coplay.llm.license_scan import LicenseIndex, find_licenses
from coplay.llm.mixing import CorpusInventory, MixPlan, plan_mix
from coplay.llm.quality_rules import fit_bands, apply_quality_rules, measure_quality
from coplay.llm.sampling import bounded_sample
from coplay.llm.secret_samples import bootstrap_samples
from coplay.llm.simhash import near_duplicate_groups
from coplay.llm.texts import with_word_count
from coplay.llm.voronoi_join import quantize, top_inner_products
from coplay.llm.warc_reader import read_warc, resolve_revisits
from coplay.llm.warc_writer import PAGE_ID_FIELD, write_warc
from coplay.staging import stage

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Standard mix: source weights (assigned round-robin), size as a multiple of the corpus, and max epochs per source.
MIX_WEIGHTS = (5, 2, 1)
MIX_SIZE = 1.5
MIX_EPOCHS = 2

# Maximum number of labelled documents used to fit the target (high-quality text) model.
MAX_TARGET_DOCUMENTS = 100_000

# Pages have no fetch timestamp, and a fixed one keeps the archives reproducible.
FETCH_TIME = datetime(1970, 1, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_standard_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to the local path in $TOKENIZER_DIR."""
    tokenizer_dir = (
        tokenizer_dir or f"file:{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    )
    return Vocabulary.read(spark, f"{tokenizer_dir}/{VOCABULARY_FILE}")


def plan_standard_mix(docs: DataFrame) -> tuple[CorpusInventory, MixPlan]:
    """Return the corpus inventory, with sizes in words, and its standard mix plan."""
    inventory = CorpusInventory.of(
        with_word_count(docs.select("doc_id", "source", "text"), "size")
    )
    weights = inventory.weights_in_turn(MIX_WEIGHTS)
    return inventory, plan_mix(
        inventory, weights, MIX_SIZE * inventory.total, MIX_EPOCHS
    )


def with_token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add token_ids, n_tokens, and SHA-256 digests of the token ids and of their decoded bytes to ``docs``."""
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return round_trip(docs, vocabulary).withColumns(digests).drop("decoded")


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression ratio and filter result, using bands fitted to the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics_df = stage(measure_quality(docs).drop("text")).frame
    flagged_df = apply_quality_rules(metrics_df, fit_bands(metrics_df))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return flagged_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "ratio"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests for verifying the token ids and the decoding round trip."""
    encoded_df = with_token_digests(
        read_corpus_table(spark, data_dir, "documents"), load_standard_vocabulary(spark)
    )
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mentions, license notice labels and highest notice score."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return find_licenses(docs, LicenseIndex(docs)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels("mentions.label").alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it adds to the standard mix."""
    inventory, mix_plan = plan_standard_mix(
        read_corpus_table(spark, data_dir, "documents")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    mixed_df = mix_plan.with_copies(inventory.documents.frame)
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on the 75% of documents that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    predictions_df = identify_language(
        docs, train_languages(docs.filter(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting text labelled high quality, and whether it was sampled.

    The sampling fraction equals the fraction of labelled documents that are high quality.
    If there are no labels, the whole corpus is sampled.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels")
    high_quality_ids = labels.filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    target_ids = stage(
        bounded_sample(high_quality_ids, MAX_TARGET_DOCUMENTS, "doc_id", seed=1)
    )
    model = ImportanceModel.fit(
        docs.join(target_ids.lookup, "doc_id", "left_semi"), docs
    )
    (fraction,) = labels.agg(
        coalesce(avg((col("quality") == 1).cast("int")), lit(1.0))
    ).first()
    sampled_df = resample(docs, model, round(fraction * docs.count()))
    return sampled_df.select("doc_id", "kept", "log_weight", "sample_key", "place")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and return each page's payload size, digest and revisit target."""
    archive_dir = f"{files.create_scratch_dir(spark, 'warc')}/archives"
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir, FETCH_TIME)
    records = read_warc(spark, archive_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return resolve_revisits(records, "page_id", *payload_cols).select(
        "page_id",
        *(coalesce(col("original")[name], name).alias(name) for name in payload_cols),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for each vec_id divisible by 50, with vectors quantized to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)
