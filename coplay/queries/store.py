"""Maintenance and export queries for the recommendation store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.files import create_scratch_dir
from coplay.operators.store_audit import find_key_conflicts
from coplay.queries.inputs import Inputs
from coplay.sinks.search_index import BulkFiles, export_to_index
from coplay.sinks.serving import publish_changes, publish_user_documents
from coplay.sinks.store import RecommendationStore
from coplay.sinks.text_table import TextTable


def _build_populated_store(data: Inputs) -> RecommendationStore:
    store = RecommendationStore(data.spark, create_scratch_dir(data.spark, "store"))
    store.load(data.table("recomm_store"))
    return store


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recommendation batches into the store and return the latest row for each key."""
    inputs = Inputs(spark, data_dir)
    store = _build_populated_store(inputs)
    store.merge(inputs.table("recomm_batches"))
    return store.read()


def store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows older than 30 days from the store and return the remaining rows."""
    inputs = Inputs(spark, data_dir)
    store = _build_populated_store(inputs)
    store.expire(inputs.cutoff)
    return store.read()


def store_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of inserts, updates and deletes that syncs a replica after a merge with expiry."""
    inputs = Inputs(spark, data_dir)
    store = _build_populated_store(inputs)
    previous_snapshot = store.read()
    store.merge(inputs.table("recomm_batches"), inputs.cutoff)
    return publish_changes(
        previous_snapshot, store.read(), create_scratch_dir(spark, "changes")
    )


def store_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key collisions and user-game pairs with multiple keys across the store and the recommendation batches."""
    inputs = Inputs(spark, data_dir)
    return find_key_conflicts(
        inputs.table("recomm_store").union(inputs.table("recomm_batches"))
    )


def recomm_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recommendation batches to a tab-delimited text table and read them back."""
    text_table = TextTable(spark, create_scratch_dir(spark, "text"))
    text_table.append(Inputs(spark, data_dir).table("recomm_batches"))
    return text_table.read()


def serving_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a JSON document of each user's unexpired recommendations, sorted by descending score."""
    inputs = Inputs(spark, data_dir)
    return publish_user_documents(
        inputs.table("recomm_store"), inputs.cutoff, create_scratch_dir(spark, "lists")
    )


def search_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the recommendation batches as search index bulk request files and return the status of each key."""
    batches = Inputs(spark, data_dir).table("recomm_batches")
    work_dir = create_scratch_dir(spark, "index")
    return export_to_index(batches, BulkFiles(f"{work_dir}/bulk"), f"{work_dir}/report")
