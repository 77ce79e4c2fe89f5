"""Test built-in queries against reference SQL, including empty tables, edge cases and column name conflicts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from coplay.llm import queries, queries_sql
from coplay.llm.__main__ import main
from coplay.llm.quality_rules import apply_quality_rules, measure_quality
from coplay.llm.sampling import bounded_sample
from coplay.sources.tables import open_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_table, run_sql

REFERENCE_SQL = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.nearest_embeddings: queries_sql.HIGHEST_INNER_PRODUCTS,
}
CONFLICTING_COLUMNS = "n_words kept score size copies target token_ids secrets fingerprint held_out place vector payload".split()


def make_edge_case_tables():
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(12)), *EDGE_CASE_TEXTS]
    htmls = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "s" * 99,
        "s" * 99,
        "WARC/1.0\r\nContent-Length: 0\r\n\r\n",
    ]
    vectors = [
        [1.0, 0.5],
        None,
        [None, 1.0],
        [float("nan"), 0.0],
        [0.0, 0.0],
        [1.0, 0.5],
        [-0.3, 0.1],
    ] * 3
    return {
        "documents": [
            (n, text, ("en", "de", None)[n % 3], ("a", None)[n % 2], None)
            for n, text in enumerate(texts)
        ],
        "labels": [
            (n, (1, 1, 0, None)[n % 4], (0, None, 1)[n % 3]) for n in range(-2, 20)
        ],
        "pages": [(-n, None, html) for n, html in enumerate(htmls)],
        "embeddings": [
            (25 * n - 100, vector, None) for n, vector in enumerate(vectors)
        ],
    }


@pytest.fixture(scope="module", params=["empty", "odd"])
def folder(request, small_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp(request.param)
    for name, rows in make_edge_case_tables().items():
        schema = pq.read_schema(f"{small_dir}/{name}.parquet").remove_metadata()
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows if request.param == "odd"],
            schema,
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat("clash", len(table)))
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql_on_edge_case_tables(spark, folder, query):
    assert_same_table(
        query(spark, folder).toArrow(), run_sql(REFERENCE_SQL[query], folder)
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_table(
        query(spark, medium_dir).toArrow(), run_sql(REFERENCE_SQL[query], medium_dir)
    )


def test_metric_filter_evaluates_udf_once_and_preserves_predicate_pushdown(
    spark, small_dir
):
    quality_df = apply_quality_rules(
        measure_quality(queries.read_corpus_table(spark, small_dir, "documents"))
    )
    filtered_df = quality_df.filter("kept AND lang = 'de'").select("doc_id", "ratio")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert (
        "EqualTo(lang,de)" in plan and "source" not in plan.partition("ReadSchema")[2]
    )


def test_handles_dotted_and_case_conflicting_column_names(spark):
    docs = documents(spark, ["a b"]).select(
        "text", lit(1).alias("a.b"), lit(2).alias("N_WORDS")
    )
    assert measure_quality(docs).select("`a.b`", "n_words").first() == (1, 2)


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 40, "id").collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_bounded_sample_is_unaffected_by_duplicates(spark):
    duplicated_df = spark.range(100_000).select((col("id") % 30).alias("id"))
    assert (
        bounded_sample(duplicated_df, 20, "id").collect()
        == bounded_sample(spark.range(30), 20, "id").collect()
    )
    assert bounded_sample(duplicated_df, 40, "id").count() == 30


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["archived_pages", "--data", small_dir, "--out", str(tmp_path)])
    assert_same_table(
        open_table(spark, str(tmp_path)).toArrow(),
        run_sql(queries_sql.ARCHIVED_PAGES, small_dir),
    )
