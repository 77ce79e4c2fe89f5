"""Verify that streaming jobs match their batch results despite out-of-order rows and micro-batch replay."""

from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coplay.limits import BATCH_BYTES, COMPACTION_INTERVAL
from coplay.operators.incremental import GAME_COUNTS
from coplay.queries import streams_sql
from coplay.queries.inputs import TABLE_SCHEMAS, Inputs
from coplay.sinks.ledger import MergeRule, KeyedLedger
from coplay.sources.play_log import arrived_before, get_played_games
from coplay.sources.schemas import DAILY_USAGE, PLAY_LOG
from coplay.sources.tables import open_table, read_stream, read_table
from coplay.streaming.charts import StreamingCharts
from coplay.streaming.cooccurrence import StreamingCooccurrence
from coplay.streaming.ingest import PlayLogIngest
from coplay.streaming.store_feed import RecommendationStoreSink
from coplay.streaming.uptake import StreamingUptake, union_offers_and_plays
from coplay.streaming.user_lists import (
    StreamingPreferences,
    StreamingRecommendations,
    StreamingSuggestions,
)
from tests.support import (
    assert_same_table,
    frame,
    collect_as_dict,
    make_play_row,
    rows,
    run_sql,
    settings,
)


class FileStreamSource:
    """Streaming source directory that receives a table's rows in random order, split across three files."""

    def __init__(self, data, name, parent_dir):
        self.data = data
        self.name = name
        self.folder = parent_dir / name
        self.folder.mkdir()
        table = pq.read_table(f"{data.data_dir}/{name}.parquet")
        shuffled_indices = np.random.default_rng(0).permutation(len(table))
        self.pending = [
            table.take(indices) for indices in np.array_split(shuffled_indices, 3)
        ]

    def deliver(self, num_files):
        """Write ``num_files`` pending files and return a stream that reads one file per micro-batch."""
        for _ in range(num_files):
            pq.write_table(
                self.pending.pop(), self.folder / f"{len(self.pending)}.parquet"
            )
        with settings(self.data.spark, {BATCH_BYTES.key: 1}):
            return read_stream(
                self.data.spark, str(self.folder), TABLE_SCHEMAS[self.name]
            )


@pytest.fixture
def data(spark, small_dir):
    return Inputs(spark, small_dir)


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def assert_ends_at(spark, data, tmp_path, monkeypatch):
    def assert_matches_sql(job, table_name, reference_sql, output_subdir=None):
        source = FileStreamSource(data, table_name, tmp_path)
        original_apply = job.apply

        def assert_stored_table_matches_job():
            if output_subdir is not None:
                stored_df = open_table(spark, f"{job.folder}/{output_subdir}")
                assert_same_table(
                    stored_df.toArrow(), job.read().drop("similarity").toArrow()
                )

        def fail_before_last_commit(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            assert_stored_table_matches_job()
            if batch_id == 2:
                raise InterruptedError("stopped")

        with settings(spark, {COMPACTION_INTERVAL.key: 2}):
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patched.setattr(job, "apply", fail_before_last_commit)
                job.catch_up(source.deliver(3))
            assert_same_table(
                job.catch_up(source.deliver(0)).toArrow(),
                run_sql(reference_sql, data.data_dir),
            )
        assert_stored_table_matches_job()

    return assert_matches_sql


def test_ingest(spark, data, folder, assert_ends_at):
    job = PlayLogIngest(spark, folder)
    assert_ends_at(job, "play_log", streams_sql.RECORDS_BY_DAY)
    assert (
        job.quarantine.read().filter("onlyid IS NULL").count()
        == data.log().filter("onlyid IS NULL").count()
        > 0
    )
    assert rows(
        get_played_games(read_table(spark, f"{folder}/records", DAILY_USAGE))
    ) == rows(get_played_games(data.log()))


def test_ingest_deduplication_reads_only_affected_day_partitions(
    spark, folder, tmp_path
):
    job = PlayLogIngest(spark, folder)
    job.apply(
        frame(
            spark,
            [
                make_play_row("u", "g", ymd="20181201"),
                make_play_row("u", "g", ymd="20181202"),
            ],
            PLAY_LOG,
        ),
        0,
    )
    # Corrupt the first day's file so that any attempt to read it fails.
    (first_day_file,) = tmp_path.glob("job/records/*/*/play_day=2018-12-01/*/*.parquet")
    first_day_file.write_text("spoilt")
    job.apply(
        frame(
            spark,
            [make_play_row(user, "g", ymd="2018-12-02") for user in "uv"],
            PLAY_LOG,
        ),
        1,
    )
    assert rows(job.records.read().filter("play_day = '2018-12-02'"), "onlyid") == [
        ("u",),
        ("v",),
    ]


def test_preferences(spark, data, folder, assert_ends_at):
    job = StreamingPreferences(spark, folder, data.scoring_window)
    assert_ends_at(job, "play_log", streams_sql.CURRENT_PREFERENCES, "preferences")


def test_cooccurrence(spark, data, folder, assert_ends_at):
    job = StreamingCooccurrence(spark, folder, data.model_window)
    assert_ends_at(job, "play_log", streams_sql.PAIR_COUNTS, "pairs")
    user_counts_df = (
        get_played_games(data.log(), data.model_window).groupBy("itemid").count()
    )
    assert rows(open_table(spark, f"{folder}/games")) == rows(user_counts_df)
    assert list(job.pairs.table.parts()) == [
        "entry=000000000001-folded",
        "entry=000000000002-added",
    ]


def test_recommendations(spark, data, folder, assert_ends_at):
    job = StreamingRecommendations(spark, folder, data.run_day)
    job.build_neighbours(data.log().filter(arrived_before(datetime(2018, 12, 9))))
    assert_ends_at(job, "play_log", streams_sql.CURRENT_LISTS, "lists")


def test_suggestions(spark, data, folder, assert_ends_at):
    job = StreamingSuggestions(spark, folder, data.links())
    assert_ends_at(job, "user_ratings", streams_sql.CURRENT_SUGGESTIONS, "lists")


def test_charts(spark, folder, assert_ends_at):
    job = StreamingCharts(spark, folder, date(2018, 9, 20), date(2018, 12, 9))
    assert_ends_at(job, "play_log", streams_sql.TOP_GAMES_BY_WINDOW, "charts")


def test_store_sink(spark, data, folder, assert_ends_at):
    sink = RecommendationStoreSink(spark, folder, lambda: data.cutoff)
    sink.store.load(data.table("recomm_store"))
    assert_ends_at(sink, "recomm_batches", streams_sql.CURRENT_STORE, "store")


def test_uptake_join_matches_across_restarts_regardless_of_arrival_order(
    spark, data, folder, tmp_path
):
    offer_source = FileStreamSource(data, "recomm_batches", tmp_path)
    play_source = FileStreamSource(data, "play_log", tmp_path)
    StreamingUptake(spark, folder).catch_up(
        union_offers_and_plays(offer_source.deliver(1), play_source.deliver(2))
    )
    actual = StreamingUptake(spark, folder).catch_up(
        union_offers_and_plays(offer_source.deliver(2), play_source.deliver(1))
    )
    assert_same_table(
        actual.toArrow(), run_sql(streams_sql.UPTAKE_MATCHES, data.data_dir)
    )


def test_preferences_are_removed_when_user_opens_sum_to_zero(spark, data, folder):
    job = StreamingPreferences(spark, folder, data.scoring_window)
    job.apply(
        frame(spark, [make_play_row("u", "a"), make_play_row("v", "a")], PLAY_LOG), 0
    )
    assert rows(job.read()) == [("u", "a", 1, 1.0), ("v", "a", 1, 1.0)]
    job.apply(frame(spark, [make_play_row("u", "b", opens=-1)], PLAY_LOG), 1)
    assert rows(job.read()) == [("v", "a", 1, 1.0)]


def test_single_user_batch_reads_and_writes_one_state_bucket(
    spark, data, folder, tmp_path
):
    job = StreamingPreferences(spark, folder, data.scoring_window)
    job.apply(
        frame(
            spark, [make_play_row(f"u{index}", "a") for index in range(200)], PLAY_LOG
        ),
        0,
    )
    # Corrupt all files that don't contain user u7 so that any attempt to read them fails.
    state_files = list(tmp_path.glob("job/*/entry=*/*/bucket=*/*.parquet"))
    unrelated_files = [
        file
        for file in state_files
        if "u7" not in pq.ParquetFile(file).read()["userid"].to_pylist()
    ]
    assert len(unrelated_files) == len(state_files) - 2 > 20
    original_contents = {file: file.read_bytes() for file in unrelated_files}
    for file in unrelated_files:
        file.write_text("spoilt")
    job.apply(frame(spark, [make_play_row("u7", "b")], PLAY_LOG), 1)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert (
        len(list(tmp_path.glob("job/*/entry=*/*/bucket=*/*.parquet")))
        == len(state_files) + 2
    )
    assert collect_as_dict(job.read().groupBy("pref").count()) == {1.0: 199, 0.25: 2}


def test_compaction_merges_small_entries_without_rewriting_large_entry(spark, folder):
    ledger = KeyedLedger(spark, folder, GAME_COUNTS, MergeRule("sum", ["itemid"]))
    ledger.append(
        0, spark.range(3000).selectExpr("string(id) AS itemid", "1L AS users")
    )
    with settings(spark, {COMPACTION_INTERVAL.key: 3}):
        for batch_id in (1, 2, 3, 3, 4):
            ledger.append(batch_id, frame(spark, [("7", 1)], GAME_COUNTS))
    assert list(ledger.table.parts()) == [
        "entry=000000000000-added",
        "entry=000000000003-folded-000000000001",
        "entry=000000000004-added",
    ]
    assert collect_as_dict(open_table(spark, folder).groupBy("users").count()) == {
        1: 2999,
        5: 1,
    }
