"""Tests for reading input tables and overwriting output tables."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error, timestamp_seconds

from coplay.files import create_scratch_dir, get_shared_dir
from coplay.sinks.tables import PartitionedTable, SnapshotTable, list_superseded_folders
from coplay.sources.schemas import PLAY_LOG, USER_GAME, SchemaError, conform_to_schema
from coplay.sources.tables import read_stream, read_table
from coplay.staging import stage
from tests.support import frame, make_play_row, rows, settings, write_rows


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), USER_GAME)
    assert rows(table.read()) == []
    table.replace(frame(spark, [("u", "old")], USER_GAME))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn(
                "itemid", raise_error(lit("stopped")).cast("string")
            )
        )
    assert rows(table.read()) == [("u", "old")]
    table.replace(table.read().withColumn("itemid", lit("new")))
    assert (
        rows(table.read())
        == rows(read_table(spark, str(tmp_path), USER_GAME))
        == [("u", "new")]
    )


def test_readers_have_snapshot_isolation(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), USER_GAME)
    old_snapshot_df = table.replace(frame(spark, [("u", "old")], USER_GAME))
    table.replace(frame(spark, [("u", "new")], USER_GAME))
    assert rows(old_snapshot_df) == [("u", "old")]
    assert list_superseded_folders(spark, str(tmp_path)) == table.versions()[:1]


def test_partitions_are_overwritten_independently(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), USER_GAME)
    for partition, game in [("load=1", "old"), ("load=2", "other"), ("load=1", "new")]:
        table.part(partition).replace(frame(spark, [("u", game)], USER_GAME))
    assert (
        rows(table.read())
        == rows(read_table(spark, str(tmp_path), USER_GAME))
        == [("u", "new"), ("u", "other")]
    )


def test_published_table_is_readable_from_catalog(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), USER_GAME)
    table.replace(frame(spark, [("u", "g")], USER_GAME))
    table.publish_as("default.published")
    assert rows(read_table(spark, "table:default.published", USER_GAME)) == [("u", "g")]


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path, read):
    log_df = (
        frame(spark, [make_play_row("u", "g")], PLAY_LOG)
        .drop("ymd")
        .withColumn("open_number", lit("many"))
    )
    log_df.write.parquet(f"{tmp_path}/log")
    with pytest.raises(
        SchemaError, match="open_number is string, not bigint; ymd is missing"
    ):
        read(spark, f"{tmp_path}/log", PLAY_LOG)


def test_timezone_aware_timestamp_is_converted_to_utc(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        log_df = frame(spark, [make_play_row("u", "g")], PLAY_LOG).withColumn(
            "uploaded_at", timestamp_seconds(lit(1544421600))
        )
        assert rows(conform_to_schema(log_df, PLAY_LOG), "uploaded_at") == [
            (datetime(2018, 12, 10, 6),)
        ]


def test_staged_data_survives_loss_of_input_and_shuffle_output(spark, tmp_path):
    write_rows(tmp_path / "input.parquet", [("u", "g"), ("v", "g")], USER_GAME)
    staged_counts = stage(
        read_table(spark, str(tmp_path), USER_GAME).groupBy("itemid").count()
    )
    # Corrupt the input and unregister the shuffle output to simulate losing the only executor.
    (tmp_path / "input.parquet").write_text("spoilt")
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(staged_counts.frame) == [("g", 2)]


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_dir(spark, "test")


def mock_session_without_shared_folder(spark, master):
    """Return a mock session without ``spark.checkpoint.dir``, since a process can only have one SparkContext."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        conf={}, sparkContext=spark_context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_cluster_session_requires_checkpoint_dir(spark):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_shared_folder(spark, "yarn"))


def test_local_session_defaults_to_temporary_shared_dir(spark):
    assert Path(
        get_shared_dir(
            mock_session_without_shared_folder(spark, "local[2]")
        ).removeprefix("file:")
    ).is_dir()
