"""Tests for the daily run against large-log storage layouts and warehouse sinks."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct

from coplay.functions.days import DayWindow
from coplay.limits import FILE_ROWS
from coplay.plans.daily import RunSettings, run_daily
from coplay.plans.erasure import erase_users
from coplay.plans.loads import PREFERENCE_TABLE_SCHEMA, append_to_catalog, load_play_log
from coplay.sinks.index_sync import IndexSync, SearchIndex
from coplay.sinks.search_index import HttpIndex
from coplay.sinks.store import RecommendationStore
from coplay.sources.play_log import get_valid_plays
from coplay.sources.schemas import (
    DAILY_USAGE,
    PLAY_LOG,
    RECOMMENDATIONS,
    STRING,
    build_schema,
)
from coplay.sources.tables import open_table, read_stream, read_table
from tests.support import (
    frame,
    collect_as_dict,
    make_play_row,
    rows,
    settings,
    write_rows,
)
from tests.test_jobs import LOG, RUN_TIME

RETENTION_SETTINGS = RunSettings(retention_days=30)
STORED_ROWS = [
    ("old", "u", "g", 1.0, 0),
    ("x" * 600, "u", "g", 1.0, 0),
    ("recent", "u", "g", 1.0, 1544000000),
]


def corrupt_partitions(folder, *days):
    """Corrupt the Parquet file in each given day's partition so that reading it fails."""
    for day in days:
        (file,) = Path(folder).glob(f"**/ymd={day}/*.parquet")
        file.write_text("spoilt")


def test_all_layouts_give_same_recommendations_and_prune_old_partitions(
    spark, tmp_path, capsys
):
    old_days = ("2018-10-10", "20181010")
    log_df = frame(
        spark,
        [
            *LOG,
            *(make_play_row("u1", "D", ymd=day) for day in ("1999-01-01", *old_days)),
        ],
        PLAY_LOG,
    ).coalesce(1)
    log_df.write.partitionBy("ymd").parquet(f"{tmp_path}/by_ymd")
    load_play_log(log_df, f"{tmp_path}/loaded")
    spark.sql(f"CREATE DATABASE layouts LOCATION '{tmp_path}/catalog'")
    append_to_catalog(log_df, "layouts.log")
    expected = rows(run_daily(log_df, f"{tmp_path}/run", RUN_TIME).recommendations)

    locations = {
        "by_ymd": f"{tmp_path}/by_ymd",
        "loaded": f"{tmp_path}/loaded/plays",
        "catalog": "table:layouts.log",
    }
    for folder, location in locations.items():
        corrupt_partitions(tmp_path / folder, *old_days)
        stored_df = read_table(spark, location, DAILY_USAGE)
        assert (
            rows(run_daily(stored_df, f"{tmp_path}/run", RUN_TIME).recommendations)
            == expected
            != []
        )
        get_valid_plays(stored_df, DayWindow(date(2018, 10, 11))).explain("formatted")
        assert (
            "20181011"
            in capsys.readouterr()
            .out.partition("PartitionFilters: ")[2]
            .partition("\n")[0]
        )


def test_catalog_append_shuffles_only_outlier_rows(spark, tmp_path):
    late_upload_time = datetime(2018, 12, 9)
    outlier_rows = [
        make_play_row("late", "g", uploaded_at=late_upload_time),
        make_play_row("old", "g", ymd="20181001"),
        make_play_row(None, None, ymd=None),
    ]
    uploads = [
        [*[make_play_row(f"u{index}", "g")] * 20_000, *outlier_rows]
        for index in range(3)
    ]
    (tmp_path / "uploads").mkdir()
    for index, upload in enumerate(uploads):
        write_rows(tmp_path / f"uploads/{index}.parquet", upload, PLAY_LOG)
    spark.sql(f"CREATE DATABASE strays LOCATION '{tmp_path}/catalog'")
    append_to_catalog(spark.read.parquet(f"{tmp_path}/uploads"), "strays.log")

    stored_df = spark.table("strays.log")
    assert rows(stored_df, *PLAY_LOG.names) == rows(
        frame(spark, sum(uploads, []), PLAY_LOG)
    )
    assert (
        sorted(
            collect_as_dict(stored_df.groupBy("_metadata.file_path").count()).values()
        )
        == [3] * 3 + [20_000] * 3
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_incremental_append_scans_input_once_and_preserves_rows(spark, tmp_path):
    existing_rows = [make_play_row("early", "g")]
    malformed_rows = [
        make_play_row(None, None, None, None, ymd=None),
        make_play_row("", "g", ymd="no day"),
        make_play_row("u", "g", uploaded_at=None),
    ]
    new_rows = [
        *[make_play_row("u", "g"), make_play_row("u", "g", ymd="20181206")] * 10,
        *malformed_rows,
    ]
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    spark.sql(f"CREATE DATABASE arrivals LOCATION '{tmp_path}/catalog'")
    with settings(spark, {FILE_ROWS.key: 5}):
        append_to_catalog(frame(spark, existing_rows, PLAY_LOG), "arrivals.log")
        for batch_rows in (new_rows, []):
            append_to_catalog(
                frame(spark, batch_rows, PLAY_LOG)
                .coalesce(1)
                .mapInArrow(count_scanned_rows, PLAY_LOG),
                "arrivals.log",
            )

    stored_df = spark.table("arrivals.log")
    assert rows(stored_df, *PLAY_LOG.names) == rows(
        frame(spark, existing_rows + new_rows, PLAY_LOG)
    )
    assert rows_scanned.value == len(new_rows)
    file_counts = collect_as_dict(
        stored_df.groupBy("ymd").agg(count_distinct("_metadata.file_path"))
    )
    assert file_counts == {"2018-12-05": 2, "20181206": 1, "no day": 1, None: 1}


@pytest.mark.parametrize("ymd", ["2018-12-05", "20181205"])
def test_ymd_partition_values_are_not_inferred_as_dates_or_numbers(
    spark, tmp_path, ymd
):
    frame(spark, [make_play_row("u", "g", ymd=ymd)], PLAY_LOG).write.partitionBy(
        "ymd"
    ).parquet(f"{tmp_path}/log")
    assert rows(read_table(spark, f"{tmp_path}/log", PLAY_LOG)) == [
        make_play_row("u", "g", ymd=ymd)
    ]
    assert read_stream(spark, f"{tmp_path}/log", PLAY_LOG).schema == PLAY_LOG


def test_each_run_refreshes_published_preferences(spark, tmp_path):
    for log_rows in (LOG, [make_play_row("only", "A")]):
        run_daily(
            frame(spark, log_rows, PLAY_LOG),
            str(tmp_path),
            RUN_TIME,
            publish_as="default.user_levels",
        )
        published_df = spark.table("user_levels")
        assert published_df.schema == PREFERENCE_TABLE_SCHEMA
        assert rows(published_df) == rows(open_table(spark, f"{tmp_path}/preferences"))
    assert rows(published_df, "onlyid") == [("only",)]


def make_recording_index(journal_path, status=200):
    """Return a fake index with a dummy token that records actions to ``journal_path`` without opening a connection."""

    def request(method, url, body, headers):
        if method == "PUT" or status != 200:
            return 200 if method == "PUT" else status, "refused"
        actions = [
            line for line in map(json.loads, body.splitlines()) if len(line) == 1
        ]
        with open(journal_path, "a") as file:
            file.writelines(
                json.dumps([headers["Authorization"], action]) + "\n"
                for action in actions
            )
        items = [
            {name: {"status": 404 if name == "delete" else 201}}
            for action in actions
            for name in action
        ]
        return 200, json.dumps({"items": items})

    return SearchIndex(
        "lists",
        HttpIndex(
            "https://index.invalid/lists", {"Authorization": "token"}, request=request
        ),
    )


def read_recorded_actions(journal_path):
    entries = [json.loads(line) for line in Path(journal_path).read_text().splitlines()]
    assert {token for token, _ in entries} == {"token"}
    return sorted(
        (name, metadata["_id"])
        for _, action in entries
        for name, metadata in action.items()
    )


@pytest.fixture
def folder(spark, tmp_path):
    RecommendationStore(spark, f"{tmp_path}/run/store").load(
        frame(spark, STORED_ROWS, RECOMMENDATIONS)
    )
    return f"{tmp_path}/run"


def test_failed_index_changes_are_resent_once_on_next_run(spark, folder, tmp_path):
    log_df = frame(spark, LOG, PLAY_LOG)
    empty_df = frame(spark, [], PLAY_LOG)
    failed_run = run_daily(
        log_df,
        folder,
        RUN_TIME,
        RETENTION_SETTINGS,
        make_recording_index(None, status=401),
    )
    assert (
        "HTTP 401" in str(failed_run.index_error)
        and failed_run.metrics.first().hits > 0
    )
    keys = [key for (key,) in rows(failed_run.recommendations, "recommid")]
    reasons = collect_as_dict(
        open_table(spark, f"{folder}/index/reports"), "recommid", "reason"
    )
    assert reasons == dict.fromkeys([*keys, "old"], "send_failed") | {
        "x" * 600: "bad_key"
    }

    index = make_recording_index(f"{tmp_path}/journal")
    for days in (1, 2):
        assert (
            run_daily(
                empty_df, folder, RUN_TIME + timedelta(days), RETENTION_SETTINGS, index
            ).index_error
            is None
        )
    assert read_recorded_actions(tmp_path / "journal") == [
        ("delete", "old"),
        *(("index", key) for key in keys),
    ]


def test_rerun_requests_deletes_for_keys_expired_by_interrupted_run(
    spark, folder, monkeypatch
):
    def fail_send(sync):
        raise KeyError("stopped")

    log_df = frame(spark, LOG, PLAY_LOG)
    with monkeypatch.context() as patched, pytest.raises(KeyError):
        patched.setattr(IndexSync, "send", fail_send)
        run_daily(log_df, folder, RUN_TIME, RETENTION_SETTINGS, SearchIndex("lists"))
    rerun = run_daily(
        log_df, folder, RUN_TIME, RETENTION_SETTINGS, SearchIndex("lists")
    )
    lines = "".join(
        file.read_text() for file in Path(folder).glob("index/bulk/**/*.txt")
    ).splitlines()
    delete_metadata = {
        "_index": "lists",
        "_id": "old",
        "version": 1544421599,
        "version_type": "external_gte",
    }
    assert {"delete": delete_metadata} in map(json.loads, lines)
    assert len(lines) == 1 + 2 * rerun.recommendations.count()


def test_erasure_removes_users_from_all_tables_and_deletes_their_index_keys(
    spark, tmp_path
):
    sent_rows = [
        (*key_and_user, "g", 1.0, 10)
        for key_and_user in (("shared", "a"), ("shared", "b"), ("own", "a"), ("", None))
    ]
    log_rows = [
        make_play_row(user, "g", uploaded_at=datetime(2018, 1, 1))
        for user in ("a", "a", "A", "b", None)
    ]
    inputs = {
        "log": frame(spark, log_rows, PLAY_LOG),
        "sent": frame(spark, sent_rows, RECOMMENDATIONS),
    }

    def erase(*users):
        erasure = erase_users(
            frame(spark, zip(users), build_schema(userid=STRING)), inputs, str(tmp_path)
        )
        latest_requests_dir = max(tmp_path.glob("erased_keys/bulk/requests/*"))
        lines = "".join(
            file.read_text() for file in latest_requests_dir.glob("*.txt")
        ).splitlines()
        return (
            rows(erasure.account),
            sorted(json.loads(line)["delete"]["_id"] for line in lines),
            erasure.leftovers,
        )

    assert erase("a", "a", None) == (
        [("log", 2, 3, 1, 2), ("sent", 2, 2, 1, 1)],
        ["own"],
        [],
    )
    assert erase("a") == ([("log", 0, 3, 0, 2), ("sent", 0, 2, 0, 1)], ["own"], [])
    earlier_versions = [f"file:{tmp_path}/{name}/version=000000001" for name in inputs]
    assert erase("b") == (
        [("log", 1, 2, 1, 1), ("sent", 1, 1, 1, 0)],
        ["own", "shared"],
        earlier_versions,
    )
    assert rows(open_table(spark, f"{tmp_path}/log"), "onlyid") == [(None,), ("A",)]
