"""Every input row is ingested exactly once, regardless of file names, redeliveries or interruptions."""

from datetime import datetime

import pytest

from coplay.plans.loads import import_rating_lines, load_play_log
from coplay.sinks.receipts import IngestionManifest
from coplay.sinks.text_table import TextTable
from coplay.sources.schemas import PLAY_LOG, RATING_LINES, RECOMMENDATIONS, USER_GAME
from coplay.sources.tables import open_table, read_table
from tests.support import frame, make_play_row, rows, write_rows

# Job name -> (input schema, row factory for a user, job runner, reader for the stored user IDs).
JOBS = {
    "log": (
        PLAY_LOG,
        lambda user: make_play_row(user, "g"),
        load_play_log,
        lambda spark, output_dir: open_table(spark, f"{output_dir}/plays").select(
            "onlyid"
        ),
    ),
    "ratings": (
        RATING_LINES,
        lambda user: (1, f"{user}\tg\t1"),
        import_rating_lines,
        lambda spark, output_dir: open_table(spark, f"{output_dir}/ratings").select(
            "userid"
        ),
    ),
    "text": (
        RECOMMENDATIONS,
        lambda user: ("key", user, "g", 1.0, 10),
        lambda df, output_dir: TextTable(df.sparkSession, output_dir).append(df),
        lambda spark, output_dir: TextTable(spark, output_dir).read().select("userid"),
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_ingests_only_new_or_changed_files(spark, tmp_path, job):
    schema, make_row, run_job, read_users = JOBS[job]
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()

    def write_and_ingest(**users_by_file):
        for name, users in users_by_file.items():
            write_rows(input_dir / f"{name}.parquet", map(make_row, users), schema)
        run_job(read_table(spark, str(input_dir), schema), output_dir)
        return "".join(user for (user,) in rows(read_users(spark, output_dir)))

    assert write_and_ingest(latest="aab") == write_and_ingest() == "aab"
    assert write_and_ingest(latest="bc") == "aabbc"
    # The rewritten file is recognised by its content and skipped; an identical file alongside it counts as new input.
    assert write_and_ingest(latest="bc", twin="bc", more="d") == "aabbbccd"


@pytest.mark.parametrize("job", JOBS)
def test_ingests_only_new_rows_of_appended_file(spark, tmp_path, job):
    schema, make_row, run_job, read_users = JOBS[job]
    path = f"{tmp_path}/latest.parquet"
    output_dir = f"{tmp_path}/out"
    for users in ("ab", "abac", "abacd"):
        write_rows(path, map(make_row, users), schema)
        report = run_job(read_table(spark, path, schema), output_dir)
        assert rows(read_users(spark, output_dir)) == sorted(zip(users))
    if job == "ratings":
        assert (
            report.count()
            == run_job(read_table(spark, path, schema), output_dir).count()
            == 5
        )


def test_exports_only_newly_appended_run(spark, tmp_path):
    monday, tuesday = (
        ("key", user, "g", 1.0, ts) for user, ts in (("monday", 0), ("tuesday", 86_400))
    )
    table = TextTable(spark, f"{tmp_path}/out")
    for records in ([monday], [monday, tuesday]):
        write_rows(tmp_path / "sent.parquet", records, RECOMMENDATIONS)
        table.append(read_table(spark, f"{tmp_path}/sent.parquet", RECOMMENDATIONS))
    assert rows(table.read(), "userid") == [("monday",), ("tuesday",)]


def test_interrupted_load_is_retried_with_same_batch_name(spark, tmp_path):
    manifest = IngestionManifest(spark, str(tmp_path))
    stored = {}

    def write_batch(batch_name, df):
        stored[batch_name] = rows(df)

    def write_then_fail(batch_name, df):
        write_batch(batch_name, df)
        raise InterruptedError

    first_df, second_df = (
        frame(spark, [pair], USER_GAME) for pair in (("a", None), (None, "a"))
    )
    manifest.take_in(first_df, write_batch)
    with pytest.raises(InterruptedError):
        manifest.take_in(second_df, write_then_fail)
    assert (
        manifest.take_in(second_df, write_batch)
        == manifest.take_in(second_df, write_then_fail)
        == ["000000002"]
    )
    assert stored == {"000000001": [("a", None)], "000000002": [(None, "a")]}


def test_load_without_valid_rows_leaves_readable_empty_table(spark, tmp_path):
    load_play_log(
        frame(
            spark,
            [make_play_row(None, "g", uploaded_at=datetime(2018, 1, 1))],
            PLAY_LOG,
        ),
        str(tmp_path),
    )
    assert rows(read_table(spark, f"{tmp_path}/plays", PLAY_LOG)) == []
