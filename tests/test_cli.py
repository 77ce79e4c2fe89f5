"""End-to-end tests for CLI commands, chained as in a nightly pipeline."""

import pytest

from coplay.cli import build_parser, main
from coplay.commands import COMMANDS
from coplay.queries import jobs_sql, store_sql, streams_sql
from coplay.queries.inputs import DEFAULT_RUN_TIME, RUN_TIME_SETTING
from coplay.sinks.store import RecommendationStore
from coplay.sinks.text_table import TextTable
from coplay.sources.tables import open_table
from tests.support import assert_same_table, rows, run_sql, settings

# For each command: its input tables, its other options, and an output table it must populate.
LOG = {"log": "play_log"}
RATINGS = {"ratings": "user_ratings"}
SENT = {"rows": "recomm_batches"}
JOB_CONFIGS = {
    "unseen": (LOG, {"run_day": "2018-12-10", "length": 2}, "store"),
    "backfill": (LOG, {"first_day": "2018-12-09", "last_day": "2018-12-09"}, "."),
    "preferences": (
        LOG,
        {"first_day": "2018-11-10", "scheme": "playtime_opens", "publish_as": "levels"},
        ".",
    ),
    "import-ratings": ({"lines": "rating_lines"}, {}, "ratings"),
    "conform-ratings": (RATINGS, {}, "ratings"),
    "roll-counts": (LOG, {"run_day": "2018-12-10"}, "pairs"),
    "export-index": (SENT, {}, "report"),
    "stream-ingest": (LOG, {}, "records"),
    "stream-preferences": (LOG, {"first_day": "2018-11-30"}, "preferences"),
    "stream-counts": (LOG, {"first_day": "2018-10-11"}, "pairs"),
    "stream-lists": (LOG, {"run_day": "2018-12-10"}, "lists"),
    "stream-suggestions": (RATINGS | {"links": "related_games"}, {}, "lists"),
    "stream-charts": (
        LOG,
        {"first_day": "2018-09-20", "last_day": "2018-12-09"},
        "charts",
    ),
    "stream-store": (SENT, {"run_day": "2018-12-10"}, "store"),
    "stream-uptake": (SENT | LOG, {}, "matches"),
    "train-factors": (LOG, {"split_day": "2018-11-30"}, "result"),
    "train-ratings": (RATINGS, {"split_day": "2018-11-30"}, "result"),
    "train-vectors": (LOG, {}, "model"),
    "train-segments": (LOG, {"segments": 3}, "result"),
    "train-uptake": (SENT | LOG, {"split_day": "2018-12-04"}, "result"),
    "train-blend": (LOG, {"run_day": "2018-12-10"}, "result"),
}

# Expected contents of that output table, for commands with an equivalent SQL query.
EXPECTED_OUTPUT_SQL = {
    "preferences": jobs_sql.PLAYTIME_OPENS_PREFERENCES,
    "conform-ratings": jobs_sql.CONFORMED_RATINGS,
    "export-index": store_sql.EXPORT_OUTCOMES,
    "stream-preferences": streams_sql.CURRENT_PREFERENCES,
    "stream-counts": f"SELECT * EXCLUDE (similarity) FROM ({streams_sql.PAIR_COUNTS})",
    "stream-suggestions": streams_sql.CURRENT_SUGGESTIONS,
    "stream-charts": streams_sql.TOP_GAMES_BY_WINDOW,
    "stream-lists": f"SELECT userid, itemid, pref FROM ({jobs_sql.DAILY_RECOMMENDATIONS})",
    "stream-uptake": streams_sql.UPTAKE_MATCHES,
}


def run(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_command_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert f"usage: coplay {command}" in capsys.readouterr().out


def test_load_recommend_export_and_expire(spark, small_dir, tmp_path, capsys):
    store_path = f"{tmp_path}/run/store"
    run("load-log", log=f"{small_dir}/play_log.parquet", out=f"{tmp_path}/log")
    sink_options = {"index": "lists", "publish_as": "nightly_levels"}
    run(
        "daily",
        log=f"{tmp_path}/log/plays",
        out=f"{tmp_path}/run",
        run_time="2018-12-10T07:00+01:00",
        **sink_options,
    )
    assert (
        any(tmp_path.glob("run/index/bulk/**/*.txt"))
        and not spark.table("nightly_levels").isEmpty()
    )
    assert "precision_rate" in capsys.readouterr().out
    expected = rows(run_sql(jobs_sql.DAILY_RECOMMENDATIONS, small_dir))
    assert rows(RecommendationStore(spark, store_path).read()) == expected

    for day in ("2018-12-09", "2018-12-10", "2018-12-10"):
        run("export-text", rows=store_path, out=f"{tmp_path}/text", run_day=day)
    assert TextTable(spark, f"{tmp_path}/text").read().count() == len(expected)
    run("export-lists", rows=store_path, out=f"{tmp_path}/lists", run_day="2018-12-10")
    documents = "".join(part.read_text() for part in tmp_path.glob("lists/*/*.json"))
    assert documents.count("\n") == len({user for _, user, *_ in expected})
    run("expire", store=store_path, run_day="2019-01-10")
    run("superseded", table=store_path)
    assert (
        capsys.readouterr().out
        == f"{len(expected)} rows expired\nfile:{store_path}/version=000000001\n"
    )


@pytest.mark.parametrize("command", JOB_CONFIGS)
def test_command_populates_output_table(spark, small_dir, tmp_path, command):
    input_tables, options, output_table = JOB_CONFIGS[command]
    run(
        command,
        out=tmp_path,
        **options,
        **{key: f"{small_dir}/{name}.parquet" for key, name in input_tables.items()},
    )
    actual = open_table(spark, str(tmp_path / output_table)).toArrow()
    assert actual.num_rows
    if command in EXPECTED_OUTPUT_SQL:
        assert_same_table(actual, run_sql(EXPECTED_OUTPUT_SQL[command], small_dir))


def test_erase_users_and_export_remaining_rows(spark, small_dir, tmp_path, capsys):
    run(
        "erase",
        users=f"{small_dir}/user_ratings.parquet",
        data=small_dir,
        out=tmp_path / "kept",
    )
    assert "users_removed" in capsys.readouterr().out
    run("show", table=tmp_path / "kept/user_ratings", out=tmp_path / "copy")
    assert set(rows(spark.read.parquet(f"{tmp_path}/copy"), "userid")) == {(None,)}


def test_merge_into_snapshot_and_export_store_as_text(spark, small_dir, tmp_path):
    inputs = {
        "rows": f"{small_dir}/recomm_batches.parquet",
        "snapshot": f"{small_dir}/recomm_store.parquet",
    }
    run("merge", store=tmp_path / "store", out=tmp_path / "changes", **inputs)
    run("export-text", rows=tmp_path / "store", out=tmp_path / "text")
    assert any(tmp_path.glob("changes/*/*.json"))
    assert TextTable(spark, f"{tmp_path}/text").read().count() == len(
        run_sql(store_sql.MERGED_STORE, small_dir)
    )


def test_store_write_failure_exits_after_printing_metrics(
    spark, small_dir, tmp_path, capsys
):
    (tmp_path / "store").write_text("a file where the store's folder should be")
    with pytest.raises(SystemExit, match="could not be stored"):
        run(
            "from-ratings",
            ratings=f"{small_dir}/user_ratings.parquet",
            out=tmp_path,
            measure="cosine",
        )
    assert "precision_rate" in capsys.readouterr().out


def test_schema_mismatch_exits_with_clear_error(spark, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="unusable input: onlyid is missing"):
        run("daily", log=f"{small_dir}/user_ratings.parquet", out=tmp_path)


def test_query_uses_given_run_time(spark, small_dir, tmp_path):
    with settings(spark, {RUN_TIME_SETTING: DEFAULT_RUN_TIME}):
        run(
            "query",
            name="store_retention",
            data=small_dir,
            out=tmp_path,
            run_time="2000-01-01",
        )
    assert (
        open_table(spark, str(tmp_path)).count()
        == open_table(spark, f"{small_dir}/recomm_store.parquet").count()
    )
