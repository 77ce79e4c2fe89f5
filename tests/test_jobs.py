"""Tests for batch job outputs, failure handling and reruns."""

import math
from datetime import date, datetime

import pytest

from coplay.plans.backfill import backfill
from coplay.plans.daily import RunSettings, run_daily, run_on_ratings, run_unseen
from coplay.plans.loads import conform_ratings, import_rating_lines, load_play_log
from coplay.plans.rolling import RollingPairCounts
from coplay.sinks.store import RecommendationStore
from coplay.sinks.tables import SnapshotTable
from coplay.sources.schemas import (
    PLAY_LOG,
    PREFERENCES,
    RATING_LINES,
    USER_RATINGS,
    SchemaError,
)
from coplay.sources.tables import open_table, read_table
from tests import brute_force
from tests.support import (
    frame,
    collect_as_dict,
    make_play_row,
    rows,
    generate_skewed_ratings,
    to_triples,
    write_rows,
)
from tests.test_similarity import EXAMPLE_RATINGS

RUN_TIME = datetime(2018, 12, 10, 6)

# The worked example's ratings as open counts, plus two plays that fall only within the model window.
LOG = [
    make_play_row(user, game, opens=int(pref))
    for (user, game), pref in EXAMPLE_RATINGS.items()
]
LOG += [make_play_row("lapsed", game, ymd="20181101") for game in "AD"]


def read_stored_rows(spark, output_dir):
    return rows(RecommendationStore(spark, f"{output_dir}/store").read())


def test_daily_run_recovers_from_interrupted_write(spark, tmp_path):
    log = frame(spark, LOG, PLAY_LOG).drop("uploaded_at")
    first_run = run_daily(log, str(tmp_path), RUN_TIME)
    # Simulate partial output left by an interrupted write.
    (tmp_path / "store/version=000000002").mkdir()
    (tmp_path / "store/version=000000002/part-0.parquet").write_text("cut off")
    rerun = run_daily(log, str(tmp_path), RUN_TIME)
    assert rerun.store_error is None
    assert (
        read_stored_rows(spark, tmp_path)
        == rows(rerun.recommendations)
        == rows(first_run.recommendations)
        != []
    )
    assert rows(
        open_table(spark, f"{tmp_path}/preferences"), "onlyid", "packagename"
    ) == sorted(EXAMPLE_RATINGS)


def test_daily_run_returns_metrics_when_store_write_fails(spark, tmp_path, caplog):
    (tmp_path / "store").write_text("a file where the store's folder should be")
    result = run_daily(frame(spark, LOG, PLAY_LOG), str(tmp_path), RUN_TIME)
    assert result.store_error is not None
    assert "could not be stored" in caplog.text
    assert (
        result.metrics.first().recommended_total == result.recommendations.count() > 0
    )


def test_daily_run_applies_settings(spark, tmp_path):
    opens = {
        pair: int(2 * pref) + 3 for pair, pref in generate_skewed_ratings().items()
    }
    totals = {
        user: sum(games.values())
        for user, games in brute_force.group_values(opens).items()
    }
    shares = {
        (user, game): brute_force.half_even(count / totals[user])
        for (user, game), count in opens.items()
    }
    prefs = {
        pair: brute_force.half_even(share * share) for pair, share in shares.items()
    }
    neighbours = brute_force.top_k_per_group(
        brute_force.compute_similarities(prefs, "euclidean"), 3, places=8
    )

    log = frame(
        spark,
        [make_play_row(*pair, 100 * count, count) for pair, count in opens.items()],
        PLAY_LOG,
    )
    settings = RunSettings(
        scheme="playtime_opens", measure="euclidean", neighbours=3, exclude_seen=True
    )
    result = run_daily(log, str(tmp_path), RUN_TIME, settings).recommendations
    assert collect_as_dict(
        result, "userid", "itemid", "pref"
    ) == brute_force.recommend_top_half(prefs, neighbours, exclude_seen=True)


def test_daily_run_on_click_log_matches_known_metrics(spark, medium_dir, tmp_path):
    log = spark.read.parquet(f"{medium_dir}/events.parquet").selectExpr(
        "string(user_id) AS onlyid",
        "get_json_object(props, '$.k') AS packagename",
        "ceil(value) AS playtime_sum",
        "1L AS open_number",
        "string(date(ts)) AS ymd",
    )
    assert rows(run_daily(log, str(tmp_path), datetime(2024, 1, 31)).metrics) == [
        (946, 2814, 309, 0.3266, 0.1098)
    ]


def test_schema_mismatch_fails_before_any_write(spark, tmp_path):
    log = frame(spark, LOG, PLAY_LOG)
    with pytest.raises(SchemaError, match="playtime_sum is string"):
        run_daily(
            log.withColumn("playtime_sum", log.playtime_sum.cast("string")),
            str(tmp_path),
            RUN_TIME,
        )
    assert not any(tmp_path.iterdir())


def test_run_on_ratings_counts_rejected_rows(spark, tmp_path):
    raw = frame(
        spark,
        [*to_triples(EXAMPLE_RATINGS), (None, "A", 1.0), ("u1", "C", math.nan)],
        PREFERENCES,
    )
    result = run_on_ratings(raw, str(tmp_path), RUN_TIME)
    assert result.rejected_rows == 2
    assert rows(result.metrics) == [(8, 4, 2, 0.25, 0.5)]
    assert [key for key, *_ in read_stored_rows(spark, tmp_path)] == [
        "u1C",
        "u2C",
        "u3B",
        "u4B",
    ]


def test_run_unseen_stores_unplayed_games_with_midnight_timestamp_and_is_idempotent(
    spark, tmp_path
):
    first_run, rerun = (
        rows(run_unseen(frame(spark, LOG, PLAY_LOG), str(tmp_path), RUN_TIME.date()))
        for _ in range(2)
    )
    assert read_stored_rows(spark, tmp_path) == rerun == first_run
    assert ("u5_A", "u5", "A", 1 / math.sqrt(8), 1544400000) in first_run
    assert not any((user, game) in EXAMPLE_RATINGS for _, user, game, *_ in first_run)


def test_backfill_ignores_later_uploads_and_recomputes_only_requested_days(
    spark, tmp_path
):
    late_row = make_play_row("late", "A", uploaded_at=datetime(2018, 12, 7, 6))
    log = frame(spark, [*LOG, late_row], PLAY_LOG)
    dec_7 = date(2018, 12, 7)
    dec_8 = date(2018, 12, 8)
    backfill(log, str(tmp_path), dec_7, dec_7)
    recommendations = rows(backfill(log, str(tmp_path), dec_7, dec_8))
    assert {day for day, user, *_ in recommendations if user == "late"} == {dec_8}
    backfill(log, str(tmp_path), dec_8, dec_8, redo=True)
    assert [
        len(list(tmp_path.glob(f"day={day}/version=*"))) for day in (dec_7, dec_8)
    ] == [1, 2]
    assert rows(backfill(log, str(tmp_path), dec_7, dec_8)) == recommendations


def test_load_accounts_for_every_row_and_is_idempotent(spark, tmp_path):
    valid_rows = [
        make_play_row("", "g"),
        make_play_row("", "g"),
        make_play_row("u", "g", ymd="20181204"),
        make_play_row("u", "g", ymd="1500-01-01"),
    ]
    invalid_rows = [
        make_play_row(None, "g", ymd="x"),
        make_play_row("u", "g", None, ymd=""),
        *(make_play_row("u", "g", t) for t in (None, 60, 3600)),
    ]
    write_rows(tmp_path / "log.parquet", valid_rows + invalid_rows, PLAY_LOG)
    for _ in range(2):
        counts = load_play_log(
            read_table(spark, f"{tmp_path}/log.parquet", PLAY_LOG), str(tmp_path)
        )
    assert rows(counts) == [
        (None, "bad_day", 1, 0),
        (None, "missing_id", 1, 0),
        (date(1500, 1, 1), "accepted", 1, 1),
        (date(2018, 12, 4), "accepted", 1, 1),
        (date(2018, 12, 5), "accepted", 2, 0),
        *(
            (date(2018, 12, 5), status, 1, 0)
            for status in ("missing_playtime", "too_long", "too_short")
        ),
    ]
    assert rows(read_table(spark, f"{tmp_path}/plays", PLAY_LOG)) == sorted(valid_rows)
    assert rows(read_table(spark, f"{tmp_path}/quarantine", PLAY_LOG)) == rows(
        frame(spark, invalid_rows, PLAY_LOG)
    )


def test_imports_append_and_are_idempotent_per_batch_name(spark, tmp_path):
    lines = frame(spark, [(1, "u\tg\t4.5"), (3, "u,g,1")], RATING_LINES)
    for batch_name in ("monday", "monday", "tuesday"):
        import_rating_lines(lines, str(tmp_path), batch_name)
    assert (
        rows(read_table(spark, f"{tmp_path}/ratings", PREFERENCES))
        == [("u", "g", 4.5)] * 2
    )
    assert (
        rows(open_table(spark, f"{tmp_path}/quarantine"), "line_text", "verdict")
        == [("u,g,1", "field_count")] * 2
    )


def test_invalid_ratings_are_quarantined_with_a_reason(spark, tmp_path):
    raw = [("u", "a", 0.0), (None, "b", 1.0), ("u", "c", None), ("u", "d", -math.inf)]
    conformed = conform_ratings(
        frame(spark, [(*row, RUN_TIME) for row in raw], USER_RATINGS), str(tmp_path)
    )
    reasons = collect_as_dict(
        open_table(spark, f"{tmp_path}/quarantine"), "itemid", "reason"
    )
    assert rows(conformed) == [("u", "a", 0.0, 1)]
    assert reasons == {"b": "missing_id", "c": "missing_pref", "d": "non_finite_pref"}


def test_incremental_counts_match_full_rebuild_after_interruption(
    spark, tmp_path, monkeypatch
):
    def make_plays(day, user, games, upload_day=8):
        return [
            make_play_row(
                user,
                game,
                ymd=f"2018-12-0{day}",
                uploaded_at=datetime(2018, 12, upload_day, 7),
            )
            for game in games
        ]

    swapped = (
        make_plays(1, "u", "a") + make_plays(5, "u", "b") + make_plays(9, "u", "c", 9)
    )
    renewed = make_plays(1, "v", "ad") + make_plays(3, "v", "a", 9)
    log = frame(
        spark,
        swapped + renewed + make_plays(5, "w", "ab") + make_plays(9, "x", "bc", 9),
        PLAY_LOG,
    )
    incremental, rebuilt = (
        RollingPairCounts(spark, f"{tmp_path}/{name}", window_days=8)
        for name in ("rolled", "fresh")
    )
    incremental.catch_up(log, date(2018, 12, 9))

    def fail_on_pairs_write(table, new_rows, replace=SnapshotTable.replace):
        if "/pairs/" in table.path:
            raise InterruptedError
        return replace(table, new_rows)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(SnapshotTable, "replace", fail_on_pairs_write)
        incremental.catch_up(log, RUN_TIME.date())
    for counts in (incremental, incremental, rebuilt):
        counts.catch_up(log, RUN_TIME.date())
    partitions = ["as_of=2018-12-10"]
    assert (
        rows(incremental.pairs.read(partitions))
        == rows(rebuilt.pairs.read(partitions))
        == [("a", "b", 1), ("b", "c", 2)]
    )
    assert rows(incremental.games.read(partitions)) == rows(
        rebuilt.games.read(partitions)
    )
    assert rows(incremental.changes.read().drop("similarity")) == [
        ("a", "b", 2, 1),
        ("a", "d", 1, 0),
        ("b", "c", 0, 2),
    ]
