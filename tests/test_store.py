"""Tests for the recommendation store, its audits and its file exports."""

import math
from datetime import date

import pytest

from coplay.limits import COMPACTION_INTERVAL
from coplay.operators.store_audit import find_key_conflicts
from coplay.sinks.serving import publish_changes, publish_user_documents
from coplay.sinks.store import RecommendationStore, retention_cutoff
from coplay.sinks.text_table import TextTable
from coplay.sources.schemas import RECOMMENDATIONS
from coplay.sources.tables import open_table
from coplay.staging import stage
from tests.support import EDGE_CASE_IDS, frame, collect_as_dict, rows, settings


def make_recommendation_row(key, ts=10, pref=1.0, user="u", game="g"):
    return key, user, game, pref, ts


def documents(spark, *records):
    return frame(spark, records, RECOMMENDATIONS)


@pytest.fixture
def store(spark, tmp_path):
    return RecommendationStore(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("order", "prepare"), [((0, 1, 0), lambda batch_df: batch_df), ((1, 0), stage)]
)
def test_merge_is_order_independent(spark, store, order, prepare):
    batches = [
        [
            make_recommendation_row("stale", ts=9, user="late"),
            make_recommendation_row("tie", pref=0.0, user="sent"),
            make_recommendation_row("nan", pref=9.0),
        ],
        [
            make_recommendation_row("nan", pref=math.nan, user="nan"),
            make_recommendation_row("null", user=None),
            make_recommendation_row("null", user=""),
        ],
    ]
    store.load(
        documents(
            spark,
            *(
                make_recommendation_row(key, user="stored")
                for key in ("stale", "tie", "untouched")
            ),
        )
    )
    for index in order:
        store.merge(prepare(documents(spark, *batches[index])))
    expected = {
        "stale": "stored",
        "tie": "sent",
        "untouched": "stored",
        "nan": "nan",
        "null": None,
    }
    assert collect_as_dict(store.read(), "recommid", "userid") == expected


def test_upsert_overwrites_newer_rows_and_resolves_key_collisions(spark, store):
    store.load(
        documents(
            spark,
            make_recommendation_row("abc", ts=99),
            make_recommendation_row("expired", ts=4),
            make_recommendation_row("kept", ts=5),
        )
    )
    store.upsert(
        documents(spark, ("abc", "a", "bc", 1.0, 10), ("abc", "ab", "c", 2.0, 10)),
        cutoff=5,
    )
    assert rows(store.read()) == [
        ("abc", "ab", "c", 2.0, 10),
        make_recommendation_row("kept", ts=5),
    ]


def test_repeated_load_preserves_merged_rows(spark, store):
    store.load(documents(spark, make_recommendation_row("k")))
    store.merge(documents(spark, make_recommendation_row("k", ts=11)))
    store.load(documents(spark, make_recommendation_row("k")))
    assert rows(store.read()) == [make_recommendation_row("k", ts=11)]


def test_expire_keeps_row_at_retention_cutoff(spark, store):
    cutoff = retention_cutoff(date(2018, 12, 10))
    assert cutoff == 1541808000
    store.load(
        documents(
            spark,
            make_recommendation_row("old", ts=cutoff - 1),
            make_recommendation_row("edge", ts=cutoff),
        )
    )
    assert [store.expire(cutoff), store.expire(cutoff)] == [1, 0]
    assert rows(store.read(), "recommid") == [("edge",)]


def test_change_feed_contains_only_changed_rows(spark, tmp_path):
    unchanged_row = make_recommendation_row("same", pref=math.nan, game=None)
    old_df = documents(
        spark,
        unchanged_row,
        make_recommendation_row("gone", ts=1),
        make_recommendation_row("changed", game=None),
    )
    new_df = documents(
        spark,
        unchanged_row,
        make_recommendation_row("added", ts=2),
        make_recommendation_row("changed"),
    )
    assert rows(
        publish_changes(old_df, new_df, str(tmp_path)),
        "recommid",
        "change_kind",
        "itemid",
        "ts",
    ) == [
        ("added", "insert", "g", 2),
        ("changed", "update", "g", 10),
        ("gone", "delete", "g", 1),
    ]


def test_audit_finds_key_collisions_and_duplicate_pairs(spark):
    triples = [
        ("abc", "a", "bc"),
        ("abc", "ab", "c"),
        ("ab_c", "ab", "c"),
        ("xy", "x", "y"),
        ("xy", "x", "y"),
    ]
    actual = find_key_conflicts(
        documents(spark, *((*triple, 1.0, 10) for triple in triples))
    )
    expected = [
        ("ab_c", "ab", "c", 1, 2),
        ("abc", "a", "bc", 2, 1),
        ("abc", "ab", "c", 2, 2),
    ]
    assert rows(actual.drop("last_ts")) == expected


def test_publish_deduplicates_games_and_overwrites_previous_output(spark, tmp_path):
    publish_user_documents(
        documents(spark, make_recommendation_row("k", user="earlier")), 5, str(tmp_path)
    )
    stored_df = documents(
        spark,
        make_recommendation_row("1", ts=6, pref=9.0, game="twice"),
        make_recommendation_row("2", ts=7, pref=1.0, game="twice"),
        make_recommendation_row("3", ts=5, pref=1.0, game='"tied"\n'),
        make_recommendation_row("4", ts=5, pref=0.1 + 2, game=""),
        make_recommendation_row("5", ts=4, game="expired"),
        make_recommendation_row("6", ts=8, pref=math.nan),
    )
    actual = publish_user_documents(stored_df, 5, str(tmp_path))
    assert rows(actual) == [("u", ["", '"tied"\n', "twice"], [0.1 + 2, 1.0, 1.0], 7)]


def test_text_export_round_trips_valid_rows_and_quarantines_invalid_rows(
    spark, tmp_path
):
    table = TextTable(spark, str(tmp_path))
    valid_ids = [None, '"q', "\\", *EDGE_CASE_IDS]
    invalid_ids = ["a\tb", "a\nb", "a\r", "\\N"]
    batch_df = documents(
        spark,
        *(
            make_recommendation_row("k", user=user, pref=0.5)
            for user in valid_ids + invalid_ids
        ),
    )
    table.append(batch_df, "first")
    table.append(batch_df, "first")
    table.append(
        documents(spark, make_recommendation_row("k", user="a", pref=0.5, ts=10**9)),
        "second",
    )
    assert [user for user, *_ in rows(table.read())] == [
        None,
        *sorted([*valid_ids[1:], "a"]),
    ]
    assert [user for (user,) in rows(table.quarantine.read(), "userid")] == sorted(
        invalid_ids
    )
    (output_file,) = tmp_path.glob("lines/export=second/*/run_day=2001-09-09/*/*.txt")
    assert output_file.read_text() == "a\tg\t0.5\n"


def test_empty_export_supports_read_and_append(spark, tmp_path):
    table = TextTable(spark, str(tmp_path))
    table.append(documents(spark), "empty")
    assert rows(table.read()) == []
    table.append(documents(spark, make_recommendation_row("k")), "filled")
    assert rows(table.read()) == [("u", "g", 1.0)]


def test_leading_byte_order_mark_is_preserved_in_user_id(spark, tmp_path):
    table = TextTable(spark, str(tmp_path))
    users = ["\ufeff", "\ufeffa", "\ufeff\ufeffa"]
    table.append(
        documents(
            spark,
            *(
                make_recommendation_row("k", user=user, ts=86_400 * day)
                for day, user in enumerate(users)
            ),
        )
    )
    assert [user for user, *_ in rows(table.read())] == users


def test_small_batches_are_appended_without_reading_or_rewriting_snapshot(
    spark, store, tmp_path
):
    snapshot_df = spark.range(20_000).selectExpr(
        "md5(string(id))", "'stored'", "'g'", "1D", "10 + id % 2"
    )
    store.load(
        snapshot_df.toDF(*RECOMMENDATIONS.names).union(
            documents(spark, make_recommendation_row("tie", ts=11, pref=9.0))
        )
    )
    # Temporarily corrupt the snapshot files so that any attempt to read them fails.
    original_contents = {
        file: file.read_bytes() for file in tmp_path.glob("version=*/*.parquet")
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    batches = [
        make_recommendation_row("tie", 11, user="sent"),
        make_recommendation_row("new", 13, user="newer"),
        make_recommendation_row("new", 12, user="late"),
    ]
    with settings(spark, {COMPACTION_INTERVAL.key: 2}):
        for row, cutoff in zip(batches, (0, 11, 11)):
            store.add(documents(spark, row), cutoff)
    for file, content in original_contents.items():
        file.write_bytes(content)

    expected = {"stored": 10_000, "sent": 1, "newer": 1}
    assert len(store.table.versions()) == 1
    assert (
        collect_as_dict(open_table(spark, str(tmp_path)).groupBy("userid").count())
        == expected
    )
    store.merge(documents(spark))
    assert collect_as_dict(store.read().groupBy("userid").count()) == expected
