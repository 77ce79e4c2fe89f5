"""Test license mentions against a Python reference, and matching of exact, modified and near-miss notices."""

import re

import pytest

from coplay.llm.license_scan import LicenseIndex, find_licenses
from coplay.llm.license_templates import FAMILY_NAMES, TEMPLATES, LicenseTemplate
from coplay.llm.queries import license_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_texts,
    collect_sorted,
    prose,
    write_documents,
)

LICENSE_MENTION_TEXTS = [
    "CC-BY cc_by CC\nBY cc by cc by",
    "the MIT License; an APACHE, LICENSE. gnu general public",
    "license mit",
    "license",
    "émit license mit licenseé mit license MİT LICENSE",
    f"{prose(0, 200_000)} GNU General Public License",
]


def reference_mention_stats(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    phrases = [(name.split(), label) for name, label in FAMILY_NAMES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    positions = [i for i, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        ",".join(labels),
    )


def find_license_labels(spark, texts, index):
    return [
        [notice.label for notice in row.notices]
        for row in collect_sorted(find_licenses(documents(spark, texts), index))
    ]


def test_mentions_match_python_reference(spark, small_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *LICENSE_MENTION_TEXTS, *read_input_texts(small_dir)]
    rows = collect_sorted(license_labels(spark, write_documents(tmp_path, texts)))
    assert [row[1:6] for row in rows] == [
        reference_mention_stats(text or "") for text in texts
    ]
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert {row.score for row in rows} == {0, 1}


def test_each_template_matches_only_its_label_at_correct_offset(spark):
    texts = [
        f"{prose(seed, 30)}{template.text.upper()} {prose(seed)}"
        for seed, template in enumerate(TEMPLATES)
    ]
    docs = documents(spark, texts)
    actual = [
        row.notices for row in collect_sorted(find_licenses(docs, LicenseIndex(docs)))
    ]
    assert actual == [[(template.label, 30, 1.0)] for template in TEMPLATES]


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases_and_word_order(
    spark,
):
    (isc,) = (template.text for template in TEMPLATES if template.label == "isc")
    cases = {
        isc.replace("this software", "the Example program").replace("and/or", "and"): [
            "isc"
        ],
        isc.removeprefix("Permission to"): ["isc"],
        isc.replace("with or without fee", "without fee or with"): [],
        isc.replace("hereby", prose(0, 60)): [],
        " ".join(
            [*sorted(isc.split()), "with or without fee, appear in all copies"]
        ): [],
        "Not the Apache License. " + prose(1, 20) + "version 2.0": [],
    }
    assert find_license_labels(spark, cases, LicenseIndex()) == list(cases.values())


def test_notice_matching_does_not_cross_document_boundaries(spark):
    assert (
        find_license_labels(
            spark, ["under the Apache License", "version 2.0"] * 3, LicenseIndex()
        )
        == [[]] * 6
    )


def test_frequent_corpus_words_are_downweighted(spark):
    templates = [LicenseTemplate("house", "common rare house terms", ("house terms",))]
    index = LicenseIndex(documents(spark, ["common"] * 500), templates)
    rows = collect_sorted(
        find_licenses(
            documents(spark, ["x rare house terms", "common x house terms"]), index
        )
    )
    assert [[notice.score for notice in row.notices] for row in rows] == [
        [pytest.approx(0.964, abs=1e-3)],
        [],
    ]
