"""Licence detection tests. The notices are synthetic, based on the licences' public wording."""

import pytest

from piecework.llm.licence_templates import TEMPLATES, LicenceTemplate
from piecework.llm.licences import scan_licences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

GRANT_TEMPLATE = LicenceTemplate(
    "grant", "you may {{copy this work}} for any purpose {{without charge}} whatsoever"
)


def matches(spark, texts, **options):
    return [
        row.licences
        for row in collect_sorted(scan_licences(documents(spark, texts), **options))
    ]


def test_each_template_matches_its_wording_embedded_in_text(spark):
    texts = [
        f"{generate_text(1, 30)} {template.wording.upper()} {generate_text(2, 30)}"
        for template in TEMPLATES
    ]
    for template, licences in zip(TEMPLATES, matches(spark, texts), strict=True):
        assert (template.label, 1) in {(match.label, match.score) for match in licences}


def test_finds_all_licence_name_occurrences_within_text_boundaries(spark):
    texts = [
        "MIT license; mit\nLICENSE, cc cc-by by",
        "GNU Lesser General Public License, apache licensed, the MIT",
        "License",
        f"{generate_text(1, 200_000)} Apache_License",
    ]
    assert [
        [(m.label, m.base, m.start) for m in licences]
        for licences in matches(spark, texts)
    ] == [
        [("mit", True, 0), ("mit", True, 2), ("cc-by", True, 5)],
        [("lgpl", False, 1)],
        [],
        [("apache", True, 200_000)],
    ]


def test_licence_name_suffix_alone_does_not_match(spark):
    assert matches(spark, ["General Public License"]) == [[]]


def test_finds_all_occurrences_in_text_of_only_licence_names(spark):
    (licences,) = matches(spark, ["MIT License, CC BY. " * 10_000])
    assert [match.start for match in licences] == list(range(0, 40_000, 2))
    assert [(match.label, match.score) for match in licences] == [
        ("mit", 1),
        ("cc-by", 1),
    ] * 10_000


def test_requires_all_key_phrases_near_expected_offsets(spark):
    exact, fuzzy, *non_matches = matches(
        spark,
        [
            "You may copy this work for any purpose without charge whatsoever.",
            "One may copy this work for any lawful, private purpose without charge.",
            "You may copy this work for any purpose without paying whatsoever.",
            f"You may copy this work for any purpose {generate_text(1, 4)} without charge whatsoever.",
            "Without charge whatsoever you may copy this work for any purpose.",
            "Copy this work a b c without charge.",
        ],
        templates=[GRANT_TEMPLATE],
    )
    assert [(m.start, m.end, m.score) for m in exact] == [(2, 10, 1)]
    assert [(m.end, m.score) for m in fuzzy] == [(12, pytest.approx(9 / 11))]
    assert non_matches == [[]] * 4


def test_edge_case_and_duplicate_rows_have_no_licence(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    rows = scan_licences(docs_df.union(docs_df)).collect()
    assert [row.licences for row in rows] == [[]] * 2 * len(EDGE_CASE_TEXTS)
    assert_columns_preserved(rows[0], ["n_words", "licences"])


def test_empty_inputs_and_template_without_key_phrase(spark):
    assert matches(spark, []) == []
    assert matches(spark, ["MIT License"], templates=[]) == [[]]
    with pytest.raises(ValueError, match="no key phrase"):
        matches(spark, [], templates=[LicenceTemplate("vague", "some rights")])
