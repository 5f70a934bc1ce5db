"""Test the filtered containment join against a brute-force comparison of blocks and templates."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from limnoqc.llm.license_notices import LICENSE_NOTICES, Notice
from limnoqc.llm.licenses import (
    COMMON_LICENSES,
    LicenseCatalogue,
    LicenseScan,
    license_findings,
)
from limnoqc.statements import build_statement
from tests.comparing import assert_same_rows, connect_duckdb, get_physical_plan, rows_of
from tests.llm.corpus import (
    corpus,
    ascii_lower,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_matches(rows, catalogue):
    templates = [
        set(pairwise(split_words(notice.text))) for notice in catalogue.templates
    ]
    for doc_id, text, *_ in rows:
        words = split_words(text)
        for start in range(0, len(words), catalogue.stride):
            block = words[start : start + 2 * catalogue.stride]
            bigrams = set(pairwise(block))
            for template_id, template in enumerate(templates):
                if 100 * len(template & bigrams) >= catalogue.percent * len(template):
                    yield doc_id, start, " ".join(block), template_id, len(
                        template & bigrams
                    ) / len(template)


def reference_phrase_findings(doc_id, text, catalogue):
    words = split_words(text)
    matches = [
        (offset, label)
        for label, phrase in (
            (notice.label, split_words(notice.text)) for notice in catalogue.phrases
        )
        for offset in range(len(words))
        if words[offset : offset + len(phrase)] == phrase
    ]
    offsets = [offset for offset, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    offset_bounds = min(offsets, default=None), max(offsets, default=None)
    return doc_id, len(words), len(matches), *offset_bounds, labels


def assert_equals_brute_force(scan, rows, catalogue):
    matches = rows_of(scan.matching_blocks().drop("label"))
    assert_same_rows(matches, brute_force_matches(rows, catalogue))
    expected = [reference_phrase_findings(*row[:2], catalogue) for row in rows]
    assert_same_rows([row[:6] for row in rows_of(scan.findings())], expected)
    return matches


@pytest.mark.parametrize("percent", [35, 80, 100])
def test_candidate_filters_keep_all_matches_when_all_tokens_are_frequent(
    spark, percent
):
    rng = random.Random(percent)

    def generate_text(num_words):
        words = rng.choices(
            ["a", "A", "ab", "b", "é", "É", "7"], [9, 3, 5, 3, 2, 1, 1], k=num_words
        )
        return "".join(word + rng.choice([" ", "_", ",\n * "]) for word in words)

    templates = [Notice(f"t{n}", generate_text(rng.randint(2, 9))) for n in range(25)]
    catalogue = LicenseCatalogue(
        templates, [Notice("twice", "a a"), Notice("p", "b a ab")], percent, 9
    )
    rows = [(n, generate_text(rng.randrange(50))) for n in range(80)]
    rows += [
        (100 + n, generate_text(n) + notice.text.strip(" _"))
        for n, notice in enumerate(templates)
    ]
    scan = LicenseScan(corpus(spark, rows), catalogue)

    matches = assert_equals_brute_force(scan, rows, catalogue)

    assert {(100 + n, n) for n in range(25)} <= {(row[0], row[3]) for row in matches}
    counts = Counter(
        " ".join(pair) for _, text in rows for pair in pairwise(split_words(text))
    )
    assert list(scan.token_ranks) == sorted(
        catalogue.vocabulary, key=lambda t: (counts[t], t)
    )


def test_edge_case_documents_are_scanned_in_full(uncoalesced_spark):
    rng = random.Random(3)
    rows = [
        *edge_case_rows(),
        (50, prose(rng, 150_000) + "Released under the MIT License"),
        *[(51, "cc by CC-BY cc by")] * 2,
        (51, "Apache_License"),
        (None, "GNU general\0public\tLICENSE"),
        (52, "MİT License, mit licenseé, mit\xa0license, submit license"),
        (52, "ſpdx license identifier isc"),
        (53, "-" * 100_000),
        (54, "all rights reserved " * 5_000),
    ]
    scan = LicenseScan(with_conflicting_columns(corpus(uncoalesced_spark, rows)))
    assert {
        row[0] for row in assert_equals_brute_force(scan, rows, COMMON_LICENSES)
    } == {50, 54}


def test_labels_every_notice_regardless_of_position_and_line_wrapping(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for notice in LICENSE_NOTICES * 6:
        comment = textwrap.indent(textwrap.fill(notice.text, 50), " * ")
        expected[len(rows)] = notice.label
        rows.append(
            (len(rows), f"{prose(rng, rng.randrange(120))}{comment} {prose(rng, 50)}")
        )
    findings = LicenseScan(corpus(spark, rows)).findings()
    for doc_id, base_labels, labels, score in rows_of(
        findings, "doc_id", *findings.columns[-3:]
    ):
        assert labels == ",".join(
            sorted({*base_labels.split(","), expected[doc_id]} - {""})
        )
        assert score == 1


def test_matches_edited_notice_but_not_scattered_words_or_unknown_license(spark):
    bsd_text = next(notice.text for notice in LICENSE_NOTICES if notice.label == "bsd")
    texts = [
        bsd_text.replace("permitted", "allowed"),
        " well ".join(bsd_text.split()),
        "Released under the Example License. All of the rights are reserved.",
    ]
    findings = LicenseScan(corpus(spark, enumerate(texts))).findings()
    expected = [(0, "bsd", 18 / 20), (1, "", 0.0), (2, "", 0.0)]
    assert_same_rows(rows_of(findings, "doc_id", "labels", "score"), expected)


def test_empty_corpus_or_catalogue_returns_no_matches(spark):
    assert rows_of(LicenseScan(corpus(spark, [])).findings()) == []
    findings = LicenseScan(
        corpus(spark, [(1, "MIT License")]), LicenseCatalogue([], [])
    ).findings()
    assert rows_of(findings) == [(1, 2, 0, None, None, "", "", 0.0)]


@pytest.mark.parametrize("text", ["Copyright", "word " * 41])
def test_rejects_notice_with_word_count_out_of_range(text):
    with pytest.raises(ValueError, match="2 to 40 words"):
        LicenseCatalogue([Notice("x", text)])


def test_phrase_findings_match_reference_sql_without_python_udfs(spark, medium_dir):
    expected = connect_duckdb(medium_dir).sql(build_statement("license_names"))
    findings = license_findings(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(findings)
    )
    assert_same_rows(rows_of(findings, *expected.columns), expected.fetchall())
    assert set(rows_of(findings.filter("n_base = 1"), "labels")) <= {
        ("apache,apache-2.0",),
        ("cc-by,cc-by-nc",),
        ("gpl,gpl-3.0",),
        ("mit",),
    }
