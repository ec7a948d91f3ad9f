from itertools import product

import pytest

from tablewood.llm.license_templates import TEMPLATES
from tablewood.llm.licenses import scan_licenses
from tablewood.llm.queries import document_licenses
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    uses_python_udf,
    read_document_texts,
)

NOTICES = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def test_detects_embedded_templates_ignoring_case_and_formatting(spark):
    texts = {
        n: f"{random_text(n, 40)} {text.upper().replace(' ', chr(10) + ' * ', 9)} {random_text(-n, 40)}"
        for n, (_, text) in enumerate(TEMPLATES)
    }
    actual = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [(actual[n]["licenses"], actual[n]["dice"]) for n in texts] == [
        ([name], 1) for name, _ in TEMPLATES
    ]


def test_scores_by_dice_coefficient_and_applies_threshold(spark):
    template = random_text(1, 120)
    first, second, *middle, second_last, last = template.split()
    texts = {
        n: f"{first} {second} {replace_random_words(' '.join(middle), n, n)} {second_last} {last}"
        for n in range(20)
    }
    texts[20] = " ".join(middle[:60])
    actual = collect_by_id(
        scan_licenses(documents(spark, texts), [("Made-Up", template)], max_gap=30)
    )
    expected = {n: brute_force.dice(text, template) for n, text in texts.items()}
    assert {n: row["dice"] for n, row in actual.items()} == {
        n: pytest.approx(dice) if dice >= 0.8 else None for n, dice in expected.items()
    }
    assert min(expected.values()) < expected[19] < 0.8 < expected[5] < 1


def test_handles_adjacent_notices_british_spelling_and_ties(spark):
    docs_df = documents(
        spark, {1: "All rights reserved. Released under the MIT Licence."}
    )
    assert scan_licenses(docs_df).first().licenses == [
        "LicenseRef-All-Rights-Reserved",
        "MIT",
    ]
    tied_templates = [
        ("B", "all rights reserved"),
        ("A", "All Rights Reserved!"),
        ("C", "x"),
        ("D", None),
    ]
    assert scan_licenses(docs_df, tied_templates).first().licenses == ["A"]
    assert scan_licenses(docs_df, []).first().licenses == []


def test_detects_concatenated_license_pairs_without_false_positives(spark):
    # Synthetic third-party notice files.
    pairs = list(
        product(TEMPLATES, ["\nCopyright (c) 2010 Foo Inc.\n", " "], TEMPLATES)
    )
    texts = {
        n: first[1] + sep + second[1] for n, (first, sep, second) in enumerate(pairs)
    }
    actual = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [(actual[n]["licenses"], actual[n]["dice"]) for n in texts] == [
        (sorted({first[0], second[0]}), 1) for first, _, second in pairs
    ]


def test_detects_notice_inside_longer_sentence(spark):
    texts = {
        1: "This software is released under the MIT License.",
        2: "This software is released under the terms of the License.",
    }
    actual = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [(actual[n]["licenses"], actual[n]["dice"]) for n in texts] == [
        (["MIT"], 1),
        ([], None),
    ]


def test_scores_concatenated_modified_licenses_independently(spark):
    # License texts deliberately modified for this test, with a fictional copyright holder.
    full_texts = {name: text for name, text in reversed(TEMPLATES)}
    bsd = full_texts["BSD-3-Clause"].replace(
        "the copyright holder nor", "Foo Bar Baz Holdings Inc nor"
    )
    isc = full_texts["ISC"].replace(
        "in all copies", f"in {random_text(1, 6)} all copies"
    )
    texts = {1: bsd + bsd, 2: full_texts["MIT"] + isc + bsd}
    actual = collect_by_id(scan_licenses(documents(spark, texts)))
    assert actual[1]["licenses"] == ["BSD-3-Clause"]
    assert {match["license"]: match["dice"] for match in actual[2]["matches"]} == {
        "MIT": 1,
        "ISC": pytest.approx(brute_force.dice(isc, full_texts["ISC"])),
        "BSD-3-Clause": pytest.approx(
            brute_force.dice(bsd, full_texts["BSD-3-Clause"])
        ),
    }


def test_handles_edge_cases_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (50, f"{LONG_TEXT} Released under the MIT License.")]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert [(row.doc_id, row.best_license) for row in actual if row.licenses] == [
        (50, "MIT")
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_license_query_detects_notices_without_python_udfs(spark, sample_dir):
    licenses_df = document_licenses(spark, sample_dir)
    actual = collect_by_id(licenses_df)
    texts = read_document_texts(sample_dir)
    assert actual.keys() == texts.keys() and not uses_python_udf(licenses_df)
    for doc_id, text in texts.items():
        assert set(actual[doc_id]["licenses"]) >= {
            NOTICES[n] for n in NOTICES if n in text
        }
        assert not actual[doc_id]["licenses"] or "icense" in text or "reserved" in text
    assert {name for row in actual.values() for name in row["licenses"]} == set(
        NOTICES.values()
    )
