"""Test license detection on verbatim and edited notices at every window alignment."""

import re

import pytest

from reelstrata.llm import license_scan
from reelstrata.llm.license_templates import TEMPLATES, Template
from tests.helpers import get_executed_plan, collect_rows, collect_sorted_rows
from tests.llm.samples import (
    TextGenerator,
    document,
    documents,
    make_edge_case_documents,
    table,
)


@pytest.mark.parametrize("jaccard, rows", [(1 / 6, 1), (0.5, 2), (0.8, 5)])
def test_lsh_band_count_is_minimal_for_false_negative_rate(jaccard, rows):
    n_bands = license_scan.bands_needed(jaccard, rows, 1e-4)
    band_miss_prob = 1 - jaccard**rows
    assert band_miss_prob**n_bands <= 1e-4 < band_miss_prob ** (n_bands - 1)


def test_detects_notices_at_any_offset_and_distinguishes_related_licenses(spark):
    generator = TextGenerator()
    cases = [(template, n) for template in TEMPLATES for n in range(8)]
    texts = [
        f"{generator.text(n)}\n{t.notice.upper()}. {generator.text(n % 3 * 9)}"
        for t, n in cases
    ]
    matches = license_scan.find_licenses(documents(spark, texts))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(matches)
    )
    assert sorted(matches.collect()) == [
        (n, t.license, 1) for n, (t, _) in enumerate(cases)
    ]


def test_containment_is_exact_and_local(spark):
    generator = TextGenerator()
    terms = [f"term{n}" for n in range(32)]

    def make_notice(*edit_positions):
        return " ".join(
            "other" if n in edit_positions else word for n, word in enumerate(terms)
        )

    texts = [
        make_notice(10),
        make_notice(10, 20),
        make_notice(5, 15, 25),
        " ".join(reversed(terms)),
    ]
    texts.append(" ".join([*terms[:16], generator.text(300), *terms[14:]]))
    texts.append(f"{generator.text(60_000)} ours, and OURS alone; {make_notice()}")
    rows = [
        *(document(n, text) for n, text in enumerate(texts)),
        *make_edge_case_documents(),
    ]
    templates = [
        Template("Long", "long", make_notice()),
        Template("Brief", "brief", "ours and ours alone"),
        Template("Too short", "short", "term1 term2"),
    ]
    docs = table(spark, "documents", rows)
    matches = license_scan.find_licenses(docs, templates)
    report = collect_rows(license_scan.license_report(docs, matches))
    assert len(report) == len(rows)
    licensed_rows = sorted(row for row in report if row[1:] != (0, "", None))
    assert licensed_rows == [
        (0, 1, "Long", 0.9),
        (1, 1, "Long", 0.8),
        (5, 2, "Brief,Long", 1),
    ]


def test_empty_template_list_returns_no_matches(spark):
    assert (
        collect_sorted_rows(
            license_scan.find_licenses(documents(spark, ["All rights reserved"]), [])
        )
        == []
    )
