"""Tests for detecting verbatim, reworded and partial benchmark items injected into documents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstrata.llm import decontamination, queries
from reelstrata.llm.corpus import read_table
from reelstrata.llm.latent_space import fit_latent_space
from reelstrata.llm.words import Words
from tests.helpers import collect_rows, collect_sorted_rows
from tests.llm.samples import (
    TextGenerator,
    document,
    documents,
    make_edge_case_documents,
    table,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
def test_lcs_length_matches_dynamic_programming_reference(a, b):
    lengths = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, j in np.ndindex(len(a), len(b)):
        candidates = (
            lengths[i, j] + (a[i] == b[j]),
            lengths[i + 1, j],
            lengths[i, j + 1],
        )
        lengths[i + 1, j + 1] = max(candidates)
    assert decontamination.common_subsequence_length(a, b) == lengths[-1, -1]


def test_latent_space_recovers_singular_vectors_of_low_rank_matrix(spark):
    texts = [TextGenerator(seed=n).text(24) for n in range(12)]
    space = fit_latent_space(documents(spark, texts), rank=64)
    words = Words.folded(pa.array(texts))
    vectors = space.embed(space.passages(words.hashes(), words.counts).tiles())
    # The embeddings are the rows of U, which is orthogonal when the SVD is not truncated.
    assert vectors @ vectors.T == pytest.approx(np.eye(12), abs=1e-3)


def test_detects_injected_items_without_false_positives(spark):
    generator = TextGenerator(seed=5)
    items = [generator.words(n) for n in (10, 15, 24, 33, 47, 60, 60, 60, 300)]

    def replace_words(words, stride):
        return ["other" if n % stride == 1 else word for n, word in enumerate(words)]

    cases = [(n % 6, items[n % 6], "item") for n in range(48)]
    cases += [
        (3, [f"{word.upper()}!!" for word in items[3]], "item"),
        (4, replace_words(items[4], 5), "item"),
        (5, [*items[5][:20], "and", "so", *items[5][24:]], "item"),
        (6, [*replace_words(items[6], 3), "so", "forty", "two"], "answer"),
        (7, [*replace_words(items[7][:55], 3), *items[7][55:]][3:], "answer"),
        (8, items[8][100:160], "excerpt"),
        (8, items[8][206:223], "quotation"),
        (6, replace_words(items[6], 3), None),
        (5, sorted(items[5]), None),
        (4, items[4][:7], None),
    ]
    texts = [
        " ".join([*generator.words(n // 6 * 9), *words, *generator.words(n % 2 * 200)])
        for n, (_, words, _) in enumerate(cases)
    ]
    texts += [generator.text(300) for _ in range(150)]
    long_doc = document(8000, f"{generator.text(70_000)} {' '.join(items[2])}")
    rows = [
        *(document(n, text) for n, text in enumerate(texts)),
        long_doc,
        *make_edge_case_documents(),
    ]
    docs = table(spark, "documents", rows)
    item_rows = [
        (n, " ".join(item), "Forty-two." if n == 6 else None)
        for n, item in enumerate(items)
    ]
    item_rows += [(20, None, None), (21, "", ""), (22, texts[-1][:20], None)]
    benchmark = table(spark, "item_id int, text string, answer string", item_rows)

    leaks = decontamination.find_leaks(docs, benchmark, block_bytes=2500)
    expected = [
        (n, item_id, reason) for n, (item_id, _, reason) in enumerate(cases) if reason
    ]
    assert collect_sorted_rows(leaks.drop("overlap", "text_hash")) == [
        *expected,
        (8000, 2, "item"),
    ]

    report = collect_rows(decontamination.contamination_report(docs, leaks))
    assert len(report) == len(rows)
    assert {(0, True, 1, 0, 1.0, "item"), (None, False, 0, None, None, None)} <= set(
        report
    )
    assert (
        decontamination.drop_contaminated(docs, leaks).count()
        == len(rows) - len(expected) - 1
    )


def test_keeps_clean_document_sharing_id_with_contaminated_document(spark):
    item = TextGenerator(seed=1).text(30)
    clean_text = TextGenerator(seed=2).text(30)
    rows = [(1, item), (1, clean_text), (None, item), (None, clean_text), (None, None)]
    docs = table(spark, "doc_id long, text string", rows)
    leaks = decontamination.find_leaks(docs, table(spark, "benchmark", [(0, item)]))
    clean_rows = collect_rows(decontamination.drop_contaminated(docs, leaks))
    assert sorted(clean_rows, key=str) == [row for row in rows if row[1] != item]


def test_sample_leaks_match_substring_search(spark, sample):
    items = [
        row.text.casefold() for row in read_table(spark, sample, "benchmark").collect()
    ]
    texts = collect_rows(
        read_table(spark, sample, "documents").select("doc_id", "text")
    )
    expected = [
        (n,)
        for n, text in sorted(texts)
        if any(item in text.casefold() for item in items)
    ]
    actual = (
        queries.benchmark_leaks(spark, sample).filter("contaminated").select("doc_id")
    )
    assert collect_sorted_rows(actual) == expected != []
