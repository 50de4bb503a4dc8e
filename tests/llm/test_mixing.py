"""Test data mixing: per-source targets, sampled word counts and curriculum ordering."""

from collections import Counter

import pytest

from reelstrata.llm import mixing
from reelstrata.session import configured
from tests.helpers import LARGE_SCALE_CONFIG, collect_rows, collect_sorted_rows
from tests.llm.samples import (
    document,
    make_edge_case_documents,
    reference_tokenize,
    table,
)


def make_corpus(spark, **sizes):
    source_sizes = [(source, size) for source in sizes for size in sizes[source]]
    rows = [
        document(n, "w " * size, source=source)
        for n, (source, size) in enumerate(source_sizes)
    ]
    return table(spark, "documents", rows)


def make_schedules(spark, **weights):
    return table(spark, "source string, weights array<double>", list(weights.items()))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = make_corpus(
        spark, a=[5, 5], b=[20] * 4, c=[7, 9, 10] * 10, d=[10, 3] * 50, e=[0]
    )
    weights = make_schedules(spark, a=[5], b=[1, 3], c=[1], d=[2, 0, 2, 0], e=[9])
    mix = mixing.plan_mix(docs, weights)
    usage = mix.usage().toPandas()
    by_source = usage.groupby("source").agg({"target": "first", "taken": "sum"})
    # Of 1000 words, a is capped at 30. Its excess fills b to its cap of 240; c and d split the rest.
    assert by_source.target.tolist() == pytest.approx([30, 240, 365, 365, 0])
    assert by_source.taken.tolist() == pytest.approx([30, 240, 365, 365, 0], abs=4)
    assert usage.eval("taken <= 3 * size and (size == 0 or taken % size == 0)").all()

    with configured(spark, LARGE_SCALE_CONFIG):
        repartitioned_mix = mixing.plan_mix(docs.repartition(5), weights)
        assert collect_sorted_rows(
            repartitioned_mix.draws.drop("entry")
        ) == collect_sorted_rows(mix.draws.drop("entry"))


def test_cumulative_mix_follows_weight_schedules(spark):
    docs = make_corpus(
        spark, early=[4, 6] * 200, late=[5] * 400, middle=[5] * 400, unplanned=[5]
    )
    weights = make_schedules(
        spark, early=[2, 0], late=[0, 2], middle=[0, None, 4, -1, 0]
    )
    mix = mixing.plan_mix(docs, weights, budget=6000 / 6005)
    ordered = mix.arrange(docs).toPandas().assign(size=lambda pdf: pdf.n_chars // 2)
    assert ordered.step.tolist() == list(range(1, len(ordered) + 1))
    assert ordered.position.is_monotonic_increasing
    for progress, middle_words in [
        (0.25, 0),
        (0.375, 250),
        (0.5, 1000),
        (0.75, 2000),
        (1, 2000),
    ]:
        word_counts = (
            ordered[ordered.position <= progress].groupby("source")["size"].sum()
        )
        expected = [
            2000 * (2 * progress - progress**2),
            2000 * progress**2,
            middle_words,
            0,
        ]
        sources = ["early", "late", "middle", "unplanned"]
        assert [word_counts.get(source, 0) for source in sources] == pytest.approx(
            expected, abs=3
        )


def test_edge_case_rows_get_word_counts_and_null_source_sorts_last(spark):
    rows = [
        *make_edge_case_documents(),
        document(1, "a b c", source="Z"),
        document(2, "a b", source="é"),
    ]
    docs = table(spark, "documents", rows)
    schedules = dict(
        collect_rows(mixing.assign_round_robin_schedules(docs, [[5.0], [2.0], [1.0]]))
    )
    assert schedules == {"Z": [5], "web": [2], "é": [1], None: [5]}
    usage = collect_rows(
        mixing.plan_default_mix(docs).usage().select("doc_id", "size", "taken")
    )
    expected_sizes = Counter((row[0], len(reference_tokenize(row[1]))) for row in rows)
    assert Counter(row[:2] for row in usage) == expected_sizes
    assert {(1, 3, 9), (2, 2, 6), (9021, 40, 120), (9000, 0, 0)} <= set(usage)


def test_preserves_documents_with_duplicate_or_null_ids(spark):
    id_text_pairs = [
        (1, "a b"),
        (1, "a b"),
        (1, "c d e"),
        (None, "f"),
        (None, "g h"),
        (2, "i"),
    ]
    rows = [document(*pair) for pair in id_text_pairs]
    docs = table(spark, "documents", rows)
    ordered = mixing.plan_default_mix(docs).arrange(docs)
    assert Counter(collect_rows(ordered.select(docs.columns))) == Counter(rows)
