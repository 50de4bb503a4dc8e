"""Test token counts against brute force, and the neural model's normalisation and held-out gain."""

from collections import Counter
from math import log10

import numpy as np
import pytest

from reelstrata.llm import lm_scoring, queries
from reelstrata.llm.log_bilinear import LogBilinear, Trainer
from tests.helpers import collect_sorted_rows
from tests.llm.samples import (
    TextGenerator,
    document,
    documents,
    make_edge_case_documents,
    reference_tokenize,
    table,
)


def test_log_bilinear_model_learns_pattern_and_probabilities_sum_to_one():
    rng, n_symbols = np.random.default_rng(0), 30
    unigram = np.full(n_symbols, 1 / n_symbols)
    model = LogBilinear(unigram, n_context=2, n_dimensions=16)
    contexts = rng.integers(n_symbols, size=(150_000, 2))
    assert model.log_lift(contexts[:9], np.arange(9)) == pytest.approx(0, abs=1e-6)

    Trainer(model, rate=0.2, seed=0).learn(contexts, (contexts[:, 1] + 7) % n_symbols)
    for context in contexts[:20]:
        log_lifts = model.log_lift(
            np.tile(context, (n_symbols, 1)), np.arange(n_symbols)
        )
        probabilities = unigram * np.exp(log_lifts)
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)
        assert probabilities[(context[1] + 7) % n_symbols] > 0.8


def test_counts_are_exact_for_frequent_rare_and_unknown_words(spark):
    def tokenize(row):
        return [*reference_tokenize(row[1]), None]

    train_rows = [
        *(document(n, TextGenerator(seed=n).text(90)) for n in range(40)),
        *make_edge_case_documents(),
    ]
    eval_rows = [
        *train_rows,
        *(
            document(100 + n, TextGenerator("south", n).text(9) + " ka")
            for n in range(3)
        ),
    ]
    settings = lm_scoring.ModelSettings(n_symbols=50, n_frequent=100, n_rounds=1)
    model = lm_scoring.train_language_model(
        table(spark, "documents", train_rows), settings
    )
    scores = collect_sorted_rows(
        lm_scoring.score_texts(table(spark, "documents", eval_rows), model)
    )

    counts = Counter(token for row in train_rows for token in tokenize(row))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    smoothed_total = counts.total() + len(counts) + 1
    assert len(scores) == len(eval_rows)
    for actual, row in zip(
        scores, sorted(eval_rows, key=lambda row: (row[0] is not None, row[0]))
    ):
        token_counts = [counts[token] for token in tokenize(row)]
        base_score = sum(log10((count + 1) / smoothed_total) for count in token_counts)
        assert actual[:4] == (
            row[0],
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(base_score),
        )
        assert -np.inf < actual[4] < 0


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = lm_scoring.train_language_model(documents(spark, []))
    assert collect_sorted_rows(
        lm_scoring.score_texts(documents(spark, ["a b"]), model)
    ) == [(0, 3, 0, 0, 0)]


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample):
    rows = queries.language_model_scores(spark, sample).where("held_out").toPandas()
    assert (rows.score - rows.base_score).sum() / rows.n_tokens.sum() > 0.1
    assert (rows.score > rows.base_score).mean() > 0.9
