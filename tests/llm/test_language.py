"""Test language identification on texts with known language proportions."""

import pytest

from reelstrata.llm import language, queries
from reelstrata.llm.corpus import read_table
from tests.llm.samples import (
    TextGenerator,
    document,
    documents,
    make_edge_case_documents,
    table,
)

LANGUAGES = ["east", "north", "south"]


@pytest.fixture(scope="module")
def profiles(spark):
    doc_counts = {"east": 5, "north": 60, "south": 20}
    seeds = [(lang, n) for lang in doc_counts for n in range(doc_counts[lang])]
    rows = [document(n, TextGenerator(lang, n).text(80), lang) for lang, n in seeds]
    return language.learn_languages(
        table(spark, "documents", [*rows, document(0, "12", "digits")])
    )


def test_identifies_languages_in_monolingual_and_multilingual_texts(spark, profiles):
    east, north, south = (TextGenerator(lang, seed=99) for lang in LANGUAGES)
    mixes = [
        {"north": north.text(3000)},
        {"south": south.text(4).upper()},
        {"south": south.text(300), "north": north.text(100)},
        {"north": north.text(2000), "east": east.text(30)},
        {"east": east.text(200), "south": south.text(150), "north": north.text(100)},
    ]
    texts = [". ".join(parts.values()) for parts in mixes]
    predictions = language.identify_languages(documents(spark, texts), profiles)
    assert profiles.languages == LANGUAGES
    for parts, row in zip(mixes, predictions.orderBy("doc_id").collect()):
        n_bytes = [len(text.encode()) for text in parts.values()]
        assert [part.lang for part in row.languages] == list(parts)
        expected_shares = [n / sum(n_bytes) for n in n_bytes]
        assert [part.share for part in row.languages] == pytest.approx(
            expected_shares, abs=0.02
        )
        assert row.lang_pred == row.languages[0].lang
        assert 1 / 3 < row.score <= row.languages[0].share


def test_edge_case_rows_are_preserved_and_texts_without_letters_are_undetermined(
    spark, profiles
):
    rows = [
        *make_edge_case_documents(),
        document(1, "12 + 3 = €15"),
        document(2, "漢字"),
    ]
    predictions = language.identify_languages(
        table(spark, "documents", rows), profiles
    ).collect()
    assert [row.doc_id for row in predictions] == [row[0] for row in rows]
    undetermined = [tuple(row) for row in predictions if row.lang_pred not in LANGUAGES]
    assert undetermined == [(doc_id, "und", 0, []) for doc_id in (9000, 9001, 9002, 1)]


def test_language_is_undetermined_without_training_labels(spark):
    docs = table(spark, "documents", [document(1, "some words", lang=None)])
    predictions = language.identify_languages(docs, language.learn_languages(docs))
    assert predictions.first().lang_pred == "und"


def test_accuracy_on_held_out_sample_documents(spark, sample):
    predictions = queries.document_languages(spark, sample).where("held_out")
    rows = predictions.join(read_table(spark, sample, "documents"), "doc_id").toPandas()
    assert len(rows) > 200
    assert (rows.lang == rows.lang_pred).mean() > 0.98
