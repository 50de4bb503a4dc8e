"""Test the pipeline end to end, and every query on empty tables."""

import inspect

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from reelstrata.llm import chat, language, license_scan, lm_scoring, queries
from reelstrata.llm.corpus import SCHEMAS, read_table
from reelstrata.sources.scratch import materialize
from tests.llm.samples import TextGenerator, document, make_edge_case_documents, table

QUERIES = [f for _, f in inspect.getmembers(queries) if inspect.getmodule(f) is queries]
# Column names that the operators also use internally.
CLASHING_COLUMNS = "place row digest doc_key key key_hash score size fingerprint words start order".split()


def write_corpus(spark, folder, **rows_by_table):
    for name in SCHEMAS:
        table(spark, name, rows_by_table.get(name, [])).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def with_clashing_columns(df):
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("nothing"))


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_produce_empty_result(spark, nothing, query):
    assert query(spark, nothing).collect() == []


def test_empty_conversations_table_produces_no_windows(spark, nothing):
    turns = with_clashing_columns(read_table(spark, nothing, "conversations"))
    assert chat.audit_windows(chat.format_conversations(turns)).collect() == []


def test_standalone_operators_ignore_clashing_columns(spark):
    docs = with_clashing_columns(
        table(spark, "documents", [document(1, "All rights reserved")])
    )
    model = lm_scoring.train_language_model(docs, lm_scoring.ModelSettings(n_rounds=1))
    assert lm_scoring.score_texts(docs, model).first().n_known == 4
    assert (
        language.identify_languages(docs, language.learn_languages(docs)).first()[1]
        == "north"
    )
    assert license_scan.find_licenses(docs).first().license == "All-Rights-Reserved"


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    generator = TextGenerator(seed=7)
    clean = [
        document(n, generator.text(20 + 3 * n), source=f"site{n % 4}")
        for n in range(80)
    ]
    low_quality = [
        document(100 + n, "### ".join(generator.words(60)).upper()) for n in range(30)
    ]
    benchmark_text = generator.text(30)
    duplicate = document(200, clean[70][1].replace(" ", "  ", 1))
    contaminated = document(201, f"so {benchmark_text} too")
    # Fake credential for testing redaction.
    secret_doc = document(202, f"{generator.text(300)} password=made-up-for-the-test")
    rows = [
        *clean,
        *low_quality,
        duplicate,
        contaminated,
        secret_doc,
        *make_edge_case_documents(),
    ]
    labels = [
        (row[0], int(row not in low_quality), 0)
        for row in (*rows[:110:2], *make_edge_case_documents())
    ]
    folder = write_corpus(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_text)]
    )

    docs = with_clashing_columns(read_table(spark, folder, "documents"))
    input_columns, dropped_ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        docs = materialize(stage(spark, docs, folder))
        output_by_id = {row.doc_id: row for row in docs.collect()}
        assert docs.columns[: len(input_columns)] == input_columns
        assert {
            row[name] for row in output_by_id.values() for name in CLASHING_COLUMNS
        } == {"mine"}
        dropped_ids.append(input_ids - output_by_id.keys())
        if stage is corpus_pipeline.redact:
            assert docs.columns == input_columns and docs.count() == len(output_by_id)
            assert output_by_id[202].text.endswith(" [REDACTED]")
    assert dropped_ids[:4] == [set(range(100, 130)), {200, 9001, 9002}, {201}, set()]
    assert docs.filter("doc_id = 0").count() == 3
