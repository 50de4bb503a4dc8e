"""Test the co-trained quality classifier's accuracy on held-out labels."""

import pytest
from pyspark.sql.functions import col

from reelstrata.llm import quality
from reelstrata.llm.corpus import read_table
from tests.llm.samples import TextGenerator, document, make_edge_case_documents, table


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    is_held_out = col("doc_id") % 2 == 0
    model = quality.train_quality_model(docs, labels.where(~is_held_out))
    scored = (
        quality.score_quality(docs, model)
        .join(labels.where(is_held_out), "doc_id")
        .toPandas()
    )
    assert scored.keep[scored.quality == 1].mean() > 0.99
    assert scored.keep[scored.quality == 0].mean() < 0.1
    assert ((scored.score - scored.quality) ** 2).mean() < 0.02
    assert min(model.n_pseudo_labels.values()) > 100


def test_content_view_learns_from_metadata_view_pseudo_labels(spark):
    def make_document(doc_id, language, source):
        return document(
            doc_id, TextGenerator(language, doc_id).text(80), "unknown", source
        )

    # Only "north" documents and a few "south" ones are labelled. The content view can learn that
    # "east" documents are low quality only from the metadata view, which sees their source.
    rows = [make_document(n, "north", "library") for n in range(120)]
    rows += [make_document(n, "south", "spam") for n in range(120, 150)]
    rows += [make_document(n, "east", "spam") for n in range(150, 250)]
    docs = table(spark, "documents", rows)
    labels = table(spark, "labels", [(n, int(n < 120), 0) for n in range(20, 150)])
    eval_docs = table(spark, "documents", [make_document(999, "east", "elsewhere")])

    def compute_content_score(n_rounds):
        model = quality.train_quality_model(
            docs, labels, quality.CoTraining(n_rounds=n_rounds)
        )
        return quality.score_quality(eval_docs, model).first().content_score

    assert compute_content_score(2) < 0.05 < 0.3 < compute_content_score(0)


@pytest.mark.parametrize("label, is_kept", [(None, True), (1, True), (0, False)])
def test_scores_all_edge_case_rows_with_single_class_or_null_labels(
    spark, label, is_kept
):
    rows = make_edge_case_documents()
    docs = table(spark, "documents", rows)
    labels = table(spark, "labels", [(row[0], label, None) for row in rows])
    model = quality.train_quality_model(docs, labels, quality.CoTraining(n_rounds=1))
    scored = quality.score_quality(docs, model).collect()
    assert [(row.doc_id, row.keep) for row in scored] == [
        (row[0], is_kept) for row in rows
    ]
    assert quality.drop_low_quality(docs, model).count() == is_kept * len(rows)
