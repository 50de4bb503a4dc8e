"""Test the operators' shared array kernels against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reelstrata.llm import tasks
from reelstrata.llm.arrays import UnionFind
from reelstrata.llm.words import Words
from tests.llm.samples import reference_connected_components, reference_tokenize

TEXTS = st.lists(
    st.none() | st.text("aAbZé \t\n\x0b\x1c\0.🙂", max_size=40), min_size=1
)
fast_settings = settings(deadline=None, max_examples=60, database=None)


@fast_settings
@given(TEXTS)
@example(["a", "a\0"])
def test_words_and_hashes_are_consistent_with_regex_tokenizer(texts):
    words = Words.spaced(pa.array(texts, pa.string()))
    expected = [reference_tokenize(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert (strings := words.strings().to_pylist()) == sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@fast_settings
@given(TEXTS)
def test_ngrams_do_not_depend_on_neighbouring_texts(texts):
    def hash_ngrams(batch):
        return np.array(
            Words.spaced(pa.array(batch, pa.string())).ngram_buckets((2, 3, 4), 16)
        )

    assert np.array_equal(
        hash_ngrams(texts), np.hstack([hash_ngrams([text]) for text in texts])
    )


def test_normalisation_folds_case_and_strips_punctuation_in_any_script():
    words = Words.folded(pa.array(["«Straße», ÉTÉ—2 ЖАР!", "STRASSE"]))
    assert words.strings().to_pylist() == ["strasse", "été", "2", "жар", "strasse"]


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_find_matches_reference_connected_components(edges):
    union_find = UnionFind(30)
    for batch in np.array_split(np.array(edges, int).reshape(-1, 2), 3):
        union_find.link(*batch.T)
    expected = reference_connected_components(range(30), edges)
    assert dict(zip(*union_find.spanning_links())) == {
        node: root for node, root in expected.items() if node != root
    }


def test_chunks_are_bounded_and_never_split_a_text():
    texts = ["a" * 100] * 50 + ["b" * 5000, None] + [""] * 100
    chunks = list(tasks.iter_chunks([pa.record_batch({"text": texts})], n_bytes=1000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= 16


def test_arrays_are_summed_over_partitions(spark):
    def count_by_bucket(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return np.bincount(ids % 70, minlength=70)

    assert (
        tasks.total(spark.range(210, numPartitions=4), count_by_bucket, (7, 10)) == 3
    ).all()


def test_broadcast_rejects_model_over_size_limit(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_SHARED_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        tasks.share(spark, bytes(101))
