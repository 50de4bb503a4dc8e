"""Detect benchmark items in documents, including paraphrased copies.

Every document passage is compared with the benchmark passages by cosine similarity in a latent
semantic space. Each candidate is then verified on the surrounding words, using their longest common
subsequence with the item and whether they contain the item's answer.

The benchmark is the query set and is broadcast in blocks of bounded size. No text is shuffled, and
every candidate is verified.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from reelstrata.llm.arrays import run_offsets, run_indices, concat_ranges
from reelstrata.llm.corpus import null_safe_key, join_findings
from reelstrata.llm.latent_space import PASSAGE_WORDS, LatentSpace, fit_latent_space
from reelstrata.llm.tasks import Batches, iter_chunks, share
from reelstrata.llm.words import Words
from reelstrata.operators.reports import union_all
from reelstrata.sources.scratch import materialize

_LEAK_SCHEMA = (
    "doc_id long, text_hash long, item_id long, overlap double, evidence string"
)
_COSINES_PER_BATCH = 1 << 19
_QUERY_STRIDE = PASSAGE_WORDS // 2
# An item without an answer is treated as a completion task, with its last words as the answer.
_COMPLETION_WORDS = 5


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for detecting an item in a document. Matching ignores case and punctuation.

    Attributes:
        min_cosine: Minimum cosine similarity for a passage to become a candidate.
        item_overlap: For `item` evidence, the fraction of the item's words required in order.
        answered_overlap: For `answer` evidence, the fraction required along with the full answer.
        excerpt_overlap: For `excerpt` evidence, the fraction of one item passage required in order.
        quotation_words: For `quotation` evidence, the number of consecutive words that must match.
        min_item_words: Minimum item length. Shorter items are ignored because they match by chance.
    """

    min_cosine: float = 0.45
    item_overlap: float = 0.7
    answered_overlap: float = 0.5
    excerpt_overlap: float = 0.75
    quotation_words: int = 13
    min_item_words: int = 8


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `overlap` and `evidence` for each matching document-item pair.

    `overlap` is the fraction of the item's words found in order. An additional `text_hash` column
    distinguishes texts that share an id. Null and empty texts never match. Duplicate rows in either
    table are matched independently.

    Args:
        documents: DataFrame with `doc_id` and `text`.
        benchmark: DataFrame with `item_id`, `text` and optionally `answer`.
        rules: Leak detection thresholds.
        block_bytes: Approximate size of the benchmark block searched for in each pass.
    """
    answer = (
        col("answer") if "answer" in benchmark.columns else lit(None).cast("string")
    )
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.alias("answer")
    )
    documents = documents.select(col("doc_id").cast("long"), "text")
    space = fit_latent_space(documents.select("text").union(items.select("text")))

    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", *items.columns)))).first()[0] or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    block = pmod(xxhash64("item_id", "text"), n_blocks)
    indexes = (
        _BenchmarkIndex(items.filter(block == i).toArrow(), space, rules)
        for i in range(n_blocks)
    )
    return union_all(_scan_for_leaks(index, documents) for index in indexes)


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matched item count `n_items` and best match.

    The best match has the highest `overlap`, then the lowest `item_id`, and is null for a clean
    document. Rows with the same id, including null, get the same result.
    """
    match = struct("item_id", "overlap", "evidence")
    report = join_findings(
        documents.select("doc_id"),
        leaks,
        count_distinct(null_safe_key("item_id")).alias("n_items"),
        min_by(match, struct(-col("overlap"), "item_id", "evidence")).alias("best"),
    ).fillna({"n_items": 0})
    contaminated = (col("n_items") > 0).alias("contaminated")
    return report.select("doc_id", contaminated, "n_items", "best.*")


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop contaminated rows, keeping clean texts that share an id (including null) with one."""
    same_id = documents["doc_id"].eqNullSafe(leaks["doc_id"])
    same_text = xxhash64(documents["text"]) == leaks["text_hash"]
    return documents.join(leaks, same_id & same_text, "left_anti")


def common_subsequence_length(pattern: list[int], text: list[int]) -> int:
    """Compute the longest common subsequence length using bit vectors (Hyyrö, 2004)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for word in text:
        if matched := unmatched & position_masks.get(word, 0):
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(pattern) - unmatched.bit_count()


class _BenchmarkIndex:
    """Index of one block of benchmark items, used to scan chunks of documents."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: LeakRules):
        self._space, self._rules = space, rules
        self._ids = items["item_id"].to_pylist()
        words, answers = (
            Words.folded(items[name].combine_chunks()) for name in ("text", "answer")
        )
        hashes, counts = words.hashes(), words.counts
        self._words = np.split(hashes, run_offsets(counts)[1:-1])
        self._answers = np.split(answers.hashes(), run_offsets(answers.counts)[1:-1])

        # Queries are overlapping passages of an item; the last is aligned to the end of the item.
        n_strides = -(-np.maximum(counts - PASSAGE_WORDS, 0) // _QUERY_STRIDE)
        n_queries = np.where(counts >= rules.min_item_words, 1 + n_strides, 0)
        self._item = run_indices(n_queries)
        lengths = np.minimum(counts[self._item], PASSAGE_WORDS)
        last_offset = counts[self._item] - lengths
        self._offset = np.minimum(
            _QUERY_STRIDE * concat_ranges(0, n_queries), last_offset
        )
        query_words = hashes[
            concat_ranges(run_offsets(counts)[self._item] + self._offset, lengths)
        ]
        queries = _l2_normalize(
            space.embed(space.passages(query_words, lengths).tiles())
        )
        # Rescale items shorter than a passage: filling only part of one lowers their best cosine.
        self._queries = (queries.T * np.sqrt(PASSAGE_WORDS / lengths)).astype(
            np.float32
        )

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, str]]:
        """Return the text index, item id, overlap and evidence for each item found in a text."""
        words = Words.folded(texts)
        hashes = words.hashes()
        starts = run_offsets(words.counts)
        best_matches = {}
        for row, word_offset, query_index in self._candidates(hashes, words.counts):
            key = row, self._item[query_index]
            best_overlap, _ = best_matches.get(key, (0, None))
            if best_overlap < 1:
                match = self._check(
                    hashes[starts[row] : starts[row + 1]], word_offset, query_index
                )
                if match and match[0] > best_overlap:
                    best_matches[key] = match
        return (
            (row, self._ids[item], *match)
            for (row, item), match in best_matches.items()
        )

    def _candidates(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        passages = self._space.passages(hashes, counts)
        n_queries = len(self._item)
        text_indices, word_offsets, block_offsets = passages.sliding()
        batch_size = _COSINES_PER_BATCH // max(self._queries.shape) + 1
        for start in range(0, len(text_indices), batch_size):
            vectors = self._space.embed_sliding(
                passages, block_offsets[start : start + batch_size]
            )
            hits = np.flatnonzero(
                _l2_normalize(vectors) @ self._queries >= self._rules.min_cosine
            )
            rows = start + hits // n_queries
            yield from zip(
                text_indices[rows].tolist(),
                word_offsets[rows].tolist(),
                hits % n_queries,
            )

    def _check(
        self, text: np.ndarray, word_offset: int, query_index: int
    ) -> tuple[float, str] | None:
        """Return the overlap and evidence of a leak around a candidate passage, or None."""
        rules = self._rules
        query_offset = self._offset[query_index]
        item = self._words[self._item[query_index]].tolist()
        answer = (
            self._answers[self._item[query_index]].tolist() or item[-_COMPLETION_WORDS:]
        )

        def get_context(start: int, length: int) -> list[int]:
            padding = max(length // 2, PASSAGE_WORDS)
            return text[max(start - padding, 0) : start + length + padding].tolist()

        context = get_context(word_offset - query_offset, len(item) + len(answer))
        item_lcs = common_subsequence_length(item, context)
        overlap = item_lcs / len(item)
        if item_lcs < rules.min_item_words:
            return None
        if overlap >= rules.item_overlap:
            return overlap, "item"
        if overlap >= rules.answered_overlap and tuple(answer) in _word_ngrams(
            context, len(answer)
        ):
            return overlap, "answer"
        excerpt = item[query_offset : query_offset + PASSAGE_WORDS]
        excerpt_lcs = common_subsequence_length(
            excerpt, get_context(word_offset, PASSAGE_WORDS)
        )
        if excerpt_lcs >= rules.excerpt_overlap * PASSAGE_WORDS:
            return overlap, "excerpt"
        length = rules.quotation_words
        if item_lcs >= length and _word_ngrams(item, length) & _word_ngrams(
            context, length
        ):
            return overlap, "quotation"
        return None


def _word_ngrams(words: list[int], length: int) -> set[tuple[int, ...]]:
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def _scan_for_leaks(index: _BenchmarkIndex, documents: DataFrame) -> DataFrame:
    broadcast_index = share(documents.sparkSession, index)

    def scan_partition(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            if leaks := list(broadcast_index.value.leaks(chunk["text"])):
                rows, item_ids, overlaps, evidence = map(list, zip(*leaks))
                id_columns = {
                    name: chunk[name].take(rows) for name in ("doc_id", "text_hash")
                }
                id_columns["item_id"] = pa.array(item_ids, "int64")
                yield pa.record_batch(
                    {**id_columns, "overlap": overlaps, "evidence": evidence}
                )

    hashed = documents.withColumn("text_hash", xxhash64("text"))
    leaks = materialize(hashed.mapInArrow(scan_partition, _LEAK_SCHEMA))
    broadcast_index.destroy()
    return leaks


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]
