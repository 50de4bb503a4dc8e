"""Near-duplicate document detection using SimHash (Charikar, 2002).

Text is read once, and only ids and 64-bit fingerprints are shuffled. Fingerprints are deduplicated
before the search, so any number of exact duplicates costs the same as a single document.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from reelstrata.llm.arrays import run_offsets, concat_ranges, run_sums
from reelstrata.llm.corpus import key_documents, document_key, deduplicate_by_key
from reelstrata.llm.tasks import apply_chunked_udf
from reelstrata.llm.vantage_trees import spanning_links
from reelstrata.llm.words import Words
from reelstrata.operators.components import connected_components
from reelstrata.operators.joins import lookup
from reelstrata.sources.scratch import materialize

_SEED = 42


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the XXH64 shingle hashes.

    Text is split on whitespace with ASCII letters lowercased, and repeated shingles count each
    time. Text shorter than `shingle_words` forms one shingle. Null text or text without words
    yields 0.
    """
    return apply_chunked_udf(
        lambda chunk: _compute_fingerprints(chunk["text"], shingle_words),
        "long",
        text=text,
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 500_000,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Documents are connected if the Hamming distance between their fingerprints is at most
    `max_distance`; the search is exact. Texts without words are matched like any others. Duplicate
    rows are preserved. `component_id` is null only if every id in the component is null.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprinted = materialize(documents.select("doc_id", fingerprint_col))
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    components = connected_components(
        spanning_links(distinct, max_distance, shard_size)
    )
    members = materialize(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = members.groupBy("component").agg(
        F.min("first_id").alias("leader")
    )
    assignments = lookup(members, representatives, "component").select(
        "fingerprint", "leader"
    )
    groups = distinct.join(assignments, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first_id").alias("component_id")
    )
    return lookup(fingerprinted, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deterministically keep one row per near-duplicate group: the lowest id, nulls last.

    Each group keeps a row even if its id is null or also appears in another group.
    """
    keyed = documents.select(document_key(documents), "text").toDF("doc_id", "text")
    groups = near_duplicate_groups(keyed, shingle_words, max_distance)
    representatives = groups.filter(col("doc_id") == col("component_id"))
    keys = representatives.select(col("doc_id").alias("doc_key"))
    deduplicated = deduplicate_by_key(key_documents(documents))
    return deduplicated.join(keys, "doc_key", "left_semi").select("row.*")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.spaced(texts)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - shingle_sizes + 1, 0)
    first_word = concat_ranges(run_offsets(words.counts)[:-1], n_shingles)
    starts = words.edges[first_word].tolist()
    stops = (
        words.edges[first_word + np.repeat(shingle_sizes, n_shingles)] - 1
    ).tolist()

    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(data[start:stop], _SEED) for start, stop in zip(starts, stops)],
        np.uint64,
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        majority = 2 * run_sums(hashes >> bit & 1, n_shingles) > n_shingles
        fingerprints |= majority.astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))
