"""Test SimHash fingerprints and near-duplicate groups against brute force."""

from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelstrata.llm import simhash
from reelstrata.llm.vantage_trees import assign_overlapping_shards, spanning_links
from reelstrata.session import configured
from tests.helpers import LARGE_SCALE_CONFIG, get_executed_plan, collect_rows
from tests.llm.samples import (
    TextGenerator,
    document,
    reference_connected_components,
    make_edge_case_documents,
    reference_tokenize,
    table,
)


def reference_simhash(text):
    words = reference_tokenize(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


@pytest.fixture(scope="module")
def rows():
    generator, texts = TextGenerator(), ["a b", "A  B", "a b c d", "go go go go go"]
    for _ in range(12):
        words = generator.words(500)
        for revision in range(6):
            texts += [" ".join(words)] * (1 + revision % 2)
            words[revision * 70] = "edited"
    return [
        *(document(n, text) for n, text in enumerate(texts)),
        *make_edge_case_documents(),
    ]


def test_near_duplicate_groups_match_brute_force(spark, rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = reference_connected_components(
        range(len(rows)), find_close_pairs(fingerprints, 3)
    )
    assert len(set(components.values())) < len(set(fingerprints)) - 20
    docs = table(spark, "documents", rows)
    with configured(spark, LARGE_SCALE_CONFIG):
        groups = collect_rows(simhash.near_duplicate_groups(docs))
    expected = [
        (row[0], fingerprints[n], rows[components[n]][0]) for n, row in enumerate(rows)
    ]
    assert sorted(((d, f % 2**64, c) for d, f, c in groups), key=str) == sorted(
        expected, key=str
    )

    deduplicated = collect_rows(simhash.drop_near_duplicates(docs))
    assert sorted(deduplicated, key=str) == sorted(
        (rows[n] for n in set(components.values())), key=str
    )


@pytest.mark.parametrize("max_distance, shard_size", [(3, 150), (3, 10_000), (6, 500)])
def test_preserves_connectivity_across_shard_and_branch_boundaries(
    spark, max_distance, shard_size
):
    rng = np.random.default_rng(1)

    def flip_bits(value, n_bits, bit_width=64):
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(bit_width, n_bits, replace=False)
        )

    seeds = rng.integers(2**64, size=900, dtype=np.uint64).tolist()
    neighbours = [
        flip_bits(seed, max_distance + n % 4 // 3) for n, seed in enumerate(seeds)
    ]
    cluster = [flip_bits(seeds[0], 4) for _ in range(500)]
    same_high_bits = [flip_bits(seeds[1], 5, bit_width=32) for _ in range(500)]
    fingerprints = sorted({*seeds, *neighbours, *cluster, *same_high_bits})

    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(spark, "fingerprint long", [(value,) for value in signed])
    edges = collect_rows(spanning_links(fingerprints_df, max_distance, shard_size))
    expected = [
        (signed[a], signed[b]) for a, b in find_close_pairs(fingerprints, max_distance)
    ]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_shard_size_is_bounded_when_no_vantage_point_can_split_a_cluster(spark):
    fingerprints = [1 << low | 1 << high for low in range(32) for high in range(32, 63)]
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    with configured(spark, LARGE_SCALE_CONFIG):
        assignments = assign_overlapping_shards(fingerprints_df, 3, 200).toPandas()
    shards = assignments.groupby(["half", "shard"]).fingerprint.agg(sorted)
    assert shards.map(len).max() <= 200
    colocated_pairs = {pair for members in shards for pair in combinations(members, 2)}
    expected_pairs = {
        (fingerprints[a], fingerprints[b])
        for a, b in find_close_pairs(fingerprints, 3)
        if fingerprints[a] < fingerprints[b]
    }
    assert expected_pairs <= colocated_pairs


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d, e = (TextGenerator(seed=seed).text(60) for seed in range(5))
    expected = [(1, a), (5, b), (5, c), (None, d), (None, e)]
    duplicates = [(5, a), (1, a), (None, b), (None, d), (7, c.upper())]
    docs = table(spark, "doc_id long, text string", duplicates + expected)
    assert sorted(collect_rows(simhash.drop_near_duplicates(docs)), key=str) == sorted(
        expected, key=str
    )


def test_join_with_groups_does_not_reshuffle_documents(spark):
    with configured(spark, LARGE_SCALE_CONFIG):
        deduplicated = simhash.drop_near_duplicates(
            table(spark, "documents", [document(1, "a")])
        )
        plan = get_executed_plan(deduplicated)
    assert (
        "hashpartitioning(doc_key" in plan
        and "hashpartitioning(cast(doc_key" not in plan
    )
