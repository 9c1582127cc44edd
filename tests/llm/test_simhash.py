"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shoptrail.llm import plans, simhash
from tests.comparison import to_multiset
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_text,
    table,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def partition(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_pairs_within_hamming_distance(fingerprints, radius=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_sample_groups_match_brute_force(spark, sample, sample_docs):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_docs.text.items()
    }
    expected = []
    for group in partition(
        fingerprints.values(),
        find_pairs_within_hamming_distance(set(fingerprints.values())),
    ):
        member_ids = [
            doc_id for doc_id, value in fingerprints.items() if value in group
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert to_multiset(plans.near_duplicates(spark, sample)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("usual_bucket", "shard_size"), [(256, 4_096), (256, 16), (0, 40)]
)
def test_connected_components_are_independent_of_bucket_sharding(
    spark, monkeypatch, usual_bucket, shard_size
):
    monkeypatch.setattr(simhash, "_USUAL_BUCKET", usual_bucket)
    rng = random.Random(0)
    unsigned = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        unsigned.append(rng.choice(unsigned) ^ flip_mask)
    fingerprints = {value - 2**63 for value in unsigned}
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.build_hamming_edges(fingerprints_df, 3, shard_size).collect()
    assert partition(fingerprints, edges) == partition(
        fingerprints, find_pairs_within_hamming_distance(fingerprints)
    )


def test_rebucketing_oversized_bucket_preserves_connected_components(spark):
    rng = random.Random(1)
    bits = [bit for bit in range(64) if bit % 4][-22:]
    fingerprints = {
        sum(rng.getrandbits(1) << bit for bit in bits) - 2**63 for _ in range(1_200)
    }
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    assert simhash._assign_buckets(fingerprints_df, 3, 4).filter("shards > 8").isEmpty()
    edges = simhash.build_hamming_edges(fingerprints_df, 3, 4).collect()
    assert edges and partition(fingerprints, edges) == partition(
        fingerprints, find_pairs_within_hamming_distance(fingerprints)
    )


def test_groups_edge_case_rows_by_full_text_fingerprint(odd_docs):
    rows = simhash.find_near_duplicate_groups(odd_docs).collect()
    group_ids = [
        1,
        1,
        1,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
        11,
        11,
        None,
        None,
        1,
        -(2**63),
        -(2**63),
    ]
    expected = [
        (doc_id, reference_simhash(text), group_id)
        for (doc_id, text, *_), group_id in zip(EDGE_CASE_ROWS, group_ids)
    ]
    assert to_multiset(
        (doc_id, value % 2**64, group_id) for doc_id, _, value, group_id, _ in rows
    ) == to_multiset(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark, odd_docs):
    duplicates = [
        (20, LONG_TEXT + " more"),
        (None, generate_text(10)),
        *[(21, generate_text(11).upper())] * 2,
    ]
    docs = odd_docs.unionByName(
        table(spark, duplicates, DOCUMENTS_SCHEMA), allowMissingColumns=True
    )
    expected = [
        row for i, row in enumerate(odd_docs.collect()) if i not in (1, 2, 10, 15, 17)
    ]
    deduplicated_docs = simhash.drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns and to_multiset(
        deduplicated_docs
    ) == to_multiset(expected)


def test_deduplication_handles_empty_input(no_docs):
    assert simhash.drop_near_duplicates(no_docs).isEmpty()
