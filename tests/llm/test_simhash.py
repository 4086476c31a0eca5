"""Tests for SimHash fingerprints and connected components against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from graphdocs.llm.jobs import near_duplicate_groups
from graphdocs.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from graphdocs.workspace import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    collect_by_doc_id,
    generate_text,
    write_corpus,
)
from tests.support import executed_plan, rows


def reference_fingerprint(text: str | None, shingle_length: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + shingle_length])
        for start in range(max(len(words) - shingle_length + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_job_matches_all_pairs_comparison(spark, small_data, tmp_path):
    overlapping_texts = [
        " ".join(generate_text(1, 400).split()[start:]) for start in range(60)
    ]
    texts = (
        EDGE_CASE_TEXTS + overlapping_texts + column(small_data, "documents", "text")
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    components = groups(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    assert any(
        distance(fingerprints[a], fingerprints[b]) > 3
        for a in ids
        for b in components[a]
    )

    result = near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=documents(spark, texts))
    )
    assert collect_by_doc_id(result, "fingerprint", "component_id") == [
        (f"{fingerprints[n]:016x}", min(components[n])) for n in ids
    ]


@pytest.mark.parametrize("length", [1, 5])
def test_fingerprint_supports_custom_shingle_lengths(spark, length):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 50)]
    fingerprints = collect_by_doc_id(
        documents(spark, texts).withColumn("print", fingerprint("text", length)),
        "print",
    )
    assert [value % 2**64 for value in fingerprints] == [
        reference_fingerprint(text, length) for text in texts
    ]


def test_fingerprint_does_not_truncate_very_long_text(spark):
    docs = documents(spark, ["a " * 500_000 + "b " * 600_000]).withColumn(
        "print", fingerprint("text")
    )
    assert collect_by_doc_id(docs, "print")[0] % 2**64 == reference_fingerprint("b b b")


@pytest.mark.parametrize("max_distance, bucket_size", [(3, 512), (3, 60), (1, 16)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, like_a_cluster, max_distance, bucket_size
):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64)
    variants = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(400)
    }
    fingerprints = [
        value - 2**63 for value in variants | {rng.getrandbits(64) for _ in range(100)}
    ]
    edges = rows(
        find_near_duplicate_edges(
            small_table(spark, zip(fingerprints), "fingerprint bigint"),
            max_distance,
            bucket_size,
        )
    )
    brute_force_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(a, b) <= max_distance
    ]
    assert groups(fingerprints, edges) == groups(fingerprints, brute_force_edges)
    assert bucket_size < 512 or len(edges) < len(brute_force_edges) / 4


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(
    spark, like_a_cluster, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("graphdocs.llm.simhash.BROADCAST_ROWS", broadcast_rows)
    first_text, second_text, third_text = (
        generate_text(seed, 300) for seed in range(3)
    )
    docs = small_table(
        spark,
        [
            *[(5, first_text, "a")] * 2,
            (5, first_text, "b"),
            (7, first_text.upper(), "c"),
            (None, first_text, "d"),
            (7, second_text, "e"),
            *[(None, third_text, "f")] * 2,
            (8, None, "g"),
            (9, "", "h"),
        ],
        "doc_id bigint, text string, mark string",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert rows(deduplicated_df, "mark", "doc_id") == [
        ("a", 5),
        ("e", 7),
        ("f", None),
        ("g", 8),
    ]
    assert ("BroadcastHashJoin" in executed_plan(deduplicated_df)) == (
        broadcast_rows > 0
    )
    assert rows(group_near_duplicates(docs), "doc_id", "component_id") == [
        *[(5, 5)] * 3,
        (7, 5),
        (7, 7),
        (8, 8),
        (9, 8),
        (None, 5),
        *[(None, None)] * 2,
    ]


def test_rejects_max_distance_too_large_for_bucket_size(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_edges(
            small_table(spark, [], "fingerprint bigint"), max_distance=5, bucket_size=16
        )
