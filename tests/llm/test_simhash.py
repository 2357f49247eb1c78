"""Test SimHash grouping, BK-trees and connected components against brute-force implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from holdfast.llm.bk_tree import Forest
from holdfast.llm.components import EDGE_SCHEMA, connected_components
from holdfast.llm.simhash import link_fingerprints, group_near_duplicates
from holdfast.session import create_local_dataframe
from tests.llm.corpora import (
    collect_multiset,
    documents,
    id_order,
    edge_case_documents,
    random_text,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def signed(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def find_near_pairs(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    ]


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def clustered_fingerprints(n_clusters: int, cluster_size: int) -> list[int]:
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)] * cluster_size
    flipped = (
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for centre in centres
    )
    return sorted(set(map(signed, flipped)))


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_search_finds_exactly_the_pairs_within_radius(radius):
    fingerprints = np.array(clustered_fingerprints(5, 80))
    buckets = fingerprints & 1
    actual = zip(
        *(
            side.tolist()
            for side in Forest.grow(buckets, fingerprints).search(
                buckets, fingerprints, radius
            )
        )
    )
    expected = [
        (left, right)
        for left, right in find_near_pairs(fingerprints.tolist(), radius)
        if left & 1 == right & 1
    ]
    assert sorted(pair for pair in actual if pair[0] < pair[1]) == expected


def test_splitting_skewed_buckets_and_shuffling_trees_preserves_components(
    cramped_spark,
):
    fingerprints = clustered_fingerprints(2, 150)
    fingerprints_df = create_local_dataframe(
        cramped_spark, zip(fingerprints), "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, radius=3, shard_size=30).collect()
    assert find_connected_components(edges) == find_connected_components(
        find_near_pairs(fingerprints, 3)
    )


def test_connected_components_handles_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 160)]
        + [(-5, -6), (-6, -5), (-9, -9)]
    )
    roots = connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA), links_per_task=20
    ).collect()
    assert {
        frozenset(node for node, node_root in roots if node_root == root)
        for _, root in roots
    } == find_connected_components(edges)
    assert len(roots) == len(dict(roots))


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    near_duplicates = [
        (n, random_text(n % 4, 400) + " " + random_text(100 + n, n // 4))
        for n in range(48)
    ]
    rows = [*near_duplicates, (50, random_text(0, 400).upper()), *edge_case_documents()]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = find_connected_components(
        [*find_near_pairs(set(fingerprints), 3), *zip(fingerprints)]
    )
    expected = Counter()
    for group in groups:
        members = [
            (doc_id, fingerprint)
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
            if fingerprint in group
        ]
        expected.update(
            (*member, min((doc_id for doc_id, _ in members), key=id_order))
            for member in members
        )

    actual_df = group_near_duplicates(documents(spark, rows))
    assert max(map(len, groups)) > 2
    assert (
        collect_multiset(actual_df, "doc_id", "fingerprint", "component_id") == expected
    )
    assert collect_multiset(
        actual_df.filter("kept").selectExpr("doc_id <=> component_id")
    ) == {(True,): len(groups)}


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
