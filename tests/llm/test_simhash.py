"""Tests for SimHash fingerprints, BK-trees, connected components and near-duplicate grouping."""

import random
import re

import numpy as np
import pytest
import xxhash

from lapledger.llm import bk_trees
from lapledger.llm.components import connected_components, find_local_roots
from lapledger.llm.queries import simhash_groups
from lapledger.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_same_multiset,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.sessions import get_physical_plan


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def lowest_reachable(nodes, has_edge):
    roots = {}
    for start in sorted(nodes):
        visited = [] if start in roots else [start]
        for node in visited:
            roots[node] = start
            visited += [
                other
                for other in nodes
                if has_edge(node, other) and other not in visited
            ]
    return roots


def groups_by_brute_force(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    roots = lowest_reachable(
        fingerprints,
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4,
    )
    return [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in fingerprints]


def make_clustered_fingerprints():
    """Generate one dense cluster plus random walks whose steps fall within and beyond the search radius."""
    rng = random.Random(2)
    fingerprints = set(range(0, 1 << 12, 23))
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            fingerprints.add(value - 2**63)
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 4, 63])
def test_bk_tree_search_finds_exactly_the_nodes_within_radius(radius):
    fingerprints = np.array(make_clustered_fingerprints())
    trees = bk_trees.build_bk_trees(fingerprints & 1, fingerprints)
    query_indices, node_indices = bk_trees.search(
        trees, fingerprints & 1, fingerprints, radius
    )
    expected = [
        (a, b)
        for a in fingerprints.tolist()
        for b in fingerprints.tolist()
        if a & 1 == b & 1 and hamming_distance(a, b) <= radius
    ]
    assert_same_multiset(
        zip(fingerprints[query_indices].tolist(), trees[1][node_indices].tolist()),
        expected,
    )


@pytest.mark.parametrize("count", [10, 10**7, 10**11])
def test_four_bit_flips_leave_at_least_one_mask_unaffected(count):
    masks = bk_trees.build_tree_masks(count, 4, 256)
    rng = random.Random(count)
    assert count >> min(hamming_distance(mask, 0) for mask in masks) <= 1024
    for _ in range(500):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped == 0 for mask in masks)


@pytest.mark.parametrize("broadcast_nodes", [0, bk_trees.MAX_BROADCAST_NODES])
def test_sharded_edges_yield_same_components_as_all_pairs(
    cluster, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(bk_trees, "MAX_BROADCAST_NODES", broadcast_nodes)
    fingerprints = make_clustered_fingerprints()
    edges_df = bk_trees.find_near_duplicate_edges(
        create_documents_df(cluster, zip(fingerprints), "fingerprint long"),
        4,
        shard_nodes=12,
    )
    assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == bool(broadcast_nodes)
    edges = {frozenset(edge) for edge in edges_df.collect()}
    expected = lowest_reachable(
        fingerprints, lambda left, right: hamming_distance(left, right) <= 4
    )
    assert (
        lowest_reachable(fingerprints, lambda *pair: frozenset(pair) in edges)
        == expected
    )


def test_large_near_duplicate_group_needs_few_cross_shard_queries(cluster, monkeypatch):
    rng = np.random.default_rng(1)
    query_counts = []
    original_fn = bk_trees._stragglers
    bit_weights = rng.standard_normal(64) + 0.2 * rng.standard_normal((4_000, 64))
    fingerprints = np.unique(np.packbits(bit_weights > 0).view(np.int64))

    def record_query_count(*args):
        blocks_df = original_fn(*args)
        query_counts.append(blocks_df.selectExpr("sum(size(prints))").first()[0])
        return blocks_df

    monkeypatch.setattr(bk_trees, "_stragglers", record_query_count)
    edges_df = bk_trees.find_near_duplicate_edges(
        create_documents_df(cluster, zip(fingerprints.tolist()), "fingerprint long"),
        4,
        shard_nodes=128,
    )
    edges = np.searchsorted(fingerprints, np.array(edges_df.collect()).T)
    all_pairs = np.nonzero(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 4
    )
    assert np.array_equal(
        find_local_roots(len(fingerprints), *edges),
        find_local_roots(len(fingerprints), *all_pairs),
    )
    assert 0 < query_counts[0] < len(fingerprints) / 4


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((9_999, leaf) for leaf in range(200, 6_200)),
        (-5, -5),
    ]
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 6_200), 9_999], 200
    )
    assert (
        dict(
            connected_components(
                create_documents_df(spark, edges, "a long, b long")
            ).collect()
        )
        == expected
    )


def test_groups_match_brute_force_on_edge_case_texts(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, "ONE", EDGE_CASE_TEXTS[6] + " more"]))
    actual = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_same_multiset(
        ((doc_id, value % 2**64, group) for doc_id, value, group in actual),
        groups_by_brute_force(rows),
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (prose(seed, 3000) for seed in range(3))
    rows = [
        (4, first),
        (2, first + " end"),
        (2, first + " end"),
        (None, first),
        (2, second),
        (None, third),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_same_multiset((row[:2] for row in deduplicated), [rows[1], *rows[4:]])
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample_corpus(spark, medium_dir):
    rows = (
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in groups_by_brute_force(rows)
    ]
    assert_same_multiset(
        map(tuple, simhash_groups(spark, medium_dir).collect()), expected
    )
