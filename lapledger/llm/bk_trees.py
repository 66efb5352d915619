"""Find all 64-bit fingerprints within a Hamming radius of each other using BK-trees.

In a BK-tree (Burkhard and Keller, 1973) each edge is labelled with the distance between child and
parent, and a search uses the triangle inequality to prune subtrees outside the radius.

A single tree over random fingerprints prunes poorly, so many small trees are built. The bits are split
into blocks, and near duplicates differ in at most ``radius`` of them. For each combination of all but
``radius`` blocks, fingerprints that match on those blocks share a tree, so every near-duplicate pair
shares at least one tree.

A large cluster of near duplicates would make a tree too big for one task, so it is split into pieces.
Each piece is first searched on its own, which connects most of the cluster. Only fingerprints outside
the largest component are then queried against the other pieces (based on Sutton et al., 2018).
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import group_start_mask, concat_ranges
from lapledger.llm.components import connected_components, find_local_roots
from lapledger.operators.joins import (
    broadcast_if_small,
    materialize_distinct_keys,
    lookup,
)
from lapledger.operators.ordering import with_row_numbers
from lapledger.sources.folders import checkpoint_dataframe

BITS = 64
# Approximate maximum fingerprints per shard. A tree of random fingerprints holds up to a quarter of this.
SHARD_NODES = 1_024
# Broadcast the shards up to this many nodes (24 bytes each). Above that, use a sort-merge join.
MAX_BROADCAST_NODES = 350_000
MAX_BLOCK_CHOICES = 500

# An edge is encoded as parent * _EDGE_STRIDE + distance, with padding for the radius on either side.
_EDGE_STRIDE = 4 * BITS
_NO_EDGE = -_EDGE_STRIDE
_SHARD = ["bucket", "piece"]
_TREE = ["bucket", "key"]
# Sentinel piece number for a bucket that fits in one shard.
_UNCUT = -1


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, shard_nodes: int = SHARD_NODES
) -> DataFrame:
    """Return edges that form the same connected components as all fingerprint pairs within ``radius``.

    The input must be materialized and have distinct ``fingerprint`` values. Each search reduces its
    matches to one edge per fingerprint, so a dense cluster never emits all of its pairs.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must lie between 0 and {BITS - 1} bits")
    count = fingerprints.count()
    masks = build_tree_masks(count, radius, shard_nodes // 4)
    members = _assign_shards(
        fingerprints, masks, ceil(2 * count / shard_nodes) or 1, shard_nodes
    )
    schema = "bucket long, piece long, keys array<long>, prints array<long>, edges array<long>"
    shards = checkpoint_dataframe(
        _repartition_by_shard(members)
        .groupBy(*_SHARD)
        .applyInArrow(_build_shard_trees, schema)
    )
    trees = (
        F.broadcast(shards)
        if count * len(masks) <= MAX_BROADCAST_NODES
        else shards.hint("merge")
    )

    def find_edges(queries: DataFrame) -> DataFrame:
        shard_queries = _repartition_by_shard(
            queries.select(*_SHARD, F.struct("keys", "prints").alias("asked"))
        )
        return shard_queries.join(trees, _SHARD).mapInArrow(
            partial(_search_shards, radius), "left long, right long"
        )

    pieces = shards.filter(F.col("piece") != _UNCUT)
    if pieces.isEmpty():
        return find_edges(shards)
    roots = connected_components(find_edges(shards))
    return find_edges(_stragglers(pieces, roots, shard_nodes)).union(roots)


def build_tree_masks(count: int, radius: int, tree_nodes: int) -> list[int]:
    """Return a signed bitmask for each combination of blocks. More blocks give longer keys and smaller trees."""
    num_blocks = radius + 1
    while (
        count >> (BITS * (num_blocks - radius) // num_blocks) > tree_nodes
        and comb(num_blocks + 1, radius) <= MAX_BLOCK_CHOICES
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_bk_trees(
    keys: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one tree per key, breadth-first. Return node keys, fingerprints and ascending edges, roots first."""
    pending = np.lexsort((fingerprints, keys))
    is_group_start = group_start_mask(keys[pending])
    edges = np.full(len(keys), _NO_EDGE)
    levels, offset = [], 0
    while len(pending):
        parents = pending[is_group_start]
        parent_idx = np.cumsum(is_group_start)[~is_group_start] - 1
        levels.append((parents, edges[is_group_start]))
        pending = pending[~is_group_start]
        edges = (offset + parent_idx) * _EDGE_STRIDE + _hamming_distance(
            fingerprints[pending], fingerprints[parents[parent_idx]]
        )
        edge_order = np.argsort(edges, kind="stable")
        pending = pending[edge_order]
        edges = edges[edge_order]
        is_group_start = group_start_mask(edges)
        offset = offset + len(parents)
    nodes, edges = map(np.concatenate, zip(*levels))
    return keys[nodes], fingerprints[nodes], edges


def search(
    trees: tuple[np.ndarray, ...],
    keys: np.ndarray,
    fingerprints: np.ndarray,
    radius: int,
) -> list[np.ndarray]:
    """Search each fingerprint's tree by key and return the query and node indices of matches within ``radius``."""
    node_keys, node_fingerprints, edges = trees
    root_keys = node_keys[edges == _NO_EDGE]
    query_idx = np.flatnonzero(np.isin(keys, root_keys))
    node_idx = np.searchsorted(root_keys, keys[query_idx])
    matches = [(query_idx[:0], query_idx[:0])]
    # Map every possible edge, offset by the radius, to the first node with an equal or greater edge.
    edge_gaps = np.diff(
        np.maximum(edges + radius + 1, 0), prepend=0, append=len(edges) * _EDGE_STRIDE
    )
    lower_bounds = np.repeat(np.arange(len(edge_gaps), dtype=np.int32), edge_gaps)
    while len(query_idx):
        distances = _hamming_distance(
            fingerprints[query_idx], node_fingerprints[node_idx]
        )
        within_radius = np.flatnonzero(distances <= radius)
        matches.append((query_idx[within_radius], node_idx[within_radius]))
        query_edges = node_idx * _EDGE_STRIDE + distances
        child_starts = lower_bounds[query_edges]
        child_counts = lower_bounds[2 * radius + 1 :][query_edges] - child_starts
        active = np.flatnonzero(child_counts > 0)
        query_idx = np.repeat(query_idx[active], child_counts[active])
        node_idx = concat_ranges(child_starts[active], child_counts[active])
    return [np.concatenate(indices) for indices in zip(*matches)]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _assign_shards(
    fingerprints: DataFrame, masks: list[int], buckets: int, shard_nodes: int
) -> DataFrame:
    """Hash-partition each mask's trees into ``buckets`` and split buckets with hot keys into pieces."""
    members = fingerprints.select(
        "fingerprint",
        F.posexplode(F.lit(masks).cast("array<long>")).alias("no", "mask"),
    )
    members = members.withColumn("key", F.expr("fingerprint & mask"))
    members = members.selectExpr(
        "fingerprint",
        "key",
        f"no * {buckets}L + pmod(xxhash64(key), {buckets}) AS bucket",
    )
    hot_buckets = materialize_distinct_keys(
        members.groupBy("bucket").count().filter(F.col("count") > shard_nodes),
        ["bucket"],
    )
    unsplit_members = members.withColumn("piece", F.lit(_UNCUT).cast("long"))
    if hot_buckets.isEmpty():
        return unsplit_members
    split_members = _split_hot_buckets(
        lookup(members, hot_buckets, ["bucket"], "semi"), shard_nodes
    )
    return lookup(unsplit_members, hot_buckets, ["bucket"], "anti").unionByName(
        split_members
    )


def _split_hot_buckets(members: DataFrame, size: int) -> DataFrame:
    """Assign each row to a ``piece`` of at most ``size`` rows, sorting to keep similar fingerprints together.

    The sort key is bit-rotated per bucket so that split boundaries differ between buckets.
    """
    rotated = F.expr(
        "shiftleft(fingerprint, hash(bucket)) | shiftrightunsigned(fingerprint, -(hash(bucket) & 63))"
    )
    numbered, _ = with_row_numbers(members, ["bucket", "key", rotated], "piece")
    return numbered.withColumn("piece", F.expr(f"piece div {size}"))


def _stragglers(pieces: DataFrame, roots: DataFrame, block_size: int) -> DataFrame:
    """Return blocks of the fingerprints outside each split tree's largest component, replicated to each of its pieces.

    The tree's other fingerprints are already connected, so edges between them would be redundant.
    """
    by_tree = pieces.select(
        *_SHARD, F.explode(F.array_distinct("keys")).alias("key")
    ).groupBy(*_TREE)
    piece_ranges = by_tree.agg(
        F.min("piece").alias("first"), F.max("piece").alias("last")
    ).filter("first < last")
    members = pieces.select(
        "bucket", F.inline(F.arrays_zip("keys", "prints")).alias("key", "fingerprint")
    )
    members = lookup(
        members, broadcast_if_small(checkpoint_dataframe(piece_ranges)), _TREE, "inner"
    )
    members = lookup(
        members, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    members = checkpoint_dataframe(
        members.withColumn("root", F.coalesce("root", "fingerprint"))
    )

    component_sizes = members.groupBy(*_TREE, "root").count()
    largest_components = component_sizes.groupBy(*_TREE).agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    remaining = lookup(
        members,
        broadcast_if_small(checkpoint_dataframe(largest_components)),
        [*_TREE, "root"],
        "anti",
    )
    blocks = _split_hot_buckets(remaining, block_size).groupBy(
        *_SHARD, "key", "first", "last"
    )
    return blocks.agg(F.collect_list("fingerprint").alias("prints")).selectExpr(
        "bucket",
        "explode(sequence(first, last)) AS piece",
        "array_repeat(key, size(prints)) AS keys",
        "prints",
    )


def _repartition_by_shard(df: DataFrame) -> DataFrame:
    """Repartition by shard with an explicit count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_SHARD
    )


def _build_shard_trees(members: pa.Table) -> pa.Table:
    trees = build_bk_trees(members["key"].to_numpy(), members["fingerprint"].to_numpy())
    shard_key = members.select(_SHARD)[:1].to_pydict()
    return pa.table(
        shard_key
        | {name: [values] for name, values in zip(("keys", "prints", "edges"), trees)}
    )


def _search_shards(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, *shard in zip(
            *(batch[name] for name in ("asked", "keys", "prints", "edges"))
        ):
            trees = tuple(field.values.to_numpy() for field in shard)
            keys, fingerprints = (
                queries[name].values.to_numpy() for name in ("keys", "prints")
            )
            query_idx, node_idx = search(trees, keys, fingerprints, radius)
            all_fingerprints = np.concatenate([fingerprints, trees[1]])
            roots = all_fingerprints[
                find_local_roots(
                    len(all_fingerprints), query_idx, node_idx + len(fingerprints)
                )
            ]
            if (is_non_root := all_fingerprints != roots).any():
                yield pa.record_batch(
                    {"left": all_fingerprints[is_non_root], "right": roots[is_non_root]}
                )
