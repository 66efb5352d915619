"""Approximate maximum inner product search with an LSH forest (Bawa et al., 2005).

Each tree hashes every vector to a bit string using random hyperplanes, and is stored as a sorted
array of those hashes. A query descends to its longest matching prefix in every tree, then ascends
all trees synchronously, one bit at a time. New candidates are scored exactly.

The number of candidates is not capped: the ascent stops once a vector as good as the current k-th best
would have been found with high probability (Aumüller et al., 2019). The recall guarantee therefore holds
for any data, and only the cost depends on how clustered it is. Index shards are cogrouped with query
blocks, both of bounded size.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.llm.arrays import (
    group_start_mask,
    sizes_to_offsets,
    concat_ranges,
    slices_by_weight,
)
from lapledger.operators.ordering import with_row_numbers
from lapledger.sources.folders import checkpoint_dataframe

HASH_BITS = 32
MISS_PROBABILITY = 0.05

# A lookup table stores the start offset of every prefix with this many bits.
_LOOKUP_TABLE_BITS = 13
_QUERIES_AT_ONCE = 64
_VECTORS_AT_ONCE = 1_024
_ENTRIES_AT_ONCE = 1 << 18
# This many (shard, block) pairs per task keeps the load roughly balanced.
_PAIRS_PER_TASK = 8


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters for the LSH forest.

    More ``trees`` and larger shards mean fewer candidates for the same recall, but more memory per task.
    A block holds ``block_queries`` queries, growing up to ``shard_rows`` in large searches.
    """

    trees: int = 96
    shard_rows: int = 16_384
    block_queries: int = 1_024
    seed: int = 42


@dataclass(frozen=True)
class PrefixForest:
    """An index of all valid vectors, stored as ``rows`` of ``shard``, ``vec_id``, ``embedding`` and ``hashes``."""

    rows: DataFrame
    shards: int
    dimension: int
    settings: IndexSettings

    def search(
        self, queries: DataFrame, k: int, miss_probability: float = MISS_PROBABILITY
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and the exact ``score``.

        ``miss_probability`` bounds the probability of missing a true neighbour; 0 makes the search exhaustive.
        Ties are broken by lowest id, a query never matches its own id, and invalid queries return no rows.
        """
        if k < 1 or not 0 <= miss_probability < 1:
            raise ValueError(
                "k must be at least 1, and miss_chance at least 0 and below 1"
            )
        valid_queries, num_queries = with_row_numbers(
            _filter_valid_vectors(queries, self.dimension), ["vec_id"], "no"
        )
        block_size = self.block_size(num_queries)
        valid_queries = valid_queries.selectExpr(
            "vec_id", "embedding", f"int(no div {block_size}) AS block"
        )
        valid_queries = valid_queries.withColumn(
            "hashes", _hash_embeddings(self.dimension, self.settings)
        )
        blocks = valid_queries.withColumn("shard", _explode_range(self.shards)).groupBy(
            "shard", "block"
        )
        shards = self.rows.withColumn(
            "block", _explode_range(ceil(num_queries / block_size))
        )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, k, miss_probability)

        cogrouped = shards.groupBy("shard", "block").cogroup(blocks)
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def block_size(self, num_queries: int) -> int:
        """Return the number of queries per block, which does not affect the search results.

        The index is shuffled once per block, so blocks grow as soon as all tasks have enough work.
        """
        num_tasks = int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        balanced_size = num_queries * self.shards // (_PAIRS_PER_TASK * num_tasks)
        return max(
            self.settings.block_queries, min(balanced_size, self.settings.shard_rows)
        )

    def recall(
        self, queries: DataFrame, k: int, miss_probability: float = MISS_PROBABILITY
    ) -> DataFrame:
        """Compute the recall@k of ``search`` per ``query_id``, using an exhaustive search as ground truth."""
        approximate_df = self.search(queries, k, miss_probability).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        joined_df = self.search(queries, k, 0).join(
            approximate_df, ["query_id", "vec_id"], "left"
        )
        return joined_df.groupBy("query_id").agg(
            (F.count("found") / F.count("*")).alias("recall")
        )


def build_forest(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> PrefixForest:
    """Index rows of ``vec_id`` and ``embedding``, sharding them by vector norm. No training is needed.

    Rows are dropped if their id is null, or their vector is null, is zero, contains a null or non-finite
    value, or does not have the most common dimension. Duplicate ids keep the lexicographically smallest vector.
    """
    dimension_counts = (
        vectors.groupBy(F.array_size("embedding").alias("size"))
        .count()
        .filter("size > 0")
    )
    dimension = (
        dimension_counts.agg(F.max(F.struct("count", "size"))["size"]).first()[0] or 1
    )
    squared_norm = F.expr(
        "aggregate(embedding, 0D, (total, value) -> total + double(value) * value)"
    )
    valid_df = _filter_valid_vectors(vectors, dimension).withColumn(
        "squares", squared_norm
    )
    numbered_df, num_vectors = with_row_numbers(valid_df, ["squares", "vec_id"], "no")
    num_shards = ceil(num_vectors / settings.shard_rows)
    index_df = numbered_df.selectExpr(
        f"int(no div {ceil(num_vectors / max(num_shards, 1)) or 1}) AS shard",
        "vec_id",
        "embedding",
    )
    index_df = checkpoint_dataframe(
        index_df.withColumn("hashes", _hash_embeddings(dimension, settings))
    )
    return PrefixForest(index_df, num_shards, dimension, settings)


def _filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    is_nonzero = "exists(embedding, x -> x != 0)"
    valid_df = vectors.filter(
        f"vec_id IS NOT NULL AND size(embedding) = {dimension} AND {is_finite} AND {is_nonzero}"
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(max(count - 1, 0))))


def _hash_embeddings(dimension: int, settings: IndexSettings) -> Column:
    @F.arrow_udf("array<int>")
    def compute_hashes(embeddings: pa.Array) -> pa.Array:
        hyperplanes = np.random.default_rng(settings.seed).standard_normal(
            (dimension, settings.trees * HASH_BITS)
        )
        batches = np.array_split(
            _to_matrix(embeddings), ceil(len(embeddings) / _VECTORS_AT_ONCE)
        )
        hashes = np.concatenate(
            [np.packbits(batch @ hyperplanes > 0) for batch in batches]
        ).view(np.int32)
        return pa.ListArray.from_arrays(
            np.arange(len(embeddings) + 1) * settings.trees, hashes
        )

    return compute_hashes("embedding")


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, vectors and hashes, sorted by id. Hashes are prefixed with their tree index so all trees fit one array."""
    sorted_table = table.sort_by("vec_id")
    ids, vectors, hashes = (
        sorted_table[name].combine_chunks()
        for name in ("vec_id", "embedding", "hashes")
    )
    hash_matrix = _to_matrix(hashes).view(np.uint32)
    return (
        ids.to_numpy(),
        _to_matrix(vectors).astype(float),
        np.arange(hash_matrix.shape[1]) << HASH_BITS | hash_matrix,
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, miss_probability: float
) -> pa.Table:
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if len(shard) and len(block):
        index = _ShardIndex(*_to_numpy_arrays(shard))
        queries = _to_numpy_arrays(block)
        for start in range(0, len(block), _QUERIES_AT_ONCE):
            results.append(
                index.search(
                    *(column[start : start + _QUERIES_AT_ONCE] for column in queries),
                    k,
                    miss_probability,
                )
            )
    return pa.concat_tables(results)


class _ShardIndex:
    """An in-memory LSH forest for one shard, stored as a sorted array of hashes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashes: np.ndarray):
        self._ids, self._vectors = ids, vectors
        norms = np.linalg.norm(vectors, axis=1)
        self._shortest = norms.min()
        self._longest = norms.max()
        sort_order = np.argsort(hashes.T, axis=1)
        self._strings = np.take_along_axis(hashes.T, sort_order, 1).ravel()
        self._rows = sort_order.ravel().astype(np.int32)
        bucket_sizes = np.bincount(
            self._strings >> HASH_BITS - _LOOKUP_TABLE_BITS,
            minlength=len(sort_order) << _LOOKUP_TABLE_BITS,
        )
        self._listed_starts = sizes_to_offsets(bucket_sizes).astype(np.int32)

    def search(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        hashes: np.ndarray,
        k: int,
        miss_probability: float,
    ) -> pa.Table:
        lows, prefix_lengths = self._descend(hashes)
        highs = lows.copy()
        seen = ids[:, None] == self._ids
        best_rows = np.full((len(ids), k), -1)
        best_scores = np.full((len(ids), k), -np.inf)
        is_active = np.ones(len(ids), bool)
        for depth in range(prefix_lengths.max(), -1, -1):
            # Process tree by tree for cache locality. At the root, a single tree covers all rows.
            has_match = (
                prefix_lengths.T >= depth if depth else np.ones((1, len(ids)), bool)
            )
            active_pairs = np.nonzero(has_match & is_active)[::-1]
            for query, rows in self._ascend(
                hashes, lows, highs, active_pairs, depth, seen
            ):
                scores = np.einsum(
                    "ij,j->i", self._vectors.take(rows, axis=0), vectors[query]
                )
                meets_threshold = scores >= best_scores[query, -1]
                rows = np.append(best_rows[query], rows[meets_threshold])
                scores = np.append(best_scores[query], scores[meets_threshold])
                top_k = np.lexsort((rows, -scores))[:k]
                best_rows[query], best_scores[query] = rows[top_k], scores[top_k]
            collision_probability = self._bit_agreement(vectors, best_scores[:, -1])
            is_active &= (
                (1 - collision_probability**depth) ** hashes.shape[1]
                >= miss_probability
            ) & ~seen.all(axis=1)
            if not is_active.any():
                break
        hits = np.nonzero(best_rows >= 0)
        return pa.table(
            {
                "query_id": ids[hits[0]],
                "vec_id": self._ids[best_rows[hits]],
                "score": best_scores[hits],
            }
        )

    def _descend(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's insertion point and the length of its longest common prefix with an adjacent entry."""
        positions = self._starts(hashes.ravel(), HASH_BITS).reshape(hashes.shape)
        differing_bits = np.minimum(
            *(
                self._strings.take(position, mode="clip") ^ hashes
                for position in (positions - 1, positions)
            )
        )
        return positions, HASH_BITS - np.frexp(differing_bits)[1]

    def _ascend(
        self,
        hashes,
        lows,
        highs,
        active_pairs: tuple[np.ndarray, np.ndarray],
        depth: int,
        seen: np.ndarray,
    ):
        """Widen the active (query, tree) ranges to prefixes of ``depth`` bits and return each query's unseen rows."""
        prefixes = hashes[active_pairs] >> HASH_BITS - depth
        low = self._starts(prefixes, depth)
        high = self._starts(prefixes + 1, depth)
        starts = np.append(low, highs[active_pairs])
        sizes = np.append(lows[active_pairs] - low, high - highs[active_pairs])
        lows[active_pairs], highs[active_pairs] = low, high

        # Duplicate vectors fill the same range in every tree, so read the ranges in batches to limit memory use.
        query_offsets = np.tile(active_pairs[0], 2) * len(self._ids)
        seen_flat = seen.ravel()
        new_indices = [np.zeros(0, np.int64)]
        for batch in slices_by_weight(sizes, _ENTRIES_AT_ONCE):
            flat_indices = (
                np.repeat(query_offsets[batch], sizes[batch])
                + self._rows[concat_ranges(starts[batch], sizes[batch])]
            )
            new_indices.append(flat_indices[~seen_flat[flat_indices]])
            seen_flat[new_indices[-1]] = True
        flat_indices = np.sort(np.concatenate(new_indices))
        queries, rows = np.divmod(
            flat_indices[group_start_mask(flat_indices)], len(self._ids)
        )
        group_starts = np.flatnonzero(group_start_mask(queries))
        return zip(queries[group_starts], np.split(rows, group_starts[1:]))

    def _starts(self, prefixes: np.ndarray, depth: int) -> np.ndarray:
        """Return the start offsets of prefixes of ``depth`` bits.

        Prefixes too long for the lookup table are found by binary search within their bucket.
        """
        if depth <= _LOOKUP_TABLE_BITS:
            return self._listed_starts[prefixes << _LOOKUP_TABLE_BITS - depth]
        buckets = prefixes >> depth - _LOOKUP_TABLE_BITS
        targets = prefixes << HASH_BITS - depth
        low = self._listed_starts[buckets]
        high = self._listed_starts.take(buckets + 1, mode="clip")
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            below_target = self._strings[middle] < targets[pending]
            low[pending[below_target]], high[pending[~below_target]] = (
                middle[below_target] + 1,
                middle[~below_target],
            )
        return low

    def _bit_agreement(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return a lower bound on each query's per-bit collision probability with a shard vector of the given score."""
        norm_products = np.linalg.norm(queries, axis=1) * np.where(
            scores > 0, self._longest, self._shortest
        )
        return 1 - np.arccos(np.clip(scores / norm_products, -1, 1)) / np.pi
