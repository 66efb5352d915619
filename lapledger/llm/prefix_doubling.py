"""Distributed suffix array and longest common prefix (LCP) array construction over symbol sequences.

A sequence is a range of rows with consecutive ``place`` positions. Each row holds its ``symbol`` and
``stop``, the exclusive end position of its sequence. A suffix covers the range [place, stop).
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.operators.ordering import with_row_numbers
from lapledger.operators.skew import NO_SKEW, measure_skew
from lapledger.sources.folders import checkpoint_dataframe

# Suffixes per block in the first scan, and the number of blocks merged in each subsequent scan.
BLOCK_SUFFIXES, MERGED_BLOCKS = 8_192, 1_024

_SCAN_SCHEMA = "index long, place long, lcp long, longest long"


def with_sparse_ranks(
    distinct_df: DataFrame, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a rank that increases with ``order_by`` and checkpoint. Gaps are harmless and avoid an extra pass."""
    return checkpoint_dataframe(
        distinct_df.orderBy(*order_by).withColumn(
            rank_col, F.monotonically_increasing_id()
        )
    )


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes by prefix doubling (Manber and Myers, 1993) and add their sorted ``index``.

    ``ranks[k]`` orders the suffixes by their first 2^k symbols. A sequence is finished once each of its
    suffixes is unique or fully ranked, so later iterations process only the few long repeats. Rank pairs
    are aggregated before ranking, so a hot prefix contributes only one row to the sort.
    """
    sequence_window = Window.partitionBy("stop")
    suffixes = symbols.select(
        "place", "stop", F.array("symbol").alias("ranks"), F.lit(True).alias("tied")
    )
    finished, prefix_length, skew = [], 1, None
    while True:
        current_rank = F.element_at("ranks", -1)
        pair_cols = {
            "first": current_rank,
            "second": F.lead(current_rank, prefix_length, -1).over(
                sequence_window.orderBy("place")
            ),
        }
        unfinished = F.max(F.expr(f"tied AND stop - place > {prefix_length}")).over(
            sequence_window
        )
        paired = checkpoint_dataframe(
            suffixes.withColumns({**pair_cols, "unfinished": unfinished}).drop("tied")
        )
        finished.append(
            paired.filter("NOT unfinished").select("place", "stop", "ranks")
        )
        if (paired := paired.filter("unfinished")).isEmpty():
            break
        # A rank pair can be a hot key only if its first rank was hot in the previous iteration.
        skew = (
            NO_SKEW
            if skew == NO_SKEW
            else measure_skew(paired, list(pair_cols), "place")
        )
        pair_ranks = with_sparse_ranks(
            paired.groupBy(*pair_cols).count(), list(pair_cols), "rank"
        )
        suffixes = lookup(
            paired,
            pair_ranks,
            list(pair_cols),
            "inner",
            None if skew == NO_SKEW else skew,
        )
        suffixes = suffixes.selectExpr(
            "place", "stop", "concat(ranks, array(rank)) AS ranks", "count > 1 AS tied"
        )
        prefix_length *= 2

    num_partitions = int(symbols.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Break ties between equal suffixes consistently across offsets and independently of position order.
    order_by = [F.col("ranks")[0], "ranks", F.xxhash64("stop"), "place"]
    return with_row_numbers(
        reduce(DataFrame.union, finished).coalesce(num_partitions), order_by, "index"
    )[0]


def build_lcp_array(suffixes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each suffix's ``index``, ``place`` and ``lcp``, the prefix length shared with its predecessor.

    The ranks bound the LCP to within a factor of two. If the two suffixes are also adjacent when
    advanced by one position, their LCP is that pair's LCP plus one. Only the remaining pairs are compared
    symbol by symbol, for O(n log n) comparisons in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = suffixes.selectExpr(
        "index + 1 AS index",
        "place AS other",
        "stop AS other_stop",
        "ranks AS other_ranks",
    )
    matching_levels = "coalesce(array_size(filter(zip_with(ranks, other_ranks, (a, b) -> a = b), same -> same)), 0)"
    lcp_bounds = suffixes.join(predecessors, "index", "left").selectExpr(
        "*",
        f"shiftleft(1L, {matching_levels}) AS differs_within",
        "least(stop - place, other_stop - other) AS shorter",
    )
    lcp_bounds = lcp_bounds.selectExpr(
        "*",
        "least(differs_within div 2, shorter) AS low",
        "least(differs_within - 1, shorter) AS high",
    )
    reverse_window = Window.partitionBy("stop").orderBy(F.desc("place"))
    is_reducible = (F.lag("other").over(reverse_window) == F.col("other") + 1) & F.expr(
        "low > 0 AND shorter > 1"
    )
    lcp_bounds = lcp_bounds.withColumn(
        "own_end", F.when(is_reducible, None).otherwise(F.struct("place", "high"))
    )
    chain_end = F.last("own_end", ignorenulls=True).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    chained = lcp_bounds.withColumn("end", chain_end)
    chained = checkpoint_dataframe(
        chained.selectExpr(
            "index", "place", "other", "low", "end.place AS end", "end.high"
        )
    )

    probes = chained.filter("place = end AND low < high").selectExpr(
        "*", "explode(sequence(low, high - 1)) AS length"
    )
    for side in ("end", "other"):
        probes = probes.withColumn("place", F.col(side) + F.col("length"))
        probes = lookup(
            probes,
            symbols.select("place", F.col("symbol").alias(f"{side}_symbol")),
            ["place"],
            "inner",
        )
    mismatches = (
        probes.filter("end_symbol != other_symbol")
        .groupBy("end")
        .agg(F.min("length").alias("length"))
    )
    match_lengths = lookup(chained, mismatches, ["end"], "left")
    return match_lengths.selectExpr(
        "index", "place", "coalesce(length, high) + end - place AS lcp"
    )


def find_longest_earlier_matches(
    lcp_df: DataFrame, num_suffixes: int, block: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Return each suffix's ``place`` and ``longest``, the length of its longest prefix that also starts earlier.

    This is the depth of the innermost LCP interval containing both the suffix and an earlier one.
    An interval may span any number of blocks, but only a block's running minima of ``place`` matter
    outside it. Only those few rows are passed to the next scan, which merges many blocks.
    """
    resolved = []
    pending = lcp_df.withColumn("longest", F.lit(0).cast("long"))
    while True:
        blocks = pending.selectExpr(
            "index", "place", "lcp", "longest", f"index div {block} AS block"
        ).groupBy("block")
        scanned = blocks.applyInArrow(
            _scan_lcp_intervals, f"{_SCAN_SCHEMA}, exposed boolean"
        )
        if block >= num_suffixes:
            return reduce(DataFrame.union, resolved, scanned).select("place", "longest")
        scanned = checkpoint_dataframe(scanned)
        resolved.append(scanned.filter("NOT exposed"))
        pending = scanned.filter("exposed")
        block = block * MERGED_BLOCKS


def _scan_lcp_intervals(block: pa.Table) -> pa.Table:
    """Scan a block using a monotonic stack of increasing positions, each with its LCP to the entry below."""
    block = block.sort_by("index")
    positions = block["place"].to_numpy()
    lcps = block["lcp"].to_numpy().copy()
    longest = block["longest"].to_numpy().tolist()
    stack = []
    for row, (position, lcp) in enumerate(zip(positions.tolist(), lcps.tolist())):
        while stack and stack[-1][0] > position:
            _, popped_row, popped_lcp = stack.pop()
            longest[popped_row], lcp = max(longest[popped_row], lcp), min(
                lcp, popped_lcp
            )
        if stack:
            longest[row] = max(longest[row], lcp)
        stack.append((position, row, lcp))

    is_running_min = (positions == np.minimum.accumulate(positions)) | (
        positions == np.minimum.accumulate(positions[::-1])[::-1]
    )
    lcps[is_running_min] = np.minimum.reduceat(
        lcps, np.flatnonzero(np.roll(is_running_min, 1))
    )
    return pa.table(
        {
            "index": block["index"],
            "place": positions,
            "lcp": lcps,
            "longest": longest,
            "exposed": is_running_min,
        }
    )
