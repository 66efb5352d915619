"""Exact substring deduplication using suffix arrays built one bucket at a time.

A single suffix array would be many times the size of the corpus. Suffixes that share a window of
``min_bytes`` also share that window's anchor, so the array can be partitioned into independent shards:

1. Skip suffixes whose anchor is unique in the corpus, since they cannot share a window with any other.
2. Shuffle the rest to their anchor's shard as excerpts, keeping only the earliest of identical excerpts.
3. Sort each shard blockwise with a difference cover. Adjacent suffixes that share a window are
   occurrences of the same string, and the one at the lowest position is its first occurrence.
4. Remove every window from step 2 that is not a first occurrence.

Hashes are used only for candidate selection and partitioning. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.llm.anchors import find_anchored_runs
from lapledger.llm.arrays import (
    group_start_mask,
    get_bytes_and_offsets,
    concat_ranges,
    slices_by_weight,
)
from lapledger.llm.corpus import (
    DOCUMENT_KEY,
    pack_with_document_key,
    text_or_empty,
    unpack_columns,
)
from lapledger.llm.difference_cover import SuffixSorter, get_prefixes
from lapledger.operators.joins import materialize_distinct_keys, lookup
from lapledger.sources.tables import materialize_scratch_table

MIN_BYTES = 100
# An anchor is hot if its excerpt count exceeds the average per partition, clamped to these bounds.
MIN_HOT_EXCERPTS, MAX_HOT_EXCERPTS = 200, 20_000

_SLICE_BYTES = 4 << 20
_ORIGIN = [*DOCUMENT_KEY, "start"]
_CUT_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)

Batches = Iterator[pa.RecordBatch]


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Deduplicate each text's UTF-8 bytes, adding ``kept_bytes`` and the maximal ``removed_spans`` (start, stop).

    A byte is removed if it is part of a ``min_bytes`` substring that also starts in an earlier document
    or earlier in the same one, including overlapping matches. Matches never cross document boundaries
    and are evaluated against the original input. The result is binary because a span may split a
    multi-byte character. Texts that are null, empty or shorter than ``min_bytes`` have no spans.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    packed_df = pack_with_document_key(documents)
    text_bytes = text_or_empty("row.text").cast("binary").alias("bytes")
    texts = packed_df.select(*DOCUMENT_KEY, text_bytes)
    candidates = materialize_scratch_table(
        _find_runs_with_shared_anchor(texts, min_bytes)
    )
    excerpts = lookup(
        texts, candidates.hint("merge"), DOCUMENT_KEY, "inner"
    ).mapInArrow(
        partial(_extract_excerpts, min_bytes),
        "anchor long, excerpt binary, doc long, variant long, start int",
    )
    shards = _split_hot_anchors(
        materialize_scratch_table(_deduplicate_excerpts(excerpts)), min_bytes
    )
    first_occurrences = shards.repartition("anchor").sortWithinPartitions("anchor")
    first_occurrences = first_occurrences.mapInArrow(
        partial(_find_first_occurrences, min_bytes),
        "doc long, variant long, start int, size int",
    )

    first_occurrences = first_occurrences.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "size")).alias("originals")
    )
    boundaries = candidates.join(first_occurrences, DOCUMENT_KEY, "left")
    boundaries = boundaries.select(
        *DOCUMENT_KEY,
        F.concat(_get_run_boundaries("runs"), _get_run_boundaries("originals")).alias(
            "edges"
        ),
    )

    @F.arrow_udf("kept binary, spans array<struct<start: int, stop: int>>")
    def remove_duplicates(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_duplicate_spans(text.as_py(), bounds.values, min_bytes)
                for text, bounds in zip(texts, boundaries)
            ],
            _CUT_TYPE,
        )

    joined_df = lookup(packed_df, boundaries.hint("merge"), DOCUMENT_KEY, "left")
    deduplicated = joined_df.select(
        "row", remove_duplicates(text_bytes, "edges").alias("cut")
    )
    return unpack_columns(
        deduplicated, kept_bytes=F.col("cut.kept"), removed_spans=F.col("cut.spans")
    )


def _find_runs_with_shared_anchor(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor occurs more than once."""
    runs = texts.mapInArrow(
        partial(_find_runs, length),
        "anchor long, doc long, variant long, run long, copies int",
    )
    # One run per anchor holds the count for its batch slice. The rest are known repeats, salted to avoid skew.
    salt = F.when(F.col("copies") == 0, F.hash(*DOCUMENT_KEY)).otherwise(0)
    runs_with_counts = runs.withColumn(
        "others", F.count("*").over(Window.partitionBy("anchor", salt)) - 1
    )
    run = F.expr(
        "struct(int(shiftright(run, 32)) AS start, int(run & 4294967295) AS size, anchor)"
    )
    return (
        runs_with_counts.filter("copies != 1 OR others > 0")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(run).alias("runs"))
    )


def _find_runs(length: int, batches: Batches) -> Batches:
    """Yield each text's runs. There is one every few dozen bytes, so start and size are packed into one column."""
    for batch in _slice_batches(batches):
        text_indices, starts, sizes, anchors = find_anchored_runs(
            *get_bytes_and_offsets(batch["bytes"]), length
        )
        _, first_indices, counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        anchor_counts = np.zeros(len(anchors), np.int32)
        anchor_counts[first_indices] = counts
        keys = {name: batch[name].take(text_indices) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            {
                "anchor": anchors,
                **keys,
                "run": starts << 32 | sizes,
                "copies": anchor_counts,
            }
        )


def _extract_excerpts(length: int, batches: Batches) -> Batches:
    for batch in _slice_batches(batches):
        data, offsets = get_bytes_and_offsets(batch["bytes"])
        text_indices = np.repeat(
            np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
        )
        starts, sizes, anchors = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        content, run_offsets = data.tobytes(), offsets[text_indices] + starts
        for chunk in slices_by_weight(sizes + length, _SLICE_BYTES):
            bounds = zip(
                run_offsets[chunk].tolist(),
                (run_offsets[chunk] + sizes[chunk] + length - 1).tolist(),
            )
            excerpts = pa.array(
                [content[start:stop] for start, stop in bounds], pa.binary()
            )
            keys = {
                name: batch[name].take(text_indices[chunk]) for name in DOCUMENT_KEY
            }
            yield pa.record_batch(
                {
                    "anchor": anchors[chunk],
                    "excerpt": excerpts,
                    **keys,
                    "start": starts[chunk],
                }
            )


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slices_by_weight(
                pc.binary_length(batch["bytes"]), _SLICE_BYTES
            )
        )


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    earliest = excerpts.groupBy("anchor", "excerpt").agg(
        F.min(F.struct(*_ORIGIN)).alias("origin")
    )
    return earliest.select("anchor", "excerpt", "origin.*")


def _split_hot_anchors(excerpts: DataFrame, length: int) -> DataFrame:
    """Re-key hot anchors by window hash so that a phrase occurring in many contexts does not skew a shard."""
    avg_partition_rows = excerpts.count() / int(
        excerpts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    threshold = min(max(avg_partition_rows, MIN_HOT_EXCERPTS), MAX_HOT_EXCERPTS)
    hot_anchors = materialize_distinct_keys(
        excerpts.groupBy("anchor").count().filter(F.col("count") > threshold),
        ["anchor"],
    )
    offset = F.explode(F.sequence(F.lit(0), F.length("excerpt") - length))
    window = F.expr(f"substring(excerpt, shift + 1, {length})")
    windows = lookup(excerpts, hot_anchors, ["anchor"], "semi").withColumn(
        "shift", offset
    )
    windows = windows.withColumns(
        {
            "anchor": F.xxhash64(window),
            "excerpt": window,
            "start": F.expr("start + shift"),
        }
    )
    return lookup(excerpts, hot_anchors, ["anchor"], "anti").unionByName(
        _deduplicate_excerpts(windows)
    )


def _find_first_occurrences(length: int, batches: Batches) -> Batches:
    """Regroup anchor-sorted batches so no anchor spans two shards, and yield each shard's first occurrences."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        anchors = rows["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        pending = rows[last_anchor_start:]
        if last_anchor_start:
            yield _find_first_occurrences_in_shard(rows[:last_anchor_start], length)
    if pending is not None:
        yield _find_first_occurrences_in_shard(pending, length)


def _find_first_occurrences_in_shard(
    shard: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    """Return runs of first-occurrence windows. Sorting in corpus order makes the lowest position the earliest."""
    shard = shard.sort_by([(name, "ascending") for name in _ORIGIN])
    text, offsets = get_bytes_and_offsets(shard["excerpt"])
    suffix_array = []
    is_group_start = []
    previous_window = get_prefixes(text, offsets[:0], length)
    for bucket in SuffixSorter(text).sorted_buckets(
        concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    ):
        windows = np.concatenate([previous_window, get_prefixes(text, bucket, length)])
        suffix_array.append(bucket)
        is_group_start.append(group_start_mask(windows)[len(previous_window) :])
        previous_window = windows[-1:]
    first_occurrences = np.sort(
        np.minimum.reduceat(
            np.concatenate(suffix_array), np.flatnonzero(np.concatenate(is_group_start))
        )
    )

    run_start_indices = np.flatnonzero(np.diff(first_occurrences, prepend=-2) > 1)
    run_start_indices = np.union1d(
        run_start_indices, np.flatnonzero(np.isin(first_occurrences, offsets))
    )
    row_indices = (
        np.searchsorted(offsets, first_occurrences[run_start_indices], "right") - 1
    )
    starts = (
        shard["start"].to_numpy()[row_indices]
        + first_occurrences[run_start_indices]
        - offsets[row_indices]
    )
    sizes = np.diff(run_start_indices, append=len(first_occurrences))
    keys = {name: shard[name].take(row_indices) for name in DOCUMENT_KEY}
    return pa.record_batch(
        {**keys, "start": starts.astype(np.int32), "size": sizes.astype(np.int32)}
    )


def _get_run_boundaries(runs_col: str) -> Column:
    return F.expr(
        f"coalesce(flatten(transform({runs_col}, run -> array(run.start, run.start + run.size))), array())"
    )


def _remove_duplicate_spans(
    text: bytes, boundaries: pa.Array | None, length: int
) -> tuple[bytes, list[tuple[int, int]]]:
    """Return the deduplicated text and the removed spans.

    First-occurrence runs lie within candidate runs, so their combined sorted boundaries form pairs
    that delimit the duplicate windows.
    """
    spans = []
    if boundaries is not None:
        pairs = np.sort(boundaries.to_numpy()).reshape(-1, 2)
        for run_start, run_stop in pairs[pairs[:, 0] < pairs[:, 1]].tolist():
            start = spans.pop()[0] if spans and run_start <= spans[-1][1] else run_start
            spans.append((start, run_stop + length - 1))
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return (
        b"".join(text[low:high] for low, high in zip(offsets[::2], offsets[1::2])),
        spans,
    )
