"""Tests for difference-cover suffix sorting and substring deduplication."""

import hashlib
import random
import re

import numpy as np
import pytest

from lapledger.llm import substring_dedup
from lapledger.llm.anchors import find_anchored_runs
from lapledger.llm.arrays import sizes_to_offsets
from lapledger.llm.difference_cover import COVER, PERIOD, SuffixSorter
from lapledger.llm.queries import repeated_substrings
from lapledger.llm.substring_dedup import remove_repeated_substrings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_same_multiset,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def deduplicate_by_brute_force(rows, length):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, kept_bytes, tuple(
            run.span() for run in re.finditer(b"x+", removal_mask)
        )


def results(rows):
    return [
        (row.doc_id, bytes(row.kept_bytes), tuple(map(tuple, row.removed_spans)))
        for row in rows
    ]


def test_difference_cover_generates_every_residue():
    assert {(high - low) % PERIOD for low in COVER for high in COVER} == set(
        range(PERIOD)
    )


@pytest.mark.parametrize(
    "text",
    [
        b"a",
        b"\0" * 700,
        b"ab" * 600 + b"\0\0",
        bytes(random.Random(1).choices(b"\0\x80\xff", k=300)) * 5,
    ],
    ids=["single", "zeros", "periodic", "long repeats"],
)
def test_bounded_buckets_concatenate_to_suffix_array(text):
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8), 100).sorted_buckets(
            np.arange(len(text))
        )
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert max(map(len, buckets)) <= 250


def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor():
    texts = [
        b"",
        prose(1, 4000).encode(),
        b"short",
        b"ab" * 200,
        prose(1, 3000).encode()[7:],
    ]
    anchors, positions = {}, []
    runs = find_anchored_runs(
        np.frombuffer(b"".join(texts), np.uint8),
        sizes_to_offsets(list(map(len, texts))),
        30,
    )
    for text_index, run_start, size, anchor in zip(*runs):
        run_windows = {
            texts[text_index][start : start + 30]
            for start in range(run_start, run_start + size)
        }
        assert len(run_windows) == size and all(
            anchors.setdefault(window, anchor) == anchor for window in run_windows
        )
        positions += [
            (text_index, start) for start in range(run_start, run_start + size)
        ]
    assert positions == [
        (i, start) for i, text in enumerate(texts) for start in range(len(text) - 29)
    ]


@pytest.mark.parametrize("length", [1, 12, 100])
def test_dedup_matches_brute_force_with_hot_anchors_and_small_batches(
    cluster, monkeypatch, length
):
    monkeypatch.setattr(substring_dedup, "MAX_HOT_EXCERPTS", 5)
    rng = random.Random(length)
    fragments = [prose(seed, rng.randint(1, 40)) for seed in range(30)] + [
        "ab" * 90,
        "\0" * 130,
    ]
    rows = [
        (
            i * 7 - 90,
            "".join(rng.choices(fragments, k=rng.randint(0, 6))) + prose(-i, i % 3),
        )
        for i in range(90)
    ]
    cluster.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        actual = remove_repeated_substrings(
            create_documents_df(cluster, rows), length
        ).collect()
    finally:
        cluster.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_multiset(results(actual), deduplicate_by_brute_force(rows, length))


def test_handles_edge_case_texts_and_conflicting_columns(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS * 2))
    actual = remove_repeated_substrings(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_same_multiset(results(actual), deduplicate_by_brute_force(rows, 100))
    assert_conflicting_columns_preserved(actual)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(5, "abcdef"), (5, "abcdef"), (None, "xabcd"), (7, "uvw1"), (7, "uvw2")]
    actual = [
        row[:2]
        for row in results(
            remove_repeated_substrings(create_documents_df(spark, rows), 3).collect()
        )
    ]
    assert actual.count((5, b"abcdef")) == 2 and (None, b"x") in actual
    assert sorted(len(text) for doc_id, text in actual if doc_id == 7) == [1, 4]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_corpus(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            len(texts[doc_id].encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in deduplicate_by_brute_force(texts.items(), 100)
    ]
    assert_same_multiset(
        (row[:5] for row in repeated_substrings(spark, small_dir).collect()), expected
    )
