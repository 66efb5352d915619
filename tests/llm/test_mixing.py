"""Tests for source mixing: per-source targets, exact word budgets and output rows."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from lapledger.llm.mixing import MixConfig, mix_documents, plan_mix
from lapledger.llm.queries import source_mix
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_same_multiset,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.sessions import get_physical_plan

SCHEMA = "doc_id long, text string, source string"


def count_words(text):
    return len((text or "").encode().split())


def sum_by_key(pairs):
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, unallocated = dict.fromkeys(sizes, 0), Fraction(3, 2) * sum(sizes.values())
    while unallocated:
        uncapped_sources = [
            source for source in sizes if targets[source] < 2 * sizes[source]
        ]
        for source in uncapped_sources:
            targets[source] += (
                unallocated * weights[source] / sum(map(weights.get, uncapped_sources))
            )
        unallocated = sum(
            max(targets[source] - 2 * sizes[source], 0) for source in uncapped_sources
        )
        targets = {
            source: min(target, 2 * sizes[source]) for source, target in targets.items()
        }
    return targets


def assert_meets_targets(plan, rows):
    sizes = sum_by_key((source, count_words(text)) for _, text, source in rows)
    targets = reference_targets(sizes)
    allocated = sum_by_key((row.source, row.taken) for row in plan)
    assert_same_multiset(
        ((row.doc_id, row.size) for row in plan),
        ((doc_id, count_words(text)) for doc_id, text, _ in rows),
    )
    for row in plan:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            float(targets[row.source])
        )
        assert (
            0 <= row.taken <= 2 * row.size
            and abs(allocated[row.source] - row.target) <= 0.5
        )
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def make_edge_case_rows():
    sources = ["large", "Z", "large", None, "é", "large", "😀", "￮", ""]
    rows = [
        (doc_id, prose(doc_id, 5 + doc_id % 40), sources[doc_id % 9])
        for doc_id in range(400)
    ]
    rows += [(500 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return (
        rows
        + [(None, "no id here", "Z"), (600, None, "wordless")]
        + [(601, "the same row", "same")] * 3000
    )


def test_sample_corpus_plan_meets_targets(spark, medium_dir):
    rows = (
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_meets_targets(source_mix(spark, medium_dir).collect(), rows)


def test_edge_case_plan_is_independent_of_row_order_and_partitioning(spark, cluster):
    plan = plan_mix(
        with_conflicting_columns(
            create_documents_df(cluster, make_edge_case_rows(), SCHEMA)
        )
    ).collect()
    assert_meets_targets(plan, make_edge_case_rows())
    assert_same_multiset(
        plan,
        plan_mix(
            create_documents_df(spark, make_edge_case_rows()[::-1], SCHEMA)
        ).collect(),
    )


@pytest.mark.parametrize("recipe", [MixConfig(), MixConfig(total_share=0.1, seed=1)])
def test_mix_word_counts_match_plan(spark, recipe):
    df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows(), SCHEMA)
    )
    mixed_df = mix_documents(df, recipe)
    rows = mixed_df.collect()
    texts = {doc_id: text for doc_id, text, _ in make_edge_case_rows()}
    planned_counts = sum_by_key(
        (row.doc_id, row.taken) for row in plan_mix(df, recipe).collect()
    )
    assert (
        sum_by_key((row.doc_id, count_words(row.text)) for row in rows)
        == planned_counts
    )
    assert all(
        count_words(row.text)
        and texts[row.doc_id].startswith(row.text)
        and row.epoch in (0, 1)
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    assert "Python" not in get_physical_plan(mixed_df)


def test_plan_respects_custom_weights_and_max_epochs(spark):
    rows = [
        (1, prose(1, 10), "books"),
        (2, prose(2, 80), None),
        (3, prose(3, 10), "spam"),
    ]
    plan_df = plan_mix(
        create_documents_df(spark, rows, SCHEMA),
        MixConfig({"books": 1, None: 1}, total_share=1, max_epochs=4),
    )
    assert {row.doc_id: row.taken for row in plan_df.collect()} == {1: 40, 2: 60, 3: 0}


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(create_documents_df(spark, [], SCHEMA)).collect() == []
