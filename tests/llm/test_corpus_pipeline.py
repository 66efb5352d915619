"""Tests for the five-stage corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = prose("footer", 15)
    essay = prose("essay", 3_000)
    texts = {doc_id: f"{prose(doc_id, 80)}\n{footer}" for doc_id in range(20)}
    texts |= {
        20: texts[3],
        21: essay,
        22: f"{essay} end",
        23: essay.upper(),
        24: None,
        25: "",
        26: EDGE_CASE_TEXTS[7],
    }
    rows = [
        (i, text, None, [None, "a", "b"][i % 3], text and len(text) or 0)
        for i, text in texts.items()
    ]
    df = create_documents_df(
        spark, [*rows, rows[5], (None, prose("no id", 30), "en", "a", None)], SCHEMA
    )
    df = with_conflicting_columns(df).withColumns(
        {name: F.lit(name) for name in ("kept", "n_words", "epoch")}
    )
    df.write.parquet(f"{tmp_path}/documents.parquet")

    encoded = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == df.dtypes for stage_df in stage_dfs)
    filtered, line_deduped, near_deduped, mixed = (
        stage_df.collect() for stage_df in stage_dfs
    )

    assert {row.doc_id for row in filtered} == {None, *range(23)}
    assert {row.doc_id for row in line_deduped} == {None, *range(23)} - {20}
    assert [row.doc_id for row in line_deduped if footer in row.text] == [0]
    assert len(near_deduped) == 22 and {row.doc_id for row in near_deduped} == {
        None,
        *range(22),
    } - {20}
    words_before, words_after = (
        sum(len(row.text.split()) for row in stage) for stage in (near_deduped, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 1.5
    assert all(
        row.n_chars == len(row.text) and (row.kept, row.epoch) == ("kept", "epoch")
        for row in mixed
    )
    assert_conflicting_columns_preserved(mixed)
    assert len(encoded) == len(mixed) and all(
        row.is_lossless and row.n_tokens == len(row.ids) > 0 for row in encoded
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", {3: 1, 4: 2, None: 1}),
        ("line_dedup", {1: 1, 2: 1, 3: 1, 4: 2}),
        ("simhash_near_dedup", {1: 1, 3: 1, 4: 1}),
        ("source_mixing", {3: 2, 4: 4, None: 2}),
        ("bpe_encoding", {1: 1, 2: 1, 3: 1, 4: 2, None: 1}),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, name, expected):
    duplicate = (4, prose(4, 40), None, None, None)
    rows = [
        (1, None, "en", "a", 0),
        (2, "", "en", "a", 0),
        (3, EDGE_CASE_TEXTS[6], "en", "a", 0),
        duplicate,
        duplicate,
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, *duplicate[1:])], SCHEMA)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, df.withColumn("tags", F.expr("map('k', 1)")), "unused"
    )
    assert Counter(row.doc_id for row in result_df.collect()) == expected


def test_line_dedup_keeps_short_footer_only_in_first_document(spark):
    texts = [f"{prose(doc_id, 12)}\nThanks for reading!" for doc_id in range(30)]
    df = create_documents_df(
        spark,
        [(doc_id, text, "en", "a", len(text)) for doc_id, text in enumerate(texts)],
        SCHEMA,
    )
    deduped_rows = sorted(
        corpus_pipeline.drop_repeated_lines(spark, df, "unused").collect()
    )
    expected = [texts[0], *(prose(doc_id, 12) for doc_id in range(1, 30))]
    assert [(row.text, row.n_chars) for row in deduped_rows] == [
        (text, len(text)) for text in expected
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, [], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
