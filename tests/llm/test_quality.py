"""Tests for quality metrics, filtering policies and rule ablations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapledger.llm import quality, sql
from lapledger.llm.queries import quality_rule_ablations, quality_verdicts
from tests.comparing import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.sessions import get_physical_plan


def failed_rules(row) -> set[str]:
    return {name for name, bit in quality.RULE_BITS.items() if row.failure_bits & bit}


def test_metrics_match_hand_computed_values(spark):
    text = "a b c d e f\n \n<X> #\na b c d e f\n \nend end"
    row = quality.with_quality_metrics(create_documents_df(spark, [(1, text)])).first()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (16, 22, 3, 1, 12)
    assert (row.n_lines, row.n_stutters, row.n_letters, row.n_capitals) == (4, 1, 19, 1)


@pytest.mark.parametrize(
    "window_hash",
    [F.xxhash64, lambda first, *others: F.length(first)],
    ids=["real", "colliding"],
)
def test_repeated_ngrams_match_brute_force_despite_hash_collisions(
    spark, monkeypatch, window_hash
):
    monkeypatch.setattr(F, "xxhash64", window_hash)
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "b", "ab"], k=num_words)) for num_words in range(60)
    ]
    for row in quality.with_quality_metrics(
        create_documents_df(spark, enumerate([*texts, "a a a a a a"]))
    ).collect():
        words = row.text.split()
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        covered = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
        assert row.n_repeat_words == len(covered), row.text


def test_each_low_quality_text_fails_only_expected_rule(spark):
    words = prose(1, 60).split()
    # Synthetic texts, keyed by the rule each is designed to fail.
    texts = {
        None: " ".join(words),
        "under_10_words": " ".join(words[:9]),
        "repeated_windows": " ".join(words + words[:10]),
        "extreme_word_length": " ".join(word * 9 for word in words),
        "many_symbols": "# ".join(words),
        "many_duplicate_lines": "\n".join(
            [" ".join(words), "home", "top", "home", "top", "top", "home"]
        ),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(f"{word}1234567890" for word in words),
    }
    metrics_df = quality.with_quality_metrics(
        create_documents_df(spark, texts.items(), "rule string, text string")
    )
    for row in quality.apply_policy(metrics_df).collect():
        assert failed_rules(row) & set(quality.MULTILINGUAL.rules) == {row.rule} - {
            None
        }
        assert row.kept == (row.rule is None)


def test_verdicts_match_sql_on_sample_edge_case_and_empty_inputs(
    spark, small_dir, tmp_path
):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (3, "another text"),
    ]
    for name, rows in (("odd", edge_case_rows), ("empty", [])):
        create_documents_df(spark, rows).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    for data_dir in (small_dir, f"{tmp_path}/odd", f"{tmp_path}/empty"):
        assert_matches_sql(
            quality_verdicts(spark, data_dir), sql.QUALITY_VERDICTS, data_dir
        )


def test_verdicts_match_labels(spark, medium_dir):
    joined_df = quality_verdicts(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    rows = joined_df.collect()
    assert not any(row.kept for row in rows if row.quality == 0)
    assert all(row.kept for row in rows if row.quality == 1 and not row.base_failed)


def test_ablations_match_reapplying_policy_with_rule_toggled(spark, small_dir):
    doc_stats = [
        (failed_rules(row), row.n_words)
        for row in quality_verdicts(spark, small_dir).collect()
    ]
    policies = {policy.version: set(policy.rules) for policy in quality.POLICIES}
    rows = quality_rule_ablations(spark, small_dir).collect()
    assert len(rows) == len(policies) * len(quality.RULES)
    for row in rows:
        rules = policies[row.policy]
        baseline, toggled = (
            [n for failed, n in doc_stats if not failed & enabled]
            for enabled in (rules, rules ^ {row.rule})
        )
        assert (row.in_policy, row.failed) == (
            row.rule in rules,
            sum(row.rule in failed for failed, _ in doc_stats),
        )
        assert (row.kept, row.words_kept) == (len(baseline), sum(baseline))
        assert (row.kept_if_switched, row.words_kept_if_switched) == (
            len(toggled),
            sum(toggled),
        )


def test_policy_filter_computes_metrics_once_without_shuffle(spark, small_dir):
    df = with_conflicting_columns(spark.read.parquet(f"{small_dir}/documents.parquet"))
    filtered_df = quality.apply_policy(quality.with_quality_metrics(df)).filter("kept")
    plan = get_physical_plan(filtered_df)
    assert plan.count("n_repeat_words, ") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert_conflicting_columns_preserved(filtered_df.collect())


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="too_dull"):
        quality.Policy("own-1", ("too_dull",))
