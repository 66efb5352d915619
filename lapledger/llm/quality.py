"""Document quality rules recorded as a failure bitmask, using only Spark SQL functions.

A single scan of the texts computes all metrics and sets one bit for each rule a document fails.
A policy is a mask over those bits, so applying another policy or running a rule ablation does not
require rereading the texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.corpus import (
    WORD_PATTERN,
    let,
    pack_columns,
    text_or_empty,
    unpack_columns,
    split_words,
)

WINDOW_WORDS = 5
# English prose is expected to contain at least two of these stop words (Rae et al., 2021).
STOP_WORDS = ("the", "be", "to", "of", "and", "that", "have", "with")

# Failure condition for each rule. Order determines the bit position in persisted data, so append new rules.
RULES = {
    "under_10_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "under_50_words": "n_words < 50",
    "over_100000_words": "n_words > 100000",
    "unusual_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "extreme_word_length": "word_chars NOT BETWEEN 2 * n_words AND 25 * n_words",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "some_duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "few_stop_words": "n_stop_words < 2",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"unknown quality rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def passed(self) -> Column:
        """Return a boolean column that is true for rows passing all of the policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


BASE = Policy("base-1", ("under_10_words", "repeated_windows"))
_NOISE_RULES = (
    "extreme_word_length",
    "many_symbols",
    "many_duplicate_lines",
    "stuttering",
    "shouting",
    "few_letters",
)
MULTILINGUAL = Policy("multilingual-1", BASE.rules + _NOISE_RULES)
STRICT_ENGLISH = Policy("strict-english-1", tuple(RULES))
POLICIES = (BASE, MULTILINGUAL, STRICT_ENGLISH)


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add quality metrics for each full ``text`` and ``failure_bits``, with one bit set per failed rule.

    All metrics are 0 for null or empty text, so it fails the minimum word count. Requires no shuffle.
    """
    packed_df = pack_columns(
        documents, entry=let(text_or_empty(), _compute_text_metrics)
    )
    # The generator blocks predicate pushdown, so filtering by a policy does not recompute the metrics.
    metrics_df = packed_df.select("row", F.inline_outer(F.array("entry")))
    bitmask_sql = " | ".join(
        f"IF({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return unpack_columns(
        metrics_df, *metrics_df.columns[1:], failure_bits=F.expr(bitmask_sql)
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = MULTILINGUAL) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version used to compute it."""
    return metrics_df.withColumns(
        {"kept": policy.passed(), "policy": F.lit(policy.version)}
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of toggling each rule in each policy.

    Rows are first aggregated by failure bitmask, so the cost beyond one scan is fixed.
    ``co_failed_bits`` is the bitmask of all other rules that ever fail together with the given rule.
    """
    bitmask_counts = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_structs = (
        F.struct(
            F.lit(policy.version).alias("policy"), F.lit(policy.mask).alias("mask")
        )
        for policy in policies
    )
    rule_structs = (
        F.struct(F.lit(name).alias("rule"), F.lit(bit).alias("bit"))
        for name, bit in RULE_BITS.items()
    )
    combinations = bitmask_counts.select(
        "*", F.inline(F.array(*policy_structs))
    ).select("*", F.inline(F.array(*rule_structs)))
    return combinations.groupBy(
        "policy", "rule", F.expr("mask & bit != 0").alias("in_policy")
    ).agg(
        F.expr("sum(IF(failure_bits & bit != 0, documents, 0))").alias("failed"),
        F.expr("sum(IF(failure_bits & mask = 0, documents, 0))").alias("kept"),
        F.expr("sum(IF(failure_bits & (mask ^ bit) = 0, documents, 0))").alias(
            "kept_if_switched"
        ),
        F.expr("sum(IF(failure_bits & mask = 0, words, 0))").alias("words_kept"),
        F.expr("sum(IF(failure_bits & (mask ^ bit) = 0, words, 0))").alias(
            "words_kept_if_switched"
        ),
        F.expr("bit_or(IF(failure_bits & bit != 0, failure_bits ^ bit, 0))").alias(
            "co_failed_bits"
        ),
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_words_in_repeated_windows(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_stutters": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
            "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: F.left(line, F.lit(1)).isin("•", "-", "*"))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
            "n_stop_words": sum(
                F.array_contains(words, word).cast("int") for word in STOP_WORDS
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(nonblank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a window (word n-gram) that occurs more than once.

    Building a window's string is several times more expensive than hashing it, so hashes filter out
    most windows and only the remaining candidates are compared as text.
    """

    def hash_window(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + offset) for offset in range(WINDOW_WORDS))
        )

    def get_window_text(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, increment: acc + increment)

    def count_repeated_words(hashes: Column) -> Column:
        duplicate_starts = _filter_to_duplicate_keys(
            _filter_to_duplicate_keys(all_starts, lambda start: F.get(hashes, start)),
            get_window_text,
        )
        has_duplicate_hashes = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicate_hashes,
            let(F.sort_array(duplicate_starts), count_covered_words),
        ).otherwise(0)

    all_starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    return let(F.transform(all_starts, hash_window), count_repeated_words)


def _filter_to_duplicate_keys(
    starts: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the ``starts`` whose key occurs more than once. Sorting makes equal keys adjacent."""

    def get_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (entry.key == F.get(sorted_entries, index - 1).key) | (
                entry.key == F.get(sorted_entries, index + 1).key
            )

        return F.filter(sorted_entries, is_duplicate).start

    entries = F.transform(
        starts, lambda start: F.struct(key_fn(start).alias("key"), start.alias("start"))
    )
    return let(F.sort_array(entries), get_duplicate_starts)
