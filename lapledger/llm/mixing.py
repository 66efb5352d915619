"""Mix sources according to target weights, using only Spark SQL functions.

Each source gets a word budget and is repeated for as many full epochs as fit. To fill the remainder,
its documents are sorted by a hash key and selected until their cumulative word count meets the
budget exactly. Running totals use range partitioning, so a large source is spread over many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from lapledger.operators.joins import broadcast_if_small, lookup
from lapledger.operators.ordering import with_row_numbers, with_running_totals
from lapledger.sources.folders import checkpoint_dataframe


@dataclass(frozen=True)
class MixConfig:
    """Source weights and word budget for a mix.

    The budget is ``total_share`` times the corpus word count. It is allocated by weight, with each
    source capped at ``max_epochs`` times its own word count.

    ``weights`` maps source names to weights; unlisted sources get 0. If it is a sequence, the weights
    are assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (5, 2, 1)
    total_share: float = 1.5
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its amounts may be negative"
            )


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute the number of words ``taken`` from each row for the mix, including repeats.

    Returns ``doc_id``, ``source``, the sort ``key``, ``size`` and ``taken``, with the source's
    ``source_size``, ``target`` and number of full ``epochs``. Per source, ``taken`` sums to the rounded
    target. Null is treated as a regular source, a text without words contributes nothing, and duplicate
    rows are counted separately. The plan is deterministic for the same input rows.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sizes_df = documents.select(
        "doc_id", "source", _sort_key(config).alias("key"), word_count.alias("size")
    )
    # Duplicate rows are interchangeable, so an arbitrary row id is enough to spread them across partitions.
    sizes_df = checkpoint_dataframe(
        sizes_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    cumulative_df = with_running_totals(
        sizes_df, ["source"], ["key", "row_no"], ["size"]
    )
    plan_df = _with_source_columns(
        cumulative_df, _compute_source_budgets(sizes_df, config)
    )
    partial_epoch_words = F.expr(
        "least(size, greatest(rest - (running_size - size), 0))"
    )
    words_taken = (F.col("epochs") * F.col("size") + partial_epoch_words).alias("taken")
    return plan_df.select(
        "doc_id",
        "source",
        "key",
        "size",
        "source_size",
        "target",
        "epochs",
        words_taken,
    )


def mix_documents(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build the mix defined by ``plan_mix``, with one row per document and zero-based ``epoch`` that includes it.

    At most one document per source is truncated. Each source's plan reduces to the cutoff key of its
    last epoch, so the texts can be filtered within their existing partitions.
    """
    by_key = plan_mix(documents, config).groupBy("source", "epochs", "key", "size")
    by_key = by_key.agg(
        F.expr("sum(taken - epochs * size)").alias("words_left"),
        F.sum("size").alias("offered"),
    )
    cutoff = F.min(F.struct("key", "size", "words_left")).alias("cut")
    cutoffs_df = (
        by_key.filter("words_left < offered").groupBy("source", "epochs").agg(cutoff)
    )

    non_empty_df = documents.filter(text_or_empty().rlike(WORD_PATTERN))
    joined_df = _with_source_columns(
        pack_columns(non_empty_df, source=F.col("source"), key=_sort_key(config)),
        cutoffs_df,
    )
    full_copies_df = _replicate_rows(
        joined_df, F.expr("epochs + int(key < cut.key)")
    ).selectExpr("row", "copy AS epoch", "row.text")
    boundary_df = joined_df.filter("key = cut.key").dropDuplicates(["source"])
    boundary_copies_df = _replicate_rows(
        boundary_df, F.expr("(cut.words_left + cut.size - 1) div cut.size")
    ).select(
        "row",
        F.col("epochs").cast("int"),
        _truncate_to_words(
            F.col("row.text"),
            F.expr("int(least(cut.words_left - copy * cut.size, cut.size))"),
        ),
    )
    return unpack_columns(full_copies_df.union(boundary_copies_df), "text", "epoch")


def _sort_key(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty())


def _compute_source_budgets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count, split into full ``epochs`` and a remainder (``rest``)."""
    sources = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, _ = with_row_numbers(sources, [F.asc_nulls_last("source")], "turn")
    sources = sources.withColumn("weight", _source_weight(config))
    target = F.least(
        F.col("source_size") * config.max_epochs,
        F.col("weight") * _compute_words_per_weight(sources, config),
    )
    return sources.select("source", "source_size", target.alias("target")).selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )


def _source_weight(config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        )
        return F.coalesce(*weight_exprs, F.lit(0.0))
    return F.lit([float(weight) for weight in config.weights])[
        (F.col("turn") % len(config.weights)).cast("int")
    ]


def _compute_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Compute the words per unit of weight after redistributing the unused budget of capped sources.

    Sources reach their cap in order of size-to-weight ratio. Capping any prefix of that order and dividing
    the remaining budget gives a lower bound, which is exact when the prefix is the set of capped sources.
    """
    order_by = [F.col("source_size") / F.col("weight"), "turn"]
    cumulative_df = with_running_totals(
        sources.filter("weight > 0"), [], order_by, ["source_size", "weight"]
    )
    budget = config.total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    remaining_budget = budget - config.max_epochs * F.expr(
        "running_source_size - source_size"
    )
    return (
        cumulative_df.agg(
            F.max(remaining_budget / F.expr("total_weight - running_weight + weight"))
        ).first()[0]
        or 0.0
    )


def _with_source_columns(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    """Join on ``source``, wrapping the join key in a struct to make the join null-safe."""
    df, per_source_df = (
        table.withColumn("group", F.struct("source")) for table in (df, per_source_df)
    )
    return lookup(
        df,
        broadcast_if_small(checkpoint_dataframe(per_source_df.drop("source"))),
        ["group"],
        "inner",
    )


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    return df.withColumn(
        "copy",
        F.explode(
            F.when(num_copies > 0, F.sequence(F.lit(0), num_copies.cast("int") - 1))
        ),
    )


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    word_end_pattern = f"(?<!{WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"
    return F.array_join(F.slice(F.split(text, word_end_pattern), 1, num_words), "")
