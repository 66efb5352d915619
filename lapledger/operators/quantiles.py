"""Exact quantiles and box plot statistics for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module instead counts
each value, computes cumulative counts, and selects the values at the target ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.numbers import EDGE_TOLERANCE
from lapledger.operators.groups import with_group_aggregates
from lapledger.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    repeats: str | None = None,
) -> DataFrame:
    """Return one row per group with a quantile column for each entry in ``probabilities``.

    Quantiles are interpolated at ``probability * (n - 1)`` and nulls are ignored. ``repeats`` names
    an optional column of frequency weights.
    """
    quantiles = (
        _interpolate_quantile(value_col, probability).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        _compute_cumulative_counts(df, group_cols, value_col, repeats)
        .groupBy(*group_cols)
        .agg(*quantiles)
    )


def box_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the count, quartiles, whiskers (min and max within the IQR fences) and outlier count per group."""
    quartiles = {
        name: _interpolate_quantile(value_col, probability)
        for name, probability in QUARTILES.items()
    }
    ranked_df = with_group_aggregates(
        _compute_cumulative_counts(df, group_cols, value_col), group_cols, quartiles
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + EDGE_TOLERANCE
    is_inlier = F.col(value_col).between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return ranked_df.groupBy(*group_cols).agg(
        F.sum("repeats").alias("value_count"),
        *(F.first(name).alias(name) for name in QUARTILES),
        F.min(F.when(is_inlier, F.col(value_col))).alias("whisker_low"),
        F.max(F.when(is_inlier, F.col(value_col))).alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("repeats"))).alias("outlier_count"),
    )


def _compute_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, repeats: str | None = None
) -> DataFrame:
    frequency = F.sum(repeats) if repeats else F.count("*")
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(frequency.alias("repeats"))
    )
    return with_running_totals(counts_df, group_cols, [value_col], ["repeats"])


def _interpolate_quantile(value_col: str, probability: float) -> Column:
    position = probability * (F.col("total_repeats") - 1)
    lower = F.min(
        F.when(
            F.col("running_repeats") > F.floor(position),
            F.col(value_col).cast("double"),
        )
    )
    upper = F.min(
        F.when(
            F.col("running_repeats") > F.ceil(position), F.col(value_col).cast("double")
        )
    )
    return lower + (upper - lower) * F.first(position - F.floor(position))
