"""Group-wise operators: aggregates, mean imputation, latest records and pivots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.operators.skew import NO_SKEW, SkewProfile

_GROUP_COLUMN = "_group"


def with_group_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, Column],
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys form their own group.

    A window scans ``df`` once but processes each group in one task, so it is used only without skew.
    Otherwise groups are aggregated map-side and joined back on a struct key, so Spark can split the join.
    """
    if skew == NO_SKEW:
        return df.withColumns(
            {
                name: expr.over(Window.partitionBy(*group_by))
                for name, expr in aggregates.items()
            }
        )
    group_key = F.struct(*group_by).alias(_GROUP_COLUMN)
    aggregated_df = df.groupBy(*group_by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined_df = lookup(
        df.select("*", group_key),
        aggregated_df.select(group_key, *aggregates),
        [_GROUP_COLUMN],
        "left",
        skew or NO_SKEW,
    )
    return joined_df.drop(_GROUP_COLUMN)


def fill_with_group_mean(
    df: DataFrame, group_by: Sequence[str], column: str, skew: SkewProfile | None = None
) -> DataFrame:
    """Impute nulls in ``column`` with the group mean. All-null groups remain null."""
    with_mean_df = with_group_aggregates(df, group_by, {"_mean": F.avg(column)}, skew)
    return with_mean_df.withColumn(column, F.coalesce(column, "_mean")).drop("_mean")


def latest_in_group(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return the rows with the highest value of ``column`` in each group, including ties.

    Spark applies the rank filter in every task before the shuffle, so even for a large group only
    each task's latest rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*group_by).orderBy(F.desc(column)))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def pivot_mean(
    df: DataFrame,
    group_by: Sequence[str],
    pivot_column: str,
    value_column: str,
    columns: Mapping[str, object],
) -> DataFrame:
    """Pivot the mean of ``value_column`` to one row per group. ``columns`` maps output names to pivot values.

    A plain ``pivot`` shuffles a slot for every output column, even empty ones. To avoid that, the means
    (at most one per column and group) are repartitioned by group and pivoted after the last shuffle.
    """
    pivot_values = list(columns.values())
    means_df = (
        df.filter(F.col(pivot_column).isin(pivot_values))
        .groupBy(*group_by, pivot_column)
        .agg(F.avg(value_column).alias(value_column))
    )
    return (
        means_df.repartition(*group_by)
        .groupBy(*group_by)
        .pivot(pivot_column, pivot_values)
        .max(value_column)
        .toDF(*group_by, *columns)
    )
