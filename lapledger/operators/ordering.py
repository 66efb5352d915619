"""Row numbers, running totals and lags over groups too large for one task.

A window sorts each group in a single task. These operators instead range-partition the rows into
evenly sized slices, process each slice separately, and exchange only summaries between slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.operators.skew import NO_SKEW, SMALL_GROUP_ROWS, SkewProfile
from lapledger.sources.folders import checkpoint_dataframe

_SLICE_COLUMN = "_slice"
_GROUP_COLUMN = "_group"
_BLOCK_COLUMN = "_block"
_POSITION_COLUMN = "_position"

SortOrder = Sequence[str | Column]


def with_row_numbers(
    df: DataFrame, order_by: SortOrder, output_column: str
) -> tuple[DataFrame, int]:
    """Add global zero-based row numbers by ``order_by``. Return the sorted DataFrame and its row count."""
    partitioned_df = checkpoint_dataframe(
        _range_partition_and_sort(df, order_by).withColumn(
            output_column, F.monotonically_increasing_id()
        )
    )
    # The ids are already consecutive within a slice, so each slice needs only one offset.
    offsets, total_rows = {}, 0
    for slice_id, first_id, row_count in sorted(
        partitioned_df.groupBy(_SLICE_COLUMN)
        .agg(F.min(output_column), F.count("*"))
        .collect()
    ):
        offsets[slice_id] = total_rows - first_id
        total_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(slice_id, 0)}L"
        for slice_id in range(max(offsets, default=0) + 1)
    )
    return (
        partitioned_df.withColumn(
            output_column,
            F.col(output_column) + F.expr(f"array({offsets_sql})[{_SLICE_COLUMN}]"),
        ).drop(_SLICE_COLUMN),
        total_rows,
    )


def get_top_n_rows(
    df: DataFrame, order_by: SortOrder, limit: int, output_column: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered from 1. Each task keeps only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_column, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>`` (including the current row) and ``total_<column>`` within each group.

    ``order_by`` must be unique within a group. If ``group_by`` is empty, all rows form one group.
    """
    keyed_df = df.withColumn(
        _GROUP_COLUMN, F.struct(*group_by) if group_by else F.lit(0)
    )
    partitioned_df = checkpoint_dataframe(
        _range_partition_and_sort(keyed_df, [*group_by, *order_by])
    )
    slice_window = Window.partitionBy(_GROUP_COLUMN, _SLICE_COLUMN)
    num_slices = (partitioned_df.agg(F.max(_SLICE_COLUMN)).first()[0] or 0) + 1
    if num_slices > 1:
        # Hash partitioning by slice id would give some tasks several slices and others none.
        offsets_df = _compute_slice_offsets(partitioned_df, columns).repartitionById(
            num_slices, _SLICE_COLUMN
        )
        with_offsets_df = partitioned_df.repartitionById(
            num_slices, _SLICE_COLUMN
        ).join(offsets_df, [_GROUP_COLUMN, _SLICE_COLUMN])
    else:
        totals = {
            f"total_{column}": F.sum(column).over(slice_window) for column in columns
        }
        with_offsets_df = partitioned_df.withColumns(
            {f"running_{column}": F.lit(0) for column in columns} | totals
        )

    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_totals = {
        f"running_{column}": F.col(f"running_{column}")
        + F.sum(column).over(running_window)
        for column in columns
    }
    return with_offsets_df.withColumns(running_totals).drop(
        _GROUP_COLUMN, _SLICE_COLUMN
    )


def with_count_below(
    df: DataFrame, value: Column, thresholds_df: DataFrame, output_column: str
) -> DataFrame:
    """Add the number of thresholds below each row's ``value``, using a combined sort. ``thresholds_df`` has one column."""
    values_df = df.select("*", value.alias("_value"), F.lit(0).alias("_limit"))
    combined_df = values_df.unionByName(
        thresholds_df.toDF("_value").withColumn("_limit", F.lit(1)),
        allowMissingColumns=True,
    )
    counts_df = with_running_totals(combined_df, [], ["_value", "_limit"], ["_limit"])
    return counts_df.filter("_limit = 0").select(
        *df.columns, F.col("running__limit").alias(output_column)
    )


def with_lags(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    lags: Mapping[str, tuple[str, int]],
    default: object = None,
    skew: SkewProfile | None = None,
    block_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add lag columns within each group. ``lags`` maps each output name to (column, offset).

    Unless the groups are known to have no skew, the sorted rows are first split into blocks, and each
    block's trailing rows are replicated to the next one. This costs an extra sort.
    """
    if skew == NO_SKEW:
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        return df.withColumns(
            {name: F.lag(*lag, default).over(window) for name, lag in lags.items()}
        )

    max_lag = max(offset for _, offset in lags.values())
    numbered_df, _ = with_row_numbers(df, [*group_by, *order_by], _POSITION_COLUMN)
    source_block = F.expr(f"{_POSITION_COLUMN} div {block_rows}")
    last_target_block = F.expr(f"({_POSITION_COLUMN} + {max_lag}) div {block_rows}")
    replicated_df = numbered_df.withColumn(
        _BLOCK_COLUMN, F.explode(F.sequence(source_block, last_target_block))
    )
    lagged_df = with_lags(
        replicated_df,
        [*group_by, _BLOCK_COLUMN],
        [_POSITION_COLUMN],
        lags,
        default,
        NO_SKEW,
    )
    return lagged_df.filter(F.col(_BLOCK_COLUMN) == source_block).drop(
        _BLOCK_COLUMN, _POSITION_COLUMN
    )


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Split ``df`` into sorted slices. Spark resamples range boundaries for each plan, so checkpoint before reuse."""
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )


def _compute_slice_offsets(
    partitioned_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Sum the preceding slices and the whole group for each (group, slice). The windows process one row per slice."""
    group_window = Window.partitionBy(_GROUP_COLUMN)
    preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_sums_df = partitioned_df.groupBy(_GROUP_COLUMN, _SLICE_COLUMN).agg(
        *(F.sum(column).alias(column) for column in columns)
    )
    return slice_sums_df.select(
        _GROUP_COLUMN,
        _SLICE_COLUMN,
        *(
            F.coalesce(F.sum(column).over(preceding_window), F.lit(0)).alias(
                f"running_{column}"
            )
            for column in columns
        ),
        *(
            F.sum(column).over(group_window).alias(f"total_{column}")
            for column in columns
        ),
    )
