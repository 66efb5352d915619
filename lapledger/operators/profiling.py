"""Multi-column data profiling. Each profile takes a single pass over its input."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lapledger.functions.numbers import bin_index
from lapledger.functions.text import has_missing_marker
from lapledger.operators.batches import aggregate_batches
from lapledger.operators.groups import with_group_aggregates
from lapledger.sources.tables import create_small_dataframe


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric non-id columns, using only the schema."""
    numeric_columns = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_columns if not name.endswith("_id")]


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count nulls, missing-value markers and empty strings per column."""
    counts = []
    for field in df.schema:
        string_column = (
            F.col(field.name) if isinstance(field.dataType, StringType) else None
        )
        zero = F.lit(0).cast("bigint")
        counts.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(field.name)).alias("null_count"),
                (
                    zero
                    if string_column is None
                    else F.count_if(has_missing_marker(string_column))
                ).alias("marker_count"),
                (
                    zero if string_column is None else F.count_if(string_column == "")
                ).alias("empty_count"),
            )
        )
    profile_df = df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
    return profile_df.withColumn(
        "missing_share",
        F.expr("try_divide(null_count + marker_count + empty_count, row_count)"),
    )


def summary_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column's non-null values."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("stddev_value"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in columns
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram per column, including empty bins. Constant columns get a range of 1.

    Values are counted first, so that ranges and bins both reuse a single shuffle of the counts.
    """
    values = F.posexplode(
        F.array(*(F.col(name).cast("double") for name in columns))
    ).alias("column_no", "value")
    counts_df = df.select(values).dropna().groupBy("column_no", "value").count()
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    range_aggregates = {
        "low": F.min("value") - padding,
        "high": F.max("value") + padding,
        "size": F.sum("count"),
    }
    with_ranges_df = with_group_aggregates(counts_df, ["column_no"], range_aggregates)

    low, high = F.col("low"), F.col("high")
    bin_counts = F.array(
        *(
            F.sum(F.when(F.col("bin") == i, F.col("count")).otherwise(0))
            for i in range(num_bins)
        )
    )
    binned_df = with_ranges_df.withColumn(
        "bin", bin_index(F.col("value"), low, high, num_bins)
    )
    histogram_df = binned_df.groupBy("column_no", *range_aggregates).agg(
        bin_counts.alias("per_bin")
    )
    return histogram_df.select(
        "*", F.posexplode("per_bin").alias("bin_no", "value_count")
    ).select(
        F.lit(list(columns))[F.col("column_no")].alias("column_name"),
        "bin_no",
        (low + F.col("bin_no") * (high - low) / num_bins).alias("bin_low"),
        (low + (F.col("bin_no") + 1) * (high - low) / num_bins).alias("bin_high"),
        "value_count",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over the rows where both are non-null.

    Tasks compute one matrix product per batch. Entry ``[a, b]`` of each summary layer describes column
    ``a`` where ``b`` is also non-null: count, mean, centred sums of squares and products, min and max.
    """

    def merge_summaries(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        count = left[0] + right[0]
        delta = right[1] - left[1]
        right_weight = right[0] / np.maximum(count, 1)
        sum_squares = left[2] + right[2] + delta * delta * left[0] * right_weight
        cross_products = left[3] + right[3] + delta * delta.T * left[0] * right_weight
        low = np.fmin(left[4], right[4])
        high = np.fmax(left[5], right[5])
        return np.stack(
            [
                count,
                left[1] + delta * right_weight,
                sum_squares,
                cross_products,
                low,
                high,
            ]
        )

    def compute_block_summary(block: np.ndarray) -> np.ndarray:
        """Compute the summary of rows that share the same null pattern."""
        mean = block.mean(axis=0)
        cross_products = (block - mean).T @ (block - mean)
        column_stats = [
            stat[:, None]
            for stat in (
                mean,
                cross_products.diagonal(),
                block.min(axis=0),
                block.max(axis=0),
            )
        ]
        layers = np.stack(
            np.broadcast_arrays(
                float(len(block)), *column_stats[:2], cross_products, *column_stats[2:]
            )
        )
        layers[:4, np.isnan(cross_products)] = 0.0
        layers[4:, np.isnan(cross_products)] = np.nan
        return layers

    def compute_batch_summary(matrix: np.ndarray) -> np.ndarray:
        null_masks = np.packbits(np.isnan(matrix), axis=1)
        _, pattern_ids = np.unique(
            null_masks.view(f"S{null_masks.shape[1]}").ravel(), return_inverse=True
        )
        return reduce(
            merge_summaries,
            (
                compute_block_summary(matrix[pattern_ids == i])
                for i in range(pattern_ids.max() + 1)
            ),
        )

    summary = aggregate_batches(
        df.select(*columns), compute_batch_summary, merge_summaries
    )
    count, _, sum_squares, cross_products, low, high = (
        np.zeros((6, len(columns), len(columns))) if summary is None else summary
    )
    is_defined = (low < high) & (low < high).T
    correlation = np.clip(
        cross_products
        / np.sqrt(np.where(is_defined, sum_squares * sum_squares.T, 1.0)),
        -1.0,
        1.0,
    )
    pairs = [
        (
            column_a,
            column_b,
            int(count[a, b]),
            float(correlation[a, b]) if is_defined[a, b] else None,
        )
        for a, column_a in enumerate(columns)
        for b, column_b in enumerate(columns)
    ]
    schema = "column_a string, column_b string, pair_count bigint, correlation double"
    return create_small_dataframe(df.sparkSession, pairs, schema)
