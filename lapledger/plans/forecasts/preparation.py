"""Prepare results for modeling: train/test splits, cross-validation folds and label indexing."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.splits import (
    with_contiguous_folds,
    with_label_index,
    with_random_split,
)
from lapledger.plans.common import (
    CAREER_ORDER,
    in_test_years,
    in_training_years,
    with_time_split,
)
from lapledger.plans.lookups import with_race
from lapledger.sources.raw import RawTables


def position_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each result's position label as a class index, ordered by descending frequency."""
    results = RawTables(spark, data_dir).results
    return with_label_index(results, "position_text").select(
        "result_id", "position_text", "label_count", "label_index"
    )


def random_train_test_split(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Assign results to a random 80/20 train/test split that is reproducible regardless of storage layout."""
    results = RawTables(spark, data_dir).results.select("result_id", "constructor_id")
    return with_random_split(results, ["result_id"], seed)


def time_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the results by year and divide the training set into five equal chronological folds."""
    raw = RawTables(spark, data_dir)
    results = with_race(raw.results, raw, "race_year", "race_date").select(
        "race_year", *CAREER_ORDER
    )
    training = with_contiguous_folds(results.filter(in_training_years()), CAREER_ORDER)
    combined = training.unionByName(
        results.filter(in_test_years()), allowMissingColumns=True
    )
    return with_time_split(combined).select(
        "result_id", "race_year", "split_name", "fold_no"
    )
