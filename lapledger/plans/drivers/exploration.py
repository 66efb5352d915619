"""SQL views and descriptive statistics for the driver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.groups import with_group_aggregates
from lapledger.operators.partitioning import get_partition_local_keys
from lapledger.operators.profiling import (
    correlation_matrix,
    histograms,
    get_measure_columns,
    summary_statistics,
)
from lapledger.plans.common import RACE_KEY, UNCLASSIFIED_POSITION
from lapledger.plans.drivers.steps import (
    JOINED_COLUMNS,
    READABLE_COLUMNS,
    add_names,
    impute,
    build_ranked_results,
)
from lapledger.plans.drivers.tables import get_or_build_form_features
from lapledger.plans.lookups import measure_race_skew
from lapledger.sources.raw import RawTables

RESULTS_VIEW = "prepared_driver_results"
FEATURES_VIEW = "driver_features"
READABLE_VIEW = "driver_readable"


def register_results_view(raw: RawTables, name: str = RESULTS_VIEW) -> None:
    """Register a temp view of the ranked results with each race's maximum lap count and mean duration."""
    race_aggregates = {
        "max_race_laps": F.max("laps"),
        "avg_race_duration": F.avg("race_duration"),
    }
    ranked_df = build_ranked_results(raw)
    enriched_df = with_group_aggregates(
        ranked_df,
        get_partition_local_keys(ranked_df, RACE_KEY),
        race_aggregates,
        measure_race_skew(ranked_df, raw),
    )
    selected_df = enriched_df.select(
        *(column for column in JOINED_COLUMNS if column in enriched_df.columns),
        *race_aggregates,
    )
    imputed_df = selected_df.withColumn(
        "race_duration", F.coalesce("race_duration", "avg_race_duration")
    )
    imputed_df.fillna(
        {"finish_position": UNCLASSIFIED_POSITION}
    ).createOrReplaceTempView(name)


def zero_point_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-point results with their race's maximum lap count and mean duration for comparison."""
    register_results_view(RawTables(spark, data_dir))
    return spark.sql(f"""
        SELECT result_id, race_id, driver_id, constructor_id, race_year, grid, finish_position,
               position_order, laps, race_duration, max_race_laps, avg_race_duration
        FROM {RESULTS_VIEW}
        WHERE points = 0
        ORDER BY race_id DESC, position_order, result_id
    """)


def driver_sql_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the feature and readable tables as temp views, and return each result's names and form features.

    Both views read the stored feature table, so downstream queries do not repeat the standings joins.
    """
    raw = RawTables(spark, data_dir)
    features_df = get_or_build_form_features(raw, out_dir)
    features_df.createOrReplaceTempView(FEATURES_VIEW)
    add_names(features_df, raw).createOrReplaceTempView(READABLE_VIEW)
    return spark.sql(f"""
        SELECT result_id, r.race_id, race_name, r.race_year, race_round, driver_name, constructor_name,
               r.position_order, driver_id, f.finish_position, f.points, second_place,
               finish_rm1, finish_rm2, finish_rm3, second_rm1, second_rm2, second_rm3
        FROM {READABLE_VIEW} r JOIN {FEATURES_VIEW} f USING (result_id)
    """)


def result_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each measure in the readable driver table."""
    readable_df = _load_readable_measures(spark, data_dir)
    return summary_statistics(readable_df, get_measure_columns(readable_df))


def result_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each measure in the readable driver table."""
    readable_df = _load_readable_measures(spark, data_dir)
    return histograms(readable_df, get_measure_columns(readable_df))


def result_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the readable driver table's measures to identify redundant features."""
    readable_df = _load_readable_measures(spark, data_dir)
    return correlation_matrix(readable_df, get_measure_columns(readable_df))


def _load_readable_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the readable table without the name lookups, which add no measures and would cost three joins."""
    raw = RawTables(spark, data_dir)
    imputed_df = impute(build_ranked_results(raw), raw)
    return imputed_df.select(
        *(name for name in READABLE_COLUMNS if name in imputed_df.columns)
    )
