"""Jobs that write the four driver tables, individually or as a resumable pipeline."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.plans.drivers.steps import (
    JOINED_COLUMNS,
    add_form_features,
    add_names,
    build_form_features,
    impute,
    build_imputed_results,
    join_results,
    build_readable_results,
    build_results_by_race,
    fill_missing_values,
)
from lapledger.session import run_concurrently
from lapledger.sources.folders import resolve_output_folder, create_scratch_folder
from lapledger.sources.raw import RawTables
from lapledger.sources.stages import StageStore
from lapledger.sources.tables import replace_table

JOINED_TABLE = "driver_results_joined"
IMPUTED_TABLE = "driver_results_imputed"
READABLE_TABLE = "driver_results_readable"
FEATURE_TABLE = "driver_form_features"

RANKED_INPUTS = ("results", "races", "driver_standings", "constructor_standings")
FEATURE_INPUTS = (*RANKED_INPUTS, "pit_stops")
READABLE_INPUTS = (*FEATURE_INPUTS, "drivers", "constructors")


def driver_results_joined(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each result joined to its race, both standings and a pit stop summary.

    Results missing their race or either standing are dropped; ``join_loss_audit`` counts them.
    """
    return replace_table(
        join_results(RawTables(spark, data_dir)), out_dir, JOINED_TABLE
    )


def driver_results_imputed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the joined results for modelling, with nulls imputed from constants and race means."""
    return replace_table(
        build_imputed_results(RawTables(spark, data_dir)), out_dir, IMPUTED_TABLE
    )


def driver_results_readable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the imputed results with race, driver and constructor names for exploratory analysis."""
    return replace_table(
        build_readable_results(RawTables(spark, data_dir)), out_dir, READABLE_TABLE
    )


def driver_form_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature table with the second-place label and the driver's previous three finishes."""
    return replace_table(
        build_form_features(RawTables(spark, data_dir)), out_dir, FEATURE_TABLE
    )


def get_or_build_form_features(raw: RawTables, out_dir: str | None) -> DataFrame:
    """Return the feature table in ``out_dir``, building it unless it was already built from the same input."""
    return StageStore(raw, FEATURE_INPUTS, out_dir).table(
        FEATURE_TABLE, lambda: build_form_features(raw)
    )


def driver_tables_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all four driver tables, skipping completed stages, and return their control totals by year.

    All per-race work shares the first stage's shuffle and is saved to a scratch table for later stages.
    If that stage is already complete, the run resumes from the stored tables, so the large joins run once.
    """
    raw = RawTables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    readable_store, stage_store = StageStore(raw, READABLE_INPUTS, out_dir), StageStore(
        raw, FEATURE_INPUTS, out_dir
    )
    filled_df = None

    def build_joined_stage() -> DataFrame:
        nonlocal filled_df
        results_by_race_df = replace_table(
            build_results_by_race(raw), create_scratch_folder(spark), "results_by_race"
        )
        filled_df = fill_missing_values(results_by_race_df)
        return results_by_race_df.select(*JOINED_COLUMNS)

    def build_imputed_stage() -> DataFrame:
        return (
            impute(joined_df, raw)
            if filled_df is None
            else filled_df.select(*JOINED_COLUMNS)
        )

    joined_df = stage_store.table(JOINED_TABLE, build_joined_stage)
    imputed_df = stage_store.table(IMPUTED_TABLE, build_imputed_stage)
    readable_df, features_df = run_concurrently(
        spark,
        lambda: readable_store.table(
            READABLE_TABLE,
            lambda: add_names(imputed_df if filled_df is None else filled_df, raw),
        ),
        lambda: stage_store.table(
            FEATURE_TABLE,
            lambda: add_form_features(imputed_df, raw.result_skew("driver_id")),
        ),
    )

    stage_outputs = {
        "joined": joined_df,
        "imputed": imputed_df,
        "readable": readable_df,
        "features": features_df,
    }
    control_dfs = (
        df.select(
            F.lit(stage).alias("stage"),
            "race_year",
            "points",
            "finish_position",
            "race_duration",
        )
        for stage, df in stage_outputs.items()
    )
    return (
        reduce(DataFrame.union, control_dfs)
        .groupBy("stage", "race_year")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("points").alias("points_total"),
            F.count_if(F.isnull("finish_position")).alias("null_positions"),
            F.count_if(F.isnull("race_duration")).alias("null_durations"),
        )
    )
