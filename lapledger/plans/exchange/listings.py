"""Previews and CSV exports of results, enriched with names and sorted in display order."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.joins import lookup_for_small_input
from lapledger.operators.ordering import get_top_n_rows, with_row_numbers
from lapledger.plans.common import display_order
from lapledger.plans.lookups import driver_names, with_entrant_names, with_race
from lapledger.sources.csv_files import read_csv, write_csv
from lapledger.sources.folders import (
    checkpoint_dataframe,
    join_path,
    resolve_output_folder,
)
from lapledger.sources.raw import RawTables

PREVIEW_ROWS = 1000

_RESULT_AND_NAMES = ("result_id", "race_id", "race_name", "race_date", "driver_name")


def latest_results_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` results in display order, looking up names only for those rows."""
    raw = RawTables(spark, data_dir)
    results_df = raw.results.select(
        "result_id", "race_id", "driver_id", "position_order", "points"
    )
    preview_df = checkpoint_dataframe(
        get_top_n_rows(results_df, display_order(), PREVIEW_ROWS, "row_no")
    )
    preview_df = lookup_for_small_input(
        preview_df, raw.races.select("race_id", "race_name", "race_date"), ["race_id"]
    )
    preview_df = lookup_for_small_input(preview_df, driver_names(raw), ["driver_id"])
    return preview_df.select("row_no", *_RESULT_AND_NAMES, "position_order", "points")


def results_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all results with names to sorted CSV files with a sequential row index, and read them back."""
    raw = RawTables(spark, data_dir)
    export_dir = join_path(resolve_output_folder(spark, out_dir), "results_export")
    columns = (*_RESULT_AND_NAMES, "constructor_name", "position_order", "points")
    enriched_df = with_entrant_names(
        with_race(raw.results, raw, "race_name", "race_date", how="left"), raw
    )
    numbered_df, _ = with_row_numbers(
        enriched_df.select(*columns), display_order(), "row_index"
    )
    export_df = numbered_df.select("row_index", *columns)
    write_csv(export_df, export_dir)
    return read_csv(spark, export_dir, export_df.schema)
