"""Reports on past champions, winning teams and constructor feature distributions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.operators.profiling import histograms
from lapledger.plans.common import RACE_CONSTRUCTOR_KEY, ENTRY_KEY
from lapledger.plans.constructors.steps import (
    get_season_champions,
    scale_by_season,
    build_season_panel,
)
from lapledger.plans.lookups import with_constructor_ref
from lapledger.sources.raw import RawTables

PLOTTED_FEATURES = (
    "avg_fastestspeed",
    "avg_fastestlap",
    "race_count",
    "engineproblem",
    "avgpoints_c",
    "unique_drivers",
    "season_position",
)


def season_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaders of each season's final standings. A season can have no champion or several."""
    raw = RawTables(spark, data_dir)
    return with_constructor_ref(get_season_champions(raw), raw).select(
        *ENTRY_KEY, "constructor_ref", "last_round", "points", "wins"
    )


def latest_champions(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """List the most recent champions of each series, newest first."""
    raw = RawTables(spark, data_dir)
    recency = F.row_number().over(
        Window.partitionBy("series_id").orderBy(F.desc("race_year"), "constructor_id")
    )
    # Spark applies the limit per task before the shuffle, so a large series is never shuffled in full to one task.
    latest_df = (
        get_season_champions(raw)
        .withColumn("recency", recency)
        .filter(F.col("recency") <= count)
    )
    return with_constructor_ref(latest_df, raw).select(
        "series_id", "recency", "race_year", "constructor_id", "constructor_ref"
    )


def constructor_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the championships won per ``constructor_ref``."""
    raw = RawTables(spark, data_dir)
    return _count_by_constructor_ref(get_season_champions(raw), raw, "title_count")


def constructor_single_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the races after which each ``constructor_ref`` had exactly one season-to-date win."""
    raw = RawTables(spark, data_dir)
    single_win_df = (
        raw.constructor_standings.filter("wins = 1")
        .select(*RACE_CONSTRUCTOR_KEY)
        .distinct()
    )
    return _count_by_constructor_ref(single_win_df, raw, "standing_count")


def constructor_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of seven constructor features before and after scaling by season."""
    feature_copies = {
        f"{scaling}_{name}": F.col(name)
        for scaling in ("raw", "scaled")
        for name in PLOTTED_FEATURES
    }
    raw = RawTables(spark, data_dir)
    panel_df = build_season_panel(raw).withColumns(feature_copies)
    bins_df = histograms(
        scale_by_season(panel_df, raw, [f"scaled_{name}" for name in PLOTTED_FEATURES]),
        list(feature_copies),
    )
    name_parts = F.split("column_name", "_", 2)
    return bins_df.select(
        name_parts[0].alias("scaling"),
        name_parts[1].alias("feature"),
        *bins_df.columns[1:],
    )


def _count_by_constructor_ref(df: DataFrame, raw: RawTables, name: str) -> DataFrame:
    """Count rows per ``constructor_ref``, dropping unknown IDs. Pre-aggregate by ID to join one row per constructor."""
    counts_df = with_constructor_ref(df.groupBy("constructor_id").count(), raw, "inner")
    return counts_df.groupBy("constructor_ref").agg(F.sum("count").alias(name))
