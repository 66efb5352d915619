"""Streaming jobs that maintain tables derived from race results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions.numbers import to_indicator
from lapledger.operators.joins import lookup
from lapledger.plans.common import (
    CAREER_ORDER,
    ENTRY_KEY,
    SEASON_KEY,
    UNCLASSIFIED_POSITION,
    cast_result_columns,
)
from lapledger.plans.constructors.steps import ENGINE_FAILURE_STATUS
from lapledger.plans.drivers.steps import (
    FINISH_LAG_COLUMNS,
    ID_COLUMNS,
    with_second_place_lags,
)
from lapledger.plans.lookups import with_constructor_ref, with_race
from lapledger.sources.folders import checkpoint_dataframe, join_path
from lapledger.sources.raw import RawTables
from lapledger.streaming.feeds import (
    FILES_PER_BATCH,
    FileFeed,
    deduplicate_across_batches,
)

_SEASON_INPUTS = (
    "finish_position",
    "points",
    "fastest_lap",
    "fastest_lap_speed",
    "status_id",
)
# Store each constructor-season mean as a sum and a count, which are additive across batches.
_SEASON_MEANS = {
    "avgpoints_c": ("points_sum", "result_count"),
    "avg_fastestlap": ("lap_sum", "lap_count"),
    "avg_fastestspeed": ("speed_sum", "speed_count"),
    "engineproblem": ("engine_failures", "result_count"),
}


def stream_result_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean incoming results, enrich them with race, constructor and status, and append each exactly once."""
    raw = RawTables(spark, data_dir)
    feed = FileFeed(raw, "results", out_dir, "enriched_results", files_per_batch)
    result_columns = (
        *ID_COLUMNS,
        "points",
        "finish_position",
        "millis",
        "fastest_lap_speed",
    )
    race_columns = (*SEASON_KEY, "race_round", "circuit_id")
    enriched_df = with_constructor_ref(
        with_race(cast_result_columns(feed.rows), raw, *race_columns, how="left"), raw
    )
    enriched_df = lookup(enriched_df, raw.statuses, ["status_id"])
    enriched_df = enriched_df.select(
        *result_columns, *race_columns, "constructor_ref", "status_text"
    )

    # The file sink records each committed batch's files in its metadata log, and readers see only those files.
    table_path = join_path(feed.folder, "table")
    feed.drain(enriched_df.writeStream.format("parquet").option("path", table_path))
    return spark.read.schema(enriched_df.schema).parquet(table_path)


def stream_constructor_season_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each constructor's season features. A roster table deduplicates drivers across batches."""
    raw = RawTables(spark, data_dir)
    feed = FileFeed(
        raw, "results", out_dir, "constructor_season_totals", files_per_batch
    )
    roster = feed.table("roster", [*ENTRY_KEY, "driver_id"])
    agg_exprs = {
        "result_count": F.count("*"),
        "race_count": F.count("finish_position"),
        "points_sum": F.sum("points"),
        "lap_sum": F.sum("fastest_lap"),
        "lap_count": F.count("fastest_lap"),
        "speed_sum": F.sum("fastest_lap_speed"),
        "speed_count": F.count("fastest_lap_speed"),
        "engine_failures": F.sum(
            to_indicator(F.col("status_id") == ENGINE_FAILURE_STATUS)
        ),
    }

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        results_df = with_race(batch_df, raw.replacing(results=batch_df), *SEASON_KEY)
        driver_totals_df = checkpoint_dataframe(
            results_df.groupBy(*roster.keys).agg(
                *(expr.alias(name) for name, expr in agg_exprs.items())
            )
        )
        new_drivers_df = deduplicate_across_batches(
            roster, driver_totals_df.select(*roster.keys), batch_id
        ).withColumn("unique_drivers", F.lit(1))
        return driver_totals_df.unionByName(new_drivers_df, allowMissingColumns=True)

    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        totals_df = partials_df.groupBy(*ENTRY_KEY).agg(
            *(F.sum(name).alias(name) for name in (*agg_exprs, "unique_drivers"))
        )
        return totals_df.withColumns(
            {name: F.try_divide(*operands) for name, operands in _SEASON_MEANS.items()}
        )

    input_df = cast_result_columns(feed.rows).select(*ID_COLUMNS, *_SEASON_INPUTS)
    summary_df = feed.maintain(
        feed.table("table", ENTRY_KEY),
        input_df,
        aggregate_batch,
        merge_aggregates,
        ["result_id"],
    )
    return summary_df.select(
        *ENTRY_KEY, "result_count", "race_count", *_SEASON_MEANS, "unique_drivers"
    )


def stream_driver_recent_form(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each driver's three latest finishes as next-race features. Late results are ordered by race date."""
    raw = RawTables(spark, data_dir)
    num_lags = len(FINISH_LAG_COLUMNS)
    feed = FileFeed(raw, "results", out_dir, "driver_recent_form", files_per_batch)

    def aggregate_batch(batch_df: DataFrame, _: int) -> DataFrame:
        results_df = with_race(batch_df, raw.replacing(results=batch_df), "race_date")
        # Spark applies the rank limit per task before the shuffle, which avoids shuffling a driver's full history.
        recency_rank = F.row_number().over(
            Window.partitionBy("driver_id").orderBy(*map(F.desc, CAREER_ORDER))
        )
        latest_df = results_df.withColumn("age", recency_rank).filter(
            F.col("age") <= num_lags
        )
        finishes_df = latest_df.select(
            "driver_id",
            F.array(F.struct(*CAREER_ORDER, "finish_position")).alias("recent"),
        )
        counts_df = results_df.groupBy("driver_id").agg(
            F.count("*").alias("result_count")
        )
        return finishes_df.unionByName(counts_df, allowMissingColumns=True)

    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        recent_finishes = F.slice(
            F.sort_array(F.flatten(F.collect_list("recent")), asc=False), 1, num_lags
        )
        form_df = partials_df.groupBy("driver_id").agg(
            F.sum("result_count").alias("result_count"), recent_finishes.alias("recent")
        )
        finish_lags = {
            name: F.coalesce(
                F.get("recent", offset)["finish_position"], F.lit(UNCLASSIFIED_POSITION)
            )
            for offset, name in enumerate(FINISH_LAG_COLUMNS)
        }
        return with_second_place_lags(
            form_df.withColumns(
                {"last_race_date": F.col("recent")[0]["race_date"], **finish_lags}
            )
        )

    input_df = cast_result_columns(feed.rows).select(
        "result_id", "race_id", "driver_id", "finish_position"
    )
    return feed.maintain(
        feed.table("table", ["driver_id"]),
        input_df,
        aggregate_batch,
        merge_aggregates,
        ["result_id"],
    ).drop("recent")
