"""Streaming job that maintains pit stop summaries from the timing feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.plans.common import RACE_DRIVER_KEY
from lapledger.plans.drivers.steps import (
    PIT_COLUMNS,
    mean_pit_time,
    aggregate_pit_stops,
)
from lapledger.sources.raw import RawTables
from lapledger.streaming.feeds import (
    FILES_PER_BATCH,
    FileFeed,
    deduplicate_across_batches,
)


def stream_pit_stop_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each driver's pit stop summary per race, deduplicating resent stops however late they arrive."""
    feed = FileFeed(
        RawTables(spark, data_dir),
        "pit_stops",
        out_dir,
        "pit_stop_summary",
        files_per_batch,
    )
    seen_stops = feed.table("seen_stops", [*RACE_DRIVER_KEY, "stop_no"])

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return aggregate_pit_stops(
            deduplicate_across_batches(seen_stops, batch_df.distinct(), batch_id)
        )

    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("tot_pit_ms", "timed_stops", "pit_count")
        )
        totals_df = partials_df.groupBy(*RACE_DRIVER_KEY).agg(
            *sum_exprs, F.min("first_pit_lap").alias("first_pit_lap")
        )
        return totals_df.withColumn("avg_pit_ms", mean_pit_time())

    input_df = feed.rows.select(*seen_stops.keys, "lap", "millis")
    summary_df = feed.maintain(
        feed.table("table", RACE_DRIVER_KEY),
        input_df,
        aggregate_batch,
        merge_aggregates,
    )
    return summary_df.select(*RACE_DRIVER_KEY, *PIT_COLUMNS)
