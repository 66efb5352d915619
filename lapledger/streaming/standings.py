"""Streaming job that maintains the latest constructor standings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.plans.common import RACE_CONSTRUCTOR_KEY, ENTRY_KEY, SEASON_KEY
from lapledger.plans.lookups import join_race_standings
from lapledger.sources.raw import RawTables
from lapledger.streaming.feeds import FILES_PER_BATCH, FileFeed

_STANDING = ("points", "standing_position", "wins")


def stream_latest_standings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each constructor's latest standing per season, ignoring late-arriving rows for earlier rounds."""
    raw = RawTables(spark, data_dir)
    feed = FileFeed(
        raw, "constructor_standings", out_dir, "latest_standings", files_per_batch
    )

    def enrich_batch(batch_df: DataFrame, _: int) -> DataFrame:
        return join_race_standings(
            raw.races.select("race_id", *SEASON_KEY, "race_round"), batch_df
        )

    def get_latest_standings(standings_df: DataFrame) -> DataFrame:
        latest_standing = F.max(F.struct("race_round", "race_id", *_STANDING))
        return (
            standings_df.groupBy(*ENTRY_KEY)
            .agg(latest_standing.alias("latest"))
            .select(*ENTRY_KEY, "latest.*")
        )

    input_df = feed.rows.select(*RACE_CONSTRUCTOR_KEY, *_STANDING)
    summary_df = feed.maintain(
        feed.table("table", ENTRY_KEY),
        input_df,
        enrich_batch,
        get_latest_standings,
        RACE_CONSTRUCTOR_KEY,
    )
    return summary_df.select(*ENTRY_KEY, "race_id", "race_round", *_STANDING)
