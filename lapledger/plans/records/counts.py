"""Exact and approximate counts of races, entrants and retirements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.operators.quantiles import QUARTILES
from lapledger.plans.common import LAST_TRAINING_YEAR, cast_result_columns
from lapledger.plans.lookups import with_race
from lapledger.sources.raw import RawTables

# The first year with a constructors' championship.
FIRST_CHAMPIONSHIP_YEAR = 1958

# 2**14 HyperLogLog buckets give a standard error below one percent.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def races_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count races by name, without normalizing the names."""
    return (
        RawTables(spark, data_dir)
        .races.groupBy("race_name")
        .agg(F.count("*").alias("race_count"))
    )


def retirement_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retirements by reason. Finishers, including lapped drivers, are excluded."""
    raw = RawTables(spark, data_dir)
    reasons = raw.statuses.filter(
        ~F.col("status_text").contains("Lap") & (F.col("status_text") != "Finished")
    )
    counts = lookup(
        raw.results.groupBy("status_id").count(), reasons, ["status_id"], "inner"
    )
    return counts.groupBy("status_text").agg(F.sum("count").alias("result_count"))


def era_participation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of results, drivers, constructors and races for 1958 to 2010 and for all years.

    Each id is aggregated with both its in-era and total counts, so one shuffle serves both output rows.
    """
    raw = RawTables(spark, data_dir)
    entities = ("driver", "constructor", "race")
    in_era = F.col("race_year").between(FIRST_CHAMPIONSHIP_YEAR, LAST_TRAINING_YEAR)
    ids = F.posexplode(F.array(*(f"{name}_id" for name in entities))).alias(
        "kind_no", "id"
    )
    id_counts = (
        with_race(raw.results, raw, "race_year", how="left")
        .select("race_year", ids)
        .groupBy("kind_no", "id")
        .agg(F.count_if(in_era).alias("in_era"), F.count("*").alias("ever"))
    )

    def agg_era(era: str, count: Column) -> Column:
        result_count = F.coalesce(F.sum(F.when(F.col("kind_no") == 0, count)), F.lit(0))
        distinct_counts = (
            F.count_if((F.col("kind_no") == i) & (count > 0)).alias(f"{name}_count")
            for i, name in enumerate(entities)
        )
        return F.struct(
            F.lit(era).alias("era"),
            result_count.alias("result_count"),
            *distinct_counts,
        )

    eras = (
        agg_era(f"{FIRST_CHAMPIONSHIP_YEAR}_{LAST_TRAINING_YEAR}", F.col("in_era")),
        agg_era("all", F.col("ever")),
    )
    return id_counts.agg(F.array(*eras).alias("eras")).select(F.inline("eras"))


def approx_participation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct drivers and constructors per year, merging the yearly HyperLogLog sketches for the total."""
    raw = RawTables(spark, data_dir)
    entities = ("driver", "constructor")
    sketches = (
        F.hll_sketch_agg(f"{name}_id", SKETCH_BITS).alias(name) for name in entities
    )
    yearly = (
        with_race(raw.results, raw, "race_year")
        .groupBy("race_year")
        .agg(F.count("*").alias("results"), *sketches)
    )
    overall = yearly.agg(
        F.sum("results").alias("results"),
        *(F.hll_union_agg(name).alias(name) for name in entities),
    )
    return yearly.unionByName(overall, allowMissingColumns=True).select(
        F.coalesce(F.col("race_year").cast("string"), F.lit("all")).alias(
            "period_name"
        ),
        F.coalesce("results", F.lit(0)).alias("result_count"),
        *(F.hll_sketch_estimate(name).alias(f"{name}_estimate") for name in entities),
    )


def approx_speed_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fastest-lap speed quartiles per constructor using mergeable quantile sketches."""
    results = cast_result_columns(RawTables(spark, data_dir).results)
    stats = results.groupBy("constructor_id").agg(
        F.count("fastest_lap_speed").alias("value_count"),
        F.min("fastest_lap_speed").alias("min_speed"),
        F.percentile_approx(
            "fastest_lap_speed", list(QUARTILES.values()), QUANTILE_ACCURACY
        ).alias("quartiles"),
        F.max("fastest_lap_speed").alias("max_speed"),
    )
    quartiles = (F.col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES))
    return stats.filter("value_count > 0").select(
        "constructor_id", "value_count", "min_speed", *quartiles, "max_speed"
    )
