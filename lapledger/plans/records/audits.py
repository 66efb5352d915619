"""Data quality audits of the raw tables: missing values, orphaned foreign keys and duplicate keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.operators.partitioning import co_partition
from lapledger.operators.profiling import count_missing_values
from lapledger.plans.common import RACE_CONSTRUCTOR_KEY, RACE_DRIVER_KEY, RACE_KEY
from lapledger.plans.lookups import lookup_by_race_keys
from lapledger.sources.raw import RawTables

AUDITED_TABLES = (
    "results",
    "races",
    "drivers",
    "constructors",
    "driver_standings",
    "constructor_standings",
    "pit_stops",
    "statuses",
)

# The columns that should uniquely identify a row in each fact table.
NATURAL_KEYS = {
    "results": RACE_DRIVER_KEY,
    "driver_standings": RACE_DRIVER_KEY,
    "constructor_standings": RACE_CONSTRUCTOR_KEY,
    "pit_stops": (*RACE_DRIVER_KEY, "stop_no"),
}

# Join audit metrics, each mapped to the SQL predicate for the results it counts.
_TALLIES = {
    "result_count": "true",
    "no_driver_standing": "driver_ranked IS NULL",
    "no_constructor_standing": "constructor_ranked IS NULL",
    "kept_count": "race_year IS NOT NULL AND driver_ranked AND constructor_ranked",
}
# Foreign key checks on the results, each mapped to the referenced dimension table and key column.
_ID_GAPS = {
    "no_driver": ("drivers", "driver_id"),
    "no_constructor": ("constructors", "constructor_id"),
    "no_status": ("statuses", "status_id"),
}


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, missing-value markers and empty strings in every column, with one pass per table."""
    raw = RawTables(spark, data_dir)
    profiles = (
        count_missing_values(raw.read(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in AUDITED_TABLES
    )
    return reduce(DataFrame.union, profiles)


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per year, the results with orphaned foreign keys and the results retained in the driver tables.

    Drivers, constructors and statuses are looked up once per year and id, not once per result.
    """
    raw = RawTables(spark, data_dir)
    ids = F.posexplode(F.array(*(key for _, key in _ID_GAPS.values()))).alias(
        "kind_no", "id"
    )
    count_exprs = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in _TALLIES.items()
    )
    id_counts = (
        _join_race_and_standings(raw)
        .select("*", ids)
        .groupBy("race_year", "kind_no", "id")
        .agg(*count_exprs)
    )
    joined = lookup(id_counts, _union_dimension_ids(raw), ["id", "kind_no"])

    # Each result appears once per foreign key, so sum over only the first key to avoid overcounting.
    sum_exprs = [f"sum(if(kind_no = 0, {name}, 0)) AS {name}" for name in _TALLIES]
    for key_index, metric in enumerate(_ID_GAPS):
        sum_exprs.append(
            f"sum(if(kind_no = {key_index} AND listed IS NULL, result_count, 0)) AS {metric}"
        )
    unmatched_cols = ("no_driver_standing", "no_constructor_standing", *_ID_GAPS)
    report = joined.groupBy("race_year").agg(*map(F.expr, sum_exprs))
    return report.select("race_year", "result_count", *unmatched_cols, "kept_count")


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate natural keys, which can cause join fan-out."""
    raw = RawTables(spark, data_dir)
    key_dfs = (
        raw.read(table).select(
            F.lit(table), race_col, entrant_col, *(stop_cols or [F.lit(0)])
        )
        for table, (race_col, entrant_col, *stop_cols) in NATURAL_KEYS.items()
    )
    all_keys = reduce(DataFrame.union, key_dfs).toDF(
        "table_name", "race_id", "entrant_id", "stop_no"
    )
    return (
        all_keys.groupBy(*all_keys.columns)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def _join_race_and_standings(raw: RawTables) -> DataFrame:
    """Return all results with ``race_year``, ``driver_ranked`` and ``constructor_ranked``, each null if unmatched."""
    lookups = {
        RACE_KEY: raw.races.select(*RACE_KEY, "race_year"),
        RACE_DRIVER_KEY: raw.driver_standings.selectExpr(
            *RACE_DRIVER_KEY, "true AS driver_ranked"
        ),
        RACE_CONSTRUCTOR_KEY: raw.constructor_standings.selectExpr(
            *RACE_CONSTRUCTOR_KEY, "true AS constructor_ranked"
        ),
    }
    results, *lookup_dfs = co_partition(raw.results, list(lookups.values()), "race_id")
    for join_keys, lookup_df in zip(lookups, lookup_dfs, strict=True):
        results = lookup_by_race_keys(results, raw, lookup_df.distinct(), join_keys)
    return results


def _union_dimension_ids(raw: RawTables) -> DataFrame:
    id_dfs = (
        raw.read(table).selectExpr(
            f"{key_index} AS kind_no", f"{key} AS id", "true AS listed"
        )
        for key_index, (table, key) in enumerate(_ID_GAPS.values())
    )
    return reduce(DataFrame.union, id_dfs)
