"""Size- and skew-aware lookup joins to races, drivers, constructors and standings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import fits_broadcast, lookup, lookup_large
from lapledger.operators.partitioning import is_co_partitioned, get_partition_local_keys
from lapledger.operators.skew import NO_SKEW, SkewProfile, measure_skew
from lapledger.plans.common import RACE_KEY
from lapledger.sources.raw import RawTables


def with_race(
    df: DataFrame, raw: RawTables, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the given race columns. Rows with no matching race are dropped unless ``how`` is ``left``."""
    return lookup_by_id(df, raw, raw.races.select("race_id", *columns), how)


def with_constructor_ref(df: DataFrame, raw: RawTables, how: str = "left") -> DataFrame:
    """Add ``constructor_ref``, the constructor's short identifier."""
    return lookup_by_id(
        df, raw, raw.constructors.select("constructor_id", "constructor_ref"), how
    )


def with_entrant_names(df: DataFrame, raw: RawTables) -> DataFrame:
    """Add driver and constructor names and nationalities, with nulls for unmatched ids."""
    teams = raw.constructors.select(
        "constructor_id",
        "constructor_name",
        F.col("nationality").alias("constructor_nat"),
    )
    return lookup_by_id(lookup_by_id(df, raw, driver_names(raw)), raw, teams)


def driver_names(raw: RawTables) -> DataFrame:
    """Return each driver's name and nationality. Reports match on forename and surname with no separator."""
    return raw.drivers.select(
        "driver_id",
        F.concat("forename", "surname").alias("driver_name"),
        F.col("nationality").alias("driver_nat"),
    )


def join_race_standings(races: DataFrame, standings: DataFrame) -> DataFrame:
    """Inner join ``standings`` to ``races`` and deduplicate the rows.

    Duplicates have no id to salt on, so they are dropped before the join if they would overload a task.
    """
    if fits_broadcast(races) or measure_skew(standings, RACE_KEY) == NO_SKEW:
        return lookup(standings, races, RACE_KEY, "inner", NO_SKEW).distinct()
    return lookup(standings.distinct(), races, RACE_KEY, "inner")


def lookup_by_id(
    df: DataFrame, raw: RawTables, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to races, drivers or constructors, using the first column of ``lookup_df`` as the join key.

    The lookup table is broadcast if it is small enough. Otherwise, hot keys are salted for batch
    DataFrames derived from the results, and other inputs rely on Spark's adaptive skew join handling.
    """
    join_key = lookup_df.columns[0]
    if fits_broadcast(lookup_df):
        return lookup(df, lookup_df, [join_key], how, NO_SKEW)
    is_batch_results = "result_id" in df.columns and not df.isStreaming
    return lookup(
        df,
        lookup_df,
        [join_key],
        how,
        raw.result_skew(join_key) if is_batch_results else None,
    )


def lookup_by_race_keys(
    df: DataFrame,
    raw: RawTables,
    lookup_df: DataFrame,
    join_keys: tuple[str, ...],
    how: str = "left",
) -> DataFrame:
    """Join results to a large table on keys starting with ``race_id``, avoiding a shuffle if co-partitioned."""
    if is_co_partitioned(df):
        return lookup(
            df, lookup_df, get_partition_local_keys(df, join_keys), how, NO_SKEW
        )
    return lookup_large(df, lookup_df, join_keys, how, raw.result_skew(*join_keys))


def measure_race_skew(df: DataFrame, raw: RawTables) -> SkewProfile:
    """Return the race key's skew profile for ``df``, which must be derived from the results."""
    return NO_SKEW if is_co_partitioned(df) else raw.result_skew(*RACE_KEY)
