"""Transformations from raw results to the joined, imputed, readable and feature tables.

Every step up to the race means operates within a race, so each table is shuffled only once, by race.
If a race is a hot key, each step instead runs its own shuffle with the hot keys salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.numbers import to_indicator
from lapledger.operators.groups import fill_with_group_mean
from lapledger.operators.joins import fits_broadcast, lookup_large
from lapledger.operators.ordering import with_lags
from lapledger.operators.partitioning import co_partition, get_partition_local_keys
from lapledger.operators.skew import SkewProfile
from lapledger.plans.common import (
    CAREER_ORDER,
    RACE_CONSTRUCTOR_KEY,
    RACE_DRIVER_KEY,
    RACE_KEY,
    UNCLASSIFIED_POSITION,
    cast_result_columns,
)
from lapledger.plans.lookups import (
    lookup_by_race_keys,
    measure_race_skew,
    with_entrant_names,
    with_race,
)
from lapledger.sources.raw import RawTables

ID_COLUMNS = ("result_id", "race_id", "driver_id", "constructor_id")
RESULT_COLUMNS = (
    "grid",
    "finish_position",
    "position_order",
    "points",
    "laps",
    "race_duration",
    "fastest_lap",
    "fastest_lap_rank",
    "fastest_lap_speed",
)
DRIVER_STANDING_COLUMNS = (
    "driver_st_position",
    "driver_season_points",
    "driver_season_wins",
)
CONSTRUCTOR_STANDING_COLUMNS = (
    "const_st_position",
    "const_season_points",
    "const_season_wins",
)
PIT_COLUMNS = ("tot_pit_ms", "avg_pit_ms", "pit_count", "first_pit_lap")
FINISH_LAG_COLUMNS = ("finish_rm1", "finish_rm2", "finish_rm3")
SECOND_PLACE_LAG_COLUMNS = ("second_rm1", "second_rm2", "second_rm3")

JOINED_COLUMNS = (
    *ID_COLUMNS,
    *RESULT_COLUMNS,
    *DRIVER_STANDING_COLUMNS,
    "race_year",
    "race_date",
    *CONSTRUCTOR_STANDING_COLUMNS,
    *PIT_COLUMNS,
)
FEATURE_COLUMNS = (
    *JOINED_COLUMNS,
    "second_place",
    "second_place_cat",
    *FINISH_LAG_COLUMNS,
    *SECOND_PLACE_LAG_COLUMNS,
)
READABLE_COLUMNS = (
    "result_id",
    "race_id",
    "race_name",
    "race_year",
    "race_date",
    "race_round",
    "driver_name",
    "driver_nat",
    "constructor_name",
    *RESULT_COLUMNS,
    *DRIVER_STANDING_COLUMNS,
    *CONSTRUCTOR_STANDING_COLUMNS,
)

# Constants that replace nulls before modelling.
NULL_FILL_VALUES = {
    "finish_position": UNCLASSIFIED_POSITION,
    "fastest_lap": 0,
    "fastest_lap_rank": UNCLASSIFIED_POSITION,
    "fastest_lap_speed": 0,
    **dict.fromkeys(PIT_COLUMNS, 0),
}

_RACE_COLUMNS = ("race_id", "race_name", "race_year", "race_round", "race_date")
_ENTRANT_KEYS = ("driver_id", "constructor_id")


def build_ranked_results(raw: RawTables, with_pit_stops: bool = False) -> DataFrame:
    """Inner-join the typed results to races and both standings tables, optionally adding pit stop aggregates."""
    results_df = cast_result_columns(raw.results).withColumnRenamed(
        "millis", "race_duration"
    )
    lookup_dfs = [
        raw.races.select(*_RACE_COLUMNS),
        raw.constructor_standings,
        raw.driver_standings,
    ]
    if with_pit_stops:
        lookup_dfs.append(
            raw.pit_stops.select(*RACE_DRIVER_KEY, "stop_no", "lap", "millis")
        )
    df, races_df, constructor_standings_df, driver_standings_df, *pit_stop_dfs = (
        co_partition(results_df, lookup_dfs, "race_id")
    )

    constructor_lookup_df = deduplicate_standings(
        constructor_standings_df, RACE_CONSTRUCTOR_KEY, CONSTRUCTOR_STANDING_COLUMNS
    )
    driver_lookup_df = deduplicate_standings(
        driver_standings_df, RACE_DRIVER_KEY, DRIVER_STANDING_COLUMNS
    )
    for lookup_df, join_keys in (
        (races_df, RACE_KEY),
        (constructor_lookup_df, RACE_CONSTRUCTOR_KEY),
        (driver_lookup_df, RACE_DRIVER_KEY),
    ):
        df = lookup_by_race_keys(df, raw, lookup_df, join_keys, "inner")
    if not with_pit_stops:
        return df
    pit_summary_df = aggregate_pit_stops(pit_stop_dfs[0].distinct()).withColumn(
        "avg_pit_ms", mean_pit_time()
    )
    return lookup_by_race_keys(df, raw, pit_summary_df, RACE_DRIVER_KEY)


def filter_up_to_last_race(raw: RawTables, race_filter: Column) -> RawTables:
    """Drop races held after the last one matching ``race_filter``. Form features only look back, so they are unchanged.

    The cutoff uses the race date, matching career order, and is pushed down to the scan below all joins and windows.
    """
    (last_date,) = (
        raw.races.filter(race_filter).agg(F.max("race_date").cast("string")).first()
    )
    return raw.replacing(
        races=raw.races.filter(F.col("race_date") <= F.lit(last_date).cast("date"))
    )


def join_results(raw: RawTables) -> DataFrame:
    """Build the joined table of ranked results and pit stop summaries, leaving missing values as nulls."""
    return build_ranked_results(raw, with_pit_stops=True).select(*JOINED_COLUMNS)


def build_results_by_race(raw: RawTables) -> DataFrame:
    """Build the joined table plus the other columns needing a shuffle by race: name, round and ``filled_duration``."""
    ranked_df = build_ranked_results(raw, with_pit_stops=True).withColumn(
        "filled_duration", F.col("race_duration")
    )
    filled_df = fill_with_group_mean(
        ranked_df,
        get_partition_local_keys(ranked_df, RACE_KEY),
        "filled_duration",
        measure_race_skew(ranked_df, raw),
    )
    return filled_df.select(
        *JOINED_COLUMNS, "race_name", "race_round", "filled_duration"
    )


def fill_missing_values(results_by_race_df: DataFrame) -> DataFrame:
    """Fill nulls in the output of ``build_results_by_race``. Equivalent to ``impute``, but needs no shuffle."""
    return results_by_race_df.fillna(NULL_FILL_VALUES).withColumn(
        "race_duration", F.col("filled_duration")
    )


def deduplicate_standings(
    standings_df: DataFrame, keys: tuple[str, ...], aliases: tuple[str, ...]
) -> DataFrame:
    """Return one row per key, with position, points and wins renamed to ``aliases``.

    Rows with the same key are exact duplicates, so ``max`` simply picks their value. Unlike
    ``distinct``, aggregating lets Spark prune the columns that a job does not use.
    """
    column_aliases = zip(("standing_position", "points", "wins"), aliases, strict=True)
    return standings_df.groupBy(*get_partition_local_keys(standings_df, keys)).agg(
        *(F.max(column).alias(name) for column, name in column_aliases)
    )


def aggregate_pit_stops(distinct_stops_df: DataFrame) -> DataFrame:
    """Aggregate pit stops per driver and race. Aggregates of disjoint sets of stops can be merged."""
    return distinct_stops_df.groupBy(
        *get_partition_local_keys(distinct_stops_df, RACE_DRIVER_KEY)
    ).agg(
        F.sum("millis").alias("tot_pit_ms"),
        F.count("millis").alias("timed_stops"),
        F.count("*").alias("pit_count"),
        F.min("lap").alias("first_pit_lap"),
    )


def mean_pit_time() -> Column:
    """Return the mean pit time in whole milliseconds from the output of ``aggregate_pit_stops``.

    Uses exact integer arithmetic and rounds half away from zero.
    """
    return F.expr(
        "tot_pit_ms div timed_stops + 2 * (tot_pit_ms % timed_stops) div timed_stops"
    )


def impute(joined_df: DataFrame, raw: RawTables) -> DataFrame:
    """Fill nulls from ``NULL_FILL_VALUES`` and impute missing durations with the race mean."""
    fill_values = {
        name: value
        for name, value in NULL_FILL_VALUES.items()
        if name in joined_df.columns
    }
    filled_df = joined_df.fillna(fill_values)
    return fill_with_group_mean(
        filled_df,
        get_partition_local_keys(filled_df, RACE_KEY),
        "race_duration",
        measure_race_skew(filled_df, raw),
    )


def build_imputed_results(raw: RawTables) -> DataFrame:
    """Build the imputed table directly from the raw tables."""
    return impute(build_ranked_results(raw, with_pit_stops=True), raw).select(
        *JOINED_COLUMNS
    )


def add_names(imputed_df: DataFrame, raw: RawTables) -> DataFrame:
    """Build the readable table from stored rows, replacing driver and constructor IDs with names.

    If neither lookup table can be broadcast, names are first joined to the distinct
    driver-constructor pairs, so the wide rows are shuffled only once for both lookups.
    """
    df = (
        imputed_df
        if "race_name" in imputed_df.columns
        else with_race(imputed_df, raw, "race_name", "race_round", how="left")
    )
    if fits_broadcast(raw.drivers) or fits_broadcast(raw.constructors):
        return with_entrant_names(df, raw).select(*READABLE_COLUMNS)
    entrants_df = with_entrant_names(imputed_df.select(*_ENTRANT_KEYS).distinct(), raw)
    return lookup_large(
        df, entrants_df, _ENTRANT_KEYS, "left", raw.result_skew(*_ENTRANT_KEYS)
    ).select(*READABLE_COLUMNS)


def build_readable_results(raw: RawTables) -> DataFrame:
    """Build the readable table directly from the raw tables, skipping pit stops and joining races only once."""
    return with_entrant_names(impute(build_ranked_results(raw), raw), raw).select(
        *READABLE_COLUMNS
    )


def add_form_features(df: DataFrame, driver_skew: SkewProfile) -> DataFrame:
    """Add the second-place label and lag features for each driver's previous three finishes."""
    is_second = F.col("finish_position") == 2
    label_columns = {
        "second_place": to_indicator(is_second),
        "second_place_cat": F.when(is_second, "yes").otherwise("No"),
    }
    lags = {
        name: ("finish_position", offset)
        for offset, name in enumerate(FINISH_LAG_COLUMNS, start=1)
    }
    lagged_df = with_lags(
        df.withColumns(label_columns),
        ["driver_id"],
        CAREER_ORDER,
        lags,
        UNCLASSIFIED_POSITION,
        driver_skew,
    )
    return with_second_place_lags(lagged_df)


def with_second_place_lags(df: DataFrame) -> DataFrame:
    """Add a second-place indicator for each lagged finish position."""
    column_pairs = zip(SECOND_PLACE_LAG_COLUMNS, FINISH_LAG_COLUMNS, strict=True)
    return df.withColumns(
        {
            indicator_col: to_indicator(F.col(finish_col) == 2)
            for indicator_col, finish_col in column_pairs
        }
    )


def build_form_features(raw: RawTables) -> DataFrame:
    """Build the feature table directly from the raw tables."""
    return add_form_features(build_imputed_results(raw), raw.result_skew("driver_id"))
