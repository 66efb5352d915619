"""Transformations from raw results and standings to one feature row per constructor and season."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.numbers import to_indicator
from lapledger.functions.text import nullify_missing_marker
from lapledger.operators.groups import latest_in_group, pivot_mean
from lapledger.operators.joins import semi_join, lookup_large
from lapledger.operators.ordering import with_lags
from lapledger.operators.scaling import min_max_scale_by_group
from lapledger.operators.skew import NO_SKEW
from lapledger.plans.common import (
    RACE_CONSTRUCTOR_KEY,
    ENTRY_KEY,
    FIRST_YEAR,
    LAST_TEST_YEAR,
    SEASON_KEY,
    cast_result_columns,
)
from lapledger.plans.lookups import join_race_standings, with_constructor_ref, with_race
from lapledger.sources.raw import RawTables
from lapledger.sources.schemas import RAW_COLUMNS

ENGINE_FAILURE_STATUS = 5

# The circuits that have a wins column in the feature table. A fixed list keeps its schema stable.
FEATURE_CIRCUITS = (*range(1, 65), 68, 69, 70, 71, 73)
CIRCUIT_COLUMNS = {f"gp_{circuit}": circuit for circuit in FEATURE_CIRCUITS}

# Window partition keys for a constructor's history within one series.
HISTORY_KEYS = ("series_id", "constructor_id")
# Maps each lag feature to its source column and offset, counted in the constructor's entries.
LAGS = {
    "lag1_avg": ("avgpoints_c", 1),
    "lag2_avg": ("avgpoints_c", 2),
    "lag1_ptc": ("participation", 1),
    "lag2_ptc": ("participation", 2),
    "lag1_pst": ("season_position", 1),
    "lag2_pst": ("season_position", 2),
}

FEATURE_COLUMNS = (
    *ENTRY_KEY,
    "avg_fastestspeed",
    "avg_fastestlap",
    "race_count",
    "engineproblem",
    "constructor_ref",
    "avgpoints_c",
    "participation",
    *CIRCUIT_COLUMNS,
    "unique_drivers",
    "season_position",
    *LAGS,
    "champion",
)

# Features whose scale depends on the rules of the era.
ERA_DEPENDENT_FEATURES = (
    "avg_fastestspeed",
    "avg_fastestlap",
    "race_count",
    "engineproblem",
    "avgpoints_c",
    "unique_drivers",
    "season_position",
    "lag1_avg",
    "lag2_avg",
    "lag1_pst",
    "lag2_pst",
)

_FREE_TEXT_COLUMNS = (
    "car_number",
    "position_text",
    "time_text",
    "fastest_lap_time",
    "constructor_ref",
)


def build_result_info(raw: RawTables) -> DataFrame:
    """Return all typed results with season, round, circuit and ``constructor_ref``. Missing-value markers become null."""
    race_columns = (*SEASON_KEY, "race_round", "circuit_id")
    result_columns = [name for name in RAW_COLUMNS["results"] if name != "recorded_at"]
    enriched_df = with_constructor_ref(
        with_race(cast_result_columns(raw.results), raw, *race_columns, how="left"), raw
    )
    cleaned_df = enriched_df.withColumns(
        {name: nullify_missing_marker(F.col(name)) for name in _FREE_TEXT_COLUMNS}
    )
    return cleaned_df.select(*result_columns, *race_columns, "constructor_ref")


def build_championship_standings(raw: RawTables) -> DataFrame:
    """Deduplicate the constructor standings and add season, round and ``constructor_ref``."""
    standings_df = with_race(
        raw.constructor_standings.distinct(), raw, *SEASON_KEY, "race_round", how="left"
    )
    columns = (
        *RAW_COLUMNS["constructor_standings"],
        *SEASON_KEY,
        "race_round",
        "constructor_ref",
    )
    return with_constructor_ref(standings_df, raw).select(*columns)


def in_study_years() -> Column:
    """Return whether ``race_year`` is covered by the feature table."""
    return F.col("race_year").between(FIRST_YEAR, LAST_TEST_YEAR)


def build_entry_results(raw: RawTables) -> DataFrame:
    """Return typed results with their entry keys, dropping results without a matching race."""
    return with_race(cast_result_columns(raw.results), raw, *SEASON_KEY)


def aggregate_result_features(results_df: DataFrame) -> DataFrame:
    """Compute each entry's result-based features in a single aggregation."""
    return results_df.groupBy(*ENTRY_KEY).agg(
        F.avg("fastest_lap_speed").alias("avg_fastestspeed"),
        F.avg("fastest_lap").alias("avg_fastestlap"),
        F.count("finish_position").alias("race_count"),
        F.avg(to_indicator(F.col("status_id") == ENGINE_FAILURE_STATUS)).alias(
            "engineproblem"
        ),
        F.avg("points").alias("avgpoints_c"),
        F.lit(1).alias("participation"),
        F.count_distinct("driver_id").alias("unique_drivers"),
    )


def get_season_champions(raw: RawTables) -> DataFrame:
    """Return the leading entries, with points and wins, as of each season's last round that has standings.

    Non-leader rows are only needed to show that a race has standings, so they are collapsed into one
    row per race with a null constructor before the shuffle.
    """
    leader_id = F.when(F.col("standing_position") == 1, F.col("constructor_id")).alias(
        "constructor_id"
    )
    agg_exprs = (F.max("points").alias("points"), F.max("wins").alias("wins"))
    standings_df = with_race(
        raw.constructor_standings.groupBy("race_id", leader_id).agg(*agg_exprs),
        raw,
        *SEASON_KEY,
        "race_round",
    )
    final_leaders_df = latest_in_group(standings_df, SEASON_KEY, "race_round").filter(
        F.isnotnull("constructor_id")
    )
    return final_leaders_df.groupBy(*ENTRY_KEY).agg(
        F.max("race_round").alias("last_round"), *agg_exprs
    )


def get_final_standings(raw: RawTables) -> DataFrame:
    """Return constructor positions as of each season's last round that has standings."""
    races_df = raw.races.select("race_id", *SEASON_KEY, "race_round")
    final_races_df = latest_in_group(
        semi_join(races_df, raw.constructor_standings, ["race_id"]),
        SEASON_KEY,
        "race_round",
    )
    return join_race_standings(
        final_races_df,
        raw.constructor_standings.select(*RACE_CONSTRUCTOR_KEY, "standing_position"),
    )


def join_on_entry_keys(entries_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left join ``right_df`` on the entry key. Both sides have one row per entry, so there is no skew."""
    return lookup_large(entries_df, right_df, ENTRY_KEY, "left", NO_SKEW)


def with_season_outcome(entries_df: DataFrame, raw: RawTables) -> DataFrame:
    """Add each entry's final season position and champion indicator.

    If two races share the last round, the better position is used, and first place always takes precedence.
    """
    position = F.col("standing_position")
    best_position = F.when(F.bool_or(position == 1), 1).otherwise(F.min(position))
    outcomes_df = (
        get_final_standings(raw)
        .groupBy(*ENTRY_KEY)
        .agg(best_position.alias("season_position"))
    )
    return join_on_entry_keys(entries_df, outcomes_df).withColumn(
        "champion", to_indicator(F.col("season_position") == 1)
    )


def repartition_by_series(entries_df: DataFrame, raw: RawTables) -> DataFrame:
    """Repartition by ``series_id``, unless it is skewed, so that lags and season scaling share one shuffle."""
    return (
        entries_df.repartition("series_id")
        if raw.series_skew() == NO_SKEW
        else entries_df
    )


def with_lag_features(
    entries_df: DataFrame, lag_names: Iterable[str] = tuple(LAGS)
) -> DataFrame:
    """Add lag features from the constructor's previous two entries, skipping years it did not compete.

    A constructor has one entry per series and year, so each window partition is bounded by the number of years.
    """
    return with_lags(
        entries_df,
        HISTORY_KEYS,
        ["race_year"],
        {name: LAGS[name] for name in lag_names},
        skew=NO_SKEW,
    )


def with_circuit_wins(entries_df: DataFrame, raw: RawTables) -> DataFrame:
    """Add ``gp_<circuit>`` columns: the average of season-to-date wins after each race at that circuit."""
    races_df = raw.races.filter(in_study_years()).select(
        "race_id", *SEASON_KEY, "circuit_id"
    )
    standings_df = join_race_standings(
        races_df, raw.constructor_standings.select(*RACE_CONSTRUCTOR_KEY, "wins")
    )
    return join_on_entry_keys(
        entries_df,
        pivot_mean(standings_df, ENTRY_KEY, "circuit_id", "wins", CIRCUIT_COLUMNS),
    )


def build_season_panel(
    raw: RawTables, results_df: DataFrame | None = None
) -> DataFrame:
    """Build one row per entry with its label and features, excluding the circuit columns and ``constructor_ref``.

    Pass the stored output of ``build_result_info`` as ``results_df`` to avoid casting and joining the raw results again.
    """
    results_df = build_entry_results(raw) if results_df is None else results_df
    return with_lag_features(
        repartition_by_series(
            with_season_outcome(
                aggregate_result_features(results_df.filter(in_study_years())), raw
            ),
            raw,
        )
    )


def widen_panel(panel_df: DataFrame, raw: RawTables) -> DataFrame:
    """Add the circuit columns and ``constructor_ref`` to the panel. Any extra input columns come last."""
    wide_df = with_circuit_wins(with_constructor_ref(panel_df, raw), raw)
    return wide_df.select(
        *FEATURE_COLUMNS,
        *(name for name in panel_df.columns if name not in FEATURE_COLUMNS),
    )


def build_season_features(
    raw: RawTables, results_df: DataFrame | None = None
) -> DataFrame:
    """Build the full feature table. See ``build_season_panel`` for ``results_df``."""
    return widen_panel(build_season_panel(raw, results_df), raw)


def scale_by_season(
    panel_df: DataFrame,
    raw: RawTables,
    features: Sequence[str] = ERA_DEPENDENT_FEATURES,
) -> DataFrame:
    """Min-max scale features to [0, 1] within each season, so that eras with different rules are comparable."""
    return min_max_scale_by_group(panel_df, SEASON_KEY, features, raw.series_skew())
