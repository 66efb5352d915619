"""Incremental refresh of the constructor feature table from new and late-arriving results."""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.numbers import differs
from lapledger.operators.joins import semi_join, materialize_distinct_keys, lookup
from lapledger.plans.common import (
    ENTRY_KEY,
    INITIAL_LOAD_CUTOFF,
    SEASON_KEY,
    recorded_before,
)
from lapledger.plans.constructors.steps import (
    CIRCUIT_COLUMNS,
    FEATURE_COLUMNS,
    in_study_years,
    build_season_features,
    join_on_entry_keys,
    with_lag_features,
)
from lapledger.plans.lookups import with_race
from lapledger.sources.folders import join_path, resolve_output_folder
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.raw import RawTables
from lapledger.sources.tables import replace_table

# Floating-point averages can differ slightly between runs; all other values are exact.
_INEXACT = ("avg_fastestspeed", "avgpoints_c", "lag1_avg", "lag2_avg")
_EXACT = (
    "circuits",
    *(
        name
        for name in FEATURE_COLUMNS
        if name not in (*ENTRY_KEY, *_INEXACT, *CIRCUIT_COLUMNS)
    ),
)
_REPORTED = ("race_count", "unique_drivers", "avgpoints_c", "lag1_avg", "lag2_avg")


def get_feature_store(spark: SparkSession, out_dir: str | None) -> KeyedTable:
    """Return the constructor feature table used as the upsert target."""
    return KeyedTable(
        spark,
        join_path(
            resolve_output_folder(spark, out_dir), "constructor_features_current"
        ),
        ENTRY_KEY,
    )


def merge_results(store: KeyedTable, raw: RawTables, batch_df: DataFrame) -> DataFrame:
    """Update ``store`` from ``batch_df``, the newly recorded rows of ``raw.results``.

    Affected seasons are recomputed from all their results and standings. This makes the merge
    idempotent and also updates the position of a team that missed a race. Lag features of later
    entries are then recomputed. Only changed rows are upserted and returned.
    """
    affected_seasons_df = materialize_distinct_keys(
        with_race(batch_df, raw, *SEASON_KEY).filter(in_study_years()), SEASON_KEY
    )
    # Writing the table gives Spark size statistics, so it can broadcast it when the batch is small.
    affected_races_df = replace_table(
        lookup(raw.races, affected_seasons_df, SEASON_KEY, "semi"),
        None,
        "touched_races",
    )
    recomputed_df = _pack_circuit_columns(
        build_season_features(raw.replacing(races=affected_races_df))
    )

    existing_df = _pack_circuit_columns(
        semi_join(store.read(), affected_seasons_df, ["series_id"])
    )
    refreshed_df = with_lag_features(
        recomputed_df.unionByName(
            lookup(existing_df, affected_seasons_df, SEASON_KEY, "anti")
        )
    )
    exact_values = F.struct(*_EXACT)
    before_df = existing_df.select(
        *ENTRY_KEY, F.struct(exact_values.alias("exact"), *_INEXACT).alias("before")
    )
    is_changed = ~exact_values.eqNullSafe(F.col("before.exact")) | _any_column_changed(
        _INEXACT
    )
    changed_df = join_on_entry_keys(refreshed_df, before_df).filter(is_changed)
    return store.upsert(changed_df.select("*", "circuits.*").select(*FEATURE_COLUMNS))


def constructor_features_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_end: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Load the constructor features up to ``first_load_end``, merge all later results, and report the changes.

    ``change_kind`` compares each row with the initial load, which runs only if the table is new.
    """
    raw = RawTables(spark, data_dir)
    store = get_feature_store(spark, out_dir)
    if store.version() < 0:
        store.replace(
            build_season_features(
                raw.replacing(
                    results=raw.results.filter(recorded_before(first_load_end))
                )
            )
        )
    merge_results(store, raw, raw.results.filter(~recorded_before(first_load_end)))

    initial_load_df = store.read(version=0).select(
        *ENTRY_KEY, F.struct(*_REPORTED).alias("before")
    )
    change_kind = (
        F.when(F.isnull("before"), "inserted")
        .when(_any_column_changed(_REPORTED), "updated")
        .otherwise("kept")
    )
    return join_on_entry_keys(store.read(), initial_load_df).select(
        *ENTRY_KEY, *_REPORTED, change_kind.alias("change_kind")
    )


def _pack_circuit_columns(features: DataFrame) -> DataFrame:
    """Pack the circuit columns into one struct, which makes sorts and joins much faster."""
    return features.withColumn("circuits", F.struct(*CIRCUIT_COLUMNS)).drop(
        *CIRCUIT_COLUMNS
    )


def _any_column_changed(columns: Sequence[str]) -> Column:
    """Return whether any of ``columns`` differs from its field in ``before`` by more than rounding error."""
    return reduce(
        operator.or_, (differs(F.col(name), F.col("before")[name]) for name in columns)
    )
