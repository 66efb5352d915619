"""Incremental updates to the stored driver features for new and late-arriving results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.joins import MAX_BROADCAST_KEYS, SparseLookupTable
from lapledger.operators.skew import NO_SKEW, SkewProfile, measure_skew
from lapledger.plans.common import INITIAL_LOAD_CUTOFF, recorded_before
from lapledger.plans.drivers.steps import (
    FINISH_LAG_COLUMNS,
    FEATURE_COLUMNS,
    ID_COLUMNS,
    JOINED_COLUMNS,
    add_form_features,
    impute,
    build_ranked_results,
)
from lapledger.sources.folders import (
    checkpoint_dataframe,
    join_path,
    resolve_output_folder,
)
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.raw import RawTables

# Store the original duration alongside the imputed one so that race means can be recomputed.
_STORED_COLUMNS = (*FEATURE_COLUMNS, "timed_duration")
# Columns whose values can change when other results arrive.
_REPAIRABLE = ("race_duration", *FINISH_LAG_COLUMNS)
# Tables that can be filtered to the races in the incoming batch.
_BY_RACE = ("races", "driver_standings", "constructor_standings", "pit_stops")


def feature_store(spark: SparkSession, out_dir: str | None) -> KeyedTable:
    """Return the target table for driver feature merges, which look up rows by race and driver, never by primary key."""
    path = join_path(resolve_output_folder(spark, out_dir), "driver_features_current")
    return KeyedTable(spark, path, ["result_id"], bucketed=False)


def build_features(store: KeyedTable, raw: RawTables) -> int:
    """Overwrite ``store`` with features for all results in ``raw`` and return its version."""
    imputed_df = impute(_build_timed_results(raw), raw)
    return store.replace(
        add_form_features(imputed_df, raw.result_skew("driver_id")).select(
            *_STORED_COLUMNS
        )
    )


def merge_results(store: KeyedTable, batch: RawTables) -> DataFrame:
    """Merge the results in ``batch`` into ``store`` and return the upserted rows.

    A new result affects its race's mean duration and its driver's later lag features, so those races
    and driver histories are recomputed from the store. Only new or changed rows are written.
    Results already in the store are ignored, which makes the merge idempotent.
    """
    stored_df = store.read().withColumn("before", F.struct(*_REPAIRABLE))
    all_ids_df = stored_df.select(*ID_COLUMNS).union(batch.results.select(*ID_COLUMNS))
    race_skew, driver_skew = (
        measure_skew(all_ids_df, [key], "result_id") for key in ("race_id", "driver_id")
    )

    race_ids = _as_sparse_table(batch.results.select("race_id").distinct())
    batch = batch.replacing(
        **{name: race_ids.candidates(batch.read(name)) for name in _BY_RACE}
    )
    stored_race_results_df = race_ids.lookup(stored_df, "semi", race_skew)
    existing_ids = _as_sparse_table(
        stored_race_results_df.select("result_id").join(
            batch.results, "result_id", "semi"
        )
    )
    unseen_df = existing_ids.lookup(_build_timed_results(batch), "anti", NO_SKEW)
    new_df = checkpoint_dataframe(
        impute(unseen_df, batch).select(*JOINED_COLUMNS, "timed_duration")
    )

    driver_ids = _as_sparse_table(new_df.select("driver_id").distinct())
    race_means = _as_sparse_table(
        _recompute_mean_durations(new_df, stored_race_results_df)
    )
    history_df = new_df.unionByName(
        driver_ids.lookup(stored_df, "semi", driver_skew), allowMissingColumns=True
    )
    other_untimed_df = driver_ids.lookup(
        stored_race_results_df.filter(F.isnull("timed_duration")), "anti", driver_skew
    )
    history_df, other_untimed_df = (
        _update_imputed_durations(df, race_means, race_skew)
        for df in (history_df, other_untimed_df)
    )
    recomputed_df = add_form_features(history_df, driver_skew).unionByName(
        other_untimed_df
    )
    changed_df = recomputed_df.filter(
        ~F.struct(*_REPAIRABLE).eqNullSafe(F.col("before"))
    )
    return store.upsert(changed_df.select(*_STORED_COLUMNS))


def driver_features_late_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_end: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Load driver features up to ``first_load_end``, merge the remaining results, and report the changes.

    ``change_kind`` compares each row with the initial load, which runs only if the table is new.
    """
    raw = RawTables(spark, data_dir)
    store = feature_store(spark, out_dir)
    if store.version() < 0:
        build_features(
            store,
            raw.replacing(results=raw.results.filter(recorded_before(first_load_end))),
        )
    merge_results(
        store,
        raw.replacing(results=raw.results.filter(~recorded_before(first_load_end))),
    )

    is_unchanged = F.struct(*_REPAIRABLE) == F.col("before")
    change_kind = (
        F.when(F.isnull("before"), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    return store.read_beside(0, _REPAIRABLE, "before").select(
        "result_id",
        "driver_id",
        "race_date",
        "finish_position",
        *_REPAIRABLE,
        change_kind.alias("change_kind")
    )


def _as_sparse_table(table: DataFrame) -> SparseLookupTable:
    """Build a sparse lookup keyed on the first column, so only the few stored rows a batch affects are shuffled."""
    return SparseLookupTable(table, table.columns[0], MAX_BROADCAST_KEYS)


def _build_timed_results(raw: RawTables) -> DataFrame:
    return build_ranked_results(raw, with_pit_stops=True).withColumn(
        "timed_duration", F.col("race_duration")
    )


def _recompute_mean_durations(
    new: DataFrame, stored_race_results_df: DataFrame
) -> DataFrame:
    """Recompute mean durations for races with stored rows. Other races are entirely in ``new`` and need no update."""
    combined_df = new.unionByName(
        stored_race_results_df.withColumn("stored", F.lit(True)),
        allowMissingColumns=True,
    )
    aggregates = (
        F.avg("timed_duration").alias("mean_duration"),
        F.bool_or("stored").alias("stored"),
    )
    return (
        combined_df.groupBy("race_id").agg(*aggregates).filter("stored").drop("stored")
    )


def _update_imputed_durations(
    df: DataFrame, race_means: SparseLookupTable, skew: SkewProfile
) -> DataFrame:
    """Set the duration of untimed rows to their race's mean, if the race is in ``race_means``."""
    duration = F.coalesce("timed_duration", "mean_duration", "race_duration")
    return race_means.lookup(df, "left", skew).withColumn("race_duration", duration)
