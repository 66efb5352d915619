"""Test that pipelines and merges are idempotent and produce the same tables after an interrupted run."""

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapledger.errors import InputError
from lapledger.plans.common import recorded_before
from lapledger.plans.constructors import refresh
from lapledger.plans.constructors.sql import CONSTRUCTOR_SEASON_FEATURES
from lapledger.plans.constructors.steps import build_season_features
from lapledger.plans.drivers import late_merge
from lapledger.plans.drivers.sql import (
    DRIVER_FEATURES_LATE_MERGE,
    DRIVER_FORM_FEATURES,
    DRIVER_TABLES_RUN,
)
from lapledger.plans.drivers.tables import (
    IMPUTED_TABLE,
    JOINED_TABLE,
    get_or_build_form_features,
    driver_tables_run,
)
from lapledger.plans.exchange import upsert
from lapledger.plans.exchange.ingest import read_input_lines
from lapledger.plans.exchange.sql import RESULTS_UPSERT
from lapledger.plans.second_place.published import second_place_roc_curve
from lapledger.plans.second_place.sql import SECOND_PLACE_ROC_CURVE
from lapledger.sources.raw import RawTables
from tests.comparing import assert_matches_sql
from tests.stopping import stopped_before_sealing


def test_models_reuse_features_persisted_by_pipeline(spark, odd_dir, tmp_path):
    driver_tables_run(spark, odd_dir, str(tmp_path))
    files = set(tmp_path.glob("*/*.parquet"))
    assert_matches_sql(
        get_or_build_form_features(RawTables(spark, odd_dir), str(tmp_path)),
        DRIVER_FORM_FEATURES,
        odd_dir,
    )
    assert set(tmp_path.glob("*/*.parquet")) == files


def test_pipeline_reports_all_missing_tables_and_columns_before_writing(
    spark, tmp_path
):
    pd.DataFrame({"race_id": [1]}).to_parquet(tmp_path / "races.parquet")
    with pytest.raises(
        InputError, match="table results is missing.*table races lacks column race_year"
    ):
        driver_tables_run(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_driver_merges_match_full_rebuild_after_interruption_and_replay(
    spark, odd_dir, tmp_path
):
    raw = RawTables(spark, odd_dir)
    store = late_merge.feature_store(spark, str(tmp_path))
    with stopped_before_sealing("-changes"):
        late_merge.driver_features_late_merge(
            spark, odd_dir, str(tmp_path), first_load_end=datetime(2000, 1, 1)
        )
    for batch_df in (
        raw.results.where(~recorded_before(datetime(2020, 1, 1))),
        raw.results,
    ):
        assert not late_merge.merge_results(
            store, raw.replacing(results=batch_df)
        ).isEmpty()
    assert late_merge.merge_results(store, raw).isEmpty()
    assert_matches_sql(
        store.read().drop("timed_duration"), DRIVER_FORM_FEATURES, odd_dir
    )


def test_merge_result_is_unchanged_when_batch_exceeds_broadcast_limit(
    cluster, odd_dir, monkeypatch
):
    monkeypatch.setattr(late_merge, "MAX_BROADCAST_KEYS", 0)
    assert_matches_sql(
        late_merge.driver_features_late_merge(cluster, odd_dir),
        DRIVER_FEATURES_LATE_MERGE,
        odd_dir,
    )


def test_constructor_merges_match_full_rebuild_after_interruption_and_replay(
    spark, odd_dir, tmp_path
):
    raw = RawTables(spark, odd_dir)
    store = refresh.get_feature_store(spark, str(tmp_path))
    with stopped_before_sealing("-changes"):
        refresh.constructor_features_refresh(spark, odd_dir, str(tmp_path))
    refresh.constructor_features_refresh(spark, odd_dir, str(tmp_path))
    assert refresh.merge_results(store, raw, raw.results).isEmpty()
    assert_matches_sql(store.read(), CONSTRUCTOR_SEASON_FEATURES, odd_dir)


def test_merging_one_result_refreshes_standings_for_entire_season(
    spark, odd_dir, tmp_path
):
    raw = RawTables(spark, odd_dir)
    store = refresh.get_feature_store(spark, str(tmp_path))
    later_races_df = raw.races.where(
        "series_id = 1 AND race_year = 2010 AND race_round > 1"
    )
    stale_standings_df = raw.constructor_standings.join(
        later_races_df, "race_id", "anti"
    )
    store.replace(
        build_season_features(raw.replacing(constructor_standings=stale_standings_df))
    )
    upserted_df = refresh.merge_results(
        store, raw, raw.results.join(later_races_df, "race_id", "semi").limit(1)
    )
    assert upserted_df.select("constructor_id").distinct().count() > 1
    assert_matches_sql(store.read(), CONSTRUCTOR_SEASON_FEATURES, odd_dir)


def test_upsert_handles_out_of_order_and_replayed_amendments(spark, odd_dir, tmp_path):
    raw = RawTables(spark, odd_dir)
    store = upsert.get_result_store(spark, str(tmp_path))
    lines_df = read_input_lines(raw, "result_lines", csv_dir=None)
    with stopped_before_sealing("-changes"):
        upsert.results_upsert(spark, odd_dir, str(tmp_path))
    for file_name in ("corrupt.csv", "amended.csv"):
        upsert.upsert_lines(store, lines_df.where(F.col("file_name") == file_name))
    assert_matches_sql(
        upsert.results_upsert(spark, odd_dir, str(tmp_path)), RESULTS_UPSERT, odd_dir
    )
    assert upsert.upsert_lines(store, lines_df).isEmpty()


def test_ordered_result_is_unchanged_after_losing_all_shuffle_files(
    cluster, crowded_dir
):
    roc_df = second_place_roc_curve(cluster, crowded_dir)
    roc_df.collect()
    spark_env = cluster.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(roc_df, SECOND_PLACE_ROC_CURVE, crowded_dir)
