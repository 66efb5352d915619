"""Use small datasets to check the query plan properties that matter for large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from lapledger.operators.groups import latest_in_group, with_group_aggregates
from lapledger.operators.joins import broadcast_if_small, lookup
from lapledger.operators.ordering import with_lags, with_row_numbers
from lapledger.operators.partitioning import (
    co_partition,
    is_co_partitioned,
    get_partition_local_keys,
)
from lapledger.operators.skew import NO_SKEW, measure_skew
from lapledger.plans.drivers.steps import build_form_features
from lapledger.plans.forecasts.baselines import points_regression_metrics
from lapledger.plans.lookups import join_race_standings, with_race
from lapledger.sources.raw import RawTables
from tests.comparing import assert_same_rows
from tests.sessions import with_cluster_settings, get_physical_plan

ROW_COUNT = 240_000


def create_skewed_df(session):
    """Return a DataFrame in which a third of the rows have key 0."""
    df = session.range(0, ROW_COUNT, numPartitions=16)
    return df.selectExpr(
        "id", "if(id % 3 = 0, 0, id % 3001) AS key", "xxhash64(id) AS payload"
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame, with the AQE skew join thresholds scaled down to fit the test data."""
    skew_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    return create_skewed_df(with_cluster_settings(spark, skew_conf))


def largest_partition_share(df):
    """Return the row count of the largest output partition as a fraction of ``ROW_COUNT``."""
    return (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
        .max()
        / ROW_COUNT
    )


def scanned_columns(df, table):
    scans = re.findall(
        rf"(?s)Location: [^\n]*/{table}\.parquet\].*?ReadSchema: (\S+)",
        get_physical_plan(df, "formatted"),
    )
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


def test_measure_skew_flags_only_keys_with_large_groups(skewed):
    skew = measure_skew(skewed, ["key"])
    assert len(skew.pieces) == 1 and sum(skew.pieces.values()) < skew.buckets
    assert measure_skew(skewed, ["key", "id"]) == NO_SKEW
    assert measure_skew(skewed.where("id < 300"), ["key"]) == NO_SKEW
    assert measure_skew(skewed.where("id < 0"), ["key"]) == NO_SKEW


def test_salting_distributes_hot_key_without_aqe(spark):
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    df = create_skewed_df(with_cluster_settings(spark, no_aqe_conf))
    skew = measure_skew(df, ["key"], row_id="id")
    assert (
        largest_partition_share(
            lookup(df, df.groupBy("key").count(), ["key"], skew=skew)
        )
        < 0.07
    )
    assert (
        largest_partition_share(
            with_group_aggregates(df, ["key"], {"highest": F.max("id")}, skew)
        )
        < 0.07
    )


def test_lookup_against_aggregate_splits_hot_key(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_partition_share(lookup(skewed, counts_df, ["key"])) < 0.1
    assert (
        largest_partition_share(lookup(skewed, counts_df, ["key"], skew=NO_SKEW)) > 0.33
    )


def test_group_aggregates_split_skewed_group(skewed):
    assert (
        largest_partition_share(
            with_group_aggregates(skewed, ["key"], {"highest": F.max("id")})
        )
        < 0.1
    )


def test_lags_split_skewed_group(skewed):
    assert (
        largest_partition_share(
            with_lags(skewed, ["key"], ["id"], {"before": ("payload", 1)})
        )
        < 0.12
    )


def test_row_numbering_is_distributed_across_partitions(skewed):
    assert (
        largest_partition_share(with_row_numbers(skewed, ["key", "id"], "place")[0])
        < 0.1
    )


def test_latest_in_group_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(latest_in_group(skewed, ["key"], "id")).split(
        "Exchange"
    )[1]
    assert re.search(r"WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_keys_are_broadcast_only_within_row_limit(skewed):
    keys_df = skewed.sparkSession.range(100)
    assert "Broadcast" in get_physical_plan(
        lookup(skewed, broadcast_if_small(keys_df, most=100), ["id"], "semi")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup(skewed, broadcast_if_small(keys_df, most=99), ["id"], "semi")
    )


def test_races_are_broadcast_when_small_and_salted_only_when_skewed(
    spark, cluster, small_dir, crowded_dir
):
    def get_join_plan(session, data_dir):
        raw = RawTables(session, data_dir)
        return get_physical_plan(with_race(raw.results, raw, "race_year"))

    assert "BroadcastHashJoin" in get_join_plan(spark, crowded_dir)
    assert "SortMergeJoin" in get_join_plan(
        cluster, small_dir
    ) and "explode" not in get_join_plan(cluster, small_dir)
    assert "explode" in get_join_plan(cluster, crowded_dir)


def test_standings_are_deduplicated_before_shuffle(cluster):
    standings_df = cluster.range(ROW_COUNT).selectExpr("if(id < 100, id, 0) AS race_id")
    assert (
        join_race_standings(cluster.range(50).toDF("race_id"), standings_df).count()
        == 50
    )
    assert (
        join_race_standings(
            cluster.range(50).toDF("race_id"), standings_df.limit(200)
        ).count()
        == 50
    )


@pytest.mark.parametrize(
    "hashed_rows, join, partitions",
    [(500, "ShuffledHashJoin", "6"), (10, "SortMergeJoin", "3")],
)
def test_co_partitioned_tables_join_and_aggregate_without_extra_shuffles(
    cluster, monkeypatch, hashed_rows, join, partitions
):
    monkeypatch.setattr("lapledger.operators.partitioning.MIN_PARTITION_ROWS", 1000)
    monkeypatch.setattr("lapledger.operators.partitioning.MAX_HASHED_ROWS", hashed_rows)

    def join_and_aggregate(left_df, right_df):
        join_keys = get_partition_local_keys(left_df, ["race", "team"])
        joined_df = left_df.join(
            right_df.groupBy(*join_keys).count(), join_keys, "left"
        )
        totals_df = with_group_aggregates(
            joined_df,
            get_partition_local_keys(left_df, ["race"]),
            {"total": F.sum("count")},
            NO_SKEW,
        )
        return totals_df.select("id", "count", "total")

    tables = [
        cluster.range(size).selectExpr("id", "id % 101 AS race", "id % 7 AS team")
        for size in (2000, 600)
    ]
    co_partitioned_df = join_and_aggregate(*co_partition(tables[0], tables[1:], "race"))
    assert_same_rows(co_partitioned_df.collect(), join_and_aggregate(*tables).collect())
    assert (
        re.findall(r"Exchange .*, (\d+)\),", get_physical_plan(co_partitioned_df))
        == [partitions] * 2
    )
    assert join in get_physical_plan(co_partitioned_df)


def test_tables_with_hot_key_are_not_co_partitioned(skewed):
    assert not any(
        map(is_co_partitioned, co_partition(skewed.where("key > 0"), [skewed], "key"))
    )


def test_driver_features_shuffle_each_table_once_by_race_and_then_once_by_driver(
    cluster, small_dir
):
    plan = get_physical_plan(build_form_features(RawTables(cluster, small_dir)))
    assert plan.count("FileScan") == 5
    assert plan.count("Exchange") == 6
    assert "SinglePartition" not in plan and "Python" not in plan


def test_holdout_year_filter_is_pushed_down_to_races_scan(cluster, small_dir):
    plan = get_physical_plan(points_regression_metrics(cluster, small_dir), "formatted")
    assert "GreaterThanOrEqual(race_year,2011), LessThanOrEqual(race_year,2017)" in plan
