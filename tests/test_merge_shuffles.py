"""Tests that a merge shuffles only potentially affected target rows and matches the output of plain joins."""

import pytest

from lapledger.operators.joins import SparseLookupTable, lookup
from lapledger.operators.skew import NO_SKEW
from lapledger.plans.drivers.late_merge import feature_store
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.sessions import get_physical_plan, with_settings


@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_sparse_lookup_is_exact_despite_filter_false_positives(
    cluster, monkeypatch, how
):
    monkeypatch.setattr("lapledger.operators.joins.FILTER_WORDS", 2)
    df = cluster.range(900).selectExpr("nullif(id % 400, 7) AS key", "id")
    lookup_df = cluster.range(0, 500, 10).selectExpr("id AS key", "-id AS value")
    actual_df = SparseLookupTable(lookup_df, "key", most=0).lookup(df, how, NO_SKEW)
    assert_same_rows(
        actual_df.collect(), lookup(df, lookup_df, ["key"], how, NO_SKEW).collect()
    )


def test_prefilters_without_shuffle_when_keys_exceed_broadcast_limit(cluster):
    candidates_df = SparseLookupTable(
        cluster.range(0, 50_000, 50), "id", most=10
    ).candidates(cluster.range(50_000))
    ids = {row.id for row in candidates_df.collect()}
    assert ids >= set(range(0, 50_000, 50)) and len(ids) < 1_050
    assert "hashpartitioning" not in get_physical_plan(candidates_df)


def test_feature_store_is_written_without_bucketing_shuffle(spark, tmp_path):
    session = with_settings(spark, {"spark.sql.shuffle.partitions": 64})
    feature_store(session, str(tmp_path)).replace(session.range(100).toDF("result_id"))
    assert list(tmp_path.glob("*/*-full/*.parquet"))


def test_applies_upserts_and_attaches_earlier_version_in_one_join(cluster, tmp_path):
    table = KeyedTable(cluster, str(tmp_path), ["id"])
    schema = "id int, value string"
    table.replace(
        create_small_dataframe(cluster, [(1, "a"), (2, "b"), (3, None)], schema)
    )
    assert sorted(table.read_beside(0, ["value"], "old").collect())[0] == (
        1,
        "a",
        ("a",),
    )
    table.upsert(create_small_dataframe(cluster, [(2, None), (4, "d")], schema))
    joined_df = table.read_beside(0, ["value"], "old")
    assert sorted(joined_df.collect()) == [
        (1, "a", ("a",)),
        (2, None, ("b",)),
        (3, None, (None,)),
        (4, "d", None),
    ]
    assert get_physical_plan(joined_df).count("Exchange") == 2
    table.replace(create_small_dataframe(cluster, [(2, "x"), (5, "y")], schema))
    assert sorted(table.read_beside(0, ["value"], "old").collect()) == [
        (2, "x", ("b",)),
        (5, "y", None),
    ]
