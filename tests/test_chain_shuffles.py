"""Tests that the driver table pipeline minimises shuffles of wide rows and matches the standalone jobs' output."""

import re

import pytest

from lapledger.plans.drivers import sql, tables
from lapledger.sources import stages
from tests.comparing import assert_matches_sql
from tests.sessions import get_physical_plan


@pytest.mark.parametrize("records", ["odd_dir", "crowded_dir"])
def test_only_the_first_stage_shuffles_by_race(
    cluster, request, tmp_path, monkeypatch, records
):
    data_dir = request.getfixturevalue(records)
    plans = {}
    replace_table = stages.replace_table

    def capture_plan(df, out_dir, name):
        plans[name] = get_physical_plan(df)
        return replace_table(df, out_dir, name)

    monkeypatch.setattr(stages, "replace_table", capture_plan)
    tables.driver_tables_run(cluster, data_dir, str(tmp_path))
    assert "Exchange" not in plans[tables.IMPUTED_TABLE]
    assert "hashpartitioning(race_id" not in plans[tables.READABLE_TABLE]
    assert re.search(
        r"SortMergeJoin \[driver_id#\w+, constructor_id", plans[tables.READABLE_TABLE]
    )
    for name in (
        tables.JOINED_TABLE,
        tables.IMPUTED_TABLE,
        tables.READABLE_TABLE,
        tables.FEATURE_TABLE,
    ):
        assert_matches_sql(
            cluster.read.parquet(str(tmp_path / name)),
            getattr(sql, name.upper()),
            data_dir,
        )
