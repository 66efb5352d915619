"""Test the generic operators against plain Python and NumPy, on single and multiple partitions."""

import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapledger.operators.groups import fill_with_group_mean, latest_in_group, pivot_mean
from lapledger.operators.joins import lookup
from lapledger.operators.ordering import (
    with_lags,
    with_row_numbers,
    with_running_totals,
)
from lapledger.operators.profiling import (
    correlation_matrix,
    histograms,
    get_measure_columns,
    summary_statistics,
)
from lapledger.operators.quantiles import box_statistics, exact_quantiles
from lapledger.operators.scaling import Scaler, min_max_scale_by_group
from lapledger.operators.skew import NO_SKEW, SkewProfile
from lapledger.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows

SCHEMA = "team string, no int, value int"


@pytest.fixture(params=["spark", "cluster"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(
    params=[None, NO_SKEW, SkewProfile({0: 3, 1: 5}, buckets=3, row_id="no")],
    ids=["unknown", "even", "salted"],
)
def skew(request):
    return request.param


@pytest.fixture(scope="module")
def uneven_rows():
    """Return shuffled rows with one large group, a null group and several small groups; ``no`` is the sort key."""
    rng = random.Random(3)
    teams = (
        ["big"] * 120
        + [None] * 25
        + [rng.choice("abcdefgh") for _ in range(40)]
        + ["single"]
    )
    sort_keys = rng.sample(range(len(teams)), len(teams))
    return [
        (team, no, rng.randrange(-5, 30))
        for team, no in zip(rng.sample(teams, len(teams)), sort_keys)
    ]


def values_until(rows, team, max_no):
    return [
        value
        for row_team, no, value in sorted(rows, key=lambda row: row[1])
        if row_team == team and no <= max_no
    ]


def test_lookup_adds_no_duplicate_or_extra_rows(cluster, skew):
    df = create_small_dataframe(
        cluster, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id int, no string"
    )
    lookup_df = create_small_dataframe(
        cluster, [(1, "one"), (3, "three")], "id int, name string"
    )
    matched = [(1, "a", "one"), (1, "b", "one")]
    unmatched = [(2, "c", None), (None, "d", None)]
    assert_same_rows(
        lookup(df, lookup_df, ["id"], "left", skew).collect(), matched + unmatched
    )
    assert_same_rows(lookup(df, lookup_df, ["id"], "inner", skew).collect(), matched)
    assert_same_rows(
        lookup(df, lookup_df, ["id"], "semi", skew).collect(),
        [row[:2] for row in matched],
    )
    assert_same_rows(
        lookup(df, lookup_df, ["id"], "anti", skew).collect(),
        [row[:2] for row in unmatched],
    )


def test_nulls_are_imputed_with_group_mean_when_available(spark, skew):
    rows = [
        ("a", 1, 100),
        ("a", 2, None),
        ("a", 3, 201),
        ("b", 4, None),
        (None, 5, 7),
        (None, 6, None),
    ]
    imputed_df = fill_with_group_mean(
        create_small_dataframe(spark, rows, SCHEMA), ["team"], "value", skew
    )
    assert imputed_df.columns == ["team", "no", "value"]
    assert [row.value for row in imputed_df.orderBy("no").collect()] == [
        100,
        150.5,
        201,
        None,
        7,
        7,
    ]


def test_latest_rows_include_ties(spark):
    rows = [("a", 1, 0), ("a", 2, 1), ("a", 2, 2), ("b", 1, 3)]
    assert_same_rows(
        latest_in_group(
            create_small_dataframe(spark, rows, SCHEMA), ["team"], "no"
        ).collect(),
        rows[1:],
    )


def test_pivot_averages_duplicates_and_ignores_unlisted_keys(spark):
    df = create_small_dataframe(
        spark,
        [("a", 11, 1), ("a", 11, 2), ("a", 99, 5), ("a", None, 5), ("b", 12, 0)],
        SCHEMA,
    )
    pivoted_df = pivot_mean(df, ["team"], "no", "value", {"at_11": 11, "at_12": 12})
    assert pivoted_df.columns == ["team", "at_11", "at_12"]
    assert_same_rows(pivoted_df.collect(), [("a", 1.5, None), ("b", None, 0.0)])


def test_row_numbers_are_consecutive_and_output_is_sorted(session, uneven_rows):
    numbered_df, count = with_row_numbers(
        create_small_dataframe(session, uneven_rows, SCHEMA),
        [F.desc("value"), "no"],
        "place",
    )
    expected = sorted(uneven_rows, key=lambda row: (-row[2], row[1]))
    assert count == len(expected)
    assert numbered_df.collect() == [
        (*row, row_number) for row_number, row in enumerate(expected)
    ]


def test_running_totals_accumulate_across_partitions(session, uneven_rows):
    totals_df = with_running_totals(
        create_small_dataframe(session, uneven_rows, SCHEMA),
        ["team"],
        ["no"],
        ["value"],
    )
    expected = [
        (
            no,
            sum(values_until(uneven_rows, team, no)),
            sum(values_until(uneven_rows, team, len(uneven_rows))),
        )
        for team, no, _ in uneven_rows
    ]
    assert_same_rows(
        totals_df.select("no", "running_value", "total_value").collect(), expected
    )


@pytest.mark.parametrize(
    "options", [{"skew": NO_SKEW}, {"block_rows": 2}, {"block_rows": 7}, {}]
)
def test_lags_are_independent_of_block_size(cluster, uneven_rows, options):
    rows = [(team, no, None if value < 0 else value) for team, no, value in uneven_rows]
    lags = {"one": ("value", 1), "three": ("value", 3)}
    lagged_df = with_lags(
        create_small_dataframe(cluster, rows, SCHEMA),
        ["team"],
        ["no"],
        lags,
        999,
        **options,
    )
    histories = ([999] * 3 + values_until(rows, team, no) for team, no, _ in rows)
    assert_same_rows(
        lagged_df.collect(),
        [(*row, history[-2], history[-4]) for row, history in zip(rows, histories)],
    )


def test_quantile_interpolation_matches_numpy(session, uneven_rows):
    probabilities = {"lowest": 0.0, "low": 0.05, "median": 0.5, "highest": 1.0}
    df = create_small_dataframe(session, [*uneven_rows, ("big", -1, None)], SCHEMA)
    expected = [
        (
            team,
            *np.quantile(
                values_until(uneven_rows, team, len(uneven_rows)),
                list(probabilities.values()),
            ).tolist(),
        )
        for team in {team for team, _, _ in uneven_rows}
    ]
    assert_same_rows(
        exact_quantiles(df, ["team"], "value", probabilities).collect(), expected
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = create_small_dataframe(
        spark, [("a", 0, value) for value in (-2, 2, 3, 4, 7)], SCHEMA
    )
    assert box_statistics(df, ["team"], "value").collect() == [
        ("a", 5, 2, 3, 4, 2, 7, 1)
    ]


def test_min_max_scaling_handles_varying_constant_and_all_null_groups(spark):
    groups = {
        "varying": (2, 4, None, 6),
        "constant": (5, 5, None),
        "empty": (None,),
        "wide": (-(2**31), 2**31 - 1),
    }
    values = [
        (team, value) for team, group_values in groups.items() for value in group_values
    ]
    df = create_small_dataframe(
        spark, [(team, no, value) for no, (team, value) in enumerate(values)], SCHEMA
    )
    scaled_rows = (
        min_max_scale_by_group(df, ["team"], ["value"]).orderBy("no").collect()
    )
    assert [row.value for row in scaled_rows] == [0, 0.5, None, 1, 0, 0, 0, None, 0, 1]


def test_scalers_fit_on_training_data_only(spark):
    train_df = create_small_dataframe(
        spark, [(1.0, 0.1), (3.0, 0.1), (5.0, 0.1)], "a double, b double"
    )
    test_df = create_small_dataframe(spark, [(9.0, 2.1)], "a double, b double")
    assert Scaler.standardising(train_df, ["a", "b"]).apply(
        test_df
    ).first() == pytest.approx((6 / (8 / 3) ** 0.5, 2))
    assert Scaler.unit_variance(train_df, ["a", "b"]).apply(test_df).first() == (4.5, 0)
    assert Scaler.standardising(train_df.limit(0), ["a", "b"]).apply(
        test_df
    ).first() == (None, None)


def test_measure_columns_are_numeric_and_exclude_ids(spark):
    df = create_small_dataframe(
        spark, [], "race_id bigint, grid int, points double, name string, day date"
    )
    assert get_measure_columns(df) == ["grid", "points"]


def test_histograms_match_numpy_and_skip_all_null_columns(spark, uneven_rows):
    df = create_small_dataframe(spark, uneven_rows, SCHEMA).selectExpr(
        "value", "4 AS constant", "int(NULL) AS absent"
    )
    bins = histograms(df, df.columns).toPandas().sort_values("bin_no")
    assert set(bins.column_name) == {"value", "constant"}
    for name, values in {
        "value": [row[2] for row in uneven_rows],
        "constant": [4] * len(uneven_rows),
    }.items():
        (counts, edges), column_bins = (
            np.histogram(values),
            bins[bins.column_name == name],
        )
        assert column_bins.value_count.tolist() == counts.tolist()
        assert [*column_bins.bin_low, column_bins.bin_high.max()] == pytest.approx(
            edges
        )


def test_correlations_use_pairwise_complete_rows(session):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)), columns=["a", "b", "c"]
    )
    pdf = pdf.assign(constant=0.1, absent=np.nan).mask(rng.random((200, 5)) < 0.3)
    rows = pdf.astype(object).where(pdf.notna(), None).to_numpy().tolist()
    df = create_small_dataframe(
        session, rows, ", ".join(f"{name} double" for name in pdf)
    )
    for column_a, column_b, count, correlation in correlation_matrix(
        df, df.columns
    ).collect():
        assert count == (pdf[column_a] + pdf[column_b]).count()
        is_defined = not {column_a, column_b} & {"constant", "absent"}
        assert correlation == (
            pytest.approx(pdf[column_a].corr(pdf[column_b]), abs=1e-12)
            if is_defined
            else None
        )


def test_statistics_are_numerically_stable_for_small_variance_and_large_mean(spark):
    """Doubles retain eight digits of the deviations at this scale; a naive sum of squares would lose them all."""
    rng = random.Random(2)
    samples = [(rng.randrange(10), rng.randrange(10)) for _ in range(300)]
    df = create_small_dataframe(
        spark, [(999_999_990 + a, b) for a, b in samples], "a bigint, b bigint"
    )
    stddev = summary_statistics(df, ["a"]).first().stddev_value
    correlation = (
        correlation_matrix(df, ["a", "b"])
        .where("column_a < column_b")
        .first()
        .correlation
    )
    assert stddev == pytest.approx(statistics.stdev(a for a, _ in samples), rel=1e-7)
    assert correlation == pytest.approx(
        statistics.correlation(*zip(*samples)), abs=1e-7
    )
