"""Tests for column expressions against hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from lapledger.functions.numbers import (
    bin_index,
    differs,
    to_indicator,
    ratio_or_zero,
    recode,
    sigmoid,
)
from lapledger.functions.text import to_number, nullify_missing_marker
from lapledger.plans.drivers.steps import mean_pit_time
from lapledger.sources.tables import create_small_dataframe
from tests.records import INVALID_NUMBERS


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("data_type", ["int", "bigint", "double"])
def test_to_number_parses_only_plain_digits(spark, data_type):
    numbers = evaluate(
        spark,
        to_number(F.col("x"), data_type),
        "x string",
        ["0", "007", "999999999", *INVALID_NUMBERS],
    )
    assert numbers == [0, 7, 999_999_999] + [None] * len(INVALID_NUMBERS)


def test_to_number_accepts_decimals_only_for_double(spark):
    assert evaluate(
        spark, to_number(F.col("x"), "double"), "x string", ["2.50", "1.2.3"]
    ) == [2.5, None]
    assert evaluate(spark, to_number(F.col("x"), "int"), "x string", ["2.50"]) == [None]


def test_string_containing_missing_marker_becomes_null(spark):
    texts = ["\\N", "a\\Nb", "\\n", "", " ", None]
    assert evaluate(spark, nullify_missing_marker(F.col("x")), "x string", texts) == [
        None,
        None,
        "\\n",
        "",
        " ",
        None,
    ]


def test_to_indicator_and_recode_handle_nulls(spark):
    assert evaluate(spark, to_indicator(F.col("x") == 2), "x int", [2, 3, None]) == [
        1,
        0,
        0,
    ]
    assert evaluate(spark, recode(F.col("x"), 999, 20), "x int", [999, 3, None]) == [
        20,
        3,
        None,
    ]


def test_undefined_ratio_is_zero(spark):
    ratio = ratio_or_zero(F.col("a"), F.col("b"))
    assert evaluate(spark, ratio, "a int, b int", [(1, 4), (1, 0), (None, 2)]) == [
        0.25,
        0,
        0,
    ]


def test_sigmoid_is_bounded_for_extreme_log_odds(spark):
    assert evaluate(spark, sigmoid(F.col("x")), "x double", [-1e6, 0.0, 1e6]) == [
        0,
        0.5,
        1,
    ]


def test_bins_are_left_closed_and_last_bin_includes_upper_bound(spark):
    years = [1950, 1959, 1960, 2010, None]
    assert evaluate(spark, bin_index(F.col("x"), 1950, 2010, 6), "x int", years) == [
        0,
        0,
        1,
        5,
        None,
    ]
    assert evaluate(
        spark, bin_index(F.col("x"), 0.0, 1.0, 10), "x double", [0.7 - 0.4]
    ) == [3]


def test_differs_ignores_rounding_error_but_detects_null_mismatch(spark):
    pairs = [(0.1 + 0.2, 0.3), (1.0, 1.1), (None, 1.0), (None, None)]
    assert evaluate(
        spark, differs(F.col("a"), F.col("b")), "a double, b double", pairs
    ) == [False, True, True, False]


def test_mean_pit_time_rounds_half_away_from_zero(spark):
    totals = [(5, 2), (-5, 2), (7, 3), (None, 0), (2**60 + 1, 2)]
    means = evaluate(
        spark, mean_pit_time(), "tot_pit_ms bigint, timed_stops bigint", totals
    )
    assert means == [3, -3, 2, None, 2**59 + 1]
