"""Test the two feature tables against hand-calculated rows for a small synthetic series."""

from datetime import date

import pytest
from lapledger.plans.drivers.exploration import driver_sql_views
from lapledger.plans.drivers.tables import driver_form_features, driver_results_readable
from tests.comparing import assert_same_rows
from tests.records import write_tables


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    """Constructor 1 races twice in 2000 and once in 2002; constructor 2 only in the first race. IDs are not chronological."""
    tables = {
        "races": make_rows(
            "race_id series_id race_year race_round circuit_id race_date",
            (30, 1, 2000, 1, 7, date(2000, 3, 1)),
            (20, 1, 2000, 2, 7, date(2000, 4, 1)),
            (10, 1, 2002, 1, 9, date(2002, 3, 1)),
        ),
        "results": make_rows(
            "result_id race_id driver_id constructor_id finish_position points millis fastest_lap_speed status_id",
            (1, 30, 5, 1, "2", 6.0, "1000", "200.5", 1),
            (2, 30, 6, 1, "1", 10.0, "900", "201.5", 1),
            (3, 30, 7, 2, "\\N", 0.0, "\\N", "\\N", 5),
            (4, 20, 5, 1, "\\N", 0.0, "\\N", "n/a", 5),
            (5, 20, 6, 1, "3", 4.0, "700", None, 1),
            (6, 10, 5, 1, "1", 10.0, "800", "210", 1),
        ),
        "driver_standings": make_rows(
            "race_id driver_id points",
            (30, 5, 6),
            (30, 5, 6),
            (30, 6, 10),
            (30, 7, 0),
            (20, 5, 6),
            (10, 5, 10),
        ),
        "constructor_standings": make_rows(
            "race_id constructor_id standing_position wins",
            (30, 1, 2, 1),
            (30, 2, 1, 0),
            (20, 1, 1, 2),
            (10, 1, 3, 1),
        ),
        "pit_stops": make_rows(
            "race_id driver_id stop_no lap millis",
            (10, 5, 1, 12, 20),
            (10, 5, 1, 12, 20),
            (10, 5, 2, 30, 25),
        ),
        "constructors": make_rows("constructor_id constructor_ref", (1, "one")),
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), tables)


def test_driver_form_features(spark, tiny_dir):
    columns = "result_id finish_position race_duration avg_pit_ms pit_count second_place finish_rm1 finish_rm2 second_rm2"
    # Result 5 has no driver standing, so it is dropped and its duration is not used to impute result 4.
    assert sorted(
        driver_form_features(spark, tiny_dir).select(*columns.split()).collect()
    ) == [
        (1, 2, 1000, 0, 0, 1, 999, 999, 0),
        (2, 1, 900, 0, 0, 0, 999, 999, 0),
        (3, 999, 950, 0, 0, 0, 999, 999, 0),
        (4, 999, None, 0, 0, 0, 2, 999, 0),
        (6, 1, 800, 23, 2, 0, 999, 2, 1),
    ]


def test_sql_views_match_full_tables_after_repeated_registration(spark, tiny_dir):
    for _ in range(2):
        driver_sql_views(spark, tiny_dir)
    for view, job in (
        ("driver_features", driver_form_features),
        ("driver_readable", driver_results_readable),
    ):
        assert_same_rows(
            spark.sql(f"SELECT * FROM {view}").collect(), job(spark, tiny_dir).collect()
        )
