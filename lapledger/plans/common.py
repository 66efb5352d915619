"""Keys, date ranges, sentinel values and helpers shared by the racing jobs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.text import to_number

SEASON_KEY = ("series_id", "race_year")
# An entry is one constructor's participation in one season.
ENTRY_KEY = (*SEASON_KEY, "constructor_id")
RACE_KEY = ("race_id",)
RACE_DRIVER_KEY = ("race_id", "driver_id")
RACE_CONSTRUCTOR_KEY = ("race_id", "constructor_id")
# IDs are not chronological; result_id only breaks ties between results on the same date.
CAREER_ORDER = ("race_date", "result_id")

# Models are trained on the years through 2010 and tested on 2011 to 2017.
FIRST_YEAR = 1950
LAST_TRAINING_YEAR = 2010
FIRST_TEST_YEAR = 2011
LAST_TEST_YEAR = 2017

# Sentinel values for an unclassified finish: 999 in tables, 20 where a model needs a plausible position.
UNCLASSIFIED_POSITION = 999
BACK_OF_FIELD_POSITION = 20

# Default cutoff between the initial and incremental loads.
INITIAL_LOAD_CUTOFF = datetime(2011, 10, 1)

# Target types for the numeric columns that ``results`` stores as strings.
NUMERIC_TEXT_COLUMN_TYPES = {
    "finish_position": "int",
    "millis": "bigint",
    "fastest_lap": "int",
    "fastest_lap_rank": "int",
    "fastest_lap_speed": "double",
}


def cast_result_columns(results_df: DataFrame) -> DataFrame:
    """Cast the numeric string columns of raw results to their target types. Non-numeric values become null."""
    return results_df.withColumns(
        {
            name: to_number(F.col(name), data_type)
            for name, data_type in NUMERIC_TEXT_COLUMN_TYPES.items()
        }
    )


def display_order() -> list[Column]:
    """Return the sort order for displaying results: race ID descending, then finishing order."""
    return [F.desc("race_id"), F.asc("position_order"), F.asc("result_id")]


def in_training_years() -> Column:
    """Return whether ``race_year`` is in the training period."""
    return F.col("race_year") <= LAST_TRAINING_YEAR


def in_test_years() -> Column:
    """Return whether ``race_year`` is in the test period."""
    return F.col("race_year").between(FIRST_TEST_YEAR, LAST_TEST_YEAR)


def with_time_split(df: DataFrame) -> DataFrame:
    """Filter to the training and test years and label each row with its ``split_name``."""
    split_name = F.when(in_training_years(), "train").otherwise("test")
    return df.filter(F.col("race_year") <= LAST_TEST_YEAR).withColumn(
        "split_name", split_name
    )


def recorded_before(cutoff: datetime) -> Column:
    """Return whether a result was recorded before ``cutoff``, independent of the session time zone."""
    return F.col("recorded_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
