"""Import an archive of CSV files, one per table, into the raw tables that all other jobs read."""

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.errors import InputError
from lapledger.functions.text import is_blank_field
from lapledger.session import run_concurrently
from lapledger.sources.folders import exists, join_path
from lapledger.sources.raw import RawTables
from lapledger.sources.schemas import RAW_COLUMNS
from lapledger.sources.tables import create_small_dataframe

# Maps each table to its file name and overrides for headers that are not the camelCase column name.
ARCHIVE_LAYOUT = {
    "results": (
        "results.csv",
        {
            "car_number": "number",
            "finish_position": "position",
            "time_text": "time",
            "millis": "milliseconds",
            "fastest_lap_rank": "rank",
        },
    ),
    "races": (
        "races.csv",
        {
            "race_year": "year",
            "race_round": "round",
            "race_name": "name",
            "race_date": "date",
            "start_time": "time",
            "page_url": "url",
        },
    ),
    "drivers": ("drivers.csv", {"short_code": "code", "page_url": "url"}),
    "constructors": (
        "constructors.csv",
        {"constructor_name": "name", "page_url": "url"},
    ),
    "driver_standings": ("driver_standings.csv", {"standing_position": "position"}),
    "constructor_standings": (
        "constructor_standings.csv",
        {"standing_position": "position"},
    ),
    "pit_stops": (
        "pit_stops.csv",
        {"stop_no": "stop", "duration_text": "duration", "millis": "milliseconds"},
    ),
    "statuses": ("status.csv", {"status_text": "status"}),
}

# The only nullable numeric columns in the raw tables.
_OPTIONAL_NUMBERS = ("standing_position", "millis")


def csv_archive_import(
    spark: SparkSession, data_dir: str, csv_dir: str, series_id: int = 1
) -> DataFrame:
    """Create the raw tables from an archive of CSV files with headers, and return their row counts.

    A missing ``seriesId`` column defaults to ``series_id``, and missing timestamp columns default
    to the import time. An unparseable number or date fails the job before anything is written.
    Existing tables in ``data_dir`` are never overwritten.
    """
    raw = RawTables(spark, data_dir)
    if existing_tables := [
        table for table in ARCHIVE_LAYOUT if exists(spark, raw.path(table))
    ]:
        raise InputError(f"{data_dir} already holds {', '.join(existing_tables)}")
    defaults = {
        "series_id": F.lit(series_id),
        "recorded_at": F.localtimestamp(),
        "stopped_at": F.localtimestamp(),
    }
    tables = {
        table: _read_table(spark, csv_dir, table, defaults) for table in ARCHIVE_LAYOUT
    }
    row_counts = run_concurrently(
        spark, *(partial(_validate_and_count, df) for df in tables.values())
    )
    run_concurrently(
        spark,
        *(partial(df.write.parquet, raw.path(table)) for table, df in tables.items()),
    )
    return create_small_dataframe(
        spark,
        zip(tables, row_counts, strict=True),
        "table_name string, row_count bigint",
    )


def archive_header(table: str, column: str) -> str:
    """Return the archive's CSV header for a raw table column."""
    _, header_overrides = ARCHIVE_LAYOUT[table]
    return header_overrides.get(column) or re.sub(
        "_(.)", lambda match: match[1].upper(), column
    )


def _validate_and_count(rows: DataFrame) -> int:
    """Count the rows, hashing all columns to force Spark to evaluate every cast."""
    return rows.agg(F.count("*"), F.max(F.hash(*rows.columns))).first()[0]


def _read_table(
    spark: SparkSession, csv_dir: str, table: str, defaults: dict[str, Column]
) -> DataFrame:
    """Read all fields as strings, then select them by header and cast them, avoiding a schema inference pass."""
    path = join_path(csv_dir, ARCHIVE_LAYOUT[table][0])
    if not exists(spark, path):
        raise InputError(f"the archive has nothing at {path}")
    csv_df = spark.read.csv(path, header=True, escape='"', mode="FAILFAST")

    def cast_column(column: str, data_type: str) -> Column:
        header = archive_header(table, column)
        if header not in csv_df.columns:
            if column not in defaults:
                raise InputError(f"{path} lacks column {header}")
            return defaults[column].cast(data_type)
        text = F.coalesce(header, F.lit(""))
        cast_error = F.raise_error(
            F.concat(F.lit(f"{path}: {header} is no {data_type}: "), text)
        )
        if column in _OPTIONAL_NUMBERS:
            cast_error = F.when(~is_blank_field(text), cast_error)
        return F.coalesce(text.try_cast(data_type), cast_error)

    return csv_df.select(
        *(
            cast_column(column, data_type).alias(column)
            for column, data_type in RAW_COLUMNS[table].items()
        )
    )
