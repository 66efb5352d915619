"""Strict CSV ingestion: parse valid lines into typed rows and quarantine the rest.

Spark's CSV reader trims, pads and coerces values without reporting which lines were affected.
Files are therefore read as numbered lines, and each full line is validated against a regex for its schema.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.text import (
    DECIMAL_PATTERN,
    ID_PATTERN,
    MISSING_MARKER,
    INTEGER_PATTERN,
    has_missing_marker,
    is_blank_field,
    matches,
)
from lapledger.session import run_concurrently
from lapledger.sources.csv_files import read_numbered_lines
from lapledger.sources.folders import checkpoint_dataframe, resolve_output_folder
from lapledger.sources.raw import RawTables
from lapledger.sources.tables import replace_table

OK = "ok"


def _nullable_pattern(pattern: str) -> str:
    return f"(?>[^,]*{re.escape(MISSING_MARKER)}[^,]*|{pattern}|)"


# Fields in CSV order, each mapped to its data type and validation regex.
RESULT_FIELDS = {
    "result_id": ("bigint", ID_PATTERN),
    "race_id": ("bigint", ID_PATTERN),
    "driver_id": ("bigint", ID_PATTERN),
    "constructor_id": ("bigint", ID_PATTERN),
    "grid": ("int", INTEGER_PATTERN),
    "finish_position": ("int", _nullable_pattern(INTEGER_PATTERN)),
    "position_order": ("int", INTEGER_PATTERN),
    "points": ("double", DECIMAL_PATTERN),
    "laps": ("int", INTEGER_PATTERN),
    "millis": ("bigint", _nullable_pattern(INTEGER_PATTERN)),
    "fastest_lap": ("int", _nullable_pattern(INTEGER_PATTERN)),
    "fastest_lap_rank": ("int", _nullable_pattern(INTEGER_PATTERN)),
    "fastest_lap_speed": ("double", _nullable_pattern(DECIMAL_PATTERN)),
    "status_id": ("bigint", ID_PATTERN),
}
RACE_NUMBER_FIELDS = {
    "race_id": ("bigint", ID_PATTERN),
    "series_id": ("bigint", ID_PATTERN),
    "race_year": ("int", INTEGER_PATTERN),
    "race_round": ("int", INTEGER_PATTERN),
    "circuit_id": ("bigint", ID_PATTERN),
}
# Possessive quantifiers prevent a stack overflow in the regex engine on very long names.
_RACE_NAME = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RACE_DATE = (
    f"(?:{re.escape(MISSING_MARKER)}|(?:19|[2-9][0-9])[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}})"
)

# Ordered from narrowest to widest; a column takes the widest type among its values.
_INFERRED_TYPES = ["int", "bigint", "double", "string"]


def read_input_lines(raw: RawTables, table: str, csv_dir: str | None) -> DataFrame:
    """Read data lines from the files in ``csv_dir`` if given, otherwise from the raw ``table``."""
    return filter_data_lines(
        read_numbered_lines(raw.spark, csv_dir) if csv_dir else raw.read(table)
    )


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop headers and empty lines from a DataFrame of numbered lines."""
    return lines_df.filter("line_no != 1 AND line_text != ''")


def parse_result_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``verdict`` ('ok', 'field_count' or 'bad_value') and parse valid lines into typed columns."""
    is_valid = matches(
        F.col("line_text"), ",".join(pattern for _, pattern in RESULT_FIELDS.values())
    )
    fields = F.col("fields")
    validation_status = (
        F.when(is_valid, OK)
        .when(F.size(fields) != len(RESULT_FIELDS), "field_count")
        .otherwise("bad_value")
    )
    validated_df = lines_df.withColumn("fields", F.split("line_text", ",")).withColumn(
        "verdict", validation_status
    )
    typed_columns = {
        name: F.when(
            _is_ok() & ~is_blank_field(F.get(fields, index)),
            F.get(fields, index).cast(data_type),
        )
        for index, (name, (data_type, _)) in enumerate(RESULT_FIELDS.items())
    }
    return validated_df.withColumns(typed_columns).drop("fields")


def parse_race_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``verdict`` ('ok' or 'rejected') and parse valid lines into typed columns."""
    line_pattern = ",".join(
        [
            *(pattern for _, pattern in RACE_NUMBER_FIELDS.values()),
            _RACE_NAME,
            _RACE_DATE,
        ]
    )
    date_text = F.substring_index("line_text", ",", -1)
    is_valid = matches(F.col("line_text"), line_pattern) & (
        has_missing_marker(date_text) | date_text.try_cast("date").isNotNull()
    )
    # Only the name can contain commas, so it spans from the end of the numeric fields to the last comma.
    fields = F.split("line_text", ",", len(RACE_NUMBER_FIELDS) + 1)
    validated_df = lines_df.withColumns(
        {"verdict": F.when(is_valid, OK).otherwise("rejected"), "fields": fields}
    )

    name = F.regexp_replace(F.element_at("fields", -1), '\\A"|"?,[^,]*+\\z', "")
    typed_columns = {
        **{
            column: F.col("fields")[index].cast(data_type)
            for index, (column, (data_type, _)) in enumerate(RACE_NUMBER_FIELDS.items())
        },
        "race_name": F.nullif(F.replace(name, F.lit('""'), F.lit('"')), F.lit("")),
        "race_date": date_text.try_cast("date"),
    }
    return validated_df.withColumns(
        {column: F.when(_is_ok(), value) for column, value in typed_columns.items()}
    ).drop("fields")


def results_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest result CSV files, writing valid lines as typed rows and quarantining the rest."""
    parsed_df = parse_result_lines(
        read_input_lines(RawTables(spark, data_dir), "result_lines", csv_dir)
    )
    return _write_valid_and_quarantined(parsed_df, out_dir, "delivered_results")


def races_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest race calendar CSV files, writing valid lines as typed rows and quarantining the rest."""
    parsed_df = parse_race_lines(
        read_input_lines(RawTables(spark, data_dir), "race_lines", csv_dir)
    )
    return _write_valid_and_quarantined(parsed_df, out_dir, "delivered_races")


def csv_type_inference(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Infer column types per result file, with and without missing-value markers, to show why numbers become strings."""
    lines_df = read_input_lines(RawTables(spark, data_dir), "result_lines", csv_dir)
    lines_df = lines_df.withColumn("fields", F.split("line_text", ","))
    complete_fields = F.when(F.size("fields") == len(RESULT_FIELDS), F.col("fields"))
    text = F.col("text")
    type_rank = (
        F.when(text == "", None)
        .when(~matches(text, r"-?[0-9]+(?:\.[0-9]+)?"), _INFERRED_TYPES.index("string"))
        .when(
            text.contains(".") | text.try_cast("bigint").isNull(),
            _INFERRED_TYPES.index("double"),
        )
        .when(text.try_cast("int").isNull(), _INFERRED_TYPES.index("bigint"))
        .otherwise(_INFERRED_TYPES.index("int"))
    )
    fields_df = lines_df.select(
        "file_name", F.posexplode(complete_fields).alias("position", "text")
    ).withColumn("width", type_rank)

    def get_widest_type(type_ranks: Column) -> Column:
        return F.lit(_INFERRED_TYPES)[
            F.coalesce(F.max(type_ranks), F.lit(_INFERRED_TYPES.index("string")))
        ]

    return fields_df.groupBy(
        "file_name", (F.col("position") + 1).alias("field_no")
    ).agg(
        get_widest_type(F.col("width")).alias("raw_type"),
        get_widest_type(F.when(~has_missing_marker(text), F.col("width"))).alias(
            "scrubbed_type"
        ),
        F.count_if(is_blank_field(text)).alias("missing_count"),
    )


def _is_ok() -> Column:
    return F.col("verdict") == OK


def _write_valid_and_quarantined(
    parsed_df: DataFrame, out_dir: str | None, name: str
) -> DataFrame:
    """Write the typed and quarantine tables, and return each line's outcome as read back from them."""
    out_dir = resolve_output_folder(parsed_df.sparkSession, out_dir)
    parsed_df = checkpoint_dataframe(
        parsed_df.withColumn("line_text", F.when(~_is_ok(), F.col("line_text")))
    )
    valid_df = parsed_df.filter(_is_ok()).drop("line_no", "line_text")
    invalid_df = parsed_df.filter(~_is_ok()).select(
        "line_id", "file_name", "line_no", "line_text", "verdict"
    )
    accepted_df, quarantined_df = run_concurrently(
        parsed_df.sparkSession,
        lambda: replace_table(valid_df, out_dir, name),
        lambda: replace_table(invalid_df, out_dir, f"{name}_quarantine"),
    )
    return accepted_df.unionByName(
        quarantined_df.drop("line_no", "line_text"), allowMissingColumns=True
    )
