"""Schemas of the raw tables, declared explicitly to avoid schema inference on read."""

RAW_COLUMNS = {
    "results": {
        "result_id": "bigint",
        "race_id": "bigint",
        "driver_id": "bigint",
        "constructor_id": "bigint",
        "car_number": "string",
        "grid": "int",
        "finish_position": "string",
        "position_text": "string",
        "position_order": "int",
        "points": "double",
        "laps": "int",
        "time_text": "string",
        "millis": "string",
        "fastest_lap": "string",
        "fastest_lap_rank": "string",
        "fastest_lap_time": "string",
        "fastest_lap_speed": "string",
        "status_id": "bigint",
        "recorded_at": "timestamp_ntz",
    },
    "races": {
        "race_id": "bigint",
        "series_id": "bigint",
        "race_year": "int",
        "race_round": "int",
        "circuit_id": "bigint",
        "race_name": "string",
        "race_date": "date",
        "start_time": "string",
        "page_url": "string",
    },
    "drivers": {
        "driver_id": "bigint",
        "driver_ref": "string",
        "short_code": "string",
        "forename": "string",
        "surname": "string",
        "dob": "string",
        "nationality": "string",
        "page_url": "string",
    },
    "constructors": {
        "constructor_id": "bigint",
        "constructor_ref": "string",
        "constructor_name": "string",
        "nationality": "string",
        "page_url": "string",
    },
    "driver_standings": {
        "race_id": "bigint",
        "driver_id": "bigint",
        "points": "double",
        "standing_position": "int",
        "position_text": "string",
        "wins": "int",
    },
    "constructor_standings": {
        "race_id": "bigint",
        "constructor_id": "bigint",
        "points": "double",
        "standing_position": "int",
        "position_text": "string",
        "wins": "int",
    },
    "pit_stops": {
        "race_id": "bigint",
        "driver_id": "bigint",
        "stop_no": "int",
        "lap": "int",
        "stopped_at": "timestamp_ntz",
        "duration_text": "string",
        "millis": "bigint",
    },
    "statuses": {"status_id": "bigint", "status_text": "string"},
    "result_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "race_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
}


def raw_schema(table: str) -> str:
    """Return the schema of a raw table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in RAW_COLUMNS[table].items()
    )
