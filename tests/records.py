"""Synthetic racing records for tests. All names are fictional and all corrupted values are intentional."""

import itertools
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lapledger.operators.skew import SMALL_GROUP_ROWS
from lapledger.sources.schemas import RAW_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Above 2**53, so an ID that is cast to double loses precision.
LARGE_ID = 900_000_000_000_000_001

INVALID_NUMBERS = (
    "\\N",
    "\\N ",
    None,
    "",
    "n/a",
    " 2",
    "2 ",
    "2\n",
    "-2",
    "+2",
    "2e1",
    "٢",
    "12345678901",
    "2.",
    ".5",
)
EDGE_CASE_TEXTS = (
    "Plain",
    "plain",
    "Plain ",
    " padded\t",
    "",
    "\\N",
    "a\\Nb",
    "a\\nb",
    'say "go", then stop',
    '"',
    '""',
    "ends in \\",
    '\\"',
    "two\nlines",
    "carriage\r\nreturn\r",
    "#hash",
    '\x00"\x00\x00',
    "null",
    "Ωμέγα é \U0001f3c1",
    "ﬁ",
    "x" * 40_000,
)
RESULT_HEADER = (
    "resultId,raceId,driverId,constructorId,grid,position,positionOrder,points,laps,"
    "milliseconds,fastestLap,rank,fastestLapSpeed,statusId"
)
RACE_HEADER = "raceId,seriesId,year,round,circuitId,name,date"

_YEARS = (1949, 1950, 1957, 1958, 1969, 2000, 2009, 2010, 2011, 2012, 2017, 2018)
_DRIVERS = [LARGE_ID + i for i in range(22)]
_TEAMS = [1, *(LARGE_ID + i for i in range(7))]
_STATUSES = (
    "Finished",
    "finished",
    "Finished ",
    "+1 Lap",
    "Engine",
    "Engine",
    "Wing flap",
    "Lap counter fault",
)


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write one Parquet file with the schema of a raw table, filling missing columns with null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in RAW_COLUMNS[table].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all raw tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in RAW_COLUMNS:
        write_rows(
            data_dir / f"{table}.parquet" / "part-0.parquet",
            table,
            tables.get(table, []),
        )
    return str(data_dir)


def make_dirty_records(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small, randomly ordered versions of all raw tables with every permitted data quality issue."""
    rng = random.Random(seed)
    races = _make_races(rng)
    results = _make_results(rng, races)
    tables = {
        "races": _sample_rows(rng, races, 0.95),
        "results": results,
        "drivers": [
            _make_driver(rng, driver_id, text)
            for driver_id, text in zip(_DRIVERS, (*EDGE_CASE_TEXTS, None))
        ],
        "constructors": _make_constructors(rng),
        "driver_standings": _standings(rng, races, "driver_id", _DRIVERS),
        "constructor_standings": _standings(rng, races, "constructor_id", _TEAMS),
        "pit_stops": _make_pit_stops(rng, races),
        "statuses": [
            {"status_id": i, "status_text": text}
            for i, text in enumerate(_STATUSES, start=1)
        ],
        "result_lines": _number_lines(RESULT_HEADER, _make_result_files(rng, results)),
        "race_lines": _number_lines(RACE_HEADER, _make_race_files()),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def make_skewed_records() -> dict[str, list[dict]]:
    """Generate dirty records with one result replicated so that its race, driver and team become hot keys."""
    tables = make_dirty_records()
    known_keys = {
        (row["race_id"], "race_id", row["race_id"]) for row in tables["races"]
    }
    for entrant in ("driver", "constructor"):
        known_keys |= {
            (row["race_id"], f"{entrant}_id", row[f"{entrant}_id"])
            for row in tables[f"{entrant}_standings"]
        }
    base_result = next(
        row
        for row in tables["results"]
        if row["constructor_id"] == 1
        and all(
            (row["race_id"], key, row[key]) in known_keys
            for key in ("race_id", "driver_id", "constructor_id")
        )
    )
    tables["results"] += [
        {
            **base_result,
            "result_id": i,
            "finish_position": str(i % 7),
            "millis": str(i) if i % 3 else None,
        }
        for i in range(SMALL_GROUP_ROWS + 500)
    ]
    return tables


def _sample_rows(rng: random.Random, rows: Sequence, fraction: float) -> list:
    return [row for row in rows if rng.random() < fraction]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of rows, and repeat one row until it makes up about a third of the table."""
    return (
        rows + _sample_rows(rng, rows, 0.1) + [rows[len(rows) // 2]] * (len(rows) // 2)
    )


def _make_races(rng: random.Random) -> list[dict]:
    """Generate races with zero-based rounds and two races in the last round. IDs are not in date order."""
    calendar = list(itertools.product((1, LARGE_ID), _YEARS, (0, 1, 2, 3, 3)))
    race_ids = rng.sample(range(LARGE_ID, LARGE_ID + len(calendar)), len(calendar))
    return [
        {
            "race_id": race_id,
            "series_id": series_id,
            "race_year": year,
            "race_round": race_round,
            "circuit_id": rng.choice((1, 1, 2, 64, 65, 73, 78)),
            "race_name": rng.choice(EDGE_CASE_TEXTS),
            "race_date": date(year, 4 + 2 * race_round, 1),
        }
        for race_id, (series_id, year, race_round) in zip(race_ids, calendar)
    ]


def _make_results(rng: random.Random, races: list[dict]) -> list[dict]:
    def maybe_corrupt(number: object, valid_fraction: float = 0.7) -> str | None:
        return (
            str(number)
            if rng.random() < valid_fraction
            else rng.choice(INVALID_NUMBERS)
        )

    entries = [
        (race, place)
        for race in _sample_rows(rng, races, 0.9)
        for place in range(1, rng.choice((2, 9, 13)))
    ]
    result_ids = rng.sample(range(LARGE_ID, LARGE_ID + len(entries)), len(entries))
    return [
        {
            "result_id": result_id,
            "race_id": race["race_id"],
            "driver_id": _DRIVERS[0] if rng.random() < 1 / 3 else rng.choice(_DRIVERS),
            "constructor_id": 1 if race["race_year"] == 1969 else rng.choice(_TEAMS),
            "car_number": maybe_corrupt(place),
            "grid": rng.choice((-1, 0, 25, *range(max(place - 3, 1), place + 4))),
            "finish_position": maybe_corrupt(
                rng.choice((place, place, place, 2, "002", 20, 999, 0))
            ),
            "position_text": rng.choice(
                (str(place), str(place), "R", "r", "", "\\N", "ﬁ", "\U0001f3c1")
            ),
            "position_order": rng.choice((place, place, place + 1)),
            "points": rng.choice((0.0, -0.0, 0.0, 0.5, 9.0, 18.0, 25.0)),
            "laps": rng.randrange(70),
            "time_text": rng.choice(("+1.5", "\\N", "x\\Ny", "\\n", "", " ", None)),
            "millis": maybe_corrupt(
                rng.randrange(999_000_000, 10**9), 0.5 * (race["race_round"] != 1)
            ),
            "fastest_lap": maybe_corrupt(
                rng.randrange(70), 0.7 * (race["race_year"] > 1960)
            ),
            "fastest_lap_rank": maybe_corrupt(place),
            "fastest_lap_time": rng.choice(("1:20.5", "\\N", None)),
            "fastest_lap_speed": maybe_corrupt(
                rng.choice((200, rng.randrange(150_000, 250_000) / 1000))
            ),
            "status_id": rng.randrange(1, len(_STATUSES) + 2),
            "recorded_at": _race_day_noon(race)
            + timedelta(days=rng.choice((0, 0, 0, 0, 400, 30_000))),
        }
        for result_id, (race, place) in zip(result_ids, entries)
    ]


def _race_day_noon(race: dict) -> datetime:
    return datetime.fromordinal(race["race_date"].toordinal()) + timedelta(hours=12)


def _make_driver(rng: random.Random, driver_id: int, forename: str | None) -> dict:
    return {
        "driver_id": driver_id,
        "driver_ref": "d",
        "forename": forename,
        "nationality": rng.choice(("Elvish", "elvish ", "\\N", None)),
        "surname": rng.choice(("", "", "Vale")) if forename else "",
    }


def _make_constructors(rng: random.Random) -> list[dict]:
    """Generate constructors with one team missing and two sharing a ``constructor_ref``."""
    refs = ("works", "twin", "twin", "Twin ", "a\\Nb", "", "Ωμέγα\U0001f3c1" * 7_000)
    return [
        {
            "constructor_id": constructor_id,
            "constructor_ref": ref,
            "constructor_name": rng.choice(EDGE_CASE_TEXTS),
        }
        for constructor_id, ref in zip(_TEAMS, refs)
    ]


def _standings(
    rng: random.Random, races: list[dict], key: str, entrants: list[int]
) -> list[dict]:
    """Generate standings with random positions, so a season can end with several leaders or none."""
    rows = [
        {
            "race_id": race["race_id"],
            key: entrant,
            "points": rng.choice((0.0, 14.5, 15.5, 19.5, 29.0, 39.0, 54.0)),
            "standing_position": rng.choice((1, 2, 3, 4, 5, 6, 7, 8, None)),
            "position_text": rng.choice(("1", "E", "\\N", "", None)),
            "wins": rng.randrange(3),
        }
        for race in _sample_rows(rng, races, 0.85)
        for entrant in _sample_rows(rng, entrants, 0.9)
    ]
    return _with_duplicates(rng, rows)


def _make_pit_stops(rng: random.Random, races: list[dict]) -> list[dict]:
    """Generate pit stops with positive and negative means ending in .5, and sums that overflow 32 bits."""
    rows = [
        {
            "race_id": race["race_id"],
            "driver_id": driver_id,
            "stop_no": stop_no,
            "lap": rng.randrange(1, 60),
            "stopped_at": _race_day_noon(race),
            "millis": rng.choice((None, None, 2, 3, -2, -3, 21_001, 3_000_000_000)),
        }
        for race in races
        if race["race_year"] >= 2010
        for driver_id in _sample_rows(rng, _DRIVERS, 0.4)
        for stop_no in _sample_rows(rng, (1, 2, 4), 0.6)
    ]
    return _with_duplicates(rng, rows)


def _make_result_files(rng: random.Random, results: list[dict]) -> dict[str, list[str]]:
    def make_line(
        result_id: int, field_index: int = 0, override: str | None = None
    ) -> str:
        fields = [
            str(result_id),
            *f"7,8,9,3,2,2,{rng.choice(('18', '4.5'))},50,5400000,41,1,210.25,1".split(
                ","
            ),
        ]
        fields[field_index] = fields[field_index] if override is None else override
        return ",".join(fields)

    known_ids = [row["result_id"] for row in results[:20]]
    corrupt = [text for text in INVALID_NUMBERS if text is not None] + [
        "x\\Ny",
        "1.5",
        "007",
        "9" * 18,
        "9" * 19,
        '"1"',
    ]
    limits = (
        2**31 - 1,
        2**31,
        -(2**31),
        -(2**31) - 1,
        2**63 - 1,
        2**63,
        -(2**63),
        "0" * 30 + "5",
        "9" * 400,
        "-",
    )
    return {
        "amended.csv": [
            make_line(rng.choice([*known_ids, 1, 2, 3])) for _ in range(60)
        ],
        "corrupt.csv": [
            make_line(rng.choice(known_ids), i, text)
            for i in range(14)
            for text in corrupt
        ],
        "cut.csv": [
            "",
            " ",
            "1,2,3",
            make_line(4) + ",",
            "," * 13,
            make_line(5) + "\r",
            RESULT_HEADER,
            "y" * 50_000,
        ],
        "header only.csv": [],
        **{
            f"limit {i}.csv": [make_line(6), make_line(6, 8, str(text))]
            for i, text in enumerate(limits)
        },
    }


def _make_race_files() -> dict[str, list[str]]:
    quoted = [
        '"' + text.replace('"', '""') + '"'
        for text in (*EDGE_CASE_TEXTS, '"' * 20_000, "a,2021-01-01")
    ]
    names = [*EDGE_CASE_TEXTS, *quoted, '"open', '"a"b"', '"a" ']
    dates = (
        "\\N",
        "\\N ",
        "",
        "2021-02-30",
        "2020-02-29",
        "1900-02-29",
        "1899-12-31",
        "9999-12-31",
        "2021-3-01",
    )
    dates += (
        "01/03/2021",
        "2021-13-01",
        "2021-03-00",
        "2021-03-01 ",
        "2021-03-01T00",
        '"2021-03-01"',
        "2021-03-01,",
    )
    numbers = (
        f"{LARGE_ID},1,2022,1,5",
        f"{LARGE_ID}0,1,2022,1,5",
        "1,1,1234567890,1,5",
        "1,1,2022,1",
        '"1",1,2022,1,5',
    )
    return {
        "names.csv": [f"1,1,2022,1,5,{name},2022-03-01" for name in names],
        "dates.csv": ["", *(f"2,1,2022,2,5,Coast,{race_date}" for race_date in dates)],
        "numbers.csv": [f"{prefix},Coast,2022-03-01" for prefix in numbers],
    }


def _number_lines(header: str, files: Mapping[str, list[str]]) -> list[dict]:
    line_ids = itertools.count(LARGE_ID)
    return [
        {
            "line_id": next(line_ids),
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
        }
        for name, lines in files.items()
        for line_no, text in enumerate([header, *lines], start=1)
    ]
