"""Access to the raw racing tables in a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lapledger.errors import InputError
from lapledger.operators.skew import NO_SKEW, SkewProfile, measure_skew
from lapledger.sources.folders import exists, join_path, read_parquet_column_names
from lapledger.sources.schemas import RAW_COLUMNS, raw_schema
from lapledger.sources.tables import read_table


def _table(name: str) -> property:
    return property(lambda self: self.read(name), doc=f"The raw ``{name}`` table.")


class RawTables:
    """Lazily loaded raw tables, each stored as a file or folder at ``<data_dir>/<name>.parquet``."""

    results = _table("results")
    races = _table("races")
    drivers = _table("drivers")
    constructors = _table("constructors")
    driver_standings = _table("driver_standings")
    constructor_standings = _table("constructor_standings")
    pit_stops = _table("pit_stops")
    statuses = _table("statuses")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._opened: dict[str, DataFrame] = {}
        self._skews: dict[tuple[str, ...], SkewProfile] = {}

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return join_path(self.data_dir, f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read ``table`` with its declared schema. Raise ``InputError`` if the table or a column is missing."""
        self.require([table])
        return self._opened[table]

    def replacing(self, **overrides: DataFrame) -> RawTables:
        """Return a copy with some tables overridden, e.g. to restrict the results to a single batch."""
        raw_copy = RawTables(self.spark, self.data_dir)
        raw_copy._opened = {**self._opened, **overrides}
        return raw_copy

    def result_skew(self, *keys: str) -> SkewProfile:
        """Measure and cache the skew of the results on ``keys``. A composite key can be hot only if its parts are."""
        if keys not in self._skews:
            skew_ruled_out = len(keys) > 1 and self.result_skew(keys[0]) == NO_SKEW
            self._skews[keys] = (
                NO_SKEW
                if skew_ruled_out
                else measure_skew(self.results, keys, "result_id")
            )
        return self._skews[keys]

    def series_skew(self) -> SkewProfile | None:
        """Return ``NO_SKEW`` if neither races by series nor results by race are skewed, else ``None`` (unknown)."""
        if ("series_id",) not in self._skews:
            self._skews["series_id",] = measure_skew(self.races, ["series_id"])
        return (
            NO_SKEW
            if self._skews["series_id",] == NO_SKEW == self.result_skew("race_id")
            else None
        )

    def require(self, tables: Iterable[str]) -> None:
        """Load ``tables``, or raise a single ``InputError`` listing every missing table and column."""
        if errors := [
            error
            for table in tables
            if table not in self._opened
            for error in self._open(table)
        ]:
            raise InputError("; ".join(errors))

    def _open(self, table: str) -> list[str]:
        """Load ``table`` and return any validation errors.

        Checks the Parquet footer, because reading with a declared schema fills missing columns with nulls.
        """
        if not exists(self.spark, self.path(table)):
            return [f"table {table} is missing: nothing at {self.path(table)}"]
        df = read_table(self.spark, self.path(table), raw_schema(table))
        file_columns = {name.lower() for name in read_parquet_column_names(df)}
        errors = [
            f"table {table} lacks column {name}"
            for name in RAW_COLUMNS[table]
            if name not in file_columns
        ]
        if not errors:
            self._opened[table] = df
        return errors
