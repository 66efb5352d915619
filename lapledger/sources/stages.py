"""Persisted pipeline stages that allow an interrupted run to resume."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from copy import copy
from typing import Self, TypeVar

from pyspark.sql import DataFrame

from lapledger.sources.folders import (
    create_marker,
    exists,
    fingerprint_files,
    join_path,
    resolve_output_folder,
)
from lapledger.sources.raw import RawTables
from lapledger.sources.tables import read_table, replace_table

_log = logging.getLogger(__name__)

Built = TypeVar("Built")


class StageStore:
    """Manages the stage tables built in ``out_dir`` from the raw ``input_tables``.

    A stage is complete once it has a marker, which is written after its last file. The marker name
    includes a fingerprint of the input files, so any input change invalidates every stage.
    """

    def __init__(
        self, raw: RawTables, input_tables: Sequence[str], out_dir: str | None
    ):
        raw.require(input_tables)
        self._spark = raw.spark
        self.out_dir = resolve_output_folder(raw.spark, out_dir)
        self.state = fingerprint_files(
            raw.spark, [raw.path(table) for table in input_tables]
        )

    def depending_on(self, settings: object) -> Self:
        """Return a copy of this store whose stages are also invalidated when ``settings`` change."""
        store = copy(self)
        store.state = short_digest((self.state, settings))
        return store

    def once(
        self, stage_names: Sequence[str], build: Callable[[], Built]
    ) -> Built | None:
        """Call ``build`` to write the ``stage_names`` folders, mark them complete and return its result.

        Skip the build and return ``None`` if all of them are already complete.
        """
        markers = [
            join_path(self.out_dir, name, f"_FINISHED_{self.state}")
            for name in stage_names
        ]
        if all(exists(self._spark, marker) for marker in markers):
            _log.info(
                "finished already in %s: %s", self.out_dir, ", ".join(stage_names)
            )
            return None
        result = build()
        for marker in markers:
            create_marker(self._spark, marker)
        return result

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage table ``name``, calling ``build`` only if the stage is not complete."""
        built_df = self.once([name], lambda: replace_table(build(), self.out_dir, name))
        return (
            read_table(self._spark, join_path(self.out_dir, name))
            if built_df is None
            else built_df
        )


def short_digest(settings: object) -> str:
    """Return a short hash of ``repr(settings)`` for use in folder names."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
