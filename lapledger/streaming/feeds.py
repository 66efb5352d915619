"""Read a raw table as a file stream and merge its micro-batches into summary tables.

Rows can be over a year late and none may be dropped, so no watermark could ever evict streaming
state. The stored table is therefore the only state: each batch is aggregated, merged with the
existing rows for the same keys and versioned by its batch ID, which makes replays idempotent.

Rows whose race is not yet in ``races`` are deferred to the ``parked`` table. At the end of each run, those
whose race has arrived are requeued to the stream as new files, so they too are processed exactly once.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lapledger.operators.joins import materialize_distinct_keys, lookup
from lapledger.operators.skew import NO_SKEW
from lapledger.plans.lookups import lookup_by_id
from lapledger.sources.folders import (
    checkpoint_dataframe,
    escape_glob,
    join_path,
    glob_paths,
    resolve_output_folder,
    staged_folder,
)
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.raw import RawTables
from lapledger.sources.schemas import raw_schema
from lapledger.sources.tables import create_small_dataframe

FILES_PER_BATCH = 1000
# Sentinel ID for the empty batch used only to derive a summary's schema. Nothing is written for it.
NO_BATCH = -1

# By default, Spark ignores files more than a week older than the newest file it has read.
_MAX_FILE_AGE = "36500d"
_RELEASE_GLOB = "rows-*"


class FileFeed:
    """A file stream over one raw table, plus the working folder of the streaming job ``name``."""

    def __init__(
        self,
        raw: RawTables,
        table: str,
        out_dir: str | None,
        name: str,
        files_per_batch: int,
    ):
        raw.require([table])
        self.spark = raw.spark
        self._raw = raw
        self._files_per_batch = files_per_batch
        self.folder = join_path(resolve_output_folder(raw.spark, out_dir), name)
        self._released = join_path(self.folder, "released")
        # A file stream accepts a literal path only for a folder, but a glob pattern can also match a single file.
        pattern = join_path(escape_glob(raw.data_dir), f"{{{table}}}.parquet")
        self.rows = self._stream(pattern, raw_schema(table))

    def table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return the keyed table ``name`` in this job's working folder."""
        return KeyedTable(self.spark, join_path(self.folder, name), keys)

    def drain(self, writer: DataStreamWriter) -> None:
        """Run ``writer`` from its checkpoint until all available files are processed."""
        writer = writer.option("checkpointLocation", join_path(self.folder, "progress"))
        writer.trigger(availableNow=True).start().awaitTermination()

    def maintain(
        self,
        summary_table: KeyedTable,
        input_df: DataFrame,
        aggregate_batch: Callable[[DataFrame, int], DataFrame],
        merge_aggregates: Callable[[DataFrame], DataFrame],
        pending_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Merge each new micro-batch into ``summary_table`` and return its contents.

        ``input_df`` is ``self.rows`` projected to the required columns, since Spark cannot prune columns
        through ``foreachBatch``. ``aggregate_batch`` maps a batch and its ID to partial aggregates.
        ``merge_aggregates`` reduces these, and its own earlier output, to one row per key. To defer rows
        until their race arrives, pass the ``pending_keys`` that uniquely identify a row. The result is
        empty if the feed has no files.
        """
        pending_table = self.table("parked", pending_keys)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if pending_keys:
                batch_df = self._without_unknown_races(
                    batch_df, pending_table, batch_id
                )
            updates_df = merge_aggregates(aggregate_batch(batch_df, batch_id))
            if batch_id > 0:
                updates_df = checkpoint_dataframe(updates_df)
                updates_df = merge_aggregates(
                    updates_df.unionByName(
                        summary_table.read(batch_id - 1, matching=updates_df)
                    )
                )
            summary_table.upsert(updates_df, batch_id)

        requeued_df = self._stream(
            join_path(escape_glob(self._released), _RELEASE_GLOB), input_df.schema
        )
        writer = (
            input_df.union(requeued_df) if pending_keys else input_df
        ).writeStream.foreachBatch(upsert_batch)
        self.drain(writer)
        if pending_table.version() >= 0 and self._release(pending_table):
            self.drain(writer)
        if summary_table.version() < 0:
            return merge_aggregates(
                aggregate_batch(
                    create_small_dataframe(self.spark, [], input_df.schema.toDDL()),
                    NO_BATCH,
                )
            )
        return summary_table.read()

    def _stream(self, pattern: str, schema: StructType | str) -> DataFrame:
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self._files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        return reader.schema(schema).parquet(pattern)

    def _without_unknown_races(
        self, batch_df: DataFrame, pending_table: KeyedTable, batch_id: int
    ) -> DataFrame:
        """Defer rows with an unknown race to ``pending_table`` and return the rest.

        Filters on the stored pending rows, so a replay skips the same rows even if their race has since arrived.
        """
        unmatched_df = lookup_by_id(
            batch_df,
            self._raw.replacing(results=batch_df),
            self._raw.races.select("race_id"),
            "anti",
        )
        pending_df = pending_table.upsert(
            unmatched_df.dropDuplicates(pending_table.keys), batch_id
        )
        return lookup(
            batch_df,
            materialize_distinct_keys(pending_df, ["race_id"]),
            ["race_id"],
            "anti",
        )

    def _release(self, pending_table: KeyedTable) -> bool:
        """Requeue pending rows whose race has arrived, unless already requeued. Return whether any were written."""
        ready_df = lookup(
            pending_table.read(), self._raw.races.select("race_id"), ["race_id"], "semi"
        )
        if requeued_paths := glob_paths(self.spark, self._released, _RELEASE_GLOB):
            ready_df = ready_df.join(
                self.spark.read.schema(ready_df.schema).parquet(
                    *map(escape_glob, requeued_paths)
                ),
                pending_table.keys,
                "anti",
            )
        if ready_df.isEmpty():
            return False
        with staged_folder(
            self.spark, self._released, _RELEASE_GLOB.replace("*", uuid.uuid4().hex)
        ) as staging_path:
            ready_df.write.parquet(staging_path)
        return True


def deduplicate_across_batches(
    seen_table: KeyedTable, distinct_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the rows whose key did not appear in an earlier batch, and record them in ``seen_table``."""
    if batch_id > 0:
        distinct_df = checkpoint_dataframe(distinct_df)
        seen_df = seen_table.read(batch_id - 1, matching=distinct_df)
        distinct_df = lookup(
            distinct_df,
            seen_df.select(*seen_table.keys),
            seen_table.keys,
            "anti",
            NO_SKEW,
        )
    return (
        distinct_df
        if batch_id == NO_BATCH
        else seen_table.upsert(distinct_df, batch_id)
    )
