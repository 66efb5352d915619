"""A crash-safe Parquet table that supports upserts by key.

Each upsert writes only its own rows to a new versioned directory, then commits it with a marker
file. Readers skip uncommitted directories and take the latest version of each key. Committed
directories are immutable, so an interrupted job leaves the table unchanged and earlier versions
remain readable. Concurrent writers are not supported.

The cost of a batch scales with the batch size rather than the table size. Large parts are bucketed
by the first key column, so a lookup reads only the matching buckets. Deltas are compacted together,
and are merged into a new full snapshot only once they reach a significant fraction of its size.
"""

import logging
from collections.abc import Callable, Sequence
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.errors import InputError
from lapledger.operators.joins import broadcast_if_small, lookup, lookup_large
from lapledger.operators.skew import NO_SKEW
from lapledger.sources.folders import create_marker, join_path, glob_paths
from lapledger.sources.tables import read_table

_log = logging.getLogger(__name__)

# Compact after this many upserts; rewrite the snapshot if the deltas reach this fraction of its rows.
MAX_OPEN_CHANGES, REWRITE_SHARE = 16, 0.25
# Approximate shuffle partitions per bucket. The session's partition count is a proxy for data size.
PARTITIONS_PER_BUCKET = 16

_SEAL = "_SEALED"
_BUCKET = "key_bucket"
_CHANGES = "changes"
_FULL = "full"
_MERGED = "merged"


class _Part(NamedTuple):
    version: int
    kind: str
    buckets: int = 1


class KeyedTable:
    """A versioned table stored at ``path``, with ``keys`` as its unique, non-null primary key.

    If the table is not queried by key, set ``bucketed=False`` to avoid shuffling each full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_open_changes: int = MAX_OPEN_CHANGES,
        bucketed: bool = True,
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self._max_open_changes = max_open_changes
        self._bucketed = bucketed
        self._schema = None

    def version(self) -> int:
        """Return the latest committed version (starting at 0), or -1 if there is none."""
        return max((part.version for part in self._sealed_parts()), default=-1)

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally filtered to the keys in ``matching``.

        ``matching`` must have unique keys. It is read more than once, so it should be checkpointed.
        """
        parts = self._live_parts(version)
        if not parts:
            raise InputError(f"no finished table at {self.path}")
        keys_df = (
            None
            if matching is None
            else broadcast_if_small(matching.select(*self.keys))
        )

        @cache
        def get_matching_buckets(buckets: int) -> list[int]:
            return [
                bucket
                for (bucket,) in matching.select(self._bucket(buckets))
                .distinct()
                .collect()
            ]

        def load_part(part: _Part) -> DataFrame:
            if keys_df is None:
                return self._load(part)
            df = self._load(
                part, get_matching_buckets(part.buckets) if part.buckets > 1 else None
            )
            return lookup(df, keys_df, self.keys, "semi", NO_SKEW).select(*df.columns)

        base_part, *delta_parts = parts
        if not delta_parts:
            return load_part(base_part)
        updates_df = self._latest_of(delta_parts, load_part)
        unchanged_df = lookup(
            load_part(base_part),
            updates_df.select(*self.keys),
            self.keys,
            "anti",
            NO_SKEW,
        )
        return updates_df.select(*self._schema.names).unionByName(unchanged_df)

    def read_beside(self, version: int, columns: Sequence[str], name: str) -> DataFrame:
        """Return the latest rows with a struct column ``name`` holding their ``columns`` as of ``version``.

        The struct is null for rows inserted after ``version``.
        """
        old_parts = self._live_parts(version)
        live_parts = self._live_parts()
        old_struct = F.struct(*columns).alias(name)
        old_df = self.read(version)
        if live_parts == old_parts:
            return old_df.select("*", old_struct)
        if live_parts[: len(old_parts)] != old_parts:
            return lookup_large(
                self.read(),
                old_df.select(*self.keys, old_struct),
                self.keys,
                "left",
                NO_SKEW,
            )
        # Only deltas were added since that version, so one join both applies them and attaches the old values.
        value_cols = [column for column in old_df.columns if column not in self.keys]
        updates_df = self._latest_of(
            live_parts[len(old_parts) :], self._load
        ).withColumn("_changed", F.lit(True))
        updates_df = updates_df.withColumnsRenamed(
            {column: f"_new_{column}" for column in value_cols}
        )
        latest_exprs = {
            c: F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c))
            for c in value_cols
        }
        joined_df = old_df.withColumn("_known", F.lit(True)).join(
            updates_df.hint("merge"), self.keys, "full"
        )
        return joined_df.withColumns(
            {**latest_exprs, name: F.when(F.col("_known"), old_struct)}
        ).select(*old_df.columns, name)

    def replace(self, df: DataFrame) -> int:
        """Replace the table contents with ``df`` and return the new version."""
        return self._store(self.version() + 1, _FULL, df).version

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows as stored.

        Streaming jobs pass their batch ID as ``version`` to make batch replays idempotent.
        """
        latest = self.version()
        version = latest + 1 if version is None else version
        if version not in (latest, latest + 1):
            raise InputError(
                f"{self.path} is at version {latest}, so version {version} belongs to another history"
            )
        if version > latest:
            written_part = self._store(version, _CHANGES if version else _FULL, df)
        else:
            written_part = next(
                part for part in self._sealed_parts() if part.version == version
            )
        if len(live_parts := self._live_parts()) > self._max_open_changes:
            base_count, *delta_counts = (
                self._load(part).count() for part in live_parts
            )
            if sum(delta_counts) < REWRITE_SHARE * base_count:
                self._store(
                    version, _MERGED, self._latest_of(live_parts[1:], self._load)
                )
            else:
                self._store(version, _FULL, self.read())
        return self._load(written_part)

    def superseded_folders(self, min_version: int) -> list[str]:
        """List directories not needed by ``min_version`` or later, for the caller's retention policy to delete.

        A streaming job needs the version before its latest to replay a batch.
        """
        required_parts = self._live_parts(min_version)
        obsolete_parts = (
            part
            for part in self._sealed_parts()
            if part.version < min_version and part not in required_parts
        )
        return list(map(self._folder, obsolete_parts))

    def _latest_of(
        self, delta_parts: Sequence[_Part], load_part: Callable[[_Part], DataFrame]
    ) -> DataFrame:
        if len(delta_parts) == 1:
            return load_part(delta_parts[0])
        versioned_dfs = (
            load_part(part).withColumn("_version", F.lit(part.version))
            for part in delta_parts
        )
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        ranked_df = reduce(DataFrame.unionByName, versioned_dfs).withColumn(
            "_age", version_rank
        )
        return ranked_df.filter("_age = 1").drop("_age", "_version")

    def _sealed_parts(self) -> list[_Part]:
        split_names = (
            marker.split("/")[-2].split("-")
            for marker in glob_paths(self.spark, self.path, f"*/{_SEAL}")
        )
        return sorted(
            _Part(int(version), kind, *map(int, buckets))
            for version, kind, *buckets in split_names
        )

    def _live_parts(self, version: int | None = None) -> list[_Part]:
        """Return the latest full snapshot, the latest compacted delta after it, and any subsequent deltas."""
        live_parts = []
        for part in self._sealed_parts():
            if version is None or part.version <= version:
                live_parts = [
                    *{_FULL: [], _MERGED: live_parts[:1], _CHANGES: live_parts}[
                        part.kind
                    ],
                    part,
                ]
        return live_parts

    def _folder(self, part: _Part) -> str:
        return join_path(
            self.path,
            f"{part.version:010d}-{part.kind}"
            + f"-{part.buckets}" * (part.buckets > 1),
        )

    def _bucket(self, buckets: int) -> Column:
        """Compute the bucket ID, hashing the first key as a string so it is consistent across integer types."""
        return F.pmod(
            F.xxhash64(F.col(self.keys[0]).cast("string")), F.lit(buckets)
        ).cast("int")

    def _store(self, version: int, kind: str, df: DataFrame) -> _Part:
        buckets = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            // PARTITIONS_PER_BUCKET
        )
        part = _Part(
            version,
            kind,
            1 if kind == _CHANGES or not self._bucketed else max(buckets, 1),
        )
        folder = self._folder(part)
        _log.info("writing %s", folder)
        if part.buckets == 1:
            df.write.mode("overwrite").parquet(folder)
        else:
            bucketed_df = df.withColumn(_BUCKET, self._bucket(buckets)).hint(
                "rebalance", _BUCKET
            )
            bucketed_df.write.mode("overwrite").partitionBy(_BUCKET).parquet(folder)
            if not glob_paths(self.spark, folder, f"{_BUCKET}=*"):
                # An empty partitioned write produces no data files, so write one for readers to infer the schema.
                df.limit(0).write.parquet(join_path(folder, f"{_BUCKET}=0"))
        create_marker(self.spark, join_path(folder, _SEAL))
        self._schema = df.schema
        return part

    def _load(self, part: _Part, buckets: Sequence[int] | None = None) -> DataFrame:
        df = read_table(self.spark, self._folder(part), self._schema)
        df = (df if buckets is None else df.filter(F.col(_BUCKET).isin(buckets))).drop(
            _BUCKET
        )
        self._schema = df.schema
        return df
