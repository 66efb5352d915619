"""Data skew detection: find hot keys that have more rows than one task should process.

Joins, group aggregates and lags take the resulting profile as their ``skew`` argument. ``NO_SKEW``
selects the plan with the fewest shuffles, a measured profile salts its hot keys, and ``None``
(unknown skew) selects a plan that tolerates undetected hot keys. All three return the same rows.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)

# Groups up to this size fit easily in one task, so they never count as skewed, even in a small table.
SMALL_GROUP_ROWS = 5_000

_BUCKETS_PER_TASK = 8
_SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class SkewProfile:
    """Salting parameters. ``pieces`` maps each hot hash bucket to its salt count; rows are salted by hashing ``row_id``."""

    pieces: Mapping[int, int] = field(default_factory=dict)
    buckets: int = 1
    row_id: str | None = None

    def own_piece(self, keys: Sequence[str]) -> Column:
        """Return the row's salt, which is always 0 unless its key is in a hot bucket."""
        return F.pmod(F.hash(self.row_id), self._piece_count(keys))

    def every_piece(self, keys: Sequence[str]) -> Column:
        """Replicate a row on the other side of the join once per salt value of its key."""
        return F.explode(F.sequence(F.lit(0), self._piece_count(keys) - 1))

    def _piece_count(self, keys: Sequence[str]) -> Column:
        salt_counts = F.create_map(
            *(F.lit(number) for item in self.pieces.items() for number in item)
        )
        return F.coalesce(salt_counts[_bucket(keys, self.buckets)], F.lit(1))


NO_SKEW = SkewProfile()


@dataclass(frozen=True)
class KeyCounts:
    """Row counts per hash bucket of a key (``sizes``) and the number of shuffle partitions (``tasks``)."""

    sizes: Mapping[int, int]
    tasks: int

    @property
    def total(self) -> int:
        """Total row count across all buckets."""
        return sum(self.sizes.values())

    def skew(self, row_id: str | None = None) -> SkewProfile:
        """Build a skew profile, returning ``NO_SKEW`` unless a key may exceed the average rows per task.

        A bucket has at least as many rows as any key in it, so no hot key is missed. There are fewer
        salts than buckets, so salting at most doubles a table with one row per key.
        """
        threshold = max(SMALL_GROUP_ROWS, self.total / self.tasks)
        salt_counts = {
            bucket: ceil(_SPLITS_PER_TASK * size / threshold)
            for bucket, size in self.sizes.items()
            if size > threshold
        }
        return (
            SkewProfile(salt_counts, _BUCKETS_PER_TASK * self.tasks, row_id)
            if salt_counts
            else NO_SKEW
        )


def count_keys(df: DataFrame, keys: Sequence[str]) -> KeyCounts:
    """Count rows per hash bucket in one scan, collecting only a few counts per task regardless of key cardinality."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return KeyCounts(
        dict(
            df.groupBy(_bucket(keys, _BUCKETS_PER_TASK * num_partitions))
            .count()
            .collect()
        ),
        num_partitions,
    )


def measure_skew(
    df: DataFrame, keys: Sequence[str], row_id: str | None = None
) -> SkewProfile:
    """Measure the skew of ``df`` on ``keys``. For salted joins, pass a ``row_id`` column that identifies rows."""
    skew = count_keys(df, keys).skew(row_id)
    if skew != NO_SKEW:
        _log.info(
            "%s has hot values in %d hash buckets; they will be split",
            ", ".join(keys),
            len(skew.pieces),
        )
    return skew


def _bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Return the hash bucket for ``keys``. A struct hashes like its fields, so keys may also be packed in a struct."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
