"""Many-to-one joins that tolerate skewed join keys.

Races, drivers and constructors all grow with the data, so a table is broadcast only when Spark's size
estimate, a row count or a limit shows it is small. Otherwise both sides are shuffled, and hot keys
are either salted or split by adaptive query execution (AQE).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.skew import NO_SKEW, SkewProfile, measure_skew
from lapledger.sources.folders import checkpoint_dataframe

# With a few numeric columns per key, this roughly matches Spark's auto-broadcast threshold.
MAX_BROADCAST_KEYS = 200_000

# Larger key sets are broadcast as a Bloom filter of at most this many 64-bit words.
FILTER_WORDS = 400_000

_EXTRA_KEY_COLUMN = "_extra_key"


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join ``df`` to a ``table`` that has at most one row per key: ``left``, ``inner``, ``semi`` or ``anti``.

    If the ``skew`` of ``df`` is unknown, it is left to AQE. AQE splits a skewed join only if both
    sides come directly from a shuffle and no later step relies on its partitioning, so an extra join
    key is added. AQE uses compressed sizes and underestimates partitions with many identical rows;
    measure the skew where those can occur.
    """
    if skew == NO_SKEW:
        return df.join(table, list(keys), how)
    left_key, right_key = (
        (F.col(keys[0]),) * 2
        if skew is None
        else (skew.own_piece(keys), skew.every_piece(keys))
    )
    joined_df = df.withColumn(_EXTRA_KEY_COLUMN, left_key).join(
        table.withColumn(_EXTRA_KEY_COLUMN, right_key), [*keys, _EXTRA_KEY_COLUMN], how
    )
    return joined_df.drop(_EXTRA_KEY_COLUMN)


def salted_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str, row_id_column: str
) -> DataFrame:
    """Measure the skew of the materialized ``df`` and run a ``lookup``, salting hot keys by ``row_id_column``."""
    skew = measure_skew(df, keys, row_id_column)
    return lookup(df, table, keys, how, None if skew == NO_SKEW else skew)


def lookup_large(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str, skew: SkewProfile
) -> DataFrame:
    """Run a sort-merge ``lookup`` on a table with about as many rows as ``df``, which is never worth broadcasting.

    Spark would decide by file size, but a table of small numbers is twenty times larger in memory.
    """
    return lookup(df, table.hint("merge"), keys, how, skew)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark will auto-broadcast ``table``, which makes hot keys harmless. Does not trigger a job."""
    size_in_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_in_bytes))
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def lookup_for_small_input(
    small_df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup`` for an input bounded by a limit. ``table`` is scanned but never shuffled."""
    matched_df = table.join(F.broadcast(small_df.select(*keys)), list(keys), "semi")
    return small_df.join(F.broadcast(matched_df), list(keys), "left")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``, deduplicating its keys before the shuffle."""
    return lookup(df, other.select(*keys).distinct(), keys, "semi")


def broadcast_if_small(keys_df: DataFrame, most: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Count the materialized ``keys_df`` and add a broadcast hint if it has no more than ``most`` rows.

    A large table filtered by the keys of a small batch is then scanned but not shuffled.
    """
    return F.broadcast(keys_df) if keys_df.count() <= most else keys_df


def materialize_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint the distinct keys of ``df`` for filtering large tables, with a broadcast hint if small."""
    return broadcast_if_small(checkpoint_dataframe(df.select(*keys).distinct()))


class SparseLookupTable:
    """A checkpointed table with one row per ``key``, for lookups in which most rows have no match.

    Tables of up to ``most`` rows are broadcast. For larger ones, a bounded Bloom filter is broadcast and
    only rows that pass it are shuffled for the exact join. The key must have the same type on both sides.
    """

    def __init__(self, table: DataFrame, key: str, most: int = MAX_BROADCAST_KEYS):
        self._table = checkpoint_dataframe(table)
        self._key = key
        self._filter = None
        self._word = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)).alias("_word")
        self._bits = F.expr(
            " | ".join(
                f"shiftleft(1L, int(xxhash64({key}, {seed}) & 63))" for seed in range(3)
            )
        )
        if self._table.count() > most:
            self._filter = checkpoint_dataframe(
                self._table.groupBy(self._word).agg(F.bit_or(self._bits).alias("_bits"))
            )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all matching rows of ``df`` without a shuffle. May include false positives."""
        return (
            self.lookup(df, "semi")
            if self._filter is None
            else self._screened(df, passed=True)
        )

    def lookup(
        self, df: DataFrame, how: str, skew: SkewProfile | None = None
    ) -> DataFrame:
        """Return the same rows as the ``lookup`` function. A ``left`` or ``anti`` join may scan ``df`` twice."""
        if self._filter is None:
            return lookup(df, F.broadcast(self._table), [self._key], how, NO_SKEW)
        joined_df = lookup(
            self._screened(df, passed=True), self._table, [self._key], how, skew
        )
        if how in ("inner", "semi"):
            return joined_df
        return joined_df.unionByName(
            self._screened(df, passed=False), allowMissingColumns=True
        )

    def _screened(self, df: DataFrame, passed: bool) -> DataFrame:
        with_bits_df = df.select("*", self._word).join(
            F.broadcast(self._filter), "_word", "left"
        )
        might_contain = F.col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return with_bits_df.filter(might_contain if passed else ~might_contain).drop(
            "_word", "_bits"
        )
