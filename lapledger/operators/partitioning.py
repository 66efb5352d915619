"""Co-partition tables so a chain of joins, aggregates and windows with a shared leading key shuffles each once.

Spark reshuffles both sides of a join unless they are hash-partitioned by all join keys, so joins on
(a, b), (a, c) and (a) shuffle the wide rows three times. It skips the shuffle when both sides are
partitioned by the same explicit partition id, as long as that id is one of the join keys.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.skew import NO_SKEW, count_keys

# Spark does not coalesce explicit partitions, so small tables start with only a few.
MIN_PARTITION_ROWS = 100_000
# Maximum rows per partition for a shuffled hash join, which avoids sorting but cannot spill.
MAX_HASHED_ROWS = 500_000

_PARTITION_COLUMN = "_partition"


def co_partition(
    rows: DataFrame, tables: Sequence[DataFrame], key: str
) -> list[DataFrame]:
    """Co-partition ``rows`` and the ``tables`` to be joined to it by ``key``.

    Downstream operations avoid a shuffle if they take their keys from ``get_partition_local_keys``.
    If any input has a hot key, all inputs are returned unchanged.
    """
    counts = count_keys(
        reduce(DataFrame.union, (table.select(key) for table in (rows, *tables))), [key]
    )
    if counts.skew() != NO_SKEW:
        return [rows, *tables]
    num_partitions, join_strategy = (
        min(counts.tasks, ceil(counts.total / MIN_PARTITION_ROWS)),
        "merge",
    )
    if max(counts.sizes.values(), default=0) <= MAX_HASHED_ROWS:
        num_partitions, join_strategy = (
            max(num_partitions, ceil(counts.total / MAX_HASHED_ROWS), 2),
            "shuffle_hash",
        )

    def repartition_by_key(table: DataFrame) -> DataFrame:
        keyed_df = table.withColumn(
            _PARTITION_COLUMN, F.pmod(F.hash(key), F.lit(num_partitions))
        )
        return keyed_df.repartitionById(num_partitions, _PARTITION_COLUMN)

    return [
        repartition_by_key(rows),
        *(repartition_by_key(table).hint(join_strategy) for table in tables),
    ]


def is_co_partitioned(rows: DataFrame) -> bool:
    """Return whether ``rows`` has the partition id added by ``co_partition``, which also implies no hot keys."""
    return _PARTITION_COLUMN in rows.columns


def get_partition_local_keys(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return ``keys``, which must start with the shared key, plus the partition id column if ``rows`` has one.

    The id goes second, so rows sorted for a step with more keys need no re-sort for one with fewer.
    """
    return (
        [keys[0], _PARTITION_COLUMN, *keys[1:]]
        if is_co_partitioned(rows)
        else list(keys)
    )
