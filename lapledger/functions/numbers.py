"""Numeric column expressions: indicators, ratios, binning and deterministic random values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allow for floating-point error so boundary values are classified consistently across engines.
EDGE_TOLERANCE = 1e-9

_MANTISSA_BITS = 53


def to_indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def recode(value: Column, old_code: int, new_code: int) -> Column:
    """Replace ``old_code`` with ``new_code``, leaving other values unchanged."""
    return F.when(value == old_code, new_code).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def bin_index(
    value: Column, low: Column | float, high: Column | float, num_bins: int
) -> Column:
    """Return the zero-based equal-width bin index of a value in ``[low, high]``. The last bin includes ``high``."""
    raw_index = F.floor(num_bins * (value - low) / (high - low) + EDGE_TOLERANCE)
    return F.when(
        value.isNotNull(), F.least(raw_index, F.lit(num_bins - 1)).cast("int")
    )


def differs(left: Column, right: Column, tolerance: float = EDGE_TOLERANCE) -> Column:
    """Check whether two numbers differ by more than ``tolerance`` or exactly one is null."""
    return F.coalesce(F.abs(left - right) > tolerance, left.isNull() != right.isNull())


def deterministic_uniform(key_cols: Sequence[str], seed: int) -> Column:
    """Return a uniform value in ``[0, 1)`` that depends only on the seed and the key columns.

    ``rand`` depends on partitioning and row order, so it would move rows between training and
    test sets when a task is retried or the table is rewritten. Hashing keeps the split stable.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)
