"""Feature scaling, either within groups or using statistics fitted on training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.groups import with_group_aggregates
from lapledger.operators.skew import SkewProfile


def min_max_scale_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Min-max scale each column to [0, 1] within its group.

    Nulls are preserved unless the group has a single distinct value, in which case all its rows get 0.
    """
    bounds = {f"_low_{name}": F.min(name) for name in columns} | {
        f"_high_{name}": F.max(name) for name in columns
    }

    def scale_column(name: str) -> Column:
        group_min = F.col(f"_low_{name}").cast("double")
        group_max = F.col(f"_high_{name}")
        return F.when(group_min == group_max, 0.0).otherwise(
            (F.col(name) - group_min) / (group_max - group_min)
        )

    with_bounds_df = with_group_aggregates(df, group_cols, bounds, skew)
    return with_bounds_df.withColumns(
        {name: scale_column(name) for name in columns}
    ).drop(*bounds)


@dataclass(frozen=True)
class Scaler:
    """Per-column scaling parameters that transform ``x`` to ``(x - centre) / spread``."""

    centres: dict[str, float | None]
    spreads: dict[str, float]

    @classmethod
    def standardising(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler for zero mean and unit population standard deviation. Constant columns are only centred."""
        moments = _compute_moments(train_df, columns, "stddev_pop")
        return cls(
            {name: moments[name].mean for name in columns},
            {name: moments[name].sd or 1.0 for name in columns},
        )

    @classmethod
    def unit_variance(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler for unit sample standard deviation, without centring. Constant columns scale to 0."""
        moments = _compute_moments(train_df, columns, "stddev_samp")
        return cls(
            dict.fromkeys(columns, 0.0),
            {name: moments[name].sd or float("inf") for name in columns},
        )

    def scaled(self, name: str, value: Column | None = None) -> Column:
        """Scale column ``name``, or ``value`` using that column's parameters. Return null if the training set was empty."""
        value = F.col(name) if value is None else value
        return (value - F.lit(self.centres[name]).cast("double")) / self.spreads[name]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column in ``df`` with its scaled values."""
        return df.withColumns({name: self.scaled(name) for name in self.centres})


def _compute_moments(df: DataFrame, columns: Sequence[str], stddev_func: str):
    """Compute each column's mean and standard deviation. Detect constants by min = max to avoid rounding error."""
    return df.selectExpr(
        *(
            f"IF(min(`{name}`) = max(`{name}`), struct(double(min(`{name}`)) AS mean, 0D AS sd), "
            f"struct(avg(`{name}`) AS mean, {stddev_func}(`{name}`) AS sd)) AS `{name}`"
            for name in columns
        )
    ).first()
