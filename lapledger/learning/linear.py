"""Linear model parameters and scoring with column expressions, independent of the training method."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.numbers import to_indicator, sigmoid
from lapledger.operators.scaling import Scaler
from lapledger.sources.folders import split_path, staged_folder
from lapledger.sources.tables import read_table, create_small_dataframe

INTERCEPT = "intercept"
SCORE_DECIMALS = 6

_MODEL_SCHEMA = "features array<string>, coefficients array<double>, intercept double"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and coefficients keyed by feature column."""

    coefficients: Mapping[str, float]
    intercept: float = 0.0

    @classmethod
    def from_weights(
        cls, features: Sequence[str], weights: Sequence[float]
    ) -> LinearModel:
        """Create a model from one weight per feature followed by the intercept."""
        return cls(
            dict(zip(features, map(float, weights[:-1]), strict=True)),
            float(weights[-1]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written to ``path`` by ``save``."""
        model_row = read_table(spark, path, _MODEL_SCHEMA).first()
        return cls.from_weights(
            model_row.features, [*model_row.coefficients, model_row.intercept]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its feature list, overwriting any existing model at ``path``."""
        model_rows = [
            (list(self.coefficients), list(self.coefficients.values()), self.intercept)
        ]
        with staged_folder(spark, *split_path(path)) as staging_path:
            create_small_dataframe(spark, model_rows, _MODEL_SCHEMA).write.parquet(
                staging_path
            )

    def terms(self) -> dict[str, float]:
        """Return the coefficients followed by the intercept, keyed by name."""
        return {**self.coefficients, INTERCEPT: self.intercept}

    def on_unscaled(self, scaler: Scaler) -> LinearModel:
        """Return the equivalent model for the original features, before ``scaler`` was applied."""
        slopes = {
            name: weight / scaler.spreads[name]
            for name, weight in self.coefficients.items()
        }
        offset = sum(
            slope * (scaler.centres[name] or 0.0) for name, slope in slopes.items()
        )
        return LinearModel(slopes, self.intercept - offset)

    def weighted_sum(self) -> Column:
        """Return the dot product of the features and coefficients, excluding the intercept."""
        return sum(
            (weight * F.col(name) for name, weight in self.coefficients.items()),
            F.lit(0.0),
        )

    def rounded_sum(self) -> Column:
        """Return the ranking score, rounded so floating-point error does not break ties."""
        return F.round(self.weighted_sum(), SCORE_DECIMALS)

    def log_odds(self) -> Column:
        """Return the log-odds; positive values favour class 1."""
        return self.weighted_sum() + self.intercept

    def probability(self) -> Column:
        """Return the probability of class 1."""
        return sigmoid(self.log_odds())

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``prob_1`` and binary ``prediction`` columns."""
        return df.withColumn("prob_1", self.probability()).withColumn(
            "prediction", to_indicator(F.col("prob_1") > 0.5)
        )
