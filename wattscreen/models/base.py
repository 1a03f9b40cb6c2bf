"""Forecaster and model interfaces required for backtesting, and a naive baseline."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, when

from wattscreen.models.inputs import ModelInputs

RAW_PREDICTION = "raw_prediction_kwh"

FeatureGroups = Mapping[str, Sequence[str]]


class Model(ABC):
    """A fitted forecasting model."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``RAW_PREDICTION``, which may be negative. Rows must have no missing features."""

    def predict_swapped(self, paired_df: DataFrame, groups: FeatureGroups) -> DataFrame:
        """Predict each row once per feature group, replacing that group's features with their ``donor_<name>`` values.

        The ``shuffled`` column holds the group name, and is null for an additional prediction on the unchanged row.
        The groups' feature columns are dropped from the result.
        """
        variants_df = paired_df.withColumn("shuffled", explode(lit([*groups, None])))
        swapped_cols = {
            name: when(col("shuffled") == group, col(f"donor_{name}")).otherwise(
                col(name)
            )
            for group, feature_names in groups.items()
            for name in feature_names
        }
        return self.predict(variants_df.withColumns(swapped_cols)).drop(*swapped_cols)

    def facts(self) -> dict[str, int]:
        """Return fit statistics for the backtest report."""
        return {}


class Forecaster(ABC):
    """A forecasting method with its hyperparameters."""

    @abstractmethod
    def fit(self, train_df: DataFrame, inputs: ModelInputs) -> Model:
        """Fit a model on rows with no missing target or features."""

    def with_core_share(self, share: float) -> "Forecaster":
        """Return this forecaster configured for a concurrent fit that gets only the given share of the cores."""
        return self


def with_non_negative_forecast(predictions_df: DataFrame) -> DataFrame:
    """Add ``prediction_kwh``, the raw prediction floored at zero because consumption cannot be negative."""
    return predictions_df.withColumn(
        "prediction_kwh", greatest(RAW_PREDICTION, lit(0.0))
    )


@dataclass(frozen=True)
class ColumnModel(Model):
    """A model that returns one of its input columns as the prediction."""

    column: str

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(RAW_PREDICTION, col(self.column))


class Baseline(Forecaster):
    """A naive forecaster that predicts the previous year's value, used as the benchmark for all other methods."""

    def fit(self, train_df: DataFrame, inputs: ModelInputs) -> Model:
        return ColumnModel(inputs.baseline)
