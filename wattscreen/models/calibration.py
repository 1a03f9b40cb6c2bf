"""Prediction intervals calibrated on earlier years' residuals and evaluated on the final year."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wattscreen.operators.intervals import Calibration, calibrate, flag_anomalies
from wattscreen.operators.joins import join_one_to_one
from wattscreen.operators.risk import (
    SCORED_COLUMNS,
    ScoringRules,
    fit_scales,
    score_forecasts,
)
from wattscreen.schema import (
    PERCENT_CHANGE_COLUMNS,
    CONTEXT_COLUMNS,
    FEATURE_KEY,
    SCORING_YEAR,
)

FORECAST_VALUES = ("actual_kwh", "baseline_prediction_kwh", "prediction_kwh")
FULL_CONTEXT = (*CONTEXT_COLUMNS, *PERCENT_CHANGE_COLUMNS)
# The only feature columns that the scoring rules require.
SCORING_CONTEXT = (*FEATURE_KEY, "imd_decile", "prior_total_change_percent")


@dataclass(frozen=True)
class CalibratedForecasts:
    """Out-of-sample forecasts for several target years, with an interval threshold calibrated on all but the last."""

    forecasts: DataFrame
    test_year: int
    calibration: Calibration

    @classmethod
    def fit(
        cls, forecasts_df: DataFrame, test_year: int = SCORING_YEAR
    ) -> "CalibratedForecasts":
        """Calibrate on the pooled residuals of the years before ``test_year``."""
        return cls(
            forecasts_df,
            test_year,
            calibrate(forecasts_df.filter(f"target_year < {test_year}")),
        )

    @property
    def test_forecasts(self) -> DataFrame:
        """The forecasts for the test year."""
        return self.forecasts.filter(f"target_year = {self.test_year}")

    @property
    def flagged(self) -> DataFrame:
        """The test-year forecasts with prediction intervals and anomaly flags."""
        return flag_anomalies(self.test_forecasts, self.calibration.threshold)

    def fit_rules(self) -> ScoringRules:
        """Build scoring rules from the calibrated threshold and risk scales fitted on the test year."""
        scales = fit_scales(self.flagged)
        return ScoringRules(
            self.calibration.threshold, scales.drop_scale, scales.decline_scale
        )

    def scores(self) -> DataFrame:
        """Score the test year using its fitted rules, keeping whichever context columns are available."""
        scored_df = score_forecasts(self.test_forecasts, self.fit_rules())
        return scored_df.select(
            *(name for name in SCORED_COLUMNS if name in scored_df.columns)
        )

    def by_role(self) -> DataFrame:
        """Return all forecasts with their role and the threshold. Only the held-out test rows have an interval."""
        is_test = f"target_year = {self.test_year}"
        threshold = self.calibration.threshold
        return flag_anomalies(
            self.forecasts.withColumn("threshold", lit(threshold)), threshold
        ).selectExpr(
            *FEATURE_KEY,
            f"if({is_test}, 'test', 'calibration') AS role",
            "imd_decile",
            *FORECAST_VALUES,
            "threshold",
            *(
                f"if({is_test}, {name}, NULL) AS {name}"
                for name in ("lower_90_kwh", "upper_90_kwh", "anomaly_type")
            ),
        )


def with_feature_context(
    backtest_df: DataFrame,
    features_df: DataFrame,
    columns: Sequence[str] = FULL_CONTEXT,
) -> DataFrame:
    """Join feature columns to backtest forecasts: by default geography, deprivation and unclipped prior changes."""
    forecasts_df = backtest_df.selectExpr(
        "postcode", "test_year AS target_year", *FORECAST_VALUES
    )
    context_df = features_df.select(*dict.fromkeys([*FEATURE_KEY, *columns]))
    return join_one_to_one(
        forecasts_df,
        context_df,
        FEATURE_KEY,
        ("The forecast table", "The feature table"),
    )
