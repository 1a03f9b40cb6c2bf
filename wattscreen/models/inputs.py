"""Feature and target column definitions for the models."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wattscreen.operators.features import LAGGED_MEASURES, LOGGED_MEASURES
from wattscreen.schema import PERCENT_CHANGE_COLUMNS


@dataclass(frozen=True)
class ModelInputs:
    """The column roles of a modelling table keyed by postcode and ``period``."""

    target: str
    baseline: str
    period: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    clipped: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All feature column names, before encoding."""
        return (*self.numeric, *self.categorical)

    def complete_rows(self, df: DataFrame) -> DataFrame:
        """Drop rows with a missing target or feature value."""
        return df.dropna(subset=[self.target, *self.names])


FORECAST_INPUTS = ModelInputs(
    target="target_total_kwh",
    baseline="lag1_total_kwh",
    period="target_year",
    numeric=(
        "target_year",
        "imd_score",
        "imd_decile",
        *LAGGED_MEASURES,
        *(f"log_{name}" for name in LOGGED_MEASURES),
        *PERCENT_CHANGE_COLUMNS,
        "lag1_mean_median_ratio",
    ),
    categorical=("rgncd", "ladcd"),
    clipped=PERCENT_CHANGE_COLUMNS,
)

# These features leak the target (it equals lag1_total + yoy_total), so they are suitable for
# same-year analysis but not for forecasting.
SAME_YEAR_INPUTS = ModelInputs(
    target="total_kwh",
    baseline="lag1_total",
    period="year",
    numeric=(
        "year",
        "meters",
        "mean_kwh",
        "median_kwh",
        "lag1_total",
        "lag2_total",
        "yoy_total",
        "imd_decile",
    ),
)
RESIDUAL_SCREEN_INPUTS = replace(
    SAME_YEAR_INPUTS,
    numeric=tuple(name for name in SAME_YEAR_INPUTS.numeric if name != "lag2_total"),
)

# Groups of forecast features that carry the same information, keyed by their published names.
INPUT_GROUPS = {
    "Previous-year total consumption": ("lag1_total_kwh", "log_lag1_total_kwh"),
    "Two-year lag total consumption": ("lag2_total_kwh", "log_lag2_total_kwh"),
    "Previous-year meter count": ("lag1_meters", "log_lag1_meters"),
    "Two-year lag meter count": ("lag2_meters", "log_lag2_meters"),
    "Historical mean consumption": ("lag1_mean_kwh", "lag2_mean_kwh"),
    "Historical median consumption": ("lag1_median_kwh", "lag2_median_kwh"),
    "Historical change indicators": PERCENT_CHANGE_COLUMNS,
    "Mean-to-median relationship": ("lag1_mean_median_ratio",),
    "Deprivation context": ("imd_score", "imd_decile"),
    "Geographical context": ("rgncd", "ladcd"),
    "Forecast year": ("target_year",),
}
