"""Lazy views of the cleaned and joined tables for a data directory, for jobs that do not persist them."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattscreen.models.calibration import (
    FORECAST_VALUES,
    FULL_CONTEXT,
    SCORING_CONTEXT,
    CalibratedForecasts,
)
from wattscreen.operators import cleaning, linking
from wattscreen.operators.features import (
    build_forecast_features,
    history_years,
    positional_lags,
    with_baseline_forecast,
)
from wattscreen.operators.grouping import distinct_years
from wattscreen.runtime.scratch import materialise
from wattscreen.runtime.session import run_concurrently
from wattscreen.schema import TARGET_YEARS, TEST_YEARS
from wattscreen.sources.raw import DEPRIVATION, DIRECTORY, ELECTRICITY


@dataclass(frozen=True)
class Views:
    """Derives each table on demand from the raw Parquet tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def raw_consumption(self) -> DataFrame:
        """The union of the raw yearly consumption files."""
        return ELECTRICITY.read(self.spark, self.data_dir)

    @cached_property
    def years(self) -> list[int]:
        """The years for which a consumption file exists."""
        return distinct_years(self.raw_consumption, "file_year")

    @cached_property
    def panel(self) -> DataFrame:
        """The postcode-by-year panel."""
        return cleaning.clean_consumption(self.raw_consumption)

    @cached_property
    def directory(self) -> DataFrame:
        """The cleaned postcode lookup, with only the required columns."""
        return cleaning.clean_directory(DIRECTORY.read(self.spark, self.data_dir))

    @cached_property
    def deprivation(self) -> DataFrame:
        """The typed deprivation lookup."""
        return cleaning.clean_deprivation(DEPRIVATION.read(self.spark, self.data_dir))

    def panel_and_lookups(self) -> list[DataFrame]:
        """Return the panel, directory and deprivation tables, listing their files concurrently."""
        return run_concurrently(
            self.spark,
            lambda: self.panel,
            lambda: self.directory,
            lambda: self.deprivation,
        )

    def counted_england_panel(self) -> DataFrame:
        """Return the England panel with join fan-out recorded in a ``copies`` column instead of duplicate rows."""
        return linking.link_england_counted(*self.panel_and_lookups())

    def england_postcode_years(self, years: Sequence[int] | None = None) -> DataFrame:
        """Return the England panel deduplicated by postcode and year, for the given years (default: all)."""
        return linking.england_postcode_years(
            *self.panel_and_lookups(), years or self.years
        )

    def features(self, target_years: Sequence[int] = TARGET_YEARS) -> DataFrame:
        """Build the feature table, reading only the years required for ``target_years``."""
        return build_forecast_features(
            self.england_postcode_years(history_years(target_years)), target_years
        )

    def positional_lags(self) -> DataFrame:
        """Build the simpler, row-based lag features for all countries."""
        return positional_lags(
            linking.all_postcode_years(*self.panel_and_lookups(), self.years)
        )

    def baseline_forecasts(
        self,
        target_years: Sequence[int] = TEST_YEARS,
        context: Sequence[str] = FULL_CONTEXT,
    ) -> DataFrame:
        """Return the previous year's total as the forecast, with scoring inputs and the ``context`` feature columns."""
        forecasts = with_baseline_forecast(self.features(target_years))
        selected_columns = {*SCORING_CONTEXT, *FORECAST_VALUES, *context}
        return forecasts.select(
            *(name for name in forecasts.columns if name in selected_columns)
        )

    def calibrated_baseline(
        self, context: Sequence[str] = FULL_CONTEXT
    ) -> CalibratedForecasts:
        """Calibrate the baseline's interval margin. The forecasts are materialised, so keep ``context`` minimal."""
        return CalibratedForecasts.fit(
            materialise(self.baseline_forecasts(context=context))
        )

    def baseline_scores(self, context: Sequence[str] = FULL_CONTEXT) -> DataFrame:
        """Compute risk scores for the latest year from the baseline forecast."""
        return self.calibrated_baseline(context).scores()
