"""Jobs that clean and join the raw tables and build the features."""

from pyspark.sql import DataFrame, SparkSession

from wattscreen.operators import cleaning, linking
from wattscreen.plans import stages
from wattscreen.plans.views import Views
from wattscreen.runtime.scratch import all_materialised
from wattscreen.sources.warehouse import Warehouse


def build_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the yearly files as one typed postcode-by-year panel, dropping subtotals and keeping duplicates."""
    return stages.publish_panel(
        Warehouse(spark, output_dir), Views(spark, data_dir).panel
    )


def prepare_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the postcode directory as a narrow lookup in the panel's postcode format, plus its England subset."""
    return stages.publish_directory(
        Warehouse(spark, output_dir), Views(spark, data_dir).directory
    )


def prepare_deprivation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the deprivation snapshot as a typed LSOA lookup table."""
    return stages.publish_deprivation(
        Warehouse(spark, output_dir), Views(spark, data_dir).deprivation
    )


def build_england_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the panel's England rows with geography and deprivation data, the base table for all modelling."""
    with all_materialised(Views(spark, data_dir).panel_and_lookups()) as cleaned_dfs:
        return stages.publish_england_panel(Warehouse(spark, output_dir), *cleaned_dfs)


def attach_deprivation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full panel enriched with deprivation data where available, and report the match rate."""
    with all_materialised(Views(spark, data_dir).panel_and_lookups()) as cleaned_dfs:
        return stages.publish_linked_panel(
            Warehouse(spark, output_dir), linking.link_all_countries(*cleaned_dfs)
        )


def build_forecast_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each English postcode-year with its target and two consecutive years of history."""
    return stages.publish_features(
        Warehouse(spark, output_dir), Views(spark, data_dir).england_postcode_years()
    )


def positional_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postcode-years for all countries with their two lagged totals, regardless of gaps between years."""
    return Views(spark, data_dir).positional_lags()


def postcode_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw postcode variant with both normalised formats, to show where the choice of format matters."""
    return cleaning.postcode_variants(Views(spark, data_dir).raw_consumption)
