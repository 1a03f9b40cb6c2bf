"""Data quality jobs for each pipeline stage, from the raw files to the feature table."""

from pyspark.sql import DataFrame, SparkSession

from wattscreen.models.inputs import FORECAST_INPUTS
from wattscreen.operators import quality, reconciliation
from wattscreen.operators.grouping import union_with_source
from wattscreen.plans.views import Views
from wattscreen.runtime.scratch import materialise
from wattscreen.schema import FEATURE_KEY, PANEL_KEY


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by cleaning and the remaining data quality issues per year."""
    return quality.cleaning_audit(Views(spark, data_dir).raw_consumption)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting keys in the output of each preparation job."""
    views = Views(spark, data_dir)
    panel, directory, deprivation = views.panel_and_lookups()
    reports = {
        "build_panel": quality.key_audit(panel, PANEL_KEY),
        "prepare_directory": quality.key_audit(directory, ["postcode"]),
        "prepare_deprivation": quality.key_audit(deprivation, ["lsoa11cd"]),
        "build_england_panel": quality.count_duplicate_keys(
            views.england_postcode_years(), PANEL_KEY
        ),
        "build_forecast_features": quality.key_audit(views.features(), FEATURE_KEY),
    }
    return union_with_source(reports, "table_name")


def missing_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the panel, the England panel and the feature table."""
    views = Views(spark, data_dir)
    tables = {
        "build_england_panel": views.counted_england_panel(),
        "build_forecast_features": views.features(),
        "build_panel": views.panel,
    }
    return union_with_source(
        {name: quality.missing_values(df) for name, df in tables.items()}, "table_name"
    )


def total_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reported total with the meter count times mean consumption."""
    measures = Views(spark, data_dir).panel.select("meters", "total_kwh", "mean_kwh")
    return quality.total_consistency(materialise(measures))


def directory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct codes in the postcode directory, per country and for the England lookup."""
    return quality.directory_profile(Views(spark, data_dir).directory)


def deprivation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile areas, districts and score range per decile. Deciles should be equal in size and not overlap."""
    return quality.deprivation_profile(Views(spark, data_dir).deprivation)


def validate_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the features for each target year are valid training input."""
    return quality.audit_model_inputs(
        Views(spark, data_dir).features(), FORECAST_INPUTS.names
    )


def linkage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the match rate of the join from the England lookup to the deprivation lookup."""
    views = Views(spark, data_dir)
    return reconciliation.linkage_coverage(views.directory, views.deprivation)


def panel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the panel by country, including rows with no match in the postcode directory."""
    views = Views(spark, data_dir)
    return reconciliation.panel_by_country(views.panel, views.directory)


def reconcile_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and postcodes per stage and year to show where they are dropped or duplicated."""
    views = Views(spark, data_dir)
    tables = views.panel_and_lookups()
    return reconciliation.stage_counts(views.raw_consumption, *tables, views.features())


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each outward code's published subtotal against the sum of its postcode rows."""
    return reconciliation.subtotal_gaps(Views(spark, data_dir).raw_consumption)
