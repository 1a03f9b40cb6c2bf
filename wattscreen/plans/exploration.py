"""Jobs that profile the panel and the features."""

from pyspark.sql import DataFrame, SparkSession

from wattscreen.operators import linking, profiling, quality
from wattscreen.operators.grouping import (
    filter_latest_period,
    union_all,
    union_with_source,
)
from wattscreen.plans import stages
from wattscreen.plans.views import Views
from wattscreen.runtime.scratch import materialise
from wattscreen.sources.warehouse import Warehouse

DESCRIBED_CHANGES = ("prior_total_change_percent", "prior_meter_change_percent")


def profile_stored_panel(warehouse: Warehouse) -> DataFrame:
    """Write the profiling reports for a published panel and return its overview."""
    panel = warehouse.table(stages.PANEL).read()
    reports = warehouse.publish_reports(
        panel_overview=lambda: profiling.panel_overview(panel),
        yearly_trends=lambda: profiling.yearly_trends(panel),
        outward_year_summary=lambda: profiling.summarise_areas_by_year(panel),
        total_consistency=lambda: quality.total_consistency(panel),
        top_consumers_latest_year=lambda: profiling.top_consumers(panel),
        consumption_histograms=lambda: profiling.consumption_histograms(panel),
    )
    return reports["panel_overview"]


def panel_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the panel, write all its profiling reports, and return its one-row overview."""
    warehouse = Warehouse(spark, output_dir)
    stages.publish_panel(warehouse, Views(spark, data_dir).panel)
    return profile_stored_panel(warehouse)


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national consumption per year with year-over-year changes."""
    return profiling.yearly_trends(
        materialise(Views(spark, data_dir).panel.drop("outward", "sector"))
    )


def england_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the England panel's rows, postcodes, LSOAs, meters and consumption per year."""
    return profiling.summarise_england_by_year(
        Views(spark, data_dir).counted_england_panel()
    )


def feature_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the features per target year, with counts and target and baseline statistics."""
    features = Views(spark, data_dir).features()
    return profiling.summarise_features_by_year(
        materialise(
            features.select(
                "target_year", "lsoa11cd", "target_total_kwh", "baseline_prediction_kwh"
            )
        )
    )


def linked_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, years and geographic coverage of the England panel and the features derived from it."""
    views = Views(spark, data_dir)
    overviews = {
        "build_england_panel": profiling.area_overview(
            views.counted_england_panel(), "year"
        ),
        "build_forecast_features": profiling.area_overview(
            views.features(), "target_year"
        ),
    }
    return union_with_source(overviews, "table_name")


def outward_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption by outward code and year."""
    return profiling.summarise_areas_by_year(Views(spark, data_dir).panel)


def distribution_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of positive mean consumption and of the change features before clipping."""
    views = Views(spark, data_dir)
    measure_dfs = (
        profiling.unpivot_measures(views.features(), DESCRIBED_CHANGES),
        profiling.unpivot_measures(views.panel, ["mean_kwh"]).filter("value > 0"),
    )
    return profiling.describe(
        materialise(union_all(measure_dfs)), ["mean_kwh", *DESCRIBED_CHANGES]
    )


def consumption_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histogram bin counts for consumption and meters over the full panel."""
    return profiling.consumption_histograms(
        materialise(Views(spark, data_dir).panel.select("mean_kwh", "meters"))
    )


def decile_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of mean consumption per deprivation decile in the latest year."""
    panel, directory, deprivation = Views(spark, data_dir).panel_and_lookups()
    linked_df = linking.link_deciles_with_counts(
        filter_latest_period(panel, "year"), directory, deprivation
    )
    return profiling.box_stats(linked_df, "mean_kwh", ["imd_decile", "year"])


def decile_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the England panel across deprivation deciles."""
    return profiling.decile_shares(Views(spark, data_dir).counted_england_panel())


def top_consumers_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 panel rows by total consumption in the latest year."""
    return profiling.top_consumers(Views(spark, data_dir).panel)


def approx_england_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postcode and area counts in the England panel using sketches (about 1% error)."""
    return profiling.estimate_distinct_areas(
        Views(spark, data_dir).counted_england_panel()
    )


def approx_outward_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of positive mean consumption per outward code and year."""
    positive_df = Views(spark, data_dir).panel.filter("mean_kwh > 0")
    return profiling.estimate_percentiles(positive_df, "mean_kwh", ["year", "outward"])
