"""Jobs that process directories of CSV files delivered by local data providers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattscreen.operators import deliveries
from wattscreen.operators.features import positional_lags
from wattscreen.operators.grouping import deduplicate_by_key
from wattscreen.plans.residuals import publish_residual_screen
from wattscreen.plans.stages import publish_linked_panel
from wattscreen.runtime.scratch import materialise
from wattscreen.runtime.session import run_concurrently
from wattscreen.schema import PANEL_KEY
from wattscreen.sources.raw import DELIVERED_FILES
from wattscreen.sources.warehouse import Warehouse


def delivered_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected file and its field-to-header mapping for each delivery and year."""
    return deliveries.header_mapping(DELIVERED_FILES.read(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers added or removed in each yearly file relative to its delivery's first year."""
    return deliveries.header_drift(
        deliveries.yearly_headers(DELIVERED_FILES.read(spark, data_dir))
    )


def ingest_delivered_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one panel from all deliveries, as Parquet and CSV, and report the years with no readable rows."""
    warehouse = Warehouse(spark, output_dir)
    files = DELIVERED_FILES.read(spark, data_dir)

    def publish_panel() -> DataFrame:
        panel = warehouse.table("delivered_panel").publish(
            deliveries.delivered_panel(files)
        )
        warehouse.report("delivered_panel").publish(panel)
        return panel

    def report_unreadable_years() -> None:
        warehouse.report("unreadable_years").publish(deliveries.unreadable_years(files))

    return run_concurrently(spark, publish_panel, report_unreadable_years)[0]


def link_delivered_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the delivered panel enriched with deprivation data from each delivery's own lookups, if available."""
    warehouse = Warehouse(spark, output_dir)
    files = DELIVERED_FILES.read(spark, data_dir)
    return _publish_links(
        warehouse, files, lambda: materialise(deliveries.delivered_panel(files))
    )


def screen_residuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all deliveries and publish a single residual risk ranking of their postcode-years.

    Missing years, unusable files and missing lookups are reported and skipped without failing the job.
    """
    warehouse = Warehouse(spark, output_dir)
    files = DELIVERED_FILES.read(spark, data_dir)
    linked_df = _publish_links(
        warehouse,
        files,
        lambda: ingest_delivered_files(spark, data_dir, warehouse.root.path),
    )
    postcode_years = deduplicate_by_key(linked_df, [*deliveries.DELIVERY, *PANEL_KEY])
    lags = warehouse.table("delivered_lags").publish(
        positional_lags(postcode_years, within=deliveries.DELIVERY)
    )
    return publish_residual_screen(warehouse, lags, deliveries.DELIVERY)


def _publish_links(
    warehouse: Warehouse, files: DataFrame, store_panel: Callable[[], DataFrame]
) -> DataFrame:
    panel, lookups = run_concurrently(
        warehouse.spark,
        store_panel,
        lambda: materialise(deliveries.choose_lookups(files)),
    )
    warehouse.report("unusable_lookups").publish(deliveries.unusable_lookups(lookups))
    return publish_linked_panel(
        warehouse, deliveries.link_deliveries(panel, lookups), "delivered_linked_panel"
    )
