"""The stages from raw rows to scores. Each publishes one table, with its checks and reports."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, histogram_numeric, lit

from wattscreen.functions.arithmetic import any_of
from wattscreen.operators import linking, profiling, quality, reconciliation
from wattscreen.operators.checks import require_no_violations, require_unique
from wattscreen.operators.features import build_forecast_features
from wattscreen.operators.grouping import MAX_YEARS, aggregate, union_with_source
from wattscreen.operators.risk import audit_scores
from wattscreen.runtime.scratch import cached, create_literal_df
from wattscreen.schema import FEATURE_KEY, PANEL_KEY, TARGET_YEARS
from wattscreen.sources.warehouse import Check, Warehouse

PANEL = "panel"
DIRECTORY = "directory"
ENGLAND_LOOKUP = "england_lookup"
DEPRIVATION = "deprivation"
ENGLAND_PANEL = "england_panel"
FEATURES = "features"
BASELINE_SCORES = "baseline_scores"

# Faults of a scored table that no gap in the source data can explain.
SCORING_ERROR_METRICS = (
    "duplicate_postcodes",
    "missing_predictions",
    "invalid_scores",
    "invalid_priority_flags",
    "invalid_intervals",
    "non_additive_scores",
)


def validate_row_counts(cleaned: DataFrame, stored: DataFrame) -> None:
    """Fail unless the stored panel has as many rows as were cleaned, in each year and in total."""
    counts = reconciliation.compare_counts(cleaned, stored, "year")
    require_no_violations(
        counts,
        col("difference") != 0,
        "The stored panel's rows differ from the cleaned rows",
    )


def observe_row_counts(cleaned: DataFrame) -> tuple[DataFrame, Check]:
    """The rows to write, and a ``require_same_counts`` for them that needs no second pass over the raw files."""
    counter = Observation()

    def check(stored: DataFrame) -> None:
        years = [(year, int(rows)) for year, rows in counter.get.get("years") or ()]
        validate_row_counts(
            create_literal_df(stored.sparkSession, years, "year int, copies bigint"),
            stored,
        )

    # With a bin for every value, a histogram is an exact count by value.
    return (
        cleaned.observe(
            counter, histogram_numeric("year", lit(MAX_YEARS)).alias("years")
        ),
        check,
    )


def publish_panel(warehouse: Warehouse, panel: DataFrame) -> DataFrame:
    """Store the panel by year; it replaces the earlier one only if no row went missing."""
    rows, check = observe_row_counts(panel)
    return warehouse.table(PANEL).publish(rows, "year", check)


def publish_directory(warehouse: Warehouse, directory: DataFrame) -> DataFrame:
    """Store the slim lookup, and the England lookup cut from it."""
    stored = warehouse.table(DIRECTORY).publish(directory)
    warehouse.table(ENGLAND_LOOKUP).publish(
        stored.filter("in_england").drop("in_england")
    )
    return stored


def publish_deprivation(warehouse: Warehouse, deprivation: DataFrame) -> DataFrame:
    """Store the deprivation lookup, and report its repeated areas, nulls and deciles."""
    stored = warehouse.table(DEPRIVATION).publish(deprivation)
    warehouse.publish_reports(
        deprivation_keys=lambda: quality.key_audit(stored, ["lsoa11cd"]),
        deprivation_missing_values=lambda: quality.missing_values(stored),
        deprivation_profile=lambda: quality.deprivation_profile(stored),
    )
    return stored


def publish_england_panel(
    warehouse: Warehouse, panel: DataFrame, directory: DataFrame, deprivation: DataFrame
) -> DataFrame:
    """Store the linked panel by year, and report whether linking lost or multiplied rows.

    The inputs are read several times, so they should be stored. Sorted files compress well, and a
    reader of one postcode can skip most of each.
    """
    linked = linking.link_england(panel, directory, deprivation)
    stored = warehouse.table(ENGLAND_PANEL).publish(
        linked, "year", sort_by=PANEL_KEY, codec="zstd"
    )

    def repeated_keys() -> DataFrame:
        audits = {
            ENGLAND_LOOKUP: quality.key_audit(
                linking.england_lookup(directory), ["postcode"]
            ),
            DEPRIVATION: quality.key_audit(deprivation, ["lsoa11cd"]),
            ENGLAND_PANEL: quality.key_audit(stored, PANEL_KEY),
        }
        # Without the count of conflicts, only the key columns are read.
        return union_with_source(audits, "table_name").drop("conflicting_keys")

    warehouse.publish_reports(
        england_panel_keys=repeated_keys,
        england_panel_size=lambda: reconciliation.compare_with_directory_match(
            panel, directory, stored
        ),
        england_yearly_summary=lambda: profiling.summarise_england_by_year(stored),
    )
    return stored


def publish_linked_panel(
    warehouse: Warehouse, linked: DataFrame, name: str = "linked_panel"
) -> DataFrame:
    """Store a panel with deprivation where it is known, and report how often that is."""
    stored = warehouse.table(name).publish(linked)
    warehouse.report(f"{name}_coverage").publish(reconciliation.decile_coverage(stored))
    return stored


def require_unique_features(features: DataFrame) -> None:
    """Fail if a postcode and target year come twice."""
    require_unique(features, FEATURE_KEY, "The feature table")


def publish_features(
    warehouse: Warehouse,
    postcode_years: DataFrame,
    target_years: Sequence[int] | None = TARGET_YEARS,
) -> DataFrame:
    """Store the features by target year, and report their size, their nulls and the conflicts left out."""
    with cached(postcode_years) as known:
        features = build_forecast_features(known, target_years)
        stored = warehouse.table(FEATURES).publish(
            features, "target_year", require_unique_features
        )
        warehouse.publish_reports(
            conflicting_postcode_years=known.filter("conflicting").select(*PANEL_KEY),
            feature_rows=lambda: aggregate(
                stored, ["target_year"], feature_rows=count("*")
            ),
            feature_missing_values=lambda: quality.missing_values(stored),
        )
    return stored


def publish_scores(
    warehouse: Warehouse,
    name: str,
    scored: DataFrame,
    fatal: Iterable[str] = SCORING_ERROR_METRICS,
) -> DataFrame:
    """Store a scored table and report its audit; any ``fatal`` fault keeps the earlier table in place."""

    def audit(stored: DataFrame) -> None:
        report = warehouse.report(f"{name}_audit").publish(audit_scores(stored))
        require_no_violations(
            report,
            any_of(col(fault) > 0 for fault in fatal),
            f"The table {name} fails its audit",
        )

    return warehouse.table(name).publish(scored, check=audit)
