"""Jobs that compute postcode risk scores from the baseline forecast and report on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattscreen.operators import intervals, profiling, reports, risk, trajectories
from wattscreen.operators.checks import require_no_violations
from wattscreen.operators.grouping import union_with_source
from wattscreen.operators.reconciliation import reconcile_round_trip
from wattscreen.plans import stages
from wattscreen.plans.views import Views
from wattscreen.runtime.scratch import create_literal_df, materialise
from wattscreen.runtime.session import map_concurrently
from wattscreen.schema import AREA_COLUMNS, FEATURE_KEY, SCORING_YEAR, TARGET_YEARS
from wattscreen.sources.warehouse import Warehouse

YEARLY_SCORES = "yearly_scores"
NATIONAL_REPORTS = {
    "audit_scored_table": risk.audit_scores,
    "anomaly_summary": intervals.anomaly_summary,
    "risk_band_summary": reports.band_summary,
    "risk_by_decile": reports.risk_by_decile,
    "risk_by_region": reports.risk_by_region,
    "rank_local_authorities": reports.rank_local_authorities,
    "top_priority_warnings": reports.top_warnings,
}


def publish_national_reports(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Publish the national reports for a stored score table, and raise if any fails round-trip validation."""
    scored = warehouse.table(table_name).read(risk.SCORED_COLUMNS)

    def publish_and_reconcile(name: str) -> DataFrame:
        # Materialise the report, because recomputing it may round the means differently.
        report = materialise(NATIONAL_REPORTS[name](scored))
        ordered = report.orderBy("position") if "position" in report.columns else report
        return reconcile_round_trip(report, warehouse.report(name).publish(ordered))

    def require_unchanged(df: DataFrame) -> None:
        require_no_violations(
            df, col("changed_rows") > 0, "A report did not read back intact"
        )

    audits = dict(
        zip(
            NATIONAL_REPORTS,
            map_concurrently(warehouse.spark, publish_and_reconcile, NATIONAL_REPORTS),
        )
    )
    return warehouse.report("report_round_trips").publish(
        union_with_source(audits, "report"), check=require_unchanged
    )


def risk_scales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the drop and prior-decline values at which those score components reach their maximum."""
    scales = risk.fit_scales(Views(spark, data_dir).calibrated_baseline().flagged)
    report = create_literal_df(spark, [scales], risk.SCALES_SCHEMA)
    return Warehouse(spark, output_dir).report("risk_scales").publish(report)


def risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each postcode's risk score, score breakdown, band and priority warning for the latest year."""
    scores = Views(spark, data_dir).baseline_scores()
    return stages.publish_scores(
        Warehouse(spark, output_dir), stages.BASELINE_SCORES, scores
    )


def audit_scored_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scores as a release candidate and audit the written table. Audit failures are reported, not raised."""
    candidate = Warehouse(spark, output_dir).table("candidate_scores")
    candidate.publish(Views(spark, data_dir).baseline_scores())
    return risk.audit_scores(candidate.read(risk.SCORED_COLUMNS))


def export_national_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the scores and the seven national CSV reports, and return the round-trip validation results."""
    warehouse = Warehouse(spark, output_dir)
    stages.publish_scores(
        warehouse, stages.BASELINE_SCORES, Views(spark, data_dir).baseline_scores()
    )
    return publish_national_reports(warehouse, stages.BASELINE_SCORES)


def yearly_scores(forecasts: DataFrame, rules: risk.ScoringRules) -> DataFrame:
    """Score each forecast with fixed rules, and return the key and result columns."""
    return risk.score_forecasts(forecasts, rules).select(
        *FEATURE_KEY, *risk.SCORE_RESULT_COLUMNS
    )


def score_years_with_fixed_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: risk.ScoringRules = risk.FROZEN_RULES,
) -> DataFrame:
    """Publish scores for all target years using the same rules, so they are comparable across years."""
    scores = _score_all_years(spark, data_dir, rules)
    return (
        Warehouse(spark, output_dir).table(YEARLY_SCORES).publish(scores, "target_year")
    )


def risk_band_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise year-over-year risk band transitions to show whether high scores tend to persist."""
    return trajectories.band_transitions(
        _score_all_years(spark, data_dir, risk.FROZEN_RULES)
    )


def lasting_risk_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postcodes with high or critical risk for at least two consecutive years, ending in the latest year."""
    return trajectories.find_persistent_risk(
        _score_all_years(spark, data_dir, risk.FROZEN_RULES), SCORING_YEAR
    )


def _score_all_years(
    spark: SparkSession, data_dir: str, rules: risk.ScoringRules
) -> DataFrame:
    return yearly_scores(Views(spark, data_dir).baseline_forecasts(TARGET_YEARS), rules)


def risk_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the distributions of the score and its three components to show how well each separates postcodes."""
    measures = ["risk_score", *risk.COMPONENTS]
    unpivoted = materialise(
        profiling.unpivot_measures(
            Views(spark, data_dir).baseline_scores(context=()), measures
        )
    )
    return profiling.describe(unpivoted, measures)


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the scored postcodes by risk band."""
    return reports.band_summary(Views(spark, data_dir).baseline_scores(context=()))


def risk_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk, anomalies and warnings by deprivation decile."""
    return reports.risk_by_decile(Views(spark, data_dir).baseline_scores(context=()))


def risk_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk, anomalies and warnings by English region, in descending order of warning count."""
    return reports.risk_by_region(Views(spark, data_dir).baseline_scores(["rgncd"]))


def rank_local_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all local authorities by priority warning count and rate."""
    return reports.rank_local_authorities(
        Views(spark, data_dir).baseline_scores(AREA_COLUMNS)
    )


def risk_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the scores to sector, outward code, small area, district, region and country level."""
    return reports.geography_rollup(
        Views(spark, data_dir).baseline_scores(reports.AREA_LEVELS)
    )


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postcodes and priority warnings by dominant score component."""
    return reports.driver_summary(Views(spark, data_dir).baseline_scores(context=()))


def top_risk_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 highest-scoring postcodes with their score breakdowns."""
    return reports.top_risk(
        Views(spark, data_dir).baseline_scores(reports.TOP_RISK_COLUMNS)
    )


def top_priority_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most urgent priority warnings."""
    return reports.top_warnings(
        Views(spark, data_dir).baseline_scores(reports.TOP_WARNING_COLUMNS)
    )
