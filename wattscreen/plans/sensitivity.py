"""Sensitivity analysis jobs that test whether screening results are robust to different score weights."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from wattscreen.operators import reports, sensitivity
from wattscreen.operators.checks import require_no_violations
from wattscreen.operators.risk import COMPONENTS, SCORE_TOLERANCE, Weights
from wattscreen.plans.deployment import score_population
from wattscreen.plans.views import Views
from wattscreen.runtime.scratch import create_literal_df
from wattscreen.sources.warehouse import Warehouse

WEIGHTS_SCHEMA = "scenario string, deprivation_weight double, drop_weight double, decline_weight double"
EXPLANATION_COLUMNS = (
    "imd_decile",
    "actual_kwh",
    "prediction_kwh",
    "lower_90_kwh",
    *COMPONENTS,
    "risk_score",
)


def publish_sensitivity(
    warehouse: Warehouse, scored: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Rescore an equal-weight score table under each scenario, and publish the scores and robustness reports."""
    diffs = scored.select(
        "postcode",
        F.abs(sensitivity.weighted_score(Weights()) - col("risk_score")).alias("gap"),
    )
    max_diff = diffs.agg(
        F.max("gap").alias("gap"), max_by("postcode", "gap").alias("postcode")
    )
    require_no_violations(
        max_diff,
        col("gap") >= SCORE_TOLERANCE,
        "Equal weights do not reproduce the risk score",
    )
    scores = warehouse.table("scenario_scores").publish(
        sensitivity.scenario_scores(scored, keep=keep)
    )
    weight_rows = [
        (name, *map(float, astuple(weights)))
        for name, weights in sensitivity.SCENARIOS.items()
    ]
    warehouse.publish_reports(
        scenario_weights=create_literal_df(
            warehouse.spark, weight_rows, WEIGHTS_SCHEMA
        ),
        scenario_distribution=lambda: sensitivity.score_distribution(scores),
        scenario_bands=lambda: sensitivity.band_counts(scores),
        scenario_rank_correlation=lambda: sensitivity.rank_correlation(scores),
        top_list_stability=lambda: sensitivity.top_list_stability(scores),
        priority_contrast=lambda: sensitivity.compare_priority_scores(scores),
        driver_summary=lambda: reports.driver_summary(scored),
    )
    return scores


def scenario_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each postcode's score under the four weighting scenarios, along with all robustness reports."""
    return publish_sensitivity(
        Warehouse(spark, output_dir), Views(spark, data_dir).baseline_scores(context=())
    )


def forest_scenario_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the sensitivity analysis on the deployed forest's stored scores, adding explanations and a top-5% flag."""
    warehouse = Warehouse(spark, output_dir)
    scores = publish_sensitivity(
        warehouse,
        score_population(spark, data_dir, warehouse.root.path),
        EXPLANATION_COLUMNS,
    )
    result_columns = ("high_priority_warning", "scenario_score", "scenario_band")
    explained_scores = scores.select(
        "scenario", "postcode", *EXPLANATION_COLUMNS, *result_columns
    )
    return sensitivity.flag_top_scores(explained_scores, "in_top_list")


def scenario_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the score distribution for each weighting scenario."""
    return sensitivity.score_distribution(_compute_scenario_scores(spark, data_dir))


def scenario_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postcodes per risk band for each weighting scenario."""
    return sensitivity.band_counts(_compute_scenario_scores(spark, data_dir))


def scenario_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation of postcode scores between weighting scenarios."""
    return sensitivity.rank_correlation(_compute_scenario_scores(spark, data_dir))


def top_list_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of the top 5% of postcodes across weighting scenarios."""
    return sensitivity.top_list_stability(_compute_scenario_scores(spark, data_dir))


def priority_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scores of postcodes with and without a priority warning for each weighting scenario."""
    return sensitivity.compare_priority_scores(
        _compute_scenario_scores(spark, data_dir)
    )


def _compute_scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensitivity.scenario_scores(
        Views(spark, data_dir).baseline_scores(context=())
    )
