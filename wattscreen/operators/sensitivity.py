"""Sensitivity of risk scores, bands and rankings to the component weights."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from wattscreen.functions.arithmetic import sum_columns, clamp, correlation, percent
from wattscreen.operators.grouping import aggregate, with_empty_groups
from wattscreen.operators.quantiles import median, quantile, summarise
from wattscreen.operators.ranking import with_average_rank, flag_top_percent
from wattscreen.operators.risk import BANDS, COMPONENTS, Weights, risk_band

TOP_PERCENT = 5
EQUAL_WEIGHTS = "Equal weights"
# Equal weights, plus one scenario per component that weights it at 50%.
SCENARIOS = {
    EQUAL_WEIGHTS: Weights(),
    "Deprivation emphasis": Weights(0.5, 0.25, 0.25),
    "Unexpected-drop emphasis": Weights(0.25, 0.5, 0.25),
    "Previous-trend emphasis": Weights(0.25, 0.25, 0.5),
}


def weighted_score(weights: Weights) -> Column:
    """Recompute the 0-100 score from the component columns using the given weights."""
    weighted_sum = sum_columns(
        float(weight) * col(name) for name, weight in zip(COMPONENTS, astuple(weights))
    )
    return clamp(100.0 * weighted_sum, 0.0, 100.0)


def scenario_scores(
    scored_df: DataFrame,
    scenarios: Mapping[str, Weights] = SCENARIOS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per scenario and postcode with a non-null score, passing through the ``keep`` columns."""
    scenario_structs = (
        struct(
            lit(name).alias("scenario"), weighted_score(weights).alias("scenario_score")
        )
        for name, weights in scenarios.items()
    )
    exploded_df = scored_df.select(
        "postcode", "high_priority_warning", *keep, inline(array(*scenario_structs))
    )
    return exploded_df.filter("scenario_score IS NOT NULL").select(
        "scenario",
        "postcode",
        "scenario_score",
        risk_band(col("scenario_score")).alias("scenario_band"),
        "high_priority_warning",
        *keep,
    )


def score_distribution(scores: DataFrame) -> DataFrame:
    """Compute summary statistics and upper percentiles of the scores per scenario."""
    return summarise(
        scores,
        ["scenario"],
        records=count("*"),
        mean_score=avg("scenario_score"),
        median_score=median("scenario_score"),
        stddev=stddev_samp("scenario_score"),
        **{
            f"p{percentile}": quantile("scenario_score", percentile / 100)
            for percentile in (75, 90, 95, 99)
        },
        max_score=F.max("scenario_score"),
    )


def band_counts(
    scores: DataFrame, scenarios: Sequence[str] = tuple(SCENARIOS)
) -> DataFrame:
    """Return the record count and percentage per scenario and risk band, including empty bands."""
    counts = aggregate(
        with_empty_groups(scores, scenario=scenarios, scenario_band=BANDS),
        ["scenario", "scenario_band"],
        records=count("postcode"),
    )
    return counts.withColumn(
        "records_percent",
        percent("records", F.sum("records").over(Window.partitionBy("scenario"))),
    )


def rank_correlation(
    scores: DataFrame, scenarios: Sequence[str] = tuple(SCENARIOS)
) -> DataFrame:
    """Compute Spearman's rank correlation for every ordered pair of scenarios."""
    rank_cols = {name: f"rank_{index}" for index, name in enumerate(scenarios)}
    ranks = aggregate(
        with_average_rank(
            scores.select("scenario", "postcode", "scenario_score"),
            "scenario_score",
            ["scenario"],
        ),
        ["postcode"],
        **{
            column: F.max(when(col("scenario") == name, col("rank")))
            for name, column in rank_cols.items()
        },
    )
    spearman = {
        frozenset((a, b)): correlation(rank_cols[a], rank_cols[b])
        for a, b in combinations_with_replacement(scenarios, 2)
    }
    cells = (
        struct(
            lit(a).alias("scenario_a"),
            lit(b).alias("scenario_b"),
            spearman[frozenset((a, b))].alias("spearman"),
        )
        for a, b in product(scenarios, repeat=2)
    )
    matrix = aggregate(ranks, [], postcodes=count("*"), cells=array(*cells))
    return matrix.select("postcodes", inline("cells")).select(
        "scenario_a", "scenario_b", "postcodes", "spearman"
    )


def flag_top_scores(
    scores: DataFrame, flag_column: str, top_percent: int = TOP_PERCENT
) -> DataFrame:
    """Flag the highest-scoring ``top_percent`` of rows per scenario, rounded up; break ties by ascending postcode."""
    return flag_top_percent(
        scores,
        "scenario_score",
        [asc("postcode")],
        top_percent,
        flag_column,
        ["scenario"],
    )


def top_list_stability(
    scores: DataFrame, baseline: str = EQUAL_WEIGHTS, top_percent: int = TOP_PERCENT
) -> DataFrame:
    """Compute the baseline overlap and warning capture rate of each scenario's top-ranked postcodes."""
    projected_df = scores.select(
        "scenario", "postcode", "scenario_score", "high_priority_warning"
    )
    flagged_df = flag_top_scores(projected_df, "in_top", top_percent)
    in_baseline = bool_or(col("in_top") & (col("scenario") == baseline)).over(
        Window.partitionBy("postcode")
    )
    counts = aggregate(
        flagged_df.filter("in_top OR high_priority_warning").withColumn(
            "in_baseline", in_baseline
        ),
        ["scenario"],
        top_count=count_if("in_top"),
        overlap=expr("count_if(in_top AND in_baseline)"),
        warnings_in_top=expr("count_if(in_top AND high_priority_warning)"),
        total_warnings=count_if("high_priority_warning"),
    )
    return counts.select(
        "scenario",
        "top_count",
        "overlap",
        percent("overlap", "top_count").alias("overlap_percent"),
        expr("try_divide(overlap, 2 * top_count - overlap) AS jaccard"),
        "warnings_in_top",
        "total_warnings",
        percent("warnings_in_top", "total_warnings").alias("capture_percent"),
    )


def compare_priority_scores(scores: DataFrame) -> DataFrame:
    """Compare the scores of postcodes with and without a high-priority warning, per scenario."""
    scores_by_priority = scores.selectExpr(
        "scenario",
        "if(high_priority_warning, scenario_score, NULL) AS priority_score",
        "if(high_priority_warning, NULL, scenario_score) AS other_score",
    )
    return summarise(
        scores_by_priority,
        ["scenario"],
        priority_records=count("priority_score"),
        other_records=count("other_score"),
        priority_average_score=avg("priority_score"),
        priority_median_score=median("priority_score"),
        other_average_score=avg("other_score"),
        other_median_score=median("other_score"),
    )
