"""Summary statistics for the exploratory tables and charts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    percentile_approx,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from wattscreen.functions.arithmetic import (
    literal_map,
    percent_change,
    fraction_where,
    total,
)
from wattscreen.operators.grouping import (
    aggregate,
    row_weight,
    for_sketching,
    filter_latest_period,
    with_empty_groups,
    with_percent_of_total,
    with_total_group,
)
from wattscreen.operators.joins import GroupFigures, join_group_aggregates
from wattscreen.operators.quantiles import median, quantile, summarise
from wattscreen.operators.ranking import weighted_quantiles, top_rows
from wattscreen.runtime.scratch import materialise
from wattscreen.schema import OVERALL, PANEL_KEY

PERCENTILES = (1, 25, 50, 75, 95, 99)
CONSUMPTION_BINS = {"mean_kwh": 50, "log10_mean_kwh": 50, "meters": 60}
WHISKER_IQR_MULTIPLIER = 1.5
# 2**14 retained hashes give a standard error of 0.8%, and exact counts below that number.
DISTINCT_SKETCH_BITS = 14
# Bounds the rank error to 0.1% of a group's row count.
QUANTILE_SKETCH_ACCURACY = 1000


def panel_overview(panel: DataFrame) -> DataFrame:
    """Return a one-row summary of the panel's size, year range, duplicates and null rates."""
    return aggregate(
        panel,
        [],
        row_count=F.count("*"),
        postcodes=count_distinct("postcode"),
        outward_codes=count_distinct("outward"),
        sectors=count_distinct("sector"),
        min_year=F.min("year"),
        max_year=F.max("year"),
        duplicate_rows=F.count("*") - count_distinct(*PANEL_KEY),
        **{
            f"missing_{name}_percent": 100.0 * fraction_where(isnull(name))
            for name in ("meters", "total_kwh", "mean_kwh")
        },
    )


def area_overview(df: DataFrame, year_col: str) -> DataFrame:
    """Return a one-row summary of a linked table's size, year range and geographic coverage, using any row weights."""
    return aggregate(
        df,
        [],
        row_count=total(row_weight(df)),
        postcodes=count_distinct("postcode"),
        lsoas=count_distinct("lsoa11cd"),
        local_authorities=count_distinct("ladcd"),
        regions=count_distinct("rgncd"),
        min_year=F.min(year_col),
        max_year=F.max(year_col),
    )


def yearly_trends(panel: DataFrame) -> DataFrame:
    """Return national consumption per year and its change from the previous available year. Means are unweighted."""
    counts = aggregate(
        panel, ["year"], records=F.count("*"), postcodes=count_distinct("postcode")
    )
    stats = summarise(
        panel,
        ["year"],
        total_meters=F.sum("meters"),
        total_kwh=F.sum("total_kwh"),
        average_mean_kwh=avg("mean_kwh"),
        median_mean_kwh=median("mean_kwh"),
        average_median_kwh=avg("median_kwh"),
    )
    prev_mean_kwh, prev_total_kwh, prev_meters = (
        lag(name).over(Window.orderBy("year"))
        for name in ("average_mean_kwh", "total_kwh", "total_meters")
    )
    return counts.join(stats, "year").withColumns(
        {
            "mean_kwh_change": col("average_mean_kwh") - prev_mean_kwh,
            "mean_kwh_change_percent": percent_change(
                "average_mean_kwh", prev_mean_kwh
            ),
            "total_kwh_change_percent": percent_change("total_kwh", prev_total_kwh),
            "meter_change_percent": percent_change("total_meters", prev_meters),
        }
    )


def summarise_england_by_year(england_panel: DataFrame) -> DataFrame:
    """Aggregate the England panel's rows, postcodes, LSOAs, meters and consumption by year, using any row weights."""
    weight = row_weight(england_panel)
    return aggregate(
        england_panel,
        ["year"],
        records=F.sum(weight),
        postcodes=count_distinct("postcode"),
        lsoas=count_distinct("lsoa11cd"),
        total_meters=F.sum(weight * col("meters")),
        total_kwh=F.sum(weight * col("total_kwh")),
        average_mean_kwh=F.sum(weight * col("mean_kwh"))
        / F.sum(when(isnotnull("mean_kwh"), weight)),
    )


def summarise_features_by_year(features: DataFrame) -> DataFrame:
    """Return the feature table's row and LSOA counts, with target and baseline statistics, per target year."""
    counts = aggregate(
        features,
        ["target_year"],
        feature_rows=F.count("*"),
        lsoas=count_distinct("lsoa11cd"),
    )
    stats = summarise(
        features,
        ["target_year"],
        average_target_kwh=avg("target_total_kwh"),
        median_target_kwh=median("target_total_kwh"),
        average_baseline_kwh=avg("baseline_prediction_kwh"),
    )
    return counts.join(stats, "target_year")


def summarise_areas_by_year(panel: DataFrame, area_col: str = "outward") -> DataFrame:
    """Aggregate consumption by year and ``area_col``."""
    return aggregate(
        panel,
        ["year", area_col],
        total_kwh=F.sum("total_kwh"),
        total_meters=F.sum("meters"),
        average_mean_kwh=avg("mean_kwh"),
        postcodes=count_distinct("postcode"),
    )


def unpivot_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into long format, as ``measure`` and ``value``."""
    return df.unpivot([], list(columns), "measure", "value")


def describe(
    long_df: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute count, range, exact percentiles and moments per measure from ``unpivot_measures``, even if empty."""
    return summarise(
        with_empty_groups(long_df, measure=measures),
        ["measure"],
        value_count=F.count("value"),
        minimum=F.min("value"),
        **{
            f"p{percentile}": quantile("value", percentile / 100)
            for percentile in percentiles
        },
        maximum=F.max("value"),
        mean=avg("value"),
        stddev=stddev_samp("value"),
    )


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms of the given columns, including empty bins. A constant column has one bin."""
    values = (
        unpivot_measures(df, bins)
        .withColumnRenamed("measure", "histogram")
        .filter("value IS NOT NULL")
    )
    requested_bins = literal_map(bins)[col("histogram")]
    ranges = aggregate(
        values, ["histogram"], low=F.min("value"), span=F.max("value") - F.min("value")
    )
    num_bins = when(col("span") > 0, requested_bins).otherwise(1)
    bin_specs = GroupFigures.compute(ranges.withColumn("bins", num_bins), ["histogram"])
    binned = bin_specs.attach_to(values).withColumn(
        "bin",
        expr("int(least(1 + floor(try_divide((value - low) * bins, span)), bins))"),
    )
    all_bins = bin_specs.table.withColumn("bin", expr("explode(sequence(1, bins))"))
    return aggregate(
        binned.unionByName(all_bins, allowMissingColumns=True),
        ["histogram", "bin"],
        bin_lower=expr("max(low + (bin - 1) * span / bins)"),
        bin_upper=expr("max(low + bin * span / bins)"),
        value_count=F.count("value"),
    )


def consumption_histograms(
    panel: DataFrame, cutoff_quantile: float = 0.99
) -> DataFrame:
    """Compute histograms of meters and positive mean consumption (trimmed at a quantile, and untrimmed as log10)."""
    measures = panel.selectExpr(
        "if(mean_kwh > 0, mean_kwh, NULL) AS mean_kwh", "double(meters) AS meters"
    )
    cutoff = summarise(measures, [], cut=quantile("mean_kwh", cutoff_quantile))
    values = join_group_aggregates(measures, cutoff, []).selectExpr(
        "if(mean_kwh <= cut, mean_kwh, NULL) AS mean_kwh",
        "log10(mean_kwh) AS log10_mean_kwh",
        "meters",
    )
    return histograms(values, CONSUMPTION_BINS)


def box_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute a column's quartiles, whiskers and outlier count per group, ignoring nulls and using any row weights."""
    non_null = df.withColumnRenamed(column, "value").filter("value IS NOT NULL")
    value_counts = materialise(
        aggregate(non_null, [*by, "value"], copies=F.sum(row_weight(df)))
    )
    quartiles = weighted_quantiles(
        value_counts, "value", by, q1=0.25, median=0.5, q3=0.75
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * expr("q3 - q1")
    is_inlier = col("value").between(col("q1") - fence_offset, col("q3") + fence_offset)
    inlier_value = when(is_inlier, col("value"))
    return aggregate(
        join_group_aggregates(value_counts, quartiles, by),
        by,
        records=F.sum("copies"),
        lower_whisker=F.min(least(inlier_value, "q1")),
        q1=F.max("q1"),
        median=F.max("median"),
        q3=F.max("q3"),
        upper_whisker=F.max(greatest(inlier_value, "q3")),
        outliers=F.sum(when(is_inlier, 0).otherwise(col("copies"))),
    )


def decile_shares(counted_panel: DataFrame) -> DataFrame:
    """Return the England panel's distribution across deprivation deciles, weighting rows by ``copies``."""
    counts = aggregate(
        counted_panel,
        ["imd_decile"],
        records=F.sum("copies"),
        postcodes=count_distinct("postcode"),
        lsoas=count_distinct("lsoa11cd"),
    )
    return with_percent_of_total(counts)


def top_consumers(panel: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest year's top ``count`` rows by total consumption."""
    tie_breaks = map(
        asc_nulls_last, ("postcode", "meters", "mean_kwh", "median_kwh", "outward")
    )
    return top_rows(
        filter_latest_period(panel, "year").filter("total_kwh IS NOT NULL"),
        [desc("total_kwh"), *tie_breaks],
        count,
    )


def estimate_distinct_areas(counted_panel: DataFrame) -> DataFrame:
    """Estimate distinct area codes per year and overall for an England panel weighted by ``copies``.

    Each task shuffles only one fixed-size sketch per year and code column, and the overall row merges
    the yearly sketches. Theta sketches are unaffected by input order and duplicates.
    """
    code_cols = {
        "postcodes": "postcode",
        "sectors": "sector",
        "outward_codes": "outward",
        "lsoas": "lsoa11cd",
    }
    yearly_sketches = aggregate(
        for_sketching(counted_panel).withColumnRenamed("year", "period"),
        ["period"],
        row_count=F.sum("copies"),
        **{
            name: theta_sketch_agg(column, DISTINCT_SKETCH_BITS)
            for name, column in code_cols.items()
        },
    )
    return aggregate(
        with_total_group(yearly_sketches, "period", OVERALL),
        ["period"],
        row_count=total("row_count"),
        **{
            name: theta_sketch_estimate(theta_union_agg(name, DISTINCT_SKETCH_BITS))
            for name in code_cols
        },
    )


def estimate_percentiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles and the exact count and range in one pass, for any number of groups."""
    estimates = percentile_approx(
        column,
        [percentile / 100 for percentile in percentiles],
        QUANTILE_SKETCH_ACCURACY,
    )
    return aggregate(
        for_sketching(df),
        by,
        value_count=F.count(column),
        minimum=F.min(column),
        **{
            f"p{percentile}": estimates[index]
            for index, percentile in enumerate(percentiles)
        },
        maximum=F.max(column),
    )
