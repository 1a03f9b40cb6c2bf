"""Single-table data quality audits. They only report issues; the calling job decides whether to fail."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from wattscreen.functions.arithmetic import (
    sum_columns,
    all_of,
    any_null,
    any_of,
    correlation,
    is_non_finite,
    percent,
    fraction_where,
    total,
)
from wattscreen.functions.geography import ENGLAND_LOOKUP
from wattscreen.functions.postcodes import SUBTOTAL_LABEL, is_postcode_entry
from wattscreen.operators.cleaning import standardise_consumption
from wattscreen.operators.grouping import (
    aggregate,
    row_weight,
    deduplicate_by_key,
    union_all,
    with_empty_groups,
)
from wattscreen.operators.quantiles import median, quantile, summarise
from wattscreen.schema import KWH_MEASURES, MEASURES

CLEANING_AUDIT_COLUMNS = (
    "year",
    "original_rows",
    "subtotal_rows",
    "missing_postcode_rows",
    "cleaned_rows",
    "postcodes",
    "duplicate_rows",
    "missing_sector_rows",
    "missing_measure_rows",
    "non_positive_meter_rows",
    "negative_kwh_rows",
)
CONSISTENCY_LIMIT_PERCENT = 0.01


def cleaning_counts() -> dict[str, Column]:
    """Return the cleaning audit's additive counts as aggregate expressions over ``standardise_consumption`` output."""
    postcode = col("postcode")
    is_retained = is_postcode_entry(postcode)
    return {
        "original_rows": count("*"),
        "subtotal_rows": count_if(postcode == SUBTOTAL_LABEL),
        "missing_postcode_rows": count_if(postcode.isNull() | (postcode == "")),
        "cleaned_rows": count_if(is_retained),
        "missing_sector_rows": count_if(is_retained & isnull("sector")),
        "missing_measure_rows": count_if(is_retained & any_null(MEASURES)),
        "non_positive_meter_rows": count_if(is_retained & (col("meters") <= 0)),
        "negative_kwh_rows": count_if(
            is_retained & any_of(col(name) < 0 for name in KWH_MEASURES)
        ),
    }


def finalise_cleaning_audit(counts: DataFrame) -> DataFrame:
    """Build the cleaning audit from yearly ``cleaning_counts`` and the distinct ``postcodes`` count."""
    return counts.withColumn("duplicate_rows", expr("cleaned_rows - postcodes")).select(
        *CLEANING_AUDIT_COLUMNS
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Count the rows dropped by cleaning and the quality issues in the remaining rows, per year."""
    postcode = col("postcode")
    postcode_count = count_distinct(when(is_postcode_entry(postcode), postcode))
    counts = aggregate(
        standardise_consumption(raw),
        ["year"],
        **cleaning_counts(),
        postcodes=postcode_count,
    )
    return finalise_cleaning_audit(counts)


def count_duplicate_keys(deduplicated: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicate and conflicting keys from ``deduplicate_by_key`` output."""
    copies = col("copies")
    has_complete_key = ~any_null(key)
    return aggregate(
        deduplicated,
        [],
        row_count=total(copies),
        null_key_rows=total(when(~has_complete_key, copies)),
        distinct_keys=count_if(has_complete_key),
        repeated_keys=count_if(has_complete_key & (copies > 1)),
        surplus_rows=total(when(has_complete_key, copies - 1)),
        conflicting_keys=count_if(has_complete_key & col("conflicting")),
    )


def key_audit(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``count_duplicate_keys`` summary for a table that has not been deduplicated yet."""
    return count_duplicate_keys(deduplicate_by_key(df, key), key)


def missing_values(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and percentage, computed in a single scan.

    If ``df`` has a ``copies`` column, it is used as the row weight.
    """
    weight = row_weight(df)
    null_counts = {
        name: total(when(isnull(name), weight))
        for name in df.columns
        if name != "copies"
    }
    counts = aggregate(df, [], row_count=total(weight), **null_counts)
    return counts.unpivot(
        "row_count", list(null_counts), "column_name", "missing_values"
    ).select(
        "column_name",
        "row_count",
        "missing_values",
        percent("missing_values", "row_count").alias("missing_percent"),
    )


def total_consistency(
    panel: DataFrame, tolerance_percent: float = CONSISTENCY_LIMIT_PERCENT
) -> DataFrame:
    """Return a one-row summary of how closely reported totals match meters times mean consumption."""
    differences = (
        panel.filter("meters > 0 AND total_kwh > 0 AND mean_kwh IS NOT NULL")
        .selectExpr("total_kwh", "meters * mean_kwh AS calculated_kwh")
        .withColumn("gap_kwh", expr("abs(calculated_kwh - total_kwh)"))
        .withColumn("gap_percent", percent("gap_kwh", "total_kwh"))
    )
    return summarise(
        differences,
        [],
        checked_rows=count("*"),
        correlation=correlation("total_kwh", "calculated_kwh"),
        mean_gap_kwh=avg("gap_kwh"),
        median_gap_kwh=median("gap_kwh"),
        p95_gap_kwh=quantile("gap_kwh", 0.95),
        max_gap_kwh=F.max("gap_kwh"),
        mean_gap_percent=avg("gap_percent"),
        p95_gap_percent=quantile("gap_percent", 0.95),
        within_limit_percent=100.0
        * fraction_where(col("gap_percent") <= tolerance_percent),
    )


def directory_profile(directory: DataFrame) -> DataFrame:
    """Count the directory's rows and distinct codes per country and for the England lookup subset."""
    groups = array(
        coalesce("ctrycd", lit("MISSING")), when(col("in_england"), ENGLAND_LOOKUP)
    )
    exploded = directory.withColumn("country_code", explode(groups)).filter(
        "country_code IS NOT NULL"
    )
    return aggregate(
        with_empty_groups(exploded, country_code=[ENGLAND_LOOKUP]),
        ["country_code"],
        lookup_rows=count("postcode"),
        missing_lsoa_rows=count("postcode") - count("lsoa11cd"),
        postcodes=count_distinct("postcode"),
        lsoas=count_distinct("lsoa11cd"),
        local_authorities=count_distinct("ladcd"),
        regions=count_distinct("rgncd"),
    )


def deprivation_profile(deprivation: DataFrame) -> DataFrame:
    """Return row, LSOA and local authority counts and the score range for each decile present, including null."""
    return aggregate(
        deprivation,
        ["imd_decile"],
        lookup_rows=count("*"),
        lsoas=count_distinct("lsoa11cd"),
        local_authorities=count_distinct("ladcd"),
        min_score=F.min("imd_score"),
        max_score=F.max("imd_score"),
    )


def audit_model_inputs(
    features: DataFrame, input_cols: Sequence[str], stored: bool = False
) -> DataFrame:
    """Count the data quality issues that would invalidate training on ``input_cols``, per target year.

    Alongside a distinct count, Spark buffers and shuffles all other counts once per row. Materialised features
    (``stored``) are cheap to scan twice, so their duplicates are counted separately from the key columns alone.
    """
    checked_cols = [
        "postcode",
        "target_total_kwh",
        "baseline_prediction_kwh",
        *input_cols,
    ]
    double_cols = [
        name
        for name, data_type in features.dtypes
        if name in checked_cols and data_type == "double"
    ]
    checks = {
        "null_cells": total(
            expr(" + ".join(f"int({name} IS NULL)" for name in checked_cols))
        ),
        "incomplete_rows": count_if(any_null(checked_cols)),
        "non_finite_cells": sum_columns(
            count_if(is_non_finite(name)) for name in double_cols
        ),
        "non_positive_targets": count_if(col("target_total_kwh") <= 0),
        "duplicate_rows": count("*") - count_distinct("postcode"),
    }
    metrics = {"row_count": count("*"), **checks}
    if stored:
        base_counts = aggregate(
            features, ["target_year"], **(metrics | {"duplicate_rows": count("*")})
        )
        offsets = aggregate(
            features, ["target_year"], duplicate_rows=-count_distinct("postcode")
        )
        counts = aggregate(
            union_all([base_counts, offsets]),
            ["target_year"],
            **{name: total(name) for name in metrics},
        )
    else:
        counts = aggregate(features, ["target_year"], **metrics)
    return counts.withColumn("passed", all_of(col(name) == 0 for name in checks))
