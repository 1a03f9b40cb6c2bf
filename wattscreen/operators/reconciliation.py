"""Cross-table reconciliation checks that show where rows are dropped or duplicated.

Join cardinality is computed by counting each side per key and multiplying the counts,
so duplicate keys on both sides never cause a many-to-many fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    when,
)

from wattscreen.functions.arithmetic import percent, total
from wattscreen.functions.geography import UNMATCHED, country_name
from wattscreen.functions.postcodes import SUBTOTAL_LABEL
from wattscreen.operators.cleaning import standardise_consumption
from wattscreen.operators.grouping import (
    aggregate,
    row_weight,
    deduplicate_with_counts,
    union_all,
    with_total_group,
)
from wattscreen.operators.linking import england_lookup
from wattscreen.operators.ranking import with_report_row_number
from wattscreen.schema import OVERALL


def compare_counts(expected: DataFrame, actual: DataFrame, by: str) -> DataFrame:
    """Compare the row counts of two tables per value of ``by`` and overall, using any row weights."""
    combined = union_all(
        aggregate(df, [by], copies=F.sum(row_weight(df))).withColumn(
            "expected", lit(is_expected)
        )
        for df, is_expected in ((expected, True), (actual, False))
    )
    counts = aggregate(
        with_total_group(combined, by, OVERALL),
        [by],
        expected_rows=total(expr("if(expected, copies, 0)")),
        actual_rows=total(expr("if(NOT expected, copies, 0)")),
    )
    return counts.withColumn("difference", expr("actual_rows - expected_rows"))


def reconcile_round_trip(written: DataFrame, read_back: DataFrame) -> DataFrame:
    """Return one row with the row and column counts of ``read_back`` and the number of written rows it is missing."""
    combined = written.withColumn("side", lit(1)).unionByName(
        read_back.withColumn("side", lit(-1))
    )
    row_diffs = aggregate(
        combined,
        written.columns,
        surplus=F.sum("side"),
        returned=count_if(col("side") < 0),
    )
    return aggregate(
        row_diffs,
        [],
        row_count=total("returned"),
        column_count=lit(len(read_back.columns)),
        changed_rows=total(expr("greatest(surplus, 0)")),
    )


def compare_with_directory_match(
    panel: DataFrame, directory: DataFrame, england_panel: DataFrame
) -> DataFrame:
    """Return one row comparing the England panel's size with the size expected from the directory join alone."""
    lookup_counts = deduplicate_with_counts(
        england_lookup(directory).select("postcode"), "entries"
    )
    expected = deduplicate_with_counts(panel.select("postcode")).join(
        lookup_counts, "postcode"
    )
    combined = expected.selectExpr("copies * entries AS expected").unionByName(
        deduplicate_with_counts(england_panel.select("postcode"), "linked").select(
            "linked"
        ),
        allowMissingColumns=True,
    )
    return aggregate(combined, [], **_link_sizes()).withColumns(_link_size_checks())


def stage_counts(
    raw: DataFrame,
    panel: DataFrame,
    directory: DataFrame,
    deprivation: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """Count rows and postcodes at each pipeline stage from raw files to features, per year and overall."""
    area_counts = deduplicate_with_counts(
        england_lookup(directory).select("postcode", "lsoa11cd"), "entries"
    ).join(
        deduplicate_with_counts(deprivation.select("lsoa11cd"), "records"),
        "lsoa11cd",
        "left",
    )
    link_counts = aggregate(
        area_counts,
        ["postcode"],
        entries=F.sum("entries"),
        links=expr("sum(entries * records)"),
    )
    period_postcodes = with_total_group(
        panel.selectExpr("year AS period", "postcode"), "period", OVERALL
    )
    postcode_counts = aggregate(
        period_postcodes, ["period", "postcode"], copies=count("postcode")
    )
    linked = postcode_counts.join(link_counts, "postcode", "left").selectExpr(
        "*", "copies * entries AS expected", "copies * links AS linked"
    )
    matched = postcode_counts.join(area_counts.filter("records > 0"), "postcode")
    stages = (
        aggregate(
            linked,
            ["period"],
            panel_rows=total("copies"),
            panel_postcodes=count("postcode"),
            **_link_sizes()
        ),
        aggregate(matched, ["period"], england_lsoas=count_distinct("lsoa11cd")),
        _rows_per_period(features, "target_year", "feature_rows"),
    )
    counts = _rows_per_period(raw, "file_year", "raw_rows")
    for stage in stages:
        counts = counts.join(stage, "period", "left")
    *leading_cols, last_col = counts.columns
    checks = _link_size_checks()
    return counts.fillna(0).withColumns(checks).select(*leading_cols, *checks, last_col)


def _rows_per_period(df: DataFrame, year_col: str, count_col: str) -> DataFrame:
    year_counts = deduplicate_with_counts(df.select(col(year_col).alias("period")))
    return aggregate(
        with_total_group(year_counts, "period", OVERALL),
        ["period"],
        **{count_col: total("copies")}
    )


def _link_sizes() -> dict[str, Column]:
    """Return aggregates over each postcode's ``expected`` and ``linked`` row counts, which are null if unmatched."""
    return {
        "expected_rows": total("expected"),
        "expected_postcodes": count("expected"),
        "england_rows": total("linked"),
        "england_postcodes": count("linked"),
    }


def _link_size_checks() -> dict[str, Column]:
    return {
        "row_difference": expr("england_rows - expected_rows"),
        "sizes_match": expr(
            "england_rows = expected_rows AND england_postcodes = expected_postcodes"
        ),
    }


def linkage_coverage(directory: DataFrame, deprivation: DataFrame) -> DataFrame:
    """Return a one-row summary of the England lookup's match rate against the deprivation table."""
    area_counts = deduplicate_with_counts(
        england_lookup(directory).select("lsoa11cd"), "entries"
    ).join(
        deduplicate_with_counts(deprivation.select("lsoa11cd"), "records"),
        "lsoa11cd",
        "left",
    )
    counts = aggregate(
        area_counts,
        [],
        england_rows=total(expr("entries * coalesce(records, 1)")),
        matched_rows=total(expr("entries * records")),
        unmatched_rows=total(expr("if(records IS NULL, entries, 0)")),
        unmatched_lsoas=count_if(isnull("records")),
    )
    return counts.withColumn("linkage_percent", percent("matched_rows", "england_rows"))


def decile_coverage(linked_panel: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of linked panel rows that have a deprivation decile."""
    counts = aggregate(
        linked_panel, [], row_count=count("*"), rows_with_decile=count("imd_decile")
    )
    return counts.withColumn("decile_percent", percent("rows_with_decile", "row_count"))


def panel_by_country(panel: DataFrame, directory: DataFrame) -> DataFrame:
    """Count panel rows and postcodes per directory country, ranked by descending row count."""
    lookup_counts = deduplicate_with_counts(
        directory.select(
            "postcode", coalesce("ctrycd", lit(UNMATCHED)).alias("country_code")
        ),
        "entries",
    )
    postcode_counts = deduplicate_with_counts(panel.select("postcode")).join(
        lookup_counts, "postcode", "left"
    )
    counts = aggregate(
        postcode_counts.fillna({"country_code": UNMATCHED, "entries": 1}),
        ["country_code"],
        panel_rows=expr("sum(copies * entries)"),
        postcodes=count("*"),
    )
    return with_report_row_number(
        counts, [desc("panel_rows"), asc("country_code")]
    ).select(
        "country_code",
        country_name("country_code").alias("country_name"),
        "panel_rows",
        "postcodes",
        "position",
    )


def subtotal_gaps(raw: DataFrame) -> DataFrame:
    """Compare each outward code's published subtotal with the sum of its postcode rows, per year.

    Subtotals include postcodes suppressed for privacy, so the difference is the amount missing from the panel.
    """
    df = standardise_consumption(raw).filter("postcode != '' AND outward IS NOT NULL")
    is_subtotal = col("postcode") == SUBTOTAL_LABEL
    subtotal_meters, postcode_meters = (
        F.sum(when(cond, df["meters"])) for cond in (is_subtotal, ~is_subtotal)
    )
    subtotal_kwh, postcode_kwh = (
        F.sum(when(cond, df["total_kwh"])) for cond in (is_subtotal, ~is_subtotal)
    )
    return aggregate(
        df,
        ["year", "outward"],
        subtotal_rows=count_if(is_subtotal),
        postcode_rows=count_if(~is_subtotal),
        subtotal_meters=subtotal_meters,
        postcode_meters=postcode_meters,
        meter_gap=subtotal_meters - postcode_meters,
        subtotal_kwh=subtotal_kwh,
        postcode_kwh=postcode_kwh,
        kwh_covered_percent=percent(postcode_kwh, subtotal_kwh),
    )
