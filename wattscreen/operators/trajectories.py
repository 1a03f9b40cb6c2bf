"""Postcode risk over time. Input must have one row per postcode and year, all scored with the same rules.

A postcode has at most one row per year, so windows partitioned by postcode cannot be skewed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    max_by,
    row_number,
    struct,
)

from wattscreen.functions.arithmetic import percent
from wattscreen.operators.grouping import aggregate
from wattscreen.operators.risk import BANDS


def band_transitions(scores: DataFrame) -> DataFrame:
    """Count postcodes, and warnings raised and lifted, for each year-over-year risk band transition.

    Postcodes with no row in the previous year are excluded. A null band is treated as a separate band.
    """
    risk_state = struct(
        "target_year", "risk_band", "risk_score", "high_priority_warning"
    )
    previous_state = lag(risk_state).over(
        Window.partitionBy("postcode").orderBy("target_year")
    )
    year_pairs = scores.withColumn("earlier", previous_state).filter(
        "earlier.target_year = target_year - 1"
    )
    has_warning = col("high_priority_warning")
    had_warning = col("earlier.high_priority_warning")
    transitions = aggregate(
        year_pairs.withColumn("previous_band", col("earlier.risk_band")),
        ["target_year", "previous_band", "risk_band"],
        postcodes=count("*"),
        average_score_change=expr("avg(risk_score - earlier.risk_score)"),
        warnings_raised=count_if(has_warning & ~had_warning),
        warnings_lifted=count_if(had_warning & ~has_warning),
    )
    previous_band_total = F.sum("postcodes").over(
        Window.partitionBy("target_year", "previous_band")
    )
    return transitions.withColumn(
        "percent_of_previous_band", percent("postcodes", previous_band_total)
    )


def find_persistent_risk(
    scores: DataFrame, year: int, min_years: int = 2, min_score: float = BANDS["High"]
) -> DataFrame:
    """Return postcodes scoring at least ``min_score`` for at least ``min_years`` consecutive years ending in ``year``.

    A missing year or null score breaks the streak. Aggregates cover the full streak.
    """
    high_risk_df = scores.filter(
        (col("target_year") <= year) & (col("risk_score") >= min_score)
    )
    row_offset = (
        row_number().over(Window.partitionBy("postcode").orderBy(desc("target_year")))
        - 1
    )
    streaks = aggregate(
        high_risk_df.withColumn(
            "unbroken", col("target_year") + row_offset == year
        ).filter("unbroken"),
        ["postcode"],
        since_year=F.min("target_year"),
        years_in_a_row=count("*"),
        average_score=avg("risk_score"),
        latest_score=max_by("risk_score", "target_year"),
        high_priority_warnings=count_if("high_priority_warning"),
    )
    return streaks.filter(col("years_in_a_row") >= min_years)
