"""Apply late-arriving corrections to the panel and report their effect on the scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from wattscreen.operators.cleaning import clean_consumption
from wattscreen.operators.grouping import aggregate, union_all
from wattscreen.operators.joins import salted_join
from wattscreen.schema import FEATURE_KEY, PANEL_COLUMNS, PANEL_KEY

PRECEDENCE = ("issued_at", "revision_id")
# Maps each compared score column to its alias in the change report.
COMPARED_COLUMNS = {
    "anomaly_type": "anomaly_type",
    "risk_score": "score",
    "risk_band": "band",
    "high_priority_warning": "warning",
}


def clean_revisions(raw: DataFrame) -> DataFrame:
    """Conform revisions to the panel schema, dropping those without a postcode."""
    with_delete_flag = raw.withColumn("is_deleted", col("change_type") == "delete")
    return clean_consumption(with_delete_flag, keep=[*PRECEDENCE, "is_deleted"])


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per postcode-year by ``issued_at``, breaking ties by highest ``revision_id``.

    Deletes are retained as tombstones so that an older, late-arriving correction cannot restore a deleted row.
    """
    value_cols = [
        name for name in revisions.columns if name not in (*PANEL_KEY, *PRECEDENCE)
    ]
    latest = aggregate(
        revisions, PANEL_KEY, winner=F.max(struct(*PRECEDENCE, *value_cols))
    )
    return latest.select(*PANEL_KEY, "winner.*").select(*revisions.columns)


def replace_rows(
    target: DataFrame, outdated: DataFrame, replacements: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Remove rows whose key is in ``outdated`` and add ``replacements``. Assumes ``target`` has few rows per key."""
    unchanged = target.join(outdated.select(*key), list(key), "left_anti")
    return replacements.unionByName(unchanged)


def apply_revisions(panel: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the panel by postcode-year. ``revision_id`` identifies upserted rows."""
    upserts = latest_changes.filter("NOT is_deleted").select(
        *PANEL_COLUMNS, "revision_id"
    )
    unchanged = salted_join(
        panel, latest_changes.select(*PANEL_KEY), PANEL_KEY, "left_anti"
    )
    return union_all([upserts, unchanged])


def revision_effects(panel: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Count the postcode-year inserts, updates, deletes and no-op deletes in the latest revisions, per year."""
    existing_keys = panel.select(*PANEL_KEY, lit(True).alias("present")).distinct()
    return aggregate(
        latest_changes.join(existing_keys, list(PANEL_KEY), "left").fillna(
            {"present": False}
        ),
        ["year"],
        inserted=expr("count_if(NOT is_deleted AND NOT present)"),
        replaced=expr("count_if(NOT is_deleted AND present)"),
        deleted=expr("count_if(is_deleted AND present)"),
        already_absent=expr("count_if(is_deleted AND NOT present)"),
    )


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the postcode-years that were added or removed, or whose anomaly type, band or warning changed."""

    def prefix_scores(scores: DataFrame, prefix: str) -> DataFrame:
        value_exprs = (
            f"{column} AS {prefix}_{alias}"
            for column, alias in COMPARED_COLUMNS.items()
        )
        comparison_expr = f"struct(anomaly_type, risk_band, high_priority_warning) AS {prefix}_verdict"
        return scores.selectExpr(*FEATURE_KEY, *value_exprs, comparison_expr)

    change_type = (
        when(isnull("old_verdict"), "added")
        .when(isnull("new_verdict"), "removed")
        .when(col("old_verdict") != col("new_verdict"), "changed")
    )
    compared_cols = (
        f"{prefix}_{alias}"
        for alias in COMPARED_COLUMNS.values()
        for prefix in ("old", "new")
    )
    joined = prefix_scores(old, "old").join(
        prefix_scores(new, "new"), list(FEATURE_KEY), "full"
    )
    return joined.select(
        *FEATURE_KEY, change_type.alias("change"), *compared_cols
    ).filter("change IS NOT NULL")
