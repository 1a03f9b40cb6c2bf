"""Streaming alerts for unexpected consumption drops. A postcode's years may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattscreen.functions.arithmetic import is_non_constant
from wattscreen.operators.cleaning import clean_consumption
from wattscreen.operators.grouping import aggregate
from wattscreen.operators.intervals import flag_anomalies
from wattscreen.operators.risk import FROZEN_RULES
from wattscreen.schema import PANEL_KEY
from wattscreen.sources.change_log import ChangeLog
from wattscreen.sources.raw import ELECTRICITY
from wattscreen.sources.warehouse import Warehouse
from wattscreen.streaming.landing import Landing

DROP_ALERTS = "drop_alerts"
ALERT_COLUMNS = (*PANEL_KEY, "actual_kwh", "prediction_kwh", "lower_90_kwh", "severity")


def find_drop_candidates(panel: DataFrame, threshold: float) -> DataFrame:
    """Return postcode-years where any actual/forecast pair indicates a drop, flagging conflicting totals.

    Each row is both the actual for its year and the forecast for the next, so a year's state is just the
    min and max of each and is independent of arrival order. The minimum actual is compared with the maximum
    forecast, so a candidate never leaves the result and a later update can retract its alert.
    """
    stack_expr = "stack(2, year, total_kwh, NULL, year + 1, NULL, total_kwh) AS (year, actual, forecast)"
    ranges = aggregate(
        panel.filter("total_kwh > 0").selectExpr("postcode", stack_expr),
        PANEL_KEY,
        actual_kwh=F.min("actual"),
        prediction_kwh=F.max("forecast"),
        conflicting=is_non_constant("actual") | is_non_constant("forecast"),
    )
    return (
        flag_anomalies(ranges, threshold)
        .filter("actual_kwh < lower_90_kwh")
        .select(*ALERT_COLUMNS, "conflicting")
    )


def start_drop_alerts(
    warehouse: Warehouse,
    landing: Landing,
    threshold: float = FROZEN_RULES.interval_threshold,
) -> StreamingQuery:
    """Start a stream that raises an alert once both years arrive and retracts it if either has conflicting totals."""
    candidates = find_drop_candidates(
        clean_consumption(landing.read(warehouse, ELECTRICITY)), threshold
    )
    alert_log = ChangeLog(warehouse.table(DROP_ALERTS), _get_latest_states)
    writer = candidates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: alert_log.append(batch_df)
    )
    return landing.start(warehouse, DROP_ALERTS, writer)


def read_drop_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the active alerts, excluding retracted ones."""
    return (
        ChangeLog(warehouse.table(DROP_ALERTS), _get_latest_states)
        .read()
        .filter("NOT conflicting")
        .drop("conflicting")
    )


def _get_latest_states(candidates: DataFrame) -> DataFrame:
    """Merge updates into one row per key. Order is irrelevant: values change only on a conflict, which is permanent."""
    aggregations = {
        name: F.max(name) for name in candidates.columns if name not in PANEL_KEY
    }
    return aggregate(candidates, PANEL_KEY, **aggregations)
