"""Streaming ingestion and cleaning of consumption rows, with a running cleaning audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from wattscreen.functions.postcodes import is_postcode_entry
from wattscreen.operators.cleaning import clean_consumption, standardise_consumption
from wattscreen.operators.grouping import aggregate, union_all
from wattscreen.operators.quality import cleaning_counts, finalise_cleaning_audit
from wattscreen.sources.raw import ELECTRICITY
from wattscreen.sources.warehouse import Warehouse
from wattscreen.streaming.landing import Landing, read_appended

STREAMED_PANEL = "streamed_panel"
RUNNING_AUDIT = "running_cleaning_audit"
PANEL_SCHEMA = (
    "postcode string, year int, outward string, sector string, "
    "meters bigint, total_kwh double, mean_kwh double, median_kwh double"
)


def start_panel_ingest(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Stream cleaned rows into a panel partitioned by year. Late rows and source duplicates are retained."""
    return landing.append(
        warehouse,
        STREAMED_PANEL,
        clean_consumption(landing.read(warehouse, ELECTRICITY)),
        "year",
    )


def read_streamed_panel(warehouse: Warehouse) -> DataFrame:
    """Read the panel written so far by ``start_panel_ingest``."""
    return read_appended(warehouse, STREAMED_PANEL, PANEL_SCHEMA)


def start_cleaning_audit(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Start a stream that maintains the cleaning audit of all rows seen so far in ``RUNNING_AUDIT``.

    Streaming does not support exact distinct counts, so the state holds an entry per year and postcode
    alongside each year's running counts, and each micro-batch adds its count of first-seen postcodes.
    Unlike ``dropDuplicates``, this partially aggregates a hot postcode's rows before the shuffle.
    """
    counts = cleaning_counts()
    rollup_key = lit(None)
    entry_keys = when(is_postcode_entry(col("postcode")), array(rollup_key, "postcode"))
    exploded_df = standardise_consumption(
        landing.read(warehouse, ELECTRICITY)
    ).withColumns(
        {
            "entry": explode(entry_keys.otherwise(array(rollup_key))),
            "batch_time": current_timestamp(),
        }
    )
    state_df = aggregate(
        exploded_df,
        ["year", "entry"],
        **counts,
        is_new=F.min("batch_time") == F.max("batch_time"),
    )
    table = warehouse.table(RUNNING_AUDIT)

    def update_audit(batch_df: DataFrame, batch_id: int) -> None:
        yearly_df = batch_df.selectExpr(
            "year",
            *(f"if(entry IS NULL, {name}, 0) AS {name}" for name in counts),
            "int(is_new AND entry IS NOT NULL) AS postcodes",
        )
        if manifest := table.manifest():
            # A replayed batch must still be fully consumed so that Spark commits its state.
            is_replay = manifest.notes["batch"] >= batch_id
            yearly_df = union_all(
                [yearly_df.drop("postcodes") if is_replay else yearly_df, table.read()]
            )
        totals = aggregate(
            yearly_df,
            ["year"],
            **{name: F.max(name) for name in counts},
            postcodes=F.sum("postcodes"),
        )
        table.publish(finalise_cleaning_audit(totals), notes={"batch": batch_id})
        table.drop_own_unused_versions()

    return landing.start(
        warehouse,
        RUNNING_AUDIT,
        state_df.writeStream.outputMode("update").foreachBatch(update_audit),
    )
