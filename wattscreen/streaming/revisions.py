"""Streaming upserts of each postcode-year's current revision, handling late, duplicate and out-of-order corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattscreen.operators.revisions import clean_revisions
from wattscreen.plans.updates import CURRENT_REVISIONS, revision_ledger
from wattscreen.schema import PANEL_COLUMNS
from wattscreen.sources.raw import REVISIONS
from wattscreen.sources.warehouse import Warehouse
from wattscreen.streaming.landing import Landing


def start_revision_upserts(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Upsert incoming revisions into the current revisions table, which is shared with batch merges.

    Replays are idempotent: that table is the only state, and a replayed revision never supersedes a stored one.
    """
    ledger = revision_ledger(warehouse)
    revisions = clean_revisions(landing.read(warehouse, REVISIONS))
    writer = revisions.writeStream.foreachBatch(
        lambda batch_df, _: ledger.append(batch_df)
    )
    return landing.start(warehouse, CURRENT_REVISIONS, writer)


def read_current_revisions(warehouse: Warehouse) -> DataFrame:
    """Read the current values and deletion flag for each revised postcode-year."""
    return (
        revision_ledger(warehouse)
        .read()
        .select(*PANEL_COLUMNS, "revision_id", "is_deleted")
    )
