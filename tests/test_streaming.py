import random
import re
from pathlib import Path

import pyarrow.parquet
import pytest

from tests.raw_data import (
    to_arrow_table,
    consumption,
    electricity_rows,
    make_revision,
    revision_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows
from wattscreen.plans.views import Views
from wattscreen.sources.raw import ELECTRICITY, REVISIONS
from wattscreen.streaming import alerts, revisions, scoring
from wattscreen.streaming.landing import Landing


class StreamHarness:
    """Writes files to a landing zone and runs a streaming query to completion after each delivery."""

    def __init__(self, warehouse, folder, table, start):
        self.warehouse = warehouse
        self.folder = folder / "landing"
        self.table = table
        self.start = start
        self.folder.mkdir()

    def deliver(self, *files, files_per_batch=1):
        for rows in files:
            filename = f"{len(list(self.folder.iterdir()))}.parquet"
            pyarrow.parquet.write_table(
                to_arrow_table(self.table, rows), self.folder / filename
            )
        query = self.start(self.warehouse, Landing(str(self.folder), files_per_batch))
        query.awaitTermination()
        return query

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash after the sink write, forcing a batch replay."""
        commits = sorted(
            Path(self.warehouse.root.path).glob("streams/*/state/commits/[0-9]*")
        )
        for file in commits[-1].parent.glob(f"*{commits[-1].name}*"):
            file.unlink()

    def deliver_with_a_crash(self, rows):
        shuffled = random.Random(7).sample(rows, len(rows))
        self.deliver(shuffled[:5], shuffled[5 : len(rows) // 2])
        self.forget_last_commit()
        self.deliver([], shuffled[len(rows) // 2 :])


def test_history_join_spreads_skewed_postcode_and_prunes_to_one_bucket(
    spark, warehouse, odd_dir, set_conf
):
    scoring.publish_history(warehouse, Views(spark, odd_dir).england_postcode_years())
    history_table = warehouse.table(scoring.SCORING_HISTORY)
    batch_df = spark.range(12_000, numPartitions=32).selectExpr(
        f"'{history_table.read().first().postcode}' AS postcode"
    )
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = scoring.join_history(batch_df.checkpoint(), history_table)
    partition_ids = joined_df.selectExpr("spark_partition_id() AS task").toPandas()[
        "task"
    ]
    assert (
        len(partition_ids) == 12_000
        and partition_ids.value_counts(normalize=True).max() < 0.3
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*bucket#\d+ = \d+", get_physical_plan(joined_df)
    )


@pytest.mark.parametrize(
    ("table", "start", "name", "rows", "late_row"),
    [
        (
            ELECTRICITY,
            alerts.start_drop_alerts,
            alerts.DROP_ALERTS,
            electricity_rows(),
            consumption("QB2 1AB", 2025, 1),
        ),
        (
            REVISIONS,
            revisions.start_revision_upserts,
            revisions.CURRENT_REVISIONS,
            revision_rows(),
            make_revision(10**6, 999, consumption("LATE", 2024, 1)),
        ),
    ],
    ids=["alerts", "revisions"],
)
def test_single_row_batch_appends_only_one_row(
    spark, warehouse, tmp_path, table, start, name, rows, late_row
):
    harness = StreamHarness(warehouse, tmp_path, table, start)
    harness.deliver(rows)
    files_before = set(warehouse.table(name).read().inputFiles())
    harness.deliver([late_row])
    files_after = set(warehouse.table(name).read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )


@pytest.mark.parametrize("disputed_year", [2022, 2023])
def test_alert_is_raised_on_late_prior_year_data_and_retracted_on_conflict(
    warehouse, tmp_path, disputed_year
):
    def collect_alerts():
        return collect_sorted_rows(
            alerts.read_drop_alerts(warehouse), "postcode", "year", "severity"
        )

    harness = StreamHarness(warehouse, tmp_path, ELECTRICITY, alerts.start_drop_alerts)
    harness.deliver(
        [consumption(postcode, 2023, 500) for postcode in ("A", "B", "GAP")]
        + [consumption("CALM", 2023, 990)]
    )
    assert collect_alerts() == []
    prior_year_rows = [
        consumption(postcode, 2022, total)
        for postcode in ("A", "B", "CALM")
        for total in (1000, "1e3", None, 0)
    ]
    harness.deliver([*prior_year_rows, consumption("GAP", 2021, 1000)])
    assert collect_alerts() == [
        (postcode, 2023, pytest.approx(0.225743)) for postcode in "AB"
    ]
    harness.forget_last_commit()
    harness.deliver([consumption("A", disputed_year, 600)])
    assert collect_alerts() == [("B", 2023, pytest.approx(0.225743))]
