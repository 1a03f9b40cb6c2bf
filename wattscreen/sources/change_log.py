"""Log-structured table for frequent small writes, whose cost scales with the changes rather than the table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wattscreen.runtime.scratch import materialised
from wattscreen.sources.warehouse import StoredTable

SEGMENT = "segment"


@dataclass(frozen=True)
class ChangeLog:
    """A change log stored as segments. ``settle`` compacts rows from any set of segments, dropping superseded ones.

    A new segment is merged with preceding segments that are at most twice its size. Sizes therefore halve from one
    segment to the next, so a table of n rows has about log n segments and each row is rewritten about log n times.
    """

    table: StoredTable
    settle: Callable[[DataFrame], DataFrame] = lambda df: df

    def rows(self) -> DataFrame:
        """Return the stored changes without compacting across segments."""
        return self.table.read().drop(SEGMENT)

    def read(self) -> DataFrame:
        """Return the current state, merging all segments on read."""
        return self.settle(self.rows())

    def append(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Append changes atomically. Skip them as a replay if ``batch_id`` matches the last committed batch."""
        manifest = self.table.manifest()
        notes = manifest.notes if manifest else {"sizes": [], "batch": None}
        if batch_id is not None and batch_id == notes["batch"]:
            return
        with materialised(changes) as df:
            sizes, size = list(notes["sizes"]), df.count()
            if manifest and not size:
                return
            while sizes and sizes[-1] <= 2 * size:
                size += sizes.pop()
            if segments_to_merge := list(range(len(sizes), len(notes["sizes"]))):
                existing_df = self.table.read().filter(
                    col(SEGMENT).isin(segments_to_merge)
                )
                df = self.settle(df.unionByName(existing_df.drop(SEGMENT)))
            segment_df, notes = df.withColumn(SEGMENT, lit(len(sizes))), {
                "sizes": [*sizes, size],
                "batch": batch_id,
            }
            if manifest:
                self.table.replace_partitions(
                    segment_df, segments_to_merge, notes=notes
                )
            else:
                self.table.publish(segment_df, SEGMENT, notes=notes)
        self.table.drop_own_unused_versions()
