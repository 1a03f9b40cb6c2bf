"""Landing zone for raw Parquet files, and the settings shared by all streams that read from one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wattscreen.errors import MissingInputError
from wattscreen.runtime.files import Location
from wattscreen.sources.raw import RawTable
from wattscreen.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Landing:
    """Source directory and trigger settings for a file stream.

    Without ``poll_interval`` (e.g. ``"1 minute"``), the stream processes all available files and stops.
    In both modes it is checkpointed in the warehouse, so a restart resumes from the first file that
    was not fully processed.
    """

    folder: str
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def read(self, warehouse: Warehouse, table: RawTable) -> DataFrame:
        """Read incoming files as a stream, using the raw table's declared schema."""
        if not Location(warehouse.spark, self.folder).exists():
            raise MissingInputError(f"There is no landing folder at {self.folder}")
        reader = warehouse.spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def start(
        self, warehouse: Warehouse, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start the named stream, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        checkpoint_dir = warehouse.root / f"streams/{name}/state"
        return (
            writer.option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
            .start()
        )

    def append(
        self, warehouse: Warehouse, name: str, df: DataFrame, *partition_by: str
    ) -> StreamingQuery:
        """Append the stream to a Parquet table. Spark's file sink log provides exactly-once semantics."""
        writer = df.writeStream.format("parquet").option(
            "path", _appended_path(warehouse, name)
        )
        return self.start(warehouse, name, writer.partitionBy(*partition_by))


def read_appended(warehouse: Warehouse, name: str, schema: str) -> DataFrame:
    """Read the committed batches written by ``Landing.append``."""
    struct_type = StructType.fromDDL(schema)
    return (
        warehouse.spark.read.schema(struct_type)
        .parquet(_appended_path(warehouse, name))
        .select(*struct_type.names)
    )


def _appended_path(warehouse: Warehouse, name: str) -> str:
    return (warehouse.root / f"streams/{name}/rows").path
