"""Raw Parquet tables at ``<data_dir>/<name>.parquet``, holding source values as unmodified strings."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wattscreen.errors import MissingInputError
from wattscreen.operators.checks import require_columns
from wattscreen.runtime.files import Location
from wattscreen.runtime.session import map_concurrently


@dataclass(frozen=True)
class RawTable:
    """A raw table's name and the schema of its required columns."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the required columns, raising if the table or any of those columns is missing."""
        location = Location(spark, self.path(data_dir))
        if not location.exists():
            raise MissingInputError(
                f"The raw table {self.name} is not at {location.path}"
            )
        return require_columns(
            spark.read.parquet(location.path), self.schema.names, self.name
        )


def _columns(*string_columns: str, **typed_columns: DataType) -> StructType:
    types = {**dict.fromkeys(string_columns, StringType()), **typed_columns}
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_CONSUMPTION_STRING_COLUMNS = (
    "outcode",
    "postcode",
    "num_meters",
    "total_cons_kwh",
    "mean_cons_kwh",
    "median_cons_kwh",
)

ELECTRICITY = RawTable(
    "electricity", _columns(*_CONSUMPTION_STRING_COLUMNS, file_year=IntegerType())
)
DIRECTORY = RawTable(
    "postcode_directory", _columns("pcds", "lsoa11", "ctry", "oslaua", "rgn", "doterm")
)
DEPRIVATION = RawTable(
    "deprivation",
    _columns(
        "lsoa_code", "lad_code", "lad_name", "imd_score", "imd_rank", "imd_decile"
    ),
)
REVISIONS = RawTable(
    "electricity_revisions",
    _columns(
        "change_type",
        *_CONSUMPTION_STRING_COLUMNS,
        file_year=IntegerType(),
        revision_id=LongType(),
        issued_at=TimestampType(),
    ),
)
DELIVERED_FILES = RawTable(
    "delivered_files", _columns("file_path", "file_text", delivery_id=LongType())
)


class RawInputs(NamedTuple):
    """The three raw input tables for a screening run, and their file fingerprints."""

    electricity: DataFrame
    directory: DataFrame
    deprivation: DataFrame
    fingerprints: list[str]


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawInputs:
    """Read the inputs for a screening run from ``data_dir``."""
    tables = (ELECTRICITY, DIRECTORY, DEPRIVATION)
    dfs = map_concurrently(spark, lambda table: table.read(spark, data_dir), tables)
    fingerprints = [
        Location(spark, table.path(data_dir)).fingerprint() for table in tables
    ]
    return RawInputs(*dfs, fingerprints)
