"""Versioned Parquet tables and CSV reports with atomic commits, so an interrupted or failed run cannot corrupt them.

Spark's overwrite mode deletes existing data before the new data is written. Instead, each write here goes to a
new version directory, such as ``tables/<name>/v000007``, and is committed by adding a small manifest next to
the data once any validation has passed. Readers use the latest version with a manifest, so they never see
partial output from a killed run. A failed or interrupted write cleans up its own directory.
"""

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattscreen.errors import DataCheckError, MissingInputError
from wattscreen.operators.checks import require_columns
from wattscreen.operators.grouping import union_all
from wattscreen.runtime.files import Location
from wattscreen.runtime.scratch import create_literal_df, create_scratch_dir
from wattscreen.runtime.session import map_concurrently
from wattscreen.sources.csv_files import CSV_DIALECT

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
RECEIPT = "_receipt.json"
_VERSION_PATTERN = re.compile(r"v[0-9]{6,}")

_WRITE_OPTIONS = {"parquet": {}, "csv": {**CSV_DIALECT, "lineSep": "\n"}}
# The reader needs a non-empty nullValue to distinguish a quoted empty string from an empty field.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_WRITE_OPTIONS["csv"], "multiLine": "true", "nullValue": "\0"},
}

Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Manifest:
    """Metadata for a committed table snapshot. ``partitions`` maps each partition to the version that stores it."""

    version: str
    schema: dict
    partition_column: str | None
    partitions: dict[str, str]
    notes: dict[str, Any]
    sort_by: Sequence[str] = ()
    codec: str | None = None


class StoredTable:
    """A versioned warehouse table or report. Concurrent writers are not supported."""

    def __init__(self, folder: Location, file_format: str):
        self.folder = folder
        self._spark = folder.spark
        self._format = file_format
        self._written_here: set[str] = set()

    def manifest(self) -> Manifest | None:
        """Return the latest manifest, or ``None`` if no version has been committed."""
        for version in reversed(self._versions()):
            file = self.folder / f"{version}/{MANIFEST}"
            if file.exists():
                return Manifest(**file.read_json())
        return None

    def required_manifest(self) -> Manifest:
        """Return the latest manifest, raising if no version has been committed."""
        manifest = self.manifest()
        if manifest is None:
            raise MissingInputError(
                f"Nothing complete is stored at {self.folder.path}; run the job that publishes it"
            )
        return manifest

    def read(self, columns: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot with its declared schema, validating that it contains ``columns``."""
        df = self.read_version(self.required_manifest())
        return df if columns is None else require_columns(df, columns, self.folder.path)

    def read_version(self, manifest: Manifest) -> DataFrame:
        """Read the snapshot described by ``manifest``, isolated from later writes."""
        schema = StructType.fromJson(manifest.schema)
        if manifest.partition_column is None:
            return self._scan(schema, manifest.version, [""])
        if not manifest.partitions:
            return create_literal_df(self._spark, [], schema)
        scans = (
            self._scan(
                schema,
                version,
                [name for name, ver in manifest.partitions.items() if ver == version],
            )
            for version in sorted(set(manifest.partitions.values()))
        )
        return union_all(scans).select(*schema.names)

    def publish(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        check: Check | None = None,
        notes: Mapping[str, Any] | None = None,
        sort_by: Sequence[str] = (),
        codec: str | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the stored data. ``check`` validates it and may raise to abort the commit.

        Each file is sorted by ``sort_by`` and compressed with ``codec``, which defaults to the session's codec.
        """
        return self._write(
            df,
            Manifest("", {}, partition_by, {}, dict(notes or {}), sort_by, codec),
            check,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        values: Iterable[int],
        check: Check | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite only the partitions in ``values`` with ``df``, using the table's sort order and codec.

        Other partitions are not rewritten. Columns missing on either side are null-filled; type mismatches raise.
        """
        current = self.required_manifest()
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(current.schema)
        }
        if current.partition_column is None or any(
            types.setdefault(name, dtype) != dtype for name, dtype in df.dtypes
        ):
            raise DataCheckError(
                f"{self.folder.path} is not a partitioned table with the columns {df.dtypes}"
            )
        df = df.selectExpr(
            *(
                name if name in df.columns else f"NULL::{types[name]} AS {name}"
                for name in types
            )
        )
        replaced = {f"{current.partition_column}={value}" for value in values}
        unchanged_partitions = {
            name: version
            for name, version in current.partitions.items()
            if name not in replaced
        }
        return self._write(
            df,
            replace(current, partitions=unchanged_partitions, notes=dict(notes or {})),
            check,
        )

    def issue_receipt(self, content: Any) -> None:
        """Create a write-once completion marker recording that all work for the current version has finished."""
        (self.folder / f"{self.required_manifest().version}/{RECEIPT}").create_json(
            content
        )

    def receipt(self) -> Any:
        """Return the contents of the current version's completion marker, or ``None`` if there is none."""
        manifest = self.manifest()
        file = manifest and self.folder / f"{manifest.version}/{RECEIPT}"
        return file.read_json() if file and file.exists() else None

    def unused_versions(self) -> list[str]:
        """List superseded and uncommitted versions for the deployment's retention job to delete."""
        current = self.manifest()
        in_use = {current.version, *current.partitions.values()} if current else set()
        return [version for version in self._versions() if version not in in_use]

    def drop_own_unused_versions(self, keep_latest: int = 1) -> None:
        """Delete unused versions written by this instance, retaining the last ``keep_latest`` for active readers."""
        own_versions = [
            version
            for version in self.unused_versions()
            if version in self._written_here
        ]
        for version in own_versions[: max(len(own_versions) - keep_latest, 0)]:
            (self.folder / version).remove()
            self._written_here.remove(version)

    def _versions(self) -> list[str]:
        names = (
            entry.name
            for entry in self.folder.entries()
            if _VERSION_PATTERN.fullmatch(entry.name)
        )
        return sorted(names, key=lambda name: int(name[1:]))

    def _write(self, df: DataFrame, draft: Manifest, check: Check | None) -> DataFrame:
        """Write a new version and commit a manifest built from ``draft``, which lists the unchanged partitions."""
        version = (
            f"v{max((int(name[1:]) for name in self._versions()), default=0) + 1:06d}"
        )
        target = self.folder / version
        partition_column = draft.partition_column
        if draft.sort_by:
            df = df.sortWithinPartitions(
                *dict.fromkeys(filter(None, [partition_column, *draft.sort_by]))
            )
        options = _WRITE_OPTIONS[self._format] | (
            {"compression": draft.codec} if draft.codec else {}
        )
        with target.new_folder_kept_on_success():
            df.write.save(
                target.path, self._format, "append", partition_column, **options
            )
            entries = target.entries() if partition_column else []
            new_partitions = {
                entry.name: version
                for entry in entries
                if entry.name.startswith(f"{partition_column}=")
            }
            if overlap := sorted(new_partitions.keys() & draft.partitions.keys()):
                raise DataCheckError(
                    f"Rows for {overlap} lie outside the partitions to replace in {self.folder.path}"
                )
            manifest = replace(
                draft,
                version=version,
                schema=df.schema.jsonValue(),
                partitions=draft.partitions | new_partitions,
            )
            stored_df = self.read_version(manifest)
            if check:
                check(stored_df)
        (target / MANIFEST).create_json(asdict(manifest))
        self._written_here.add(version)
        log.info("Published %s", target.path)
        return stored_df

    def _scan(
        self, schema: StructType, version: str, partition_dirs: Sequence[str]
    ) -> DataFrame:
        base_path = f"{self.folder.path}/{version}"
        paths = [f"{base_path}/{name}" for name in partition_dirs]
        return self._spark.read.load(
            paths,
            self._format,
            schema,
            basePath=base_path,
            **_READ_OPTIONS[self._format],
        )


class Warehouse:
    """Tables, reports, models and streaming checkpoints under a single output directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Without ``root``, use a new folder under ``spark.checkpoint.dir`` until the application ends."""
        self.spark = spark
        self.root = Location(spark, root or create_scratch_dir(spark))

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named Parquet table, which may not exist yet."""
        return StoredTable(self.root / f"tables/{name}", "parquet")

    def report(self, name: str) -> StoredTable:
        """Return a handle to the named CSV report, which may not exist yet."""
        return StoredTable(self.root / f"reports/{name}", "csv")

    def publish_reports(
        self, **reports: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write reports concurrently and return the stored DataFrames by name.

        Pass a callable if building a report triggers Spark jobs, so that those jobs also run concurrently.
        """

        def publish_report(name: str) -> DataFrame:
            report = reports[name]
            return self.report(name).publish(
                report if isinstance(report, DataFrame) else report()
            )

        return dict(zip(reports, map_concurrently(self.spark, publish_report, reports)))
