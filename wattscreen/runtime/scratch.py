"""Helpers for keeping intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattscreen.errors import MissingInputError
from wattscreen.runtime.files import Location
from wattscreen.runtime.session import is_local, map_concurrently

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Scratch directories created within the innermost ``materialise_step`` call, deleted when it finishes.
_STEP_SCRATCH_DIRS: ContextVar[list[Location]] = ContextVar("step_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise MissingInputError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattscreen-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    scratch_dir = (
        Location(spark, get_checkpoint_dir(spark)) / f"wattscreen-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary_folder()
    _STEP_SCRATCH_DIRS.get([]).append(scratch_dir)
    return scratch_dir.path


def create_mounted_scratch_dir(spark: SparkSession) -> Location | None:
    """Create a scratch directory that tasks can open locally; return ``None`` if shared storage is remote or unset."""
    try:
        mounted_path = Location(spark, get_checkpoint_dir(spark)).mounted_path()
    except MissingInputError:
        return None
    return Location(spark, create_scratch_dir(spark)) if mounted_path else None


def materialise(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for steps that read it multiple times.

    Unlike a checkpoint, the Parquet copy supports column pruning on later reads.
    """
    return _read_materialised(df, create_scratch_dir(df.sparkSession))


def materialise_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``step``, then delete the scratch directories that the step created."""
    result_dir = create_scratch_dir(spark)
    scratch_dirs = []
    token = _STEP_SCRATCH_DIRS.set(scratch_dirs)
    try:
        return _read_materialised(step(), result_dir)
    finally:
        _STEP_SCRATCH_DIRS.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@contextmanager
def materialised(df: DataFrame) -> Iterator[DataFrame]:
    """Materialise a DataFrame and delete the copy when the ``with`` block exits, for long-running applications."""
    scratch_dir = create_scratch_dir(df.sparkSession)
    try:
        yield _read_materialised(df, scratch_dir)
    finally:
        Location(df.sparkSession, scratch_dir).remove()


@contextmanager
def all_materialised(frames: Sequence[DataFrame]) -> Iterator[list[DataFrame]]:
    """Materialise several DataFrames concurrently and delete the copies when the ``with`` block exits."""
    with ExitStack() as stack:
        yield map_concurrently(
            frames[0].sparkSession,
            lambda df: stack.enter_context(materialised(df)),
            frames,
        )


def _read_materialised(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def broadcasting(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size to all executors for the duration of a ``with`` block."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
