"""How the operators hand texts to Python tasks, and how they keep results between steps."""

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from wattscreen.errors import MissingInputError
from wattscreen.llm.arrays import run_bounds
from wattscreen.runtime.scratch import materialise

# Small enough for a block's working arrays to stay in the processor's cache. A text is never split for it.
BLOCK_BYTES = 1 << 18
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def encode_utf8(text: Column | str) -> Column:
    """The bytes of a text; none for null."""
    return coalesce(text, lit("")).cast("binary")


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and the bytes of ``text``, so that no other column can clash with an operator's own."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), encode_utf8("text").alias("text")
    )


def deduplicate_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Of rows that share a ``key``, the one with the smallest ``value``. Rows without a key all stay.

    Where no key repeats, which a pass over the keys alone shows, the values are not shuffled.
    """
    known = df.where(col(key).isNotNull())
    if known.groupBy(key).count().where("count > 1").isEmpty():
        return df
    smallest = (
        known.groupBy(key)
        .agg(min_by(struct("*"), struct(value)).alias("row"))
        .select("row.*")
    )
    return materialise(smallest.union(df.where(col(key).isNull())))


def iter_block_slices(
    texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Consecutive slices of a binary column, of about ``block_bytes`` each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    return (
        slice(start, end)
        for start, end in pairwise(run_bounds(ends // block_bytes).tolist())
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch | pa.Table], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch | pa.Table, list[bytes]]]:
    """The rows of a task in small blocks, each with the values of its ``text`` column."""
    for batch in batches:
        for part in iter_block_slices(batch["text"], block_bytes):
            yield batch[part], batch["text"][part].to_pylist()


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a Spark schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def release_unused_memory() -> None:
    """Hand back what the allocators have kept of freed memory.

    Spark keeps its Python workers between tasks, and each would go on holding as much as its largest task ever took.
    """
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this call.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch, list[bytes]], Mapping[str, Any]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Turn each block of rows and their texts into any number of rows, given as columns by name."""
    wanted = ddl_to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches, block_bytes):
            yield pa.RecordBatch.from_pydict(work(block, texts), wanted)
        release_unused_memory()

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def apply_text_udf(
    text: Column | str,
    work: Callable[[list[bytes]], Any],
    result: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """A column that ``work`` computes from a block of texts at a time: a value for each, or a struct's fields."""
    wanted = to_arrow_type(DataType.fromDDL(result))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in iter_block_slices(texts, block_bytes):
                values = work(texts[part].to_pylist())
                if isinstance(values, dict):
                    yield pa.RecordBatch.from_pydict(
                        values, pa.schema(wanted)
                    ).to_struct_array()
                else:
                    yield pa.array(values, wanted)
        release_unused_memory()

    run.__name__ = work.__name__
    return arrow_udf(run, result)(encode_utf8(text))


class PerWorker[T]:
    """Something that each Python worker builds once, from plain data of a fixed size that is broadcast to it."""

    def __init__(self, spark: SparkSession, build: Callable[[Any], T], source: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> T:
        """The worker's own copy."""
        shared = self._shared.value
        if "built" not in shared:
            shared["built"] = self._build(shared["source"])
        return shared["built"]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark frees an action's shuffle files when the action ends.

    Otherwise they wait for a garbage collection, and steps that store their results hold the disk of all steps
    at once. Only the block that turns the setting on turns it off, so blocks may overlap in any way.
    """
    was_off = spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    if was_off:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_off:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)
