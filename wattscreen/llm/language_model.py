"""Perplexity scoring with an n-gram model using interpolated modified Kneser-Ney smoothing.

Spark counts every n-gram in the training texts, without sampling or pruning. Each n-gram order takes one shuffle, whose
tasks write their shard as a sorted hash array and emit counts for the next lower order. The model is never collected
to the driver. For scoring, workers memory-map its files, so the texts are not shuffled.

The model takes six bytes per distinct n-gram, about the size of its training text. Its size is checked before it is
mapped on every machine; above the limit, blocks of texts fetch their entries through a shuffle (``model_excerpts``).
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from wattscreen.llm.arrays import run_bounds
from wattscreen.llm.hash_arrays import ShardedHashArray, mounted_path
from wattscreen.llm.kneser_ney import (
    FIRST_WORD_ID,
    SCORES_SCHEMA,
    SHORTER_NGRAM_COUNTS,
    KneserNey,
    ModelLayout,
    MappedModel,
    lower_order_counts,
    summarise,
    token_hashes,
)
from wattscreen.llm.model_excerpts import Excerpts
from wattscreen.llm.ngram_parcels import (
    NGRAM_BATCH_SCHEMA,
    Tallies,
    serialize_ngram_batches,
    merge_ngram_batches,
)
from wattscreen.llm.tasks import (
    PerWorker,
    select_id_and_bytes,
    map_texts,
    apply_text_udf,
    releasing_shuffles,
    encode_utf8,
)
from wattscreen.runtime.files import Location
from wattscreen.runtime.scratch import (
    materialise_step,
    materialised,
    create_scratch_dir,
)

ORDER = 3
SHARD_ENTRIES = 1 << 20
BLOCK_BYTES = 1 << 22
LAYOUT_FILE = "layout.json"
MAX_MAPPED_BYTES = 32 << 30
# About half of Linux's default per-process limit on memory mappings.
MAX_MAPPED_FILES = 32_000


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model stored in a folder accessible to all executors."""

    layout: ModelLayout
    folder: str

    def score(
        self, docs: DataFrame, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, two log10 probabilities and the perplexity for each row.

        ``n_known`` counts tokens seen in training. ``score`` and ``perplexity`` come from the model; ``base_score``
        is a unigram baseline with add-one smoothing. A null text is treated as empty and has only the end token. Rows
        are scored independently, so null and duplicate ids are preserved. Other columns are dropped.

        ``max_mapped_bytes`` is the largest model to memory-map in full on every machine. It does not affect results.
        """
        spark = docs.sparkSession
        if _can_memory_map(spark, self.layout.arrays, self.folder, max_mapped_bytes):
            scored_docs = self._score_in_place(docs)
        else:
            with releasing_shuffles(spark):
                scored_docs = materialise_step(
                    spark, partial(self._score_by_excerpts, docs)
                )
        return scored_docs.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))

    def _score_in_place(self, docs: DataFrame) -> DataFrame:
        model_resource = _mapped_by_workers(docs.sparkSession, self.layout, self.folder)

        def score_texts(texts: list[bytes]) -> dict:
            return model_resource.get().scores(texts)

        scores = apply_text_udf(
            "text", score_texts, SCORES_SCHEMA, BLOCK_BYTES // 2
        ).alias("scores")
        return docs.select(col("doc_id").cast("long"), scores).select(
            "doc_id", "scores.*"
        )

    def _score_by_excerpts(self, docs: DataFrame) -> DataFrame:
        def score_rows(model: KneserNey, rows: pa.RecordBatch) -> dict:
            return {"doc_id": rows["doc_id"], **model.scores(rows["text"].to_pylist())}

        excerpts = Excerpts.of_words(
            select_id_and_bytes(docs), self.layout, self.folder
        ).with_ngrams()
        return excerpts.map(score_rows, f"doc_id long, {SCORES_SCHEMA}")


def train_model(
    docs: DataFrame,
    order: int = ORDER,
    folder: str | None = None,
    shard_entries: int = SHARD_ENTRIES,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> NgramModel:
    """Count the n-grams in every row's ``text``, including duplicate rows, and write the model to a new ``folder``.

    If no folder is given, the model lasts until the application ends. With empty input, every token has probability 1.
    ``shard_entries`` sets the size of each counting task, and ``max_mapped_bytes`` is the largest vocabulary to
    memory-map in full on every machine. Neither affects results.
    """
    if order < 1:
        raise ValueError("The order must be 1 or more")
    spark = docs.sparkSession
    texts_df = docs.select(encode_utf8("text").alias("text"))
    if folder and Location(spark, folder).exists():
        raise FileExistsError(f"{folder} exists already")
    folder = Location(spark, folder or create_scratch_dir(spark)).create_folder()
    with releasing_shuffles(spark):
        layout = _build_vocabulary(texts_df, order, folder, shard_entries)
        ngram_batches = _count_highest_order_ngrams(
            texts_df, layout, folder, max_mapped_bytes
        )
        for length in range(order, 0, -1):
            ngram_batches = _write_ngrams(ngram_batches, length, layout, folder)
        ngram_batches.count()
    (Location(spark, folder) / LAYOUT_FILE).create_json(layout._asdict())
    return NgramModel(layout, folder)


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model from ``folder``. Training must have run to completion."""
    location = Location(spark, folder)
    return NgramModel(
        ModelLayout(**(location / LAYOUT_FILE).read_json()), location.uri()
    )


def _build_vocabulary(
    texts_df: DataFrame, order: int, folder: str, shard_entries: int
) -> ModelLayout:
    """Write the vocabulary, giving frequent words small ids, and return a model layout sized from its counts."""

    def count_tokens(_: pa.RecordBatch, texts: list[bytes]) -> dict:
        hashes = np.sort(token_hashes(texts)[0])
        bounds = run_bounds(hashes)
        return {"hash": hashes[bounds[:-1]].view(np.int64), "count": np.diff(bounds)}

    partial_counts = map_texts(
        texts_df, count_tokens, "hash long, count long", BLOCK_BYTES
    )
    with materialised(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    ) as token_counts:
        num_tokens, vocab_size = token_counts.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        shard_counts = (
            max(1, math.ceil(num_entries / shard_entries))
            for num_entries in (vocab_size, num_tokens)
        )
        layout = ModelLayout(
            uuid.uuid4().hex[:12], order, num_tokens, vocab_size, *shard_counts
        )

        def write_vocabulary(rows: pa.Table) -> pa.Table:
            shard_id = rows["shard"][0].as_py()
            valid_rows = rows.drop_null()
            hashes = valid_rows["hash"].to_numpy().view(np.uint64)
            counts = valid_rows["count"].to_numpy()
            hash_order = np.argsort(hashes)
            ranks = np.empty(len(hashes), np.int64)
            ranks[np.argsort(-counts[hash_order], kind="stable")] = np.arange(
                len(hashes)
            )
            columns = [
                FIRST_WORD_ID + ranks * layout.vocabulary_shards + shard_id,
                counts[hash_order],
            ]
            layout.vocabulary.write_shard(folder, shard_id, hashes[hash_order], columns)
            return rows.select(["shard"])[:1]

        sharded_counts = token_counts.withColumn(
            "shard", col("hash").bitwiseAND(0xFFFF_FFFF) % layout.vocabulary_shards
        )
        _group_by_shard(sharded_counts, layout.vocabulary).applyInArrow(
            write_vocabulary, "shard long"
        ).count()
    return layout


def _count_highest_order_ngrams(
    texts_df: DataFrame, layout: ModelLayout, folder: str, max_mapped_bytes: int
) -> DataFrame:
    def build_batches(model: KneserNey, texts: list[bytes]) -> dict:
        sentences = model.sentences(texts)
        token_ids = [
            column[sentences.places] for column in sentences.ngrams(layout.order)
        ]
        ngrams = Tallies(token_ids, [np.ones(len(sentences.places), bool)])
        return serialize_ngram_batches(ngrams, layout.ngrams(layout.order)).to_pydict()

    if not _can_memory_map(
        texts_df.sparkSession, [layout.vocabulary], folder, max_mapped_bytes
    ):
        excerpts = Excerpts.of_words(texts_df, layout, folder)
        return excerpts.map(
            lambda model, rows: build_batches(model, rows["text"].to_pylist()),
            NGRAM_BATCH_SCHEMA,
        )
    model_resource = _mapped_by_workers(texts_df.sparkSession, layout, folder)

    def count_ngrams(_: pa.RecordBatch, texts: list[bytes]) -> dict:
        return build_batches(model_resource.get(), texts)

    return map_texts(texts_df, count_ngrams, NGRAM_BATCH_SCHEMA, BLOCK_BYTES)


def _write_ngrams(
    ngram_batches: DataFrame, length: int, layout: ModelLayout, folder: str
) -> DataFrame:
    """Return the batches for the next lower order. Evaluating the result writes the hash array for ``length``."""

    def write_counts(rows: pa.Table) -> pa.Table:
        hashes, ngrams = merge_ngram_batches(
            rows, length, 1 if length == layout.order else SHORTER_NGRAM_COUNTS
        )
        shard_id = rows["shard"][0].as_py()
        summary = summarise(ngrams.counts[0])
        layout.ngrams(length).write_shard(
            folder, shard_id, hashes, ngrams.counts, summary
        )
        if length == 1:
            return rows[:0]
        return pa.concat_tables(
            serialize_ngram_batches(counts, layout.ngrams(length - 1))
            for counts in lower_order_counts(ngrams)
        )

    return _group_by_shard(ngram_batches, layout.ngrams(length)).applyInArrow(
        write_counts, NGRAM_BATCH_SCHEMA
    )


def _group_by_shard(rows: DataFrame, array: ShardedHashArray) -> GroupedData:
    """Group rows by shard, adding a null placeholder row per shard so that empty shards are written too."""
    shard_ids = rows.sparkSession.range(array.shards, numPartitions=1).toDF("shard")
    return rows.unionByName(shard_ids, allowMissingColumns=True).groupBy("shard")


def _can_memory_map(
    spark: SparkSession, arrays: Sequence[ShardedHashArray], folder: str, max_bytes: int
) -> bool:
    """Check whether the arrays' file count and the folder's size are within the memory-mapping limits."""
    return (
        sum(array.shards for array in arrays) <= MAX_MAPPED_FILES
        and Location(spark, folder).size() <= max_bytes
    )


def _mapped_by_workers(
    spark: SparkSession, layout: ModelLayout, folder: str
) -> PerWorker[MappedModel]:
    """Return a worker resource that memory-maps the model. Spark first copies remote files to each executor."""
    if not mounted_path(folder):
        for entry in Location(spark, folder).walk(".arrow"):
            spark.sparkContext.addFile(entry.path)
    return PerWorker(spark, partial(_open_mapped_model, layout), mounted_path(folder))


def _open_mapped_model(layout: ModelLayout, path: str | None) -> MappedModel:
    return MappedModel(layout, path or SparkFiles.getRootDirectory())
