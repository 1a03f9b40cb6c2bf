"""Jobs that run each operator on the full ``documents`` or ``embeddings`` table in a data directory.

The jobs output counts and digests instead of texts and token ids, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from wattscreen.llm.byte_pairs import BytePairCodec
from wattscreen.llm.credentials import BASE_DETECTORS, scan_secrets
from wattscreen.llm.language import train_identifier
from wattscreen.llm.language_model import train_model
from wattscreen.llm.licenses import scan_licenses
from wattscreen.llm.near_copies import near_copy_classes
from wattscreen.llm.neighbours import build_index
from wattscreen.llm.packing import tokenize_into_pieces, assign_to_sequences
from wattscreen.llm.repeats import deduplicate_substrings
from wattscreen.llm.repetition import evaluate_repetition
from wattscreen.llm.tasks import resolve_tokenizer_path

BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with ``doc_id``, ``text``, ``lang`` (where known) and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents as held out, based on the id checksum. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with spans formatted as ``license:start:end``."""
    spans = transform(
        "matches",
        lambda match: concat_ws(":", match["license"], match["start"], match["end"]),
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        array_join("licenses", ",").alias("licenses"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        array_join(spans, ",").alias("spans"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir))
    return codec.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filter."""
    return evaluate_repetition(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the quarter flagged ``held_out``."""
    docs = read_documents(spark, data_dir)
    identifier = train_identifier(docs.filter(~is_held_out(4)))
    return identifier.identify(docs).select(
        "doc_id", is_held_out(4), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with a trigram model trained without the seventh flagged ``held_out``."""
    docs = read_documents(spark, data_dir)
    model = train_model(docs.filter(~is_held_out(7)))
    train_tokens = lit(model.layout.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, returning each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return assign_to_sequences(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning each document's removal counts and a digest of the remaining text."""
    return deduplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.9 on three-word shingles."""
    return near_copy_classes(
        read_documents(spark, data_dir), words_per_shingle=3, threshold=0.9
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 100 == 0))
