"""Pipeline that turns raw documents into packed training sequences.

``python corpus_pipeline.py data/ out/`` reads ``data/documents.parquet`` and writes the packed pieces to ``out/``.
Each stage is materialised as Parquet in the shared directory and read by the next, so losing an executor recomputes at
most part of one stage. See ``wattscreen.llm.stages`` for how null, empty and duplicate rows are handled.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattscreen.llm import stages
from wattscreen.llm.jobs import PACKING_TOKENIZER, read_documents
from wattscreen.llm.packing import tokenize_into_pieces, assign_to_sequences
from wattscreen.llm.tasks import releasing_shuffles, resolve_tokenizer_path
from wattscreen.runtime.scratch import materialise_step
from wattscreen.runtime.session import create_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter to documents identified as one of the corpus languages."""
    return stages.filter_known_languages(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document in each cluster."""
    return stages.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence of each."""
    return stages.remove_repeated_passages(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the document text."""
    return stages.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its token ids, sequence and offset."""
    return assign_to_sequences(
        tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeated_passages", cut_repeated_passages),
    ("redact_secrets", redact_secrets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_documents(spark, sf_dir)
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialise_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args()
    run(create_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
