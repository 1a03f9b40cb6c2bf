"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "two words",
    "ÉCOLE école İstanbul ΟΔΟΣ straße é ́",
    "no break and\x1cseparators\x85here",
    "nul\x00byte nul\x00byte\x00 \x00",
    "日本語の文章、空白なし。" * 12,
    "😀 😀😀 don't it's <|endoftext|> 12 345",
    "x" * 300,
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row score n_tokens size length lane rank bucket runs block group figures prediction findings matches kept spans "
    "component_id new_text partition count shard"
).split()


def generate_text(
    seed: int,
    num_words: int,
    vocabulary: int = 2000,
    syllables: str = "ka lo mi nu pe ra si tu",
) -> str:
    """Generate random words from the given syllables. The vocabulary is the same for every seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()

    def build_word(word_id: int) -> str:
        return syllable_list[word_id % len(syllable_list)] + (
            build_word(word_id // len(syllable_list))
            if word_id >= len(syllable_list)
            else ""
        )

    return " ".join(build_word(rng.randrange(vocabulary)) for _ in range(num_words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with ids 0, 1, ... and extra columns that expose name collisions."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame like ``make_documents`` from explicit ``(doc_id, text)`` pairs."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows sorted by ``doc_id``, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))
