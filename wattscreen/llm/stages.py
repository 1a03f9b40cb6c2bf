"""Corpus cleaning stages. Each takes documents and returns the retained rows with the same columns in the same order.

Columns other than ``doc_id``, ``text``, ``lang`` and ``n_chars`` pass through regardless of their names. When a stage
modifies a text, it also updates ``n_chars``. Empty input yields empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from wattscreen.llm.credentials import redact_text
from wattscreen.llm.language import (
    LETTER_PATTERN,
    UNDETERMINED_LANGUAGE,
    train_identifier,
)
from wattscreen.llm.near_copies import near_copy_classes
from wattscreen.llm.repeats import find_duplicate_spans, remove_spans
from wattscreen.llm.tasks import deduplicate_by_key

MIN_LANGUAGE_SCORE = 0.5


def filter_known_languages(
    docs: DataFrame, min_score: float = MIN_LANGUAGE_SCORE
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not reach ``min_score`` for any labelled language.

    The language identifier is trained on the input's ``lang`` column, which is left unchanged. If no document is
    labelled, only texts without letters are dropped. Rows are evaluated individually, even with null or duplicate ids.
    """
    identifier = train_identifier(docs)
    if not identifier.languages:
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    prediction = identifier.prediction("text")
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED_LANGUAGE)
        & (prediction["score"] >= min_score)
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 0.8 on five-word shingles. For duplicate ids, only the row
    with the smallest text is used. Rows with a null id or no words are retained.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicate_ids = (
        near_copy_classes(docs).filter("doc_id != component_id").select("doc_id")
    )
    return _wrap_rows(docs).join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove substrings of at least 100 bytes that occur earlier in the corpus, and drop documents this leaves blank.

    For duplicate ids, only the row with the smallest text is used. Rows with a null id or no text are retained.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    joined = _wrap_rows(docs).join(find_duplicate_spans(docs), "doc_id", "left")
    joined = joined.select(
        "row", remove_spans(col("row.text"), col("spans")).alias("new_text")
    )
    return _unwrap_with_text(
        joined.filter(col("new_text").isNull() | col("new_text").rlike(r"\S")),
        col("new_text"),
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace secrets and their associated parts with placeholders. All rows are retained and null text stays null."""
    return _unwrap_with_text(_wrap_rows(docs), redact_text(col("row.text")))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside its id to avoid name collisions with a stage's intermediate columns."""
    return docs.select("doc_id", struct("*").alias("row"))


def _unwrap_with_text(wrapped_df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the row struct, replacing ``text`` where ``new_text`` is not null and updating ``n_chars`` to match."""
    text = coalesce(new_text, "row.text")
    row = col("row").withField("text", text)
    row_schema = wrapped_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = when(text.eqNullSafe(col("row.text")), col("row.n_chars")).otherwise(
            F.length(text)
        )
        row = row.withField("n_chars", length.cast(row_schema["n_chars"].dataType))
    return wrapped_df.select(row.alias("row")).select("row.*")
