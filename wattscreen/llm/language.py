"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled windows, then applied to every window of every text without a
shuffle. Its size is bounded by its hyperparameters and ``MAX_LANGUAGES`` and is well under a megabyte.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from wattscreen.errors import DataCheckError
from wattscreen.functions.arithmetic import literal_map
from wattscreen.llm.arrays import sizes_to_bounds
from wattscreen.llm.byte_network import WINDOW_BYTES, ByteNetwork, split_into_windows
from wattscreen.llm.tasks import apply_text_udf, encode_utf8

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 1000
SAMPLE_WINDOWS = 32_000


@dataclass(frozen=True)
class LanguageIdentifier:
    """A picklable language classifier: a trained network and the language label of each output."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``prediction`` fields for each row. Null and duplicate ids are preserved."""
        return docs.select(
            "doc_id", self.prediction("text").alias("prediction")
        ).select("doc_id", "prediction.*")

    def prediction(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its byte-weighted mean probability over the text's windows.

        Texts that are null or contain no letters get ``und`` with a score of 0. Ties are broken by language sort order.
        """
        return apply_text_udf(
            text, self.predict_languages, "lang_pred string, score double"
        )

    def predict_languages(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return the language and score for each text in an in-memory batch. See ``prediction``."""
        if self.network is None:
            return [(UNDETERMINED_LANGUAGE, 0.0)] * len(texts)
        windows, window_counts = split_into_windows(texts)
        byte_counts = np.count_nonzero(windows, axis=1, keepdims=True).clip(min=1)
        weighted_probs = np.add.reduceat(
            self.network.probabilities(windows) * byte_counts,
            sizes_to_bounds(window_counts)[:-1],
        )
        scores = weighted_probs.max(axis=1) / weighted_probs.sum(axis=1)
        return [
            (
                (self.languages[label], score)
                if _has_letter(text)
                else (UNDETERMINED_LANGUAGE, 0.0)
            )
            for text, label, score in zip(
                texts, weighted_probs.argmax(axis=1).tolist(), scores.tolist()
            )
        ]


def train_identifier(
    labelled_docs: DataFrame,
    sample_windows: int = SAMPLE_WINDOWS,
    filters_per_width: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a ``lang`` classifier on at most ``sample_windows`` windows of ``text``, balanced across languages.

    Rows with a null language or no letters are ignored. If no rows remain, the classifier labels every text as
    undetermined. The result does not depend on row order or partitioning.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    valid_docs = valid_docs.select(
        "doc_id",
        col("lang").cast("string").alias("lang"),
        encode_utf8("text").alias("text"),
    )
    doc_counts = dict(valid_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise DataCheckError(f"The column lang has more than {MAX_LANGUAGES} values")
    sample = (
        _sample_windows(valid_docs, doc_counts, sample_windows, seed).collect()
        if doc_counts
        else []
    )
    if not sample:
        return LanguageIdentifier((), None)
    languages = sorted({row.lang for row in sample})
    labels = np.array([languages.index(row.lang) for row in sample])
    windows, _ = split_into_windows([bytes(row.window) for row in sample])
    network = ByteNetwork.train(windows, labels, filters_per_width, steps, seed)
    # Training was class-balanced, so add the log priors to resolve ambiguous texts by actual language frequency.
    network.output_bias[:] += np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageIdentifier(tuple(languages), network)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _sample_windows(
    docs: DataFrame, doc_counts: dict[str, int], limit: int, seed: int
) -> DataFrame:
    """Sample windows at hash-derived offsets, undersampling common languages and oversampling rare ones."""
    sampling_rates = literal_map(
        {
            language: limit / len(doc_counts) / count
            for language, count in doc_counts.items()
        }
    )
    doc_hash = xxhash64("doc_id", "text", lit(seed))
    num_samples = floor(
        sampling_rates[col("lang")] + pmod(doc_hash, lit(1 << 52)) / (1 << 52)
    )
    num_offsets = greatest(octet_length("text") - WINDOW_BYTES + 1, lit(1))

    def sample_window(sample_index: Column) -> Column:
        sample_hash = xxhash64("identity", sample_index)
        start = (pmod(sample_hash, num_offsets) + 1).cast("int")
        return struct(
            sample_hash.alias("luck"),
            substring("text", start, WINDOW_BYTES).alias("window"),
        )

    sampled_docs = docs.withColumns(
        {"identity": doc_hash, "draws": least(num_samples, num_offsets)}
    ).filter("draws > 0")
    windows = sampled_docs.select(
        "lang", inline(transform(sequence(lit(1), "draws"), sample_window))
    )
    return windows.orderBy("luck", "lang", "window").limit(limit)
