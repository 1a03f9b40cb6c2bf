"""Repetition quality filters based on the fraction of a text in duplicate lines and word n-grams.

Metrics are computed independently over each full text, so no shuffle is needed and duplicate rows get the same result.
Null text is treated as empty: all its metrics are 0 and it fails the filter.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wattscreen.functions.arithmetic import all_of
from wattscreen.llm.arrays import (
    sizes_to_bounds,
    segment_sums,
    mix64,
    parent_indices,
    run_bounds,
)
from wattscreen.llm.tasks import apply_text_udf
from wattscreen.llm.texts import TextBlock, Words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINE_COUNT_COLUMNS = ("n_lines", "dup_line_chars")
IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
# Maximum fraction of characters in duplicate n-grams, keyed by n, as published for MassiveText (Rae et al., 2021).
MAX_DUP_NGRAM_FRACTIONS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy. Character fractions count only characters within words."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_words_percent: int = 30
    max_dup_line_char_share: float = 0.20
    max_dup_ngram_char_shares: Mapping[int, float] = field(
        default_factory=MAX_DUP_NGRAM_FRACTIONS.copy
    )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id``, the ``repetition_metrics`` fields and two quality flags per row. Other columns are dropped.

    ``base_failed`` flags texts that are too short or have too many words in repeated windows. ``kept`` flags texts
    that pass those checks and all duplicate line and n-gram thresholds. A fraction equal to its threshold passes.
    """
    metrics_df = docs.select(
        "doc_id", repetition_metrics("text", rules).alias("figures")
    ).select("doc_id", "figures.*")
    n_words = col("n_words")
    word_chars = col("word_chars")
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_words_percent * n_words
    )
    thresholds = {
        _ngram_column_name(length): fraction
        for length, fraction in rules.max_dup_ngram_char_shares.items()
    }
    within_limits = [
        col("dup_line_chars") <= rules.max_dup_line_char_share * word_chars,
        *(col(name) <= fraction * word_chars for name, fraction in thresholds.items()),
    ]
    flags = failed.alias("base_failed"), (~failed & all_of(within_limits)).alias("kept")
    return metrics_df.select(
        "doc_id", *COUNT_COLUMNS, *flags, *LINE_COUNT_COLUMNS, *thresholds
    )


def repetition_metrics(
    text: Column | str, rules: RepetitionRules = RepetitionRules()
) -> Column:
    """Return a struct of repetition counts. Words are split on ASCII whitespace, and characters are code points.

    - ``n_words``, ``word_chars``, ``n_symbols``: words, their characters, and occurrences of any of ``#*$%&|<>``.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``dup_line_chars``: word characters in those duplicate lines.
    - ``n_repeat_words``: words in repeated windows of ``window_words`` words, including the first occurrence.
    - ``dup_<n>gram_chars``: word characters in n-grams that also start earlier, counting overlaps once.
    """
    ngram_lengths = tuple(rules.max_dup_ngram_char_shares)

    def compute_metrics(texts: list[bytes]) -> dict[str, np.ndarray]:
        block = TextBlock(texts)
        words = block.words()
        cumulative_chars = sizes_to_bounds(
            block.count_characters(words.starts, words.ends)
        )
        symbol_offsets = np.flatnonzero(
            np.frombuffer(block.raw.translate(IS_SYMBOL), bool)
        )
        return {
            "n_words": np.diff(words.bounds),
            "word_chars": np.diff(cumulative_chars[words.bounds]),
            "n_symbols": np.diff(np.searchsorted(symbol_offsets, block.bounds)),
            **_line_metrics(block, words, cumulative_chars),
            **_ngram_metrics(
                words, cumulative_chars, ngram_lengths, rules.window_words
            ),
        }

    metric_names = (
        *COUNT_COLUMNS,
        *LINE_COUNT_COLUMNS,
        *map(_ngram_column_name, ngram_lengths),
    )
    return apply_text_udf(
        text, compute_metrics, ", ".join(f"{name} long" for name in metric_names)
    )


def _ngram_column_name(length: int) -> str:
    return f"dup_{length}gram_chars"


def _line_metrics(
    block: TextBlock, words: Words, cumulative_chars: np.ndarray
) -> dict[str, np.ndarray]:
    line_starts = np.append(0, np.flatnonzero(block.data == ord("\n")) + 1)
    first_word_indices = np.searchsorted(words.starts, line_starts)
    lines = np.flatnonzero(np.diff(first_word_indices))
    bounds = np.searchsorted(line_starts[lines], block.bounds)
    _, seen_before = _flag_duplicates_within_texts(
        block.hash_spans(line_starts[lines], line_starts[lines + 1]), bounds
    )
    line_chars = np.diff(cumulative_chars[first_word_indices])[lines]
    return {
        "n_lines": np.diff(bounds),
        "n_dup_lines": segment_sums(seen_before, bounds),
        "dup_line_chars": segment_sums(line_chars * seen_before, bounds),
    }


def _ngram_metrics(
    words: Words,
    cumulative_chars: np.ndarray,
    ngram_lengths: Sequence[int],
    window_words: int,
) -> dict:
    metrics = {}
    for length in {*ngram_lengths, window_words}:
        ngrams = words.ngrams(length)
        is_repeated, seen_before = _flag_duplicates_within_texts(
            ngrams.hashes, ngrams.bounds
        )
        metrics[_ngram_column_name(length)] = _coverage(
            ngrams.firsts[seen_before], length, cumulative_chars, words
        )
        if length == window_words:
            metrics["n_repeat_words"] = _coverage(
                ngrams.firsts[is_repeated],
                length,
                np.arange(len(cumulative_chars)),
                words,
            )
    return metrics


def _flag_duplicates_within_texts(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash occurs more than once in its text, and whether it occurs earlier in it."""
    keys = hashes ^ mix64(np.arange(len(bounds) - 1))[parent_indices(bounds)]
    order = np.argsort(keys)
    key_bounds = run_bounds(keys[order])
    first_indices = np.minimum.reduceat(order, key_bounds[:-1])
    seen_before = np.ones(len(keys), bool)
    seen_before[first_indices] = False
    is_repeated = seen_before.copy()
    is_repeated[first_indices[np.diff(key_bounds) > 1]] = True
    return is_repeated, seen_before


def _coverage(
    starts: np.ndarray, length: int, cumulative_weights: np.ndarray, words: Words
) -> np.ndarray:
    """Sum, per text, the weights of the words covered by the n-grams at ``starts``, counting overlaps once."""
    ends = starts + length
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return segment_sums(
        cumulative_weights[ends] - cumulative_weights[starts],
        np.searchsorted(starts, words.bounds),
    )
