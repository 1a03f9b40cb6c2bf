"""License detection using fingerprints for candidate generation and sequence alignment for template coverage.

The templates' word trigrams are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an inverted index. Every trigram
of a text is looked up, so any run of ``GRAM_WORDS + WINDOW_GRAMS - 1`` words shared with a template is detected. Hits
that agree on the template's start offset form a candidate, which is verified by a banded local alignment around that
diagonal. The index depends only on the templates and is shipped in the task closure, so no shuffle is needed.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from wattscreen.llm.arrays import parent_indices
from wattscreen.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from wattscreen.llm.tasks import apply_text_udf
from wattscreen.llm.texts import ALPHANUMERIC, TextBlock, Words

GRAM_WORDS = 3
WINDOW_GRAMS = 3
BAND_WORDS = 16
MATCH_POINTS, EDIT_POINTS = 2, -1
# Fraction of a template's fingerprints a candidate must match. Changing one word in five still leaves 40% intact.
MIN_FINGERPRINT_SHARE = 0.2
_PREFILTER_BITS = 18
MATCHES_TYPE = (
    "array<struct<start: long, end: long, license: string, form: string, matched_words: int, template_words: int,"
    " coverage: double>>"
)


class Alignment(NamedTuple):
    """A local alignment: its score, the counts of matched template words and key words, and its span in the text."""

    points: int
    matched: int
    keys_matched: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted distinct ``licenses``, and ``matches`` ordered by position.

    A match has a span in code points (end exclusive) and a ``coverage``: the fraction of the template's words matched
    in order. Words are case-insensitive runs of ASCII letters and digits, so line wrapping and comment markers are
    ignored. When matches overlap, the highest alignment score wins; ties are broken by higher coverage, then template
    order. Null or empty texts have no matches. Rows are processed independently, so null and duplicate ids pass
    through. Other columns are dropped.
    """
    matches = apply_text_udf(
        "text", TemplateIndex(templates, min_coverage).find_licenses, MATCHES_TYPE
    )
    licenses = array_sort(array_distinct("matches.license")).alias("licenses")
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id", licenses, "matches"
    )


def winnow(hashes: np.ndarray, window: int = WINDOW_GRAMS) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum in each sliding window."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: Sequence,
    keys: Sequence[bool],
    text: Sequence,
    diagonal: int,
    band: int = BAND_WORDS,
) -> Alignment:
    """Run banded Smith-Waterman, keeping template word ``i`` within ``band`` of text word ``i + diagonal``."""
    best, prev_row = Alignment(0, 0, 0, 0, 0), {}
    for row, (word, is_key) in enumerate(zip(template, keys)):
        curr_row = {}
        for col in range(
            max(0, row + diagonal - band), min(len(text), row + diagonal + band + 1)
        ):
            predecessors = [
                cell
                for cell in (
                    prev_row.get(col - 1),
                    prev_row.get(col),
                    curr_row.get(col - 1),
                )
                if cell
            ]
            candidates = [
                (score + EDIT_POINTS, *rest)
                for score, *rest in predecessors
                if score + EDIT_POINTS > 0
            ]
            if text[col] == word:
                score, matched, keys_matched, start = prev_row.get(
                    col - 1, (0, 0, 0, col)
                )
                candidates.append(
                    (score + MATCH_POINTS, matched + 1, keys_matched + is_key, start)
                )
                best = max(best, Alignment(*candidates[-1], col + 1))
            if candidates:
                curr_row[col] = max(candidates)
        prev_row = curr_row
    return best


class TemplateIndex:
    """Tokenised templates with an inverted index from winnowed fingerprint to (template, position) postings."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = templates
        self._min_coverage = min_coverage
        self._words = []
        self._keys = []
        self._votes_needed = []
        self._postings = {}
        for template_id, template in enumerate(templates):
            words = TextBlock(
                re.split(rb"[{}]", template.text.encode()), lower_case=True
            ).words(ALPHANUMERIC)
            if len(words.hashes) < GRAM_WORDS:
                raise ValueError(
                    f"A template of {template.license} has fewer than {GRAM_WORDS} words"
                )
            ngram_hashes = (
                words._replace(bounds=words.bounds[[0, -1]]).ngrams(GRAM_WORDS).hashes
            )
            positions = winnow(ngram_hashes).tolist()
            for position in positions:
                self._postings.setdefault(int(ngram_hashes[position]), []).append(
                    (template_id, position)
                )
            self._words.append(words.hashes.tolist())
            self._keys.append((parent_indices(words.bounds) % 2 == 1).tolist())
            self._votes_needed.append(
                MIN_FINGERPRINT_SHARE * min_coverage * len(positions)
            )
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[
            [fingerprint >> (64 - _PREFILTER_BITS) for fingerprint in self._postings]
        ] = True

    def find_licenses(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return the license matches for each text."""
        block = TextBlock(texts, lower_case=True)
        words = block.words(ALPHANUMERIC)

        @cache
        def align_cached(
            template_id: int, segment: tuple[int, ...], diagonal: int
        ) -> Alignment:
            return align(
                self._words[template_id],
                self._keys[template_id],
                segment,
                diagonal,
                self._band(template_id),
            )

        accepted = [[] for _ in texts]
        for row, template_id, start in self._candidates(words):
            length = len(self._words[template_id])
            band = self._band(template_id)
            low = max(start - band, int(words.bounds[row]))
            high = min(start + length + band, words.bounds[row + 1])
            match = align_cached(
                template_id, tuple(words.hashes[low:high].tolist()), start - low
            )
            if (
                match.matched >= self._min_coverage * length
                and match.keys_matched == sum(self._keys[template_id])
            ):
                span = (
                    np.array(
                        [
                            words.starts[low + match.start],
                            words.ends[low + match.end - 1],
                        ]
                    )
                    - block.bounds[row]
                )
                accepted[row].append(
                    (template_id, match._replace(start=int(span[0]), end=int(span[1])))
                )
        return [
            list(self._describe(text, self._without_overlaps(matches)))
            for text, matches in zip(texts, accepted)
        ]

    def _band(self, template_id: int) -> int:
        """Return the band width, capped so that a short notice cannot align with its next occurrence."""
        return min(BAND_WORDS, len(self._words[template_id]) // 2)

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, template id, start word) wherever enough fingerprints agree on the start offset."""
        ngrams = words.ngrams(GRAM_WORDS)
        votes = defaultdict(list)
        hits = np.flatnonzero(self._sieve[ngrams.hashes >> (64 - _PREFILTER_BITS)])
        rows = np.searchsorted(ngrams.bounds, hits, "right") - 1
        for row, offset, fingerprint in zip(
            rows.tolist(), ngrams.firsts[hits].tolist(), ngrams.hashes[hits].tolist()
        ):
            for template_id, position in self._postings.get(fingerprint, ()):
                votes[row, template_id].append(offset - position)
        for (row, template_id), starts in votes.items():
            starts.sort()
            offset = 0
            while offset < len(starts):
                end = bisect_right(
                    starts, starts[offset] + self._band(template_id), offset
                )
                if end - offset >= self._votes_needed[template_id]:
                    yield row, template_id, starts[(offset + end) // 2]
                offset = end

    def _without_overlaps(
        self, hits: list[tuple[int, Alignment]]
    ) -> list[tuple[int, Alignment]]:
        selected = []
        for template_id, match in sorted(
            hits, key=lambda item: (-item[1].points, len(self._words[item[0]]), item)
        ):
            index = bisect_left(selected, match.end, key=lambda item: item[1].start)
            if not index or selected[index - 1][1].end <= match.start:
                selected.insert(index, (template_id, match))
        return selected

    def _describe(
        self, text: bytes, matches: list[tuple[int, Alignment]]
    ) -> Iterator[tuple]:
        """Yield ``MATCHES_TYPE`` structs, converting byte offsets to code point offsets incrementally."""
        end = byte_pos = 0
        for template_id, match in matches:
            start = end + len(
                text[byte_pos : match.start].decode(errors="surrogateescape")
            )
            end = start + len(
                text[match.start : match.end].decode(errors="surrogateescape")
            )
            byte_pos = match.end
            template = self._templates[template_id]
            length = len(self._words[template_id])
            yield start, end, template.license, template.form, match.matched, length, match.matched / length
