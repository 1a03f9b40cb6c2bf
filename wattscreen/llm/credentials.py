"""Secret scanning that links the related parts of a credential.

A usable credential has an identifier, a secret and an endpoint. Strong matches are distinctive and are always
reported. Weak candidates, such as a username, host, short password or random-looking string, are common in harmless
text, so they are reported only when a complementary part appears nearby in the same scope. Scopes never span
documents, so the interval join runs locally in the task that holds the text and needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from wattscreen.llm.tasks import apply_text_udf

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE_CHARS = 300
PLACEHOLDER = "[REDACTED]"
# A blank line, a line of dashes or an INI section header starts a new scope.
SCOPE_BREAK = re.compile(r"\n(?=[ \t]*+(?:-{3,}+|\[[^\]\n]{1,80}\])?[ \t\r]*+\n)")
FINDINGS_TYPE = (
    "array<struct<kind: string, role: string, start: long, end: long, credential: int>>"
)

_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"([A-Za-z0-9+/_.=-]+)"
_ACCOUNT_KEY_PATTERN = "user(?:_?name|_?id)?|uid|login|client_?id|app_?id|account_?(?:name|id|sid)|access_?key_?id"
_URL_SCHEME_PATTERN = r"\b[a-z][a-z0-9+]{1,15}://"


@dataclass(frozen=True)
class Detector:
    """A detection rule. If ``needs`` is set, matches are weak and require a nearby candidate with one of those roles.

    The pattern must be valid in both Python and RE2, which is used to prefilter texts that contain a match.
    """

    kind: str
    pattern: str
    role: str | None
    needs: tuple[str, ...] = ()
    accepts: Callable[[re.Match], bool] = bool


def _looks_random(match: re.Match) -> bool:
    unique_chars = set(match[0])
    return len(unique_chars) >= 16 and all(
        any(map(predicate, unique_chars))
        for predicate in (str.isupper, str.islower, str.isdigit)
    )


# A hex string is as likely to be a checksum as a key, so it has no role and cannot confirm weak candidates.
BASE_DETECTORS = (
    Detector(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        SECRET,
        accepts=lambda match: len(match[2]) >= 12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", IDENTIFIER),
    Detector("hex", r"[0-9a-f]{16,}", None),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "url_login",
        rf"{_URL_SCHEME_PATTERN}[^\s:/@]{{1,64}}:[^\s:/@]+@[A-Za-z0-9.-]+",
        None,
    ),
    Detector(
        "key", r"[A-Za-z0-9+/_-]{32,}={0,2}", SECRET, (IDENTIFIER,), _looks_random
    ),
    Detector(
        "password",
        rf"(?i)(password|passwd|secret|pwd|passphrase){_ASSIGNMENT_PATTERN}([^\s\"',;<>\[\]{{}}()]{{6,}})",
        SECRET,
        (IDENTIFIER, ENDPOINT),
        lambda match: len(set(match[2])) > 2,
    ),
    Detector(
        "account",
        rf"(?i)(?:{_ACCOUNT_KEY_PATTERN}){_ASSIGNMENT_PATTERN}[A-Za-z0-9@_.-]{{2,}}",
        IDENTIFIER,
        (SECRET,),
    ),
    Detector(
        "endpoint",
        rf"(?i)(?:{_URL_SCHEME_PATTERN}|(?:host(?:name)?|server){_ASSIGNMENT_PATTERN}(?:[a-z]+://)?)[a-z0-9.-]*[a-z0-9](?::[0-9]+)?",
        ENDPOINT,
        (SECRET,),
    ),
)


class Finding(NamedTuple):
    """A detected span in code points, end exclusive. Related findings within a text share a ``credential`` id."""

    kind: str
    role: str | None
    start: int
    end: int
    credential: int


class _Candidate(NamedTuple):
    detector: Detector
    scope: int
    start: int
    end: int


def scan_secrets(
    docs_df: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row, with findings sorted by start offset, then detector order.

    Each detector yields its leftmost non-overlapping matches, but findings of different kinds may overlap. Null or
    empty text has no findings. Rows are processed independently, so null and duplicate ids are preserved. Other
    columns are dropped.
    """

    def find_secrets(texts: list[bytes]) -> list[list[Finding]]:
        return _scan(texts, detectors, max_distance)

    return docs_df.select(
        "doc_id", apply_text_udf("text", find_secrets, FINDINGS_TYPE).alias("findings")
    )


def redact_text(
    text: Column | str,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE_CHARS,
) -> Column:
    """Replace each contiguous run of findings with ``PLACEHOLDER``. Nulls and texts without findings are unchanged."""

    def redact_secrets(texts: list[bytes]) -> list[bytes | None]:
        batch_findings = _scan(texts, detectors, max_distance)
        return [
            _redact_findings(text, findings) if findings else None
            for text, findings in zip(texts, batch_findings)
        ]

    return coalesce(apply_text_udf(text, redact_secrets, "binary").cast("string"), text)


def _scan(
    texts: list[bytes], detectors: Sequence[Detector], max_distance: int
) -> list[list[Finding]]:
    text_array = pa.array(texts, pa.large_binary())
    detectors_by_row = [[] for _ in texts]
    for detector in detectors:
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(text_array, detector.pattern)
        ).to_pylist():
            detectors_by_row[row_index].append(detector)
    return [
        (
            _link_candidates(_candidates(text, row_detectors), max_distance)
            if row_detectors
            else []
        )
        for text, row_detectors in zip(texts, detectors_by_row)
    ]


def _candidates(raw_text: bytes, detectors: Iterable[Detector]) -> list[_Candidate]:
    text = raw_text.decode(errors="surrogateescape")
    scope_breaks = [match.start() for match in SCOPE_BREAK.finditer(text)]
    candidates = [
        _Candidate(detector, bisect_left(scope_breaks, match.start()), *match.span())
        for detector in detectors
        for match in filter(
            detector.accepts, re.finditer(detector.pattern, text, re.ASCII)
        )
    ]
    return sorted(candidates, key=lambda candidate: candidate.start)


def _link_candidates(candidates: list[_Candidate], max_distance: int) -> list[Finding]:
    """Drop unconfirmed or redundant weak candidates, then assign a credential id to each group of nearby findings."""
    required_roles = {
        role for candidate in candidates for role in candidate.detector.needs
    }
    index_by_role = {
        role: _IntervalIndex(
            [candidate for candidate in candidates if candidate.detector.role == role]
        )
        for role in required_roles
    }
    strong_spans = {
        (candidate.start, candidate.end)
        for candidate in candidates
        if not candidate.detector.needs
    }
    findings = []
    credential_id = -1
    group_end = (-1, 0)
    for candidate in candidates:
        if candidate.detector.needs and (
            (candidate.start, candidate.end) in strong_spans
            or not any(
                index_by_role[role].has_one_near(candidate, max_distance)
                for role in candidate.detector.needs
            )
        ):
            continue
        credential_id += (candidate.scope, candidate.start - max_distance) > group_end
        group_end = max(group_end, (candidate.scope, candidate.end))
        findings.append(
            Finding(
                candidate.detector.kind,
                candidate.detector.role,
                candidate.start,
                candidate.end,
                credential_id,
            )
        )
    return findings


class _IntervalIndex:
    """Sorted build side of an interval semi-join. Each probe binary searches two ranges without materialising pairs."""

    def __init__(self, candidates: list[_Candidate]):
        self._starts = sorted(
            (candidate.scope, candidate.start) for candidate in candidates
        )
        self._ends = sorted(
            (candidate.scope, candidate.end) for candidate in candidates
        )

    def has_one_near(self, probe: _Candidate, max_distance: int) -> bool:
        search_ranges = (
            (self._ends, probe.start - max_distance, probe.start),
            (self._starts, probe.end, probe.end + max_distance),
        )
        return any(
            bisect_left(positions, (probe.scope, lower))
            < bisect_right(positions, (probe.scope, upper))
            for positions, lower, upper in search_ranges
        )


def _redact_findings(raw_text: bytes, findings: list[Finding]) -> bytes:
    text = raw_text.decode(errors="surrogateescape")
    unredacted_parts = []
    cursor = 0
    for finding in findings:
        if finding.start > cursor or not unredacted_parts:
            unredacted_parts.append(text[cursor : finding.start])
        cursor = max(cursor, finding.end)
    return PLACEHOLDER.join([*unredacted_parts, text[cursor:]]).encode(
        errors="surrogateescape"
    )
