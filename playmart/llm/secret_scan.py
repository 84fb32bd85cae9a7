"""Detect secrets in text by matching known formats, and by entropy for unknown formats.

A candidate is a long run of characters commonly used in keys. It is scored against the narrowest character class
that matches it, because random hexadecimal has fewer bits per character than random Base64.
Entropy is computed over a sliding window, so a long readable prefix does not lower a key's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.spans import SPAN_FIELDS, Span, redact
from playmart.llm.tasks import as_text, make_scalar_udf, utf8

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 8
_KEY_FORMATS = {
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
FORMAT_KINDS = ("assign", *_KEY_FORMATS)

# Every key format match falls within a candidate, so only candidates need to be searched for keys.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold that about 95% of random windows over it reach."""

    name: str
    alphabet: str
    window: int
    bits: float


CLASSES = (
    CharacterClass("base16", r"[0-9a-f_-]+|[0-9A-F_-]+", window=24, bits=3.15),
    CharacterClass("base36", r"[0-9a-z_-]+|[0-9A-Z_-]+", window=20, bits=3.55),
    CharacterClass("base64", r".+", window=20, bits=3.8),
)


@dataclass(frozen=True)
class AllowList:
    """Patterns for strings that look random but are not secret. They suppress entropy findings, never format matches.

    ``whole`` must match the entire candidate, ``inside`` a substring of it, and ``before`` the text directly before it.
    """

    whole: Sequence[str] = (
        r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUID
        r"sha(1|256|384|512)-.+",  # subresource integrity
        r"[^0-9A-Z]+|[^0-9a-z]+|[^A-Za-z]+",  # single-case letters, or digits
        r"(?>[A-Z]?[a-z]{3,}|[A-Z]{3,}(?![a-z])|[A-Z][a-z](?=[A-Z][a-z]{2})|[0-9]{1,4}(?![0-9A-Za-z])"
        r"|(?:^|[+/_-])[A-Za-z]{1,2}(?![A-Za-z])|[+/_-])+",  # identifiers and paths made of words
    )
    inside: Sequence[str] = (
        r"(?i)example|placeholder|changeme|redacted|abcdefgh|12345678",
    )
    before: Sequence[str] = (
        r";base64,",
        r"(?i)\b(commit|checksum|digest|etag|md5|sha-?[0-9]*)\W{1,4}",
    )

    def allows(self, candidate: str, preceding: str) -> bool:
        return (
            any(re.fullmatch(pattern, candidate) for pattern in self.whole)
            or any(re.search(pattern, candidate) for pattern in self.inside)
            or any(re.search(rf"{pattern}\Z", preceding) for pattern in self.before)
        )


def with_secrets(docs: DataFrame, allow: AllowList = AllowList()) -> DataFrame:
    """Add a ``secrets`` column with the credential spans in each full text, ordered by start and then by kind.

    Rows are scanned independently and never dropped, regardless of values or duplicates in other columns. Null or
    empty text has no spans. An existing ``secrets`` column is replaced.
    """
    return_type = f"array<struct<{SPAN_FIELDS}>>"
    scan_udf = make_scalar_udf(
        docs.sparkSession, lambda data: find_secrets(as_text(data), allow), return_type
    )
    return docs.withColumn("secrets", scan_udf(utf8("text")))


def redact_secrets(docs: DataFrame, allow: AllowList = AllowList()) -> DataFrame:
    """Replace each secret in ``text`` with a placeholder, keeping all rows and columns.

    Rows without secrets are unchanged. If an ``n_chars`` column exists, it is recomputed for the redacted rows.
    """
    redacted_text = make_scalar_udf(
        docs.sparkSession, partial(_redact_if_needed, allow=allow), "string"
    )(utf8("text"))
    updates = {"text": redacted_text, "n_chars": F.length(redacted_text)}
    return docs.withColumns(
        {
            name: F.coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def find_secrets(text: str, allow: AllowList = AllowList()) -> list[Span]:
    """Return the secret spans in ``text``, omitting high-entropy spans fully covered by a single format match."""
    assignments = _ASSIGNMENT.finditer(text) if ":" in text or "=" in text else ()
    spans = [
        Span("assign", *match.span(), True)
        for match in assignments
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    ]
    for candidate in _CANDIDATE.finditer(text):
        for kind, pattern in _KEY_FORMATS.items():
            spans += [
                Span(kind, *match.span(), True)
                for match in pattern.finditer(text, *candidate.span())
            ]
        spans += _find_high_entropy_spans(candidate, allow)
    findings, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.certain or span.end > max_end:
            findings.append(span)
            max_end = max(max_end, span.end)
    return findings


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of ``window`` characters.

    Entropy equals log(window) - sum(count * log(count)) / window, and each step updates only two of the counts.
    """
    entropy_terms = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    counts, total = Counter(), 0.0
    for position, incoming_char in enumerate(text):
        counts[incoming_char] += 1
        total += (
            entropy_terms[counts[incoming_char]]
            - entropy_terms[counts[incoming_char] - 1]
        )
        if position >= window - 1:
            yield math.log2(window) - total / window
            outgoing_char = text[position - window + 1]
            total -= (
                entropy_terms[counts[outgoing_char]]
                - entropy_terms[counts[outgoing_char] - 1]
            )
            counts[outgoing_char] -= 1


def _find_high_entropy_spans(candidate: re.Match, allow: AllowList) -> list[Span]:
    """Find a candidate's high-entropy windows and merge them into spans."""
    text, offset = candidate[0], candidate.start()
    if allow.allows(text, candidate.string[max(0, offset - 24) : offset]):
        return []
    char_class = next(
        char_class for char_class in CLASSES if re.fullmatch(char_class.alphabet, text)
    )
    spans: list[Span] = []
    for start, entropy in enumerate(window_entropies(text, char_class.window), offset):
        if entropy >= char_class.bits:
            span_start = (
                spans.pop().start if spans and start <= spans[-1].end else start
            )
            spans.append(
                Span(char_class.name, span_start, start + char_class.window, False)
            )
    return spans


def _redact_if_needed(data: bytes, allow: AllowList) -> str | None:
    text = as_text(data)
    spans = find_secrets(text, allow)
    return redact(text, spans) if spans else None
