"""Text spans reported by the PII and secret scanners."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

SPAN_FIELDS = "kind: string, start: int, end: int, certain: boolean"


class Span(NamedTuple):
    """A code point range ``[start, end)``. A ``certain`` span matches a fixed rule and is kept regardless of score."""

    kind: str
    start: int
    end: int
    certain: bool


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace spans, which must be sorted by start, with ``[KIND]``. Overlapping spans merge and use the first kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
