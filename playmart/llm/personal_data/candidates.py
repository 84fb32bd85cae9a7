"""Generate candidate PII spans: rule matches, which are always accepted, and heuristic matches, which need scoring."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import regex

from playmart.llm.spans import Span


def extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in value.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


@dataclass(frozen=True)
class SpanMatcher:
    """A regex matcher for one kind of span. Skips texts that contain none of the substrings in ``needs``."""

    kind: str
    pattern: re.Pattern | regex.Pattern
    needs: tuple[str, ...] = tuple("0123456789")
    accepts: Callable[[str], bool] = bool

    def spans(self, text: str, certain: bool) -> list[Span]:
        if not any(substring in text for substring in self.needs):
            return []
        matches = self.pattern.finditer(text)
        return [
            Span(self.kind, *match.span(), certain)
            for match in matches
            if self.accepts(match[0])
        ]


# (*SKIP) and the lookbehinds stop the regex engine from retrying inside a long run that already failed to match.
RULE_MATCHERS = (
    SpanMatcher(
        "email",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
        needs=("@",),
    ),
    SpanMatcher(
        "ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), accepts=_is_ip
    ),
    SpanMatcher("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), accepts=_is_card),
    SpanMatcher(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        ("+",),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
)

_UPPER = "[A-ZÀ-ÖØ-Þ]"
_LOWER = "[a-zß-öø-ÿ]"
_CAPITALISED = f"{_UPPER}{_LOWER}++"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
HEURISTIC_MATCHERS = (
    SpanMatcher(
        "masked_email",
        re.compile(rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)+"),
        ("[at]", "(at)"),
    ),
    SpanMatcher(
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    ),
    SpanMatcher(
        "national_id",
        re.compile(r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    ),
    SpanMatcher(
        "local_phone",
        re.compile(
            r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}\b"
        ),
    ),
    SpanMatcher(
        "birth_date",
        re.compile(
            r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b"
        ),
    ),
    SpanMatcher("address", re.compile(rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}")),
    SpanMatcher(
        "name",
        re.compile(
            rf"{_UPPER}(?<!\w\w){_LOWER}++(?: {_UPPER}\.)?(?:[ -]{_CAPITALISED}){{1,3}}"
        ),
        (" ",),
    ),
)
RULE_KINDS = tuple(matcher.kind for matcher in RULE_MATCHERS)
KINDS = (*RULE_KINDS, *(matcher.kind for matcher in HEURISTIC_MATCHERS))


def candidate_spans(text: str) -> list[Span]:
    """Return candidates ordered by start, then kind. Drop heuristic matches that start inside a rule match."""
    spans = [
        span for matcher in RULE_MATCHERS for span in matcher.spans(text, certain=True)
    ]
    spans += [
        span
        for matcher in HEURISTIC_MATCHERS
        for span in matcher.spans(text, certain=False)
    ]
    candidates, max_rule_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.certain:
            max_rule_end = max(max_rule_end, span.end)
        if span.certain or span.start >= max_rule_end:
            candidates.append(span)
    return candidates
