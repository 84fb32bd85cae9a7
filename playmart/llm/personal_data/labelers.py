"""Labeling functions that vote on a candidate: 1 for PII, -1 for not PII, 0 to abstain."""

from __future__ import annotations

import re
from typing import NamedTuple
from zlib import crc32

from playmart.llm.personal_data.candidates import extract_digits, passes_luhn
from playmart.llm.personal_data.gazetteer import Gazetteer
from playmart.llm.spans import Span

_CONTEXT_CHARS = 40
FEATURE_BUCKETS = 16

# Typical format of each kind, adding constraints beyond the candidate pattern.
_COMMON_FORMATS = {
    "email": r".{1,64}@.+\.[A-Za-z]{2,}",
    "ip": r"[1-9][0-9]{1,2}(\.[0-9]{1,3}){3}",
    "card": r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}",
    "phone": r"\+[1-9].*",
    "masked_email": r".+[\])] ?\w.*",
    "iban": r"\w+|(\w{4} )+\w{1,4}",
    "national_id": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "local_phone": r"\([2-9][0-9]{2}\) ?[0-9]{3}-[0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}|0[1-9].{8,}",
    "birth_date": r"(19|20)[0-9]{2}-(0[1-9]|1[0-2])-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./](19|20)[0-9]{2}",
    "address": r"[1-9][0-9]{0,3}( \w+){2,3}",
    "name": r"\w+( \w\.)? \w+(-\w+)?",
}
# Digit groupings that are nearly unique to one kind.
_DISTINCTIVE_FORMATS = {
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "local_phone": r"(\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}",
}
# Context keywords that typically precede each kind.
_PHONE_CUES = r"call|phone|tel|telephone|mobile|cell|fax|telefon|téléphone|teléfono"
_MAIL_CUES = r"e-?mail|mail|contact|write|courriel|correo"
_CUES = {
    "email": _MAIL_CUES,
    "ip": r"ip|host|client|address|login",
    "card": r"card|visa|mastercard|amex|credit|karte|carte|tarjeta",
    "phone": _PHONE_CUES,
    "masked_email": _MAIL_CUES,
    "iban": r"iban|account|konto|compte|cuenta",
    "national_id": r"ssn|social security|taxpayer|national id",
    "local_phone": _PHONE_CUES,
    "birth_date": r"born|birth|birthday|dob|geboren|naissance|nacimiento",
    "address": r"lives?|address|resides?|ship|deliver",
    "name": r"mrs?|ms|dr|prof|dear|name|named|signed|regards|patient|herr|frau|madame|monsieur|señora?",
}
_NEGATIVE_CUES = r"version|release|build|order|invoice|isbn|sku|serial|tracking|ticket|published|updated|copyright"


class Mention(NamedTuple):
    """A candidate's text and its surrounding context."""

    kind: str
    value: str
    before: str
    after: str

    @classmethod
    def of(cls, text: str, span: Span) -> Mention:
        before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
        after = text[span.end : span.end + _CONTEXT_CHARS]
        return cls(
            span.kind, text[span.start : span.end], before.lower(), after.lower()
        )

    @property
    def words(self) -> list[str]:
        return re.findall(r"\w+", self.value.lower()) or [""]


def usual_form(mention: Mention, _: Gazetteer) -> int:
    return int(bool(re.fullmatch(_COMMON_FORMATS[mention.kind], mention.value)))


def self_evident(mention: Mention, _: Gazetteer) -> int:
    """Validate the checksum for cards and IBANs; otherwise check for a distinctive digit grouping."""
    if mention.kind == "card":
        return 1 if passes_luhn(extract_digits(mention.value)) else -1
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else -1
        )
    return int(
        mention.kind in _DISTINCTIVE_FORMATS
        and bool(re.fullmatch(_DISTINCTIVE_FORMATS[mention.kind], mention.value))
    )


def listed_start(mention: Mention, lists: Gazetteer) -> int:
    if mention.kind == "card":
        return int(mention.value.startswith(lists.card_prefixes))
    if mention.kind == "iban":
        return 1 if mention.value[:2].lower() in lists.bank_countries else 0
    return int(
        mention.kind == "name" and not lists.given_names.isdisjoint(mention.words[:-1])
    )


def listed_end(mention: Mention, lists: Gazetteer) -> int:
    suffixes_by_kind = {
        "name": lists.surnames,
        "address": lists.street_types,
        "email": lists.domains,
        "masked_email": lists.domains,
    }
    return int(mention.words[-1] in suffixes_by_kind.get(mention.kind, ()))


def listed_as_other(mention: Mention, lists: Gazetteer) -> int:
    return -int(
        mention.kind == "name" and not lists.other_names.isdisjoint(mention.words)
    )


def announced(mention: Mention, _: Gazetteer) -> int:
    return int(
        bool(
            re.search(rf"\b({_CUES[mention.kind]})\W+(\w+\W+){{0,2}}\Z", mention.before)
        )
    )


def announced_as_other(mention: Mention, _: Gazetteer) -> int:
    return -int(bool(re.search(rf"\b({_NEGATIVE_CUES})\W+(\w+\W+)?\Z", mention.before)))


def inside_a_code(mention: Mention, _: Gazetteer) -> int:
    return -int(
        bool(
            re.search(r"(\w[./_-]|[0-9] )\Z", mention.before)
            or re.match(r"[./_-]\w| [0-9]", mention.after)
        )
    )


REGEX_LABELERS = (usual_form, self_evident)
GAZETTEER_LABELERS = (listed_start, listed_end, listed_as_other)
CONTEXT_LABELERS = (announced, announced_as_other, inside_a_code)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)


def apply_labelers(mention: Mention, lists: Gazetteer) -> list[int]:
    return [labeler(mention, lists) for labeler in LABELERS]


def extract_mention_features(mention: Mention) -> list[int]:
    """Return hashed feature indices for the value's shape and the preceding word, used alongside the votes."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", mention.value))
    previous_word = "".join(re.findall(r"\w+", mention.before)[-1:])
    return [
        crc32(shape.encode()) % FEATURE_BUCKETS,
        FEATURE_BUCKETS + crc32(previous_word.encode()) % FEATURE_BUCKETS,
    ]
