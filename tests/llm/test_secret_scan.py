"""Tests for secret scanning. All keys and passwords are fake."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.secret_scan import (
    AllowList,
    find_secrets,
    redact_secrets,
    window_entropies,
    with_secrets,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    read_document_texts,
    with_clashing_columns,
)

FAKE_SECRET = "q8Zr2LmX0vTb7YcN4kWd1HsJ9fGp3AuE"


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Return spans matching the known secret formats, using a naive reference implementation."""
    formats = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in formats.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"=: '.é",
                "ToKen",
                "toKen",
                "api_key",
                "AKIA",
                "ABC123",
                "0123456789abcdef",
                FAKE_SECRET,
            ]
        )
    )
)
def test_known_format_detection_matches_reference(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_secrets(text) if span.certain
    ] == reference_secret_spans(text)


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=60), st.integers(1, 20))
def test_incremental_entropy_matches_per_window_computation(text, window):
    window_counts = [
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    ]
    expected = [
        -sum(count / window * math.log2(count / window) for count in char_counts)
        for char_counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet", ["0123456789ABCDEF", string.printable[:36], string.printable[:62]]
)
def test_detects_random_keys_in_each_alphabet(alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(500)]
    assert sum(bool(find_secrets(f"use {key} here")) for key in keys) >= 0.96 * len(
        keys
    )


def test_detects_key_after_long_low_entropy_prefix():
    (span,) = find_secrets("x" * 500 + FAKE_SECRET)
    assert 480 < span.start <= 500 and span.end == 500 + len(FAKE_SECRET)


@pytest.mark.parametrize(
    "text",
    [
        "3f2b8c1e-9d4a-4e7b-a6c5-0d1f2e3a4b5c",
        f"sha512-{FAKE_SECRET}",
        f"data:image/png;base64,{FAKE_SECRET}",
        f"{FAKE_SECRET}EXAMPLE",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "getElementsByClassNameWithXMLQuickJump",
        "src/main/java/org/Quickly_Browsing-2021/v2",
        "Donaudampfschifffahrtsgesellschaftskapitaen",
    ],
)
def test_common_false_positives_are_suppressed(text):
    assert find_secrets(text) == []


def test_allow_list_suppresses_entropy_matches_but_not_known_formats():
    allow_list = AllowList(inside=["q8Zr"])
    assert find_secrets(FAKE_SECRET) and not find_secrets(FAKE_SECRET, allow_list)
    assert [span.kind for span in find_secrets(f"token={FAKE_SECRET}", allow_list)] == [
        "assign"
    ]


def test_redaction_replaces_only_secrets_and_preserves_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (None, f"🌙 token = {'ab12' * 10}, {FAKE_SECRET}."),
        *[(1, long_text + FAKE_SECRET)] * 2,
        *((2, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert redact_secrets(docs_df).dtypes == docs_df.dtypes
    expected = [
        (None, "🌙 [ASSIGN], [BASE64]."),
        *[(1, long_text + "[BASE64]")] * 2,
        *rows[3:],
    ]
    assert_same_rows(redact_secrets(docs_df).select("doc_id", "text"), expected)
    assert with_secrets(docs_df).where("size(secrets) = 0").count() == len(
        EDGE_CASE_TEXTS
    )
    assert with_secrets(documents(spark, [])).isEmpty()


def test_redaction_scans_once_and_updates_n_chars_only_for_changed_text(spark):
    redacted_df = redact_secrets(
        documents(spark, [(1, f"é {FAKE_SECRET}"), (2, "clean")]).selectExpr(
            "*", "99L AS n_chars"
        )
    )
    assert get_physical_plan(redacted_df).count("apply(") == 1
    assert_same_rows(redacted_df, [(1, "é [BASE64]", 10), (2, "clean", 99)])


def test_invalid_utf8_does_not_fail_task(spark):
    docs_df = spark.range(1).selectExpr(
        f"concat(CAST(X'FF20' AS string), '{FAKE_SECRET}') AS text"
    )
    assert [
        tuple(span) for span in with_secrets(docs_df).select("secrets").first()[0]
    ] == [("base64", 2, 34, False)]


def test_secret_scan_report_counts_and_hashes_known_format_spans(compiled, sample_dir):
    expected = []
    for doc_id, text in read_document_texts(sample_dir).items():
        spans = reference_secret_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.secret_scan(compiled, sample_dir), expected)
