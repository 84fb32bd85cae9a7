"""Tests for PII detection. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.personal_data.candidates import candidate_spans
from playmart.llm.personal_data.job import (
    find_personal_data,
    train_classifier,
    with_candidates,
)
from playmart.llm.personal_data.model import (
    estimate_accuracies,
    fit_classifier,
    posterior,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    read_document_texts,
    with_clashing_columns,
)

PII_CASES = {
    "write to kim.lee@mail.example.org.": ("email", "kim.lee@mail.example.org"),
    "from 192.0.2.44 today": ("ip", "192.0.2.44"),
    "version 1.2.3.4 is out": ("ip", "1.2.3.4"),
    "🌙 pay with 4111 1111 1111 1111": ("card", "4111 1111 1111 1111"),
    "ring +1 (202) 555-0143 soon": ("phone", "+1 (202) 555-0143"),
    "call (202) 555-0143 soon": ("local_phone", "(202) 555-0143"),
    "her SSN is 078-05-1120": ("national_id", "078-05-1120"),
    "send it to DE89 3704 0044 0532 0130 00 please": (
        "iban",
        "DE89 3704 0044 0532 0130 00",
    ),
    "he was born on 1984-02-29.": ("birth_date", "1984-02-29"),
    "she lives at 12 Maple Street now": ("address", "12 Maple Street"),
    "we met Maria Garcia there": ("name", "Maria Garcia"),
    "ask Dr. Quillon Varga about it": ("name", "Quillon Varga"),
    "contact kim [at] example [dot] org": (
        "masked_email",
        "kim [at] example [dot] org",
    ),
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "the General Public License of New York",
    "order 202-555-0143 has shipped",
    "published 2021-03-01 in Velden Quorra",
    "4111111111111112 and 256.1.1.1 and 123456789 and +1 23",
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return PII spans using a naive reference implementation of the deterministic rules."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (é0٣",
                "b.c",
                "1.",
                "255.",
                "256",
                "007",
                "+49",
                "4111",
                "1111",
                "0000000",
            ]
        )
    )
)
def test_linear_time_patterns_match_reference(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in candidate_spans(text) if span.certain
    ] == reference_pii_spans(text)


def test_detects_pii_without_false_positives(spark):
    texts = [*PII_CASES, *NON_PII_TEXTS]
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    detected = {
        texts[doc_id]: [
            (span.kind, texts[doc_id][span.start : span.end]) for span in spans
        ]
        for doc_id, spans in rows
    }
    assert detected == {
        text: [PII_CASES[text]] if text in PII_CASES else [] for text in texts
    }


def test_label_model_learns_accuracies_unsupervised_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.97, 0.9, 0.7, 0.55, 0.55])
    labels = rng.choice([-1, 1], 20_000)
    votes = np.where(
        rng.random((len(labels), 5)) < true_accuracies,
        labels[:, None],
        -labels[:, None],
    )
    votes *= rng.random(votes.shape) < 0.8
    estimated_accuracies = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True), prior=0
    )
    assert estimated_accuracies == pytest.approx(true_accuracies, abs=0.09)
    weighted_vote_accuracy = (
        (posterior(votes, estimated_accuracies, prior=0) > 0.5) == (labels > 0)
    ).mean()
    assert (
        weighted_vote_accuracy > ((votes.sum(axis=1) > 0) == (labels > 0)).mean() + 0.03
    )


def test_classifier_learns_feature_weights_from_votes():
    votes = np.array([[1, 1, 1], [0, 0, 0]])
    features = np.eye(2)
    weights = fit_classifier(
        votes, features, np.array([500.0, 500.0]), np.full(3, 0.85)
    )
    assert weights[-2] > 0 > weights[-1]


def test_conflicting_labeling_function_gets_low_estimated_accuracy(spark):
    texts = ["under the Apache License"] * 200 + ["dear Maria Garcia"] * 20
    accuracies = train_classifier(
        with_candidates(documents(spark, enumerate(texts)))
    ).accuracies["name"]
    assert accuracies["usual_form"] < 0.6 < 0.8 < accuracies["listed_end"]


def test_preserves_rows_with_edge_case_input(spark):
    long_text = "a" * 500_000 + " @ " + "7" * 500_000 + " x@y.org"
    rows = [
        (None, "a@b.co"),
        (1, "a@b.co"),
        (1, "a@b.co"),
        (2, long_text),
        *((3, text) for text in EDGE_CASE_TEXTS),
    ]
    pii_df = find_personal_data(with_clashing_columns(documents(spark, rows)))
    expected = [
        (None, 6),
        (1, 6),
        (1, 6),
        (2, len(long_text)),
        *[(3, None)] * len(EDGE_CASE_TEXTS),
    ]
    assert_same_rows(
        pii_df.selectExpr("doc_id", "explode_outer(personal_data.end)"), expected
    )
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_personal_data_report_counts_and_hashes_rule_based_spans(compiled, sample_dir):
    expected = []
    for doc_id, text in read_document_texts(sample_dir).items():
        spans = reference_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.personal_data(compiled, sample_dir), expected)
