"""Scan a corpus once for PII candidates, train a classifier on all of them, and keep those it accepts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import collection_literal
from playmart.llm.personal_data.candidates import KINDS, candidate_spans
from playmart.llm.personal_data.gazetteer import Gazetteer
from playmart.llm.personal_data.labelers import (
    LABELERS,
    FEATURE_BUCKETS,
    Mention,
    extract_mention_features,
    apply_labelers,
)
from playmart.llm.personal_data.model import estimate_accuracies, fit_classifier
from playmart.llm.spans import SPAN_FIELDS
from playmart.llm.tasks import as_text, make_scalar_udf, utf8
from playmart.sources.scratch import materialize

_CANDIDATES = (
    f"array<struct<{SPAN_FIELDS}, votes: array<tinyint>, traits: array<tinyint>>>"
)


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated accuracies (by labeler name) and the classifier weights trained from them, for each span kind."""

    accuracies: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    def accepted(self, candidates_col: str, threshold: float = 0.5) -> Column:
        """Keep candidates that are certain or reach ``threshold``, replacing ``votes`` and ``traits`` with ``score``."""

        def score_span(span: Column) -> Column:
            weights = collection_literal(self.weights, "map<string, array<double>>")[
                span.kind
            ]
            terms = F.concat(
                F.transform(
                    span.votes,
                    lambda vote, labeler_idx: vote * weights[1 + labeler_idx],
                ),
                F.transform(
                    span.traits,
                    lambda feature_idx: weights[1 + len(LABELERS) + feature_idx],
                ),
            )
            log_odds = F.aggregate(terms, weights[0], lambda acc, term: acc + term)
            return span.withField("score", 1 / (1 + F.exp(-log_odds))).dropFields(
                "votes", "traits"
            )

        return F.filter(
            F.transform(candidates_col, score_span),
            lambda span: span.certain | (span.score >= threshold),
        )


def find_personal_data(
    docs: DataFrame, lists: Gazetteer = Gazetteer(), threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and ``personal_data``: the scored spans in each row's full text, ordered by start, then kind.

    Valid email addresses, IP addresses, card numbers and international phone numbers are always kept. Names, postal
    addresses and the other kinds are filtered by score. Each input row produces one output row, even if its id is
    null or duplicated. Null or empty text has no spans, and other columns are ignored.
    """
    candidates_df = materialize(
        with_candidates(docs, lists).select("doc_id", "candidates")
    )
    accepted_spans = train_classifier(candidates_df).accepted("candidates", threshold)
    return candidates_df.select("doc_id", accepted_spans.alias("personal_data"))


def with_candidates(docs: DataFrame, lists: Gazetteer = Gazetteer()) -> DataFrame:
    """Add a ``candidates`` column of possible PII spans, each with its labeler votes and hashed features."""
    candidates_udf = make_scalar_udf(
        docs.sparkSession, partial(_voted_candidates, lists=lists), _CANDIDATES
    )
    return docs.withColumn("candidates", candidates_udf(utf8("text")))


def train_classifier(candidates_df: DataFrame) -> SpanClassifier:
    """Train on all candidates. Only counts per vote and feature pattern are collected, which stay small at any scale."""
    pattern_counts = (
        candidates_df.select(F.inline("candidates"))
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    accuracies, weights = {}, {}
    for kind in KINDS:
        rows = sorted(row for row in pattern_counts if row.kind == kind)
        votes = np.array([row.votes for row in rows]).reshape(len(rows), len(LABELERS))
        counts = np.array([row["count"] for row in rows], float)
        features = np.zeros((len(rows), 2 * FEATURE_BUCKETS))
        for feature_vector, row in zip(features, rows):
            feature_vector[row.traits] = 1
        estimates = estimate_accuracies(votes, counts)
        accuracies[kind] = {
            labeler.__name__: accuracy
            for labeler, accuracy in zip(LABELERS, estimates.tolist())
        }
        weights[kind] = fit_classifier(votes, features, counts, estimates).tolist()
    return SpanClassifier(accuracies, weights)


def _voted_candidates(data: bytes, lists: Gazetteer) -> list[tuple]:
    text = as_text(data)
    mentions = ((span, Mention.of(text, span)) for span in candidate_spans(text))
    return [
        (*span, apply_labelers(mention, lists), extract_mention_features(mention))
        for span, mention in mentions
    ]
