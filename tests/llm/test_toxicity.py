"""Tests for the toxicity classifier. The toxic phrases are synthetic."""

from __future__ import annotations

import math
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm import queries
from playmart.llm.ftrl import Features, Ftrl
from playmart.llm.toxicity import drop_toxic, train_toxicity, with_toxicity
from tests.compare import assert_same_rows
from tests.conftest import get_dataset_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.made_up import make_df_from_tuples


def make_labels_df(spark, rows):
    return make_df_from_tuples(spark, "doc_id bigint, toxic int", rows)


def make_text_with_phrase(phrase: str, seed: int) -> str:
    words = generate_words(seed, 12, vocabulary=5000)
    return " ".join([*words[: seed % 12], phrase, *words[seed % 12 :]])


@pytest.fixture(scope="module")
def model(spark):
    """Train a model across several shards. Only word order distinguishes toxic uses of "you" and "fool"."""
    phrase_labels = {
        "dunce": 1,
        "you {} fool": 1,
        "fool {} you": 0,
        "hello": 0,
        "thanks": 0,
        "": 0,
    }
    rows = [
        (make_text_with_phrase(phrase.format(seed), seed), label)
        for seed in range(600)
        for phrase, label in phrase_labels.items()
    ]
    texts, labels = zip(*rows)
    edge_case_labels = [(None, 1), (0, None), (0, 1), (10**9, 1)]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, "hello")])
    )
    return train_toxicity(
        docs_df,
        make_labels_df(spark, [*enumerate(labels), *edge_case_labels]),
        shard_bytes=100_000,
    )


def test_ftrl_matches_per_coordinate_update_rule():
    learner = Ftrl(alpha=0.5, beta=1, l1=0.6, l2=0.1, epochs=1)
    rng = random.Random(0)
    examples = [
        (rng.sample(range(12), 3), [rng.random() for _ in range(3)], rng.randrange(2))
        for _ in range(80)
    ]
    z, n = [0.0] * 12, [0.0] * 12

    def compute_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.6
            else (math.copysign(0.6, z[i]) - z[i]) / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for indices, values, label in (
        examples[i] for i in np.random.default_rng(0).permutation(80)
    ):
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * value for i, value in zip(indices, values))
                )
            )
            - label
        )
        for i, gradient in zip(indices, np.multiply(values, error)):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
    fitted = learner.fit(
        [
            (Features(np.array(feature_indices), np.array(values)), label)
            for feature_indices, values, label in examples
        ],
        12,
    )
    assert dict(zip(*fitted)) == pytest.approx(
        {i: compute_weight(i) for i in range(12) if compute_weight(i)}, abs=1e-5
    )
    assert 0 < len(fitted.indices) < 12


def test_sparse_model_learns_words_stems_and_skip_grams(model):
    assert len(model.weights) < 200
    for seed in range(1000, 1020):
        assert all(
            model.score(make_text_with_phrase(toxic_phrase, seed).encode()) > 0.5
            for toxic_phrase in ("DUNCE!", "you utter fool")
        )
        assert all(
            model.score(make_text_with_phrase(clean_phrase, seed).encode()) < 0.5
            for clean_phrase in ("hello", "fool them, you")
        )
    assert model.score(make_text_with_phrase("dunces", 0).encode()) > 10 * model.score(
        make_text_with_phrase("", 0).encode()
    )


def test_scores_every_row_using_only_its_text(spark, model):
    clean_rows = [
        (None, "hello"),
        *[(1, " ".join(generate_words(0, 200_000)))] * 2,
        *((2, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*clean_rows, (None, "a dunce"), (1, "a dunce")])
    )
    assert (
        with_toxicity(docs_df, model).where("toxicity BETWEEN 0 AND 1").count()
        == len(clean_rows) + 2
    )
    assert drop_toxic(docs_df, model).dtypes == docs_df.dtypes
    assert_same_rows(drop_toxic(docs_df, model).select("doc_id", "text"), clean_rows)


def test_empty_training_set_yields_neutral_scores_and_drops_no_rows(spark):
    docs_df = documents(spark, [(1, "a dunce")])
    untrained_model = train_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert with_toxicity(docs_df, untrained_model).first().toxicity == 0.5
    assert drop_toxic(docs_df, untrained_model).count() == 1


def test_toxicity_report_has_high_precision_and_recall_on_held_out_documents(compiled):
    labels_by_id = read_column_by_key(
        get_dataset_path("sf0.1"), "labels", "doc_id", "toxic"
    )
    rows = queries.toxicity_scores(compiled, get_dataset_path("sf0.1")).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    predictions, labels = np.array(
        [(row.predicted, labels_by_id[row.doc_id]) for row in held_out_rows]
    ).T
    assert (
        labels[predictions == 1].mean() > 0.95
        and predictions[labels == 1].mean() > 0.85
    )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels_by_id = read_column_by_key(small_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        label ^ (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, label in labels_by_id.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels_by_id), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, small_dir),
    )
