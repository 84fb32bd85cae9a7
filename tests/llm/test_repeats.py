"""Tests for passage deduplication against a brute-force reference that stores every window."""

from __future__ import annotations

import random

import pytest

from playmart.crosscheck import get_reference_sql
from playmart.llm import queries
from playmart.llm.repeats import remove_repeats
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)


def reference_deduplicated_words(
    texts: list[list[str]], window: int
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in texts:
        ngrams = {
            start: tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        }
        duplicate_positions = {
            start + offset
            for start, ngram in ngrams.items()
            if ngram in seen
            for offset in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
        seen.update(ngrams.values())
    return deduplicated


@pytest.mark.parametrize(
    "window, vocabulary", [(1, 3000), (2, 60), (7, 3), (8, 3), (50, 10**6)]
)
def test_repeats_are_found_at_every_alignment(spark, window, vocabulary):
    rng = random.Random(window)
    texts = [generate_words(0, 300, vocabulary), ["same"] * 120]
    for seed in range(1, 120):
        source = rng.choice(texts)
        start = rng.randrange(len(source) // 2 + 1)
        copied_words = source[start : start + window + rng.choice([-1, 0, 0, 1, 30])]
        filler_words = generate_words(seed, 50, vocabulary)
        texts.append(
            filler_words[: rng.randrange(40)]
            + copied_words
            + filler_words[40 : 40 + rng.randrange(9)]
        )
    rng.shuffle(texts)
    rows = sorted(
        remove_repeats(
            documents(spark, enumerate(map(" ".join, texts))), window
        ).collect()
    )
    expected = reference_deduplicated_words(texts, window)
    assert expected != texts
    assert [row.text.split() for row in rows] == expected
    assert [(row.n_words, row.n_words - row.n_removed) for row in rows] == [
        *zip(map(len, texts), map(len, expected))
    ]


def test_removes_maximal_span_records_source_and_preserves_whitespace(spark):
    texts = {
        5: "a b c d e f",
        7: "x\ty a b\nc d e  z\n",
        8: "A b c d",
        9: "p q r s p q r s",
    }
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeats(documents(spark, texts.items()), window=4).collect()
    }
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == texts | {
        7: "x\ty z\n"
    }
    assert [tuple(repeat) for repeat in rows_by_id[7].repeats] == [(2, 7, 5)]


def test_preserves_rows_with_edge_case_input(spark):
    passage = " ".join(generate_words(1, 60))
    long_text = " ".join(generate_words(2, 200_000))
    unchanged_rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (3, long_text),
        *((6, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = with_clashing_columns(
        documents(
            spark,
            [*unchanged_rows, (2, passage), (2, passage), (4, f"{long_text} end")],
        )
    )
    expected = [
        *((doc_id, text or "") for doc_id, text in unchanged_rows),
        (2, ""),
        (2, ""),
        (4, "end"),
    ]
    assert_same_rows(remove_repeats(docs_df).select("doc_id", "text"), expected)
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_passages_report_matches_sql_and_scans_input_once(
    compiled, sample_dir
):
    report_df = queries.repeated_passages(compiled, sample_dir)
    assert_matches_sql(
        report_df, sample_dir, get_reference_sql(queries.repeated_passages)
    )
    assert (
        get_physical_plan(report_df).partition("Initial Plan")[0].count("FileScan") == 1
    )
