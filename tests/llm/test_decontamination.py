"""Test the phrase index against a brute-force scan, and the removal of contaminated documents."""

from __future__ import annotations

import random

import pytest

from playmart.crosscheck import get_reference_sql
from playmart.llm import queries
from playmart.llm.decontamination import contamination, drop_contaminated
from playmart.llm.phrase_index import PhraseIndex
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.made_up import make_df_from_tuples

BENCHMARK_TEXT = " ".join(generate_words(0, 20))


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        make_df_from_tuples(spark, "item_id bigint, text string", rows)
    )


def find_matched_positions(
    words: list[str], item: list[str], width: int, slop: int
) -> set[int]:
    matched_positions = set()
    for phrase in {
        tuple(item[i : i + width]) for i in range(max(len(item) - width, 0) + 1)
    } - {()}:
        for start in (i for i, word in enumerate(words) if word == phrase[0]):
            lookahead = iter(range(start, min(start + len(phrase) + slop, len(words))))
            positions = [
                next((i for i in lookahead if words[i] == word), None)
                for word in phrase
            ]
            if None not in positions:
                matched_positions.update(range(start, positions[-1] + 1))
    return matched_positions


@pytest.mark.parametrize("width, slop", [(1, 0), (4, 0), (5, 2)])
def test_search_matches_brute_force_across_segments_and_blocks(spark, width, slop):
    rng = random.Random(width)
    texts = [
        generate_words(seed, rng.randrange(60), vocabulary=6) for seed in range(80)
    ]
    items = [
        generate_words(100 + seed, rng.randrange(9), vocabulary=7) for seed in range(25)
    ]
    index = PhraseIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), segment_bytes=700
    )
    passages = index.search(
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
        width,
        slop,
        block_bytes=200,
    )
    result_df = passages.join(index.documents, ["segment", "border"])
    expected = [
        (doc_id, item_id, position)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for position in find_matched_positions(words, item, width, slop)
    ]
    assert len(expected) > 500
    assert_same_rows(
        result_df.selectExpr("doc_id", "item_id", "explode(sequence(start, end - 1))"),
        expected,
    )


def test_persisted_index_distinguishes_exact_and_near_matches(spark, tmp_path):
    texts = [
        "One, TWO; three!",
        "one two and three",
        "one three two",
        "then one two",
        "three",
    ]
    PhraseIndex.build(documents(spark, enumerate(texts))).rows.write.parquet(
        str(tmp_path / "index")
    )
    index = PhraseIndex(spark.read.parquet(str(tmp_path / "index")))
    result_df = contamination(
        index, make_benchmark_df(spark, [(7, "one two three")]), slop=1
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(passages)"),
        [(0, 0, 3, 7, True), (1, 0, 4, 7, False)],
    )


def test_drops_only_rows_with_at_least_five_percent_overlap(spark):
    ngram = " ".join(BENCHMARK_TEXT.split()[:13])
    clean_rows = [
        (1, " ".join([ngram, *generate_words(1, 248)])),
        (2, " ".join(BENCHMARK_TEXT.split()[:12])),
        (3, " ".join([*generate_words(2, 200_000), BENCHMARK_TEXT])),
        *[(None, "clean"), (9, "clean"), (9, "clean")],
        *((4, text) for text in EDGE_CASE_TEXTS),
    ]
    contaminated_rows = [
        (5, " ".join([ngram, *generate_words(1, 247)])),
        (None, BENCHMARK_TEXT.upper()),
        (9, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT),
    ]
    docs = with_clashing_columns(documents(spark, clean_rows + contaminated_rows))
    result_df = drop_contaminated(
        docs,
        make_benchmark_df(
            spark,
            [
                (1, BENCHMARK_TEXT),
                (1, BENCHMARK_TEXT),
                (None, BENCHMARK_TEXT),
                (2, None),
                (3, "?!"),
            ],
        ),
    )
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(result_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert drop_contaminated(
        documents(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_TEXT)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_report_matches_reference_sql(compiled, sample_dir):
    assert_matches_sql(
        queries.benchmark_overlap(compiled, sample_dir),
        sample_dir,
        get_reference_sql(queries.benchmark_overlap),
    )
