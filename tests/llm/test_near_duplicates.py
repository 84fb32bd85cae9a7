"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from playmart.crosscheck import get_reference_sql
from playmart.llm import queries
from playmart.llm.near_duplicates.job import drop_near_duplicates, near_duplicate_groups
from playmart.llm.near_duplicates.signatures import SimilarityConfig
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.made_up import documents, generate_words, with_clashing_columns


def brute_force_duplicate_groups(
    texts: list[list[str]], threshold_pct: int
) -> list[tuple]:
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in texts
    ]
    groups = list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            min_group, max_group = sorted([groups[a], groups[b]])
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def replace_random_words(
    words: list[str], rng: random.Random, num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def test_signature_and_band_collision_rates_match_independent_hashes():
    rng = np.random.default_rng(0)
    config = SimilarityConfig(0.8)
    samples = rng.integers(0, 1 << 64, (400, 500), np.uint64)
    signature_rates = [
        (config.signature(hashes[:450]) == config.signature(hashes[50:])).mean()
        for hashes in samples
    ]
    band_rates = [
        (config.buckets(hashes[:450]) == config.buckets(hashes[50:])).mean()
        for hashes in samples
    ]
    assert np.mean(signature_rates) == pytest.approx(0.8, abs=0.005)
    assert np.var(signature_rates) < 1.2 * 0.8 * 0.2 / (config.bands * config.band_rows)
    assert (
        np.mean(band_rates) == pytest.approx(0.8**config.band_rows, abs=0.01)
        and min(band_rates) > 0
    )


@pytest.mark.parametrize(
    "session, block_size",
    [("spark", 500), ("strained", 6)],
    ids=["whole crowds", "split crowds"],
)
def test_groups_match_brute_force_for_variants_edit_chains_and_boilerplate(
    request, session, block_size
):
    rng = random.Random(1)
    base = generate_words(1, 160)
    boilerplate = generate_words(2, 60)
    texts = [replace_random_words(base, rng, rng.randrange(5)) for _ in range(60)]
    texts += [replace_random_words(text, rng, 1) for text in texts[:30]]
    chain = [generate_words(3, 120)]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], rng, 1))
    texts += (
        chain
        + [
            boilerplate + generate_words(10 + seed, rng.randrange(25))
            for seed in range(60)
        ]
        + [base] * 40
    )
    rng.shuffle(texts)
    docs = documents(request.getfixturevalue(session), enumerate(map(" ".join, texts)))
    assert_same_rows(
        near_duplicate_groups(docs, SimilarityConfig(0.85), block_size),
        brute_force_duplicate_groups(texts, 85),
    )


def test_handles_edge_cases_and_pairs_at_similarity_threshold(spark):
    words = generate_words(4, 24)
    other_words = generate_words(5, 104)
    long_doc_words = generate_words(6, 150_000)
    cases = {
        (1, " ".join(words)): (20, 1),
        (2, " ".join(words[:21])): (17, 1),
        (3, " ".join(other_words)): (100, 3),
        (4, " ".join(other_words[:88])): (84, 4),
        (5, "Two\tWORDS"): (1, -6),
        (-6, " two words\n"): (1, -6),
        (7, "É"): (1, 7),
        (8, "é"): (1, 8),
        (9, None): (0, 9),
        (10, " "): (0, 10),
        (None, "two words"): (1, None),
        (11, " ".join(long_doc_words)): (len(long_doc_words) - 4, 11),
        (12, " ".join(long_doc_words[9:])): (len(long_doc_words) - 13, 11),
    }
    result_df = near_duplicate_groups(
        with_clashing_columns(documents(spark, [*cases, *cases])),
        SimilarityConfig(0.85),
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *expected, doc_id == expected[1])
            for (doc_id, _), expected in cases.items()
        ]
        * 2,
    )


def test_keeps_one_unmodified_row_per_group(spark):
    expected_rows = [
        (1, "same text"),
        (3, "other"),
        (3, "again"),
        (4, None),
        (5, None),
        (None, "same text"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*expected_rows, (1, "same text"), (2, "SAME text")])
    )
    docs = docs.select(*reversed(docs.columns))
    result_df = drop_near_duplicates(docs)
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(result_df.select("doc_id", "text"), expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(compiled, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(compiled, sample_dir),
        sample_dir,
        get_reference_sql(queries.near_duplicates),
    )
