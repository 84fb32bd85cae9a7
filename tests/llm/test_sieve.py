"""Tests for the bitmap pre-filter that lets most rows skip a join."""

from __future__ import annotations

import pytest

from playmart.operators.sieve import split_by_key_filter
from tests.compare import assert_same_rows


@pytest.mark.parametrize("key", ["id", "id << 33", "xxhash64(id)", "nullif(-id, -100)"])
def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, key):
    df = spark.range(20_000).selectExpr(f"{key} AS key", "id AS word")
    candidates_df, unmatched_df = split_by_key_filter(
        df, df.where("word % 100 = 0"), "key"
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert (
        unmatched_df.where("word % 100 = 0").isEmpty() and candidates_df.count() < 210
    )
