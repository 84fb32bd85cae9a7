"""Test the word token cache with a stub tokenizer that maps each character to its code point."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from playmart.llm import fingerprints
from playmart.llm.memo import WordTokenCache
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_words

MAX_BYTES = 20_000


@pytest.fixture
def asked() -> Counter[str]:
    return Counter()


@pytest.fixture
def memo(asked) -> WordTokenCache:
    def encode_code_points(word: str) -> bytes:
        asked[word] += 1
        return word.encode("utf-32-le")

    return WordTokenCache(encode_code_points, MAX_BYTES)


def assert_encodes(cache: WordTokenCache, texts: list[str]) -> None:
    encoded = cache.encode(texts, lambda data: data == ord(" "))
    assert [ids.tolist() for ids in encoded] == [list(map(ord, text)) for text in texts]


def test_frequent_word_stays_cached_within_memory_limit(memo, asked):
    for seed in range(60):
        assert_encodes(memo, [" ".join([*generate_words(seed, 50), "often"]), ""])
        assert memo.nbytes <= MAX_BYTES
    assert asked[" often"] == 1 and len(asked) > 2900


def test_oversized_word_is_encoded_but_not_cached(memo):
    for _ in range(2):
        assert_encodes(memo, ["x" * MAX_BYTES, *filter(None, EDGE_CASE_TEXTS)])
        assert memo.nbytes <= MAX_BYTES


@pytest.mark.parametrize("value", [0, 2**64 - 1])
def test_hash_collisions_do_not_affect_token_ids(memo, monkeypatch, value):
    monkeypatch.setattr(
        fingerprints, "of_words", lambda words: np.full(len(words), value, np.uint64)
    )
    for seed in range(30):
        assert_encodes(memo, [" ".join(generate_words(seed, 50, vocabulary=40))])
