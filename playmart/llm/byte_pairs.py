"""Encoding with the ``tokenizers`` library, with a cache to avoid re-tokenizing repeated words."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm.memo import WordTokenCache

# Latin and Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")
# Byte-level vocabularies map printable bytes to themselves and the rest, in order, to code points from 256 up.
_SYMBOLS = {
    byte: byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
}
_SYMBOLS |= {
    byte: symbol
    for symbol, byte in enumerate(sorted(set(range(256)) - _SYMBOLS.keys()), 256)
}
_OTHER, _BLANK, _BREAK, _LETTER, _STOP = range(5)
_CLASSES = {
    rb"[ \n]": _BREAK,
    rb"[\x00-\x1f]": _BLANK,
    rb"[A-Za-z]": _LETTER,
    rb"[,.:;!?]": _STOP,
    rb".": _OTHER,
}
_CLASS_OF_BYTE = bytes(
    next(v for regex, v in _CLASSES.items() if re.match(regex, bytes([byte])))
    for byte in range(256)
)


class CachedWordTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Tokenizers other than plain byte-level BPE may depend on context across words, so they bypass the cache.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._splits_into_words = _is_plain_byte_level(json.loads(definition))
        self._memo = WordTokenCache(self._word_ids, max_bytes=64 << 20)
        self.size = max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._splits_into_words:
            return [np.array(self._ids(text), np.int32) for text in texts]
        return self._memo.encode(texts, _word_starts)

    def _word_ids(self, word: str) -> bytes:
        if _PLAIN_WORD.fullmatch(word):
            symbols = word.encode().decode("latin-1").translate(_SYMBOLS)
            return array("i", [token.id for token in self._merge(symbols)]).tobytes()
        return array("i", self._ids(word)).tobytes()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> CachedWordTokenizer:
    """Return the Python worker's shared tokenizer, so that its bounded word cache is reused across tasks.

    It is single-threaded, since Spark already runs a task on every core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachedWordTokenizer(definition)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries: a space or line feed after known non-whitespace, or punctuation after a letter.

    The byte-level pre-tokenizer always splits at these boundaries, so the parts can be encoded independently.
    In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    is_start = byte_classes == _BREAK
    is_start[1:] &= (byte_classes[:-1] != _BREAK) & (byte_classes[:-1] != _BLANK)
    is_start[2:] &= data[:-2] != 0xC2
    is_start[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_start[1:] |= (byte_classes[1:] == _STOP) & (byte_classes[:-1] == _LETTER)
    return is_start


def _is_plain_byte_level(spec: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        is_context_dependent = any(map(token.get, ("lstrip", "rstrip", "single_word")))
        return not is_context_dependent and bool(
            re.fullmatch(r"[<\[][\w|/]+[>\]]", token["content"], re.ASCII)
        )

    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    return (
        spec.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and all(map(is_split_safe, spec.get("added_tokens", ())))
    )
