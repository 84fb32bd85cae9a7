"""Left-to-right byte-pair encoding (BPE) by backtracking, without applying merges to the full text.

A sequence of pieces is the BPE encoding of its text if and only if the same holds for every adjacent pair
(Berglund and van der Merwe, "Formalizing BPE Tokenization", NCMA 2023). The encoder therefore picks the longest
piece compatible with the previous one, and backtracks when there is none. Every prefix has a unique encoding,
so a position that has failed never needs to be revisited, and the search runs in linear time.
"""

from __future__ import annotations

import math
from collections import defaultdict

import ahocorasick


class BacktrackingEncoder:
    """BPE encoder equivalent to repeatedly merging the highest-scoring pair, taking the leftmost on ties."""

    def __init__(
        self, scores: dict[str, float], remembered_pairs: int = 1 << 18
    ) -> None:
        self._scores = scores
        reachable = {piece: piece for piece in scores if self.merge(piece) == [piece]}

        def find_longest_prefix(piece: str) -> str:
            prefixes = (
                reachable.get(piece[:end]) for end in range(len(piece) - 1, 1, -1)
            )
            return next(filter(None, prefixes), piece[0])

        self._shorter = {
            piece: find_longest_prefix(piece) for piece in reachable if len(piece) > 1
        }
        self._automaton = ahocorasick.Automaton()
        for piece in self._shorter:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()
        # Pair compatibility cache, keyed by left piece and then right piece to avoid a key object per pair.
        self._verdicts: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._remembered_pairs = remembered_pairs
        self._judged_pairs = 0

    def encode(self, text: str) -> list[str]:
        """Split text into pieces. An out-of-vocabulary character becomes its own piece."""
        longest_matches = list(text)
        for last_index, (offset, piece) in (
            self._automaton.iter(text) if self._shorter else ()
        ):
            longest_matches[last_index - offset] = piece
        is_compatible = self._compatible
        get_prefix = self._shorter.get
        size = len(text)
        failed_bitset = bytearray(size // 8 + 1)
        pieces: list[str] = []
        start = 0
        piece = longest_matches[0] if text else None
        while start < size:
            if piece is None:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                piece = pieces.pop()
                start -= len(piece)
                piece = get_prefix(piece)
                continue
            end = start + len(piece)
            if failed_bitset[end >> 3] >> (end & 7) & 1 or (
                pieces and not is_compatible(pieces[-1], piece)
            ):
                piece = get_prefix(piece)
            else:
                pieces.append(piece)
                start = end
                piece = longest_matches[end] if end < size else None
        return pieces

    def _compatible(self, left: str, right: str) -> bool:
        """Return whether encoding the concatenation of two pieces yields the same two pieces."""
        is_compatible = self._verdicts[left].get(right)
        if is_compatible is None:
            self._judged_pairs += 1
            if self._judged_pairs % self._remembered_pairs == 0:
                self._verdicts.clear()
            is_compatible = self._verdicts[left][right] = self.merge(left + right) == [
                left,
                right,
            ]
        return is_compatible

    def merge(self, text: str) -> list[str]:
        """Apply the reference BPE algorithm. It takes quadratic time, but is only called on one or two pieces."""
        get_score, parts = self._scores.get, list(text)
        pair_scores = [
            get_score(left + right, -math.inf) for left, right in zip(parts, parts[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > -math.inf:
            index = pair_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del pair_scores[index]
            if index < len(pair_scores):
                pair_scores[index] = get_score(
                    parts[index] + parts[index + 1], -math.inf
                )
            if index:
                pair_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], -math.inf
                )
        return parts
