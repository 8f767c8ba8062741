"""Left-to-right byte-pair encoding (BPE) by backtracking, without running the merges on the full text.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, re-encoded on its own,
yields the same two pieces. The search therefore takes the longest piece compatible with the previous one and
backtracks when there is none. Only one compatible sequence leads to any position, so a position that fails once
always fails. Tracking failed positions in a bitset keeps the search linear in the length of the text.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import ahocorasick

# The pair compatibility cache is cleared when it reaches this many entries.
PAIR_CACHE_SIZE = 1 << 20


def merge_by_score(text: str, scores: Mapping[str, float]) -> list[str]:
    """Split into characters, then repeatedly merge the highest-scoring adjacent pair (the leftmost on ties)."""
    parts, no_merge = list(text), -math.inf
    pair_scores = [
        scores.get(left + right, no_merge) for left, right in pairwise(parts)
    ]
    while pair_scores and (best := max(pair_scores)) > no_merge:
        index = pair_scores.index(best)
        parts[index] += parts.pop(index + 1)
        del pair_scores[index]
        if index:
            pair_scores[index - 1] = scores.get(
                parts[index - 1] + parts[index], no_merge
            )
        if index < len(pair_scores):
            pair_scores[index] = scores.get(parts[index] + parts[index + 1], no_merge)
    return parts


class BacktrackingEncoder:
    """Tokenizes text identically to ``merge_by_score``. Any single character is a piece, even if out of vocabulary."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        for piece in scores:
            if len(piece) > 1:
                self._matcher.add_word(piece, (len(piece) - 1, sys.intern(piece)))
                prefixes = (piece[:size] for size in range(len(piece) - 1, 1, -1))
                longest_prefix = next(
                    (prefix for prefix in prefixes if prefix in scores), piece[0]
                )
                self._next_shorter[piece] = sys.intern(longest_prefix)
        self._matcher.make_automaton()
        self._verdicts: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._n_verdicts = 0

    def _remerge(self, left: str, right: str) -> bool:
        """Check and cache whether ``right`` can follow ``left``, which is empty at the start of a text."""
        self._n_verdicts += 1
        if not self._n_verdicts % PAIR_CACHE_SIZE:
            self._verdicts.clear()
        is_compatible = merge_by_score(left + right, self._scores) == (
            [left, right] if left else [right]
        )
        self._verdicts[left][right] = is_compatible
        return is_compatible

    def _longest_matches(self, text: str) -> list[str]:
        """Return the longest piece starting at each position. Matches are ordered by end, so the longest is last."""
        longest = [*text, ""]
        for last_idx, (offset, piece) in (
            self._matcher.iter(text) if self._next_shorter else ()
        ):
            longest[last_idx - offset] = piece
        return longest

    def split(self, text: str) -> list[str]:
        longest = self._longest_matches(text)
        failed = bytearray(len(text) // 8 + 1)
        pair_cache = self._verdicts
        next_shorter = self._next_shorter
        stack = []
        previous = ""
        piece = longest[0]
        start = 0
        while piece:
            end = start + len(piece)
            is_valid = (
                False
                if (bits := failed[end >> 3]) and bits >> (end & 7) & 1
                else pair_cache[previous].get(piece)
            )
            if is_valid or (is_valid is None and self._remerge(previous, piece)):
                stack.append(previous)
                previous, piece, start = piece, longest[end], end
            elif end > start + 1:
                piece = next_shorter[piece]
            else:
                failed[start >> 3] |= 1 << (start & 7)
                previous, piece, start = stack.pop(), previous, start - len(previous)
        return [*stack, previous][1:]
