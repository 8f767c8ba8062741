"""Probabilistic automata for string formats, inferred by state merging (Carrasco and Oncina, 1994).

Transitions are keyed by character class, so a few examples are enough to compare states. Each state also counts
individual characters, which lets the automaton learn fixed prefixes.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

# Character classes that occur in credentials. The empty string is the end-of-string symbol.
CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
    "+/",
    "_",
    "-",
    ".",
    "=",
)
_END_SYMBOL = ""
_CHAR_TO_CLASS = {
    character: char_class for char_class in CHAR_CLASSES for character in char_class
} | {_END_SYMBOL: _END_SYMBOL}
# Additive smoothing: the pseudocount added to every character class in each state.
_UNSEEN_SMOOTHING = 0.05


@dataclass(eq=False)
class _State:
    visits: int = 0
    classes: Counter = field(default_factory=Counter)
    characters: Counter = field(default_factory=Counter)
    successors: dict[str, _State] = field(default_factory=dict)

    def chance_of_class(self, char_class: str) -> float:
        return (self.classes[char_class] + _UNSEEN_SMOOTHING) / (
            self.visits + _UNSEEN_SMOOTHING * (len(CHAR_CLASSES) + 1)
        )

    def chance_of(self, character: str) -> float:
        char_class = _CHAR_TO_CLASS[character]
        prob_given_class = (self.characters[character] + 1) / (
            self.classes[char_class] + max(len(char_class), 1)
        )
        return self.chance_of_class(char_class) * prob_given_class


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for character in (*example, _END_SYMBOL):
            char_class = _CHAR_TO_CLASS[character]
            state.visits += 1
            state.classes[char_class] += 1
            state.characters[character] += 1
            if character != _END_SYMBOL:
                state = state.successors.get(char_class) or state.successors.setdefault(
                    char_class, _State()
                )
    return root


def _are_states_compatible(target: _State, subtree: _State, alpha: float) -> bool:
    """Return whether the two states and their successors are indistinguishable by Hoeffding's test at ``alpha``."""
    pairs = [(target, subtree)]
    bound_scale = math.sqrt(math.log(2 / alpha) / 2)
    while pairs:
        left, right = pairs.pop()
        bound = bound_scale * (left.visits**-0.5 + right.visits**-0.5)
        diffs = (
            left.classes[symbol] / left.visits - right.classes[symbol] / right.visits
            for symbol in (*CHAR_CLASSES, _END_SYMBOL)
        )
        if any(abs(diff) > bound for diff in diffs):
            return False
        if right.visits > bound_scale**2:
            pairs += [
                (left.successors[symbol], child)
                for symbol, child in right.successors.items()
                if symbol in left.successors
            ]
    return True


def _log_likelihood(target: _State, subtree: _State) -> float:
    return sum(
        count * math.log(target.chance_of_class(char_class))
        for char_class, count in subtree.classes.items()
    )


def _merge_states(target: _State, subtree: _State) -> None:
    pairs = [(target, subtree)]
    while pairs:
        dst, src = pairs.pop()
        dst.visits += src.visits
        dst.classes.update(src.classes)
        dst.characters.update(src.characters)
        for char_class, successor in src.successors.items():
            if (
                existing := dst.successors.setdefault(char_class, successor)
            ) is not successor:
                pairs.append((existing, successor))


@dataclass(frozen=True)
class Automaton:
    """``steps[state][character]`` is that character's log-probability and the next state. State 0 is the start."""

    steps: tuple[dict[str, tuple[float, int]], ...]

    @classmethod
    def infer(cls, examples: Iterable[str], alpha: float = 0.05) -> Automaton:
        """Traverse the examples' prefix tree, most visited states first, merging each into the best compatible one."""
        states = [_build_prefix_tree(examples)]
        while frontier := [
            (state, symbol)
            for state in states
            for symbol, child in state.successors.items()
            if child not in states
        ]:
            parent, char_class = max(
                frontier, key=lambda edge: edge[0].successors[edge[1]].visits
            )
            subtree = parent.successors[char_class]
            scores = {
                state: _log_likelihood(state, subtree)
                for state in states
                if _are_states_compatible(state, subtree, alpha)
            }
            if scores:
                parent.successors[char_class] = max(scores, key=scores.get)
                _merge_states(parent.successors[char_class], subtree)
            else:
                states.append(subtree)

        def build_transitions(state: _State) -> dict[str, tuple[float, int]]:
            return {
                character: (
                    math.log(state.chance_of(character)),
                    states.index(state.successors.get(char_class, state)),
                )
                for character, char_class in _CHAR_TO_CLASS.items()
            }

        return cls(tuple(map(build_transitions, states)))

    def log_likelihood(self, candidate: str) -> float:
        total, state = 0.0, 0
        for character in candidate:
            log_prob, state = self.steps[state][character]
            total += log_prob
        return total + self.steps[state][_END_SYMBOL][0]
