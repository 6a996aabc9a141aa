"""Probabilistic automata inferred from example strings by merging prefix tree states.

This is ALERGIA (Carrasco and Oncina, 1994) with a likelihood-ratio test in place of the Hoeffding
bound, which needs far more examples to distinguish a fixed prefix from a random suffix.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from statistics import NormalDist
from typing import Self

import numpy as np

from newsweir.llm.ragged import Ragged

# Significance level of the compatibility test. States are not merged if the p-value is below it.
SIGNIFICANCE = 0.001

_END_SYMBOL = 256
_ALPHABET_SIZE = 257
# With fewer active strings than this, a Python loop is faster than a vectorized NumPy step.
_SMALL_SAMPLE_THRESHOLD = 16


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    successors: dict[int, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Next-state and log-probability tables, indexed by state and byte. The start state is 0."""

    successors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def infer(
        cls, examples: Iterable[bytes], significance: float = SIGNIFICANCE
    ) -> Self:
        """Learn an automaton from one or more examples. Their order does not affect the result."""
        z_threshold = NormalDist().inv_cdf(1 - significance)
        retained_states = [_build_prefix_tree(sorted(examples))]
        while frontier := list(_frontier(retained_states)):
            parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
            state = parent.successors[symbol]
            candidates = sorted(
                retained_states,
                key=lambda other: _g_test_z_score(other.counts, state.counts),
            )
            match = next(
                (
                    other
                    for other in candidates
                    if _are_compatible(other, state, z_threshold)
                ),
                None,
            )
            if match is None:
                retained_states.append(state)
            else:
                parent.successors[symbol] = match
                _merge_states(match, state)
        return cls(*_build_transition_tables(retained_states))

    def log_likelihoods(self, strings: Ragged) -> np.ndarray:
        """Return the log-likelihood (natural log) of each byte string."""
        successors = self.successors.ravel()
        log_probs = self.log_probabilities.ravel()
        states = np.zeros(len(strings.lengths), np.intp)
        totals = np.zeros(len(strings.lengths))
        positions = strings.bounds[:-1].copy()
        ends = strings.bounds[1:]
        active = np.flatnonzero(positions < ends)
        while len(active) >= _SMALL_SAMPLE_THRESHOLD:
            flat_indices = (
                states[active] * _ALPHABET_SIZE + strings.values[positions[active]]
            )
            totals[active] += log_probs[flat_indices]
            states[active] = successors[flat_indices]
            positions[active] += 1
            active = active[positions[active] < ends[active]]
        for row in active:
            state, total = states.item(row), totals.item(row)
            for byte in strings.values[positions[row] : ends[row]].tobytes():
                flat_index = state * _ALPHABET_SIZE + byte
                state = successors.item(flat_index)
                total = total + log_probs.item(flat_index)
            states[row], totals[row] = state, total
        return totals + self.log_probabilities[states, _END_SYMBOL]


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.successors:
                state.successors[symbol] = _State()
            state = state.successors[symbol]
        state.counts[_END_SYMBOL] += 1
    return root


def _frontier(retained_states: list[_State]) -> Iterator[tuple[_State, int]]:
    retained_set = set(retained_states)
    for state in retained_states:
        yield from (
            (state, symbol)
            for symbol, successor in state.successors.items()
            if successor not in retained_set
        )


def _g_test_z_score(first: Counter, second: Counter) -> float:
    """Return the G statistic of two count distributions as a Wilson-Hilferty z-score."""
    common_symbols = first.keys() & second.keys()
    degrees_of_freedom = len(first) + len(second) - len(common_symbols) - 1
    if not degrees_of_freedom:
        return -math.inf
    overlap = math.fsum(
        _pooling_loss(first[symbol], second[symbol]) for symbol in common_symbols
    )
    statistic = 2 * (_pooling_loss(first.total(), second.total()) - overlap)
    variance = 2 / (9 * degrees_of_freedom)
    return (math.cbrt(statistic / degrees_of_freedom) - 1 + variance) / math.sqrt(
        variance
    )


def _pooling_loss(first: int, second: int) -> float:
    total = first + second
    return first * math.log(total / first) + second * math.log(total / second)


def _are_compatible(
    retained_state: _State, subtree: _State, z_threshold: float
) -> bool:
    """Return whether two states, and all pairs reached by the same bytes, pass the G-test."""
    stack = [(retained_state, subtree)]
    while stack:
        first, second = stack.pop()
        if _g_test_z_score(first.counts, second.counts) > z_threshold:
            return False
        common_symbols = first.successors.keys() & second.successors.keys()
        stack += [
            (first.successors[symbol], second.successors[symbol])
            for symbol in common_symbols
        ]
    return True


def _merge_states(retained_state: _State, subtree: _State) -> None:
    stack = [(retained_state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, successor in source.successors.items():
            if symbol in target.successors:
                stack.append((target.successors[symbol], successor))
            else:
                target.successors[symbol] = successor


def _build_transition_tables(states: list[_State]) -> tuple[np.ndarray, np.ndarray]:
    """Build the next-state and log-probability tables, using Witten-Bell smoothing.

    Unseen bytes transition to the most visited state.
    """
    counts = np.zeros((len(states), _ALPHABET_SIZE))
    for state_id, state in enumerate(states):
        counts[state_id, list(state.counts)] = list(state.counts.values())
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    successors = np.full(counts.shape, counts.sum(axis=1).argmax())
    for state_id, state in enumerate(states):
        for symbol, successor in state.successors.items():
            successors[state_id, symbol] = state_ids[successor]
    unigram_probs = _smooth_counts(
        counts.sum(axis=0, keepdims=True), 1 / _ALPHABET_SIZE
    )
    return successors, np.log(_smooth_counts(counts, unigram_probs))


def _smooth_counts(counts: np.ndarray, backoff_probs: np.ndarray | float) -> np.ndarray:
    num_distinct = (counts > 0).sum(axis=1, keepdims=True)
    return (counts + num_distinct * backoff_probs) / (
        counts.sum(axis=1, keepdims=True) + num_distinct
    )
