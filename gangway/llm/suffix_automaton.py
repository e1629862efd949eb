"""Build the suffix automaton of an exemplar text and greedily parse other texts against it."""

from typing import NamedTuple

import numpy as np


class SuffixAutomaton(NamedTuple):
    """Edge list of the minimal automaton that matches the exemplar's substrings from state 0."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, exemplar: bytes) -> "SuffixAutomaton":
        """Build the automaton in linear time with the online algorithm of Blumer et al. (1985)."""
        edges = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0
        for symbol in exemplar:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = edges[state][symbol]
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
        triples = [
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        return cls(*np.array(triples, np.int32).reshape(-1, 3).T)

    def count_phrases(self, steps: list[np.ndarray]) -> np.ndarray:
        """Count the phrases in each segment's greedy longest-match parse against the exemplar.

        `steps[i]` holds byte i of every segment long enough to have one. A byte that does not
        occur in the exemplar counts as a separate phrase.
        """
        byte_to_column, transitions = self._moves()
        num_segments = len(steps[0]) if steps else 0
        counts = np.ones(num_segments, np.int32)
        transition = np.zeros(num_segments, np.int32)
        for step in steps:
            transition = transitions.take(
                (transition[: len(step)] >> 1) + byte_to_column.take(step)
            )
            counts[: len(step)] += transition & 1
        return counts

    def _moves(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte-to-column mapping and the flattened state transition table.

        Each entry is twice the next state's row offset, plus 1 if it starts a new phrase. The last
        column handles bytes not in the exemplar, which lead to a last state with no outgoing edges.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        width = len(alphabet) + 1
        dead_state = self.targets.max(initial=0) + 1
        byte_to_column = np.full(256, len(alphabet), np.int64)
        byte_to_column[alphabet] = np.arange(len(alphabet))
        columns = byte_to_column[self.symbols]
        encoded_targets = 2 * width * self.targets

        start_transitions = np.full(width, 2 * width * dead_state, np.int32)
        start_transitions[columns[self.sources == 0]] = encoded_targets[
            self.sources == 0
        ]
        transitions = np.tile(start_transitions + 1, (dead_state + 1, 1))
        transitions[0] = start_transitions
        transitions[self.sources, columns] = encoded_targets
        return byte_to_column, transitions.ravel()
