"""Suffix automaton for splitting texts into the longest matching substrings of a reference text."""

from typing import NamedTuple

import numpy as np

_LANE_BYTES = 512
_JOINT_REPAIR_STEPS = 64


class Automaton(NamedTuple):
    """Suffix automaton transitions. State 0 is the initial state, and every path spells a substring."""

    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray


def build_automaton(reference: bytes) -> Automaton:
    """Build a suffix automaton online (Blumer et al., 1985), with at most three transitions per byte."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (source, *edge)
        for source, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return Automaton(*np.array(edges, np.int32).reshape(-1, 3).T)


class PhraseParser:
    """Greedy cross-parser that extends each phrase while it is a substring of the reference.

    The automaton is compiled to a dense table in which a missing transition starts the next phrase.
    The first rows mean "a phrase has just started with this symbol", so the state alone identifies
    a phrase start. Symbol 0 is any byte absent from the reference and forms a phrase of its own.
    """

    def __init__(self, automaton: Automaton) -> None:
        sources, labels, targets = automaton
        alphabet = np.sort(labels[sources == 0])
        self._width = width = len(alphabet) + 1
        self._symbols = np.zeros(256, np.uint16)
        self._symbols[alphabet] = np.arange(1, width)
        table = np.tile(
            np.arange(width, dtype=np.int32), (width + targets.max() + 1, 1)
        )
        table[width + sources, self._symbols[labels]] = width + targets
        table[1:width] = table[table[width, 1:]]
        table *= width
        self._table = table.ravel()

    def phrase_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a phrase.

        The bytes are split into lanes and parsed speculatively in lockstep, assuming each lane
        starts a phrase. Each lane is then reparsed from the actual preceding state until it
        converges with the speculative parse. Lanes within a long repetition never converge and
        are repaired sequentially. The result is identical to a single left-to-right pass.
        """
        symbols = self._symbols.take(np.pad(data, (0, -len(data) % _LANE_BYTES)))
        steps = symbols.reshape(-1, _LANE_BYTES).T.astype(np.int32, order="C")
        state = 0
        for step in steps:
            step[:] = state = self._table.take(step + state)
        states = steps.T.ravel()
        pending_positions = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        for _ in range(_JOINT_REPAIR_STEPS):
            corrected_states = self._table[
                states[pending_positions - 1] + symbols[pending_positions]
            ]
            needs_repair = (corrected_states != states[pending_positions]) & (
                pending_positions + 1 < len(data)
            )
            states[pending_positions] = corrected_states
            pending_positions = pending_positions[needs_repair] + 1
        self._repair_in_turn(states[: len(data)], symbols, pending_positions.tolist())
        return states[: len(data)] < self._width**2

    def _repair_in_turn(
        self, states: np.ndarray, symbols: np.ndarray, pending_positions: list[int]
    ) -> None:
        """Repair the remaining states from left to right, so that no byte is repaired twice."""
        table = self._table.data
        states_view = states.data
        symbols_view = symbols.data
        position = 0
        for start in pending_positions:
            if start > position:
                state = states_view[start - 1]
                for position in range(start, len(states_view)):
                    state = table[state + symbols_view[position]]
                    if state == states_view[position]:
                        break
                    states_view[position] = state
