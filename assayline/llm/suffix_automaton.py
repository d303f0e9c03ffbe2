"""A generalised suffix automaton (Blumer et al., 1985) over sequences of integer symbols."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every substring of the input sequences, with at most two states per input symbol.

    Each state represents substrings with the same set of end positions. They are suffixes of the longest one, which
    has length ``depth``; ``link`` is the suffix link to the state of the next shorter suffix.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.depth = [-1], [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def stream(
        self, symbols: Iterable[int], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each position (``end`` is exclusive).

        Matches shorter than ``min_length`` are skipped.
        """
        transitions = self.moves
        link = self.link
        depth = self.depth
        state = length = 0
        for end, symbol in enumerate(symbols, 1):
            while state and symbol not in transitions[state]:
                state = link[state]
                length = depth[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            if length >= min_length:
                yield end, length, state

    def window_states(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        """Yield the state of each sliding window of ``size`` symbols in a sequence the automaton was built from."""
        state = 0
        for end, symbol in enumerate(sequence, 1):
            state = self.moves[state][symbol]
            while self.depth[self.link[state]] >= size:
                state = self.link[state]
            if end >= size:
                yield state

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.moves[last_state]:
            return self._solid_target(last_state, symbol)
        new_state = self._add({}, 0, self.depth[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid_target(state, symbol)
        return new_state

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return the transition target for ``symbol``, cloning it if needed so its depth is exactly one greater."""
        target = self.moves[state][symbol]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.moves) - 1
