"""Fuzzy matching of possibly misspelled words against a lexicon of terms.

Each word has a Levenshtein automaton, stored as one bitmask per edit distance (Wu and Manber, 1992): bit ``i`` is set
if the word's first ``i`` characters are within that distance of the characters consumed so far. The automata for a
batch of words traverse the lexicon trie together, and those that can no longer accept are pruned at each branch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayline.llm.texts import segment_ids, concat_ranges, text_bytes

MAX_EDITS = 2
# A mask holds the start state plus this many characters. Later characters cannot affect a match with a shorter term.
_MASK_BITS = 31
MAX_TERM_LENGTH = _MASK_BITS - MAX_EDITS - 1
_MAX_BATCH_MASKS = 8_000_000


@dataclass(frozen=True)
class Term:
    """A term that matches words within Levenshtein distance ``edits``. A ``stem`` only needs to match a prefix."""

    text: str
    edits: int
    stem: bool = False


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    edits: int = 0
    """The maximum edit distance allowed by any term at or below this node."""


class TermTrie:
    def __init__(self, terms: Sequence[Term]):
        self.terms, self.root = list(terms), _Node()
        self.letters = sorted({char for term in terms for char in term.text})
        for term_index, term in enumerate(terms):
            if not (
                0 < len(term.text) <= MAX_TERM_LENGTH and 0 <= term.edits <= MAX_EDITS
            ):
                raise ValueError(
                    f"{term} must have 1 to {MAX_TERM_LENGTH} letters and at most {MAX_EDITS} edits"
                )
            node = self.root
            for char in term.text:
                node = node.children.setdefault(char, _Node())
                node.edits = max(node.edits, term.edits)
            node.terms.append(term_index)

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return all matches as an array with three rows: word index, term index and edit distance."""
        batch_size = _MAX_BATCH_MASKS // (len(self.letters) + 1)
        results = [
            np.broadcast_arrays(rows + offset, term_index, edits)
            for offset in range(0, len(words), batch_size)
            for rows, term_index, edits in self._intersect(
                words[offset : offset + batch_size]
            )
        ]
        return np.hstack([np.empty((3, 0), np.int64), *results])

    def _intersect(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        char_masks, final = self._masks(words)
        start = [
            np.full(len(words), (2 << edits) - 1, np.uint32) & (2 * final - 1)
            for edits in range(MAX_EDITS + 1)
        ]

        def traverse(
            node: _Node, rows: np.ndarray, states: list[np.ndarray]
        ) -> Iterator:
            prefix_mask = 2 * final[rows] - 1
            for term_index in node.terms:
                term = self.terms[term_index]
                accepts = (
                    np.array(states[: term.edits + 1])
                    & (prefix_mask if term.stem else final[rows])
                    > 0
                )
                yield rows[accepts[-1]], term_index, accepts[:, accepts[-1]].argmax(
                    axis=0
                )
            for char, child in node.children.items():
                next_states = _advance_states(
                    states[: child.edits + 1], char_masks[char][rows]
                )
                active = np.flatnonzero(next_states[-1] & prefix_mask)
                if len(active):
                    yield from traverse(
                        child, rows[active], [state[active] for state in next_states]
                    )

        return traverse(self.root, np.arange(len(words)), start)

    def _masks(self, words: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return bitmasks of each character's positions in each word, and each word's accepting-state mask."""
        lengths = pc.utf8_length(words).to_numpy()
        codepoints = np.frombuffer(
            text_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        alphabet = pa.array(map(ord, self.letters), pa.uint32())
        char_ids = pc.index_in(pa.array(codepoints), alphabet).fill_null(-1).to_numpy()
        pos = concat_ranges(1, lengths)
        is_valid = (char_ids >= 0) & (pos <= _MASK_BITS)
        masks = np.zeros((len(self.letters), len(words)), np.uint32)
        flat_indices = (char_ids * len(words) + segment_ids(lengths))[is_valid]
        np.add.at(
            masks.reshape(-1), flat_indices, (1 << pos[is_valid]).astype(np.uint32)
        )
        return dict(zip(self.letters, masks)), (
            1 << np.minimum(lengths, _MASK_BITS).astype(np.uint32)
        )


def _advance_states(
    states: list[np.ndarray], char_mask: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one character. An insertion, substitution or subsequent deletion costs one edit."""
    next_states = [states[0] << 1 & char_mask]
    for state, prev_level in zip(states[1:], states):
        next_states.append(
            state << 1 & char_mask | prev_level | (prev_level | next_states[-1]) << 1
        )
    return next_states
