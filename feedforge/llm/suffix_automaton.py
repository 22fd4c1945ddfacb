"""A word-level generalised suffix automaton for finding passages of benchmark items in text."""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedforge.llm.arrays import TokenizedTexts, lengths_to_bounds, row_indices, mix64
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)


class _AutomatonBuilder:
    """Builds the automaton online (Blumer et al., 1987), with at most two states and three transitions per word."""

    def __init__(self, texts: list[list[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.depth = [-1], [0]
        for words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, depth: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.depth.append(depth)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning one if needed."""
        target = self.moves[state][word]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, 0, self.depth[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def marks(self, texts: list[list[int]], window_sizes: list[int]) -> np.ndarray:
        """Return sorted ``(state, window size, item)`` rows, one per distinct window of each item."""
        marks = array("i")
        for item, (words, window_size) in enumerate(zip(texts, window_sizes)):
            state = 0
            for n_read, word in enumerate(words, 1):
                state = self.moves[state][word]
                if n_read >= window_size:
                    while self.depth[self.link[state]] >= window_size:
                        state = self.link[state]
                    marks.extend((state, window_size, item))
        return np.unique(np.array(marks, np.int32).reshape(-1, 3), axis=0)

    def nearest(self, marked_states: set[int]) -> list[int]:
        """Return the first marked state on each state's suffix link chain, including itself, or 0 if there is none."""
        nearest = [0] * len(self.moves)
        for state in np.argsort(self.depth, kind="stable")[1:].tolist():
            nearest[state] = (
                state if state in marked_states else nearest[self.link[state]]
            )
        return nearest


def _bigram_bit_positions(
    codes: np.ndarray, positions: np.ndarray, n_bits: int
) -> np.ndarray:
    """Hash the bigram ending at each of ``positions`` to a bit position."""
    bigrams = codes[positions - 1].astype(np.uint64) << 32 | codes[positions].astype(
        np.uint64
    )
    return (mix64(bigrams) % n_bits).astype(np.int64)


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every word-level substring of any item. Stored as flat arrays totalling about 60 bytes per word.

    Each state represents the substrings that share the same set of end positions.

    Attributes:
        vocabulary: The items' distinct words. A word's index is its code.
        states: Rows holding each state's longest substring length, its suffix link, and the nearest
            marked state on its suffix link chain.
        move_bounds: Each state's offsets into ``moves``.
        moves: Rows holding each transition's word, ascending within a state, and its target state.
        mark_bounds: Each state's offsets into ``marks``.
        marks: Rows holding the size of each window that a state represents, and the item containing it.
        neighbours: A hashed bitset of the bigrams that occur in the items.
        shortest_window: For each word, the smallest window size among the items containing it.
    """

    vocabulary: pa.StringArray
    states: np.ndarray
    move_bounds: np.ndarray
    moves: np.ndarray
    mark_bounds: np.ndarray
    marks: np.ndarray
    neighbours: np.ndarray
    shortest_window: np.ndarray

    @classmethod
    def of(cls, items: TokenizedTexts, window_sizes: np.ndarray) -> SuffixAutomaton:
        """Build an automaton from ``items``.

        ``window_sizes`` gives the number of consecutive words required to match each item, or 0 for an empty item.
        """
        texts = [words.tolist() for words in np.split(items.codes, items.bounds[1:-1])]
        builder = _AutomatonBuilder(texts)
        marked_states, *marks = builder.marks(texts, window_sizes.tolist()).T
        transition_bounds = lengths_to_bounds(
            np.fromiter(map(len, builder.moves), np.int64)
        )
        words = np.fromiter(chain.from_iterable(builder.moves), np.int32)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, builder.moves)), np.int32
        )
        order = np.lexsort((words, row_indices(transition_bounds)))
        bigram_bits = np.zeros(16 * len(items.codes) + 8, bool)
        bigram_bits[
            _bigram_bit_positions(
                items.codes, np.flatnonzero(items.continuing()), len(bigram_bits)
            )
        ] = True
        shortest_window = np.full(
            len(items.vocabulary), window_sizes.max(initial=1), np.int32
        )
        np.minimum.at(
            shortest_window, items.codes, np.repeat(window_sizes, np.diff(items.bounds))
        )
        return cls(
            items.vocabulary,
            np.array(
                [
                    builder.depth,
                    builder.link,
                    builder.nearest(set(marked_states.tolist())),
                ],
                np.int32,
            ),
            transition_bounds.astype(np.int32),
            np.stack([words[order], targets[order]]),
            np.searchsorted(marked_states, np.arange(len(transition_bounds))).astype(
                np.int32
            ),
            np.stack(marks),
            np.packbits(bigram_bits, bitorder="little"),
            shortest_window,
        )

    def longest_matches(self, codes: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item substring ending at each word."""
        depth, link, _, bounds, words, targets = map(
            memoryview, (*self.states, self.move_bounds, *self.moves)
        )

        def get_next_state(state: int, word: int) -> int:
            idx = bisect_left(words, word, bounds[state], bounds[state + 1])
            return targets[idx] if idx < bounds[state + 1] and words[idx] == word else 0

        state = length = 0
        for word in codes:
            while not (target := get_next_state(state, word)) and state:
                state = link[state]
                length = depth[state]
            state, length = target, length + 1 if target else 0
            yield state, length

    def _stretches(
        self, codes: np.ndarray, is_continuation: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the ``(start, stop)`` spans that could contain a matching window.

        A match cannot cross a bigram that occurs in no item. These breakpoints are found in one
        vectorized pass, and spans between them that are too short are skipped.
        """
        in_vocab = codes >= 0
        has_bigram = np.zeros(len(codes) + 1, bool)
        candidates = (
            np.flatnonzero(in_vocab[:-1] & in_vocab[1:] & is_continuation[1:]) + 1
        )
        bits = _bigram_bit_positions(codes, candidates, 8 * len(self.neighbours))
        has_bigram[candidates] = self.neighbours[bits >> 3] >> (bits & 7) & 1
        starts = np.flatnonzero(in_vocab & ~has_bigram[:-1])
        stops = np.flatnonzero(in_vocab & ~has_bigram[1:]) + 1
        min_lengths = np.append(self.shortest_window, np.iinfo(np.int32).max)[codes]
        long_enough = stops - starts >= np.minimum.reduceat(min_lengths, starts)
        return zip(starts[long_enough].tolist(), stops[long_enough].tolist())

    def windows_in(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, Sequence[int]]]:
        """Yield each matching window's start and exclusive end word offsets, and the items containing it."""
        _, link, nearest_mark, bounds, sizes, items = map(
            memoryview, (*self.states, self.mark_bounds, *self.marks)
        )
        codes = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        for start, stop in self._stretches(codes, words.continuing()):
            for end, (state, length) in enumerate(
                self.longest_matches(codes[start:stop].tolist()), start + 1
            ):
                marked_state = nearest_mark[state]
                while marked_state:
                    idx = bounds[marked_state]
                    marks_end = bounds[marked_state + 1]
                    while idx < marks_end and sizes[idx] <= length:
                        idx, group_start = (
                            bisect_right(sizes, sizes[idx], idx, marks_end),
                            idx,
                        )
                        yield end - sizes[group_start], end, items[group_start:idx]
                    marked_state = nearest_mark[link[marked_state]]
