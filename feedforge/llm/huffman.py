"""Vectorized, length-limited canonical Huffman coding for arrays of token ids."""

from __future__ import annotations

import numpy as np

from feedforge.llm.arrays import (
    lengths_to_bounds,
    row_indices,
    positions_in_row,
    row_sums,
)
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# A code plus up to seven preceding bits must fit in one 32-bit read.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths for the given symbol counts, limited to ``max_bits``.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    n_symbols = len(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or n_symbols > 1 << max_bits:
        raise ValueError(
            f"{n_symbols} symbols cannot be given codes of at most {max_bits} bits"
        )
    if n_symbols < 2:
        return np.ones(n_symbols, np.int64)
    symbols_by_count = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[symbols_by_count]
    weights, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < n_symbols)

    lengths = np.zeros(n_symbols, np.int64)
    n_selected = 2 * n_symbols - 2
    for leaf_mask in reversed(leaf_masks):
        n_leaves = int(leaf_mask[:n_selected].sum())
        lengths[symbols_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalHuffmanCode:
    """Canonical Huffman codec, with codes ordered by length and then by symbol.

    Bits are written most significant first, and each row is zero-padded to a byte boundary. The bit
    offset of every ``block_size``-th id in a row is recorded as a checkpoint where decoding can start.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, block_size: int
    ) -> None:
        order = np.lexsort((symbols, lengths))
        symbols = np.asarray(symbols, np.int64)[order]
        lengths = np.asarray(lengths, np.int64)[order]
        self._block_size = block_size
        self._width = int(lengths.max(initial=1))
        # Each code fills every lookup table entry whose index has that code as a prefix.
        n_entries = 1 << (self._width - lengths)
        self._symbol_at = np.resize(
            np.repeat(symbols, n_entries), 1 << self._width
        ).astype(np.uint32)
        self._length_at = np.resize(
            np.repeat(lengths, n_entries), 1 << self._width
        ).astype(np.uint8)
        self._left_aligned = np.zeros(symbols.max(initial=0) + 1, np.uint64)
        self._left_aligned[symbols] = lengths_to_bounds(n_entries)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        self._length_of = np.zeros(len(self._left_aligned), np.int64)
        self._length_of[symbols] = lengths

    def _blocks(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's block bounds, plus each block's row index and start position in the id array."""
        block_bounds = lengths_to_bounds(-(-np.diff(bounds) // self._block_size))
        rows = row_indices(block_bounds)
        return (
            block_bounds,
            rows,
            bounds[rows] + positions_in_row(block_bounds) * self._block_size,
        )

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty rows of ids. Return the bytes, byte bounds, checkpoints and checkpoint bounds."""
        bit_lengths = self._length_of.take(ids)
        if not bit_lengths.all():
            raise ValueError("an id has no code")
        bit_lengths[bounds[1:] - 1] += -row_sums(bit_lengths, bounds) % 8
        offsets = lengths_to_bounds(bit_lengths)
        # Codes do not overlap, so summing those that start in the same 32-bit word is equivalent to a bitwise OR.
        shifted = self._left_aligned.take(ids) >> (offsets[:-1] & 31).view(np.uint64)
        word_indices = offsets[:-1] >> 5
        last_in_word = np.append(
            np.flatnonzero(word_indices[1:] != word_indices[:-1]), len(ids) - 1
        )
        packed_codes = np.diff(
            np.cumsum(shifted).take(last_in_word), prepend=np.uint64(0)
        )
        words = np.append(packed_codes >> 32, np.uint64(0))
        words[1:] |= packed_codes & 0xFFFFFFFF
        row_offsets = offsets[bounds]
        block_bounds, rows, block_starts = self._blocks(bounds)
        data = words.astype(">u4").view(np.uint8)[: row_offsets[-1] // 8]
        return (
            data,
            row_offsets // 8,
            offsets[block_starts] - row_offsets[rows],
            block_bounds,
        )

    def decode_blocks(
        self, data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks at the given bit offsets, vectorized across blocks with one table lookup per id."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(np.uint32)
        longest_first = np.argsort(-sizes, kind="stable")
        cursors = np.asarray(offsets, np.int64)[longest_first]
        n_active = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )
        output_offsets = lengths_to_bounds(sizes)[longest_first]
        ids = np.empty(sizes.sum(), np.uint32)
        for step, n in enumerate(n_active):
            bit_pos = cursors[:n]
            entries = (
                windows.take(bit_pos >> 3) >> (32 - self._width - (bit_pos & 7))
            ) & ((1 << self._width) - 1)
            ids[step:][output_offsets[:n]] = self._symbol_at.take(entries)
            bit_pos += self._length_at.take(entries)
        return ids

    def decode(
        self,
        data: np.ndarray,
        byte_bounds: np.ndarray,
        checkpoints: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of ``encode`` back into ids, given the original row ``bounds``."""
        _, rows, block_starts = self._blocks(bounds)
        return self.decode_blocks(
            data,
            8 * byte_bounds[rows] + checkpoints,
            np.diff(block_starts, append=bounds[-1]),
        )
