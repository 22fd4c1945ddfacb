"""Shingle sets and their parity sketches.

A sketch is an array of cells. Each shingle is XORed into one cell, chosen by its hash, so shingles
that two sets share cancel out: the Hamming distance between two sketches is at most the size of the
sets' symmetric difference. 64-bit cells are selective enough to be join keys, and 1-bit cells
are fast to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from feedforge.llm.arrays import (
    NOT_SPACE,
    TokenizedTexts,
    lengths_to_bounds,
    row_indices,
    positions_in_row,
    mix64,
)
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# Band b holds sets with 2 ** (b - 1) < size <= 2 ** b. The minimum band also holds all smaller sets.
_MIN_BAND = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, each sorted in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of ``width``-word shingles. A shorter text with at least one word is one shingle."""
        words = TokenizedTexts.of(texts, NOT_SPACE)
        vocab_bytes = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[words.codes]
        padded = np.insert(word_hashes, np.repeat(words.bounds[1:], width - 1), 0)
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            window_hashes = (
                window_hashes * _HASH_MULTIPLIER
                + padded[shift : shift + len(window_hashes)]
            )
        window_hashes = mix64(window_hashes)

        n_words = np.diff(words.bounds)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
        hashes = np.concatenate(
            [
                np.sort(window_hashes[start : start + count])
                for start, count in zip(starts, counts)
            ]
        )
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[lengths_to_bounds(counts)] = True
        unique_idx = np.flatnonzero(is_new[:-1])
        return cls(
            hashes[unique_idx], np.searchsorted(unique_idx, lengths_to_bounds(counts))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.hashes[self.bounds[number] : self.bounds[number + 1]]

    def digests(self) -> np.ndarray:
        """Return a 128-bit fingerprint of each set, as two 64-bit integers."""
        digests = b"".join(
            xxhash.xxh3_128_digest(self.hashes[start:stop])
            for start, stop in pairwise(self.bounds)
        )
        return np.frombuffer(digests, np.int64).reshape(-1, 2)

    def take(self, indices: np.ndarray) -> ShingleSets:
        return ShingleSets(
            np.concatenate([self.hashes[:0], *map(self.__getitem__, indices)]),
            lengths_to_bounds(self.sizes[indices]),
        )


def _max_symmetric_difference(
    smaller_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest symmetric difference that meets the Jaccard threshold, given the smaller set's size."""
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


@dataclass(frozen=True)
class SketchPlan:
    """The sketches to compute for a batch of sets. Two sets are compared in the size band of the smaller one.

    Attributes:
        owner: Index of the set that each sketch belongs to, in ascending order.
        band: Each sketch's size band, which determines its number of cells.
        tolerance: Maximum number of cells in which each sketch can differ from that of a matching set.
    """

    owner: np.ndarray
    band: np.ndarray
    tolerance: np.ndarray

    @classmethod
    def needed(cls, sizes: np.ndarray, threshold: Fraction) -> SketchPlan:
        min_match_size = -(-sizes * threshold.numerator // threshold.denominator)
        max_band, min_band = (
            np.maximum(np.frexp(size - 1)[1], _MIN_BAND)
            for size in (sizes, min_match_size)
        )
        bounds = lengths_to_bounds(np.where(sizes > 0, max_band - min_band + 1, 0))
        owner = row_indices(bounds)
        band = max_band[owner] - positions_in_row(bounds)
        return cls(
            owner,
            band,
            _max_symmetric_difference(np.minimum(sizes[owner], 1 << band), threshold),
        )

    def where(self, mask: np.ndarray) -> SketchPlan:
        return SketchPlan(self.owner[mask], self.band[mask], self.tolerance[mask])

    def ids(self, digests: np.ndarray) -> np.ndarray:
        """Return a deterministic id for each sketch, derived from its set's digest and its band."""
        return digests[self.owner, 0] ^ self.band

    def cell_keys(
        self, sets: ShingleSets, threshold: Fraction, cell_factor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-empty cell's sketch index and a join key derived from its band, position and bits.

        A band's sketches have ``cell_factor`` times as many cells as the pigeonhole principle requires to guarantee
        one matching cell. Empty cells would match by chance, so they get no key. Sketches so sparse that they
        might match only on empty cells also get a per-band sentinel key.
        """
        n_cells = np.ceil(
            cell_factor * (_max_symmetric_difference(1 << self.band, threshold) + 1)
        ).astype(np.uint64)
        owner_sets = sets.take(self.owner)
        position = (owner_sets.hashes >> 32) * np.repeat(
            n_cells, owner_sets.sizes
        ) >> 32
        is_cell_start = np.ones(len(position), bool)
        is_cell_start[1:] = position[1:] != position[:-1]
        is_cell_start[owner_sets.bounds[:-1]] = True
        starts = np.flatnonzero(is_cell_start)
        cell_bounds = np.searchsorted(starts, owner_sets.bounds)
        sketch_idx = row_indices(cell_bounds)
        salt = mix64(self.band.astype(np.uint64))
        keys = (
            np.bitwise_xor.reduceat(owner_sets.hashes, starts)
            + position[starts] * _HASH_MULTIPLIER
            + salt[sketch_idx]
        )
        sparse_idx = np.flatnonzero(np.diff(cell_bounds) <= self.tolerance)
        return np.append(sketch_idx, sparse_idx), np.append(
            keys, salt[sparse_idx]
        ).view(np.int64)


def build_bit_sketches(sets: ShingleSets) -> np.ndarray:
    """Build a bit sketch per set, with eight bits per shingle of the largest set, capped at the sets' memory size."""
    n_words = min(int(sets.sizes.max()) // 8, int(sets.sizes.mean())) + 1
    position = ((sets.hashes & 0xFFFFFFFF) * np.uint64(64 * n_words) >> 32).astype(
        np.int64
    )
    bits = np.zeros(len(sets.sizes) * n_words, np.uint64)
    bit_masks = np.uint64(1) << (position & 63).astype(np.uint64)
    np.bitwise_xor.at(
        bits, row_indices(sets.bounds) * n_words + (position >> 6), bit_masks
    )
    return bits.reshape(-1, n_words)


def find_spanning_edges(
    sets: ShingleSets, components: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield spanning-forest edges between ``components`` whose sets meet the Jaccard threshold.

    The sets must be sorted by ascending size. Exact similarity is computed only for pairs that are not yet
    connected and that pass the size and sketch Hamming distance filters.
    """
    sizes = sets.sizes
    bits = build_bit_sketches(sets)
    labels = components.copy()
    numerator = threshold.numerator
    denominator = threshold.denominator
    for i, stop in enumerate(
        np.searchsorted(sizes, sizes * denominator // numerator, "right")
    ):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 : stop] != labels[i])
        distance = np.bitwise_count(bits[candidates] ^ bits[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[
            distance * (denominator + numerator)
            <= (sizes[i] + sizes[candidates]) * (denominator - numerator)
        ]:
            if labels[j] != labels[i]:
                n_shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if (
                    n_shared * denominator
                    >= (sizes[i] + sizes[j] - n_shared) * numerator
                ):
                    labels[labels == labels[j]] = labels[i]
                    yield components[i], components[j]
