"""Variable-byte (varint) encoding for non-negative integers that are mostly small."""

from __future__ import annotations

import numpy as np

from feedforge.llm.arrays import lengths_to_bounds
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)


def encode_varbytes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``numbers`` as varints, returning the bytes and each number's bounds.

    Each byte holds seven bits, least significant group first, with the high bit as the continuation flag.
    """
    sizes = np.ones(len(numbers), np.int64)
    active_indices = np.flatnonzero(numbers > 0x7F)
    sizes[active_indices] += np.searchsorted(
        1 << np.arange(7, 63, 7), numbers[active_indices], "right"
    )
    bounds = lengths_to_bounds(sizes)
    data = np.empty(bounds[-1], np.uint8)
    data[bounds[:-1]] = numbers.astype(np.uint8)
    for byte_index in range(1, sizes.max(initial=0)):
        active_indices = active_indices[sizes[active_indices] > byte_index]
        data[bounds[active_indices] + byte_index - 1] |= 0x80
        data[bounds[active_indices] + byte_index] = (
            numbers[active_indices] >> 7 * byte_index
        ).astype(np.uint8)
    return data, bounds


def decode_varbytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode bytes produced by ``encode_varbytes``, returning the numbers and their bounds in ``data``."""
    bounds = np.append(0, np.flatnonzero(data < 0x80) + 1)
    first_bytes, byte_index = data[bounds[:-1]], 1
    numbers = (first_bytes & 0x7F).astype(np.int64)
    active_indices = np.flatnonzero(first_bytes > 0x7F)
    while len(active_indices):
        next_bytes = data[bounds[active_indices] + byte_index]
        numbers[active_indices] |= (next_bytes & 0x7F).astype(
            np.int64
        ) << 7 * byte_index
        active_indices = active_indices[next_bytes > 0x7F]
        byte_index = byte_index + 1
    return numbers, bounds
