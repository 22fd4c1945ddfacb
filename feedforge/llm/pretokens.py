"""Splits texts into byte-level BPE pre-tokens and looks up the token count of each."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers.pre_tokenizers import ByteLevel

from feedforge.llm.arrays import pack, mix64, unpack
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# Longest pre-token that fits, along with its length byte, in a hash table key of two 64-bit words.
MAX_KEY_BYTES = 15

_UNKNOWN, _LETTER, _DIGIT, _MARK, _SPACE = range(5)
# Suffixes that the byte-level regex matches together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizer:
    """Vectorized pre-tokenizer that splits a batch of texts at exactly the same boundaries as ``ByteLevel``."""

    def __init__(self) -> None:
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's character class, probing ``ByteLevel`` on a cache miss to match its Unicode version."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            probes = zip((_LETTER, _DIGIT, _MARK), "a1!")
            self._kinds[code] = next(
                (kind for kind, probe in probes if len(split(probe + chr(code))) == 1),
                _SPACE,
            )
        return self._kinds[code_points]

    def __call__(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of pre-tokens and each text's bounds within it.

        A pre-token is a contraction or a run of one character class. The last whitespace character before
        non-whitespace is its own pre-token, unless it is a plain space, which attaches to the following run.
        """
        data, text_bounds = unpack(texts)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le") + bytes(12), "<u4"
        )
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        kinds = self._kinds_of(code_points)
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[np.searchsorted(byte_offsets, text_bounds)] = True

        kind_changes = (kinds[1:] != kinds[:-1]) & ~is_text_start[1:]
        is_boundary = is_text_start.copy()
        is_boundary[1:] |= kind_changes & (code_points[:-1] != ord(" "))
        is_boundary[:-1] |= kind_changes & (kinds[:-1] == _SPACE)
        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        bounds = byte_offsets[np.flatnonzero(is_boundary)]
        return pack(data, bounds), np.searchsorted(bounds, text_bounds)


class TokenCountTable:
    """An open-addressing hash table that maps short pre-tokens to token counts, using 17 bytes per slot.

    Keys are stored in full, so hash collisions cannot give wrong results. The load factor is at most 0.5.
    """

    def __init__(self, pretokens: pa.BinaryArray, token_counts: Sequence[int]) -> None:
        n_slots = 2 * len(pretokens) + 1
        self._keys = np.zeros((n_slots, 2), np.uint64)
        self._lengths = np.zeros(n_slots, np.uint8)
        keys, initial_slots = self._placed(pretokens)
        for key, slot, token_count in zip(keys, initial_slots.tolist(), token_counts):
            while self._lengths[slot]:
                slot = (slot + 1) % n_slots
            self._keys[slot], self._lengths[slot] = key, token_count

    def _placed(self, pretokens: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's key and its initial slot for linear probing."""
        data, bounds = unpack(pretokens)
        sizes = np.minimum(np.diff(bounds), MAX_KEY_BYTES + 1).astype(np.uint8)
        width = MAX_KEY_BYTES + 1
        keys = sliding_window_view(np.pad(data, (0, width)), width)[bounds[:-1]]
        keys *= np.arange(width, dtype=np.uint8) < sizes[:, None]
        keys[:, -1] = sizes
        keys = keys.view(np.uint64)
        return keys, (
            mix64(mix64(keys[:, 0]) + keys[:, 1]) % len(self._lengths)
        ).astype(np.int64)

    def __call__(self, pretokens: pa.BinaryArray) -> np.ndarray:
        """Return each pre-token's token count, or 0 if it is not in the table."""
        token_counts = np.zeros(len(pretokens), np.int64)
        pending = np.arange(len(pretokens))
        keys, slots = self._placed(pretokens)
        while len(pending):
            is_match = (self._keys[slots] == keys[pending]).all(axis=1)
            token_counts[pending[is_match]] = self._lengths[slots[is_match]]
            is_collision = ~is_match & (self._lengths[slots] > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return token_counts
