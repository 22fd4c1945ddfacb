"""NumPy views of Arrow columns for vectorised text processing, about a megabyte at a time.

Variable-length rows are stored as one flat array plus an offsets array, ``bounds``: row ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# Maximum bytes of a batch to process at once. A larger value gets its own slice and is never split.
SLICE_BYTES = 1 << 20


def _byte_mask_excluding(*ranges: tuple[int, int]) -> bytes:
    return bytes(
        not any(low <= byte <= high for low, high in ranges) for byte in range(256)
    )


# Lookup tables marking which UTF-8 byte values are part of a word.
NOT_SPACE = _byte_mask_excluding((0x09, 0x0D), (0x20, 0x20))
NOT_SPACE_OR_PUNCTUATION = _byte_mask_excluding(
    (0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)
)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_row(bounds: np.ndarray) -> np.ndarray:
    """Return each element's position within its row."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts, lengths) + positions_in_row(lengths_to_bounds(lengths))


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode rows of small-integer columns. Return each row's code and one row index per code."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = factorize_rows(keys)[0]
        keys = keys * radix + column
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows."""
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    sums = np.zeros(len(bounds) - 1, values.dtype)
    sums[nonempty_rows] = np.add.reduceat(values, bounds[nonempty_rows])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(texts: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash of each string, deterministic across tasks."""
    return np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            texts.view(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )


def unpack(
    values: pa.Array, dtype: str | np.dtype = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column without nulls to a flat numeric array and row bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def pack(flat: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from a flat array and row bounds. Inverse of ``unpack``."""
    offsets = pa.array(bounds * flat.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def nest(flat: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build a list column from a flat array and row bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds).cast(pa.int32()), pa.array(flat))


def join_words(words: pa.StringArray, bounds: np.ndarray) -> pa.StringArray:
    """Join each row's words with spaces."""
    return pc.binary_join(nest(words, bounds), " ")


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct column from the given fields."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a string or binary column, each holding up to ``max_bytes`` or one oversized value."""
    bounds = lengths_to_bounds(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of ``column``."""
    for batch in batches:
        for row_slice in iter_slices(batch[column], max_bytes):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], column: str, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of just over ``min_bytes``. The last batch may be smaller."""
    buffered, n_bytes = [], 0
    for batch in split_batches(batches, column, min(min_bytes, SLICE_BYTES)):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            yield pa.concat_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _compute_word_masks(
    data: bytes, text_bounds: np.ndarray, word_byte_mask: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the bytes that are part of a word and the byte boundaries that fall inside a word."""
    in_word = np.frombuffer(data.translate(word_byte_mask), bool)
    word_continues = np.zeros(len(data) + 1, bool)
    word_continues[1:-1] = in_word[1:] & in_word[:-1]
    word_continues[text_bounds] = False
    return in_word, word_continues


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, as defined by ``NOT_SPACE_OR_PUNCTUATION``. Many times faster than a regex."""
    data, text_bounds = unpack(texts)
    in_word, word_continues = _compute_word_masks(
        data.tobytes(), text_bounds, NOT_SPACE_OR_PUNCTUATION
    )
    return pa.array(
        np.diff(
            np.searchsorted(np.flatnonzero(in_word & ~word_continues[:-1]), text_bounds)
        )
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into dictionary-encoded words, with A-Z lowercased.

    Attributes:
        vocabulary: The distinct words.
        codes: Each word's index in ``vocabulary``, concatenated across texts.
        bounds: Offsets of each text in ``codes``.
        starts: Each word's start offset in ``data``.
        ends: Each word's exclusive end offset in ``data``.
        data: The concatenated texts as UTF-8 bytes.
        text_bounds: Offsets of each text in ``data``.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_mask: bytes) -> TokenizedTexts:
        data, text_bounds = unpack(texts)
        lowercased = data.tobytes().lower()
        in_word, word_continues = _compute_word_masks(
            lowercased, text_bounds, word_byte_mask
        )
        starts = np.flatnonzero(in_word & ~word_continues[:-1])
        ends = np.flatnonzero(in_word & ~word_continues[1:]) + 1
        delimiters = bytes(byte for byte in range(256) if not word_byte_mask[byte])
        word_data = np.frombuffer(lowercased.translate(None, delimiters), np.uint8)
        encoded = (
            pack(word_data, lengths_to_bounds(ends - starts))
            .view(pa.string())
            .dictionary_encode()
        )
        bounds = np.searchsorted(starts, text_bounds)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            bounds,
            starts,
            ends,
            data,
            text_bounds,
        )

    def continuing(self) -> np.ndarray:
        """Return a mask of the words that follow another word in the same text."""
        has_previous = np.ones(len(self.codes) + 1, bool)
        has_previous[self.bounds] = False
        return has_previous[:-1]

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each run selected by ``mask``. Runs never cross texts."""
        run_continues = np.append(self.continuing(), False)
        run_continues[1:-1] &= mask[1:] & mask[:-1]
        return np.flatnonzero(mask & ~run_continues[:-1]), np.flatnonzero(
            mask & ~run_continues[1:]
        )

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to zero-based, end-exclusive code point offsets within their texts."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_bounds[np.searchsorted(self.bounds, first, "right") - 1]
        byte_offsets = np.stack([text_starts, self.starts[first], self.ends[last]])
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return starts - text_starts, ends - text_starts

    def touched_by(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the words that overlap their text's ``spans``, which follow the ``offsets`` convention."""
        overlaps = np.zeros(len(self.codes), bool)
        texts_with_spans = np.flatnonzero(
            pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        if len(texts_with_spans):
            word_indices = np.arange(len(self.codes))
            starts, ends = self.offsets(word_indices, word_indices)
            for text_index in texts_with_spans:
                word_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
                for span in filter(None, spans[text_index].as_py()):
                    first = np.searchsorted(ends[word_slice], span["start"], "right")
                    overlaps[word_slice][
                        first : np.searchsorted(starts[word_slice], span["end"])
                    ] = True
        return overlaps
