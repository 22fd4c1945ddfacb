"""Block-compressed posting lists for one shard, with the maximum impact stored per block.

A shard's documents are numbered from 0. A block holds variable-byte encoded (document gap, term
frequency) pairs and can be decoded independently of other blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedforge.llm.arrays import (
    TokenizedTexts,
    lengths_to_bounds,
    row_indices,
    pack,
    positions_in_row,
    concat_ranges,
    unpack,
)
from feedforge.llm.varbyte import decode_varbytes, encode_varbytes
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

BLOCK_POSTINGS = 64

# Skip entry: block metadata that can be read without decoding the block.
_SKIP_DTYPE = np.dtype(
    [("first", "<i4"), ("last", "<i4"), ("highest", "<i4"), ("n_bytes", "<i4")]
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    Attributes:
        n_docs: Number of documents in the corpus with at least one term.
        n_terms: Total number of term occurrences in those documents.
        k1_tenths: Term frequency saturation parameter k1, in tenths.
        b_percent: Document length normalization parameter b, as a percentage.
    """

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_freq: str) -> str:
        """Return a SQL expression for the IDF weight of a term with the given document frequency."""
        return f"floor(1000D * ln({2 * self.n_docs + 2}D / double(2 * {doc_freq} + 1)))"

    def dampers(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm for the impact denominator. Intermediate products may exceed 64 bits."""
        relative_lengths = [
            self.b_percent * length * self.n_docs // self.n_terms
            for length in lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )


def _impacts(frequencies: np.ndarray, dampers: np.ndarray) -> np.ndarray:
    """Return each posting's score contribution before IDF weighting."""
    return 1_000_000_000 * frequencies // (1000 * frequencies + dampers)


def build_posting_lists(
    words: TokenizedTexts, dampers: np.ndarray
) -> dict[str, pa.Array]:
    """Build a shard's posting list columns: ``term``, ``n_holders`` (document frequency), ``skips`` and ``blocks``."""
    cells, frequencies = np.unique(
        words.codes * np.int64(len(dampers)) + row_indices(words.bounds),
        return_counts=True,
    )
    docs = cells % len(dampers)
    list_bounds = lengths_to_bounds(np.bincount(cells // len(dampers)))
    block_bounds = np.append(
        np.flatnonzero(positions_in_row(list_bounds) % BLOCK_POSTINGS == 0), len(docs)
    )
    gaps = np.diff(docs, prepend=0)
    gaps[block_bounds[:-1]] = docs[block_bounds[:-1]]
    data, byte_bounds = encode_varbytes(np.column_stack([gaps, frequencies]).ravel())

    skips = np.empty(len(block_bounds) - 1, _SKIP_DTYPE)
    skips["first"], skips["last"] = docs[block_bounds[:-1]], docs[block_bounds[1:] - 1]
    skips["highest"] = np.maximum.reduceat(
        _impacts(frequencies, dampers[docs]), block_bounds[:-1]
    )
    skips["n_bytes"] = np.diff(byte_bounds[2 * block_bounds])
    return {
        "term": words.vocabulary,
        "n_holders": pa.array(np.diff(list_bounds)),
        "skips": pack(skips, np.searchsorted(block_bounds, list_bounds)),
        "blocks": pack(data, byte_bounds[2 * list_bounds]),
    }


class PostingLists:
    """Reader for a subset of the lists from ``build_posting_lists``. A cell is a (posting list, document) pair.

    Attributes:
        n_docs: Number of documents in the shard.
        highest: Maximum impact of each list.
        n_blocks: Total number of blocks across all lists. Also the sentinel index for "no block".
    """

    def __init__(self, skips: pa.Array, blocks: pa.Array, dampers: np.ndarray) -> None:
        skip_entries, bounds = unpack(skips, _SKIP_DTYPE)
        self.n_docs = len(dampers)
        self.n_blocks = len(skip_entries)
        self.highest = np.maximum.reduceat(skip_entries["highest"], bounds[:-1]).astype(
            np.int64
        )
        self._dampers = dampers
        self._list_of = row_indices(bounds)
        self._data = unpack(blocks)[0]
        self._byte_bounds = lengths_to_bounds(skip_entries["n_bytes"])
        self._first_cells = np.append(
            self._list_of * self.n_docs + skip_entries["first"], np.iinfo(np.int64).max
        )
        self._last_cells = self._list_of * self.n_docs + skip_entries["last"]
        self._block_highest = np.append(skip_entries["highest"], 0)

    def blocks_between(self, list_ids: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the blocks of the given lists that overlap the document range ``[start, stop)``."""
        first_blocks = np.searchsorted(self._last_cells, list_ids * self.n_docs + start)
        return concat_ranges(
            first_blocks,
            np.searchsorted(self._first_cells, list_ids * self.n_docs + stop)
            - first_blocks,
        )

    def skip_to(
        self, list_ids: np.ndarray, docs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate block for each cell and that block's maximum impact, without decoding."""
        cells = list_ids * self.n_docs + docs
        blocks = np.searchsorted(self._last_cells, cells)
        blocks[self._first_cells[blocks] > cells] = self.n_blocks
        return blocks, self._block_highest[blocks]

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode ``blocks`` and return the list, document and impact of each posting."""
        sizes = self._byte_bounds[blocks + 1] - self._byte_bounds[blocks]
        values, value_bounds = decode_varbytes(
            self._data[concat_ranges(self._byte_bounds[blocks], sizes)]
        )
        bounds = np.searchsorted(value_bounds, lengths_to_bounds(sizes)) // 2
        block_idx = row_indices(bounds)
        cumulative_gaps = lengths_to_bounds(values[::2])
        docs = cumulative_gaps[1:] - cumulative_gaps[bounds[block_idx]]
        return (
            self._list_of[blocks[block_idx]],
            docs,
            _impacts(values[1::2], self._dampers[docs]),
        )
