"""Block-Max MaxScore (Chakrabarti et al., 2011) over one shard, vectorized across a batch of queries.

Documents are processed in order, one window at a time. A query's lowest-scoring posting lists, whose
upper bounds sum to less than its top-k threshold, are non-essential; only essential lists generate
candidates. Each candidate is then scored against the non-essential lists in descending order of upper
bound, and is pruned as soon as the next block maximum shows that it cannot reach the threshold. Only
blocks needed by the remaining candidates are decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from feedforge.llm.arrays import lengths_to_bounds, positions_in_row, concat_ranges
from feedforge.llm.postings import PostingLists
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# Cap on documents per window times terms per batch, which bounds the size of every array in a search.
MAX_WINDOW_CELLS = 1 << 22


class _ImpactWindow:
    """Cache of impact scores for a range of documents, filled as blocks are decoded."""

    def __init__(self, posting_lists: PostingLists, start: int, stop: int) -> None:
        self.start = start
        self.stop = stop
        self._lists = posting_lists
        self._impacts = np.zeros((len(posting_lists.highest), stop - start), np.int32)
        self._is_decoded = (
            np.arange(posting_lists.n_blocks + 1) == posting_lists.n_blocks
        )

    def decode(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms, docs, impacts = self._lists.read(blocks)
        in_window = np.flatnonzero((docs >= self.start) & (docs < self.stop))
        terms = terms[in_window]
        docs = docs[in_window]
        impacts = impacts[in_window]
        self._impacts[terms, docs - self.start] = impacts
        self._is_decoded[blocks] = True
        return terms, docs, impacts

    def impacts(
        self, terms: np.ndarray, docs: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        undecoded_blocks = blocks[~self._is_decoded[blocks]]
        if len(undecoded_blocks):
            self.decode(np.unique(undecoded_blocks))
        return self._impacts[terms, docs - self.start]


class ShardSearcher:
    """Runs top-k search on one shard. Hits are stored as a three-row array of queries, documents and scores.

    Args:
        posting_lists: The shard's posting lists for all query terms.
        queries: Zero-based query index of each (query, term) pair.
        terms: Posting list index of each pair.
        weights: Query term weight of each pair.
    """

    def __init__(
        self,
        posting_lists: PostingLists,
        queries: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        upper_bounds = weights * posting_lists.highest[terms]
        order = np.lexsort((upper_bounds, queries))
        self._lists = posting_lists
        self._queries = queries[order]
        self._terms = terms[order]
        self._weights = weights[order]
        self._weakest = lengths_to_bounds(np.bincount(queries))[:-1]
        # Per-query prefix sums of the ascending upper bounds: exclusive (_below) and inclusive (_up_to).
        prefix_sums = lengths_to_bounds(upper_bounds[order])
        query_base = prefix_sums[self._weakest[self._queries]]
        self._below = prefix_sums[:-1] - query_base
        self._up_to = prefix_sums[1:] - query_base

    def best(self, k: int, min_scores: np.ndarray) -> np.ndarray:
        """Return each query's top ``k`` hits that meet its minimum score. Ties go to the earlier document."""
        top_hits = np.empty((3, 0), np.int64)
        thresholds = min_scores.copy()
        for window in self._windows(2 * k):
            is_essential = self._up_to >= thresholds[self._queries]
            n_nonessential = np.bincount(
                self._queries[~is_essential], minlength=len(thresholds)
            )
            new_hits = self._completed(
                window,
                self._proposed(window, np.flatnonzero(is_essential)),
                n_nonessential,
                thresholds,
            )
            top_hits = np.concatenate([top_hits, *new_hits], axis=1)
            top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
            ranks = positions_in_row(lengths_to_bounds(np.bincount(top_hits[0])))
            queries, _, kth_scores = top_hits[:, ranks == k - 1]
            top_hits, thresholds[queries] = top_hits[:, ranks < k], kth_scores + 1
        return top_hits

    def _windows(self, initial_size: int) -> Iterator[_ImpactWindow]:
        """Yield windows that start small and double, so the top-k results fill before many documents are scored."""
        start = 0
        max_size = max(MAX_WINDOW_CELLS // len(self._terms), 1)
        while start < self._lists.n_docs:
            stop = min(
                start + min(max(start, initial_size), max_size), self._lists.n_docs
            )
            yield _ImpactWindow(self._lists, start, stop)
            start = stop

    def _proposed(
        self, window: _ImpactWindow, essential_indices: np.ndarray
    ) -> np.ndarray:
        """Return candidates from the essential posting lists, with their partial scores."""
        essential_terms = self._terms[essential_indices]
        width = window.stop - window.start
        terms, docs, impacts = window.decode(
            self._lists.blocks_between(
                np.unique(essential_terms), window.start, window.stop
            )
        )
        starts = np.searchsorted(terms, essential_terms)
        lengths = np.searchsorted(terms, essential_terms, "right") - starts
        posting_indices = concat_ranges(starts, lengths)
        pair_indices = np.repeat(essential_indices, lengths)
        scores = np.zeros(len(self._weakest) * width, np.int64)
        cells = (
            self._queries[pair_indices] * width + docs[posting_indices] - window.start
        )
        np.add.at(scores, cells, self._weights[pair_indices] * impacts[posting_indices])
        cells = np.flatnonzero(scores)
        return np.stack([cells // width, cells % width + window.start, scores[cells]])

    def _completed(
        self,
        window: _ImpactWindow,
        candidates: np.ndarray,
        n_nonessential: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Finish scoring ``candidates`` with the non-essential lists and yield those that meet ``thresholds``."""
        queries, docs, scores = candidates
        while len(queries):
            is_fully_scored = n_nonessential[queries] == 0
            accepted = np.flatnonzero(is_fully_scored & (scores >= thresholds[queries]))
            yield np.stack([queries[accepted], docs[accepted], scores[accepted]])

            n_nonessential = n_nonessential - 1
            pair_indices = (self._weakest + n_nonessential)[queries]
            blocks, block_max = self._lists.skip_to(self._terms[pair_indices], docs)
            upper_bounds = (
                scores
                + self._weights[pair_indices] * block_max
                + self._below[pair_indices]
            )
            active = np.flatnonzero(
                ~is_fully_scored & (upper_bounds >= thresholds[queries])
            )
            queries = queries[active]
            docs = docs[active]
            pair_indices = pair_indices[active]
            scores = scores[active] + self._weights[pair_indices] * window.impacts(
                self._terms[pair_indices], docs, blocks[active]
            )
