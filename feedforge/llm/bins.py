"""Bin packing for one bounded group of items: best-fit decreasing, then local search with swaps between bins."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from heapq import heappop, heappush
from itertools import combinations

import numpy as np

from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin it fits in. Each bin is a list of indices into ``sizes``."""
    bins: list[list[int]] = []
    residual_capacities: list[int] = []
    bins_by_residual = defaultdict(list)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        index = bisect_left(residual_capacities, sizes[item])
        if index == len(residual_capacities):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residual_capacities[index]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residual_capacities[index]
        target_bin.append(item)
        residual -= sizes[item]
        if not bins_by_residual[residual]:
            insort(residual_capacities, residual)
        bins_by_residual[residual].append(target_bin)
    return bins


class _SwapIndex:
    """Index from weight to the underfull bins with an item or item pair of that weight, least loaded first."""

    def __init__(self, bins: list[list[int]], sizes: list[int], capacity: int) -> None:
        self.bins = bins
        self.sizes = sizes
        self.capacity = capacity
        self.fills = [sum(sizes[item] for item in items) for items in bins]
        self.bundles: list[dict[int, tuple[int, ...]]] = [{} for _ in bins]
        self.offers: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.lowest_fill = np.full(capacity + 1, capacity)
        for bin_id in range(len(bins)):
            self._advertise(bin_id)

    def _advertise(self, bin_id: int) -> None:
        """Index a bin's items and item pairs by weight. Stale heap entries are removed lazily on lookup."""
        load, bundles = self.fills[bin_id], {}
        if load < self.capacity:
            by_size = defaultdict(list)
            for item in self.bins[bin_id]:
                by_size[self.sizes[item]].append(item)
            bundles = {
                a + b: (by_size[a][0], by_size[b][0])
                for a, b in combinations(by_size, 2)
            }
            bundles |= {
                2 * size: tuple(items[:2])
                for size, items in by_size.items()
                if len(items) > 1
            }
            bundles |= {size: (items[0],) for size, items in by_size.items()}
        self.bundles[bin_id] = bundles
        for weight in bundles:
            heappush(self.offers[weight], (load, bin_id))
            self.lowest_fill[weight] = self.offers[weight][0][0]

    def _emptiest(self, weight: int, excluded_id: int) -> int | None:
        """Return the least-loaded bin, other than ``excluded_id``, with an item or item pair of ``weight``."""
        heap = self.offers[weight]
        skipped_entries = set()
        match_id = None
        while heap and match_id is None:
            load, bin_id = heap[0]
            if load != self.fills[bin_id] or weight not in self.bundles[bin_id]:
                heappop(heap)
            elif bin_id == excluded_id:
                skipped_entries.add(heappop(heap))
            else:
                match_id = bin_id
        for entry in skipped_entries:
            heappush(heap, entry)
        self.lowest_fill[weight] = heap[0][0] if heap else self.capacity
        return match_id

    def top_up(self, target: int) -> bool:
        """Apply the swap into ``target`` that most increases the sum of squared loads. Return whether one was found.

        Moving a net weight ``d`` from a bin with load ``b`` to one with load ``a`` adds ``2 d (a + d - b)``.
        """
        load = self.fills[target]
        if not 0 < load < self.capacity:
            return False
        outgoing_weights = np.array([0, *self.bundles[target]])
        deltas = np.arange(1, self.capacity - load + 1)
        estimated_gains = deltas * (
            load + deltas - self.lowest_fill[outgoing_weights[:, None] + deltas]
        )
        while estimated_gains.flat[best_index := int(estimated_gains.argmax())] > 0:
            estimated_gains.flat[best_index] = 0
            outgoing_weight = int(outgoing_weights[best_index // len(deltas)])
            delta = best_index % len(deltas) + 1
            source = self._emptiest(outgoing_weight + delta, target)
            if source is not None and load + delta > self.fills[source]:
                self._move(
                    self.bundles[target].get(outgoing_weight, ()), target, source
                )
                self._move(
                    self.bundles[source][outgoing_weight + delta], source, target
                )
                self._advertise(target)
                self._advertise(source)
                return True
        return False

    def _move(self, items: tuple[int, ...], source: int, target: int) -> None:
        for item in items:
            self.bins[source].remove(item)
            self.bins[target].append(item)
            self.fills[source] -= self.sizes[item]
            self.fills[target] += self.sizes[item]


def improve_packing(
    bins: list[list[int]], sizes: list[int], capacity: int
) -> list[list[int]]:
    """Move or swap up to two items in each direction between underfull bins, then drop empty bins.

    Every step increases the sum of squared loads, which concentrates free capacity in the least-loaded
    bins. The search stops at a local optimum or when the bin count reaches its lower bound.
    """
    swap_index = _SwapIndex([list(items) for items in bins], sizes, capacity)
    min_bins = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    improved = True
    while (
        improved
        and len(
            used_bins := [
                bin_id for bin_id, load in enumerate(swap_index.fills) if load
            ]
        )
        > min_bins
    ):
        improved = False
        for bin_id in sorted(used_bins, key=lambda bin_id: -swap_index.fills[bin_id]):
            while swap_index.top_up(bin_id):
                improved = True
    return [items for items in swap_index.bins if items]
