"""Tests for bin-packing local search and lossless packing of documents into sequences."""

from __future__ import annotations

import random
from itertools import chain, combinations, groupby, permutations

import numpy as np
import pytest

from feedforge.llm.bins import best_fit_decreasing, improve_packing
from feedforge.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from feedforge.llm.tokenizing import ID_TYPE
from tests.archives import create_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    token_ids,
)


@pytest.mark.parametrize(
    ("bins", "capacity", "fewest"),
    [
        ([[5], [3]], 10, 1),
        ([[6, 3], [5, 4], [2]], 10, 2),
        ([[30, 9, 9], [22, 20], [10]], 50, 2),
    ],
    ids=["move", "one for one", "two for one"],
)
def test_moves_and_swaps_eliminate_a_bin(bins, capacity, fewest):
    sizes = list(chain(*bins))
    item_ids = iter(range(99))
    assert (
        len(
            improve_packing(
                [[next(item_ids) for _ in items] for items in bins], sizes, capacity
            )
        )
        == fewest
    )


def test_local_search_improves_suboptimal_best_fit_packing():
    sizes = [510] * 60 + [270] * 60 + [260] * 60 + [230] * 120
    initial_bins = best_fit_decreasing(sizes, 1000)
    assert (
        len(initial_bins) == 110
        and len(improve_packing(initial_bins, sizes, 1000)) < 100
    )


@pytest.mark.parametrize("seed", range(5))
def test_local_search_preserves_items_and_reaches_local_optimum(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(24, 52) for _ in range(150)]
    bins = improve_packing([[item] for item in range(150)], sizes, 100)
    assert sorted(chain(*bins)) == list(range(150))
    sizes_by_bin = [[sizes[item] for item in items] for items in bins]
    assert max(map(sum, sizes_by_bin)) <= 100

    def compute_subset_sums(item_sizes):
        return {sum(subset) for n in range(3) for subset in combinations(item_sizes, n)}

    if len(bins) > -(-sum(sizes) // 100):
        for target, source in permutations(
            [item_sizes for item_sizes in sizes_by_bin if sum(item_sizes) < 100], 2
        ):
            deltas = {
                added - removed
                for added in compute_subset_sums(source)
                for removed in compute_subset_sums(target)
            }
            assert not any(
                delta > 0 and sum(source) < sum(target) + delta <= 100
                for delta in deltas
            )


def compute_min_bins(sizes, capacity):
    """Return the optimal bin count by dynamic programming, minimizing (bin count, last bin fill) per item subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        previous = (
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, fill + size) if fill + size <= capacity else (n + 1, size)
                for n, fill, size in previous
            )
        )
    return best[-1][0]


def test_local_search_closes_most_of_best_fit_optimality_gap():
    rng = random.Random(2)
    gaps_before = []
    gaps_after = []
    for _ in range(300):
        sizes = [rng.randint(15, 55) for _ in range(11)]
        initial_bins = best_fit_decreasing(sizes, 100)
        optimum = compute_min_bins(sizes, 100)
        gaps_before.append(len(initial_bins) - optimum)
        gaps_after.append(len(improve_packing(initial_bins, sizes, 100)) - optimum)
    assert set(gaps_after) <= {0, 1} and 4 * sum(gaps_after) < sum(gaps_before)


def assert_gapless(pieces, capacity):
    for _, group in groupby(
        sorted(pieces, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        next_offset = 0
        for row in group:
            assert row.offset == next_offset
            next_offset += row.length
        assert next_offset <= capacity


def test_pieces_preserve_document_tokens_and_pack_without_gaps(spark):
    boundary_rows = [(200 + n, " a" * (n - 1)) for n in (127, 128, 129, 256, 257)]
    rows = [
        *((n, generate_text(n, n)) for n in range(150)),
        *boundary_rows,
        *make_edge_case_documents(),
    ]
    packed = pack_documents(documents(spark, rows), capacity=128, group_size=60)
    pieces, expected = packed.collect(), []
    for doc_id, text in rows:
        ids = [*token_ids(text), 2]
        ends = range(len(ids) % 128 or 128, len(ids) + 1, 128)
        expected += [
            (doc_id, n, max(end - 128, 0), ids[max(end - 128, 0) : end])
            for n, end in enumerate(ends)
        ]
    assert_rows_equal(
        [
            (row.doc_id, row.piece, row.start, np.frombuffer(row.ids, ID_TYPE).tolist())
            for row in pieces
        ],
        expected,
    )
    assert all(len(row.ids) == 4 * row.length for row in pieces)
    assert_gapless(pieces, 128)

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    assert len(sequences) <= sum(row.length for row in pieces) / 128 + 6


def test_repacking_underfilled_sequences_reduces_sequence_count(spark):
    rng = random.Random(1)
    pieces = create_df(
        spark,
        [(n, rng.randint(1, 99)) for n in range(2000)],
        "piece_id bigint, length bigint",
    )
    early_stopped, converged = (
        assign_pieces_to_sequences(
            pieces, 100, group_size=50, min_saving=threshold
        ).collect()
        for threshold in (1.0, 0.0)
    )
    assert_gapless(converged, 100)
    assert sorted(row.piece_id for row in converged) == list(range(2000))
    assert len({row.sequence_id for row in converged}) < len(
        {row.sequence_id for row in early_stopped}
    )


def test_equal_length_pieces_are_packed_in_input_order(spark):
    packed = pack_documents(
        documents(spark, [(n, "a") for n in (5, 3, 9, 1, 7)]), capacity=4
    )
    assert_rows_equal(
        assemble_sequences(packed).select("doc_ids"), [([5, 3],), ([9, 1],), ([7],)]
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
