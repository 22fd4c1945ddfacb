"""Test near-duplicate clustering against an all-pairs comparison, and verify the bounds that the join relies on."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from feedforge.llm import jaccard_join
from feedforge.llm.arrays import lengths_to_bounds
from feedforge.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from feedforge.llm.parity_sketch import ShingleSets, SketchPlan, build_bit_sketches
from feedforge.operators import skew
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)


def brute_force_jaccard_clusters(rows, shingle_size, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
            }
            - {()}
        )
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and clusters[a] is not clusters[b]
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters):
        yield doc_id, len(shingles), min(
            {rows[i][0] for i in cluster} - {None}, default=None
        ), len(cluster)


def make_edge_case_texts():
    """Build transitive chains, pairs around the threshold and band boundaries, a large sparse cluster and boilerplate."""
    rng, texts = random.Random(1), []
    for size in (4, 8, 28, 32, 60, 64, 120, 256):
        base = words(size, size * 2)
        texts += [base[: size + 4], base[: size * 5 // 4 + 4]]
        base = words(size + 1, size * 3)
        texts += [base[: size + 4], base[: size * 5 // 4 + 5]]
    texts += [words(2, 400)[start : start + 104] for start in range(0, 290, 10)]
    for n in range(150):
        edited = words(3, 120)
        for _ in range(rng.randint(1, 4)):
            edited[rng.randrange(120)] = f"edit{n}"
        texts.append(edited)
    texts += [words(6, 80) + words(1000 + n, rng.randint(5, 40)) for n in range(80)]
    texts += [rng.choices("ab", k=rng.randint(1, 14)) for _ in range(120)]
    rng.shuffle(texts)
    return [*map(" ".join, texts), "One  TWO\n", "one\ttwo", "É", "é", "one\xa0two"]


@pytest.mark.parametrize(
    ("width", "percent", "block_cells"),
    [(5, 80, 250_000), (5, 80, 1500), (2, 45, 5000)],
)
def test_clusters_match_brute_force(spark, monkeypatch, width, percent, block_cells):
    if block_cells == 1500:
        monkeypatch.setattr(jaccard_join, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(skew, "HOT_ROWS", 30)
    texts = make_edge_case_texts()
    rows = [
        *enumerate(texts + texts[:20] + texts[:1] * 50),
        (None, texts[1]),
        *make_edge_case_documents(),
    ]
    clusters_df = find_near_duplicate_groups(
        documents(spark, rows), width, percent / 100, block_cells
    )
    assert_rows_equal(clusters_df, brute_force_jaccard_clusters(rows, width, percent))


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_text(1, 100)
    unique_text = generate_text(2, 100)
    rows = [
        (5, text),
        (3, f"{text} end"),
        (3, f"{text} end"),
        (None, text),
        (7, unique_text),
        (8, None),
        (9, None),
        (10, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "leads"),
        [(*row, "extra") for row in [rows[1], *rows[4:]]],
    )
    assert deduplicated_df.columns == documents(spark, []).columns


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("hash_bits", [64, 58])
def test_similar_sets_pass_prefix_filter_and_hamming_distance_bound(hash_bits):
    rng = np.random.default_rng(1)
    threshold = Fraction(4, 5)
    for n_shared in range(4, 300):
        hashes = rng.integers(0, 1 << hash_bits, n_shared + n_shared // 4, np.uint64)
        offset = rng.integers(0, n_shared // 4 + 1)
        pair = [np.sort(hashes[: n_shared + offset]), np.sort(hashes[offset:])]
        shingle_sets = ShingleSets(
            np.concatenate(pair), lengths_to_bounds(np.array([*map(len, pair)]))
        )
        assert (
            np.bitwise_count(np.bitwise_xor(*build_bit_sketches(shingle_sets))).sum()
            <= n_shared // 4
        )

        sketch_plan = SketchPlan.needed(shingle_sets.sizes, threshold)
        sketch_ids, keys = sketch_plan.cell_keys(
            shingle_sets, threshold, jaccard_join.COARSE
        )
        prefix_keys = [set(), set()]
        for sketch_id, (set_id, tolerance) in enumerate(
            zip(sketch_plan.owner, sketch_plan.tolerance)
        ):
            prefix_keys[set_id].update(
                np.sort(keys[sketch_ids == sketch_id])[: tolerance + 1]
            )
        assert prefix_keys[0] & prefix_keys[1]
