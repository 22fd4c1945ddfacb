"""Tests for approximate nearest neighbour search with projection forests, compared with brute force."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from feedforge.llm import neighbours
from feedforge.llm.neighbours import (
    ForestIndex,
    build_index,
    measure_recall,
    find_nearest_neighbours,
)
from feedforge.llm.projection_forest import Forest
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import with_clashing_columns


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return with_clashing_columns(
        spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        )
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))[rng.integers(0, 40, count)]
    return (
        (centres + 0.4 * rng.normal(size=(count, 24)))
        * rng.uniform(0.7, 1.3, (count, 1))
    ).astype(np.float32)


def test_search_across_shards_and_blocks_meets_recall_target_with_exact_scores(spark):
    vectors = generate_clustered_vectors(4000)
    df = embeddings(spark, enumerate(vectors))
    index = build_index(df, n_trees=8, shard_components=30_000)
    queries = df.where("vec_id % 20 = 0")
    assert (
        index.shards.count() == 4
        and sum(row.n_rows for row in index.shards.select("n_rows").collect()) == 4000
    )

    dot_products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(dot_products, -np.inf)
    expected = [
        (q, rank, int(v), dot_products[q, v])
        for q in range(0, 4000, 20)
        for rank, v in enumerate(np.argsort(-dot_products[q])[:20], 1)
    ]
    assert_rows_equal(
        find_nearest_neighbours(index, queries, exhaustive=True), expected
    )
    actual = collect_rows(
        find_nearest_neighbours(index, queries, block_components=2000)
    )
    recall = len(
        {(q, v) for q, _, v, _ in actual} & {(q, v) for q, _, v, _ in expected}
    ) / len(expected)
    assert len(actual) == len(expected) and all(
        score == pytest.approx(dot_products[q, v], rel=1e-12)
        for q, _, v, score in actual
    )
    assert recall >= 0.9 and measure_recall(index, queries) == pytest.approx(recall)


def test_search_reranks_small_fraction_of_clustered_vectors():
    vectors = generate_clustered_vectors(8000).astype(float)
    forest = Forest.from_bytes(
        Forest.grow(np.arange(8000), vectors, 16, 32, seed=0).to_bytes()
    )
    assert all(sorted(members) == list(range(8000)) for members in forest.members)
    expected = np.argsort(-vectors[:96] @ vectors.T)[:, :20]
    n_leaves = (
        int(
            np.quantile(
                forest.leaves_needed(
                    vectors, np.arange(96).repeat(20), expected.ravel()
                ),
                0.95,
            )
        )
        + 1
    )
    candidates = [
        forest.ids[indices] for indices in forest.candidates(vectors[:96], n_leaves, 21)
    ]
    assert np.mean([np.isin(*pair) for pair in zip(expected, candidates)]) >= 0.95
    assert np.mean([len(ids) for ids in candidates]) < 800


def test_reopened_index_routes_clustered_queries_to_few_regions(spark, tmp_path):
    vectors = generate_clustered_vectors(16_000)
    df = embeddings(spark, enumerate(vectors))
    build_index(
        df,
        n_trees=8,
        shard_components=8000,
        sample_components=100_000,
        output=str(tmp_path / "index"),
    )
    index = ForestIndex.open(spark, str(tmp_path / "index"))
    assert index.rows_by_region().sum() == 16_000
    routes = index.trunk.route(vectors[::100], index.radius, index.rows_by_region(), 21)
    assert index.trunk.n_regions == 64 and np.mean([*map(len, routes)]) <= 16

    dot_products = vectors[::100].astype(float) @ vectors.astype(float).T
    dot_products[np.arange(160), np.arange(0, 16_000, 100)] = -np.inf
    expected = {
        (100 * q, v)
        for q, scores in enumerate(dot_products)
        for v in np.argsort(-scores)[:20]
    }
    actual = set(
        collect_rows(
            find_nearest_neighbours(index, df.where("vec_id % 100 = 0")).select(
                "query_id", "vec_id"
            )
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_multi_round_search_probes_enough_regions_to_return_k_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_FAN_OUT", 3)
    df = embeddings(spark, enumerate(generate_clustered_vectors(128)))
    index = replace(build_index(df, shard_components=24 * 17), radius=0.0)
    assert index.rows_by_region().tolist() == [16] * 8
    assert_rows_equal(
        find_nearest_neighbours(index, df, k=60).groupBy("query_id").count(),
        [(n, 60) for n in range(128)],
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    df = embeddings(
        spark, [(n, [3.0, 4.0] if n % 3 == 0 else [1.0, n / 1000]) for n in range(900)]
    )
    index = build_index(df, shard_components=700)
    assert (
        index.rows_by_region().max()
        > 350
        >= index.shards.selectExpr("max(n_rows)").first()[0]
    )
    result = find_nearest_neighbours(index, df.where("vec_id = 3"), k=4)
    assert_rows_equal(
        result,
        [(3, rank, vec_id, 25.0) for rank, vec_id in enumerate([0, 6, 9, 12], 1)],
    )


def test_ignores_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [5.0, 5.0]),
        (3, [6.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    expected = [
        (1, 1, 3, 5.0),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -5.0),
        (3, 1, 1, 5.0),
        (3, 2, 2, -5.0),
    ]
    assert_rows_equal(find_nearest_neighbours(build_index(df), df), expected)


def test_empty_index_empty_queries_or_self_match_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    index = build_index(single_row_df)
    assert find_nearest_neighbours(build_index(empty_df), single_row_df).isEmpty()
    assert (
        find_nearest_neighbours(index, empty_df).isEmpty()
        and find_nearest_neighbours(index, single_row_df).isEmpty()
    )
