"""Test the generic operators against brute-force results on skewed data."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from math import prod

import pytest

from feedforge.operators import itemsets, sequences, skew
from feedforge.operators.edits import cluster_by_single_edits, find_one_edit_neighbours
from feedforge.operators.graph import connected_components, find_roots
from feedforge.operators.grouping import lookup, summarize
from feedforge.operators.merge import mark_superseded
from feedforge.operators.quantiles import compute_exact_medians
from feedforge.operators.similarity import _find_candidate_pairs, find_similar_sets
from tests.archives import create_df
from tests.comparing import assert_rows_equal, collect_rows

MEMBERS_SCHEMA = "owner int, member int"


@pytest.mark.parametrize("max_window_rows", [10, 300, 1000])
def test_ordered_scan_matches_window_functions(spark, monkeypatch, max_window_rows):
    monkeypatch.setattr(sequences, "MAX_WINDOW_ROWS", max_window_rows)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", "cold", None]
    rows = [
        (rng.choice(keys), n, rng.choice([None, rng.randrange(n + 1)]))
        for n in range(400)
    ]
    df = create_df(session, [*rows, ("alone", 0, 1)], "key string, n int, value int")
    scanned_df = sequences.ordered_scan(
        df,
        ["key"],
        ["n"],
        before=sequences.lag_value("value"),
        after=sequences.lead_value("value"),
        total=sequences.running_sum("n"),
        record=sequences.max_before("value"),
    )
    window = "PARTITION BY key ORDER BY n"
    window_exprs = [
        f"{call} OVER ({window})" for call in ("lag(value)", "lead(value)", "sum(n)")
    ]
    preceding_max_expr = (
        f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    assert_rows_equal(
        scanned_df, collect_rows(df.selectExpr("*", *window_exprs, preceding_max_expr))
    )


def test_lookup_allows_aqe_skew_join_unlike_plain_join(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "shuffle.partitions": "64",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = summarize(df, ["key"], size="count(*)")

    def uses_skew_join(joined_df):
        aggregated_df = summarize(joined_df, ["key"], last="max(concat(text, size))")
        aggregated_df.toArrow()
        return (
            "skew=true" in aggregated_df._jdf.queryExecution().executedPlan().toString()
        )

    assert uses_skew_join(lookup(df, counts_df, ["key"]))
    assert not uses_skew_join(df.join(counts_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_distributes_hot_key_without_aqe(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(3000).selectExpr(
        "IF(id % 3 = 0, -1, nullif(id DIV 4, 7)) AS key", "id"
    )
    counts_df = summarize(df, ["key"], n="count(*)").where("n > 2")
    joined_df = skew.salted_lookup(df, counts_df, ["key"], "n", "id", how)
    assert_rows_equal(joined_df, collect_rows(df.join(counts_df, "key", how)))
    partition_sizes = Counter(
        collect_rows(joined_df.selectExpr("spark_partition_id()"))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 5


def assert_balanced_partitions(df):
    partition_sizes = Counter(collect_rows(df.selectExpr("spark_partition_id()")))
    assert len(partition_sizes) == 8 and max(
        partition_sizes.values()
    ) <= 2 * statistics.median(partition_sizes.values())


@pytest.mark.parametrize("hot", ["NULL", "''", "'pool'"])
def test_partitions_stay_balanced_with_hot_or_null_key(unaided, hot):
    df = unaided.range(6000).selectExpr(
        "string(id) AS doc_id",
        f"IF(id % 3 = 0, {hot}, string(id DIV 2)) AS plate",
        "'' AS day",
    )
    assert_balanced_partitions(
        mark_superseded(df, "plate", "day").where("coalesce(n_stored, 1) > 0")
    )
    lookup_df = (
        df.where("doc_id LIKE '%1'")
        .selectExpr("plate", "doc_id AS found")
        .dropDuplicates(["plate"])
        .checkpoint()
    )
    for how in ("left", "left_anti", "inner"):
        joined_df = skew.skew_aware_lookup(df, lookup_df, ["plate"], "doc_id", how)
        assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "plate", how)))
        assert_balanced_partitions(joined_df)


def test_pair_generation_is_balanced_for_long_baskets_and_large_buckets(
    unaided, monkeypatch
):
    assert_balanced_partitions(
        itemsets._explode_by_first_item(
            unaided.range(1).selectExpr("sequence(1, 20000) AS items")
        )
    )
    monkeypatch.setattr("feedforge.operators.similarity.OWNERS_PER_TILE", 1)
    pairs_df = _find_candidate_pairs(
        unaided.range(150).selectExpr("id AS owner", "0 AS member")
    )
    assert pairs_df.count() == 150 * 149 // 2
    assert_balanced_partitions(pairs_df)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_connected_components_handles_long_chain_star_and_isolated_pairs(spark):
    nodes = random.Random(1).sample(range(10_000), 1500)
    chain = nodes[:800]
    spokes = nodes[800:1400]
    paired_nodes = nodes[1400:]
    groups = [
        chain,
        [10_001, *spokes],
        *(paired_nodes[i : i + 2] for i in range(0, 100, 2)),
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((10_001, spoke) for spoke in spokes),
        *map(tuple, groups[2:]),
        (-1, -1),
        (-2, None),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    components_df = connected_components(
        create_df(session, edges * 2, "a bigint, b bigint"), chunk_size=40
    )
    assert_rows_equal(
        components_df, [(node, min(group)) for group in groups for node in group]
    )


def test_find_roots_handles_deep_chain_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 200)]
    cycles = [
        (500, 500),
        (501, 502),
        (502, 503),
        (503, 501),
        (504, 503),
        (505, 506),
        (506, 505),
    ]
    roots_df = find_roots(create_df(spark, chain + cycles, "node int, parent int"))
    assert_rows_equal(
        roots_df,
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles],
    )


def test_one_edit_neighbours_match_brute_force(spark):
    words = [
        ("".join(letters),)
        for size in range(5)
        for letters in product("aب\U0001f697", repeat=size)
    ]
    keys_df = create_df(spark, words, "word string")

    def get_deletion_variants(word):
        return {word[:i] + word[i + 1 :] for i in range(len(word))}

    expected = [
        (a, b)
        for (a,), (b,) in product(words, words)
        if a in get_deletion_variants(b)
        or b in get_deletion_variants(a)
        or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)
    ]
    assert_rows_equal(find_one_edit_neighbours(keys_df, keys_df, "word"), expected)


def test_one_edit_clustering_is_transitive_and_does_not_truncate_long_keys(spark):
    long_prefix = "garage " * 400
    groups = [
        {"abc", "abd", "xbd", "xbde"},
        {"bac"},
        {long_prefix + "a", long_prefix + "b"},
        {long_prefix + "xyz"},
    ]
    keys_df = create_df(
        spark, [(word,) for group in groups for word in group], "word string"
    )
    clusters_df = summarize(
        cluster_by_single_edits(keys_df, "word"),
        ["cluster"],
        words="sort_array(collect_list(word))",
    )
    assert_rows_equal(
        clusters_df.select("words"), [(sorted(group),) for group in groups]
    )


def test_exact_medians(spark):
    rng = random.Random(1)
    groups = {
        size: [
            rng.choice([1.0, 1.001, 2.0, rng.lognormvariate(0, 3)]) for _ in range(size)
        ]
        for size in range(1, 30)
    }
    groups.update(
        {100: [1 + rng.random() / 100 for _ in range(2000)], 101: [1e-300, 1e300]}
    )
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, x double",
    )
    expected = [
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    ]
    assert_rows_equal(compute_exact_medians(df, ["key"], "x"), expected)


@pytest.mark.parametrize("max_short_basket", [4, 100])
def test_frequent_itemsets_do_not_truncate_long_baskets(
    spark, monkeypatch, max_short_basket
):
    monkeypatch.setattr(itemsets, "MAX_SHORT_BASKET", max_short_basket)
    rng = random.Random(1)
    baskets = [sorted(rng.sample(range(12), rng.randrange(1, 5))) for _ in range(80)]
    baskets += [list(range(8, 18))] * 3 + [list(range(20)), list(range(0, 20, 2))]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(basket, size)
    )
    expected = [
        (
            list(itemset),
            n,
            n / len(baskets) / prod(counts[item,] / len(baskets) for item in itemset),
        )
        for itemset, n in counts.items()
        if len(itemset) > 1 and n >= 4
    ]
    df = create_df(
        spark,
        [
            (n, item)
            for n, basket in enumerate(baskets)
            for item in [*basket, *basket, None]
        ],
        MEMBERS_SCHEMA,
    )
    assert_rows_equal(
        itemsets.find_frequent_itemsets(df, "owner", "member", 2, Fraction(4, 100)),
        expected,
    )


def test_similar_sets_include_all_duplicates_and_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr("feedforge.operators.similarity.OWNERS_PER_TILE", 2)
    sets = {owner: set(range(100)) for owner in range(6)}
    sets.update(
        {
            6: set(range(3, 103)),
            7: set(range(3, 103)),
            8: set(range(60, 160)),
            9: {-1},
            10: {-1},
        }
    )
    sets.update({11: set(range(1000, 11_000)), 12: set(range(1500, 11_500))})
    df = create_df(
        spark,
        [
            (owner, member)
            for owner, members in sets.items()
            for member in [*members, None]
        ],
        MEMBERS_SCHEMA,
    )
    exact_jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sets, 2)
    }
    actual = collect_rows(find_similar_sets(df, "owner", "member", 0.7))
    assert sorted((a, b) for a, b, _ in actual) == [
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.7
    ]
    assert all(
        abs(similarity - exact_jaccard[a, b]) < 0.05 for a, b, similarity in actual
    )
