"""Apriori mining of frequent itemsets of size two and three (Agrawal and Srikant, 1994)."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from feedforge.operators.grouping import summarize
from feedforge.operators.skew import skew_aware_lookup, salted_lookup
from feedforge.session import materialize, materialize_and_measure

# Baskets with more frequent items than this are checked against candidate pairs instead of enumerating all pairs.
MAX_SHORT_BASKET = 32
# Baskets are split across tasks in tiles of this many items; each tile pairs its items with the rest of the basket.
PREFIX_ITEMS_PER_TILE = 32


def _items_after(item_col: str) -> str:
    return f"filter(items, _item -> _item > {item_col})"


def _explode_by_first_item(baskets: DataFrame) -> DataFrame:
    """Explode to one row per basket and item ``a``, spreading long baskets across partitions."""
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = baskets.selectExpr(
        "*", f"explode(sequence(1, size(items), {PREFIX_ITEMS_PER_TILE})) AS tile"
    )
    first_item_expr = f"explode(slice(items, tile, {PREFIX_ITEMS_PER_TILE})) AS a"
    return tiles.repartition(n_partitions, "items", "tile").selectExpr(
        *baskets.columns, first_item_expr
    )


def _find_frequent_pairs(
    baskets: DataFrame, min_support: int, has_long_baskets: bool
) -> DataFrame:
    """Return frequent pairs ``a`` < ``b`` with their basket count ``n``.

    All pairs in short baskets are enumerated. Any other pair can be frequent only if both items are
    frequent within the long baskets alone, so only those items generate additional candidates.
    """
    short_basket_items = baskets.where(f"size(items) <= {MAX_SHORT_BASKET}").selectExpr(
        "explode(items) AS a", "items", "n"
    )
    pairs = summarize(
        short_basket_items.selectExpr("a", f"explode({_items_after('a')}) AS b", "n"),
        ["a", "b"],
        n="sum(n)",
    )
    if has_long_baskets:
        long_baskets = baskets.where(f"size(items) > {MAX_SHORT_BASKET}").selectExpr(
            "*", "md5(to_json(items)) AS basket"
        )
        long_basket_items = long_baskets.selectExpr(
            "basket", "n", "explode(items) AS a"
        )
        frequent_items = summarize(long_basket_items, ["a"], n_long="sum(n)").where(
            f"n_long >= {min_support}"
        )
        flagged_items = salted_lookup(
            long_basket_items, frequent_items, ["a"], "n_long", "basket"
        )
        frequent_by_basket = summarize(
            flagged_items,
            ["basket"],
            commons="collect_list(IF(n_long IS NULL, NULL, a))",
        )
        pairs = materialize(pairs)
        adjacency_lists = summarize(pairs, ["a"], partners="collect_list(b)")
        prefixes = skew_aware_lookup(
            _explode_by_first_item(long_baskets.join(frequent_by_basket, "basket")),
            adjacency_lists,
            ["a"],
            "basket",
            "left",
        )
        existing_candidates = "array_intersect(coalesce(partners, array()), items)"
        new_candidates = "IF(array_contains(commons, a), filter(commons, _item -> _item > a), array())"
        long_basket_pairs = prefixes.selectExpr(
            "a",
            f"explode(array_union({existing_candidates}, {new_candidates})) AS b",
            "n",
        )
        pairs = summarize(pairs.unionByName(long_basket_pairs), ["a", "b"], n="sum(n)")
    return pairs.where(f"n >= {min_support}")


def _find_frequent_triples(
    baskets: DataFrame, pairs: DataFrame, min_support: int
) -> DataFrame:
    """Return frequent triples ``a`` < ``b`` < ``c`` with basket counts, pruning those with an infrequent pair."""
    adjacency_lists = summarize(pairs, ["a"], partners="collect_list(b)")
    pruned_items_expr = "array_intersect(items, partners) AS items"
    prefixes = skew_aware_lookup(
        _explode_by_first_item(baskets.where("size(items) > 2")),
        adjacency_lists,
        ["a"],
        "items",
    )
    pair_prefixes = prefixes.selectExpr("a", pruned_items_expr, "n").selectExpr(
        "*", "explode(items) AS b"
    )
    candidates = skew_aware_lookup(
        pair_prefixes, adjacency_lists.withColumnRenamed("a", "b"), ["b"], "a, items"
    )
    candidates = candidates.selectExpr("a", "b", pruned_items_expr, "n")
    triples = candidates.selectExpr("a", "b", "explode(items) AS c", "n")
    return summarize(triples, ["a", "b", "c"], n="sum(n)").where(f"n >= {min_support}")


def find_frequent_itemsets(
    rows: DataFrame,
    basket_col: str,
    item_col: str,
    min_count: int,
    min_support_ratio: Fraction,
) -> DataFrame:
    """Return frequent sets of two or three ``items`` with their basket count, ``n_baskets``, and ``lift``.

    An itemset is frequent if it occurs in at least ``min_count`` baskets and ``min_support_ratio`` of all
    baskets. Only frequent items are collected into arrays, and their number is bounded by the mean
    basket size divided by ``min_support_ratio``, regardless of data volume.
    """
    basket_items = materialize(
        rows.selectExpr(f"{basket_col} AS basket", f"{item_col} AS item")
        .dropna()
        .distinct()
    )
    total_baskets = summarize(basket_items, [], n="count(DISTINCT basket)").first().n
    min_support = max(min_count, math.ceil(min_support_ratio * total_baskets), 1)
    frequent_items = materialize(
        summarize(basket_items, ["item"], n_single="count(*)").where(
            f"n_single >= {min_support}"
        )
    )

    frequent_basket_items = salted_lookup(
        basket_items, frequent_items, ["item"], "n_single", "basket", "left_semi"
    )
    items_by_basket = summarize(
        frequent_basket_items, ["basket"], items="sort_array(collect_list(item))"
    )
    baskets, metrics = materialize_and_measure(
        summarize(items_by_basket.where("size(items) > 1"), ["items"], n="count(*)"),
        n_long=f"count_if(size(items) > {MAX_SHORT_BASKET})",
    )
    pairs = materialize(
        _find_frequent_pairs(baskets, min_support, metrics["n_long"] > 0)
    )
    triples = _find_frequent_triples(baskets, pairs, min_support)
    itemsets = pairs.selectExpr("array(a, b) AS items", "n").union(
        triples.selectExpr("array(a, b, c)", "n")
    )

    item_supports = skew_aware_lookup(
        itemsets.selectExpr("*", "explode(items) AS item"),
        frequent_items,
        ["item"],
        "items",
    )
    expected_support = f"aggregate(sort_array(collect_list(n_single)), 1D, (_product, _n) -> _product * (_n / {max(total_baskets, 1)}))"
    return summarize(
        item_supports,
        ["items"],
        n_baskets="max(n)",
        lift=f"max(n) / {max(total_baskets, 1)} / {expected_support}",
    )
