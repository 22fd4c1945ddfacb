"""Find keys at edit distance 1 without an all-pairs comparison.

Two distinct keys differ by one insertion, deletion or substitution if and only if they share a pattern:
the key with a wildcard replacing one character or inserted at one position. A pattern matches at most
one key per character of the alphabet, plus one, so buckets stay small however similar the keys are.
Edit distance is measured in code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedforge.operators.graph import connected_components
from feedforge.operators.grouping import summarize


def _build_wildcard_patterns(keys_df: DataFrame, key: str, node_col: str) -> DataFrame:
    """Return one row per key and wildcard pattern. Both are hashed, so long keys stay cheap to shuffle.

    A pattern is represented by the hashes of the prefix and suffix around the wildcard. Each is a
    cumulative XOR of characters hashed with their offset from that end, so the cost is linear in key length.
    """
    chars_expr = f"array_append(array_remove(split({key}, ''), ''), NULL)"
    nodes = keys_df.selectExpr(f"md5({key}) AS node", key).repartition("node")
    chars = nodes.selectExpr(
        "node",
        f"length({key}) AS size",
        f"posexplode({chars_expr}) AS (position, letter)",
    )
    hashed = chars.selectExpr(
        "*",
        "xxhash64(position, letter) AS head",
        "xxhash64(size - position, letter) AS tail",
    )
    window_template = (
        "OVER (PARTITION BY node ORDER BY position {} ROWS UNBOUNDED PRECEDING)"
    )
    cumulative = hashed.selectExpr(
        "*",
        f"bit_xor(head) {window_template.format('ASC')} ^ head AS before",
        f"bit_xor(tail) {window_template.format('DESC')} AS onward",
    )
    suffix_expr = "explode(IF(letter IS NULL, array(onward), array(onward, onward ^ tail))) AS after"
    return cumulative.selectExpr(
        f"node AS {node_col}", "before", suffix_expr
    ).selectExpr(node_col, "struct(before, after) AS pattern")


def find_one_edit_neighbours(
    keys_df: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame:
    """Pair each key in ``keys_df`` with every ``neighbour`` in ``reference_df`` at edit distance 1.

    Both DataFrames must be unique on the ``key`` column.
    """
    matches = _build_wildcard_patterns(keys_df, key, "node").join(
        _build_wildcard_patterns(reference_df, key, "other"), "pattern"
    )
    pairs = matches.where("node <> other").select("node", "other").distinct()
    keyed_pairs = pairs.join(keys_df.selectExpr(f"md5({key}) AS node", key), "node")
    return keyed_pairs.join(
        reference_df.selectExpr(f"md5({key}) AS other", f"{key} AS neighbour"), "other"
    ).select(key, "neighbour")


def cluster_by_single_edits(keys_df: DataFrame, key: str) -> DataFrame:
    """Add a ``cluster`` ID to a DataFrame of distinct keys, grouping keys connected by a chain of single edits."""
    buckets = summarize(
        _build_wildcard_patterns(keys_df, key, "node"),
        ["pattern"],
        nodes="collect_set(node)",
    )
    edges = buckets.where("size(nodes) > 1").selectExpr(
        "explode(nodes) AS node", "array_min(nodes) AS other"
    )
    clustered = keys_df.selectExpr("*", f"md5({key}) AS node").join(
        connected_components(edges), "node", "left"
    )
    return clustered.selectExpr(
        *keys_df.columns, "coalesce(component, node) AS cluster"
    )
