"""Joins that salt hot keys instead of relying on adaptive query execution to detect skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from feedforge.operators.grouping import lookup, summarize
from feedforge.session import materialize_and_measure

# Tables with a measured size up to this limit are broadcast to avoid a shuffle.
MAX_BROADCAST_BYTES = 8 * 1024 * 1024
# A key with more rows than this is hot.
HOT_ROWS = 10_000
# Salt buckets are much smaller than HOT_ROWS, so a few of them landing in one task do not cause skew.
SALT_BUCKETS_PER_HOT_ROWS = 16
# The hottest keys are broadcast as hashes, 16 bytes each. Keys beyond this limit have too few rows to matter.
MAX_HOT_KEYS = 100_000


def _join_with_salt(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    row_id: str,
    how: str,
    on: Sequence[str],
) -> DataFrame:
    """Join on the ``on`` columns, salting hot keys. ``key_counts`` has the ``_size`` of each ``_hash`` of ``keys``."""
    max_salt_buckets = SALT_BUCKETS_PER_HOT_ROWS * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        key_counts.where(f"_size > {HOT_ROWS}")
        .orderBy(desc("_size"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not hot_keys:
        return lookup(rows, table, on, how, row_id)
    bucket_counts = {
        key_hash: min(SALT_BUCKETS_PER_HOT_ROWS * size // HOT_ROWS, max_salt_buckets)
        for key_hash, size in hot_keys
    }
    bucket_counts_df = broadcast(
        rows.sparkSession.createDataFrame(
            list(bucket_counts.items()), "_hash BIGINT, _parts BIGINT"
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_counts = df.selectExpr(
            "*", f"xxhash64({', '.join(keys)}) AS _hash"
        ).join(bucket_counts_df, "_hash", "left")
        return with_bucket_counts.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_hash", "_parts"
        )

    salted_rows = with_salt(rows, f"pmod(xxhash64({row_id}), coalesce(_parts, 1))")
    replicated_table = with_salt(
        table, "explode(sequence(0L, coalesce(_parts, 1) - 1))"
    )
    return lookup(salted_rows, replicated_table, [*on, "_salt"], how, row_id).drop(
        "_salt"
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    size: str,
    row_id: str,
    how: str = "left",
    also_equal: Sequence[str] = (),
) -> DataFrame:
    """Run a salted ``lookup`` against a materialized table with one row per key.

    The table's ``size`` gives each key's row count in ``rows``. A hot key's rows are hashed by ``row_id``
    into a number of salt buckets based on that count, and only hot keys are replicated in ``table``.
    Rows with a null key are spread across partitions too. ``also_equal`` lists additional join columns.
    """
    key_counts = table.selectExpr(
        f"xxhash64({', '.join(keys)}) AS _hash", f"{size} AS _size"
    )
    return _join_with_salt(
        rows, table, keys, key_counts, row_id, how, [*keys, *also_equal]
    )


def _materialize_and_check_broadcast(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized ``table`` and whether it is small enough to broadcast.

    If it is not, a merge hint prevents broadcasting either side of the join. Spark estimates size from
    compressed files, and could otherwise collect data that is a hundred times larger on the driver.
    """
    size_expr = (
        f"coalesce(sum(octet_length(to_json(struct({', '.join(table.columns)})))), 0)"
    )
    table, metrics = materialize_and_measure(table, n_bytes=size_expr)
    can_broadcast = metrics["n_bytes"] <= MAX_BROADCAST_BYTES
    return table if can_broadcast else table.hint("merge"), can_broadcast


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    size: str,
    row_id: str,
    how: str = "left",
    also_equal: Sequence[str] = (),
) -> DataFrame:
    """Materialize ``table``, then use a broadcast join if it is small enough and ``salted_join`` otherwise."""
    table, can_broadcast = _materialize_and_check_broadcast(table)
    if can_broadcast:
        return rows.join(broadcast(table), [*keys, *also_equal], how)
    return salted_join(rows, table, keys, size, row_id, how, also_equal)


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join like ``salted_join``, but compute the per-key row counts with an extra pass over ``rows``."""
    key_counts = summarize(
        rows.selectExpr(f"xxhash64({', '.join(keys)}) AS _hash"),
        ["_hash"],
        _size="count(*)",
    )
    return _join_with_salt(rows, table, keys, key_counts, row_id, how, keys)


def skew_aware_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Materialize ``table``, then use a broadcast join if it is small enough and ``skew_aware_join`` otherwise."""
    table, can_broadcast = _materialize_and_check_broadcast(table)
    return (
        rows.join(broadcast(table), list(keys), how)
        if can_broadcast
        else skew_aware_join(rows, table, keys, row_id, how)
    )
