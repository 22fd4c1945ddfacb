"""Skew-tolerant aggregations and lookups that distribute hot keys across tasks.

Deduplication uses an aggregate instead of a ranking window. Partial aggregation reduces each task's
rows first, so even a key with a third of all rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Ordering expressions for ``last_per_key`` that select the latest file, and the first or last row of a sheet.
NEWEST_FILE_RANK = ("modified_time", "file_id")
FIRST_ROW_RANK = "-bigint(row_no)"
LAST_ROW_RANK = "row_no"


def summarize(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def first_value(value: str, order_by: str = "row_no") -> str:
    """Return a SQL aggregate for the first non-null value by ``order_by``. Unlike ``first``, it is shuffle-safe."""
    return f"min_by({value}, IF({value} IS NULL, NULL, {order_by}))"


def last_value(value: str, order_by: str) -> str:
    """Return a SQL aggregate for the last non-null value by ``order_by``."""
    return f"max_by({value}, IF({value} IS NULL, NULL, {order_by}))"


def _deduplicate_by_key(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    rank: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    value_cols = ", ".join(
        name for name in rows.columns if name not in keys and name not in aggregates
    )
    deduped = summarize(
        rows,
        keys,
        _chosen=f"{agg_func}(struct({value_cols}), struct({', '.join(rank)}))",
        **aggregates,
    )
    return deduped.selectExpr(*keys, "_chosen.*", *aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], rank: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the row with the highest ``rank`` per key, plus any ``aggregates`` over all of the key's rows.

    Nulls sort lowest in ``rank``, and null keys are grouped like any other value. End ``rank`` with
    a unique tie-breaker to make the result deterministic.
    """
    return _deduplicate_by_key("max_by", rows, keys, rank, aggregates)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], rank: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the row with the lowest ``rank`` per key. Otherwise identical to ``last_per_key``."""
    return _deduplicate_by_key("min_by", rows, keys, rank, aggregates)


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to a lookup table with few rows per key, allowing AQE skew join optimisation.

    Spark broadcasts ``lookup_df`` if its measured size is small. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides come directly from their own shuffle and
    nothing downstream relies on the join's partitioning. Adding a hash of the keys as an extra join key,
    and dropping it afterwards, guarantees both, even when ``lookup_df`` is an aggregate over ``keys``.

    Rows with a null join key never match. For left and left anti joins, they are distributed across
    partitions by a hash of ``row_id``, which defaults to all columns.
    """
    for key in keys:
        if rows.schema[key].dataType != lookup_df.schema[key].dataType:
            raise TypeError(
                f"{key} has different types on the two sides, so equal values would not hash alike"
            )
    key_hash = left_hash = f"xxhash64({', '.join(keys)})"
    if how in ("left", "left_anti"):
        left_hash = f"IF({' OR '.join(f'{key} IS NULL' for key in keys)}, xxhash64({row_id or '*'}), {key_hash})"
    left_df = rows.selectExpr("*", f"{left_hash} AS _route")
    lookup_df = lookup_df.selectExpr("*", f"{key_hash} AS _route")
    return left_df.join(lookup_df, ["_route", *keys], how).drop("_route")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
