"""Skew-aware window functions that avoid sending all rows of a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from feedforge.operators.grouping import lookup, summarize
from feedforge.session import materialize, materialize_and_measure

# Maximum rows per key before switching from a single window to a block-wise scan.
MAX_WINDOW_ROWS = 50_000

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class ScanFunction:
    """A window function that can be computed block by block. ``{window}`` is a placeholder for the window spec.

    Attributes:
        value: The input expression.
        within: The window function over the rows of one block.
        summary: An aggregate giving the value that a block carries over to other blocks.
        across: A window function over the block summaries, giving each block's carry-in value.
        combined: An expression that merges a row's block-local result ``{own}`` with the carry-in ``{handed}``.
    """

    value: str
    within: str
    summary: str
    across: str
    combined: str


def lag_value(value: str) -> ScanFunction:
    """Build a scan function that returns ``value`` from the previous row."""
    lag = "lag({value}) OVER ({window})"
    return ScanFunction(
        value, lag, "max_by({value}, _order)", lag, "IF(_opens, {handed}, {own})"
    )


def lead_value(value: str) -> ScanFunction:
    """Build a scan function that returns ``value`` from the next row."""
    lead = "lead({value}) OVER ({window})"
    return ScanFunction(
        value, lead, "min_by({value}, _order)", lead, "IF(_closes, {handed}, {own})"
    )


def running_sum(value: str) -> ScanFunction:
    """Build a scan function that sums a non-null ``value`` up to and including the current row."""
    cumulative_sum, preceding_sum = (
        f"sum({{value}}) OVER ({{window}} {frame})"
        for frame in (_CUMULATIVE_FRAME, _PRECEDING_FRAME)
    )
    return ScanFunction(
        value,
        cumulative_sum,
        "sum({value})",
        preceding_sum,
        "{own} + coalesce({handed}, 0)",
    )


def max_before(value: str) -> ScanFunction:
    """Build a scan function that returns the maximum ``value`` over all preceding rows."""
    preceding_max = f"max({{value}}) OVER ({{window}} {_PRECEDING_FRAME})"
    return ScanFunction(
        value, preceding_max, "max({value})", preceding_max, "greatest({own}, {handed})"
    )


def ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **functions: ScanFunction,
) -> DataFrame:
    """Add a column for each named window function, partitioned by ``keys`` and ordered by ``order_by``.

    The input is materialized and counted. If there are no hot keys, a single window is used. Otherwise
    the rows are range-partitioned into equal-sized blocks, regardless of skew in their keys and dates.

    Args:
        rows: The input DataFrame.
        keys: Partition columns; null is treated as a regular key value.
        order_by: Ascending sort expressions, which must leave no ties within a key.
        functions: New columns, built with ``lag_value``, ``lead_value``, ``running_sum`` or ``max_before``.
    """
    rows, metrics = materialize_and_measure(rows, n_rows="count(*)")
    if metrics["n_rows"] > MAX_WINDOW_ROWS and _has_hot_key(rows, keys):
        keyed_rows = rows.selectExpr(
            "*",
            f"struct({', '.join(keys)}) AS _key",
            f"struct({', '.join(order_by)}) AS _order",
        )
        return _scan_in_blocks(keyed_rows, functions).selectExpr(
            *rows.columns, *functions
        )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return rows.selectExpr("*", *_build_window_exprs(functions, window))


def _has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    return (
        summarize(rows, keys, n_rows="count(*)")
        .where(f"n_rows > {MAX_WINDOW_ROWS}")
        .count()
        > 0
    )


def _build_window_exprs(functions: dict[str, ScanFunction], window: str) -> list[str]:
    return [
        f"{f.within.format(value=f.value, window=window)} AS {name}"
        for name, f in functions.items()
    ]


def _scan_in_blocks(
    keyed_rows: DataFrame, functions: dict[str, ScanFunction]
) -> DataFrame:
    """Scan each range partition independently, carrying values over for keys that span a block boundary."""
    # Every Spark job resamples the range bounds, so materialize the blocks before reusing them.
    blocks = materialize(
        keyed_rows.repartitionByRange("_key", "_order").withColumn(
            "_block", spark_partition_id()
        )
    )

    boundary_keys = summarize(blocks, ["_block"], ends="array(min(_key), max(_key))")
    boundary_rows = lookup(
        blocks,
        boundary_keys.selectExpr("_block", "explode(ends) AS _key"),
        ["_key", "_block"],
        "left_semi",
    )
    summary_exprs = {
        name: f.summary.format(value=f.value) for name, f in functions.items()
    }
    cross_block_window = "PARTITION BY _key ORDER BY _block"
    carry_values = summarize(
        boundary_rows, ["_key", "_block"], **summary_exprs
    ).selectExpr(
        "_key",
        "_block",
        *(
            f"{f.across.format(value=name, window=cross_block_window)} AS _handed_{name}"
            for name, f in functions.items()
        ),
    )

    block_window = "PARTITION BY _key, _block ORDER BY _order"
    scanned = blocks.selectExpr(
        "*",
        f"lag(false, 1, true) OVER ({block_window}) AS _opens",
        f"lead(false, 1, true) OVER ({block_window}) AS _closes",
        *_build_window_exprs(functions, block_window),
    )
    result_exprs = (
        f"{f.combined.format(own=name, handed=f'_handed_{name}')} AS {name}"
        for name, f in functions.items()
    )
    return scanned.join(carry_values, ["_key", "_block"], "left").selectExpr(
        *keyed_rows.columns, *result_exprs
    )
