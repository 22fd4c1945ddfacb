"""Optimal one-to-one assignment of unmatched columns to unrecognised header cells."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feedforge.operators.conform import compute_once
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

_PAIRS_TYPE = "ARRAY<STRUCT<column_no: INT, position: INT, edits: INT>>"

Pair = Mapping[str, int]


def _min_cost_matching(costs: Mapping[tuple[int, int], int]) -> dict[int, int]:
    """Match columns to cells, applying the shortest augmenting path for as long as it lowers the total cost."""
    cell_by_column: dict[int, int] = {}
    while True:
        column_by_cell = {cell: column for column, cell in cell_by_column.items()}
        column_dist = {column: 0 for column, _ in costs if column not in cell_by_column}
        cell_dist, predecessor, has_changed = {}, {}, True
        while has_changed:
            has_changed = False
            for (column, cell), cost in costs.items():
                if column in column_dist and column_dist[column] + cost < cell_dist.get(
                    cell, inf
                ):
                    cell_dist[cell], predecessor[cell], has_changed = (
                        column_dist[column] + cost,
                        column,
                        True,
                    )
                    if cell in column_by_cell:
                        column_dist[column_by_cell[cell]] = (
                            cell_dist[cell] - costs[column_by_cell[cell], cell]
                        )
        cell = min(
            cell_dist.keys() - column_by_cell.keys(), key=cell_dist.get, default=None
        )
        if cell is None or cell_dist[cell] >= 0:
            return cell_by_column
        while cell is not None:
            column = predecessor[cell]
            cell_by_column[column], cell = cell, cell_by_column.get(column)


def best_pairs(candidates: Sequence[Pair]) -> list[Pair]:
    """Return the maximum bipartite matching of ``column_no`` to ``position`` with the fewest total ``edits``.

    Ties are broken by the lowest position for the first column, then the second, and so on, with
    unmatched sorting last. The three objectives are encoded as digits of a single cost, so one search
    optimises them lexicographically.
    """
    base = max((pair["position"] for pair in candidates), default=0) + 2
    n_columns = max((pair["column_no"] for pair in candidates), default=0) + 1
    match_reward = sum(pair["edits"] for pair in candidates) + 1

    def compute_cost(column_no: int, position: int, edits: int) -> int:
        return (edits - match_reward) * base**n_columns + (
            position - base + 1
        ) * base ** (n_columns - 1 - column_no)

    matching = _min_cost_matching(
        {
            (pair["column_no"], pair["position"]): compute_cost(**pair)
            for pair in candidates
        }
    )
    return [
        pair
        for pair in candidates
        if matching.get(pair["column_no"]) == pair["position"]
    ]


def with_best_pairs(df: DataFrame, output_col: str, candidates: str) -> DataFrame:
    """Add ``output_col`` by applying ``best_pairs`` to each row's ``candidates`` array."""

    def match_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(best_pairs, batch.to_pylist()), batch.type)

    # Spark cannot evaluate a Python UDF whose argument contains nested lambdas, so compute the argument first.
    candidates_df = compute_once(
        df, **{output_col: f"CAST({candidates} AS {_PAIRS_TYPE})"}
    )
    return candidates_df.withColumn(
        output_col, arrow_udf(match_batch, _PAIRS_TYPE)(output_col)
    )
