"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedforge.operators.grouping import lookup, summarize
from feedforge.session import materialize

# Resolution of the initial histogram, in buckets per unit of ln(value).
BUCKETS_PER_LOG_UNIT = 256


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``median`` of ``value_col`` and its size ``n_values``. Values must be positive and keys non-null.

    A log-scale histogram locates the one or two buckets that contain each group's middle values.
    Only the distinct values in those buckets are sorted, never the whole group.
    """
    partition_cols = ", ".join(keys)
    value_counts = summarize(rows, [*keys, value_col], n="count(*)")
    value_counts = materialize(
        value_counts.selectExpr(
            "*", f"floor(ln({value_col}) * {BUCKETS_PER_LOG_UNIT}) AS band"
        )
    )
    histogram = summarize(value_counts, [*keys, "band"], n="sum(n)").selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY {partition_cols}) AS n_values",
        f"sum(n) OVER (PARTITION BY {partition_cols} ORDER BY band) - n AS below",
    )
    contains_median = "2 * below <= n_values AND 2 * (below + n) >= n_values"
    candidates = lookup(
        value_counts, histogram.where(contains_median).drop("n"), [*keys, "band"]
    ).selectExpr(
        *keys,
        value_col,
        "n",
        "n_values",
        f"below + sum(n) OVER (PARTITION BY {partition_cols}, band ORDER BY {value_col}) - n AS below",
    )
    middle_values = candidates.where(contains_median)
    return summarize(
        middle_values,
        keys,
        median=f"min({value_col}) / 2 + max({value_col}) / 2",
        n_values="max(n_values)",
    )
