"""Detect month-first date columns in each file, so that ambiguous dates are parsed correctly.

A date such as 25/03 can only be day-first, and 03/25 only month-first. Each is treated as an independent,
noisy observation of its column's date order, since some dates are manually entered in the opposite order. A
column is classified as month-first if the likelihood ratio of its observations outweighs the low prior.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from feedforge.feeds import DATE, Feed
from feedforge.functions import (
    clean_all,
    clean_text,
    let,
    literal,
    normalize_date,
    text_array,
)
from feedforge.operators.conform import compute_once, with_columns
from feedforge.operators.grouping import summarize
from feedforge.operators.skew import salted_lookup

# The fraction of dates that contradict their column's order, and the prior probability of a month-first column.
DATE_ORDER_NOISE_RATE = 0.05
MONTH_FIRST_PRIOR = 0.01

_DAY_MONTH_PATTERN = r"r'\A(\d\d?)[-./](\d\d?)[-./]'"


def _log_odds(probability: float) -> str:
    return f"{math.log(probability / (1 - probability))!r}D"


def date_orders(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Infer the date order per ``file_id`` and date column (``column_name``) in a single aggregation.

    Each output row has the file's ``n_rows``, the date counts ``n_day_first``, ``n_month_first`` and
    ``n_ambiguous``, the ``log_odds`` that the column is month-first, and an ``is_month_first`` flag.
    The flag is false when there is no evidence or only a single observation.
    """
    date_cols = feed.columns_of(DATE)
    cleaned = clean_all(f"array({', '.join(date_cols)})")
    cells = raw_df.selectExpr(
        "file_id",
        f"inline(arrays_zip({text_array(date_cols)}, {cleaned})) AS (column_name, text)",
    )
    date_parts = {
        name: f"try_cast(regexp_extract(text, {_DAY_MONTH_PATTERN}, {n}) AS INT)"
        for n, name in enumerate("ab", 1)
    }
    counts = summarize(
        compute_once(
            cells,
            is_date=f"{normalize_date('text', feed.years)} IS NOT NULL",
            **date_parts,
        ),
        ["file_id", "column_name"],
        n_rows="count(*)",
        n_day_first="count_if(is_date AND a > 12)",
        n_month_first="count_if(is_date AND b > 12)",
        n_ambiguous="count_if(is_date AND a <= 12 AND b <= 12 AND a <> b)",
    )
    log_odds = f"{_log_odds(MONTH_FIRST_PRIOR)} + (n_month_first - n_day_first) * {_log_odds(1 - DATE_ORDER_NOISE_RATE)}"
    return counts.selectExpr(
        "*", f"{log_odds} AS log_odds", f"{log_odds} > 0 AS is_month_first"
    )


def normalize_to_day_first(
    raw_df: DataFrame, feed: Feed, date_orders_df: DataFrame
) -> DataFrame:
    """Swap month and day in the raw columns that ``date_orders_df`` flags as month-first.

    An unambiguous day-first outlier in such a column becomes unambiguously month-first, so it still parses correctly.
    """
    month_first_files = summarize(
        date_orders_df.where("is_month_first"),
        ["file_id"],
        _turned="collect_set(column_name)",
        _n_rows="max(n_rows)",
    )
    swap_expr = f"regexp_replace(_text, {_DAY_MONTH_PATTERN}, '$2/$1/')"

    def to_day_first(name: str) -> str:
        rewritten = let(
            "_text",
            clean_text(name),
            f"IF(_text RLIKE {_DAY_MONTH_PATTERN}, {swap_expr}, {name})",
        )
        return f"IF(array_contains(_turned, {literal(name)}), {rewritten}, {name})"

    joined = salted_lookup(raw_df, month_first_files, ["file_id"], "_n_rows", "row_no")
    return with_columns(
        joined, **{name: to_day_first(name) for name in feed.columns_of(DATE)}
    ).select(*raw_df.columns)
