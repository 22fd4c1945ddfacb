"""Resolve the current version of each record across largely overlapping snapshot exports.

A record's current rows are those in the latest accepted file that contains its key. Throughout this
module, ``files`` holds the feed's accepted files, with ``file_id`` and ``modified_time``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from feedforge.feeds import Feed
from feedforge.operators.conform import parse_cells
from feedforge.operators.grouping import (
    LAST_ROW_RANK,
    NEWEST_FILE_RANK,
    last_per_key,
    lookup,
    summarize,
)
from feedforge.operators.skew import salted_lookup


def read_file_rows(
    raw_df: DataFrame, files: DataFrame, feed: Feed, columns: Iterable[str]
) -> DataFrame:
    """Return the rows of ``files`` with their file metadata, ``row_no`` and parsed ``columns``."""
    columns = list(dict.fromkeys(columns))
    return parse_cells(lookup(raw_df, files, ["file_id"]), feed, columns).selectExpr(
        *files.columns, "row_no", *columns
    )


def _read_keyed_rows(
    raw_df: DataFrame, feed: Feed, columns: Iterable[str]
) -> DataFrame:
    columns = list(dict.fromkeys([feed.record_key, *columns]))
    parsed = parse_cells(raw_df, feed, columns).selectExpr(
        "file_id", "row_no", *columns
    )
    return parsed.where(f"{feed.record_key} IS NOT NULL")


def current_rows(
    raw_df: DataFrame, files: DataFrame, feed: Feed, columns: Iterable[str]
) -> DataFrame:
    """Return each record's current rows with its key, ``file_id``, ``row_no`` and parsed ``columns``.

    A record's latest file is resolved from its key alone, so full rows go through at most one join
    and the non-key cells of superseded rows are never cleaned.
    """
    key = feed.record_key
    value_cols = [name for name in dict.fromkeys(columns) if name != key]
    source_cols = [
        name
        for name in feed.columns
        if name in value_cols or f"{name}_norm" in value_cols
    ]
    rows = (
        parse_cells(raw_df, feed, [key])
        .where(f"{key} IS NOT NULL")
        .select("file_id", "row_no", key, *source_cols)
    )
    if feed.one_row_per_key:
        latest = last_per_key(
            lookup(rows, files, ["file_id"]), [key], [*NEWEST_FILE_RANK, LAST_ROW_RANK]
        )
    else:
        versions = aggregate_order_versions(raw_df, files, feed, [], n_rows="count(*)")
        latest_files = last_per_key(
            versions, [key], NEWEST_FILE_RANK, n_rows="sum(n_rows)"
        ).drop("modified_time")
        latest = salted_lookup(
            rows,
            latest_files,
            [key],
            "n_rows",
            "row_no",
            "left_semi",
            also_equal=["file_id"],
        )
    return (parse_cells(latest, feed, value_cols) if value_cols else latest).select(
        "file_id", "row_no", key, *value_cols
    )


def aggregate_order_versions(
    raw_df: DataFrame,
    files: DataFrame,
    feed: Feed,
    columns: Iterable[str],
    **aggregates: str,
) -> DataFrame:
    """Compute ``aggregates`` over ``columns`` of the order lines, returning one row per order and file."""
    versions = summarize(
        _read_keyed_rows(raw_df, feed, columns),
        ["file_id", feed.record_key],
        **aggregates,
    )
    return lookup(versions, files, ["file_id"])


def aggregate_current_orders(
    raw_df: DataFrame,
    files: DataFrame,
    feed: Feed,
    columns: Iterable[str],
    **aggregates: str,
) -> DataFrame:
    """Compute ``aggregates`` over ``columns`` of the current order lines, returning one row per order.

    Lines are pre-aggregated, so only the aggregates are joined to the file listing and deduplicated.
    """
    return last_per_key(
        aggregate_order_versions(raw_df, files, feed, columns, **aggregates),
        [feed.record_key],
        NEWEST_FILE_RANK,
    )
