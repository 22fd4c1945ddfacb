"""Route the files in a folder listing to feeds and select the files that a run loads.

A listing has ``file_id``, ``folder_id``, ``file_name``, ``mime_type``, ``modified_time``,
``size_bytes`` and ``trashed``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from feedforge.feeds import Feed
from feedforge.functions import instant, literal, record
from feedforge.operators.grouping import NEWEST_FILE_RANK, summarize

XLSX_MIME_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
XLSX_NAME_PATTERN = r"(?i)\.xlsx\z"

_HAS_XLSX_EXTENSION = f"file_name RLIKE r'{XLSX_NAME_PATTERN}'"
_HAS_XLSX_MIME_TYPE = f"mime_type = '{XLSX_MIME_TYPE}'"
_IS_LOADABLE = f"NOT trashed AND {_HAS_XLSX_MIME_TYPE} AND {_HAS_XLSX_EXTENSION}"


def _matches_name_pattern(feed: Feed) -> str:
    return f"file_name RLIKE {literal('(?iu)' + feed.name_pattern)}"


def _matching_feeds_expr(feeds: Sequence[Feed]) -> str:
    name_exprs = ", ".join(
        f"IF({_matches_name_pattern(feed)}, {literal(feed.name)}, NULL)"
        for feed in feeds
    )
    return f"array_compact(array({name_exprs}))"


def accepted_files(listing: DataFrame, feed: Feed) -> DataFrame:
    """Return the non-trashed XLSX files that match the name pattern of ``feed``."""
    return listing.where(f"{_IS_LOADABLE} AND {_matches_name_pattern(feed)}")


def route_files(listing: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per non-trashed XLSX file and ``feed`` whose name pattern it matches."""
    return listing.where(_IS_LOADABLE).selectExpr(
        f"explode({_matching_feeds_expr(feeds)}) AS feed", "*"
    )


def classify_files(listing: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per file and matching feed, with a ``verdict`` of ``accepted`` or the rejection reason.

    A file that matches no feed gets the feed ``none`` and the verdict ``name``.
    """
    matches = listing.selectExpr(
        "*", f"explode_outer({_matching_feeds_expr(feeds)}) AS fitted"
    )
    verdict_expr = (
        "CASE WHEN fitted IS NULL THEN 'name' WHEN trashed THEN 'trashed' "
        f"WHEN NOT {_HAS_XLSX_EXTENSION} THEN 'extension' WHEN NOT {_HAS_XLSX_MIME_TYPE} THEN 'mime' ELSE 'accepted' END"
    )
    return matches.selectExpr(
        "file_id", "coalesce(fitted, 'none') AS feed", f"{verdict_expr} AS verdict"
    )


def select_latest_files(
    listing: DataFrame, feeds: Sequence[Feed], before: datetime | None = None
) -> DataFrame:
    """Return one row per folder and feed, with its latest accepted file modified before ``before``.

    ``status`` is ``ok`` or the reason loading would fail: ``empty_folder``, ``no_match`` or ``empty_file``.
    If the latest file is empty, there is no fallback to an older one, as that would roll the store back.
    """
    cutoff_filter = f"modified_time < {instant(before)}" if before else "true"
    feed_structs = ", ".join(
        record(
            {
                "feed": literal(feed.name),
                "accepted": f"{_IS_LOADABLE} AND {cutoff_filter} AND {_matches_name_pattern(feed)}",
            }
        )
        for feed in feeds
    )
    file_columns = [
        name
        for name in listing.columns
        if name not in ("folder_id", "mime_type", "trashed")
    ]
    latest_files = summarize(
        listing.selectExpr("*", f"inline(array({feed_structs}))"),
        ["folder_id", "feed"],
        pick=f"max_by(struct({', '.join(file_columns)}), IF(accepted, struct({', '.join(NEWEST_FILE_RANK)}), NULL))",
        n_accepted="count_if(accepted)",
        all_trashed="bool_and(trashed)",
    )
    status_expr = (
        "CASE WHEN all_trashed THEN 'empty_folder' WHEN n_accepted = 0 THEN 'no_match' "
        "WHEN pick.size_bytes = 0 THEN 'empty_file' ELSE 'ok' END"
    )
    return latest_files.selectExpr(
        "folder_id", "feed", "pick.*", "n_accepted", f"{status_expr} AS status"
    )
