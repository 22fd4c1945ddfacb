"""Export sources for a load. Each source lists its files and stages the selected ones as raw rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from feedforge.feeds import Feed
from feedforge.functions import instant, literal, text_array
from feedforge.operators.conform import canonical_text_exprs, with_columns
from feedforge.operators.grouping import lookup, union_all
from feedforge.operators.headers import (
    bind_headers,
    bound_rows,
    per_feed_expr,
    rename_headers,
    require_columns,
    project_feed_columns,
)
from feedforge.operators.routing import XLSX_MIME_TYPE
from feedforge.session import map_concurrently, resolve_job_folder, write_table
from feedforge.sources.archive import MAX_BROADCAST_FILES, Archive
from feedforge.sources.folders import list_files
from feedforge.sources.workbooks import scan_workbooks

# A run that selects at least this row count and fraction of a table reads it in place. Affects performance only.
MIN_ROWS_IN_PLACE = 100_000
MIN_SHARE_IN_PLACE = 0.1

_TOTAL_SIZE_EXPR = "coalesce(try_sum(size_bytes), 0)"


class StagedFiles(Protocol):
    """Files that have been staged for loading."""

    @property
    def files(self) -> DataFrame:
        """The staging results, one row per ``feed`` and ``file_id``.

        Each row has a ``status`` (``staged`` or a rejection code), a human-readable ``reason``, and
        the names of the file's ``bound`` and ``unbound`` columns.
        """

    def rows(self, feed: Feed) -> DataFrame:
        """Return a feed's raw rows from its staged files, with ``modified_time`` and ``unbound``."""


class ExportSource(Protocol):
    """A source of exports. ``listing`` contains all its files, in the schema ``operators.routing`` expects."""

    spark: SparkSession
    listing: DataFrame

    def stage(self, files: DataFrame, feeds: Sequence[Feed]) -> StagedFiles:
        """Stage ``files``, which are listing rows tagged with their target ``feed``."""

    def stage_runs(
        self, runs: Sequence[DataFrame], feeds: Sequence[Feed]
    ) -> Iterable[StagedFiles]:
        """Stage the files of several runs, returning one result per run."""
        return (self.stage(files, feeds) for files in runs)


class StagedSheets:
    """Staged sheets, each bound to feed columns by its own header. ``failures`` lists the unreadable ``files``."""

    def __init__(
        self,
        sheets: DataFrame,
        files: DataFrame,
        feeds: Sequence[Feed],
        failures: DataFrame | None = None,
    ) -> None:
        missing_expr = f"array_intersect({per_feed_expr(feeds, lambda feed: text_array(feed.required))}, unbound)"
        bindings = bind_headers(
            sheets, files.select("feed", "file_id", "modified_time"), feeds
        ).selectExpr(
            "*",
            "CASE status WHEN 'no_header' THEN 'no known label in the header row' "
            f"WHEN 'missing_column' THEN concat('lacks ', array_join({missing_expr}, ', ')) END AS reason",
        )
        if failures is not None:
            failed_files = failures.selectExpr(
                "feed", "file_id", "struct(status, reason) AS failure"
            )
            bindings = with_columns(
                bindings.join(failed_files, ["feed", "file_id"], "left"),
                status="coalesce(failure.status, status)",
                reason="coalesce(failure.reason, reason)",
            )
        pruned_bindings = bindings.drop("labels", "label_keys", "failure")
        self._bindings = write_table(
            pruned_bindings, resolve_job_folder(files.sparkSession, "bindings")
        )
        self._sheets = sheets
        self._bound: DataFrame | None = None
        self._binding = Lock()

    @property
    def files(self) -> DataFrame:
        return self._bindings.drop("modified_time", "positions")

    def cells(self) -> DataFrame:
        """Return the rows of all feeds, with each row's raw ``cells`` in its feed's column order."""
        valid_bindings = self._bindings.where("status = 'staged'").drop(
            "status", "reason", "bound", "rebound"
        )
        return bound_rows(self._sheets, valid_bindings)

    def rows(self, feed: Feed) -> DataFrame:
        """Return a feed's raw rows. The first call binds and materializes the rows of all feeds in one job."""
        with self._binding:
            if self._bound is None:
                self._bound = write_table(
                    self.cells(),
                    resolve_job_folder(self._sheets.sparkSession, "bound-rows"),
                    ["feed"],
                )
        return project_feed_columns(self._bound, feed, "modified_time", "unbound")


@dataclass(frozen=True)
class StagedTables:
    """Selected files backed by one table per feed. ``unbound`` maps each feed to its table's missing columns."""

    chosen: DataFrame
    raw_in: Callable[[Feed, DataFrame], DataFrame]
    unbound: Mapping[Feed, Sequence[str]]

    @property
    def files(self) -> DataFrame:
        feeds = list(self.unbound)
        unbound_expr = per_feed_expr(feeds, lambda feed: text_array(self.unbound[feed]))
        return self.chosen.selectExpr(
            "feed",
            "file_id",
            f"array_except({per_feed_expr(feeds, lambda feed: text_array(feed.columns))}, {unbound_expr}) AS bound",
            f"{unbound_expr} AS unbound",
            "'staged' AS status",
            "CAST(NULL AS STRING) AS reason",
        )

    def rows(self, feed: Feed) -> DataFrame:
        files = self.chosen.where(f"feed = {literal(feed.name)}").select(
            "file_id", "modified_time"
        )
        (staged_feed,) = (
            candidate for candidate in self.unbound if candidate.name == feed.name
        )
        return self.raw_in(staged_feed, files).selectExpr(
            "*", f"{text_array(self.unbound[staged_feed])} AS unbound"
        )


def stage_workbooks(
    workbooks: DataFrame, feeds: Sequence[Feed], n_bytes: int = 0
) -> StagedSheets:
    """Parse ``workbooks`` and bind their headers.

    Expects the columns ``feed``, ``file_id``, ``modified_time``, and either ``content`` or ``path``.
    """
    scan = scan_workbooks(
        workbooks, resolve_job_folder(workbooks.sparkSession, "sheets"), feeds, n_bytes
    )
    return StagedSheets(
        scan.rows.select("feed", "file_id", "row_no", "cells"),
        workbooks,
        feeds,
        scan.failures,
    )


class _ArchiveSource(ExportSource):
    """Base class for export sources backed by an archive."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.archive = Archive(spark, path)

    @property
    def listing(self) -> DataFrame:
        return self.archive.listing


class RowTableSource(_ArchiveSource):
    """Source for an archive's feed tables, whose headers were bound when the rows were archived."""

    def _unbound(self, feed: Feed) -> list[str]:
        missing_columns = self.archive.absent_columns(feed)
        require_columns(
            feed, [name for name in feed.columns if name not in missing_columns]
        )
        return missing_columns

    def _is_large_part(self, feed: Feed, rows: DataFrame, n_runs: int) -> bool:
        rows_per_run = rows.count() / n_runs
        return (
            rows_per_run >= MIN_ROWS_IN_PLACE
            and rows_per_run >= MIN_SHARE_IN_PLACE * self.archive.raw(feed).count()
        )

    def stage(self, files: DataFrame, feeds: Sequence[Feed]) -> StagedFiles:
        return self.stage_runs([files], feeds)[0]

    def stage_runs(
        self, runs: Sequence[DataFrame], feeds: Sequence[Feed]
    ) -> list[StagedFiles]:
        """Stage several runs, copying their rows in one shared scan if they are a small subset of the table.

        A large subset is read in place, since copying it would cost more than the scans it saves.
        """
        unbound = {feed: self._unbound(feed) for feed in feeds}
        selected_files = union_all(
            files.selectExpr("feed", "file_id", "modified_time", f"{run} AS run")
            for run, files in enumerate(runs)
        )
        should_broadcast = selected_files.count() <= MAX_BROADCAST_FILES

        def read_raw(feed: Feed, files: DataFrame) -> DataFrame:
            return self.archive.raw_in(feed, files, broadcast=should_broadcast)

        def copy_if_small(feed: Feed) -> DataFrame | None:
            rows = read_raw(
                feed, selected_files.where(f"feed = {literal(feed.name)}").drop("feed")
            )
            if self._is_large_part(feed, rows, len(runs)):
                return None
            # Repartition to avoid skew: a file's rows are contiguous, so only a few scan tasks produce output.
            rebalanced_df = rows.repartition("run", "file_id", expr("row_no DIV 4096"))
            return write_table(
                rebalanced_df,
                resolve_job_folder(self.spark, "picked-rows"),
                partition_by=["run"],
            )

        copies = dict(zip(feeds, map_concurrently(self.spark, copy_if_small, feeds)))

        def stage_run(run: int, files: DataFrame) -> StagedFiles:
            def read_run_rows(feed: Feed, feed_files: DataFrame) -> DataFrame:
                return (
                    read_raw(feed, feed_files)
                    if copies[feed] is None
                    else copies[feed].where(f"run = {run}").drop("run")
                )

            return StagedTables(files, read_run_rows, unbound)

        return [stage_run(run, files) for run, files in enumerate(runs)]


class SheetTableSource(_ArchiveSource):
    """Source for an archive's ``sheet_rows`` table, which holds rows of cells, including banner and header rows."""

    def stage(self, files: DataFrame, feeds: Sequence[Feed]) -> StagedFiles:
        sheets = self.archive.sheets
        return StagedSheets(
            sheets, files.join(sheets.select("file_id").distinct(), "file_id"), feeds
        )


class WorkbookTableSource(_ArchiveSource):
    """Source for an archive's ``workbooks`` table, which holds the raw XLSX files."""

    def stage(self, files: DataFrame, feeds: Sequence[Feed]) -> StagedFiles:
        n_files, n_bytes = files.selectExpr("count(*)", _TOTAL_SIZE_EXPR).first()
        files = files.select("feed", "file_id", "modified_time")
        files = broadcast(files) if n_files <= MAX_BROADCAST_FILES else files
        return stage_workbooks(
            self.archive.workbooks.join(files, "file_id"), feeds, n_bytes
        )


class WorkbookFolder(ExportSource):
    """Source for XLSX files in a folder tree, where each folder belongs to one branch. Only selected files are read."""

    def __init__(self, spark: SparkSession, *locations: str) -> None:
        if not locations or not all(locations):
            raise ValueError("missing setting: the folder or files to load")
        self.spark = spark
        self.locations = locations

    @cached_property
    def listing(self) -> DataFrame:
        return list_files(self.spark, self.locations)

    def stage(self, files: DataFrame, feeds: Sequence[Feed]) -> StagedFiles:
        return stage_workbooks(
            files, feeds, files.selectExpr(_TOTAL_SIZE_EXPR).first()[0]
        )


class DataFrameExport(ExportSource):
    """A single export supplied as a DataFrame, with a ``row_no`` column and header labels as column names.

    Columns may be typed; numbers and dates are read the same way as in a workbook. The export is listed as a
    workbook with the given file name and modification time.
    """

    def __init__(
        self, table: DataFrame, file_name: str, modified_time: datetime
    ) -> None:
        self.spark = table.sparkSession
        self.table = table
        self.listing = self.spark.range(1, numPartitions=1).selectExpr(
            "id AS file_id",
            "id AS folder_id",
            f"{literal(file_name)} AS file_name",
            f"'{XLSX_MIME_TYPE}' AS mime_type",
            f"{instant(modified_time)} AS modified_time",
            "bigint(NULL) AS size_bytes",
            "false AS trashed",
        )

    def stage(self, files: DataFrame, feeds: Sequence[Feed]) -> StagedFiles:
        bound_dfs = {feed: rename_headers(self.table, feed, "row_no") for feed in feeds}

        def read_raw(feed: Feed, selected_files: DataFrame) -> DataFrame:
            raw_df = with_columns(
                bound_dfs[feed],
                file_id="0L",
                **canonical_text_exprs(bound_dfs[feed], feed.columns),
            )
            return lookup(raw_df, selected_files, ["file_id"])

        unbound = {
            feed: [name for name in feed.columns if name not in bound_dfs[feed].columns]
            for feed in feeds
        }
        return StagedTables(files, read_raw, unbound)
