"""Jobs for sheets and workbooks whose headers have not yet been mapped to feed columns."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import CLAIMS, CONTRACTS, FEEDS, REGISTER, REPLACEMENTS, Feed
from feedforge.functions import clean_all, instant, literal, text_array
from feedforge.loading import Loader, catch_up
from feedforge.loading.documents import DOCUMENT_SPECS
from feedforge.operators.grouping import union_all
from feedforge.operators.headers import (
    bind_headers,
    bound_rows,
    detect_headers,
    detect_header_drift,
    per_feed_expr,
    project_feed_columns,
)
from feedforge.operators.routing import route_files
from feedforge.plans.loads import QUARTERLY_RUNS, RunTimes
from feedforge.session import (
    map_concurrently,
    resolve_job_folder,
    observe_metrics,
    write_table,
)
from feedforge.sources.archive import Archive
from feedforge.sources.exports import SheetTableSource, WorkbookTableSource
from feedforge.sources.filesystem import Folder
from feedforge.sources.workbook_source import read_workbooks
from feedforge.sources.workbooks import scan_workbooks

log = logging.getLogger(__name__)


def get_sheet_bindings(tables: Archive) -> DataFrame:
    """Return each archived sheet's header bindings for every feed that accepts its file."""
    files_df = route_files(tables.listing, FEEDS).join(
        tables.sheets.select("file_id").distinct(), "file_id"
    )
    return bind_headers(
        tables.sheets, files_df.select("feed", "file_id", "modified_time"), FEEDS
    )


def map_headers(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Stage each sheet's cleaned cells under its feed's column names and return the non-null cells in long format.

    Writes ``staging/<feed>`` with the feed's fixed schema, and ``bindings``, where files
    with no mapped columns have the status ``no_header``.
    """
    tables = Archive(spark, archive)
    folder = resolve_job_folder(spark, "staging", output)
    report_df = get_sheet_bindings(tables).select(
        "feed", "file_id", "status", "header_row", "bound", "unbound", "positions"
    )
    report_df, observation = observe_metrics(
        report_df, n_files="count_if(status = 'no_header')"
    )
    bindings_df = write_table(report_df, f"{folder}/bindings")
    log.info(
        "%d files bind nothing; see %s/bindings", observation.get["n_files"], folder
    )

    mapped_df = bound_rows(tables.sheets, bindings_df.where("status <> 'no_header'"))
    cleaned_df = mapped_df.selectExpr(
        "file_id", "row_no", f"{clean_all('cells')} AS cells", "feed"
    )
    staged_df = write_table(
        cleaned_df, resolve_job_folder(spark, "bound-rows"), partition_by=["feed"]
    )
    map_concurrently(
        spark,
        lambda feed: project_feed_columns(staged_df, feed).write.parquet(
            f"{folder}/staging/{feed.name}"
        ),
        FEEDS,
    )

    column_names_expr = per_feed_expr(FEEDS, lambda feed: text_array(feed.columns))
    unpivoted_df = staged_df.selectExpr(
        "feed",
        "file_id",
        "row_no",
        f"inline(arrays_zip({column_names_expr}, cells)) AS (column_name, value)",
    )
    return unpivoted_df.where("value IS NOT NULL")


def header_drift_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report each sheet's missing columns and the unrecognized labels that likely replaced them."""
    return detect_header_drift(get_sheet_bindings(Archive(spark, archive)), FEEDS)


def detect_header_row(spark: SparkSession, archive: str) -> DataFrame:
    """Infer each sheet's feed and header row from content alone, to handle misnamed files and nonstandard layouts."""
    return detect_headers(Archive(spark, archive).sheets, FEEDS)


def partial_sheet_upsert(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Upsert register sheets with varying columns. A blank cell clears the stored value; a missing column preserves it."""
    loader = Loader(
        SheetTableSource(spark, archive),
        resolve_job_folder(spark, "stores", output),
        [REGISTER],
    )
    catch_up(loader, runs)
    return (
        loader.store(REGISTER)
        .read()
        .selectExpr("doc_id", *REGISTER.columns, "updated_at")
    )


def workbook_scan(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Read all rows from every sheet of the archived workbooks, recording unreadable files in ``quarantine``."""
    tables = Archive(spark, archive)
    folder = resolve_job_folder(spark, "workbook-scan", output)
    _, n_bytes = Folder(spark, tables.location("workbooks")).measure()
    scan = scan_workbooks(tables.workbooks, f"{folder}/scanned", n_bytes=n_bytes)
    scan.failures.drop("feed").write.parquet(f"{folder}/quarantine")
    return scan.rows.drop("feed")


def recent_sheets(
    spark: SparkSession, root_path: str, sheet: str, since: datetime
) -> DataFrame:
    """Read the named sheet directly from each workbook under ``root_path`` modified at or after ``since``.

    The filters are pushed down, so older workbooks are not opened and other sheets are not parsed.
    """
    df = read_workbooks(
        spark,
        root_path,
        f"sheet_name = {literal(sheet)} AND modified_time >= {instant(since)}",
    )
    return df.select("path", "modified_time", "row_no", "cells")


def _summarize_stored_documents(loader: Loader) -> DataFrame:
    """Return one summary row per document in the loader's stores."""

    def summarize_feed(feed: Feed) -> DataFrame:
        documents_df = loader.store(feed).read()
        return documents_df.selectExpr(
            f"{literal(feed.name)} AS feed",
            "doc_id",
            "file_id",
            "imm_norm",
            (
                "n_lines"
                if "n_lines" in documents_df.columns
                else "CAST(NULL AS INT) AS n_lines"
            ),
            f"{loader.shapes[feed.name].policy.signature} AS signature",
        )

    return union_all(map(summarize_feed, loader.feeds))


def workbook_folder_load(
    spark: SparkSession,
    archive: str,
    run_time: datetime = QUARTERLY_RUNS[-1],
    output: str | None = None,
    bind_drifted: bool = False,
) -> DataFrame:
    """Load all seven feeds directly from the XLSX files and return a summary of the stored documents."""
    feeds = [replace(feed, bind_drifted=bind_drifted) for feed in FEEDS]
    loader = Loader(
        WorkbookTableSource(spark, archive),
        resolve_job_folder(spark, "stores", output),
        feeds,
    )
    loader.run(run_time)
    return _summarize_stored_documents(loader)


def workbook_load_found_headers(
    spark: SparkSession,
    archive: str,
    run_time: datetime = QUARTERLY_RUNS[-1],
    output: str | None = None,
    bind_drifted: bool = False,
) -> DataFrame:
    """Load all seven feeds, detecting header rows by their labels so exports with a changed banner still load."""
    feeds = [
        replace(feed, header_row=None, bind_drifted=bind_drifted) for feed in FEEDS
    ]
    loader = Loader(
        WorkbookTableSource(spark, archive),
        resolve_job_folder(spark, "stores", output),
        feeds,
    )
    loader.run(run_time)
    return _summarize_stored_documents(loader)


def workbook_load_with_overrides(
    spark: SparkSession,
    archive: str,
    sheet: str | int = 0,
    header_row: int = 0,
    run_time: datetime = QUARTERLY_RUNS[-1],
    output: str | None = None,
    bind_drifted: bool = False,
) -> DataFrame:
    """Load the contract, loan and claim workbooks that were saved without their banner rows.

    Each workbook is selected explicitly and read with the given sheet and header row. Returns
    the documents for each file, before they are merged across files.
    """
    source = WorkbookTableSource(spark, archive)
    overrides = {"sheet": sheet, "header_row": header_row, "bind_drifted": bind_drifted}
    feeds = [replace(feed, **overrides) for feed in (CONTRACTS, REPLACEMENTS, CLAIMS)]
    files_df = route_files(source.listing, feeds).join(
        source.archive.workbooks, "file_id", "left_semi"
    )
    loader = Loader(source, resolve_job_folder(spark, "stores", output), feeds)
    selected_files = loader.open_named(files_df)
    loader.load(selected_files, run_time)
    return union_all(
        DOCUMENT_SPECS[feed.name]
        .build(selected_files.staged.rows(feed), feed, per_file=True)
        .documents.selectExpr(
            f"{literal(feed.name)} AS feed", "file_id", "doc_id", "row_no", "doc_sig"
        )
        for feed in feeds
    )
