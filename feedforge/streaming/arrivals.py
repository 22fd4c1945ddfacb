"""File-level streaming jobs: arrival metrics and workbook staging."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from feedforge.feeds import FEEDS, Feed
from feedforge.functions import clean_text
from feedforge.operators.grouping import summarize
from feedforge.operators.headers import project_feed_columns
from feedforge.operators.routing import route_files
from feedforge.session import map_concurrently, resolve_job_folder, write_table
from feedforge.sources.archive import LISTING_SCHEMA, WORKBOOK_SCHEMA, Archive
from feedforge.sources.exports import stage_workbooks
from feedforge.sources.store import AppendTable, KeyedStore
from feedforge.streaming.batches import (
    Inbox,
    append_batch_once,
    run_available_now,
    for_each_batch,
)

WINDOW_KEY = ("feed", "window_start")


def build_feed_arrivals_writer(listing_df: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that upserts accepted file counts and sizes per feed and 7-day sliding window into ``windows``."""
    window_expr = "window(modified_time, '7 days', '1 day')"
    files_df = route_files(listing_df, FEEDS).selectExpr(
        "*", f"{window_expr}.start AS window_start"
    )
    windows_df = summarize(
        files_df,
        WINDOW_KEY,
        n_files="count(*)",
        n_empty="count_if(size_bytes = 0)",
        total_bytes="sum(coalesce(size_bytes, 0))",
        last_modified="max(modified_time)",
    )
    store = KeyedStore(listing_df.sparkSession, f"{folder}/windows", WINDOW_KEY)
    return for_each_batch(windows_df, folder, lambda batch_df, _: store.write(batch_df))


def build_workbook_staging_writer(
    workbooks_df: DataFrame,
    listing_df: DataFrame,
    folder: str,
    bind_drifted: bool = False,
) -> DataStreamWriter:
    """Build a writer that validates each incoming workbook once and appends its raw rows to ``staging/<feed>``.

    Each workbook's status is written to ``files``. Rejected workbooks go to ``quarantine`` with the reason.
    """
    routed_df = route_files(listing_df, FEEDS).select(
        "feed", "file_id", "modified_time"
    )
    feeds = [replace(feed, bind_drifted=bind_drifted) for feed in FEEDS]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        staged = stage_workbooks(batch_df.join(routed_df, "file_id"), feeds)
        non_empty_df = staged.cells().where(
            f"exists(cells, _cell -> {clean_text('_cell')} IS NOT NULL)"
        )
        rows_df = write_table(
            non_empty_df, resolve_job_folder(spark, "bound-rows"), partition_by=["feed"]
        )
        row_counts_df = summarize(rows_df, ["feed", "file_id"], n="count(*)")
        files_df = staged.files.join(row_counts_df, ["feed", "file_id"], "left")
        outputs = {
            **{
                f"staging/{feed.name}": project_feed_columns(
                    rows_df, feed, "modified_time", "unbound"
                )
                for feed in FEEDS
            },
            "quarantine": staged.files.where("status <> 'staged'"),
            "files": files_df.selectExpr(
                "file_id", "feed", "status", "coalesce(n, 0) AS n_rows"
            ),
        }
        map_concurrently(
            spark,
            lambda name: append_batch_once(outputs[name], f"{folder}/{name}", batch_id),
            outputs,
        )

    return for_each_batch(workbooks_df, folder, process_batch)


def read_staged_rows(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's rows staged by ``build_workbook_staging_writer``, ready to be built into documents."""
    return AppendTable(spark, f"{folder}/staging/{feed.name}").read()


def stream_feed_arrivals(
    spark: SparkSession, archive: str, output: str | None = None, inbox: Inbox = Inbox()
) -> DataFrame:
    """Stream the listing through ``build_feed_arrivals_writer``."""
    folder = resolve_job_folder(spark, "arrival-stream", output)
    run_available_now(
        build_feed_arrivals_writer(
            inbox.stream(Archive(spark, archive), "export_files", LISTING_SCHEMA),
            folder,
        )
    )
    return KeyedStore(spark, f"{folder}/windows", WINDOW_KEY).read()


def stream_workbook_ingest(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    inbox: Inbox = Inbox(),
    bind_drifted: bool = False,
) -> DataFrame:
    """Stream the workbooks through ``build_workbook_staging_writer``."""
    tables = Archive(spark, archive)
    folder = resolve_job_folder(spark, "workbook-stream", output)
    workbooks_df = inbox.stream(tables, "workbooks", WORKBOOK_SCHEMA)
    run_available_now(
        build_workbook_staging_writer(
            workbooks_df, tables.listing, folder, bind_drifted
        )
    )
    return AppendTable(spark, f"{folder}/files").read()
