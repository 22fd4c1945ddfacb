"""Backfill jobs that repair loaded stores after cell parsing or header mapping rules change."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import DATE, FEEDS, PURCHASES, Feed
from feedforge.functions import clean_text, let, literal, normalize_date
from feedforge.functions.dates import (
    COMPACT_DATE_FORMAT,
    FRENCH_DATE_FORMATS,
    DateFormat,
)
from feedforge.loading import DocumentStore, Loader
from feedforge.loading.documents import (
    DOCUMENT_SPECS,
    IncomingDocuments,
    CachedOrders,
    NestedDocumentSpec,
    with_header_comparison,
)
from feedforge.loading.loader import SelectedFiles
from feedforge.operators.conform import compute_once
from feedforge.operators.grouping import lookup, summarize, union_all
from feedforge.plans.loads import QUARTERLY_RUNS
from feedforge.session import (
    map_concurrently,
    resolve_job_folder,
    materialize,
    run_concurrently,
)
from feedforge.sources.exports import RowTableSource, WorkbookTableSource
from feedforge.sources.filesystem import Folder

EXTENDED_YEAR_RANGE = (1990, 2035)
EXTRA_DATE_FORMATS = (COMPACT_DATE_FORMAT, *FRENCH_DATE_FORMATS)


def _count_recovered_dates(
    raw_df: DataFrame, base_feed: Feed, extended_feed: Feed
) -> DataFrame:
    """Count date cells that only the extended rules parse (``n_recovered``), per row or order whose dates change."""
    base_date, extended_date = (
        normalize_date("_text", feed.years, feed.date_spellings)
        for feed in (base_feed, extended_feed)
    )
    cleaned_df = compute_once(
        raw_df,
        _texts=f"array({', '.join(map(clean_text, base_feed.columns_of(DATE)))})",
    )
    # The base formats are tried first, so a date they parse is unchanged as long as its year is still in range.
    in_year_range = (
        f"year(_before) BETWEEN {extended_feed.years[0]} AND {extended_feed.years[1]}"
    )
    date_changed = let(
        "_before",
        base_date,
        f"IF({in_year_range}, false, NOT _before <=> {extended_date})",
    )
    recovered_expr = (
        f"filter(_texts, _text -> {base_date} IS NULL AND {extended_date} IS NOT NULL)"
    )
    counts_df = cleaned_df.where(f"exists(_texts, _text -> {date_changed})").selectExpr(
        "*", f"size({recovered_expr}) AS n"
    )
    spec = DOCUMENT_SPECS[base_feed.name]
    if isinstance(spec, NestedDocumentSpec):
        lines_df = spec.usable_lines(counts_df, base_feed).withColumnRenamed(
            base_feed.record_key, "doc_id"
        )
        return summarize(lines_df, ["file_id", "doc_id"], n_recovered="sum(n)")
    return counts_df.selectExpr("file_id", "row_no", "bigint(n) AS n_recovered")


def _parse_with_both_rules(
    selected_files: SelectedFiles, base_feed: Feed, extended_feed: Feed
) -> tuple[IncomingDocuments, IncomingDocuments, DataFrame]:
    """Return a feed's incoming documents under the base and extended rules, plus its recovered date counts."""
    raw_df = selected_files.staged.rows(base_feed)
    spec = DOCUMENT_SPECS[base_feed.name]
    spark = raw_df.sparkSession
    recovered_df = _count_recovered_dates(raw_df, base_feed, extended_feed)
    if not isinstance(spec, NestedDocumentSpec):
        return (
            *map_concurrently(
                spark,
                lambda feed: selected_files.incoming(feed, spec),
                [base_feed, extended_feed],
            ),
            recovered_df,
        )
    orders, changed_df = run_concurrently(
        spark,
        lambda: CachedOrders(spec, raw_df, base_feed),
        lambda: materialize(recovered_df),
    )
    return orders.incoming, orders.redated(extended_feed, changed_df), changed_df


def _get_rewritten_documents(
    old_store: DocumentStore, new_store: DocumentStore, signature_col: str
) -> DataFrame:
    """Return the documents written by one run, with their ``old_sig`` and ``new_sig``."""
    written_df = (
        new_store.last_written()
        .where(str(new_store.head != old_store.head))
        .withColumnRenamed(signature_col, "new_sig")
    )
    return written_df.join(
        old_store.read().selectExpr("doc_id", f"{signature_col} AS old_sig"),
        "doc_id",
        "left",
    )


def _run_repair_load(
    loader: Loader, selected_files: SelectedFiles, run_time: datetime
) -> list[DataFrame]:
    """Load files into populated stores, save per-feed counts to ``repair.json``, and return each feed's written documents."""
    old_stores = [loader.store(feed) for feed in loader.feeds]
    reports = loader.load(selected_files, run_time)
    Folder(loader.spark, loader.folder).publish_json(
        "repair.json", [report.to_json() for report in reports]
    )

    def get_written_documents(feed: Feed, old_store: DocumentStore) -> DataFrame:
        documents_df = _get_rewritten_documents(
            old_store, loader.store(feed), loader.shapes[feed.name].policy.signature
        )
        return documents_df.selectExpr(f"{literal(feed.name)} AS feed", "*")

    return list(map(get_written_documents, loader.feeds, old_stores))


def recover_stored_dates(
    spark: SparkSession,
    archive: str,
    run_time: datetime = QUARTERLY_RUNS[-1],
    years: tuple[int, int] = EXTENDED_YEAR_RANGE,
    date_formats: tuple[DateFormat, ...] = EXTRA_DATE_FORMATS,
    output: str | None = None,
) -> DataFrame:
    """Load all seven stores, reload the same exports with more date formats and years, and return the rewritten documents.

    Only changed documents are written. Purchase order signatures exclude dates, so those columns are
    compared as well. Per-feed counts of inserted, updated and skipped documents are saved to ``repair.json``.
    Both loads merge every document, but an order is only nested and hashed again if its parsed dates change.
    """
    loader = Loader(
        RowTableSource(spark, archive), resolve_job_folder(spark, "stores", output)
    )
    (selected_files,) = loader.open_runs([run_time])
    extended_feeds = [
        replace(feed, years=years, date_spellings=date_formats) for feed in FEEDS
    ]
    base_documents, extended_documents, recovered_dfs = zip(
        *map_concurrently(
            spark,
            lambda pair: _parse_with_both_rules(selected_files, *pair),
            zip(FEEDS, extended_feeds),
        )
    )
    feed_names = [feed.name for feed in FEEDS]
    loader.load(
        replace(selected_files, prepared=dict(zip(feed_names, base_documents))),
        run_time,
    )

    repair_loader = Loader(
        loader.source,
        loader.folder,
        extended_feeds,
        with_header_comparison(PURCHASES.columns_of(DATE)),
    )
    repaired_dfs = _run_repair_load(
        repair_loader,
        replace(selected_files, prepared=dict(zip(feed_names, extended_documents))),
        run_time,
    )

    def add_recovered_counts(
        written_df: DataFrame, recovered_df: DataFrame
    ) -> DataFrame:
        return written_df.join(
            recovered_df, recovered_df.columns[:-1], "left"
        ).selectExpr(
            "feed",
            "doc_id",
            "old_sig",
            "new_sig",
            "coalesce(n_recovered, 0) AS n_recovered",
        )

    return union_all(map(add_recovered_counts, repaired_dfs, recovered_dfs))


def recover_drifted_columns(
    spark: SparkSession,
    archive: str,
    run_time: datetime = QUARTERLY_RUNS[-1],
    output: str | None = None,
) -> DataFrame:
    """Load all seven stores from workbooks, reload with drifted header labels mapped, and return the rewritten documents.

    Only changed documents are written, including purchase orders whose header (not part of the signature) changed.
    ``rebound`` lists the newly mapped columns of each document's file. Every column-label pair is written
    to the ``rebound_labels`` table, and per-feed counts to ``repair.json``.
    """
    loader = Loader(
        WorkbookTableSource(spark, archive), resolve_job_folder(spark, "stores", output)
    )
    loader.run(run_time)

    extended_feeds = [replace(feed, bind_drifted=True) for feed in FEEDS]
    repair_loader = Loader(
        loader.source, loader.folder, extended_feeds, with_header_comparison()
    )
    (selected_files,) = repair_loader.open_runs([run_time])
    files_df = selected_files.staged.files
    files_df.selectExpr("feed", "file_id", "inline(rebound)").write.parquet(
        f"{loader.folder}/rebound_labels"
    )

    columns = ("feed", "doc_id", "file_id", "old_sig", "new_sig")
    written_df = union_all(
        df.select(*columns)
        for df in _run_repair_load(repair_loader, selected_files, run_time)
    )
    rebound_df = files_df.selectExpr(
        "feed", "file_id", "rebound.column_name AS rebound"
    )
    return lookup(written_df, rebound_df, ["feed", "file_id"]).select(
        *columns, "rebound"
    )
