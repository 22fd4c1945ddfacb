"""Standalone jobs for each merge step and policy, applied to the exports of two consecutive runs."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import CONTRACTS, REGISTER, Feed
from feedforge.functions import instant
from feedforge.loading.documents import DOCUMENT_SPECS
from feedforge.operators import merge
from feedforge.operators.merge import MergePolicy
from feedforge.plans.loads import QUARTERLY_RUNS, RunTimes, picked_rows
from feedforge.session import resolve_job_folder, materialize
from feedforge.sources.archive import Archive
from feedforge.sources.tables import DocumentTable

log = logging.getLogger(__name__)


def get_incoming_documents(
    tables: Archive, feed: Feed, run_time: datetime
) -> DataFrame:
    """Return the documents that a run at ``run_time`` would load."""
    documents = (
        DOCUMENT_SPECS[feed.name]
        .build(picked_rows(tables, feed, run_time), feed)
        .documents
    )
    return documents.drop("file_id", "row_no", "modified_time", "absent")


def stored_signatures(
    spark: SparkSession, archive: str, run_time: datetime = QUARTERLY_RUNS[0]
) -> DataFrame:
    """Look up the legacy store's signatures for a run's incoming contracts."""
    tables = Archive(spark, archive)
    keys = materialize(
        get_incoming_documents(tables, CONTRACTS, run_time).select("doc_id")
    )
    return merge.stored_signatures(tables.stored_contracts, keys, "doc_sig")


def classify_changes(
    spark: SparkSession, archive: str, run_time: datetime = QUARTERLY_RUNS[0]
) -> DataFrame:
    """Classify each incoming contract as new, changed or unchanged relative to the legacy store."""
    tables = Archive(spark, archive)
    batch = get_incoming_documents(tables, CONTRACTS, run_time).select(
        "doc_id", "doc_sig"
    )
    return merge.classify_changes(tables.stored_contracts, batch, "doc_sig")


def _merge_register(
    policy: MergePolicy, tables: Archive, runs: RunTimes, output: str | None
) -> DataFrame:
    """Upsert each run's register documents into a plain table and return its contents."""
    table = DocumentTable(
        tables.spark, resolve_job_folder(tables.spark, "register", output)
    )
    for run_time in runs:
        counts = table.upsert(
            get_incoming_documents(tables, REGISTER, run_time), policy, run_time
        )
        log.info("merged the register of %s: %s", run_time, counts)
    return table.read()


def upsert_replace(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Upsert the register. Nulls overwrite stored values, and the original ``created_at`` is preserved."""
    return _merge_register(MergePolicy(), Archive(spark, archive), runs, output)


def upsert_restamp(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Upsert the register. Nulls overwrite stored values, and every write resets ``created_at``."""
    return _merge_register(
        MergePolicy(created_at="reset"), Archive(spark, archive), runs, output
    )


def upsert_patch(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Upsert the register. Nulls never overwrite stored values, and every write resets ``created_at``."""
    return _merge_register(
        MergePolicy(nulls="keep", created_at="reset"),
        Archive(spark, archive),
        runs,
        output,
    )


def keyed_table_write(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally upsert the register into a partitioned Parquet table and return the rows the last run changed.

    A run overwrites only the partitions that gain or lose a document. A run with no changes writes nothing.
    """
    return upsert_replace(spark, archive, runs, output).where(
        f"updated_at = {instant(runs[-1])}"
    )
