"""Scheduled load jobs for the seven feeds, replayed against an archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import (
    CLAIMS,
    CONTRACTS,
    FEEDS,
    FLEET,
    PURCHASES,
    REGISTER,
    REPLACEMENTS,
    SERVICE,
    Feed,
)
from feedforge.loading import Loader, catch_up
from feedforge.operators.merge import ACTIONS, TIMESTAMP_COLUMNS
from feedforge.operators.routing import select_latest_files
from feedforge.session import resolve_job_folder
from feedforge.sources.archive import Archive
from feedforge.sources.exports import RowTableSource

# Default run schedules for these jobs.
QUARTERLY_RUNS = tuple(
    datetime(2025, month, 1, tzinfo=timezone.utc) for month in (4, 7)
)
MONTHLY_RUNS = tuple(
    datetime(2025, month, 1, tzinfo=timezone.utc) for month in range(2, 9)
)

RunTimes = Sequence[datetime]


def create_archive_loader(
    spark: SparkSession, archive: str, feeds: Sequence[Feed], output: str | None = None
) -> Loader:
    """Create a loader for an archive's feed tables, seeding a new contract store from the legacy store."""
    source = RowTableSource(spark, archive)
    loader = Loader(source, resolve_job_folder(spark, "stores", output), feeds)
    if (
        CONTRACTS.name in (feed.name for feed in feeds)
        and not loader.store(CONTRACTS).head.parts
    ):
        loader.store(CONTRACTS).replace(source.archive.stored_contracts)
    return loader


def picked_rows(archive: Archive, feed: Feed, run_time: datetime) -> DataFrame:
    """Return the raw rows that a run at ``run_time`` would load."""
    latest_files = select_latest_files(archive.listing, [feed], run_time).select(
        "file_id", "modified_time"
    )
    return archive.raw_in(feed, latest_files)


def _load_and_read_documents(
    spark: SparkSession, archive: str, feed: Feed, runs: RunTimes, output: str | None
) -> DataFrame:
    """Run a feed's pending loads and return its stored documents without the lineage columns."""
    loader = create_archive_loader(spark, archive, [feed], output)
    catch_up(loader, runs)
    return loader.store(feed).read().drop("file_id", "row_no")


def service_orders(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Load workshop exports into one document per service order, with a content signature and sorted line items."""
    return _load_and_read_documents(spark, archive, SERVICE, runs, output)


def fleet_service_orders(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Load fleet workshop bills into documents structured like service orders, with derived unit prices."""
    return _load_and_read_documents(spark, archive, FLEET, runs, output)


def purchase_orders(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Load purchase exports into one document per order, with its header, totals and line items."""
    return _load_and_read_documents(spark, archive, PURCHASES, runs, output)


def rental_contracts(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Purge superseded contracts from a copy of the legacy store and patch it with each vehicle's latest contract."""
    return _load_and_read_documents(spark, archive, CONTRACTS, runs, output)


def vehicle_register(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Load the register into documents keyed by plate, falling back to VIN and then provisional plate."""
    fields = [
        *REGISTER.columns,
        *REGISTER.identifier_keys,
        "doc_sig",
        *TIMESTAMP_COLUMNS,
    ]
    return _load_and_read_documents(spark, archive, REGISTER, runs, output).selectExpr(
        "doc_id", "vehicle_id", *fields
    )


def replacement_vehicles(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Load one document per replacement loan. Blanks never overwrite stored values."""
    return _load_and_read_documents(spark, archive, REPLACEMENTS, runs, output)


def accident_claims(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Load the latest claim for each vehicle. Blanks never overwrite stored values."""
    return _load_and_read_documents(spark, archive, CLAIMS, runs, output)


def change_counts(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Load all seven feeds and return the run log, with change counts per run and store."""
    ledger = catch_up(create_archive_loader(spark, archive, FEEDS, output), runs)
    return ledger.read().select("feed", "run_time", *ACTIONS, "purged", "stored")


def partitioned_archive_load(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Partition the feed tables by export date to enable partition pruning, then load all seven from that copy.

    Returns the run log. The partitioned copy is kept in the ``archive`` subfolder for later runs.
    """
    folder = resolve_job_folder(spark, "partitioned", output)
    partitioned_archive = Archive(spark, archive).partitioned_copy(f"{folder}/archive")
    return change_counts(spark, partitioned_archive.path, runs, f"{folder}/stores")


def merge_dry_run(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = QUARTERLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Apply all contract runs except the last, then dry-run the last and return its per-document merge plan."""
    loader = create_archive_loader(spark, archive, [CONTRACTS], output)
    catch_up(loader, runs[:-1])
    (report,) = loader.run(runs[-1], dry_run=True)
    return spark.read.parquet(f"{report.details}/plan")


def register_catch_up(
    spark: SparkSession,
    archive: str,
    runs: RunTimes = MONTHLY_RUNS,
    output: str | None = None,
    stop_in_run: int = 3,
) -> DataFrame:
    """Run the register's pending monthly loads with a simulated crash and recovery, and return the ledger.

    The crash occurs at the worst-case point: run number ``stop_in_run`` has written the store but not
    its ledger entry. A second loader then resumes from the persisted state.
    """
    initial_loader = create_archive_loader(spark, archive, [REGISTER], output)
    if not catch_up(initial_loader, runs[: stop_in_run - 1]).has(
        REGISTER.name, runs[stop_in_run - 1]
    ):
        initial_loader.run(runs[stop_in_run - 1])

    restarted_loader = create_archive_loader(
        spark, archive, [REGISTER], initial_loader.folder
    )
    return (
        catch_up(restarted_loader, runs).read().select("run_time", *ACTIONS, "stored")
    )
