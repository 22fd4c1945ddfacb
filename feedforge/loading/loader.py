"""Run a load for one or more feeds."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame

from feedforge.feeds import FEEDS, Feed
from feedforge.functions.dates import as_utc
from feedforge.loading.documents import (
    DOCUMENT_SPECS,
    FlatDocumentSpec,
    IncomingDocuments,
    DocumentSpec,
)
from feedforge.loading.downstream import require_settings
from feedforge.loading.reports import LoadReport, write_file_report
from feedforge.loading.stores import DocumentStore
from feedforge.operators import merge
from feedforge.operators.date_order import normalize_to_day_first, date_orders
from feedforge.operators.grouping import union_all
from feedforge.operators.nest import NestedDocuments
from feedforge.operators.routing import select_latest_files
from feedforge.session import (
    map_concurrently,
    resolve_job_folder,
    materialize,
    materialize_and_measure,
    observe_metrics,
    run_concurrently,
)
from feedforge.sources.exports import ExportSource, StagedFiles
from feedforge.sources.store import DELETED_COLUMN, UncommittedPart

log = logging.getLogger(__name__)

_COUNT_AGGREGATES = {
    **merge.ACTION_COUNTS,
    "added": "count_if(is_new)",
    "purged": "count_if(action = 'purged')",
}


@dataclass(frozen=True)
class SelectedFiles:
    """The files selected for one run.

    Attributes:
        picks: One row per feed and folder, or per feed and explicitly requested file, with a ``status``.
        staged: The staged rows of the selected files.
        in_turn: Whether files are merged sequentially, oldest first. Otherwise only a document's latest file is used.
        prepared: Precomputed incoming documents, keyed by feed name.
    """

    picks: DataFrame
    staged: StagedFiles
    in_turn: bool = False
    prepared: Mapping[str, IncomingDocuments] = field(default_factory=dict)

    def incoming(self, feed: Feed, spec: DocumentSpec) -> IncomingDocuments:
        """Return a feed's incoming documents, with one version per file when merging sequentially."""
        if feed.name in self.prepared:
            return self.prepared[feed.name]
        rows = self.staged.rows(feed)
        if feed.detect_date_order:
            rows = normalize_to_day_first(rows, feed, date_orders(rows, feed))
        return spec.prepare(rows, feed, per_file=self.in_turn)


class Loader:
    """Loads exports into one keyed store per feed.

    A run's changes to a store, including the purge, are committed atomically, so an interrupted
    run can safely be retried.

    Args:
        source: The source of the export files.
        stores: The root folder of the stores, with one subfolder per feed name.
        feeds: The feeds to load. Pass modified copies to override a name pattern, sheet or header row.
        specs: The specs for converting rows to documents, keyed by feed name.
    """

    def __init__(
        self,
        source: ExportSource,
        stores: str,
        feeds: Sequence[Feed] = FEEDS,
        specs: Mapping[str, DocumentSpec] = DOCUMENT_SPECS,
    ) -> None:
        require_settings(source=source, stores=stores, feeds=feeds)
        self.source = source
        self.spark = source.spark
        self.folder = stores.rstrip("/")
        self.feeds = list(feeds)
        self.shapes = specs

    def store(self, feed: Feed) -> DocumentStore:
        return DocumentStore(self.spark, f"{self.folder}/{feed.name}")

    def run(
        self, run_time: datetime, files: DataFrame | None = None, dry_run: bool = False
    ) -> list[LoadReport]:
        """Load each folder's latest export from before ``run_time`` and return one report per feed.

        A file that cannot be loaded is reported and does not block the others.

        Args:
            run_time: The cut-off for file selection, and the timestamp set on written documents.
            files: Explicit files to load instead of selecting the latest; see ``open_named``.
            dry_run: Compute the merge plan without modifying anything under the stores' folder.
        """
        if run_time is None:
            raise ValueError("missing settings: run_time")
        selected = (
            next(self.open_runs([run_time]))
            if files is None
            else self.open_named(files)
        )
        return self.load(selected, run_time, dry_run)

    def open_runs(self, run_times: Sequence[datetime]) -> Iterator[SelectedFiles]:
        """Return the latest export per feed and folder for each run. All runs are selected and staged in one batch."""
        selections = (
            select_latest_files(self.source.listing, self.feeds, cut_off).drop(
                "n_accepted"
            )
            for cut_off in run_times
        )
        all_files = materialize(
            union_all(
                files.selectExpr("*", f"{run} AS run")
                for run, files in enumerate(selections)
            )
        )
        files_by_run = [
            all_files.where(f"run = {run}").drop("run") for run in range(len(run_times))
        ]
        staged = self.source.stage_runs(
            [files.where("file_id IS NOT NULL") for files in files_by_run], self.feeds
        )
        return map(SelectedFiles, files_by_run, staged)

    def open_named(self, files: DataFrame) -> SelectedFiles:
        """Stage ``files`` (one row per ``feed`` and ``file_id``), regardless of file name or modification time.

        Raises:
            FileNotFoundError: If a requested file is missing from the source.
        """
        listing = self.source.listing.drop("mime_type", "trashed")
        requested = (
            files.select("feed", "file_id").distinct().join(listing, "file_id", "left")
        )
        selected = materialize(requested.selectExpr("*", "'ok' AS status"))
        staged = self.source.stage(selected.where("file_name IS NOT NULL"), self.feeds)
        if missing := selected.join(
            staged.files, ["feed", "file_id"], "left_anti"
        ).first():
            raise FileNotFoundError(
                f"there is no file {missing.file_id} to load for feed {missing.feed}"
            )
        return SelectedFiles(selected, staged, in_turn=True)

    def prepare_ahead(self, selected: SelectedFiles) -> SelectedFiles:
        """Precompute the incoming documents. This reads no store, so it need not wait for earlier runs."""

        def prepare(feed: Feed) -> IncomingDocuments:
            return selected.incoming(feed, self.shapes[feed.name]).with_key_filter()

        prepared = map_concurrently(self.spark, prepare, self.feeds)
        return replace(
            selected,
            prepared={
                feed.name: incoming for feed, incoming in zip(self.feeds, prepared)
            },
        )

    def load(
        self, selected: SelectedFiles, run_time: datetime, dry_run: bool = False
    ) -> list[LoadReport]:
        """Merge staged files into the stores, processing all feeds concurrently."""
        run_time = as_utc(run_time)
        runs = [
            _FeedRun(feed, self.shapes[feed.name], self.store(feed), selected, run_time)
            for feed in self.feeds
        ]
        if dry_run:
            return map_concurrently(
                self.spark,
                lambda run: run.preview(resolve_job_folder(self.spark, "dry-run")),
                runs,
            )
        reports_path = (
            f"{self.folder}/reports/{run_time:%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        )
        return map_concurrently(
            self.spark, lambda run: run.merge(f"{reports_path}/{run.feed.name}"), runs
        )


@dataclass(frozen=True)
class _FeedRun:
    """The load of a single feed within a run."""

    feed: Feed
    shape: DocumentSpec
    store: DocumentStore
    chosen: SelectedFiles
    run_time: datetime

    def merge(self, details: str) -> LoadReport:
        """Stage the changes and, if there are any, commit them together with the load report."""
        totals, (part, counts) = run_concurrently(
            self.store.spark, lambda: self._take_stock(details), self._stage_changes
        )
        report = self._report(details, **totals, **counts)
        if part:
            self.store.commit(part, report.to_json())
        log.info("loaded: %s", report)
        return report

    def preview(self, details: str) -> LoadReport:
        """Write the merge plan without modifying the store."""
        totals, counts = run_concurrently(
            self.store.spark,
            lambda: self._take_stock(details),
            lambda: self._plan(details),
        )
        report = self._report(details, **totals, **counts)
        log.info("dry run: %s", report)
        return report

    def _take_stock(self, details: str) -> dict[str, int]:
        """Write the file report and return its totals, plus the store's document count ``before`` the run.

        The count comes from the last commit's metadata and is recomputed only if another writer committed last.
        """
        totals = write_file_report(
            self.feed,
            self.shape,
            self.chosen.picks,
            self.chosen.staged,
            f"{details}/files",
        )
        if self.feed.detect_date_order:
            date_orders(self.chosen.staged.rows(self.feed), self.feed).write.parquet(
                f"{details}/date_orders"
            )
        if totals["problems"]:
            log.warning(
                "%s: %d picks gave no rows; see %s/files",
                self.feed.name,
                totals["problems"],
                details,
            )
        before = self.store.head.note.get("stored")
        if before is None:
            before = self.store.read().count() if self.store.head.parts else 0
        return {**totals, "before": before}

    def _purge(self) -> DataFrame | None:
        """Return the IDs of the stored documents to purge, or None if there are none.

        A rerun skips the purge: it has already been applied, and repeating it would delete more documents.
        """
        is_rerun = self.store.head.note.get("run_time") == self.run_time.isoformat()
        if is_rerun or not (
            self.store.head.parts
            and isinstance(self.shape, FlatDocumentSpec)
            and self.shape.purge_by
        ):
            return None
        superseded = merge.find_superseded_ids(
            self.store.read(), "imm_norm", self.shape.purge_by
        )
        purge_ids, metrics = materialize_and_measure(superseded, n_ids="count(*)")
        return purge_ids if metrics["n_ids"] else None

    def _open(self) -> tuple[IncomingDocuments, DataFrame | None, DataFrame | None]:
        """Return the incoming documents, the existing documents they may replace, and the IDs to purge first.

        Existing documents exclude purged IDs and may include Bloom filter false positives; None if there is no store yet.
        """
        if not self.store.head.parts:
            return self.chosen.incoming(self.feed, self.shape), None, None
        purge_ids, incoming = run_concurrently(
            self.store.spark,
            self._purge,
            lambda: self.chosen.incoming(self.feed, self.shape).with_key_filter(),
        )
        stored = self.store.narrowed(incoming.key_filter).read()
        return (
            incoming,
            (
                stored
                if purge_ids is None
                else stored.join(purge_ids, "doc_id", "left_anti")
            ),
            purge_ids,
        )

    def _documents(
        self,
        incoming: IncomingDocuments,
        existing: DataFrame | None,
        lookup_df: DataFrame | None = None,
    ) -> NestedDocuments:
        """Build the incoming documents. When merging sequentially, collapse each one's versions into their net effect."""
        batch = incoming.build(None if self.chosen.in_turn else lookup_df)
        rows = batch.carriers
        if self.chosen.in_turn:
            rows = merge.collapse_versions(existing, rows, self.shape.policy)
            rows = rows if lookup_df is None else rows.join(lookup_df, "doc_id", "left")
        return replace(batch, carriers=rows.drop("modified_time"))

    def _stage_changes(self) -> tuple[UncommittedPart | None, dict[str, int]]:
        """Stage and count the upserts and deletes. Nothing is written if there are no changes.

        The store is read once. Documents with an unchanged signature are filtered out right after the join against it.
        """
        incoming, existing, purge_ids = self._open()
        if existing is None:
            return self._stage_first(self._documents(incoming, None))
        joined = self._documents(
            incoming, existing, merge.alias_stored_columns(existing)
        )
        changes = merge.merge_joined_batch(
            existing, joined.carriers, self.shape.policy, self.run_time
        )
        if purge_ids is not None:
            changes = union_all(
                [
                    changes,
                    purge_ids.selectExpr(
                        "doc_id", "'purged' AS action", f"true AS {DELETED_COLUMN}"
                    ),
                ]
            )
        changes, counts = observe_metrics(changes, **_COUNT_AGGREGATES)
        batch = replace(
            joined,
            carriers=materialize(
                changes.where("action <> 'skipped'").drop("action", "is_new")
            ),
        )
        has_changes = any(
            counts.get[action] for action in ("inserted", "updated", "purged")
        )
        return self.store.stage_batch(batch) if has_changes else None, counts.get

    def _stage_first(
        self, batch: NestedDocuments
    ) -> tuple[UncommittedPart, dict[str, int]]:
        """Stage all of ``batch`` as the store's initial load."""
        batch = batch.staged()
        changes = merge.merge_changes(
            None, batch.documents, self.shape.policy, self.run_time
        )
        changes, counts = observe_metrics(changes, **_COUNT_AGGREGATES)
        documents = changes.drop("action", "is_new")
        part = (
            self.store.stage_orders(documents, batch.lines)
            if batch.has_lines
            else self.store.stage(documents)
        )
        return part, counts.get

    def _plan(self, details: str) -> dict[str, int]:
        incoming, existing, purge_ids = self._open()
        stored = (
            None
            if existing is None
            else existing.selectExpr("*", "false AS superseded")
        )
        if purge_ids is not None:
            stored = stored.unionByName(
                self.store.read()
                .join(purge_ids, "doc_id")
                .selectExpr("*", "true AS superseded")
            )
        plan = merge.plan_merge(
            stored, self._documents(incoming, existing).documents, self.shape.policy
        )
        plan, counts = observe_metrics(
            plan, **_COUNT_AGGREGATES | {"purged": "count_if(would_purge)"}
        )
        plan.drop("is_new").write.parquet(f"{details}/plan")
        return counts.get

    def _report(
        self, details: str, before: int, added: int, **counts: int
    ) -> LoadReport:
        after = before + added - counts["purged"]
        return LoadReport(
            self.feed.name, self.run_time, stored=after, details=details, **counts
        )
