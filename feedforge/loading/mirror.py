"""Replicate a store to plain tables using per-run change data capture (CDC) files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedforge.functions.dates import as_utc
from feedforge.loading.downstream import PROVENANCE_COLUMNS, fingerprint
from feedforge.loading.stores import DocumentStore
from feedforge.operators.grouping import union_all
from feedforge.operators.key_filter import KeyBloomFilter
from feedforge.session import map_concurrently, write_table
from feedforge.sources.filesystem import Folder
from feedforge.sources.shelf import AtomicSwapStore
from feedforge.sources.tables import DocumentTable


def get_changes_since(store: DocumentStore, run_time: datetime) -> DataFrame:
    """Return the net changes to a store's documents from the runs at or after ``run_time``.

    The result has one row per changed ``doc_id``, with its ``operation`` (``insert``, ``update`` or
    ``delete``) and the full current document, which is all null for a delete. Orders also have
    ``n_before``, their previous line count. Only documents written by those runs are compared.
    """
    snapshot = store.before_run(run_time)
    if snapshot.head.parts:
        key_filter = KeyBloomFilter(store.keys_written_since(snapshot))
        store = store.narrowed(key_filter)
        snapshot = snapshot.narrowed(key_filter)
    current = store.read().drop(*PROVENANCE_COLUMNS)
    previous = snapshot.read()
    previous = union_all([current.limit(0), *([] if previous is None else [previous])])
    fields = ", ".join(name for name in current.columns if name != "doc_id")
    old = previous.selectExpr("doc_id", f"struct({fields}) AS old")
    new = current.selectExpr("doc_id", f"struct({fields}) AS new")
    operation = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS operation"
    n_before = ["coalesce(old.n_lines, 0) AS n_before"] if store.has_lines else []
    changed = old.join(new, "doc_id", "full").where("old IS DISTINCT FROM new")
    return changed.selectExpr("doc_id", operation, *n_before, "new.*")


@dataclass(frozen=True)
class ChangeFiles:
    """A self-contained change set for updating a mirror, stored as a folder of Parquet tables.

    Attributes:
        documents: The output of ``get_changes_since``.
        lines: For orders, all lines of those documents, changed or not, with their order's ``updated_at``.
    """

    documents: DataFrame
    lines: DataFrame | None

    @classmethod
    def write(cls, store: DocumentStore, since: datetime, path: str) -> None:
        """Export the changes from the runs at or after ``since`` to a new folder."""
        documents = write_table(get_changes_since(store, since), f"{path}/documents")
        if store.has_lines:
            store.lines_of(documents.select("doc_id", "updated_at")).drop(
                "n_lines"
            ).write.parquet(f"{path}/lines")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ChangeFiles:
        has_lines = Folder(spark, path).has("lines")
        return cls(
            spark.read.parquet(f"{path}/documents"),
            spark.read.parquet(f"{path}/lines") if has_lines else None,
        )


class Mirror:
    """A replica of a store as the plain tables ``documents`` and, for orders, ``lines``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.documents = DocumentTable(spark, f"{path}/documents")
        self.lines = DocumentTable(spark, f"{path}/lines")

    def apply(self, changes: ChangeFiles, **metadata: str) -> None:
        """Replace changed documents in full, so that an order with fewer lines leaves no stale ones behind.

        This operation is idempotent. The documents are written last, together with ``metadata``.
        """
        if changes.lines is not None:
            self.lines.replace_documents(changes.documents, changes.lines)
        upserts = changes.documents.where("operation <> 'delete'").drop(
            "operation", "n_before"
        )
        self.documents.replace_documents(changes.documents, upserts, **metadata)

    def check(self, store: DocumentStore) -> None:
        """Verify that all documents and lines match those in ``store``.

        Raises:
            RuntimeError: If they differ.
        """

        def fingerprints_match(tables: tuple[DataFrame, DataFrame]) -> bool:
            stored, mirrored = tables
            left, right = map_concurrently(
                self.spark, fingerprint, [stored, mirrored.select(*stored.columns)]
            )
            return left == right

        pairs = [(store.read().drop(*PROVENANCE_COLUMNS), self.documents.read())]
        pairs += [(store.lines(), self.lines.read())] if store.has_lines else []
        if not all(map_concurrently(self.spark, fingerprints_match, pairs)):
            raise RuntimeError(f"the mirror differs from the store at {store.path}")


def sync_mirror(
    store: DocumentStore, run_time: datetime, outbox: str, mirror: Mirror
) -> ChangeFiles:
    """Export one run's changes to a subfolder of ``outbox``, apply them to ``mirror``, and verify the result.

    Call this for each run in order. Completed steps are skipped, so an interrupted job can restart
    from its first run, even if later runs have since been committed to the store.
    """
    run_id = f"{as_utc(run_time):%Y%m%dT%H%M%S.%fZ}"
    snapshot = store.after_run(run_time)
    exports = AtomicSwapStore(store.spark, outbox)
    if run_id not in exports.names:
        staging_path = exports.draft()
        ChangeFiles.write(snapshot, run_time, f"{staging_path}/{run_id}")
        exports.install(staging_path)
    changes = ChangeFiles.open(store.spark, f"{exports.path}/{run_id}")
    if mirror.documents.note.get("run", "") < run_id:
        mirror.apply(changes, run=run_id)
    if mirror.documents.note["run"] == run_id:
        mirror.check(snapshot)
    return changes
