"""The document store for a single feed."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame

from feedforge.functions.dates import as_utc
from feedforge.operators.key_filter import KeyBloomFilter
from feedforge.operators.nest import NestedDocuments
from feedforge.operators.skew import salted_lookup
from feedforge.session import materialize_and_measure, run_concurrently
from feedforge.sources.store import KeyedStore, UncommittedPart

# Partition column that identifies the folder under ``lines`` containing a document's lines.
_LINES_LOCATION = "lines_at"


class DocumentStore(KeyedStore):
    """Stores one row per ``doc_id`` and, for orders, a table of lines keyed by ``doc_id`` and ``line_no``.

    Each write puts its lines in a new partition that its documents reference. Lines are therefore visible
    exactly when their document is, and lines from an uncommitted write are never visible.
    """

    _key_filter: KeyBloomFilter | None = None

    def narrowed(self, key_filter: KeyBloomFilter) -> DocumentStore:
        """Return a view of the store, for reading only, that applies ``key_filter`` to every scan."""
        filtered = copy(self)
        filtered._key_filter = key_filter
        return filtered

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        rows = super()._scan(parts)
        return self._key_filter(rows) if self._key_filter else rows

    def read(self) -> DataFrame | None:
        """Return the current documents, or None if nothing has been written yet."""
        return self._current().drop(_LINES_LOCATION) if self.head.parts else None

    @property
    def has_lines(self) -> bool:
        return _LINES_LOCATION in self.head.columns

    def lines(self) -> DataFrame:
        """Return the current documents' lines, with ``doc_id``, ``line_no`` and the line fields."""
        return self._lines(
            self._current().select("doc_id", _LINES_LOCATION, "n_lines")
        ).drop("n_lines")

    def lines_of(self, orders: DataFrame) -> DataFrame:
        """Return the current lines of ``orders``, joined with the other columns of ``orders`` and ``n_lines``."""
        view = self.narrowed(KeyBloomFilter(orders.select("doc_id")))
        return view._lines(
            view._current()
            .select("doc_id", _LINES_LOCATION, "n_lines")
            .join(orders.hint("merge"), "doc_id")
        )

    def whole_orders(self, orders: DataFrame) -> DataFrame:
        """Return the same rows as ``lines_of``, partitioned by ``doc_id`` in one shuffle to co-locate each order's lines."""
        current, lines = self._written(
            self._current().select("doc_id", _LINES_LOCATION, "n_lines")
        )
        locations = current.selectExpr(
            "doc_id", "n_lines", f"array({_LINES_LOCATION}) AS _home"
        ).repartition("doc_id")
        orders_with_location = locations.join(
            orders.repartition("doc_id").hint("merge"), "doc_id"
        )
        joined = lines.repartition("doc_id").join(
            orders_with_location.hint("merge"), "doc_id"
        )
        # An equality predicate would become a second join key and change the shuffle partitioning.
        return joined.where(f"array_contains(_home, {_LINES_LOCATION})").drop(
            "_home", _LINES_LOCATION
        )

    def _lines(self, orders: DataFrame) -> DataFrame:
        orders, lines = self._written(orders)
        return salted_lookup(
            lines, orders, ["doc_id"], "n_lines", "line_no", "inner", [_LINES_LOCATION]
        ).drop(_LINES_LOCATION)

    def _written(self, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return materialized ``orders`` and the line partitions they reference. No other partition is listed or read."""
        orders, metrics = materialize_and_measure(
            orders, names=f"collect_set({_LINES_LOCATION})"
        )
        root = f"{self.path}/lines"
        paths = [
            f"{root}/{_LINES_LOCATION}={write_id}" for write_id in metrics["names"]
        ] or [root]
        lines = self.spark.read.option("basePath", root).parquet(*paths)
        return orders, self._key_filter(lines) if self._key_filter else lines

    def stage_batch(self, batch: NestedDocuments) -> UncommittedPart:
        """Write documents and their lines, if any, without committing them."""
        return (
            self.stage_orders(batch.documents, batch.lines)
            if batch.has_lines
            else self.stage(batch.documents)
        )

    def stage_orders(self, orders: DataFrame, lines: DataFrame) -> UncommittedPart:
        """Write orders and their ``NestedDocuments.lines`` concurrently, without committing them."""
        write_id = f"w{uuid.uuid4().hex}"
        flat_lines = lines.select("doc_id", "line_no", "line.*")
        part, _ = run_concurrently(
            self.spark,
            lambda: self.stage(
                orders.selectExpr("*", f"'{write_id}' AS {_LINES_LOCATION}")
            ),
            lambda: flat_lines.write.parquet(
                f"{self.path}/lines/{_LINES_LOCATION}={write_id}"
            ),
        )
        return part

    def before_run(self, run_time: datetime) -> DocumentStore:
        """Return a snapshot of the store, for reading only, that excludes the runs at or after ``run_time``."""
        snapshot = copy(self)
        while (
            last_run := snapshot.head.note.get("run_time")
        ) and datetime.fromisoformat(last_run) >= as_utc(run_time):
            snapshot.head = self._commit(snapshot.head.version - 1)
        return snapshot

    def after_run(self, run_time: datetime) -> DocumentStore:
        """Return a snapshot of the store, for reading only, as of the end of the run at ``run_time``."""
        return self.before_run(run_time + datetime.resolution)

    def keys_written_since(self, snapshot: DocumentStore) -> DataFrame:
        """Return every ``doc_id`` whose document may have changed since an earlier ``snapshot`` of the store."""
        added_parts = [
            part for part in self.head.parts if part not in snapshot.head.parts
        ]
        removed_parts = [
            part for part in snapshot.head.parts if part not in self.head.parts
        ]
        return self._scan([*added_parts, *removed_parts]).select("doc_id")
