"""Parquet tables with atomic commits, so readers never see a partial write.

Every write goes to a new folder under ``data`` and becomes visible once a small file under ``commits``
references that folder. A job that fails before committing leaves the table unchanged. Files are never
overwritten or deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedforge.operators.grouping import last_per_key, union_all
from feedforge.sources.filesystem import Folder

# Tombstone flag: marks a change set row as a delete of its key.
DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class UncommittedPart:
    """Rows that have been written but are not visible to readers until committed."""

    name: str
    columns: Mapping[str, str]


@dataclass(frozen=True)
class Commit:
    """A table version: its data folders (oldest first), schema and writer-supplied metadata."""

    version: int = 0
    parts: Sequence[str] = ()
    columns: Mapping[str, str] = field(default_factory=dict)
    note: Mapping[str, Any] = field(default_factory=dict)


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = Folder(spark, f"{self.path}/commits")
        latest_commit = self._commits.last_name("[0-9]*.json")
        self.head = self._commit(
            int(latest_commit.removesuffix(".json")) if latest_commit else 0
        )

    def _commit(self, version: int) -> Commit:
        return (
            Commit(**self._commits.read_json(f"{version:010}.json"))
            if version
            else Commit()
        )

    def read(self) -> DataFrame | None:
        """Return the table as of ``head``, or None if it has never been written."""
        return self._scan(self.head.parts) if self.head.parts else None

    def stage(self, rows: DataFrame) -> UncommittedPart:
        """Write rows without committing them."""
        part = UncommittedPart(uuid.uuid4().hex, dict(rows.dtypes))
        rows.write.parquet(self.location(part.name))
        return part

    def commit(
        self, part: UncommittedPart, note: Mapping[str, Any] | None = None
    ) -> None:
        """Commit staged rows with ``note`` as metadata, merging any new columns into the schema."""
        self._publish(
            [*self.head.parts, part.name], {**self.head.columns, **part.columns}, note
        )

    def write(self, rows: DataFrame, note: Mapping[str, Any] | None = None) -> None:
        """Stage and commit ``rows``."""
        self.commit(self.stage(rows), note)

    def last_written(self) -> DataFrame:
        """Return only the rows of the latest write, for example to propagate changes to a database."""
        return self._scan(self.head.parts[-1:])

    def location(self, part: str) -> str:
        return f"{self.path}/data/{part}"

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.head.columns.items()
        )
        return self.spark.read.schema(schema).parquet(*map(self.location, parts))

    def _publish(
        self,
        parts: Sequence[str],
        columns: Mapping[str, str],
        note: Mapping[str, Any] | None,
    ) -> None:
        commit = Commit(self.head.version + 1, parts, columns, dict(note or {}))
        self._commits.publish_json(f"{commit.version:010}.json", asdict(commit))
        self.head = commit


class KeyedStore(AppendTable):
    """A merge-on-read table with one row per key, where each write stores only the changed rows.

    Each written row is upserted by key, or deletes its key if ``_deleted`` is true.
    A single write may both delete and reinsert a key. Keys must not be null.
    """

    # Change sets are compacted before their count would exceed this limit.
    MAX_CHANGE_SETS = 8

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str] = ("doc_id",)
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)

    def read(self) -> DataFrame | None:
        """Return the current rows, or None if the table has never been written."""
        return self._current() if self.head.parts else None

    def _current(self) -> DataFrame:
        """Apply the change sets to the snapshot. Only change sets are aggregated; the snapshot is anti-joined."""
        snapshot, *change_sets = self.head.parts
        rows = self._scan([snapshot])
        if change_sets:
            unchanged_df = rows.join(
                self._scan(change_sets).select(*self.key), self.key, "left_anti"
            )
            rows = unchanged_df.unionByName(self._folded(change_sets))
        return rows.where(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)

    def stage(self, rows: DataFrame) -> UncommittedPart:
        deleted_expr = (
            f"coalesce({DELETED_COLUMN}, false)"
            if DELETED_COLUMN in rows.columns
            else "false"
        )
        columns = [name for name in rows.columns if name != DELETED_COLUMN]
        return super().stage(
            rows.selectExpr(*columns, f"{deleted_expr} AS {DELETED_COLUMN}")
        )

    def commit(
        self, part: UncommittedPart, note: Mapping[str, Any] | None = None
    ) -> None:
        if len(self.head.parts) > self.MAX_CHANGE_SETS:
            self._compact()
        super().commit(part, note)

    def replace(
        self, rows: DataFrame | UncommittedPart, note: Mapping[str, Any] | None = None
    ) -> None:
        """Replace the entire contents of the store with ``rows``, which may already be staged."""
        part = rows if isinstance(rows, UncommittedPart) else self.stage(rows)
        self._publish([part.name], part.columns, note)

    def _folded(self, change_sets: Sequence[str]) -> DataFrame:
        """Merge consecutive change sets into one, keeping the latest change per key."""
        if len(change_sets) == 1:
            return self._scan(change_sets)
        changes = union_all(
            self._scan([name]).selectExpr("*", f"{i} AS _age")
            for i, name in enumerate(change_sets)
        )
        return last_per_key(changes, self.key, ["_age", f"NOT {DELETED_COLUMN}"]).drop(
            "_age"
        )

    def _compact(self) -> None:
        """Compact the newest parts into one. An older part is rewritten only once newer parts total half its size."""
        parts = self.head.parts
        sizes = [Folder(self.spark, self.location(name)).measure()[1] for name in parts]
        start = next(
            (i for i, size in enumerate(sizes[:-2]) if 2 * sum(sizes[i + 1 :]) >= size),
            len(parts) - 2,
        )
        if start == 0:
            self.replace(self._current(), self.head.note)
        else:
            compacted_part = self.stage(self._folded(parts[start:]))
            self._publish(
                [*parts[:start], compacted_part.name],
                compacted_part.columns,
                self.head.note,
            )
