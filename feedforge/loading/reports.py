"""Load reporting: totals for the log, and a table with the status of each folder's file."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from feedforge.feeds import Feed
from feedforge.functions import literal
from feedforge.loading.documents import FlatDocumentSpec, DocumentSpec
from feedforge.operators.conform import parse_cells, with_columns
from feedforge.operators.grouping import summarize
from feedforge.session import observe_metrics
from feedforge.sources.exports import StagedFiles


@dataclass(frozen=True)
class LoadReport:
    """A summary of the changes a run made to one feed's store, or would make in a dry run.

    Attributes:
        inserted: Documents with no stored signature.
        updated: Documents whose signature differed from the stored one.
        skipped: Documents whose signature was unchanged.
        purged: Superseded documents deleted before the merge.
        stored: Documents in the store after the run.
        total_rows: Rows in the loaded files.
        kept_rows: Rows left after deduplicating to the latest per vehicle; all rows for feeds without that rule.
        dropped_rows: Rows removed by that deduplication.
        problems: Folders with no selected file, and files that were empty or rejected.
        details: Folder containing the ``files`` table (one row per folder or explicitly requested file)
            and, after a dry run, the ``plan`` table (one row per document).
    """

    feed: str
    run_time: datetime
    inserted: int
    updated: int
    skipped: int
    purged: int
    stored: int
    total_rows: int
    kept_rows: int
    dropped_rows: int
    problems: int
    details: str

    def to_json(self) -> dict[str, Any]:
        return {**asdict(self), "run_time": self.run_time.isoformat()}

    @classmethod
    def from_json(cls, values: Mapping[str, Any]) -> LoadReport:
        return cls(**{**values, "run_time": datetime.fromisoformat(values["run_time"])})


def write_file_report(
    feed: Feed, spec: DocumentSpec, selected: DataFrame, staged: StagedFiles, path: str
) -> dict[str, int]:
    """Write the status, bound columns and row counts of a feed's selected files, and return the totals.

    In addition to the statuses from selection and staging, ``no_content`` means that the source lists
    the file but has no content for it, and ``no_rows`` means that it has no rows below the header.
    """
    rows = staged.rows(feed)
    kept_rows_expr = "count(*)"
    if isinstance(spec, FlatDocumentSpec) and spec.latest_by:
        rows = parse_cells(rows, feed, feed.identifier_keys)
        kept_rows_expr = f"count(DISTINCT struct({spec.latest_per}))"
    counts = summarize(
        rows, ["file_id"], total_rows="count(*)", kept_rows=kept_rows_expr
    )
    staged_files = staged.files.withColumnRenamed("status", "opened")
    joined = selected.where(f"feed = {literal(feed.name)}").join(
        staged_files, ["feed", "file_id"], "left"
    )
    files = with_columns(
        joined.join(counts, "file_id", "left"),
        status="CASE WHEN status <> 'ok' THEN status WHEN opened IS NULL THEN 'no_content' "
        "WHEN opened <> 'staged' THEN opened WHEN total_rows IS NULL THEN 'no_rows' ELSE 'ok' END",
        dropped_rows="total_rows - kept_rows",
    )
    total_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("total_rows", "kept_rows", "dropped_rows")
    }
    files, observation = observe_metrics(
        files.drop("opened"), problems="count_if(status <> 'ok')", **total_exprs
    )
    files.write.parquet(path)
    return observation.get
