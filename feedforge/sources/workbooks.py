"""Parallel workbook scanning. Workbooks are not splittable, so the work is partitioned by file."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from feedforge.feeds import Feed
from feedforge.session import register_modules_by_value, write_table
from feedforge.sources.folders import read_bytes
from feedforge.sources.xlsx import FORMAT_ERRORS, Workbook

register_modules_by_value(__name__, Workbook.__module__)

# Target workbook bytes per task, kept small so that a failed task is cheap to retry.
BYTES_PER_TASK = 16 << 20

ROW_FIELDS = {
    "sheet_no": pa.int32(),
    "sheet_name": pa.string(),
    "row_no": pa.int32(),
    "cells": pa.list_(pa.string()),
    "status": pa.string(),
    "reason": pa.string(),
}

_ROWS_PER_BATCH = 2048
_SCAN_SCHEMA = pa.schema({"file_id": pa.int64(), "feed": pa.string(), **ROW_FIELDS})


class _SheetNotFoundError(Exception):
    """Raised when a workbook does not contain the requested sheet."""


@dataclass(frozen=True)
class ScanResult:
    """Parsed rows and per-file failures from a workbook scan.

    Attributes:
        rows: ``file_id``, ``feed``, ``sheet_no``, ``sheet_name``, ``row_no`` and raw ``cells``.
        failures: ``file_id``, ``feed``, ``reason`` and ``status`` (``empty``, ``unreadable`` or
            ``no_sheet``) of each failed file. These files are excluded from ``rows``.
    """

    rows: DataFrame
    failures: DataFrame


def _select_sheets(sheet: str | int | None, names: list[str]) -> list[int]:
    matches = [
        index for index, name in enumerate(names) if sheet in (None, index, name)
    ]
    if not matches:
        raise _SheetNotFoundError(f"no sheet {sheet!r} among {names}")
    return matches if sheet is None else matches[:1]


def read_sheets(
    file: dict[str, Any], sheet_selector: Callable[[list[str]], list[int]]
) -> Iterator[dict[str, Any]]:
    """Yield rows from the sheets chosen by ``sheet_selector``. On failure, yield a final row with a ``status``."""
    # Other read errors may be transient, so let them fail the task and trigger a Spark retry.
    try:
        content = file["content"] if "content" in file else read_bytes(file["path"])
    except (FileNotFoundError, PermissionError) as error:
        yield {"status": "unreadable", "reason": f"{type(error).__name__}: {error}"}
        return
    if not content:
        yield {"status": "empty", "reason": "the file has no bytes"}
        return
    try:
        workbook = Workbook(content)
        for sheet_no in sheet_selector(workbook.sheet_names):
            for row_no, cells in workbook.rows(sheet_no):
                yield {
                    "sheet_no": sheet_no,
                    "sheet_name": workbook.sheet_names[sheet_no],
                    "row_no": row_no,
                    "cells": cells,
                }
    except _SheetNotFoundError as error:
        yield {"status": "no_sheet", "reason": str(error)}
    except FORMAT_ERRORS as error:
        yield {"status": "unreadable", "reason": f"{type(error).__name__}: {error}"}


def to_record_batches(
    rows: Iterator[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert ``rows`` to Arrow record batches, keeping only the fields in ``schema``."""
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def scan_workbooks(
    files_df: DataFrame, path: str, feeds: Sequence[Feed] = (), n_bytes: int = 0
) -> ScanResult:
    """Parse workbooks once and write their rows of raw text cells to a new table at ``path``.

    Args:
        files_df: ``file_id`` and either ``content`` or a ``path`` to read it from. If there is a ``feed``
            column, only that feed's sheet is read; otherwise all sheets are read.
        path: Output table path.
        feeds: The feeds referenced in ``files_df``.
        n_bytes: Approximate total size of the files, if known.

    Corrupt files do not fail the task. Rows are streamed out as they are parsed, so rows from a file
    that fails partway through are filtered out afterwards.
    """
    sheet_by_feed = {feed.name: feed.sheet for feed in feeds}

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_records = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        rows = (
            {"file_id": file["file_id"], "feed": file.get("feed"), **row}
            for file in file_records
            for row in read_sheets(
                file, partial(_select_sheets, sheet_by_feed.get(file.get("feed")))
            )
        )
        return to_record_batches(rows, _SCAN_SCHEMA)

    input_columns = [
        name
        for name in files_df.columns
        if name in ("file_id", "feed", "content", "path")
    ]
    # Parsing a workbook takes hundreds of times longer than shuffling it, so repartition evenly across all cores.
    n_tasks = max(
        files_df.sparkSession.sparkContext.defaultParallelism, n_bytes // BYTES_PER_TASK
    )
    repartitioned_df = files_df.select(*input_columns).repartition(n_tasks, "file_id")
    parsed_df = repartitioned_df.mapInArrow(
        scan_partition, from_arrow_schema(_SCAN_SCHEMA)
    )
    scanned_df = write_table(parsed_df, path)
    failures_df = scanned_df.where("status IS NOT NULL").select(
        "file_id", "feed", "status", "reason"
    )
    join_keys = [name for name in input_columns if name in ("file_id", "feed")]
    valid_df = (
        scanned_df.where("status IS NULL")
        .drop("status", "reason")
        .join(failures_df.select(*join_keys), join_keys, "left_anti")
    )
    return ScanResult(valid_df, failures_df)
