"""A Spark data source for querying a folder tree of XLSX files without ingesting them first.

Filters on file path, name or modification time prune which workbooks are opened, and filters on sheet
columns prune which sheets are parsed. Each task reads its own files, so file contents are never shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from feedforge.session import register_modules_by_value
from feedforge.sources.filesystem import Folder
from feedforge.sources.folders import walk_files
from feedforge.sources.workbooks import (
    ROW_FIELDS,
    BYTES_PER_TASK,
    to_record_batches,
    read_sheets,
)

register_modules_by_value(__name__)

_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_name": pa.string(),
        "modified_time": pa.timestamp("us", "UTC"),
        **ROW_FIELDS,
    }
)
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def _evaluate_filter(
    predicate: datasource.Filter, metadata: Mapping[str, Any]
) -> bool | None:
    """Evaluate ``predicate`` against file or sheet ``metadata``. Return None if the result cannot be determined."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, metadata)
        return None if child_result is None else not child_result
    if type(predicate) in _FILTER_OPERATORS and predicate.attribute[0] in metadata:
        return _FILTER_OPERATORS[type(predicate)](
            metadata[predicate.attribute[0]], predicate.value
        )
    return None


@dataclass
class _WorkbookPartition(datasource.InputPartition):
    """The workbooks assigned to one task."""

    files: list[dict[str, Any]]
    n_bytes: int = 0


class _WorkbookReader(datasource.DataSourceReader):
    def __init__(self, root_path: str, min_tasks: int) -> None:
        self._tree = root_path
        self._min_tasks = min_tasks
        self._conditions = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Store the filters for pruning only, and return them all so Spark still applies them after the scan."""
        self._conditions = list(filters)
        return filters

    def _may_match(self, **metadata: Any) -> bool:
        return all(
            _evaluate_filter(predicate, metadata) is not False
            for predicate in self._conditions
        )

    def partitions(self) -> list[_WorkbookPartition]:
        """Group the matching workbooks into partitions of roughly equal size to keep all cores busy."""
        workbooks = (
            file
            for file in walk_files(self._tree)
            if file["file_name"].lower().endswith(".xlsx")
        )
        files = [file for file in workbooks if self._may_match(**file)]
        target_bytes = min(
            sum(file["size_bytes"] for file in files) // self._min_tasks, BYTES_PER_TASK
        )
        partitions = [_WorkbookPartition([])]
        for file in files:
            if partitions[-1].n_bytes > target_bytes:
                partitions.append(_WorkbookPartition([]))
            partitions[-1].files.append(file)
            partitions[-1].n_bytes += file["size_bytes"]
        return partitions

    def _sheets(self, file: Mapping[str, Any], sheet_names: list[str]) -> list[int]:
        return [
            i
            for i, name in enumerate(sheet_names)
            if self._may_match(**file, sheet_no=i, sheet_name=name)
        ]

    def read(self, partition: _WorkbookPartition) -> Iterator[pa.RecordBatch]:
        rows = (
            {**file, **row}
            for file in partition.files
            for row in read_sheets(file, partial(self._sheets, file))
        )
        return to_record_batches(rows, _SCHEMA)


class _WorkbookSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "feedforge_workbooks"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> _WorkbookReader:
        return _WorkbookReader(self.options["path"], int(self.options["min_tasks"]))


def read_workbooks(
    spark: SparkSession, root_path: str, where: str = "true"
) -> DataFrame:
    """Recursively read the XLSX files under ``root_path`` and return the sheet rows that match a SQL predicate.

    Rows have ``path``, ``file_name``, ``modified_time``, ``sheet_no``, ``sheet_name``, ``row_no`` and raw
    ``cells``. An empty or corrupt file does not fail the task: it yields any readable rows, followed by
    an error row with no sheet, whose ``status`` and ``reason`` describe the problem.

    Only ``where`` is pushed down. Spark keeps one set of pushed filters per loaded Python data source, so
    two different filters on the result would otherwise prune each other's rows.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(_WorkbookSource)
    reader = spark.read.format(_WorkbookSource.name()).option(
        "min_tasks", spark.sparkContext.defaultParallelism
    )
    return (
        reader.load(Folder(spark, root_path).uri)
        .where(where)
        .selectExpr("inline(array(struct(*)))")
    )
