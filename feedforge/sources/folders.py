"""List folders of export files on the executors, without reading file contents.

Spark's built-in file source skips empty files, but if the latest export is empty it must be reported
rather than silently replaced by an older one. Folders are therefore listed through Arrow's file systems.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from feedforge.functions import text_array
from feedforge.operators.grouping import union_all
from feedforge.operators.routing import XLSX_MIME_TYPE, XLSX_NAME_PATTERN
from feedforge.session import materialize_and_measure, register_modules_by_value
from feedforge.sources.filesystem import Folder

register_modules_by_value(__name__)

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "kind": pa.string(),
        "size_bytes": pa.int64(),
        "modified_time": pa.timestamp("us", "UTC"),
    }
)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str, str]:
    """Return a location's file system, its path within it, and the prefix that converts paths back to locations."""
    scheme, separator, rest = location.partition("://")
    if not separator or scheme == "file":
        return (
            fs.LocalFileSystem(),
            os.path.abspath(rest if separator else location.removeprefix("file:")),
            "",
        )
    authority, _, path = rest.partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    fs_path = f"{root.rstrip('/')}/{path}".rstrip("/")
    return filesystem, fs_path, location.rstrip("/").removesuffix(fs_path)


def read_bytes(location: str) -> bytes:
    """Read a file's contents as bytes."""
    filesystem, path, _ = _resolve_filesystem(location)
    with filesystem.open_input_file(path) as source:
        return source.read()


def walk_files(location: str) -> Iterator[dict[str, Any]]:
    """Recursively yield each file's ``path``, ``file_name``, ``modified_time`` and ``size_bytes``."""
    filesystem, path, prefix = _resolve_filesystem(location)
    for info in filesystem.get_file_info(fs.FileSelector(path)):
        if info.is_file:
            metadata = {
                "file_name": info.base_name,
                "modified_time": info.mtime,
                "size_bytes": info.size,
            }
            yield {"path": prefix + info.path, **metadata}
        elif info.type == fs.FileType.Directory:
            yield from walk_files(prefix + info.path)


def _entries(locations: DataFrame, children: bool) -> DataFrame:
    """Return file system metadata for each location, or for its direct children if ``children`` is true."""

    def stat_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location in batch.column("path").to_pylist():
                filesystem, path, prefix = _resolve_filesystem(location)
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(path) if children else [path]
                )
                columns = [
                    [prefix + info.path for info in file_infos],
                    [info.type.name for info in file_infos],
                    [info.size for info in file_infos],
                    [info.mtime for info in file_infos],
                ]
                yield pa.record_batch(columns, schema=_ENTRY_SCHEMA)

    n_tasks = locations.sparkSession.sparkContext.defaultParallelism
    return (
        locations.select("path")
        .repartition(n_tasks, "path")
        .mapInArrow(stat_paths, from_arrow_schema(_ENTRY_SCHEMA))
    )


def list_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """List the given files and, recursively, all files in the given folders.

    Each level of the tree is listed in parallel across executors. ``folder_id`` is the path of a file's
    parent folder, ``file_id`` is a hash of its ``path``, and the MIME type is inferred from its extension.
    Locations without a scheme resolve to Spark's default file system.

    Raises:
        FileNotFoundError: If a location does not exist.
    """
    uris = [Folder(spark, location).uri for location in locations]
    level_paths = spark.range(1, numPartitions=1).selectExpr(
        f"explode({text_array(uris)}) AS path"
    )
    file_dfs = []
    while True:
        entries, metrics = materialize_and_measure(
            _entries(level_paths, children=bool(file_dfs)),
            n_folders="count_if(kind = 'Directory')",
            missing="min(IF(kind = 'NotFound', path, NULL))",
        )
        if metrics["missing"]:
            raise FileNotFoundError(f"no such file or folder: {metrics['missing']}")
        file_dfs.append(entries.where("kind = 'File'"))
        if not metrics["n_folders"]:
            break
        level_paths = entries.where("kind = 'Directory'")

    listing = (
        union_all(file_dfs).dropDuplicates(["path"])
        if len(locations) > 1
        else union_all(file_dfs)
    )
    return listing.selectExpr(
        "xxhash64(path) AS file_id",
        "regexp_replace(path, '/[^/]*$', '') AS folder_id",
        "substring_index(path, '/', -1) AS file_name",
        f"IF(path RLIKE r'{XLSX_NAME_PATTERN}', '{XLSX_MIME_TYPE}', 'application/octet-stream') AS mime_type",
        "modified_time",
        "size_bytes",
        "false AS trashed",
        "path",
    )
