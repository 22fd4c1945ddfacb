"""Helpers for reading incoming files as a stream and writing its micro-batches to tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedforge.feeds import Feed
from feedforge.operators.routing import accepted_files
from feedforge.sources.archive import Archive
from feedforge.sources.filesystem import Folder
from feedforge.sources.store import AppendTable

_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Inbox:
    """Configuration for a streaming file source.

    Attributes:
        path: Input folder with the same layout as an archive. Defaults to the job's archive.
        files_per_batch: Maximum number of files per micro-batch.
    """

    path: str | None = None
    files_per_batch: int = 1000

    def stream(self, archive: Archive, table: str, schema: str) -> DataFrame:
        """Read a table as a file stream. Files are read in place, regardless of their number."""
        location = Archive(archive.spark, self.path or archive.path).location(table)
        # Use a glob pattern so that the location can be either a folder or a single file.
        pattern = re.sub(r"[][{}*?\\]", r"\\\g<0>", location[:-1]) + f"[{location[-1]}]"
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
            **_NO_FILE_AGE_LIMIT_OPTIONS,
        }
        return (
            archive.spark.readStream.schema(schema).options(**options).parquet(pattern)
        )


def get_accepted_files(listing_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the ID and modification time of a feed's accepted files, for joining with its stream."""
    return accepted_files(listing_df, feed).select("file_id", "modified_time")


def for_each_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "update",
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer. ``process_batch`` must be idempotent, as a restart can replay a batch."""
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(process_batch)
    )


def materialize_stream(
    stream_df: DataFrame, folder: str, mode: str
) -> tuple[DataStreamWriter, DataFrame]:
    """Return a writer that writes each batch to ``relayed`` exactly once, and a stream that reads it back.

    Spark cannot chain a stateful operator on a different key after an update-mode aggregation or a
    stream-stream join. Running a second query on the materialized stream works around this.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job_folder = Folder(batch_df.sparkSession, folder)
        temp_path = f"drafts/{uuid.uuid4().hex}"
        final_path = f"relayed/{batch_id}"
        # A replayed batch must still be evaluated, or Spark will not commit its state.
        batch_df.write.parquet(f"{folder}/{temp_path}")
        if not job_folder.has(final_path):
            job_folder.rename(temp_path, final_path)

    materialized_df = (
        stream_df.sparkSession.readStream.schema(stream_df.schema)
        .options(**_NO_FILE_AGE_LIMIT_OPTIONS)
        .parquet(f"{folder}/relayed/*")
    )
    return for_each_batch(stream_df, folder, process_batch, mode), materialized_df


def is_batch_committed(table: AppendTable, batch_id: int) -> bool:
    """Return whether a previous attempt already committed this batch to the table."""
    return table.head.note.get("batch_id") == batch_id


def append_batch_once(batch_df: DataFrame, path: str, batch_id: int) -> AppendTable:
    """Append a batch to a table idempotently, skipping it if a previous attempt already committed it."""
    table = AppendTable(batch_df.sparkSession, path)
    if not is_batch_committed(table, batch_id):
        table.write(batch_df, {"batch_id": batch_id})
    return table


def run_available_now(writers: DataStreamWriter | Sequence[DataStreamWriter]) -> None:
    """Run the writers sequentially, stopping each once it has processed all available data."""
    for writer in writers if isinstance(writers, Sequence) else [writers]:
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
