"""Row history for a stream, partitioned so that each batch reads only the buckets it can affect."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from feedforge.operators.grouping import summarize, union_all
from feedforge.sources.filesystem import Folder

_ROWS_PER_FILE = 1_000_000


class HistoryTable:
    """A deduplicated Parquet table partitioned by ``bucket``. Creating an instance appends one batch.

    Each row is stored with its batch ID, which makes retries idempotent: a replayed batch appends only
    the missing rows and reports the same rows as new.

    Args:
        rows: The batch's rows. This DataFrame is evaluated twice.
        path: Table path.
        key: Non-null columns that form the deduplication key.
        bucket: Integer partition expression, which must be equal for rows with the same ``key``. Keep its
            cardinality low: each value is a folder, and every batch containing that value adds a file to it.
        batch_id: Micro-batch ID.

    Attributes:
        new: Rows not seen in any earlier batch.
        buckets: Buckets present in this batch.
    """

    def __init__(
        self, rows: DataFrame, path: str, key: Sequence[str], bucket: str, batch_id: int
    ) -> None:
        self._folder = Folder(rows.sparkSession, path)
        self._columns = rows.columns
        key_sql = ", ".join(key)
        self._arrived = rows.selectExpr("*", f"{batch_id}L AS batch_id")
        bucket_expr = f"bigint({bucket})"
        buckets, n_rows = summarize(
            rows, [], buckets=f"collect_set({bucket_expr})", n_rows="count(*)"
        ).first()
        self.buckets: list[int] = sorted(buckets)

        # Use a single shuffle and sort to deduplicate, exclude existing rows and partition the output files.
        existing_df = self._scan(self.buckets).selectExpr(
            *key, "bucket", "true AS _is_stored"
        )
        incoming_df = self._arrived.selectExpr(
            "*", f"{bucket_expr} AS bucket", "false AS _is_stored"
        )
        files_per_bucket = n_rows // (_ROWS_PER_FILE * max(len(buckets), 1)) + 1
        combined_df = union_all([incoming_df, existing_df]).selectExpr(
            "*", f"pmod(xxhash64({key_sql}), {files_per_bucket}) AS _file_no"
        )
        row_number_expr = f"row_number() OVER (PARTITION BY bucket, _file_no, {key_sql} ORDER BY _is_stored DESC) AS _copy"
        inserts_df = (
            combined_df.repartition("bucket", "_file_no")
            .selectExpr("*", row_number_expr)
            .where("_copy = 1 AND NOT _is_stored")
        )
        inserts_df.select(*self._arrived.columns, "bucket").write.mode(
            "append"
        ).partitionBy("bucket").parquet(path)
        self.new = (
            self._scan(self.buckets)
            .where(f"batch_id = {batch_id}")
            .select(*self._columns)
        )

    def read(self, buckets: Iterable[int]) -> DataFrame:
        """Read all rows in the given buckets, including the current batch, without listing other partitions."""
        return self._scan(buckets).select(*self._columns)

    def _scan(self, buckets: Iterable[int]) -> DataFrame:
        partition_dirs = filter(
            self._folder.has, (f"bucket={bucket}" for bucket in sorted(set(buckets)))
        )
        paths = [f"{self._folder.path}/{name}" for name in partition_dirs]
        template_df = self._arrived.selectExpr("*", "0L AS bucket")
        reader = template_df.sparkSession.read.schema(template_df.schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths) if paths else template_df.limit(0)
