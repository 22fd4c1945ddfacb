"""Plain partitioned Parquet tables of documents, where a change rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedforge.functions import utc_day
from feedforge.operators.grouping import union_all
from feedforge.operators.key_filter import KeyBloomFilter
from feedforge.operators.merge import ACTION_COUNTS, KEY, MergePolicy, merge_changes
from feedforge.operators.skew import skew_aware_lookup
from feedforge.session import materialize_and_measure
from feedforge.sources.shelf import AtomicSwapStore

PARTITION = "written_on"


class DocumentTable:
    """A table of documents or their line items, with ``doc_id`` and ``updated_at``, readable by any Parquet reader.

    Rows are partitioned by ``written_on``, the UTC date of ``updated_at`` (1970-01-01 if null). An updated
    document moves to the partition of its run, so frequently updated documents cluster in recent
    partitions and stable ones are rarely rewritten.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._shelf = AtomicSwapStore(spark, path)

    @property
    def note(self) -> Mapping[str, Any]:
        """The metadata recorded with the latest commit."""
        return self._shelf.note

    def _partitioned(self) -> DataFrame:
        return self.spark.read.schema(
            f"{self.note['schema']}, {PARTITION} DATE"
        ).parquet(self._shelf.path)

    def read(self) -> DataFrame | None:
        """Return all rows, or None if the table has never been written."""
        return self._partitioned().drop(PARTITION) if self.note else None

    def replace_documents(self, ids: DataFrame, rows: DataFrame, **note: Any) -> None:
        """Delete all rows of the documents in ``ids`` and insert ``rows``, which must belong to those documents.

        This is idempotent. Only IDs are read from unaffected partitions. Retained rows are copied
        without a shuffle, except for the few Bloom filter false positives.
        """
        dfs = [
            rows.selectExpr(
                "*",
                f"coalesce({utc_day('updated_at')}, DATE'1970-01-01') AS {PARTITION}",
            )
        ]
        days = []
        if self._shelf.names:
            table, ids = self._partitioned(), ids.select(KEY)
            bloom_filter = KeyBloomFilter(ids)
            deletes = (
                bloom_filter(table)
                .select(KEY, PARTITION)
                .distinct()
                .join(ids.hint("merge"), KEY, "left_semi")
            )
            affected_partitions = (
                deletes.select(PARTITION).union(dfs[0].select(PARTITION)).distinct()
            )
            days = [day for (day,) in affected_partitions.collect()]
            old_df = table.where(table[PARTITION].isin(days))
            false_positives = skew_aware_lookup(
                bloom_filter(old_df), ids, [KEY], ", ".join(old_df.columns), "left_anti"
            )
            dfs = [bloom_filter.others(old_df), false_positives, *dfs]
        output_df = union_all(dfs)
        staging_path = self._shelf.draft()
        output_df.write.partitionBy(PARTITION).parquet(staging_path)
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in output_df.dtypes if name != PARTITION
        )
        self._shelf.install(
            staging_path,
            (f"{PARTITION}={day}" for day in days),
            {**note, "schema": schema},
        )

    def upsert(
        self, batch: DataFrame, policy: MergePolicy, now: datetime
    ) -> dict[str, int]:
        """Upsert ``batch`` using ``merge_changes`` and return counts per action. Skip the write if nothing changed."""
        batch, metrics = materialize_and_measure(batch, n_keys="count(*)")
        existing_df = (
            KeyBloomFilter(batch.select(KEY), metrics["n_keys"])(self.read())
            if self.note
            else None
        )
        merged_df, counts = materialize_and_measure(
            merge_changes(existing_df, batch, policy, now), **ACTION_COUNTS
        )
        if counts["inserted"] or counts["updated"] or existing_df is None:
            changed_df = merged_df.where("action <> 'skipped'").drop("action", "is_new")
            self.replace_documents(changed_df, changed_df)
        return counts
