"""The archive: a folder of Parquet tables containing the file listing and the raw rows of every export."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.feeds import FEEDS, Feed
from feedforge.functions import utc_day
from feedforge.operators import current
from feedforge.operators.grouping import lookup, summarize
from feedforge.operators.routing import accepted_files
from feedforge.operators.skew import skew_aware_lookup
from feedforge.session import map_concurrently, materialize_and_measure
from feedforge.sources.filesystem import Folder

# Optional partition column for feed tables: the UTC modification date of the row's source file.
EXPORT_DAY = "export_day"
# Broadcast metadata for up to this many files (about 40 bytes each) to avoid shuffling their content.
MAX_BROADCAST_FILES = 1_000_000

LISTING_SCHEMA = (
    "file_id bigint, folder_id bigint, file_name string, mime_type string, modified_time timestamp, "
    "size_bytes bigint, trashed boolean"
)
SHEET_SCHEMA = "file_id bigint, row_no int, cells array<string>"
WORKBOOK_SCHEMA = "file_id bigint, content binary"
STORED_CONTRACT_SCHEMA = (
    "doc_id string, imm string, vin string, ww string, client string, date_debut_cp string, modele_long string, "
    "date_fin_cp string, imm_norm string, vin_norm string, ww_norm string, doc_sig string, remark string, "
    "created_at timestamp, updated_at timestamp"
)


class Archive:
    """Reads the tables under ``path`` with their declared schemas.

    An archive contains ``export_files`` (the file listing), one raw table per feed, ``sheet_rows`` (sheets
    whose headers are not mapped yet), ``workbooks`` (XLSX content) and ``stored_contracts`` (a
    legacy store), each as ``<name>.parquet``. Only the tables that a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not path:
            raise ValueError("missing setting: the archive's path")
        self.spark = spark
        self.path = path.rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        self._stored_columns: dict[str, list[str]] = {}

    def location(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def table(self, name: str, schema: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.schema(schema).parquet(
                self.location(name)
            )
        return self._tables[name]

    @cached_property
    def listing(self) -> DataFrame:
        return self.table("export_files", LISTING_SCHEMA)

    @cached_property
    def sheets(self) -> DataFrame:
        return self.table("sheet_rows", SHEET_SCHEMA)

    @cached_property
    def workbooks(self) -> DataFrame:
        return self.table("workbooks", WORKBOOK_SCHEMA)

    @cached_property
    def stored_contracts(self) -> DataFrame:
        return self.table("stored_contracts", STORED_CONTRACT_SCHEMA)

    def raw(self, feed: Feed) -> DataFrame:
        """Return a feed's raw rows from all files, as exported."""
        raw_df = self.table(feed.table, feed.schema)
        return raw_df.drop(EXPORT_DAY) if EXPORT_DAY in raw_df.columns else raw_df

    def raw_in(
        self, feed: Feed, files_df: DataFrame, broadcast: bool = False
    ) -> DataFrame:
        """Return the given files' raw rows joined with ``files_df``, which must include ``modified_time``.

        For a partitioned table, only those files' partitions are read. Even many files span few distinct
        dates, and broadcasting the dates triggers dynamic partition pruning. Set ``broadcast`` only
        when ``files_df`` has been counted and is small enough to broadcast as well.
        """
        raw_df = self.table(feed.table, feed.schema)
        if EXPORT_DAY in raw_df.columns:
            file_days_df = files_df.selectExpr(
                f"{utc_day('modified_time')} AS {EXPORT_DAY}"
            )
            # Dynamic partition pruning only applies if the other side of the join has a filter.
            distinct_days_df = summarize(
                file_days_df, [EXPORT_DAY], n="count(*)"
            ).where("n > 0")
            raw_df = raw_df.join(
                F.broadcast(distinct_days_df), EXPORT_DAY, "left_semi"
            ).drop(EXPORT_DAY)
        else:
            raw_df = self.raw(feed)
        return (
            raw_df.join(F.broadcast(files_df), "file_id")
            if broadcast
            else lookup(raw_df, files_df, ["file_id"])
        )

    def partitioned_copy(self, path: str, feeds: Sequence[Feed] = FEEDS) -> Archive:
        """Write a new archive for loading ``feeds``, with the feed tables partitioned by ``export_day``.

        Rows from files missing from the listing go to the null partition. Rows appended later must
        be written to the partition that matches their file's modification date in the listing.
        """
        target = Archive(self.spark, path)
        file_days_df = self.listing.selectExpr(
            "file_id", f"{utc_day('modified_time')} AS {EXPORT_DAY}"
        )

        def write_feed_table(feed: Feed) -> None:
            raw_df = self.raw(feed)
            feed_files_df = file_days_df.join(
                raw_df.select("file_id").distinct(), "file_id", "left_semi"
            )
            day_lookup_df, metrics = materialize_and_measure(
                feed_files_df, n_files="count(*)"
            )
            if metrics["n_files"] <= MAX_BROADCAST_FILES:
                joined_df = raw_df.join(F.broadcast(day_lookup_df), "file_id", "left")
            else:
                joined_df = skew_aware_lookup(
                    raw_df, day_lookup_df, ["file_id"], "row_no", "left"
                )
            # Columns missing from the source table must stay missing, or loads would treat them as blank values.
            output_df = joined_df.drop(*self.absent_columns(feed)).hint(
                "rebalance", EXPORT_DAY
            )
            sorted_df = output_df.sortWithinPartitions(EXPORT_DAY, "file_id", "row_no")
            # An empty partitioned write produces no data files, so the schema would be lost.
            partition_cols = [] if self.raw(feed).isEmpty() else [EXPORT_DAY]
            sorted_df.write.partitionBy(*partition_cols).parquet(
                target.location(feed.table)
            )

        map_concurrently(self.spark, write_feed_table, feeds)
        if Folder(self.spark, self.path).has("stored_contracts.parquet"):
            self.stored_contracts.write.parquet(target.location("stored_contracts"))
        self.listing.write.parquet(target.location("export_files"))
        return target

    def absent_columns(self, feed: Feed) -> list[str]:
        """Return the feed's columns that are missing from its table's stored schema."""
        if feed.table not in self._stored_columns:
            self._stored_columns[feed.table] = self.spark.read.parquet(
                self.location(feed.table)
            ).columns
        return [
            name
            for name in feed.columns
            if name not in self._stored_columns[feed.table]
        ]

    def files(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the ``file_id``, ``modified_time`` and ``columns`` of a feed's accepted files."""
        return accepted_files(self.listing, feed).selectExpr(
            "file_id", "modified_time", *columns
        )

    def accepted_rows(self, feed: Feed, *columns: str) -> DataFrame:
        """Return rows from all accepted files, including superseded ones, with ``columns`` parsed by type."""
        return current.read_file_rows(self.raw(feed), self.files(feed), feed, columns)

    def current_rows(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the current rows, with the feed's record key and ``columns`` parsed by type."""
        return current.current_rows(self.raw(feed), self.files(feed), feed, columns)

    def orders(self, feed: Feed, *columns: str, **aggregates: str) -> DataFrame:
        """Return one row per order, with ``aggregates`` computed over ``columns`` of its current lines."""
        return current.aggregate_current_orders(
            self.raw(feed), self.files(feed), feed, columns, **aggregates
        )
