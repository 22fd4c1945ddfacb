"""Ad hoc SQL queries over an archive's raw tables, using the same cell-cleaning functions as the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import FEEDS
from feedforge.functions.columns import register_functions
from feedforge.operators.routing import route_files
from feedforge.sources.archive import Archive
from feedforge.sources.filesystem import Folder

EXPORT_SUMMARY_SQL = """
WITH lines AS (
    SELECT file_id, clean_text(nds_ds) AS order_no, plate_key(clean_text(imm)) AS plate,
           normalize_date(clean_text(date_ds)) AS day, read_number(clean_text(mt_ht_ds)) AS amount
    FROM fleet_lines
), exports AS (
    SELECT file_id, count(*) AS n_lines, count(DISTINCT order_no) AS n_orders, count(DISTINCT plate) AS n_vehicles,
           min(day) AS first_day, max(day) AS last_day, max(amount) AS largest_amount
    FROM lines
    GROUP BY file_id
)
SELECT folder_id, exports.* FROM exports JOIN accepted_files USING (file_id) WHERE feed = 'fleet'
"""


def run_query(tables: Archive, statement: str) -> DataFrame:
    """Run a SQL statement against temp views of the archive, with the cell-cleaning functions registered.

    The views are ``export_files``, ``accepted_files`` (the listing with each file's ``feed``) and the raw feed
    tables present in the archive. They are created in a separate session to avoid replacing the caller's views.
    """
    spark = tables.spark.newSession()
    session_tables = Archive(spark, tables.path)
    folder = Folder(spark, tables.path)
    views = {
        feed.table: session_tables.raw(feed)
        for feed in FEEDS
        if folder.has(f"{feed.table}.parquet")
    }
    for name, df in {
        "export_files": session_tables.listing,
        "accepted_files": route_files(session_tables.listing, FEEDS),
        **views,
    }.items():
        df.createOrReplaceTempView(name)
    register_functions(spark)
    return spark.sql(statement)


def fleet_export_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Return each fleet export's line, order and vehicle counts, work date range and largest amount."""
    return run_query(Archive(spark, archive), EXPORT_SUMMARY_SQL)
