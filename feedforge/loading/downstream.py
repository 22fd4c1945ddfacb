"""Publishes stores as external Parquet tables that other tools can query directly."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import FEEDS, IDENTIFIERS, Feed
from feedforge.functions import literal, multiset_fingerprint
from feedforge.functions.signature import typed_row_hashes
from feedforge.loading.stores import DocumentStore
from feedforge.operators.conform import compute_once
from feedforge.operators.grouping import summarize
from feedforge.session import map_concurrently, observe_metrics
from feedforge.sources.filesystem import Folder

# Provenance columns are only needed by the loader.
PROVENANCE_COLUMNS = ("file_id", "row_no")
_FINGERPRINT_AGGREGATES = {
    "n_rows": "count(*)",
    "content": f"to_json({multiset_fingerprint('_hashes')})",
}
# Bloom filters let readers skip row groups when looking up an id, plate, chassis number or provisional plate.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.enabled#doc_id": "true",
    **{f"parquet.bloom.filter.enabled#{name}_norm": "true" for name in IDENTIFIERS},
}
# Holds one manifest per publication, listing the location of every table.
_PUBLICATIONS_DIR = "_publications"


def require_settings(**settings: Any) -> None:
    """Fail fast with a ``ValueError`` listing any empty settings."""
    if missing := [name for name, value in settings.items() if not value]:
        raise ValueError(f"missing settings: {', '.join(missing)}")


def open_existing_store(
    spark: SparkSession, stores_dir: str, feed: Feed
) -> DocumentStore:
    """Open a feed's store under ``stores_dir``.

    Raises:
        FileNotFoundError: If nothing has been loaded into the store.
    """
    store = DocumentStore(spark, f"{stores_dir.rstrip('/')}/{feed.name}")
    if not store.head.parts:
        raise FileNotFoundError(f"there is no store at {store.path}")
    return store


def fingerprint(rows: DataFrame) -> dict[str, Any]:
    """Compute a fingerprint that matches for tables with the same column types and rows, regardless of row order."""
    return (
        summarize(
            compute_once(rows, _hashes=typed_row_hashes(rows.columns)),
            [],
            **_FINGERPRINT_AGGREGATES,
        )
        .first()
        .asDict()
    )


def _write_and_verify(rows: DataFrame, location: str) -> DataFrame:
    hashed_df, observation = observe_metrics(
        compute_once(rows, _hashes=typed_row_hashes(rows.columns)),
        **_FINGERPRINT_AGGREGATES,
    )
    sort_columns = [name for name in ("doc_id", "line_no") if name in rows.columns]
    hashed_df.drop("_hashes").sortWithinPartitions(*sort_columns).write.options(
        **_BLOOM_FILTER_OPTIONS
    ).parquet(location)
    written_df = rows.sparkSession.read.parquet(location)
    if fingerprint(written_df) != observation.get:
        raise RuntimeError(f"the table in {location} does not read back as its store")
    return written_df


def _set_table_location(table: str, location: str, rows: DataFrame) -> None:
    """Point ``table`` at ``location``. Its previous files are retained for in-flight readers."""
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not a publication")
        if spark.table(table).dtypes == rows.dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {literal(location)}")
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, location, "parquet", rows.schema)


def _read_latest_publication(manifest_dir: Folder) -> tuple[int, dict[str, str]]:
    name = manifest_dir.last_name("[0-9]*.json")
    return (
        (int(name.removesuffix(".json")), manifest_dir.read_json(name))
        if name
        else (0, {})
    )


def publish_tables(
    spark: SparkSession,
    stores: str,
    database: str,
    folder: str,
    feeds: Sequence[Feed] = FEEDS,
) -> dict[str, str]:
    """Publish each store's current documents as ``<database>.<feed>``, and an order feed's lines as ``<feed>_lines``.

    Each table is written as plain Parquet to a new directory under ``folder``, then read back and validated
    against its store. The previous publication is replaced only after all tables pass: atomically
    for ``read_published_tables``, and then one table at a time in the catalog.

    Returns:
        The location of each table, for tools that do not share the catalog.
    """
    require_settings(stores=stores, database=database, folder=folder, feeds=feeds)
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is no database name")
    stores_by_feed = {
        feed.name: open_existing_store(spark, stores, feed) for feed in feeds
    }
    readers = {name: store.read for name, store in stores_by_feed.items()}
    readers |= {
        f"{name}_lines": store.lines
        for name, store in stores_by_feed.items()
        if store.has_lines
    }
    root = Folder(spark, folder).uri
    publication_id = uuid.uuid4().hex
    locations = {name: f"{root}/{name}/{publication_id}" for name in readers}
    written_dfs = map_concurrently(
        spark,
        lambda name: _write_and_verify(
            readers[name]().drop(*PROVENANCE_COLUMNS), locations[name]
        ),
        readers,
    )

    manifest_dir = Folder(spark, f"{root}/{_PUBLICATIONS_DIR}")
    version, previous_locations = _read_latest_publication(manifest_dir)
    manifest_dir.publish_json(f"{version + 1:010}.json", previous_locations | locations)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(root)}")
    for name, df in zip(readers, written_dfs):
        _set_table_location(f"{database}.{name}", locations[name], df)
    return locations


def read_published_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read a consistent snapshot of the latest tables published in ``folder``, keyed by name. Requires no catalog.

    Raises:
        FileNotFoundError: If nothing has been published in ``folder``.
    """
    _, locations = _read_latest_publication(
        Folder(spark, f"{folder.rstrip('/')}/{_PUBLICATIONS_DIR}")
    )
    if not locations:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return dict(
        zip(
            locations,
            map_concurrently(
                spark, lambda path: spark.read.parquet(path), locations.values()
            ),
        )
    )
