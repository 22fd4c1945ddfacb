"""Exports stores as JSON Lines, ready for import into a document database."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import FEEDS, Feed
from feedforge.functions import instant
from feedforge.loading.documents import DOCUMENT_SPECS
from feedforge.loading.downstream import (
    PROVENANCE_COLUMNS,
    open_existing_store,
    fingerprint,
    require_settings,
)
from feedforge.loading.mirror import get_changes_since
from feedforge.loading.stores import DocumentStore
from feedforge.operators.key_filter import KeyBloomFilter
from feedforge.operators.nest import LineLayout
from feedforge.session import map_concurrently
from feedforge.sources.json_lines import export_documents
from feedforge.sources.order_json import (
    digest_orders,
    build_order_envelopes,
    write_orders,
)
from feedforge.sources.shelf import AtomicSwapStore


def _export_orders(
    store: DocumentStore, orders: DataFrame, layout: LineLayout, path: str
) -> DataFrame:
    write_orders(store.whole_orders(build_order_envelopes(orders)), layout.fields, path)
    digests = digest_orders(store.spark, path, layout.fields)
    expected_df = orders.selectExpr(
        "doc_id", "n_lines", f"{layout.signature} AS lines_hash"
    )
    if fingerprint(digests.select(*expected_df.columns)) != fingerprint(expected_df):
        raise RuntimeError(
            f"the files in {path} do not hold each order of {store.path} once, with its signed lines"
        )
    return digests


def export_stores(
    spark: SparkSession,
    stores: str,
    target: str,
    feeds: Sequence[Feed] = FEEDS,
    since: datetime | None = None,
) -> dict[str, DataFrame]:
    """Write each store to ``<target>/<feed>`` as one JSON object per document. Orders include all their ``lines``.

    The files are staged, read back and validated against their store, and replace the previous export only
    after all feeds pass. Null fields are omitted for feeds in which nulls do not overwrite stored values.

    Args:
        spark: The Spark session.
        stores: The directory containing the stores.
        target: The output directory.
        feeds: The feeds to export; previous exports of other feeds are retained.
        since: If set, only documents written at or after this time are exported, and
            the ids of purged documents are written to ``<target>/<feed>_deleted``.

    Returns:
        For each order feed, the ``digest_orders`` result for its exported files.
    """
    require_settings(stores=stores, target=target, feeds=feeds)
    stores_by_feed = {
        feed.name: open_existing_store(spark, stores, feed) for feed in feeds
    }
    target_store = AtomicSwapStore(spark, target)
    staging_dir = target_store.draft()

    def export_feed(name: str) -> DataFrame | None:
        store = stores_by_feed[name]
        spec = DOCUMENT_SPECS[name]
        documents = store.read().drop(*PROVENANCE_COLUMNS)
        if since:
            documents = documents.where(f"updated_at >= {instant(since)}")
            deleted_df = get_changes_since(store, since).where("operation = 'delete'")
            export_documents(
                deleted_df.select("doc_id"), f"{staging_dir}/{name}_deleted"
            )
        if store.has_lines:
            source_store = (
                store.narrowed(KeyBloomFilter(documents.select("doc_id")))
                if since
                else store
            )
            return _export_orders(
                source_store, documents, spec.layout, f"{staging_dir}/{name}"
            )
        export_documents(
            documents, f"{staging_dir}/{name}", keep_nulls=spec.policy.nulls == "erase"
        )
        return None

    digests = dict(
        zip(stores_by_feed, map_concurrently(spark, export_feed, stores_by_feed))
    )
    target_store.install(staging_dir, (f"{name}_deleted" for name in stores_by_feed))
    return {name: df for name, df in digests.items() if df is not None}
