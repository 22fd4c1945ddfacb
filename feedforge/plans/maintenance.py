"""Jobs that repair, rebuild and export stores."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import CLAIMS, REPLACEMENTS, SERVICE
from feedforge.functions import content_signature
from feedforge.loading import DocumentStore
from feedforge.loading.documents import CONTRACT_SIGNATURE, SERVICE_ORDERS
from feedforge.operators import merge
from feedforge.operators.conform import compute_once, with_columns
from feedforge.operators.grouping import (
    NEWEST_FILE_RANK,
    last_per_key,
    last_value,
    lookup,
    summarize,
)
from feedforge.plans.shaping import build_archived_documents
from feedforge.session import (
    resolve_job_folder,
    materialize,
    observe_metrics,
    write_table,
)
from feedforge.sources.archive import Archive
from feedforge.sources.json_lines import export_documents

log = logging.getLogger(__name__)

_LAST_WRITE_TIME_EXPR = "max(IF(written, modified_time, NULL))"


def duplicate_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Return the plates that have more than one document ID in the legacy contract store."""
    return merge.duplicate_keys(Archive(spark, archive).stored_contracts, "imm_norm")


def purge_superseded(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the legacy store with only the latest contract per plate, and return the purged contracts."""
    stored = Archive(spark, archive).stored_contracts
    flagged = merge.mark_superseded(stored, "imm_norm", "date_fin_cp")
    observed, observation = observe_metrics(flagged, n_removed="count_if(superseded)")
    observed.where("NOT superseded").selectExpr(*stored.columns).write.parquet(
        resolve_job_folder(spark, "purged", output)
    )
    log.info("removed %d superseded contracts", observation.get["n_removed"])
    return flagged.where("superseded").select(
        "doc_id", "imm_norm", "date_fin_cp", "kept_doc_id", "n_stored"
    )


def resign_stored_contracts(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the legacy store with recomputed signatures, so that loads skip unchanged contracts."""
    stored = Archive(spark, archive).stored_contracts
    signature_expr = content_signature(f"struct({', '.join(CONTRACT_SIGNATURE)})")
    with_signatures = compute_once(stored, doc_sig=signature_expr, old_sig="doc_sig")
    with_signatures.selectExpr(*stored.columns).write.parquet(
        resolve_job_folder(spark, "resigned", output)
    )
    state_expr = "CASE WHEN old_sig IS NULL THEN 'missing' WHEN old_sig = doc_sig THEN 'equal' ELSE 'different' END"
    return with_signatures.selectExpr(
        "doc_id", "doc_sig", f"{state_expr} AS previous_state"
    )


def backfill_service_orders(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Rebuild the service-order store as if every export had been loaded on arrival.

    Signatures are computed for all files at once, and each order's write times are derived from its
    signature history without replaying runs. An order's last write has the same signature, and hence
    the same line items, as its latest version. Only those lines are kept, and none is shuffled twice.
    Returns each order's last write with its update and skip counts.
    """
    tables = Archive(spark, archive)
    lines = SERVICE_ORDERS.usable_lines(tables.raw(SERVICE), SERVICE)
    versions = materialize(
        lookup(SERVICE_ORDERS.weigh(lines, SERVICE), tables.files(SERVICE), ["file_id"])
    )
    latest_files = last_per_key(versions, ["nds_ds"], NEWEST_FILE_RANK).selectExpr(
        "nds_ds AS doc_id", "file_id AS newest_file"
    )
    batch = SERVICE_ORDERS.prepare_weighed(
        lines, versions, SERVICE, per_file=True
    ).build(latest_files)
    pruned = with_columns(
        batch.carriers, lines="IF(file_id = newest_file, lines, array())"
    ).drop("newest_file")
    orders = replace(batch, carriers=pruned).staged()
    history = merge.mark_writes(
        orders.documents.select("doc_id", *NEWEST_FILE_RANK, "lines_sig"), "lines_sig"
    )
    last_writes = summarize(
        history,
        ["doc_id"],
        file_id=last_value(
            "IF(written, file_id, NULL)", f"struct({', '.join(NEWEST_FILE_RANK)})"
        ),
        created_at="min(modified_time)",
        updated_at=_LAST_WRITE_TIME_EXPR,
        n_updated="count_if(written) - 1",
        n_skipped="count_if(NOT written)",
    )
    last_writes = write_table(last_writes, resolve_job_folder(spark, "order-writes"))
    timestamped = orders.documents.drop("absent", "modified_time").join(
        last_writes, ["file_id", "doc_id"]
    )

    store = DocumentStore(
        spark, f"{resolve_job_folder(spark, 'stores', output)}/{SERVICE.name}"
    )
    count_columns = ("n_updated", "n_skipped")
    store.replace(store.stage_orders(timestamped.drop(*count_columns), orders.lines))
    rebuilt = store.read().join(last_writes.select("doc_id", *count_columns), "doc_id")
    return rebuilt.select(
        "doc_id",
        "file_id",
        "vehicle_id",
        "n_lines",
        "lines_sig",
        *merge.TIMESTAMP_COLUMNS,
        *count_columns,
    )


def backfill_accident_claims(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Rebuild the claims store from all exports; ``carried_over`` lists the columns filled from older exports."""
    versions = build_archived_documents(
        Archive(spark, archive), CLAIMS, per_file=True
    ).documents.drop("absent")
    patched = merge.patch_versions(
        merge.mark_writes(versions, "doc_sig"),
        "doc_id",
        CLAIMS.columns,
        n_versions="count(*)",
        **dict.fromkeys(merge.TIMESTAMP_COLUMNS, _LAST_WRITE_TIME_EXPR),
    )
    rebuilt = write_table(
        patched.drop("modified_time", "written"),
        resolve_job_folder(spark, "claim-versions"),
    )
    store = DocumentStore(
        spark, f"{resolve_job_folder(spark, 'stores', output)}/{CLAIMS.name}"
    )
    store.replace(rebuilt.drop("n_versions", "carried_over"))
    return rebuilt.selectExpr("doc_id", *CLAIMS.columns, "n_versions", "carried_over")


def sparse_document_export(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Export the current loans as JSON Lines, omitting null fields, and read the exported documents back."""
    loans = Archive(spark, archive).current_rows(
        REPLACEMENTS, *REPLACEMENTS.columns, "imm_norm"
    )
    documents = loans.where("imm_norm IS NOT NULL").selectExpr(
        "reference_rl AS doc_id",
        *REPLACEMENTS.columns,
        "imm_norm",
        "imm_norm AS vehicle_id",
    )
    exported = export_documents(
        documents, resolve_job_folder(spark, "loan-documents", output), keep_nulls=False
    )
    return exported.selectExpr(
        "_id AS doc_id", "doc_json", "size(json_object_keys(doc_json)) AS n_fields"
    )
