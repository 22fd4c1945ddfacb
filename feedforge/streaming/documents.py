"""Streaming jobs that maintain document stores and handle out-of-order files and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from feedforge.feeds import CLAIMS, REPLACEMENTS, SERVICE
from feedforge.functions import literal
from feedforge.loading import DocumentStore
from feedforge.loading.documents import LATEST_CLAIMS, SERVICE_ORDERS
from feedforge.operators.current import read_file_rows
from feedforge.operators.grouping import (
    FIRST_ROW_RANK,
    NEWEST_FILE_RANK,
    last_per_key,
    lookup,
    summarize,
    union_all,
)
from feedforge.operators.merge import patch_versions
from feedforge.session import resolve_job_folder, materialize
from feedforge.sources.archive import Archive
from feedforge.sources.filesystem import Folder
from feedforge.sources.store import KeyedStore
from feedforge.streaming.batches import (
    Inbox,
    run_available_now,
    get_accepted_files,
    for_each_batch,
)
from feedforge.streaming.history import HistoryTable
from feedforge.streaming.state import collect_versions

LOAN_FIELDS = (
    "imm_norm",
    "date_rl",
    "date_debut_rl",
    "date_fin_rl",
    "nbr_jours_rl",
    "motif_rl",
)
# Number of buckets in the service line log, independent of the number of exports.
NUM_LINE_BUCKETS = 32


def _get_line_bucket_expr(job_folder: Folder) -> str:
    """Return the line log's bucket expression. Existing logs keep their layout (``file_id`` if none is recorded)."""
    if not job_folder.has("lines.json"):
        if job_folder.has("lines"):
            return "file_id"
        job_folder.publish_json("lines.json", {"n_buckets": NUM_LINE_BUCKETS})
    return f"pmod(xxhash64(file_id), {job_folder.read_json('lines.json')['n_buckets']})"


def build_service_orders_writer(
    stream_df: DataFrame, listing_df: DataFrame, folder: str
) -> DataStreamWriter:
    """Build a writer that upserts each order's document, built from its latest file, into ``orders``.

    The state tracks the latest file per order. An order's lines can span multiple batches, so they are
    logged in ``lines``. Each batch reads only the log buckets containing its files, and rebuilds the
    orders that gained lines in their latest file. It never reads the document store.
    """
    valid_lines_df = SERVICE_ORDERS.usable_lines(
        lookup(stream_df, get_accepted_files(listing_df, SERVICE), ["file_id"]), SERVICE
    )
    latest_files_df = summarize(
        valid_lines_df, ["nds_ds"], newest=f"max(struct({', '.join(NEWEST_FILE_RANK)}))"
    )
    version_key = ["file_id", "nds_ds"]
    bucket_expr = _get_line_bucket_expr(Folder(stream_df.sparkSession, folder))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        incoming_df = materialized_df.where("newest IS NULL").drop("newest")
        log = HistoryTable(
            incoming_df, f"{folder}/lines", ["file_id", "row_no"], bucket_expr, batch_id
        )
        latest_versions_df = materialized_df.where("newest IS NOT NULL").select(
            "nds_ds", "newest.*"
        )
        changed_orders_df = latest_versions_df.join(
            log.new.select(*version_key).distinct(), version_key
        )
        lines_df = log.read(log.buckets)
        weights_df = SERVICE_ORDERS.weigh(lines_df, SERVICE).join(
            changed_orders_df, version_key
        )
        orders = SERVICE_ORDERS.nest(
            lines_df, weights_df, SERVICE, per_file=True, sift=True
        ).staged()
        store = DocumentStore(batch_df.sparkSession, f"{folder}/orders")
        store.commit(store.stage_orders(orders.documents.drop("absent"), orders.lines))

    return for_each_batch(
        union_all([valid_lines_df, latest_files_df]), folder, process_batch
    )


def build_latest_claims_writer(
    stream_df: DataFrame, listing_df: DataFrame, folder: str
) -> DataStreamWriter:
    """Build a writer that upserts into ``claims`` each plate's latest claim from the latest file containing the plate."""
    detail_columns = ("statut_sinistre", "epave")
    date_columns = LATEST_CLAIMS.latest_by
    claims_df = read_file_rows(
        stream_df,
        get_accepted_files(listing_df, CLAIMS),
        CLAIMS,
        ["imm_norm", "ref_sin", *date_columns, *detail_columns],
    )
    dated_claims_df = claims_df.where("imm_norm IS NOT NULL").selectExpr(
        "imm_norm",
        *NEWEST_FILE_RANK,
        "row_no",
        "ref_sin",
        f"coalesce({', '.join(date_columns)}) AS claim_date",
        *detail_columns,
    )
    latest_df = last_per_key(
        dated_claims_df, ["imm_norm"], [*NEWEST_FILE_RANK, "claim_date", FIRST_ROW_RANK]
    )
    store = KeyedStore(stream_df.sparkSession, f"{folder}/claims", ["imm_norm"])
    return for_each_batch(latest_df, folder, lambda batch_df, _: store.write(batch_df))


def build_patched_loans_writer(
    stream_df: DataFrame, listing_df: DataFrame, folder: str
) -> DataStreamWriter:
    """Build a writer that upserts each field's latest non-null value into ``loans``; older files only fill nulls.

    A later row in the same file replaces that file's entire version, so a field can fall back to an older
    value. The state therefore holds one version per loan and source file.
    """
    loans_df = read_file_rows(
        stream_df,
        get_accepted_files(listing_df, REPLACEMENTS),
        REPLACEMENTS,
        ["reference_rl", *LOAN_FIELDS],
    )
    version_expr = f"struct(unix_micros(modified_time) AS modified_time, file_id, {', '.join(LOAN_FIELDS)}) AS version"
    valid_df = loans_df.dropna(subset=["reference_rl", "imm_norm"]).selectExpr(
        "reference_rl", "file_id", "row_no", version_expr
    )
    versions_df = collect_versions(
        valid_df.selectExpr("* EXCEPT (version)", "to_json(version) AS version"),
        "reference_rl",
    )
    parse_expr = f"from_json(version, {literal(valid_df.schema['version'].dataType.simpleString())})"
    store = KeyedStore(stream_df.sparkSession, f"{folder}/loans", ["reference_rl"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        patched_df = patch_versions(batch_df, "reference_rl", LOAN_FIELDS)
        store.write(patched_df.select("reference_rl", "file_id", *LOAN_FIELDS))

    return for_each_batch(
        versions_df.selectExpr("reference_rl", f"inline(array({parse_expr}))"),
        folder,
        process_batch,
    )


def stream_service_orders(
    spark: SparkSession, archive: str, output: str | None = None, inbox: Inbox = Inbox()
) -> DataFrame:
    """Stream the service lines through ``build_service_orders_writer``."""
    tables = Archive(spark, archive)
    folder = resolve_job_folder(spark, "order-stream", output)
    run_available_now(
        build_service_orders_writer(
            inbox.stream(tables, SERVICE.table, SERVICE.schema), tables.listing, folder
        )
    )
    orders_df = DocumentStore(spark, f"{folder}/orders").read()
    return orders_df.select(
        "doc_id", "file_id", "vehicle_id", "date_event", "n_lines", "lines_sig"
    )


def stream_latest_claims(
    spark: SparkSession, archive: str, output: str | None = None, inbox: Inbox = Inbox()
) -> DataFrame:
    """Stream the claim rows through ``build_latest_claims_writer``."""
    tables = Archive(spark, archive)
    folder = resolve_job_folder(spark, "claim-stream", output)
    run_available_now(
        build_latest_claims_writer(
            inbox.stream(tables, CLAIMS.table, CLAIMS.schema), tables.listing, folder
        )
    )
    return (
        KeyedStore(spark, f"{folder}/claims", ["imm_norm"]).read().drop("modified_time")
    )


def stream_patch_replacements(
    spark: SparkSession, archive: str, output: str | None = None, inbox: Inbox = Inbox()
) -> DataFrame:
    """Stream the replacement rows through ``build_patched_loans_writer``."""
    tables = Archive(spark, archive)
    folder = resolve_job_folder(spark, "loan-stream", output)
    run_available_now(
        build_patched_loans_writer(
            inbox.stream(tables, REPLACEMENTS.table, REPLACEMENTS.schema),
            tables.listing,
            folder,
        )
    )
    return KeyedStore(spark, f"{folder}/loans", ["reference_rl"]).read()
