"""Each row-to-document transformation as a standalone job, for debugging how a document was built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge import functions
from feedforge.feeds import (
    CLAIMS,
    CONTRACTS,
    FLEET,
    PURCHASES,
    REGISTER,
    REPLACEMENTS,
    SERVICE,
    Feed,
)
from feedforge.loading.documents import FLEET_ORDERS, DOCUMENT_SPECS, order_total
from feedforge.operators import nest
from feedforge.operators.conform import assign_key, has_all, has_any
from feedforge.operators.grouping import FIRST_ROW_RANK, first_value, last_per_key
from feedforge.sources.archive import Archive

_LINE_SUM_EXPR = f"double({functions.exact_sum('amount_ht_cb')})"


def build_archived_documents(
    tables: Archive, feed: Feed, per_file: bool = False
) -> nest.NestedDocuments:
    """Build the latest version of each document from all accepted files, or every version if ``per_file`` is set."""
    return DOCUMENT_SPECS[feed.name].build_all(
        tables.raw(feed), tables.files(feed), feed, per_file
    )


def require_any_key(spark: SparkSession, archive: str) -> DataFrame:
    """Return service lines that have a plate or a provisional plate."""
    df = Archive(spark, archive).accepted_rows(
        SERVICE, "nds_ds", *SERVICE.identifier_keys
    )
    return df.where(has_any(*SERVICE.identifier_keys)).drop("modified_time")


def require_all_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Return replacement rows that have both a loan number and a plate."""
    keys = ("reference_rl", "imm_norm")
    return (
        Archive(spark, archive)
        .accepted_rows(REPLACEMENTS, *keys)
        .where(has_all(*keys))
        .drop("modified_time")
    )


def assign_document_key(spark: SparkSession, archive: str) -> DataFrame:
    """Assign each register row a document ID from its plate, VIN or provisional plate."""
    df = (
        Archive(spark, archive)
        .accepted_rows(REGISTER, *REGISTER.identifier_keys)
        .drop("modified_time")
    )
    return assign_key(df, REGISTER.identifier_keys, ("doc_id", "vehicle_id"))


def conform_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Conform valid fleet lines to the service line schema, filling missing string fields with null."""
    lines_df = FLEET_ORDERS.usable_lines(Archive(spark, archive).raw(FLEET), FLEET)
    conformed_df = nest.conform_lines(
        FLEET_ORDERS.read_lines(lines_df, FLEET), FLEET_ORDERS.layout
    )
    return conformed_df.selectExpr("file_id", "row_no", "line.*")


def flat_documents(spark: SparkSession, archive: str) -> DataFrame:
    """Return the loan documents from each accepted replacement file, with their content signatures."""
    versions_df = build_archived_documents(
        Archive(spark, archive), REPLACEMENTS, per_file=True
    ).documents
    return versions_df.drop("modified_time", "absent")


def content_signature(spark: SparkSession, archive: str) -> DataFrame:
    """Return each vehicle's signature per accepted register file. Equal signatures mean equal content."""
    versions_df = build_archived_documents(
        Archive(spark, archive), REGISTER, per_file=True
    ).documents
    return versions_df.select("doc_id", "file_id", "doc_sig")


def nest_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Return each service order's latest version, with its vehicle, last work date, line count and lines signature."""
    documents_df = build_archived_documents(Archive(spark, archive), SERVICE).documents
    return documents_df.select(
        "doc_id", "file_id", "vehicle_id", "date_event", "n_lines", "lines_sig"
    )


def sort_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Return the lines of each fleet order's latest version as JSON, numbered in the order used for hashing."""
    lines_df = build_archived_documents(Archive(spark, archive), FLEET).lines
    return lines_df.selectExpr(
        "doc_id", "line_no", f"{functions.canonical_json('line')} AS line"
    )


def first_non_empty(spark: SparkSession, archive: str) -> DataFrame:
    """Build each purchase order's header from the first non-empty value of each field across its lines."""
    header_cols = (
        "imm_norm",
        "date_cb",
        "code_frs_cb",
        "supplier_cb",
        "city_cb",
        "invoice_no_cb",
    )
    orders_df = Archive(spark, archive).orders(
        PURCHASES, *header_cols, **{name: first_value(name) for name in header_cols}
    )
    return orders_df.select("num_bc", *header_cols)


def latest_event_date(spark: SparkSession, archive: str) -> DataFrame:
    """Return each service order's latest work date, at midnight UTC."""
    orders_df = Archive(spark, archive).orders(
        SERVICE, "date_ds", date_event=functions.midnight_utc("max(date_ds)")
    )
    return orders_df.select("nds_ds", "date_event")


def sum_line_amounts(spark: SparkSession, archive: str) -> DataFrame:
    """Return the exact sum of each purchase order's line amounts."""
    orders_df = Archive(spark, archive).orders(
        PURCHASES, "amount_ht_cb", n_lines="count(*)", amount_ht_sum_cb=_LINE_SUM_EXPR
    )
    return orders_df.select("num_bc", "n_lines", "amount_ht_sum_cb")


def total_with_fallback(spark: SparkSession, archive: str) -> DataFrame:
    """Return each purchase order's total, and whether it was stated in the source or summed from the lines."""
    orders_df = Archive(spark, archive).orders(
        PURCHASES,
        "total_ht_cb",
        "amount_ht_cb",
        stated=first_value("total_ht_cb"),
        line_sum=_LINE_SUM_EXPR,
    )
    total_expr = order_total("stated", "line_sum")
    return orders_df.selectExpr(
        "num_bc", f"{total_expr} AS total_ht_cb", "stated IS NOT NULL AS is_stated"
    )


def _deduplicate_per_file(
    spark: SparkSession, archive: str, feed: Feed, *columns: str
) -> DataFrame:
    spec = DOCUMENT_SPECS[feed.name]
    df = Archive(spark, archive).accepted_rows(
        feed, "imm_norm", *columns, *spec.latest_by
    )
    return spec.latest_rows(df.drop("modified_time"), n_rows="count(*)")


def latest_per_key(spark: SparkSession, archive: str) -> DataFrame:
    """Return the contract with the latest end date per file and plate, with the row count before deduplication."""
    return _deduplicate_per_file(spark, archive, CONTRACTS, "client")


def latest_per_key_fallback(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest claim per file and plate by declaration date, falling back to accident date."""
    return _deduplicate_per_file(spark, archive, CLAIMS, "ref_sin")


def latest_contract_by_fallback_key(spark: SparkSession, archive: str) -> DataFrame:
    """Return each vehicle's contract with the latest end date, using a fallback key for vehicles with no plate yet."""
    detail_cols = ("client", "date_debut_cp", "date_fin_cp")
    contracts_df = Archive(spark, archive).current_rows(
        CONTRACTS, "imm_norm", "vin_norm", *detail_cols
    )
    latest_df = last_per_key(
        contracts_df,
        ["vehicle_key"],
        ["date_fin_cp", FIRST_ROW_RANK],
        n_contracts="count(*)",
    )
    key_source_expr = "CASE WHEN imm_norm IS NOT NULL THEN 'imm' WHEN vin_norm IS NOT NULL THEN 'vin' ELSE 'ww' END"
    return latest_df.selectExpr(
        "vehicle_key",
        f"{key_source_expr} AS key_source",
        "file_id",
        "row_no",
        *detail_cols,
        "n_contracts",
    )
