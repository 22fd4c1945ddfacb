"""Jobs that track changes to records between exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import PURCHASES, REGISTER, SERVICE
from feedforge.loading.documents import PURCHASE_HEADER, SERVICE_ORDERS
from feedforge.operators.conform import parse_cells
from feedforge.operators.current import aggregate_order_versions
from feedforge.operators.grouping import (
    LAST_ROW_RANK,
    NEWEST_FILE_RANK,
    first_value,
    last_per_key,
    lookup,
    summarize,
    union_all,
)
from feedforge.operators.merge import diff_fields
from feedforge.operators.routing import select_latest_files
from feedforge.operators.sequences import (
    lead_value,
    ordered_scan,
    lag_value,
    running_sum,
)
from feedforge.plans.loads import QUARTERLY_RUNS
from feedforge.plans.merging import get_incoming_documents
from feedforge.session import (
    map_concurrently,
    resolve_job_folder,
    materialize,
    write_table,
)
from feedforge.sources.archive import Archive

RunTimePair = tuple[datetime, datetime]

# A change in any of these register columns starts a new version of a vehicle.
TRACKED_COLUMNS = ("etat_vehicule", "client", "locataire_parc")


def register_history(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each vehicle's state, client and lessee, with versions and validity periods.

    ``is_return`` marks a version whose values match an earlier version of the same vehicle.
    """
    rows = (
        Archive(spark, archive)
        .accepted_rows(REGISTER, "vehicle_key", *TRACKED_COLUMNS)
        .where("vehicle_key IS NOT NULL")
    )
    states = rows.selectExpr(
        "vehicle_key",
        *NEWEST_FILE_RANK,
        "row_no",
        f"struct({', '.join(TRACKED_COLUMNS)}) AS state",
    )
    snapshots = last_per_key(states, ["vehicle_key", "file_id"], [LAST_ROW_RANK]).drop(
        "row_no"
    )

    with_previous_state = ordered_scan(
        snapshots, ["vehicle_key"], NEWEST_FILE_RANK, before=lag_value("state")
    )
    state_changes = with_previous_state.where("state IS DISTINCT FROM before").drop(
        "before"
    )
    numbered_changes = ordered_scan(
        state_changes,
        ["vehicle_key"],
        NEWEST_FILE_RANK,
        version=running_sum("1"),
        valid_to=lead_value("modified_time"),
    )
    versions = ordered_scan(
        numbered_changes,
        ["vehicle_key", "state"],
        ["version"],
        same_before=lag_value("version"),
    )
    history = versions.selectExpr(
        "vehicle_key",
        "int(version) AS version",
        "state.*",
        "modified_time AS valid_from",
        "valid_to",
        "same_before IS NOT NULL AS is_return",
    )
    return write_table(history, resolve_job_folder(spark, "register-history", output))


def service_line_changes(
    spark: SparkSession, archive: str, runs: RunTimePair = QUARTERLY_RUNS
) -> DataFrame:
    """Return changed line counts by article, quantity and unit price, for service orders present in both runs."""
    tables = Archive(spark, archive)
    line_keys = ["code_art", "qte_ds", "prix_unitaire_ds_ds"]
    latest_files = union_all(
        select_latest_files(tables.listing, [SERVICE], run_time).selectExpr(
            f"{run} AS run", *NEWEST_FILE_RANK
        )
        for run, run_time in enumerate(runs)
    )
    lines = SERVICE_ORDERS.usable_lines(tables.raw_in(SERVICE, latest_files), SERVICE)
    parsed = parse_cells(lines, SERVICE, line_keys)
    line_counts = materialize(
        summarize(
            parsed, ["nds_ds", "run", *NEWEST_FILE_RANK, *line_keys], n="count(*)"
        )
    )

    latest_file_exprs = {
        f"file_{run}": f"max(IF(run = {run}, struct({', '.join(NEWEST_FILE_RANK)}), NULL)).file_id"
        for run in (0, 1)
    }
    reexported_orders = summarize(line_counts, ["nds_ds"], **latest_file_exprs).where(
        "file_0 <> file_1"
    )
    count_comparison = summarize(
        lookup(line_counts, reexported_orders, ["nds_ds"]).withColumnRenamed(
            "nds_ds", "doc_id"
        ),
        ["doc_id", *line_keys],
        n_before="sum(IF(run = 0 AND file_id = file_0, n, 0))",
        n_after="sum(IF(run = 1 AND file_id = file_1, n, 0))",
    )
    return count_comparison.where("n_before <> n_after")


def missed_header_changes(
    spark: SparkSession, archive: str, runs: RunTimePair = QUARTERLY_RUNS
) -> DataFrame:
    """Return purchase order header fields that changed between two runs while the line signature did not.

    The second run skips these orders, so the store keeps the stale values.
    """
    tables = Archive(spark, archive)

    def get_headers(run_time: datetime) -> DataFrame:
        string_casts = (f"string({name}) AS {name}" for name in PURCHASE_HEADER)
        return get_incoming_documents(tables, PURCHASES, run_time).selectExpr(
            "doc_id", "doc_sig", *string_casts
        )

    before, after = map_concurrently(spark, get_headers, runs)
    return diff_fields(before, after, ["doc_id", "doc_sig"], PURCHASE_HEADER).drop(
        "doc_sig"
    )


def vanished_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Return service orders missing from every folder's latest export, which the store would retain indefinitely."""
    tables = Archive(spark, archive)
    newest_first = ["-unix_micros(modified_time)", "~file_id"]
    ranked_files = ordered_scan(
        tables.files(SERVICE, "folder_id"),
        ["folder_id"],
        newest_first,
        place=running_sum("1"),
    )
    files = ranked_files.selectExpr(*NEWEST_FILE_RANK, "place - 1 AS exports_since")
    versions = aggregate_order_versions(
        tables.raw(SERVICE),
        files,
        SERVICE,
        ["imm_norm", "date_ds"],
        imm_norm=first_value("imm_norm"),
        date_ds="max(date_ds)",
    )
    orders = last_per_key(
        versions, ["nds_ds"], NEWEST_FILE_RANK, vanished="min(exports_since) > 0"
    )
    return orders.where("vanished").selectExpr(
        "nds_ds",
        "file_id",
        "modified_time AS last_seen",
        "imm_norm",
        "date_ds",
        "exports_since",
    )
