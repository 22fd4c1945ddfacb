"""Vehicle reports that combine the feeds by plate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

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
from feedforge.functions import literal
from feedforge.operators.edits import find_one_edit_neighbours
from feedforge.operators.grouping import FIRST_ROW_RANK, summarize, union_all
from feedforge.operators.sequences import ordered_scan, lag_value, running_sum
from feedforge.plans.orders import get_order_facts
from feedforge.session import resolve_job_folder, materialize, write_table
from feedforge.sources.archive import Archive

# Event date column for each feed that contains events.
EVENT_DATE_COLUMNS = {
    SERVICE: "date_ds",
    FLEET: "date_ds",
    PURCHASES: "date_cb",
    REPLACEMENTS: "date_debut_rl",
    CLAIMS: "date_sin",
}


def get_current_records(tables: Archive, feed: Feed, *columns: str) -> DataFrame:
    """Return one row for the current version of each record, such as an order, loan or claim."""
    return (
        tables.current_rows(feed, *columns)
        if feed.one_row_per_key
        else get_order_facts(tables, feed, *columns)
    )


def vehicle_dossier(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Write one summary of all seven feeds per plate, sorted by plate so that a lookup reads one row group.

    The feeds are unioned and aggregated once, which costs one shuffle instead of six joins.
    """
    tables = Archive(spark, archive)
    contracts_df = tables.current_rows(CONTRACTS, "imm_norm", "client", "date_fin_cp")
    feed_dfs = [
        get_current_records(tables, SERVICE, "imm_norm", "date_ds").selectExpr(
            "imm_norm", "date_ds", "1 AS service"
        ),
        get_current_records(tables, FLEET, "imm_norm", "date_ds").selectExpr(
            "imm_norm", "date_ds", "1 AS fleet"
        ),
        get_current_records(tables, PURCHASES, "imm_norm", "amount").select(
            "imm_norm", "amount"
        ),
        get_current_records(tables, REPLACEMENTS, "imm_norm").selectExpr(
            "imm_norm", "1 AS loan"
        ),
        get_current_records(tables, CLAIMS, "imm_norm").selectExpr(
            "imm_norm", "1 AS claim"
        ),
        get_current_records(
            tables, REGISTER, "imm_norm", "modele", "etat_vehicule"
        ).selectExpr("imm_norm", "modele", "etat_vehicule", "1 AS registered"),
        contracts_df.selectExpr(
            "imm_norm", f"struct(date_fin_cp, {FIRST_ROW_RANK}, client) AS contract"
        ),
    ]
    summary_df = summarize(
        union_all(feed_dfs).where("imm_norm IS NOT NULL"),
        ["imm_norm"],
        in_register="count(registered) > 0",
        modele="max(modele)",
        etat_vehicule="max(etat_vehicule)",
        client="max(contract).client",
        date_fin_cp="max(contract).date_fin_cp",
        n_service_orders="count(service)",
        n_fleet_orders="count(fleet)",
        last_service="max(date_ds)",
        purchase_amount="double(sum(amount))",
        n_loans="count(loan)",
        n_claims="count(claim)",
    )
    return write_table(
        summary_df.sort("imm_norm"), resolve_job_folder(spark, "dossier", output)
    )


def vehicle_timeline(spark: SparkSession, archive: str) -> DataFrame:
    """Combine each vehicle's orders, loans and claims into a chronologically numbered event history."""
    tables = Archive(spark, archive)
    events_df = union_all(
        get_current_records(tables, feed, "imm_norm", date_col).selectExpr(
            f"{literal(feed.name)} AS feed",
            f"{feed.record_key} AS record_key",
            "imm_norm",
            f"{date_col} AS event_date",
        )
        for feed, date_col in EVENT_DATE_COLUMNS.items()
    )
    numbered_df = ordered_scan(
        events_df.dropna(),
        ["imm_norm"],
        ["event_date", "feed", "record_key"],
        seq=running_sum("1"),
        previous_date=lag_value("event_date"),
    )
    return numbered_df.selectExpr(
        *events_df.columns,
        "seq",
        "datediff(event_date, previous_date) AS days_since_previous",
    )


def unregistered_plate_matches(spark: SparkSession, archive: str) -> DataFrame:
    """Find serviced plates missing from the register and suggest a registered plate at edit distance 1, if any."""
    tables = Archive(spark, archive)
    serviced_df = tables.current_rows(SERVICE, "imm_norm").selectExpr(
        "imm_norm", "false AS registered"
    )
    register_df = tables.current_rows(REGISTER, "imm_norm").selectExpr(
        "imm_norm", "true AS registered"
    )
    occurrences_df = serviced_df.union(register_df).where("imm_norm IS NOT NULL")
    plates_df = materialize(
        summarize(
            occurrences_df,
            ["imm_norm"],
            n_rows="count_if(NOT registered)",
            is_known="bool_or(registered)",
        )
    )
    unregistered_df = plates_df.where("NOT is_known")
    candidates_df = find_one_edit_neighbours(
        unregistered_df, plates_df.where("is_known"), "imm_norm"
    )
    suggestions_df = summarize(
        candidates_df, ["imm_norm"], n="count(*)", suggestion="min(neighbour)"
    )
    return unregistered_df.join(suggestions_df, "imm_norm", "left").selectExpr(
        "imm_norm", "n_rows", "coalesce(n, 0) AS n_candidates", "suggestion"
    )
