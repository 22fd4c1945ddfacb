"""Operating costs per vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import FLEET, PURCHASES, SERVICE
from feedforge.functions.numbers import MAX_SUMMAND
from feedforge.operators.grouping import summarize, union_all
from feedforge.operators.skew import skew_aware_lookup
from feedforge.plans.orders import get_order_facts
from feedforge.session import resolve_job_folder, materialize, write_table
from feedforge.sources.archive import Archive

TRAILING_MONTHS = 12

# Columns for each order feed: (ledger cost, order date, order amount, related workshop order).
_COST_FEEDS = {
    SERVICE: ("service_cost", "date_ds", "cost", "nds_ds"),
    FLEET: ("fleet_cost", "date_ds", "billed", "nds_ds"),
    PURCHASES: ("purchase_cost", "date_cb", "amount", "ds_cb"),
}
_REJECTION_REASON_EXPR = (
    "CASE WHEN imm_norm IS NULL THEN 'no_plate' WHEN amount IS NULL THEN 'no_amount' "
    "WHEN day IS NULL THEN 'no_date' END"
)


def _bounded_amount_expr(amount: str) -> str:
    """Build an expression that zeroes an out-of-range decimal amount, so rollups exclude it as other sums do."""
    return f"IF(abs({amount}) <= {MAX_SUMMAND}BD, {amount}, 0)"


def _get_orders_with_exclusion_reason(tables: Archive) -> DataFrame:
    """Return all orders from the three feeds, with a ``reason`` for those excluded from the ledger."""
    orders = union_all(
        get_order_facts(
            tables,
            feed,
            "imm_norm",
            date_column,
            amount_column,
            *({work_order_column} - {feed.record_key}),
        ).selectExpr(
            "feed",
            f"{feed.record_key} AS number",
            "imm_norm",
            f"{date_column} AS day",
            f"{amount_column} AS amount",
            f"{work_order_column} AS work",
        )
        for feed, (
            _,
            date_column,
            amount_column,
            work_order_column,
        ) in _COST_FEEDS.items()
    )
    orders = materialize(orders.selectExpr("*", f"{_REJECTION_REASON_EXPR} AS fault"))
    # Source precedence for the same work, most reliable first: fleet bill, service order, purchase orders.
    preferred_feeds = summarize(
        orders.where("fault IS NULL AND feed <> 'cb'"), ["work"], booked_in="max(feed)"
    )
    reason_expr = "coalesce(fault, IF(feed <> booked_in, concat('booked_in_', booked_in), NULL)) AS reason"
    with_preferred_feed = skew_aware_lookup(
        orders, preferred_feeds, ["work"], "number", "left"
    )
    return with_preferred_feed.selectExpr(
        "feed", "number", "imm_norm", "day", "amount", reason_expr
    )


def vehicle_cost_ledger(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Write each plate's monthly and trailing 12-month cost, deduplicating work recorded in multiple feeds.

    A fleet bill supersedes the service order with the same number, and either supersedes a purchase order that
    references it. Costs are written to ``ledger``, and excluded orders to ``unbooked`` with their reason.
    """
    folder = resolve_job_folder(spark, "cost-ledger", output)
    orders = _get_orders_with_exclusion_reason(Archive(spark, archive))
    orders.where("reason IS NOT NULL").write.parquet(f"{folder}/unbooked")

    cost_exprs = {
        name: f"sum(IF(feed = '{feed.name}', {_bounded_amount_expr('amount')}, 0))"
        for feed, (name, *_) in _COST_FEEDS.items()
    }
    booked_orders = orders.where("reason IS NULL").selectExpr(
        "*", "trunc(day, 'month') AS cost_month"
    )
    monthly_costs = summarize(
        booked_orders, ["imm_norm", "cost_month"], n_orders="count(*)", **cost_exprs
    )
    # Each plate has at most one row per month, so window partitions stay small even for the pool plate.
    month_window = (
        "PARTITION BY imm_norm ORDER BY 12 * year(cost_month) + month(cost_month)"
    )
    ledger = monthly_costs.selectExpr(
        "*", f"{' + '.join(map(_bounded_amount_expr, cost_exprs))} AS total"
    ).selectExpr(
        "imm_norm",
        "cost_month",
        "n_orders",
        *(f"double({name}) AS {name}" for name in cost_exprs),
        "double(total) AS total_cost",
        f"double(sum({_bounded_amount_expr('total')}) OVER ({month_window} RANGE {TRAILING_MONTHS - 1} PRECEDING)) AS trailing_cost",
    )
    return write_table(ledger, f"{folder}/ledger")
