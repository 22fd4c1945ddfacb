"""Reports on purchase orders: totals, suppliers, invoices and follow-up chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedforge.feeds import PURCHASES, SERVICE
from feedforge.functions import exact_sum, label_key, vin_key
from feedforge.operators.conform import compute_once
from feedforge.operators.edits import cluster_by_single_edits
from feedforge.operators.graph import find_roots
from feedforge.operators.grouping import first_value, summarize, union_all
from feedforge.operators.skew import skew_aware_join, salted_lookup
from feedforge.plans.orders import get_order_facts
from feedforge.session import materialize
from feedforge.sources.archive import Archive

# Totals that differ by less than half a cent are treated as equal.
TOTAL_TOLERANCE = 0.005


def purchase_total_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile each order's stated total with the sum of its lines, and report spend on lines without a plate."""
    orders = Archive(spark, archive).orders(
        PURCHASES,
        "imm_norm",
        "amount_ht_cb",
        "total_ht_cb",
        stated_total=first_value("total_ht_cb"),
        line_sum=f"double({exact_sum('amount_ht_cb')})",
        plateless_sum=f"double({exact_sum('IF(imm_norm IS NULL, amount_ht_cb, NULL)')})",
        n_lines="count(*)",
        n_unreadable="count_if(amount_ht_cb IS NULL)",
        n_plates="count(DISTINCT imm_norm)",
    )
    status_expr = (
        "CASE WHEN stated_total IS NULL THEN 'no_total' WHEN line_sum IS NULL THEN 'no_amounts' "
        f"WHEN abs(stated_total - line_sum) < {TOTAL_TOLERANCE} THEN 'match' ELSE 'mismatch' END"
    )
    return orders.drop("file_id", "modified_time").selectExpr(
        "*", f"{status_expr} AS status"
    )


def purchase_service_match(spark: SparkSession, archive: str) -> DataFrame:
    """Check whether each purchase order references an existing service order for the same vehicle."""
    tables = Archive(spark, archive)
    purchases = materialize(
        get_order_facts(tables, PURCHASES, "ds_cb", "imm_norm", "date_cb")
    )
    services = get_order_facts(tables, SERVICE, "imm_norm", "date_ds").selectExpr(
        "nds_ds AS ds_cb", "struct(*) AS service"
    )
    joined = skew_aware_join(purchases, services, ["ds_cb"], "num_bc", "left")
    status_expr = (
        "CASE WHEN ds_cb IS NULL THEN 'no_reference' WHEN service IS NULL THEN 'unknown_order' "
        "WHEN imm_norm = service.imm_norm THEN 'matched' WHEN imm_norm <> service.imm_norm THEN 'other_plate' "
        "ELSE 'no_plate' END"
    )
    return joined.selectExpr(
        "num_bc",
        "ds_cb",
        f"{status_expr} AS status",
        "datediff(date_cb, service.date_ds) AS lag_days",
    )


def supplier_spend_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up spend by supplier, city and month (level 3), with subtotals and a grand total (level 0)."""
    orders = get_order_facts(
        Archive(spark, archive),
        PURCHASES,
        "supplier_cb",
        "city_cb",
        "date_cb",
        "imm_norm",
        "amount",
    )
    group_columns = ["supplier_cb", "city_cb", "order_month"]
    totals = (
        orders.selectExpr("*", "trunc(date_cb, 'month') AS order_month")
        .rollup(*group_columns)
        .agg(
            expr(f"{len(group_columns)} - bit_count(grouping_id()) AS level"),
            expr("count(*) AS n_orders"),
            expr("count(DISTINCT imm_norm) AS n_vehicles"),
            expr("double(sum(amount)) AS amount"),
        )
    )
    # Spark's rollup returns no rows for empty input, so add a default row to guarantee a grand total.
    default_total = spark.range(1, numPartitions=1).selectExpr(
        "0 AS level", "0L AS n_orders", "0L AS n_vehicles"
    )
    measures = {name: f"max({name})" for name in ("n_orders", "n_vehicles", "amount")}
    return summarize(
        union_all([totals, default_total]), ["level", *group_columns], **measures
    )


def duplicate_supplier_invoices(spark: SparkSession, archive: str) -> DataFrame:
    """Return the orders that share a supplier and normalized invoice number with another order."""
    facts = ("code_frs_cb", "invoice_supplier_no_cb", "date_cb", "invoice_total_cb")
    orders = get_order_facts(Archive(spark, archive), PURCHASES, *facts)
    key_columns = ["code_frs_cb", "invoice_key"]
    invoiced = materialize(
        compute_once(orders, invoice_key=vin_key("invoice_supplier_no_cb")).dropna(
            subset=key_columns
        )
    )
    invoice_stats = summarize(
        invoiced,
        key_columns,
        first_num_bc="min(struct(date_cb IS NULL, date_cb, num_bc)).num_bc",
        n_orders="count(*)",
    )
    duplicates = salted_lookup(
        invoiced,
        invoice_stats.where("n_orders > 1"),
        key_columns,
        "n_orders",
        "num_bc",
        "inner",
    )
    return duplicates.select(
        "num_bc", *key_columns, "first_num_bc", "n_orders", "invoice_total_cb"
    )


def purchase_origin_chains(spark: SparkSession, archive: str) -> DataFrame:
    """Trace each order to the root of its follow-up chain and compute the chain's total amount.

    The status is ``rooted``, ``dangling`` if the root references an unknown order, or ``loop`` for a cycle.
    """
    orders = materialize(
        get_order_facts(Archive(spark, archive), PURCHASES, "origin_order_cb", "amount")
    )
    edges = orders.selectExpr("num_bc AS node", "origin_order_cb AS parent")
    paths = find_roots(
        skew_aware_join(
            edges, orders.selectExpr("num_bc AS parent"), ["parent"], "node"
        )
    )
    follow_ups = paths.selectExpr("node AS num_bc", "struct(root, depth) AS path")
    with_roots = orders.join(follow_ups, "num_bc", "left").selectExpr(
        "*",
        "IF(path IS NULL, num_bc, path.root) AS root_num_bc",
        "IF(path IS NULL, 0, int(path.depth)) AS depth",
    )
    chains = summarize(
        with_roots,
        ["root_num_bc"],
        n_orders="count(*)",
        chain_amount="double(sum(amount))",
        ending="IF(bool_or(depth = 0 AND origin_order_cb IS NULL), 'rooted', 'dangling')",
    )
    return salted_lookup(
        with_roots, chains, ["root_num_bc"], "n_orders", "num_bc"
    ).selectExpr(
        "num_bc",
        "coalesce(ending, 'loop') AS status",
        "root_num_bc",
        "depth",
        "chain_amount",
    )


def supplier_name_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster supplier name variants and typos, using the most frequent as the canonical name."""
    tables = Archive(spark, archive)
    names = union_all(
        tables.current_rows(feed, column).selectExpr(f"{column} AS name")
        for feed, column in ((SERVICE, "fournisseur_ds"), (PURCHASES, "supplier_cb"))
    )
    name_counts = compute_once(
        summarize(names, ["name"], n="count(*)"), name_key=label_key("name")
    )
    key_counts = materialize(
        summarize(name_counts.where("name_key <> ''"), ["name_key"], n_rows="sum(n)")
    )
    clustered = cluster_by_single_edits(key_counts, "name_key")
    clusters = summarize(
        clustered,
        ["cluster"],
        preferred_key="min(struct(-n_rows, name_key)).name_key",
        cluster_size="count(*)",
    )
    return salted_lookup(
        clustered, clusters, ["cluster"], "cluster_size", "name_key"
    ).drop("cluster")
