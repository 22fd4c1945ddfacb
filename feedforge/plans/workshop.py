"""Reports on workshop orders: costs, prices, odometers and repairs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import CONTRACTS, FLEET, REGISTER, SERVICE
from feedforge.functions import exact_sum, to_number
from feedforge.operators.conform import compute_once
from feedforge.operators.grouping import FIRST_ROW_RANK, lookup, summarize, union_all
from feedforge.operators.intervals import find_covering_periods
from feedforge.operators.itemsets import find_frequent_itemsets
from feedforge.operators.quantiles import compute_exact_medians
from feedforge.operators.sequences import ordered_scan, lag_value
from feedforge.operators.skew import skew_aware_join, salted_join, salted_lookup
from feedforge.plans.orders import (
    COST_COLUMNS,
    LINE_COST_EXPR,
    get_odometer_readings,
    get_order_facts,
)
from feedforge.session import materialize
from feedforge.sources.archive import Archive

MAX_KM_PER_DAY = 1000
WARRANTY_DAYS = 30
OUTLIER_FACTOR = 4
MIN_PRICES_FOR_MEDIAN = 5
MIN_BUNDLE_ORDERS = 5
MIN_BUNDLE_SHARE = Fraction(2, 1000)


def get_article_prices(tables: Archive) -> DataFrame:
    """Return current service lines that have an article code and a positive ``price``."""
    lines_df = tables.current_rows(SERVICE, "code_art", "prix_unitaire_ds_ds")
    prices_df = compute_once(lines_df, price=to_number("prix_unitaire_ds_ds"))
    return prices_df.where("code_art IS NOT NULL AND price > 0").select(
        "file_id", "row_no", "nds_ds", "code_art", "price"
    )


def article_price_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Find service lines priced at over four times, or under a quarter of, their article's median price."""
    prices_df = materialize(get_article_prices(Archive(spark, archive)))
    medians_df = compute_exact_medians(prices_df, ["code_art"], "price").where(
        f"n_values >= {MIN_PRICES_FOR_MEDIAN}"
    )
    joined_df = salted_lookup(
        prices_df, medians_df, ["code_art"], "n_values", "file_id, row_no"
    )
    outliers_df = joined_df.where(
        f"price > median * {OUTLIER_FACTOR} OR price < median / {OUTLIER_FACTOR}"
    )
    return outliers_df.selectExpr(*prices_df.columns, "median AS median_price")


def article_bundles(spark: SparkSession, archive: str) -> DataFrame:
    """Find article pairs and triples frequently ordered together, for planning service packages and stock kits."""
    lines_df = Archive(spark, archive).current_rows(SERVICE, "code_art")
    itemsets_df = find_frequent_itemsets(
        lines_df, "nds_ds", "code_art", MIN_BUNDLE_ORDERS, MIN_BUNDLE_SHARE
    )
    return itemsets_df.selectExpr("items AS articles", "n_baskets AS n_orders", "lift")


def top_articles_per_model(
    spark: SparkSession, archive: str, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` articles by total cost for each vehicle model."""
    tables = Archive(spark, archive)
    lines_df = compute_once(
        tables.current_rows(SERVICE, "imm_norm", "code_art", *COST_COLUMNS),
        cost=LINE_COST_EXPR,
    )
    valid_lines_df = lines_df.where("code_art IS NOT NULL AND cost IS NOT NULL")
    vehicle_costs_df = summarize(
        valid_lines_df, ["imm_norm", "code_art"], cost=exact_sum("cost")
    )
    models_df = (
        tables.current_rows(REGISTER, "imm_norm", "modele")
        .select("imm_norm", "modele")
        .dropna()
    )
    totals_df = summarize(
        lookup(vehicle_costs_df, models_df, ["imm_norm"]),
        ["modele", "code_art"],
        total="sum(cost)",
        n_vehicles="count(*)",
    )
    rank_expr = "row_number() OVER (PARTITION BY modele ORDER BY total DESC NULLS LAST, code_art)"
    ranked_df = totals_df.selectExpr(
        "modele",
        f"{rank_expr} AS place",
        "code_art",
        "double(total) AS total_cost",
        "n_vehicles",
    )
    return ranked_df.where(f"place <= {top_n}")


def odometer_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Find odometer readings that are below the vehicle's previous reading or imply more than ``MAX_KM_PER_DAY``."""
    tables = Archive(spark, archive)
    readings_df = union_all(
        get_odometer_readings(tables, feed) for feed in (SERVICE, FLEET)
    )
    lagged_df = ordered_scan(
        readings_df.selectExpr(
            "feed", "nds_ds", "imm_norm", "date_ds", "odometer AS km"
        ),
        ["imm_norm"],
        ["date_ds", "km", "feed", "nds_ds"],
        previous_km=lag_value("km"),
        previous_day=lag_value("date_ds"),
    )
    intervals_df = lagged_df.selectExpr(
        "*", "datediff(date_ds, previous_day) AS days"
    ).drop("previous_day")
    anomaly_type_expr = (
        "CASE WHEN km < previous_km THEN 'backwards' "
        f"WHEN km - previous_km > {MAX_KM_PER_DAY} * greatest(days, 1) THEN 'jump' END"
    )
    return intervals_df.selectExpr("*", f"{anomaly_type_expr} AS kind").where(
        "kind IS NOT NULL"
    )


def repeat_repairs(spark: SparkSession, archive: str) -> DataFrame:
    """Find articles refitted to the same vehicle within the warranty period, with the workshop that last fitted them."""
    tables = Archive(spark, archive)
    orders_df = get_order_facts(
        tables, SERVICE, "imm_norm", "date_ds", "fournisseur_ds"
    )
    articles_df = (
        tables.accepted_rows(SERVICE, "nds_ds", "code_art")
        .select("nds_ds", "file_id", "code_art")
        .dropna()
    )
    repairs_df = lookup(
        articles_df.distinct(),
        orders_df.dropna(subset=["imm_norm", "date_ds"]),
        ["nds_ds", "file_id"],
    )
    lagged_df = ordered_scan(
        repairs_df.drop("feed", "file_id"),
        ["imm_norm", "code_art"],
        ["date_ds", "nds_ds"],
        before=lag_value("struct(nds_ds, fournisseur_ds, date_ds)"),
    )
    return lagged_df.selectExpr(
        "nds_ds",
        "code_art",
        "imm_norm",
        "before.nds_ds AS previous_nds_ds",
        "before.fournisseur_ds AS previous_supplier",
        "datediff(date_ds, before.date_ds) AS days",
    ).where(f"days <= {WARRANTY_DAYS}")


def service_cost_recharge(spark: SparkSession, archive: str) -> DataFrame:
    """Attribute each service order's cost to the client who had the vehicle under contract on the service date.

    If several contracts cover the date, the one with the latest start is charged. A null end date means open-ended.
    """
    tables = Archive(spark, archive)
    orders_df = materialize(
        get_order_facts(tables, SERVICE, "imm_norm", "date_ds", "cost")
    )
    max_date_expr = f"DATE'{SERVICE.years[1]}-12-31'"
    contracts_df = tables.current_rows(
        CONTRACTS, "imm_norm", "client", "date_debut_cp", "date_fin_cp"
    ).selectExpr(
        "imm_norm",
        "row_no",
        "client",
        "date_debut_cp",
        f"coalesce(date_fin_cp, {max_date_expr}) AS ends",
    )
    coverage_df = find_covering_periods(
        orders_df,
        "date_ds",
        contracts_df,
        "date_debut_cp",
        "ends",
        "imm_norm",
        ["date_debut_cp", FIRST_ROW_RANK],
    )
    return skew_aware_join(
        orders_df, coverage_df, ["imm_norm", "date_ds"], "nds_ds", "left"
    ).selectExpr(
        "nds_ds",
        "imm_norm",
        "date_ds",
        "double(cost) AS cost",
        "coalesce(n_covering, 0) AS n_covering",
        "period.client AS client",
        "period.date_debut_cp AS date_debut_cp",
    )


def service_fleet_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile all service and fleet orders, reporting plate and article differences for orders in both feeds."""
    tables = Archive(spark, archive)
    sides = {
        "ds": (SERVICE, COST_COLUMNS, LINE_COST_EXPR),
        "fleet": (FLEET, ("mt_ht_ds",), "mt_ht_ds"),
    }
    lines_df = union_all(
        compute_once(
            tables.current_rows(feed, "imm_norm", "code_art", *columns),
            amount=amount_expr,
        ).selectExpr(
            "nds_ds",
            "code_art",
            f"true AS in_{side}",
            f"amount AS {side}_amount",
            f"IF(imm_norm IS NULL, NULL, struct(row_no, imm_norm)) AS {side}_plate",
        )
        for side, (feed, columns, amount_expr) in sides.items()
    )
    common_aggs = {
        **{f"in_{side}": f"bool_or(in_{side})" for side in sides},
        **{f"{side}_plate": f"min({side}_plate)" for side in sides},
    }
    amount_aggs = {f"{side}_amount": exact_sum(f"{side}_amount") for side in sides}
    articles_df = materialize(
        summarize(lines_df, ["nds_ds", "code_art"], **common_aggs, **amount_aggs)
    )
    total_aggs = {
        "service_cost": "double(sum(ds_amount))",
        "fleet_amount": "double(sum(fleet_amount))",
    }
    orders_df = materialize(
        summarize(
            articles_df, ["nds_ds"], **common_aggs, **total_aggs, n_articles="count(*)"
        )
    )
    matched_orders_df = orders_df.where("in_ds AND in_fleet").select(
        "nds_ds", "n_articles"
    )
    differences_df = summarize(
        salted_join(
            articles_df,
            matched_orders_df,
            ["nds_ds"],
            "n_articles",
            "code_art",
            "left_semi",
        ),
        ["nds_ds"],
        only_in_ds="sort_array(collect_list(IF(in_fleet, NULL, code_art)))",
        only_in_fleet="sort_array(collect_list(IF(in_ds, NULL, code_art)))",
    )
    return orders_df.join(differences_df, "nds_ds", "left").selectExpr(
        "nds_ds",
        "CASE WHEN in_ds AND in_fleet THEN 'both' WHEN in_ds THEN 'ds' ELSE 'fleet' END AS source",
        "service_cost",
        "fleet_amount",
        "ds_plate.imm_norm = fleet_plate.imm_norm AS same_plate",
        *(f"only_in_{side}" for side in sides),
    )
