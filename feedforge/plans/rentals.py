"""Reports on contracts, replacement loans and claims."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import CLAIMS, CONTRACTS, REPLACEMENTS, SERVICE
from feedforge.functions import exact_sum
from feedforge.operators.grouping import summarize
from feedforge.operators.intervals import (
    count_daily_active_keys,
    join_next_event,
    sessionize_periods,
)
from feedforge.operators.sequences import max_before, ordered_scan
from feedforge.plans.loads import QUARTERLY_RUNS
from feedforge.plans.orders import get_odometer_readings
from feedforge.sources.archive import Archive

# A loan that starts more than this many days after an accident is not matched to that claim.
MAX_WAIT_DAYS = 14


def contract_gaps_overlaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find contracts that overlap a vehicle's earlier contracts or follow a gap, with the overlap or gap in days."""
    contracts = Archive(spark, archive).current_rows(
        CONTRACTS, "date_debut_cp", "date_fin_cp"
    )
    with_coverage = ordered_scan(
        contracts.where("date_debut_cp <= date_fin_cp").drop("modified_time"),
        ["vehicle_key"],
        ["date_debut_cp", "date_fin_cp", "row_no"],
        covered_until=max_before("date_fin_cp"),
    )
    gap_days_expr = "datediff(date_debut_cp, covered_until) - 1"
    overlap_days_expr = "datediff(least(date_fin_cp, covered_until), date_debut_cp) + 1"
    return with_coverage.where(f"{gap_days_expr} <> 0").selectExpr(
        "file_id",
        "row_no",
        "vehicle_key",
        "date_debut_cp",
        "covered_until",
        f"IF({gap_days_expr} > 0, 'gap', 'overlap') AS kind",
        f"IF({gap_days_expr} > 0, {gap_days_expr}, {overlap_days_expr}) AS days",
    )


def vehicles_on_hire_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Count the vehicles under contract each day, and how many of them had an active replacement loan."""
    tables = Archive(spark, archive)
    contracts = tables.current_rows(CONTRACTS, "date_debut_cp", "date_fin_cp")
    loans = tables.current_rows(
        REPLACEMENTS, "imm_norm", "date_debut_rl", "date_fin_rl"
    )
    periods = {
        "hired": contracts.selectExpr(
            "vehicle_key AS key",
            "date_debut_cp AS first_day",
            "date_fin_cp AS last_day",
        ),
        "replaced": loans.selectExpr(
            "imm_norm AS key", "date_debut_rl AS first_day", "date_fin_rl AS last_day"
        ),
    }
    daily_counts = count_daily_active_keys(
        periods, {"n_on_hire": "hired", "n_replaced": "hired AND replaced"}
    )
    return daily_counts.withColumnRenamed("day", "hire_date")


def contract_end_mileage(
    spark: SparkSession, archive: str, today: date = QUARTERLY_RUNS[-1].date()
) -> DataFrame:
    """Project the end-of-contract odometer reading of each vehicle still under contract, using linear regression."""
    tables = Archive(spark, archive)
    contracts = tables.current_rows(CONTRACTS, "imm_norm", "date_fin_cp").where(
        f"date_fin_cp >= DATE'{today}'"
    )
    end_dates = summarize(contracts, ["imm_norm"], date_fin_cp="max(date_fin_cp)")
    day_offset_expr = f"datediff(date_ds, DATE'{today}')"
    regressions = summarize(
        get_odometer_readings(tables, SERVICE).where("odometer > 0"),
        ["imm_norm"],
        n_readings="count(*)",
        km_per_day=f"regr_slope(odometer, {day_offset_expr})",
        km_today=f"regr_intercept(odometer, {day_offset_expr})",
        several_days="min(date_ds) < max(date_ds)",
    )
    return (
        regressions.where("several_days")
        .join(end_dates, "imm_norm")
        .selectExpr(
            "imm_norm",
            "date_fin_cp",
            "n_readings",
            "km_per_day",
            f"km_today + km_per_day * datediff(date_fin_cp, DATE'{today}') AS projected_km",
        )
    )


def replacement_spells(spark: SparkSession, archive: str) -> DataFrame:
    """Merge each vehicle's overlapping loans into downtime periods, with computed and stated durations in days."""
    tables = Archive(spark, archive)
    loans = tables.current_rows(
        REPLACEMENTS, "imm_norm", "date_debut_rl", "date_fin_rl", "nbr_jours_rl"
    )
    loans_by_start_date = summarize(
        loans.where("imm_norm IS NOT NULL AND date_debut_rl <= date_fin_rl"),
        ["imm_norm", "date_debut_rl"],
        date_fin_rl="max(date_fin_rl)",
        n_loans="count(*)",
        stated=exact_sum("nbr_jours_rl"),
    )
    return summarize(
        sessionize_periods(
            loans_by_start_date, "imm_norm", "date_debut_rl", "date_fin_rl"
        ),
        ["imm_norm", "spell"],
        spell_start="min(date_debut_rl)",
        spell_end="max(date_fin_rl)",
        days="datediff(max(date_fin_rl), min(date_debut_rl))",
        n_loans="sum(n_loans)",
        stated_days="double(sum(stated))",
    ).drop("spell")


def claim_replacement_match(spark: SparkSession, archive: str) -> DataFrame:
    """Match each accident claim to the vehicle's next replacement loan, if any, and compute the wait in days."""
    tables = Archive(spark, archive)
    claims = tables.current_rows(CLAIMS, "imm_norm", "date_sin").select(
        "ref_sin", "imm_norm", "date_sin"
    )
    loan_columns = ("imm_norm", "date_debut_rl", "nbr_jours_rl")
    loans = tables.current_rows(REPLACEMENTS, *loan_columns).select(
        "reference_rl", *loan_columns
    )
    matched = join_next_event(
        claims,
        "date_sin",
        loans,
        "date_debut_rl",
        "imm_norm",
        MAX_WAIT_DAYS,
        ["reference_rl"],
    )
    return matched.selectExpr(
        *claims.columns,
        "reference_rl",
        "datediff(date_debut_rl, date_sin) AS wait_days",
        "nbr_jours_rl",
    )
