"""Approximate queries using small, mergeable sketches, where an exact result would shuffle every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import FLEET, SERVICE
from feedforge.functions import literal, text_array
from feedforge.operators.conform import parse_cells
from feedforge.operators.grouping import summarize, union_all
from feedforge.operators.similarity import find_similar_sets
from feedforge.plans.workshop import get_article_prices
from feedforge.session import resolve_job_folder, write_table
from feedforge.sources.archive import Archive

# HyperLogLog with 2 ** 15 registers has a standard error of 0.6%.
PLATE_SKETCH_LOG_SIZE = 15
# A quantile's rank error is at most the number of prices divided by this value.
QUANTILE_ACCURACY = 2000
# Minimum row share for a heavy hitter, and enough counters to keep the count error within 0.1% of all rows.
HEAVY_HITTER_MIN_SHARE = 0.0075
HEAVY_HITTER_COUNTERS = 3000
# Per-task sketches are first merged into this many groups, so that no single task merges them all.
MERGE_GROUPS = 256
SIMILARITY_THRESHOLD = 0.7


def plate_summaries(df: DataFrame) -> DataFrame:
    """Build an HLL sketch of plates per ``feed`` and ``month``, skipping rows with null ``imm_norm`` or ``date_ds``."""
    with_month = df.dropna(subset=["imm_norm", "date_ds"]).selectExpr(
        "*", "trunc(date_ds, 'month') AS month"
    )
    sketch_expr = f"hll_sketch_agg(imm_norm, {PLATE_SKETCH_LOG_SIZE})"
    return summarize(
        with_month, ["feed", "month"], n_rows="count(*)", plates=sketch_expr
    )


def estimate_vehicles_per_period(sketches: DataFrame) -> DataFrame:
    """Merge ``plate_summaries``, such as stored and new ones, to estimate vehicle counts by month, year and overall."""
    periods = sketches.selectExpr(
        "*",
        "explode(array(left(string(month), 7), string(year(month)), 'all')) AS period",
    )
    return summarize(
        periods,
        ["period"],
        n_rows="sum(n_rows)",
        n_vehicles="hll_sketch_estimate(hll_union_agg(plates))",
    )


def approx_vehicles_serviced(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Write sketches of the serviced plates per feed and month, and use them to estimate vehicles per period."""
    tables = Archive(spark, archive)
    rows = union_all(
        tables.accepted_rows(feed, "imm_norm", "date_ds").selectExpr(
            "*", f"{literal(feed.name)} AS feed"
        )
        for feed in (SERVICE, FLEET)
    )
    return estimate_vehicles_per_period(
        write_table(
            plate_summaries(rows), resolve_job_folder(spark, "plate-summaries", output)
        )
    )


def approx_price_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each article's 10th, 50th and 90th price percentiles, as a benchmark for quotes."""
    quantiles = summarize(
        get_article_prices(Archive(spark, archive)),
        ["code_art"],
        n_rows="count(*)",
        band=f"percentile_approx(price, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})",
    )
    return quantiles.selectExpr(
        "code_art", "n_rows", "band[0] AS p10", "band[1] AS p50", "band[2] AS p90"
    )


def approx_heavy_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Find plates, orders, articles and suppliers on about 1% or more of the raw service lines, in one pass."""
    columns = ["imm_norm", "nds_ds", "code_art", "fournisseur_ds"]
    unpivoted = parse_cells(
        Archive(spark, archive).raw(SERVICE), SERVICE, columns
    ).selectExpr(
        f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        f"inline(arrays_zip({text_array(columns)}, array({', '.join(columns)}))) AS (column_name, value)",
    )
    sketch_expr = f"approx_top_k_accumulate(value, {HEAVY_HITTER_COUNTERS})"
    partial_sketches = summarize(
        unpivoted,
        ["column_name", "merge_group"],
        n_all="count(*)",
        counters=sketch_expr,
    )
    merged_sketches = summarize(
        partial_sketches,
        ["column_name"],
        n_all="sum(n_all)",
        counters=f"approx_top_k_combine(counters, {HEAVY_HITTER_COUNTERS})",
    )
    top_values = merged_sketches.selectExpr(
        "*",
        f"inline(approx_top_k_estimate(counters, {HEAVY_HITTER_COUNTERS})) AS (value, n_rows)",
    )
    return top_values.where(
        f"value IS NOT NULL AND n_rows >= {HEAVY_HITTER_MIN_SHARE} * n_all"
    ).select("column_name", "value", "n_rows")


def approx_similar_exports(spark: SparkSession, archive: str) -> DataFrame:
    """Find pairs of service exports that contain nearly the same orders, across all folders."""
    orders = parse_cells(Archive(spark, archive).raw(SERVICE), SERVICE, ["nds_ds"])
    pairs = find_similar_sets(orders, "file_id", "nds_ds", SIMILARITY_THRESHOLD)
    return pairs.selectExpr("a AS file_a", "b AS file_b", "similarity")
