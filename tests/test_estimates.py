"""Test approximate aggregations against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import combinations

from feedforge.plans import estimates
from tests.comparing import run_sql, parametrize_archives, collect_rows


@parametrize_archives
def test_approx_vehicles_serviced(spark, archive):
    exact = run_sql(
        archive,
        """
        SELECT period, count(*), count(DISTINCT imm_norm)
        FROM (SELECT imm_norm, unnest([strftime(date_ds, '%Y-%m'), strftime(date_ds, '%Y'), 'all']) AS period
              FROM (SELECT imm_norm, date_ds FROM ds_accepted UNION ALL SELECT imm_norm, date_ds FROM fleet_accepted)
              WHERE imm_norm IS NOT NULL AND date_ds IS NOT NULL)
        GROUP BY period
        """,
    )
    approx = collect_rows(estimates.approx_vehicles_serviced(spark, archive))
    for (*period, estimate), (*exact_period, exact_count) in zip(
        sorted(approx), sorted(exact), strict=True
    ):
        assert period == exact_period and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_sketches_merge_across_overlapping_exports(spark):
    def build_sketches(start, end):
        df = spark.range(start, end).selectExpr(
            "'ds' AS feed", "string(id) AS imm_norm", "DATE'2024-03-04' AS date_ds"
        )
        return estimates.plate_summaries(df)

    merged = estimates.estimate_vehicles_per_period(
        build_sketches(0, 200_000).union(build_sketches(100_000, 300_000))
    ).first()
    assert merged.n_rows == 400_000 and abs(merged.n_vehicles - 300_000) < 6000


@parametrize_archives
def test_approx_price_quantiles(spark, archive):
    query = """
        SELECT code_art, list(price ORDER BY price) FROM ds_costed WHERE price > 0 AND code_art NOTNULL GROUP BY 1
    """
    exact = dict(run_sql(archive, query))
    approx = collect_rows(estimates.approx_price_quantiles(spark, archive))
    assert sorted(row[0] for row in approx) == sorted(exact)
    for code, n_rows, *quantile_prices in approx:
        prices, tolerance = exact[code], 0.01 * n_rows + 1
        assert (
            n_rows == len(prices)
            and quantile_prices == sorted(quantile_prices)
            and set(quantile_prices) <= set(prices)
        )
        for price, quantile in zip(quantile_prices, (0.1, 0.5, 0.9)):
            assert (
                bisect_left(prices, price) + 1 - tolerance
                <= quantile * n_rows
                <= bisect_right(prices, price) + tolerance
            )


@parametrize_archives
def test_approx_heavy_keys(spark, archive):
    ((n_rows,),) = run_sql(archive, "SELECT count(*) FROM service_lines")
    query = """
        SELECT (name, value), count(*) FROM (UNPIVOT ds_typed ON imm_norm, nds_ds, code_art, fournisseur_ds) GROUP BY 1
    """
    exact = dict(run_sql(archive, query))
    approx = {
        (column, value): n
        for column, value, n in collect_rows(
            estimates.approx_heavy_keys(spark, archive)
        )
    }
    assert {key for key, n in exact.items() if n >= 0.01 * n_rows} <= set(approx)
    assert all(
        exact[key] >= 0.005 * n_rows >= abs(n - exact[key]) for key, n in approx.items()
    )


@parametrize_archives
def test_approx_similar_exports(spark, archive):
    files = run_sql(
        archive,
        "SELECT file_id, list(nds_ds) FROM ds_typed WHERE nds_ds IS NOT NULL GROUP BY 1",
    )
    exact = {
        (a, b): len({*left} & {*right}) / len({*left, *right})
        for (a, left), (b, right) in combinations(sorted(files), 2)
    }
    approx = {
        (a, b): similarity
        for a, b, similarity in collect_rows(
            estimates.approx_similar_exports(spark, archive)
        )
    }
    assert approx and {
        pair for pair, similarity in exact.items() if similarity >= 0.8
    } <= set(approx)
    assert all(
        exact[pair] >= 0.6 and abs(similarity - exact[pair]) <= 0.15
        for pair, similarity in approx.items()
    )
