"""Compare each job with its reference SQL query on realistic, messy and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from feedforge.catalog import JOBS
from feedforge.crosscheck import load_reference_queries
from feedforge.session import materialize, write_table
from tests.comparing import assert_matches_sql
from tests.plans import assert_scalable_plan

SQL_BY_JOB = load_reference_queries()


def _assert_job_output(spark, archive: str, name: str) -> None:
    result_df = assert_scalable_plan(JOBS[name](spark, archive))
    if name in SQL_BY_JOB:
        assert_matches_sql(result_df, archive, SQL_BY_JOB[name])
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def checks(request, spark, guarded) -> Iterator[dict[tuple[str, str], Future]]:
    """Run all selected cases concurrently, since a single small job would leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(
                _assert_job_output,
                spark,
                request.getfixturevalue(case["tables"]),
                case["name"],
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def test_plan_guard_rejects_cross_join_before_write_or_checkpoint(
    spark, guarded, tmp_path
):
    cross_joined_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    for action in (materialize, lambda df: write_table(df, str(tmp_path / "table"))):
        with pytest.raises(AssertionError, match="does not scale"):
            action(cross_joined_df)
