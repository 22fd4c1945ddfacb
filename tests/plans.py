"""Detect physical plans that do not scale to large datasets."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Matches row-at-a-time Python UDFs, Cartesian and nested loop joins, and unpartitioned windows.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin|Sort .*\n.*Exchange SinglePartition"
)


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    match = _UNSCALABLE_PLAN_PATTERN.search(
        df._jdf.queryExecution().executedPlan().toString()
    )
    assert not match, f"the plan does not scale: {match[0]}"
    return df
