"""Test the query plans produced by the DataFrame helpers for corpus operators."""

from __future__ import annotations

import re

import pytest

from feedforge.llm.frames import ROW_KEY, hash_join, stage


@pytest.mark.parametrize(("how", "n_rows"), [("left", 100), ("left_anti", 60)])
def test_hash_join_sets_partition_count_from_build_side_and_shuffles_each_side_once(
    spark, monkeypatch, how, n_rows
):
    monkeypatch.setattr("feedforge.llm.frames.MAX_HASHED_ROWS", 4)
    keyed_df = (
        spark.range(100)
        .selectExpr("id AS doc_id", "string(id) AS text")
        .selectExpr(f"{ROW_KEY} AS key", "text")
    )
    joined_df = hash_join(
        keyed_df,
        stage(keyed_df.select("key").where("key.doc_id < 40"), "keys"),
        ["key"],
        how,
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", plan
    ) == ["11", "11"]
    assert joined_df.count() == n_rows
