"""Tests for merge operators and their target stores."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from feedforge.operators.merge import (
    MergePolicy,
    classify_changes,
    mark_superseded,
    upsert,
)
from feedforge.sources.store import AppendTable, KeyedStore
from tests.archives import create_df, parse_utc
from tests.comparing import assert_rows_equal

BEFORE = datetime(2024, 1, 1)
NOW = datetime(2025, 1, 1)
INCOMING_SCHEMA = "doc_id string, doc_sig string, client string"


@pytest.fixture
def stored(spark):
    timestamp = parse_utc("2024-01-01")
    rows = [
        (key, sig, "X", "note", timestamp, timestamp)
        for key, sig in (("a", "s1"), ("b", "s2"), ("d", "s5"), ("e", None))
    ]
    return create_df(
        spark,
        rows,
        f"{INCOMING_SCHEMA}, remark string, created_at timestamp, updated_at timestamp",
    )


@pytest.fixture
def batch(spark):
    rows = [("a", "s1", "Z"), ("b", "s3", None), ("c", "s4", "Y"), ("e", "s6", "Y")]
    return create_df(spark, rows, INCOMING_SCHEMA)


def test_document_stored_without_a_signature_counts_as_inserted(stored, batch):
    actions_df = classify_changes(stored, batch, "doc_sig").select("doc_id", "action")
    assert_rows_equal(
        actions_df,
        [("a", "skipped"), ("b", "updated"), ("c", "inserted"), ("e", "inserted")],
    )


@pytest.mark.parametrize("nulls", ["erase", "keep"])
@pytest.mark.parametrize("created_at", ["preserve", "reset"])
def test_upsert_policies(stored, batch, nulls, created_at):
    policy = MergePolicy(nulls=nulls, created_at=created_at)
    expected_created_at = BEFORE if created_at == "preserve" else NOW
    expected = [
        ("a", "s1", "X", "note", BEFORE, BEFORE),
        ("b", "s3", "X" if nulls == "keep" else None, "note", expected_created_at, NOW),
        ("c", "s4", "Y", None, NOW, NOW),
        ("d", "s5", "X", "note", BEFORE, BEFORE),
        ("e", "s6", "Y", "note", expected_created_at, NOW),
    ]
    merged_df = upsert(stored, batch, policy, NOW)
    assert_rows_equal(merged_df, expected)
    assert_rows_equal(upsert(merged_df, batch, policy, datetime(2026, 1, 1)), expected)


def test_absent_column_keeps_its_stored_value(stored, batch):
    merged_df = upsert(
        stored, batch.selectExpr("*", "array('client') AS absent"), MergePolicy(), NOW
    )
    assert merged_df.where("doc_id = 'b'").first().client == "X"


def test_purge_ranks_invalid_dates_last_and_keeps_documents_without_plate(spark):
    rows = [
        ("x", "p", "2024-01-01"),
        ("y", "p", "2025-01-01"),
        ("z", "p", "2025-01-01"),
        ("w", "p", "2026-02-30"),
    ]
    rows += [("u", None, None), ("v", None, None), ("s", "", None), ("t", "", None)]
    marked_df = mark_superseded(
        create_df(spark, rows, "doc_id string, plate string, end string"),
        "plate",
        "end",
    )
    assert_rows_equal(
        marked_df.where("superseded").select("doc_id", "kept_doc_id"),
        [("x", "y"), ("z", "y"), ("w", "y")],
    )
    deduplicated_df = marked_df.where("NOT superseded").select("doc_id", "plate", "end")
    assert (
        mark_superseded(deduplicated_df, "plate", "end").where("superseded").isEmpty()
    )


def test_keyed_store_matches_dict_semantics_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedStore, "MAX_CHANGE_SETS", 2)
    rng, expected = random.Random(1), {}
    for step in range(7):
        deleted_keys, upserted_keys = rng.sample("abcdefgh", 3), rng.sample(
            "abcdefgh", 3
        )
        expected = {
            **{
                key: value for key, value in expected.items() if key not in deleted_keys
            },
            **dict.fromkeys(upserted_keys, step),
        }
        changes = [(key, None, True) for key in deleted_keys] + [
            (key, step, None) for key in upserted_keys
        ]
        store = KeyedStore(spark, str(tmp_path))
        store.write(
            create_df(
                spark, changes, "doc_id string, value int, _deleted boolean"
            ).coalesce(1)
        )
        assert_rows_equal(store.read(), expected.items())
        assert len(store.head.parts) <= 3


def test_small_changes_never_rewrite_a_large_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedStore, "MAX_CHANGE_SETS", 2)
    store = KeyedStore(spark, str(tmp_path), ["id"])
    store.write(spark.range(2000).selectExpr("id", "md5(string(id)) AS text"))
    (snapshot,) = store.head.parts
    store.write(spark.sql("SELECT 0L AS id, 'gone' AS text, true AS _deleted"))
    store.write(spark.sql("SELECT 1L AS id, 'folded' AS text"))
    store.write(spark.sql("SELECT 2L AS id, 'new' AS text"))
    assert len(store.head.parts) == 3 and store.head.parts[0] == snapshot
    assert_rows_equal(store.read().where("id < 3"), [(1, "folded"), (2, "new")])
    assert_rows_equal(store.last_written(), [(2, "new", False)])


def test_small_changes_never_rewrite_a_large_change_set(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedStore, "MAX_CHANGE_SETS", 3)
    store = KeyedStore(spark, str(tmp_path), ["id"])
    for n_rows in (20_000, 4000):
        store.write(
            spark.range(n_rows).selectExpr("id", f"md5(string(id + {n_rows})) AS text")
        )
    large_parts = store.head.parts
    for key in range(5):
        store.write(
            spark.sql(f"SELECT {key}L AS id, 'new' AS text, {key == 0} AS _deleted")
        )
    assert store.head.parts[:2] == large_parts and len(store.head.parts) <= 4
    assert_rows_equal(
        store.read().where("id < 5"), [(key, "new") for key in range(1, 5)]
    )


def test_store_supports_schema_evolution(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path))
    store.write(spark.sql("SELECT 'a' AS doc_id"))
    store.write(spark.sql("SELECT 'b' AS doc_id, 1 AS added"))
    assert_rows_equal(store.read(), [("a", None), ("b", 1)])


def test_append_table_hides_uncommitted_rows_and_rejects_conflicting_commit(
    spark, tmp_path
):
    writer = AppendTable(spark, str(tmp_path))
    concurrent_writer = AppendTable(spark, str(tmp_path))
    staged_part = writer.stage(spark.range(2))
    assert AppendTable(spark, str(tmp_path)).read() is None
    writer.commit(staged_part)
    with pytest.raises(FileExistsError):
        concurrent_writer.write(spark.range(5))
    assert_rows_equal(AppendTable(spark, str(tmp_path)).read(), [(0,), (1,)])
