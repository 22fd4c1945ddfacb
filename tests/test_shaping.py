"""Test the transformation of raw rows into documents."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, datetime

import pytest

from feedforge.feeds import CLAIMS, CONTRACTS, FLEET, PURCHASES, REGISTER, SERVICE
from feedforge.loading import DocumentStore
from feedforge.loading.documents import (
    LATEST_CONTRACTS,
    SERVICE_LINES,
    SERVICE_ORDERS,
    DOCUMENT_SPECS,
)
from feedforge.operators import sequences
from feedforge.operators.conform import clean_columns, parse_cells
from feedforge.operators.headers import rename_headers
from tests import rules
from tests.archives import create_df, make_file_rows
from tests.comparing import assert_rows_equal, collect_rows


def create_raw_df(spark, feed, *rows):
    return create_df(spark, make_file_rows(1, *rows), feed.schema).selectExpr(
        "*", "timestamp_seconds(0) AS modified_time"
    )


def build_feed_documents(spark, feed, *rows):
    return DOCUMENT_SPECS[feed.name].build(create_raw_df(spark, feed, *rows), feed)


def documents(spark, feed, *rows):
    return build_feed_documents(spark, feed, *rows).documents


def collect_ordered_lines(build_result):
    return [row.line for row in build_result.lines.sort("doc_id", "line_no").collect()]


def test_rename_headers_matches_normalized_labels(spark):
    df = spark.sql("VALUES ('a', 'b', 'c', 'd', 'e', 'f')").toDF(
        "IMMATRICULATION", "qte", "Extra", "Qté.", "N°DS", "date ds"
    )
    assert rename_headers(df, SERVICE).first().asDict() == {
        "date_ds": "f",
        "imm": "a",
        "nds_ds": "e",
        "qte_ds": "d",
    }
    with pytest.raises(ValueError, match="nds_ds, date_ds"):
        rename_headers(df.select("qte"), SERVICE)
    with pytest.raises(ValueError, match="none of the columns"):
        rename_headers(df.select("Extra"), REGISTER)


def test_clean_columns_preserves_non_string_columns(spark):
    df = spark.sql("VALUES (' a_x000A_b', 1, 'NULL')").toDF(
        "Cat. Article", "n", "other"
    )
    assert clean_columns(df).first().asDict() == {
        "Cat. Article": "a b",
        "n": 1,
        "other": None,
    }


def test_parse_cells_parses_only_requested_columns(spark):
    raw_df = create_raw_df(
        spark,
        REGISTER,
        {"imm": " - ", "vin": "v-1", "date_mec": "45355", "client": " c "},
    )
    row = parse_cells(raw_df, REGISTER, ["vehicle_key", "date_mec"]).first()
    assert (row.vehicle_key, row.date_mec, row.client) == (
        "V1",
        date(2024, 3, 4),
        " c ",
    )
    with pytest.raises(ValueError, match="no column epave"):
        parse_cells(raw_df, REGISTER, ["epave"])


def test_lines_sort_lexicographically_and_keep_duplicates(spark):
    line_items = [("A", "2"), ("A", "10"), (None, "1"), ("A", "2")]
    order = build_feed_documents(
        spark,
        SERVICE,
        *(
            {"nds_ds": "D", "imm": "1", "code_art": code, "qte_ds": quantity}
            for code, quantity in line_items
        ),
    )
    lines = collect_ordered_lines(order)
    assert [(line.code_art, line.qte_ds) for line in lines] == [
        (None, "1"),
        ("A", "10"),
        ("A", "2"),
        ("A", "2"),
    ]
    assert order.documents.first().lines_sig == rules.signature(
        [line.asDict() for line in lines]
    )


def test_lines_with_equal_sort_keys_keep_source_order(spark):
    order = build_feed_documents(
        spark,
        SERVICE,
        *({"nds_ds": "D", "imm": "1", "km_ds": km} for km in ("200", "100", "300")),
    )
    assert [line.km_ds for line in collect_ordered_lines(order)] == [
        "200",
        "100",
        "300",
    ]


def test_service_order_takes_first_keys_and_latest_date(spark):
    order_df = documents(
        spark,
        SERVICE,
        {"nds_ds": "D", "date_ds": "2030-01-01"},
        {"nds_ds": "D", "ww": "WW 1", "date_ds": "2024-02-01"},
        {"nds_ds": "D", "imm": "2-B"},
        {"nds_ds": "D", "imm": "1-A", "date_ds": "2024-01-05"},
        {"imm": "1-A"},
    )
    expected = [("D", "2b", "ww1", datetime(2024, 2, 1), 3)]
    assert_rows_equal(
        order_df.select("doc_id", "vehicle_id", "ww_norm", "date_event", "n_lines"),
        expected,
    )


def test_fleet_line_conforms_to_service_line_schema(spark):
    (line,) = collect_ordered_lines(
        build_feed_documents(
            spark,
            FLEET,
            {"nds_ds": "D", "imm": "1", "qte_ds": "8.00", "mt_ht_ds": "100"},
        )
    )
    populated_fields = {
        "nds_ds": "D",
        "imm": "1",
        "imm_norm": "1",
        "qte_ds": "8",
        "prix_unitaire_ds_ds": "12.5",
    }
    assert line.asDict() == {**dict.fromkeys(SERVICE_LINES.fields), **populated_fields}


def test_purchase_header_and_totals(spark):
    lines = [
        {
            "num_bc": "stated",
            "amount_ht_cb": "10",
            "supplier_cb": " ",
            "city_cb": "Rabat",
        },
        {
            "num_bc": "stated",
            "amount_ht_cb": "5.5",
            "total_ht_cb": "99.0",
            "supplier_cb": "S1",
            "city_cb": "Fès",
        },
        {"num_bc": "cancels", "amount_ht_cb": "10"},
        {"num_bc": "cancels", "amount_ht_cb": "-10"},
        {"num_bc": "partial", "amount_ht_cb": "10.5"},
        {"num_bc": "partial"},
        {"num_bc": "partial", "amount_ht_cb": "7", "imm": None},
        {"num_bc": "free", "amount_ht_cb": "3", "total_ht_cb": "0"},
    ]
    orders_df = documents(spark, PURCHASES, *({"imm": "1", **line} for line in lines))
    assert_rows_equal(
        orders_df.select(
            "doc_id", "amount_ht_sum_cb", "total_ht_cb", "supplier_cb", "city_cb"
        ),
        [
            ("stated", 15.5, "99", "S1", "Rabat"),
            ("cancels", 0.0, None, None, None),
            ("partial", 10.5, "10.5", None, None),
            ("free", 3.0, "0", None, None),
        ],
    )


def test_null_plate_contracts_deduplicate_to_one_without_fallback_key(spark):
    contracts = [
        ("1-A-1", "V1", "2024-01-01"),
        ("1a1", "V2", "2025-01-01"),
        (None, "V3", "2026-01-01"),
        (None, "V4", None),
    ]
    raw_df = create_raw_df(
        spark,
        CONTRACTS,
        *({"imm": imm, "vin": vin, "date_fin_cp": end} for imm, vin, end in contracts),
    )
    assert_rows_equal(
        LATEST_CONTRACTS.build(raw_df, CONTRACTS).documents.select("doc_id", "vin"),
        [("1a1", "V2"), ("V3", "V3")],
    )
    fallback_key_spec = replace(
        LATEST_CONTRACTS, latest_per="coalesce(imm_norm, vin_norm, ww_norm)"
    )
    assert_rows_equal(
        fallback_key_spec.build(raw_df, CONTRACTS).documents.select("doc_id"),
        [("1a1",), ("V3",), ("V4",)],
    )


def test_claim_uses_declaration_date_even_if_before_incident_date(spark):
    declared = {
        "imm": "1",
        "ref_sin": "first",
        "date_declaration": "2024-01-10",
        "date_sin": "2024-03-01",
    }
    undeclared = {"imm": "1", "ref_sin": "second", "date_sin": "2024-02-01"}
    assert documents(spark, CLAIMS, declared, undeclared).first().ref_sin == "second"


@pytest.mark.parametrize("partitions", [2, 7])
def test_streamed_and_collected_orders_have_same_rows_and_signature(
    spark, tmp_path, monkeypatch, partitions
):
    monkeypatch.setattr(sequences, "MAX_WINDOW_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    rng = random.Random(1)
    article_codes = ["é", 'a"b', "c\x1bd", None]
    order_numbers = ["huge"] * 600 + ["large"] * 200 + ["long"] * 100 + ["small"] * 3
    rows = [
        {
            "nds_ds": n,
            "imm": "1",
            "code_art": rng.choice(article_codes),
            "km_ds": str(rng.random()),
        }
        for n in order_numbers
    ]
    raw_df = create_raw_df(session, SERVICE, *rows)
    collected = SERVICE_ORDERS.build(raw_df, SERVICE)
    streamed = replace(SERVICE_ORDERS, max_array_bytes=10_000).build(raw_df, SERVICE)
    assert collected.streamed is None and streamed.streamed.count() == 900

    store = DocumentStore(session, str(tmp_path))
    store.stage_orders(streamed.documents, streamed.lines)
    for _ in range(2):
        store.commit(store.stage_orders(streamed.documents, streamed.lines))
    assert_rows_equal(store.read(), collect_rows(collected.documents))
    assert_rows_equal(
        store.lines(),
        collect_rows(collected.lines.select("doc_id", "line_no", "line.*")),
    )


def test_nine_megabyte_order_preserves_all_lines_and_signature(spark):
    order = build_feed_documents(
        spark,
        SERVICE,
        *(
            {"nds_ds": "D", "imm": "1", "description_ds": f"{n:03}" * 10_000}
            for n in range(300)
        ),
    )
    lines = [line.asDict() for line in collect_ordered_lines(order)]
    assert order.streamed is not None and [
        int(line["description_ds"][:3]) for line in lines
    ] == list(range(300))
    assert_rows_equal(
        order.documents.select("doc_id", "n_lines", "lines_sig"),
        [("D", 300, rules.signature(lines))],
    )
