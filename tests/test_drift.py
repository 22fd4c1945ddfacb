"""Test handling of header and date format drift. All misspellings are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedforge.feeds import FEEDS, PURCHASES, REGISTER, REPLACEMENTS, get_feed
from feedforge.loading import Loader
from feedforge.loading.documents import PURCHASE_HEADER
from feedforge.operators.assignment import best_pairs
from feedforge.operators.headers import bind_headers
from feedforge.plans.repairs import recover_drifted_columns
from feedforge.sources.exports import RowTableSource
from tests import rules
from tests.archives import create_df, make_file_rows, listed, parse_utc, write_archive
from tests.comparing import run_sql, assert_rows_equal, parametrize_archives
from tests.spreadsheets import reference_read_workbook, build_workbook
from tests.test_workbooks import write_reference_archive, read_workbook_contents


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(st.tuples(st.integers(0, 4), st.integers(0, 4)), st.integers(1, 2))
)
def test_assignment_matches_brute_force_optimum(distances):
    candidates = [
        {"column_no": column, "position": cell, "edits": n}
        for (column, cell), n in distances.items()
    ]
    assert {
        pair["column_no"]: pair["position"] for pair in best_pairs(candidates)
    } == rules.find_best_column_matching(distances)


def test_fuzzy_matching_is_opt_in_and_binds_only_similar_unmatched_labels(spark):
    header = [
        "Clients",
        "Cliente",
        "W",
        "Modele",
        "Modeles",
        "Societ",
        "Imatriculaton",
        "Date MEC",
        None,
    ]
    sheets_df = create_df(
        spark, [(1, 7, header)], "file_id bigint, row_no int, cells array<string>"
    )
    files_df = create_df(spark, [("parc", 1), ("rl", 1)], "feed string, file_id bigint")
    feeds = [replace(REGISTER, bind_drifted=True), REPLACEMENTS]
    bindings = {
        row.feed: row for row in bind_headers(sheets_df, files_df, feeds).collect()
    }
    expected = [
        ("client", "Clients", 0, 1),
        ("date_mec", "Date MEC", 7, 2),
        ("imm", "Imatriculaton", 6, 2),
    ]
    assert list(map(tuple, bindings["parc"].rebound)) == [
        *expected,
        ("societe", "Societ", 5, 1),
    ]
    assert bindings["parc"].bound == ["imm", "date_mec", "modele", "client", "societe"]
    assert (bindings["rl"].rebound, bindings["rl"].status) == ([], "no_header")


def test_repair_loads_rejected_file_and_reports_fuzzy_matches(spark, tmp_path):
    loans = build_workbook(
        {"Sheet": [*[["banner"]] * 7, ["Referense", "Immatriculation"], ["R", "1"]]}
    )
    purchases = build_workbook(
        {"Sheet": [["banner"], ["N° BC", "Villes"], ["filled", "Fès"], ["blank"]]}
    )
    archive = write_archive(
        tmp_path / "archive",
        export_files=[
            listed(1, "rl.xlsx", "2025-03-01"),
            listed(2, "bc.xlsx", "2025-03-01"),
        ],
        workbooks=[
            {"file_id": 1, "content": loans},
            {"file_id": 2, "content": purchases},
        ],
    )
    repaired_df = recover_drifted_columns(spark, archive, output=f"{tmp_path}/stores")
    assert_rows_equal(
        repaired_df.selectExpr(
            "feed", "doc_id", "file_id", "old_sig = new_sig", "rebound"
        ),
        [
            ("rl", "R", 1, None, ["reference_rl"]),
            ("cb", "filled", 2, True, ["city_cb"]),
        ],
    )
    expected_matches = [
        ("rl", 1, "reference_rl", "Referense", 0, 1),
        ("cb", 2, "city_cb", "Villes", 1, 1),
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/stores/rebound_labels"), expected_matches
    )
    reports = json.loads((tmp_path / "stores/repair.json").read_text())
    counts = {
        report["feed"]: (report["inserted"], report["updated"], report["skipped"])
        for report in reports
        if report["stored"]
    }
    assert counts == {"cb": (0, 1, 1), "rl": (1, 0, 0)}


@parametrize_archives
def test_repair_writes_diff_between_exact_and_fuzzy_loads(spark, archive, tmp_path):
    def build_incoming_query(feed):
        header = (
            f"to_json(struct_pack({', '.join(PURCHASE_HEADER)}))"
            if feed is PURCHASES
            else "NULL"
        )
        july_source = f"{feed.name}_incoming WHERE month(run_time) = 7"
        return (
            f"SELECT '{feed.name}', doc_id, file_id, sig, {header} FROM {july_source}"
        )

    def run_reference_load(name, feeds):
        rows = run_sql(
            write_reference_archive(archive, tmp_path / name, feeds),
            " UNION ALL ".join(map(build_incoming_query, FEEDS)),
        )
        return {row[:2]: row[2:] for row in rows}

    @cache
    def get_recovered_columns(feed_name, file_id):
        workbook = reference_read_workbook(files[file_id])
        feed = get_feed(feed_name)
        return sorted(
            rules.match_drifted_columns(
                workbook[feed.sheet or next(iter(workbook))][feed.header_row], feed
            )
        )

    old = run_reference_load("old", FEEDS)
    new = run_reference_load(
        "new", [replace(feed, bind_drifted=True) for feed in FEEDS]
    )
    files = read_workbook_contents(archive)
    expected = []
    for key, (file_id, *new_values) in new.items():
        _, *old_values = old.get(key, [None] * 3)
        if new_values != old_values:
            expected.append(
                (
                    *key,
                    file_id,
                    old_values[0],
                    new_values[0],
                    get_recovered_columns(key[0], file_id),
                )
            )
    assert expected
    assert_rows_equal(recover_drifted_columns(spark, archive), expected)


@pytest.mark.parametrize("detect", [True, False])
def test_month_first_detection_requires_enough_unambiguous_dates(
    spark, tmp_path, detect
):
    date_samples = {
        "month first": ["03/25/2024", " 3-26-24 10:30", "12.31.2024", "25/03/2024"],
        "one stray": ["03/25/2024"],
        "day first": ["03/25/2024", "03/26/2024", *["25/03/2024"] * 3],
        "no dates": ["02/30/2024", "03/25/1890", "2024-03-25", None],
    }
    files = [
        listed(n, "rl.xlsx", "2025-03-01", folder_id=n)
        for n in range(len(date_samples))
    ]
    rows = []
    for file_id, (name, dates) in enumerate(date_samples.items()):
        loans = (
            {"reference_rl": f"{name} {n}", "date_rl": raw_date}
            for n, raw_date in enumerate(["03/04/2024", *dates])
        )
        rows += make_file_rows(
            file_id,
            *({**loan, "imm": "1", "date_fin_rl": "03/04/2024"} for loan in loans),
        )
    archive = write_archive(
        tmp_path / "archive", export_files=files, replacement_rows=rows
    )
    loader = Loader(
        RowTableSource(spark, archive),
        f"{tmp_path}/stores",
        [replace(REPLACEMENTS, detect_date_order=detect)],
    )
    (report,) = loader.run(parse_utc("2025-04-01"))

    stored = {row.doc_id: row for row in loader.store(REPLACEMENTS).read().collect()}
    assert [stored[f"{name} 0"].date_rl.month for name in date_samples] == [
        3 if detect else 4,
        4,
        4,
        4,
    ]
    assert [stored[f"month first {n}"].date_rl.day for n in range(1, 5)] == [
        25,
        26,
        31,
        25,
    ]
    assert {row.date_fin_rl for row in stored.values()} == {date(2024, 4, 3)}
    if detect:
        month_first_df = spark.read.parquet(f"{report.details}/date_orders").where(
            "is_month_first"
        )
        assert_rows_equal(
            month_first_df.select("file_id", "column_name", "n_ambiguous"),
            [(0, "date_rl", 1)],
        )
