"""Tests for reading workbooks and workbook folders. The corrupt files used here are synthetic."""

from __future__ import annotations

import os
import random
from contextlib import suppress
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from feedforge.feeds import (
    CLAIMS,
    CONTRACTS,
    FEEDS,
    PURCHASES,
    REGISTER,
    REPLACEMENTS,
    get_feed,
)
from feedforge.loading import Loader
from feedforge.plans import sheets
from feedforge.sources.exports import WorkbookFolder
from feedforge.sources.workbook_source import read_workbooks
from feedforge.sources.xlsx import FORMAT_ERRORS, Workbook
from feedforge.streaming.arrivals import read_staged_rows, stream_workbook_ingest
from tests import rules
from tests.archives import parse_utc, write_archive
from tests.comparing import run_sql, assert_rows_equal, parametrize_archives
from tests.metering import metered
from tests.spreadsheets import XmlCell, reference_read_workbook, build_workbook


def read_workbook_contents(archive):
    return {
        row["file_id"]: row["content"]
        for row in pq.read_table(f"{archive}/workbooks.parquet").to_pylist()
    }


def reference_stage_workbook(file_id, content, feed):
    """Return a workbook's staging status for a feed and its data rows mapped to the feed's columns."""
    workbook = reference_read_workbook(content)
    if workbook is None:
        return "unreadable" if content else "empty", []
    sheet = (
        next(iter(workbook.values())) if feed.sheet == 0 else workbook.get(feed.sheet)
    )
    if sheet is None:
        return "no_sheet", []
    if feed.header_row is None:
        known_labels = {rules.label(field.label) for field in feed.fields}
        scores = {
            row_no: len(known_labels & set(map(rules.label, cells)))
            for row_no, cells in sheet.items()
        }
        feed = replace(
            feed,
            header_row=max(
                (row_no for row_no in sheet if scores[row_no] >= 3),
                key=scores.get,
                default=-1,
            ),
        )
    header = sheet.get(feed.header_row, [])
    positions = {rules.label(label): position for position, label in enumerate(header)}
    column_map = {
        field.name: positions[key]
        for field in feed.fields
        if (key := rules.label(field.label)) in positions
    }
    if feed.bind_drifted:
        column_map |= rules.match_drifted_columns(header, feed)
    if not column_map or set(feed.required) - set(column_map):
        return "missing_column" if column_map else "no_header", []
    return "staged", [
        {
            "file_id": file_id,
            "row_no": row_no,
            **{
                name: dict(enumerate(cells)).get(idx)
                for name, idx in column_map.items()
            },
        }
        for row_no, cells in sheet.items()
        if row_no > feed.header_row
    ]


def write_reference_archive(archive, output_dir, feeds):
    """Write an archive whose feed tables hold the workbook rows parsed by the reference reader."""
    tables = {
        feed.table: [
            row
            for item in read_workbook_contents(archive).items()
            for row in reference_stage_workbook(*item, feed)[1]
        ]
        for feed in feeds
    }
    # The SQL drops purchase lines without a plate, so use a placeholder for sheets that lack that column.
    tables[PURCHASES.table] = [
        {"imm": "unbound", **row} for row in tables.get(PURCHASES.table, [])
    ]
    return write_archive(
        output_dir,
        export_files=pq.read_table(f"{archive}/export_files.parquet").to_pylist(),
        **tables,
    )


def test_parses_all_cell_types():
    rich_text = "<r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh>"
    expected_by_cell = {
        " a_x000A_ ": " a_x000A_ ",
        XmlCell('t="s"', "<v>0</v>"): "rich",
        XmlCell('t="str"', "<f>A1</f><v>cached</v>"): "cached",
        XmlCell("", "<f>1+1</f><v>2.0</v>"): "2",
        XmlCell('t="e"', "<v>#REF!</v>"): None,
        XmlCell('s="1"', ""): None,
        XmlCell('t="b"', "<v>0</v>"): "False",
        XmlCell("", "<v>1E-7</v>"): "0.0000001",
        XmlCell("", "<v>1200</v>"): "1200",
        XmlCell("", "<v>-0</v>"): "0",
        XmlCell('s="1"', "<v>45355.9</v>"): "2024-03-04",
        XmlCell('s="1"', "<v>1e12</v>"): None,
        XmlCell('s="2"', "<v>45355</v>"): "2024-03-04",
        XmlCell('s="3"', "<v>12.5</v>"): "12.5",
        XmlCell('s="4"', "<v>1.5</v>"): "1.5",
        XmlCell('t="d"', "<v>2024-03-04T10:00:00</v>"): "2024-03-04",
    }
    formats = ["[$-40C]d mmmm yyyy", '[Red]0.00" dh"\\y', "[h]:mm"]
    workbook = Workbook(
        build_workbook(
            {"One": [[], [None], list(expected_by_cell)]}, [rich_text], formats
        )
    )
    assert list(workbook.rows(0)) == [(2, list(expected_by_cell.values()))]


def test_parses_1904_dates_and_cells_without_addresses():
    workbook = Workbook(
        build_workbook(
            {"A": [["a"]], "B": '<row/><row><c/><c s="1"><v>1</v></c></row>'},
            from_1904=True,
        )
    )
    assert (workbook.sheet_names, list(workbook.rows(1))) == (
        ["A", "B"],
        [(1, [None, "1904-01-02"])],
    )


def test_random_corruption_raises_only_format_errors():
    rng = random.Random(1)
    content = build_workbook(
        {"A": [["a", 1.5, XmlCell('t="s"', "<v>0</v>")]]}, ["<t>b</t>"]
    )
    for _ in range(5000):
        corrupted = bytearray(content)
        for _ in range(rng.randrange(1, 4)):
            corrupted[rng.randrange(len(corrupted))] = rng.choice(
                [0, 12, 14, 255, rng.randrange(256)]
            )
        with suppress(*FORMAT_ERRORS):
            list(Workbook(bytes(corrupted)).rows(0))


def test_file_with_corrupt_later_sheet_yields_no_rows_and_is_quarantined(
    spark, tmp_path
):
    files = [
        build_workbook({"A": [["a"]]}),
        build_workbook({"A": [["a"]] * 3000, "B": "<row><c>"}),
        b"",
        b"plain text",
    ]
    archive = write_archive(
        tmp_path / "in",
        workbooks=[
            {"file_id": n, "content": content} for n, content in enumerate(files)
        ],
    )
    assert_rows_equal(
        sheets.workbook_scan(spark, archive, str(tmp_path)), [(0, 0, "A", 0, ["a"])]
    )
    quarantine_df = (
        spark.read.parquet(f"{tmp_path}/quarantine")
        .where("reason <> ''")
        .select("file_id", "status")
    )
    assert_rows_equal(
        quarantine_df, [(1, "unreadable"), (2, "empty"), (3, "unreadable")]
    )


@parametrize_archives
def test_scan_matches_reference_reader(spark, archive):
    expected = [
        (file_id, sheet_no, sheet_name, row_no, cells)
        for file_id, content in read_workbook_contents(archive).items()
        for sheet_no, (sheet_name, rows) in enumerate(
            (reference_read_workbook(content) or {}).items()
        )
        for row_no, cells in rows.items()
    ]
    assert_rows_equal(sheets.workbook_scan(spark, archive), expected)


@parametrize_archives
@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (sheets.workbook_folder_load, FEEDS),
        (
            sheets.workbook_load_found_headers,
            [replace(feed, header_row=None) for feed in FEEDS],
        ),
    ],
)
def test_workbook_load_matches_reference_sql(spark, archive, tmp_path, job, feeds):
    queries = (
        f"SELECT '{feed.name}', doc_id, file_id, nullif(imm_norm, 'unbound'), "
        f"{'n_lines' if feed.header_row == 1 else 'NULL'}, sig FROM {feed.name}_incoming WHERE month(run_time) = 7"
        for feed in FEEDS
    )
    expected = run_sql(
        write_reference_archive(archive, tmp_path, feeds), " UNION ALL ".join(queries)
    )
    assert expected
    assert_rows_equal(job(spark, archive), expected)


@parametrize_archives
def test_load_with_overrides_matches_reference_sql(spark, archive, tmp_path):
    feeds = [
        replace(feed, sheet=0, header_row=0)
        for feed in (CONTRACTS, REPLACEMENTS, CLAIMS)
    ]
    queries = (
        f"SELECT '{feed.name}', file_id, doc_id, row_no, sig FROM {feed.name}_versions"
        for feed in feeds
    )
    expected = run_sql(
        write_reference_archive(archive, tmp_path, feeds), " UNION ALL ".join(queries)
    )
    assert expected
    assert_rows_equal(sheets.workbook_load_with_overrides(spark, archive), expected)


@parametrize_archives
def test_streaming_ingest_matches_reference_reader(spark, archive, tmp_path):
    contents, expected_statuses, contract_rows = read_workbook_contents(archive), [], []
    for file_id, feed_name in run_sql(
        archive,
        "SELECT file_id, feed FROM accepted_files SEMI JOIN workbooks USING (file_id)",
    ):
        feed = get_feed(feed_name)
        status, rows = reference_stage_workbook(file_id, contents[file_id], feed)
        non_empty_rows = [
            row
            for row in rows
            if any(rules.clean_cell(row.get(column)) for column in feed.columns)
        ]
        expected_statuses.append((file_id, feed_name, status, len(non_empty_rows)))
        contract_rows += non_empty_rows if feed is CONTRACTS else []
    assert_rows_equal(
        stream_workbook_ingest(spark, archive, str(tmp_path)), expected_statuses
    )
    columns = ["file_id", "row_no", *CONTRACTS.columns]
    staged_df = read_staged_rows(spark, str(tmp_path), CONTRACTS).select(*columns)
    assert_rows_equal(
        staged_df, [tuple(map(row.get, columns)) for row in contract_rows]
    )


def write_file_with_mtime(path, content, modified_time):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (0, parse_utc(modified_time).timestamp()))


def test_folder_load_reports_failed_files_and_is_idempotent(spark, tmp_path):
    def build_register(*plates):
        return build_workbook(
            {
                "Sheet": [
                    *[["banner"]] * 7,
                    ["Immatriculation"],
                    *([plate] for plate in plates),
                ]
            }
        )

    root = tmp_path / "exports"
    write_file_with_mtime(
        root / "north é" / "État du parc 100%.xlsx",
        build_register("1-A", "2-B"),
        "2025-03-01",
    )
    write_file_with_mtime(
        root / "north é" / "parc old.xlsx", build_register("3-C"), "2025-02-01"
    )
    write_file_with_mtime(root / "south" / "deep" / "parc.xlsx", b"", "2025-03-01")
    write_file_with_mtime(
        root / "south" / "deep" / "parc old.xlsx", build_register("4-D"), "2025-02-01"
    )
    write_file_with_mtime(
        root / "east" / "parc.xlsx", build_register("5-E")[:-30], "2025-03-01"
    )
    write_file_with_mtime(
        root / "west" / "parc.xlsx",
        build_workbook({"Sheet": [["Immatriculation"], ["6-F"]]}),
        "2025-03-01",
    )

    loader = Loader(
        WorkbookFolder(spark, str(root)), str(tmp_path / "stores"), [REGISTER]
    )
    (first_run,), (second_run,) = loader.run(parse_utc("2025-04-01")), loader.run(
        parse_utc("2025-05-01")
    )
    assert (
        first_run.inserted,
        first_run.skipped,
        second_run.inserted,
        second_run.skipped,
    ) == (2, 0, 0, 2)
    assert_rows_equal(
        loader.store(REGISTER).read().select("doc_id"), [("1a",), ("2b",)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{first_run.details}/files").selectExpr(
            "substring_index(folder_id, '/', -1)", "status"
        ),
        [
            ("north é", "ok"),
            ("deep", "empty_file"),
            ("east", "unreadable"),
            ("west", "no_header"),
        ],
    )


@pytest.fixture
def tree(tmp_path):
    for month in range(1, 7):
        rows_by_sheet = {"Claims": [[f"claim {month}"]], "Other": [["x"]] * 100}
        write_file_with_mtime(
            tmp_path / f"tree/{month % 2}/sin {month}.XLSX",
            build_workbook(rows_by_sheet),
            f"2025-0{month}-01",
        )
    write_file_with_mtime(
        tmp_path / "tree/broken.xlsx", b"not a workbook", "2025-01-01"
    )
    write_file_with_mtime(
        tmp_path / "tree/notes.txt", b"no workbook either", "2025-01-01"
    )
    return str(tmp_path / "tree")


@pytest.mark.parametrize(
    ("where", "months"),
    [
        (
            "sheet_name = 'Claims' AND modified_time >= TIMESTAMP'2025-05-01T00:00:00Z'",
            [5, 6],
        ),
        ("sheet_no < 1 AND file_name IN ('sin 2.XLSX', 'sin 3.XLSX')", [2, 3]),
        ("sheet_name NOT LIKE 'O%' AND path LIKE '%/tree/0/%'", [2, 4, 6]),
        ("file_name = 'nowhere.xlsx'", []),
    ],
)
def test_source_prunes_workbooks_and_sheets_without_shuffle(
    spark, tree, tmp_path, where, months
):
    with metered(spark, tmp_path / "events") as row_counts:
        assert_rows_equal(
            read_workbooks(spark, tree, where).select("cells"),
            [([f"claim {month}"],) for month in months],
        )
    assert (row_counts["read"], row_counts["shuffled"]) == (len(months), 0)


def test_source_reports_corrupt_files_and_supports_independent_filters(spark, tree):
    rows_df = read_workbooks(spark, tree)
    union_df = rows_df.where("file_name = 'broken.xlsx'").union(
        rows_df.where("file_name = 'sin 1.XLSX' AND sheet_no = 0")
    )
    assert_rows_equal(
        union_df.select("status", "cells"), [("unreadable", None), (None, ["claim 1"])]
    )
    assert rows_df.count() == 6 * 101 + 1
