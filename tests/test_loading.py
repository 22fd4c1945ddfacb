"""Tests for loader configuration, run reports, dry runs and restarts."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedforge.feeds import (
    CLAIMS,
    CONTRACTS,
    FEEDS,
    PURCHASES,
    REGISTER,
    REPLACEMENTS,
    SERVICE,
)
from feedforge.loading import DocumentStore, Loader, RunLog, catch_up
from feedforge.loading.documents import PURCHASE_ORDERS, SERVICE_ORDERS
from feedforge.operators.merge import MergePolicy
from feedforge.plans.loads import create_archive_loader
from feedforge.plans.maintenance import (
    backfill_accident_claims,
    backfill_service_orders,
)
from feedforge.plans.merging import keyed_table_write
from feedforge.plans.repairs import recover_stored_dates
from feedforge.sources.archive import Archive
from feedforge.sources.exports import DataFrameExport, RowTableSource
from feedforge.sources.workbooks import scan_workbooks
from tests import rules
from tests.archives import create_df, make_file_rows, listed, parse_utc, write_archive
from tests.comparing import run_sql, assert_rows_equal, collect_rows

APRIL = parse_utc("2025-04-01")
JULY = parse_utc("2025-07-01")


@pytest.fixture
def archive(tmp_path):
    return write_archive(
        tmp_path / "archive",
        export_files=[
            listed(1, "CP march.xlsx", "2025-03-01"),
            listed(2, "CP june.xlsx", "2025-06-01"),
            listed(3, "CP.xlsx", "2025-03-01", folder_id=2, size_bytes=0),
            listed(4, "CP.xlsx", "2025-03-01", folder_id=3),
            listed(5, "leases.xlsx", "2025-03-01", folder_id=4),
            listed(6, "CP.xlsx", "2025-03-01", folder_id=5, trashed=True),
        ],
        contract_rows=[
            *make_file_rows(
                1,
                {"imm": "1", "client": "A", "date_fin_cp": "2026-01-01"},
                {"imm": "1"},
                {"imm": "2", "client": "B"},
            ),
            *make_file_rows(
                2,
                {"imm": "1", "date_fin_cp": "2027-01-01"},
                {"imm": "2", "client": "B"},
                {"imm": "3"},
            ),
            *make_file_rows(5, {"imm": "5"}),
        ],
        stored_contracts=[
            {"doc_id": "old:1", "imm_norm": "1", "date_fin_cp": "2024-01-01"},
            {"doc_id": "old:2", "imm_norm": "1", "date_fin_cp": "2023-01-01"},
        ],
    )


@pytest.fixture
def loader(spark, archive, tmp_path):
    return create_archive_loader(spark, archive, [CONTRACTS], str(tmp_path / "stores"))


def counts(report):
    return report.inserted, report.updated, report.skipped, report.purged, report.stored


def read_file_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_run_reports_counts_and_status_per_folder(spark, loader):
    (april_report,), (july_report,) = loader.run(APRIL), loader.run(JULY)
    assert (counts(april_report), counts(july_report)) == (
        (2, 0, 0, 1, 3),
        (1, 1, 1, 1, 3),
    )
    assert (
        april_report.total_rows,
        april_report.kept_rows,
        april_report.dropped_rows,
        april_report.problems,
    ) == (3, 2, 1, 4)
    statuses_df = spark.read.parquet(f"{april_report.details}/files").select(
        "folder_id", "status"
    )
    assert_rows_equal(
        statuses_df,
        [
            (1, "ok"),
            (2, "empty_file"),
            (3, "no_rows"),
            (4, "no_match"),
            (5, "empty_folder"),
        ],
    )
    assert_rows_equal(
        loader.store(CONTRACTS).read().select("doc_id", "client"),
        [("1", "A"), ("2", "B"), ("3", None)],
    )


def test_run_is_idempotent(loader):
    loader.run(APRIL)
    head = loader.store(CONTRACTS).head
    assert counts(*loader.run(APRIL)) == (0, 0, 2, 0, 3)
    assert loader.store(CONTRACTS).head == head


def test_dry_run_predicts_counts_without_modifying_stores(loader):
    loader.run(APRIL)
    files_before = read_file_contents(loader.folder)
    (dry_run_report,) = loader.run(JULY, dry_run=True)
    assert read_file_contents(loader.folder) == files_before
    assert counts(dry_run_report) == counts(*loader.run(JULY))


@pytest.mark.parametrize(
    "step",
    [(DocumentStore, "commit"), (RunLog, "append")],
    ids=["before_commit", "before_ledger"],
)
def test_restarted_job_matches_uninterrupted_job(
    spark, archive, loader, monkeypatch, step
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, interrupt)
        catch_up(loader, [APRIL, JULY])

    results = []
    for folder in (loader.folder, None):
        job = create_archive_loader(spark, archive, [CONTRACTS], folder)
        results.append(
            (
                collect_rows(catch_up(job, [APRIL, JULY]).read().drop("details")),
                collect_rows(job.store(CONTRACTS).read()),
            )
        )
    for restarted_rows, uninterrupted_rows in zip(*results):
        assert_rows_equal(restarted_rows, uninterrupted_rows)


def test_run_is_logged_when_preparing_next_run_fails(loader, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Loader, "prepare_ahead", interrupt)
        catch_up(loader, [APRIL, JULY])
    assert [
        RunLog.beside(loader).has(CONTRACTS.name, run_time)
        for run_time in (APRIL, JULY)
    ] == [True, False]
    assert catch_up(loader, [APRIL, JULY]).has(CONTRACTS.name, JULY)


def test_catch_up_skips_completed_runs(loader):
    catch_up(loader, [APRIL])
    files_before = read_file_contents(loader.folder)
    catch_up(loader, [APRIL])
    assert read_file_contents(loader.folder) == files_before


def test_name_pattern_can_be_overridden(spark, archive, tmp_path):
    loader = Loader(
        RowTableSource(spark, archive),
        str(tmp_path / "stores"),
        [replace(CONTRACTS, name_pattern="^LEASES")],
    )
    loader.run(APRIL)
    assert_rows_equal(loader.store(CONTRACTS).read().select("doc_id"), [("5",)])


def test_explicitly_selected_files_are_merged_oldest_first(spark, archive, tmp_path):
    loader = Loader(
        RowTableSource(spark, archive), str(tmp_path / "stores"), [CONTRACTS]
    )
    loader.run(
        APRIL,
        create_df(
            spark, [("cp", 2), ("cp", 1), ("cp", 5)], "feed string, file_id bigint"
        ),
    )
    stored_df = loader.store(CONTRACTS).read().select("doc_id", "client", "date_fin_cp")
    assert_rows_equal(
        stored_df,
        [
            ("1", "A", "2027-01-01"),
            ("2", "B", None),
            ("3", None, None),
            ("5", None, None),
        ],
    )
    with pytest.raises(FileNotFoundError, match="99"):
        loader.run(APRIL, create_df(spark, [("cp", 99)], "feed string, file_id bigint"))


def test_loads_dataframe_with_source_column_labels(spark, tmp_path):
    source_df = spark.sql(
        "FROM VALUES (0, 12345D, DATE'2024-03-04', double('NaN')) AS t(row_no, IMMATRICULATION, `Date M.C.E`, Client)"
    )
    loader = Loader(
        DataFrameExport(source_df, "parc.xlsx", APRIL), str(tmp_path), [REGISTER]
    )
    loader.run(JULY)
    stored_df = (
        loader.store(REGISTER).read().select("doc_id", "date_mec", "client", "modele")
    )
    assert_rows_equal(stored_df, [("12345", date(2024, 3, 4), None, None)])


@pytest.mark.parametrize(
    ("signature", "invoice"), [("doc_sig", "old"), ("order_sig", "new")]
)
def test_header_change_is_written_only_if_signature_includes_header(
    spark, tmp_path, signature, invoice
):
    line = {"num_bc": "B", "imm": "1"}
    archive = write_archive(
        tmp_path / "archive",
        export_files=[
            listed(1, "bc.xlsx", "2025-03-01"),
            listed(2, "bc.xlsx", "2025-06-01"),
        ],
        purchase_lines=[
            *make_file_rows(1, {**line, "invoice_no_cb": "old"}),
            *make_file_rows(2, {**line, "invoice_no_cb": "new"}),
        ],
    )
    document_specs = {
        PURCHASES.name: replace(PURCHASE_ORDERS, policy=MergePolicy(signature))
    }
    loader = Loader(
        RowTableSource(spark, archive),
        str(tmp_path / "stores"),
        [PURCHASES],
        document_specs,
    )
    catch_up(loader, [APRIL, JULY])
    assert loader.store(PURCHASES).read().first().invoice_no_cb == invoice


def test_missing_settings_fail_early(spark, archive, loader):
    with pytest.raises(ValueError, match="stores"):
        Loader(RowTableSource(spark, archive), "")
    with pytest.raises(ValueError, match="archive"):
        RowTableSource(spark, None)
    with pytest.raises(ValueError, match="run_time"):
        loader.run(None)


def test_error_names_missing_required_column(archive, loader):
    table_path = f"{archive}/{CONTRACTS.table}.parquet"
    pq.write_table(pq.read_table(table_path).drop(["vin", "client"]), table_path)
    with pytest.raises(ValueError, match="required columns: vin$"):
        loader.run(APRIL)


def test_missing_source_column_preserves_stored_values(spark, tmp_path):
    archive = write_archive(
        tmp_path / "archive",
        export_files=[
            listed(1, "parc.xlsx", "2025-03-01"),
            listed(2, "parc.xlsx", "2025-06-01"),
        ],
        register_rows=[
            *make_file_rows(1, {"imm": "1", "client": "A", "modele": "M"}),
            *make_file_rows(2, {"imm": "1"}),
        ],
    )
    stores_path = str(tmp_path / "stores")
    table_path = f"{archive}/{REGISTER.table}.parquet"
    create_archive_loader(spark, archive, [REGISTER], stores_path).run(APRIL)
    pq.write_table(pq.read_table(table_path).drop(["client"]), table_path)
    loader = create_archive_loader(spark, archive, [REGISTER], stores_path)
    loader.run(JULY)
    assert_rows_equal(
        loader.store(REGISTER).read().select("client", "modele"), [("A", None)]
    )


@pytest.mark.parametrize(
    ("feed", "backfill"),
    [(SERVICE, backfill_service_orders), (CLAIMS, backfill_accident_claims)],
)
def test_incremental_run_continues_from_backfill(spark, tmp_path, feed, backfill):
    def make_record(key):
        return {feed.record_key: key, "imm": key}

    files = [listed(n, f"{feed.name}.xlsx", f"2025-0{n}-01") for n in (1, 2, 3)]
    rows = [
        *make_file_rows(1, make_record("1")),
        *make_file_rows(2, make_record("1"), make_record("2")),
        *make_file_rows(3, make_record("2"), make_record("3")),
    ]
    stores_path = str(tmp_path / "stores")
    backfill(
        spark,
        write_archive(
            tmp_path / "before", export_files=files[:2], **{feed.table: rows}
        ),
        stores_path,
    )
    updated_archive = write_archive(
        tmp_path / "after", export_files=files, **{feed.table: rows}
    )
    assert counts(
        *create_archive_loader(spark, updated_archive, [feed], stores_path).run(JULY)
    ) == (1, 0, 1, 0, 3)


@pytest.mark.parametrize(
    ("feed", "field", "versions", "expected"),
    [
        (REPLACEMENTS, "motif_rl", [{"motif_rl": "old"}, {}, {}], "old"),
        (
            PURCHASES,
            "city_cb",
            [{"qty_cb": "9"}, {"city_cb": "first"}, {"city_cb": "skipped"}],
            "first",
        ),
        (REGISTER, "client", [{"client": "erased"}, {}, {}], None),
    ],
)
def test_multi_file_load_matches_sequential_loads(
    spark, tmp_path, feed, field, versions, expected
):
    rows = [
        row
        for n, version in enumerate(versions, 1)
        for row in make_file_rows(
            n, {"num_bc": "1", "reference_rl": "1", "imm": "1", **version}
        )
    ]
    files = [listed(n, "any.xlsx", f"2025-0{n}-01") for n in (1, 2, 3)]
    archive = write_archive(
        tmp_path / "archive", export_files=files, **{feed.table: rows}
    )

    def select_files(*file_ids):
        return create_df(
            spark, [(feed.name, n) for n in file_ids], "feed string, file_id bigint"
        )

    stored_dfs = []
    for batches in (
        [select_files(1, 2, 3)],
        [select_files(1), select_files(2), select_files(3)],
    ):
        loader = create_archive_loader(spark, archive, [feed])
        loader.run(APRIL, select_files(3))
        for files_df in batches:
            loader.run(JULY, files_df)
        stored_dfs.append(loader.store(feed).read())
    assert stored_dfs[0].first()[field] == expected
    assert_rows_equal(stored_dfs[0], collect_rows(stored_dfs[1]))


def test_missing_amount_column_preserves_stored_sum(spark, tmp_path):
    line = {"num_bc": "B", "imm": "1"}
    archive = write_archive(
        tmp_path / "archive",
        export_files=[
            listed(1, "bc.xlsx", "2025-03-01"),
            listed(2, "bc.xlsx", "2025-06-01"),
        ],
        purchase_lines=[
            *make_file_rows(1, {**line, "amount_ht_cb": "10"}),
            *make_file_rows(2, line, line),
        ],
    )
    stores_path = str(tmp_path / "stores")
    table_path = f"{archive}/{PURCHASES.table}.parquet"
    create_archive_loader(spark, archive, [PURCHASES], stores_path).run(APRIL)
    pq.write_table(pq.read_table(table_path).drop(["amount_ht_cb"]), table_path)
    loader = create_archive_loader(spark, archive, [PURCHASES], stores_path)
    loader.run(JULY)
    assert_rows_equal(
        loader.store(PURCHASES).read().select("n_lines", "amount_ht_sum_cb"),
        [(2, 10.0)],
    )


def test_file_deleted_after_listing_is_reported_as_unreadable(spark, tmp_path):
    files_df = create_df(
        spark, [(1, f"{tmp_path}/gone.xlsx")], "file_id bigint, path string"
    )
    (failure,) = scan_workbooks(files_df, f"{tmp_path}/scan").failures.collect()
    assert failure.status == "unreadable" and "FileNotFoundError" in failure.reason


def test_keyed_write_without_changes_is_noop(spark, tmp_path):
    archive = write_archive(
        tmp_path / "archive",
        export_files=[listed(1, "parc.xlsx", "2025-03-01")],
        register_rows=make_file_rows(1, {"imm": "1"}),
    )
    assert keyed_table_write(spark, archive, [APRIL], f"{tmp_path}/store").count() == 1
    files_before = read_file_contents(tmp_path / "store")
    assert keyed_table_write(spark, archive, [JULY], f"{tmp_path}/store").isEmpty()
    assert read_file_contents(tmp_path / "store") == files_before


def test_catch_up_scans_feed_table_once(loader, monkeypatch):
    scanned_feeds, original_raw = [], Archive.raw
    monkeypatch.setattr(
        Archive,
        "raw",
        lambda self, feed: scanned_feeds.append(feed) or original_raw(self, feed),
    )
    assert catch_up(loader, [APRIL, parse_utc("2025-05-01"), JULY]).read().count() == 3
    assert scanned_feeds == [CONTRACTS]


def test_extended_date_parsing_rewrites_only_affected_documents(spark, tmp_path):
    archive = write_archive(
        tmp_path / "archive",
        export_files=[listed(1, "ds bc cp parc sin.xlsx", "2025-03-01")],
        service_lines=make_file_rows(
            1,
            *(
                {"nds_ds": "D", "imm": "1", "date_ds": raw_date}
                for raw_date in ("20240304 10:30", "4 Février 2024", "5/3/2024")
            ),
            {"nds_ds": "D", "date_ds": "20240305"},
            *(
                {"nds_ds": "same", "imm": "1", "date_ds": raw_date}
                for raw_date in ("4 fevrier 2024", "20240230", "4/3/98", "00045355")
            ),
        ),
        purchase_lines=make_file_rows(
            1,
            {"num_bc": "B", "imm": "1", "invoice_date_cb": "20240304"},
            *(
                {"num_bc": "same", "imm": "1", "date_cb": raw_date}
                for raw_date in ("4/3/2024", "20240305")
            ),
        ),
        contract_rows=make_file_rows(
            1,
            {"imm": "1", "date_fin_cp": "1/1/2024"},
            {"imm": "1", "date_fin_cp": "20260101", "client": "later"},
        ),
        register_rows=make_file_rows(
            1,
            {"imm": "1", "date_mec": "1998-05-06"},
            {"imm": "2", "date_mec": "1989-12-31"},
        ),
        claim_rows=make_file_rows(
            1,
            {"imm": "1", "date_sin": "1/6/2024", "date_declaration": "20240101"},
            {"imm": "1", "date_sin": "1/3/2024"},
        ),
    )
    repaired_df = recover_stored_dates(spark, archive, output=f"{tmp_path}/stores")
    assert_rows_equal(
        repaired_df.selectExpr("feed", "doc_id", "old_sig = new_sig", "n_recovered"),
        [
            ("ds", "D", False, 2),
            ("cb", "B", True, 1),
            ("cp", "1", False, 1),
            ("parc", "1", False, 1),
            ("sin", "1", False, 0),
        ],
    )
    assert (
        DocumentStore(spark, f"{tmp_path}/stores/cp").read().first().client == "later"
    )
    reports = json.loads((tmp_path / "stores/repair.json").read_text())
    assert [
        (report["inserted"], report["updated"], report["skipped"])
        for report in reports
        if report["feed"] == "cb"
    ] == [(0, 1, 1)]


def test_repair_matches_diff_between_standard_and_extended_date_loads(spark, sample):
    def build_incoming_query(feed):
        dates_expr = "[date_cb, invoice_date_cb]" if feed is PURCHASES else "NULL"
        return f"SELECT '{feed.name}', doc_id, sig, {dates_expr} FROM {feed.name}_incoming WHERE month(run_time) = 7"

    query = " UNION ALL ".join(map(build_incoming_query, FEEDS))
    old_docs, new_docs = (
        {row[:2]: row[2:] for row in run_sql(sample, query, date=rule)}
        for rule in ("date", "wider_date")
    )
    expected = [
        (*key, old_docs.get(key, [None])[0], new_doc[0])
        for key, new_doc in new_docs.items()
        if new_doc != old_docs.get(key)
    ]
    assert expected
    assert_rows_equal(recover_stored_dates(spark, sample).drop("n_recovered"), expected)


@pytest.mark.parametrize(
    "max_array_bytes", [900, 1 << 20], ids=["some streamed", "all collected"]
)
def test_backfilled_lines_match_latest_signatures(
    spark, messy, tmp_path, monkeypatch, max_array_bytes
):
    document_spec = replace(SERVICE_ORDERS, max_array_bytes=max_array_bytes)
    monkeypatch.setattr("feedforge.plans.maintenance.SERVICE_ORDERS", document_spec)
    signatures_df = backfill_service_orders(spark, messy, str(tmp_path)).select(
        "doc_id", "lines_sig"
    )
    lines_by_id = defaultdict(list)
    for row in sorted(
        DocumentStore(spark, f"{tmp_path}/ds").lines().collect(),
        key=lambda row: row.line_no,
    ):
        lines_by_id[row.doc_id].append(
            {name: row[name] for name in document_spec.layout.fields}
        )
    assert_rows_equal(
        signatures_df,
        [(doc_id, rules.signature(lines)) for doc_id, lines in lines_by_id.items()],
    )
