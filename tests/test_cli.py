"""Test the CLI and the required Spark session configuration."""

from __future__ import annotations

import json
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from feedforge.catalog import JOBS
from feedforge.cli import main
from feedforge.feeds import CONTRACTS
from feedforge.loading import DocumentStore, RunLog
from feedforge.plans.loads import create_archive_loader
from feedforge.session import get_shared_folder
from tests import rules
from tests.archives import make_file_rows, listed, write_archive
from tests.comparing import run_sql, assert_rows_equal, collect_rows
from tests.spreadsheets import build_workbook


def read_exported_documents(folder, table):
    return [
        json.loads(line)
        for part in folder.glob(f"{table}/part-*")
        for line in part.read_bytes().splitlines()
    ]


def test_loads_and_exports_single_file_with_overrides(spark, tmp_path, capsys):
    file = tmp_path / "any name.xlsx"
    stores = tmp_path / "stores"
    file.write_bytes(
        build_workbook(
            {
                "Cover": [["x"]],
                "Loans": [["Reference", "Immatriculation"], ["R1", 12345]],
            }
        )
    )
    command = [
        "load",
        f"--stores={stores}",
        "--feed=rl",
        f"--file={file}",
        "--sheet=Loans",
        "--header-row=0",
    ]

    assert main([*command, "--dry-run"]) == 0 and not stores.exists()
    assert main(command) == 0
    assert [
        json.loads(line)["inserted"] for line in capsys.readouterr().out.splitlines()
    ] == [1, 1]
    assert RunLog(spark, f"{stores}/run_log").read().first().stored == 1

    assert (
        main(["export", f"--stores={stores}", "--feed=rl", f"--output={tmp_path}/json"])
        == 0
    )
    (document,) = read_exported_documents(tmp_path / "json", "rl")
    assert (document["_id"], document["imm"]) == (
        "R1",
        "12345",
    ) and "motif_rl" not in document


def test_backfill_and_incremental_export_of_nested_documents(spark, messy, tmp_path):
    store_args = [f"--stores={tmp_path}", "--feed=cb"]
    assert (
        main(
            [
                "load",
                "--source=rows",
                f"--input={messy}",
                *store_args,
                "--catch-up",
                "2025-04-01",
                "2025-07-02",
            ]
        )
        == 0
    )
    assert (
        main(["export", *store_args, "--since=2025-07-02", f"--output={tmp_path}/json"])
        == 0
    )
    last_run = RunLog(spark, f"{tmp_path}/run_log").read().sort("run_time").tail(1)[0]
    documents = read_exported_documents(tmp_path / "json", "cb")
    assert len(documents) == last_run.inserted + last_run.updated > 0
    assert all(
        rules.signature(document["lines"]) == document["doc_sig"]
        for document in documents
    )

    assert (
        main(
            [
                "changes",
                *store_args,
                "--since=2025-07-02",
                f"--output={tmp_path}/changes",
            ]
        )
        == 0
    )
    assert (
        main(["mirror", f"--changes={tmp_path}/changes", f"--output={tmp_path}/mirror"])
        == 0
    )
    assert len(pq.read_table(tmp_path / "mirror/lines")) == sum(
        len(document["lines"]) for document in documents
    )


def test_load_repairs_a_purchase_store_only_if_headers_are_compared(spark, tmp_path):
    rows = [
        ["N° BC", "Date BC", "Villes"],
        ["B", "4 mars 2024", "Fès"],
        ["C", "03/04/2024"],
        *[["D", "3/25/24"]] * 2,
    ]
    (tmp_path / "a.xlsx").write_bytes(build_workbook({"Sheet": rows}))
    command = [
        "load",
        f"--stores={tmp_path}/stores",
        "--feed=cb",
        f"--file={tmp_path}/a.xlsx",
        "--header-row=0",
    ]
    lenient_args = ["--date-spelling=french", "--bind-drifted", "--detect-date-order"]
    unrepaired = [("B", None, None), ("C", date(2024, 4, 3), None)]
    repaired = [("B", date(2024, 3, 4), "Fès"), ("C", date(2024, 3, 4), None)]
    for options, expected in (
        ([], unrepaired),
        (lenient_args, unrepaired),
        ([*lenient_args, "--compare-headers"], repaired),
    ):
        assert main([*command, *options]) == 0
        stored_df = DocumentStore(spark, f"{tmp_path}/stores/cb").read()
        assert_rows_equal(
            stored_df.where("doc_id < 'D'").select("doc_id", "date_cb", "city_cb"),
            expected,
        )


def test_sql_command_runs_on_partitioned_archive(spark, messy, tmp_path):
    query = "SELECT file_id, row_no, vin_key(clean_text(vin)) AS vin FROM register_rows"
    assert (
        main(
            [
                "partition",
                f"--archive={messy}",
                "--feed=parc",
                f"--output={tmp_path}/copy",
            ]
        )
        == 0
    )
    assert (
        main(
            ["sql", query, f"--archive={tmp_path}/copy", f"--output={tmp_path}/answer"]
        )
        == 0
    )
    expected = run_sql(messy, "SELECT file_id, row_no, vin_norm FROM parc_typed")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/answer"), expected)


def test_deletes_propagate_to_exports_change_feed_and_published_tables(
    spark, tmp_path, capsys
):
    archive = write_archive(
        tmp_path / "archive",
        export_files=[listed(1, "cp.xlsx", "2025-03-01")],
        contract_rows=make_file_rows(
            1, {"imm": "2", "date_debut_cp": "4 AOÛT 1998", "date_fin_cp": "20240304"}
        ),
        stored_contracts=[
            {"doc_id": "kept", "imm_norm": "1"},
            {"doc_id": "purged", "imm_norm": "1"},
        ],
    )
    store_args = [
        f"--stores={create_archive_loader(spark, archive, [CONTRACTS]).folder}",
        "--feed=cp",
    ]
    date_args = [
        "--years",
        "1990",
        "2035",
        "--date-spelling=french",
        "--date-spelling=compact",
    ]
    assert (
        main(
            [
                "load",
                "--source=rows",
                f"--input={archive}",
                *store_args,
                *date_args,
                "--run-time=2025-04-01",
            ]
        )
        == 0
    )

    assert (
        main(["export", *store_args, "--since=2025-04-01", f"--output={tmp_path}/json"])
        == 0
    )
    assert read_exported_documents(tmp_path / "json", "cp_deleted") == [
        {"_id": "purged"}
    ]
    assert (
        main(
            [
                "changes",
                *store_args,
                "--since=2025-04-01",
                f"--output={tmp_path}/changes",
            ]
        )
        == 0
    )
    changes = pq.read_table(
        tmp_path / "changes/documents", columns=["doc_id", "operation"]
    )
    assert_rows_equal(collect_rows(changes), [("2", "insert"), ("purged", "delete")])

    assert (
        main(
            [
                "publish",
                *store_args,
                "--database=from_cli",
                f"--output={tmp_path}/tables",
            ]
        )
        == 0
    )
    published = pq.read_table(
        json.loads(capsys.readouterr().out.splitlines()[-1])["cp"].removeprefix("file:")
    )
    expected = [("2", "1998-08-04", "2024-03-04"), ("kept", None, None)]
    assert_rows_equal(
        collect_rows(published.select(["doc_id", "date_debut_cp", "date_fin_cp"])),
        expected,
    )
    assert spark.table("from_cli.cp").count() == 2
    assert (
        main(
            [
                "lookup",
                f"--tables={tmp_path}/tables",
                "--identifier= 1.",
                f"--output={tmp_path}/found",
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "found/documents")["doc_id"].to_pylist() == ["kept"]
    assert (
        main(
            [
                "publish",
                store_args[0],
                "--database=from_cli",
                f"--output={tmp_path}/tables",
            ]
        )
        == 2
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ([], "--input"),
        (["--file=a.xlsx"], "one --feed"),
        (["--feed=cp", "--file=nowhere.xlsx"], "nowhere.xlsx"),
    ],
)
def test_invalid_arguments_return_exit_code_two(
    spark, tmp_path, capsys, arguments, message
):
    assert main(["load", f"--stores={tmp_path}", *arguments]) == 2
    assert message in capsys.readouterr().err


def test_job_writes_result_and_tables(spark, messy, tmp_path):
    assert (
        main(["job", "purge_superseded", f"--archive={messy}", f"--output={tmp_path}"])
        == 0
    )
    n_purged, n_retained = (
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("result", "tables")
    )
    assert (
        n_purged
        and n_purged + n_retained
        == spark.read.parquet(f"{messy}/stored_contracts.parquet").count()
    )


def test_list_command_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
