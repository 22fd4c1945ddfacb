"""Tests for document tables, published tables, exports and lookups, using synthetic orders and edge-case values."""

from __future__ import annotations

import hashlib
import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from feedforge.feeds import CONTRACTS, PURCHASES, SERVICE
from feedforge.loading import export
from feedforge.loading.documents import SERVICE_LINES
from feedforge.loading.downstream import (
    fingerprint,
    publish_tables,
    read_published_tables,
)
from feedforge.loading.export import export_stores
from feedforge.loading.lookup import lookup_documents
from feedforge.operators.merge import MergePolicy
from feedforge.plans.loads import create_archive_loader
from feedforge.sources.filesystem import Folder
from feedforge.sources.order_json import digest_orders
from feedforge.sources.tables import DocumentTable
from tests import rules
from tests.archives import create_df, make_file_rows, listed, parse_utc, write_archive
from tests.comparing import assert_rows_equal, collect_rows
from tests.metering import metered

APRIL = parse_utc("2025-04-01")
JULY = parse_utc("2025-07-01")
AUGUST = parse_utc("2025-08-01T23:30")
# Text that mimics the delimiters used to split an exported order.
JSON_EDGE_CASE_TEXT = 'é}],"x":{"date_ds":\\ \x1b\u2028 }],'


def get_data_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.glob("[!_]*/**/part-*")}


def lines(order_id, *item_codes):
    return [
        {"nds_ds": order_id, "imm": "1-A", "code_art": code, "date_ds": "4/3/2025"}
        for code in item_codes
    ]


@pytest.fixture
def archive(tmp_path):
    return write_archive(
        tmp_path / "archive",
        export_files=[
            listed(1, "ds bc cp.xlsx", "2025-03-01"),
            listed(2, "ds bc cp.xlsx", "2025-06-01"),
        ],
        service_lines=[
            *make_file_rows(
                1,
                *lines("shortened", "a", "b", "b"),
                *lines("same", JSON_EDGE_CASE_TEXT),
                *lines("absent", "a"),
            ),
            *make_file_rows(
                2,
                *lines("shortened", "b"),
                *lines("same", JSON_EDGE_CASE_TEXT),
                *lines("new", "a"),
            ),
        ],
        purchase_lines=make_file_rows(
            1,
            {
                "num_bc": "B",
                "imm": "2",
                "amount_ht_cb": "1e7",
                "site_cb": JSON_EDGE_CASE_TEXT,
            },
        ),
        contract_rows=[
            *make_file_rows(1, {"imm": "1-A", "ww": "1a"}),
            *make_file_rows(2, {"imm": "3", "vin": "v-9", "ww": "1.A"}),
        ],
        stored_contracts=[
            {"doc_id": "old", "imm_norm": "1A", "vin_norm": "v9", "ww_norm": ""}
        ],
    )


def batch(spark, **signatures):
    return create_df(spark, signatures.items(), "doc_id string, doc_sig string")


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(unaided, tmp_path):
    table = DocumentTable(unaided, str(tmp_path))
    table.upsert(batch(unaided, a="1", b="1"), MergePolicy(), APRIL)
    initial_mtimes = get_data_file_mtimes(tmp_path)
    table.upsert(batch(unaided, c="1", d="1"), MergePolicy(), JULY)
    counts = table.upsert(
        batch(unaided, a="1", c="2", d="2", e="1"), MergePolicy(), AUGUST
    )
    assert (
        counts == {"inserted": 1, "updated": 2, "skipped": 1}
        and initial_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    )

    expected_months = [("a", 4), ("b", 4), ("c", 8), ("d", 8), ("e", 8)]
    arrow_table = pq.read_table(tmp_path, columns=["doc_id", "written_on"])
    assert_rows_equal(
        collect_rows(arrow_table),
        [(doc_id, str(date(2025, month, 1))) for doc_id, month in expected_months],
    )
    paths_before = sorted(tmp_path.rglob("*"))
    assert (
        table.upsert(batch(unaided, c="2"), MergePolicy(), parse_utc("2025-09-01"))[
            "skipped"
        ]
        == 1
    )
    assert sorted(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("n_renames", [0, 1, 2, 3])
def test_interrupted_upsert_is_atomic(spark, tmp_path, monkeypatch, n_renames):
    DocumentTable(spark, str(tmp_path)).upsert(
        batch(spark, a="1", b="1"), MergePolicy(), APRIL
    )
    allowed_renames = iter(range(n_renames))
    original_rename = Folder.rename

    def rename_or_interrupt(*args):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", rename_or_interrupt)
        DocumentTable(spark, str(tmp_path)).upsert(
            batch(spark, b="2"), MergePolicy(), JULY
        )
    recovered_df = DocumentTable(spark, str(tmp_path)).read()
    assert_rows_equal(
        recovered_df.select("doc_id", "doc_sig"),
        [("a", "1"), ("b", "2" if n_renames else "1")],
    )


def read_json_objects(folder):
    """Return the raw bytes of each JSON object, keyed by ID. A blank line raises a parse error."""
    json_lines = (
        line
        for part in folder.glob("part-*")
        for line in part.read_bytes().splitlines()
    )
    return {json.loads(raw_json)["_id"]: raw_json for raw_json in json_lines}


def compute_expected_digests(json_by_id):
    lines_by_id = {
        doc_id: json.loads(raw_json)["lines"] for doc_id, raw_json in json_by_id.items()
    }
    return [
        (
            doc_id,
            len(lines_by_id[doc_id]),
            len(raw_json),
            hashlib.sha256(raw_json).hexdigest(),
            rules.signature(lines_by_id[doc_id]),
        )
        for doc_id, raw_json in json_by_id.items()
    ]


def test_export_writes_complete_orders_and_overwrites_previous_export(
    spark, archive, tmp_path
):
    loader = create_archive_loader(spark, archive, [SERVICE, PURCHASES])
    target = tmp_path / "json"
    for run_time, n_orders in ((APRIL, 3), (JULY, 4)):
        loader.run(run_time)
        digests = export_stores(spark, loader.folder, str(target), loader.feeds)
        assert len(read_json_objects(target / "ds")) == n_orders
    for feed in ("ds", "cb"):
        assert_rows_equal(
            digests[feed], compute_expected_digests(read_json_objects(target / feed))
        )

    expected_line = dict.fromkeys(SERVICE_LINES.fields) | lines("shortened", "b")[0]
    expected_line |= {"date_ds": "2025-03-04", "imm_norm": "1a"}
    expected_order = {
        **dict.fromkeys(["_id", "ds_no", "nds_ds"], "shortened"),
        **dict.fromkeys(["vehicle_id", "imm_norm"], "1a"),
        "ww_norm": None,
        "date_event": "2025-03-04T00:00:00Z",
        "lines": [expected_line],
        "lines_sig": rules.signature([expected_line]),
        "created_at": "2025-04-01T00:00:00Z",
        "updated_at": "2025-07-01T00:00:00Z",
    }
    assert read_json_objects(target / "ds")["shortened"].decode() == json.dumps(
        expected_order, separators=",:"
    )
    assert (
        b'"total_ht_cb":"10000000","amount_ht_sum_cb":10000000,"lines":[{'
        in read_json_objects(target / "cb")["B"]
    )


def test_large_order_is_exported_as_one_object_and_read_across_splits(
    unaided, tmp_path
):
    rows = make_file_rows(
        1,
        *lines("large", *(f"{n} {'x' * 700}" for n in range(10_000))),
        *lines("small", "a"),
    )
    archive = write_archive(
        tmp_path / "archive",
        export_files=[listed(1, "ds.xlsx", "2025-03-01")],
        service_lines=rows,
    )
    loader = create_archive_loader(unaided, archive, [SERVICE])
    loader.run(APRIL)
    export_stores(unaided, loader.folder, f"{tmp_path}/json", [SERVICE])
    json_by_id = read_json_objects(tmp_path / "json/ds")
    assert len(json_by_id["large"]) > 9_000_000
    unaided.conf.set("spark.sql.files.maxPartitionBytes", "300007")
    assert_rows_equal(
        digest_orders(unaided, f"{tmp_path}/json/ds", SERVICE_LINES.fields),
        compute_expected_digests(json_by_id),
    )


def test_export_rejects_invalid_target_and_signature_mismatch(
    spark, archive, tmp_path, monkeypatch
):
    loader = create_archive_loader(spark, archive, [SERVICE])
    loader.run(APRIL)
    with pytest.raises(ValueError, match="missing settings: target"):
        export_stores(spark, loader.folder, "")
    (tmp_path / "taken/ds").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="not written by this job"):
        export_stores(spark, loader.folder, f"{tmp_path}/taken", [SERVICE])

    original_write = export.write_orders
    monkeypatch.setattr(
        export,
        "write_orders",
        lambda df, *args: original_write(df.where("line_no <> 1"), *args),
    )
    with pytest.raises(RuntimeError, match="signed lines"):
        export_stores(spark, loader.folder, f"{tmp_path}/json", [SERVICE])
    assert not (tmp_path / "json/ds").exists()


def test_lookup_returns_complete_documents_after_republishing(
    unaided, archive, tmp_path
):
    loader = create_archive_loader(unaided, archive, [SERVICE, CONTRACTS])
    for run_time in (APRIL, JULY):
        loader.run(run_time)
        publish_tables(
            unaided, loader.folder, "republished", f"{tmp_path}/tables", loader.feeds
        )
    expected_lines = [
        ("shortened", 0, "b"),
        ("same", 0, JSON_EDGE_CASE_TEXT),
        ("absent", 0, "a"),
        ("new", 0, "a"),
    ]
    assert_rows_equal(
        unaided.table("republished.ds_lines").select("doc_id", "line_no", "code_art"),
        expected_lines,
    )

    tables = read_published_tables(unaided, f"{tmp_path}/tables")
    result = lookup_documents(
        tables,
        create_df(
            unaided,
            zip(["1_x0020_a", "1_x0020_a", "N/A", "--", "", None]),
            "typed string",
        ),
    )
    matches = [
        ("cp", "1a", "imm"),
        ("cp", "3", "ww"),
        *(("ds", doc_id, "imm") for doc_id, *_ in expected_lines),
    ]
    expected = [
        *(("1_x0020_a", *match) for match in matches),
        *((request, "none", None, None) for request in ("N/A", "--", "")),
    ]
    assert_rows_equal(
        result.documents.select("request", "feed", "doc_id", "matched_on"), expected
    )
    assert_rows_equal(
        result.lines("ds").select("doc_id", "line_no", "code_art"), expected_lines
    )
    assert_rows_equal(
        lookup_documents(tables, "v 9").documents.select("doc_id", "matched_on", "vin"),
        [("3", "vin", "v-9")],
    )


def test_lookup_prunes_unused_columns(spark):
    stored_df = spark.range(3).selectExpr(
        "string(id) AS doc_id", "'1a' AS imm_norm", "string(raise_error('read')) AS vin"
    )
    result = lookup_documents(
        {"cp": stored_df}, create_df(spark, zip(["1-A", "1 a", "2"]), "typed string")
    )
    expected = [
        ("2", None),
        *((request, doc_id) for request in ("1-A", "1 a") for doc_id in "012"),
    ]
    assert_rows_equal(result.documents.select("request", "doc_id"), expected)


def test_export_shuffles_lines_once_and_digests_match_across_split_and_batch_sizes(
    unaided, tmp_path
):
    rows = make_file_rows(
        1,
        *(
            line
            for n in range(300)
            for line in lines(str(n), JSON_EDGE_CASE_TEXT, *map(str, range(19)))
        ),
    )
    archive = write_archive(
        tmp_path / "archive",
        export_files=[listed(1, "ds.xlsx", "2025-03-01")],
        service_lines=rows,
    )
    loader = create_archive_loader(unaided, archive, [SERVICE])
    loader.run(APRIL)
    with metered(unaided, tmp_path / "events") as row_counts:
        digests = export_stores(unaided, loader.folder, f"{tmp_path}/json", [SERVICE])
    expected = compute_expected_digests(read_json_objects(tmp_path / "json/ds"))
    assert len(expected) == 300 and row_counts["shuffled"] < 1.5 * len(rows)
    assert_rows_equal(digests["ds"], expected)
    unaided.conf.set("spark.sql.files.maxPartitionBytes", "100003")
    for batch_size in (1, 47):
        unaided.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        assert_rows_equal(
            digest_orders(unaided, f"{tmp_path}/json/ds", SERVICE_LINES.fields),
            expected,
        )


def test_fingerprint_hashes_exact_values_and_ignores_row_order(spark):
    rows = [
        ("a", None, APRIL),
        (None, "a", APRIL),
        ("a", "", APRIL),
        ("a", None, APRIL.replace(microsecond=1)),
    ]
    tables = [*([row] for row in rows), rows, rows[::-1]]
    hashes = [
        fingerprint(create_df(spark, table_rows, "a string, b string, at timestamp"))[
            "content"
        ]
        for table_rows in tables
    ]
    assert len(set(hashes)) == 5 and hashes[-1] == hashes[-2]
