"""Tests for streaming jobs under restarts, crashes and late-arriving data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from feedforge.loading import DocumentStore
from feedforge.sources.archive import LISTING_SCHEMA
from feedforge.sources.store import AppendTable, KeyedStore
from feedforge.streaming import arrivals, documents, events
from feedforge.streaming.batches import run_available_now
from feedforge.streaming.history import HistoryTable
from tests.archives import SCHEMAS, make_file_rows, listed, write_rows
from tests.comparing import assert_rows_equal
from tests.metering import metered
from tests.spreadsheets import build_workbook

OLD, NEW, TRASHED = 7, 3, 9
ALL_FEEDS_FILE_NAME = "ds yfacfleetds rl sin parc.xlsx"
FILES = [
    listed(OLD, ALL_FEEDS_FILE_NAME, "2025-01-01"),
    listed(NEW, ALL_FEEDS_FILE_NAME, "2025-02-01"),
    listed(TRASHED, ALL_FEEDS_FILE_NAME, "2025-03-01", trashed=True),
]


class StreamTestHarness:
    """Feeds rows to a streaming job one micro-batch at a time, restarting the query for each batch.

    A batch can be made to fail `crashes` times before it succeeds, each time right after its next commit.
    """

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.monkeypatch = monkeypatch
        self.folder = str(folder / "job")
        write_rows(folder / "listing.parquet", "export_files", FILES)
        self.listing = spark.read.schema(LISTING_SCHEMA).parquet(
            str(folder / "listing.parquet")
        )

    def stream(self, table):
        (self.inbox / table).mkdir(parents=True, exist_ok=True)
        return self.spark.readStream.schema(SCHEMAS[table]).parquet(
            str(self.inbox / table)
        )

    def deliver(self, writer, table, *rows, crashes=0):
        write_rows(
            self.inbox / table / f"{len(list(self.inbox.rglob('*')))}.parquet",
            table,
            rows,
        )
        for _ in range(crashes):
            with self.monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(
                    AppendTable, "commit", _crash_after_write(AppendTable.commit)
                )
                run_available_now(writer)
        run_available_now(writer)

    def table(self, name, key_columns):
        return KeyedStore(self.spark, f"{self.folder}/{name}", key_columns).read()


def _crash_after_write(write_fn):
    def write_then_crash(*args):
        write_fn(*args)
        raise InterruptedError

    return write_then_crash


@pytest.fixture
def drill(spark, tmp_path, monkeypatch):
    return StreamTestHarness(spark, tmp_path, monkeypatch)


def test_merges_order_across_batches_and_ignores_late_older_version(drill):
    def make_line(file_id, row_no, order_no="D"):
        return {
            "file_id": file_id,
            "row_no": row_no,
            "nds_ds": order_no,
            "imm": f"{row_no}-A",
        }

    writer = documents.build_service_orders_writer(
        drill.stream("service_lines"), drill.listing, drill.folder
    )
    drill.deliver(writer, "service_lines", make_line(NEW, 2), make_line(TRASHED, 0))
    drill.deliver(writer, "service_lines", make_line(NEW, 1), crashes=2)
    drill.deliver(writer, "service_lines", make_line(OLD, 0), make_line(OLD, 1, "E"))
    store = DocumentStore(drill.spark, f"{drill.folder}/orders")
    assert_rows_equal(
        store.read().select("doc_id", "file_id", "vehicle_id"),
        [("D", NEW, "1a"), ("E", OLD, "1a")],
    )
    assert_rows_equal(
        store.lines().select("doc_id", "line_no", "imm"),
        [("D", 0, "1-A"), ("D", 1, "2-A"), ("E", 0, "1-A")],
    )


def test_keeps_latest_claim_after_crash_and_late_older_file(drill):
    def make_claim(file_id, row_no, claim_date):
        return {
            "file_id": file_id,
            "row_no": row_no,
            "imm": "1",
            "date_sin": claim_date,
        }

    writer = documents.build_latest_claims_writer(
        drill.stream("claim_rows"), drill.listing, drill.folder
    )
    drill.deliver(writer, "claim_rows", make_claim(NEW, 5, "2024-01-01"))
    drill.deliver(writer, "claim_rows", make_claim(NEW, 4, "2024-01-01"), crashes=1)
    drill.deliver(
        writer, "claim_rows", make_claim(OLD, 0, "2024-12-01"), make_claim(NEW, 0, None)
    )
    assert_rows_equal(
        drill.table("claims", ["imm_norm"]).select("file_id", "row_no"), [(NEW, 4)]
    )


def test_null_in_superseding_row_falls_back_to_older_file_value(drill):
    def make_loan(file_id, row_no, **fields):
        return {
            "file_id": file_id,
            "row_no": row_no,
            "reference_rl": "R",
            "imm": "1",
            **fields,
        }

    writer = documents.build_patched_loans_writer(
        drill.stream("replacement_rows"), drill.listing, drill.folder
    )
    drill.deliver(writer, "replacement_rows", make_loan(NEW, 0, motif_rl="replaced"))
    drill.deliver(
        writer, "replacement_rows", make_loan(OLD, 0, motif_rl="old", nbr_jours_rl="1")
    )
    drill.deliver(
        writer, "replacement_rows", make_loan(NEW, 1, nbr_jours_rl="2"), crashes=2
    )
    assert_rows_equal(
        drill.table("loans", ["reference_rl"]).select(
            "file_id", "motif_rl", "nbr_jours_rl"
        ),
        [(NEW, "old", 2.0)],
    )


def test_deduplicates_fleet_lines_on_normalized_values(spark, drill):
    line = {
        "file_id": OLD,
        "row_no": 0,
        "nds_ds": "F",
        "imm": "1-A",
        "date_ds": "2024-03-04",
        "qte_ds": "2",
    }
    reformatted = {
        **line,
        "file_id": NEW,
        "imm": "1 a",
        "date_ds": "45355",
        "qte_ds": "2.00",
    }
    writer = events.build_new_fleet_lines_writer(
        drill.stream("fleet_lines"), drill.listing, drill.folder
    )
    drill.deliver(writer, "fleet_lines", line)
    drill.deliver(
        writer,
        "fleet_lines",
        reformatted,
        {**line, "row_no": 1, "qte_ds": "3"},
        crashes=1,
    )
    drill.deliver(writer, "fleet_lines", {**reformatted, "row_no": 1, "qte_ds": "3"})
    assert_rows_equal(
        AppendTable(spark, f"{drill.folder}/lines").read().select("qte_ds"),
        [(2.0,), (3.0,)],
    )


def test_late_row_merges_two_visits(drill):
    def make_line(day, order_no):
        return {
            "file_id": OLD,
            "row_no": day,
            "imm": "1",
            "nds_ds": order_no,
            "date_ds": f"{day}/3/2024",
        }

    writer = events.build_workshop_visits_writers(
        drill.stream("service_lines"), drill.listing, drill.folder
    )
    drill.deliver(
        writer,
        "service_lines",
        make_line(1, "D"),
        make_line(7, "E"),
        make_line(11, "F"),
    )
    assert drill.table("visits", events.VISIT_KEY).count() == 3
    drill.deliver(writer, "service_lines", make_line(4, "D"), crashes=2)
    expected = [
        ("1", date(2024, 3, 1), date(2024, 3, 7), 2),
        ("1", date(2024, 3, 11), date(2024, 3, 11), 1),
    ]
    assert_rows_equal(drill.table("visits", events.VISIT_KEY), expected)


def test_claim_loan_join_emits_once_both_sides_arrive_and_keeps_min_wait(drill):
    def make_loan(day):
        return {
            "file_id": OLD,
            "row_no": day,
            "imm": "1",
            "reference_rl": "R",
            "date_debut_rl": f"{day}/3/2024",
        }

    def make_claim(day, claim_ref):
        return {
            "file_id": OLD,
            "row_no": day,
            "imm": "1",
            "ref_sin": claim_ref,
            "date_sin": f"{day}/3/2024",
        }

    streams = drill.stream("claim_rows"), drill.stream("replacement_rows")
    writer = events.build_claim_loan_pairs_writers(
        *streams, drill.listing, drill.folder
    )
    drill.deliver(writer, "replacement_rows", make_loan(20))
    drill.deliver(
        writer,
        "claim_rows",
        make_claim(6, "S"),
        make_claim(1, "early"),
        make_claim(21, "after"),
        crashes=2,
    )
    assert_rows_equal(drill.table("pairs", events.PAIR_KEY), [("1", "S", "R", 14)])
    drill.deliver(writer, "replacement_rows", make_loan(16))
    assert_rows_equal(drill.table("pairs", events.PAIR_KEY), [("1", "S", "R", 10)])


def test_late_file_updates_old_windows(drill):
    writer = arrivals.build_feed_arrivals_writer(
        drill.stream("export_files"), drill.folder
    )
    drill.deliver(
        writer,
        "export_files",
        listed(1, "cp.xlsx", "2025-01-07"),
        listed(2, "rl.xlsx", "2025-06-01"),
    )
    drill.deliver(
        writer,
        "export_files",
        listed(3, "cp.xlsx", "2025-01-07T23:59", size_bytes=0),
        crashes=1,
    )
    windows_df = (
        drill.table("windows", arrivals.WINDOW_KEY)
        .where("feed = 'cp'")
        .select("window_start", "n_files", "n_empty")
    )
    assert_rows_equal(
        windows_df, [(datetime(2025, 1, 1) + timedelta(days=n), 2, 1) for n in range(7)]
    )


def test_stages_workbook_rows_once_and_quarantines_rejected_files(spark, drill):
    register = build_workbook({"Sheet": [*[["banner"]] * 7, ["WW"], ["WW1"], ["N/A"]]})
    writer = arrivals.build_workbook_staging_writer(
        drill.stream("workbooks"), drill.listing, drill.folder
    )
    drill.deliver(
        writer,
        "workbooks",
        {"file_id": OLD, "content": register},
        {"file_id": NEW, "content": b""},
        crashes=1,
    )
    assert_rows_equal(
        AppendTable(spark, f"{drill.folder}/staging/parc")
        .read()
        .select("file_id", "ww"),
        [(OLD, "WW1")],
    )
    rejected_df = (
        AppendTable(spark, f"{drill.folder}/quarantine")
        .read()
        .where("feed IN ('parc', 'sin')")
    )
    assert_rows_equal(
        rejected_df.select("file_id", "status"),
        [(NEW, "empty"), (NEW, "empty"), (OLD, "no_sheet")],
    )


def test_each_restart_ingests_all_new_files(spark, tmp_path):
    archive = tmp_path / "archive"
    write_rows(archive / "export_files.parquet", "export_files", FILES)
    for file_indices in (range(1), range(1, 2), range(2, 5)):
        for n in file_indices:
            write_rows(
                archive / f"claim_rows.parquet/{n}.parquet",
                "claim_rows",
                [{"file_id": OLD, "row_no": n, "imm": str(n)}],
            )
        claims_df = documents.stream_latest_claims(
            spark, str(archive), f"{tmp_path}/job"
        )
        assert_rows_equal(
            claims_df.select("imm_norm"), [(str(n),) for n in range(file_indices.stop)]
        )


def test_history_deduplicates_and_reads_only_requested_buckets(spark, tmp_path):
    def append_batch(batch_id, start, stop):
        return HistoryTable(
            spark.range(start, stop), str(tmp_path), ["id"], "id DIV 10", batch_id
        )

    append_batch(0, 0, 35)
    for history in (append_batch(1, 32, 37), append_batch(1, 32, 37)):
        assert_rows_equal(history.new, [(35,), (36,)])
    affected_df = history.read(history.buckets)
    assert_rows_equal(affected_df, [(n,) for n in range(30, 37)])
    assert all("/bucket=3/" in path for path in affected_df.inputFiles())


def _make_record(record_id, batch_id):
    event_date = f"{1 + (record_id + batch_id) % 28}/3/2024"
    key_fields = dict.fromkeys(
        ("imm", "nds_ds", "reference_rl", "ref_sin"), str(record_id)
    )
    return {
        **key_fields,
        **dict.fromkeys(("date_ds", "date_debut_rl", "date_sin"), event_date),
    }


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (documents.stream_service_orders, ["service_lines"]),
        (documents.stream_patch_replacements, ["replacement_rows"]),
        (events.stream_workshop_visits, ["service_lines"]),
        (events.stream_claim_loan_pairs, ["claim_rows", "replacement_rows"]),
    ],
)
def test_small_late_batch_avoids_full_history_scan(spark, tmp_path, job, tables):
    archive = tmp_path / "archive"
    files = [listed(n, ALL_FEEDS_FILE_NAME, f"2025-01-0{4 - n}") for n in range(2)]
    write_rows(archive / "export_files.parquet", "export_files", files)
    for batch_id, record_ids in enumerate([range(1500), range(1495, 1505)]):
        for table in tables:
            rows = make_file_rows(
                batch_id,
                *(_make_record(record_id, batch_id) for record_id in record_ids),
            )
            write_rows(archive / f"{table}.parquet/{batch_id}.parquet", table, rows)
        with metered(spark, tmp_path / f"events-{batch_id}") as row_counts:
            result_df = job(spark, str(archive), f"{tmp_path}/job")
    assert (
        10 <= row_counts["read"] < 300
        and result_df.select(result_df.columns[0]).distinct().count() == 1505
    )


@pytest.mark.parametrize(("begun_by_file", "most_folders"), [(False, 32), (True, 60)])
def test_line_log_keeps_existing_partitioning_and_caps_buckets_when_new(
    spark, tmp_path, begun_by_file, most_folders
):
    archive = tmp_path / "archive"
    log_dir = tmp_path / "job/lines"
    file_ids = range(60)
    write_rows(
        archive / "export_files.parquet",
        "export_files",
        [listed(n, "ds.xlsx", "2025-01-01") for n in file_ids],
    )
    if begun_by_file:
        log_dir.mkdir(parents=True)
    for batch_id, row_nos in enumerate([(0, 0), (0, 1)]):
        rows = [
            {"file_id": n, "row_no": row_no, "nds_ds": str(n), "imm": "1"}
            for n in file_ids
            for row_no in row_nos
        ]
        write_rows(
            archive / f"service_lines.parquet/{batch_id}.parquet", "service_lines", rows
        )
        orders_df = documents.stream_service_orders(
            spark, str(archive), f"{tmp_path}/job"
        )
    assert_rows_equal(
        orders_df.select("doc_id", "file_id", "n_lines"),
        [(str(n), n, 2) for n in file_ids],
    )
    assert (
        len(list(log_dir.glob("bucket=*"))) <= most_folders
        and (log_dir / "bucket=59").exists() == begun_by_file
    )


def run_and_get_state_metrics(writer):
    """Process all available data and return the state operator metrics of the last micro-batch."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query.lastProgress.stateOperators


def test_patches_loans_with_native_stateful_aggregation(drill):
    versions = [(OLD, 0, "old"), (NEW, 9, "replaced"), (NEW, 10, None)]
    updates = [
        {"file_id": file_id, "row_no": row_no, "motif_rl": reason}
        for file_id, row_no, reason in versions
    ]
    writer = documents.build_patched_loans_writer(
        drill.stream("replacement_rows"), drill.listing, drill.folder
    )
    rows = [{"reference_rl": "R", "imm": "1", **update} for update in updates]
    write_rows(drill.inbox / "replacement_rows/0.parquet", "replacement_rows", rows)
    assert [op.operatorName for op in run_and_get_state_metrics(writer)] == [
        "stateStoreSave"
    ]
    assert_rows_equal(
        drill.table("loans", ["reference_rl"]).select("file_id", "motif_rl"),
        [(NEW, "old")],
    )


def test_plates_in_same_state_group_keep_separate_visits(drill, monkeypatch):
    def make_line(plate, day):
        return {
            "file_id": OLD,
            "row_no": 9 * plate + day,
            "imm": str(plate),
            "nds_ds": "D",
            "date_ds": f"{day}/3/2024",
        }

    monkeypatch.setattr("feedforge.streaming.state.STATE_GROUPS", 2)
    links_writer, visits_writer = events.build_workshop_visits_writers(
        drill.stream("service_lines"), drill.listing, drill.folder
    )
    drill.deliver(
        [links_writer, visits_writer],
        "service_lines",
        *(make_line(plate, day) for plate in range(20) for day in (1, 7)),
    )
    drill.deliver(links_writer, "service_lines", make_line(0, 4))
    assert [op.numRowsTotal for op in run_and_get_state_metrics(visits_writer)] == [2]
    unmerged = [
        (str(plate), date(2024, 3, day), date(2024, 3, day), 1)
        for plate in range(1, 20)
        for day in (1, 7)
    ]
    assert_rows_equal(
        drill.table("visits", events.VISIT_KEY),
        [("0", date(2024, 3, 1), date(2024, 3, 7), 1), *unmerged],
    )
