"""Test that load cost scales with the incoming data rather than the size of the store or archive."""

from __future__ import annotations

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from feedforge.feeds import REGISTER, SERVICE
from feedforge.loading import DocumentStore, Loader, catch_up
from feedforge.loading.documents import SERVICE_ORDERS, DOCUMENT_SPECS
from feedforge.operators.key_filter import KeyBloomFilter, filter_by_keys
from feedforge.plans.loads import create_archive_loader
from feedforge.plans.repairs import EXTRA_DATE_FORMATS, recover_stored_dates
from feedforge.sources.archive import Archive
from feedforge.sources.exports import RowTableSource
from tests.archives import create_df, make_file_rows, listed, parse_utc, write_archive
from tests.comparing import assert_rows_equal
from tests.metering import metered

MONTHLY_TIMESTAMPS = [parse_utc(f"2025-0{month}-15") for month in (1, 2, 3)]


def make_monthly_files(feed):
    return [
        listed(month, f"{feed.name}.xlsx", f"2025-0{month}-01T23:30")
        for month in (1, 2, 3)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("string(id) AS a", "int(id % 7) AS b")
    keys_df = df.where("a LIKE '%00'")
    key_filter = KeyBloomFilter(keys_df)
    assert keys_df.exceptAll(key_filter(df)).isEmpty()
    assert 100_000 - key_filter.others(df).count() == key_filter(df).count() < 2000
    with pytest.raises(TypeError, match="hash alike"):
        key_filter(df.selectExpr("a", "bigint(b) AS b"))


@pytest.mark.parametrize("keys", [[], [None], ["1", "1", None, "", "x"]])
def test_semi_join_is_exact_with_undersized_bloom_filter(spark, monkeypatch, keys):
    monkeypatch.setattr("feedforge.operators.key_filter.MAX_FILTER_BYTES", 0)
    values = [None, "", "1", *map(str, range(3000))]
    filtered_df = filter_by_keys(
        create_df(spark, zip(values), "id string"),
        create_df(spark, zip(keys), "id string"),
    )
    assert_rows_equal(
        filtered_df,
        [(value,) for value in values if value is not None and value in keys],
    )


@pytest.mark.parametrize("feed", [REGISTER, SERVICE], ids=lambda feed: feed.name)
def test_run_scans_unrelated_documents_once_and_shuffles_under_one_percent(
    unaided, tmp_path, feed
):
    def make_records(ids, text):
        return [
            {"nds_ds": str(n), "imm": str(n), "client": text, "code_art": text}
            for n in ids
        ]

    def measure_third_run(n_unrelated):
        """Return the third run's read and shuffle row counts after two runs each wrote `n_unrelated` extra documents."""
        unrelated_ids = range(1000, 1000 + n_unrelated)
        run_dir = tmp_path / str(n_unrelated)
        rows = make_file_rows(
            1, *make_records([*range(150), *unrelated_ids], "a")
        ) + make_file_rows(2, *make_records([*range(100), *unrelated_ids], "b"))
        rows += make_file_rows(3, *make_records(range(200), "b"))
        archive = write_archive(
            run_dir, export_files=make_monthly_files(feed), **{feed.table: rows}
        )
        loader = create_archive_loader(unaided, archive, [feed])
        catch_up(loader, MONTHLY_TIMESTAMPS[:2])
        prepared_run = loader.prepare_ahead(*loader.open_runs(MONTHLY_TIMESTAMPS[2:]))
        with metered(unaided, run_dir / "events") as row_counts:
            (report,) = loader.load(prepared_run, MONTHLY_TIMESTAMPS[2])
        assert (report.inserted, report.updated, report.skipped, report.stored) == (
            50,
            50,
            100,
            200 + n_unrelated,
        )
        return row_counts

    baseline = measure_third_run(0)
    with_unrelated = measure_third_run(20_000)
    assert (
        200
        <= baseline["shuffled"]
        <= with_unrelated["shuffled"]
        < baseline["shuffled"] + 2 * 20_000 / 100
    )
    # One scan of the store reads its snapshot, its change set, and the keys of the change set.
    assert with_unrelated["read"] - baseline["read"] <= 3 * 20_000


@pytest.mark.parametrize("max_array_bytes", [0, 1 << 20], ids=["streamed", "collected"])
def test_only_changed_orders_are_written_and_only_current_lines_are_read(
    spark, tmp_path, max_array_bytes
):
    def make_lines(order_number, *codes):
        return [
            {"nds_ds": order_number, "imm": "1", "code_art": code} for code in codes
        ]

    rows = [
        *make_file_rows(1, *make_lines("D", "a"), *make_lines("E", "a")),
        *make_file_rows(2, *make_lines("D", "b"), *make_lines("E", "a", "b")),
    ]
    rows += make_file_rows(3, *make_lines("D", "b"), *make_lines("E", "c"))
    archive = write_archive(
        tmp_path / "archive",
        export_files=make_monthly_files(SERVICE),
        service_lines=rows,
    )
    document_specs = {"ds": replace(SERVICE_ORDERS, max_array_bytes=max_array_bytes)}
    loader = Loader(
        RowTableSource(spark, archive), f"{tmp_path}/stores", [SERVICE], document_specs
    )
    assert [
        loader.run(run_time)[0].skipped
        for run_time in (*MONTHLY_TIMESTAMPS, parse_utc("2025-04-01"))
    ] == [0, 0, 1, 2]

    written_counts = [
        len(pq.read_table(folder))
        for folder in (tmp_path / "stores/ds/lines").iterdir()
    ]
    assert (
        sorted(written_counts) == [1, 2, 3]
        and len(list((tmp_path / "stores/ds/data").iterdir())) == 3
    )
    current_lines_df = loader.store(SERVICE).lines()
    assert_rows_equal(
        current_lines_df.select("doc_id", "code_art"), [("D", "b"), ("E", "c")]
    )
    assert len({path.split("/")[-2] for path in current_lines_df.inputFiles()}) == 2


@pytest.mark.parametrize("session", ["spark", "unaided"])
def test_run_prunes_partitions_to_selected_export_days(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    rows_per_file = {1: 5000, 2: 5000, 3: 10, 99: 5000}
    rows = [
        row
        for file_id, size in rows_per_file.items()
        for row in make_file_rows(file_id, *({"imm": str(n)} for n in range(size)))
    ]
    unpartitioned_path = write_archive(
        tmp_path / "flat", export_files=make_monthly_files(REGISTER), register_rows=rows
    )
    pq.write_table(
        pq.read_table(f"{unpartitioned_path}/register_rows.parquet").drop(["client"]),
        f"{unpartitioned_path}/register_rows.parquet",
    )

    partitioned = Archive(spark, unpartitioned_path).partitioned_copy(
        f"{tmp_path}/copy", [REGISTER]
    )
    assert (tmp_path / "copy/register_rows.parquet/export_day=2025-03-01").is_dir()
    assert partitioned.raw(REGISTER).count() == len(
        rows
    ) and partitioned.absent_columns(REGISTER) == ["client"]
    with metered(spark, tmp_path / "events") as row_counts:
        (report,) = create_archive_loader(spark, partitioned.path, [REGISTER]).run(
            MONTHLY_TIMESTAMPS[2]
        )
    assert report.inserted == 10 and row_counts["read"] < 200


def test_run_selecting_most_of_a_table_reads_it_in_place(unaided, tmp_path):
    rows = [
        *make_file_rows(3, *({"imm": str(n)} for n in range(100_000))),
        *make_file_rows(2, {"imm": "older"}),
    ]
    archive = write_archive(
        tmp_path / "archive",
        export_files=make_monthly_files(REGISTER),
        register_rows=rows,
    )
    loader = create_archive_loader(unaided, archive, [REGISTER])
    with metered(unaided, tmp_path / "events") as row_counts:
        (run,) = loader.open_runs(MONTHLY_TIMESTAMPS[2:])
        assert_rows_equal(
            run.staged.rows(REGISTER).groupBy("file_id").count(), [(3, 100_000)]
        )
    assert row_counts["shuffled"] < 100


def test_in_place_runs_load_only_their_selected_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("feedforge.sources.exports.MIN_ROWS_IN_PLACE", 1)
    rows = make_file_rows(1, {"nds_ds": "D", "imm": "1"}, {"nds_ds": "E", "imm": "1"})
    rows += make_file_rows(2, {"nds_ds": "D", "imm": "2"}) + make_file_rows(
        3, {"nds_ds": "E", "imm": "3"}
    )
    archive = write_archive(
        tmp_path / "archive",
        export_files=make_monthly_files(SERVICE),
        service_lines=rows,
    )
    loader = create_archive_loader(spark, archive, [SERVICE])
    assert_rows_equal(
        catch_up(loader, MONTHLY_TIMESTAMPS[:2])
        .read()
        .select("inserted", "updated", "total_rows"),
        [(2, 0, 2), (0, 1, 1)],
    )
    assert_rows_equal(
        loader.store(SERVICE).read().select("doc_id", "imm_norm"),
        [("D", "2"), ("E", "1")],
    )


def test_partitioned_copy_shuffles_its_rows_once(unaided, tmp_path):
    rows = [
        row
        for file_id in (1, 2, 99)
        for row in make_file_rows(file_id, *({"imm": str(n)} for n in range(1000)))
    ]
    unpartitioned_path = write_archive(
        tmp_path / "flat", export_files=make_monthly_files(REGISTER), register_rows=rows
    )
    with metered(unaided, tmp_path / "events") as row_counts:
        partitioned = Archive(unaided, unpartitioned_path).partitioned_copy(
            f"{tmp_path}/copy", [REGISTER]
        )
    assert partitioned.raw(REGISTER).count() == len(rows) and row_counts[
        "shuffled"
    ] < 1.1 * len(rows)


def get_repair_counts(stores_dir):
    (report,) = (
        entry
        for entry in json.loads((stores_dir / "repair.json").read_text())
        if entry["feed"] == SERVICE.name
    )
    return report["inserted"], report["updated"], report["skipped"]


def test_date_repair_shuffles_the_lines_of_unchanged_orders_once(spark, tmp_path):
    lines = [
        {"nds_ds": str(n % 200), "imm": "1", "date_ds": "4/3/2024"}
        for n in range(20_000)
    ]
    rows = make_file_rows(1, *lines, {"nds_ds": "7", "imm": "1", "date_ds": "20240305"})
    archive = write_archive(
        tmp_path / "archive",
        export_files=make_monthly_files(SERVICE)[:1],
        service_lines=rows,
    )
    with metered(spark, tmp_path / "events") as row_counts:
        repaired_df = recover_stored_dates(spark, archive, output=f"{tmp_path}/stores")
        assert_rows_equal(repaired_df.select("doc_id", "n_recovered"), [("7", 1)])
    assert get_repair_counts(tmp_path / "stores") == (0, 1, 199)
    # An input this small is also shuffled once during staging.
    assert row_counts["shuffled"] < 2.5 * len(rows)


@pytest.mark.parametrize(
    "max_array_bytes", [400, 1 << 20], ids=["some streamed", "all collected"]
)
def test_repaired_orders_match_fresh_load_with_new_date_rules(
    spark, tmp_path, monkeypatch, max_array_bytes
):
    def make_lines(order_number, *days):
        return [{"nds_ds": order_number, "imm": "1", "date_ds": day} for day in days]

    monkeypatch.setitem(
        DOCUMENT_SPECS,
        SERVICE.name,
        replace(SERVICE_ORDERS, max_array_bytes=max_array_bytes),
    )
    older_lines = [
        *make_lines("moved", "20240304"),
        *make_lines("long", "4/3/2024", "4 mars 1998"),
        *make_lines("alike", "45355", None),
    ]
    newer_lines = [
        *make_lines("moved", "4/3/2024"),
        *make_lines("short", " 20240304"),
        *make_lines("too late", "4/3/2031"),
    ]
    archive = write_archive(
        tmp_path / "archive",
        export_files=[
            listed(1, "ds.xlsx", "2025-01-01"),
            listed(2, "ds.xlsx", "2025-02-01", folder_id=2),
        ],
        service_lines=make_file_rows(1, *older_lines) + make_file_rows(2, *newer_lines),
    )
    feed = replace(SERVICE, years=(1990, 2030), date_spellings=EXTRA_DATE_FORMATS)
    repaired_df = recover_stored_dates(
        spark, archive, MONTHLY_TIMESTAMPS[2], feed.years, output=f"{tmp_path}/stores"
    )
    assert_rows_equal(
        repaired_df.select("doc_id", "n_recovered"),
        [("long", 1), ("short", 1), ("too late", 0)],
    )
    assert get_repair_counts(tmp_path / "stores") == (0, 3, 2)

    reference_loader = create_archive_loader(spark, archive, [feed])
    reference_loader.run(MONTHLY_TIMESTAMPS[2])
    repaired_store = DocumentStore(spark, f"{tmp_path}/stores/ds")
    assert sorted(repaired_store.read().collect()) == sorted(
        reference_loader.store(feed).read().collect()
    )
    assert sorted(repaired_store.lines().collect()) == sorted(
        reference_loader.store(feed).lines().collect()
    )
