"""Tests for entity resolution in the vehicle master record, using synthetic plates and VINs."""

from __future__ import annotations

from feedforge.plans.master_record import vehicle_master_record
from tests.archives import make_file_rows, listed, write_archive
from tests.comparing import run_sql, assert_rows_equal, parametrize_archives

A, B, C, D = (f"ZZ0000000{n}" for n in range(1, 5))
FILES = [
    listed(1, "parc cp.xlsx", "2025-01-01"),
    listed(2, "parc cp ds.xlsx", "2025-06-01"),
]


def test_splits_false_links_and_keeps_valid_links(spark, tmp_path):
    initial_rows = [
        {"imm": "100-A-1", "vin": A, "ww": "WW1"},
        {"imm": "200-B-2", "vin": B, "ww": "WW2"},
        {"imm": "300-أ-3", "vin": C},
        {"imm": "300-ب-3", "vin": D},
        {"imm": "500-E-5", "vin": "inconnu"},
        {"imm": "600-F-6", "vin": "INCONNU"},
        {"ww": "WW6"},
    ]
    replated_row = {"imm": "777-G-7", "vin": A, "modele": "M"}
    mistyped_row = {"imm": "209-B-2", "vin": B, "ww": "WW1"}
    plates = [
        "100-A-1",
        "777 g 7",
        "209-B-2",
        "300-ب-3",
        "99999-Z-99",
        "500-E-55",
        "300-ج-3",
    ]
    archive = write_archive(
        tmp_path / "archive",
        export_files=FILES,
        register_rows=[
            *make_file_rows(1, *initial_rows),
            *make_file_rows(2, replated_row, {"imm": "600-F-6", "ww": "WW6"}),
        ],
        contract_rows=make_file_rows(2, mistyped_row, {"imm": "601-F-6"}),
        service_lines=make_file_rows(
            2, *({"nds_ds": plate, "imm": plate} for plate in plates)
        ),
        stored_contracts=[
            {
                "doc_id": "100a1",
                "imm": "100-A-1",
                "date_fin_cp": "2024-01-01",
                "remark": "older",
            },
            {
                "doc_id": "ww1",
                "ww_norm": "ww1",
                "date_fin_cp": "2025-01-01",
                "remark": "newer",
            },
            {"doc_id": "orphan", "remark": "unplaced"},
        ],
    )
    vehicles_df = vehicle_master_record(spark, archive, str(tmp_path / "master"))
    assert_rows_equal(
        vehicles_df.select(
            "vin_norm",
            "plate",
            "ww_norm",
            "modele",
            "n_service_orders",
            "n_false_links",
            "n_stored_contracts",
        ),
        [
            (A, "777g7", "ww1", "M", 2, 1, 2),
            (B, "200b2", "ww2", None, 1, 0, 0),
            (C, "300أ3", None, None, 0, 0, 0),
            (D, "300ب3", None, None, 1, 0, 0),
            (None, "500e5", None, None, 1, 0, 0),
            (None, "600f6", "ww6", None, 0, 0, 0),
            (None, "99999z99", None, None, 1, 0, 0),
        ],
    )
    vehicle_uid = vehicles_df.where(f"vin_norm = '{A}'").first().vehicle_uid
    migrated_df = spark.read.parquet(f"{tmp_path}/master/contracts").select(
        "doc_id", "remark"
    )
    assert_rows_equal(migrated_df, [(vehicle_uid, "newer"), ("orphan", "unplaced")])


def test_uid_is_stable_after_vin_change_and_widely_shared_vin_is_ignored(
    spark, tmp_path
):
    rows = make_file_rows(1, *({"imm": f"{n}-A", "vin": D} for n in range(13)))
    initial_archive = write_archive(
        tmp_path / "before", export_files=FILES, register_rows=rows
    )
    updated_archive = write_archive(
        tmp_path / "after",
        export_files=FILES,
        register_rows=rows + make_file_rows(2, {"imm": "0-A", "vin": A}),
    )
    initial_vehicles = (
        vehicle_master_record(spark, initial_archive, str(tmp_path / "first"))
        .select("plate", "vehicle_uid")
        .collect()
    )
    updated_df = vehicle_master_record(
        spark, updated_archive, previous=str(tmp_path / "first")
    )
    assert len(initial_vehicles) == 13
    assert_rows_equal(
        updated_df.select("plate", "vehicle_uid", "vin_norm"),
        [(*row, A if row.plate == "0a" else None) for row in initial_vehicles],
    )


def test_resolves_plate_variants_arabic_typos_and_unregistered_vehicles(
    spark, tmp_path
):
    plate_variants = [f"4{a}{b}00-K-4" for a in "123" for b in "1234567"]
    plates = [*["888-H-8"] * 30, "12345-و-6", "12345-6"]
    archive = write_archive(
        tmp_path / "archive",
        export_files=FILES,
        register_rows=make_file_rows(
            2, {"imm": "40000-K-4", "vin": A}, {"imm": "12345-ب-6", "vin": B}
        ),
        contract_rows=make_file_rows(
            2, *({"imm": plate, "vin": A} for plate in plate_variants)
        ),
        service_lines=make_file_rows(
            2, *({"nds_ds": str(n), "imm": plate} for n, plate in enumerate(plates))
        ),
    )
    vehicles_df = vehicle_master_record(spark, archive).select(
        "vin_norm", "plate", "in_register", "n_service_orders"
    )
    assert_rows_equal(
        vehicles_df,
        [(A, "40000k4", True, 0), (B, "12345ب6", True, 2), (None, "888h8", False, 30)],
    )


@parametrize_archives
def test_every_order_and_stored_contract_is_accounted_for_once(
    spark, archive, tmp_path
):
    vehicles = vehicle_master_record(spark, archive, str(tmp_path)).collect()
    assert len({row.vehicle_uid for row in vehicles}) == len(vehicles)
    unmatched_events = (
        spark.read.parquet(f"{tmp_path}/events")
        .where("vehicle_uid IS NULL AND feed = 'ds'")
        .collect()
    )
    n_orders = sum(row.n_service_orders for row in vehicles) + sum(
        row.n_events for row in unmatched_events
    )
    assert [(n_orders,)] == run_sql(archive, "SELECT count(*) FROM ds_orders")
    migrated_df = spark.read.parquet(f"{tmp_path}/moved_contracts").select("doc_id")
    assert_rows_equal(
        migrated_df, run_sql(archive, "SELECT doc_id FROM stored_contracts")
    )
