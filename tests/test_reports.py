"""Test reports and interval operators against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

from feedforge.operators.intervals import (
    RANGE_BIN_DAYS,
    find_covering_periods,
    join_next_event,
    sessionize_periods,
)
from feedforge.plans import changes, costs, rentals, workshop
from tests.archives import create_df, make_file_rows, listed, write_archive
from tests.comparing import assert_rows_equal


def march(day):
    return date(2024, 3, day)


def make_contract(plate, start_day, end_day, **fields):
    return {
        "imm": plate,
        "date_debut_cp": start_day and f"{start_day}/3/2024",
        "date_fin_cp": end_day and f"{end_day}/3/2024",
        **fields,
    }


def make_monthly_files(name, *folder_ids):
    """Return one export file entry per folder ID, with file 1 dated January, file 2 February, and so on."""
    return [
        listed(n, name, f"2025-0{n}-01", folder_id)
        for n, folder_id in enumerate(folder_ids, 1)
    ]


def test_sessionize_periods_splits_only_when_max_gap_is_exceeded(spark):
    periods_df = create_df(
        spark,
        [("a", march(s), march(e)) for s, e in ((1, 9), (2, 3), (11, 11), (14, 15))],
        "k string, s date, e date",
    )
    assert_rows_equal(
        sessionize_periods(periods_df, "k", "s", "e", max_gap=2).selectExpr(
            "day(s)", "spell"
        ),
        [(1, 1), (2, 1), (11, 1), (14, 2)],
    )


def test_join_next_event_window_bounds_are_inclusive(spark):
    df = create_df(
        spark, [("a", march(day)) for day in (6, 7, 10, 11, 13)], "k string, d date"
    )
    events_df = create_df(
        spark,
        [
            ("a", march(10), 2),
            ("a", march(10), 1),
            ("a", march(12), 3),
            ("b", march(13), 4),
        ],
        "k string, e date, n int",
    )
    joined_df = join_next_event(df, "d", events_df, "e", "k", 3, ["n"]).selectExpr(
        "day(d)", "n"
    )
    assert_rows_equal(joined_df, [(6, None), (7, 1), (10, 1), (11, 3), (13, None)])


def test_find_covering_periods_matches_across_range_bins(spark):
    start_day = RANGE_BIN_DAYS - 1
    end_day = 2 * RANGE_BIN_DAYS
    days_df = spark.range(3 * RANGE_BIN_DAYS).selectExpr(
        "'a' AS k", "date_from_unix_date(int(id)) AS d"
    )
    periods_df = spark.sql(
        f"SELECT 'a' AS k, date_from_unix_date({start_day}) AS s, date_from_unix_date({end_day}) AS e"
    )
    covered_df = find_covering_periods(
        days_df, "d", periods_df, "s", "e", "k", ["s"]
    ).selectExpr("unix_date(d)", "n_covering")
    assert_rows_equal(covered_df, [(day, 1) for day in range(start_day, end_day + 1)])


def test_vehicles_on_hire_counts_distinct_vehicles_and_includes_idle_days(
    spark, tmp_path
):
    loans = [
        {
            "reference_rl": reference,
            "imm": "1",
            "date_debut_rl": "3/3/2024",
            "date_fin_rl": "5/3/2024",
        }
        for reference in "RS"
    ]
    archive = write_archive(
        tmp_path,
        export_files=make_monthly_files("cp rl.xlsx", 1),
        contract_rows=make_file_rows(
            1,
            make_contract("1", 1, 2),
            make_contract("1", 2, 3),
            make_contract("2", 2, 2),
            make_contract("2", 5, 5),
            make_contract("3", 9, 8),
            make_contract("4", 1, None),
        ),
        replacement_rows=make_file_rows(1, *loans),
    )
    expected = [
        (march(1), 1, 0),
        (march(2), 2, 0),
        (march(3), 1, 1),
        (march(4), 0, 0),
        (march(5), 1, 0),
    ]
    assert_rows_equal(rentals.vehicles_on_hire_daily(spark, archive), expected)


def test_gaps_and_overlaps_count_whole_days(spark, tmp_path):
    periods = [(1, 10), (3, 4), (10, 12), (13, 14), (16, 16), (16, 16)]
    archive = write_archive(
        tmp_path,
        export_files=make_monthly_files("cp.xlsx", 1),
        contract_rows=make_file_rows(
            1, *(make_contract("1", *period) for period in periods)
        ),
    )
    assert_rows_equal(
        rentals.contract_gaps_overlaps(spark, archive).selectExpr(
            "row_no", "day(covered_until)", "kind", "days"
        ),
        [
            (1, 10, "overlap", 2),
            (2, 10, "overlap", 1),
            (4, 14, "gap", 1),
            (5, 16, "overlap", 1),
        ],
    )


def test_order_is_charged_to_active_contract_with_latest_start(spark, tmp_path):
    service_lines = (
        {
            "nds_ds": str(day),
            "imm": "1",
            "date_ds": f"{day}/3/2024",
            "qte_ds": "2",
            "prix_unitaire_ds_ds": "1.5",
        }
        for day in (1, 2, 6, 7, 30)
    )
    archive = write_archive(
        tmp_path,
        export_files=make_monthly_files("ds cp.xlsx", 1),
        contract_rows=make_file_rows(
            1,
            make_contract("1", 2, None, client="open"),
            make_contract("1", 5, 6, client="first"),
            make_contract("1", 5, 6, client="twin"),
        ),
        service_lines=make_file_rows(
            1, *service_lines, {"nds_ds": "undated", "imm": "1"}
        ),
    )
    assert_rows_equal(
        workshop.service_cost_recharge(spark, archive).select(
            "nds_ds", "cost", "n_covering", "client"
        ),
        [
            ("1", 3.0, 0, None),
            ("6", 3.0, 3, "first"),
            ("undated", None, 0, None),
            *((n, 3.0, 1, "open") for n in ("2", "7", "30")),
        ],
    )


def test_history_creates_version_per_change_and_flags_reverts(spark, tmp_path):
    clients_by_file = {1: ["ignored", "A"], 2: ["A"], 4: [None], 5: ["A"]}
    rows = [
        row
        for file_id, clients in clients_by_file.items()
        for row in make_file_rows(
            file_id, *({"imm": "1", "client": client} for client in clients)
        )
    ]
    archive = write_archive(
        tmp_path,
        export_files=make_monthly_files("parc.xlsx", 1, 2, 1, 1, 1),
        register_rows=rows,
    )
    january, april, may = (datetime(2025, month, 1) for month in (1, 4, 5))
    assert_rows_equal(
        changes.register_history(spark, archive).select(
            "version", "client", "valid_from", "valid_to", "is_return"
        ),
        [
            (1, "A", january, april, False),
            (2, None, april, may, False),
            (3, "A", may, None, True),
        ],
    )


def test_order_moved_to_another_folder_is_not_reported_missing(spark, tmp_path):
    missing_order = {"nds_ds": "gone", "imm": "1", "date_ds": "4/3/2024"}
    rows = [
        *make_file_rows(1, missing_order, {"nds_ds": "moved"}),
        *make_file_rows(3, {"nds_ds": "moved"}, {"nds_ds": "GONE"}),
    ]
    archive = write_archive(
        tmp_path,
        export_files=make_monthly_files("ds.xlsx", 1, 1, 2, 1),
        service_lines=rows,
    )
    assert_rows_equal(
        changes.vanished_orders(spark, archive),
        [("gone", 1, datetime(2025, 1, 1), "1", march(4), 2)],
    )


def test_ledger_deduplicates_across_feeds_and_computes_trailing_twelve_month_total(
    spark, tmp_path
):
    def make_order(order_number, day, amount, **fields):
        amounts = dict.fromkeys(
            ["prix_unitaire_ds_ds", "mt_ht_ds", "amount_ht_cb"], amount
        )
        return {
            "nds_ds": order_number,
            "num_bc": order_number,
            "imm": "1",
            "date_ds": day,
            "date_cb": day,
            "qte_ds": "1",
            **amounts,
            **fields,
        }

    archive = write_archive(
        tmp_path / "archive",
        export_files=make_monthly_files("ds yfacfleetds bc.xlsx", 1),
        service_lines=make_file_rows(
            1, make_order("A", "1/3/2024", "1"), make_order("B", "31/3/2024", "2")
        ),
        fleet_lines=make_file_rows(
            1, make_order("A", "1/3/2024", "10"), make_order("B", None, "20")
        ),
        purchase_lines=make_file_rows(
            1,
            make_order("P", "1/3/2024", "5", ds_cb="B"),
            make_order("Q", "1/2/2025", "100", ds_cb="b"),
            make_order("R", "1/3/2025", "-7"),
        ),
    )
    assert_rows_equal(
        costs.vehicle_cost_ledger(spark, archive, f"{tmp_path}/out"),
        [
            ("1", march(1), 2, 2.0, 10.0, 0.0, 12.0, 12.0),
            ("1", date(2025, 2, 1), 1, 0.0, 0.0, 100.0, 100.0, 112.0),
            ("1", date(2025, 3, 1), 1, 0.0, 0.0, -7.0, -7.0, 93.0),
        ],
    )
    unbooked_df = spark.read.parquet(f"{tmp_path}/out/unbooked").select(
        "feed", "number", "reason"
    )
    assert_rows_equal(
        unbooked_df,
        [
            ("ds", "A", "booked_in_fleet"),
            ("fleet", "B", "no_date"),
            ("cb", "P", "booked_in_ds"),
        ],
    )
