"""Helpers for building small test archives. All license plates, names and malformed cells are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import DATE, FEEDS, NUMBER, Feed, Field
from feedforge.operators.routing import XLSX_MIME_TYPE
from feedforge.sources.archive import (
    LISTING_SCHEMA,
    SHEET_SCHEMA,
    STORED_CONTRACT_SCHEMA,
    WORKBOOK_SCHEMA,
)
from tests.spreadsheets import build_workbook

Row = Mapping[str, Any]

SCHEMAS = {
    "export_files": LISTING_SCHEMA,
    "sheet_rows": SHEET_SCHEMA,
    "workbooks": WORKBOOK_SCHEMA,
    "stored_contracts": STORED_CONTRACT_SCHEMA,
    **{feed.table: feed.schema for feed in FEEDS},
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def _to_arrow_table(rows: Iterable[Row | Sequence], schema: str) -> pa.Table:
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def create_df(
    spark: SparkSession, rows: Iterable[Row | Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, which avoids the Python workers that a list would start."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_rows(path: Path, table: str, rows: Iterable[Row]) -> None:
    """Write rows to a single Parquet file using an archive table's schema. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table]), path)


def write_archive(folder: Path, **tables: Iterable[Row]) -> str:
    """Write an archive with the given rows and return its path. Unspecified tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def listed(
    file_id: int, name: str, modified: str, folder_id: int = 1, **overrides: Any
) -> Row:
    """Build a file listing row, defaulting to a non-empty XLSX file that is not trashed."""
    defaults = {
        "mime_type": XLSX_MIME_TYPE,
        "size_bytes": 100,
        "trashed": False,
        "modified_time": parse_utc(modified),
    }
    return {
        "file_id": file_id,
        "folder_id": folder_id,
        "file_name": name,
        **defaults,
        **overrides,
    }


def make_file_rows(file_id: int, *rows: Row) -> list[Row]:
    """Add ``file_id`` to each row and assign ``row_no`` in sheet order."""
    return [
        {"file_id": file_id, "row_no": row_no, **row} for row_no, row in enumerate(rows)
    ]


_BLANK_VALUES = [None, None, "", " ", "N/A", "\xa0", "_x0001_"]
_TEXT_VALUES = [
    "a",
    "A",
    "ab",
    "b",
    "é",
    'say "x"',
    "back\\slash",
    "\\u001F",
    "c\x1bd",
    "x_x000A_y",
    "_xD83D__xDE97_",
    "ＡB",
]
_NUMERIC_VALUES = [
    "0",
    "-0",
    "1",
    "1.0",
    "2",
    "2",
    "10",
    "0.1",
    "-3",
    "250.005",
    "9000",
    "1e7",
    "3e-5",
    "1e21",
    "1,5",
    "1e999",
]
_VALUES_BY_FIELD = {
    "imm": [
        "1-A-1",
        "1a1",
        "1-A-1",
        "1-B-1",
        "11-A-1",
        "1-أ-1",
        "1-ب-1",
        "22-C-3",
        "2-C-3",
        "7-Z-77",
        "ww1",
        "---",
    ],
    "vin": [f"ZZ0000000{n}" for n in range(1, 7)] + ["zz-00000001", "inconnu"],
    "ww": ["WW1", "ww 1", "WW2", "WW3", "WW44"],
    "nds_ds": ["D1", "D1", "D1", " D1", "d1"] + [f"D{n}" for n in range(2, 60)],
    "num_bc": ["B1"] * 4 + [f"B{n}" for n in range(2, 25)],
    "reference_rl": [f"R{n}" for n in range(40)],
    "ref_sin": [f"S{n}" for n in range(40)],
    "code_art": ["P", "P", "p", "Q", "R", "10", "2"],
    "epave": ["Oui", "NON", "non", "peut-être"],
}
_VALUES_BY_FIELD.update(
    ds_cb=_VALUES_BY_FIELD["nds_ds"],
    origin_order_cb=[*_VALUES_BY_FIELD["num_bc"], "lost", "lost", *[None] * 20],
)
_VALUES_BY_FIELD.update(
    dict.fromkeys(("km_ds", "qte_ds", "prix_unitaire_ds_ds"), _NUMERIC_VALUES)
)
_FILE_NAMES_BY_FEED = {
    "ds": ["DS.xlsx", "BON DE RÉPARATION.XLSX", "ds cp.xlsx"],
    "fleet": ["xYFACFLEETDS1.xlsx"],
    "cb": ["bc-1.xlsx", "BonDeCommande.xlsx"],
    "cp": ["(cp).xlsx", "ds cp.xlsx"],
    "parc": ["Parc.xlsx"],
    "rl": ["RL 1.xlsx", "remplacement sin.xlsx"],
    "sin": ["SIN.xlsx"],
}
_TIMESTAMPS = [
    "2025-01-05",
    "2025-02-01",
    "2025-03-31T23:59:59",
    "2025-04-01",
    "2025-05-20",
    "2025-06-30T12:00",
    "2025-07-01",
]


def _generate_messy_cell(rng: random.Random, field: Field) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(_BLANK_VALUES)
    if field.kind is DATE:
        day = date(2024, 12, 1) + timedelta(
            days=rng.choice([rng.randrange(6), rng.randrange(60), 300])
        )
        serial = (day - date(1899, 12, 30)).days
        date_strings = [
            str(day),
            f"{day:%d/%m/%Y}",
            f"{day:%d.%m.%y} 10:30",
            f"{serial}.5",
            f"{day:%d %b %Y}",
            "31/02/2024",
        ]
        return rng.choice(date_strings)
    return rng.choice(
        _VALUES_BY_FIELD.get(
            field.name, _NUMERIC_VALUES if field.kind is NUMBER else _TEXT_VALUES
        )
    )


def _generate_messy_export(
    rng: random.Random, feed: Feed, previous_exports: list[list[Row]]
) -> list[Row]:
    """Generate an empty export, a shuffled copy of a previous one, or one with deletes, updates and inserts."""
    scenario_draw = rng.random()
    rows = list(rng.choice(previous_exports)) if previous_exports else []
    if scenario_draw < 0.08:
        return []
    if scenario_draw < 0.3 and rows:
        return rng.sample(rows, len(rows))
    retained_rows = [row for row in rows if rng.random() < 0.7]
    fields_to_update = [rng.choice(feed.fields) for _ in retained_rows]
    updated_rows = [
        (
            {**row, field.name: _generate_messy_cell(rng, field)}
            if rng.random() < 0.3
            else row
        )
        for row, field in zip(retained_rows, fields_to_update)
    ]
    new_rows = [
        {field.name: _generate_messy_cell(rng, field) for field in feed.fields}
        for _ in range(rng.randrange(3, 50))
    ]
    return updated_rows + new_rows + new_rows[:1]


def _generate_messy_sheet(
    rng: random.Random, feed: Feed, rows: list[Row]
) -> list[list[str | None]]:
    """Render an export as cells, with shuffled, duplicated, misspelled or missing columns and an optional banner."""
    fields = rng.sample(feed.fields, len(feed.fields) - rng.choice([0, 0, 1])) + [
        rng.choice(feed.fields)
    ]
    labels = [
        rng.choice([field.label] * 20 + [f" {field.label.upper()}.", field.label + "s"])
        for field in fields
    ]
    banner = [["Branch"], *[[]] * feed.header_row][
        : rng.choice([feed.header_row] * 3 + [0])
    ]
    return [
        *banner,
        labels,
        *([row[field.name] for field in fields] for row in rows),
        [None],
        [None, "Total"],
    ]


def generate_messy_tables(seed: int) -> dict[str, list[Row]]:
    """Generate low-cardinality tables so that ties, duplicates, key collisions and cycles are common."""
    rng = random.Random(seed)
    tables: dict[str, list[Row]] = {table: [] for table in SCHEMAS}
    file_ids = iter(rng.sample(range(-200, 200), 400))
    for feed in FEEDS:
        exports: list[list[Row]] = []
        for _ in range(18):
            file_id = next(file_ids)
            rows = _generate_messy_export(rng, feed, exports)
            exports.append(rows)
            defects = [
                {"trashed": True},
                {"mime_type": "text/csv"},
                {"file_name": "DS_1.xlsx"},
                {"file_name": "CP.xls"},
            ]
            overrides = rng.choice(
                [{}] * 16
                + [
                    *defects,
                    {"size_bytes": 0},
                    {"size_bytes": None},
                    {"file_id": next(file_ids)},
                ]
            )
            name = rng.choice(_FILE_NAMES_BY_FEED[feed.name])
            modified = rng.choice(_TIMESTAMPS)
            folder_id = rng.randrange(3)
            tables["export_files"].append(
                {**listed(file_id, name, modified, folder_id), **overrides}
            )
            tables[feed.table] += make_file_rows(file_id, *rows)

            sheet = _generate_messy_sheet(rng, feed, rows)
            tables["sheet_rows"] += make_file_rows(
                file_id, *({"cells": cells} for cells in sheet)
            )
            sanitized_sheet = [
                [cell and cell.replace("\x1b", "") for cell in cells] for cells in sheet
            ]
            content = build_workbook(
                {rng.choice(["Mission Sinistre"] * 4 + ["Feuil1"]): sanitized_sheet}
            )
            content = rng.choice([content] * 12 + [b"", content[:-30]])
            tables["workbooks"].append({"file_id": file_id, "content": content})
    tables["export_files"].append(
        listed(next(file_ids), "DS.xlsx", _TIMESTAMPS[0], folder_id=9, trashed=True)
    )

    for doc_id in ["1a1", "11", "22c3", "ZZ00000002", *(f"old:{n}" for n in range(12))]:
        tables["stored_contracts"].append(
            {
                "doc_id": doc_id,
                "imm_norm": rng.choice(["1a1", "1b1", "11", "22c3", "", None]),
                "date_fin_cp": rng.choice(
                    [
                        "2024-12-01",
                        "2024-12-01",
                        "1999-01-01",
                        "2044-01-01",
                        "2024-2-3",
                        "",
                        None,
                    ]
                ),
                "client": rng.choice(_TEXT_VALUES),
                "remark": rng.choice(["kept", None]),
                "doc_sig": rng.choice(["old", None]),
                "created_at": rng.choice([parse_utc("2024-01-01"), None]),
            }
        )
    return tables
