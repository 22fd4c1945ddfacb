"""Jobs that clean raw tables and show the result of each cleaning rule for the distinct raw values."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from feedforge import functions
from feedforge.feeds import DATE, FEEDS, FLEET, NUMBER, PURCHASES, SERVICE, Feed
from feedforge.operators.conform import (
    clean_columns,
    compute_once,
    parse_cells,
    with_columns,
)
from feedforge.operators.grouping import summarize, union_all
from feedforge.session import resolve_job_folder, write_table
from feedforge.sources.archive import Archive

# Service columns that contain text or identifiers rather than dates or quantities.
SERVICE_TEXT_COLUMNS = (
    "description_ds",
    "designation_article_ds",
    "fournisseur_ds",
    "imm",
    "nds_ds",
    "entite_ds",
    "technicien",
    "code_art",
    "ww",
)


def _count_raw_values(
    spark: SparkSession, archive: str, get_columns: Callable[[Feed], Iterable[str]]
) -> DataFrame:
    """Return each distinct ``raw_cell`` in the selected columns of all feeds, with ``n_cells`` and cleaned ``text``.

    Cells are aggregated first, so each distinct value is cleaned only once.
    """
    tables = Archive(spark, archive)
    columns_by_feed = {
        feed: [name for name in get_columns(feed) if name in feed.columns]
        for feed in FEEDS
    }
    cells = union_all(
        tables.raw(feed).selectExpr(f"explode(array({', '.join(names)})) AS raw_cell")
        for feed, names in columns_by_feed.items()
        if names
    )
    value_counts = summarize(
        cells.where("raw_cell IS NOT NULL"), ["raw_cell"], n_cells="count(*)"
    )
    return clean_columns(value_counts.selectExpr("*", "raw_cell AS text"), ["text"])


def _count_raw_date_values(spark: SparkSession, archive: str) -> DataFrame:
    return _count_raw_values(spark, archive, lambda feed: feed.columns_of(DATE))


def text_or_null(spark: SparkSession, archive: str) -> DataFrame:
    """Return each distinct raw client or supplier name with its trimmed value."""
    names = _count_raw_values(
        spark,
        archive,
        lambda _: ("client", "client_ds_cb", "fournisseur_ds", "supplier_cb"),
    )
    return names.selectExpr(
        "raw_cell", f"{functions.text_or_null('raw_cell')} AS value", "n_cells"
    )


def decode_escapes(spark: SparkSession, archive: str) -> DataFrame:
    """Return each distinct work description and its text with escapes decoded and whitespace normalized."""
    return _count_raw_values(spark, archive, lambda _: ["description_ds"]).selectExpr(
        "raw_cell", "text AS value", "n_cells"
    )


def plate_key(spark: SparkSession, archive: str) -> DataFrame:
    """Return each distinct raw plate or provisional plate with its normalized lookup key."""
    plates = _count_raw_values(spark, archive, lambda _: ("imm", "ww"))
    return plates.selectExpr(
        "raw_cell", f"{functions.plate_key('text')} AS value", "n_cells"
    )


def vin_key(spark: SparkSession, archive: str) -> DataFrame:
    """Return each distinct raw VIN with its normalized lookup key."""
    vins = _count_raw_values(spark, archive, lambda _: ["vin"])
    return vins.selectExpr(
        "raw_cell", f"{functions.vin_key('text')} AS value", "n_cells"
    )


def label_key(spark: SparkSession, archive: str) -> DataFrame:
    """Return each distinct cell value in the archived sheets with its label-matching key."""
    cells = (
        Archive(spark, archive)
        .sheets.selectExpr("explode(cells) AS raw_cell")
        .where("raw_cell IS NOT NULL")
    )
    value_counts = summarize(cells, ["raw_cell"], n_cells="count(*)")
    return value_counts.selectExpr(
        "raw_cell", f"{functions.label_key('raw_cell')} AS value", "n_cells"
    )


def to_number(spark: SparkSession, archive: str) -> DataFrame:
    """Return each distinct raw value in the numeric columns, its parsed number and its text form in signatures."""
    raw_values = _count_raw_values(spark, archive, lambda feed: feed.columns_of(NUMBER))
    parsed = compute_once(raw_values, value=functions.to_number("text"))
    return parsed.selectExpr(
        "raw_cell",
        "value",
        f"{functions.number_text('value')} AS number_text",
        "n_cells",
    )


def serial_to_date(spark: SparkSession, archive: str) -> DataFrame:
    """Parse each distinct number in the date columns as a spreadsheet serial date, even if the year is implausible."""
    serials = compute_once(
        _count_raw_date_values(spark, archive), serial=functions.to_number("text")
    )
    date_expr = functions.serial_to_date("serial")
    return serials.where("serial IS NOT NULL").selectExpr(
        "raw_cell", "serial", f"{date_expr} AS value", "n_cells"
    )


def dayfirst_date(spark: SparkSession, archive: str) -> DataFrame:
    """Parse each distinct non-numeric date value as a day-first date, even if the year is implausible."""
    date_strings = _count_raw_date_values(spark, archive).where(
        f"text IS NOT NULL AND {functions.to_number('text')} IS NULL"
    )
    return date_strings.selectExpr(
        "raw_cell", f"{functions.dayfirst_date('text')} AS value", "n_cells"
    )


def normalize_date(spark: SparkSession, archive: str) -> DataFrame:
    """Return each distinct raw date value across all feeds with the date that the loads parse from it, if any."""
    return _count_raw_date_values(spark, archive).selectExpr(
        "raw_cell",
        f"{functions.normalize_date('text')} AS value",
        f"{functions.to_number('text')} IS NOT NULL AS is_serial",
        "n_cells",
    )


def unit_price(spark: SparkSession, archive: str) -> DataFrame:
    """Derive the unit price of each fleet line, since the export provides only an amount and a quantity."""
    lines = parse_cells(
        Archive(spark, archive).raw(FLEET), FLEET, ["mt_ht_ds", "qte_ds"]
    )
    price_expr = functions.unit_price("mt_ht_ds", "qte_ds")
    return lines.selectExpr(
        "file_id",
        "row_no",
        "mt_ht_ds",
        "qte_ds",
        f"{price_expr} AS prix_unitaire_ds_ds",
    )


def clean_text_columns(spark: SparkSession, archive: str) -> DataFrame:
    """Clean the text of every service line, derive its plate keys, and count the cells that changed."""
    raw = (
        Archive(spark, archive)
        .raw(SERVICE)
        .selectExpr("*", f"struct({', '.join(SERVICE_TEXT_COLUMNS)}) AS raw")
    )
    columns = [*SERVICE_TEXT_COLUMNS, *SERVICE.identifier_keys]
    n_changed_expr = " + ".join(
        f"int({name} IS DISTINCT FROM raw.{name})" for name in SERVICE_TEXT_COLUMNS
    )
    return parse_cells(raw, SERVICE, columns).selectExpr(
        "file_id", "row_no", *columns, f"{n_changed_expr} AS n_changed"
    )


def normalize_columns(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Write the purchase lines as a typed table; ``lost`` lists the date and numeric columns that failed to parse."""
    typed_columns = [*PURCHASES.columns_of(DATE), *PURCHASES.columns_of(NUMBER)]
    raw = (
        Archive(spark, archive)
        .raw(PURCHASES)
        .selectExpr("*", f"struct({', '.join(typed_columns)}) AS raw")
    )
    columns = ["num_bc", "imm_norm", *typed_columns]
    failure_structs = ", ".join(
        functions.record(
            {
                "name": functions.literal(name),
                "cell": f"IF({name} IS NULL, raw.{name}, NULL)",
            }
        )
        for name in sorted(typed_columns)
    )
    failed_columns_expr = f"filter(array({failure_structs}), _failed -> {functions.clean_text('_failed.cell')} IS NOT NULL).name"
    parsed = with_columns(
        parse_cells(raw, PURCHASES, columns), lost=failed_columns_expr
    )
    return write_table(
        parsed.selectExpr("file_id", "row_no", *columns, "lost"),
        resolve_job_folder(spark, "typed", output),
    )
