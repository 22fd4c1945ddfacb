"""Parse raw cells into typed columns and normalised keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from feedforge.feeds import DATE, NUMBER, Feed
from feedforge.functions import (
    clean_all,
    normalize_date,
    number_text,
    plate_key,
    record,
    to_number,
    vin_key,
)

KEY_FUNCTIONS = {"imm": plate_key, "vin": vin_key, "ww": plate_key}


def with_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection, preserving column order."""
    exprs = {**{name: f"`{name}`" for name in rows.columns}, **columns}
    return rows.selectExpr(*(f"{sql} AS `{name}`" for name, sql in exprs.items()))


def compute_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace expensive columns so that downstream filters and joins do not recompute them.

    Predicate pushdown in Catalyst inlines a projection's expressions into the filter. A filter cannot be
    pushed below the generator that produces its column, so a single-row generator acts as a barrier.
    """
    passthrough_cols = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.selectExpr(*passthrough_cols, f"inline(array({record(columns)}))")


def _transform_values(values: Iterable[str], function: Callable[[str], str]) -> str:
    """Apply ``function`` to all values in one ``transform``, so its expression appears only once in the plan."""
    return f"transform(array({', '.join(values)}), _cell -> {function('_cell')})"


def clean_columns(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean the given string columns of any DataFrame. Defaults to all string columns."""
    columns = columns or [name for name, dtype in rows.dtypes if dtype == "string"]
    if not columns:
        return rows
    cleaned = compute_once(rows, _text=clean_all(f"array(`{'`, `'.join(columns)}`)"))
    return with_columns(
        cleaned, **{name: f"_text[{i}]" for i, name in enumerate(columns)}
    ).drop("_text")


def parse_cells(
    rows: DataFrame, feed: Feed, columns: Iterable[str] | None = None
) -> DataFrame:
    """Parse raw cells into cleaned strings, dates or numbers, and derive the vehicle keys.

    Args:
        rows: Raw rows of ``feed``. Columns that are not requested pass through unchanged.
        feed: The feed definition, which determines how each column is parsed.
        columns: Any of the feed's columns, ``imm_norm``, ``vin_norm``, ``ww_norm`` and
            ``vehicle_key`` (the first non-null of those three). Defaults to all of the
            feed's columns and normalised identifiers.
    """
    requested_cols = list(
        dict.fromkeys(
            [*feed.columns, *feed.identifier_keys] if columns is None else columns
        )
    )
    keys = [
        key
        for key in feed.identifier_keys
        if key in requested_cols or "vehicle_key" in requested_cols
    ]
    source_cols = [
        name
        for name in feed.columns
        if name in requested_cols or f"{name}_norm" in keys
    ]
    text_exprs = {name: f"_text[{i}]" for i, name in enumerate(source_cols)}
    exprs = dict(text_exprs)

    array_exprs = []
    parsers = {
        DATE: lambda cell: normalize_date(cell, feed.years, feed.date_spellings),
        NUMBER: to_number,
    }
    for kind, parser in parsers.items():
        names = [name for name in feed.columns_of(kind) if name in requested_cols]
        if names:
            array_exprs.append(
                f"{_transform_values((text_exprs[name] for name in names), parser)} AS _{kind.value}"
            )
            exprs.update({name: f"_{kind.value}[{i}]" for i, name in enumerate(names)})
    for key in keys:
        source_col = key.removesuffix("_norm")
        exprs[key] = KEY_FUNCTIONS[source_col](text_exprs[source_col])
    if keys:
        exprs["vehicle_key"] = f"coalesce({', '.join(exprs[key] for key in keys)})"

    unknown_cols = [name for name in requested_cols if name not in exprs]
    if unknown_cols:
        raise ValueError(f"feed {feed.name} has no column {', '.join(unknown_cols)}")
    passthrough_cols = [name for name in rows.columns if name not in requested_cols]
    parsed = rows.selectExpr(
        *passthrough_cols, clean_all(f"array({', '.join(source_cols)})") + " AS _text"
    )
    if array_exprs:
        parsed = parsed.selectExpr("*", *array_exprs)
    return parsed.selectExpr(
        *passthrough_cols,
        f"inline(array({record({name: exprs[name] for name in requested_cols})}))",
    )


def has_any(*keys: str) -> str:
    """Return a SQL predicate that is true if at least one key is non-null."""
    return "(" + " OR ".join(f"{key} IS NOT NULL" for key in keys) + ")"


def has_all(*keys: str) -> str:
    """Return a SQL predicate that is true if every key is non-null."""
    return "(" + " AND ".join(["true", *(f"{key} IS NOT NULL" for key in keys)]) + ")"


def assign_key(
    rows: DataFrame, candidates: Sequence[str], output_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Set ``output_cols`` to the first non-null candidate, dropping rows where all candidates are null."""
    key_expr = f"coalesce({', '.join(candidates)})"
    return with_columns(
        rows.where(has_any(*candidates)), **dict.fromkeys(output_cols, key_expr)
    )


def canonical_text_exprs(rows: DataFrame, fields: Iterable[str]) -> dict[str, str]:
    """Return SQL for each field's canonical string: ISO dates, formatted numbers, and null for missing columns."""
    dtypes = {field.name: field.dataType for field in rows.schema}

    def to_text_expr(name: str) -> str:
        if isinstance(dtypes.get(name), DoubleType):
            return number_text(name)
        return f"CAST({name if name in dtypes else 'NULL'} AS STRING)"

    return {name: to_text_expr(name) for name in fields}
