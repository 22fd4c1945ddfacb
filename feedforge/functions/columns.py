"""The cell functions for SQL statements and for ``Column`` objects.

They are registered as SQL functions, which Spark inlines into the plan, so no Python worker runs::

    register_functions(spark)
    spark.sql("SELECT plate_key(clean_text(imm)) FROM service_lines")
    rows.select(columns.plate_key(columns.clean_text("imm")))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, to_json

from feedforge import functions
from feedforge.functions.dates import PLAUSIBLE_YEARS, DateFormat
from feedforge.functions.signature import lowercase_json_escapes

# The type of each function's result, and then the types of its arguments.
_SIGNATURES = {
    "text_or_null": ("STRING", "STRING"),
    "decode_escapes": ("STRING", "STRING"),
    "clean_text": ("STRING", "STRING"),
    "plate_key": ("STRING", "STRING"),
    "vin_key": ("STRING", "STRING"),
    "label_key": ("STRING", "STRING"),
    "read_number": ("DOUBLE", "STRING"),
    "number_text": ("STRING", "DOUBLE"),
    "unit_price": ("STRING", "DOUBLE", "DOUBLE"),
    "serial_to_date": ("DATE", "DOUBLE"),
    "dayfirst_date": ("DATE", "STRING"),
    "normalize_date": ("DATE", "STRING"),
    "json_signature": ("STRING", "STRING"),
}


def register_functions(
    spark: SparkSession,
    names: Sequence[str] = tuple(_SIGNATURES),
    years: tuple[int, int] = PLAUSIBLE_YEARS,
    date_spellings: Sequence[DateFormat] = (),
) -> None:
    """Make the cell functions callable by name in this session, in place of any earlier definitions.

    Spark has a ``to_number`` of its own, so that one is called ``read_number``. A SQL function cannot
    take a struct of any shape, so ``json_signature`` stands in for ``content_signature``. Give it
    ``to_json(value, map('ignoreNullFields', 'false'))``.
    """
    bodies = {
        "read_number": functions.to_number,
        "dayfirst_date": partial(
            functions.dayfirst_date, more_spellings=date_spellings
        ),
        "normalize_date": partial(
            functions.normalize_date, years=years, more_spellings=date_spellings
        ),
        "json_signature": lambda text: f"sha2({lowercase_json_escapes(text)}, 256)",
    }
    for name in names:
        returns, *types = _SIGNATURES[name]
        arguments = {f"argument_{n}": kind for n, kind in enumerate(types, 1)}
        declared = ", ".join(
            f"{argument} {kind}" for argument, kind in arguments.items()
        )
        body = (bodies.get(name) or getattr(functions, name))(*arguments)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({declared}) RETURNS {returns} RETURN {body}"
        )


def _make_column_function(name: str) -> Callable[..., Column]:
    def call(*columns: Column | str) -> Column:
        spark = SparkSession.active()
        if not spark.catalog.functionExists(name):
            register_functions(spark, [name])
        return call_function(name, *columns)

    call.__name__, call.__doc__ = (
        name,
        f"``{name}`` of columns or their names, in the active session.",
    )
    return call


text_or_null = _make_column_function("text_or_null")
decode_escapes = _make_column_function("decode_escapes")
clean_text = _make_column_function("clean_text")
plate_key = _make_column_function("plate_key")
vin_key = _make_column_function("vin_key")
label_key = _make_column_function("label_key")
read_number = _make_column_function("read_number")
number_text = _make_column_function("number_text")
unit_price = _make_column_function("unit_price")
serial_to_date = _make_column_function("serial_to_date")
dayfirst_date = _make_column_function("dayfirst_date")
normalize_date = _make_column_function("normalize_date")
json_signature = _make_column_function("json_signature")


def content_signature(value: Column | str) -> Column:
    """The hex SHA-256 of a struct's or array's canonical JSON, nulls included."""
    return json_signature(
        to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})
    )
