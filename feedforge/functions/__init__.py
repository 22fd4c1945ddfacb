"""Cell functions that take Spark SQL expression strings and return a new expression string.

The expressions run in the JVM, never raise on dirty data, and can be nested::

    df.selectExpr(f"{plate_key(clean_text('imm'))} AS plate")
    df.withColumn("day", F.expr(normalize_date("cleaned_date")))

Strings are used instead of ``Column`` objects because a feed has up to forty columns, and making one
JVM call per expression rather than one per operator saves seconds when building a query plan.
The ``columns`` module exposes the same functions for SQL statements and ``Column`` objects.
"""

from feedforge.functions.dates import (
    dayfirst_date,
    instant,
    instant_text,
    iso_date,
    midnight_utc,
    normalize_date,
    serial_to_date,
    utc_day,
)
from feedforge.functions.numbers import exact_sum, number_text, to_number, unit_price
from feedforge.functions.signature import (
    canonical_json,
    content_signature,
    multiset_fingerprint,
    record,
    row_hashes,
)
from feedforge.functions.sql import let, literal, names_where, text_array
from feedforge.functions.text import (
    ascii_lower,
    clean_all,
    clean_text,
    decode_escapes,
    fold_label,
    full_plate,
    gives_key,
    label_key,
    plate_key,
    text_or_null,
    vin_key,
)

__all__ = [
    "ascii_lower",
    "canonical_json",
    "clean_all",
    "clean_text",
    "content_signature",
    "dayfirst_date",
    "decode_escapes",
    "exact_sum",
    "fold_label",
    "full_plate",
    "gives_key",
    "instant",
    "instant_text",
    "iso_date",
    "label_key",
    "let",
    "literal",
    "midnight_utc",
    "multiset_fingerprint",
    "names_where",
    "normalize_date",
    "number_text",
    "plate_key",
    "record",
    "row_hashes",
    "serial_to_date",
    "text_array",
    "text_or_null",
    "to_number",
    "unit_price",
    "utc_day",
    "vin_key",
]
