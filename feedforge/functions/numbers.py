"""Deterministic number parsing, formatting and summation, independent of platform and row order."""

from __future__ import annotations

from feedforge.functions.sql import let

# Matches a plain decimal number. A cast alone would also accept "12d", "0x1p3" and "NaN".
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Larger magnitudes are treated as data entry errors and excluded from sums to prevent decimal overflow.
MAX_SUMMAND = "1e20"


def to_number(text: str) -> str:
    """Parse cleaned text as a finite double; return null if invalid. Decimal commas are not supported."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}' AND abs({value}) < double('Infinity'), {value} + 0D, NULL)"


def number_text(number: str) -> str:
    """Format a double as the shortest decimal string that round-trips, with no exponent or trailing ``.0``."""
    integer_candidates = ", ".join(
        f"bround(CAST(_number AS BIGINT), {scale})" for scale in range(-4, 1)
    )
    return let(
        "_number",
        number,
        "CASE WHEN abs(_number) < 1e15 AND _number = rint(_number) THEN CAST(CAST(_number AS BIGINT) AS STRING) "
        "WHEN abs(_number) >= 1e-3 AND abs(_number) < 1e7 THEN CAST(_number AS STRING) "
        "WHEN abs(_number) < 9.22e18 AND _number = rint(_number) "
        f"THEN CAST(filter(array({integer_candidates}), _whole -> CAST(_whole AS DOUBLE) = _number)[0] AS STRING) "
        "WHEN abs(_number) < double('Infinity') "
        f"THEN concat(IF(_number < 0, '-', ''), {_format_without_exponent('abs(_number)')}) END",
    )


def _format_without_exponent(abs_value: str) -> str:
    """Format a positive number outside the range where Spark's string cast gives the shortest plain decimal."""
    candidates = f"transform(sequence(0, 16), _places -> format_string(concat('%.', _places, 'e'), {abs_value}))"
    shortest = (
        f"get(filter({candidates}, _text -> CAST(_text AS DOUBLE) = {abs_value}), 0)"
    )
    digits = "_parts[0]"
    decimal_pos = "(CAST(_parts[1] AS INT) + 1)"
    return let(
        "_parts",
        f"split(replace({shortest}, '.', ''), 'e')",
        f"CASE WHEN {decimal_pos} <= 0 THEN concat('0.', repeat('0', -{decimal_pos}), {digits}) "
        f"WHEN {decimal_pos} >= length({digits}) THEN rpad({digits}, {decimal_pos}, '0') "
        f"ELSE concat(substring({digits}, 1, {decimal_pos}), '.', substring({digits}, {decimal_pos} + 1)) END",
    )


def unit_price(amount: str, quantity: str) -> str:
    """Return the unrounded unit price as a string, or null if either input is null or the quantity is zero."""
    return number_text(f"try_divide({amount}, {quantity})")


def exact_sum(number: str) -> str:
    """Sum values as decimals rounded to six places, so the aggregate is independent of row order."""
    return f"sum(IF(abs({number}) <= {MAX_SUMMAND}, CAST({number} AS DECIMAL(38, 6)), NULL))"
