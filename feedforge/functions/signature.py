"""Canonical JSON serialisation and content hashes for document change detection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from feedforge.functions.sql import let, literal

# Control characters whose JSON \u00XX escape contains a hex letter.
_HEX_LETTER_CONTROL_CODES = (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20))


def record(fields: Mapping[str, str]) -> str:
    """Build a ``named_struct`` from field names and expressions, preserving their order."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def canonical_json(
    value: str, *, keep_nulls: bool = True, unquoted: Iterable[str] = ()
) -> str:
    """Serialise a struct or array as compact JSON, with unescaped non-ASCII text and lowercase escapes.

    Fields listed in ``unquoted`` contain numeric strings and are written as JSON numbers.
    """
    json_expr = f"to_json({value}, map('ignoreNullFields', '{str(not keep_nulls).lower()}', 'timeZone', 'UTC'))"
    for name in unquoted:
        json_expr = (
            f"""regexp_replace({json_expr}, '("{name}":)"([-.0-9]+)"', '$1$2')"""
        )
    return lowercase_json_escapes(json_expr)


def lowercase_json_escapes(json_expr: str) -> str:
    """Lowercase the hex digits of Unicode escapes in Spark-generated JSON."""
    # Mask escaped backslashes first, using U+0001 as a placeholder because JSON cannot contain it unescaped.
    lowercased_expr = r"replace(_json, '\\\\', char(1))"
    for code in _HEX_LETTER_CONTROL_CODES:
        lowercased_expr = (
            rf"replace({lowercased_expr}, '\\u{code:04X}', '\\u{code:04x}')"
        )
    return let(
        "_json",
        json_expr,
        rf"IF(contains(_json, '\\u00'), replace({lowercased_expr}, char(1), '\\\\'), _json)",
    )


def content_signature(value: str, *, unquoted: Iterable[str] = ()) -> str:
    """Return the SHA-256 hex digest of a struct's or array's canonical JSON, including nulls."""
    return f"sha2({canonical_json(value, unquoted=unquoted)}, 256)"


def row_hashes(columns: Iterable[str]) -> str:
    """Compute two independent 64-bit row hashes, treating null as distinct from every other value."""
    return let(
        "_row",
        f"to_json(struct({', '.join(columns)}))",
        "array(xxhash64(_row), xxhash64(1, _row))",
    )


def typed_row_hashes(columns: Iterable[str]) -> str:
    """Hash rows like ``row_hashes`` but without JSON serialisation, for tables with matching column types."""
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    return f"array(xxhash64({hash_inputs}), xxhash64(1, {hash_inputs}))"


def multiset_fingerprint(hashes: str) -> str:
    """Aggregate ``row_hashes`` into a 128-bit fingerprint that counts duplicates but ignores row order.

    Hashes are summed, so groups of any size can be fingerprinted without sorting or collecting them.
    """
    first_sum, second_sum = (
        f"sum(CAST({hashes}[{i}] AS DECIMAL(28, 0)))" for i in (0, 1)
    )
    return record({"first": first_sum, "second": second_sum})
