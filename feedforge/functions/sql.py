"""Small helpers for writing Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote ``text`` as a string literal. ``$`` is escaped to prevent Spark variable substitution."""
    return (
        "'"
        + re.sub(r"[\\'$\x00-\x1f\x7f]", lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


def text_array(texts: Iterable[str]) -> str:
    """A constant ``array<string>``, which keeps its type when it is empty."""
    return f"CAST(array({', '.join(map(literal, texts))}) AS ARRAY<STRING>)"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``body`` with ``name`` bound to ``value``, which is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def names_where(conditions: dict[str, str]) -> str:
    """Build a sorted array of the names whose condition is true."""
    name_exprs = ", ".join(
        f"IF({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    return f"array_compact(array({name_exprs}))"
