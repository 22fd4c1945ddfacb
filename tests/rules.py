"""Scalar Python reference implementations of the cell rules, used to verify the Spark expressions."""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from itertools import product
from math import inf
from typing import Any

import numpy as np

from feedforge.feeds import Feed
from feedforge.functions.text import MISSING_TOKENS


def clean_cell(cell: str | None) -> str | None:
    if cell is None or cell in MISSING_TOKENS:
        return None
    unescaped = re.sub(
        r"_x([0-9a-fA-F]{4})_", lambda match: chr(max(int(match[1], 16), 32)), cell
    )
    decoded = unescaped.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )
    return " ".join(filter(None, re.split("[ \t\r\n]", decoded))).strip() or None


def label(text: str | None) -> str:
    spaced = "".join(
        " " if character.isspace() else character for character in text or ""
    )
    normalized = unicodedata.normalize("NFKD", spaced.lower())
    return " ".join("".join(re.findall("[0-9a-z ]", normalized)).split())


def format_number(number: float) -> str:
    return np.format_float_positional(number + 0.0, trim="-")


def signature(value: Any) -> str:
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return hashlib.sha256(text.encode()).hexdigest()


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_best_column_matching(distances: dict[tuple[int, int], int]) -> dict[int, int]:
    """Match columns to header cells by brute force over the candidate pairs in ``distances``.

    Prefer the most matches, then the lowest total edit distance.
    """
    columns = sorted({column for column, _ in distances})
    choices = product(
        *(
            [*(cell for candidate, cell in distances if candidate == column), inf]
            for column in columns
        )
    )
    matchings = (
        {column: cell for column, cell in zip(columns, cells) if cell < inf}
        for cells in sorted(choices)
    )
    valid_matchings = (
        pairs for pairs in matchings if len(set(pairs.values())) == len(pairs)
    )
    return min(
        valid_matchings,
        key=lambda pairs: (-len(pairs), sum(map(distances.get, pairs.items()))),
    )


def match_drifted_columns(header: list[str | None], feed: Feed) -> dict[str, int]:
    """Return the header position of each column that has a fuzzy match but no exact match."""
    expected_keys = [label(field.label) for field in feed.fields]
    header_keys = list(map(label, header))
    distances = {
        (column, cell): n
        for (column, expected), (cell, key) in product(
            enumerate(expected_keys), enumerate(header_keys)
        )
        if expected not in header_keys
        and key not in expected_keys
        and (n := edit_distance(expected, key)) <= 2
        and 2 * n < len(expected)
    }
    return {
        feed.columns[column]: cell
        for column, cell in find_best_column_matching(distances).items()
    }
