"""Spark SQL expressions for cleaning text cells and normalising identifiers and labels into match keys."""

from __future__ import annotations

import re
import string
import unicodedata
from functools import cache

from feedforge.functions.sql import let, literal, text_array

# Null markers written by spreadsheet tools and DataFrame libraries, matched against the whole cell.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Printable ASCII plus the scripts from Latin to Arabic and beyond. Space is the only whitespace in these ranges.
# Keep this short: inside a lambda, Spark decodes the pattern string again for every cell.
_CLEAN_TEXT_PATTERN = r"\A(?! )(?:[ -~]+|[\xa1-\u167f])++(?<! )\z"
_NON_WHITESPACE_PATTERN = r"[^\s\x1c-\x1f]"
_HIGH_SURROGATE = r"\\uD[89AB].."
_LOW_SURROGATE = r"\\uD[C-F].."
# No character above the first two Unicode planes decomposes to ASCII.
_FOLDED_CODE_POINTS = range(0x80, 0x20000)
_MAX_DECOMPOSITION_LENGTH = 18
_ASCII_SPACES = "".join(c for c in map(chr, range(128)) if c.isspace())
_ASCII_SYMBOLS = "".join(
    c for c in map(chr, range(128)) if not c.isspace() and not c.isalnum()
)


def text_or_null(text: str) -> str:
    """Trim Unicode whitespace from both ends, returning null for blank text."""
    return f"regexp_substr({text}, r'(?sU){_NON_WHITESPACE_PATTERN}(?:.*{_NON_WHITESPACE_PATTERN})?')"


def decode_escapes(text: str) -> str:
    """Decode each ``_xHHHH_`` escape once, from left to right.

    Control codes become spaces, surrogate pairs become one character and unpaired surrogates become
    U+FFFD. The escapes are rewritten as JSON escapes so that Spark's JSON parser can decode them.
    """
    json_safe = rf"""replace(replace({text}, '\\', '\\u005C'), '"', '\\u0022')"""
    json_escaped = rf"regexp_replace({json_safe}, r'_x(\p{{XDigit}}{{4}})_', r'\\u$1')"
    controls_replaced = rf"regexp_replace({json_escaped}, r'\\u00[01].', ' ')"
    unpaired_pattern = f"(?i){_HIGH_SURROGATE}(?!{_LOW_SURROGATE})|(?<!{_HIGH_SURROGATE}){_LOW_SURROGATE}"
    sanitized = (
        rf"regexp_replace({controls_replaced}, r'{unpaired_pattern}', r'\\uFFFD')"
    )
    return f"""get_json_object(concat('["', {sanitized}, '"]'), '$[0]')"""


def _is_clean_text(text: str) -> str:
    """Check whether text is plain, single-spaced words. Nearly all cells take this fast path."""
    return f"NOT contains({text}, '  ') AND NOT contains({text}, '_x') AND {text} RLIKE r'{_CLEAN_TEXT_PATTERN}'"


def clean_text(cell: str) -> str:
    """Clean a raw cell: decode escapes, normalise whitespace and convert missing values to null.

    Decoding is not idempotent (``_x005F_x000A_`` becomes ``_x000A_``), so clean a cell only once.
    """
    decoded = f"IF(contains({cell}, '_x'), {decode_escapes(cell)}, {cell})"
    collapsed = rf"regexp_replace({decoded}, r'[ \t\r\n]+', ' ')"
    return (
        f"CASE WHEN {cell} IS NULL OR {cell} IN ({', '.join(map(literal, MISSING_TOKENS))}) THEN NULL "
        f"WHEN {_is_clean_text(cell)} THEN {cell} "
        f"ELSE {text_or_null(collapsed)} END"
    )


def clean_all(cells: str) -> str:
    """Apply ``clean_text`` to an array of cells.

    The space-joined cells are clean only if every cell is, so one check lets most rows skip cleaning.
    """
    all_clean = _is_clean_text(f"concat_ws(' ', {cells})")
    has_missing = f"arrays_overlap({cells}, {text_array(MISSING_TOKENS)})"
    return f"IF({all_clean} AND {has_missing} IS NOT TRUE, {cells}, transform({cells}, _cell -> {clean_text('_cell')}))"


def _keep_ascii_alphanumerics(text: str) -> str:
    return rf"IF({text} RLIKE r'\p{{Alnum}}', regexp_replace({text}, r'\P{{Alnum}}', ''), NULL)"


def gives_key(cell: str) -> str:
    """Check whether a raw cell has a non-null ``plate_key`` after cleaning. Much cheaper than computing the key."""
    decoded = f"IF(contains({cell}, '_x'), {decode_escapes(cell)}, {cell})"
    return rf"({cell} NOT IN ({', '.join(map(literal, MISSING_TOKENS))}) AND {decoded} RLIKE r'\p{{Alnum}}') IS TRUE"


def ascii_lower(text: str) -> str:
    """Lowercase only A-Z, regardless of locale."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def plate_key(text: str) -> str:
    """Return a plate's ASCII letters and digits in lowercase, or null if it has none.

    Plates that differ only in an Arabic letter get the same key; use ``full_plate`` to distinguish them.
    """
    return ascii_lower(_keep_ascii_alphanumerics(text))


def vin_key(text: str) -> str:
    """Return a VIN's ASCII letters and digits in uppercase, or null if it has none."""
    return f"translate({_keep_ascii_alphanumerics(text)}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def full_plate(text: str) -> str:
    """Return a plate's letters and decimal digits in any script, lowercasing only A-Z."""
    return ascii_lower(rf"regexp_replace({text}, r'[^\p{{L}}\p{{Nd}}]', '')")


def _fold_character(character: str) -> str:
    if character.isspace():
        return " "
    return re.sub("[^0-9a-z ]", "", unicodedata.normalize("NFKD", character.lower()))


def fold_label(label: str) -> str:
    """Apply the ``label_key`` normalisation to a Python string, such as a column name."""
    return " ".join("".join(map(_fold_character, label)).split())


@cache
def _build_fold_table() -> str:
    """Build a ``;<character><replacement>`` lookup table of non-ASCII characters with a non-empty folded form."""
    characters = map(chr, _FOLDED_CODE_POINTS)
    candidates = (c for c in characters if unicodedata.decomposition(c) or c.isspace())
    return "".join(
        f";{c}{folded}" for c in candidates if (folded := _fold_character(c))
    )


def label_key(text: str) -> str:
    """Fold text to lowercase ASCII without accents, punctuation or extra spaces. Null becomes an empty string.

    Spark has no Unicode normalisation, so non-ASCII characters are looked up in a constant table.
    """
    entry = f"substring(_table, instr(_table, _piece) + 1, {_MAX_DECOMPOSITION_LENGTH})"
    lookup = let(
        "_table", literal(_build_fold_table()), f"substring_index({entry}, ';', 1)"
    )
    segments = rf"regexp_extract_all(coalesce({text}, ''), r'(?s)\p{{ASCII}}+|.', 0)"
    folded = ascii_lower(
        f"array_join(transform({segments}, _piece -> IF(ascii(_piece) < 128, _piece, {lookup})), '')"
    )
    translated = f"translate({folded}, {literal(_ASCII_SPACES + _ASCII_SYMBOLS)}, '{' ' * len(_ASCII_SPACES)}')"
    return f"trim(regexp_replace({translated}, '  +', ' '))"
