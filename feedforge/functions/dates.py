"""Multi-format date parsing and timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone

from feedforge.functions.numbers import to_number
from feedforge.functions.sql import let, text_array
from feedforge.functions.text import ascii_lower

# Epoch for spreadsheet serial dates, and the exclusive upper bound (the serial for 10000-01-01).
SERIAL_EPOCH = "1899-12-30"
SERIAL_LIMIT = 2_958_466

# Dates outside this year range are treated as data entry errors.
PLAUSIBLE_YEARS = (2000, 2035)

# Numeric date formats: a regex and its year-month-day replacement templates, in priority order.
DateFormat = tuple[str, Sequence[str]]
DEFAULT_DATE_FORMATS: tuple[DateFormat, ...] = (
    (r"(\d{4})[-./](\d\d?)[-./](\d\d?)", ("$1-$2-$3",)),
    (r"(\d\d?)[-./](\d\d?)[-./](\d{4})", ("$3-$2-$1", "$3-$1-$2")),
    (r"(\d\d?)[-./](\d\d?)[-./](\d\d)", ("20$3-$2-$1", "20$3-$1-$2")),
)

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

FRENCH_MONTHS = (
    "janvier",
    "février",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "août",
    "septembre",
    "octobre",
    "novembre",
    "décembre",
)

# Optional formats that a feed can add to the defaults: "20240304" and "4 mars 2024" (case-insensitive).
COMPACT_DATE_FORMAT: DateFormat = (r"(\d{4})(\d\d)(\d\d)", ("$1-$2-$3",))
FRENCH_DATE_FORMATS: tuple[DateFormat, ...] = tuple(
    (rf"(\d\d?) (?iu:{name}) (\d{{4}})", (f"$2-{month}-$1",))
    for month, name in enumerate(FRENCH_MONTHS, 1)
)

_UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _full_match_regex(pattern: str) -> str:
    """Build an anchored SQL regex literal matching ``pattern`` with an optional time suffix."""
    return rf"r'(?s)\A{pattern}(?:[ T]\d+:.*)?\z'"


def _build_when_clauses(text: str, date_formats: Sequence[DateFormat]) -> Iterator[str]:
    """Yield a ``WHEN`` clause to parse each date format."""
    for pattern, templates in date_formats:
        regex = _full_match_regex(pattern)
        candidates = ", ".join(
            f"try_cast(regexp_replace({text}, {regex}, '{template}') AS DATE)"
            for template in templates
        )
        yield f"WHEN {text} RLIKE {regex} THEN coalesce({candidates})"


def serial_to_date(number: str) -> str:
    """Convert a positive spreadsheet serial to a date, truncating any fraction; return null if out of range."""
    in_range = f"_serial >= 1 AND _serial < {SERIAL_LIMIT}"
    return let(
        "_serial",
        number,
        f"IF({in_range}, date_add(DATE'{SERIAL_EPOCH}', CAST(_serial AS INT)), NULL)",
    )


def dayfirst_date(text: str, more_spellings: Sequence[DateFormat] = ()) -> str:
    """Parse a date string as day-first, falling back to month-first; return null if parsing fails.

    Year-first strings are always parsed as year, month, day. English month names are case-insensitive.
    Selecting the format by regex is much cheaper than trying each date parser in turn.
    """
    # Fast path for the two most common formats: substring extraction is cheaper than regex replacement.
    reordered_expr = f"concat_ws('-', substring({text}, 7), substring({text}, 4, 2), left({text}, 2))"
    branches = [
        rf"WHEN {text} RLIKE r'\A\d{{4}}-\d\d-\d\d(?: \d\d:|\z)' THEN try_cast(left({text}, 10) AS DATE)",
        rf"WHEN {text} RLIKE r'\A\d\d/(?:0\d|1[012])/\d{{4}}\z' THEN try_cast({reordered_expr} AS DATE)",
    ]
    branches += _build_when_clauses(text, [*DEFAULT_DATE_FORMATS, *more_spellings])

    named_month_regex = _full_match_regex(r"(\d\d?) ([A-Za-z]+) (\d{4})")
    month_names = text_array([*MONTHS, *(month[:3] for month in MONTHS)])
    month_name = ascii_lower(f"regexp_extract({text}, {named_month_regex}, 2)")
    month = f"(array_position({month_names}, {month_name}) - 1) % 12 + 1"
    iso_expr = (
        f"regexp_replace({text}, {named_month_regex}, concat('$3-', {month}, '-$1'))"
    )
    return f"CASE {' '.join(branches)} WHEN {text} RLIKE {named_month_regex} THEN try_cast({iso_expr} AS DATE) END"


def normalize_date(
    text: str,
    years: tuple[int, int] = PLAUSIBLE_YEARS,
    more_spellings: Sequence[DateFormat] = (),
) -> str:
    """Parse cleaned text as a formatted or serial date; return null if invalid or outside ``years``.

    ``more_spellings`` are fallback formats, so they never change a value that already yields a valid date.
    """

    def null_if_out_of_range(date_expr: str) -> str:
        return let(
            "_day",
            date_expr,
            f"IF(year(_day) >= {years[0]} AND year(_day) <= {years[1]}, _day, NULL)",
        )

    default_expr = null_if_out_of_range(
        f"coalesce({dayfirst_date(text)}, {serial_to_date(to_number(text))})"
    )
    fallback_clauses = " ".join(_build_when_clauses(text, more_spellings))
    return (
        f"coalesce({default_expr}, {null_if_out_of_range(f'CASE {fallback_clauses} END')})"
        if fallback_clauses
        else default_expr
    )


def iso_date(text: str) -> str:
    """Parse a strict ``YYYY-MM-DD`` date with no year range check; return null if invalid."""
    return rf"IF({text} RLIKE r'\A\d{{4}}-\d\d-\d\d\z', try_cast({text} AS DATE), NULL)"


def midnight_utc(date_expr: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_seconds(unix_date({date_expr}) * 86400L)"


def _to_utc_ntz(moment: str) -> str:
    return f"(TIMESTAMP_NTZ'1970-01-01 00:00:00' + unix_micros({moment}) * INTERVAL '0.000001' SECOND)"


def utc_day(moment: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"date({_to_utc_ntz(moment)})"


def instant_text(moment: str) -> str:
    """A timestamp as text like ``2025-04-01T00:00:00Z``, with a fraction only if it has one."""
    return f"concat(replace(string({_to_utc_ntz(moment)}), ' ', 'T'), 'Z')"


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def instant(moment: datetime) -> str:
    """Build a SQL timestamp literal from a datetime."""
    return f"timestamp_micros({(as_utc(moment) - _UNIX_EPOCH) // timedelta(microseconds=1)}L)"
