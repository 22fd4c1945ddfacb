"""Map header labels to a feed's columns, tolerating schema drift.

A column binds to the last header cell with the same normalized label, so case, accents, punctuation
and column order are ignored. Each file is mapped using its own header, and all files share one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feedforge.feeds import Feed
from feedforge.functions import fold_label, label_key, let, literal, record, text_array
from feedforge.operators.assignment import with_best_pairs
from feedforge.operators.conform import compute_once, with_columns
from feedforge.operators.grouping import FIRST_ROW_RANK, last_per_key, lookup

# Minimum number of columns a row must match to be detected as a header.
MIN_HEADER_LABELS = 3
# Maximum edit distance at which an unknown label is suggested for, or bound to, a missing column.
MAX_LABEL_EDITS = 2


def per_feed_expr(feeds: Sequence[Feed], build_expr: Callable[[Feed], str]) -> str:
    """Build a CASE expression that selects a value based on the row's ``feed``."""
    return f"CASE feed {' '.join(f'WHEN {literal(feed.name)} THEN {build_expr(feed)}' for feed in feeds)} END"


def _expected_label_keys(feed: Feed) -> str:
    return text_array(fold_label(field.label) for field in feed.fields)


def _to_label_keys(labels_expr: str) -> str:
    return f"transform({labels_expr}, _label -> {label_key('_label')})"


def _file_key_columns(sheets: DataFrame) -> list[str]:
    return [name for name in sheets.columns if name in ("feed", "file_id")]


def rename_headers(df: DataFrame, feed: Feed, *passthrough_cols: str) -> DataFrame:
    """Select and rename the feed's columns in a table with header labels as column names, such as a CSV file.

    Raises:
        ValueError: If no label is recognized, or a required column is missing.
    """
    label_positions = {
        fold_label(label): position for position, label in enumerate(df.columns)
    }
    column_positions = {
        field.name: label_positions[key]
        for field in feed.fields
        if (key := fold_label(field.label)) in label_positions
    }
    require_columns(feed, list(column_positions))
    column_positions.update({name: df.columns.index(name) for name in passthrough_cols})
    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    return positional_df.selectExpr(
        *(f"_{position} AS {name}" for name, position in column_positions.items())
    )


def require_columns(feed: Feed, available_cols: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``available_cols`` lacks a required column or has none of the feed's columns."""
    missing_cols = [name for name in feed.required if name not in available_cols]
    if missing_cols:
        raise ValueError(
            f"feed {feed.name} lacks required columns: {', '.join(missing_cols)}"
        )
    if not set(available_cols) & set(feed.columns):
        raise ValueError(f"none of the columns of feed {feed.name} is present")


def _find_header_rows(
    sheets: DataFrame, files: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Add each file's header ``row_no`` and ``cells``, using the configured row or else the first best match."""
    configured_row = per_feed_expr(
        feeds,
        lambda feed: "int(NULL)" if feed.header_row is None else str(feed.header_row),
    )
    if all(feed.header_row is not None for feed in feeds):
        candidates = sheets.where(
            f"row_no IN ({', '.join(str(feed.header_row) for feed in feeds)})"
        )
        return files.selectExpr("*", f"{configured_row} AS row_no").join(
            candidates, [*_file_key_columns(sheets), "row_no"], "left"
        )

    rows = lookup(sheets, files.select("feed", "file_id"), _file_key_columns(sheets))
    match_count = f"size(array_intersect({_to_label_keys('cells')}, {per_feed_expr(feeds, _expected_label_keys)}))"
    scored = compute_once(rows, n_bound=match_count)
    candidates = scored.where(
        f"coalesce(row_no = {configured_row}, n_bound >= {MIN_HEADER_LABELS})"
    )
    best_matches = last_per_key(
        candidates, ["feed", "file_id"], ["n_bound", FIRST_ROW_RANK]
    )
    return files.join(best_matches, ["feed", "file_id"], "left")


def _bind_drifted_headers(bindings: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Fill null ``positions`` by fuzzy matching unrecognized header labels, and list the matches in ``rebound``.

    The edit distance must be at most ``MAX_LABEL_EDITS`` and less than half the length of the expected label key.
    """
    expected_keys = per_feed_expr(feeds, _expected_label_keys)
    is_enabled = per_feed_expr(feeds, lambda feed: str(feed.bind_drifted))
    is_candidate = f"{is_enabled} AND positions[_i] IS NULL AND NOT array_contains({expected_keys}, _key)"
    edit_distance = (
        f"IF({is_candidate}, levenshtein(_key, _wanted, {MAX_LABEL_EDITS}), -1)"
    )
    scored_pairs = f"transform(label_keys, (_key, _j) -> {record({'column_no': '_i', 'position': '_j', 'edits': edit_distance})})"
    close_matches = f"filter({scored_pairs}, _pair -> _pair.edits >= 0 AND 2 * _pair.edits < length(_wanted))"
    matched = with_best_pairs(
        bindings,
        "_pairs",
        f"flatten(transform({expected_keys}, (_wanted, _i) -> {close_matches}))",
    )
    match_fields = {
        "column_name": f"({per_feed_expr(feeds, lambda feed: text_array(feed.columns))})[_pair.column_no]",
        "label": "labels[_pair.position]",
        "position": "_pair.position",
        "edits": "_pair.edits",
    }
    matched_position = "get(filter(_pairs, _pair -> _pair.column_no = _i), 0).position"
    return compute_once(
        matched,
        positions=f"transform(positions, (_at, _i) -> coalesce(_at, {matched_position}))",
        rebound=f"sort_array(transform(_pairs, _pair -> {record(match_fields)}))",
    ).drop("_pairs")


def bind_headers(
    sheets: DataFrame, files: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Map each file's header row to its feed's columns.

    Args:
        sheets: Rows with ``file_id``, ``row_no`` and ``cells``, plus ``feed`` if the sheet read
            from a file depends on the feed.
        files: One row per ``feed`` and ``file_id``.
        feeds: The feeds that occur in ``files``.

    Returns:
        ``files`` with ``header_row``, its ``labels`` and ``label_keys``, ``positions`` (the cell index
        of each feed column, null if unbound), ``bound`` and ``unbound`` (column names),
        and ``status``: ``no_header``, ``missing_column`` or ``staged``. If a feed enables ``bind_drifted``,
        ``rebound`` holds the ``column_name``, raw ``label``, ``position`` and ``edits`` of each fuzzy match.
    """
    headers = _find_header_rows(sheets, files, feeds).selectExpr(
        *files.columns,
        "row_no AS header_row",
        f"coalesce(cells, {text_array([])}) AS labels",
    )
    normalized = compute_once(headers, label_keys=_to_label_keys("labels"))

    reverse_position = "array_position(reverse(label_keys), _key)"
    position = let(
        "_back",
        reverse_position,
        "IF(_back > 0, CAST(size(label_keys) - _back AS INT), NULL)",
    )
    bindings = compute_once(
        normalized,
        positions=f"transform({per_feed_expr(feeds, _expected_label_keys)}, _key -> {position})",
    )
    if any(feed.bind_drifted for feed in feeds):
        bindings = _bind_drifted_headers(bindings, feeds)
    feed_cols = per_feed_expr(feeds, lambda feed: text_array(feed.columns))
    required_cols = per_feed_expr(feeds, lambda feed: text_array(feed.required))
    return bindings.selectExpr(
        "*",
        f"filter({feed_cols}, (_name, _i) -> positions[_i] IS NOT NULL) AS bound",
        f"filter({feed_cols}, (_name, _i) -> positions[_i] IS NULL) AS unbound",
    ).selectExpr(
        "*",
        "CASE WHEN size(bound) = 0 THEN 'no_header' "
        f"WHEN arrays_overlap(unbound, {required_cols}) THEN 'missing_column' ELSE 'staged' END AS status",
    )


def extract_data_rows(sheets: DataFrame, bindings: DataFrame) -> DataFrame:
    """Return the non-empty rows below each file's header, joined to the file's row in ``bindings``."""
    joined = lookup(sheets, bindings, _file_key_columns(sheets))
    return joined.where(
        "row_no > header_row AND exists(cells, _cell -> _cell IS NOT NULL)"
    ).drop("header_row")


def bound_rows(sheets: DataFrame, bindings: DataFrame) -> DataFrame:
    """Return ``extract_data_rows`` with ``cells`` in feed column order. Unbound columns are null."""
    rows = extract_data_rows(sheets, bindings)
    return with_columns(
        rows, cells="transform(positions, _at -> get(cells, _at))"
    ).drop("positions")


def project_feed_columns(
    rows: DataFrame, feed: Feed, *passthrough_cols: str
) -> DataFrame:
    """Filter the output of ``bound_rows`` to one feed and expand ``cells`` into its named columns."""
    column_exprs = (f"cells[{i}] AS {name}" for i, name in enumerate(feed.columns))
    return rows.where(f"feed = {literal(feed.name)}").selectExpr(
        "file_id", "row_no", *column_exprs, *passthrough_cols
    )


def detect_header_drift(bindings: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per file and expected column, with its position or the closest unrecognized label."""

    def expected_columns_expr(feed: Feed) -> str:
        required_flags = ", ".join(str(name in feed.required) for name in feed.columns)
        return f"arrays_zip({text_array(feed.columns)}, {_expected_label_keys(feed)}, array({required_flags}), positions)"

    expected_columns = bindings.selectExpr(
        "feed",
        "file_id",
        "labels",
        "label_keys",
        f"inline({per_feed_expr(feeds, expected_columns_expr)}) AS (column_name, wanted, required, position)",
    )
    is_unknown = f"_key <> '' AND NOT array_contains({per_feed_expr(feeds, _expected_label_keys)}, _key)"
    edit_distance = (
        f"IF({is_unknown}, levenshtein(_key, wanted, {MAX_LABEL_EDITS}), -1)"
    )
    scored_labels = f"transform(label_keys, (_key, _i) -> {record({'edits': edit_distance, 'position': '_i'})})"
    closest_position = (
        f"array_min(filter({scored_labels}, _scored -> _scored.edits >= 0)).position"
    )
    return expected_columns.selectExpr(
        "feed",
        "file_id",
        "column_name",
        "position",
        "size(filter(label_keys, _key -> _key = wanted)) AS n_matches",
        "required",
        f"IF(position IS NULL, get(labels, {closest_position}), NULL) AS suggested_label",
    )


def detect_headers(sheets: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Infer each file's ``feed`` and ``header_row`` from the row that matches the most columns.

    Ties go to the earlier row, then to the earlier feed.
    """
    normalized = compute_once(sheets, label_keys=_to_label_keys("cells"))
    score_exprs = (
        record(
            {
                "n_bound": f"size(array_intersect(label_keys, {_expected_label_keys(feed)}))",
                "preference": str(-feed_index),
                "feed": literal(feed.name),
            }
        )
        for feed_index, feed in enumerate(feeds)
    )
    scored = normalized.selectExpr(
        "file_id", "row_no", f"array_max(array({', '.join(score_exprs)})) AS best"
    )
    is_header = f"best.n_bound >= {MIN_HEADER_LABELS}"
    return last_per_key(
        scored, ["file_id"], ["best.n_bound", FIRST_ROW_RANK]
    ).selectExpr(
        "file_id",
        f"IF({is_header}, best.feed, NULL) AS feed",
        f"IF({is_header}, row_no, NULL) AS header_row",
        "best.n_bound AS n_bound",
    )
