"""Reference implementations of each job, written as plain DuckDB SQL over the archive tables.

Each job's reference query is in the adjacent ``sql`` directory and favours clarity over scalability.
The queries share the views in ``views`` and the cell-level SQL macros in ``rules``; ``@rule(column)``
applies a macro to a column. The tests compare each job's output with its reference query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from feedforge.feeds import FEEDS, Feed
from feedforge.functions import fold_label

_PACKAGE_DIR = Path(__file__).parent
_RULE_CALL_PATTERN = re.compile(r"@(\w+)\(([^()]*)\)")


def _read_sql_files(directory: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in sorted(directory.glob("*.sql"))
    }


def _build_feed_views(feed: Feed) -> dict[str, str]:
    """Build the standard view definitions for a feed, keyed by view name."""
    name, key = feed.name, feed.record_key
    cleaned_columns = ", ".join(
        f"@clean({column}) AS {column}" for column in feed.columns
    )
    typed_exprs = [
        f"@{field.kind.value}({field.name}) AS {field.name}" for field in feed.fields
    ]
    for column in feed.identifier_keys:
        case_fn = "upper" if column == "vin_norm" else "lower"
        typed_exprs.append(
            f"{case_fn}(@alphanumeric({column.removesuffix('_norm')})) AS {column}"
        )
    typed_exprs.append(f"coalesce({', '.join(feed.identifier_keys)}) AS vehicle_key")
    order_by = "age DESC, row_no DESC" if feed.one_row_per_key else "age DESC"
    return {
        f"{name}_cleaned": f"SELECT file_id, row_no, {cleaned_columns} FROM {feed.table}",
        f"{name}_typed": f"SELECT file_id, row_no, {', '.join(typed_exprs)} FROM {name}_cleaned",
        f"{name}_accepted": (
            f"SELECT t.*, folder_id, modified_time, age FROM {name}_typed t "
            f"JOIN accepted_files USING (file_id) WHERE feed = '{name}'"
        ),
        f"{name}_current": (
            f"FROM {name}_accepted WHERE {key} IS NOT NULL "
            f"QUALIFY rank() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"
        ),
        f"{name}_incoming": (
            f"SELECT v.*, run_time FROM {name}_versions v JOIN picks USING (file_id) WHERE feed = '{name}' "
            "QUALIFY row_number() OVER (PARTITION BY run_time, doc_id ORDER BY age DESC) = 1"
        ),
        f"{name}_writes": (
            f"FROM {name}_incoming QUALIFY sig IS DISTINCT FROM lag(sig) OVER (PARTITION BY doc_id ORDER BY run_time)"
        ),
    }


@cache
def _load_views() -> dict[str, str]:
    column_metadata = ", ".join(
        repr(
            (
                feed.name,
                field.name,
                field.kind.value,
                fold_label(field.label),
                field.name in feed.required,
            )
        )
        for feed in FEEDS
        for field in feed.fields
    )
    views = {
        "feed_columns": f"FROM (VALUES {column_metadata}) t(feed, column_name, kind, wanted, required)"
    }
    for feed in FEEDS:
        views.update(_build_feed_views(feed))
    return {**views, **_read_sql_files(_PACKAGE_DIR / "views")}


def expand_sql(statement: str, **rule_overrides: str) -> str:
    """Make ``statement`` self-contained by adding its views as CTEs and expanding its rule macros.

    ``rule_overrides`` maps a rule name to the name of the rule that replaces it.
    """
    views, rules, ctes = _load_views(), _read_sql_files(_PACKAGE_DIR / "rules"), {}
    rules |= {name: rules[replacement] for name, replacement in rule_overrides.items()}

    def collect_ctes(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in views and token not in ctes:
                collect_ctes(views[token])
                ctes[token] = f"{token} AS MATERIALIZED (\n{views[token]}\n)"

    collect_ctes(statement)
    cte_sql = ",\n".join(ctes.values())
    sql = f"WITH {cte_sql}\nSELECT * FROM (\n{statement}\n)" if ctes else statement
    while _RULE_CALL_PATTERN.search(sql):
        sql = _RULE_CALL_PATTERN.sub(
            lambda match: f"(\n{rules[match[1]].replace('$1', match[2])}\n)", sql
        )
    return sql


def load_reference_queries() -> dict[str, str]:
    """Return the expanded reference queries, keyed by job name."""
    statements = {
        **_read_sql_files(_PACKAGE_DIR.parent / "plans" / "sql"),
        **_read_sql_files(_PACKAGE_DIR.parent / "streaming" / "sql"),
    }
    return {name: expand_sql(statement) for name, statement in statements.items()}
