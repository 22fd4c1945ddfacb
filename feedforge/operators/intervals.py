"""Operators on date intervals with inclusive start and end dates.

Each operator first reduces its input to one row per key and day, or per key and date range. Dates fall
within a fixed range of years, which bounds the remaining rows per key regardless of input skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from feedforge.operators.grouping import first_per_key, lookup, summarize, union_all
from feedforge.session import materialize_and_measure

# Periods are split into bins of this many days so that the range join can run as an equi-join.
RANGE_BIN_DAYS = 64


def sessionize_periods(
    periods: DataFrame, key: str, start_col: str, end_col: str, max_gap: int = 0
) -> DataFrame:
    """Add a session ID, ``spell``, shared by a key's periods that overlap or are within ``max_gap`` days.

    ``periods`` must have one row per key and start date.
    """
    window_prefix = (
        f"PARTITION BY {key} ORDER BY {start_col} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    max_previous_end = f"max({end_col}) OVER ({window_prefix} 1 PRECEDING)"
    flagged = periods.selectExpr(
        "*",
        f"IF(datediff({start_col}, {max_previous_end}) <= {max_gap}, 0, 1) AS _opens",
    )
    return flagged.selectExpr(
        *periods.columns, f"sum(_opens) OVER ({window_prefix} CURRENT ROW) AS spell"
    )


def join_next_event(
    rows: DataFrame,
    date_col: str,
    events: DataFrame,
    event_date_col: str,
    key: str,
    tolerance_days: int,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Left-join each row to its key's first event from ``date_col`` to ``tolerance_days`` days later.

    This is a forward as-of join. Each day's first event is exploded over the dates for which it is
    the next event, so every row has at most one match and the join does not fan out.
    """
    valid_events = events.where(f"{key} IS NOT NULL AND {event_date_col} IS NOT NULL")
    first_events = first_per_key(valid_events, [key, event_date_col], tiebreakers)
    day_after_previous = f"date_add(lag({event_date_col}) OVER (PARTITION BY {key} ORDER BY {event_date_col}), 1)"
    event_ranges = first_events.selectExpr(
        "*",
        f"greatest(date_sub({event_date_col}, {tolerance_days}), {day_after_previous}) AS _from",
    )
    events_by_day = event_ranges.selectExpr(
        *first_events.columns,
        f"explode(sequence(_from, {event_date_col})) AS {date_col}",
    )
    return lookup(rows, events_by_day, [key, date_col], "left")


def find_covering_periods(
    dates: DataFrame,
    date_col: str,
    periods: DataFrame,
    start_col: str,
    end_col: str,
    key: str,
    rank_by: Sequence[str],
) -> DataFrame:
    """Return ``n_covering`` and the highest-ranking ``period`` for each distinct key and date within a period.

    Periods are clipped to range bins and identical segments are aggregated, so a date joins to at most
    ``RANGE_BIN_DAYS ** 2 / 2`` segments even if its key has millions of periods.
    """
    valid_periods = periods.where(f"{key} IS NOT NULL AND {start_col} <= {end_col}")
    start_day = f"unix_date({start_col})"
    end_day = f"unix_date({end_col})"
    binned_periods = valid_periods.selectExpr(
        "*",
        f"struct({', '.join(rank_by)}, struct({', '.join(periods.columns)}) AS period) AS ranked",
        f"explode(sequence(floor({start_day} / {RANGE_BIN_DAYS}), floor({end_day} / {RANGE_BIN_DAYS}))) AS stretch",
    ).selectExpr(
        key,
        "stretch",
        "ranked",
        f"greatest({start_day}, stretch * {RANGE_BIN_DAYS}) AS first_day",
        f"least({end_day}, (stretch + 1) * {RANGE_BIN_DAYS} - 1) AS last_day",
    )
    segments = summarize(
        binned_periods,
        [key, "stretch", "first_day", "last_day"],
        n="count(*)",
        ranked="max(ranked)",
    )
    binned_dates = (
        dates.select(key, date_col)
        .distinct()
        .selectExpr("*", f"floor(unix_date({date_col}) / {RANGE_BIN_DAYS}) AS stretch")
    )
    matched = binned_dates.join(segments, [key, "stretch"]).where(
        f"unix_date({date_col}) BETWEEN first_day AND last_day"
    )
    return summarize(
        matched, [key, date_col], n_covering="sum(n)", period="max(ranked).period"
    )


def count_daily_active_keys(
    periods: Mapping[str, DataFrame], conditions: Mapping[str, str]
) -> DataFrame:
    """Count the distinct keys that satisfy each condition on each ``day``.

    Args:
        periods: Named DataFrames with ``key``, ``first_day`` and ``last_day``. The output runs from
            the first day on which any condition holds to the last.
        conditions: Named SQL predicates over the names in ``periods``, where a name is true if one of
            its periods covers the day. Every predicate must be false for a key with no covering period.

    Only the days on which a key's state changes are shuffled; periods are never exploded into days.
    """
    boundary_deltas = union_all(
        df.where("key IS NOT NULL AND first_day <= last_day").selectExpr(
            "key", f"stack(2, first_day, 1, date_add(last_day, 1), -1) AS (day, {name})"
        )
        for name, df in periods.items()
    )
    key_deltas = summarize(
        boundary_deltas,
        ["key", "day"],
        **{name: f"coalesce(sum({name}), 0)" for name in periods},
    )
    key_window = "OVER (PARTITION BY key ORDER BY day)"
    coverage = key_deltas.selectExpr(
        "key", "day", *(f"sum({name}) {key_window} > 0 AS {name}" for name in periods)
    )
    transitions = coverage.selectExpr(
        "day",
        *(
            f"int({sql}) - lag(int({sql}), 1, 0) {key_window} AS {name}"
            for name, sql in conditions.items()
        ),
    ).where(" OR ".join(f"{name} <> 0" for name in conditions))

    daily_deltas, date_bounds = materialize_and_measure(
        summarize(
            transitions, ["day"], **{name: f"sum({name})" for name in conditions}
        ),
        first="min(unix_date(day))",
        end="max(unix_date(day))",
    )

    # Carry each delta forward to January 1 of every later year so the running sum can be partitioned by year.
    start_day = date_bounds["first"] or 0
    end_day = date_bounds["end"] or 0
    years = f"sequence(year(day), year(date_from_unix_date({end_day})))"
    carried_deltas = daily_deltas.selectExpr(
        f"explode(transform({years}, _year -> greatest(day, make_date(_year, 1, 1)))) AS day",
        *conditions,
    )
    date_spine = daily_deltas.sparkSession.range(start_day, end_day).selectExpr(
        "date_from_unix_date(int(id)) AS day", "true AS listed"
    )
    running_totals = union_all([carried_deltas, date_spine]).selectExpr(
        "day",
        "listed",
        *(
            f"sum({name}) OVER (PARTITION BY year(day) ORDER BY day) AS {name}"
            for name in conditions
        ),
    )
    return running_totals.where("listed").drop("listed")
