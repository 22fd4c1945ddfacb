"""Stateful operators that track multiple records per key: loan versions and vehicle visits."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedforge.operators.grouping import summarize
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

_NO_TIMEOUT = GroupStateTimeout.NoTimeout
# Number of state groups that keys hash into. Does not affect results, but must not change for an existing checkpoint.
STATE_GROUPS = 4096


def pre_deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``keys`` within each pandas batch of a task, keeping the row with the highest ``order_by``.

    Stateful operators have no map-side combine, so without this all duplicates of a row would be shuffled to one task.
    """

    def deduplicate_batches(pdfs: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pdf.sort_values(list(order_by)).drop_duplicates(list(keys), keep="last")
            for pdf in pdfs
        )

    return df.mapInPandas(deduplicate_batches, df.schema)


def _entries(pdfs: Iterable[pd.DataFrame], *columns: str) -> Iterator[tuple]:
    for pdf in pdfs:
        yield from zip(*(pdf[name].tolist() for name in columns))


def collect_versions(df: DataFrame, key: str) -> DataFrame:
    """For each ``key`` updated by a batch, return the ``version`` with the highest ``row_no`` per ``file_id``.

    State is held in a built-in aggregation. It stores multiple rows per key and file only if they arrived separately.
    """
    entries_expr = "sort_array(collect_set(struct(file_id, row_no, version)))"
    versions_df = summarize(
        pre_deduplicate(df, [key, "file_id"], ["row_no"]), [key], entries=entries_expr
    )
    last_per_file_expr = "filter(entries, (own, n) -> own.file_id IS DISTINCT FROM get(entries, n + 1).file_id)"
    return versions_df.selectExpr(
        key, f"explode({last_per_file_expr}.version) AS version"
    )


def _sessionize_visits(
    link_counts: Iterable[tuple[int, int, int]], gap_days: int
) -> dict[int, tuple[int, int]]:
    """Return visits as ``{first_day: (last_day, n_orders)}``, counting each order on its first day in a visit."""
    visits, first_day = {}, None
    for day, day_before, n_orders in sorted(link_counts):
        if first_day is None or day > visits[first_day][0] + gap_days:
            first_day, visits[day] = day, (day, 0)
        visits[first_day] = day, visits[first_day][1] + (
            n_orders if day_before < first_day else 0
        )
    return visits


def _apply_link_deltas(
    link_counts: Counter, deltas: Counter, gap_days: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Apply ``deltas`` to one key's ``link_counts`` in place and return the visits that changed."""

    def compute_visits() -> dict[int, tuple[int, int]]:
        return _sessionize_visits(
            ((*days, n_orders) for days, n_orders in link_counts.items() if n_orders),
            gap_days,
        )

    old_visits = compute_visits()
    link_counts.update(deltas)
    new_visits = compute_visits()
    return (
        (first_day, *visit, first_day not in new_visits)
        for first_day, visit in (old_visits | new_visits).items()
        if old_visits.get(first_day) != new_visits.get(first_day)
    )


def compute_visit_changes(links_df: DataFrame, key: str, gap_days: int) -> DataFrame:
    """Return the visits changed by each batch, with dates as epoch days. ``is_gone`` marks a visit merged into another.

    ``links_df`` holds deltas (``n_orders``) to the number of orders serviced on ``day`` whose previous service
    day was ``day_before``. The state per key holds only the summed deltas, so it does not grow with the order count.
    Serializing state to Python costs far more than processing a key, so keys are hashed into shared state groups.
    """
    columns = (key, "day", "day_before", "n_orders")

    def sum_by_key(entries: Iterable[tuple]) -> dict[str, Counter]:
        totals = defaultdict(Counter)
        for key_value, day, day_before, n_orders in entries:
            totals[key_value][day, day_before] += n_orders
        return totals

    def update_state(
        _: tuple[int], pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        counts_by_key = sum_by_key(zip(*state.get) if state.exists else ())
        deltas_by_key = sum_by_key(_entries(pdfs, *columns))
        changes = [
            (key_value, *visit)
            for key_value, deltas in deltas_by_key.items()
            for visit in _apply_link_deltas(counts_by_key[key_value], deltas, gap_days)
        ]
        state_entries = [
            (key_value, *days, n_orders)
            for key_value, counts in counts_by_key.items()
            for days, n_orders in counts.items()
            if n_orders
        ]
        state.update(
            tuple([entry[i] for entry in state_entries] for i in range(len(columns)))
        )
        if changes:
            yield pd.DataFrame(
                changes, columns=[key, "first_day", "last_day", "n_orders", "is_gone"]
            )

    output_schema = (
        f"{key} STRING, first_day INT, last_day INT, n_orders BIGINT, is_gone BOOLEAN"
    )
    state_schema = "keys ARRAY<STRING>, days ARRAY<INT>, days_before ARRAY<INT>, n_orders ARRAY<BIGINT>"
    pre_aggregated_df = links_df.mapInPandas(
        lambda pdfs: (_aggregate_links(pdf, key) for pdf in pdfs), links_df.schema
    )
    groups = pre_aggregated_df.selectExpr(
        "*", f"pmod(xxhash64({key}), {STATE_GROUPS}) AS _group"
    ).groupBy("_group")
    return groups.applyInPandasWithState(
        update_state, output_schema, state_schema, "update", _NO_TIMEOUT
    )


def _aggregate_links(links_pdf: pd.DataFrame, key: str) -> pd.DataFrame:
    return links_pdf.groupby([key, "day", "day_before"], as_index=False)[
        "n_orders"
    ].sum()
