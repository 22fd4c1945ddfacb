"""Aggregates of the current orders, shared by the workshop, purchasing and vehicle reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from feedforge.feeds import Feed
from feedforge.functions import exact_sum, literal, to_number
from feedforge.operators.grouping import first_value
from feedforge.sources.archive import Archive

# Service line cost. Quantity and unit price are stored as strings, so they are parsed first.
COST_COLUMNS = ("qte_ds", "prix_unitaire_ds_ds")
LINE_COST_EXPR = " * ".join(map(to_number, COST_COLUMNS))

# Order facts that override the default first-value aggregate: name -> (input columns, aggregate expression).
_FACT_DEFINITIONS: Mapping[str, tuple[tuple[str, ...], str]] = {
    "date_ds": (("date_ds",), "max(date_ds)"),
    "odometer": (("km_ds",), first_value(to_number("km_ds"))),
    "cost": (COST_COLUMNS, exact_sum(LINE_COST_EXPR)),
    "billed": (("mt_ht_ds",), exact_sum("mt_ht_ds")),
    "amount": (("amount_ht_cb",), exact_sum("amount_ht_cb")),
}


def get_order_facts(tables: Archive, feed: Feed, *facts: str) -> DataFrame:
    """Return one row per order in a feed, with ``feed``, the order number, ``file_id`` and the requested facts.

    A fact is either a column name, aggregated to the order's first value, or one of: ``date_ds``
    (latest date), ``odometer`` (first numeric reading), and the decimal sums ``cost``
    (service lines), ``billed`` (fleet lines) and ``amount`` (purchase lines).
    """
    definitions = {
        name: _FACT_DEFINITIONS.get(name, ((name,), first_value(name)))
        for name in facts
    }
    columns = [
        column for input_columns, _ in definitions.values() for column in input_columns
    ]
    orders = tables.orders(
        feed,
        *columns,
        **{name: aggregate for name, (_, aggregate) in definitions.items()},
    )
    return orders.selectExpr(
        f"{literal(feed.name)} AS feed", feed.record_key, "file_id", *facts
    )


def get_odometer_readings(tables: Archive, feed: Feed) -> DataFrame:
    """Return the orders that have a plate, a date and an odometer reading."""
    return get_order_facts(tables, feed, "imm_norm", "date_ds", "odometer").dropna()
