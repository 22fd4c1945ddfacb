"""Look up documents in the published tables by license plate, VIN or provisional plate.

Identifiers may use any formatting, and their type need not be known. The lookup key is the identifier's
ASCII letters and digits, matched in lower case against plates and in upper case against VINs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedforge.feeds import FEEDS, IDENTIFIERS
from feedforge.functions import clean_text, literal, plate_key
from feedforge.functions.text import ascii_lower
from feedforge.operators.conform import compute_once
from feedforge.operators.grouping import summarize, union_all
from feedforge.operators.key_filter import KeyBloomFilter
from feedforge.operators.skew import salted_lookup
from feedforge.session import materialize, materialize_and_measure


@dataclass(frozen=True)
class LookupResult:
    """The result of one or more lookup requests.

    Attributes:
        documents: One row per ``request``, ``feed`` and matching ``doc_id``, with ``matched_on`` (the first of
            ``imm``, ``vin`` and ``ww`` that matches) and the full document; other feeds' columns are null. An
            unmatched request has a single row with the feed ``none``.
        tables: The tables that were searched.
    """

    documents: DataFrame
    tables: Mapping[str, DataFrame]

    def lines(self, feed: str) -> DataFrame:
        """Return the lines of a feed's matched orders, without duplicates."""
        orders = (
            self.documents.where(f"feed = {literal(feed)}")
            .select("doc_id", "n_lines")
            .distinct()
        )
        candidates = KeyBloomFilter(orders.select("doc_id"))(
            self.tables[f"{feed}_lines"]
        )
        return salted_lookup(
            candidates, orders, ["doc_id"], "n_lines", "line_no", "left_semi"
        )


def _kinds(table: DataFrame) -> list[str]:
    return [id_type for id_type in IDENTIFIERS if f"{id_type}_norm" in table.columns]


def _stored_key_expr(id_type: str) -> str:
    column = f"{id_type}_norm"
    letters, key = ("A-Z", ascii_lower(column)) if id_type == "vin" else ("a-z", column)
    return rf"IF({column} RLIKE r'\A[0-9{letters}]+\z', {key}, NULL)"


def _explode_lookup_keys(table: DataFrame, feed: str) -> DataFrame:
    """Return one row per document and distinct lookup ``_key``. Stored values that are not valid keys are ignored."""
    key_exprs = {id_type: _stored_key_expr(id_type) for id_type in _kinds(table)}
    keyed = table.selectExpr(
        f"{literal(feed)} AS feed",
        "*",
        f"array({', '.join(key_exprs.values())}) AS _keys",
    )
    matched_on_expr = f"element_at(array({', '.join(map(literal, key_exprs))}), int(array_position(_keys, _key)))"
    exploded = keyed.selectExpr(
        "*", "explode(array_distinct(array_compact(_keys))) AS _key"
    )
    return exploded.selectExpr(f"{matched_on_expr} AS matched_on", "* EXCEPT (_keys)")


def _filter_by_key(table: DataFrame, key: str) -> DataFrame:
    """Filter documents by a single key, using equality predicates that push down to Parquet Bloom filters."""
    key_by_type = {
        id_type: key.upper() if id_type == "vin" else key for id_type in _kinds(table)
    }
    return table.where(
        " OR ".join(
            f"{id_type}_norm = {literal(value)}"
            for id_type, value in key_by_type.items()
        )
    )


def lookup_documents(
    tables: Mapping[str, DataFrame], identifiers: str | DataFrame
) -> LookupResult:
    """Find the documents for one identifier, or for each distinct non-null value in a DataFrame's first column.

    Lines are not searched, and matches are not expanded to the vehicle's other identifiers. Documents
    that cannot match any request are filtered out before any shuffle, and skewed keys are salted.
    Matching uses only the keys, so other columns are pruned unless the caller uses them.

    Args:
        tables: The published tables, as returned by ``read_published_tables``.
        identifiers: The raw identifiers to look up.
    """
    feed_tables = {
        feed.name: tables[feed.name] for feed in FEEDS if feed.name in tables
    }
    spark = next(iter(feed_tables.values())).sparkSession
    raw_identifiers = (
        spark.sql(f"SELECT {literal(identifiers)}")
        if isinstance(identifiers, str)
        else identifiers
    )
    renamed = raw_identifiers.toDF(
        *(f"_{i}" for i in range(len(raw_identifiers.columns)))
    )
    distinct = renamed.selectExpr("string(_0) AS request").dropna().distinct()
    keyed = compute_once(distinct, _text=clean_text("request")).selectExpr(
        "request", f"{plate_key('_text')} AS _key"
    )
    requests, metrics = materialize_and_measure(
        keyed, n_requests="count(*)", key="max(_key)"
    )
    if metrics["n_requests"] == 1:
        feed_tables = {
            feed: _filter_by_key(table, metrics["key"] or "")
            for feed, table in feed_tables.items()
        }

    documents = union_all(
        _explode_lookup_keys(table, feed) for feed, table in feed_tables.items()
    )
    candidates = KeyBloomFilter(requests.select("_key"), metrics["n_requests"])(
        documents
    )
    key_counts = materialize(summarize(candidates, ["_key"], _n_documents="count(*)"))
    with_counts = requests.join(key_counts.hint("merge"), "_key", "left")
    matched = with_counts.where("_n_documents IS NOT NULL")
    unmatched = with_counts.where("_n_documents IS NULL")
    matched_documents = salted_lookup(
        candidates, matched, ["_key"], "_n_documents", "doc_id", "inner"
    ).drop("_n_documents")
    results = union_all(
        [matched_documents, unmatched.selectExpr("request", "'none' AS feed")]
    )
    leading_columns = ("request", "feed", "doc_id", "matched_on")
    return LookupResult(
        results.selectExpr(
            *leading_columns, f"* EXCEPT (_key, {', '.join(leading_columns)})"
        ),
        tables,
    )
