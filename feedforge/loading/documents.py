"""Specs that define how each feed's rows are transformed into documents and merged.

All specs take raw rows with ``file_id``, ``row_no``, ``modified_time`` and, optionally, ``unbound``
(the columns missing from the source sheet). Each document is built from a single file's rows; if it
appears in several files, the latest file is used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from feedforge.feeds import (
    CLAIMS,
    CONTRACTS,
    FLEET,
    NUMBER,
    PURCHASES,
    REGISTER,
    REPLACEMENTS,
    SERVICE,
    TEXT,
    Feed,
)
from feedforge.functions import (
    clean_text,
    content_signature,
    exact_sum,
    gives_key,
    midnight_utc,
    names_where,
    number_text,
    record,
    text_array,
    unit_price,
)
from feedforge.operators.conform import (
    canonical_text_exprs,
    assign_key,
    compute_once,
    has_all,
    parse_cells,
    with_columns,
)
from feedforge.operators.grouping import (
    FIRST_ROW_RANK,
    LAST_ROW_RANK,
    NEWEST_FILE_RANK,
    first_value,
    last_per_key,
    lookup,
    summarize,
    union_all,
)
from feedforge.operators.key_filter import KeyBloomFilter
from feedforge.operators.merge import MergePolicy
from feedforge.operators.nest import (
    MAX_ARRAY_BYTES,
    LineLayout,
    NestedDocuments,
    estimate_line_bytes,
    nest_lines,
    stream_lines,
)
from feedforge.operators.skew import MAX_BROADCAST_BYTES
from feedforge.session import materialize, materialize_and_measure


def _lineage_exprs(source_columns: Mapping[str, Sequence[str]]) -> tuple[str, ...]:
    """Return expressions for the source file and ``absent``: unbound columns and fields derived only from them."""
    conditions = {
        name: f"size(array_except({text_array(columns)}, unbound)) = 0"
        for name, columns in source_columns.items()
    }
    absent = ["unbound", "transform(unbound, _name -> concat(_name, '_norm'))"]
    if conditions:
        absent.append(names_where(conditions))
    return "file_id", "modified_time", f"concat({', '.join(absent)}) AS absent"


def _ensure_unbound_column(rows: DataFrame) -> DataFrame:
    return (
        rows
        if "unbound" in rows.columns
        else rows.selectExpr("*", f"{text_array([])} AS unbound")
    )


def _left_join(
    documents: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``lookup_df``, preserving the column order of ``documents``."""
    added_columns = [name for name in lookup_df.columns if name not in keys]
    return documents.join(lookup_df, list(keys), "left").selectExpr(
        *documents.columns, *added_columns
    )


@dataclass(frozen=True)
class IncomingDocuments:
    """Documents whose ids are known up front, so a store can be queried for just those ids before the build.

    Attributes:
        keys: The ``doc_id`` values. Cheap to read; may contain duplicates.
        n_keys: The row count of ``keys``.
        build: Builds the documents. Optionally left joins a lookup table with at most one row per
            ``doc_id``, without shuffling the lines again.
        key_filter: The Bloom filter over ``keys``, once it has been built.
    """

    keys: DataFrame
    n_keys: int
    build: Callable[[DataFrame | None], NestedDocuments]
    key_filter: KeyBloomFilter | None = None

    def with_key_filter(self) -> IncomingDocuments:
        return (
            self
            if self.key_filter
            else replace(self, key_filter=KeyBloomFilter(self.keys, self.n_keys))
        )


@dataclass(frozen=True)
class FlatDocumentSpec:
    """Spec for feeds in which one row maps to one document.

    Attributes:
        key: Candidate columns for ``doc_id``, in priority order; rows with none of them are dropped.
        signed: Ordered mapping of signature fields to their source columns.
        policy: The merge policy.
        needs: Additional required columns; rows missing any of them are dropped.
        vehicle_id: The column copied to ``vehicle_id``, if documents have one.
        latest_by: If set, each file is deduplicated to the latest row per plate by these date columns.
        latest_per: The expression that identifies a vehicle for that deduplication. By default all rows
            without a plate form one group; using the fallback key keeps them separate.
        purge_by: If set, each run first deletes stored documents superseded by one with the same plate
            and a later date in this column.
        dates_as_text: Whether dates are stored as ISO strings.
    """

    key: tuple[str, ...]
    signed: Mapping[str, str]
    policy: MergePolicy
    needs: tuple[str, ...] = ()
    vehicle_id: str | None = None
    latest_by: tuple[str, ...] = ()
    latest_per: str = "imm_norm"
    purge_by: str | None = None
    dates_as_text: bool = False

    def latest_rows(self, typed_df: DataFrame, **aggregates: str) -> DataFrame:
        """Return the latest row per file and vehicle. Null dates rank last, and ties go to the first row."""
        keyed_df = typed_df.selectExpr("*", f"{self.latest_per} AS _vehicle")
        rank = [f"coalesce({', '.join(self.latest_by)})", FIRST_ROW_RANK]
        return last_per_key(keyed_df, ["file_id", "_vehicle"], rank, **aggregates).drop(
            "_vehicle"
        )

    def build_all(
        self, raw_df: DataFrame, files: DataFrame, feed: Feed, per_file: bool = False
    ) -> NestedDocuments:
        """Run ``build`` on a full feed table, restricted to ``files`` (``file_id`` and ``modified_time``)."""
        return self.build(lookup(raw_df, files, ["file_id"]), feed, per_file)

    def prepare(
        self, rows: DataFrame, feed: Feed, per_file: bool = False
    ) -> IncomingDocuments:
        """Prepare a two-phase ``build``. Computing ids is most of the work, so documents are materialized up front."""
        documents, metrics = materialize_and_measure(
            self.build(rows, feed, per_file).carriers, n_keys="count(*)"
        )

        def build(lookup_df: DataFrame | None) -> NestedDocuments:
            return NestedDocuments(
                documents
                if lookup_df is None
                else documents.join(lookup_df, "doc_id", "left")
            )

        return IncomingDocuments(documents.select("doc_id"), metrics["n_keys"], build)

    def build(
        self, rows: DataFrame, feed: Feed, per_file: bool = False
    ) -> NestedDocuments:
        """Build one document per key, or one per key and file if ``per_file`` is set."""
        typed_df = parse_cells(_ensure_unbound_column(rows), feed).where(
            has_all(*self.needs)
        )
        if self.latest_by:
            typed_df = self.latest_rows(typed_df)
        keys = ["file_id", "doc_id"] if per_file else ["doc_id"]
        documents = last_per_key(
            assign_key(typed_df, self.key), keys, [*NEWEST_FILE_RANK, LAST_ROW_RANK]
        )

        fields = [*feed.columns, *feed.identifier_keys]
        if self.vehicle_id:
            documents = documents.selectExpr("*", f"{self.vehicle_id} AS vehicle_id")
            fields.append("vehicle_id")
        text_exprs = canonical_text_exprs(documents, ["doc_id", *fields])
        signature_input = record(
            {name: text_exprs[column] for name, column in self.signed.items()}
        )
        return NestedDocuments(
            documents.selectExpr(
                "doc_id",
                *(
                    f"{text_exprs[name]} AS {name}" if self.dates_as_text else name
                    for name in fields
                ),
                f"{content_signature(signature_input, unquoted=feed.columns_of(NUMBER))} AS {self.policy.signature}",
                "row_no",
                *_lineage_exprs({}),
            )
        )


@dataclass(frozen=True)
class NestedDocumentSpec:
    """Spec for feeds in which an order's rows are grouped into one document with nested lines.

    Attributes:
        layout: The line fields, sort order and signature column name.
        policy: The merge policy. If it compares the lines' signature, header-only changes are skipped;
            with any other signature name, a signature of both header and lines is added and compared.
        usable: The predicate that a line's raw cells must satisfy, in addition to having an order number.
        header: Aggregates over an order's typed rows.
        fields: Top-level document fields, as expressions over ``doc_id`` and ``header``.
        derived: Columns computed for each line before nesting.
        made_from: The source columns of each field that is computed rather than read from the sheet.
            If a sheet has none of them, the stored value is preserved.
        max_array_bytes: The text size above which an order's lines are never collected into an array.
    """

    layout: LineLayout
    policy: MergePolicy
    usable: str
    header: Mapping[str, str]
    fields: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)
    made_from: Mapping[str, Sequence[str]] = field(default_factory=dict)
    max_array_bytes: int = MAX_ARRAY_BYTES

    def usable_lines(self, rows: DataFrame, feed: Feed) -> DataFrame:
        """Filter to valid order lines and parse their order number, leaving the other cells raw."""
        rows = _ensure_unbound_column(rows)
        order_key = feed.record_key
        # A plain filter would be pushed down to the scan and also evaluated on files that are not being loaded.
        if order_key in feed.columns_of(TEXT):
            flagged_df = compute_once(
                rows, _usable=self.usable, **{order_key: clean_text(order_key)}
            )
        else:
            flagged_df = parse_cells(
                compute_once(rows, _usable=self.usable), feed, [order_key]
            )
        return flagged_df.where(f"_usable AND {order_key} IS NOT NULL").drop("_usable")

    def read_lines(self, lines: DataFrame, feed: Feed) -> DataFrame:
        """Parse the remaining cells of ``usable_lines``, and add the vehicle keys and derived columns."""
        remaining_columns = [name for name in feed.columns if name != feed.record_key]
        typed_df = parse_cells(lines, feed, [*remaining_columns, *feed.identifier_keys])
        return with_columns(typed_df, **self.derived) if self.derived else typed_df

    def prepare(
        self, rows: DataFrame, feed: Feed, per_file: bool = False
    ) -> IncomingDocuments:
        """Prepare a two-phase ``build``. The first phase parses only the order numbers."""
        lines = self.usable_lines(rows, feed)
        return self.prepare_weighed(
            lines, self.weigh(lines, feed, "modified_time"), feed, per_file
        )

    def build(
        self, rows: DataFrame, feed: Feed, per_file: bool = False
    ) -> NestedDocuments:
        """Build one document per order, or one per order and file if ``per_file`` is set. Scans ``rows`` twice."""
        return self.prepare(rows, feed, per_file).build(None)

    def build_all(
        self, raw_df: DataFrame, files: DataFrame, feed: Feed, per_file: bool = False
    ) -> NestedDocuments:
        """Build documents from a full feed table, which is scanned twice but shuffled only once."""
        lines = self.usable_lines(raw_df, feed)
        return self.nest(
            lines,
            lookup(self.weigh(lines, feed), files, ["file_id"]),
            feed,
            per_file,
            not per_file,
        )

    @staticmethod
    def weigh(lines: DataFrame, feed: Feed, *file_columns: str) -> DataFrame:
        """Estimate the size (``n_bytes``) of each order in each file of ``usable_lines``."""
        return summarize(
            lines,
            ["file_id", feed.record_key, *file_columns],
            n_bytes=f"sum({estimate_line_bytes(feed.columns)})",
        )

    def nest(
        self,
        lines: DataFrame,
        order_sizes: DataFrame,
        feed: Feed,
        per_file: bool = False,
        sift: bool = False,
    ) -> NestedDocuments:
        """Build documents from ``usable_lines`` and their ``order_sizes``, which must include ``modified_time``.

        ``order_sizes`` determines up front each order's source file and whether it fits in a single row, so
        superseded lines are never parsed and only orders known to be small are collected into arrays.
        If most lines are superseded, set ``sift`` to drop them with a Bloom filter before the shuffle.
        """
        return self.prepare_weighed(lines, order_sizes, feed, per_file, sift).build(
            None
        )

    def prepare_weighed(
        self,
        lines: DataFrame,
        order_sizes: DataFrame,
        feed: Feed,
        per_file: bool = False,
        sift: bool = False,
    ) -> IncomingDocuments:
        """Prepare a two-phase ``nest``. The first phase computes only the order sizes."""
        order_key = feed.record_key
        keys = ["file_id", order_key]
        is_oversized = f"n_bytes > {self.max_array_bytes}"
        key_bytes = (
            f"coalesce(sum(IF({is_oversized}, octet_length({order_key}) + 32, 0)), 0)"
        )
        order_sizes, metrics = materialize_and_measure(
            order_sizes, large_key_bytes=key_bytes, n_keys="count(*)"
        )
        selected_orders = (
            order_sizes
            if per_file
            else last_per_key(order_sizes, [order_key], NEWEST_FILE_RANK)
        )
        lines = (
            KeyBloomFilter(selected_orders.select(*keys), metrics["n_keys"])(lines)
            if sift
            else lines
        ).drop("modified_time")

        def select_oversized(orders: DataFrame) -> DataFrame:
            oversized_df = orders.where(is_oversized)
            return (
                broadcast(oversized_df)
                if metrics["large_key_bytes"] <= MAX_BROADCAST_BYTES
                else oversized_df
            )

        header = {
            **self.header,
            "unbound": "any_value(unbound)",
            "modified_time": "any_value(modified_time)",
        }
        parts, streamed = [], None
        if metrics["large_key_bytes"]:
            large_order_lines = self.read_lines(
                lookup(lines, select_oversized(selected_orders), keys), feed
            )
            documents, streamed = stream_lines(
                large_order_lines, keys, self.layout, header
            )
            parts, streamed = [
                documents.selectExpr("*", "NULL AS lines")
            ], streamed.withColumnRenamed(order_key, "doc_id")
            lines = lookup(
                lines, select_oversized(order_sizes), keys, "left_anti", "row_no"
            )
        # The joins and the nesting reuse this one shuffle, which also spreads cell parsing evenly across tasks.
        small_order_lines = lines.repartition(*keys).join(
            selected_orders.hint("merge"), keys
        )
        parts.append(
            nest_lines(
                self.read_lines(small_order_lines, feed), keys, self.layout, header
            )
        )
        parts = [self._finish(part, feed) for part in parts]
        versions = order_sizes.selectExpr("file_id", f"{order_key} AS doc_id")

        def build(lookup_df: DataFrame | None) -> NestedDocuments:
            if lookup_df is None:
                return NestedDocuments(union_all(parts), streamed)
            matched_df = versions.join(lookup_df, "doc_id")
            return NestedDocuments(
                union_all(
                    _left_join(part, matched_df, ["file_id", "doc_id"])
                    for part in parts
                ),
                streamed,
            )

        return IncomingDocuments(versions.select("doc_id"), metrics["n_keys"], build)

    def _finish(self, nested_df: DataFrame, feed: Feed) -> DataFrame:
        documents = nested_df.selectExpr(
            "*", f"{feed.record_key} AS doc_id"
        ).selectExpr(
            "doc_id",
            *(f"{sql} AS {name}" for name, sql in self.fields.items()),
            "CAST(n_lines AS INT) AS n_lines",
            "lines",
            self.layout.signature,
            *_lineage_exprs(self.made_from),
        )
        if self.policy.signature == self.layout.signature:
            return documents
        signature_input = record(
            canonical_text_exprs(documents, [*self.fields, self.layout.signature])
        )
        return documents.selectExpr(
            "*", f"{content_signature(signature_input)} AS {self.policy.signature}"
        )


DocumentSpec = FlatDocumentSpec | NestedDocumentSpec


class CachedOrders:
    """A feed's incoming orders, nested and hashed once for reuse when loading the same rows under different date rules.

    Dates affect neither which rows are valid lines nor which file an order comes from. An order whose
    dates parse identically under two rules therefore produces the same document under both.
    """

    def __init__(self, shape: NestedDocumentSpec, rows: DataFrame, feed: Feed) -> None:
        self._shape = shape
        self._lines = shape.usable_lines(rows, feed)
        self._weights = materialize(shape.weigh(self._lines, feed, "modified_time"))
        self._prepared = shape.prepare_weighed(self._lines, self._weights, feed)
        self._orders = self._prepared.build(None).staged()

    @property
    def incoming(self) -> IncomingDocuments:
        """All orders, under the date rules they were originally built with."""
        return replace(self._prepared, build=partial(self._paired, self._orders))

    def redated(self, feed: Feed, changed_ids: DataFrame) -> IncomingDocuments:
        """Return all orders under ``feed``'s date rules. ``changed_ids`` lists each ``doc_id`` whose dates change.

        A Bloom filter separates the orders to rebuild from the rest, which avoids a join.
        """
        changed_filter = KeyBloomFilter(changed_ids.select("doc_id"))
        lines, order_sizes = (
            changed_filter(df.selectExpr("*", f"{feed.record_key} AS doc_id")).drop(
                "doc_id"
            )
            for df in (self._lines, self._weights)
        )
        rebuilt = self._shape.prepare_weighed(lines, order_sizes, feed)
        cached_streamed = self._orders.streamed
        unchanged = NestedDocuments(
            changed_filter.others(self._orders.carriers),
            None if cached_streamed is None else changed_filter.others(cached_streamed),
        )

        def build(lookup_df: DataFrame | None) -> NestedDocuments:
            parts = [self._paired(unchanged, lookup_df), rebuilt.build(lookup_df)]
            streamed = [part.streamed for part in parts if part.streamed is not None]
            return NestedDocuments(
                union_all(part.carriers for part in parts),
                union_all(streamed) if streamed else None,
            )

        return replace(self._prepared, build=build)

    @staticmethod
    def _paired(
        orders: NestedDocuments, lookup_df: DataFrame | None
    ) -> NestedDocuments:
        return (
            orders
            if lookup_df is None
            else NestedDocuments(
                _left_join(orders.carriers, lookup_df, ["doc_id"]), orders.streamed
            )
        )


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _first_value_exprs(names: Sequence[str]) -> dict[str, str]:
    return {name: first_value(name) for name in names}


# Service and fleet line fields in signature order, and their sort keys.
SERVICE_LINES = LineLayout(
    fields=(
        "date_ds",
        "description_ds",
        "designation_article_ds",
        "fournisseur_ds",
        "imm",
        "km_ds",
        "nds_ds",
        "prix_unitaire_ds_ds",
        "qte_ds",
        "entite_ds",
        "technicien",
        "code_art",
        "imm_norm",
        "ww_norm",
    ),
    sort_fields=(
        "code_art",
        "designation_article_ds",
        "qte_ds",
        "prix_unitaire_ds_ds",
        "description_ds",
        "entite_ds",
        "technicien",
    ),
    signature="lines_sig",
)

# Purchase line fields in signature order, and their sort keys.
PURCHASE_LINES = LineLayout(
    fields=(
        "cat_article_cb",
        "code_article_cb",
        "description_article_cb",
        "nature_article_cb",
        "sous_nature_article_cb",
        "marque_cb",
        "unit_price_cb",
        "qty_cb",
        "brut_price_cb",
        "remise_article_cb",
        "amount_ht_cb",
        "total_ht_cb",
    ),
    sort_fields=(
        "code_article_cb",
        "description_article_cb",
        "qty_cb",
        "unit_price_cb",
    ),
    signature="doc_sig",
)

# Purchase order header columns: all non-line columns, plus the brand, which appears at both levels.
PURCHASE_HEADER = tuple(
    name
    for name in PURCHASES.columns
    if name == "marque_cb" or name not in PURCHASE_LINES.fields
)

# The fields of a contract's signature, in order.
CONTRACT_SIGNATURE = (
    "imm_norm",
    "vin_norm",
    "ww_norm",
    "imm",
    "vin",
    "ww",
    "client",
    "modele_long",
    "date_debut_cp",
    "date_fin_cp",
)


def order_total(stated_total: str, line_sum: str) -> str:
    """Return SQL for an order's total as text: the stated total (even zero), else the line sum if it is non-zero."""
    return number_text(f"coalesce({stated_total}, nullif({line_sum}, 0))")


SERVICE_ORDERS = NestedDocumentSpec(
    layout=SERVICE_LINES,
    policy=MergePolicy(SERVICE_LINES.signature),
    usable=f"{gives_key('imm')} OR {gives_key('ww')}",
    header={**_first_value_exprs(["imm_norm", "ww_norm"]), "last_day": "max(date_ds)"},
    fields={
        "ds_no": "doc_id",
        "nds_ds": "doc_id",
        "vehicle_id": "coalesce(imm_norm, ww_norm)",
        **_identity_mapping("imm_norm", "ww_norm"),
        "date_event": midnight_utc("last_day"),
    },
    made_from={"date_event": ["date_ds"]},
)

FLEET_ORDERS = NestedDocumentSpec(
    layout=SERVICE_LINES,
    policy=MergePolicy(SERVICE_LINES.signature),
    usable=gives_key("imm"),
    derived={
        "prix_unitaire_ds_ds": unit_price("mt_ht_ds", "qte_ds"),
        "ww_norm": "CAST(NULL AS STRING)",
    },
    header=SERVICE_ORDERS.header,
    fields=SERVICE_ORDERS.fields,
    made_from=SERVICE_ORDERS.made_from,
)

PURCHASE_ORDERS = NestedDocumentSpec(
    layout=PURCHASE_LINES,
    policy=MergePolicy(PURCHASE_LINES.signature),
    usable=f"{gives_key('imm')} OR array_contains(unbound, 'imm')",
    header={
        **_first_value_exprs(
            [
                name
                for name in (*PURCHASE_HEADER, "imm_norm", "total_ht_cb")
                if name != "num_bc"
            ]
        ),
        "amount_ht_sum_cb": f"double({exact_sum('amount_ht_cb')})",
    },
    fields={
        **{
            name: number_text(name) if name in PURCHASES.columns_of(NUMBER) else name
            for name in PURCHASE_HEADER
        },
        "imm_norm": "imm_norm",
        "total_ht_cb": order_total("total_ht_cb", "amount_ht_sum_cb"),
        "amount_ht_sum_cb": "amount_ht_sum_cb",
    },
    made_from={"amount_ht_sum_cb": ["amount_ht_cb"]},
)

_PATCH_POLICY = MergePolicy(nulls="keep", created_at="reset")

LATEST_CONTRACTS = FlatDocumentSpec(
    key=tuple(CONTRACTS.identifier_keys),
    signed=_identity_mapping(*CONTRACT_SIGNATURE),
    policy=_PATCH_POLICY,
    latest_by=("date_fin_cp",),
    purge_by="date_fin_cp",
    dates_as_text=True,
)

REGISTERED_VEHICLES = FlatDocumentSpec(
    key=tuple(REGISTER.identifier_keys),
    signed={
        **_identity_mapping(*REGISTER.columns, *REGISTER.identifier_keys),
        "_id": "doc_id",
        "vehicle_id": "vehicle_id",
    },
    policy=MergePolicy(created_at="reset"),
    vehicle_id="doc_id",
)

LOANS = FlatDocumentSpec(
    key=("reference_rl",),
    signed=_identity_mapping(*REPLACEMENTS.columns, "imm_norm", "vehicle_id"),
    policy=_PATCH_POLICY,
    needs=("imm_norm",),
    vehicle_id="imm_norm",
)

LATEST_CLAIMS = FlatDocumentSpec(
    key=("imm_norm",),
    signed=_identity_mapping(*CLAIMS.columns, "imm_norm", "vehicle_id"),
    policy=_PATCH_POLICY,
    vehicle_id="imm_norm",
    latest_by=("date_declaration", "date_sin"),
)

DOCUMENT_SPECS: Mapping[str, DocumentSpec] = {
    SERVICE.name: SERVICE_ORDERS,
    FLEET.name: FLEET_ORDERS,
    PURCHASES.name: PURCHASE_ORDERS,
    CONTRACTS.name: LATEST_CONTRACTS,
    REGISTER.name: REGISTERED_VEHICLES,
    REPLACEMENTS.name: LOANS,
    CLAIMS.name: LATEST_CLAIMS,
}


def with_header_comparison(
    fields: Sequence[str] = tuple(PURCHASE_ORDERS.fields),
) -> Mapping[str, DocumentSpec]:
    """Return specs that also update a purchase order when any of these non-signature fields changes (default: all)."""
    policy = replace(PURCHASE_ORDERS.policy, also_compared=tuple(fields))
    return {**DOCUMENT_SPECS, PURCHASES.name: replace(PURCHASE_ORDERS, policy=policy)}
