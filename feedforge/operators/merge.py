"""Change-aware merges: only documents whose content signature changed are written."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame

from feedforge.functions import (
    instant,
    iso_date,
    literal,
    names_where,
    record,
    text_array,
)
from feedforge.operators.conform import with_columns
from feedforge.operators.grouping import (
    NEWEST_FILE_RANK,
    last_per_key,
    last_value,
    lookup,
    summarize,
)
from feedforge.operators.key_filter import filter_by_keys
from feedforge.operators.sequences import ordered_scan, lag_value
from feedforge.operators.skew import salted_lookup

KEY = "doc_id"
TIMESTAMP_COLUMNS = ("created_at", "updated_at")
ACTIONS = ("inserted", "updated", "skipped")
ACTION_COUNTS = {action: f"count_if(action = '{action}')" for action in ACTIONS}
# Batch columns that control how a document is merged; they are not persisted.
_CONTROL_COLUMNS = ("absent", "rewrite")


@dataclass(frozen=True)
class MergePolicy:
    """Rules for merging an incoming document into the stored one.

    Attributes:
        signature: The change detection column; a matching value leaves the stored document untouched.
        nulls: Whether an incoming null overwrites the stored value or keeps it.
        created_at: Whether an update preserves the creation timestamp or resets it to the update time.
        also_compared: Columns outside the signature whose changes also trigger an update.
    """

    signature: str = "doc_sig"
    nulls: Literal["erase", "keep"] = "erase"
    created_at: Literal["preserve", "reset"] = "preserve"
    also_compared: tuple[str, ...] = ()


def stored_signatures(
    stored: DataFrame, batch: DataFrame, signature_col: str
) -> DataFrame:
    """Return the key and signature of stored documents that are in ``batch``, prefiltering to minimize the shuffle."""
    return filter_by_keys(stored.select(KEY, signature_col), batch.select(KEY))


def merge_action_expr(
    stored_signature: str, incoming_signature: str, force_write: str = "false"
) -> str:
    """Build the SQL expression for a document's merge action. A null stored signature counts as an insert."""
    return (
        f"CASE WHEN {stored_signature} IS NULL THEN 'inserted' "
        f"WHEN {stored_signature} = {incoming_signature} AND NOT ({force_write}) THEN 'skipped' ELSE 'updated' END"
    )


def classify_changes(
    stored: DataFrame, batch: DataFrame, signature_col: str
) -> DataFrame:
    """Add each document's ``stored_sig`` and ``action`` to ``batch``. Only two stored columns are read."""
    signatures = stored.selectExpr(KEY, f"{signature_col} AS stored_sig")
    return batch.join(signatures, KEY, "left").selectExpr(
        "*", f"{merge_action_expr('stored_sig', signature_col)} AS action"
    )


def plan_merge(
    stored: DataFrame | None, batch: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Dry-run a purge of the ``superseded`` documents in ``stored`` followed by a merge of ``batch``.

    Returns one row per purged or incoming key, with ``would_purge``, both signatures,
    the ``action`` for the incoming document and whether its key ``is_new`` after the purge.
    """
    if stored is None:
        stored = batch.limit(0).selectExpr(KEY, policy.signature, "false AS superseded")
    stored_signature = _stored_value_expr(stored, policy.signature)
    incoming_signature = policy.signature
    is_purged = _stored_value_expr(stored, "superseded")
    action = merge_action_expr(
        f"IF({is_purged}, NULL, {stored_signature})",
        incoming_signature,
        _force_write_condition(stored, batch, policy),
    )
    joined = batch.join(alias_stored_columns(stored), KEY, "full")
    return joined.where(f"{is_purged} OR {incoming_signature} IS NOT NULL").selectExpr(
        KEY,
        f"{is_purged} IS TRUE AS would_purge",
        f"string({stored_signature}) AS stored_sig",
        f"{incoming_signature} AS incoming_sig",
        f"IF({incoming_signature} IS NULL, NULL, {action}) AS action",
        f"{incoming_signature} IS NOT NULL AND {is_purged} IS NOT FALSE AS is_new",
    )


def merge_changes(
    stored: DataFrame | None, batch: DataFrame, policy: MergePolicy, now: datetime
) -> DataFrame:
    """Return each document in ``batch`` with its merged values, its ``action`` and whether its key ``is_new``.

    Rows whose action is ``skipped`` are included for counting and should not be written. Stored columns
    missing from the batch keep their values, as do those listed in a document's optional ``absent``
    array, which distinguishes a column missing from a sheet from a blank cell. A document whose optional
    ``rewrite`` flag is true is written even if its signature is unchanged.

    Args:
        stored: The target table, or None if it does not exist yet.
        batch: Incoming documents, with at most one row per ``doc_id``.
        policy: Which columns are compared, and which values an update preserves.
        now: The timestamp to set on written documents.
    """
    if stored is None:
        timestamp_exprs = (f"{instant(now)} AS {name}" for name in TIMESTAMP_COLUMNS)
        return batch.drop(*_CONTROL_COLUMNS, *TIMESTAMP_COLUMNS).selectExpr(
            "*", *timestamp_exprs, "'inserted' AS action", "true AS is_new"
        )
    return merge_joined_batch(
        stored, batch.join(alias_stored_columns(stored), KEY, "left"), policy, now
    )


def merge_joined_batch(
    stored: DataFrame, joined: DataFrame, policy: MergePolicy, now: datetime
) -> DataFrame:
    """Compute ``merge_changes`` for a batch that is already left-joined to ``alias_stored_columns(stored)``."""
    batch = joined.drop(
        "_is_stored", *(_stored_value_expr(stored, name) for name in stored.columns)
    )
    return joined.selectExpr(
        KEY,
        *(
            f"{sql} AS {name}"
            for name, sql in _merged_value_exprs(stored, batch, policy, now).items()
        ),
        f"{merge_action_expr(_stored_value_expr(stored, policy.signature), policy.signature, _force_write_condition(stored, batch, policy))} AS action",
        "_is_stored IS NULL AS is_new",
    )


def upsert(
    stored: DataFrame | None, batch: DataFrame, policy: MergePolicy, now: datetime
) -> DataFrame:
    """Return the full table after upserting ``batch``. Keys missing from the batch are never deleted."""
    if stored is None:
        return merge_changes(None, batch, policy, now).drop("action", "is_new")
    action = merge_action_expr(
        _stored_value_expr(stored, policy.signature),
        policy.signature,
        _force_write_condition(stored, batch, policy),
    )
    should_write = f"{policy.signature} IS NOT NULL AND {action} <> 'skipped'"
    merged_exprs = _merged_value_exprs(stored, batch, policy, now)
    return batch.join(alias_stored_columns(stored), KEY, "full").selectExpr(
        KEY,
        *(
            f"IF({should_write}, {sql}, {_stored_value_expr(stored, name)}) AS {name}"
            for name, sql in merged_exprs.items()
        ),
    )


def alias_stored_columns(stored: DataFrame) -> DataFrame:
    """Prefix the non-key columns of ``stored`` to avoid name collisions with a batch, and add ``_is_stored``."""
    alias_exprs = (
        f"{name} AS {_stored_value_expr(stored, name)}"
        for name in stored.columns
        if name != KEY
    )
    return stored.selectExpr(KEY, "true AS _is_stored", *alias_exprs)


def _stored_value_expr(stored: DataFrame, name: str) -> str:
    """Build the expression for a column's stored value after joining ``alias_stored_columns(stored)`` to the batch."""
    return f"_old_{name}" if name in stored.columns else "NULL"


def _merged_value_expr(
    name: str, stored: DataFrame, batch: DataFrame, policy: MergePolicy
) -> str:
    """Build the expression for a column's value in an inserted or updated document."""
    if name not in batch.columns:
        return _stored_value_expr(stored, name)
    if name not in stored.columns:
        return name
    coalesce_expr = f"coalesce({name}, {_stored_value_expr(stored, name)})"
    if policy.nulls == "keep":
        return coalesce_expr
    return (
        f"IF(array_contains(absent, {literal(name)}), {coalesce_expr}, {name})"
        if "absent" in batch.columns
        else name
    )


def _force_write_condition(
    stored: DataFrame, batch: DataFrame, policy: MergePolicy
) -> str:
    """Build the predicate that forces a write even when the signature is unchanged."""
    change_conditions = (
        f"NOT {_merged_value_expr(name, stored, batch, policy)} <=> {_stored_value_expr(stored, name)}"
        for name in policy.also_compared
    )
    return " OR ".join(
        ["rewrite" if "rewrite" in batch.columns else "false", *change_conditions]
    )


def _merged_value_exprs(
    stored: DataFrame, batch: DataFrame, policy: MergePolicy, now: datetime
) -> dict[str, str]:
    data_cols = [
        name
        for name in [*stored.columns, *batch.columns]
        if name not in (KEY, *TIMESTAMP_COLUMNS, *_CONTROL_COLUMNS)
    ]
    merged_exprs = {
        name: _merged_value_expr(name, stored, batch, policy) for name in data_cols
    }
    timestamp_expr = instant(now)
    preserve_created_at = "_is_stored" if policy.created_at == "preserve" else "false"
    return {
        **merged_exprs,
        "created_at": f"IF({preserve_created_at}, {_stored_value_expr(stored, 'created_at')}, {timestamp_expr})",
        "updated_at": timestamp_expr,
    }


def patch_versions(
    versions: DataFrame, key: str, columns: Iterable[str], **aggregates: str
) -> DataFrame:
    """Merge each key's versions in a single aggregation, oldest file first, without overwriting values with nulls.

    ``columns`` take their latest non-null value; other columns come from the latest version.
    ``carried_over`` lists the columns that were forward-filled from an older version.
    """
    columns = list(columns)
    version_order = f"struct({', '.join(NEWEST_FILE_RANK)})"
    fill_exprs = {
        f"_filled_{name}": last_value(name, version_order) for name in columns
    }
    latest_versions = last_per_key(
        versions, [key], NEWEST_FILE_RANK, **fill_exprs, **aggregates
    )
    carried_over_expr = names_where(
        {name: f"{name} IS NULL AND _filled_{name} IS NOT NULL" for name in columns}
    )
    return with_columns(
        latest_versions,
        carried_over=carried_over_expr,
        **{name: f"_filled_{name}" for name in columns},
    ).drop(*fill_exprs)


def mark_writes(versions: DataFrame, signature_col: str) -> DataFrame:
    """Add a ``written`` flag for versions that would be written if files were loaded sequentially, oldest first."""
    with_previous = ordered_scan(
        versions, [KEY], NEWEST_FILE_RANK, _before=lag_value(signature_col)
    )
    return with_previous.selectExpr(
        *versions.columns, f"{signature_col} IS DISTINCT FROM _before AS written"
    )


def collapse_versions(
    stored: DataFrame | None, versions: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Collapse ``versions`` to one document per key, equivalent to merging them sequentially, oldest file first.

    A version counts as a write if its compared columns differ from the previous version or, for the
    first version, from the stored document. Each field comes from the last such version that sets it.
    """
    comparison_struct = (
        f"struct({', '.join([policy.signature, *policy.also_compared])})"
    )
    with_previous = ordered_scan(
        versions, [KEY], NEWEST_FILE_RANK, _before=lag_value(comparison_struct)
    )
    if stored is not None and policy.signature in stored.columns:
        stored_values = stored.selectExpr(KEY, f"{comparison_struct} AS _stored")
        with_previous = with_columns(
            lookup(with_previous, stored_values, [KEY], "left", KEY),
            _before="coalesce(_before, _stored)",
        )
    flagged = with_previous.selectExpr(
        *versions.columns, f"{comparison_struct} IS DISTINCT FROM _before AS rewrite"
    )

    def sets_field_expr(name: str) -> str:
        null_overwrites = (
            f"NOT array_contains(absent, {literal(name)})"
            if policy.nulls == "erase"
            else "false"
        )
        return f"rewrite AND ({name} IS NOT NULL OR {null_overwrites})"

    fields = [name for name in versions.columns if name not in (KEY, "absent")]
    value_exprs = {
        f"_{name}": f"max_by({name}, struct({sets_field_expr(name)}, rewrite, {', '.join(NEWEST_FILE_RANK)}))"
        for name in fields
    }
    absent_expr = names_where(
        {name: f"NOT bool_or({sets_field_expr(name)})" for name in fields}
    )
    collapsed = summarize(
        flagged, [KEY], **value_exprs, _absent=absent_expr, _rewrite="bool_or(rewrite)"
    )
    return collapsed.toDF(KEY, *fields, *_CONTROL_COLUMNS)


def duplicate_keys(stored: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Return the non-empty ``key`` values shared by multiple stored documents, with their count ``n_stored``."""
    return summarize(
        stored.where(f"{key} <> ''"), [key], n_stored="count(*)", **aggregates
    ).where("n_stored > 1")


def mark_superseded(stored: DataFrame, key: str, date_col: str) -> DataFrame:
    """Flag documents as ``superseded`` if another with the same ``key`` has a later ``date_col``.

    Null and invalid dates rank last, and ties go to the lowest ``doc_id``. Documents with a duplicate
    key also get the ID of the retained document, ``kept_doc_id``, and the group size, ``n_stored``.
    """
    parsed_date = iso_date(f"CAST({date_col} AS STRING)")
    latest_id_expr = f"min_by({KEY}, struct({parsed_date} IS NULL, -unix_date({parsed_date}), {KEY}))"
    keyed = stored.selectExpr("*", f"nullif({key}, '') AS _key")
    joined = salted_lookup(
        keyed,
        duplicate_keys(keyed, "_key", kept_doc_id=latest_id_expr),
        ["_key"],
        "n_stored",
        KEY,
    )
    return joined.selectExpr(
        *stored.columns,
        "kept_doc_id",
        "n_stored",
        f"coalesce({KEY} <> kept_doc_id, false) AS superseded",
    )


def find_superseded_ids(stored: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return the IDs flagged by ``mark_superseded``, reading only three columns of documents with a non-empty ``key``."""
    keyed = stored.where(f"{key} <> ''").select(KEY, key, date_col)
    return mark_superseded(keyed, key, date_col).where("superseded").select(KEY)


def diff_fields(
    before: DataFrame, after: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Join on ``keys`` and return ``field_name``, ``old_value`` and ``new_value`` for each changed string field."""
    values_expr = f"array({', '.join(fields)})"
    old_values = before.selectExpr(*keys, f"{values_expr} AS _old")
    new_values = after.selectExpr(*keys, f"{values_expr} AS _new")
    unpivot_expr = f"inline(arrays_zip({text_array(fields)}, _old, _new)) AS (field_name, old_value, new_value)"
    unpivoted = old_values.join(new_values, list(keys)).selectExpr(*keys, unpivot_expr)
    return unpivoted.where("old_value IS DISTINCT FROM new_value")
