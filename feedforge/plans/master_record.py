"""Build one golden record per physical vehicle from all feeds and the legacy store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import (
    CLAIMS,
    CONTRACTS,
    FLEET,
    PURCHASES,
    REGISTER,
    REPLACEMENTS,
    SERVICE,
    Feed,
)
from feedforge.functions import full_plate, iso_date, literal
from feedforge.operators.conform import compute_once
from feedforge.operators.grouping import (
    NEWEST_FILE_RANK,
    first_per_key,
    last_value,
    lookup,
    summarize,
    union_all,
)
from feedforge.operators.merge import mark_superseded
from feedforge.operators.skew import skew_aware_lookup
from feedforge.plans.identity import TRUSTED_WEIGHT, resolve_vehicles
from feedforge.plans.vehicles import EVENT_DATE_COLUMNS, get_current_records
from feedforge.session import (
    resolve_job_folder,
    materialize,
    run_concurrently,
    write_table,
)
from feedforge.sources.archive import Archive

# No single vehicle has this many orders, loans and claims, so the plate is a placeholder for a vehicle pool.
POOL_EVENT_THRESHOLD = 200

_KEY_COLUMNS = ("imm", "vin_norm", "ww_norm")
_PLATE_ID_EXPR = f"IF(imm RLIKE '[0-9]', concat('imm:', {full_plate('imm')}), NULL)"
_VIN_ID_EXPR = "IF(length(vin_norm) >= 8 AND vin_norm RLIKE '[1-9]', concat('vin:', vin_norm), NULL)"
# A row's identifiers, most stable first. Placeholder text in the plate or VIN column is ignored.
_IDENTIFIERS_EXPR = f"array_compact(array({_VIN_ID_EXPR}, {_PLATE_ID_EXPR}, concat('ww:', nullif(ww_norm, ''))))"
_COUNT_COLUMNS = {
    SERVICE: "n_service_orders",
    FLEET: "n_fleet_orders",
    PURCHASES: "n_purchase_orders",
    REPLACEMENTS: "n_loans",
    CLAIMS: "n_claims",
}


def vehicle_master_record(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    previous: str | None = None,
) -> DataFrame:
    """Write one golden record per physical vehicle and rekey the stored contracts by stable vehicle ID.

    Plate matching includes Arabic letters, placeholder values create no links, conflicting links
    are removed and plate typos are corrected (see ``resolve_vehicles``). Each vehicle gets its most
    recent plate, unless that is one edit away from a plate with a higher weight. Vehicles that appear
    only in orders, loans or claims also get a record, with ``in_register`` set to false.

    Writes ``vehicles``, ``identifiers`` (the cross-reference), ``events`` (per plate and feed, with
    a null ID for unmatched events), ``moved_contracts`` and ``contracts`` under ``output``.
    Pass an earlier ``output`` as ``previous`` to preserve its IDs.
    """
    tables = Archive(spark, archive)
    folder = resolve_job_folder(spark, "vehicle-master", output)
    events, links = run_concurrently(
        spark, lambda: _aggregate_events(tables), lambda: _get_identifier_links(tables)
    )
    event_identifiers = events.selectExpr(
        "array_compact(array(identifier)) AS identifiers", "n_events AS weight"
    )
    previous_ids = spark.read.parquet(f"{previous}/identifiers") if previous else None
    identities = write_table(
        resolve_vehicles(union_all([links, event_identifiers]), previous_ids),
        f"{folder}/identifiers",
    )

    uid_lookup = identities.select("identifier", "vehicle_uid")
    fact_dfs = run_concurrently(
        spark,
        lambda: _rekey_contracts(tables.stored_contracts, uid_lookup, folder),
        lambda: write_table(
            lookup(events, uid_lookup, ["identifier"], "left"), f"{folder}/events"
        ).drop("identifier"),
        lambda: _get_vehicle_attributes(tables, uid_lookup),
    )
    facts = union_all([identities, *fact_dfs]).where("vehicle_uid IS NOT NULL")
    return write_table(
        summarize(facts, ["vehicle_uid"], **_survivorship_aggregates()),
        f"{folder}/vehicles",
    )


def _get_identifier_links(tables: Archive) -> DataFrame:
    """Return weighted identifier co-occurrences. Contracts get a low weight because they repeat the same typo."""
    rows = union_all(
        [
            tables.accepted_rows(REGISTER, *_KEY_COLUMNS).selectExpr(
                "*", f"{TRUSTED_WEIGHT} AS weight"
            ),
            tables.accepted_rows(CONTRACTS, *_KEY_COLUMNS).selectExpr(
                "*", "1 AS weight"
            ),
            tables.stored_contracts.selectExpr(
                *_KEY_COLUMNS, "updated_at AS modified_time", "1 AS weight"
            ),
        ]
    )
    with_identifiers = compute_once(rows, identifiers=_IDENTIFIERS_EXPR)
    return materialize(
        summarize(
            with_identifiers,
            ["identifiers"],
            weight="sum(weight)",
            last_seen="max(modified_time)",
        )
    )


def _aggregate_events(tables: Archive) -> DataFrame:
    """Count orders, loans and claims per plate and feed, with the latest event date."""
    events = union_all(
        get_current_records(tables, feed, "imm", date_column).selectExpr(
            f"{literal(feed.name)} AS feed",
            f"{_PLATE_ID_EXPR} AS identifier",
            f"{date_column} AS day",
        )
        for feed, date_column in EVENT_DATE_COLUMNS.items()
    )
    return materialize(
        summarize(
            events, ["identifier", "feed"], n_events="count(*)", last_event="max(day)"
        )
    )


def _with_vehicle_uid(
    records: DataFrame, key_columns: list[str], uid_lookup: DataFrame
) -> DataFrame:
    """Add the ``vehicle_uid`` of each record's most stable matching identifier, or null if none matches."""
    exploded = records.selectExpr(
        "*", f"posexplode_outer({_IDENTIFIERS_EXPR}) AS (position, identifier)"
    )
    joined = skew_aware_lookup(
        exploded, uid_lookup, ["identifier"], ", ".join(key_columns), "left"
    )
    return first_per_key(joined, key_columns, ["vehicle_uid IS NULL", "position"]).drop(
        "position", "identifier"
    )


def _rekey_contracts(
    stored: DataFrame, uid_lookup: DataFrame, folder: str
) -> DataFrame:
    """Write one contract per vehicle, keyed by stable vehicle ID, and return the attributes of all stored contracts."""
    resolved = _with_vehicle_uid(stored, ["doc_id"], uid_lookup)
    flagged = write_table(
        mark_superseded(resolved, "vehicle_uid", "date_fin_cp"),
        f"{folder}/moved_contracts",
    )
    value_columns = [name for name in stored.columns if name != "doc_id"]
    rekeyed = flagged.where("NOT superseded").selectExpr(
        "coalesce(vehicle_uid, doc_id) AS doc_id", *value_columns
    )
    rekeyed.write.parquet(f"{folder}/contracts")
    return flagged.selectExpr(
        "vehicle_uid", "doc_id", "client", f"{iso_date('date_fin_cp')} AS date_fin_cp"
    )


def _get_vehicle_attributes(tables: Archive, uid_lookup: DataFrame) -> DataFrame:
    """Return vehicle attributes from the current register and contract rows."""

    def read_with_file_metadata(feed: Feed, *columns: str) -> DataFrame:
        files = tables.files(feed, f"{feed is REGISTER} AS listed")
        return lookup(
            tables.current_rows(feed, *_KEY_COLUMNS, *columns), files, ["file_id"]
        )

    register = read_with_file_metadata(REGISTER, "modele", "etat_vehicule", "date_mec")
    rows = union_all(
        [register, read_with_file_metadata(CONTRACTS, "client", "date_fin_cp")]
    )
    return materialize(
        _with_vehicle_uid(rows, ["listed", "file_id", "row_no"], uid_lookup).drop(
            "vehicle_key", *_KEY_COLUMNS
        )
    )


def _survivorship_aggregates() -> dict[str, str]:
    """Return the aggregate expressions that merge a vehicle's source rows into its golden record."""

    def top_identifier_expr(prefix: str, order_by: str) -> str:
        value_expr = f"IF(identifier LIKE '{prefix}:%', substring_index(identifier, ':', -1), NULL)"
        return last_value(value_expr, f"struct({order_by}, identifier)")

    latest_plate = top_identifier_expr("imm", "last_seen, weight")
    top_weight_plate = top_identifier_expr("imm", "weight, last_seen")
    recency_order = f"struct({', '.join(NEWEST_FILE_RANK)}, row_no)"
    return {
        "vin_norm": top_identifier_expr("vin", "weight"),
        "plate": f"IF(levenshtein({latest_plate}, {top_weight_plate}, 1) >= 0, {top_weight_plate}, {latest_plate})",
        "ww_norm": top_identifier_expr("ww", "weight, last_seen"),
        "in_register": "count_if(listed) > 0",
        "is_pool": f"coalesce(sum(n_events), 0) >= {POOL_EVENT_THRESHOLD}",
        **{
            name: last_value(name, recency_order)
            for name in ("modele", "etat_vehicule", "date_mec")
        },
        "client": last_value("client", "struct(date_fin_cp, modified_time, client)"),
        "date_fin_cp": "max(date_fin_cp)",
        **{
            name: f"sum(IF(feed = {literal(feed.name)}, n_events, 0))"
            for feed, name in _COUNT_COLUMNS.items()
        },
        "last_event": "max(last_event)",
        "n_identifiers": "count(identifier)",
        "n_false_links": "sum(n_false_links)",
        "n_stored_contracts": "count(doc_id)",
    }
