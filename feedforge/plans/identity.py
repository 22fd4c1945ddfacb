"""Entity resolution for vehicles, linking their plates, VINs and provisional plates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import CONTRACTS, IDENTIFIERS, REGISTER
from feedforge.operators.edits import find_one_edit_neighbours
from feedforge.operators.graph import connected_components
from feedforge.operators.grouping import last_per_key, lookup, summarize, union_all
from feedforge.operators.skew import skew_aware_join, skew_aware_lookup, salted_lookup
from feedforge.session import resolve_job_folder, materialize, write_table
from feedforge.sources.archive import Archive

# A plate below this weight that is not linked to a VIN may be a typo.
TRUSTED_WEIGHT = 10
# An identifier is a placeholder if, for some identifier type, no co-occurring value has this share of the weight.
DOMINANT_SHARE = 0.25
# A lower-weight value within this edit distance of the top co-occurring value counts as a typo of it.
MAX_EDIT_DISTANCE = 2

_IDENTIFIER_PRIORITY_EXPR = (
    "array_position(array('ww', 'imm', 'vin'), substring_index(identifier, ':', 1))"
)


def vehicle_identity_resolution(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Write a cross-reference of all identifiers linked directly or transitively by register and contract rows.

    Links are not validated, so a group with more than one VIN indicates a false link.
    """
    tables = Archive(spark, archive)
    prefixed_ids = ", ".join(f"concat('{name}:', {name}_norm)" for name in IDENTIFIERS)
    rows = union_all(
        tables.accepted_rows(feed, *feed.identifier_keys)
        for feed in (REGISTER, CONTRACTS)
    )
    raw_edges = rows.selectExpr(
        f"explode(array_compact(array({prefixed_ids}))) AS node",
        f"coalesce({prefixed_ids}) AS other",
    )
    edges = materialize(raw_edges.distinct())
    members = (
        edges.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
    )
    members = members.selectExpr(
        "node AS identifier", "coalesce(component, node) AS group_id"
    )
    groups = summarize(
        members,
        ["group_id"],
        n_identifiers="count(*)",
        n_vins="count_if(identifier LIKE 'vin:%')",
    )
    resolved = salted_lookup(
        members, groups, ["group_id"], "n_identifiers", "identifier"
    )
    return write_table(
        resolved.select("identifier", *groups.columns),
        resolve_job_folder(spark, "cross-reference", output),
    )


def resolve_vehicles(
    observations: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Assign each trusted ``identifier`` the ``vehicle_uid`` of one physical vehicle.

    Each identifier keeps only its strongest anchor link, so a provisional plate copied onto another
    vehicle's contract does not merge the two vehicles. Discarded links are counted in ``n_false_links``.

    Args:
        observations: Each combination of ``identifiers`` seen on one row, most stable first, with its ``weight``
            and ``last_seen`` time. Orders, loans and claims contribute weight but have no ``last_seen``.
        previous: An earlier result. A vehicle keeps its existing UID, even if it has since gained a more
            stable identifier.
    """
    best_links = last_per_key(
        _votes(observations),
        ["identifier"],
        ["anchor <> identifier", "weight", "last_seen", "anchor"],
        weight="sum(weight)",
        last_seen="max(last_seen)",
        n_false_links="greatest(count_if(anchor <> identifier) - 1, 0)",
    )
    best_links = materialize(best_links)
    # The longest path is provisional plate -> plate -> VIN, so one self-join reaches the root.
    anchor_roots = best_links.selectExpr("identifier AS anchor", "anchor AS root")
    identifier_roots = skew_aware_join(
        best_links, anchor_roots, ["anchor"], "identifier"
    )
    resolved = _assign_vehicle_uids(
        _correct_plate_typos(materialize(identifier_roots)), previous
    )
    return resolved.select(
        "vehicle_uid", "identifier", "weight", "last_seen", "n_false_links"
    )


def _find_placeholder_identifiers(occurrences: DataFrame) -> DataFrame:
    """Return each ``identifier`` with no dominant co-occurring value of some type, even after merging typos."""
    pairs = occurrences.selectExpr(
        "identifier", "weight", "explode(identifiers) AS partner"
    ).where("partner <> identifier")
    typed_pairs = pairs.selectExpr("*", "left(partner, 2) AS kind")
    keys = ["identifier", "kind"]
    pair_weights = materialize(
        summarize(typed_pairs, [*keys, "partner"], weight="sum(weight)")
    )
    weight_stats = summarize(
        pair_weights,
        keys,
        main="max(struct(weight, partner))",
        total="sum(weight)",
        n="count(*)",
    )
    candidates = weight_stats.where(f"main.weight < {DOMINANT_SHARE} * total")
    candidate_pairs = salted_lookup(
        pair_weights, candidates, keys, "n", "partner", "inner"
    )
    is_typo = f"weight < main.weight AND levenshtein(partner, main.partner, {MAX_EDIT_DISTANCE}) >= 0"
    shares = summarize(
        candidate_pairs,
        keys,
        share=f"sum(IF(partner = main.partner OR {is_typo}, weight, 0)) / max(total)",
    )
    return shares.where(f"share < {DOMINANT_SHARE}").select("identifier").distinct()


def _votes(observations: DataFrame) -> DataFrame:
    """Sum link weights per ``identifier`` and ``anchor``, the most stable trusted identifier in an observation."""
    occurrences = observations.selectExpr(
        "*", "posexplode(identifiers) AS (position, identifier)"
    )
    with_anchor = skew_aware_lookup(
        occurrences,
        _find_placeholder_identifiers(occurrences),
        ["identifier"],
        "identifiers",
        "left_anti",
    ).selectExpr(
        "*",
        "first(identifier) OVER (PARTITION BY identifiers ORDER BY position) AS anchor",
    )
    return summarize(
        with_anchor,
        ["identifier", "anchor"],
        weight="sum(weight)",
        last_seen="max(last_seen)",
    )


def _correct_plate_typos(identifier_roots: DataFrame) -> DataFrame:
    """Reassign each suspect plate if exactly one vehicle has a trusted plate at edit distance 1.

    If several vehicles match, a plate that appears only in orders, loans or claims is dropped.
    """
    plates = identifier_roots.where("identifier LIKE 'imm:%'")
    suspect_plates = plates.where(f"root = identifier AND weight < {TRUSTED_WEIGHT}")
    trusted_plates = plates.where(f"root <> identifier OR weight >= {TRUSTED_WEIGHT}")
    fuzzy_matches = find_one_edit_neighbours(
        suspect_plates, trusted_plates, "identifier"
    ).withColumnRenamed("identifier", "root")
    candidate_vehicles = fuzzy_matches.join(
        trusted_plates.selectExpr("identifier AS neighbour", "root AS owner"),
        "neighbour",
    )
    corrections = summarize(
        candidate_vehicles,
        ["root"],
        meant="IF(min(owner) = max(owner), min(owner), NULL)",
        n_near="count(*)",
    )
    has_vehicle = "n_near IS NULL OR meant IS NOT NULL OR last_seen IS NOT NULL"
    with_corrections = lookup(identifier_roots, corrections, ["root"], "left").where(
        has_vehicle
    )
    return with_corrections.selectExpr(
        "identifier",
        "weight",
        "last_seen",
        "n_false_links",
        "coalesce(meant, root) AS root",
    )


def _assign_vehicle_uids(
    identifier_roots: DataFrame, previous: DataFrame | None
) -> DataFrame:
    """Add ``vehicle_uid``. An existing UID stays with its most stable identifier and goes to at most one vehicle."""
    new_uid_expr = "concat('veh-', md5(root))"
    if previous is None:
        return identifier_roots.selectExpr("*", f"{new_uid_expr} AS vehicle_uid")
    identifier_roots = materialize(identifier_roots)
    rank_exprs = [_IDENTIFIER_PRIORITY_EXPR, "weight", "identifier"]
    candidate_uids = identifier_roots.join(
        previous.select("identifier", "vehicle_uid"), "identifier"
    )
    inherited_uids = last_per_key(
        last_per_key(candidate_uids, ["vehicle_uid"], rank_exprs), ["root"], rank_exprs
    )
    with_inherited_uid = lookup(
        identifier_roots,
        inherited_uids.selectExpr("root", "vehicle_uid AS inherited"),
        ["root"],
        "left",
    )
    return with_inherited_uid.selectExpr(
        "*", f"coalesce(inherited, {new_uid_expr}) AS vehicle_uid"
    )
