"""Set similarity search using MinHash LSH banding (Broder, 1997) and Theta sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedforge.functions import multiset_fingerprint
from feedforge.operators.conform import compute_once
from feedforge.operators.grouping import lookup, summarize
from feedforge.operators.skew import salted_lookup
from feedforge.session import materialize

# Two sets collide in at least one band with probability 99.9% at similarity 0.8, and under 2% at 0.3.
LSH_BANDS = 24
HASHES_PER_BAND = 6
# A sketch is exact up to 2 ** SKETCH_LOG_SIZE members, and accurate to about 2% beyond that.
SKETCH_LOG_SIZE = 11
# Pair generation for a large bucket or group of identical sets is split into tiles of about this many owners.
OWNERS_PER_TILE = 256


def find_similar_sets(
    df: DataFrame, owner_column: str, member_column: str, threshold: float
) -> DataFrame:
    """Return owner pairs ``a`` < ``b`` whose sets have an estimated Jaccard ``similarity`` of at least ``threshold``.

    Owners of identical sets are always paired, and are deduplicated to one representative for the search.
    Other sets are compared only if they share a band, and only in the first shared band. No set is ever collected.
    """
    members = materialize(
        df.selectExpr(f"{owner_column} AS owner", f"{member_column} AS member")
        .dropna()
        .distinct()
    )
    sketches = materialize(
        summarize(
            members,
            ["owner"],
            content=multiset_fingerprint(
                "array(xxhash64(member), xxhash64(1, member))"
            ),
            sketch=f"theta_sketch_agg(xxhash64(member), {SKETCH_LOG_SIZE})",
        )
    )
    groups = summarize(
        sketches,
        ["content"],
        leader="min(owner)",
        n_tiles=f"ceil(count(*) / {OWNERS_PER_TILE})",
    )
    owner_groups = materialize(lookup(sketches, groups, ["content"]))
    representatives = owner_groups.where("owner = leader")

    candidate_pairs = _find_candidate_pairs(
        lookup(members, representatives.select("owner"), ["owner"], "left_semi")
    )
    with_sketch_a = lookup(
        candidate_pairs,
        representatives.selectExpr("owner AS a", "sketch AS sketch_a"),
        ["a"],
    )
    with_sketches = lookup(
        with_sketch_a,
        representatives.selectExpr("owner AS b", "sketch AS sketch_b", "n_tiles"),
        ["b"],
    )
    intersection_size = "theta_sketch_estimate(theta_intersection(sketch_a, sketch_b))"
    union_size = (
        f"theta_sketch_estimate(theta_union(sketch_a, sketch_b, {SKETCH_LOG_SIZE + 2}))"
    )
    scored_pairs = compute_once(
        with_sketches, similarity=f"{intersection_size} / {union_size}"
    ).select("a", "b", "n_tiles", "similarity")

    exact_matches = (
        owner_groups.where("owner <> leader")
        .selectExpr("leader AS a", "leader AS b", "n_tiles", "1D")
        .distinct()
    )
    return _expand_to_all_owners(
        scored_pairs.where(f"similarity >= {threshold}").union(exact_matches),
        owner_groups,
    )


def _find_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct owner pairs ``a`` < ``b`` that share a band, splitting large buckets across tasks."""
    minhash_exprs = ", ".join(
        f"min(xxhash64(band, {i}, hashed))" for i in range(HASHES_PER_BAND)
    )
    banded = members.selectExpr(
        "owner",
        "xxhash64(member) AS hashed",
        f"explode(sequence(0, {LSH_BANDS - 1})) AS band",
    )
    buckets = summarize(banded, ["owner", "band"], bucket=f"xxhash64({minhash_exprs})")
    signatures = summarize(
        buckets,
        ["owner"],
        bands="sort_array(collect_list(struct(band, bucket))).bucket",
    )
    bucket_entries = materialize(signatures).selectExpr(
        "*", "posexplode(bands) AS (band, bucket)"
    )
    join_keys = ["band", "bucket", "tile"]
    bucket_sizes = summarize(bucket_entries, join_keys[:2], n_owners="count(*)").where(
        "n_owners > 1"
    )
    collisions = salted_lookup(
        bucket_entries, bucket_sizes, join_keys[:2], "n_owners", "owner", "inner"
    )

    def build_join_side(alias: str, tile_expr: str) -> DataFrame:
        aliased = collisions.selectExpr(
            *join_keys[:2],
            f"owner AS {alias}",
            f"bands AS bands_{alias}",
            f"{tile_expr} AS tile",
        )
        return aliased.repartition(_get_num_partitions(members), *join_keys)

    n_tiles = f"ceil(n_owners / {OWNERS_PER_TILE})"
    pairs = build_join_side("a", f"pmod(xxhash64(owner), {n_tiles})").join(
        build_join_side("b", f"explode(sequence(0, {n_tiles} - 1))"), join_keys
    )
    shares_earlier_band = (
        "arrays_overlap(slice(bands_a, 1, band), slice(bands_b, 1, band))"
    )
    return pairs.where(f"a < b AND NOT {shares_earlier_band}").select("a", "b")


def _get_num_partitions(df: DataFrame) -> int:
    """Return a fixed partition count for pair generation, whose fan-out makes input size a poor guide."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _expand_to_all_owners(pairs: DataFrame, owner_groups: DataFrame) -> DataFrame:
    """Expand each pair of representatives to all owners in their groups, splitting large groups across tasks."""
    left_owners = lookup(
        owner_groups.selectExpr("leader AS a", "owner AS one"), pairs, ["a"]
    )
    left_tiled = left_owners.selectExpr(
        "*", "pmod(xxhash64(one), n_tiles) AS tile"
    ).repartition(_get_num_partitions(pairs), "b", "tile")
    right_tiled = owner_groups.selectExpr(
        "leader AS b", "owner AS other", "explode(sequence(0, n_tiles - 1)) AS tile"
    )
    return (
        left_tiled.join(right_tiled, ["b", "tile"])
        .where("a <> b OR one < other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", "similarity")
    )
