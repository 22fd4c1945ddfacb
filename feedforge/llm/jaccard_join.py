"""Group near-duplicate documents by the Jaccard similarity of their word shingles, using a parity sketch join.

The result is exact, barring collisions in hashes of at least 64 bits:

1. Deduplicate identical shingle sets into a single node.
2. Group the coarse sketches of all sets by cell. A set with more unique cells than its tolerance
   cannot match another set, which prunes most of a corpus.
3. Compute finer sketches for the remaining sets and apply a prefix filter, keeping only as many of
   the rarest cells as the pigeonhole principle requires. This avoids joining on boilerplate cells.
   Sets that share a prefix cell form a bucket.
4. Merge overlapping buckets into clusters. A cluster that fits in one block is verified in memory.
   Larger ones are split into blocks, each of which also includes the most central sets of its
   buckets. This connects a large group of near duplicates in linear time.
5. If a bucket in a large cluster still spans multiple components, compare the blocks that share it,
   so no edge between components is missed. Pairs within a component are never enumerated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, monotonically_increasing_id

from feedforge.llm.arrays import nest, pack, make_struct_array, split_batches, unpack
from feedforge.llm.frames import (
    ROW_KEY,
    hash_join,
    releasing_shuffles,
    temp_column_name,
    stage,
    sanitize_text,
)
from feedforge.llm.parity_sketch import ShingleSets, SketchPlan, find_spanning_edges
from feedforge.operators.graph import connected_components
from feedforge.operators.grouping import lookup, summarize, union_all
from feedforge.operators.sequences import ordered_scan, running_sum
from feedforge.operators.skew import salted_join
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# Sketch sizes, as multiples of the cell count the pigeonhole principle requires. These only affect performance.
COARSE, FINE = 1.15, 2.5
# Coarse cells are by far the largest shuffle. Bands are processed in passes so only part of it is on disk at a time.
COARSE_FILTER_PASSES = 2
# Approximate number of cells per block of sets compared in memory.
BLOCK_CELLS = 250_000
# Maximum number of 24-byte keys to broadcast when selecting texts; above this, a shuffle join is used.
MAX_BROADCAST_ROWS = 500_000

_SORT_KEY = "struct(row_key.doc_id IS NULL AS is_null, row_key)"


def _summarize_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each row's shingle count and set digest, plus the id, band and tolerance of each sketch."""

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = ShingleSets.of(batch["text"], width)
            digests = sets.digests()
            sketches = SketchPlan.needed(sets.sizes, threshold)
            row_bounds = np.arange(len(batch) + 1)
            metadata = make_struct_array(
                sketch=sketches.ids(digests),
                band=sketches.band,
                tolerance=sketches.tolerance,
            )
            sketches_by_row = nest(metadata, sketches.owner.searchsorted(row_bounds))
            columns = {
                "digest": pack(digests.ravel(), 2 * row_bounds),
                "sketches": sketches_by_row,
            }
            yield pa.record_batch(
                {"row_key": batch["row_key"], "n_shingles": sets.sizes, **columns}
            )

    key_type = texts.schema["row_key"].dataType.simpleString()
    sketches_type = "ARRAY<STRUCT<sketch: BIGINT, band: BIGINT, tolerance: BIGINT>>"
    return texts.mapInArrow(
        summarize_batches,
        f"row_key {key_type}, n_shingles BIGINT, digest BINARY, sketches {sketches_type}",
    )


def _find_candidate_nodes(
    texts: DataFrame, nodes: DataFrame, width: int, threshold: Fraction, turn: int
) -> DataFrame:
    """Return the ``node`` and first ``row_key`` of each set that may have a match in the bands of pass ``turn``."""

    def compute_coarse_cells(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = ShingleSets.of(batch["text"], width)
            sketches = SketchPlan.needed(sets.sizes, threshold)
            sketches = sketches.where(sketches.band % COARSE_FILTER_PASSES == turn)
            sketch_indices, keys = sketches.cell_keys(sets, threshold, COARSE)
            yield pa.record_batch(
                {"cell": keys, "sketch": sketches.ids(sets.digests())[sketch_indices]}
            )

    cells = texts.select("text").mapInArrow(
        compute_coarse_cells, "cell BIGINT, sketch BIGINT"
    )
    unique_cells = summarize(
        cells, ["cell"], sketch="min(sketch)", last="max(sketch)"
    ).where("sketch = last")
    unique_cell_counts = summarize(unique_cells, ["sketch"], n_own="count(*)")
    sketches = nodes.selectExpr("node", "first.row_key", "inline(sketches)").where(
        f"band % {COARSE_FILTER_PASSES} = {turn}"
    )
    candidates = sketches.join(unique_cell_counts, "sketch", "left").where(
        "coalesce(n_own, 0) <= tolerance"
    )
    return stage(candidates.select("node", "row_key"), "suspects")


def _compute_node_shingles(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute the ``shingles`` of each candidate ``node`` from the text of its first row."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = ShingleSets.of(batch["text"], width)
            yield pa.record_batch(
                {"node": batch["node"], "shingles": pack(sets.hashes, sets.bounds)}
            )

    candidates = (
        broadcast(candidates)
        if candidates.count() <= MAX_BROADCAST_ROWS
        else candidates
    )
    candidate_texts = (
        texts.join(candidates, "row_key").select("node", "text").distinct()
    )
    return candidate_texts.mapInArrow(compute_shingles, "node BIGINT, shingles BINARY")


def _select_prefix_cells(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Select the shared cells among the ``tolerance + 1`` rarest cells of each fine sketch.

    Any two sets that meet the threshold have at least one of these cells in common.
    """

    def compute_fine_cells(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "shingles"):
            sets = ShingleSets(*unpack(batch["shingles"], "u8"))
            sketches = SketchPlan.needed(sets.sizes, threshold)
            sketch_indices, keys = sketches.cell_keys(sets, threshold, FINE)
            metadata = {
                "band": sketches.band,
                "tolerance": sketches.tolerance,
                "n_cells": np.bincount(sketch_indices),
            }
            rows = pa.record_batch(
                {"node": batch["node"].take(sketches.owner), **metadata}
            ).take(sketch_indices)
            yield rows.append_column("cell", pa.array(keys))

    cells = shingles.mapInArrow(
        compute_fine_cells,
        "node BIGINT, band BIGINT, tolerance BIGINT, n_cells BIGINT, cell BIGINT",
    )
    shared_cells = stage(
        summarize(cells, ["cell"], n_sets="count(*)").where("n_sets > 1"),
        "shared-cells",
    )
    ranked = salted_join(
        cells, shared_cells, ["cell"], "n_sets", "node", "inner"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY node, band ORDER BY n_sets DESC, cell) AS commonness",
        "float(sum(ln(n_sets)) OVER (PARTITION BY node, band) / n_cells) AS centrality",
    )
    return ranked.where("commonness >= n_cells - tolerance").select(
        "cell", "node", "n_cells", "centrality"
    )


def _filter_mixed_buckets(kept: DataFrame) -> DataFrame:
    """Keep rows in buckets that span multiple components, adding each bucket's most central set as ``leader``."""
    buckets = summarize(
        kept,
        ["cell"],
        n_sets="count(*)",
        leader="max(struct(centrality, node, component))",
        is_mixed="min(component) <> max(component)",
    )
    mixed_buckets = stage(buckets.where("is_mixed").drop("is_mixed"), "buckets")
    return salted_join(kept, mixed_buckets, ["cell"], "n_sets", "node", "inner")


def _collect_node_leaders(mixed_buckets: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, ``weight``, bucket ``leaders`` and most central ``leader``."""
    agg_exprs = {"leader": "max(leader).node", "leaders": "collect_set(leader.node)"}
    return summarize(
        mixed_buckets, ["node", "component"], **agg_exprs, weight="max(n_cells) + 64"
    )


def _blocks(
    node_leaders: DataFrame, clusters: DataFrame, block_cells: int
) -> DataFrame:
    """Split each ``cluster`` into blocks of about ``block_cells`` cells, colocating nodes by leader and component."""
    members = node_leaders.drop("leaders").join(clusters, "node")
    running_totals = ordered_scan(
        members,
        ["cluster"],
        ["leader", "component", "node"],
        filled=running_sum("weight"),
    )
    numbered = running_totals.selectExpr(
        "*", f"(filled - weight) DIV {block_cells} AS number"
    ).drop("filled", "weight")
    return stage(
        numbered.selectExpr("*", "xxhash64(cluster, number) AS block"), "blocks"
    )


def _build_candidate_tiles(mixed_buckets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build a ``tile`` of one or two ``block`` rows for each block pair with different components in a bucket.

    At least one of those components differs from the leader's, so blocks of the dominant component
    are not paired with each other.
    """
    bucket_blocks = summarize(
        lookup(mixed_buckets, blocks.select("node", "block"), ["node"]),
        ["cell", "block"],
        sole="IF(min(component) = max(component), min(component), NULL)",
        has_outsider="bool_or(component <> leader.component)",
    )
    bucket_blocks = stage(bucket_blocks, "bucket-blocks")
    other_component_blocks = bucket_blocks.where("has_outsider").selectExpr(
        "cell", "block AS other", "sole AS other_sole"
    )
    candidate_pairs = lookup(bucket_blocks, other_component_blocks, ["cell"]).where(
        "(sole = other_sole) IS NOT TRUE"
    )
    unique_pairs = candidate_pairs.selectExpr(
        "least(block, other) AS a", "greatest(block, other) AS b"
    ).distinct()
    return unique_pairs.selectExpr(
        "xxhash64(a, b) AS tile", "explode(array_distinct(array(a, b))) AS block"
    )


def _verify_candidate_edges(
    tiles: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare the sets in each ``tile`` and return spanning edges between components with matching sets."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("n_bytes", "ascending"), ("node", "ascending")])
        sets = ShingleSets(*unpack(tile["shingles"].combine_chunks(), "u8"))
        edges = np.array(
            list(find_spanning_edges(sets, tile["component"].to_numpy(), threshold)),
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    tile_shingles = lookup(tiles, shingles, ["node"]).selectExpr(
        "*", "octet_length(shingles) AS n_bytes"
    )
    return stage(
        tile_shingles.groupBy("tile").applyInArrow(verify_tile, "a BIGINT, b BIGINT"),
        "links",
    )


def _find_connected_components(
    shingles: DataFrame, threshold: Fraction, block_cells: int
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has at least one near duplicate."""
    prefix_cells = stage(_select_prefix_cells(shingles, threshold), "rarest-cells")
    node_leaders = stage(
        _collect_node_leaders(
            _filter_mixed_buckets(prefix_cells.selectExpr("*", "node AS component"))
        ),
        "followers",
    )
    clusters = connected_components(
        node_leaders.selectExpr("node", "explode(leaders) AS leader")
    ).toDF("node", "cluster")
    blocks = _blocks(node_leaders, clusters, block_cells)
    tiles = blocks.selectExpr(
        "block AS tile", "explode(array(node, leader)) AS node"
    ).distinct()
    components = connected_components(
        _verify_candidate_edges(
            tiles.selectExpr("*", "node AS component"), shingles, threshold
        )
    )

    overflow_blocks = blocks.where("number > 0")
    if overflow_blocks.isEmpty():
        return components
    large_clusters = summarize(overflow_blocks, ["cluster"], n_sets="count(*)")
    unresolved = salted_join(
        blocks, large_clusters, ["cluster"], "n_sets", "node", "left_semi"
    ).select("node")
    labels = unresolved.join(components, "node", "left").selectExpr(
        "node", "coalesce(component, node) AS component"
    )
    mixed_buckets = stage(
        _filter_mixed_buckets(
            stage(prefix_cells.join(labels, "node"), "unsettled-cells")
        ),
        "mixed-buckets",
    )
    if mixed_buckets.isEmpty():
        return components
    blocks = _blocks(_collect_node_leaders(mixed_buckets), clusters, block_cells)
    tiles = lookup(
        blocks, _build_candidate_tiles(mixed_buckets, blocks), ["block"]
    ).select("tile", "node", "component")
    new_edges = _verify_candidate_edges(tiles, shingles, threshold)
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def _assign_duplicate_groups(
    docs: DataFrame, width: int, similarity: float, block_cells: int
) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles``, ``leader`` (canonical row key) and ``component_size``."""
    threshold = Fraction(similarity).limit_denominator(10_000)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and similarity above 0 and at most 1"
        )
    texts = docs.selectExpr(f"{ROW_KEY} AS row_key", f"{sanitize_text()} AS text")
    with releasing_shuffles(docs.sparkSession):
        summaries = stage(
            _summarize_shingle_sets(texts, width, threshold), "shingle-sets"
        )
        non_empty_docs = summaries.where("n_shingles > 0")
        distinct_sets = summarize(
            non_empty_docs,
            ["digest"],
            first=f"min({_SORT_KEY})",
            n_rows="count(*)",
            sketches="first(sketches)",
        )
        nodes = stage(
            distinct_sets.withColumn("node", monotonically_increasing_id()),
            "distinct-sets",
        )
        candidates = union_all(
            _find_candidate_nodes(texts, nodes, width, threshold, turn)
            for turn in range(COARSE_FILTER_PASSES)
        )
        components = _find_connected_components(
            stage(_compute_node_shingles(texts, candidates, width), "shingles"),
            threshold,
            block_cells,
        )

        labeled_nodes = nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        groups = summarize(
            labeled_nodes,
            ["component"],
            leader="min(first).row_key",
            component_size="sum(n_rows)",
            n_sets="count(*)",
        )
        group_lookup = salted_join(
            labeled_nodes,
            stage(groups, "groups"),
            ["component"],
            "n_sets",
            "node",
            "inner",
        )
        group_lookup = stage(
            group_lookup.select("digest", "n_rows", "leader", "component_size"),
            "grouped-sets",
        )
        grouped_docs = salted_join(
            non_empty_docs, group_lookup, ["digest"], "n_rows", "row_key", "inner"
        )
    empty_docs = summaries.where("n_shingles = 0").selectExpr(
        "row_key", "n_shingles", "row_key AS leader", "1L AS component_size"
    )
    return grouped_docs.select(empty_docs.columns).union(empty_docs)


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``similarity``.

    Words are delimited by ASCII whitespace, and A-Z is lowercased. Texts are never truncated. A text
    with fewer than ``width`` words forms a single shingle. Null texts and texts without words have no
    shingles and never match. Every row counts as a document, even if its id is null or duplicated.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input yields empty output.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
        connected component, including its own; null only if all ids are null) and ``component_size``.
    """
    assignments = _assign_duplicate_groups(docs, width, similarity, block_cells)
    return assignments.selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by ``find_near_duplicate_groups``.

    Ties are broken by the lowest text hash, then arbitrarily among rows with the same id and text.
    Rows without words form singleton groups and are all kept.
    """
    assignments = _assign_duplicate_groups(docs, width, similarity, BLOCK_CELLS).where(
        "component_size > 1"
    )
    duplicate_keys = summarize(
        assignments, ["row_key"], leads="bool_or(row_key = leader)", n_rows="count(*)"
    )
    join_key = temp_column_name()
    duplicate_keys = stage(
        duplicate_keys.where("NOT leads OR n_rows > 1").selectExpr(
            f"row_key AS {join_key}", "leads"
        ),
        "duplicates",
    )
    keyed = docs.withColumn(join_key, expr(ROW_KEY))
    deduplicated = hash_join(keyed, duplicate_keys, [join_key], "left_anti")
    repeated_leaders = duplicate_keys.where("leads")
    if not repeated_leaders.isEmpty():
        deduplicated = deduplicated.union(
            keyed.join(repeated_leaders, join_key, "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return deduplicated.drop(join_key)
