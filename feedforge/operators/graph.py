"""Connected components and root finding, with an iteration count logarithmic in the graph depth.

Each iteration is checkpointed to the shared folder, so a lost executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedforge.operators.grouping import summarize
from feedforge.operators.skew import skew_aware_join, salted_join
from feedforge.session import (
    materialize,
    materialize_and_measure,
    register_modules_by_value,
)

register_modules_by_value(__name__)

# Limit on the number of edges that a task buffers in memory.
EDGES_PER_CHUNK = 2_000_000


def _label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the minimum node index in its component."""
    labels = np.arange(n_nodes)
    while not np.array_equal(src_labels := labels[src], dst_labels := labels[dst]):
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _build_star_edges(edges: pa.Table) -> pa.Table:
    """Reduce each component to a star: one edge from every other node to its minimum node, sorted by node."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["other"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("node", "other")
    )
    labels = _label_components(src, dst, len(nodes))
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.table(
        [nodes.take(non_roots), nodes.take(labels[non_roots])], schema=edges.schema
    )


def _contract_edges(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each partition's edges into stars, leaving each node at most one edge to a smaller node per chunk.

    Sorting keeps the chunks, and therefore the output, deterministic across task retries.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                star_edges = _build_star_edges(pa.Table.from_batches(chunk))
                # The last node's edges may continue in the next chunk, so carry its star edge over.
                yield from star_edges[:-1].to_batches()
                chunk = star_edges[-1:].to_batches()
        if chunk:
            yield from _build_star_edges(pa.Table.from_batches(chunk)).to_batches()

    return edges.sortWithinPartitions("node", "other").mapInArrow(
        contract_partition, edges.schema
    )


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label every non-isolated ``node`` with its ``component``, identified by the component's minimum node.

    ``edges`` must have two columns of the same type. Implements the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), with the small-star step extended
    from one node's edges to all edges in its partition. The same step also runs before the shuffle,
    where it reduces a high-degree node's edges to a few per task.
    """
    src, dst = edges.columns
    oriented = edges.where(f"{src} <> {dst}").selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS other"
    )
    while True:
        star_edges = materialize(
            _contract_edges(
                _contract_edges(oriented, chunk_size).repartition("node"), chunk_size
            )
        )
        symmetric_edges = star_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbourhoods, metrics = materialize_and_measure(
            summarize(
                symmetric_edges,
                ["node"],
                component="least(node, min(other))",
                degree="count(*)",
                settled="count_if(other < node) = 0 OR min(other) = max(other)",
            ),
            unsettled="count_if(NOT settled)",
        )
        if not metrics["unsettled"]:
            return neighbourhoods.select("node", "component")
        labels = neighbourhoods.selectExpr("node AS other", "component", "degree")
        joined = salted_join(star_edges, labels, ["other"], "degree", "node", "inner")
        oriented = joined.selectExpr("node", "component AS other")


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to find the ``root`` and ``depth`` of every ``node``.

    Both are null for a node that leads into a cycle. Pointer jumping doubles the distance covered in
    each iteration. If any unresolved node has a root, the nearest one reaches it in the next iteration,
    so once an iteration resolves no paths, all remaining paths lead into cycles.
    """
    paths = materialize(
        edges.selectExpr("node", "parent AS ancestor", "1L AS depth", "false AS ended")
    )
    prev_unresolved = None
    while True:
        next_hops = paths.selectExpr(
            "node AS ancestor", "struct(ancestor, depth, ended) AS onward"
        )
        extended = skew_aware_join(
            paths.where("NOT ended"), next_hops, ["ancestor"], "node", "left"
        ).selectExpr(
            "node",
            "coalesce(onward.ancestor, ancestor) AS ancestor",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.ended, true) AS ended",
        )
        paths, metrics = materialize_and_measure(
            paths.where("ended").union(extended), n_open="count_if(NOT ended)"
        )
        if metrics["n_open"] in (0, prev_unresolved):
            return paths.selectExpr(
                "node",
                "IF(ended, ancestor, NULL) AS root",
                "IF(ended, depth, NULL) AS depth",
            )
        prev_unresolved = metrics["n_open"]
