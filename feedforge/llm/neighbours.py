"""Approximate nearest neighbour search by inner product, using random-projection forests.

A shared routing tree (the trunk) partitions the vectors into regions of about one shard each. Regions
skewed by dense clusters or duplicates are hash-partitioned into several shards. Each shard has its own forest.
Queries are shuffled only to the shards of their nearest regions, in blocks of bounded size. The routing
radius and the number of leaves to probe are calibrated against brute-force search at index build time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, desc

from feedforge.llm.frames import releasing_shuffles, share, stage
from feedforge.llm.projection_forest import Forest, RoutingTree
from feedforge.operators.grouping import summarize, union_all
from feedforge.session import resolve_job_folder, register_modules_by_value

register_modules_by_value(__name__)

# Target sizes of a shard, a query block and the sample, in vector components (rows x dimensions).
SHARD_COMPONENTS = 1 << 20
BLOCK_COMPONENTS = 1 << 20
SAMPLE_COMPONENTS = 1 << 21
# Number of sampled vectors used as queries to calibrate the search parameters.
CALIBRATION_QUERIES = 256
# Queries run in multiple passes to cap the replicated query rows per shuffle at this multiple of the larger table's rows.
MAX_FAN_OUT = 2

# Fraction of the allowed recall loss that may come from regions that are not probed.
_ROUTING_MISS_SHARE = 0.25
_SHARD_SCHEMA = "region BIGINT, part BIGINT, n_rows BIGINT, forest BINARY"
_HITS_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class ForestIndex:
    """A sharded nearest neighbour index written by ``build_index``.

    Attributes:
        shards: One row per (``region``, ``part``), with its serialized ``forest`` and ``n_rows``.
        trunk: Routing tree that maps a vector to its region and to nearby regions.
        radius: Maximum distance from a query at which regions are probed.
        n_leaves: Number of leaves to probe per shard, or None for all.
    """

    shards: DataFrame
    trunk: RoutingTree
    radius: float = math.inf
    n_leaves: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ForestIndex:
        trunk, radius, n_leaves = spark.read.parquet(f"{path}/trunk").first()
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"),
            RoutingTree.from_bytes(trunk),
            radius,
            n_leaves,
        )

    def rows_by_region(self) -> np.ndarray:
        counts = summarize(self.shards, ["region"], n_rows="sum(n_rows)").toArrow()
        return np.bincount(
            counts["region"].to_numpy(),
            counts["n_rows"].to_numpy(),
            self.trunk.n_regions,
        )


def _usable(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero vector whose components are all finite."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    typed = rows.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return typed.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )


def _deduplicate_vectors(rows: DataFrame, n_dimensions: int) -> DataFrame:
    return summarize(
        _usable(rows).where(f"size(embedding) = {n_dimensions}"),
        ["vec_id"],
        embedding="min(embedding)",
    )


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    components = vectors.flatten().to_numpy().astype(np.float64)
    return components.reshape(len(vectors), len(components) // max(len(vectors), 1))


def _as_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), _as_matrix(rows["embedding"].combine_chunks())


def _deserialize_forests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Forest]]:
    for batch in batches:
        for region, serialized in zip(batch["region"], batch["forest"]):
            yield region.as_py(), Forest.from_bytes(serialized.as_py())


def _search_shard(
    forest: Forest, ids: np.ndarray, queries: np.ndarray, k: int, n_leaves: int | None
) -> pa.RecordBatch:
    rerank_args = zip(ids, queries, forest.candidates(queries, n_leaves, k + 1))
    hit_ids, scores = zip(*(forest.rerank(*args, k) for args in rerank_args))
    query_ids = np.repeat(ids, list(map(len, hit_ids)))
    return pa.record_batch(
        [query_ids, np.concatenate(hit_ids), np.concatenate(scores)],
        schema=_HITS_ARROW_SCHEMA,
    )


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return found.selectExpr("query_id", rank, "vec_id", "score").where(f"rank <= {k}")


def _build_shards(
    rows: DataFrame,
    trunk: RoutingTree,
    shard_rows: int,
    n_trees: int,
    leaf_size: int,
    seed: int,
) -> DataFrame:
    """Build one forest per shard. The region table is safe to broadcast because the sample bounds its size."""

    def build_forest(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        forest = Forest.grow(*_as_arrays(shard), n_trees, leaf_size, seed)
        return pa.table(
            {
                "region": key[:1],
                "part": key[1:],
                "n_rows": [len(shard)],
                "forest": [forest.to_bytes()],
            }
        )

    def assign_regions(vectors: pa.Array) -> pa.Array:
        return pa.array(trunk.region_of(_as_matrix(vectors)))

    routed = stage(
        rows.withColumn("region", arrow_udf(assign_regions, "BIGINT")("embedding")),
        "placed-vectors",
    )
    regions = summarize(routed, ["region"], n_parts=f"ceil(count(*) / {shard_rows})")
    sharded = routed.join(broadcast(regions), "region").selectExpr(
        "*", "pmod(xxhash64(vec_id), n_parts) AS part"
    )
    return sharded.groupBy("region", "part").applyInArrow(build_forest, _SHARD_SCHEMA)


def _measure_search_costs(
    index: ForestIndex, ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the radius and leaf count needed to find each true neighbour. Query ``ids`` must be sorted ascending."""
    trunk = index.trunk

    def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(forest, ids, queries, k, None)
            for _, forest in _deserialize_forests(batches)
        )

    exact_hits = _select_top_k(
        index.shards.mapInArrow(search_exact, _HITS_SCHEMA), k
    ).toArrow()
    query_idx = np.searchsorted(ids, exact_hits["query_id"].to_numpy())
    neighbour_ids = exact_hits["vec_id"].to_numpy()

    def measure_costs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region, forest in _deserialize_forests(batches):
            in_shard = np.isin(neighbour_ids, forest.ids)
            probe_orders = trunk.regions_near(queries[query_idx[in_shard]])
            radii = [
                next(distance for distance, candidate in order if candidate == region)
                for order in probe_orders
            ]
            n_leaves = forest.leaves_needed(
                queries, query_idx[in_shard], neighbour_ids[in_shard]
            )
            yield pa.record_batch(
                {"radius": np.array(radii, np.float64), "n_leaves": n_leaves}
            )

    costs = index.shards.mapInArrow(
        measure_costs, "radius DOUBLE, n_leaves BIGINT"
    ).toArrow()
    return costs["radius"].to_numpy(), costs["n_leaves"].to_numpy()


def _calibrate_search_params(
    index: ForestIndex, sample: pa.Table, k: int, recall: float
) -> tuple[float, int | None]:
    """Return the smallest radius and leaf count that reach the target recall on distinct sample queries."""
    ids, vectors = _as_arrays(sample)
    if len(ids) < 2:
        return math.inf, None
    query_idx = np.sort(np.unique(vectors, axis=0, return_index=True)[1])[
        :CALIBRATION_QUERIES
    ]
    query_idx = query_idx[np.argsort(ids[query_idx])]
    radii, leaf_counts = _measure_search_costs(
        index, ids[query_idx], vectors[query_idx], k
    )
    radius = np.quantile(
        radii, 1 - _ROUTING_MISS_SHARE * (1 - recall), method="inverted_cdf"
    )
    return float(radius), int(
        np.sort(leaf_counts[radii <= radius])[math.ceil(recall * len(leaf_counts)) - 1]
    )


def build_index(
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    n_trees: int = 48,
    leaf_size: int = 48,
    shard_components: int = SHARD_COMPONENTS,
    sample_components: int = SAMPLE_COMPONENTS,
    seed: int = 0,
    output: str | None = None,
) -> ForestIndex:
    """Build an index of every valid ``embedding``, keyed by ``vec_id``.

    Rows are dropped if the id is null, or if the vector is null, zero, has a non-finite component or differs
    from the most common dimension. Duplicate ids keep their smallest vector. Other columns are ignored.

    Args:
        vectors: The rows to index.
        k: Number of neighbours that searches are tuned for.
        recall: Target recall against brute-force search, measured on the calibration queries.
        n_trees: Number of trees per forest.
        leaf_size: Maximum number of distinct vectors per leaf; at least 2.
        shard_components: Approximate maximum shard size, in rows times dimensions.
        sample_components: The same limit for the sample, which is drawn by id hash and used for the routing
            tree and the calibration queries. There is at most one region per eight sampled vectors.
        seed: Random seed for the projection directions and the sample.
        output: New directory to write the index to. Load it with ``ForestIndex.open``.
    """
    if k < 1 or leaf_size < 2 or not 0 < recall <= 1:
        raise ValueError(
            "k must be at least 1, leaf_size at least 2, and recall above 0 and at most 1"
        )
    spark = vectors.sparkSession
    dimension_counts = summarize(
        _usable(vectors).selectExpr("size(embedding) AS length"),
        ["length"],
        n_rows="count(*)",
    )
    n_dimensions, n_rows = dimension_counts.orderBy(
        desc("n_rows"), "length"
    ).first() or (1, 0)
    shard_rows, sample_rows = (
        max(size // n_dimensions, 1) for size in (shard_components, sample_components)
    )

    bucket = f"pmod(xxhash64(bigint(vec_id), {seed}), {max(n_rows, sample_rows)})"
    sampled = _deduplicate_vectors(
        vectors.where(f"{bucket} < {sample_rows}"), n_dimensions
    ).selectExpr("*", f"{bucket} AS lot")
    sample = sampled.toArrow().sort_by([("lot", "ascending"), ("vec_id", "ascending")])
    trunk = RoutingTree.grow(
        _as_arrays(sample)[1].reshape(-1, n_dimensions), n_rows // shard_rows + 1, seed
    )

    path = resolve_job_folder(spark, "forest-index", output)
    built_shards = _build_shards(
        _deduplicate_vectors(vectors, n_dimensions),
        trunk,
        shard_rows,
        n_trees,
        leaf_size,
        seed + 1,
    )
    # Write one file per shard so that a reader only loads the forests its task needs.
    built_shards.write.option("maxRecordsPerFile", 1).parquet(
        f"{path}/shards", compression="zstd"
    )
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    radius, n_leaves = _calibrate_search_params(
        ForestIndex(shards, trunk), sample, k, recall
    )
    # Probe at least the query's own leaf in every tree.
    n_leaves = n_leaves and max(n_leaves, n_trees)
    metadata = pa.table(
        {
            "trunk": [trunk.to_bytes()],
            "radius": [radius],
            "n_leaves": pa.array([n_leaves], pa.int64()),
        }
    )
    spark.createDataFrame(metadata).write.parquet(f"{path}/trunk")
    return ForestIndex(shards, trunk, radius, n_leaves)


def _select_probe_regions(index: ForestIndex, k: int) -> Column:
    """Select the regions within the search radius of ``embedding``, expanding until they hold more than ``k`` rows."""
    get_routing_state = share(
        index.shards.sparkSession, (index.trunk, index.radius, index.rows_by_region())
    )

    def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trunk, radius, n_rows = get_routing_state()
        for queries in batches:
            yield pa.array(
                trunk.route(_as_matrix(queries), radius, n_rows, k + 1),
                pa.list_(pa.int64()),
            )

    return arrow_udf(route_queries, "ARRAY<BIGINT>")("embedding")


def _search_regions(
    index: ForestIndex, probes: DataFrame, regions: DataFrame, k: int
) -> DataFrame:
    """Cogroup each of a region's ``n_blocks`` query blocks with each of its ``n_parts`` shards and search them."""
    n_leaves = index.n_leaves

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _HITS_ARROW_SCHEMA.empty_table()
        return pa.table(
            _search_shard(
                Forest.from_bytes(shard["forest"][0].as_py()),
                *_as_arrays(block),
                k,
                n_leaves,
            )
        )

    shards = index.shards.join(broadcast(regions), "region").selectExpr(
        "region", "part", "explode(sequence(0L, n_blocks - 1)) AS block", "forest"
    )
    key_exprs = (
        "explode(sequence(0L, n_parts - 1)) AS part",
        "pmod(xxhash64(vec_id, region), n_blocks) AS block",
    )
    blocks = probes.join(broadcast(regions), "region").selectExpr(
        "region", *key_exprs, "vec_id", "embedding"
    )
    keys = ["region", "part", "block"]
    return _select_top_k(
        shards.groupBy(keys)
        .cogroup(blocks.groupBy(keys))
        .applyInArrow(search_block, _HITS_SCHEMA),
        k,
    )


def find_nearest_neighbours(
    index: ForestIndex,
    queries: DataFrame,
    k: int = 20,
    exhaustive: bool = False,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours by inner product, excluding the row with its own id.

    ``queries`` has the same columns as the indexed rows and is filtered and deduplicated the same way. Ties go
    to the smaller ``vec_id``. If there are fewer than ``k`` other rows, all are returned. An empty index or
    query set gives an empty result. Set ``exhaustive`` to run a brute-force search instead of using the trees.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact inner product in double precision.
    """
    index = ForestIndex(index.shards, index.trunk) if exhaustive else index
    n_dimensions = index.trunk.directions.shape[2]
    routed = stage(
        _deduplicate_vectors(queries, n_dimensions).withColumn(
            "regions", _select_probe_regions(index, k)
        ),
        "queries",
    )
    probes = routed.selectExpr(
        "vec_id", "embedding", "posexplode(regions) AS (choice, region)"
    )
    probe_stats = summarize(
        probes, ["region"], n_visits="count(*)", n_queries="count_if(choice = 0)"
    )
    shard_stats = summarize(
        index.shards, ["region"], n_parts="max(part) + 1", n_rows="sum(n_rows)"
    )
    regions = stage(probe_stats.join(shard_stats, "region"), "visited-regions")

    fan_out = regions.selectExpr(
        "sum(n_visits * n_parts) / greatest(sum(n_rows), sum(n_queries))"
    ).first()[0]
    n_passes = math.ceil((fan_out or 1) / MAX_FAN_OUT)
    n_blocks = f"ceil(n_visits / {n_passes * max(block_components // n_dimensions, 1)}) AS n_blocks"
    regions = regions.selectExpr("region", "n_parts", n_blocks)
    probe_batches = (
        probes.where(f"pmod(xxhash64(vec_id), {n_passes}) = {pass_idx}")
        for pass_idx in range(n_passes)
    )
    with releasing_shuffles(queries.sparkSession):
        return union_all(
            stage(_search_regions(index, batch, regions, k), "neighbours")
            for batch in probe_batches
        )


def measure_recall(index: ForestIndex, queries: DataFrame, k: int = 20) -> float:
    """Return recall@k against brute-force search, or 1 if there are no true neighbours."""
    approx_hits = find_nearest_neighbours(index, queries, k).selectExpr(
        "query_id", "vec_id", "1 AS found"
    )
    exact_hits = find_nearest_neighbours(index, queries, k, exhaustive=True).join(
        approx_hits, ["query_id", "vec_id"], "left"
    )
    return exact_hits.selectExpr("coalesce(avg(coalesce(found, 0)), 1)").first()[0]
