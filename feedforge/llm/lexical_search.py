"""Exact BM25 top-k retrieval for batches of queries over a sharded inverted index.

Each task indexes its own documents, so building the index needs no shuffle. A search shuffles only
the compressed posting lists of the query terms, runs Block-Max MaxScore on every shard, and merges
the per-shard top-k results. A few pilot shards are searched first; their scores set a minimum score
for hits in the remaining shards, which can then skip most of their blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from feedforge.llm.arrays import (
    NOT_SPACE_OR_PUNCTUATION,
    TokenizedTexts,
    count_words,
    coalesce_batches,
    nest,
)
from feedforge.llm.frames import (
    WORD_PATTERN,
    lower_ascii,
    releasing_shuffles,
    stage,
    make_text_udf,
    sanitize_text,
)
from feedforge.llm.maxscore import ShardSearcher
from feedforge.llm.postings import Bm25, PostingLists, build_posting_lists
from feedforge.operators.grouping import summarize
from feedforge.operators.skew import skew_aware_lookup, salted_lookup
from feedforge.session import resolve_job_folder, register_modules_by_value
from feedforge.sources.filesystem import Folder

register_modules_by_value(__name__)

# Target amount of text per shard. A larger document gets its own shard.
SHARD_BYTES = 8 << 20
# Target number of query terms per batch. Every batch is run against every shard.
BATCH_TERMS = 20_000
# One in this many shards is sampled as a pilot and searched first.
PILOT_SAMPLE_INTERVAL = 16

# A shard has one row per term, plus one row with a null term that lists its documents.
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "n_holders": pa.int64(),
        "skips": pa.binary(),
        "blocks": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "dampers": pa.list_(pa.int64()),
    }
)
_HITS_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)
_STATISTICS_FILE = "_statistics.json"


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded index: posting ``lists``, per-shard document metadata (``rosters``) and corpus-wide BM25 statistics."""

    lists: DataFrame
    rosters: DataFrame
    bm25: Bm25

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LexicalIndex:
        """Load the index that ``index_documents`` wrote to ``path``."""
        index_rows = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path)
        posting_lists = index_rows.where("term IS NOT NULL").drop("doc_ids", "dampers")
        doc_metadata = index_rows.where("doc_ids IS NOT NULL").select(
            "shard", "doc_ids", "dampers"
        )
        return cls(
            posting_lists,
            doc_metadata,
            Bm25(**Folder(spark, path).read_json(_STATISTICS_FILE)),
        )


def _build_index_batch(shard_id: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns = {"shard": pa.repeat(shard_id, n_rows), **columns}
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _INDEX_SCHEMA
        ],
        _INDEX_SCHEMA,
    )


def index_documents(
    docs: DataFrame,
    output: str | None = None,
    k1_tenths: int = 8,
    b_percent: int = 75,
    shard_bytes: int = SHARD_BYTES,
) -> LexicalIndex:
    """Build an inverted index of the full ``text`` in the new folder ``output``, or under the shared folder by default.

    Text is tokenized on ASCII whitespace, control characters and punctuation, with A-Z lower-cased.
    Every row is a document, even if its ``doc_id`` is null or duplicated. Rows without terms, including
    null texts, are excluded from the statistics and never match. Other columns are ignored, and empty
    input produces an empty index. ``k1_tenths`` and ``b_percent`` are the parameters of ``Bm25``.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k1_tenths must not be negative, and b_percent must be from 0 to 100"
        )
    spark = docs.sparkSession
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{sanitize_text()} AS text")
    doc_lengths = texts.select(
        make_text_udf(lambda: count_words, "BIGINT")("text").alias("n")
    )
    bm25 = Bm25(
        *doc_lengths.selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)").first(),
        k1_tenths,
        b_percent,
    )

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, batch in enumerate(
            coalesce_batches(batches, "text", shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            batch = batch.sort_by("doc_id")
            tokens = TokenizedTexts.of(batch["text"], NOT_SPACE_OR_PUNCTUATION)
            if len(tokens.codes):
                length_norms = bm25.dampers(np.diff(tokens.bounds))
                bounds = np.array([0, len(batch)])
                yield _build_index_batch(
                    shard_id,
                    {
                        "doc_ids": nest(batch["doc_id"], bounds),
                        "dampers": nest(length_norms, bounds),
                    },
                )
                yield _build_index_batch(
                    shard_id, build_posting_lists(tokens, length_norms)
                )

    path = resolve_job_folder(spark, "lexical-index", output)
    texts.mapInArrow(build_shards, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        path, compression="zstd"
    )
    Folder(spark, path).publish_json(_STATISTICS_FILE, asdict(bm25))
    return LexicalIndex.open(spark, path)


def _search_shards(
    posting_lists: DataFrame, doc_metadata: DataFrame, query_terms: DataFrame, k: int
) -> DataFrame:
    """Run each query ``batch`` against every shard in ``posting_lists`` and return each query's top ``k`` hits per shard."""

    def search_shard(shard_postings: pa.Table, shard_docs: pa.Table) -> pa.Table:
        if not len(shard_postings):
            return _HITS_SCHEMA.empty_table()
        skips, blocks, term_queries = (
            shard_postings[name].combine_chunks()
            for name in ("skips", "blocks", "askers")
        )
        query_ids, weights, min_scores = (
            field.to_numpy() for field in term_queries.flatten().flatten()
        )
        query_ids, first_indices, query_indices = np.unique(
            query_ids, return_index=True, return_inverse=True
        )
        postings = PostingLists(
            skips, blocks, shard_docs["dampers"][0].values.to_numpy()
        )
        searcher = ShardSearcher(
            postings,
            query_indices,
            pc.list_parent_indices(term_queries).to_numpy(),
            weights,
        )
        query_indices, doc_indices, scores = searcher.best(k, min_scores[first_indices])
        return pa.table(
            [
                query_ids[query_indices],
                shard_docs["doc_ids"][0].values.take(doc_indices),
                scores,
            ],
            _HITS_SCHEMA,
        )

    queries_by_term = summarize(
        query_terms,
        ["batch", "term", "n_shards"],
        askers="collect_list(struct(query, weight, floor))",
    )
    matched_postings = salted_lookup(
        posting_lists, queries_by_term, ["term"], "n_shards", "shard", "inner"
    )
    by_shard = matched_postings.select(
        "batch", "shard", "skips", "blocks", "askers"
    ).groupBy("batch", "shard")
    return by_shard.cogroup(doc_metadata.groupBy("batch", "shard")).applyInArrow(
        search_shard, from_arrow_schema(_HITS_SCHEMA)
    )


def _merge_top_k(shard_hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits with their ``rank``. Spark applies the limit per task before the shuffle."""
    rank_expr = (
        "row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id NULLS LAST)"
    )
    return shard_hits.selectExpr("*", f"{rank_expr} AS rank").where(f"rank <= {k}")


def search(
    index: LexicalIndex, queries: DataFrame, k: int = 10, batch_terms: int = BATCH_TERMS
) -> DataFrame:
    """Return up to ``k`` top-scoring documents for each query, keeping only positive scores.

    ``queries`` has an ``item_id`` and a ``text`` of any length, in which every occurrence of a term counts;
    other columns are ignored. Identical rows are deduplicated, but different texts with the same id,
    including a null id, are ranked separately. A query without terms, such as a null text, returns
    no hits. Ties are broken by ascending ``doc_id``, nulls last. The result does not depend on
    ``batch_terms`` or on how the documents are sharded.

    Returns:
        ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct_queries = queries.selectExpr(
        "item_id", f"{sanitize_text()} AS text"
    ).distinct()
    queries_with_id = stage(
        distinct_queries.selectExpr("*", "monotonically_increasing_id() AS query"),
        "queries",
    )
    terms_expr = f"regexp_extract_all({lower_ascii('text')}, {WORD_PATTERN}, 0)"
    terms = queries_with_id.selectExpr("query", f"explode({terms_expr}) AS term")
    n_batches = terms.count() // batch_terms + 1

    distinct_terms = terms.select("term").distinct()
    posting_lists = stage(
        skew_aware_lookup(index.lists, distinct_terms, ["term"], "shard", "left_semi"),
        "wanted-lists",
    )
    weights = summarize(
        posting_lists,
        ["term"],
        weight=index.bm25.weight("sum(n_holders)"),
        n_shards="count(*)",
    )
    weighted_terms = skew_aware_lookup(
        terms, weights.where("weight > 0"), ["term"], "query"
    )
    query_terms = summarize(
        weighted_terms, ["query", "term", "n_shards"], weight="sum(weight)"
    )
    query_terms = stage(
        query_terms.selectExpr("*", f"pmod(xxhash64(query), {n_batches}) AS batch"),
        "query-terms",
    )
    doc_metadata = index.rosters.selectExpr(
        "*", f"explode(sequence(0L, {n_batches - 1})) AS batch"
    )

    def search_subset(shard_filter: str, terms_with_min_score: DataFrame) -> DataFrame:
        return _search_shards(
            posting_lists.where(shard_filter),
            doc_metadata.where(shard_filter),
            terms_with_min_score,
            k,
        )

    is_pilot = f"pmod(xxhash64(shard), {PILOT_SAMPLE_INTERVAL}) = 0"
    with releasing_shuffles(queries.sparkSession):
        pilot_hits = stage(
            _merge_top_k(
                search_subset(is_pilot, query_terms.selectExpr("*", "1L AS floor")), k
            ),
            "early-hits",
        )
        min_scores = pilot_hits.where(f"rank = {k}").selectExpr(
            "query", "score AS floor"
        )
        remaining_hits = search_subset(
            f"NOT {is_pilot}",
            query_terms.join(min_scores, "query", "left").fillna({"floor": 1}),
        )
        top_hits = stage(
            _merge_top_k(remaining_hits.unionByName(pilot_hits.drop("rank")), k), "hits"
        )
    return top_hits.join(queries_with_id, "query").select(
        "item_id", "rank", "doc_id", "score"
    )
