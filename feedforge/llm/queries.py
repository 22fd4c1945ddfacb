"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedforge.llm.collocations import mine_collocations
from feedforge.llm.decontamination import find_contamination
from feedforge.llm.jaccard_join import find_near_duplicate_groups
from feedforge.llm.language_id import fit_text_model, identify_languages
from feedforge.llm.lexical_search import index_documents, search
from feedforge.llm.line_dedup import drop_repeated_lines
from feedforge.llm.neighbours import build_index, find_nearest_neighbours
from feedforge.llm.packing import pack_documents
from feedforge.llm.token_counts import count_tokens
from feedforge.llm.token_files import read_token_store, write_token_store
from feedforge.llm.toxicity import ToxicityModel, fit_on_labels, score_toxicity
from feedforge.llm.url_filter import UrlFilter
from feedforge.session import resolve_job_folder

# Hold out 20% of the labels from training to evaluate the toxicity model.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus.rstrip('/')}/{name}.parquet")


def load_reference_query(job_name: str) -> str:
    """Load a job's reference implementation in DuckDB SQL, written for clarity rather than scale."""
    return (Path(__file__).parent / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )


def train_toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the holdout set."""
    train_labels = read_table(spark, corpus, "labels").where(f"NOT {HOLDOUT_CONDITION}")
    return fit_on_labels(read_table(spark, corpus, "documents"), train_labels)


def repeated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove boilerplate lines and return each document's line counts and the SHA-256 of its remaining text."""
    return drop_repeated_lines(read_table(spark, corpus, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's toxicity score and the spans of its toxic words."""
    return score_toxicity(
        read_table(spark, corpus, "documents"), train_toxicity_model(spark, corpus)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "to_json(spans) AS spans",
    )


def page_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Identify each web page's language with a model trained on the documents' language labels."""
    model = fit_text_model(read_table(spark, corpus, "documents"))
    return identify_languages(read_table(spark, corpus, "pages"), model)


def token_store(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Write the documents as compressed token ids, then read back each one's offset, token count and checksum."""
    path = resolve_job_folder(spark, "token-store", output)
    write_token_store(read_table(spark, corpus, "documents"), path)
    return read_token_store(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each page's crawl policy verdict and matching rule. URL variants of blocked pages are also blocked."""
    rules = spark.createDataFrame(
        pa.table(list(map(list, zip(*URL_RULES))), ["host", "path", "verdict"])
    )
    pages = read_table(spark, corpus, "pages")
    return (
        UrlFilter(rules, UrlFilter(rules).blocked_in_any_spelling(pages))
        .judge(pages)
        .drop("canonical_url")
    )


def embedding_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, corpus, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id % 20 = 0")
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, corpus, "documents"))


def packed_sequences(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack the documents into 1024-token training sequences and return the position of each piece."""
    return pack_documents(read_table(spark, corpus, "documents")).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a count and digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def top_collocations(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to four words that occur at least 30 times."""
    return mine_collocations(read_table(spark, corpus, "documents"))


def benchmark_matches(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item, to surface possible paraphrases."""
    return search(
        index_documents(read_table(spark, corpus, "documents")),
        read_table(spark, corpus, "benchmark"),
    )


def document_lengths(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's byte and token counts, and flag those over the 1024-token sequence limit."""
    return count_tokens(read_table(spark, corpus, "documents")).selectExpr(
        "doc_id", "n_bytes", "n_tokens", "n_tokens > 1024 AS over_limit"
    )
