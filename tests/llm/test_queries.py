"""Tests for the corpus jobs on sample tables, against reference SQL, the tokenizer, brute force or held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedforge.llm import queries
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.corpora import token_ids
from tests.plans import assert_scalable_plan


@pytest.fixture
def run(spark, sample, guarded):
    """Return a function that runs a job on the sample data and checks its intermediate and final query plans."""
    return lambda job: assert_scalable_plan(getattr(queries, job)(spark, sample))


def read_sorted_rows(sample, table, *columns):
    return sorted(
        collect_rows(pq.read_table(f"{sample}/{table}.parquet", columns=list(columns)))
    )


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "job",
    [
        "repeated_lines",
        "url_verdicts",
        "near_duplicates",
        "benchmark_overlap",
        "top_collocations",
        "benchmark_matches",
    ],
)
def test_job_matches_reference_sql(run, sample, job):
    assert_matches_sql(run(job), sample, queries.load_reference_query(job))


def test_toxicity_meets_per_class_recall_on_held_out_labels(run, sample):
    labels = dict(read_sorted_rows(sample, "labels", "doc_id", "toxic"))
    scored = run("toxicity_scores").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )


def test_detected_page_language_matches_declared_language(run):
    pages = run("page_languages").collect()
    assert np.mean([row.text_lang == row.declared_lang for row in pages]) >= 0.9
    assert np.mean([row.lang == row.declared_lang for row in pages]) >= 0.95


def test_token_store_ids_match_tokenizer(run, sample):
    expected, start = [], 0
    for doc_id, text in read_sorted_rows(sample, "documents", "doc_id", "text"):
        ids = [*token_ids(text), 0]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_rows_equal(run("token_store"), expected)


def test_document_lengths_match_tokenizer(run, sample):
    texts = read_sorted_rows(sample, "documents", "doc_id", "text")
    lengths = [
        (doc_id, len(text.encode()), len(token_ids(text))) for doc_id, text in texts
    ]
    assert_rows_equal(
        run("document_lengths"), [(*row, row[-1] > 1024) for row in lengths]
    )


def test_sequence_count_is_within_one_percent_of_lower_bound(run, sample):
    ids = {
        doc_id: [*token_ids(text), 2]
        for doc_id, text in read_sorted_rows(sample, "documents", "doc_id", "text")
    }
    pieces = run("packed_sequences").collect()
    assert all(
        row.ids_crc32 == checksum(ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == sum(map(len, ids.values()))
    assert (
        len({row.sequence_id for row in pieces})
        <= 1.01 * sum(map(len, ids.values())) / 1024
    )


def test_nearest_neighbours_meet_recall_target(run, sample):
    vec_ids, vectors = map(
        np.array, zip(*read_sorted_rows(sample, "embeddings", "vec_id", "embedding"))
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (q, v)
        for q, scores in zip(vec_ids, dot_products)
        if q % 20 == 0
        for v in vec_ids[np.argsort(-scores)[:20]]
    }
    actual = set(collect_rows(run("embedding_neighbours").select("query_id", "vec_id")))
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
