"""Test ranked search against brute-force BM25 scoring. All texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedforge.llm.arrays import NOT_SPACE, TokenizedTexts
from feedforge.llm.lexical_search import LexicalIndex, index_documents, search
from feedforge.llm.maxscore import ShardSearcher
from feedforge.llm.postings import PostingLists, build_posting_lists
from feedforge.llm.varbyte import decode_varbytes, encode_varbytes
from tests.archives import create_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    words,
)


def queries(spark, rows):
    return with_clashing_columns(create_df(spark, rows, "item_id string, text string"))


def count_terms(text):
    return Counter(
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    )


def brute_force_bm25(docs, query_rows, k=10, k1=8, b=75):
    doc_term_freqs = [
        (doc_id, tf) for doc_id, text in docs if (tf := count_terms(text))
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    expected = []
    for item_id, text in set(query_rows):
        query_terms, hits = count_terms(text).items(), []
        weights = {
            term: count
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            for term, count in query_terms
        }
        for doc_id, tf in doc_term_freqs:
            length_norm = 100 - b + b * tf.total() * n_docs // n_terms
            score = sum(
                weights[term]
                * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term in weights.keys() & tf.keys()
            )
            hits += [(-score, doc_id is None, doc_id or 0, doc_id)] if score else []
        expected += [
            (item_id, rank, hit[-1], -hit[0])
            for rank, hit in enumerate(sorted(hits)[:k], 1)
        ]
    return expected


def generate_zipf_texts(seed, n_texts, length_limit):
    rng = random.Random(seed)
    vocabulary = [*words(0, 400), "É", "é", "Ab"]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [
        ", ".join(rng.choices(vocabulary, weights, k=rng.randrange(length_limit)))
        for _ in range(n_texts)
    ]


def test_varbyte_encoding_round_trips():
    numbers = np.array([0, 1, 127, 128, 16_383, 16_384, 2**31, 2**62])
    encoded, offsets = encode_varbytes(numbers)
    assert np.diff(offsets).tolist() == [1, 1, 1, 2, 2, 3, 5, 9]
    assert decode_varbytes(encoded)[0].tolist() == numbers.tolist()


@pytest.mark.parametrize(
    ("shard_bytes", "batch_terms", "k"), [(1 << 24, 10_000, 10), (4000, 100, 3)]
)
def test_ranking_matches_brute_force_bm25(spark, shard_bytes, batch_terms, k):
    texts = generate_zipf_texts(1, 2000, 60)
    docs = list(
        zip(random.Random(2).sample(range(5000), 3000), texts + texts[:10] * 100)
    )
    query_rows = [
        (str(n), text)
        for n, text in enumerate(generate_zipf_texts(3, 40, 12) + texts[:3])
    ]
    index = index_documents(documents(spark, docs), shard_bytes=shard_bytes)
    assert_rows_equal(
        search(index, queries(spark, query_rows), k, batch_terms),
        brute_force_bm25(docs, query_rows, k),
    )


def test_searches_persisted_index_with_custom_parameters_without_broadcast(
    unaided, tmp_path
):
    docs = list(enumerate(generate_zipf_texts(4, 600, 30)))
    query_rows = [(str(n), text) for n, text in enumerate(generate_zipf_texts(5, 9, 8))]
    index_documents(
        documents(unaided, docs),
        f"{tmp_path}/index",
        k1_tenths=12,
        b_percent=40,
        shard_bytes=100,
    )
    result_df = search(
        LexicalIndex.open(unaided, f"{tmp_path}/index"), queries(unaided, query_rows)
    )
    assert_rows_equal(result_df, brute_force_bm25(docs, query_rows, k1=12, b=40))


def test_block_max_pruning_rejects_candidates_before_decoding(monkeypatch):
    texts = ["rare rare " + "common " * 9] + [
        "rare rare common" if n % 64 == 0 else "common" for n in range(1, 6400)
    ]
    length_norms = np.full(len(texts), 800)
    decoded_blocks = set()
    columns = build_posting_lists(
        TokenizedTexts.of(pa.array(texts), NOT_SPACE), length_norms
    )
    postings = PostingLists(columns["skips"], columns["blocks"], length_norms)
    monkeypatch.setattr(
        postings,
        "read",
        lambda blocks, read=postings.read: decoded_blocks.update(blocks.tolist())
        or read(blocks),
    )
    searcher = ShardSearcher(
        postings, np.array([0, 0]), np.array([0, 1]), np.array([10, 1])
    )
    top_score = 10 * (2 * 10**9 // 2800) + 9 * 10**9 // 9800
    assert searcher.best(2, np.array([top_score])).T.tolist() == [[0, 0, top_score]]
    assert postings.n_blocks == 102 and decoded_blocks == {0, 1, 2}


def test_handles_edge_case_rows(spark):
    docs = [*make_edge_case_documents(), (1, "tie"), (None, "tie"), (0, "TIE!")]
    query_rows = [
        ("a", "tie"),
        ("a", "tie"),
        ("a", "漢字 endoftext"),
        (None, generate_text(9001, 30)),
        ("long", generate_text(9000, 3000)),
    ]
    query_rows += [("null", None), ("empty", ""), ("marks", "?!"), ("unknown", "zzzz")]
    assert_rows_equal(
        search(index_documents(documents(spark, docs)), queries(spark, query_rows)),
        brute_force_bm25(docs, query_rows),
    )


def test_empty_corpus_or_query_set_returns_no_rows(spark):
    assert search(
        index_documents(documents(spark, [])), queries(spark, [("a", "b")])
    ).isEmpty()
    assert search(
        index_documents(documents(spark, [(1, "b")])), queries(spark, [])
    ).isEmpty()
