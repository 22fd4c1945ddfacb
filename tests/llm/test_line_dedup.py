"""Tests for line deduplication against a brute-force reference, and for the index of sorted runs."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from feedforge.llm.line_dedup import (
    LineIndex,
    drop_indexed_lines,
    drop_repeated_lines,
    hash_lines,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    generate_text,
)

FOOTER = "All rights in this invented sentence are reserved by nobody."


def brute_force_line_dedup(rows):
    def key(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(key(line)) < 40
            or len(docs_by_line[key(line)]) < 5
            or doc_id == max(docs_by_line[key(line)] - {None})
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("n_batches", [1, 5])
def test_matches_brute_force_regardless_of_batch_count(spark, n_batches):
    rng = random.Random(1)
    line_pool = [generate_text(n, 12) for n in range(60)] + [
        "",
        "short",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        f" {FOOTER.upper()}\r",
        FOOTER,
    ]
    rows = [(n, "\n".join(rng.choices(line_pool, k=4))) for n in range(-10, 80)]
    rows += [
        *make_edge_case_documents(),
        (None, FOOTER),
        *[(500, f"{FOOTER}\n{FOOTER}\n{'x' * 50}")] * 6,
    ]
    result = drop_repeated_lines(documents(spark, rows), n_batches=n_batches)
    assert_rows_equal(
        result.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_line_dedup(rows),
    )
    assert result.columns == documents(spark, []).columns


def test_line_in_five_documents_is_kept_only_in_max_doc_id(spark):
    rare_line = "This invented line is in four documents, which is too few."
    rows = [(n, f"own {n}\n{FOOTER}\n{rare_line}") for n in range(4)] + [
        (9, f"\t{FOOTER.upper()} ")
    ]
    result = drop_repeated_lines(documents(spark, rows), n_batches=2).select(
        "doc_id", "text", "n_dropped"
    )
    assert_rows_equal(
        result, [*((n, f"own {n}\n{rare_line}", 1) for n in range(4)), (*rows[-1], 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_index_is_compacted_sorted_and_resumable(spark, tmp_path):
    for n in range(3):
        docs = documents(
            spark,
            [
                (
                    n,
                    "\n".join(
                        [FOOTER, *(generate_text(10 * n + k, 12) for k in range(10))]
                    ),
                )
            ],
        )
        index = LineIndex(spark, str(tmp_path), buckets=2, fanout=2)
        index.add(hash_lines(docs))
    assert (index.n_batches, [len(level) for level in index.levels]) == (3, [1, 1])
    assert_rows_equal(
        index.entries().where("n_docs > 1").select("n_docs", "keeper"), [(3, 0)]
    )
    assert (
        drop_indexed_lines(docs, hash_lines(docs), index, min_docs=2).first().n_dropped
        == 1
    )
    file_hashes = [
        pq.read_table(path)["line_hash"].to_pylist()
        for path in (tmp_path / index.levels[1][0]).glob("part-*")
    ]
    assert sum(map(len, file_hashes)) == 21 and all(
        hashes == sorted(hashes) for hashes in file_hashes
    )
    assert not spark.catalog.listTables()
    with pytest.raises(FileExistsError):
        drop_repeated_lines(docs, output=str(tmp_path))
