"""End-to-end pipeline tests on a corpus with injected test cases. All texts and toxic words are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.archives import create_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    token_ids,
)

FOOTER = generate_text(501, 55)
ITEM = generate_text(502, 20)
ORIGINAL = generate_text(503, 200)


def write_corpus(spark, corpus_dir, rows, labels):
    documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input DataFrame followed by each stage's output."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *(
            (
                n,
                f"{generate_text(n, 20)} vexjaw {generate_text(n + 1000, 20)} zqwibble {generate_text(n + 2000, 5)}",
            )
            for n in range(40)
        ),
        *((n, generate_text(n, 60)) for n in range(40, 160)),
        *((n, f"{generate_text(n, 60)}\n{FOOTER}") for n in range(200, 206)),
        (199, f"{FOOTER}\n "),
        *[(300, ORIGINAL), (301, ORIGINAL), (302, f"{ORIGINAL} and more")],
        *[(400, f"{generate_text(400, 60)} {ITEM}"), (401, ITEM)],
        *(
            (
                500 + n,
                "\n".join(
                    generate_text(600 + k, 12) + " edited" * (k == n) for k in range(15)
                ),
            )
            for n in range(8)
        ),
        *make_edge_case_documents(),
    ]
    input_path = write_corpus(
        spark, corpus_dir, rows, [(n, int(n < 40)) for n in range(160)]
    )
    corpus_pipeline.run(spark, input_path, f"{corpus_dir}/out")
    paths = [
        f"{corpus_dir}/documents.parquet",
        *(f"{corpus_dir}/out/{name}" for name, _ in corpus_pipeline.STAGES),
    ]
    return [spark.read.parquet(path) for path in paths]


@pytest.mark.parametrize(
    ("stage", "gone", "rewritten"),
    [
        (1, range(40), {}),
        (
            2,
            [199, *range(500, 507)],
            {n: generate_text(n, 60) for n in range(200, 205)},
        ),
        (3, [301, 302, 8999], {}),
        (4, [401], {400: f"{generate_text(400, 60)} "}),
    ],
)
def test_stage_drops_or_rewrites_only_expected_documents(
    stages, stage, gone, rewritten
):
    before, after = stages[stage - 1], stages[stage]
    assert after.dtypes == before.dtypes
    assert_rows_equal(
        [(row.doc_id,) for row in before.exceptAll(after).collect()],
        [(n,) for n in [*gone, *rewritten]],
    )
    changed = [
        (row.doc_id, row.text, row.n_chars) for row in after.exceptAll(before).collect()
    ]
    assert_rows_equal(changed, [(n, text, len(text)) for n, text in rewritten.items()])


def test_sequences_contain_all_tokens_of_remaining_documents(stages):
    packed = np.concatenate(
        [np.frombuffer(ids, "<u4") for (ids,) in collect_rows(stages[5].select("ids"))]
    )
    expected = np.concatenate(
        [[*token_ids(text), 2] for (text,) in collect_rows(stages[4].select("text"))]
    )
    assert np.array_equal(np.bincount(packed), np.bincount(expected))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
