"""Tests for token counts against the reference tokenizers. All texts are synthetic."""

from __future__ import annotations

import json
import os
import random
import sys
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedforge.llm.frames import share
from feedforge.llm.pretokens import TokenCountTable, PreTokenizer
from feedforge.llm.token_counts import TokenCounter, count_tokens
from feedforge.llm.tokenizing import default_tokenizer_path, spelled
from feedforge.llm.vocabularies import read_vocabulary
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    token_ids,
)

TEXT_FRAGMENTS = [
    *"  \n\t\r\x00\x1c\x85\xa0\u2028''stmdSe1²!é\u0301漢\U0001f697",
    *("re", "ve", "ll", "<|endoftext|>", "<|end", "word"),
]
PRE_TOKENIZER = PreTokenizer()
OTHER_TOKENIZER_FILES = ["word_bpe_49k.json", "piece_bpe_32k.model"]
OTHER_TEXT_FRAGMENTS = [
    *TEXT_FRAGMENTS,
    *"\u2581ΣİE",
    "<s>",
    "<unk>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    " " * 17,
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_count(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def counter_of(name):
    return TokenCounter(read_vocabulary(get_tokenizer_path(name))).with_table_of(
        pa.array(OTHER_TEXT_FRAGMENTS * 2), 10
    )


@pytest.fixture
def counter():
    return TokenCounter(read_vocabulary(default_tokenizer_path()))


def assert_pretokens_match_library(texts):
    pretokens, bounds = PRE_TOKENIZER(pa.array(texts, pa.string()))
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for text, start, stop in zip(texts, bounds, bounds[1:]):
        assert list(map(spelled, pretokens[start:stop].to_pylist())) == [
            piece for piece, _ in split(text)
        ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_pretokenization_matches_library(texts):
    assert_pretokens_match_library(texts)


def test_pretokenization_matches_library_across_unicode_planes():
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1, 23)]
    assert_pretokens_match_library(
        ["".join(map(chr, random.Random(1).sample(code_points, len(code_points))))]
    )


def test_lookup_table_returns_stored_counts_and_zero_for_missing_keys():
    keys = [str(n).encode() for n in range(5000)] + [b"a" * 15, b"a\x00"]
    table = TokenCountTable(pa.array(keys), [len(key) for key in keys])
    missing_keys = [b"a", b"a" * 16, b"a" * 271, b"a\x00\x00", b"5000"]
    assert table(pa.array(keys + missing_keys)).tolist() == [
        len(key) for key in keys
    ] + [0] * len(missing_keys)


def test_only_lookup_table_misses_are_encoded_and_cached(counter):
    counter = counter.with_table_of(pa.array(["the cat sat", "the cat ran"]), 10)
    for _ in range(3):
        assert counter(pa.array(["the cat zqwibbled"]))[0]["n_tokens"].as_py() == len(
            token_ids("the cat zqwibbled")
        )
    assert counter.cache.cache_info()[:2] == (2, 1)


def test_worker_reuses_shared_object_across_tasks(spark):
    get_task_log = share(spark, [])

    def record_task(batches):
        get_task_log().append(list(batches))
        yield pa.record_batch({"n_tasks": [len(get_task_log())]})

    df = spark.range(1000, numPartitions=8 * spark.sparkContext.defaultParallelism)
    assert df.mapInArrow(record_task, "n_tasks BIGINT").where("n_tasks > 1").count() > 0


@pytest.mark.parametrize("max_table_entries", [0, 20, 100_000])
def test_counts_match_tokenizer_regardless_of_lookup_table_size(
    spark, max_table_entries
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=40)) + generate_text(n % 7, 20)
        for n in range(300)
    ] + ["x" * 5000, " " * 300]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    result = count_tokens(documents(spark, rows), max_table_entries=max_table_entries)
    expected = [
        (doc_id, len((text or "").encode()), len(token_ids(text)), "extra")
        for doc_id, text in rows
    ]
    assert_rows_equal(result.select("doc_id", "n_bytes", "n_tokens", "line"), expected)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", *OTHER_TOKENIZER_FILES])
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(OTHER_TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_counts_match_library_for_each_tokenizer_type(name, texts):
    assert counter_of(name)(pa.array(texts)).field("n_tokens").to_pylist() == list(
        map(library_count(name), texts)
    )


@pytest.mark.parametrize("name", OTHER_TOKENIZER_FILES)
def test_non_default_tokenizers_are_distributed_to_workers(spark, name):
    rows = list(
        enumerate(
            [
                None,
                "",
                " ",
                "".join(OTHER_TEXT_FRAGMENTS),
                *(generate_text(n % 3, 200) for n in range(9)),
            ]
        )
    )
    result = count_tokens(documents(spark, rows), get_tokenizer_path(name))
    assert_rows_equal(
        result.select("doc_id", "n_tokens"),
        [(n, library_count(name)(text or "")) for n, text in rows],
    )


def test_rejects_tokenizers_that_do_not_encode_words_independently(tmp_path):
    no_pretokenizer = json.loads(Path(default_tokenizer_path()).read_bytes()) | {
        "pre_tokenizer": None
    }
    # The appended protobuf field overrides the model type to unigram.
    unigram = (
        Path(get_tokenizer_path("piece_bpe_32k.model")).read_bytes()
        + b"\x12\x02\x18\x01"
    )
    for name, content in {
        "uncut.json": json.dumps(no_pretokenizer).encode(),
        "unigram.model": unigram,
    }.items():
        (tmp_path / name).write_bytes(content)
        with pytest.raises(ValueError, match="on its own"):
            read_vocabulary(str(tmp_path / name))


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).isEmpty()
