"""Tests for tokenization, Huffman coding and lossless round trips through the token store."""

from __future__ import annotations

import os
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedforge.llm import tokenizing
from feedforge.llm.arrays import lengths_to_bounds
from feedforge.llm.huffman import CanonicalHuffmanCode, compute_code_lengths
from feedforge.llm.token_files import read_token_store, write_token_store
from feedforge.llm.tokenizing import ID_TYPE, TextEncoder, default_tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    token_ids,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!|<_aZé×÷ß1\x00\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000漢Ωж\u0301",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


def unpack_token_ids(packed):
    return np.frombuffer(packed, ID_TYPE).tolist()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    assert [unpack_token_ids(ids) for ids in encoder(pa.array(texts)).to_pylist()] == [
        token_ids(text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_MEMO_BYTES", 0)
    assert all(
        unpack_token_ids(encoder(pa.array([generate_text(n, 50)]))[0].as_py())
        == token_ids(generate_text(n, 50))
        for n in (1, 2, 1)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  WORDS,\nand more."
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert (
        unpack_token_ids(
            TextEncoder(path.read_text(encoding="utf-8"))(pa.array([text]))[0].as_py()
        )
        == expected
    )


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    decodable = (
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert lengths @ counts == (np.array(list(decodable)) @ counts).min()


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError, match="5 symbols"):
        compute_code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    code = CanonicalHuffmanCode(
        np.array([7, 3, 9, 5]), np.array([3, 3, 1, 2]), block_size=2
    )
    data, _, checkpoints, _ = code.encode(np.array([9, 5, 3, 7]), np.array([0, 4]))
    assert (data.tolist(), checkpoints.tolist()) == (
        [0b0_10_110_11, 0b1_0000000],
        [0, 3],
    )


@pytest.mark.parametrize("max_bits", [6, 24])
def test_blocks_decode_independently(max_bits):
    code = CanonicalHuffmanCode(
        np.arange(40), compute_code_lengths(2 ** np.arange(40), max_bits), block_size=16
    )
    bounds = lengths_to_bounds(np.array([1600, *[1] * 200, 17]))
    ids = np.random.default_rng(1).integers(0, 40, bounds[-1])
    data, byte_bounds, checkpoints, _ = code.encode(ids, bounds)
    assert np.array_equal(code.decode(data, byte_bounds, checkpoints, bounds), ids)
    corrupted = np.concatenate(
        [np.full(checkpoints[50] // 8, 0xFF, np.uint8), data[checkpoints[50] // 8 :]]
    )
    assert np.array_equal(
        code.decode_blocks(corrupted, checkpoints[50:51], np.array([16])), ids[800:816]
    )


def test_store_round_trips_in_doc_id_order(spark, tmp_path):
    rows = [
        *((n * 37 % 101, generate_text(n, 10 * n)) for n in range(101)),
        *make_edge_case_documents(),
    ]
    write_token_store(documents(spark, rows), str(tmp_path), block_size=64)
    stored = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert_rows_equal(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in stored],
        [(n, [*token_ids(text), 0]) for n, text in rows],
    )
    assert [row.start for row in stored] == lengths_to_bounds(
        np.array([row.n_tokens for row in stored])
    )[:-1].tolist()

    shards = pa.concat_tables(
        map(pq.read_table, sorted(tmp_path.glob("shards/part-*")))
    )
    sorted_doc_ids = [None, None, *sorted(n for n, _ in rows if n is not None)]
    assert (
        shards["doc_id"].to_pylist() == [row.doc_id for row in stored] == sorted_doc_ids
    )
    assert sum(map(len, shards["bits"].to_pylist())) < 1.5 * sum(
        row.n_tokens for row in stored
    )
    assert read_token_store(spark, str(tmp_path), "doc_id = 50").collect() == [
        stored[52]
    ]


def test_duplicate_doc_ids_are_ordered_independently_of_input_order(spark, tmp_path):
    rows = [(1, generate_text(n, 5)) for n in range(6)]
    stores = []
    for name, input_rows in (("forwards", rows), ("backwards", rows[::-1])):
        write_token_store(documents(spark, input_rows), str(tmp_path / name))
        stores.append(read_token_store(spark, str(tmp_path / name)).collect())
    assert_rows_equal(*stores)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_store_handles_empty_input_and_eos_only_documents(spark, tmp_path, rows):
    write_token_store(documents(spark, rows), str(tmp_path))
    assert_rows_equal(
        read_token_store(spark, str(tmp_path)),
        [(n, n - 1, 1, bytes(4)) for n, _ in rows],
    )
