"""Test suffix automaton decontamination against a brute-force n-gram search. All benchmark items are synthetic."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedforge.llm import decontamination
from feedforge.llm.arrays import NOT_SPACE, TokenizedTexts
from feedforge.llm.decontamination import find_contamination, remove_contamination
from feedforge.llm.suffix_automaton import SuffixAutomaton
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

BENCHMARK_QUESTION = "Which of these ten invented words is the very last one?"


def items(spark, rows):
    return with_clashing_columns(create_df(spark, rows, "item_id bigint, text string"))


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def brute_force_decontamination(rows, benchmark_items, min_words, min_coverage):
    ngram_index = {}
    for item_id, text in benchmark_items:
        tokens = split(text)
        size = min(min_words, math.ceil(min_coverage * len(tokens)))
        for i in range(len(tokens) - size + 1 if tokens else 0):
            ngram_index.setdefault(tuple(tokens[i : i + size]), set()).add(item_id)
    sizes = set(map(len, ngram_index))
    first_tokens = {ngram[0] for ngram in ngram_index}
    for doc_id, text in rows:
        tokens, matched_positions, matched_ids = split(text), set(), set()
        for i, size in (
            (i, size)
            for i, token in enumerate(tokens)
            if token in first_tokens
            for size in sizes
            if i + size <= len(tokens)
        ):
            if item_ids := ngram_index.get(tuple(tokens[i : i + size])):
                matched_positions.update(range(i, i + size))
                matched_ids |= item_ids
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", max_size=12), min_size=1, max_size=5),
    st.text("abcd", max_size=30),
)
def test_automaton_tracks_the_longest_match(texts, stream):
    tokenized = TokenizedTexts.of(
        pa.array(map(" ".join, texts), pa.string()), NOT_SPACE
    )
    word_ids = {
        word: word_id for word_id, word in enumerate(tokenized.vocabulary.to_pylist())
    }
    matches = SuffixAutomaton.of(tokenized, np.diff(tokenized.bounds)).longest_matches(
        [word_ids.get(word, -1) for word in stream]
    )
    for end, (_, length) in enumerate(matches, 1):
        assert length == max(
            n
            for n in range(end + 1)
            if any(stream[end - n : end] in text for text in texts)
        )


@pytest.mark.parametrize(
    ("min_words", "min_coverage", "max_bytes"), [(10, 1.0, 1 << 20), (6, 0.5, 400)]
)
def test_find_contamination_matches_brute_force(
    spark, min_words, min_coverage, max_bytes
):
    rng = random.Random(1)

    def sample_text(min_length, max_length):
        return "".join(
            rng.choice(["x", "Y", "é"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(rng.randint(min_length, max_length))
        )

    benchmark_items = [(n, sample_text(5, 18)) for n in range(25)]
    benchmark_items += [
        benchmark_items[0],
        (30, benchmark_items[0][1]),
        (31, None),
        (32, "?!"),
        (33, "Lonely"),
        (None, "no id"),
        (34, BENCHMARK_QUESTION),
    ]
    rows = [
        *((n, sample_text(0, 150)) for n in range(80)),
        *make_edge_case_documents(),
        (100, "so LONELY. No id"),
        (101, "no"),
        (102, "id"),
    ]
    benchmark_items.append((35, generate_text(8, 20_003)))
    rows += [
        (104 + n, " ".join(words(8, 20_003)[n : n + size]))
        for n in (9995, 19_993)
        for size in (5, 9, 10)
    ]
    rows.append((103, f"{generate_text(7, 250_000)} {BENCHMARK_QUESTION}"))
    result_df = find_contamination(
        documents(spark, rows),
        items(spark, benchmark_items),
        min_words,
        min_coverage,
        max_bytes,
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_decontamination(rows, benchmark_items, min_words, min_coverage),
    )


def test_removes_contaminated_spans_and_drops_mostly_contaminated_documents(spark):
    clean_text = f"é漢 {generate_text(1, 40)}"
    question_prefix = "Which of these ten invented"
    question_suffix = "words is the very last one"
    rows = [
        (1, f"{clean_text} {BENCHMARK_QUESTION.upper()} End."),
        (2, f"{BENCHMARK_QUESTION} This one."),
        (3, f"{clean_text} {question_prefix} {BENCHMARK_QUESTION} {question_suffix}"),
        (4, f"{question_prefix} words is the very"),
        (5, None),
    ]
    cleaned_df = remove_contamination(
        documents(spark, rows), items(spark, [(1, BENCHMARK_QUESTION)])
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(1, f"{clean_text} ? End."), (3, f"{clean_text} "), *rows[3:]],
    )
    assert cleaned_df.columns == documents(spark, []).columns


@pytest.mark.parametrize(
    ("max_bytes", "per_turn"),
    [(1 << 20, 8), (700, 8), (700, 3)],
    ids=["one automaton", "one turn", "three turns"],
)
def test_removes_nested_items_regardless_of_item_partitioning(
    spark, monkeypatch, max_bytes, per_turn
):
    monkeypatch.setattr(decontamination, "AUTOMATA_PER_TURN", per_turn)
    staged_dfs = []
    original_stage = decontamination.stage
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda *args: staged_dfs.append(original_stage(*args)) or staged_dfs[-1],
    )

    def nest_in_item(item_id, inner_text):
        return " ".join([*words(item_id, 12)[:6], inner_text, *words(item_id, 12)[6:]])

    benchmark_items = [(n, generate_text(n, 12)) for n in range(60)]
    nested_rows = [
        (
            n,
            f"{generate_text(100 + n, 50)} {nest_in_item(n, nest_in_item(n + 20, generate_text(n + 40, 12)))}",
        )
        for n in range(20)
    ]
    clean_rows = [*((n, generate_text(n, 20)) for n in range(200, 400)), (None, None)]
    docs_df = documents(spark, [*nested_rows, nested_rows[0], *clean_rows])
    cleaned_df = remove_contamination(
        docs_df, items(spark, benchmark_items), max_automaton_bytes=max_bytes
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [
            *((n, f"{generate_text(100 + n, 50)} ") for n in [0, *range(20)]),
            *clean_rows,
        ],
    )
    assert cleaned_df.dtypes == docs_df.dtypes and max(
        df.count() for df in staged_dfs
    ) <= len(benchmark_items)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result_df = find_contamination(
        documents(spark, [(1, BENCHMARK_QUESTION)]), items(spark, [])
    )
    assert_rows_equal(
        result_df.select("n_words", "n_hit", "item_ids", "spans", "clean_text"),
        [(11, 0, [], [], None)],
    )
    assert find_contamination(
        documents(spark, []), items(spark, [(1, BENCHMARK_QUESTION)])
    ).isEmpty()
