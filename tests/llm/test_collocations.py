"""Test collocation mining against brute-force n-gram counts. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from feedforge.llm.collocations import SCORE_EXPR, mine_collocations
from feedforge.llm.stripes import count_stripes
from tests.archives import create_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    ascii_lower,
    make_edge_case_documents,
    with_clashing_columns,
)


def corpus(spark, rows):
    return with_clashing_columns(create_df(spark, rows, "lang string, text string"))


def extract_ngrams(words, sizes):
    return [
        tuple(words[start : start + size])
        for size in sizes
        for start in range(len(words) - size + 1)
    ]


def brute_force_collocations(rows, min_count, max_words=4, top=None):
    counts_by_lang = defaultdict(Counter)
    expected = []
    for lang, text in rows:
        for segment in re.split("[.,;:!?\n-\r]", ascii_lower(text or "")):
            ngrams = extract_ngrams(
                re.findall("[^ \t]+", segment), range(1, max_words + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, counts in counts_by_lang.items():
        n_words, ranked = (
            sum(count for ngram, count in counts.items() if len(ngram) == 1),
            [],
        )
        candidates = {
            ngram
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= min_count
        }
        nested_pairs = (
            (shorter, longer)
            for longer in candidates
            for shorter in extract_ngrams(longer, range(2, len(longer)))
        )
        for ngram in candidates - {
            shorter
            for shorter, longer in nested_pairs
            if 100 * counts[longer] >= 80 * counts[shorter]
        }:
            score, k = min(
                (
                    2_000_000
                    * counts[ngram]
                    // (counts[ngram[:k]] + counts[ngram[k:]]),
                    k,
                )
                for k in range(1, len(ngram))
            )
            ranked.append(
                (
                    " ".join(ngram),
                    counts[ngram],
                    counts[ngram[:k]],
                    counts[ngram[k:]],
                    n_words,
                    score,
                )
            )
        ranked.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected += [(lang, rank, *row) for rank, row in enumerate(ranked[:top], 1)]
    return expected


def generate_multilingual_rows(seed, n_rows):
    rng = random.Random(seed)
    vocabulary = [
        "the",
        "The",
        "of",
        "new york",
        "a b c d e",
        "É",
        "é",
        "x\xa0y",
        "\uffee",
        "\U0001f697",
        "o'k",
        *"pqrstu",
    ]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]

    def sample_text():
        terms = rng.choices(vocabulary, weights, k=40)
        return "".join(
            term + rng.choice(" " * 10 + "\t.,;:!?\n\x0b\r") for term in terms
        )

    return [
        (rng.choice(["en", "en", "fr", "", None, "und"]), sample_text())
        for _ in range(n_rows)
    ]


def test_uses_lowest_scoring_split_and_drops_subsumed_phrases(spark):
    rows = [("en", "New York City. " * 4 + "new car, new"), ("de", "na na na na")]
    expected = [
        ("en", 1, "new york city", 4, 6, 4, 15, 800_000),
        ("de", 1, "na na", 3, 4, 4, 4, 750_000),
    ]
    assert_rows_equal(mine_collocations(corpus(spark, rows), min_count=3), expected)


@pytest.mark.parametrize(
    ("max_words", "min_count", "top"), [(4, 5, 40), (2, 1, None), (5, 3, None)]
)
def test_collocations_match_brute_force(spark, max_words, min_count, top):
    rows = generate_multilingual_rows(max_words, 200)
    result_df = mine_collocations(
        corpus(spark, rows).repartition(3), max_words, min_count, top=top
    )
    assert_rows_equal(
        result_df, brute_force_collocations(rows, min_count, max_words, top)
    )


def test_result_is_unchanged_by_saturated_filter_split_stripes_and_small_batches(
    unaided, monkeypatch
):
    monkeypatch.setattr("feedforge.llm.coded_text.CHUNK_BYTES", 2000)
    monkeypatch.setattr("feedforge.llm.stripes.OCCURRENCES_PER_PART", 10)
    monkeypatch.setattr("feedforge.llm.stripes.MAX_CUT_PREFIXES", 20)
    monkeypatch.setattr("feedforge.operators.sequences.MAX_WINDOW_ROWS", 20)
    unaided.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rows = generate_multilingual_rows(7, 300)
    assert_rows_equal(
        mine_collocations(corpus(unaided, rows), min_count=4, max_filter_bytes=32),
        brute_force_collocations(rows, 4),
    )


def test_splits_hot_prefix_stripe_and_preserves_total_count(spark):
    text = " ".join(f"the w{n % 1000} rare{n}" for n in range(30_000))
    stripes_df = count_stripes(
        create_df(spark, [("en", text)], "lang string, text string"), 2, 30
    )
    parts = stripes_df.where("prefix = 'the'").collect()
    assert (
        len(parts) == 7
        and max(part.total for part in parts) < 6000
        and sum(part.total for part in parts) == 30_000
    )
    assert stripes_df.where("prefix LIKE 'rare%'").count() < 150


def test_handles_edge_case_rows(spark):
    rows = [(None, text) for _, text in make_edge_case_documents()]
    assert_rows_equal(
        mine_collocations(corpus(spark, rows), min_count=2),
        brute_force_collocations(rows, 2, top=2000),
    )
    for rows_without_collocations in ([], [("en", None), ("en", "only once")]):
        assert mine_collocations(corpus(spark, rows_without_collocations)).isEmpty()


def test_score_is_exact_beyond_64_bits(spark):
    phrase_count = 2**62 - 1
    left_count = 2**63 - 1
    right_count = 2**62 + 12_345
    counts_df = create_df(
        spark, [(phrase_count, left_count, right_count)], "a bigint, l bigint, r bigint"
    )
    assert_rows_equal(
        counts_df.selectExpr(SCORE_EXPR),
        [(2_000_000 * phrase_count // (left_count + right_count),)],
    )
