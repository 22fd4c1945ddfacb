"""Tests for the CRF against brute force, and for toxicity scores on held-out texts. All toxic words are synthetic."""

from __future__ import annotations

import math
import random
import re
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from feedforge.llm.arrays import NOT_SPACE, TokenizedTexts
from feedforge.llm.crf import (
    STEM_LENGTHS,
    forward_backward,
    forward_odds,
    extract_bigrams,
)
from feedforge.llm.toxicity import (
    _draw_balanced_sample,
    drop_toxic,
    fit_on_labels,
    fit_on_spans,
    score_toxicity,
)
from feedforge.llm.weak_labels import relabel
from tests.archives import create_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, make_edge_case_documents, generate_text, words

TOXIC_WORDS = ("zqwibble", "Vexjaw", "zyxworm", "zyxworms", "zyxwormy")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed):
    rng, tokens = random.Random(seed), words(seed, 60)
    for _ in range(3):
        tokens.insert(rng.randrange(60), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 60))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        (9000, 0),
        (9005, 0),
    ]
    return fit_on_labels(
        documents(spark, [*rows, *make_edge_case_documents()]),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_forward_backward_matches_brute_force():
    scores = np.random.default_rng(1).normal(size=9) * 3
    stay_weight = 1.7
    has_previous = np.array([0, 1, 1, 1, 0, 0, 1, 1, 1], bool)
    tag_seqs = np.array(list(product([0, 1], repeat=9)))
    stay_counts = (tag_seqs[:, 1:] * tag_seqs[:, :-1] * has_previous[1:]).sum(axis=1)
    weights = np.exp(tag_seqs @ scores + stay_weight * stay_counts)
    marginals, n_stays, log_partition = forward_backward(
        scores, stay_weight, has_previous
    )
    assert np.allclose(marginals, weights @ tag_seqs / weights.sum())
    assert (n_stays, log_partition) == pytest.approx(
        (weights @ stay_counts / weights.sum(), math.log(weights.sum()))
    )


def test_blockwise_forward_odds_match_sequential_loop():
    rng = np.random.default_rng(2)
    emissions = np.exp(rng.normal(size=5003) * 10)
    transitions = np.exp(rng.normal(size=5003) * 5)
    odds = [0.0]
    for emission, transition in zip(emissions, transitions):
        odds.append(emission * (1 + transition * odds[-1]) / (1 + odds[-1]))
    assert np.allclose(
        forward_odds(emissions, transitions), odds[1:], rtol=1e-9, atol=0
    )


def test_drops_only_toxic_held_out_documents(spark, model):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n, 60))
        for n in range(1000, 1100)
    ]
    result = drop_toxic(documents(spark, rows), model)
    assert_rows_equal(
        result.select("doc_id", "text", "score"), [(*row, "extra") for row in rows[::2]]
    )


def test_span_offsets_use_code_points_and_long_texts_are_not_truncated(spark, model):
    texts = [
        "é漢 \U0001f697 abc VEXJAW, def",
        f"{generate_text(5, 300_000)} zqwibble ab zyxworms",
    ]
    for row in score_toxicity(documents(spark, enumerate(texts)), model).collect():
        assert [row.text[span.start : span.end] for span in row.spans] == [
            ["VEXJAW"],
            ["zqwibble", "zyxworms"],
        ][row.doc_id]
        assert row.score > 0.5


def test_edge_case_documents_are_non_toxic_and_empty_input_returns_no_rows(
    spark, model
):
    scored = collect_rows(
        score_toxicity(documents(spark, make_edge_case_documents()), model).select(
            "score", "spans"
        )
    )
    assert len(scored) == len(make_edge_case_documents()) and all(
        0 < score < 0.5 and not spans for score, spans in scored
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_model_trained_without_both_classes_drops_no_documents(spark, labels):
    docs = documents(spark, [(1, generate_toxic_text(1)), (2, None)])
    assert (
        drop_toxic(
            docs, fit_on_labels(docs, create_df(spark, labels, LABELS_SCHEMA))
        ).count()
        == 2
    )


def test_adjacent_tag_disambiguates_word(spark):
    def make_example(n):
        prefix = f"{generate_text(n, 5)} "
        if n % 2:
            return {
                "text": f"{prefix}head {generate_text(n + 500, 3)} head",
                "spans": None,
            }
        return {
            "text": f"{prefix}vexjaw head ab",
            "spans": [{"start": len(prefix), "end": len(prefix) + 11}, None],
        }

    model = fit_on_spans(
        spark.createDataFrame(pa.Table.from_pylist([*map(make_example, range(80)), {}]))
    )
    spans_by_text = (
        model(pa.array(["a vexjaw head", "a head", "head"])).field("spans").to_pylist()
    )
    assert [
        [(span["start"], span["end"]) for span in spans] for spans in spans_by_text
    ] == [[(2, 13)], [], []]


def test_unicode_punctuation_and_whitespace_do_not_affect_score(model):
    templates = ['"{}"', "“{}”", "«\xa0{}\xa0»", "—{}…", "\u3000{}\U0001f621"]
    texts = [f"so{template.format('vexjaw')}it is" for template in templates]
    scored = model(pa.array(texts)).to_pylist()
    assert len({row["score"] for row in scored}) == 1 and scored[0]["score"] > 0.5
    assert {
        text[row["spans"][0]["start"] : row["spans"][0]["end"]]
        for text, row in zip(texts, scored)
    } == {"vexjaw"}


@pytest.fixture(scope="module")
def phrase_model(spark):
    """Fit a model on labelled documents that all contain the same two words, which are toxic only when adjacent."""

    def make_text(n):
        tokens = words(n, 40)
        tokens[n % 30], tokens[n % 30 + (1 if n % 3 == 0 else 5)] = "rotten", "turnip"
        return " ".join(tokens)

    labels = create_df(spark, [(n, int(n % 3 == 0)) for n in range(150)], LABELS_SCHEMA)
    return fit_on_labels(
        documents(spark, [(n, make_text(n)) for n in range(150)]), labels
    )


def test_learns_context_dependent_toxicity_from_document_labels(phrase_model):
    texts = [
        "you Rotten turnip, you",
        "a rotten old turnip",
        "a turnip rotten inside",
        "turnip",
    ]
    scored = phrase_model(pa.array(texts)).to_pylist()
    assert [row["score"] > 0.5 for row in scored] == [True, False, False, False]
    assert [
        [(span["start"], span["end"]) for span in row["spans"]] for row in scored
    ] == [[(4, 17)], [], [], []]


def brute_force_score_and_spans(model, text):
    """Compute a short text's score and spans by enumerating and weighting all tag sequences."""
    tagger = model.tagger
    matches = list(re.finditer(r"[^\W_]+", text.lower()))
    feature_keys = [
        (kind, value)
        for kind, values in enumerate(tagger.features)
        for value in values.to_pylist()
    ]
    feature_keys += [
        (side, bigram)
        for bigram in tagger.pairs.tolist()
        for side in ("first", "second")
    ]
    weights = dict(zip(feature_keys, tagger.weights, strict=True))
    features = [
        list(enumerate([word[0], *(word[0][:n] for n in STEM_LENGTHS)]))
        for word in matches
    ]
    for n, (first, second) in enumerate(pairwise(matches)):
        (bigram,) = extract_bigrams(
            TokenizedTexts.of(pa.array([f"{first[0]} {second[0]}"]), NOT_SPACE)
        )[1].tolist()
        features[n].append(("first", bigram))
        features[n + 1].append(("second", bigram))
    emissions = [
        tagger.bias + sum(weights.get(key, 0) for key in word_features)
        for word_features in features
    ]
    tag_seqs = np.array(list(product([0, 1], repeat=len(matches))))
    likelihoods = np.exp(
        tag_seqs @ emissions
        + tagger.stay * (tag_seqs[:, 1:] * tag_seqs[:, :-1]).sum(axis=1)
    )
    marginals = likelihoods @ tag_seqs / likelihoods.sum()

    top_marginals = sorted(marginals[marginals > 1e-3], reverse=True)
    doc_features = [
        1,
        sum(-math.log(1 - 0.999 * p) for p in top_marginals[:3]) ** 0.5,
        sum(top_marginals) ** 0.5,
    ]
    runs = [
        list(run)
        for is_toxic, run in groupby(
            zip(matches, marginals), lambda pair: pair[1] >= 0.5
        )
        if is_toxic
    ]
    return 1 / (1 + math.exp(-model.calibration @ doc_features)), [
        (run[0][0].start(), run[-1][0].end()) for run in runs
    ]


def test_scores_and_spans_match_brute_force(model, phrase_model):
    rng = random.Random(3)
    fragments = [
        *TOXIC_WORDS,
        "zyxwormish",
        "rotten turnip",
        "rotten",
        "turnip",
        "é",
        *words(1, 5),
    ]
    texts = [", ".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(60)]
    for fitted_model in (model, phrase_model):
        for text, row in zip(texts, fitted_model(pa.array(texts)).to_pylist()):
            score, spans = brute_force_score_and_spans(fitted_model, text)
            assert row["score"] == pytest.approx(score, abs=1e-7)
            assert [(span["start"], span["end"]) for span in row["spans"]] == spans


def test_relabel_tags_likely_toxic_words_and_clears_explained_away_words():
    marginals = np.array([0.001, 0.1, 0.001, 0.3, 0.99, 0.9, 0.01, 0.01, 0.01])
    tags = relabel(
        marginals, np.array([0, 3, 5, 6, 9]), np.array([True, True, False, True])
    )
    assert np.flatnonzero(tags).tolist() == [1, 4]


def test_balanced_sample_respects_row_and_size_limits(spark):
    examples = spark.range(100).selectExpr(
        "repeat('x', 100) AS text", "id < 50 AS toxic", "id AS lot"
    )
    assert (
        len(_draw_balanced_sample(examples, 10, 1 << 20)),
        len(_draw_balanced_sample(examples, 100, 2000)),
    ) == (10, 20)
