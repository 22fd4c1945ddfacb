"""Test language identification signals individually and combined. All language samples, sites and pages are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedforge.llm import language_id
from feedforge.llm.language_id import fit_text_model, identify_languages
from tests.archives import create_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import with_clashing_columns

SYLLABLES = {
    "de": "sch ung ei ü keit ich",
    "en": "th ing wh ly ed ow",
    "fr": "eau é oi que aux ç",
}
LABELLED_SCHEMA = "lang string, text string"
LONG_TEXT_LENGTH = 250_000
BOILERPLATE_HTML = [
    "<nav>Home</nav>",
    "<nav-bar>Home</nav-bar>",
    "<div><nav>Home</div>",
    "<script-x>",
    "<script src=a />",
]
JAPANESE_TEXT = "これは試験のために作った文章で、特別な意味はありません。" * 3


def generate_language_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(n_words))


def pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "page_id string, url string, html string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 200, seed))
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return fit_text_model(
        create_df(
            spark,
            [*rows, (None, "x"), ("", "x"), ("EN", None), ("en", "")],
            LABELLED_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def found(spark, model):
    def make_site_pages(lang, host, count):
        return [
            (
                f"{lang} {host} {n}",
                f"https://{host}/{n}",
                f'<html lang="{lang}"><p>{generate_language_text(lang, 30, 100 + n)}</p>',
            )
            for n in range(count)
        ]

    noise = generate_language_text("fr", 300)
    cases = [
        (
            "text against markup",
            "https://a.big.com/fr/",
            f"<html lang=fr><p>{generate_language_text('de', 60)}",
        ),
        (
            "hidden text",
            None,
            f"<script>{noise}</script><!-- {noise} --><nav>{noise}</nav><p title='{noise}'>{generate_language_text('de', 20)}",
        ),
        (
            "entities",
            None,
            "<p>&eacute;&ccedil; &#231;&eacute; &eacute;&eacute; &#" + "9" * 5000,
        ),
        ("declared", None, "<HTML class=x xml:lang='DE-at'>"),
        ("declared in meta", None, '<meta content="fr" http-equiv="Content-Language">'),
        ("unknown declaration", "https://b.jp/", "<html lang=xx>"),
        ("path", "https://new.org/de-CH/1", "123"),
        ("host", "https://user@DE.big.com:8080/x", None),
        ("domain", "https://other.petit.co.uk/", ""),
        ("suffix", "https://unseen.at/", "<p></p>"),
        ("nothing", None, None),
        *(
            (
                boilerplate,
                None,
                f"<html lang=en>{boilerplate}<p>{generate_language_text('fr', 60)}<nav>end</nav>",
            )
            for boilerplate in BOILERPLATE_HTML
        ),
        ("unknown script", "https://a.jp/", f"<html lang=ja><p>{JAPANESE_TEXT}"),
        (
            "unknown script on a known site",
            "https://a.big.com/",
            f"<html lang=en><p>{JAPANESE_TEXT}",
        ),
        (
            "long",
            None,
            f"<p>{generate_language_text('en', 200)} {generate_language_text('fr', LONG_TEXT_LENGTH)}",
        ),
        *[(None, "not a url", generate_language_text("fr", 20))] * 2,
    ]
    site_pages = [
        *make_site_pages("en", "a.big.com", 60),
        *make_site_pages("de", "de.big.com", 20),
        *make_site_pages("fr", "www.petit.co.uk", 20),
    ]
    rows = identify_languages(pages(spark, [*site_pages, *cases]), model).collect()
    assert len(rows) == len(site_pages) + len(cases)
    return {row.page_id: row for row in rows}


def test_classifies_held_out_texts_correctly(found):
    assert all(
        row.lang == row.text_lang == page_id[:2]
        for page_id, row in found.items()
        if page_id and page_id[2] == " "
    )
    assert all(1 / 4 <= row.probability <= 1 for row in found.values())


@pytest.mark.parametrize(
    ("case", "lang"),
    [
        ("text against markup", "de"),
        ("hidden text", "de"),
        ("entities", "fr"),
        ("declared", "de"),
        ("declared in meta", "fr"),
        ("unknown declaration", "und"),
        ("unknown script", "und"),
        ("unknown script on a known site", "und"),
        *((boilerplate, "fr") for boilerplate in BOILERPLATE_HTML),
        ("path", "de"),
        ("host", "de"),
        ("domain", "fr"),
        ("suffix", "de"),
        ("nothing", "en"),
        ("long", "fr"),
        (None, "fr"),
    ],
)
def test_predicts_language_from_available_signals(found, case, lang):
    assert found[case].lang == lang


def test_prior_excludes_current_page(found):
    assert (
        found["text against markup"].prior_lang == "en"
        and found["nothing"].text_lang is None
    )


def hash_trigrams(text):
    padded_words = [
        b" " + word + b" "
        for word in re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
    ]
    trigrams = (
        int.from_bytes(word[i : i + 3])
        for word in padded_words
        for i in range(len(word) - 2)
    )
    return [trigram * 0x9E3779B1 % 2**32 >> 16 for trigram in trigrams]


def test_posterior_matches_reference_implementation(spark, model):
    rng = random.Random(3)
    classes = [*SYLLABLES, "und"]
    hosts = ["a.one.com", "b.one.com", "two.com", "a.three.fr", "four.fr", "five.jp"]
    samples = [
        (
            rng.choice(hosts),
            *rng.choices(["de", "en", "fr", "xx", ""], k=2),
            generate_language_text(lang, rng.randrange(3), seed),
        )
        for seed, lang in enumerate(rng.choices(list(SYLLABLES), [1, 3, 2], k=80))
    ]
    samples += [("five.jp", "xx", "", "試験"), ("two.com", "de", "en", "ei th")]

    def normalize(weights):
        return weights / weights.sum()

    def compute_text_likelihood(text):
        lang_counts = [
            Counter(
                hash_trigrams(
                    " ".join(
                        generate_language_text(lang, 200, seed) for seed in range(5)
                    )
                )
            )
            for lang in SYLLABLES
        ]
        buckets = hash_trigrams(text)
        log_likelihoods = [
            sum(
                np.log(0.99 * counts[bucket] / counts.total() + 0.01 / 65536)
                for bucket in buckets
            )
            for counts in lang_counts
        ]
        return normalize(
            np.exp(
                np.array([*log_likelihoods, -len(buckets) * np.log(65536)])
                / (3 + len(buckets) / 60)
            )
        )

    text_likelihoods = np.array([compute_text_likelihood(text) for *_, text in samples])
    soft_counts = (
        text_likelihoods * np.array([bool(text) for *_, text in samples])[:, None]
    )

    def compute_hint_likelihoods(hints):
        counts = (
            np.array(
                [soft_counts[np.array(hints) == lang].sum(axis=0) for lang in classes]
            )
            + 16 * np.eye(4)
            + 1
        )
        return [
            counts[classes.index(hint)] / counts.sum(axis=0) if hint in classes else 1
            for hint in hints
        ]

    declared_likelihoods = compute_hint_likelihoods(
        [sample[1].replace("xx", "und") for sample in samples]
    )
    path_likelihoods = compute_hint_likelihoods([sample[2] for sample in samples])
    rows = [
        (
            str(i),
            f"http://{sample[0]}/{sample[2]}",
            f"<html lang={sample[1]}><p>{sample[3]}",
        )
        for i, sample in enumerate(samples)
    ]
    for row in identify_languages(pages(spark, rows), model).collect():
        i, host_labels = int(row.page_id), row.host.split(".")
        tld_lang = {"fr": "fr", "jp": "und"}.get(host_labels[-1])
        prior = normalize(
            normalize(soft_counts.sum(axis=0) + 1) + 4 * (np.array(classes) == tld_lang)
        )
        for depth in (1, 2, 3):
            peer_indices = [
                j
                for j, sample in enumerate(samples)
                if j != i and sample[0].split(".")[-depth:] == host_labels[-depth:]
            ]
            prior = normalize(soft_counts[peer_indices].sum(axis=0) + 5 * prior)
        posterior = normalize(
            prior * text_likelihoods[i] * declared_likelihoods[i] * path_likelihoods[i]
        )
        assert (row.lang, row.probability) == (
            classes[posterior.argmax()],
            pytest.approx(posterior.max(), abs=1e-5),
        )


def test_ties_resolve_to_first_language_and_empty_input_returns_no_rows(spark, model):
    assert_rows_equal(
        identify_languages(pages(spark, [("a", None, None)]), model).select(
            "lang", "probability"
        ),
        [("de", 0.25)],
    )
    assert identify_languages(pages(spark, []), model).isEmpty()


def test_empty_model_predicts_undetermined_and_too_many_languages_raises(
    spark, monkeypatch
):
    empty_model = fit_text_model(create_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(pages(spark, [("a", "http://a.fr", "text")]), empty_model)
        .first()
        .lang
        == "und"
    )
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="languages"):
        fit_text_model(create_df(spark, [("a", ""), ("b", "")], LABELLED_SCHEMA))
