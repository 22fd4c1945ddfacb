"""Identifies the language of web pages by combining text, markup, URL and site-level signals.

The posterior of a language is the product of

* the likelihood of the visible text under its byte-trigram model,
* the likelihoods of the declared language and of a language code at the start of the URL path, and
* a hierarchical prior: the host is smoothed towards its domain, the domain towards its top-level
  domain (TLD), and the TLD towards the corpus distribution and its country's main language.

The last two are estimated from the input pages, using each page's text-only posterior as a soft vote.
A page's own vote is excluded from its prior (leave-one-out). An extra class, ``und``, covers all
languages missing from the model and has a uniform trigram distribution.
"""

from __future__ import annotations

import html
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from feedforge.functions.sql import let, literal, text_array
from feedforge.llm.arrays import (
    nest,
    make_struct_array,
    row_sums,
    split_batches,
    unpack,
)
from feedforge.llm.frames import share, stage, make_text_udf, sanitize_text
from feedforge.llm.urls import extract_host, extract_path
from feedforge.operators.grouping import summarize
from feedforge.operators.skew import salted_join
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# A model has a row of 2 ** _HASH_BITS weights per language, so this bounds what is collected and broadcast.
MAX_LANGUAGES = 200
_HASH_BITS = 16
# Cap on a text's effective sample size. Trigrams overlap and words repeat, so they are not independent observations.
_MAX_OBSERVATIONS = 60
# Prior confidence in a declared language or country-code TLD, and its strength as a pseudo-count of pages.
_PRIOR_TRUST, _PRIOR_PAGES = 0.8, 20

# Selected country-code TLDs, grouped by the country's main language.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

UNDETERMINED = "und"

# A tag name ends at whitespace, a slash or the end of the tag.
_TAG_TAIL_PATTERN = r"(?:[\s/][^<>]*)?>"
# Browsers render nothing after an opening script or style tag until it is closed.
_SCRIPT_STYLE_PATTERN = "|".join(
    rf"<{tag}{_TAG_TAIL_PATTERN}.*?(?:</{tag}{_TAG_TAIL_PATTERN}|$)"
    for tag in ("script", "style")
)
_HIDDEN_CONTENT_PATTERN = rf"(?is)<!--.*?(?:-->|$)|<(?:script|style)(?:\s[^<>]*)?/>|{_SCRIPT_STYLE_PATTERN}|[\x01\x02]"
# These elements contain site-wide boilerplate rather than page content.
_BOILERPLATE_TAGS = ("nav", "footer", "aside")
_MARKUP_PATTERN = r"(?i)<[/!?]?[a-z][^<>]*>|&#[0-9]{9,};?"
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_PATH_LANG_PATTERN = r"(?i)^/([a-z]{2,3})(?:[-_][a-z]{2,4})?(?:/|$)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_HINT_COLUMNS = ("declared_hint", "path_hint")


def extract_visible_text(pages: pa.Array) -> pa.Array:
    """Strip markup and properly closed nav, footer and aside elements from each page."""
    pages = pc.replace_substring_regex(pages, _HIDDEN_CONTENT_PATTERN, " ")
    for tag in _BOILERPLATE_TAGS:
        # Replace tags with single-character sentinels so a match cannot span a second opening tag.
        open_marked = pc.replace_substring_regex(
            pages, f"(?i)<{tag}{_TAG_TAIL_PATTERN}", "\x01"
        )
        all_marked = pc.replace_substring_regex(
            open_marked, f"(?i)</{tag}{_TAG_TAIL_PATTERN}", "\x02"
        )
        pages = pc.replace_substring_regex(
            all_marked, r"\x01[^\x01\x02]*\x02|[\x01\x02]", " "
        )
    return pa.array(
        map(
            html.unescape,
            pc.replace_substring_regex(pages, _MARKUP_PATTERN, " ").to_pylist(),
        ),
        pa.string(),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the byte trigrams centred on a letter, and per-text offsets. Non-letter bytes count as spaces."""
    data, bounds = unpack(texts)
    letters = np.insert(
        np.frombuffer(data.tobytes().translate(_LETTER_TRANSLATION_TABLE), np.uint8),
        bounds,
        0x20,
    ).astype(np.uint32)
    hashes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _HASH_BITS)
    centres = np.flatnonzero(letters[1:-1] != 0x20)
    return hashes[centres], np.searchsorted(centres, bounds + np.arange(len(bounds)))


@dataclass(frozen=True)
class TextModel:
    """Per-language log probabilities of every trigram hash. Languages are sorted ascending, with ``und`` last."""

    languages: list[str]
    log_probabilities: np.ndarray

    def __call__(self, pages: pa.Array) -> pa.StructArray:
        """Return whether each page has visible letters, and its tempered log likelihoods relative to the best language."""
        hashes, bounds = _hash_trigrams(extract_visible_text(pages))
        scores = np.column_stack(
            [
                row_sums(log_probs[hashes].astype(np.float64), bounds)
                for log_probs in self.log_probabilities
            ]
        )
        scores /= 3 + np.diff(bounds)[:, None] / _MAX_OBSERVATIONS
        scores -= scores.max(axis=1, keepdims=True)
        log_likelihoods = nest(
            scores.ravel(), np.arange(len(bounds)) * len(self.languages)
        )
        return make_struct_array(has_text=np.diff(bounds) > 0, text=log_likelihoods)


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a trigram model per ``lang`` on the full ``text``. Unlabelled and ``und`` rows are ignored.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` languages.
    """
    texts = docs.selectExpr("lower(lang) AS lang", f"{sanitize_text()} AS text")
    labelled = texts.where(f"lang NOT IN ('', '{UNDETERMINED}')")
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    languages.append(UNDETERMINED)
    n_cells = len(languages) << _HASH_BITS

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(n_cells, np.int64)
        for batch in split_batches(batches, "text"):
            hashes, bounds = _hash_trigrams(batch["text"])
            lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            np.add.at(
                partial_counts,
                np.repeat(lang_indices << _HASH_BITS, np.diff(bounds)) + hashes,
                1,
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_counts),
                "n": partial_counts[partial_counts > 0],
            }
        )

    sparse_counts = summarize(
        labelled.mapInArrow(count_trigrams, "cell BIGINT, n BIGINT"),
        ["cell"],
        n="sum(n)",
    ).toArrow()
    counts = np.zeros(n_cells)
    counts[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    counts = counts.reshape(len(languages), -1)
    counts[-1] = 1
    # Reserve fixed probability mass for unseen trigrams so low-resource languages are not favoured on unknown scripts.
    probabilities = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / counts.shape[1]
    )
    return TextModel(languages, np.log(probabilities).astype(np.float32))


def _double_array_literal(values: Iterable[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def _normalize_weights(weights_expr: str) -> str:
    return let(
        "w",
        weights_expr,
        "aggregate(w, 0D, (total, x) -> total + x, total -> transform(w, x -> x / total))",
    )


def _extract_page_features(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract all per-page features in a single pass over the HTML."""
    declared_exprs = (
        f"nullif(lower(regexp_extract(html, {literal(pattern)})), '')"
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    score_udf = make_text_udf(
        share(pages.sparkSession, model), "has_text BOOLEAN, text ARRAY<DOUBLE>"
    )
    parsed_pages = pages.select(
        "page_id",
        expr(
            f"nullif(rtrim('.', substring_index(substring_index({extract_host('url')}, '@', -1), ':', 1)), '') AS host"
        ),
        expr(f"coalesce({', '.join(declared_exprs)}) AS declared_lang"),
        expr(
            f"nullif(lower(regexp_extract({extract_path('url')}, {literal(_PATH_LANG_PATTERN)})), '') AS path_lang"
        ),
        score_udf(sanitize_text("html")).alias("read"),
    )
    known_languages = text_array(model.languages)
    return parsed_pages.selectExpr(
        "* EXCEPT (read)",
        # A short path prefix may not be a language code, whereas a declaration always names a language.
        f"IF(NOT array_contains({known_languages}, declared_lang), '{UNDETERMINED}', declared_lang) AS declared_hint",
        f"IF(array_contains({known_languages}, path_lang), path_lang, NULL) AS path_hint",
        f"coalesce(nullif(regexp_extract(host, {literal(_DOMAIN_PATTERN)}), ''), host) AS domain",
        "substring_index(host, '.', -1) AS suffix",
        "read.*",
        f"transform({_normalize_weights('transform(read.text, x -> exp(x))')}, p -> IF(read.has_text, p, 0)) AS vote",
    )


def _aggregate_votes(
    rows: DataFrame,
    keys: list[str],
    votes_col: str,
    n_languages: int,
    name: str = "votes",
) -> DataFrame:
    sum_expr = f"array({', '.join(f'coalesce(sum({votes_col}[{i}]), 0)' for i in range(n_languages))})"
    return summarize(rows, keys, **{name: sum_expr}, n_rows="count(*)")


def _with_host_votes(features: DataFrame, n_languages: int) -> DataFrame:
    """Add the vote totals of each page's host, domain and TLD. Each level is rolled up from the one below it."""
    hosts = stage(
        _aggregate_votes(
            features, ["suffix", "domain", "host"], "vote", n_languages, "host_votes"
        ),
        "host-votes",
    )
    domains = stage(
        _aggregate_votes(
            hosts, ["suffix", "domain"], "host_votes", n_languages, "domain_votes"
        ),
        "domain-votes",
    )
    suffixes = stage(
        _aggregate_votes(
            domains, ["suffix"], "domain_votes", n_languages, "suffix_votes"
        ),
        "suffix-votes",
    )

    def join_parent_votes(
        rows: DataFrame, parents: DataFrame, join_key: str, row_id: str
    ) -> DataFrame:
        vote_cols = [name for name in parents.columns if name.endswith("_votes")]
        parent_votes = parents.selectExpr(join_key, "n_rows AS n_children", *vote_cols)
        return salted_join(rows, parent_votes, [join_key], "n_children", row_id).drop(
            "n_children"
        )

    hosts = stage(
        join_parent_votes(
            hosts,
            join_parent_votes(domains, suffixes, "suffix", "domain"),
            "domain",
            "host",
        ),
        "host-priors",
    )
    return join_parent_votes(features, hosts, "host", "page_id, text")


def _build_prior_expr(
    features: DataFrame, languages: list[str], smoothing: float
) -> str:
    corpus_prior = (
        np.array(_aggregate_votes(features, [], "vote", len(languages)).first().votes)
        + 1
    )
    corpus_prior /= corpus_prior.sum()
    lang_by_suffix = {
        suffix: lang if lang in languages else UNDETERMINED
        for lang, suffixes in COUNTRY_SUFFIXES.items()
        for suffix in suffixes.split()
    }
    country_lang = f"try_element_at(map_from_arrays({text_array(lang_by_suffix)}, {text_array(lang_by_suffix.values())}), suffix)"
    country_boost = (
        f"IF(name <=> {country_lang}, {_PRIOR_TRUST / (1 - _PRIOR_TRUST)}D, 0)"
    )
    prior = _normalize_weights(
        f"zip_with({_double_array_literal(corpus_prior)}, {text_array(languages)}, (p, name) -> p + {country_boost})"
    )
    for level in ("suffix", "domain", "host"):
        leave_one_out_votes = f"greatest({level}_votes[n] - vote[n], 0)"
        prior = _normalize_weights(
            f"transform({prior}, (p, n) -> {leave_one_out_votes} + {float(smoothing)}D * p)"
        )
    return prior


def _estimate_hint_likelihoods(
    features: DataFrame, hint_col: str, languages: list[str]
) -> DataFrame:
    """Estimate log P(hint | true language) for each known language as the value of ``hint_col``."""
    n_languages = len(languages)
    counts = _PRIOR_PAGES * (
        _PRIOR_TRUST * np.eye(n_languages) + (1 - _PRIOR_TRUST) / n_languages
    )
    for row in _aggregate_votes(
        features.where(f"{hint_col} IS NOT NULL"), [hint_col], "vote", n_languages
    ).collect():
        counts[languages.index(row[hint_col])] += row.votes
    table = pa.table(
        {
            hint_col: languages,
            f"{hint_col}_says": np.log(counts / counts.sum(axis=0)).tolist(),
        }
    )
    return features.sparkSession.createDataFrame(table)


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict each page's language from its ``html`` and ``url``, using ``und`` for languages not in the model.

    ``smoothing`` is the weight of each parent level's prior, as a pseudo-count of pages.

    Each row is a page and casts one vote, including duplicates. The full output of ``extract_visible_text``
    is scored. A null or empty ``html`` or ``url`` contributes no evidence, so the page falls back to its prior.
    Ties are broken alphabetically, with ``und`` last. Other columns are ignored, and empty input
    returns an empty result.

    Returns:
        ``page_id``, ``host``, ``lang`` and its posterior ``probability``, then the prediction of each signal alone:
        ``text_lang``, ``declared_lang``, ``path_lang`` and ``prior_lang``.
    """
    languages = model.languages
    features = stage(_extract_page_features(pages, model), "language-evidence")
    enriched = _with_host_votes(features, len(languages))
    for hint_col in _HINT_COLUMNS:
        enriched = enriched.join(
            broadcast(_estimate_hint_likelihoods(features, hint_col, languages)),
            hint_col,
            "left",
        )
    hint_log_likelihood = " + ".join(
        f"coalesce({hint_col}_says[n], 0)" for hint_col in _HINT_COLUMNS
    )
    enriched = enriched.selectExpr(
        "*", f"{_build_prior_expr(features, languages, smoothing)} AS prior"
    )
    posterior = _normalize_weights(
        f"transform(prior, (p, n) -> p * exp(text[n] + {hint_log_likelihood}))"
    )
    scored = enriched.selectExpr("*", f"{posterior} AS posterior")

    def argmax_language(scores_col: str) -> str:
        return f"element_at({text_array(languages)}, int(array_position({scores_col}, array_max({scores_col}))))"

    return scored.selectExpr(
        "page_id",
        "host",
        f"{argmax_language('posterior')} AS lang",
        "round(array_max(posterior), 6) AS probability",
        f"IF(has_text, {argmax_language('text')}, NULL) AS text_lang",
        "declared_lang",
        "path_lang",
        f"{argmax_language('prior')} AS prior_lang",
    )
