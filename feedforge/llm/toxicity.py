"""Scores documents for toxicity and detects toxic spans with a conditional random field (CRF).

The CRF is fitted on a bounded sample of labelled texts and then applied to every word of every
document in one pass, without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from feedforge.llm.arrays import (
    NOT_SPACE_OR_PUNCTUATION,
    TokenizedTexts,
    nest,
    positions_in_row,
    make_struct_array,
)
from feedforge.llm.crf import SpanTagger, minimize_lbfgs
from feedforge.llm.frames import (
    share,
    stage,
    make_text_udf,
    sanitize_text,
    with_struct_fields,
)
from feedforge.llm.weak_labels import fit_to_text_labels
from feedforge.operators.grouping import summarize, union_all
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# Limits on the training sample, in documents and bytes of text. Each class gets half of each limit.
MAX_TRAINING_DOCS = 6_000
MAX_TRAINING_BYTES = 6 << 20

# Scores use only a document's top-k toxic words and its most toxic passage, to avoid length bias.
_TOP_K_WORDS = 3
_PASSAGE_WORDS = 150
_SCORE_SCHEMA = (
    "score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, probability: DOUBLE>>"
)


def _words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into runs of Unicode letters, marks and digits. Other characters become spaces to preserve offsets."""
    return TokenizedTexts.of(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " "),
        NOT_SPACE_OR_PUNCTUATION,
    )


def _compute_document_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the calibration features of each text.

    These are an intercept, the square root of the surprisal of its top-k toxic words all being clean,
    and the square root of the expected number of toxic words in its most toxic passage.
    """
    candidates = np.flatnonzero(marginals > 1e-3)
    text_indices = np.searchsorted(bounds, candidates, "right") - 1
    prefix_sums = np.append(0, np.cumsum(marginals[candidates]))
    passage_ends = np.searchsorted(
        candidates, np.minimum(candidates + _PASSAGE_WORDS, bounds[text_indices + 1])
    )
    max_passage_sums = np.zeros(len(bounds) - 1)
    np.maximum.at(
        max_passage_sums, text_indices, prefix_sums[passage_ends] - prefix_sums[:-1]
    )

    sorted_marginals = marginals[candidates][
        np.lexsort((-marginals[candidates], text_indices))
    ]
    is_top_k = (
        positions_in_row(np.searchsorted(text_indices, np.arange(len(bounds))))
        < _TOP_K_WORDS
    )
    surprisal = np.bincount(
        text_indices[is_top_k],
        -np.log1p(-0.999 * sorted_marginals[is_top_k]),
        len(bounds) - 1,
    )
    return np.stack(
        [np.ones(len(surprisal)), np.sqrt(surprisal), np.sqrt(max_passage_sums)], axis=1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic-word tagger and the logistic regression weights that map its marginals to a document score."""

    tagger: SpanTagger
    calibration: np.ndarray

    @classmethod
    def calibrated(
        cls,
        tagger: SpanTagger,
        words: TokenizedTexts,
        is_toxic: np.ndarray,
        odds_correction: float,
    ) -> ToxicityModel:
        """Fit the calibration weights to the ``is_toxic`` labels. ``odds_correction`` adjusts for class sampling."""
        features = _compute_document_features(tagger.marginals(words), words.bounds)
        # With few examples the weights stay near this prior: no evidence is clean, one high-confidence word is toxic.
        prior_weights = np.array([-3.0, 1.5, 1.0])
        logit_offset = math.log(odds_correction)
        if is_toxic.all() or not is_toxic.any():
            return cls(tagger, prior_weights)

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ weights - logit_offset
            deviation = weights - prior_weights
            value = (
                np.logaddexp(0, logits).sum()
                - logits[is_toxic].sum()
                + deviation @ deviation / 2
            )
            return value, (_sigmoid(logits) - is_toxic) @ features + deviation

        return cls(tagger, minimize_lbfgs(loss, prior_weights, 100))

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = _words(texts)
        marginals = self.tagger.marginals(words)
        first, last = words.runs(marginals >= 0.5)
        start, end = words.offsets(first, last)
        spans = make_struct_array(
            start=start,
            end=end,
            probability=np.maximum.reduceat(marginals, first).round(9),
        )
        scores = _sigmoid(
            _compute_document_features(marginals, words.bounds) @ self.calibration
        ).round(9)
        return make_struct_array(
            score=scores, spans=nest(spans, np.searchsorted(first, words.bounds))
        )


def _draw_balanced_sample(
    examples: DataFrame, max_docs: int, max_bytes: int
) -> pa.Table:
    """Sample whole texts in hash (``lot``) order until each class reaches half of either limit."""
    class_samples = (
        examples.where(predicate).orderBy("lot").limit(max_docs // 2)
        for predicate in ("toxic", "NOT toxic")
    )
    cumulative_bytes = "sum(octet_length(text)) OVER (PARTITION BY toxic ORDER BY lot, text ROWS UNBOUNDED PRECEDING) AS used"
    sample = (
        union_all(class_samples)
        .where(f"octet_length(text) <= {max_bytes // 16}")
        .selectExpr("*", cumulative_bytes)
    )
    return (
        sample.where(f"used <= {max_bytes // 2}")
        .toArrow()
        .sort_by([("lot", "ascending"), ("text", "ascending")])
    )


def _odds_correction(labels: DataFrame, sample_labels: np.ndarray) -> float:
    """Return the odds of a toxic label across all ``labels``, divided by its odds in the sample."""
    n_toxic, n_clean = labels.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    return (
        (n_toxic + 1)
        / (n_clean + 1)
        * (np.sum(~sample_labels) + 1)
        / (np.sum(sample_labels) + 1)
    )


def fit_on_spans(
    examples: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a model on rows with ``text`` and annotated ``spans``, whose ``start`` and ``end`` are code point offsets.

    A text without spans is treated as clean. Sample limits apply as in ``fit_on_labels``.
    """
    valid_spans = "filter(spans, span -> span.start < span.end)"
    rows = examples.selectExpr(
        f"{sanitize_text()} AS text", f"{valid_spans} AS spans", "xxhash64(text) AS lot"
    )
    rows = rows.selectExpr("*", "coalesce(array_size(spans) > 0, false) AS toxic")
    sample = _draw_balanced_sample(rows, max_docs, max_bytes)
    words = _words(sample["text"].combine_chunks())
    is_toxic = sample["toxic"].to_numpy()
    tagger = SpanTagger.fit(words, words.touched_by(sample["spans"].combine_chunks()))
    return ToxicityModel.calibrated(
        tagger, words, is_toxic, _odds_correction(rows, is_toxic)
    )


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a model on ``docs`` with a ``toxic`` label of 0 or 1 in ``labels``; ``weak_labels`` infers word labels.

    At most ``max_docs`` documents and ``max_bytes`` of text are used, sampled by a hash of ``doc_id``.
    Texts are never truncated; those larger than ``max_bytes // 16`` are skipped. Labels with a null id
    or value are ignored, and a document with conflicting labels is treated as toxic. Without examples
    of both classes the model flags nothing as toxic.
    """
    valid_labels = labels.where("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = summarize(
        valid_labels, ["doc_id"], toxic="max(int(toxic)) > 0"
    ).selectExpr("*", "xxhash64(doc_id) AS lot")
    doc_labels = stage(doc_labels, "toxicity-labels")
    sampled_labels = union_all(
        doc_labels.where(predicate).orderBy("lot").limit(max_docs // 2)
        for predicate in ("toxic", "NOT toxic")
    )
    examples = (
        docs.selectExpr("doc_id", f"{sanitize_text()} AS text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    sample = _draw_balanced_sample(
        stage(examples, "toxicity-examples"), max_docs, max_bytes
    )
    words = _words(sample["text"].combine_chunks())
    is_toxic = sample["toxic"].to_numpy()
    return ToxicityModel.calibrated(
        fit_to_text_labels(words, is_toxic),
        words,
        is_toxic,
        _odds_correction(doc_labels, is_toxic),
    )


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(share(docs.sparkSession, model), _SCORE_SCHEMA)(
        sanitize_text()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each ``text`` for toxicity and locate its toxic spans.

    Each row is scored on its full text alone, regardless of length, so duplicate rows get identical results.
    A null or empty text gets the baseline score of a text with no toxic evidence. Empty input returns no rows.

    Returns:
        ``docs`` with these columns added or replaced: ``score``, the probability that the document is
        toxic, and ``spans``, the runs of words that are more likely toxic than not, with ``start`` and
        ``end`` as zero-based code point offsets and the highest word ``probability`` in the span.
    """
    return with_struct_fields(docs, _build_score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``score_toxicity`` score is below ``threshold``."""
    return docs.where(_build_score_column(docs, model)["score"] < threshold)
