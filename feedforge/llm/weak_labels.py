"""Derives weak word-level labels from text-level labels, for corpora without span annotations.

The initial labels flag words, stems and bigrams that are far more frequent in toxic texts.
A CRF is fitted to those labels, and its marginals are then used to relabel the words of toxic texts.
"""

from __future__ import annotations

import math

import numpy as np

from feedforge.llm.arrays import TokenizedTexts, row_indices, row_sums, mix64
from feedforge.llm.crf import SpanTagger, extract_word_features, extract_bigrams

# Minimum toxic-to-clean frequency ratio, and minimum number of toxic texts, for a feature to be selected.
MIN_RATE_RATIO = 10.0
MIN_TOXIC_TEXTS = 3
# Maximum number of relabelling iterations; training stops early if the labels converge.
MAX_RELABELLINGS = 2


def _is_new_context(words: TokenizedTexts, toxic: np.ndarray) -> np.ndarray:
    """Return, for each word, whether the trigrams ending and starting at it are both first occurrences in its class."""
    codes = words.codes.astype(np.uint64)
    trigram_hashes = mix64(
        mix64(mix64(2 * codes + toxic) + np.roll(codes, 1)) + np.roll(codes, 2)
    )
    is_new = np.zeros(len(codes), bool)
    is_new[np.unique(trigram_hashes, return_index=True)[1]] = True
    return is_new & np.roll(is_new, -2)


class _ClassContrast:
    """Compares feature frequencies between toxic and clean texts. Duplicate passages are counted once."""

    def __init__(self, words: TokenizedTexts, toxic: np.ndarray) -> None:
        self._text_of = row_indices(words.bounds)
        self._n_texts = len(toxic)
        self.in_toxic = toxic[self._text_of]
        is_counted = _is_new_context(words, self.in_toxic)
        self._hits, self._misses = (
            is_counted & self.in_toxic,
            is_counted & ~self.in_toxic,
        )
        self.chance = self._hits.sum() / max(is_counted.sum(), 1)

    def tally(self, positions: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Count the ``features`` found at word ``positions``. Returns two rows: toxic counts and clean counts."""
        return np.stack(
            [
                np.bincount(features, mask[positions])
                for mask in (self._hits, self._misses)
            ]
        )

    def strength(self, n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio against the base rate, or 0 where ``MIN_RATE_RATIO`` is not met."""
        toxic_rate = np.clip(n_toxic / np.maximum(n_toxic + n_clean, 1), 1e-9, 1 - 1e-9)
        llr = n_toxic * np.log(toxic_rate / self.chance) + n_clean * np.log(
            (1 - toxic_rate) / (1 - self.chance)
        )
        return np.where(
            n_toxic / self.chance >= MIN_RATE_RATIO * n_clean / (1 - self.chance),
            llr,
            0.0,
        )

    def telling(
        self, positions: np.ndarray, features: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a mask of the features that score above ``threshold`` and occur in enough toxic texts."""
        is_significant = self.strength(*self.tally(positions, features)) > threshold
        text_features = (
            np.unique(
                (features * self._n_texts + self._text_of[positions])[
                    self._hits[positions]
                ]
            )
            // self._n_texts
        )
        return is_significant & (
            np.bincount(text_features, minlength=len(is_significant)) >= MIN_TOXIC_TEXTS
        )


def _find_discriminative_forms(
    words: TokenizedTexts, contrast: _ClassContrast
) -> np.ndarray:
    """Return a vocabulary mask of the words whose surface form or stem indicates toxicity.

    Features are selected greedily by log-likelihood ratio. The words of each selected feature are removed
    from the counts, so a shorter stem is not selected on evidence that a longer one already explains.
    """
    positions, threshold, candidates = (
        np.arange(len(words.codes)),
        math.log(len(words.vocabulary)),
        [],
    )
    for column in extract_word_features(words.vocabulary):
        feature_ids = column.dictionary_encode().indices.to_numpy().astype(np.int64)
        is_discriminative = contrast.telling(
            positions, feature_ids[words.codes], threshold
        )
        candidates += [
            np.flatnonzero(feature_ids == feature_id)
            for feature_id in np.flatnonzero(is_discriminative)
        ]

    counts = contrast.tally(positions, words.codes)
    selected = np.zeros(len(words.vocabulary), bool)
    while candidates:
        scores = contrast.strength(
            *np.transpose([counts[:, word_ids].sum(axis=1) for word_ids in candidates])
        )
        if scores.max() <= threshold:
            break
        best = candidates[scores.argmax()]
        selected[best], counts[:, best] = True, 0
        candidates = [
            word_ids for word_ids, score in zip(candidates, scores) if score > threshold
        ]
    return selected


def infer_word_labels(words: TokenizedTexts, toxic: np.ndarray) -> np.ndarray:
    """Flag words in toxic texts by discriminative form or stem, then by discriminative bigrams of unflagged words."""
    contrast = _ClassContrast(words, toxic)
    if not 0 < contrast.chance < 1:
        return np.zeros(len(words.codes), bool)
    labels = _find_discriminative_forms(words, contrast)[words.codes]
    starts, hashes = extract_bigrams(words)
    unflagged = ~labels[starts] & ~labels[starts + 1]
    starts, (bigrams, bigram_ids) = starts[unflagged], np.unique(
        hashes[unflagged], return_inverse=True
    )
    flagged_starts = starts[
        contrast.telling(starts, bigram_ids, math.log(len(bigrams) + 1))[bigram_ids]
    ]
    labels[flagged_starts] = labels[flagged_starts + 1] = True
    return labels & contrast.in_toxic


def relabel(marginals: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Flag words with a posterior above 0.5, given that a toxic text has a toxic word and a clean text has none."""
    prob_any_toxic = -np.expm1(
        row_sums(np.log1p(-np.minimum(marginals, 1 - 1e-12)), bounds)
    )
    return (2 * marginals > prob_any_toxic[row_indices(bounds)]) & toxic[
        row_indices(bounds)
    ]


def fit_to_text_labels(words: TokenizedTexts, toxic: np.ndarray) -> SpanTagger:
    """Fit a CRF to the labels from ``infer_word_labels``, then self-train on labels derived from its marginals."""
    labels = infer_word_labels(words, toxic)
    tagger = SpanTagger.fit(words, labels)
    for _ in range(MAX_RELABELLINGS if labels.any() else 0):
        previous_labels = labels
        labels = relabel(tagger.marginals(words), words.bounds, toxic)
        if np.array_equal(labels, previous_labels):
            break
        tagger = SpanTagger.fit(words, labels)
    return tagger
