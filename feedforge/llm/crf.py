"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

With two tags, and both ends of a text treated as outside, the score of a tag sequence is

    sum of emission[word] over tagged words  +  stay * number of tagged words that follow a tagged word

where ``stay`` is the inside-to-inside transition weight. It is the only transition modelled, because
the weights for entering and leaving a span are absorbed by the emission bias.
A word's emission features are its surface form, its stems, and its bigrams with its two neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedforge.llm.arrays import TokenizedTexts, hash_strings, mix64
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Bigrams with fewer occurrences than this in the training data get no weights.
MIN_PAIR_COUNT = 3
# Clip scores to keep the odds finite. At this limit a probability is already 0 or 1 to thirteen digits.
_MAX_SCORE = 30.0


def extract_word_features(vocabulary: pa.StringArray) -> Iterator[pa.StringArray]:
    """Yield one column per feature type: the lowercased word, then its prefix of each length in ``STEM_LENGTHS``."""
    lowercased = pc.utf8_lower(vocabulary)
    yield lowercased
    for length in STEM_LENGTHS:
        yield pc.utf8_slice_codeunits(lowercased, 0, length)


def extract_bigrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and case-insensitive hash of each bigram. Bigrams never cross texts."""
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    starts = np.flatnonzero(words.continuing()[1:])
    return starts, mix64(hashes[starts]) + hashes[starts + 1]


def forward_odds(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the odds that each word is tagged, given the words up to and including it.

    The recurrence is ``odds[t] = emissions[t] * (1 + transitions[t] * odds[t - 1]) / (1 + odds[t - 1])``.
    It is vectorised as a blocked scan: the first pass computes each block's map from input odds to
    output odds, those maps are chained, and the second pass computes the odds within each block.
    """
    n_words = len(emissions)
    block_size = math.isqrt(n_words) // 4 + 1
    padding = (0, -n_words % block_size)
    emissions, transitions = (
        np.pad(x, padding, constant_values=1.0).reshape(-1, block_size).T.copy()
        for x in (emissions, transitions)
    )

    # Row 0 assumes the block is entered from outside a span, and row 1 from inside.
    outside, inside = np.eye(2)[:, :, None].repeat(emissions.shape[1], axis=2)
    for emission, transition in zip(emissions, transitions):
        outside, inside = outside + inside, emission * (outside + transition * inside)
        scale = 1 / (outside[0] + inside[0])
        outside *= scale
        inside *= scale
    boundary_odds = [0.0]
    for out_0, out_1, in_0, in_1 in zip(*outside.tolist(), *inside.tolist()):
        boundary_odds.append(
            (in_0 + in_1 * boundary_odds[-1]) / (out_0 + out_1 * boundary_odds[-1])
        )

    odds = np.empty_like(emissions)
    prev_odds = np.array(boundary_odds[:-1])
    for step, (emission, transition) in enumerate(zip(emissions, transitions)):
        prev_odds = odds[step] = (
            emission * (1 + transition * prev_odds) / (1 + prev_odds)
        )
    return odds.T.ravel()[:n_words]


def _clip_scores(scores: np.ndarray | float) -> np.ndarray:
    return np.clip(scores, -_MAX_SCORE, _MAX_SCORE)


def forward_backward(
    scores: np.ndarray, transition_weight: float, has_previous: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return per-word marginals, the expected inside-to-inside transition count, and the log partition function."""
    emissions = np.exp(_clip_scores(scores))
    transitions = np.where(has_previous, math.exp(_clip_scores(transition_weight)), 1.0)
    forward = forward_odds(emissions, transitions)
    backward = forward_odds(emissions[::-1], np.roll(transitions, -1)[::-1])[::-1]
    odds = forward * backward / emissions
    both_inside = forward[:-1] * transitions[1:] * backward[1:]
    expected_transitions = np.sum(
        both_inside / (1 + forward[:-1] + backward[1:] + both_inside),
        where=has_previous[1:],
    )
    return (
        odds / (1 + odds),
        float(expected_transitions),
        float(np.log1p(forward).sum()),
    )


def minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise a convex ``loss_fn``, which returns its value and gradient, by L-BFGS with backtracking line search."""
    x, history = x0, []
    loss, gradient = loss_fn(x)
    for _ in range(max_steps):
        direction, alphas = gradient.copy(), []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction -= alphas[-1] * y
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(1.0, np.linalg.norm(gradient))
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction += (alpha - y @ direction / (s @ y)) * s
        for step_size in 0.5 ** np.arange(20):
            new_loss, new_gradient = loss_fn(x - step_size * direction)
            if new_loss <= loss - 1e-4 * step_size * (gradient @ direction):
                break
        s = -step_size * direction
        y = new_gradient - gradient
        if loss - new_loss <= 1e-5 * abs(loss) or s @ y <= 0:
            break
        x = x + s
        loss = new_loss
        gradient = new_gradient
        history = [*history[-9:], (s, y)]
    return x


class _FeatureMatrix:
    """Sparse word-by-feature matrix. Weights for word forms and stems come first, followed by two per bigram."""

    def __init__(
        self, words: TokenizedTexts, features: list[pa.StringArray], bigrams: np.ndarray
    ) -> None:
        offsets = np.cumsum([0, *map(len, features)])
        self.n_weights = int(offsets[-1]) + 2 * len(bigrams)
        self._codes = words.codes
        feature_indices = map(
            pc.add,
            map(pc.index_in, extract_word_features(words.vocabulary), features),
            offsets,
        )
        self._of_forms = np.stack(
            [
                indices.fill_null(self.n_weights).to_numpy()
                for indices in feature_indices
            ]
        )
        starts, hashes = extract_bigrams(words)
        bigram_ids = pc.index_in(hashes, pa.array(bigrams))
        starts = starts[bigram_ids.is_valid().to_numpy(False)]
        indices = offsets[-1] + 2 * bigram_ids.drop_null().to_numpy()
        self._paired = np.append(starts, starts + 1)
        self._of_pairs = np.append(indices, indices + 1)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each word."""
        form_scores = np.append(weights, 0.0)[self._of_forms].sum(axis=0)
        return form_scores[self._codes] + np.bincount(
            self._paired, weights[self._of_pairs], len(self._codes)
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` per feature, over the words where that feature is active."""
        form_totals = np.bincount(self._codes, word_values, self._of_forms.shape[1])
        feature_totals = sum(
            np.bincount(indices, form_totals, self.n_weights + 1)
            for indices in self._of_forms
        )
        return feature_totals[:-1] + np.bincount(
            self._of_pairs, word_values[self._paired], self.n_weights
        )


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF model.

    Attributes:
        features: The values that have a weight, for each feature type from ``extract_word_features``.
        pairs: The ``extract_bigrams`` hashes used as features. Each has two weights, one per word.
        weights: The word feature weights grouped by type, followed by the bigram weights.
        bias: Added to every emission score.
        stay: The inside-to-inside transition weight.
    """

    features: list[pa.StringArray]
    pairs: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float

    @classmethod
    def fit(
        cls,
        words: TokenizedTexts,
        labels: np.ndarray,
        l2_penalty: float = 0.1,
        max_steps: int = 40,
    ) -> SpanTagger:
        """Fit the model by maximising the L2-regularised log-likelihood of ``labels``.

        Features are limited to words tagged at least once and their frequent bigrams, whether tagged or not.
        """
        is_candidate = (
            np.bincount(words.codes[labels], minlength=len(words.vocabulary)) > 0
        )
        features = [
            pc.unique(column)
            for column in extract_word_features(words.vocabulary.filter(is_candidate))
        ]
        (starts, hashes), candidate_mask = (
            extract_bigrams(words),
            is_candidate[words.codes],
        )
        bigrams, counts = np.unique(
            hashes[candidate_mask[starts] | candidate_mask[starts + 1]],
            return_counts=True,
        )
        bigrams = bigrams[counts >= MIN_PAIR_COUNT]
        feature_matrix = _FeatureMatrix(words, features, bigrams)
        has_previous = words.continuing()
        n_transitions = np.count_nonzero(labels[:-1] & labels[1:] & has_previous[1:])

        # Precondition so that frequent features take smaller steps, which greatly speeds up convergence.
        observed = np.append(
            feature_matrix.totals(labels), [labels.sum(), n_transitions]
        )
        scale = 1 / np.sqrt(1 + observed)

        def compute_loss_and_gradient(
            scaled_params: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            params = scaled_params * scale
            scores = params[-2] + feature_matrix.scores(params[:-2])
            marginals, expected_transitions, log_partition = forward_backward(
                scores, params[-1], has_previous
            )
            expected = np.append(
                feature_matrix.totals(marginals),
                [marginals.sum(), expected_transitions],
            )
            nll = (
                log_partition
                - _clip_scores(scores[labels]).sum()
                - n_transitions * _clip_scores(params[-1])
            )
            return (
                nll + l2_penalty / 2 * params @ params,
                (expected - observed + l2_penalty * params) * scale,
            )

        initial_params = np.zeros(len(observed))
        initial_params[-2] = math.log((labels.sum() + 1e-3) / (len(labels) + 1))
        fitted_params = (
            minimize_lbfgs(
                compute_loss_and_gradient,
                initial_params / scale,
                max_steps if len(labels) else 0,
            )
            * scale
        )
        return cls(
            features,
            bigrams,
            fitted_params[:-2],
            float(fitted_params[-2]),
            float(fitted_params[-1]),
        )

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's marginal probability of being inside a span, given its full text."""
        scores = self.bias + _FeatureMatrix(words, self.features, self.pairs).scores(
            self.weights
        )
        return forward_backward(scores, self.stay, words.continuing())[0]
