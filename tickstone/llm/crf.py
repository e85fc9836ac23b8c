"""A binary linear-chain conditional random field (CRF), vectorised over many texts.

The score of a tag sequence is the sum of the ``emissions`` of its tagged tokens, plus a ``transition``
weight for each pair of adjacent tagged tokens. With two tags, this single weight is as expressive as a
full transition matrix.

A forward message is the odds r of being tagged, and each token maps it to e (1 + J r) / (1 + r), where e
and J are the exponentiated emission and transition weights. These maps compose, so a recursive prefix
scan replaces the loop over tokens.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

_MAX_EMISSION = 30.0
# Scan whole texts in chunks of roughly this many tokens to keep the working arrays small.
_TOKENS_PER_SCAN = 1 << 16


def forward_backward(
    emissions: np.ndarray, transition: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal probabilities of being tagged, and of being tagged along with the previous token.

    Text ``i`` spans the tokens from ``offsets[i]`` up to ``offsets[i + 1]``.
    """
    unary_probs = np.empty(len(emissions))
    pair_probs = np.empty(len(emissions))
    splits = np.append(
        np.searchsorted(offsets, np.arange(0, offsets[-1], _TOKENS_PER_SCAN)),
        len(offsets) - 1,
    )
    for start, end in pairwise(np.unique(splits)):
        chunk = slice(offsets[start], offsets[end])
        unary_probs[chunk], pair_probs[chunk] = _compute_marginals(
            emissions[chunk], transition, offsets[start : end + 1] - chunk.start
        )
    return unary_probs, pair_probs


def fit(
    features: np.ndarray,
    word_ids: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    ridge: float,
    steps: int,
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and transition weight by maximising the likelihood of ``tags`` with Rprop.

    Row ``word_ids[t]`` of ``features`` holds the feature ids of token ``t``; -1 means no feature.
    """
    is_present = features >= 0
    feature_ids = features[is_present]
    feature_rows = np.nonzero(is_present)[0]
    tagged_pairs = np.isin(
        np.flatnonzero(tags & np.roll(tags, 1)), offsets, invert=True
    ).sum()
    parameters = np.append(np.zeros(features.max(initial=-1) + 1), [-8.0, 0.0])
    step_sizes = np.full(len(parameters), 0.3)
    prev_gradient = np.zeros(len(parameters))
    for _ in range(steps):
        weights, (bias, transition) = parameters[:-2], parameters[-2:]
        emissions = bias + np.bincount(
            feature_rows, weights[feature_ids], len(features)
        )
        unary_probs, pair_probs = forward_backward(
            emissions[word_ids], transition, offsets
        )
        residuals = np.bincount(word_ids, tags - unary_probs, len(features))
        gradient = np.append(
            np.bincount(feature_ids, residuals[feature_rows], len(weights))
            - ridge * weights,
            [residuals.sum(), tagged_pairs - pair_probs.sum() - ridge * transition],
        )
        sign_agreement = np.sign(gradient * prev_gradient)
        step_sizes *= np.select(
            [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0
        )
        prev_gradient = np.where(sign_agreement < 0, 0.0, gradient)
        parameters = parameters + np.sign(prev_gradient) * np.minimum(step_sizes, 1.0)
    return parameters[:-2], float(parameters[-2]), float(parameters[-1])


def _compute_marginals(
    emissions: np.ndarray, transition: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    odds = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    pair_potential = np.exp(transition)
    transition_mask = np.ones(len(odds) + 1)
    transition_mask[offsets] = 0
    has_previous = transition_mask[:-1]
    has_next = transition_mask[1:]
    forward = _scan(odds, odds * pair_potential * has_previous, has_previous)
    backward = _scan(
        odds[::-1], (odds * pair_potential * has_next)[::-1], has_next[::-1]
    )[::-1]
    prev_forward = np.roll(forward, 1) * has_previous
    both_tagged = pair_potential * prev_forward * backward
    normaliser = 1 + prev_forward + backward + both_tagged
    return (backward + both_tagged) / normaliser, both_tagged / normaliser


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return every value of the recurrence r = (a + b r) / (1 + c r), starting from r = 0."""
    if len(a) <= 1:
        return a.copy()
    (a1, b1, c1), (a2, b2, c2) = (x[:-1:2] for x in (a, b, c)), (
        x[1::2] for x in (a, b, c)
    )
    scale = 1 / (1 + c2 * a1)
    values = np.empty(len(a))
    values[0] = a[0]
    values[1::2] = _scan(
        (a2 + b2 * a1) * scale, (a2 * c1 + b2 * b1) * scale, (c1 + c2 * b1) * scale
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] + b[2::2] * previous) / (1 + c[2::2] * previous)
    return values
