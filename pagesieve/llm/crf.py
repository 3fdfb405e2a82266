"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Chains are processed in batches, given as one item-by-feature matrix and the length of each chain.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pagesieve.functions import ragged

# Clip standardised features so that a single outlier cannot dominate the score.
_MAX_DEVIATIONS = 8
_MAX_SCORE = 60
# Block size for message passing, in items, regardless of chain length.
STRETCH_ITEMS = 1 << 12


@dataclass(frozen=True)
class ChainModel:
    """The score of label 1 is ``bias`` plus the standardised features of the previous, current and
    next items, each weighted by a row of ``weights``. ``transitions`` holds the label pair scores.
    """

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def votes(self, features: np.ndarray) -> np.ndarray:
        """Return each item's contribution to the scores of the next, current and previous items."""
        return np.einsum(
            "ij,kj->ik", _standardise(features, self.mean, self.deviation), self.weights
        )

    def marginals(self, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's probability of label 1, given :meth:`votes` for its whole chain."""
        first = _is_chain_start(lengths)
        scores = (
            _lag(terms[:, 0], first)
            + terms[:, 1]
            + _lead(terms[:, 2], first)
            + self.bias
        )
        scores = scores.clip(-_MAX_SCORE, _MAX_SCORE)
        potentials = np.exp(self.transitions)
        odds = _forward_odds(scores, potentials, lengths)
        odds *= _forward_odds(scores[::-1], potentials.T, lengths[::-1])[::-1]
        # Both passes include the item's own score, so correct for the double counting.
        return odds / (odds + np.exp(scores))


class Posterior(NamedTuple):
    """Per-item label marginals, expected transition counts and the log-partition function."""

    items: np.ndarray
    transitions: np.ndarray
    log_partition: float


def fit(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> ChainModel:
    """Fit the model by minimising the per-item negative log-likelihood with L2 regularisation."""
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    scaled = _standardise(features, mean, std).T
    first = _is_chain_start(lengths)
    inputs = np.vstack(
        [_lag(scaled, first), scaled, _lead(scaled, first), np.ones(len(first))]
    ).T
    transition_counts = np.bincount(
        (2 * np.roll(labels, 1) + labels)[~first], minlength=4
    )
    observed = np.append(labels @ inputs, transition_counts)

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        posterior = forward_backward(inputs @ weights, transitions, lengths)
        expected = np.append(posterior.items[1] @ inputs, posterior.transitions)
        nll = (posterior.log_partition - observed @ parameters) / len(inputs)
        gradient = (expected - observed) / len(inputs)
        return (
            nll + l2_penalty * parameters @ parameters,
            gradient + 2 * l2_penalty * parameters,
        )

    fitted = _minimise_lbfgs(loss, np.zeros(len(observed)), max_iter)
    return ChainModel(
        mean, std, fitted[:-5].reshape(3, -1), fitted[-5], fitted[-4:].reshape(2, 2)
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Compute the posterior of non-empty chains. ``scores`` are for label 1 relative to label 0."""
    scores = scores.clip(-_MAX_SCORE, _MAX_SCORE)
    potentials = np.exp(transitions)
    emissions = _odds_to_weights(np.exp(scores))
    forward = _odds_to_weights(_forward_odds(scores, potentials, lengths))
    forward /= forward.sum(axis=0)
    backward = _odds_to_weights(
        _forward_odds(scores[::-1], potentials.T, lengths[::-1])[::-1]
    )

    first = _is_chain_start(lengths)
    messages = np.roll(forward, 1, axis=1)[:, None] * np.where(
        first, 1, potentials[:, :, None]
    )
    pair_marginals = messages * backward
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    log_partition = np.log((messages * emissions).sum(axis=(0, 1))).sum()
    return Posterior(pair_marginals.sum(axis=0), pair_marginals @ ~first, log_partition)


def _forward_odds(
    scores: np.ndarray, potentials: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the odds of label 1 at each item, given its chain up to and including that item."""
    odds = np.ones(len(scores))
    positions = ragged.concat_ranges(0, lengths)
    # Split each chain only at fixed positions, so its rounding does not depend on other chains.
    cuts = np.flatnonzero(positions % STRETCH_ITEMS == 0)
    cuts = cuts[
        (positions[cuts] > 0) | (np.diff(cuts // STRETCH_ITEMS, prepend=-1) > 0)
    ]
    for start, end in pairwise([*cuts.tolist(), len(scores)]):
        steps = np.where(positions[start:end] == 0, 1.0, potentials[:, :, None])
        if positions[start]:
            steps[:, :, 0] = potentials[0] + odds[start - 1] * potentials[1]
        steps *= _odds_to_weights(np.exp(scores[start:end]))
        weights = _running_products(
            steps, np.minimum(positions[start:end], np.arange(end - start))
        )
        odds[start:end] = weights[0, 1] / weights[0, 0]
    return odds


def _running_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute normalised prefix products of 2x2 matrices with a segmented doubling scan.

    ``positions`` gives the index of each matrix within its segment.
    """
    products = matrices / matrices.sum(axis=(0, 1))
    stride = 1
    while len(active := np.flatnonzero(positions >= stride)):
        left = products.take(active - stride, axis=2)
        right = products.take(active, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, active] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products


def _odds_to_weights(odds: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(odds)), odds])


def _is_chain_start(lengths: np.ndarray) -> np.ndarray:
    return ragged.concat_ranges(0, lengths) == 0


def _standardise(features: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    return ((features - mean) / std).clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS)


def _lag(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Return the previous item's values. The first item of a chain keeps its own values."""
    return np.where(first, values, np.roll(values, 1, axis=-1))


def _lead(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.where(np.roll(first, -1), values, np.roll(values, -1, axis=-1))


def _minimise_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimise a strictly convex loss by L-BFGS (Nocedal, 1980) with backtracking line search."""
    history = deque(maxlen=20)
    value, gradient = loss(x)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        for step, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            ) * step
        while (slope := gradient @ direction) < -1e-9:
            if (trial := loss(x + direction))[0] <= value + 1e-4 * slope:
                break
            direction /= 2
        else:
            return x
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
