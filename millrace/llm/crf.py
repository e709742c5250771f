"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are passed concatenated, along with their lengths. Each time step is vectorized across all sequences.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights per (feature, tag) and transition scores per (previous tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores per token and tag. Each column of ``features`` holds one token's feature indices."""
        emissions = np.zeros(
            (features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for feature in features:
            emissions += self.weights.take(feature, axis=0)
        return emissions

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the tags on each sequence's highest-scoring path, using Viterbi decoding."""
        order, step_slices = _pack_sequences(lengths)
        path_scores = np.ascontiguousarray(self.scores(features).take(order, axis=0).T)
        for prev, curr in step_slices:
            path_scores[:, curr] += (
                path_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path_scores = np.ascontiguousarray(path_scores.T)
        packed_tags = path_scores.argmax(axis=1)
        for prev, curr in reversed(step_slices):
            packed_tags[prev] = (
                path_scores[prev] + self.transitions.T[packed_tags[curr]]
            ).argmax(axis=1)
        tags = np.empty_like(packed_tags)
        tags[order] = packed_tags
        return tags


def fit(
    features: np.ndarray,
    lengths: np.ndarray,
    tags: np.ndarray,
    num_features: int,
    epochs: int = 60,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.05,
) -> LinearChainCRF:
    """Train a CRF with AdaGrad, maximizing the L2-regularized conditional log-likelihood of ``tags``."""
    order, step_slices = _pack_sequences(lengths)
    features, one_hot_tags = (
        features[:, order],
        np.eye(tags.max(initial=0) + 1)[tags[order]],
    )
    observed_transitions = sum(
        one_hot_tags[prev].T @ one_hot_tags[curr] for prev, curr in step_slices
    )
    model = LinearChainCRF(
        np.zeros((num_features, one_hot_tags.shape[1])),
        np.zeros((one_hot_tags.shape[1],) * 2),
    )
    params = (model.weights, model.transitions)
    grad_sq_sums = [np.ones_like(param) for param in params]
    for _ in range(epochs):
        marginals, expected_transitions = _forward_backward(
            model, features, step_slices
        )
        residuals = (
            np.tile(column, len(features)) for column in (one_hot_tags - marginals).T
        )
        weight_grad = np.stack(
            [
                np.bincount(features.ravel(), column, num_features)
                for column in residuals
            ],
            axis=1,
        )
        for param, grad, grad_sq_sum in zip(
            params,
            (weight_grad, observed_transitions - expected_transitions),
            grad_sq_sums,
        ):
            grad = grad - l2_penalty * param
            grad_sq_sum += grad**2
            param += learning_rate * grad / np.sqrt(grad_sq_sum)
    return LinearChainCRF(*(param.astype(np.float32) for param in params))


def _forward_backward(
    model: LinearChainCRF, features: np.ndarray, step_slices: list
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""

    def normalize_rows(matrix: np.ndarray) -> np.ndarray:
        return matrix / matrix.sum(axis=1, keepdims=True)

    scores = model.scores(features)
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(model.transitions)
    alpha = normalize_rows(exp_emissions)
    beta = np.ones_like(exp_emissions)
    expected_counts = np.zeros_like(exp_transitions)
    for prev, curr in step_slices:
        alpha[curr] = normalize_rows(
            alpha[prev] @ exp_transitions * exp_emissions[curr]
        )
    for prev, curr in reversed(step_slices):
        weighted_beta = normalize_rows(exp_emissions[curr] * beta[curr])
        beta[prev] = weighted_beta @ exp_transitions.T
        normalizer = (alpha[prev] * beta[prev]).sum(axis=1, keepdims=True)
        expected_counts += (
            (alpha[prev] / normalizer).T @ weighted_beta * exp_transitions
        )
    return normalize_rows(alpha * beta), expected_counts


def _pack_sequences(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the time-major token order (longest sequence first) and aligned (previous, current) slices per step."""
    longest_first = np.argsort(-lengths, kind="stable")
    sequence_offsets = (np.cumsum(lengths) - lengths)[longest_first]
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = np.cumsum(batch_sizes) - batch_sizes
    token_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    order = (
        sequence_offsets[np.arange(len(token_steps)) - step_offsets[token_steps]]
        + token_steps
    )
    step_pairs = pairwise(zip(step_offsets.tolist(), batch_sizes.tolist()))
    return order, [
        (slice(prev, prev + size), slice(curr, curr + size))
        for (prev, _), (curr, size) in step_pairs
    ]
