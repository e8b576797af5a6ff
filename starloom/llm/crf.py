"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from starloom.llm.fitting import minimize

OUTSIDE, BEGIN, INSIDE = TAGS = (0, 1, 2)
N_TAGS = len(TAGS)

# Log-space masks: the first allows only OUTSIDE, the second forbids OUTSIDE -> INSIDE transitions.
_OUTSIDE_ONLY_SCORES = np.array([0, -np.inf, -np.inf], np.float32)
_TRANSITION_MASK = np.array([[0, 0, -np.inf], [0, 0, 0], [0, 0, 0]], np.float32)


@dataclass(frozen=True)
class Crf:
    """A CRF with emission scores ``weights[feature, tag]`` and transitions ``steps[prev, tag]``."""

    weights: np.ndarray
    steps: np.ndarray

    def tag(
        self, features: Iterable[np.ndarray], token_indices: np.ndarray
    ) -> np.ndarray:
        """Predict the most likely tags at ``token_indices``.

        Each array in ``features`` holds one feature ID for every position. Non-token positions are
        forced to OUTSIDE, so a padding position between two sequences keeps them independent.
        """
        relative_weights = self.weights - self.weights[:, [OUTSIDE]]
        emissions = sum(
            relative_weights.take(feature_ids, axis=0) for feature_ids in features
        )
        is_padding = np.ones(len(emissions), bool)
        is_padding[token_indices] = False
        emissions[is_padding] = _OUTSIDE_ONLY_SCORES
        return viterbi(emissions, self.steps - self.steps[OUTSIDE, OUTSIDE])[
            token_indices
        ]


def fit_crf(
    features: np.ndarray, tags: np.ndarray, n_features: int, l2_penalty: float = 0.3
) -> Crf:
    """Fit a CRF by L2-regularized maximum likelihood.

    The inputs are indexed as ``features[sequence, position, template]`` and
    ``tags[sequence, position]``. Each sequence is implicitly padded with OUTSIDE at both ends.
    """
    feature_ids = (
        np.ascontiguousarray(features.T).reshape(features.shape[2], -1).astype(np.int64)
    )
    one_hot = np.eye(N_TAGS)[tags.T]
    padded = np.pad(tags, ((0, 0), (1, 1))).astype(np.int64)
    transition_counts = np.bincount(
        (N_TAGS * padded[:, :-1] + padded[:, 1:]).ravel(), minlength=N_TAGS**2
    )

    def unpack_params(params: np.ndarray) -> Crf:
        matrix = params.reshape(-1, N_TAGS)
        return Crf(matrix[N_TAGS:], matrix[:N_TAGS] + _TRANSITION_MASK)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_params(params)
        emissions = sum(model.weights.take(ids, axis=0) for ids in feature_ids).reshape(
            one_hot.shape
        )
        log_partition, marginals, expected_counts = _forward_backward(
            emissions, model.steps
        )
        residuals = np.ascontiguousarray((marginals - one_hot).reshape(-1, N_TAGS).T)
        weight_grads = [
            sum(np.bincount(ids, row, n_features) for ids in feature_ids)
            for row in residuals
        ]
        gradient = np.append(
            expected_counts.ravel() - transition_counts, np.transpose(weight_grads)
        )
        loss = (
            log_partition
            - (emissions * one_hot).sum()
            - transition_counts @ params[: N_TAGS**2]
        )
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    x0 = np.zeros((N_TAGS + n_features) * N_TAGS)
    return unpack_params(
        minimize(objective, x0, max_steps=80, tolerance=1e-4).astype(np.float32)
    )


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best path through ``emissions[position, tag]``, with OUTSIDE before and after it.

    The sequence is split into blocks to vectorize decoding. First, the best score through each
    block is computed for every pair of entry and exit tags. A Viterbi pass over those scores then
    fixes the tags at the block boundaries, and all blocks are decoded at once. The result is exact.
    """
    block_size = math.isqrt(len(emissions)) + 1
    padding = np.tile(
        _OUTSIDE_ONLY_SCORES, (block_size - len(emissions) % block_size, 1)
    )
    columns = (
        np.vstack([emissions, padding])
        .reshape(-1, block_size, N_TAGS)
        .transpose(1, 2, 0)
        .copy()
    )

    block_scores = transitions[:, :, None] + columns[0]
    for column in columns[1:]:
        block_scores = (block_scores[:, :, None] + transitions[:, :, None]).max(
            axis=1
        ) + column

    boundary_scores = [_OUTSIDE_ONLY_SCORES.astype(np.float64)]
    for block in np.moveaxis(block_scores, 2, 0):
        boundary_scores.append((boundary_scores[-1][:, None] + block).max(axis=0))
    boundary_tags = np.full(len(boundary_scores), OUTSIDE)
    for block in reversed(range(len(boundary_tags) - 1)):
        boundary_tags[block] = np.argmax(
            boundary_scores[block] + block_scores[:, boundary_tags[block + 1], block]
        )

    trellis = [transitions[boundary_tags[:-1]].T + columns[0]]
    for column in columns[1:-1]:
        trellis.append(
            (trellis[-1][:, None] + transitions[:, :, None]).max(axis=0) + column
        )
    path = [boundary_tags[1:]]
    for prev_scores in reversed(trellis[: block_size - 1]):
        path.append(np.argmax(prev_scores + transitions[:, path[-1]], axis=0))
    return np.transpose(path[::-1]).ravel()[: len(emissions)]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the scaled forward-backward algorithm on ``emissions[position, sequence, tag]``.

    Returns the log partition function summed over sequences, the tag marginals at each position,
    and the expected transition counts.
    """
    max_scores = emissions.max(axis=2, keepdims=True)
    potentials = np.exp(emissions - max_scores)
    exp_trans = np.exp(transitions)
    outside = np.exp(_OUTSIDE_ONLY_SCORES)
    potentials = np.concatenate(
        [potentials, np.broadcast_to(outside, potentials[:1].shape)]
    )
    alphas, scales = [potentials[-1]], []
    for potential in potentials:
        alpha = alphas[-1] @ exp_trans * potential
        scales.append(alpha.sum(axis=1, keepdims=True))
        alphas.append(alpha / scales[-1])

    beta, marginals, pair_sums = 1.0, [], 0.0
    for position in reversed(range(len(potentials))):
        marginals.append(alphas[position + 1] * beta)
        weighted_beta = potentials[position] * beta / scales[position]
        pair_sums += alphas[position].T @ weighted_beta
        beta = weighted_beta @ exp_trans.T
    return (
        np.log(scales).sum() + max_scores.sum(),
        np.array(marginals[:0:-1]),
        pair_sums * exp_trans,
    )
