"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

The items of all sequences are concatenated, and ``seq_lengths`` holds the length of each sequence.
"""

import numpy as np

from seektrail.llm.texts import places
from seektrail.llm.training import minimize

_MAX_SCORE = 60.0


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, seq_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise marginals ``[previous label, label, item]`` and per-item log-partition terms.

    `scores` are emission scores for label 1 relative to label 0. The first item of a sequence has
    no incoming transition.
    """
    positions = places(seq_lengths)
    reverse_positions = np.repeat(seq_lengths, seq_lengths) - positions - 1
    potentials = np.where(positions > 0, np.exp(transitions)[:, :, None], 1.0)
    potentials[:, 1] *= np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))

    forward = np.roll(_prefix_products(potentials, positions).sum(axis=0), 1, axis=1)
    forward[:, positions == 0] = 0.5
    reverse_products = _prefix_products(
        potentials.swapaxes(0, 1)[..., ::-1], reverse_positions[::-1]
    )
    backward = np.roll(reverse_products.sum(axis=0)[:, ::-1], -1, axis=1)
    backward[:, reverse_positions == 0] = 0.5

    forward_potentials = forward[:, None] * potentials
    pair_weights = forward_potentials * backward
    return pair_weights / pair_weights.sum(axis=(0, 1)), np.log(
        forward_potentials.sum(axis=(0, 1))
    )


def marginals(
    scores: np.ndarray, transitions: np.ndarray, seq_lengths: np.ndarray
) -> np.ndarray:
    """Return each item's marginal probability of label 1, given its whole sequence."""
    return forward_backward(scores, transitions, seq_lengths)[0][:, 1].sum(axis=0)


def _prefix_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute each sequence's normalised matrix prefix products in log(length) doubling passes."""
    products = matrices / matrices.sum(axis=(0, 1))
    stride, indices = 1, np.flatnonzero(positions)
    while len(indices):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        product = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[..., indices] = product / product.sum(axis=(0, 1))
        stride *= 2
        indices = indices[positions[indices] >= stride]
    return products


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    seq_lengths: np.ndarray,
    seq_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return MAP estimates of the feature weights and transitions under a standard normal prior.

    `seq_weights` has one sample weight per sequence.
    """
    item_weights = np.repeat(seq_weights, seq_lengths)
    step_weights = item_weights * (places(seq_lengths) > 0)
    transition_counts = np.bincount(2 * np.roll(labels, 1) + labels, step_weights, 4)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = (features @ parameters[4:]).clip(-_MAX_SCORE, _MAX_SCORE)
        transitions = parameters[:4].clip(-_MAX_SCORE, _MAX_SCORE)
        pair_marginals, log_partition_terms = forward_backward(
            scores, transitions.reshape(2, 2), seq_lengths
        )
        loss = (
            item_weights @ (log_partition_terms - scores * labels)
            - transitions @ transition_counts
        )
        residuals = item_weights * (pair_marginals[:, 1].sum(axis=0) - labels)
        gradient = np.append(
            (pair_marginals @ step_weights).ravel() - transition_counts,
            residuals @ features,
        )
        return loss + parameters @ parameters / 2, gradient + parameters

    parameters = minimize(objective, np.zeros(4 + features.shape[1]))
    return parameters[4:], parameters[:4].reshape(2, 2)
