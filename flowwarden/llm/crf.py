"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flowwarden.llm.arrays import groups, concat_ranges


class ChainBatch(NamedTuple):
    """A batch of concatenated sequences. ``joined`` items use a separate transition matrix."""

    features: np.ndarray
    joined: np.ndarray
    lengths: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return the item indices across all sequences for each time step after the first."""
        return [
            indices
            for position, indices in groups(concat_ranges(0, self.lengths))
            if position
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """Emission weights for label 1 and transition weights indexed by (joined, previous label, label)."""

    emission: np.ndarray
    transition: np.ndarray

    def viterbi(self, batch: ChainBatch) -> np.ndarray:
        """Return the most likely labels for each sequence, breaking ties toward label 0."""
        best_scores = self._scores(batch)
        steps = batch.steps()
        backpointers = np.zeros(best_scores.shape, int)
        for indices in steps:
            path_scores = (
                best_scores[indices - 1, :, None]
                + self.transition[batch.joined[indices]]
            )
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def marginals(self, batch: ChainBatch) -> tuple[np.ndarray, np.ndarray, float]:
        """Return P(label = 1) per item, expected transition counts and the log partition function."""
        scores, steps = self._scores(batch), batch.steps()
        edge_scores = self.transition[batch.joined] + scores[:, None, :]
        forward = scores.copy()
        backward = np.zeros(scores.shape)
        for indices in steps:
            forward[indices] = np.logaddexp.reduce(
                forward[indices - 1, :, None] + edge_scores[indices], axis=1
            )
        for indices in reversed(steps):
            backward[indices - 1] = np.logaddexp.reduce(
                edge_scores[indices] + backward[indices, None], axis=2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)

        positions = concat_ranges(0, batch.lengths)
        non_initial = np.flatnonzero(positions)
        pair_scores = (
            forward[non_initial - 1, :, None]
            + edge_scores[non_initial]
            + backward[non_initial, None]
        )
        pair_probs = np.exp(pair_scores - log_z[non_initial, None, None])
        expected_transitions = [
            pair_probs[batch.joined[non_initial] == joined].sum(axis=0)
            for joined in (0, 1)
        ]
        positive_probs = np.exp(forward[:, 1] + backward[:, 1] - log_z)
        return (
            positive_probs,
            np.array(expected_transitions),
            log_z[positions == 0].sum(),
        )

    def _scores(self, batch: ChainBatch) -> np.ndarray:
        return np.outer(batch.features @ self.emission, [0, 1])


def fit_crf(
    batch: ChainBatch, labels: np.ndarray, l2_penalty: float = 1.0, max_iter: int = 60
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood of the labels."""
    batch = batch._replace(features=batch.features.astype(float))
    non_initial = np.flatnonzero(concat_ranges(0, batch.lengths))
    transition_counts = np.zeros((2, 2, 2))
    np.add.at(
        transition_counts,
        (batch.joined[non_initial], labels[non_initial - 1], labels[non_initial]),
        1,
    )
    observed_counts = np.append(transition_counts, labels @ batch.features)

    def build_model(weights: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            weights[transition_counts.size :],
            weights[: transition_counts.size].reshape(transition_counts.shape),
        )

    def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        positive_probs, expected_transitions, log_z = build_model(weights).marginals(
            batch
        )
        grad = (
            np.append(expected_transitions, positive_probs @ batch.features)
            - observed_counts
            + l2_penalty * weights
        )
        return log_z - weights @ (observed_counts - l2_penalty / 2 * weights), grad

    return build_model(
        _minimize_lbfgs(loss_and_grad, np.zeros(len(observed_counts)), max_iter)
    )


def _minimize_lbfgs(
    loss_and_grad: Callable, x: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with backtracking line search."""
    loss, grad = loss_and_grad(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        if np.linalg.norm(grad) < 1e-3:
            break
        step, alphas = -grad, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        step = step * (
            np.dot(*history[-1]) / np.sum(history[-1][1] ** 2) if history else 1e-4
        )
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas), strict=True):
            step = step + delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))
        while (trial := loss_and_grad(x + step))[0] > loss + 1e-4 * (grad @ step):
            step = step / 2
        history.append((step, trial[1] - grad))
        x, (loss, grad) = x + step, trial
    return x
