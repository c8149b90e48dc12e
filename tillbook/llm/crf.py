"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillbook.llm.text import lengths_to_bounds, bounds_to_row_indices

_FORBIDDEN_SCORE = -1e4


class SequenceBatch:
    """Sequences packed in time-major order, longest first, so each time step is vectorized over the active sequences.

    `features` has shape (n_templates, n_tokens), and `bounds` holds the token offsets that delimit the sequences.
    """

    def __init__(self, features: np.ndarray, bounds: np.ndarray):
        lengths = np.diff(bounds)
        starts = bounds[np.argsort(-lengths, kind="stable")]
        step_bounds = lengths_to_bounds(np.cumsum(np.bincount(lengths)[:0:-1])[::-1])
        steps = bounds_to_row_indices(step_bounds)
        self.order = starts[np.arange(len(steps)) - step_bounds[steps]] + steps
        self.features = features.take(self.order, axis=1)
        self.steps = [
            slice(start, end) for start, end in pairwise(step_bounds.tolist())
        ]
        # Aligned (previous, current) token slices for each step after the first, excluding sequences that have ended.
        self.moves = [
            (slice(a.start, a.start + b.stop - b.start), b)
            for a, b in pairwise(self.steps)
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission scores `weights[feature, label]` and transition scores `transitions[previous, next]`.

    Label 0 is the implicit start state of every sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[SequenceBatch, np.ndarray]],
        n_features: int,
        allowed: np.ndarray,
        updates: int = 400,
    ) -> LinearChainCRF:
        """Maximize the L2-regularized log-likelihood of the labels with AdaGrad, using only `allowed` transitions."""
        model = cls(
            np.zeros((n_features, len(allowed)), np.float32),
            np.where(allowed, 0, _FORBIDDEN_SCORE).astype("f4"),
        )
        parameters = (model.weights, model.transitions)
        accumulators = [np.full(parameter.shape, 0.01) for parameter in parameters]
        for step in range(updates if batches else 0):
            gradients = model.gradients(*batches[step % len(batches)])
            gradients[0][:] -= 0.002 * model.weights
            for parameter, gradient, accumulator in zip(
                parameters, gradients, accumulators
            ):
                accumulator += gradient**2
                parameter += 0.4 * gradient / np.sqrt(accumulator)
        return model

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return the most likely labels, in the original token order, using the Viterbi algorithm."""
        if not batch.steps:
            return np.zeros(0, np.int64)
        scores = np.ascontiguousarray(self._emissions(batch).T)
        for prev, curr in batch.moves:
            incoming_scores = (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
            # Only relative scores matter, so keep them small to preserve precision on very long sequences.
            scores[:, curr] += incoming_scores - incoming_scores[0]
        path = scores.argmax(axis=0)
        for prev, curr in reversed(batch.moves):
            path[prev] = (scores[:, prev] + self.transitions[:, path[curr]]).argmax(
                axis=0
            )
        labels = np.empty_like(path)
        labels[batch.order] = path
        return labels

    def gradients(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions.

        Each gradient is the observed counts minus the expected counts from the forward-backward algorithm.
        """
        emissions = self._emissions(batch).astype(np.float64)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions, dtype="f8")
        forward = exp_emissions.copy()
        scales = exp_emissions.sum(axis=1, keepdims=True)
        forward /= scales
        for prev, curr in batch.moves:
            unnormalized = (forward[prev] @ exp_transitions) * exp_emissions[curr]
            scales[curr] = unnormalized.sum(axis=1, keepdims=True)
            forward[curr] = unnormalized / scales[curr]

        observed = np.eye(len(exp_transitions))[labels[batch.order]]
        backward = np.ones_like(forward)
        transition_grad = np.zeros_like(exp_transitions)
        for prev, curr in reversed(batch.moves):
            message = exp_emissions[curr] * backward[curr] / scales[curr]
            backward[prev] = message @ exp_transitions.T
            transition_grad += observed[prev].T @ observed[curr] - exp_transitions * (
                forward[prev].T @ message
            )

        residuals = observed - forward * backward
        transition_grad[0] += residuals[batch.steps[0]].sum(axis=0)
        features = batch.features.ravel()
        n_templates = len(batch.features)
        weight_grads = [
            np.bincount(features, np.tile(column, n_templates), len(self.weights))
            for column in residuals.T
        ]
        return np.column_stack(weight_grads), transition_grad

    def _emissions(self, batch: SequenceBatch) -> np.ndarray:
        emissions = self.weights.take(batch.features[0], axis=0)
        for features in batch.features[1:]:
            emissions += self.weights.take(features, axis=0)
        emissions[batch.steps[0]] += self.transitions[0]
        return emissions
