"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyhouse.llm.batches import (
    DictionaryEncodedWords,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tallyhouse.llm.fitting import SparseMatrix, minimize

_PRIOR_PRECISION = 1.0
_TOLERANCE = 1e-3


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-word label marginals, expected transition counts and the log partition function.

    Words are packed in time-major order, longest sequence first, so each step uses one slice.
    """
    sequence_idx = offsets_to_row_indices(offsets)
    position = np.arange(len(scores)) - offsets[sequence_idx]
    starts = lengths_to_offsets(np.bincount(position))
    packed_idx = (
        starts[position] + np.argsort(np.argsort(-np.diff(offsets)))[sequence_idx]
    )
    steps = list(pairwise(starts.tolist()))

    max_scores = scores.max(axis=1, keepdims=True)
    exp_transitions = np.exp(transitions)
    emissions = np.empty_like(scores)
    ones = np.ones((len(exp_transitions), 1))
    emissions[packed_idx] = np.exp(scores - max_scores)

    forward = emissions.copy()
    scale = np.empty_like(max_scores)
    previous = None
    for start, end in steps:
        current = forward[start:end]
        if previous is not None:
            current *= previous[: end - start] @ exp_transitions
        current /= np.matmul(current, ones, out=scale[start:end])
        previous = current

    emissions /= scale
    backward = np.ones_like(forward)
    for (start, end), (prev_start, _) in pairwise(reversed(steps)):
        emissions[start:end] *= backward[start:end]
        np.matmul(
            emissions[start:end],
            exp_transitions.T,
            out=backward[prev_start : prev_start + end - start],
        )

    non_initial = np.flatnonzero(position)
    expected_transitions = exp_transitions * (
        forward[packed_idx[non_initial - 1]].T @ emissions[packed_idx[non_initial]]
    )
    return (
        (forward * backward)[packed_idx],
        expected_transitions,
        np.log(scale).sum() + max_scores.sum(),
    )


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with per-label feature weights and label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        words: DictionaryEncodedWords,
        features: SparseMatrix,
        labels: np.ndarray,
        n_labels: int,
    ) -> ChainCrf:
        """Maximize the likelihood of the words' ``labels`` under a Gaussian prior.

        ``features`` has one row per distinct word.
        """
        active_columns, active_features = features.without_empty_columns()
        occurrences = SparseMatrix(
            np.arange(len(labels)), words.codes, (len(labels), active_features.shape[0])
        )
        one_hot = np.eye(n_labels)[labels]
        non_initial = np.setdiff1d(np.arange(len(labels)), words.offsets)
        true_transitions = one_hot[non_initial - 1].T @ one_hot[non_initial]

        def unpack(params: np.ndarray) -> ChainCrf:
            return cls(
                *np.split(params.reshape(n_labels, -1), [len(active_columns)], axis=1)
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack(params)
            scores = model._scores(words, active_features)
            marginals, expected_transitions, log_partition = forward_backward(
                scores, words.offsets, model.transitions
            )
            loss = (
                log_partition
                - (scores * one_hot).sum()
                - (model.transitions * true_transitions).sum()
            )
            weight_grad = [
                active_features.column_sums(occurrences.column_sums(residual))
                for residual in (marginals - one_hot).T
            ]
            gradient = np.hstack(
                [weight_grad, expected_transitions - true_transitions]
            ).ravel()
            l2_grad = _PRIOR_PRECISION * params
            return loss + (l2_grad * params).sum() / 2, gradient + l2_grad

        # Near convergence, only a small fraction of words contributes to the loss curvature.
        counts = active_features.column_sums(
            occurrences.column_sums(np.ones(len(labels)))
        )
        curvature = (
            np.hstack([np.tile(counts, (n_labels, 1)), true_transitions]).ravel() / 200
        )
        fitted = unpack(minimize(objective, _PRIOR_PRECISION + curvature, _TOLERANCE))
        weights = np.zeros((n_labels, features.shape[1]), np.float32)
        weights[:, active_columns] = fitted.weights
        return cls(weights, fitted.transitions)

    def marginals(
        self, words: DictionaryEncodedWords, features: SparseMatrix
    ) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its full sequence."""
        return forward_backward(
            self._scores(words, features), words.offsets, self.transitions
        )[0]

    def _scores(
        self, words: DictionaryEncodedWords, features: SparseMatrix
    ) -> np.ndarray:
        return np.column_stack([features.row_sums(row) for row in self.weights])[
            words.codes
        ]
