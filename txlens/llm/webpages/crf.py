"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Computation is vectorised across all sequences in a batch, one position at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np

from txlens.llm.arrays import lengths_to_offsets

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


class _EncodedSequences:
    """Sequences of items encoded as a flat array of feature ids. Unknown features are dropped."""

    def __init__(
        self,
        sequences: Iterable[Iterable[Sequence[str]]],
        feature_ids: Mapping[str, int],
    ) -> None:
        features, feature_counts, offsets = [], [], [0]
        for sequence in sequences:
            for names in sequence:
                known_ids = [feature_ids[name] for name in names if name in feature_ids]
                features += known_ids
                feature_counts.append(len(known_ids))
            offsets.append(len(feature_counts))
        self.size = len(feature_counts)
        self.features = np.array(features, np.int64)
        self.owners = np.repeat(np.arange(self.size), feature_counts)
        self.lengths = np.diff(offsets)
        positions = np.arange(self.size) - np.repeat(offsets[:-1], self.lengths)
        self.followers = np.flatnonzero(positions)
        # Item indices grouped by position within their sequence, skipping position 0.
        self.steps = np.split(
            np.argsort(positions, kind="stable"),
            lengths_to_offsets(np.bincount(positions)),
        )[2:-1]

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Return each item's emission scores for both labels. Only the difference matters, so the first is 0."""
        return np.stack(
            [
                np.zeros(self.size),
                np.bincount(self.owners, weights[self.features], self.size),
            ],
            axis=1,
        )


class ChainCrf(NamedTuple):
    """A CRF model with an id and weight per feature and a matrix of label transition scores."""

    numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: Sequence[Sequence[Sequence[str]]],
        labels: Iterable[bool],
        penalty: float = 0.5,
    ) -> Self:
        """Maximise the log-likelihood of the labels minus an L2 term, `penalty` times half the squared weights."""
        names = sorted(
            {name for sequence in sequences for item in sequence for name in item}
        )
        feature_ids = {name: index for index, name in enumerate(names)}
        encoded = _EncodedSequences(sequences, feature_ids)
        y_true = np.fromiter(labels, np.int64)

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(
                feature_ids, parameters[4:], parameters[:4].reshape(2, 2)
            )._loss(encoded, y_true)
            return (
                loss + penalty * parameters @ parameters / 2,
                gradient + penalty * parameters,
            )

        solution = _minimise_lbfgs(objective, np.zeros(4 + len(names)))
        return cls(feature_ids, solution[4:], solution[:4].reshape(2, 2))

    def decode(
        self, sequences: Iterable[Iterable[Sequence[str]]]
    ) -> Iterator[np.ndarray]:
        """Return the most likely labels for each sequence using the Viterbi algorithm. Ties resolve to False."""
        encoded = _EncodedSequences(sequences, self.numbers)
        best_scores = encoded.emissions(self.weights)
        backpointers = np.zeros((encoded.size, 2), np.int64)
        for items in encoded.steps:
            candidate_scores = best_scores[items - 1, :, None] + self.transitions
            best_scores[items] += candidate_scores.max(axis=1)
            backpointers[items] = candidate_scores.argmax(axis=1)
        labels = best_scores.argmax(axis=1)
        for items in reversed(encoded.steps):
            labels[items - 1] = backpointers[items, labels[items]]
        return iter(np.split(labels == 1, np.cumsum(encoded.lengths))[:-1])

    def _loss(
        self, encoded: _EncodedSequences, y_true: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient using the forward-backward algorithm."""
        scores = encoded.emissions(self.weights)
        non_initial = encoded.followers
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for items in encoded.steps:
            forward[items] += np.logaddexp.reduce(
                forward[items - 1, :, None] + self.transitions, axis=1
            )
        for items in reversed(encoded.steps):
            suffix_scores = scores[items] + backward[items]
            backward[items - 1] = np.logaddexp.reduce(
                self.transitions + suffix_scores[:, None, :], axis=2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)
        true_score = (
            scores[:, 1] @ y_true
            + self.transitions[y_true[non_initial - 1], y_true[non_initial]].sum()
        )

        residuals = np.exp(forward[:, 1] + backward[:, 1] - log_z) - y_true
        suffix_scores = (
            scores[non_initial] + backward[non_initial] - log_z[non_initial, None]
        )
        expected = np.exp(
            forward[non_initial - 1, :, None]
            + self.transitions
            + suffix_scores[:, None, :]
        ).sum(axis=0)
        observed = np.bincount(
            2 * y_true[non_initial - 1] + y_true[non_initial], minlength=4
        )
        weight_grad = np.bincount(
            encoded.features, residuals[encoded.owners], len(self.weights)
        )
        return np.delete(log_z, non_initial).sum() - true_score, np.append(
            expected.ravel() - observed, weight_grad
        )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS, stopping once the improvement is within tolerance."""
    value, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        for step, grad_diff in history[-1:]:
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 4
        if value - trial[0] <= _TOLERANCE * max(value, 1):
            return point + direction
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (direction, trial[1] - gradient),
        ]
        point, (value, gradient) = point + direction, trial
