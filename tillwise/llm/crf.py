"""A linear-chain conditional random field with binary labels.

See Lafferty, McCallum and Pereira, "Conditional random fields" (ICML 2001). The score of a label sequence is
the sum of the feature weights of every item labelled true, plus a transition weight for each pair of adjacent
labels that depends on the transition type (*step*) between the two items.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import lengths_to_offsets

ITERATIONS = 120
L2_PENALTY = 0.3

_LEARNING_RATE = 0.15


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF. ``transitions`` is indexed by step, previous label and current label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], steps: Sequence[int]
    ) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to false."""
        best_scores, backpointers = [0.0, 0.0], []
        for feature_names, step in zip(features, steps):
            from_false, from_true = (
                self.transitions[step] if backpointers else ([0.0, 0.0], [0.0, 0.0])
            )
            path_scores = [
                (best_scores[0] + from_false[label], best_scores[1] + from_true[label])
                for label in (0, 1)
            ]
            backpointers.append(
                [via_true > via_false for via_false, via_true in path_scores]
            )
            best_scores = [
                max(path_scores[0]),
                max(path_scores[1])
                + sum(map(self.weights.get, feature_names, repeat(0.0))),
            ]
        labels, label = [], best_scores[1] > best_scores[0]
        for previous_labels in reversed(backpointers):
            labels.append(label)
            label = previous_labels[label]
        return labels[::-1]


class LabelledSequences:
    """Training sequences flattened from a table with list columns ``features``, ``steps`` and ``labels``."""

    def __init__(self, sequences: pa.Table, step_kinds: int) -> None:
        items = sequences["features"].combine_chunks().flatten()
        encoded = items.flatten().dictionary_encode()
        self.names = encoded.dictionary.to_pylist()
        self.size = len(self.names) + 4 * step_kinds
        self._features = encoded.indices.to_numpy()
        self._items = pc.list_parent_indices(items).to_numpy()
        self._steps = sequences["steps"].combine_chunks().flatten().to_numpy()
        self._labels = (
            sequences["labels"].combine_chunks().flatten().cast(pa.int8()).to_numpy()
        )
        lengths = pc.list_value_length(sequences["labels"]).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        # Item indices grouped by position: the second item of every sequence, then the third, and so on.
        self._ranks = [
            starts[lengths > position] + position
            for position in range(1, lengths.max(initial=0))
        ]
        self._later = np.concatenate([starts[:0], *self._ranks])

    def model(self, parameters: np.ndarray) -> LinearChainCRF:
        weights, transitions = self._split(parameters)
        return LinearChainCRF(
            dict(zip(self.names, weights.tolist())), transitions.tolist()
        )

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood gradient (observed minus expected counts) by forward-backward in log odds."""
        weights, transitions = self._split(parameters)
        unary_scores = np.bincount(
            self._items, weights[self._features], len(self._labels)
        ).astype(float)
        transition_scores = transitions[self._steps]
        forward = unary_scores.copy()
        backward = unary_scores.copy()
        for indices in self._ranks:
            forward[indices] += _compute_message(
                transition_scores[indices], forward[indices - 1]
            )
        for indices in reversed(self._ranks):
            backward[indices - 1] += _compute_message(
                transition_scores[indices].swapaxes(1, 2), backward[indices]
            )

        marginals = 0.5 + 0.5 * np.tanh((forward + backward - unary_scores) / 2)
        feature_gradient = np.bincount(
            self._features, (self._labels - marginals)[self._items], len(weights)
        )
        successors = self._later
        joint = transition_scores[successors]
        joint[:, 1, :] += forward[successors - 1, None]
        joint[:, :, 1] += backward[successors, None]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        residuals = -joint / joint.sum(axis=(1, 2), keepdims=True)
        residuals[
            np.arange(len(successors)),
            self._labels[successors - 1],
            self._labels[successors],
        ] += 1
        transition_gradient = [
            residuals[self._steps[successors] == step].sum(axis=0)
            for step in range(len(transitions))
        ]
        return np.concatenate([feature_gradient, np.ravel(transition_gradient)])

    def _split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[: len(self.names)], parameters[len(self.names) :].reshape(
            -1, 2, 2
        )


def fit_crf(
    sequences: LabelledSequences,
    iterations: int = ITERATIONS,
    l2_penalty: float = L2_PENALTY,
) -> LinearChainCRF:
    """Fit a CRF with Adam, maximising the log-likelihood minus ``l2_penalty`` times half the squared L2 norm."""
    parameters, first_moment, second_moment = np.zeros((3, sequences.size))
    for iteration in range(1, iterations + 1):
        gradient = sequences.gradient(parameters) - l2_penalty * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**iteration)
            / (np.sqrt(second_moment / (1 - 0.95**iteration)) + 1e-8)
        )
        parameters += (
            _LEARNING_RATE * min(1, 3 * (1 - iteration / (iterations + 1))) * update
        )
    return sequences.model(parameters)


def _compute_message(transition_scores: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Compute the log-odds message from each item's neighbour. ``transition_scores`` is indexed neighbour first."""
    label_scores = np.logaddexp(
        transition_scores[:, 0], transition_scores[:, 1] + log_odds[:, None]
    )
    return label_scores[:, 1] - label_scores[:, 0]
