"""Linear-chain conditional random fields over many short sequences.

A model is a table of weights per (feature, label) and a label-to-label
transition matrix. Sequences are stored one after the other; each step of the
recursions handles the items at one position of every sequence at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    """``weights[f, y]`` scores feature f under label y; ``transitions[y, z]`` scores y followed by z."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Label scores of items given as rows of active feature numbers."""
        out = np.zeros((len(features), self.weights.shape[1]))
        for column in features.T:
            out += self.weights[column]
        return out


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences by falling length, their first items, and how many reach each position."""
    order = np.argsort(-lengths, kind="stable")
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))[order] if len(lengths) else lengths
    longest = int(lengths.max()) if len(lengths) else 0
    reach = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")
    return order, first, reach


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each item by forward-backward, and the expected count of each transition."""
    _, first, reach = _steps(lengths)
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    moves = np.exp(transitions - transitions.max())
    ahead, behind = local.copy(), np.ones_like(local)
    for t, n in enumerate(reach):
        at = first[:n] + t
        if t:
            ahead[at] *= ahead[at - 1] @ moves
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    pairs = np.zeros_like(moves)
    for t in range(len(reach) - 1, 0, -1):
        at = first[:reach[t]] + t
        after = local[at] * behind[at]
        joint = ahead[at - 1][:, :, None] * moves * after[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = after @ moves.T
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True), pairs


def decode(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The best label sequence of each chain by Viterbi; the lower label wins a tie."""
    _, first, reach = _steps(lengths)
    best, came = scores.copy(), np.zeros(scores.shape, dtype=np.int64)
    for t, n in enumerate(reach[1:], 1):
        at = first[:n] + t
        paths = best[at - 1][:, :, None] + transitions
        came[at] = paths.argmax(axis=1)
        best[at] += paths.max(axis=1)
    labels = best.argmax(axis=1) if len(best) else np.zeros(0, dtype=np.int64)
    for t in range(len(reach) - 1, 0, -1):
        at = first[:reach[t]] + t
        labels[at - 1] = came[at, labels[at]]
    return labels


def fit(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_features: int, n_labels: int,
        steps: int = 150, rate: float = 0.1, decay: float = 1e-4, item_weights: np.ndarray | None = None,
        forbidden: tuple[tuple[int, int], ...] = ()) -> ChainModel:
    """Maximise the regularised conditional likelihood with Adam.

    ``item_weights`` scales the evidence of single items; ``forbidden`` names
    transitions that never happen.
    """
    model = ChainModel(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    for y, z in forbidden:
        model.transitions[y, z] = -30.0
    free = model.transitions == 0
    weight = np.ones(len(labels)) if item_weights is None else item_weights
    total = max(weight.sum(), 1.0)
    truth = np.eye(n_labels)[labels]
    inner = np.ones(len(labels), dtype=bool)
    inner[np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(int)] = False
    seen = np.zeros((n_labels, n_labels))
    np.add.at(seen, (labels[np.flatnonzero(inner) - 1], labels[inner]), 1.0)
    moment = [np.zeros_like(model.weights), np.zeros_like(model.transitions)]
    spread = [np.zeros_like(model.weights), np.zeros_like(model.transitions)]
    for step in range(1, steps + 1):
        expected, pairs = marginals(model.emissions(features), lengths, model.transitions)
        error = (expected - truth) * weight[:, None]
        slope = np.stack([np.bincount(features.ravel(), np.repeat(error[:, y], features.shape[1]), n_features)
                          for y in range(n_labels)], axis=1) / total + decay * model.weights
        turn = ((pairs - seen) / max(inner.sum(), 1) + decay * model.transitions) * free
        for i, (value, gradient) in enumerate(((model.weights, slope), (model.transitions, turn))):
            moment[i] = 0.9 * moment[i] + 0.1 * gradient
            spread[i] = 0.99 * spread[i] + 0.01 * gradient ** 2
            value -= rate * (moment[i] / (1 - 0.9 ** step)) / (np.sqrt(spread[i] / (1 - 0.99 ** step)) + 1e-8)
    return model
