"""Sparse multinomial logistic regression, trained online.

The trainer follows the regularised leader (FTRL-proximal) with an elastic-net penalty, so weights of
uninformative features are exactly zero. Afterwards one temperature is fitted on examples that
were held back, so that scores can be read as probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A document's features: distinct feature numbers and their values.
Example = tuple[np.ndarray, np.ndarray]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities of a row of class scores."""
    shifted = np.exp(logits - logits.max())
    return shifted / shifted.sum()


@dataclass
class Classifier:
    """Weights per feature and class, and the temperature that calibrates them."""

    classes: list
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: Example) -> np.ndarray:
        """Calibrated probability of every class."""
        index, value = features
        return softmax(value @ self.weights[index] / self.temperature)


def train(
    examples: Sequence[Example],
    labels: Sequence,
    n_features: int,
    epochs: int = 4,
    rate: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.01,
    seed: int = 0,
) -> Classifier:
    """Fit a classifier on labelled examples; every fifth one is held back for calibration.

    With a single class the result always predicts it. Labels are ordered by their sort order.
    """
    classes = sorted(set(labels))
    place = {c: k for k, c in enumerate(classes)}
    order = np.random.default_rng(seed).permutation(len(examples))
    held_back, training = order[::5], np.delete(order, np.s_[::5])
    gradient_sum = np.zeros((n_features, len(classes)))
    squares = np.zeros_like(gradient_sum)

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1.0 + np.sqrt(n)) / rate + l2))

    for _ in range(epochs):
        for i in training:
            index, value = examples[i]
            z, n = gradient_sum[index], squares[index]
            w = solve(z, n)
            error = softmax(value @ w)
            error[place[labels[i]]] -= 1.0
            gradient = value[:, None] * error
            grown = n + gradient**2
            gradient_sum[index] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[index] = grown
    model = Classifier(classes, solve(gradient_sum, squares).astype(np.float32))
    logits = [examples[i][1] @ model.weights[examples[i][0]] for i in held_back]
    truth = [place[labels[i]] for i in held_back]

    def loss(temperature: float) -> float:
        return -sum(np.log(max(softmax(x / temperature)[t], 1e-12)) for x, t in zip(logits, truth))

    model.temperature = float(min(np.geomspace(0.05, 20, 61), key=loss)) if logits else 1.0
    return model
