"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from piecework.llm.arrays import sigmoid

_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class MLPClassifier:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and one output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = (
            features - self.centre
        ) / self.scale @ self.hidden_weights + self.hidden_bias
        return np.maximum(hidden, 0) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of ``features``."""
        return sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    steps: int = 2000,
    seed: int = 42,
) -> MLPClassifier:
    """Train on 80% of each class and fit the temperature on the held-out 20%.

    With only one class, the model always predicts that class. With no rows, it always predicts 1.
    """
    n_features = features.shape[1]
    if len(np.unique(labels)) < 2:
        bias = np.array([np.inf if labels.all() else -np.inf])
        empty_weights = np.zeros((n_features, 0)), np.zeros(0), np.zeros(0)
        return MLPClassifier(
            np.zeros(n_features), np.ones(n_features), *empty_weights, bias
        )
    holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    model = _train(
        features[~holdout],
        labels[~holdout],
        hidden_units,
        steps,
        np.random.default_rng(seed),
    )
    return replace(
        model,
        temperature=fit_temperature(model.logits(features[holdout]), labels[holdout]),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss, or 1 if there are no labels.

    Labels are smoothed as in Platt scaling, so a perfectly classified sample does not drive the
    temperature to zero.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return float(np.mean(np.logaddexp(0, scaled) - targets * scaled))

    return float(min(np.geomspace(0.1, 10, 201), key=loss))


def _train(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    steps: int,
    rng: np.random.Generator,
) -> MLPClassifier:
    """Minimise the logistic loss using Adam, weight decay and linear learning rate decay."""
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-6
    inputs = (features - centre) / scale
    n_features = inputs.shape[1]
    w1 = rng.normal(0, n_features**-0.5, (n_features, hidden_units))
    w2 = rng.normal(0, 0.1, hidden_units)
    b1, b2 = np.zeros(hidden_units), np.zeros(1)
    params = [w1, b1, w2, b2]
    first_moments, second_moments = (
        [np.zeros_like(p) for p in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden = np.maximum(inputs[batch] @ w1 + b1, 0)
        output_grad = (sigmoid(hidden @ w2 + b2) - labels[batch]) / _BATCH_SIZE
        hidden_grad = np.outer(output_grad, w2) * (hidden > 0)
        gradients = [
            inputs[batch].T @ hidden_grad + _WEIGHT_DECAY * w1,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad + _WEIGHT_DECAY * w2,
            output_grad.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return MLPClassifier(centre, scale, *params)
