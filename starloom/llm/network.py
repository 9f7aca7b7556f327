"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_TRAINING_STEPS = 3_000
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
# Every nth example is held out from training and used to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 20, 200)


@dataclass(frozen=True, eq=False)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output."""

    center: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inputs = (features.astype(np.float64) - self.center) / self.scale
        return _forward(self.weights, inputs)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_size: int = 32
) -> Network:
    """Fit a network to already shuffled examples with 0/1 labels. Training is deterministic.

    If either class is missing, the network always predicts the smoothed positive rate.
    """
    num_features = features.shape[1]
    if len(np.unique(labels)) < 2:
        log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        constant_weights = (
            np.zeros((num_features, 1)),
            np.zeros(1),
            np.zeros(1),
            log_odds,
        )
        return Network(np.zeros(num_features), np.ones(num_features), constant_weights)
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    center = features.mean(axis=0)
    scale = features.std(axis=0) + np.float32(1e-3)
    weights = _train_with_adam(
        (features[~is_holdout] - center) / scale, labels[~is_holdout], hidden_size
    )
    network = Network(center, scale, weights)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Labels are smoothed as in Platt scaling to avoid overconfidence on small samples.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.mean(np.logaddexp(0, scaled) - targets * scaled)

    return float(min(_TEMPERATURES, key=log_loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    activations = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return activations, activations @ output_weights + output_bias


def _train_with_adam(
    inputs: np.ndarray, labels: np.ndarray, hidden_size: int
) -> tuple[np.ndarray, ...]:
    """Minimise log loss with mini-batch Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    hidden_weights = rng.normal(
        0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden_size)
    )
    output_weights = rng.normal(0, hidden_size**-0.5, hidden_size)
    weights = (hidden_weights, np.zeros(hidden_size), output_weights, np.zeros(1))
    first_moments, second_moments = (
        [np.zeros_like(w) for w in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = inputs[batch_indices].astype(np.float64)
        activations, logits = _forward(weights, batch)
        errors = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        hidden_errors = np.outer(errors, output_weights) * (activations > 0)
        gradients = (
            batch.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            errors @ activations + _WEIGHT_DECAY * output_weights,
            errors.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
