"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH = 128
_STEPS = 4000
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardized inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1 for each row."""
        return self._forward(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.logits(features) / self.temperature)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return a copy with the temperature that minimizes log loss on held-out examples.

        Labels are smoothed following Platt (1999), since a perfectly classified set would otherwise
        drive the temperature to zero. With no examples, the network is returned unchanged.
        """
        if not len(labels):
            return self
        n_pos = labels.sum()
        n_neg = len(labels) - labels.sum()
        targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        logits = self.logits(features)

        def log_loss(temperature: float) -> float:
            return np.mean(
                np.logaddexp(0, logits / temperature) - targets * logits / temperature
            )

        return replace(
            self, temperature=float(min(np.geomspace(0.1, 10, 201), key=log_loss))
        )

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, hidden: int, seed: int
    ) -> "Network":
        """Minimize log loss using mini-batch Adam with linear learning rate decay."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        params = [
            rng.normal(0, n_features**-0.5, (n_features, hidden)),
            np.zeros(hidden),
            rng.normal(0, hidden**-0.5, hidden),
            np.zeros(1),
        ]
        std = features.std(axis=0, dtype=np.float64)
        network = cls(
            features.mean(axis=0, dtype=np.float64), np.maximum(std, 0.01), *params
        )
        moments1, moments2 = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(0, len(labels), _BATCH)
            gradients = network._gradients(
                features[batch_indices], labels[batch_indices]
            )
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, grad, m, v in zip(
                params, gradients, moments1, moments2, strict=True
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                param -= lr * m / (np.sqrt(v) + 1e-8)
        return network

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        inputs, hidden, logits = self._forward(features)
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grads + _WEIGHT_DECAY * self.hidden_weights,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + _WEIGHT_DECAY * self.output_weights,
            logit_grads.sum(keepdims=True),
        ]
