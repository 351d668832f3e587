"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, labelled only at the bag level. Each passage is encoded, the
encodings are pooled using attention weights, and a logistic output layer scores the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tremorlake.llm.text import positions_in_runs, run_offsets

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAGS_PER_BATCH = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class Bags:
    """Passage feature rows, stored contiguously by bag, and the size of each bag (at least 1)."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> Bags:
        """Select the bags at the given indices."""
        sizes = self.sizes[indices]
        rows = np.repeat(run_offsets(self.sizes)[indices], sizes) + positions_in_runs(
            sizes
        )
        return Bags(self.features[rows], sizes)

    def reduce(self, values: np.ndarray, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce per-passage values to one value per bag."""
        return operation.reduceat(values, run_offsets(self.sizes)[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each bag's value for its passages."""
        return np.repeat(values, self.sizes, axis=0)


class Activations(NamedTuple):
    """Forward pass outputs. The first five fields are per passage, and the rest are per bag."""

    inputs: np.ndarray
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class AttentionModel:
    """A gated attention classifier, holding the training feature mean and the weights by name."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def train(
        cls, bags: Bags, labels: np.ndarray, steps: int, seed: int = 0
    ) -> AttentionModel:
        """Minimise the log loss with Adam. With no training data, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        weights = {
            "encoder": init_weights(bags.features.shape[1], _ENCODING_SIZE),
            "encoder_bias": np.zeros(_ENCODING_SIZE),
            "content": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            "gate": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            "attention": init_weights(_ATTENTION_SIZE),
            "output": np.zeros(_ENCODING_SIZE),
            "output_bias": np.zeros(1),
        }
        feature_mean = bags.features.sum(axis=0, dtype=float) / max(
            len(bags.features), 1
        )
        model = cls(feature_mean, weights)
        if not len(labels):
            return model

        first_moment = dict.fromkeys(weights, 0.0)
        second_moment = dict.fromkeys(weights, 0.0)
        for step in range(1, steps + 1):
            batch = rng.integers(len(labels), size=_BAGS_PER_BATCH)
            step_size = (
                _LEARNING_RATE
                * (1 - step / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in model.gradients(bags.take(batch), labels[batch]).items():
                grad = grad + _WEIGHT_DECAY * weights[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
                weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return model

    def forward(self, bags: Bags) -> Activations:
        """Run the forward pass to score the bags. Attention weights sum to 1 within each bag."""
        weights = self.weights
        inputs = bags.features - self.centre
        encodings = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encodings @ weights["content"])
        gate = _sigmoid(encodings @ weights["gate"])
        attn_logits = (content * gate) @ weights["attention"]
        exp_logits = np.exp(
            attn_logits - bags.spread(bags.reduce(attn_logits, np.maximum))
        )
        attention = exp_logits / bags.spread(bags.reduce(exp_logits))
        pooled = bags.reduce(attention[:, None] * encodings)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(inputs, encodings, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight."""
        weights = self.weights
        inputs, encodings, content, gate, attention, pooled, scores = self.forward(bags)
        grad_logits = (scores - labels) / len(labels)
        grad_pooled = bags.spread(np.outer(grad_logits, weights["output"]))
        grad_attn_logits = attention * (
            grad_pooled * (encodings - bags.spread(pooled))
        ).sum(axis=1)
        grad_gated = np.outer(grad_attn_logits, weights["attention"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoding = (1 - encodings**2) * (
            attention[:, None] * grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": inputs.T @ grad_encoding,
            "encoder_bias": grad_encoding.sum(axis=0),
            "content": encodings.T @ grad_content,
            "gate": encodings.T @ grad_gate,
            "attention": (content * gate).T @ grad_attn_logits,
            "output": pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }
