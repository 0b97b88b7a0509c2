"""A gated-attention multiple-instance network (Ilse, Tomczak and Welling, ICML 2018).

A bag is a document and its instances are passages. Only bags have labels: the network learns
which passages to attend to, and classifies their attention-weighted mean encoding.
"""

from typing import NamedTuple

import numpy as np

from wardbook.llm.batches import lengths_to_offsets

_HIDDEN_SIZE = 32
_ATTENTION_SIZE = 16
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.002

Weights = dict[str, np.ndarray]


class Bags(NamedTuple):
    """A batch of non-empty bags, where bag ``i`` is ``features[offsets[i]:offsets[i + 1]]``."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = np.diff(self.offsets)[indices]
        offsets = lengths_to_offsets(sizes)
        rows = np.arange(offsets[-1]) + np.repeat(
            self.offsets[indices] - offsets[:-1], sizes
        )
        return Bags(self.features[rows], offsets)

    def sum(self, per_instance: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_instance, self.offsets[:-1])

    def spread(self, per_bag: np.ndarray) -> np.ndarray:
        return np.repeat(per_bag, np.diff(self.offsets), axis=0)


class Activations(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``scores`` are per bag; the rest are per instance."""

    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(weights: Weights, bags: Bags) -> Activations:
    """Run the forward pass. Each bag's attention sums to 1 and its score is between 0 and 1."""
    encodings = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
    signals = np.tanh(encodings @ weights["signal"])
    gates = _sigmoid(encodings @ weights["gate"])
    logits = (signals * gates) @ weights["energy"]
    exp_logits = np.exp(
        logits - bags.spread(np.maximum.reduceat(logits, bags.offsets[:-1]))
    )
    attention = exp_logits / bags.spread(bags.sum(exp_logits))
    pooled = bags.sum(attention[:, None] * encodings)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encodings, signals, gates, attention, pooled, scores)


def compute_gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    encodings, signals, gates, attention, pooled, scores = forward(weights, bags)
    errors = (scores - labels) / len(labels)
    weighted_errors = attention * bags.spread(errors)
    grad_logits = weighted_errors * (
        (encodings - bags.spread(pooled)) @ weights["output"]
    )
    grad_gated = np.outer(grad_logits, weights["energy"])
    grad_signal = grad_gated * gates * (1 - signals**2)
    grad_gate = grad_gated * signals * gates * (1 - gates)
    grad_via_attention = (
        grad_signal @ weights["signal"].T + grad_gate @ weights["gate"].T
    )
    grad_encoder = (
        np.outer(weighted_errors, weights["output"]) + grad_via_attention
    ) * (1 - encodings**2)
    return {
        "encoder": bags.features.T @ grad_encoder,
        "encoder_bias": grad_encoder.sum(axis=0),
        "signal": encodings.T @ grad_signal,
        "gate": encodings.T @ grad_gate,
        "energy": (signals * gates).T @ grad_logits,
        "output": pooled.T @ errors,
        "output_bias": errors.sum(keepdims=True),
    }


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights. The untrained network scores every bag 0.5."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return {
        "encoder": sample_normal(n_features, _HIDDEN_SIZE),
        "encoder_bias": np.zeros(_HIDDEN_SIZE, np.float32),
        "signal": sample_normal(_HIDDEN_SIZE, _ATTENTION_SIZE),
        "gate": sample_normal(_HIDDEN_SIZE, _ATTENTION_SIZE),
        "energy": sample_normal(_ATTENTION_SIZE),
        "output": np.zeros(_HIDDEN_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def fit(bags: Bags, labels: np.ndarray, steps: int = 800, seed: int = 0) -> Weights:
    """Train with Adam on random mini-batches. Deterministic for a given input and seed."""
    rng = np.random.default_rng(seed)
    weights = init_weights(bags.features.shape[1], rng)
    if len(labels) == 0:
        return weights
    feature_mean = bags.features.mean(axis=0)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        batch_indices = rng.choice(
            len(labels), min(len(labels), _BATCH_SIZE), replace=False
        )
        bias_correction = (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        step_size = _LEARNING_RATE * (1 - step / (steps + 1)) * bias_correction
        features, offsets = bags.take(batch_indices)
        centred = Bags(features - feature_mean, offsets)
        for name, gradient in compute_gradients(
            weights, centred, labels[batch_indices]
        ).items():
            if not name.endswith("_bias"):
                gradient += _WEIGHT_DECAY * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    weights["encoder_bias"] -= feature_mean @ weights["encoder"]
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
