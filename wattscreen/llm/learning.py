"""Shared utilities for the small NumPy classifiers: softmax, weight initialisation and gradient descent."""

from collections.abc import Callable, Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def init_weights(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    """Initialise a weight matrix that preserves the variance of its inputs (LeCun normal)."""
    return rng.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(np.float32)


def optimize_adam(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the weights in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            weights, compute_gradients(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient * gradient - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
