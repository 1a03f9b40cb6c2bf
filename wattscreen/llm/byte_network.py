"""A convolutional network over byte windows: embedding, filters of several widths, max pooling and softmax."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wattscreen.llm.learning import optimize_adam, init_weights, softmax

WINDOW_BYTES = 64
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
BATCH_WINDOWS = 64
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)


class ByteNetwork(NamedTuple):
    """Network weights. All filters share one matrix, with narrower filters zero-padded at the end.

    Byte 0 pads short windows, and its embedding is fixed at zero.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        filters_per_width: int,
        steps: int,
        seed: int,
    ) -> "ByteNetwork":
        """Train on windows labelled 0, 1, ... using class-balanced sampling.

        Some windows in each batch are randomly truncated so the model also handles short texts and trailing windows.
        """
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(labels)
        widths = np.repeat(FILTER_WIDTHS, filters_per_width)
        filter_mask = (
            np.repeat(np.arange(_MAX_FILTER_WIDTH), EMBEDDING_SIZE)[:, None] < widths
        )
        network = cls(
            rng.normal(0, 0.3, (256, EMBEDDING_SIZE)).astype(np.float32),
            init_weights(rng, *filter_mask.shape) * filter_mask,
            np.zeros(len(widths), np.float32),
            init_weights(rng, len(widths), len(class_counts)),
            np.zeros(len(class_counts), np.float32),
        )
        network.embedding[0] = 0
        batches = iter(
            rng.choice(
                len(labels),
                (steps, BATCH_WINDOWS),
                p=1 / class_counts[labels] / len(class_counts),
            )
        )

        def compute_batch_gradients() -> ByteNetwork:
            batch_indices = next(batches)
            length_mask = np.arange(WINDOW_BYTES) < rng.integers(
                3, 2 * WINDOW_BYTES, (len(batch_indices), 1)
            )
            gradients = network.gradients(
                windows[batch_indices] * length_mask, labels[batch_indices]
            )
            gradients.embedding[0] = 0
            return gradients._replace(filters=gradients.filters * filter_mask)

        optimize_adam(network, compute_batch_gradients, steps, rate=0.02)
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            self._convolve(_extract_patches(windows[batch])).max(
                axis=0, out=pooled[batch]
            )
        return softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute mean cross-entropy gradients. Max pooling backpropagates only through each filter's argmax patch."""
        patches = _extract_patches(windows)
        row_indices = np.arange(len(windows))
        feature_maps = self._convolve(patches)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        grad_logits = softmax(hidden @ self.output + self.output_bias)
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(row_indices)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        argmax_patches = patches[feature_maps.argmax(axis=0), row_indices[:, None]]
        inputs = self.embedding.take(argmax_patches, axis=0).reshape(
            *grad_pooled.shape, -1
        )
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [
                np.bincount(argmax_patches.ravel(), column, 256)
                for column in grad_inputs.T
            ],
            axis=1,
        )
        grad_filters = np.einsum("wfi,wf->if", inputs, grad_pooled)
        return ByteNetwork(
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased, zero-padded windows of ``WINDOW_BYTES`` and each text's window count (at least 1)."""
    window_counts = [max(1, -(-len(text) // WINDOW_BYTES)) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, b"\0")
        for text, count in zip(texts, window_counts)
    )
    return np.frombuffer(padded.lower(), np.uint8).reshape(-1, WINDOW_BYTES), np.array(
        window_counts
    )


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Extract patches of the maximum filter width, indexed by position then window so pooling runs over whole rows."""
    padded = np.zeros((WINDOW_BYTES + _MAX_FILTER_WIDTH - 1, len(windows)), np.intp)
    padded[:WINDOW_BYTES] = windows.T
    return sliding_window_view(padded, _MAX_FILTER_WIDTH, axis=0)
