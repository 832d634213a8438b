"""A small convolutional network over byte windows, implemented in NumPy.

The model consists of a byte embedding, convolutions of several widths, global max pooling and a
softmax output layer (Kim, "Convolutional neural networks for sentence classification", 2014).
"""

from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Padding token for texts shorter than the window.
PADDING = 256


class ByteCnn:
    """CNN that classifies each row of a matrix of byte values and ``PADDING`` tokens."""

    def __init__(
        self,
        num_classes: int,
        rng: np.random.Generator,
        widths: Sequence[int] = (2, 3, 4),
        filters_per_width: int = 16,
        embedding_dim: int = 8,
    ):
        # All filters share one matrix, with narrower filters zero-padded to the maximum width.
        self._span = max(widths)
        fan_in = np.repeat(widths, filters_per_width) * embedding_dim
        self._mask = np.arange(self._span * embedding_dim)[:, None] < fan_in
        initial_weights = {
            "embedding": rng.normal(0, 0.5, (PADDING + 1, embedding_dim)),
            "filters": rng.normal(0, fan_in**-0.5, self._mask.shape) * self._mask,
            "filter_bias": np.zeros(len(fan_in)),
            "output": rng.normal(0, 0.1, (len(fan_in), num_classes)),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per (windows, labels) batch, using the given learning rates."""
        first_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
            for name, gradient in self.gradients(*batch).items():
                first_moment[name] += 0.1 * (gradient - first_moment[name])
                second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
                denominator = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= (
                    lr * first_moment[name] / (1 - 0.9**step) / denominator
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        patches, feature_maps = self._convolve(windows)
        max_idx = feature_maps.argmax(axis=0)
        rows = np.arange(len(windows))
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)

        # Max pooling propagates the gradient only to the patch that produced each filter's maximum.
        grad_pooled = grad_logits @ self.weights["output"].T * (features > 0)
        grad_filters = np.einsum(
            "wfk,wf->kf", patches[max_idx, rows[:, None]], grad_pooled
        )
        tokens = sliding_window_view(windows, self._span, axis=1)[
            rows[:, None], max_idx
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.weights["filters"].T).reshape(
            len(tokens), -1
        )
        return {
            "embedding": np.stack(
                [np.bincount(tokens, grad, PADDING + 1) for grad in grad_embedded.T], 1
            ),
            "filters": grad_filters * self._mask,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and feature maps, indexed by position and then by window."""
        tokens = sliding_window_view(windows.T, self._span, axis=0)
        patches = (
            self.weights["embedding"].take(tokens, axis=0).reshape(-1, len(self._mask))
        )
        shape = (len(tokens), len(windows), -1)
        return patches.reshape(shape), (patches @ self.weights["filters"]).reshape(
            shape
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
