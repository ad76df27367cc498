"""A small character-level convolutional neural network, implemented in numpy.

The layers are an embedding, a 1D convolution with ReLU, global max and mean pooling over the
window, and a single logistic output unit.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_EMBEDDING, _WIDTH, _FILTERS = 10, 5, 32
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_MOMENTUM = 0.9
_SQUARE_DECAY = 0.99
_ROWS_PER_CHUNK = 512


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class CharCNN:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, vocab_size: int, rng: np.random.Generator) -> "CharCNN":
        embedding_shape = (vocab_size, _EMBEDDING)
        filters_shape = (_WIDTH * _EMBEDDING, _FILTERS)
        shapes = [embedding_shape, filters_shape, _FILTERS, 2 * _FILTERS, 1]
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    @classmethod
    def fit(
        cls, windows: np.ndarray, labels: np.ndarray, vocab_size: int, steps: int
    ) -> "CharCNN":
        """Minimise log loss on windows of symbol ids with Adam. Training is deterministic."""
        rng = np.random.default_rng(0)
        model = cls.untrained(vocab_size, rng)
        parameters = list(vars(model).values())
        first_moments, second_moments = (
            [np.zeros_like(p) for p in parameters] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(windows), size=_BATCH_SIZE)
            bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MOMENTUM**step)
            step_size = _LEARNING_RATE * bias_correction * min(1, 2 - 2 * step / steps)
            gradients = model.gradients(windows[batch_indices], labels[batch_indices])
            for parameter, gradient, m, v in zip(
                parameters, gradients, first_moments, second_moments
            ):
                m += (1 - _MOMENTUM) * (gradient - m)
                v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
                parameter -= step_size * m / (np.sqrt(v) + 1e-8)
        return model

    def logits(self, windows: np.ndarray) -> np.ndarray:
        chunks = np.array_split(windows, 1 + len(windows) // _ROWS_PER_CHUNK)
        return np.concatenate([self._forward(chunk)[-1] for chunk in chunks])

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss for each parameter, in field order."""
        patches, activations, pooled, logits = self._forward(windows)
        batch_size, n_positions, _ = activations.shape
        grad_logits = (sigmoid(logits) - labels) / batch_size
        grad_max, grad_mean = np.split(grad_logits[:, None] * self.output, 2, axis=1)
        grad_activations = np.repeat(
            grad_mean[:, None] / n_positions, n_positions, axis=1
        )
        grad_activations[
            np.arange(batch_size)[:, None],
            activations.argmax(axis=1),
            np.arange(_FILTERS),
        ] += grad_max
        grad_conv = (grad_activations * (activations > 0)).reshape(-1, _FILTERS)
        grad_patches = (grad_conv @ self.filters.T).reshape(
            batch_size, n_positions, _WIDTH, _EMBEDDING
        )
        grad_embedded = np.zeros((*windows.shape, _EMBEDDING), grad_patches.dtype)
        for offset in range(_WIDTH):
            grad_embedded[:, offset : offset + n_positions] += grad_patches[
                :, :, offset
            ]
        grad_columns = grad_embedded.reshape(-1, _EMBEDDING).T
        grad_embedding = [
            np.bincount(windows.ravel(), c, len(self.embedding)) for c in grad_columns
        ]
        return [
            np.column_stack(grad_embedding),
            patches.T @ grad_conv,
            grad_conv.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        ]

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        batch_size, seq_len = windows.shape
        embedded = self.embedding[windows].reshape(batch_size, seq_len * _EMBEDDING)
        patches = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        patches = patches.reshape(-1, _WIDTH * _EMBEDDING)
        activations = np.maximum(patches @ self.filters + self.filter_bias, 0)
        activations = activations.reshape(batch_size, seq_len - _WIDTH + 1, _FILTERS)
        pooled = np.hstack([activations.max(axis=1), activations.mean(axis=1)])
        return patches, activations, pooled, pooled @ self.output + self.output_bias
