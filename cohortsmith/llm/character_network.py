"""A small character-level CNN that scores a text span together with its context."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortsmith.llm.arrays import sizes_to_offsets, sigmoid

BEFORE, INSIDE, AFTER = 24, 48, 8
WINDOW_SIZE = BEFORE + INSIDE + AFTER
# 128 ASCII codes for the context and 128 for the span. Non-ASCII characters are encoded as "?".
ALPHABET_SIZE = 256
_WINDOWS_PER_BATCH = 512


def encode_span_windows(
    spans: Iterable[tuple[str, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode (text, start, end) spans as windows of ``WINDOW_SIZE`` character codes.

    Returns the windows and each span's row offsets. Long spans are covered by multiple windows.
    """
    rows, sizes = [], []
    for text, start, end in spans:
        window_starts = range(start - BEFORE, max(end, start + 1) - BEFORE, INSIDE)
        sizes.append(len(window_starts))
        for left in window_starts:
            snippet = (
                "\0" * -left + text[max(left, 0) : min(left + WINDOW_SIZE, end + AFTER)]
            )
            row = np.frombuffer(
                bytearray(snippet.ljust(WINDOW_SIZE, "\0"), "ascii", "replace"),
                np.uint8,
            )
            row[max(start - left, 0) : end - left] |= 128
            rows.append(row)
    return np.array(rows, np.uint8).reshape(-1, WINDOW_SIZE), sizes_to_offsets(sizes)


@dataclass(frozen=True)
class CharacterNetwork:
    """A CNN with embeddings, one ReLU convolution, max and mean pooling, and a linear output."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls,
        rng: np.random.Generator,
        depth: int = 12,
        kernel_size: int = 5,
        filters: int = 32,
    ) -> "CharacterNetwork":
        """Create a network with randomly initialized weights."""
        parameters = [
            rng.normal(0, 0.5, (ALPHABET_SIZE, depth)),
            rng.normal(0, (depth * kernel_size) ** -0.5, (kernel_size, depth, filters)),
            np.zeros(filters),
            rng.normal(0, (2 * filters) ** -0.5, (2, filters)),
            np.zeros(1),
        ]
        return cls(*[parameter.astype(np.float32) for parameter in parameters])

    @classmethod
    def fit(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        epochs: int,
        seed: int,
        batch_size: int = 64,
    ) -> "CharacterNetwork":
        """Train with Adam on cross-entropy loss, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        network = cls.random(rng)
        moments = [
            np.zeros((2, *parameter.shape), np.float32)
            for parameter in network.parameters
        ]
        order = np.concatenate([rng.permutation(len(windows)) for _ in range(epochs)])
        for step, start in enumerate(range(0, len(order), batch_size), start=1):
            rows = order[start : start + batch_size]
            learning_rate = 0.02 * (1 - start / len(order))
            grads = network.gradients(windows[rows], labels[rows])
            for parameter, grad, (mean, mean_square) in zip(
                network.parameters, grads, moments
            ):
                mean += 0.1 * (grad - mean)
                mean_square += 0.001 * (grad**2 - mean_square)
                denominator = np.sqrt(mean_square / (1 - 0.999**step)) + 1e-8
                parameter -= learning_rate * mean / (1 - 0.9**step) / denominator
        return network

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable parameters, in the same order as ``gradients``."""
        return list(vars(self).values())

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Compute the logit for each window."""
        batch_starts = range(0, len(windows), _WINDOWS_PER_BATCH)
        batch_logits = [
            self._forward(windows[start : start + _WINDOWS_PER_BATCH])[-1]
            for start in batch_starts
        ]
        return np.concatenate([[], *batch_logits])

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each parameter."""
        patches, activations, pooled, logits = self._forward(windows)
        kernel_size, depth, filters = self.kernel.shape
        n_positions = activations.shape[1]
        grad_logits = ((sigmoid(logits) - labels) / len(windows)).astype(logits.dtype)

        is_max = (
            np.arange(n_positions)[:, None] == activations.argmax(axis=1)[:, None, :]
        )
        activation_weights = is_max * self.output[0] + self.output[1] / n_positions
        grad_conv = (
            grad_logits[:, None, None] * activation_weights * (activations > 0)
        ).reshape(-1, filters)
        grad_patches = grad_conv @ self.kernel.reshape(-1, filters).T
        grad_patches = grad_patches.reshape(
            len(windows), n_positions, kernel_size, depth
        )
        grad_embedded = np.zeros((*windows.shape, depth), logits.dtype)
        for offset in range(kernel_size):
            grad_embedded[:, offset : offset + n_positions] += grad_patches[
                :, :, offset
            ]
        columns = grad_embedded.reshape(-1, depth).T
        return [
            np.stack(
                [
                    np.bincount(windows.ravel(), column, ALPHABET_SIZE)
                    for column in columns
                ],
                axis=1,
            ),
            (patches.T @ grad_conv).reshape(self.kernel.shape),
            grad_conv.sum(axis=0),
            np.tensordot(grad_logits, pooled, 1),
            grad_logits.sum(keepdims=True),
        ]

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        kernel_size, depth, filters = self.kernel.shape
        patches = sliding_window_view(
            self.embedding[windows], (kernel_size, depth), axis=(1, 2)
        )
        patches = patches.reshape(-1, kernel_size * depth)
        activations = np.maximum(
            patches @ self.kernel.reshape(-1, filters) + self.kernel_bias, 0
        )
        activations = activations.reshape(len(windows), -1, filters)
        pooled = np.stack([activations.max(axis=1), activations.mean(axis=1)], axis=1)
        return (
            patches,
            activations,
            pooled,
            (pooled * self.output).sum(axis=(1, 2)) + self.output_bias,
        )
