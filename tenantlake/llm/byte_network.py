"""A byte-level CNN text classifier with multiple kernel widths, max pooling and softmax."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tenantlake.llm.arrays import offsets

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16

# This byte never occurs in valid UTF-8, so it can safely pad a text's last window.
_PADDING = b"\xff"
_BATCH_SIZE = 64


def to_byte_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return texts as padded ``WINDOW``-byte windows, and each text's window count (at least 1)."""
    counts = np.array([max(1, -(-len(text) // WINDOW)) for text in texts], np.int64)
    data = b"".join(
        t.ljust(n * WINDOW, _PADDING) for t, n in zip(texts, counts, strict=True)
    )
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), counts


@dataclass(frozen=True)
class ByteNetwork:
    """CNN weights. Bytes are one-hot encoded, so a convolution sums one table lookup per offset."""

    kernels: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        learning_rate: float = 0.02,
    ) -> ByteNetwork:
        """Minimise cross-entropy with Adam, using balanced sampling of the classes 0, 1, ..."""
        rng = np.random.default_rng(0)
        class_counts = np.bincount(labels)
        network = cls(
            [
                rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32)
                for width in WIDTHS
            ],
            rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(class_counts))),
            np.zeros(len(class_counts)),
        )
        weights = [*network.kernels, network.dense, network.bias]
        moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
        indices_by_class = np.argsort(labels, kind="stable")
        class_offsets = offsets(class_counts)
        for step in range(1, steps + 1):
            classes = rng.integers(len(class_counts), size=_BATCH_SIZE)
            batch = indices_by_class[
                class_offsets[classes] + rng.integers(class_counts[classes])
            ]
            grads = network.gradients(windows[batch], classes)
            step_size = learning_rate * (1 - step / (steps + 1))
            step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for weight, (exp_avg, exp_avg_sq), grad in zip(
                weights, moments, grads, strict=True
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        return network

    def classify(self, texts: Sequence[bytes]) -> np.ndarray:
        """Average class probabilities over each text's windows, weighted by unpadded length."""
        windows, counts = to_byte_windows(texts)
        features = np.empty((len(windows), len(self.dense)))
        for start in range(0, len(windows), _BATCH_SIZE):
            fmaps = self._feature_maps(windows[start : start + _BATCH_SIZE])
            features[start : start + _BATCH_SIZE] = np.hstack(
                [fmap.max(axis=0) for fmap in fmaps]
            )
        weights = np.maximum((windows != _PADDING[0]).sum(axis=1, keepdims=True), 1)
        totals = np.add.reduceat(
            self._softmax(features) * weights, offsets(counts)[:-1]
        )
        return totals / totals.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients for each kernel, the dense layer and its bias."""
        fmaps = self._feature_maps(windows)
        features = np.hstack([fmap.max(axis=0) for fmap in fmaps])
        logit_grad = self._softmax(features)
        logit_grad[np.arange(len(windows)), labels] -= 1
        logit_grad /= len(windows)
        kernel_grads = []
        pooled_grads = np.hsplit(logit_grad @ self.dense.T, len(fmaps))
        for kernel, fmap, pooled_grad in zip(
            self.kernels, fmaps, pooled_grads, strict=True
        ):
            # Max pooling backpropagates only through each filter's argmax position.
            max_positions = fmap.argmax(axis=0)
            kernel_grad = np.zeros(kernel.shape)
            for offset, offset_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(offset_grad, (input_bytes, np.arange(FILTERS)), pooled_grad)
            kernel_grads.append(kernel_grad)
        return [*kernel_grads, features.T @ logit_grad, logit_grad.sum(axis=0)]

    def _feature_maps(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per kernel width, with shape (positions, windows, filters)."""
        data = np.ascontiguousarray(windows.T, np.intp)
        fmaps = []
        for kernel in self.kernels:
            n_positions = WINDOW - len(kernel) + 1
            fmap = kernel[0].take(data[:n_positions], axis=0)
            for offset in range(1, len(kernel)):
                fmap += kernel[offset].take(data[offset : offset + n_positions], axis=0)
            fmaps.append(fmap)
        return fmaps

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
