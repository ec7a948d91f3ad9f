"""A small convolutional network that classifies fixed-length windows of bytes."""

from dataclasses import dataclass

import numpy as np

from tablewood.llm.optimizer import minimize

FILTER_WIDTHS = (1, 2, 3, 5)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOW_BATCH_SIZE = 32
_MINIBATCH_SIZE = 96


@dataclass(frozen=True)
class ByteNetwork:
    """A CNN with byte embeddings, multi-width filters, max pooling, ReLU and a softmax layer.

    Filters are stored as columns of a single matrix, zero-padded to the maximum filter width,
    so one matrix multiplication applies all widths.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls, windows: np.ndarray, labels: np.ndarray, steps: int
    ) -> "ByteNetwork":
        """Train a network deterministically on byte windows and their zero-based labels."""
        rng = np.random.default_rng(9)
        num_classes = labels.max() + 1
        filter_mask = _build_filter_mask()

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        network = cls(
            embeddings=init_weights(0.3, 256, _EMBEDDING_SIZE),
            filters=init_weights(0.3, *filter_mask.shape) * filter_mask,
            filter_bias=np.zeros(filter_mask.shape[1], np.float32),
            output=init_weights(0.1, filter_mask.shape[1], num_classes),
            output_bias=np.zeros(num_classes, np.float32),
        )

        def compute_minibatch_gradients() -> list[np.ndarray]:
            batch_indices = rng.integers(len(windows), size=_MINIBATCH_SIZE)
            return network.gradients(windows[batch_indices], labels[batch_indices])

        minimize(
            list(vars(network).values()), compute_minibatch_gradients, steps, rate=0.02
        )
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[batch_slice] = self._responses(
                _extract_patches(windows[batch_slice])
            ).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each parameter array."""
        patches = _extract_patches(windows)
        row_indices = np.arange(len(windows))
        responses = self._responses(patches)
        hidden, grad_logits = self._classify(responses.max(axis=0))
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)

        # Max pooling backpropagates a filter's gradient only to the patch with the highest response.
        max_patches = patches[responses.argmax(axis=0), row_indices[:, None]]
        inputs = self.embeddings[max_patches].reshape(*grad_pooled.shape, -1)
        grad_filters = (
            np.einsum("wfi,wf->if", inputs, grad_pooled) * _build_filter_mask()
        )
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embeddings = np.stack(
            [np.bincount(max_patches.ravel(), grad, 256) for grad in grad_inputs.T],
            axis=1,
        )
        return [
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        ]

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embeddings.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return zero-padded patches of the maximum filter width, indexed by position and window."""
    padded = np.zeros((windows.shape[1] + _MAX_FILTER_WIDTH - 1, len(windows)), np.intp)
    padded[: windows.shape[1]] = windows.T
    return np.lib.stride_tricks.sliding_window_view(padded, _MAX_FILTER_WIDTH, axis=0)


def _build_filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None]
        < widths * _EMBEDDING_SIZE
    )
