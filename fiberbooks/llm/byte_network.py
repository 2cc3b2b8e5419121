"""A small byte-level convolutional text classifier with backpropagation, in NumPy.

Bytes are embedded and convolved with learned filters of `WIDTH` bytes. Each text is split into chunks of two strides
that overlap by one stride. Filter activations are max-pooled per chunk and passed through a hidden layer. The hidden
activations are then mean- and max-pooled across chunks to compute the text's log odds.
"""

from collections.abc import Sequence

import numpy as np

WIDTH, EMBEDDING, FILTERS, HIDDEN = 8, 8, 32, 16
STRIDE = 128
# Padding symbol inserted before and after each text.
PADDING = 256
# Activations for this many strides fit in the CPU cache. Only their maxima are kept, regardless of text length.
_STRIDES_PER_BATCH = 32

Weights = dict[str, np.ndarray]


def initialize_weights(seed: int) -> Weights:
    """Return random weights that predict 0.5 for every text. Bytes of the same class start with similar embeddings."""
    rng = np.random.default_rng(seed)
    byte_classes = [*map(_classify_byte, range(PADDING)), EMBEDDING - 1]
    weights = {
        "embedding": 2 * np.eye(EMBEDDING)[byte_classes]
        + rng.normal(size=(PADDING + 1, EMBEDDING)) / 4,
        "filters": rng.normal(size=(WIDTH, EMBEDDING, FILTERS))
        / np.sqrt(WIDTH * EMBEDDING),
        "hidden": rng.normal(size=(FILTERS, HIDDEN)) / FILTERS,
        "hidden_bias": np.zeros(HIDDEN),
        "output": np.zeros(2 * HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a non-empty batch of texts. Each text's result is independent of the rest of the batch."""

    def __init__(
        self, weights: Weights, texts: Sequence[bytes], to_learn: bool = False
    ):
        self._weights = weights
        self._symbols, stride_counts = _pad_and_pack(texts)
        maxima, positions = _convolve(weights, self._symbols, to_learn)

        self._chunks = stride_counts - 1
        self._first_chunks = np.cumsum(self._chunks) - self._chunks
        left = np.delete(np.arange(len(maxima)), np.cumsum(stride_counts) - 1)
        self._pooled = np.maximum(maxima[left], maxima[left + 1])
        # Mean-center the maxima: they are all well above zero and would saturate the hidden layer.
        self._pooled -= self._pooled.mean(axis=1, keepdims=True)
        if to_learn:
            self._places = np.where(
                maxima[left] >= maxima[left + 1], positions[left], positions[left + 1]
            )

        self._hidden = np.tanh(
            self._pooled.astype(float) @ weights["hidden"] + weights["hidden_bias"]
        )
        mean = np.add.reduceat(self._hidden, self._first_chunks) / self._chunks[:, None]
        self._features = np.hstack(
            [mean, np.maximum.reduceat(self._hidden, self._first_chunks)]
        )
        log_odds = self._features @ weights["output"] + weights["output_bias"]
        self.probabilities: np.ndarray = np.exp(-np.logaddexp(0, -log_odds))

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss. They flow only through each chunk's argmax windows."""
        weights = self._weights
        errors = (self.probabilities - labels) / len(labels)
        grad_mean, grad_max = np.hsplit(np.outer(errors, weights["output"]), 2)
        is_max = self._hidden == self._per_chunk(self._features[:, HIDDEN:])
        ties = np.add.reduceat(is_max, self._first_chunks)
        grad_hidden = self._per_chunk(
            grad_mean / self._chunks[:, None]
        ) + is_max * self._per_chunk(grad_max / ties)
        grad_hidden *= 1 - self._hidden**2
        grad_pooled = grad_hidden @ weights["hidden"].T
        grad_pooled -= grad_pooled.mean(axis=1, keepdims=True)

        grad_symbols = np.empty((WIDTH, PADDING + 1, FILTERS))
        for offset, totals in enumerate(grad_symbols):
            flat_indices = self._symbols[self._places + offset].astype(
                np.intp
            ) * FILTERS + np.arange(FILTERS)
            totals.flat = np.bincount(
                flat_indices.ravel(), grad_pooled.ravel(), totals.size
            )
        return {
            "embedding": (grad_symbols @ weights["filters"].transpose(0, 2, 1)).sum(
                axis=0
            ),
            "filters": weights["embedding"].T @ grad_symbols,
            "hidden": self._pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": errors @ self._features,
            "output_bias": errors.sum(keepdims=True),
        }

    def _per_chunk(self, per_text: np.ndarray) -> np.ndarray:
        return np.repeat(per_text, self._chunks, axis=0)


def _classify_byte(byte: int) -> int:
    char = bytes([byte])
    return [
        char.islower(),
        char.isupper(),
        char.isdigit(),
        char == b" ",
        char.isspace(),
        byte > 127,
        True,
    ].index(True)


def _pad_and_pack(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text to two or more whole strides; return the concatenated symbols and per-text stride counts.

    Each text is left-padded so that a window extending past the end of the previous text reads only padding.
    """
    left_pad = WIDTH - 1
    stride_counts = np.array(
        [max(2, -(-(left_pad + len(text)) // STRIDE)) for text in texts]
    )
    symbols = np.full(stride_counts.sum() * STRIDE + left_pad, PADDING, np.uint16)
    for start, text in zip(
        ((np.cumsum(stride_counts) - stride_counts) * STRIDE + left_pad).tolist(), texts
    ):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return symbols, stride_counts


def _convolve(
    weights: Weights, symbols: np.ndarray, return_positions: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each filter's maximum activation per stride and, optionally, the argmax window positions.

    Windows in the same phase start `WIDTH` bytes apart, so they are contiguous and reshape to a matrix without a copy.
    """
    filters = weights["filters"].reshape(-1, FILTERS)
    batch_size = _STRIDES_PER_BATCH * STRIDE
    maxima, positions = [], []
    for start in range(0, len(symbols) - WIDTH + 1, batch_size):
        embeddings = weights["embedding"].take(
            symbols[start : start + batch_size + WIDTH - 1], axis=0
        )
        num_windows = len(embeddings) - WIDTH + 1
        activations = np.empty((WIDTH, num_windows // WIDTH, FILTERS), filters.dtype)
        for phase in range(WIDTH):
            np.matmul(
                embeddings[phase : phase + num_windows].reshape(-1, len(filters)),
                filters,
                out=activations[phase],
            )
        max_over_phases = activations.max(axis=0).reshape(-1, STRIDE // WIDTH, FILTERS)
        maxima.append(max_over_phases.max(axis=1))
        if return_positions:
            rows = max_over_phases.argmax(axis=1) + np.arange(len(max_over_phases))[
                :, None
            ] * (STRIDE // WIDTH)
            positions.append(
                start
                + rows * WIDTH
                + activations[:, rows, np.arange(FILTERS)].argmax(axis=0)
            )
    return np.concatenate(maxima), (
        np.concatenate(positions) if return_positions else None
    )
