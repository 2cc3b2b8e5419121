"""Split a batch of texts into segments with Arrow, so that Python processes each distinct segment only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Larger batches have a lower fraction of distinct segments. A batch of this size uses about 200 MB of memory in total.
BATCH_BYTES = 16 << 20


class Segments:
    """Dictionary-encoded segments of non-null texts. `distinct` is sorted, so adjacent entries share prefixes.

    `find_boundaries` takes the concatenated UTF-8 bytes of the texts and returns a boolean mask of segment starts,
    covering every byte except the first.
    """

    def __init__(
        self, texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
    ):
        text_offsets, data = to_offsets_and_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = find_boundaries(data)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        encoded = (
            to_binary_array(segment_offsets, data).view(pa.string()).dictionary_encode()
        )
        sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
        self.distinct: list[str] = encoded.dictionary.take(sort_order).to_pylist()
        self._picks = np.argsort(sort_order).astype(np.int32)[
            encoded.indices.to_numpy()
        ]
        self._first_of_text = np.searchsorted(segment_offsets, text_offsets)

    def counts(self) -> np.ndarray:
        """Return the number of segments in each text."""
        return np.diff(self._first_of_text)

    def sums(self, values: list[int]) -> np.ndarray:
        """Given a value for each distinct segment, return the sum for each text."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(np.array(values, np.int64)[self._picks])]
        )
        return np.diff(prefix_sums[self._first_of_text])

    def joined(self, values: list[bytes]) -> pa.Array:
        """Given bytes for each distinct segment, return their concatenation for each text."""
        offsets, data = to_offsets_and_bytes(
            pa.array(values, pa.binary()).take(self._picks)
        )
        return to_binary_array(offsets[self._first_of_text], data)


def to_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets (including the final end offset) and data bytes of a string or binary array."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from offsets and bytes. The inverse of `to_offsets_and_bytes`."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def common_prefix_length(left: str | bytes, right: str | bytes) -> int:
    """Return the length of the longest common prefix."""
    length = 0
    for left_char, right_char in zip(left, right):
        if left_char != right_char:
            break
        length += 1
    return length
