"""Vectorized compressed bitmaps over a block of 4,096 positions.

A bitmap has 64 words of 64 bits. Only nonzero words are stored, and a summary word marks which ones are present.
A rare key therefore takes two words, while a dense key takes one bit per position.
"""

from dataclasses import dataclass

import numpy as np

WORD_BITS = 64
BLOCK_SIZE = WORD_BITS * WORD_BITS


@dataclass(frozen=True)
class Bitmaps:
    """A batch of bitmaps: one key and summary each, plus their concatenated nonzero words. Keys are below 2**51."""

    keys: np.ndarray
    summaries: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, positions: np.ndarray) -> "Bitmaps":
        """Build one bitmap per distinct key from (key, position) pairs, in ascending key order."""
        bit_indices = np.sort(keys * BLOCK_SIZE + positions)
        return _or_words_by_cell(
            bit_indices // WORD_BITS, _single_bit_mask(bit_indices)
        )

    def merged(self) -> "Bitmaps":
        """Merge bitmaps that share a key using bitwise OR, without unpacking the stored words."""
        bitmap_indices, word_indices = _find_set_bits(self.summaries)
        cells = self.keys[bitmap_indices] * WORD_BITS + word_indices
        order = np.argsort(cells, kind="stable")
        return _or_words_by_cell(cells[order], self.words[order])

    def offsets(self) -> np.ndarray:
        """Return each bitmap's start offset in `words`, followed by the final end offset."""
        return np.append(0, np.cumsum(np.bitwise_count(self.summaries), dtype=np.int64))

    def sizes(self) -> np.ndarray:
        """Return the cardinality (number of set bits) of each bitmap."""
        return np.add.reduceat(
            np.bitwise_count(self.words), self.offsets()[:-1], dtype=np.int64
        )

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bitmap index and position of every set bit."""
        bitmap_indices, word_indices = _find_set_bits(self.summaries)
        stored_indices, bit_indices = _find_set_bits(self.words)
        return (
            bitmap_indices[stored_indices],
            word_indices[stored_indices] * WORD_BITS + bit_indices,
        )


def _or_words_by_cell(cells: np.ndarray, words: np.ndarray) -> Bitmaps:
    """Bitwise-OR words that share a cell (`key * 64 + word_index`). Cells must be sorted in ascending order."""
    cell_starts = _find_run_starts(cells)
    cells = cells[cell_starts]
    key_starts = _find_run_starts(cells // WORD_BITS)
    summaries = np.bitwise_or.reduceat(_single_bit_mask(cells), key_starts)
    return Bitmaps(
        cells[key_starts] // WORD_BITS,
        summaries,
        np.bitwise_or.reduceat(words, cell_starts),
    )


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1) > 0)


def _single_bit_mask(bit_indices: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (bit_indices & WORD_BITS - 1).astype(np.uint64)


def _find_set_bits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little")
    return np.divmod(np.flatnonzero(bits.view(bool)), WORD_BITS)
