"""In-memory primitives for near-duplicate detection: Order MinHash sketches and banded edit distance.

Like MinHash, a sketch selects the k-mers with the smallest hashes, but it preserves their order in the text and
distinguishes repeated k-mers by occurrence index. Two texts therefore share a sketch only if they share content in the
same order (Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh32_intdigest

PARITY_WORDS = 16
# Tolerance added to bounds so that floating-point rounding never rejects a pair exactly at the threshold.
EPSILON = 1e-9
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_HASHES_PER_BATCH = 1 << 20
_SLIDE_WORDS = 256
_BIT_VECTOR_WORDS = 8192


@dataclass(frozen=True)
class OrderMinHash:
    """Parameters and methods for generating and verifying near-duplicate candidates.

    Two texts are near duplicates if their edit similarity is at least `threshold`. Similarity is
    `1 - edit_distance / max_length`, measured in lowercase words. Sketches over k-mers of `kmer_words` words only
    generate candidate pairs. Recall drops as edits are spread more evenly, because one changed word affects up to
    `kmer_words` k-mers.
    """

    kmer_words: int = 5
    threshold: float = 0.8
    sketches: int = 32
    kmers_per_sketch: int = 3

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Hash each k-mer with its occurrence index. A text shorter than `kmer_words` is treated as a single k-mer."""
        num_kmers = max(1, len(words) - self.kmer_words + 1)
        hashes = np.zeros(num_kmers, np.uint64)
        for offset in range(min(self.kmer_words, len(words))):
            hashes = (hashes + words[offset : offset + num_kmers]) * _GOLDEN
        return labelled(hashes)

    def buckets(self, words: np.ndarray) -> np.ndarray:
        """Return the LSH bucket ids, one 64-bit hash per sketch."""
        kmers = self.kmers(words)
        sketch_size = min(self.kmers_per_sketch, len(kmers))
        batch_size = max(1, _HASHES_PER_BATCH // len(kmers))
        positions = [
            np.sort(
                np.argpartition(
                    np.outer(self._seeds[start : start + batch_size], kmers),
                    sketch_size - 1,
                )[:, :sketch_size]
            )
            for start in range(0, self.sketches, batch_size)
        ]
        buckets = self._seeds
        for selected_kmers in kmers[np.concatenate(positions)].T:
            buckets = (buckets + selected_kmers) * _GOLDEN
        return buckets.view(np.int64)

    def band(self, max_length: int) -> int:
        """Return the maximum edit distance between near duplicates, given the length of the longer text."""
        return int((1 - self.threshold) * max_length + EPSILON)

    def are_alike(self, words: np.ndarray, other_words: np.ndarray) -> bool:
        """Return whether two texts meet the edit similarity threshold.

        Each unmatched word in the longer text requires an edit, so some pairs can be rejected without alignment.
        """
        max_length = max(len(words), len(other_words))
        unmatched_count = max_length - len(
            np.intersect1d(labelled(words), labelled(other_words), assume_unique=True)
        )
        return (
            unmatched_count <= self.band(max_length)
            and edit_distance(words, other_words, self.band(max_length)) is not None
        )

    def links(
        self,
        texts: list[np.ndarray],
        labels: np.ndarray,
        left_idx: np.ndarray,
        right_idx: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield edges between labels that give the same clusters as verifying every (`left_idx`, `right_idx`) pair.

        Pairs with the most slack in their edit budget are verified first. Pairs already in one cluster are skipped.
        """
        lengths = np.array([len(words) for words in texts])
        longer_idx = np.where(
            lengths[left_idx] < lengths[right_idx], right_idx, left_idx
        )
        max_edits = np.array([self.band(length) for length in lengths.tolist()])[
            longer_idx
        ]
        slack = (
            max_edits
            - lengths[longer_idx]
            + count_shared_words(texts, left_idx, right_idx)
        )
        labels = labels.copy()
        for pair in np.argsort(-slack)[: np.count_nonzero(slack >= 0)]:
            a, b, words, other_words = (
                labels[left_idx[pair]],
                labels[right_idx[pair]],
                texts[left_idx[pair]],
                texts[right_idx[pair]],
            )
            if (
                a != b
                and edit_distance_lower_bound(words, other_words) <= max_edits[pair]
                and self.are_alike(words, other_words)
            ):
                labels[labels == a] = b
                yield a, b

    def rarest(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return enough of a text's rarest occurrence-labelled words that any two near duplicates must share one.

        Words are ranked by the frequency of their hash bucket in `counts`. This prefix filter is correct for any
        table, but accurate counts produce fewer candidate pairs.
        """
        hashes = labelled(words)
        return hashes[
            np.lexsort((hashes, counts[hashes % len(counts)]))[
                : self.band(len(hashes)) + 1
            ]
        ].view(np.int64)

    @cached_property
    def _seeds(self) -> np.ndarray:
        return _mix_hash_bits(
            np.arange(1, self.sketches + 1, dtype=np.uint64) * _GOLDEN
        ) | np.uint64(1)


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase a UTF-8 text, split it on ASCII whitespace and hash each word."""
    words = text.decode(errors="replace").lower().encode().split()
    return np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))


def labelled(hashes: np.ndarray) -> np.ndarray:
    """Rehash each value with its occurrence index so that repeated values get distinct hashes."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    occurrence = np.empty(len(hashes), np.uint64)
    occurrence[order] = np.arange(len(hashes)) - np.searchsorted(
        sorted_hashes, sorted_hashes
    )
    return _mix_hash_bits(_mix_hash_bits(hashes.astype(np.uint64)) + occurrence)


def parity(words: np.ndarray) -> np.ndarray:
    """Return a parity signature in which each occurrence-labelled word toggles one bit.

    The Hamming distance between two signatures is a lower bound on the number of words the texts do not share.
    """
    num_bits = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount((labelled(words) % num_bits).astype(np.intp), minlength=num_bits)
        % 2
    ).view(np.int64)


def count_shared_words(
    texts: list[np.ndarray], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Count the occurrence-labelled words shared by each pair, batching consecutive pairs with the same left text."""
    vocabulary, word_ids = np.unique(
        np.concatenate([labelled(words) for words in texts]), return_inverse=True
    )
    lengths = np.array([len(words) for words in texts])
    word_ids_by_text = np.split(word_ids, np.cumsum(lengths))
    in_left = np.zeros(len(vocabulary), bool)
    shared_counts = np.zeros(len(left_idx), np.int64)
    run_starts = np.flatnonzero(np.diff(left_idx, prepend=-1))
    for start, end in zip(run_starts, [*run_starts[1:], len(left_idx)]):
        left_word_ids, right_batch = (
            word_ids_by_text[left_idx[start]],
            right_idx[start:end],
        )
        in_left[left_word_ids] = True
        matches = np.flatnonzero(
            in_left[
                np.concatenate(
                    [word_ids_by_text[text_idx] for text_idx in right_batch.tolist()]
                )
            ]
        )
        shared_counts[start:end] = np.diff(
            np.searchsorted(matches, np.cumsum(lengths[right_batch])), prepend=0
        )
        in_left[left_word_ids] = False
    return shared_counts


def edit_distance_lower_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return a lower bound on the edit distance, which rejects a pair much faster than a wide-band alignment.

    After trimming the common prefix and suffix, the bit-vector algorithm (Myers, 1999) gives the exact distance. If
    the bit vectors would be too large, fall back to the difference in length.
    """
    left, right = sorted((left, right), key=len)
    prefix_length = _common_prefix_length(left, right)
    suffix_length = _common_prefix_length(
        left[prefix_length:][::-1], right[prefix_length:][::-1]
    )
    shorter, longer = (
        words[prefix_length : len(words) - suffix_length] for words in (left, right)
    )
    if len(shorter) > _BIT_VECTOR_WORDS:
        return len(longer) - len(shorter)
    match_masks: dict[int, int] = {}
    for position, word in enumerate(shorter.tolist()):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(shorter)) - 1
    vert_pos, vert_neg = full_mask, 0
    for word in longer.tolist():
        matches = match_masks.get(word, 0)
        diag_zero = ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(longer) + vert_pos.bit_count() - vert_neg.bit_count()


def edit_distance(left: np.ndarray, right: np.ndarray, band: int) -> int | None:
    """Return the edit distance between two sequences using banded alignment, or None if it exceeds `band`.

    Only the furthest-reaching point on each diagonal is tracked per edit count (Ukkonen, 1985), so run time scales
    with the square of the distance rather than the product of the lengths.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > band:
        return None
    diagonals = np.arange(-band - 1, band + 2)
    ends = np.minimum(len(left), len(right) - diagonals)
    furthest = np.where(diagonals == 0, -1, -band - 2)
    for edits in range(band + 1):
        # Prune diagonals that cannot reach the target diagonal with the remaining edits.
        low = max(-edits, target_diagonal - (band - edits), -len(left)) + band + 1
        high = min(edits, target_diagonal + (band - edits), len(right)) + band + 2
        next_rows = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        furthest[low:high] = np.minimum(
            np.maximum(next_rows, furthest[low - 1 : high - 1]), ends[low:high]
        )
        active = low + np.flatnonzero(furthest[low:high] < ends[low:high])
        rows = furthest[active]
        for index in active[left[rows] == right[rows + diagonals[active]]]:
            furthest[index] += _common_prefix_length(
                left[furthest[index] :], right[furthest[index] + diagonals[index] :]
            )
        if furthest[target_diagonal + band + 1] == len(left):
            return edits
    return None


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    for start in range(0, length, _SLIDE_WORDS):
        end = min(length, start + _SLIDE_WORDS)
        mismatches = left[start:end] != right[start:end]
        if mismatches[offset := mismatches.argmax()]:
            return start + offset
    return length


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31
